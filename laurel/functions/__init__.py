"""Column expressions: text keys, exact arithmetic, cell parsing and the merit formulas."""
