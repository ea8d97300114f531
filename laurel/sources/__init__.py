"""Sources and sinks: Parquet datasets, .xls workbooks, catalog tables and SQL databases."""
