"""Parsing and validation of raw sheet rows, whose 20 grade columns are strings, into typed grade rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.cells import parse_number, truncate_to_int
from laurel.schema import GRADE_COLUMNS, GRADE_FIELDS, Field, names

NUMERIC_COLUMNS = [field.name for field in GRADE_FIELDS if field.type != "string"]
INTEGER_FIELDS = [field for field in GRADE_FIELDS if field.type in ("int", "bigint")]

# Default values for empty cells: '' in string columns and 0 in numeric ones.
DEFAULTS = {field.name: "" if field.type == "string" else 0 for field in GRADE_FIELDS}

# Missing and unparseable values get defaults on load, so only the first two rules always reject a batch.
BLOCKING_RULES = ("too_long", "out_of_range")
STRICT_MODE_RULES = (*BLOCKING_RULES, "not_a_number")
ALL_RULES = (*STRICT_MODE_RULES, "missing")


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls among ``columns`` in each row."""
    # A chain of checked additions would make the generated method too long for the JVM to compile.
    return F.array_size(F.array_remove(F.array(*map(F.isnull, columns)), False))


def coerce_numeric(raw_df: DataFrame) -> DataFrame:
    """Parse the numeric columns as doubles. Values that are not finite decimal numbers become null."""
    return raw_df.withColumns(
        {name: parse_number(F.col(name)) for name in NUMERIC_COLUMNS}
    )


def fill_defaults(df: DataFrame) -> DataFrame:
    """Replace nulls and NaN in the grade columns with `DEFAULTS`."""
    return df.fillna(DEFAULTS)


def cast_integer_columns(df: DataFrame) -> DataFrame:
    """Truncate and cast the integer columns. Values outside the signed 32-bit range become null."""
    return df.withColumns(
        {
            field.name: truncate_to_int(F.col(field.name)).cast(field.type)
            for field in INTEGER_FIELDS
        }
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Cast the grade columns to their schema types and fill defaults. Other columns pass through."""
    return cast_integer_columns(fill_defaults(coerce_numeric(raw_df)))


def clean_with_counts(
    raw_df: DataFrame, columns: Sequence[str] = tuple(GRADE_COLUMNS)
) -> DataFrame:
    """Apply `clean` and count each row's null (``blank_cells``) and unparseable (``junk_cells``) ``columns``."""
    coerced = coerce_numeric(raw_df.withColumn("blank_cells", count_nulls(columns)))
    return cast_integer_columns(
        fill_defaults(
            coerced.withColumn(
                "junk_cells", count_nulls(columns) - F.col("blank_cells")
            )
        )
    )


def passes_blocking_rules() -> Column:
    """Return whether a row produced by `clean` satisfies all `BLOCKING_RULES`."""
    length_checks = [
        F.length(field.name) <= field.max_length
        for field in GRADE_FIELDS
        if field.max_length
    ]
    return reduce(and_, length_checks, count_nulls(names(INTEGER_FIELDS)) == 0)


def _field_violation_conditions(field: Field) -> dict[str, Column]:
    """Map each validation rule that applies to ``field`` to its violation condition."""
    raw_value = F.col(field.name)
    parsed_value = F.col(f"_number_{field.name}")
    checks = {"missing": raw_value.isNull()} if field.required else {}
    if field.type == "string":
        return {**checks, "too_long": F.length(raw_value) > field.max_length}
    checks["not_a_number"] = raw_value.isNotNull() & parsed_value.isNull()
    if field in INTEGER_FIELDS:
        checks["out_of_range"] = (
            parsed_value.isNotNull() & truncate_to_int(parsed_value).isNull()
        )
    return checks


def _with_parsed_numbers(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {f"_number_{name}": parse_number(F.col(name)) for name in NUMERIC_COLUMNS}
    )


def _violation_conditions(rules: Sequence[str]) -> dict[tuple[str, str], Column]:
    """Return the violation conditions for ``rules``, keyed by column name and rule."""
    checks = [
        (field.name, rule, is_violated)
        for field in GRADE_FIELDS
        for rule, is_violated in _field_violation_conditions(field).items()
    ]
    return {
        (name, rule): is_violated for name, rule, is_violated in checks if rule in rules
    }


def with_violation_mask(
    raw_df: DataFrame, rules: Sequence[str]
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Add a ``faults`` bitmask of each row's violations. Also return the (column, rule) pair for each bit."""
    conditions = _violation_conditions(rules)
    bits = [
        F.when(is_violated, 1 << index).otherwise(0).cast("bigint")
        for index, is_violated in enumerate(conditions.values())
    ]
    # An array keeps the generated methods short enough for the JVM to compile.
    violation_mask = F.aggregate(
        F.array(*bits), F.lit(0).cast("bigint"), lambda acc, bit: acc + bit
    )
    return _with_parsed_numbers(raw_df).select(
        *raw_df.columns, violation_mask.alias("faults")
    ), list(conditions)


def find_violations(
    raw_df: DataFrame, batch_column: str = "load_id", rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Return one row per cell that violates one of ``rules``, flagging violations that always reject the batch."""
    violation_structs = [
        F.when(
            is_violated,
            F.expr(
                f"struct('{name}' AS column_name, '{rule}' AS rule, {name} AS cell)"
            ),
        )
        for (name, rule), is_violated in _violation_conditions(rules).items()
    ]
    violations = _with_parsed_numbers(raw_df).select(
        batch_column, "line_no", F.inline(F.array_compact(F.array(*violation_structs)))
    )
    return violations.withColumn("blocking", F.col("rule").isin(*BLOCKING_RULES))
