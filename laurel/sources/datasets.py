"""Schemas and readers for the input datasets, each stored as ``<name>.parquet`` in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.schema import (
    CHANGE_FIELDS,
    GRADE_COLUMNS,
    GRADE_FIELDS,
    GRADE_TABLE,
    to_ddl,
)

RAW_GRADE_DDL = ", ".join(f"{name} string" for name in GRADE_COLUMNS)

SCHEMAS = {
    "grades": to_ddl(GRADE_TABLE),
    "workbooks": "workbook_id bigint, file_name string, received_at timestamp, content binary",
    "sheet_rows": f"load_id bigint, line_no int, received_at timestamp, {RAW_GRADE_DDL}",
    "grade_changes": to_ddl([*CHANGE_FIELDS, *GRADE_FIELDS]),
    "subjects": "subject_id bigint, subject_name string, credit_hours int",
    "rule_sets": (
        "rule_set_id bigint, rule_name string, pools array<double>, excluded_semester1 array<bigint>, "
        "excluded_semester2 array<bigint>, own_semester boolean, per_term boolean, raise_from double, pass_mark double"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset with its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored grade rows."""
    return read_dataset(spark, data_dir, "grades")


def read_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sheet rows, whose grade columns are unparsed strings."""
    return read_dataset(spark, data_dir, "sheet_rows")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the grade change feed."""
    return read_dataset(spark, data_dir, "grade_changes")
