"""Create, reset and inspect the grade and ranking tables of a database."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.schema import BASE_RANKING_TABLE, GRADE_TABLE
from laurel.sources.layout import LOOKUPS
from laurel.sources.tables import Table, create_database

# Suffixes of the companion tables that jobs maintain for the grade and ranking tables.
INGESTION_LOG_TABLES = {"workbook_id": "workbook_log", "load_id": "load_log"}
APPLIED_CHANGES_JOURNAL = "applied_changes"
STREAMED_TOTALS = "streamed_totals"

# Bucket rankings and their totals by course so that queries on a few courses can skip most of the data.
COURSE_BUCKETING = {"bucket_by": ["course_id"], "buckets": 16}


class School(NamedTuple):
    """The grade and ranking tables of a database."""

    grades: Table
    ranking: Table

    @classmethod
    def of(cls, spark: SparkSession, database: str) -> School:
        """Return handles to the tables of ``database``, which need not exist yet."""
        return cls(
            Table(spark, f"{database}.grades"), Table(spark, f"{database}.ranking")
        )

    def companions(self) -> list[Table]:
        """Return all companion tables that jobs may create: journals, streaming totals and lookups."""
        journals = [
            self.grades.companion(suffix)
            for suffix in (*INGESTION_LOG_TABLES.values(), APPLIED_CHANGES_JOURNAL)
        ]
        return [
            *journals,
            self.ranking.companion(STREAMED_TOTALS),
            *[table.companion(LOOKUPS) for table in self],
        ]


def reset_tables(
    spark: SparkSession, database: str, location: str | None = None
) -> School:
    """Create ``database`` if it does not exist, then drop and recreate its grade and ranking tables.

    Their companion tables are dropped too. Other tables are unaffected.
    """
    create_database(spark, database, location)
    school = School.of(spark, database)
    for companion in school.companions():
        companion.drop()
    school.grades.drop().create(GRADE_TABLE)
    school.ranking.drop().create(BASE_RANKING_TABLE, **COURSE_BUCKETING)
    return school


def overwrite_grades(df: DataFrame, grades: Table) -> None:
    """Overwrite ``grades`` with the typed rows and row ids in ``df``, resetting its correction state."""
    grades.create(GRADE_TABLE).replace(df)


def next_row_id(table: Table, high_water_mark: int | None = None) -> int:
    """Return the maximum stored row id plus one, or 1 for an empty table.

    Given an earlier ``high_water_mark``, Parquet statistics are used to skip lower ids. Falls back to a full
    scan if no ids at or above it remain.
    """
    if high_water_mark is not None:
        max_row_id = (
            table.read()
            .where(F.col("row_id") >= high_water_mark)
            .agg(F.max("row_id"))
            .first()[0]
        )
        if max_row_id is not None:
            return max_row_id + 1
    return (
        1 if table.is_new() else 1 + (table.read().agg(F.max("row_id")).first()[0] or 0)
    )


def describe_columns(table: Table) -> DataFrame:
    """Return one row per column of ``table`` with its position, its constraints and the table's ``row_count``."""
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.required).alias("required"),
            F.lit(field.max_length).cast("int").alias("max_length"),
        )
        for ordinal, field in enumerate(table.fields(), 1)
    ]
    return (
        table.read()
        .agg(F.count("*").alias("row_count"))
        .select(F.inline(F.array(*columns)), "row_count")
    )


def profile_columns(table: Table) -> DataFrame:
    """Extend `describe_columns` with non-null (``filled_rows``) and distinct (``distinct_values``) counts."""
    df = table.read()
    unpivoted = df.unpivot(
        [],
        [F.col(name).cast("string").alias(name) for name in df.columns],
        "column_name",
        "value",
    )
    counts = unpivoted.groupBy("column_name").agg(
        F.count("value").alias("filled_rows"),
        F.count_distinct("value").alias("distinct_values"),
    )
    return (
        describe_columns(table)
        .join(counts, "column_name", "left")
        .fillna({"filled_rows": 0, "distinct_values": 0})
    )
