"""Table maintenance: reset, schema evolution, data layout and compaction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.operators.ranking import merit_ranking_with_row_id
from laurel.plans.database import (
    School,
    profile_columns,
    describe_columns,
    reset_tables,
    overwrite_grades,
)
from laurel.plans.load import append_loads
from laurel.plans.refresh import rebuild_ranking, refresh_ranking
from laurel.plans.upkeep import run_maintenance
from laurel.queries.ranking import FULL_RANKING_SQL, KEYED_GRADES_SQL, MERIT_RANKING_SQL
from laurel.queries.workspace import (
    RUN_START_DATES,
    read_repartitioned_grades,
    new_database,
    run_number,
    create_school_with_grades,
)
from laurel.schema import COURSE_ID
from laurel.scratch import stage
from laurel.sources.datasets import read_grades, read_sheet_lines
from laurel.sources.layout import Lookups
from laurel.sources.tables import Table


def _union_with_table_name(grades: DataFrame, ranking: DataFrame) -> DataFrame:
    return grades.select(F.lit("grades").alias("table_name"), "*").union(
        ranking.select(F.lit("ranking"), "*")
    )


def table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grades and their ranking, reset the database twice, and describe the resulting empty tables."""
    database = new_database(spark)
    school = School.of(spark, database)
    overwrite_grades(read_grades(spark, data_dir), school.grades)
    rebuild_ranking(school)
    reset_tables(spark, database)
    reset_tables(spark, database)
    return _union_with_table_name(
        describe_columns(school.grades), describe_columns(school.ranking)
    )


RANKING_ADD_COLUMN_SQL = (
    f"WITH stored AS (SELECT row_number() OVER () AS row_id, * FROM ({MERIT_RANKING_SQL}))"
    + (
        " UNION ALL ".join(
            f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal, {ordinal <= 6 or ordinal == 12} AS required,
                   count({name}) AS filled_rows, count(DISTINCT {name}) AS distinct_values FROM stored"""
            for ordinal, name in enumerate(
                "row_id student_id student_name year semester class_code subject_count "
                "merit_avg merit_rank scholarship_pct access_score course_id".split(),
                1,
            )
        )
    )
)


def ranking_add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``course_id`` to a reset ranking table twice to check idempotency, then populate and profile the table."""
    ranking = reset_tables(spark, new_database(spark)).ranking
    ranking.add_columns(COURSE_ID)
    ranking.add_columns(COURSE_ID)
    refresh_ranking(read_grades(spark, data_dir), ranking)
    return profile_columns(ranking).drop("max_length", "row_count")


CLUSTERED_LOOKUP_SQL = f"""
WITH both_tables AS (
    SELECT 'grades' AS table_name, student_id::VARCHAR AS student_id, course_id::VARCHAR AS course_id,
           subject_id::VARCHAR AS subject_id, class_key AS class_code
    FROM {KEYED_GRADES_SQL}
    UNION ALL
    SELECT 'ranking', student_id::VARCHAR, course_id::VARCHAR, NULL, class_key FROM {FULL_RANKING_SQL}
)
SELECT table_name, key_column, key_value, count(*) AS row_count
FROM both_tables UNPIVOT (key_value FOR key_column IN (student_id, course_id, subject_id, class_code)) GROUP BY ALL
"""


def clustered_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lookup indexes for the grades and ranking, and count the rows for each lookup key value."""
    grades = read_repartitioned_grades(spark, data_dir)
    school = School.of(spark, new_database(spark))
    grades_index = Lookups(school.grades).refresh(grades)
    ranking_index = Lookups(school.ranking).refresh(
        merit_ranking_with_row_id(read_grades(spark, data_dir))
    )
    return _union_with_table_name(
        grades_index.value_counts(), ranking_index.value_counts()
    )


def table_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append loads and rebuild the ranking in three runs, then compact and vacuum both tables."""
    school = create_school_with_grades(spark, data_dir)
    sheet_lines = read_sheet_lines(spark, data_dir)
    load_runs = stage(
        sheet_lines.groupBy("load_id").agg(
            run_number(F.min("received_at")).alias("run_no")
        )
    )
    for run_no in range(1, len(RUN_START_DATES) + 2):
        append_loads(
            join_group_aggregates(
                sheet_lines,
                load_runs.where(F.col("run_no") == run_no),
                ["load_id"],
                "left_semi",
            ),
            school.grades,
        )
        rebuild_ranking(school)
    maintenance_stats = run_maintenance(school, retention=timedelta(0))

    def summarize_table(table: Table, mark_column: str) -> DataFrame:
        return table.read().agg(
            F.count("*").alias("row_count"),
            F.count_distinct("student_id").alias("students"),
            F.max("row_id").alias("last_row_id"),
            F.sum(mark_column).alias("mark_total"),
            *[
                F.lit(getattr(maintenance_stats[table.name], metric))
                .cast("bigint")
                .alias(metric)
                for metric in ("stored_rows", "files_before", "files_after")
            ],
        )

    return _union_with_table_name(
        summarize_table(school.grades, "final_avg"),
        summarize_table(school.ranking, "merit_avg"),
    )
