"""Queries for student access, progress and retention over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import students
from laurel.operators.ranking import compute_merit_averages
from laurel.queries.ranking import FULL_RANKING_SQL, KEYED_GRADES_SQL
from laurel.scratch import new_scratch_dir
from laurel.sources.datasets import read_grades
from laurel.sources.exports import CSV_OPTIONS, export_csv

_TERM_SCORES_SQL = f"""(
SELECT student_id, year, semester, max(access_score) AS score, coalesce(max(access_score) >= 8, false) AS approved
FROM {FULL_RANKING_SQL} WHERE student_id <> 0 AND year <> 0 GROUP BY ALL)"""

ACCESS_ROSTER_SQL = f"""
SELECT student_id, year, semester, score AS access_score, lag(score) OVER terms AS previous_score,
       CASE WHEN approved AND previous_score >= 8 THEN 'keep' WHEN approved THEN 'grant'
            WHEN previous_score >= 8 THEN 'revoke' ELSE 'deny' END AS decision
FROM {_TERM_SCORES_SQL} WINDOW terms AS (PARTITION BY student_id ORDER BY year, semester)
QUALIFY lead(year) OVER terms IS NULL
"""


def access_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each student's platform access decision (grant, keep, revoke or deny) to CSV and read it back."""
    roster = students.access_roster(
        compute_merit_averages(read_grades(spark, data_dir))
    )
    export_dir = export_csv(
        {"access_roster": roster}, output or new_scratch_dir(spark, "exports")
    )
    return (
        spark.read.schema(roster.schema)
        .options(**CSV_OPTIONS)
        .csv(f"{export_dir}/access_roster")
    )


ACCESS_PERIODS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(approved = lag(approved) OVER terms AND year <= lag(year) OVER terms + 1, false) AS continues
    FROM {_TERM_SCORES_SQL} WINDOW terms AS (PARTITION BY student_id ORDER BY year, semester)
)
SELECT student_id, period_no, approved,
       min(year) AS from_year, first(semester ORDER BY year, semester) AS from_semester,
       max(year) AS to_year, last(semester ORDER BY year, semester) AS to_semester, count(*)::INT AS terms
FROM (SELECT *, (sum((NOT continues)::INT) OVER (PARTITION BY student_id ORDER BY year, semester))::INT AS period_no
      FROM marked)
GROUP BY ALL
"""


def access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each student's per-term access decisions into contiguous periods (gaps and islands)."""
    return students.compute_access_periods(
        compute_merit_averages(read_grades(spark, data_dir))
    )


STUDENT_PROGRESS_SQL = f"""
SELECT student_id, course_id, year, semester, (row_number() OVER terms)::INT AS term_no,
       sum(credit_hours)::BIGINT AS term_hours, sum(credit_hours * mark) / sum(credit_hours) AS term_avg,
       (sum(sum(credit_hours)) OVER terms)::BIGINT AS cumulative_hours,
       sum(sum(credit_hours * mark)) OVER terms / cumulative_hours AS cumulative_avg,
       lag(term_avg) OVER terms AS previous_avg
FROM {KEYED_GRADES_SQL} WHERE eligible AND mark IS NOT NULL AND credit_hours > 0 AND student_id <> 0 AND year <> 0
GROUP BY student_id, course_id, year, semester
WINDOW terms AS (PARTITION BY student_id, course_id ORDER BY year, semester)
"""


def student_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term, cumulative and previous-term averages per student and course."""
    return students.compute_student_progress(read_grades(spark, data_dir))


INTAKE_RETENTION_SQL = f"""
WITH attended AS (
    SELECT student_id, course_id, min(year) AS intake_year, list(DISTINCT year) AS years
    FROM grades WHERE student_id <> 0 AND year <> 0 GROUP BY ALL
), decisions AS (
    SELECT student_id, course_id, year AS intake_year, bool_or(access_score >= 8) AS has_access
    FROM {FULL_RANKING_SQL} GROUP BY ALL
)
SELECT course_id, intake_year, coalesce(has_access, false) AS approved, years_later, count(*) AS intake_size,
       count(*) FILTER (list_contains(years, intake_year + years_later)) AS present, present / intake_size AS retention
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS years_later
      FROM attended LEFT JOIN decisions USING (student_id, course_id, intake_year))
WHERE intake_year + years_later <= (SELECT max(year) FROM grades)
GROUP BY course_id, intake_year, approved, years_later
"""


def intake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute student retention for each course intake, split by first-year access status."""
    grades = read_grades(spark, data_dir)
    return students.compute_intake_retention(grades, compute_merit_averages(grades))
