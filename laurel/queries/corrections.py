"""Deduplicate grades, merge the correction feed and report the impact of corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import corrections, repairs
from laurel.operators import versions
from laurel.plans.incremental import refresh_in_batches
from laurel.plans.merge import apply_changes
from laurel.queries.ranking import (
    FULL_RANKING_SQL,
    KEYED_GRADES_SQL,
    RANKING_KEY_SQL,
    full_ranking_sql,
    merit_ranking_sql,
)
from laurel.queries.sheets import GRADE_COLUMNS_SQL, GRADE_KEY_SQL
from laurel.queries.workspace import create_school_with_grades, publish_and_read
from laurel.schema import GRADE_COLUMNS, MARK_COLUMNS, RANKING_COLUMNS
from laurel.sources.datasets import read_changes, read_grades

BATCH_BOUNDARIES = (date(2026, 2, 1), date(2026, 3, 1))
APPEAL_DATES = (date(2026, 2, 1), date(2026, 3, 1), date(2026, 4, 1))

GRADES_DEDUPLICATE_SQL = f"""
SELECT grades.*, copies, conflicting
FROM grades JOIN (
    SELECT max(row_id) AS row_id, count(*) AS copies,
           count(DISTINCT [credit_hours, {", ".join(MARK_COLUMNS)}]) > 1 AS conflicting
    FROM {KEYED_GRADES_SQL} GROUP BY {GRADE_KEY_SQL}
) USING (row_id)
"""


def grades_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row per student, term, class and subject, flagging conflicting duplicates."""
    return publish_and_read(
        versions.deduplicate(read_grades(spark, data_dir)), "grades"
    )


def corrected_grades_sql(predicate: str = "true") -> str:
    """Build SQL for the grades after applying the changes matching ``predicate``, with each row's last change id."""
    return f"""(
    WITH deciding AS (
        SELECT * FROM grade_changes WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT *, NULL::BIGINT AS last_change_id FROM grades ANTI JOIN deciding USING (row_id)
    UNION ALL
    SELECT row_id, {GRADE_COLUMNS_SQL}, change_id FROM deciding WHERE op <> 'delete')"""


GRADE_CHANGES_MERGE_SQL = (
    f"SELECT * EXCLUDE (last_change_id) FROM {corrected_grades_sql()}"
)


def grade_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction feed to a stored copy of the grades, and read the table back."""
    grades = create_school_with_grades(spark, data_dir).grades
    apply_changes(read_changes(spark, data_dir), grades)
    return grades.read().select("row_id", *GRADE_COLUMNS)


CORRECTED_RANKING_SQL = merit_ranking_sql(corrected_grades_sql())


def ranking_incremental_refresh(
    spark: SparkSession, data_dir: str, boundaries: Sequence[date] = BATCH_BOUNDARIES
) -> DataFrame:
    """Publish a ranking, update it incrementally for each batch of corrections and return the final version."""
    school = create_school_with_grades(spark, data_dir)
    refresh_in_batches(read_changes(spark, data_dir), school, boundaries)
    return school.ranking.read().select(RANKING_COLUMNS)


GRADE_HISTORY_SQL = f"""
WITH versions AS (
    SELECT *, 0 AS version_no, false AS deleted FROM grades
    UNION ALL BY NAME
    SELECT *, (row_number() OVER (PARTITION BY row_id ORDER BY changed_at, change_id))::INT AS version_no,
           op = 'delete' AS deleted
    FROM (SELECT DISTINCT * FROM grade_changes)
)
SELECT row_id, version_no, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY row_id ORDER BY version_no) AS valid_to,
       deleted, valid_to IS NULL AND NOT deleted AS is_current, {GRADE_COLUMNS_SQL}
FROM versions
"""


def grade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of the grades: every version of each row with its validity interval."""
    return publish_and_read(
        versions.build_version_history(
            read_grades(spark, data_dir), read_changes(spark, data_dir)
        ),
        "grade_history",
    )


def _award_changes_sql(new_grades_sql: str) -> str:
    return f"""
    SELECT student_id, name_key AS student_name, year, semester, class_key AS class_code, course_id,
           earlier.merit_avg AS old_avg, later.merit_avg AS new_avg,
           earlier.merit_rank AS old_rank, later.merit_rank AS new_rank,
           earlier.scholarship_pct AS old_pct, later.scholarship_pct AS new_pct,
           earlier.access_score >= 8 AS old_approved, later.access_score >= 8 AS new_approved
    FROM {FULL_RANKING_SQL} earlier FULL JOIN {full_ranking_sql(new_grades_sql)} later
        USING (student_id, name_key, year, semester, class_key, course_id)
    WHERE old_pct IS DISTINCT FROM new_pct OR old_approved IS DISTINCT FROM new_approved"""


AWARD_CHANGES_SQL = _award_changes_sql(corrected_grades_sql())


def award_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students whose scholarship or platform access changes when the corrections are applied."""
    return corrections.find_award_changes(
        read_grades(spark, data_dir), read_changes(spark, data_dir)
    )


AWARDS_AS_OF_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{day}' AS as_of, {RANKING_KEY_SQL}, merit_avg, merit_rank, scholarship_pct
        FROM {full_ranking_sql(corrected_grades_sql(f"received_at < TIMESTAMPTZ '{day} 00:00:00+00'"))}
        WHERE scholarship_pct IS NOT NULL"""
    for day in APPEAL_DATES
)


def awards_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = APPEAL_DATES
) -> DataFrame:
    """Reconstruct the scholarship list as of each given date, for resolving appeals."""
    return corrections.get_awards_as_of(
        read_grades(spark, data_dir), read_changes(spark, data_dir), as_of_dates
    )


MARK_REPAIRS_SQL = f"""
WITH parts AS (
    SELECT *, CASE WHEN semester = 1 THEN [term1_coursework, term1_exam]
                   WHEN final_exam > 0 AND final_exam <= 100 THEN [partial_avg, final_exam]
                   ELSE [partial_avg, partial_avg] END AS pair,
           list_min(pair) AS lowest, list_max(pair) AS highest
    FROM {KEYED_GRADES_SQL} WHERE eligible
)
SELECT row_id, student_id, subject_id, mark, lowest, highest,
       CASE WHEN coalesce(mark, 0) = 0 THEN 'blank'
            WHEN mark * 10 BETWEEN lowest - 1 AND highest + 1 THEN 'scale_of_ten'
            WHEN mark / 10 BETWEEN lowest - 1 AND highest + 1 THEN 'lost_point' ELSE 'unexplained' END AS defect,
       round(greatest(0, least(100, CASE defect WHEN 'scale_of_ten' THEN mark * 10 WHEN 'lost_point' THEN mark / 10
                                         ELSE (lowest + highest) / 2 END)), 6) AS proposed_mark
FROM parts
WHERE list_count(pair) = 2 AND lowest > 0 AND highest <= 100
  AND (mark IS NULL OR mark NOT BETWEEN lowest - 1 AND highest + 1)
"""


def mark_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranked marks inconsistent with their components, classify the likely error and propose a corrected value."""
    return repairs.propose_repairs(read_grades(spark, data_dir))


REPAIR_IMPACT_SQL = _award_changes_sql(f"""(
SELECT grades.* REPLACE (
    coalesce(proposed_mark, term1_avg) AS term1_avg, coalesce(proposed_mark, final_avg) AS final_avg)
FROM grades LEFT JOIN ({MARK_REPAIRS_SQL}) USING (row_id))""")


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students whose scholarship or access would change under the proposed repairs, to prioritize review."""
    return repairs.compute_repair_impact(read_grades(spark, data_dir))
