"""Exact and approximate statistics for subjects and marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import subjects, summaries
from laurel.queries.ranking import KEYED_GRADES_SQL
from laurel.queries.workspace import publish_and_read
from laurel.schema import MARK_COLUMNS
from laurel.sources.datasets import read_dataset, read_grades

SUBJECT_STATISTICS_SQL = f"""
SELECT subject_id, year, subjects.subject_name, count(*) AS row_count, count(DISTINCT student_id) AS students,
       count(*) FILTER (outcome_key = 'PASSED') AS passed, count(*) FILTER (outcome_key = 'FAILED') AS failed,
       passed / nullif(passed + failed, 0) AS pass_rate, count(*) FILTER (final_exam > 0) AS resits,
       avg(final_avg) FILTER (outcome_key IN ('PASSED', 'FAILED')) AS mean_final,
       median(final_avg) FILTER (outcome_key IN ('PASSED', 'FAILED')) AS median_final
FROM {KEYED_GRADES_SQL} LEFT JOIN subjects USING (subject_id) GROUP BY subject_id, year, subjects.subject_name
"""


def subject_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass rates, resits and final marks for every subject and year."""
    return subjects.compute_subject_statistics(
        read_grades(spark, data_dir), read_dataset(spark, data_dir, "subjects")
    )


MARK_HISTOGRAMS_SQL = f"""
SELECT course_id, mark_name,
       CASE WHEN mark IS NULL THEN 'null' WHEN mark = 0 THEN 'zero' WHEN mark < 0 OR mark > 100 THEN 'invalid'
            ELSE ((ceil(mark)::INT + 9) // 10 * 10)::VARCHAR END AS band,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY course_id, mark_name) AS share
FROM grades UNPIVOT INCLUDE NULLS (mark FOR mark_name IN ({", ".join(MARK_COLUMNS)})) GROUP BY course_id, mark_name, band
"""


def mark_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each mark per course, with separate buckets for null, zero and out-of-range values."""
    return subjects.build_mark_histograms(read_grades(spark, data_dir))


SUBJECT_CORRELATIONS_SQL = """
WITH marks AS (
    SELECT student_id, subject_id, arg_max(final_avg, row_id) AS mark FROM grades
    WHERE student_id <> 0 AND subject_id <> 0 AND final_avg > 0 AND final_avg <= 100 GROUP BY ALL
)
SELECT a.subject_id AS subject_a, b.subject_id AS subject_b, count(*) AS students,
       avg(a.mark) AS mean_a, avg(b.mark) AS mean_b,
       CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark) THEN corr(a.mark, b.mark) END AS correlation
FROM marks a JOIN marks b ON a.student_id = b.student_id AND a.subject_id < b.subject_id
GROUP BY ALL HAVING count(*) >= 10
"""


def subject_correlations(
    spark: SparkSession, data_dir: str, min_students: int = 10
) -> DataFrame:
    """Compute the correlation of final marks for each subject pair among students who took both."""
    return subjects.compute_subject_correlations(
        read_grades(spark, data_dir), min_students
    )


FREQUENT_FAILURE_SETS_SQL = f"""
WITH failures AS (
    SELECT *, count(DISTINCT student_id) OVER () AS n, count(*) OVER (PARTITION BY subject_id) / n AS share
    FROM (SELECT DISTINCT student_id, subject_id FROM {KEYED_GRADES_SQL}
          WHERE outcome_key = 'FAILED' AND student_id <> 0 AND subject_id <> 0)
), pairs AS (
    SELECT a.student_id, a.n, a.subject_id AS subject_a, b.subject_id AS subject_b, a.share * b.share AS chance
    FROM failures a JOIN failures b ON a.student_id = b.student_id AND a.subject_id < b.subject_id
), failed_sets AS (
    SELECT n, subject_a, subject_b, NULL::BIGINT AS subject_c, chance FROM pairs
    UNION ALL
    SELECT n, subject_a, subject_b, subject_id, chance * share
    FROM pairs JOIN failures USING (student_id, n) WHERE subject_b < subject_id
)
SELECT subject_a, subject_b, subject_c, count(*) AS students, count(*) / max(n) / max(chance) AS lift
FROM failed_sets GROUP BY ALL HAVING count(*) >= 3 AND count(*) * 500 >= max(n)
"""


def frequent_failure_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets (pairs and triples) of subjects failed by the same students."""
    return subjects.find_frequent_failure_sets(read_grades(spark, data_dir))


def approx_student_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per subject, course and year, and use them to estimate distinct students for every subtotal."""
    sketches = publish_and_read(
        summaries.student_sketches(read_grades(spark, data_dir)), "student_sketches"
    )
    return summaries.estimate_distinct_students(sketches)


MARK_QUANTILES_SQL = """
SELECT mark_name, subject_id, len(sorted) AS marks,
       sorted[(10 * marks + 99) // 100] AS p10, sorted[(50 * marks + 99) // 100] AS p50,
       sorted[(90 * marks + 99) // 100] AS p90, sorted[(99 * marks + 99) // 100] AS p99
FROM (SELECT mark_name, subject_id, list_sort(list(mark)) AS sorted
      FROM grades UNPIVOT (mark FOR mark_name IN (term1_avg, final_avg)) GROUP BY mark_name, ROLLUP (subject_id))
"""


def approx_mark_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mark quantiles (p10, p50, p90 and p99) per subject and for the whole school."""
    return summaries.compute_mark_quantiles(read_grades(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of grade rows, stratified by course and year, to audit against source records."""
    audit_columns = [
        "row_id",
        "course_id",
        "year",
        "student_id",
        "subject_id",
        "term1_avg",
        "final_avg",
    ]
    return summaries.stratified_sample(
        read_grades(spark, data_dir).select(audit_columns), one_in, seed
    )
