"""Scholarship and cohort analyses based on the merit ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import allocation, awards
from laurel.operators.ranking import compute_merit_averages, merit_ranking
from laurel.queries.ranking import FULL_RANKING_SQL, KEYED_GRADES_SQL, RANKING_KEY_SQL
from laurel.scratch import stage
from laurel.sources.datasets import read_grades

TOTAL_PCT_SQL = "coalesce(sum(scholarship_pct::DECIMAL(18, 2)), 0)::DOUBLE"

SHARED_SCHOLARSHIPS_SQL = f"""
SELECT course_id, series, merit_rank, tied_rows, merit_avg, scholarship_pct AS share_pct,
       {TOTAL_PCT_SQL} AS paid_pct, list(student_id ORDER BY student_id) AS student_ids
FROM {FULL_RANKING_SQL} WHERE merit_rank <= 3 AND tied_rows > 1 GROUP BY ALL
"""


def shared_scholarships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List scholarships split between tied students, with each share and the total paid."""
    return awards.find_shared_scholarships(merit_ranking(read_grades(spark, data_dir)))


AWARD_AUDIT_SQL = f"""
WITH evidence AS (
    SELECT student_id, name_key, year, semester, class_key, course_id,
           count(*) OVER (PARTITION BY student_id, year, semester, class_key, course_id) > 1 AS split_name,
           count(*) > count(DISTINCT subject_id) AS repeated_subject,
           count(*) FILTER (outcome_key = 'FAILED') > 0 AS failed_subject
    FROM {KEYED_GRADES_SQL} WHERE eligible GROUP BY student_id, name_key, year, semester, class_key, course_id
)
SELECT {RANKING_KEY_SQL}, merit_rank, scholarship_pct, merit_avg IS NULL AS no_marks,
       coalesce(merit_avg < 0 OR merit_avg > 100, false) AS out_of_range,
       student_id = 0 OR year = 0 OR course_id = 0 OR class_code = '' OR class_code LIKE ' %' AS blank_key,
       split_name, repeated_subject, failed_subject
FROM {FULL_RANKING_SQL} JOIN evidence USING (student_id, name_key, year, semester, class_key, course_id)
WHERE scholarship_pct IS NOT NULL
"""


def award_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag scholarships with data quality issues before they are paid."""
    grades = read_grades(spark, data_dir)
    return awards.audit_awards(grades, merit_ranking(grades))


NEAR_MISSES_SQL = f"""
SELECT {RANKING_KEY_SQL}, merit_avg, merit_rank, access_score,
       CASE WHEN scholarship_pct IS NULL
            THEN (third_avg::DECIMAL(18, 3) - merit_avg::DECIMAL(18, 3))::DOUBLE END AS award_gap,
       CASE WHEN access_score < 8 THEN (7.75 - access_score::DECIMAL(18, 2))::DOUBLE END AS access_gap
FROM (SELECT *, max(merit_avg) FILTER (merit_rank = 3) OVER (PARTITION BY course_id, series) AS third_avg
      FROM {FULL_RANKING_SQL})
WHERE award_gap <= 1 OR access_gap <= 0.1
"""


def near_misses(
    spark: SparkSession,
    data_dir: str,
    award_margin: float = 1.0,
    access_margin: float = 0.1,
) -> DataFrame:
    """List students who narrowly miss a scholarship or platform access, with the gap to the cutoff."""
    return awards.find_near_misses(
        merit_ranking(read_grades(spark, data_dir)), award_margin, access_margin
    )


COHORT_STATISTICS_SQL = f"""
SELECT course_id, series, count(*) AS ranked_rows, count(DISTINCT student_id) AS students,
       avg(merit_avg) AS mean_avg, stddev_pop(merit_avg) AS stddev_avg, median(merit_avg) AS median_avg,
       max(merit_avg) FILTER (merit_rank = 1) AS first_avg, max(merit_avg) FILTER (merit_rank = 2) AS second_avg,
       max(merit_avg) FILTER (merit_rank = 3) AS third_avg,
       count(*) FILTER (access_score >= 8) / count(*) AS approved_share
FROM {FULL_RANKING_SQL} GROUP BY ALL
"""


def cohort_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cohort's size, distribution of averages and top three averages."""
    return awards.compute_cohort_statistics(
        stage(compute_merit_averages(read_grades(spark, data_dir)))
    )


AWARD_ROLLUP_SQL = f"""
SELECT course_id, series, year, count(*) AS ranked_rows, count(scholarship_pct) AS awards,
       count(DISTINCT student_id) FILTER (scholarship_pct IS NOT NULL) AS awarded_students,
       {TOTAL_PCT_SQL} AS total_pct, count(*) FILTER (access_score >= 8) AS approved,
       count(*) FILTER (access_score < 8) AS denied, count(*) - count(access_score) AS unscored
FROM {FULL_RANKING_SQL} GROUP BY CUBE (course_id, series, year) HAVING count(*) > 0
"""


def award_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scholarships and access decisions by course, series and year, with all subtotals."""
    return awards.build_award_rollup(merit_ranking(read_grades(spark, data_dir)))


REPEAT_WINNERS_SQL = f"""
SELECT student_id, count(*) AS awards, count(*) FILTER (merit_rank = 1) AS first_places,
       count(DISTINCT (course_id, series)) AS cohorts, {TOTAL_PCT_SQL} AS total_pct,
       first(year ORDER BY year_pct DESC, year) AS top_year, max(year_pct)::DOUBLE AS top_year_pct
FROM (SELECT *, sum(scholarship_pct::DECIMAL(18, 2)) OVER (PARTITION BY student_id, year) AS year_pct
      FROM {FULL_RANKING_SQL} WHERE scholarship_pct IS NOT NULL AND student_id <> 0)
GROUP BY student_id HAVING count(*) > 1
"""


def repeat_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students with multiple scholarships and the total awarded to each."""
    return awards.find_repeat_winners(merit_ranking(read_grades(spark, data_dir)))


def single_award_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate at most one scholarship per student, reassigning vacated awards to the next-ranked students."""
    return allocation.allocate_single_awards(
        merit_ranking(read_grades(spark, data_dir))
    )
