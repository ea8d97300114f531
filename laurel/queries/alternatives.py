"""Alternative rankings and what-if analyses of the merit rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laurel.analytics import standings, what_if
from laurel.queries.awards import TOTAL_PCT_SQL
from laurel.queries.ranking import (
    FOLDED_TERM_KEY_SQL,
    FULL_RANKING_SQL,
    KEYED_GRADES_SQL,
    RANKING_KEY_SQL,
    TERM_KEY_SQL,
    TERM_RANKING_SQL,
    full_ranking_sql,
    rounded_sql,
)
from laurel.sources.datasets import read_dataset, read_grades

OVERALL_STANDING_SQL = f"""
SELECT {TERM_KEY_SQL}, merit_avg,
       rank() OVER (peers ORDER BY merit_avg DESC) AS standing, count(*) OVER peers AS peer_count,
       100 * count(*) OVER (peers ORDER BY merit_avg) / peer_count AS percentile,
       (1 + 10 * (standing - 1) // peer_count)::INT AS decile
FROM ({TERM_RANKING_SQL}) WHERE merit_avg IS NOT NULL WINDOW peers AS (PARTITION BY year, semester)
"""


def overall_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's rank and percentile per term across all courses, for honour rolls."""
    return standings.compute_overall_standing(read_grades(spark, data_dir))


STANDARDIZED_RANKING_SQL = f"""
WITH standardized AS (
    SELECT *, CASE WHEN min(mark) OVER marked = max(mark) OVER marked THEN 50
                   ELSE 50 + 10 * (mark - avg(mark) OVER marked) / stddev_pop(mark) OVER marked END AS standard_mark
    FROM {KEYED_GRADES_SQL} WHERE eligible AND mark IS NOT NULL AND credit_hours > 0
    WINDOW marked AS (PARTITION BY course_id, year, semester, class_key, subject_id)
)
SELECT *, (dense_rank() OVER (PARTITION BY course_id, year, semester, rtrim(left(class_code, 1), ' ')
                              ORDER BY round(standard_avg, 3) DESC))::INT AS standard_rank
FROM (SELECT {FOLDED_TERM_KEY_SQL}, count(*)::INT AS subject_count,
             sum(standard_mark * credit_hours) / sum(credit_hours) AS standard_avg
      FROM standardized GROUP BY ALL)
"""


def standardized_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students on marks standardized within class and subject, to control for lenient marking."""
    return standings.compute_standardized_ranking(read_grades(spark, data_dir))


DIVISOR_IMPACT_SQL = f"""
SELECT {RANKING_KEY_SQL}, ruling.merit_avg, ruling.merit_rank, ruling.scholarship_pct, ruling.access_score,
       own.merit_avg AS own_avg, own.merit_rank AS own_rank,
       own.scholarship_pct AS own_pct, own.access_score AS own_score
FROM {FULL_RANKING_SQL} ruling JOIN {full_ranking_sql(own_semester=True)} own USING ({RANKING_KEY_SQL})
WHERE ruling.merit_avg IS DISTINCT FROM own_avg OR ruling.scholarship_pct IS DISTINCT FROM own_pct
   OR ruling.access_score IS DISTINCT FROM own_score
"""


def divisor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students whose results are affected by dividing semester-2 marks by semester-1 credit hours."""
    return what_if.compute_divisor_impact(read_grades(spark, data_dir))


RULE_SET_COMPARISON_SQL = f"""
WITH exclusions AS (
    SELECT rule_set_id, unnest([1, 2]) AS semester, unnest([excluded_semester1, excluded_semester2]) AS excluded
    FROM rule_sets
), terms AS (
    SELECT rule_set_id, student_id, name_key, year, semester, class_key, course_id,
           sum(credit_hours) AS hours, sum(credit_hours * millionths) AS points
    FROM {KEYED_GRADES_SQL} JOIN exclusions USING (semester) WHERE NOT list_contains(excluded, subject_id) GROUP BY ALL
), divided AS (
    SELECT *, CASE WHEN own_semester AND semester = 2 THEN sum(hours) FILTER (semester = 2) OVER enrolment
                   ELSE coalesce(sum(hours) FILTER (semester = 1) OVER enrolment, sum(hours) OVER enrolment)
              END AS divisor
    FROM terms JOIN rule_sets USING (rule_set_id)
    WINDOW enrolment AS (PARTITION BY rule_set_id, student_id, course_id, year, class_key)
), averaged AS (
    SELECT *, {rounded_sql("points", "divisor", 3)} AS average, {rounded_sql("points", "divisor * 10", 2)} AS score,
           coalesce(score >= raise_from AND score < pass_mark, false) AS is_raised,
           (rule_set_id, course_id, rtrim(left(class_key, 1), ' '), per_term::INT * year, per_term::INT * semester)
               AS cohort
    FROM divided
), ranked AS (
    SELECT *, round(pools[dense_rank() OVER (PARTITION BY cohort ORDER BY average DESC NULLS LAST)] * 1e6) AS pool,
           count(*) OVER (PARTITION BY cohort, average) AS tied_rows
    FROM averaged
)
SELECT rule_set_id, course_id, count(*) AS ranked_rows, count(scholarship_pct) AS awards, {TOTAL_PCT_SQL} AS total_pct,
       count(*) FILTER (score >= pass_mark OR is_raised) AS approved,
       count(*) FILTER (score < pass_mark AND NOT is_raised) AS denied, count(*) FILTER (is_raised) AS raised
FROM (SELECT *, {rounded_sql("pool::HUGEINT", "tied_rows", 2)} AS scholarship_pct FROM ranked) GROUP BY ALL
"""


def rule_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scholarship totals and access approvals per course under several sets of merit rules."""
    return what_if.compare_rule_sets(
        read_grades(spark, data_dir), read_dataset(spark, data_dir, "rule_sets")
    )


SUBJECT_EXCLUSION_IMPACT_SQL = f"""
WITH subjects_taken AS (
    SELECT {FOLDED_TERM_KEY_SQL}, subject_id, sum(credit_hours) AS hours, sum(credit_hours * millionths) AS points
    FROM {KEYED_GRADES_SQL} WHERE eligible GROUP BY ALL
), remainders AS (
    SELECT *, sum(hours) OVER the_others AS rest_hours, sum(points) OVER the_others AS rest_points
    FROM subjects_taken
    WINDOW the_others AS (
        PARTITION BY {TERM_KEY_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), compared AS (
    SELECT *, coalesce(access_score >= 8, false) AS with_it,
           coalesce({rounded_sql("rest_points", "rest_hours * 10", 2)} >= 7.75, false) AS without_it
    FROM remainders JOIN ({TERM_RANKING_SQL}) USING ({TERM_KEY_SQL})
)
SELECT course_id, semester, subject_id, count(*) AS terms,
       count(*) FILTER (without_it AND NOT with_it) AS gain_access,
       count(*) FILTER (with_it AND NOT without_it) AS lose_access,
       round(max(abs({rounded_sql("rest_points", "rest_hours", 3)} - merit_avg)), 3) AS largest_shift
FROM compared GROUP BY ALL
"""


def subject_exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each subject, count the access decisions that would change if it were excluded."""
    return what_if.compute_subject_exclusion_impact(read_grades(spark, data_dir))


MARKS_NEEDED_SQL = f"""
WITH unfinished AS (
    SELECT student_id, name_key, year, semester, class_key, course_id, sum(credit_hours)::BIGINT AS open_hours
    FROM {KEYED_GRADES_SQL} WHERE eligible AND coalesce(mark, 0) = 0 AND outcome_key = 'ENROLLED' GROUP BY ALL
), ranking AS (
    SELECT *, coalesce(points, 0) / 1e6 AS earned,
           max(merit_avg) FILTER (merit_rank = 3) OVER (PARTITION BY course_id, series) AS third_avg
    FROM {FULL_RANKING_SQL}
)
SELECT {RANKING_KEY_SQL}, merit_avg, open_hours,
       CASE WHEN access_score >= 8 THEN 0 ELSE (77.45::DOUBLE * divisor - earned) / open_hours END AS for_access,
       CASE WHEN merit_rank <= 3 THEN 0
            ELSE greatest(((third_avg - 0.0005) * divisor - earned) / open_hours, 0) END AS for_award
FROM ranking JOIN unfinished USING (student_id, name_key, year, semester, class_key, course_id)
WHERE open_hours > 0 AND divisor > 0
"""


def marks_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marks students need in ungraded subjects to qualify for platform access and for a scholarship."""
    return what_if.compute_required_marks(read_grades(spark, data_dir))
