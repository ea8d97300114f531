"""Individual load and ranking steps, exposed as standalone queries for tracing how a result is derived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.functions import merit
from laurel.functions.text import series
from laurel.operators import cleaning, ranking
from laurel.operators.ordering import with_row_id
from laurel.queries.ranking import (
    FULL_RANKING_SQL,
    KEYED_GRADES_SQL,
    RANKING_KEY_SQL,
    ROWS_WITH_HOURS_SQL,
)
from laurel.queries.sheets import number_sql, read_lines
from laurel.rules import DEFAULT_RULES
from laurel.schema import MARK_COLUMNS, RANKING_KEY
from laurel.scratch import stage
from laurel.sources.datasets import read_grades

GRADES_SCAN_SQL = "SELECT * FROM grades"


def grades_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored grade rows."""
    return read_grades(spark, data_dir)


COERCE_NUMERIC_SQL = f"""
SELECT load_id, line_no, {", ".join(f"{number_sql(name)} AS {name}" for name in cleaning.NUMERIC_COLUMNS)}
FROM sheet_rows
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric cells of each sheet line, returning null for blank or invalid values."""
    return cleaning.coerce_numeric(read_lines(spark, data_dir)).select(
        "load_id", "line_no", *cleaning.NUMERIC_COLUMNS
    )


FILL_DEFAULTS_SQL = f"""
SELECT * REPLACE ({", ".join(f"coalesce({mark}, 0) AS {mark}" for mark in MARK_COLUMNS)}, coalesce(outcome, '') AS outcome)
FROM grades
"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the stored grade rows with the loader's defaults."""
    return cleaning.fill_defaults(read_grades(spark, data_dir))


SURROGATE_KEY_SQL = "SELECT load_id, line_no, row_number() OVER (ORDER BY load_id, line_no) AS row_id FROM sheet_rows"


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to sheet lines, starting at 1 and ordered by load and line number."""
    return with_row_id(
        read_lines(spark, data_dir).select("load_id", "line_no"), ["load_id", "line_no"]
    )


GRADES_PROJECTION_SQL = f"SELECT row_id, {RANKING_KEY_SQL}, subject_id, credit_hours, term1_avg, final_avg FROM grades"


def grades_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the grade columns used by the ranking."""
    return read_grades(spark, data_dir).select("row_id", *ranking.RANKING_INPUT_COLUMNS)


ELIGIBLE_SUBJECTS_SQL = (
    f"SELECT row_id, semester, subject_id FROM {KEYED_GRADES_SQL} WHERE eligible"
)


def eligible_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to grade rows whose subject is eligible for ranking in their semester."""
    return (
        read_grades(spark, data_dir)
        .where(merit.is_eligible(DEFAULT_RULES))
        .select("row_id", "semester", "subject_id")
    )


TERM_GRADE_SQL = f"SELECT row_id, semester, mark FROM {KEYED_GRADES_SQL}"


def term_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mark that applies to each grade row's semester."""
    return read_grades(spark, data_dir).select(
        "row_id", "semester", merit.term_mark().alias("mark")
    )


CLASS_SERIES_SQL = "SELECT row_id, class_code, upper(rtrim(left(class_code, 1), ' ')) AS series FROM grades"


def class_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the series (year of study) from each grade row's class code."""
    return read_grades(spark, data_dir).select(
        "row_id", "class_code", series().alias("series")
    )


SEMESTER1_HOURS_SQL = f"SELECT row_id, semester1_hours FROM {ROWS_WITH_HOURS_SQL}"


def semester1_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semester-1 credit hours of each eligible row's enrolment, or null if there are none."""
    return ranking.with_enrolment_hours(read_grades(spark, data_dir)).select(
        "row_id", "semester1_hours"
    )


SEMESTER2_HOURS_SQL = f"SELECT row_id, semester2_hours FROM {ROWS_WITH_HOURS_SQL}"


def semester2_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the semester-2 credit hours of each eligible row's enrolment, or null if there are none."""
    return ranking.with_enrolment_hours(read_grades(spark, data_dir)).select(
        "row_id", "semester2_hours"
    )


HOURS_FALLBACK_SQL = f"SELECT row_id, divisor, semester1_hours IS NULL AS fell_back FROM {ROWS_WITH_HOURS_SQL}"


def hours_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible row's divisor and whether it fell back to semester-2 hours."""
    grades_with_hours = ranking.with_enrolment_hours(read_grades(spark, data_dir))
    return grades_with_hours.select(
        "row_id", "divisor", F.isnull("semester1_hours").alias("fell_back")
    )


MERIT_AVERAGE_SQL = f"SELECT {RANKING_KEY_SQL}, merit_avg FROM {FULL_RANKING_SQL}"


def merit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit-hour-weighted average per student, term, class and course."""
    return ranking.compute_merit_averages(read_grades(spark, data_dir)).select(
        *RANKING_KEY, "merit_avg"
    )


SUBJECT_COUNT_SQL = f"SELECT {RANKING_KEY_SQL}, subject_count FROM {FULL_RANKING_SQL}"


def subject_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible grade rows included in each average."""
    return ranking.compute_merit_averages(read_grades(spark, data_dir)).select(
        *RANKING_KEY, "subject_count"
    )


ROUNDED_SCORES_SQL = (
    f"SELECT {RANKING_KEY_SQL}, merit_avg, plain_score FROM {FULL_RANKING_SQL}"
)


def rounded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each average on the mark scale and the 0-10 scale, before any score is raised to the pass mark."""
    term_totals = ranking.compute_term_totals(
        ranking.aggregate_marks(
            ranking.select_eligible_marks(read_grades(spark, data_dir))
        )
    )
    return ranking.with_averages(term_totals).select(
        *RANKING_KEY, "merit_avg", "plain_score"
    )


ACCESS_SCORE_SQL = f"SELECT {RANKING_KEY_SQL}, access_score FROM {FULL_RANKING_SQL}"


def access_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the access score for each average, raising borderline scores to the pass mark."""
    return ranking.compute_merit_averages(read_grades(spark, data_dir)).select(
        *RANKING_KEY, "access_score"
    )


COHORT_RANK_SQL = (
    f"SELECT {RANKING_KEY_SQL}, series, merit_rank FROM {FULL_RANKING_SQL}"
)


def cohort_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dense rank of each average within its course and series."""
    averages = stage(ranking.compute_merit_averages(read_grades(spark, data_dir)))
    return ranking.rank_averages(averages).select(*RANKING_KEY, "series", "merit_rank")


TIE_COUNT_SQL = (
    f"SELECT DISTINCT course_id, series, merit_rank, tied_rows FROM {FULL_RANKING_SQL}"
)


def tie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows tied at each rank per course and series."""
    award_levels = ranking.compute_award_levels(
        ranking.compute_merit_averages(read_grades(spark, data_dir))
    )
    return award_levels.select("course_id", "series", "merit_rank", "tied_rows")


SCHOLARSHIP_SPLIT_SQL = f"""
SELECT DISTINCT course_id, series, merit_avg, tied_rows, merit_rank, scholarship_pct
FROM {FULL_RANKING_SQL} WHERE merit_rank <= 3
"""


def scholarship_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scholarship-winning ranks per course and series, with the percentage awarded to each row."""
    return ranking.compute_award_levels(
        ranking.compute_merit_averages(read_grades(spark, data_dir))
    ).dropna(subset="scholarship_pct")
