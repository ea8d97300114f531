"""Student metrics over time: platform access, progress and retention.

Rows are aggregated to one per student and term before any window function, so window partitions are bounded
by the number of terms. ``averages`` is the output of `compute_merit_averages` or a stored ranking; rank
columns are not required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.operators.ranking import select_eligible_marks
from laurel.rules import DEFAULT_RULES, MeritRules


def _filter_valid_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a blank student ID or year (stored as 0)."""
    return df.where((F.col("student_id") != 0) & (F.col("year") != 0))


def _get_best_term_scores(averages: DataFrame, rules: MeritRules) -> DataFrame:
    """Return each student's highest access score per term, across courses, classes and spelling variants."""
    best_score = F.max("access_score")
    approved = F.coalesce(best_score >= rules.pass_mark, F.lit(False))
    by_student_term = _filter_valid_keys(averages).groupBy(
        "student_id", "year", "semester"
    )
    return by_student_term.agg(
        best_score.alias("access_score"), approved.alias("approved")
    )


def access_roster(averages: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Decide whether to keep, grant, revoke or deny each student's access based on their latest two terms."""
    latest_first = Window.partitionBy("student_id").orderBy(
        F.desc("year"), F.desc("semester")
    )
    is_approved = F.col("approved")
    was_approved = F.lead("approved", default=False).over(latest_first)
    decision = (
        F.when(is_approved & was_approved, "keep")
        .when(is_approved, "grant")
        .when(was_approved, "revoke")
        .otherwise("deny")
    )
    return (
        _get_best_term_scores(averages, rules)
        .withColumns(
            {
                "previous_score": F.lead("access_score").over(latest_first),
                "decision": decision,
                "recency": F.row_number().over(latest_first),
            }
        )
        .where(F.col("recency") == 1)
        .drop("approved", "recency")
    )


def compute_access_periods(
    averages: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Group each student's consecutive terms with the same access status into periods. A skipped year ends a period."""
    student_window = Window.partitionBy("student_id").orderBy("year", "semester")
    approved = F.col("approved")
    year = F.col("year").cast("bigint")
    is_same_period = (F.lag(approved).over(student_window) == approved) & (
        year - F.lag(year).over(student_window) <= 1
    )
    first_term = F.min(F.struct("year", "semester"))
    last_term = F.max(F.struct("year", "semester"))
    return (
        _get_best_term_scores(averages, rules)
        .withColumn("starts", ~F.coalesce(is_same_period, F.lit(False)))
        .withColumn("period_no", F.count_if("starts").over(student_window).cast("int"))
        .groupBy("student_id", "period_no", "approved")
        .agg(
            first_term["year"].alias("from_year"),
            first_term["semester"].alias("from_semester"),
            last_term["year"].alias("to_year"),
            last_term["semester"].alias("to_semester"),
            F.count("*").cast("int").alias("terms"),
        )
    )


def compute_student_progress(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Compute current, cumulative and previous-term averages per student, course and term, weighted by credit hours."""
    mark, hours = F.col("mark"), F.col("credit_hours")
    group_cols = ["student_id", "course_id", "year", "semester"]
    enrolment_window = Window.partitionBy("student_id", "course_id").orderBy(
        "year", "semester"
    )
    term_avg = F.col("points") / F.col("term_hours")
    cumulative_hours = F.sum("term_hours").over(enrolment_window)
    return (
        _filter_valid_keys(select_eligible_marks(grades, rules))
        .where(mark.isNotNull() & (hours > 0))
        .groupBy(group_cols)
        .agg(F.sum(hours).alias("term_hours"), F.sum(hours * mark).alias("points"))
        .select(
            *group_cols,
            F.row_number().over(enrolment_window).alias("term_no"),
            "term_hours",
            term_avg.alias("term_avg"),
            cumulative_hours.alias("cumulative_hours"),
            (F.sum("points").over(enrolment_window) / cumulative_hours).alias(
                "cumulative_avg"
            ),
            F.lag(term_avg).over(enrolment_window).alias("previous_avg"),
        )
    )


def compute_intake_retention(
    grades: DataFrame,
    averages: DataFrame,
    follow_up_years: int = 4,
    rules: MeritRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute yearly student retention for each course intake, split by first-year access status."""
    group_cols = ["student_id", "course_id", "year"]
    decisions = averages.select(*group_cols, F.col("access_score") >= rules.pass_mark)
    attendance = (
        _filter_valid_keys(
            grades.select(*group_cols, F.lit(False).alias("approved")).union(decisions)
        )
        .groupBy(group_cols)
        .agg(F.bool_or("approved").alias("approved"))
    )
    enrolment_window = Window.partitionBy("student_id", "course_id").orderBy("year")
    intake_year = F.col("intake_year").cast("bigint")
    counts = F.array(
        *[
            F.count_if(F.col("year") == intake_year + offset)
            for offset in range(follow_up_years + 1)
        ]
    )
    intake_size = F.col("counts")[0]
    return (
        attendance.withColumns(
            {
                "intake_year": F.first("year").over(enrolment_window),
                "approved": F.first("approved").over(enrolment_window),
            }
        )
        .groupBy("course_id", "intake_year", "approved")
        .agg(counts.alias("counts"))
        .select("*", F.posexplode("counts").alias("years_later", "present"))
        .where(intake_year + F.col("years_later") <= grades.agg(F.max("year")).scalar())
        .select(
            "course_id",
            "intake_year",
            "approved",
            "years_later",
            intake_size.alias("intake_size"),
            "present",
            (F.col("present") / intake_size).alias("retention"),
        )
    )
