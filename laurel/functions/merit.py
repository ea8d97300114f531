"""Column expressions for the merit ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laurel.functions.exact import MILLION, rounded_ratio, small_rounded_ratio
from laurel.rules import MeritRules

ZERO_HOURS_ERROR = "Marks cannot be averaged over zero credit hours"


def is_eligible(rules: MeritRules) -> Column:
    """Return whether a grade row counts towards the ranking."""
    semester = F.col("semester")
    subject = F.col("subject_id")
    eligible_semester1 = (semester == 1) & ~subject.isin(list(rules.excluded_semester1))
    eligible_semester2 = (semester == 2) & ~subject.isin(list(rules.excluded_semester2))
    return eligible_semester1 | eligible_semester2


def term_mark() -> Column:
    """Return the mark used for ranking: the first-term average in semester 1, the final average in semester 2."""
    semester = F.col("semester")
    return F.when(semester == 1, F.col("term1_avg")).when(
        semester == 2, F.col("final_avg")
    )


def is_usable(mark: str) -> Column:
    """Return whether a mark is valid: not null, not a blank loaded as 0, and on the 0-100 scale."""
    return (F.col(mark) > 0) & (F.col(mark) <= 100)


def usable(mark: str) -> Column:
    """Return the mark if it passes `is_usable`, otherwise null."""
    return F.when(is_usable(mark), F.col(mark))


def clamp_mark(estimate: Column) -> Column:
    """Clamp ``estimate`` to the range [0, 100]."""
    return F.greatest(F.least(estimate, F.lit(100.0)), F.lit(0.0))


def semester_hours(semester: int, hours_col: str) -> Column:
    """Sum ``hours_col`` over one semester's rows, returning null if there are none."""
    return F.sum(F.when(F.col("semester") == semester, F.col(hours_col)))


def checked_divisor(divisor: Column, has_marks: Column) -> Column:
    """Return ``divisor``, or raise an error identifying the enrolment if marks would be divided by zero."""
    message = F.format_string(
        f"{ZERO_HOURS_ERROR}: student %d, course %d, year %d, class '%s'",
        "student_id",
        "course_id",
        "year",
        "class_code",
    )
    return F.when((divisor == 0) & has_marks, F.raise_error(message)).otherwise(divisor)


def merit_average(points: Column, excess: Column, divisor: Column) -> Column:
    """Compute the hour-weighted average to three decimals from the two components of the weighted sum of marks."""
    return rounded_ratio(points, divisor, 3, excess)


def plain_score(points: Column, excess: Column, divisor: Column) -> Column:
    """Convert the unrounded average to the 0-10 scale and round it to two decimals."""
    return rounded_ratio(points, divisor * 10, 2, excess)


def is_raised(
    score: Column, raise_from: Column | float | None, pass_mark: Column | float
) -> Column:
    """Return whether a failing score is close enough to the pass mark to be raised to it."""
    return (score >= F.lit(raise_from).cast("double")) & (score < pass_mark)


def access_score(
    score: Column, raise_from: Column | float | None, pass_mark: Column | float
) -> Column:
    """Return the plain score, raised to the pass mark if it qualifies under `is_raised`."""
    return F.when(is_raised(score, raise_from, pass_mark), pass_mark).otherwise(score)


def pools_in_millionths(rules: MeritRules) -> list[int]:
    """Convert the scholarship pools to integer millionths, as expected by `scholarship_share`."""
    return [round(pool * MILLION) for pool in rules.pools]


def scholarship_share(
    pools: Column | list[int], rank: Column, tie_count: Column
) -> Column:
    """Split the pool for ``rank`` equally among tied rows, to two decimals. Returns null if the rank has no pool."""
    return small_rounded_ratio(
        F.try_element_at(F.lit(pools).cast("array<bigint>"), rank), tie_count, 2
    )
