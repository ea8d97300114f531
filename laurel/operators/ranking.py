"""The merit ranking: hour-weighted averages, ranks per cohort, scholarship shares and access scores.

Grades are scanned once and pre-aggregated before the first shuffle; every later step works on about one row
per student and term. Functions that take ``by`` use it as extra grouping columns, so that several variants of
the ranking can be computed in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions import merit
from laurel.functions.exact import weighted_excess, weighted_millionths
from laurel.functions.text import normalize_text, normalize_key_columns, series
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import dense_rank_distinct_values, with_row_id
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import ENROLMENT_KEY, RANKING_COLUMNS, RANKING_KEY, TERM_KEY
from laurel.scratch import stage

RANKING_INPUT_COLUMNS = [
    *RANKING_KEY,
    "subject_id",
    "credit_hours",
    "term1_avg",
    "final_avg",
]
AVERAGE_COLUMNS = [*RANKING_KEY, "subject_count", "merit_avg", "access_score"]
NORMALIZED_ENROLMENT_KEY = ["student_id", "course_id", "year", "class_key"]


def select_eligible_marks(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to eligible grade rows and add the ``mark`` used for ranking."""
    return grades.where(merit.is_eligible(rules)).withColumn("mark", merit.term_mark())


def with_class_key(df: DataFrame) -> DataFrame:
    """Add the normalized ``class_key`` used in `NORMALIZED_ENROLMENT_KEY`, keeping the original class code."""
    return df.withColumn("class_key", normalize_text("class_code"))


def aggregate_marks(
    marks: DataFrame,
    key: Sequence[Column | str] = tuple(RANKING_KEY),
    summed: Sequence[str] = (),
) -> DataFrame:
    """Sum ``points`` (hours times marks, in millionths), ``hours``, ``subject_count`` and ``summed`` per ``key``.

    Marks that are too large for ``points`` go to ``excess``. Totals of disjoint sets of rows are additive.
    The default key leaves text unnormalized, so this pass over all grades remains a hash aggregate;
    `compute_term_totals` merges the spelling variants.
    """
    return marks.groupBy(*key).agg(
        F.sum(weighted_millionths(F.col("mark"), F.col("credit_hours"))).alias(
            "points"
        ),
        F.sum(weighted_excess(F.col("mark"), F.col("credit_hours"))).alias("excess"),
        F.sum("credit_hours").alias("hours"),
        F.count("*").alias("subject_count"),
        *[F.sum(name).alias(name) for name in summed],
    )


def merge_spelling_variants(
    totals: DataFrame, by: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Merge `aggregate_marks` output into one row per normalized ranking key, keeping the spelling that sorts first."""
    return (
        with_class_key(totals)
        .groupBy(
            *NORMALIZED_ENROLMENT_KEY,
            *by,
            "semester",
            normalize_text("student_name").alias("name_key"),
        )
        .agg(
            F.min("student_name").alias("student_name"),
            F.min("class_code").alias("class_code"),
            F.sum("subject_count").cast("int").alias("subject_count"),
            *[
                F.sum(name).alias(name)
                for name in ("points", "excess", "hours", *summed)
            ],
        )
        .drop("name_key")
    )


def compute_term_totals(
    totals: DataFrame, by: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Stage the output of `merge_spelling_variants` and add two divisor columns.

    ``own_hours`` are the enrolment's hours in the row's own semester. ``enrolment_hours`` are its
    semester-1 hours or, if it has no such rows, its semester-2 hours. They are aggregated and joined back
    to handle skew, because blank ids can put any number of names under one enrolment.
    """
    term_totals = stage(merge_spelling_variants(totals, by, summed))
    enrolment_key = [*NORMALIZED_ENROLMENT_KEY, *by]
    hours = term_totals.groupBy(enrolment_key).agg(
        *[
            merit.semester_hours(semester, "hours").alias(f"hours{semester}")
            for semester in (1, 2)
        ]
    )
    return join_group_aggregates(term_totals, hours, enrolment_key).select(
        *term_totals.columns,
        F.when(F.col("semester") == 1, F.col("hours1"))
        .otherwise(F.col("hours2"))
        .alias("own_hours"),
        F.coalesce("hours1", "hours2").alias("enrolment_hours"),
    )


def divisor_hours(rules: MeritRules) -> Column:
    """Return the `compute_term_totals` column to use as the divisor under ``rules``."""
    return F.col("own_hours" if rules.own_semester else "enrolment_hours")


def with_averages(
    term_totals: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``divisor``, ``merit_avg``, unadjusted ``plain_score`` and ``access_score`` to `compute_term_totals` rows."""
    divisor = divisor_hours(rules)
    if rules.fail_on_zero_hours:
        divisor = merit.checked_divisor(divisor, F.col("points").isNotNull())
    return _with_scores(term_totals.withColumn("divisor", divisor), rules)


def _with_scores(term_totals: DataFrame, rules: MeritRules) -> DataFrame:
    score_inputs = F.col("points"), F.col("excess"), F.col("divisor")
    scored = term_totals.withColumns(
        {
            "merit_avg": merit.merit_average(*score_inputs),
            "plain_score": merit.plain_score(*score_inputs),
        }
    )
    return scored.withColumn(
        "access_score",
        merit.access_score(F.col("plain_score"), rules.raise_from, rules.pass_mark),
    )


def compute_merit_averages(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return one unranked row per student, term, class and course with its average and access score."""
    term_totals = compute_term_totals(
        aggregate_marks(select_eligible_marks(grades, rules))
    )
    return with_averages(term_totals, rules).select(AVERAGE_COLUMNS)


def compute_award_levels(
    averages: DataFrame, rules: MeritRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cohort and distinct average, with ``merit_rank``, ``tied_rows`` and ``scholarship_pct``."""
    levels = dense_rank_distinct_values(
        averages.withColumn("series", series()),
        [*by, *rules.cohort],
        "merit_avg",
        "merit_rank",
    )
    share = merit.scholarship_share(
        merit.pools_in_millionths(rules), F.col("merit_rank"), F.col("tied_rows")
    )
    return levels.withColumn("scholarship_pct", share)


def rank_averages(
    averages: DataFrame, rules: MeritRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``series`` and the columns of `compute_award_levels`. Reads ``averages`` twice, so stage it first.

    Only distinct averages are ranked and the rows are joined to them, so no task holds a whole cohort.
    """
    join_keys = ["merit_avg", *rules.cohort, *by]
    return join_group_aggregates(
        averages.withColumn("series", series()),
        compute_award_levels(averages, rules, by),
        join_keys,
    )


def merit_ranking(grades: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Compute the full ranking of ``grades``: averages, dense ranks, scholarship shares and access scores."""
    return rank_averages(stage(compute_merit_averages(grades, rules)), rules).select(
        RANKING_COLUMNS
    )


def merit_ranking_with_row_id(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `merit_ranking` in its stored schema, with a consecutive ``row_id`` starting at 1."""
    return rank_averages(
        with_row_id(compute_merit_averages(grades, rules)), rules
    ).select("row_id", *RANKING_COLUMNS)


def compute_term_averages(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each student's average over that term's hours, ignoring student name; null without marks or hours."""
    totals = aggregate_marks(
        select_eligible_marks(grades, rules), normalize_key_columns(TERM_KEY)
    ).withColumnRenamed("hours", "divisor")
    return _with_scores(totals, rules).select(
        *TERM_KEY,
        F.col("subject_count").cast("int"),
        F.col("divisor").alias("total_hours"),
        "merit_avg",
        "access_score",
    )


def compute_term_ranking(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Rank `compute_term_averages` output within each year and semester, independently of other terms."""
    return rank_averages(
        stage(compute_term_averages(grades, rules)), replace(rules, per_term=True)
    ).select(
        *TERM_KEY,
        "subject_count",
        "total_hours",
        "merit_avg",
        "merit_rank",
        "scholarship_pct",
        "access_score",
    )


def enrolment_hours(grades: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Return each enrolment's eligible hours per semester, its divisor, and whether a zero divisor blocks ranking."""
    semester1_hours, semester2_hours = (
        merit.semester_hours(semester, "credit_hours") for semester in (1, 2)
    )
    divisor = F.coalesce(semester1_hours, semester2_hours)
    return (
        select_eligible_marks(grades, rules)
        .groupBy(*normalize_key_columns(ENROLMENT_KEY))
        .agg(
            semester1_hours.alias("semester1_hours"),
            semester2_hours.alias("semester2_hours"),
            divisor.alias("divisor"),
            ((divisor == 0) & (F.count("mark") > 0)).alias("blocks_ranking"),
        )
    )


def with_enrolment_hours(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Join the eligible grade rows to their `enrolment_hours`."""
    hours = enrolment_hours(grades, rules).withColumnRenamed("class_code", "class_key")
    return join_group_aggregates(
        with_class_key(select_eligible_marks(grades, rules)),
        hours,
        NORMALIZED_ENROLMENT_KEY,
    )


def contributions(grades: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Compute each eligible grade row's contribution to its student's unrounded average."""
    mark, divisor = F.col("mark"), F.col("divisor")
    enriched = with_enrolment_hours(grades, rules)
    if rules.own_semester:
        enriched = enriched.withColumn(
            "divisor",
            F.when(F.col("semester") == 2, F.col("semester2_hours")).otherwise(divisor),
        )
    if rules.fail_on_zero_hours:
        divisor = merit.checked_divisor(divisor, mark.isNotNull())
    contribution = F.try_divide(F.col("credit_hours") * mark, divisor).alias(
        "contribution"
    )
    return enriched.select(
        "row_id",
        *RANKING_KEY,
        "subject_id",
        "credit_hours",
        "mark",
        "divisor",
        contribution,
    )
