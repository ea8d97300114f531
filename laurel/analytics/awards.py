"""Award reports, audits and cohort statistics for a computed or stored merit ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.exact import sum_of_shares
from laurel.functions.text import normalize_text, has_outcome, series
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import dense_rank_distinct_values
from laurel.operators.ranking import (
    NORMALIZED_ENROLMENT_KEY,
    select_eligible_marks,
    with_class_key,
)
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import RANKING_KEY
from laurel.scratch import stage


def get_scholarship_winners(ranking: DataFrame) -> DataFrame:
    """Return the ranking rows that have a scholarship, with a ``series`` column added."""
    return ranking.where(F.col("scholarship_pct").isNotNull()).withColumn(
        "series", series()
    )


def find_shared_scholarships(
    ranking: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return scholarships split among tied rows, with the individual share, total paid and student ids."""
    return (
        get_scholarship_winners(ranking)
        .groupBy(*rules.cohort, "merit_rank")
        .agg(
            F.count("*").alias("tied_rows"),
            F.max("merit_avg").alias("merit_avg"),
            F.max("scholarship_pct").alias("share_pct"),
            sum_of_shares(F.col("scholarship_pct")).cast("double").alias("paid_pct"),
            F.sort_array(F.collect_list("student_id")).alias("student_ids"),
        )
        .where(F.col("tied_rows") > 1)
    )


def audit_awards(
    grades: DataFrame, ranking: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return every scholarship in ``ranking`` with data quality flags for its underlying ``grades``."""
    term_key = [*NORMALIZED_ENROLMENT_KEY, "semester"]
    ranking_key = [*NORMALIZED_ENROLMENT_KEY, "semester", "name_key"]
    awarded = stage(
        with_class_key(get_scholarship_winners(ranking)).withColumn(
            "name_key", normalize_text("student_name")
        )
    )
    subject_flags = stage(
        join_group_aggregates(
            with_class_key(select_eligible_marks(grades, rules)),
            awarded,
            term_key,
            "left_semi",
        )
        .groupBy(
            *term_key, normalize_text("student_name").alias("name_key"), "subject_id"
        )
        .agg(
            (F.count("*") > 1).alias("repeated"),
            F.bool_or(has_outcome("failed")).alias("failed"),
        )
        .groupBy(ranking_key)
        .agg(
            F.bool_or("repeated").alias("repeated_subject"),
            F.bool_or("failed").alias("failed_subject"),
        )
    )
    name_flags = subject_flags.groupBy(term_key).agg(
        (F.count("*") > 1).alias("split_name")
    )
    average = F.col("merit_avg")
    has_blank_key = F.lit(0).isin(
        F.col("student_id"), F.col("year"), F.col("course_id")
    ) | (F.col("series") == "")
    return join_group_aggregates(
        awarded.join(subject_flags, ranking_key), name_flags, term_key
    ).select(
        *RANKING_KEY,
        "merit_rank",
        "scholarship_pct",
        average.isNull().alias("no_marks"),
        (average.isNotNull() & ~average.between(0, 100)).alias("out_of_range"),
        has_blank_key.alias("blank_key"),
        "split_name",
        "repeated_subject",
        "failed_subject",
    )


def find_near_misses(
    ranking: DataFrame,
    award_margin: float = 1.0,
    access_margin: float = 0.1,
    rules: MeritRules = DEFAULT_RULES,
) -> DataFrame:
    """Return rows that miss their cohort's scholarship cutoff or the access threshold by at most the given margin."""
    scored = ranking.where(F.col("merit_avg").isNotNull()).withColumn(
        "series", series()
    )
    cutoff_rows = scored.where(F.col("merit_rank") == len(rules.pools))
    cutoffs = cutoff_rows.groupBy(rules.cohort).agg(
        F.max("merit_avg").alias("last_paid_avg")
    )

    average = F.col("merit_avg")
    score = F.col("access_score")
    # Both operands have only a few decimal places, so rounding recovers their exact decimal difference.
    award_gap = F.when(
        F.col("scholarship_pct").isNull(), F.round(F.col("last_paid_avg") - average, 3)
    )
    access_gap = F.when(
        score < rules.pass_mark, F.round(rules.lowest_passing_score - score, 6)
    )
    return (
        join_group_aggregates(scored, cutoffs, rules.cohort, "left")
        .withColumns({"award_gap": award_gap, "access_gap": access_gap})
        .where(
            (F.col("award_gap") <= award_margin)
            | (F.col("access_gap") <= access_margin)
        )
        .select(
            *RANKING_KEY,
            "merit_avg",
            "merit_rank",
            "access_score",
            "award_gap",
            "access_gap",
        )
    )


def compute_cohort_statistics(
    averages: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each cohort's size, top three averages, and exact mean, standard deviation and median.

    ``averages`` may be a stored ranking; it is read twice. The statistics are computed from the cohort's
    distinct averages and their counts rather than from individual rows.
    """
    with_series = averages.withColumn("series", series())
    approved_count = F.count_if(F.col("access_score") >= rules.pass_mark).alias(
        "approved"
    )
    average = F.col("merit_avg")
    scored_count = F.col("scored")
    cumulative_count = F.col("so_far")
    weight = F.when(average.isNotNull(), F.col("tied_rows"))
    cohort_window = Window.partitionBy(rules.cohort)
    levels = dense_rank_distinct_values(
        with_series, rules.cohort, "merit_avg", "merit_rank", approved_count
    ).withColumns(
        {
            "so_far": F.sum(weight).over(
                cohort_window.orderBy(F.desc_nulls_last("merit_avg"))
            ),
            "scored": F.sum(weight).over(cohort_window),
            "mean": F.sum(average * weight).over(cohort_window)
            / F.sum(weight).over(cohort_window),
        }
    )

    def max_average_where(condition: Column) -> Column:
        return F.max(F.when(condition, average))

    # The two middle positions coincide when the count is odd.
    middle_values = [
        max_average_where(
            F.floor((scored_count + offset) / 2).between(
                cumulative_count - weight + 1, cumulative_count
            )
        )
        for offset in (1, 2)
    ]
    variance = F.sum(weight * (average - F.col("mean")) ** 2) / F.sum(weight)
    stats = levels.groupBy(rules.cohort).agg(
        F.max("mean").alias("mean_avg"),
        F.when(F.count(average) == 1, 0.0)
        .otherwise(F.sqrt(variance))
        .alias("stddev_avg"),
        ((middle_values[0] + middle_values[1]) / 2).alias("median_avg"),
        *[
            max_average_where(F.col("merit_rank") == rank).alias(f"{ordinal}_avg")
            for rank, ordinal in enumerate(("first", "second", "third"), 1)
        ],
        (F.sum("approved") / F.sum("tied_rows")).alias("approved_share"),
    )
    sizes = with_series.groupBy(rules.cohort).agg(
        F.count("*").alias("ranked_rows"),
        F.count_distinct("student_id").alias("students"),
    )
    return sizes.join(stats, rules.cohort)


def build_award_rollup(
    ranking: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Build a cube of scholarships and access decisions by course, series and year; a null dimension means all."""
    dimensions = ["course_id", "series", "year"]
    share = F.col("scholarship_pct")
    score = F.col("access_score")
    # Pre-aggregate rows without an award to one per group before the cube expands each row eightfold.
    pre_aggregated = (
        ranking.withColumns(
            {
                "series": series(),
                "winner": F.when(share.isNotNull(), F.col("student_id")),
            }
        )
        .groupBy(*dimensions, "winner")
        .agg(
            F.count("*").alias("ranked_rows"),
            F.count(share).alias("awards"),
            sum_of_shares(share).alias("total_pct"),
            F.count_if(score >= rules.pass_mark).alias("approved"),
            F.count_if(score < rules.pass_mark).alias("denied"),
            F.count_if(score.isNull()).alias("unscored"),
        )
    )
    return pre_aggregated.cube(dimensions).agg(
        *[F.sum(name).alias(name) for name in ("ranked_rows", "awards")],
        F.count_distinct("winner").alias("awarded_students"),
        F.sum("total_pct").cast("double").alias("total_pct"),
        *[F.sum(name).alias(name) for name in ("approved", "denied", "unscored")],
    )


def find_repeat_winners(
    ranking: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return students with two or more scholarships, with their overall and best-year totals."""
    awards = stage(get_scholarship_winners(ranking).where(F.col("student_id") != 0))
    total_pct = sum_of_shares(F.col("scholarship_pct"))
    student_totals = awards.groupBy("student_id").agg(
        F.count("*").alias("awards"),
        F.count_if(F.col("merit_rank") == 1).alias("first_places"),
        F.count_distinct(*rules.cohort).alias("cohorts"),
        total_pct.cast("double").alias("total_pct"),
    )
    best_years = (
        awards.groupBy("student_id", "year")
        .agg(total_pct.alias("year_pct"))
        .groupBy("student_id")
        .agg(
            F.min_by("year", F.struct(-F.col("year_pct"), "year")).alias("top_year"),
            F.max("year_pct").cast("double").alias("top_year_pct"),
        )
    )
    return student_totals.where(F.col("awards") > 1).join(best_years, "student_id")
