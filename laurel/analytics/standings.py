"""Alternatives to the merit ranking: cross-course standings and rankings on standardized marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.functions.text import normalize_key_columns, series
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import dense_rank_distinct_values
from laurel.operators.ranking import select_eligible_marks, compute_term_averages
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import CLASS_KEY, GRADE_KEY, TERM_KEY
from laurel.scratch import stage
from laurel.session import small_tasks


def compute_overall_standing(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each student's exact rank, percentile and decile across all courses, per year and semester.

    Ranks are computed over a term's distinct averages to avoid sorting the whole term in a single task.
    """
    term_cols = ["year", "semester"]
    averages = stage(
        compute_term_averages(grades, rules).select(*TERM_KEY, "merit_avg")
    ).dropna(subset="merit_avg")
    term_window = Window.partitionBy(term_cols)
    rank_levels = dense_rank_distinct_values(
        averages, term_cols, "merit_avg", "level"
    ).withColumns(
        {
            "ahead": F.sum("tied_rows").over(
                term_window.orderBy(F.desc_nulls_last("merit_avg"))
            )
            - F.col("tied_rows"),
            "peer_count": F.sum("tied_rows").over(term_window),
        }
    )
    rows_ahead = F.col("ahead")
    peer_count = F.col("peer_count")
    return join_group_aggregates(
        averages, rank_levels, ["merit_avg", *term_cols]
    ).select(
        *averages.columns,
        (rows_ahead + 1).alias("standing"),
        "peer_count",
        (100 * (peer_count - rows_ahead) / peer_count).alias("percentile"),
        (F.floor(10 * rows_ahead / peer_count) + 1).cast("int").alias("decile"),
    )


def compute_standardized_ranking(
    grades: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each term's cohorts on marks standardized per class and subject (mean 50, standard deviation 10)."""
    mark = F.col("mark")
    hours = F.col("credit_hours")
    group_cols = ["subject_id", *CLASS_KEY]
    marks = (
        select_eligible_marks(grades, rules)
        .where(mark.isNotNull() & (hours > 0))
        .select(*normalize_key_columns(GRADE_KEY), mark, hours)
    )
    group_stats = marks.groupBy(group_cols).agg(
        F.avg(mark).alias("mean"),
        F.when(F.min(mark) < F.max(mark), F.stddev_pop(mark)).alias("deviation"),
    )
    standardized_mark = 50 + F.coalesce(
        F.try_divide(10 * (mark - F.col("mean")), "deviation"), F.lit(0)
    )
    averages = (
        join_group_aggregates(marks, group_stats, group_cols)
        .groupBy(TERM_KEY)
        .agg(
            F.count("*").cast("int").alias("subject_count"),
            (F.sum(standardized_mark * hours) / F.sum(hours)).alias("standard_avg"),
        )
        .withColumns({"series": series(), "rounded_avg": F.round("standard_avg", 3)})
    )
    with small_tasks(grades):
        averages = stage(averages)
    cohort_cols = ["course_id", "series", "year", "semester"]
    rank_levels = dense_rank_distinct_values(
        averages, cohort_cols, "rounded_avg", "standard_rank"
    )
    ranked = join_group_aggregates(averages, rank_levels, ["rounded_avg", *cohort_cols])
    return ranked.select(*TERM_KEY, "subject_count", "standard_avg", "standard_rank")
