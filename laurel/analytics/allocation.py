"""Scholarship allocation with at most one award per student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.text import series
from laurel.operators.joins import join_group_aggregates
from laurel.operators.ordering import dense_rank_distinct_values
from laurel.operators.ranking import rank_averages
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import RANKING_KEY
from laurel.scratch import drop_staged, stage, stage_with_metrics

_CANDIDATE_COLUMNS = [*RANKING_KEY, "series", "merit_avg", "first_rank"]


def allocate_single_awards(
    ranking: DataFrame, rules: MeritRules = DEFAULT_RULES, depth: int = 64
) -> DataFrame:
    """Eliminate all but each student's best award and re-rank until no student has more than one.

    A student keeps the best rank, with ties broken by latest term, then smallest course, class and name.
    Each pass considers only the top ``depth`` ranks per cohort. If any cohort's awards extend past that
    range, it is widened and the pass is retried, so ``depth`` never changes the result.
    Candidates are staged once per depth; a pass writes only the awarded and eliminated rows.
    """
    ranked = ranking.withColumns(
        {"series": series(), "first_rank": F.col("merit_rank")}
    ).select(_CANDIDATE_COLUMNS)
    candidates = stage(_filter_rank_range(ranked, 0, depth))
    eliminated = previous_result = candidates.limit(0)
    is_awarded = F.col("place").isNotNull()
    while True:
        places = stage(_compute_award_places(candidates, eliminated, rules))
        already_eliminated = eliminated.withColumn("struck", F.lit(True))
        pass_result, metrics = stage_with_metrics(
            _run_allocation_pass(candidates, eliminated, places, rules).unionByName(
                already_eliminated, allowMissingColumns=True
            ),
            struck=F.count_if(is_awarded & F.col("struck")),
            deepest=F.max(F.when(is_awarded, F.col("first_rank"))),
        )
        drop_staged(places)
        if (metrics["deepest"] or 0) > depth:
            drop_staged(candidates, pass_result)
            depth *= 4
            candidates = stage(_filter_rank_range(ranked, 0, depth))
        elif metrics["struck"]:
            drop_staged(previous_result)
            previous_result = pass_result
            eliminated = pass_result.where("struck").select(_CANDIDATE_COLUMNS)
        else:
            drop_staged(candidates, previous_result)
            awarded = rank_averages(
                pass_result.where(is_awarded), rules
            ).withColumnRenamed("merit_rank", "final_rank")
            return awarded.select(
                *RANKING_KEY, "merit_avg", "first_rank", "final_rank", "scholarship_pct"
            )


def _filter_rank_range(df: DataFrame, after_rank: int, max_rank: int) -> DataFrame:
    """Keep identified students ranked in ``(after_rank, max_rank]``, plus all rows of the next rank as sentinels."""
    rank = F.col("first_rank")
    in_range = df.where(rank.between(after_rank + 1, max_rank + 1))
    return in_range.where((F.col("student_id") != 0) | (rank > max_rank))


def _compute_award_places(
    candidates: DataFrame, eliminated: DataFrame, rules: MeritRules
) -> DataFrame:
    """Assign an award ``place`` to each cohort's top averages, ignoring eliminated rows."""
    level_key = [*rules.cohort, "merit_avg"]
    count_deltas = candidates.select(*level_key, F.lit(1).alias("rows")).union(
        eliminated.select(*level_key, F.lit(-1))
    )
    remaining = (
        count_deltas.groupBy(level_key)
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") > 0)
    )
    levels = dense_rank_distinct_values(remaining, rules.cohort, "merit_avg", "place")
    return levels.where(F.col("place") <= len(rules.pools)).drop("tied_rows")


def _run_allocation_pass(
    candidates: DataFrame, eliminated: DataFrame, places: DataFrame, rules: MeritRules
) -> DataFrame:
    """Return the remaining awarded rows with their ``place``, flagging all but each student's best as ``struck``."""
    with_places = join_group_aggregates(
        candidates, places, [*rules.cohort, "merit_avg"]
    )
    # Use a left join and filter, because Spark would push an anti join below the more selective join.
    awarded = join_group_aggregates(
        with_places,
        eliminated.withColumn("gone", F.lit(True)),
        _CANDIDATE_COLUMNS,
        "left",
    )
    awarded = awarded.where(F.isnull("gone")).drop("gone")

    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    latest_first = [F.bitwise_not(name).alias(name) for name in ("year", "semester")]
    sort_key = F.struct(
        "place", *latest_first, "course_id", "class_code", "student_name"
    )
    best_awards = awarded.groupBy("student_id").agg(F.min(sort_key).alias("kept"))
    with_best_award = join_group_aggregates(awarded, best_awards, ["student_id"])
    return with_best_award.withColumn("struck", sort_key != F.col("kept")).drop("kept")
