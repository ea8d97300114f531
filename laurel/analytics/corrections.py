"""Impact of grade corrections on scholarships and platform access."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.analytics.awards import get_scholarship_winners
from laurel.functions.text import normalize_key_columns, series
from laurel.functions.time import utc_midnight_micros
from laurel.operators import ranking as steps
from laurel.operators.joins import (
    join_group_aggregates,
    join_sparse,
    split_by_candidate_keys,
)
from laurel.operators.versions import CHANGE_ORDER, get_latest_changes, is_delete
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import ENROLMENT_KEY, RANKING_KEY
from laurel.scratch import stage


def compute_edition_totals(
    grades: DataFrame,
    changes: DataFrame,
    effective_from: Column,
    num_editions: int,
    rules: MeritRules = DEFAULT_RULES,
) -> DataFrame:
    """Run `aggregate_marks` for each edition (snapshot) of the grades, numbered from 0.

    A change applies from edition ``effective_from`` onward. Regardless of ``num_editions``, stored grades are
    aggregated once, grouped by how many editions they remain valid for. Only enrolments that a change may affect
    are replicated per edition. The rest have a null ``edition``, meaning they apply to all editions.
    """
    effective_changes = changes.select(
        "row_id",
        "op",
        *CHANGE_ORDER,
        *steps.RANKING_INPUT_COLUMNS,
        effective_from.alias("known_from"),
    )
    effective_changes = effective_changes.where(F.col("known_from") < num_editions)

    lifetimes = stage(
        effective_changes.groupBy("row_id").agg(F.min("known_from").alias("lasts"))
    )
    stored = (
        join_sparse(grades, lifetimes, ["row_id"])
        .fillna({"lasts": num_editions})
        .where(F.col("lasts") > 0)
    )
    totals = steps.with_class_key(
        steps.aggregate_marks(
            steps.select_eligible_marks(stored, rules), [*RANKING_KEY, "lasts"]
        )
    )
    maybe_changed, _ = split_by_candidate_keys(grades, lifetimes, ["row_id"])
    affected_keys = steps.with_class_key(
        maybe_changed.select(ENROLMENT_KEY).union(
            effective_changes.select(ENROLMENT_KEY)
        )
    )
    maybe_affected, unaffected = split_by_candidate_keys(
        totals, affected_keys, steps.NORMALIZED_ENROLMENT_KEY
    )
    stored_totals = (
        maybe_affected.withColumn(
            "edition", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
        )
        .unionByName(unaffected, allowMissingColumns=True)
        .drop("lasts", "class_key")
    )
    per_edition = effective_changes.withColumn(
        "edition", F.explode(F.sequence("known_from", F.lit(num_editions - 1)))
    )
    upserts = get_latest_changes(per_edition, by=["edition"]).where(~is_delete())
    upsert_totals = steps.aggregate_marks(
        steps.select_eligible_marks(upserts, rules), [*RANKING_KEY, "edition"]
    )
    return stored_totals.unionByName(upsert_totals)


def rank_editions(
    totals: DataFrame, num_editions: int, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Rank each ``edition`` of ``totals`` and return its edition-specific rows and scholarship candidates.

    An enrolment whose totals have a null edition is averaged once and counts towards the ranks of every edition.
    Its access never varies, so its rows are needed (in all editions) only if their average wins an award in one.
    """
    term_totals = steps.compute_term_totals(totals, by=["edition"])
    averages = stage(
        steps.with_averages(term_totals, rules).select(
            "edition", *steps.AVERAGE_COLUMNS
        )
    )
    with_series = averages.withColumn("series", series())
    all_editions = F.sequence(F.lit(0), F.lit(num_editions - 1))
    edition_specific = with_series.where(F.col("edition").isNotNull())
    shared = with_series.where(F.col("edition").isNull()).withColumn(
        "edition", F.explode(all_editions)
    )
    levels = stage(
        steps.compute_award_levels(
            edition_specific.unionByName(shared), rules, by=["edition"]
        )
    )
    level_key = ["merit_avg", *rules.cohort]
    candidates, _ = split_by_candidate_keys(
        shared, levels.dropna(subset="scholarship_pct"), level_key
    )
    return join_group_aggregates(
        edition_specific.unionByName(candidates), levels, [*level_key, "edition"]
    )


def compare_editions(totals: DataFrame, rules: MeritRules = DEFAULT_RULES) -> DataFrame:
    """Return ranking rows whose scholarship or platform access differs between edition 0 (old) and 1 (new)."""
    compared_columns = {
        "avg": F.col("merit_avg"),
        "rank": F.col("merit_rank"),
        "pct": F.col("scholarship_pct"),
        "approved": F.col("access_score") >= rules.pass_mark,
    }
    pivot_columns = [
        F.max(F.when(F.col("edition") == edition, value)).alias(f"{prefix}_{name}")
        for name, value in compared_columns.items()
        for edition, prefix in enumerate(("old", "new"))
    ]
    is_unchanged = F.equal_null("old_pct", "new_pct") & F.equal_null(
        "old_approved", "new_approved"
    )
    return (
        rank_editions(totals, 2, rules)
        .groupBy(*normalize_key_columns(RANKING_KEY))
        .agg(*pivot_columns)
        .where(~is_unchanged)
    )


def find_award_changes(
    grades: DataFrame, changes: DataFrame, rules: MeritRules = DEFAULT_RULES
) -> DataFrame:
    """Return ranking rows whose scholarship or platform access differs once ``changes`` are applied."""
    return compare_editions(
        compute_edition_totals(grades, changes, F.lit(1), 2, rules), rules
    )


def get_awards_as_of(
    grades: DataFrame,
    changes: DataFrame,
    as_of_dates: Iterable[date],
    rules: MeritRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the scholarship winners as of the start (UTC) of each date, using the changes received before then."""
    as_of_dates = sorted(set(as_of_dates))
    received_micros = F.unix_micros("received_at")
    effective_from = sum(
        (
            (received_micros >= utc_midnight_micros(day)).cast("int")
            for day in as_of_dates
        ),
        F.lit(0),
    )
    as_of = F.lit([day.isoformat() for day in as_of_dates]).cast("array<date>")[
        F.col("edition")
    ]
    rankings = rank_editions(
        compute_edition_totals(
            grades, changes, effective_from, len(as_of_dates), rules
        ),
        len(as_of_dates),
        rules,
    )
    return get_scholarship_winners(rankings).select(
        as_of.alias("as_of"), *RANKING_KEY, "merit_avg", "merit_rank", "scholarship_pct"
    )
