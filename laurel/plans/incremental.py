"""Incrementally refresh the published ranking from batches of corrections."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.functions.time import utc_midnight_micros
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.operators.ranking import (
    NORMALIZED_ENROLMENT_KEY,
    RANKING_INPUT_COLUMNS,
    compute_merit_averages,
    with_class_key,
)
from laurel.operators.versions import apply_latest_changes, is_delete
from laurel.plans.database import School
from laurel.plans.merge import commit_changes, get_unapplied_changes
from laurel.plans.refresh import (
    ZeroHoursError,
    rebuild_ranking,
    update_ranking_incrementally,
)
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import names
from laurel.scratch import scratch_scope, stage

log = logging.getLogger(__name__)

# Progress key for the grade table's watermark: all changes received before it have been published.
PUBLISHED_WATERMARK_KEY = "corrections_received_before"


def refresh_in_batches(
    changes: DataFrame,
    school: School,
    boundaries: Iterable[date] = (),
    rules: MeritRules = DEFAULT_RULES,
) -> None:
    """Apply ``changes`` to the grades and ranking in batches ending at midnight UTC on each date in ``boundaries``.

    The final batch includes all unapplied changes, regardless of when they were received. A rerun resumes from
    the first unpublished batch. A batch that leaves an enrolment with marks but zero credit hours is deferred and
    combined with the next, which may correct it; the final batch raises `ZeroHoursError` instead.
    """
    if not school.ranking.exists() or school.ranking.is_new():
        rebuild_ranking(school, rules)
    watermark = school.grades.progress(PUBLISHED_WATERMARK_KEY)
    for batch_end in sorted(map(utc_midnight_micros, boundaries)):
        if watermark is None or watermark < batch_end:
            try:
                refresh_batch(
                    _filter_received_between(changes, watermark, batch_end),
                    school,
                    rules,
                    {PUBLISHED_WATERMARK_KEY: batch_end},
                )
                watermark = batch_end
            except ZeroHoursError as error:
                log.warning(
                    "Holding a batch of corrections back until the next one. %s", error
                )
    refresh_batch(changes, school, rules)


@scratch_scope()
def refresh_batch(
    changes: DataFrame,
    school: School,
    rules: MeritRules = DEFAULT_RULES,
    progress: dict[str, int] | None = None,
) -> None:
    """Apply one batch, recomputing only the affected enrolments' averages and their cohorts' ranks.

    The ranking is published before the grades. If the batch is interrupted between the two writes, the grade
    table still holds the old rows, so a retry finds the same affected enrolments.
    """
    unused_columns = [
        name
        for name in names(school.grades.fields())
        if name not in ("row_id", *RANKING_INPUT_COLUMNS)
    ]
    unapplied_changes = get_unapplied_changes(changes, school.grades)

    def prefilter_by_row_id(df: DataFrame) -> DataFrame:
        return split_by_candidate_keys(
            df.drop(*unused_columns), unapplied_changes, ["row_id"]
        )[0]

    old_rows = school.grades.read(prefilter_by_row_id).join(
        unapplied_changes, "row_id", "left_semi"
    )
    new_rows = unapplied_changes.where(~is_delete()).select(old_rows.columns)
    enrolments = stage(
        with_class_key(old_rows.unionByName(new_rows))
        .select(NORMALIZED_ENROLMENT_KEY)
        .distinct()
    )

    def prefilter_by_enrolment(df: DataFrame) -> DataFrame:
        return stage(
            split_by_candidate_keys(
                with_class_key(df.drop(*unused_columns)),
                enrolments,
                NORMALIZED_ENROLMENT_KEY,
            )[0]
        )

    corrected_grades = apply_latest_changes(
        school.grades.read(prefilter_by_enrolment), with_class_key(unapplied_changes)
    )
    affected_grades = join_group_aggregates(
        corrected_grades, enrolments, NORMALIZED_ENROLMENT_KEY, "left_semi"
    )
    update_ranking_incrementally(
        school.ranking,
        enrolments,
        compute_merit_averages(affected_grades, rules),
        rules,
    )
    commit_changes(unapplied_changes, school.grades, progress)


def _filter_received_between(
    changes: DataFrame, start_micros: int | None, end_micros: int
) -> DataFrame:
    if start_micros is not None:
        changes = changes.where(
            F.col("received_at") >= F.timestamp_micros(F.lit(start_micros))
        )
    return changes.where(F.col("received_at") < F.timestamp_micros(F.lit(end_micros)))
