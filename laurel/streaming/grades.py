"""Streaming jobs that keep the grade and ranking tables up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laurel.functions.merit import ZERO_HOURS_ERROR
from laurel.operators import ranking as steps
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.plans.database import COURSE_BUCKETING, STREAMED_TOTALS
from laurel.plans.intake import prepare_for_ingestion
from laurel.plans.load import load_workbooks
from laurel.plans.merge import LAST_CHANGE_ID, apply_changes
from laurel.plans.refresh import ZeroHoursError, update_ranking_incrementally
from laurel.rules import DEFAULT_RULES, MeritRules
from laurel.schema import ENROLMENT_KEY, GRADE_SHEET, GRADE_TABLE, RANKING_TABLE
from laurel.scratch import stage
from laurel.session import tune_for_small_files
from laurel.sources.tables import Table
from laurel.sources.workbooks import FILE_PATTERN, as_workbooks, empty_files
from laurel.streaming.runner import MicroBatch, file_stream_reader, start_stream

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_workbooks(
    input_dir: str,
    grades: Table,
    checkpoint: str,
    interval: str | None = None,
    sheet: str = GRADE_SHEET,
    strict: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Ingest each .xls file moved into ``input_dir`` exactly once, and report rejected files.

    Spark lists each batch using the current session settings, so await a large backlog inside `tune_for_small_files`.
    """
    prepare_for_ingestion(grades, "workbook_id")
    reader = file_stream_reader(grades.spark, _BINARY_FILE_SCHEMA, files_per_batch)
    files = (
        reader.format("binaryFile")
        .option("pathGlobFilter", FILE_PATTERN)
        .load(input_dir)
    )

    def load_batch(batch: MicroBatch) -> None:
        with tune_for_small_files(grades.spark):
            load_workbooks(
                batch.rows.union(as_workbooks(empty_files(grades.spark, input_dir))),
                grades,
                sheet,
                strict,
            )

    return start_stream(as_workbooks(files), load_batch, checkpoint, interval)


def follow_changes(
    changes: DataFrame, grades: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Merge a change stream into ``grades``, handling out-of-order and duplicate events."""
    grades.create(GRADE_TABLE).add_columns(LAST_CHANGE_ID)
    return start_stream(
        changes, lambda batch: apply_changes(batch.rows, grades), checkpoint, interval
    )


def follow_grades(
    grades: DataFrame,
    ranking: Table,
    checkpoint: str,
    interval: str | None = None,
    rules: MeritRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish the merit ranking of all streamed ``grades`` after each micro-batch.

    Each batch's totals are stored in a companion table, so earlier grade rows are never reread; only the
    batch's enrolments are averaged and only their cohorts are reranked. An enrolment with marks but zero
    total hours is withheld until later rows make the total nonzero; see `require_all_published`.

    The stream must be the ranking's only writer, since its totals do not include grades from other sources.
    """
    ranking.create(RANKING_TABLE, **COURSE_BUCKETING)
    if not ranking.progress(STREAMED_TOTALS) and not ranking.read().isEmpty():
        raise ValueError(
            f"{ranking.name} holds rows that this stream did not build. Stream all grades into an empty table."
        )
    totals_table = ranking.companion(STREAMED_TOTALS)

    def update_ranking(batch: MicroBatch) -> None:
        batch_totals = stage(steps.with_class_key(steps.aggregate_marks(batch.rows)))
        batch.append_once(
            batch_totals, totals_table.create_like(batch_totals, **COURSE_BUCKETING)
        )
        enrolment_keys = batch_totals.select(steps.NORMALIZED_ENROLMENT_KEY)
        course_totals = totals_table.matching(
            stage(batch_totals.select("course_id").distinct())
        )
        candidate_totals, _ = split_by_candidate_keys(
            course_totals, enrolment_keys, steps.NORMALIZED_ENROLMENT_KEY
        )
        term_totals = steps.compute_term_totals(
            join_group_aggregates(
                candidate_totals,
                enrolment_keys,
                steps.NORMALIZED_ENROLMENT_KEY,
                "left_semi",
            )
        )
        averages = steps.with_averages(term_totals.where(~_is_withheld(rules)), rules)
        update_ranking_incrementally(
            ranking,
            enrolment_keys,
            averages.select(steps.AVERAGE_COLUMNS),
            rules,
            streamed=True,
        )

    return start_stream(
        steps.select_eligible_marks(grades.select(steps.RANKING_INPUT_COLUMNS), rules),
        update_ranking,
        checkpoint,
        interval,
    )


def require_all_published(ranking: Table, rules: MeritRules = DEFAULT_RULES) -> None:
    """Raise `ZeroHoursError` if `follow_grades` is still withholding rows. Call after all input has been processed."""
    totals_table = ranking.companion(STREAMED_TOTALS)
    if totals_table.exists():
        # Hours can sum to zero only if some are non-positive. The key prefilter keeps all rows of a matching enrolment.
        totals = totals_table.read()
        candidate_totals, _ = split_by_candidate_keys(
            totals, totals.where(F.col("hours") <= 0), steps.NORMALIZED_ENROLMENT_KEY
        )
        withheld_enrolment = (
            steps.compute_term_totals(candidate_totals)
            .where(_is_withheld(rules))
            .select(ENROLMENT_KEY)
            .first()
        )
        if withheld_enrolment:
            raise ZeroHoursError(f"{ZERO_HOURS_ERROR}: {withheld_enrolment.asDict()}")


def _is_withheld(rules: MeritRules) -> Column:
    return (steps.divisor_hours(rules) == 0) & F.col("points").isNotNull()
