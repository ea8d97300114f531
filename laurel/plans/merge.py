"""Merge into the grade table: upsert resubmitted sheets by natural key and apply corrections by row id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.operators.admission import Admission, settled
from laurel.operators.cleaning import clean
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.operators.ordering import with_row_id
from laurel.operators.ranking import NORMALIZED_ENROLMENT_KEY, with_class_key
from laurel.operators.versions import (
    CHANGE_ORDER,
    get_latest_changes,
    is_delete,
    get_latest_rows,
)
from laurel.plans.database import APPLIED_CHANGES_JOURNAL, next_row_id
from laurel.plans.intake import UPSERT, IngestionRun
from laurel.plans.journal import Journal
from laurel.schema import CHANGE_FIELDS, GRADE_TABLE, Field
from laurel.scratch import scratch_scope, stage
from laurel.sources.tables import Table

MERGE_RESULT = Field("merge_result", "string")
MERGE_RUN = Field("merge_run", "bigint")
LAST_CHANGE_ID = Field("last_change_id", "bigint")

_NATURAL_KEY = [*NORMALIZED_ENROLMENT_KEY, "semester", "subject_id"]


@scratch_scope()
def upsert_loads(lines: DataFrame, grades: Table, strict: bool = False) -> DataFrame:
    """Upsert valid, pending sheet loads into ``grades`` by student, term, class and subject.

    The most recently received line for each key replaces all existing rows with that key and reuses their minimum
    row id, so resubmitting a sheet creates no duplicates. New keys get new ids. See `read_merge_results`.
    Returns the loads whose latest attempt was rejected.
    """
    ingestion = IngestionRun(grades, "load_id", UPSERT)
    grades.add_columns(MERGE_RESULT, MERGE_RUN)
    pending = ingestion.pending(lines)
    validation_results = settled(Admission(pending, "load_id", strict).verdicts())
    ingestion.record(validation_results)
    accepted = join_group_aggregates(
        pending, validation_results.dropna(subset="reason"), ["load_id"], "left_anti"
    )
    latest_rows = stage(
        get_latest_rows(
            with_class_key(clean(accepted)),
            _NATURAL_KEY,
            ["received_at", "load_id", "line_no"],
        )
    )
    candidates, _ = split_by_candidate_keys(
        with_class_key(grades.read()).select("row_id", *_NATURAL_KEY),
        latest_rows,
        _NATURAL_KEY,
    )
    existing_rows = stage(
        join_group_aggregates(candidates, latest_rows, _NATURAL_KEY, "left_semi")
    )
    stored_ids = existing_rows.groupBy(_NATURAL_KEY).agg(
        F.min("row_id").alias("stored_id")
    )

    is_stored = F.col("stored_id").isNotNull()
    joined = latest_rows.join(stored_ids, _NATURAL_KEY, "left").withColumn(
        "is_stored", is_stored
    )
    # Sort new keys first so that they get the next consecutive ids.
    upserts = with_row_id(
        joined, ["is_stored", "load_id", "line_no"], next_row_id(grades)
    ).withColumns(
        {
            "row_id": F.coalesce("stored_id", "row_id"),
            MERGE_RESULT.name: F.when(is_stored, "updated").otherwise("inserted"),
            MERGE_RUN.name: F.lit(ingestion.run),
        }
    )
    grades.merge(
        upserts,
        existing_rows.select("row_id"),
        {**ingestion.progress, MERGE_RUN.name: ingestion.run},
    )
    return ingestion.rejections()


def read_merge_results(grades: Table) -> DataFrame:
    """Read ``grades`` with each row's result from the latest `upsert_loads` run: inserted, updated or kept."""
    in_last_merge = F.col(MERGE_RUN.name) == grades.progress(MERGE_RUN.name)
    return grades.read().withColumn(
        MERGE_RESULT.name,
        F.when(in_last_merge, F.col(MERGE_RESULT.name)).otherwise("kept"),
    )


@scratch_scope()
def apply_changes(changes: DataFrame, grades: Table) -> None:
    """Merge inserts, updates and deletes into ``grades``, applying the latest change per row by event time.

    This ordering holds across calls, so the merge is idempotent and independent of batching and arrival order.
    """
    commit_changes(get_unapplied_changes(changes, grades), grades)


def get_unapplied_changes(changes: DataFrame, grades: Table) -> DataFrame:
    """Stage and return the latest change per row, unless it or a later one was already applied to ``grades``.

    Incoming ``changes`` are deduplicated against applied changes for the same rows in a single shuffle, with
    applied changes taking precedence on ties. The rest of the journal is not shuffled.
    """
    journal = _applied_changes_journal(grades)
    if journal.run == 1:
        return stage(get_latest_changes(changes))
    applied_changes = journal.committed().select(
        "row_id", *CHANGE_ORDER, F.lit(True).alias("_taken")
    )
    candidates, _ = split_by_candidate_keys(applied_changes, changes, ["row_id"])
    combined = changes.withColumn("_taken", F.lit(False)).unionByName(
        candidates, allowMissingColumns=True
    )
    latest_changes = get_latest_rows(combined, ["row_id"], [*CHANGE_ORDER, "_taken"])
    return stage(latest_changes.where(~F.col("_taken")).drop("_taken"))


def commit_changes(
    unapplied_changes: DataFrame,
    grades: Table,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Write the output of `get_unapplied_changes` to ``grades``, atomically marking the changes as applied."""
    journal = _applied_changes_journal(grades)
    journal.write(unapplied_changes)
    grades.add_columns(LAST_CHANGE_ID)
    upserts = unapplied_changes.where(~is_delete()).withColumnRenamed(
        "change_id", LAST_CHANGE_ID.name
    )
    grades.merge(
        upserts,
        unapplied_changes.select("row_id"),
        {**journal.progress, **(progress or {})},
    )


def _applied_changes_journal(grades: Table) -> Journal:
    """Return the journal of applied changes. Deletes are kept as tombstones so older changes cannot restore a row."""
    return Journal(grades.create(GRADE_TABLE), APPLIED_CHANGES_JOURNAL, CHANGE_FIELDS)
