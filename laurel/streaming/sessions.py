"""Sessionize each editor's grade changes by inactivity gap.

Time is bucketed into slots as long as the gap, so an editor's changes within a slot always share a session.
Sessions are then built from slots. An editor's window partition holds at most a row or two per time slot,
however many changes that editor makes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laurel.functions.time import micros, micros_between, whole_units
from laurel.operators.joins import join_group_aggregates
from laurel.operators.versions import is_delete
from laurel.schema import Field
from laurel.scratch import stage, stage_with_metrics
from laurel.sources.tables import Table
from laurel.streaming.runner import MicroBatch, start_stream, deduplicate_stream

SESSION_GAP = timedelta(minutes=30)

SESSION_TABLE = (
    Field("editor_id", "bigint"),
    Field("started_at", "timestamp"),
    Field("ended_at", "timestamp"),
    Field("changes", "bigint"),
    Field("deletes", "bigint"),
    Field("students", "bigint"),
)

_SESSION_SPAN_COLUMNS = ["editor_id", "started_at", "ended_at"]
_SLOT_KEY = ["editor_id", "slot"]


def track_sessions(
    changes: DataFrame,
    sessions: Table,
    checkpoint: str,
    interval: str | None = None,
    pause: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Incrementally update the ``sessions`` table. A gap longer than ``pause`` starts a new session.

    A change may arrive arbitrarily late and extend a session or merge two. Superseded rows are
    replaced, and sessions unaffected by a batch are not recomputed.
    """
    sessions.create(SESSION_TABLE)
    slots_table = sessions.companion("slots")

    def upsert_sessions(batch: MicroBatch) -> None:
        new_slots = stage(_aggregate_slots(batch.rows, pause))
        batch.append_once(new_slots, slots_table)
        spans = _updated_session_spans(new_slots, sessions.read(), pause)
        updated_spans, slot_bounds = stage_with_metrics(
            spans, first=F.min("slot"), last=F.max("slot")
        )
        slots_in_range = slots_table.read().where(
            F.col("slot").between(slot_bounds["first"], slot_bounds["last"])
        )
        updated_sessions = (
            join_group_aggregates(
                slots_in_range.drop("started_at", "ended_at"), updated_spans, _SLOT_KEY
            )
            .groupBy(_SESSION_SPAN_COLUMNS)
            .agg(
                F.sum("changes").alias("changes"),
                F.sum("deletes").alias("deletes"),
                F.count_distinct("student_id").alias("students"),
            )
        )
        stale_sessions = join_group_aggregates(
            sessions.read().withColumn("slot", _slot("started_at", pause)),
            updated_spans,
            _SLOT_KEY,
            "left_semi",
        )
        sessions.merge(
            updated_sessions, replacing=stale_sessions.select("editor_id", "started_at")
        )

    edits = changes.select(
        "change_id", "editor_id", "changed_at", "op", "student_id"
    ).dropna(subset="editor_id")
    return start_stream(
        deduplicate_stream(edits, "change_id"), upsert_sessions, checkpoint, interval
    )


def _slot(timestamp_col: str, gap: timedelta) -> Column:
    return whole_units(F.unix_micros(timestamp_col), gap)


def _span_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("started_at"), F.max(end_col).alias("ended_at")]


def _aggregate_slots(changes: DataFrame, gap: timedelta) -> DataFrame:
    return changes.groupBy(
        "editor_id", _slot("changed_at", gap).alias("slot"), "student_id"
    ).agg(
        *_span_aggregates("changed_at", "changed_at"),
        F.count("*").alias("changes"),
        F.count_if(is_delete()).alias("deletes"),
    )


def _updated_session_spans(
    new_slots: DataFrame, sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Return one row per slot of each session that contains a new change, with that session's start and end."""
    new_spans = (
        new_slots.groupBy(_SLOT_KEY)
        .agg(*_span_aggregates("started_at", "ended_at"))
        .select(*_SESSION_SPAN_COLUMNS, F.lit(True).alias("is_new"))
    )
    editor_bounds = new_slots.groupBy("editor_id").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot")
    )
    candidate_sessions = sessions.join(editor_bounds, "editor_id").where(
        (_slot("ended_at", gap) >= F.col("first_slot") - 1)
        & (_slot("started_at", gap) <= F.col("last_slot") + 1)
    )
    spans = new_spans.union(
        candidate_sessions.select(*_SESSION_SPAN_COLUMNS, F.lit(False))
    )

    editor_window = Window.partitionBy("editor_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", micros_between(max_previous_end, "started_at") > micros(gap)
        )
        .withColumn("session_no", F.count_if("after_pause").over(editor_window))
        .groupBy("editor_id", "session_no")
        .agg(
            *_span_aggregates("started_at", "ended_at"),
            F.bool_or("is_new").alias("is_new"),
        )
        .where("is_new")
        .select(
            *_SESSION_SPAN_COLUMNS,
            F.explode(
                F.sequence(_slot("started_at", gap), _slot("ended_at", gap))
            ).alias("slot"),
        )
    )
