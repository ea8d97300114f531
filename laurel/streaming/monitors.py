"""Streaming monitors for the grade change feed: daily activity metrics and alerts on large mark changes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laurel.functions.exact import differ_by_at_least
from laurel.functions.time import micros, micros_between, utc_day, whole_units
from laurel.operators.joins import join_group_aggregates
from laurel.operators.versions import is_delete
from laurel.schema import CHANGE_FIELDS, names
from laurel.scratch import stage
from laurel.sources.tables import Table
from laurel.streaming.runner import MicroBatch, start_stream, deduplicate_stream

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
ALERT_THRESHOLD_POINTS = 20.0
MONITORED_MARKS = ["term1_avg", "final_avg"]

# The only change feed columns used by the monitors and edit sessions.
MONITORED_COLUMNS = [*names(CHANGE_FIELDS), "student_id", "course_id", *MONITORED_MARKS]

_ACTIVITY_KEY = ["course_id", "change_day"]
_ALERT_KEY = ["change_id", "mark_name"]
_ROWS_PER_BUCKET = 10_000_000


def aggregate_daily_activity(changes: DataFrame) -> DataFrame:
    """Aggregate operation counts and arrival delays per course and UTC day. Accepts batch or streaming input."""
    delay = F.col("delay")
    changes_with_delay = changes.select(
        "change_id",
        "course_id",
        "op",
        utc_day("changed_at").alias("change_day"),
        micros_between("changed_at", "received_at").alias("delay"),
    )
    return (
        deduplicate_stream(changes_with_delay, "change_id")
        .groupBy(_ACTIVITY_KEY)
        .agg(
            F.count("*").alias("changes"),
            *[
                F.count_if(F.col("op") == op).alias(f"{op}s")
                for op in ("insert", "update", "delete")
            ],
            F.count_if(delay > micros(LATE_ARRIVAL_THRESHOLD)).alias("late_changes"),
            whole_units(F.max(delay), timedelta(seconds=1)).alias("max_delay_seconds"),
        )
    )


def track_activity(
    changes: DataFrame, activity: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the stream's `aggregate_daily_activity` results into ``activity``, writing only the days that changed."""
    daily_counts = aggregate_daily_activity(changes)
    activity.create_like(daily_counts)

    def upsert_activity(batch: MicroBatch) -> None:
        updated_counts = stage(batch.rows.hint("rebalance", "change_day"))
        activity.merge(updated_counts, replacing=updated_counts.select(_ACTIVITY_KEY))

    return start_stream(
        daily_counts, upsert_activity, checkpoint, interval, output_mode="update"
    )


def mark_alerts(
    changes: DataFrame,
    grades: DataFrame,
    scholarship_holders: DataFrame,
    points: float = ALERT_THRESHOLD_POINTS,
) -> DataFrame:
    """Return one alert per change and monitored mark that differs from ``grades`` by at least ``points``.

    ``scholarship_holders`` must contain the distinct ``student_id`` values of students with a scholarship.
    """
    upserts = changes.where(~is_delete()).alias("new")
    stored_grades = grades.alias("stored")
    mark_pairs = [
        F.struct(
            F.col(f"stored.{mark}").alias("old_mark"),
            F.col(f"new.{mark}").alias("new_mark"),
        ).alias(mark)
        for mark in MONITORED_MARKS
    ]
    alerts = (
        upserts.join(stored_grades, "row_id")
        .select("change_id", "row_id", "stored.student_id", "editor_id", *mark_pairs)
        .unpivot(
            ["change_id", "row_id", "student_id", "editor_id"],
            MONITORED_MARKS,
            "mark_name",
            "move",
        )
        .select(*_ALERT_KEY, "row_id", "student_id", "editor_id", "move.*")
        .where(differ_by_at_least(F.col("new_mark"), F.col("old_mark"), points))
    )
    enriched_alerts = join_group_aggregates(
        alerts,
        scholarship_holders.withColumn("holds_award", F.lit(True)),
        ["student_id"],
        "left",
    )
    return enriched_alerts.fillna({"holds_award": False})


def raise_alerts(
    changes: DataFrame,
    grades: DataFrame,
    ranking: DataFrame,
    alerts: Table,
    checkpoint: str,
    interval: str | None = None,
    points: float = ALERT_THRESHOLD_POINTS,
) -> StreamingQuery:
    """Append deduplicated `mark_alerts` results for the change stream to the ``alerts`` table.

    Monitored marks are snapshotted once and, like alerts, bucketed by ``row_id``, so a batch reads only matching buckets.
    """
    scholarship_holders = stage(
        ranking.where(F.col("scholarship_pct").isNotNull())
        .select("student_id")
        .distinct()
    )
    monitored_changes = changes.select(
        "change_id", "row_id", "op", "editor_id", *MONITORED_MARKS
    )
    marks = grades.select("row_id", "student_id", *MONITORED_MARKS)
    row_id_bucketing = {
        "bucket_by": ["row_id"],
        "buckets": marks.count() // _ROWS_PER_BUCKET + 1,
    }
    marks_table = alerts.companion("watched_marks").create_like(
        marks, **row_id_bucketing
    )
    marks_table.replace(marks)
    alerts.create_like(
        mark_alerts(monitored_changes, marks, scholarship_holders, points),
        **row_id_bucketing,
    )

    def append_new_alerts(batch: MicroBatch) -> None:
        batch_changes = stage(batch.rows.distinct())
        batch_alerts = mark_alerts(
            batch_changes,
            marks_table.matching(batch_changes),
            scholarship_holders,
            points,
        )
        alerts.append(
            batch_alerts.join(alerts.matching(batch_changes), _ALERT_KEY, "left_anti")
        )

    return start_stream(monitored_changes, append_new_alerts, checkpoint, interval)
