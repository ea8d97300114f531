"""Streaming jobs run as backfills: stored rows are replayed in micro-batches until all are processed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from laurel.operators.ranking import RANKING_INPUT_COLUMNS, merit_ranking
from laurel.queries.corrections import corrected_grades_sql
from laurel.queries.ranking import FULL_RANKING_SQL
from laurel.queries.workbooks import LOADED_COLUMNS
from laurel.queries.workspace import (
    new_table,
    create_school_with_grades,
    unpack_workbooks,
)
from laurel.schema import GRADE_COLUMNS, RANKING_COLUMNS
from laurel.scratch import new_scratch_dir
from laurel.session import tune_for_small_files
from laurel.sources.datasets import read_changes, read_grades
from laurel.streaming.grades import (
    follow_changes,
    follow_grades,
    require_all_published,
    watch_workbooks,
)
from laurel.streaming.monitors import (
    ALERT_THRESHOLD_POINTS,
    MONITORED_COLUMNS,
    raise_alerts,
    track_activity,
)
from laurel.streaming.runner import replay
from laurel.streaming.sessions import track_sessions

BATCHES = 3


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return replay(df, new_scratch_dir(df.sparkSession, "arrivals"), BATCHES)


def _stream_monitored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _replay_as_stream(read_changes(spark, data_dir).select(MONITORED_COLUMNS))


def _new_checkpoint_dir(spark: SparkSession) -> str:
    return new_scratch_dir(spark, "stream")


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch a directory of .xls files and load each into a new grade table exactly once."""
    workbook_dir, file_count = unpack_workbooks(spark, data_dir)
    grades = new_table(spark, "grades")
    batch_size = math.ceil(file_count / BATCHES)
    with tune_for_small_files(spark):
        watch_workbooks(
            workbook_dir, grades, _new_checkpoint_dir(spark), files_per_batch=batch_size
        ).awaitTermination()
    return grades.read().select(LOADED_COLUMNS)


def stream_merit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a published ranking up to date from a stream of grade rows."""
    ranking = new_table(spark, "ranking")
    grades = _replay_as_stream(
        read_grades(spark, data_dir).select(RANKING_INPUT_COLUMNS)
    )
    follow_grades(grades, ranking, _new_checkpoint_dir(spark)).awaitTermination()
    require_all_published(ranking)
    return ranking.read().select(RANKING_COLUMNS)


STREAM_GRADE_CHANGES_SQL = f"SELECT * FROM {corrected_grades_sql()}"


def stream_grade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of corrections to a copy of the grade table."""
    grades = create_school_with_grades(spark, data_dir).grades
    follow_changes(
        _replay_as_stream(read_changes(spark, data_dir)),
        grades,
        _new_checkpoint_dir(spark),
    ).awaitTermination()
    return grades.read().select("row_id", *GRADE_COLUMNS, "last_change_id")


CHANGE_ACTIVITY_SQL = """
SELECT course_id, make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS changes,
       count(*) FILTER (op = 'insert') AS inserts, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'delete') AS deletes, count(*) FILTER (delay > 24 * 3600) AS late_changes,
       floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM grade_changes)
GROUP BY ALL
"""


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily change counts and arrival delays per course from the change feed."""
    activity = new_table(spark, "change_activity")
    track_activity(
        _stream_monitored_changes(spark, data_dir), activity, _new_checkpoint_dir(spark)
    ).awaitTermination()
    return activity.read()


EDIT_SESSIONS_SQL = """
WITH edits AS (
    SELECT *, epoch_us(changed_at) - lag(epoch_us(changed_at)) OVER in_order > 30 * 60 * 1e6 AS after_pause
    FROM (SELECT DISTINCT * FROM grade_changes WHERE editor_id IS NOT NULL)
    WINDOW in_order AS (PARTITION BY editor_id ORDER BY changed_at)
)
SELECT editor_id, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS changes,
       count(*) FILTER (op = 'delete') AS deletes, count(DISTINCT student_id) AS students
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY editor_id ORDER BY changed_at) AS sitting FROM edits)
GROUP BY editor_id, sitting
"""


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed corrections by editor to detect bulk edits."""
    sessions = new_table(spark, "edit_sessions")
    track_sessions(
        _stream_monitored_changes(spark, data_dir), sessions, _new_checkpoint_dir(spark)
    ).awaitTermination()
    return sessions.read()


MARK_ALERTS_SQL = f"""
SELECT *, student_id IN (SELECT student_id FROM {FULL_RANKING_SQL} WHERE merit_rank <= 3) AS holds_award
FROM (
    SELECT DISTINCT change_id, unnest(['term1_avg', 'final_avg']) AS mark_name, row_id, g.student_id, editor_id,
           unnest([g.term1_avg, g.final_avg]) AS old_mark, unnest([c.term1_avg, c.final_avg]) AS new_mark
    FROM grade_changes c JOIN grades g USING (row_id) WHERE op <> 'delete'
) WHERE abs(round(new_mark * 1e6) - round(old_mark * 1e6)) >= 20e6
"""


def stream_mark_alerts(
    spark: SparkSession, data_dir: str, points: float = ALERT_THRESHOLD_POINTS
) -> DataFrame:
    """Alert when a streamed correction changes a stored average by at least ``points``; flag scholarship holders."""
    grades = read_grades(spark, data_dir)
    changes = _stream_monitored_changes(spark, data_dir)
    alerts = new_table(spark, "mark_alerts")
    raise_alerts(
        changes,
        grades,
        merit_ranking(grades),
        alerts,
        _new_checkpoint_dir(spark),
        points=points,
    ).awaitTermination()
    return alerts.read()
