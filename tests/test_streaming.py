from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laurel.operators.ranking import merit_ranking
from laurel.plans.database import overwrite_grades
from laurel.plans.refresh import ZeroHoursError, refresh_ranking
from laurel.queries.workspace import new_table
from laurel.sources.datasets import SCHEMAS
from laurel.streaming.grades import follow_changes, follow_grades, require_all_published
from laurel.streaming.monitors import mark_alerts, raise_alerts, track_activity
from laurel.streaming.runner import file_stream_reader, start_stream, deduplicate_stream
from laurel.streaming.sessions import track_sessions
from tests.builders import (
    START_TIME,
    make_arrow_table,
    make_change,
    make_df,
    grade,
    collect_sorted_tuples,
)
from tests.failures import stop_before_publishing


class StreamHarness:
    """Write batches to an input directory and restart the streaming query for each one."""

    def __init__(self, spark, tmp_path, dataset, start):
        self.dataset = dataset
        self.start = start
        self.numbers = count()
        self.folder = tmp_path / "arrivals"
        self.checkpoint = tmp_path / "position"
        self.folder.mkdir()
        self.stream = file_stream_reader(spark, SCHEMAS[dataset]).parquet(
            str(self.folder)
        )

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(self.dataset, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        self.resume()

    def resume(self):
        self.start(self.stream, str(self.checkpoint)).awaitTermination()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its final write and the checkpoint commit."""
        commits_dir = self.checkpoint / "commits"
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        self.resume()


def test_most_duplicates_are_dropped_before_stateful_shuffle(spark, tmp_path):
    spark.range(30_000).withColumn("id", F.col("id") % 3).write.parquet(
        f"{tmp_path}/copies"
    )
    stream_df = deduplicate_stream(
        file_stream_reader(spark, "id bigint").parquet(f"{tmp_path}/copies"), "id"
    )
    output_rows = []
    query = start_stream(
        stream_df,
        lambda batch: output_rows.extend(collect_sorted_tuples(batch.rows)),
        f"{tmp_path}/position",
    )
    query.awaitTermination()
    assert output_rows == [(0,), (1,), (2,)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 1000
    )


def test_new_grades_update_ranking_incrementally(spark, school, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "grades",
        lambda df, checkpoint: follow_grades(df, school.ranking, checkpoint),
    )

    def collect_ranking():
        return collect_sorted_tuples(
            school.ranking.read(),
            "student_id",
            "semester",
            "subject_count",
            "merit_avg",
            "merit_rank",
        )

    harness.deliver(grade(1, 90, semester=2), grade(2, 60, student_id=2))
    harness.repeat_last_batch()
    assert collect_ranking() == [(1, 2, 1, 90.0, 1), (2, 1, 1, 60.0, 2)]

    harness.deliver(grade(3, credit_hours=0))
    assert collect_ranking() == [(2, 1, 1, 60.0, 1)]
    with pytest.raises(ZeroHoursError):
        require_all_published(school.ranking)

    with stop_before_publishing(school.ranking), pytest.raises(
        Exception, match="Stopped"
    ):
        harness.deliver(grade(4, 70, credit_hours=80))
    assert collect_ranking() == [(2, 1, 1, 60.0, 1)]
    harness.resume()
    assert collect_ranking() == [
        (1, 1, 2, 70.0, 1),
        (1, 2, 1, 45.0, 3),
        (2, 1, 1, 60.0, 2),
    ]
    require_all_published(school.ranking)


def test_rejects_ranking_not_built_by_stream(spark, school, tmp_path):
    refresh_ranking(make_df(spark, "grades", [grade(1, 90)]), school.ranking)
    harness = StreamHarness(
        spark,
        tmp_path,
        "grades",
        lambda df, checkpoint: follow_grades(df, school.ranking, checkpoint),
    )
    with pytest.raises(ValueError, match="did not build"):
        harness.deliver(grade(2, 10, subject_id=2))
    assert collect_sorted_tuples(school.ranking.read(), "merit_avg") == [(90.0,)]


def test_handles_late_and_duplicate_changes(spark, school, tmp_path):
    overwrite_grades(
        make_df(spark, "grades", [grade(1), grade(2), grade(3)]), school.grades
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        "grade_changes",
        lambda df, checkpoint: follow_changes(df, school.grades, checkpoint),
    )
    harness.deliver(make_change(8, 1, 10, "delete"), make_change(9, 2, 10, mark=None))
    harness.repeat_last_batch()
    harness.deliver(
        make_change(7, 1, 5),
        make_change(6, 2, 10),
        make_change(9, 2, 10, mark=None),
        make_change(5, 4, 0),
    )
    stored_rows = collect_sorted_tuples(
        school.grades.read(), "row_id", "final_avg", "last_change_id"
    )
    assert stored_rows == [(2, None, 9), (3, 80, None), (4, 80, 5)]


def test_activity_counts_each_change_once_on_its_utc_day(spark, tmp_path):
    table = new_table(spark, "activity")
    harness = StreamHarness(
        spark,
        tmp_path,
        "grade_changes",
        lambda df, checkpoint: track_activity(df, table, checkpoint),
    )
    harness.deliver(make_change(1, 1, 0, "insert"), make_change(2, 1, 60 * 24 * 60))
    harness.deliver(
        make_change(1, 1, 0, "insert"),
        make_change(3, 1, 1, "delete", received_at=START_TIME + timedelta(days=2)),
    )
    harness.repeat_last_batch()
    assert collect_sorted_tuples(table.read()) == [
        (189, date(2026, 1, 10), 2, 1, 0, 1, 1, 2 * 86400 - 60),
        (189, date(2026, 3, 11), 1, 0, 1, 0, 0, 0),
    ]


def test_late_change_merges_two_sessions(spark, tmp_path):
    table = new_table(spark, "sessions")
    harness = StreamHarness(
        spark,
        tmp_path,
        "grade_changes",
        lambda df, checkpoint: track_sessions(df, table, checkpoint),
    )

    def collect_sessions():
        minute_offsets = [
            (F.unix_seconds(name) - START_TIME.timestamp()) / 60
            for name in ("started_at", "ended_at")
        ]
        return collect_sorted_tuples(
            table.read().select(*minute_offsets, "changes", "deletes", "students")
        )

    harness.deliver(
        make_change(1, 1, 10),
        make_change(2, 1, 70, "delete"),
        make_change(3, 1, 100.5),
        make_change(4, 1, 40, editor_id=None),
    )
    assert collect_sessions() == [
        (10, 10, 1, 0, 1),
        (70, 70, 1, 1, 1),
        (100.5, 100.5, 1, 0, 1),
    ]
    with stop_before_publishing(table), pytest.raises(Exception, match="Stopped"):
        harness.deliver(make_change(5, 1, 40, student_id=2), make_change(1, 1, 10))
    harness.resume()
    harness.repeat_last_batch()
    assert collect_sessions() == [(10, 70, 3, 1, 2), (100.5, 100.5, 1, 0, 1)]


def test_alerts_use_exact_threshold_and_are_deduplicated(spark, tmp_path):
    table = new_table(spark, "alerts")
    grades_df = make_df(
        spark, "grades", [grade(1, 44.1), grade(2, student_id=2, semester=0)]
    )
    ranking_df = merit_ranking(grades_df)
    harness = StreamHarness(
        spark,
        tmp_path,
        "grade_changes",
        lambda df, checkpoint: raise_alerts(
            df, grades_df, ranking_df, table, checkpoint
        ),
    )
    change_at_threshold = make_change(1, 1, 0, term1_avg=64.1, final_avg=64.099999)
    harness.deliver(
        change_at_threshold,
        change_at_threshold,
        make_change(2, 1, 0, "delete", mark=0),
        make_change(3, 99, 0, mark=0),
    )
    harness.repeat_last_batch()
    harness.deliver(
        change_at_threshold, make_change(4, 2, 0, term1_avg=None, final_avg=5)
    )
    assert collect_sorted_tuples(table.read()) == [
        (1, "term1_avg", 1, 1, 1, 44.1, 64.1, True),
        (4, "final_avg", 2, 2, 1, 80, 5, False),
    ]


def test_change_between_very_large_marks_raises_alert(spark):
    grades_df = make_df(spark, "grades", [grade(1, 2e20)])
    changes_df = make_df(
        spark, "grade_changes", [make_change(1, 1, 0, mark=2e20, final_avg=9e20)]
    )
    assert collect_sorted_tuples(
        mark_alerts(changes_df, grades_df, grades_df.select("student_id")), "mark_name"
    ) == [("final_avg",)]
