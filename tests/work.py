"""Collect task metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    tasks: int = 0
    scanned_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Record task metrics for the ``with`` block. The yielded metrics are populated only when the block exits."""
    jvm = spark._jvm
    scala_context = spark.sparkContext._jsc.sc()
    metrics = WorkloadMetrics()
    conf = (
        scala_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            scala_context.listenerBus().waitUntilEmpty()
            scala_context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "work").read_text().split("\n"):
            if line.startswith('{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                records_read = (
                    task_metrics["Input Metrics"]["Records Read"]
                    + task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )
                metrics.tasks += 1
                metrics.scanned_rows += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.written_rows += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.most_rows_in_a_task = max(
                    metrics.most_rows_in_a_task, records_read
                )
