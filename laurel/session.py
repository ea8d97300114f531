"""Spark session creation and tuning for the library's jobs."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming and iterative jobs rerun the same plans, so cache enough generated code to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark sizes tasks by Parquet bytes, but grade rows are roughly 20x larger in memory.
_SMALL_TASK_FACTOR = 8


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a session. Omit ``master`` to use the value from ``spark-submit``.

    Tables persist across sessions only with ``metastore``, which stores the catalog in the Hive metastore.
    """
    builder = SparkSession.builder.appName("laurel").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(rows: DataFrame, computed: bool = False) -> Iterator[None]:
    """Reduce the input size per task inside the block, for steps that sort or hash most of ``rows``.

    The shuffle partition count scales with ``rows`` to keep the data per task bounded. Getting the partition
    count of ``rows`` triggers all upstream shuffles, so it is estimated instead when ``computed`` is set.
    """
    spark = rows.sparkSession
    split_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    current_sizes = {
        split_size_key: spark.conf.get(split_size_key),
        advisory_size_key: spark.conf.get(advisory_size_key, None) or "64m",
    }
    with configured(
        spark,
        {
            name: str(max(_parse_byte_size(size) // _SMALL_TASK_FACTOR, 1))
            for name, size in current_sizes.items()
        },
    ):
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        input_partitions = (
            max(len(rows.inputFiles()), shuffle_partitions)
            if computed
            else rows.select().rdd.getNumPartitions()
        )
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    max(2 * input_partitions, shuffle_partitions)
                )
            },
        ):
            yield


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task list or read hundreds of files inside the block. Explicit session settings take precedence.

    By default, Spark lists a micro-batch with one task per file and reads at most 32 files per task.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        ),
    }
    return configured(
        spark,
        {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        },
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use where adaptive query execution cannot size them."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
