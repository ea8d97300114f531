"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from laurel.session import configured, is_local
from laurel.sources.files import hadoop_path, qualify_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_staging_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_staged_in_scope: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "staged_in_scope", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="laurel-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory URI."""
    return qualify_path(spark, f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}")


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    The result survives executor loss, has no lineage, supports column pruning, and has a known
    size, so Spark can choose between a broadcast and a shuffle. Upstream shuffle files are
    cleaned up immediately.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    if (scope := _staged_in_scope.get()) is not None:
        scope.append((spark, staging_dir))
    with configured(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(staging_dir)
    staged_df = spark.read.schema(df.schema).parquet(staging_dir)
    _staging_dirs[staged_df] = staging_dir
    return staged_df


def stage_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Stage ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return staged_df, observation.get


def is_staged(df: DataFrame) -> bool:
    """Return whether ``df`` came from `stage` and can be reread without recomputation."""
    return df in _staging_dirs


def drop_staged(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames, which must not be read again. Unstaged DataFrames are ignored."""
    for df in dfs:
        if staging_dir := _staging_dirs.pop(df, None):
            _delete_dir(df.sparkSession, staging_dir)


def keep(staged_df: DataFrame) -> DataFrame:
    """Exclude a staged DataFrame from the current `scratch_scope` cleanup so it can be returned from the scope."""
    _staged_in_scope.get().remove((staged_df.sparkSession, _staging_dirs[staged_df]))
    return staged_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit. Also works as a decorator."""
    scope: list[tuple[SparkSession, str]] = []
    token = _staged_in_scope.set(scope)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for spark, staging_dir in scope:
            _delete_dir(spark, staging_dir)


def _delete_dir(spark: SparkSession, directory: str) -> None:
    filesystem, path = hadoop_path(spark, directory)
    filesystem.delete(path, True)
