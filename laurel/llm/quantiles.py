"""A mergeable quantile sketch stored as DataFrame rows, based on Masson, Rim and Lee, "DDSketch" (2019).

A sketch counts non-negative values in buckets whose bounds grow geometrically, so its size depends on the
value range rather than the row count. Sketches merge by adding their counts, which makes quantiles
independent of partitioning, merge order and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_LOG_GROWTH = math.log1p(RELATIVE_ERROR)
# The upper bound of this bucket underflows to exactly zero.
_ZERO_BUCKET = -(2**31)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per group, as rows of ``keys``, ``bucket`` and ``n``. Null values are ignored."""
    bucket = F.when(value > 0, F.ceil(F.log(value) / _LOG_GROWTH)).otherwise(
        _ZERO_BUCKET
    )
    return (
        df.where(value.isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count ``n`` and the named quantiles, overestimated by at most `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "share", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    upper_bound = F.exp(F.col("bucket") * _LOG_GROWTH)
    quantile_cols = [
        F.min(F.when(F.col("share") >= p, upper_bound)).alias(name)
        for name, p in probabilities.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
