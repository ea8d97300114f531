"""Helpers for inspecting a DataFrame's executed physical plan."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from laurel.session import configured


def executed_plan(df: DataFrame) -> JavaObject:
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows read by the leftmost scan in the physical plan."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return (
            executed_plan(df.select("*"))
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )
