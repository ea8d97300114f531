"""Row numbering, ranking and quantiles that never sort a whole group in one task.

Rows are range-partitioned into partitions of similar size, regardless of key skew. Each task processes
its own partition, and tasks exchange only one small summary per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.scratch import stage

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_row_id(
    df: DataFrame, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add a consecutive ``row_id`` from ``start``, ordered by ``order_by`` if given, otherwise arbitrarily.

    The rows are staged, so the result is cheap to read twice and retried tasks produce the same ids.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    staged = stage(ordered.withColumn("row_id", F.monotonically_increasing_id()))
    partitioned = staged.withColumn("_slice", F.shiftright("row_id", _POSITION_BITS))
    position = F.col("row_id").bitwiseAND((1 << _POSITION_BITS) - 1)

    # The global window sees only one row per staged partition.
    partition_size = F.count("*")
    partition_offsets = partitioned.groupBy("_slice").agg(
        (
            start
            + F.sum(partition_size).over(Window.orderBy("_slice"))
            - partition_size
        ).alias("_first")
    )
    numbered = partitioned.join(F.broadcast(partition_offsets), "_slice").withColumn(
        "row_id", F.col("_first") + position
    )
    return numbered.select(staged.columns)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute a running total within each group of ``keys``, in ascending ``order_by`` order.

    Adds ``running`` (the cumulative weight including the row, or its row number if there is no ``weight``),
    ``total`` (the group's total weight) and ``following`` (the next row's value of the first ordering column).
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned = stage(
        df.orderBy(*keys, *order_by).withColumn("_slice", F.spark_partition_id())
    )
    local_keys = ["_slice", *keys]

    # Only a partition's first and last groups can span a boundary, so this has at most two rows per partition.
    group_window = Window.partitionBy(*keys)
    cross_partition_window = group_window.orderBy("_slice")
    boundary_groups = (
        partitioned.groupBy(*local_keys)
        .agg(F.sum(row_weight).alias("_weight"), F.min(order_by[0]).alias("_first"))
        .withColumns(
            {
                "_before": F.sum("_weight").over(cross_partition_window)
                - F.col("_weight"),
                "_following": F.lead("_first").over(cross_partition_window),
                "_total": F.sum("_weight").over(group_window),
                "_pieces": F.count("*").over(group_window),
            }
        )
        .where(F.col("_pieces") > 1)
    )

    local_window = Window.partitionBy(*local_keys)
    ordered_window = local_window.orderBy(*order_by)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return join_group_aggregates(
        partitioned, F.broadcast(boundary_groups), local_keys, "left"
    ).select(
        *df.columns,
        (
            F.sum(row_weight).over(cumulative_window) + F.coalesce("_before", F.lit(0))
        ).alias("running"),
        F.coalesce("_total", F.sum(row_weight).over(local_window)).alias("total"),
        F.coalesce(F.lead(order_by[0]).over(ordered_window), "_following").alias(
            "following"
        ),
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact quantiles from a ``histogram`` that holds a ``count`` for each group and distinct ``value``.

    Each entry of ``positions`` maps a group's size to a 1-based position among its ascending
    values. Returns one row per group with its ``total`` size and the value at each position.
    """
    last_position = F.col("running")
    first_position = last_position - F.col("count") + 1
    quantile_exprs = [
        F.max(
            F.when(
                position_fn(F.col("total")).between(first_position, last_position),
                F.col(value),
            )
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return (
        with_running_total(histogram, keys, [value], "count")
        .groupBy(*keys, "total")
        .agg(*quantile_exprs)
    )


def dense_rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: str, rank: str, *measures: Column
) -> DataFrame:
    """Return one row per group and distinct ``value``, with its ``tied_rows`` and dense ``rank``, highest first.

    Nulls rank last. Intended for low-cardinality values such as rounded averages: the window size is then
    bounded by the number of possible marks, regardless of group size.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(value))
    value_counts = df.groupBy(*keys, value).agg(
        F.count("*").alias("tied_rows"), *measures
    )
    return value_counts.withColumn(rank, F.dense_rank().over(rank_window))
