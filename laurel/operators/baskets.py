"""Market basket analysis of subjects taken by the same students.

*Items* have one row per ``student_id`` and ``subject_id``, with a ``value``; a student's items form a basket.
Aggregate the pairs by subject immediately, so they are combined map-side and never materialized or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates
from laurel.scratch import stage

# More subjects than one student would take: a larger basket indicates a shared or mistyped student id.
LARGE_BASKET = 200


def filter_frequent_subjects(items: DataFrame, min_students: int) -> DataFrame:
    """Keep the ``items`` whose subject is taken by at least ``min_students`` students."""
    frequent_subjects = (
        items.groupBy("subject_id").count().where(F.col("count") >= min_students)
    )
    return join_group_aggregates(items, frequent_subjects, ["subject_id"], "left_semi")


def _generate_pairs(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate the subject pairs for `find_co_occurrences`. Baskets must have a known, bounded size."""
    basket = F.sort_array(F.collect_list(F.struct("subject_id", "value"))).alias(
        "basket"
    )
    remaining_items = F.slice("basket", F.col("position") + 2, F.size("basket"))
    return (
        items.groupBy("student_id", *by)
        .agg(basket)
        .select("*", F.posexplode("basket").alias("position", "item"))
        .select(
            "student_id",
            *by,
            F.col("item.subject_id").alias("subject_a"),
            F.col("item.value").alias("value_a"),
            F.inline(remaining_items).alias("subject_b", "value_b"),
        )
    )


def find_co_occurrences(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every pair ``subject_a`` < ``subject_b`` in each basket, with their values.

    Baskets are salted into blocks of about `LARGE_BASKET` items. Each pair of blocks forms a tile, and each
    subject pair is emitted by exactly one tile.
    """
    large_baskets = stage(
        items.groupBy("student_id", *by).count().where(F.col("count") > LARGE_BASKET)
    )
    num_blocks = F.col("blocks")

    def get_block_id(subject_column: str) -> Column:
        return F.pmod(F.xxhash64(subject_column), num_blocks)

    def get_tile_id(block_a: Column, block_b: Column) -> Column:
        return F.least(block_a, block_b) * num_blocks + F.greatest(block_a, block_b)

    tiled = (
        join_group_aggregates(items, large_baskets, ["student_id", *by], "left")
        .withColumn(
            "blocks", F.coalesce(F.ceil(F.col("count") / LARGE_BASKET), F.lit(1))
        )
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumn(
            "tile", get_tile_id(get_block_id("subject_id"), F.col("other_block"))
        )
    )
    is_assigned_tile = F.col("tile") == get_tile_id(
        get_block_id("subject_a"), get_block_id("subject_b")
    )
    return (
        _generate_pairs(tiled, [*by, "blocks", "tile"])
        .where(is_assigned_tile)
        .drop("blocks", "tile")
    )
