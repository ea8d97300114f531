"""Helpers for joining results back to an input DataFrame that may have arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unused_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "_work_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def left_join_on_keys(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe left join.

    ``join_keys`` maps key columns of ``lookup_df`` to expressions over ``df``. The expressions are evaluated before
    the shuffle, so text that is only used to derive a key is not shuffled. Hot keys are split to handle skew.
    """
    prefix = unused_prefix(df)
    keyed = df.withColumns({prefix + name: key for name, key in join_keys.items()})
    renamed = lookup_df.toDF(*[prefix + name for name in lookup_df.columns])
    joined = join_group_aggregates(
        keyed, renamed, [prefix + name for name in join_keys], "left"
    )
    value_cols = {
        name: F.col(prefix + name)
        for name in lookup_df.columns
        if name not in join_keys
    }
    return joined.withColumns(value_cols).drop(*renamed.columns)
