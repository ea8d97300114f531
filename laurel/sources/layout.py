"""Lookup indexes for querying a table by student, course, subject or class.

One sort order cannot serve multiple keys, so the index stores a copy of every row per key. It is partitioned by
a hash bucket of the key value, and each file holds one key in sorted order: a lookup reads one bucket and skips
most of it using Parquet statistics. Each task sorts and writes its own input, so the copies are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.text import normalize_text
from laurel.session import configured, small_tasks
from laurel.sources.tables import Table

LOOKUPS = "lookups"
LOOKUP_KEYS = ("student_id", "course_id", "subject_id", "class_code")
BUCKETS_PER_KEY = 24

_LOOKUP_ENTRY_KEY = ["key_value", "key_column"]

# Otherwise Spark may assign the same partition of every union input to one task, mixing lookup keys in a file.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}


class Lookups:
    """A lookup index for a grade or ranking table, published as ``<table>_lookups``."""

    def __init__(self, table: Table):
        self._table = table
        self._copies = table.companion(LOOKUPS)

    def refresh(
        self, df: DataFrame | None = None, buckets_per_key: int = BUCKETS_PER_KEY
    ) -> Lookups:
        """Rebuild the index from ``df`` (default: the table's current rows) for each `LOOKUP_KEYS` column present."""
        df = self._table.read() if df is None else df
        keys = [key for key in LOOKUP_KEYS if key in df.columns]
        key_projections = [
            (
                _key_value(key, F.col(key)).alias("key_value"),
                F.lit(key).alias("key_column"),
            )
            for key in keys
        ]
        index_df = reduce(
            lambda left, right: left.union(right),
            [df.select(*projection, "*") for projection in key_projections],
        )
        with small_tasks(df, computed=True), configured(
            df.sparkSession, _DISABLE_UNION_PARTITIONING
        ):
            self._copies.create_like(
                index_df, _LOOKUP_ENTRY_KEY, buckets_per_key
            ).replace(index_df, gather=False)
        return self

    def lookup(self, key: str, value: int | str) -> DataFrame:
        """Return rows where ``key`` was ``value`` at the last refresh. Class codes ignore case and trailing spaces."""
        if key not in LOOKUP_KEYS or key not in self._copies.read().columns:
            raise ValueError(f"{self._table.name} is not arranged for lookups by {key}")
        lookup_value = _key_value(
            key, F.lit(value if key == "class_code" else int(value))
        )
        return self._copies.find(key_value=lookup_value, key_column=key).drop(
            *_LOOKUP_ENTRY_KEY
        )

    def value_counts(self) -> DataFrame:
        """Count the rows that `lookup` returns for each indexed key and value."""
        return (
            self._copies.read()
            .groupBy("key_column", "key_value")
            .agg(F.count("*").alias("row_count"))
        )


def _key_value(key: str, value: Column) -> Column:
    return normalize_text(value) if key == "class_code" else value.cast("string")
