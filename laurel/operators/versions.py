"""Grade row versioning: deduplication, applying corrections and building version history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.functions.text import normalize_key_columns
from laurel.operators.joins import join_sparse, split_by_candidate_keys
from laurel.operators.ordering import with_running_total
from laurel.schema import GRADE_COLUMNS, GRADE_KEY, MARK_COLUMNS
from laurel.scratch import stage
from laurel.session import small_tasks

# Corrections are applied in event-time order, not arrival order.
CHANGE_ORDER = ["changed_at", "change_id"]


def is_delete() -> Column:
    """Return whether a change is a delete. Every other operation is treated as an upsert."""
    return F.col("op") == "delete"


def get_latest_rows(
    df: DataFrame, key: Sequence[Column | str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the latest row per ``key`` by ``order``, with ``measures`` aggregated over all rows of that key.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of skew.
    """
    latest = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_latest")
    measure_exprs = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*key).agg(latest, *measure_exprs).select("_latest.*", *measures)


def deduplicate(grades: DataFrame) -> DataFrame:
    """Keep the last-loaded row per student, term, class and subject, with a ``copies`` count and ``conflicting`` flag.

    Key hashes are counted first. A row with a unique hash has no duplicates, so it can skip the shuffle.
    """
    hashed = grades.withColumn(
        "_key_hash", F.xxhash64(*normalize_key_columns(GRADE_KEY))
    )
    with small_tasks(grades):
        duplicate_hashes = stage(
            hashed.groupBy("_key_hash").count().where(F.col("count") > 1)
        )
    candidates, unique_rows = (
        df.drop("_key_hash")
        for df in split_by_candidate_keys(hashed, duplicate_hashes, ["_key_hash"])
    )
    values = F.struct("credit_hours", *MARK_COLUMNS)
    has_conflict = F.min(values) != F.max(values)
    latest = get_latest_rows(
        candidates,
        normalize_key_columns(GRADE_KEY),
        ["row_id"],
        copies=F.count("*"),
        conflicting=has_conflict,
    )
    return latest.unionByName(
        unique_rows.withColumns(
            {"copies": F.lit(1).cast("bigint"), "conflicting": F.lit(False)}
        )
    )


def get_latest_changes(changes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each row."""
    return get_latest_rows(changes, [*by, "row_id"], CHANGE_ORDER)


def apply_latest_changes(grades: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_changes` to ``grades``."""
    candidates, unmatched = split_by_candidate_keys(grades, latest_changes, ["row_id"])
    unchanged = unmatched.unionByName(
        candidates.join(latest_changes, "row_id", "left_anti")
    )
    return unchanged.unionByName(
        latest_changes.where(~is_delete()).select(grades.columns)
    )


def build_version_history(grades: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each grade row, with validity periods. Version 0 is the stored row."""
    distinct_changes = changes.select(
        "row_id", *CHANGE_ORDER, is_delete().alias("deleted"), *GRADE_COLUMNS
    ).distinct()
    change_versions = with_running_total(
        distinct_changes, ["row_id"], CHANGE_ORDER
    ).withColumnsRenamed(
        {"running": "version_no", "changed_at": "valid_from", "following": "valid_to"}
    )
    first_changes = changes.groupBy("row_id").agg(F.min("changed_at").alias("valid_to"))
    base_versions = join_sparse(grades, first_changes, ["row_id"])
    base_versions = base_versions.withColumns(
        {"version_no": F.lit(0), "deleted": F.lit(False)}
    )
    return base_versions.unionByName(change_versions, allowMissingColumns=True).select(
        "row_id",
        F.col("version_no").cast("int"),
        "change_id",
        "valid_from",
        "valid_to",
        "deleted",
        (F.col("valid_to").isNull() & ~F.col("deleted")).alias("is_current"),
        *GRADE_COLUMNS,
    )
