"""Catalog tables with atomic writes.

A failed overwrite destroys a Parquet table, and an interrupted append leaves partial output behind.
To avoid this, rows are written to a new partition of the managed table ``<name>_versions``, and readers use the
view ``<name>``, which selects the published partitions. A single ``ALTER VIEW`` publishes a write. Each table
supports one writer at a time; readers only need ``spark.table(name)`` or SQL.

Upserts are merge-on-read: a merge writes only its new rows and tombstones for the keys it replaces. The view
filters out older rows with those keys until `Table.compact` rewrites the table. `Table.read` returns the same rows
as the view, but shuffles only the keys of possibly superseded rows, plus those among them that may still be live.
"""

from __future__ import annotations

import json
import math
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import reduce
from itertools import takewhile
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.schema import Field, names
from laurel.scratch import is_staged, stage

# How long to retain a superseded version for readers that opened the table before it was replaced.
RETENTION = timedelta(hours=6)

# Target file size for compaction.
_TARGET_FILE_BYTES = 32 << 20

# Parquet tables do not preserve NOT NULL, so this column comment marks non-nullable columns.
_REQUIRED_COMMENT = "required"

# Versions written by this process, which never expires any others.
_own_versions: set[str] = set()


@dataclass(frozen=True)
class _Manifest:
    """A table's published state, stored as a comment in the view definition so that both change atomically.

    Version names start with their write number. ``merges`` lists the versions that supersede older rows by ``key``.
    ``replacements`` maps each version that overwrote all earlier ones to its publish time.
    """

    bucket_by: list[str] = field(default_factory=list)
    buckets: int = 1
    writes: int = 0
    versions: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    replacements: dict[str, float] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def rows_of(self, storage_table: str) -> str:
        """Build the FROM and WHERE clauses that select the published rows."""
        base_sql = f"FROM {storage_table} kept WHERE {_version_filter_sql('kept', self.versions)} AND NOT kept.table_removal"
        if not self.merges:
            return base_sql
        return f"{base_sql} AND NOT EXISTS (SELECT 1 {self.removals_of(storage_table)} AND {self.hides()})"

    def removals_of(self, storage_table: str) -> str:
        """Build the FROM and WHERE clauses that select the tombstones written by merges."""
        return f"FROM {storage_table} later WHERE {_version_filter_sql('later', self.merges)} AND later.table_removal"

    def hides(self) -> str:
        """Build the SQL condition under which the tombstone aliased ``later`` deletes the row aliased ``kept``."""
        key_condition = " AND ".join(
            f"later.{name} <=> kept.{name}" for name in map(_quote_identifier, self.key)
        )
        return f"{key_condition} AND later.table_version > kept.table_version"


class _VersionStats(NamedTuple):
    """File, row and byte counts for one version, excluding files with no rows."""

    files: int = 0
    rows: int = 0
    bytes: int = 0


def _version_filter_sql(alias: str, versions: Sequence[str]) -> str:
    return (
        f"{alias}.table_version IN ({', '.join(map(repr, versions))})"
        if versions
        else "false"
    )


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, in ``location`` (default: the session's warehouse)."""
    escaped_location = (location or "").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)}"
        + (f" LOCATION '{escaped_location}'" if location else "")
    )


def _quote_identifier(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _column_ddl(column: Field) -> str:
    sql_type = f"VARCHAR({column.max_length})" if column.max_length else column.type
    return f"{_quote_identifier(column.name)} {sql_type}" + (
        f" COMMENT '{_REQUIRED_COMMENT}'" if column.required else ""
    )


def _column_select_sql(column: Field, rows: DataFrame, required: bool = False) -> str:
    value_sql = (
        _quote_identifier(column.name) if column.name in rows.columns else "NULL"
    )
    null_error_sql = f"raise_error('Required column {column.name} cannot be null')"
    return f"{f'coalesce({value_sql}, {null_error_sql})' if required else value_sql} AS {_quote_identifier(column.name)}"


def _bucket_id(manifest: _Manifest) -> Column:
    return F.pmod(F.xxhash64(*manifest.bucket_by), F.lit(manifest.buckets)).cast("int")


def _parse_write_number(version: str) -> int:
    return int(version.partition("_")[0])


class Table:
    """A handle to a versioned table, named ``database.table``.

    Writes resolve columns by name: extra columns are ignored and missing columns are set to null.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self._view = _quote_identifier(name)
        self._storage = _quote_identifier(f"{name}_versions")
        self._measured: dict[str, _VersionStats] = {}

    def companion(self, suffix: str) -> Table:
        """Return the table ``<name>_<suffix>``, which holds a job's auxiliary data for this table."""
        return Table(self.spark, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._view)

    def create(
        self, fields: Sequence[Field], bucket_by: Sequence[str] = (), buckets: int = 1
    ) -> Table:
        """Create an empty table if it does not exist.

        Rows are partitioned into ``buckets`` by a hash of ``bucket_by`` and sorted by those columns; see `matching`.
        """
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._storage} (table_removal BOOLEAN, "
                f"{', '.join(map(_column_ddl, fields))}, table_version STRING, table_bucket INT) "
                "USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (table_version, table_bucket)"
            )
            self._define_view("CREATE", fields, _Manifest(list(bucket_by), buckets))
        return self

    def create_like(
        self, rows: DataFrame, bucket_by: Sequence[str] = (), buckets: int = 1
    ) -> Table:
        """Create an empty table with the schema of ``rows`` if it does not exist."""
        return self.create(
            [Field(name, sql_type) for name, sql_type in rows.dtypes],
            bucket_by,
            buckets,
        )

    def drop(self) -> Table:
        """Drop the table and its data if it exists. Also handles an unversioned table with the same name."""
        if self.exists():
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(self._view).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {self._view}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self._storage}")
        return self

    def fields(self) -> list[Field]:
        """Read the table's columns and constraints from the catalog."""
        fields = []
        description = self.spark.sql(f"DESCRIBE {self._storage}").collect()
        for name, sql_type, comment in takewhile(
            lambda row: row.col_name != "table_version", description[1:]
        ):
            varchar_match = re.fullmatch(r"varchar\((\d+)\)", sql_type)
            sql_type, max_length = (
                ("string", int(varchar_match[1])) if varchar_match else (sql_type, None)
            )
            fields.append(
                Field(name, sql_type, comment == _REQUIRED_COMMENT, max_length)
            )
        return fields

    def add_columns(self, *columns: Field) -> None:
        """Add any ``columns`` missing from the table. Required columns can only be added to an empty table."""
        view_columns = self.spark.table(self._view).columns
        missing_from_view = [
            column for column in columns if column.name not in view_columns
        ]
        if not missing_from_view:
            return
        if (
            any(column.required for column in missing_from_view)
            and not self.read().isEmpty()
        ):
            raise ValueError(
                f"{self.name} has rows that would have no value in a new required column"
            )
        storage_fields = self.fields()
        if missing_from_storage := [
            column
            for column in missing_from_view
            if column.name not in names(storage_fields)
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._storage} ADD COLUMNS ({', '.join(map(_column_ddl, missing_from_storage))})"
            )
        self._define_view(
            "ALTER", [*storage_fields, *missing_from_storage], self._published()
        )

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return a snapshot of the published rows, unaffected by later writes.

        ``row_filter`` runs before tombstones are applied, so a merged table is scanned once instead of three times.
        It must evaluate each row independently, and preserve the merge key and any unrecognized columns.
        If it returns many rows it should stage them: then only possibly superseded rows are shuffled, and
        the result is staged too.
        """
        if (
            self.spark.catalog.tableExists(self._storage)
            and (manifest := self._published()).merges
        ):
            return (
                self._picked(manifest, row_filter)
                if row_filter
                else self._rows(manifest, F.lit(True))
            )
        rows = self.spark.table(self._view)
        return row_filter(rows) if row_filter else rows

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with ``keys`` on the bucket columns, reading only the matching buckets."""
        return join_group_aggregates(
            self._in_buckets_of(keys), keys, self._published().bucket_by, "left_semi"
        )

    def find(self, **values: Column | int | str) -> DataFrame:
        """Look up rows by one value per bucket column. The filter is pushed down to the scan of that bucket."""
        rows = self._in_buckets_of(
            self.spark.sql("VALUES 0").withColumns(
                {name: F.lit(value) for name, value in values.items()}
            )
        )
        return rows.where(
            reduce(and_, [F.col(name) == value for name, value in values.items()])
        )

    def is_new(self) -> bool:
        """Return whether the table has no published writes yet."""
        return not self._published().versions

    def needs_compaction(self) -> bool:
        """Return whether the data spans multiple versions or the last write was never published."""
        manifest = self._published()
        return (
            len(manifest.versions) > 1
            or max(map(_parse_write_number, self._stored_versions()), default=0)
            > manifest.writes
        )

    def progress(self, job: str) -> int | None:
        """Return the last position that ``job`` committed with a write."""
        return self._published().progress.get(job)

    def replace(
        self,
        rows: DataFrame,
        progress: Mapping[str, int] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite all of the table's data and recorded progress with ``rows`` and ``progress``.

        If ``gather`` is false, rows are not shuffled by bucket: each task writes its own file to each bucket.
        """
        current_manifest = self._published()
        base_manifest = replace(
            current_manifest, versions=[], merges=[], progress=dict(progress or {})
        )
        self._publish(rows, None, current_manifest, base_manifest, gather=gather)

    def append(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Append ``rows`` without rewriting existing data, and commit ``progress`` atomically with them."""
        current_manifest = self._published()
        self._publish(
            rows,
            None,
            current_manifest,
            replace(
                current_manifest,
                progress={**current_manifest.progress, **(progress or {})},
            ),
        )

    def merge(
        self,
        rows: DataFrame,
        replacing: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Delete existing rows that match ``replacing`` on all of its columns (the merge key), and `append` ``rows``.

        Existing rows are not read or rewritten. All merges between two compactions must use the same merge key.
        """
        current_manifest = self._published()
        if current_manifest.merges and current_manifest.key != replacing.columns:
            raise ValueError(
                f"{self.name} is merged by {', '.join(current_manifest.key)} until it is compacted"
            )
        base_manifest = replace(
            current_manifest,
            key=replacing.columns,
            progress={**current_manifest.progress, **(progress or {})},
        )
        self._publish(
            rows,
            replacing if current_manifest.versions else None,
            current_manifest,
            base_manifest,
        )

    def compact(self, max_files: int | None = None) -> None:
        """Compact all appends and merges into one version of well-sized files, preserving rows and progress.

        Unbucketed tables are coalesced to avoid a shuffle.
        """
        current_manifest = self._published()
        if not current_manifest.bucket_by:
            target_file_count = max(
                math.ceil(self._bytes_of(current_manifest) / _TARGET_FILE_BYTES), 1
            )
            max_files = min(target_file_count, max_files or target_file_count)
        self._publish(
            self.read(),
            None,
            current_manifest,
            replace(current_manifest, versions=[], merges=[]),
            max_files,
        )

    def expire(self, retention: timedelta = RETENTION) -> list[str]:
        """Drop versions written by this process that failed or were superseded at least ``retention`` ago.

        Returns the statements that drop other processes' expired versions, for the data owner to run.
        A write is considered failed once another has been published in its place.
        """
        manifest = self._published()
        cutoff_time = time.time() - retention.total_seconds()
        cutoff_version = max(
            (
                name
                for name, published_at in manifest.replacements.items()
                if published_at <= cutoff_time
            ),
            default="",
        )
        first_write_number = (
            _parse_write_number(manifest.versions[0]) if manifest.versions else 1
        )
        pending_statements = []
        for version, partitions in self._stored_versions().items():
            in_published_range = (
                first_write_number <= _parse_write_number(version) <= manifest.writes
            )
            if version not in manifest.versions and (
                in_published_range or version < cutoff_version
            ):
                statement = f"ALTER TABLE {self._storage} DROP IF EXISTS {', '.join(partitions)}"
                if version in _own_versions:
                    self.spark.sql(statement)
                    _own_versions.remove(version)
                else:
                    pending_statements.append(statement)
        return pending_statements

    def unpublished_versions(self) -> list[str]:
        """Return the versions in ``<name>_versions`` that the view does not reference."""
        return sorted(self._stored_versions().keys() - self._published().versions)

    def footprint(self) -> tuple[int, int]:
        """Return the non-empty file count and row count across all stored versions."""
        version_stats = self._sizes_of(list(self._stored_versions()))
        return sum(stats.files for stats in version_stats), sum(
            stats.rows for stats in version_stats
        )

    def _publish(
        self,
        rows: DataFrame,
        delete_keys: DataFrame | None,
        current_manifest: _Manifest,
        base_manifest: _Manifest,
        max_files: int | None = None,
        gather: bool = True,
    ) -> None:
        """Write a new version and switch the view from ``current_manifest`` to ``base_manifest`` plus that version."""
        fields = self.fields()
        version = f"{current_manifest.writes + 1:010}_{uuid.uuid4().hex[:8]}"
        output_df = rows.selectExpr(
            "false table_removal",
            *[_column_select_sql(column, rows, column.required) for column in fields],
        )
        if delete_keys is not None:
            output_df = output_df.union(
                delete_keys.selectExpr(
                    "true",
                    *[_column_select_sql(column, delete_keys) for column in fields],
                )
            )
        if current_manifest.bucket_by:
            output_df = output_df.withColumn(
                "table_bucket", _bucket_id(current_manifest)
            )
            output_df = (
                output_df.hint("rebalance", "table_bucket") if gather else output_df
            )
        if max_files:
            output_df = output_df.coalesce(max_files)
        if current_manifest.bucket_by:
            output_df = output_df.sortWithinPartitions(
                "table_bucket", *current_manifest.bucket_by
            )
        partition_spec = f"table_version = '{version}', table_bucket" + (
            "" if current_manifest.bucket_by else " = 0"
        )
        _own_versions.add(version)
        rows.sparkSession.sql(
            f"INSERT INTO {self._storage} PARTITION ({partition_spec}) TABLE {{rows}}",
            rows=output_df,
        )
        if self._published() != current_manifest:
            raise RuntimeError(
                f"{self.name} was changed by another writer, so this write was not published"
            )

        merges = (
            base_manifest.merges
            if delete_keys is None
            else [*base_manifest.merges, version]
        )
        new_manifest = replace(
            base_manifest,
            writes=current_manifest.writes + 1,
            versions=[*base_manifest.versions, version],
            merges=merges,
        )
        is_overwrite = current_manifest.versions and not base_manifest.versions
        if is_overwrite:
            oldest_version = min(self._stored_versions(), default=version)
            retained_replacements = {
                name: published_at
                for name, published_at in current_manifest.replacements.items()
                if name > oldest_version
            }
            new_manifest = replace(
                new_manifest,
                replacements={**retained_replacements, version: time.time()},
            )
        self._define_view("ALTER", fields, new_manifest)
        if is_overwrite:
            self.expire(RETENTION)

    def _in_buckets_of(self, keys: DataFrame) -> DataFrame:
        manifest = self._published()
        rows = self.spark.table(self._view)
        if not manifest.bucket_by:
            raise ValueError(f"{self.name} has no buckets")
        keys = keys.select(
            [
                F.col(name).cast(rows.schema[name].dataType)
                for name in manifest.bucket_by
            ]
        )
        bucket_ids = [
            row[0] for row in keys.select(_bucket_id(manifest)).distinct().collect()
        ]
        return self._rows(manifest, F.col("table_bucket").isin(bucket_ids))

    def _rows(self, manifest: _Manifest, predicate: Column) -> DataFrame:
        rows = self.spark.sql(
            f"SELECT * {replace(manifest, merges=[]).rows_of(self._storage)}"
        ).where(predicate)
        if manifest.merges:
            tombstones = self.spark.sql(
                f"SELECT * {manifest.removals_of(self._storage)}"
            )

            def apply_tombstones(df: DataFrame) -> DataFrame:
                return df.alias("kept").join(
                    tombstones.alias("later"), F.expr(manifest.hides()), "left_anti"
                )

            precedes_last_merge = F.col("table_version") < manifest.merges[-1]
            delete_candidates, unaffected_df = split_by_candidate_keys(
                rows.where(precedes_last_merge), tombstones, manifest.key
            )
            # The first join needs only keys, so superseded rows are dropped before full rows are shuffled.
            live_candidates, _ = split_by_candidate_keys(
                delete_candidates,
                apply_tombstones(delete_candidates),
                [*manifest.key, "table_version"],
            )
            rows = unaffected_df.union(apply_tombstones(live_candidates)).union(
                rows.where(~precedes_last_merge)
            )
        return rows.select(
            *map(_quote_identifier, self.spark.table(self._view).columns)
        )

    def _picked(
        self, manifest: _Manifest, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        stored_df = self.spark.sql(
            f"SELECT * {replace(manifest, merges=[]).rows_of(self._storage)}"
        )
        tombstones = self.spark.sql(f"SELECT * {manifest.removals_of(self._storage)}")
        rows = row_filter(
            stored_df.select(
                *map(_quote_identifier, self.spark.table(self._view).columns),
                "table_version",
            )
        )

        def apply_tombstones(df: DataFrame) -> DataFrame:
            return df.alias("kept").join(
                tombstones.alias("later"), F.expr(manifest.hides()), "left_anti"
            )

        if not is_staged(rows):
            return apply_tombstones(rows).drop("table_version")
        delete_candidates, unaffected_df = split_by_candidate_keys(
            rows, tombstones, manifest.key
        )
        return stage(
            unaffected_df.union(apply_tombstones(delete_candidates)).drop(
                "table_version"
            )
        )

    def _bytes_of(self, manifest: _Manifest) -> int:
        return sum(stats.bytes for stats in self._sizes_of(manifest.versions))

    def _sizes_of(self, versions: Sequence[str]) -> list[_VersionStats]:
        """Return stats for each version. Versions are immutable, so only those not cached on this handle are scanned."""
        if uncached_versions := [
            version for version in versions if version not in self._measured
        ]:
            file_stats = self.spark.sql(
                "SELECT table_version, _metadata.file_path, _metadata.file_size, count(*) AS row_count "
                f"FROM {self._storage} kept WHERE {_version_filter_sql('kept', uncached_versions)} GROUP BY ALL"
            )
            totals = file_stats.groupBy("table_version").agg(
                F.count("*"), F.sum("row_count"), F.sum("file_size")
            )
            stats_by_version = {
                version: _VersionStats(*stats) for version, *stats in totals.collect()
            }
            self._measured |= {
                version: stats_by_version.get(version, _VersionStats())
                for version in uncached_versions
            }
        return [self._measured[version] for version in versions]

    def _stored_versions(self) -> dict[str, list[str]]:
        """Map each stored version to its SQL partition specs."""
        versions: dict[str, list[str]] = {}
        for row in self.spark.sql(f"SHOW PARTITIONS {self._storage}").collect():
            version, bucket = re.findall(r"=(\w+)", row.partition)
            versions.setdefault(version, []).append(
                f"PARTITION (table_version = '{version}', table_bucket = {bucket})"
            )
        return versions

    def _define_view(
        self, ddl_command: str, fields: Sequence[Field], manifest: _Manifest
    ) -> None:
        manifest_json = json.dumps(asdict(manifest)).replace("*", "\\u002a")
        columns = ", ".join(map(_quote_identifier, names(fields)))
        self.spark.sql(
            f"{ddl_command} VIEW {self._view} AS SELECT /* {manifest_json} */ {columns} {manifest.rows_of(self._storage)}"
        )

    def _published(self) -> _Manifest:
        view_metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._view} AS JSON").collect()[0][0]
        )
        return _Manifest(
            **json.loads(
                view_metadata["view_text"].partition("/*")[2].partition("*/")[0]
            )
        )
