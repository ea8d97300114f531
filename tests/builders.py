"""Builders for small test inputs. All names and marks are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from laurel.schema import MARK_COLUMNS
from laurel.sources.datasets import SCHEMAS

START_TIME = datetime(2026, 1, 10, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<bigint>": pa.list_(pa.int64()),
}


def grade_values(mark: float | None = 80.0, **overrides: object) -> dict:
    """Return defaults for the 20 grade columns, with ``mark`` in every mark column and ``overrides`` applied last."""
    return {
        "student_id": 1,
        "student_name": "Ana",
        "year": 2024,
        "semester": 1,
        "class_code": "1A",
        "course_id": 189,
        "course_name": "Course",
        "subject_id": 100,
        "subject_name": "Subject",
        "credit_hours": 40,
        **dict.fromkeys(MARK_COLUMNS, mark),
        "outcome": "passed",
        **overrides,
    }


def grade(row_id: int, mark: float | None = 80.0, **overrides: object) -> dict:
    """Build a row of the ``grades`` dataset."""
    return {"row_id": row_id, **grade_values(mark, **overrides)}


def make_sheet_line(load_id: int, line_no: int, **overrides: object) -> dict:
    """Build a row of the ``sheet_rows`` dataset."""
    default_cells = {name: str(value) for name, value in grade_values().items()}
    return {
        "load_id": load_id,
        "line_no": line_no,
        "received_at": START_TIME,
        **default_cells,
        **overrides,
    }


def make_change(
    change_id: int,
    row_id: int,
    offset_minutes: float,
    op: str = "update",
    **overrides: object,
) -> dict:
    """Build a grade change made and received ``offset_minutes`` after `START_TIME`."""
    changed_at = START_TIME + timedelta(minutes=offset_minutes)
    metadata = {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "received_at": changed_at,
        "editor_id": 1,
    }
    return {**metadata, **grade(row_id, **overrides)}


def make_arrow_table(dataset: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of ``dataset``."""
    columns = (column.split() for column in SCHEMAS[dataset].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns),
    )


def make_df(spark: SparkSession, dataset: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows`` with the schema of ``dataset``."""
    return spark.createDataFrame(make_arrow_table(dataset, rows))


def write_datasets(data_dir: Path, **datasets: Iterable[dict]) -> str:
    """Write ``datasets`` to ``data_dir`` as Parquet and return its path. Omitted datasets are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, datasets.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` of ``df`` (all by default) as tuples in ascending order, nulls first."""
    rows = (tuple(row) for row in df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
