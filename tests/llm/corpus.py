"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

# Names that the operators use for their own intermediate columns, and some that need quoting.
COLLIDING_COLUMNS = [
    "digest",
    "_work_digest",
    "_work_doc_id",
    "_group_doc_id",
    "_group__work_doc_id",
    "class",
    "band",
    "start",
    "count",
    "anchor",
    "item",
    "size",
    "weight",
    "rate",
    "limits",
    "counts",
    "n",
    "bucket",
    "row",
    "words",
    "key",
    "a.b",
    "x y",
]

_SYLLABLES = [
    "ba",
    "ke",
    "li",
    "mo",
    "nu",
    "ra",
    "se",
    "ti",
    "vo",
    "zé",
    "dan",
    "fel",
    "gu",
    "hö",
    "pi",
    "wa",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds share almost no word trigrams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = SCHEMA
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame with one document per text and IDs starting at 0."""
    return make_df(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    ).repartition(3)


def with_colliding_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMNS})


def in_order(docs: DataFrame) -> list[dict]:
    """Collect rows sorted by ID (nulls last) and text. Fail if a column from `with_colliding_columns` has changed."""
    rows = (
        docs.toArrow()
        .sort_by(
            [(name, "ascending") for name in ("doc_id", "text") if name in docs.columns]
        )
        .to_pylist()
    )
    if COLLIDING_COLUMNS[-1] in docs.columns:
        assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def column(rows: Iterable[dict], name: str) -> list:
    return [row[name] for row in rows]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "conversations"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
