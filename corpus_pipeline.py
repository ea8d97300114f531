"""From raw documents to a training mix: filter, deduplicate twice, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve their input columns. Edge-case rows are handled by each stage's underlying operator.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm.decontamination import flag_contamination
from laurel.llm.jaccard import drop_near_duplicates
from laurel.llm.mixing import mix_sources
from laurel.llm.quality_rules import WORD_PATTERN, evaluate_quality
from laurel.llm.queries import read_table
from laurel.llm.substring_dedup import remove_repeated_substrings
from laurel.scratch import drop_staged, stage
from laurel.session import build_session

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive, or outliers for their source."""
    return _apply_preserving_columns(
        docs, lambda df: evaluate_quality(df).where("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings, update ``n_chars``, and drop documents that lose all their words."""

    def deduplicate_text(df: DataFrame) -> DataFrame:
        is_unchanged = F.size("removed_spans") == 0
        new_values = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
        updates = {
            name: F.when(is_unchanged, F.col(name)).otherwise(
                new_values[name].cast(sql_type)
            )
            for name, sql_type in df.dtypes
            if name in new_values
        }
        return (
            remove_repeated_substrings(df)
            .where(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
            .withColumns(updates)
        )

    return _apply_preserving_columns(docs, deduplicate_text)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the benchmark table of ``sf_dir``."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).where(~F.col("contaminated"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in ``sf_dir``. Each result is written as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        previous_docs = docs
        docs = stage(transform(spark, docs, sf_dir))
        drop_staged(previous_docs)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return only the input columns, temporarily renaming extra ones to avoid collisions."""
    aliases = [
        name if name in _DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
