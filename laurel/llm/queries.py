"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laurel.llm.decontamination import flag_contamination
from laurel.llm.jaccard import find_near_duplicate_groups
from laurel.llm.kneser_ney import train_language_model
from laurel.llm.licenses import scan_licenses
from laurel.llm.mixing import mix_sources
from laurel.llm.perplexity import filter_by_perplexity
from laurel.llm.quality_rules import evaluate_quality
from laurel.llm.substring_dedup import remove_repeated_substrings
from laurel.llm.token_counts import count_tokens, build_length_histogram
from laurel.llm.toxicity import score_toxicity, train_toxicity

# Broadcast up to this many ids to avoid shuffling the texts. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, its quantile and the tokens retained at that context length."""
    return build_length_histogram(
        count_tokens(read_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and report the matching item."""
    flagged = flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_tiles = F.coalesce(F.array_size("tiles"), F.lit(0)).alias("n_tiles")
    return flagged.select(
        "doc_id",
        "contaminated",
        "n_items",
        "item_id",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        n_tiles,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count at 0.9 Jaccard similarity on three-word shingles."""
    grouped = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removal counts from 100-byte substring deduplication and a digest of the remainder."""
    n_removed = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, ``kept`` flag and failed adaptive rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 20% ``held_out`` split is excluded from training for use in evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag under a trigram model of all documents labelled as good."""
    docs = read_table(spark, data_dir, "documents")
    good_ids = (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    train_docs = docs.join(
        F.broadcast(good_ids) if good_ids.count() <= MAX_BROADCAST_IDS else good_ids,
        "doc_id",
        "semi",
    )
    scored = filter_by_perplexity(docs, train_language_model(train_docs))
    return scored.select("doc_id", "lang", "n_words", "perplexity", "threshold", "kept")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text license match and declared licenses."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    n_licenses = F.size("licenses").alias("n_licenses")
    return scanned.select(
        "doc_id",
        "canonical_sha256",
        "license_id",
        n_licenses,
        F.array_join("licenses", ",").alias("licenses"),
    )
