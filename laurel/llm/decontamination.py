"""Benchmark contamination detection that is robust to reordered, split or reformatted passages.

Documents and benchmark items are joined on seeds (token n-grams). Pairs that share enough seeds go through greedy
string tiling (see `tiling`), and an item counts as leaked when its tile coverage reaches the threshold. Tokens are
lower-cased runs of letters and digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.arrays import (
    RaggedArray,
    to_binary_array,
    from_binary_array,
    chunks,
    mix64,
    hash_windows,
    hash_words,
)
from laurel.llm.rows import left_join_on_keys, text_or_empty
from laurel.llm.tiling import Tile, greedy_string_tiling
from laurel.operators.joins import join_group_aggregates
from laurel.scratch import drop_staged, stage, stage_with_metrics

# Caps the seed Bloom filter at 2**21 64-bit words. A larger benchmark only lets more false positives reach the join.
_MAX_FILTER_BITS = 21
_PROBE_SHIFTS = (0, 6, 12)

_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [code if code > 127 or chr(code).isalnum() else 32 for code in range(256)], np.uint8
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]+"
_TILES_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in Tile._fields)}>>"


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Flag documents that cover at least ``min_coverage`` of an item with tiles of ``min_match`` or more tokens.

    ``benchmark`` has ``item_id`` and ``text``. Adds ``contaminated``, the number of matched items ``n_items``, and the
    ``item_id``, ``coverage`` and ``tiles`` (in token offsets) of the item with the highest coverage, breaking ties by
    smallest id. The last three columns are null for a clean document.

    Items are deduplicated by text, keeping the smallest id. On either side, a text that is null or has fewer than
    ``min_match`` tokens matches nothing. Each row is evaluated on its own text, so ids may be null or duplicated.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage must lie in (0, 1]"
        )
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "digest": F.xxhash64("text")}
    content = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(*[key.alias(name) for name, key in join_keys.items()], content)
    items = (
        benchmark.groupBy(content)
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("text"))
    )
    items = stage(items)

    pairs = _find_candidate_pairs(texts, items, min_match, min_coverage)
    pair_texts = join_group_aggregates(texts, pairs, list(join_keys)).join(
        items.select("item", F.col("text").alias("item_text")), "item"
    )
    schema = (
        f"doc_id long, digest long, item long, coverage double, tiles {_TILES_SCHEMA}"
    )
    matches = pair_texts.mapInArrow(
        partial(_compute_tiles, min_match=min_match), schema
    ).where(F.col("coverage") >= min_coverage)
    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "item"),
    )
    contaminated = (
        matches.distinct()
        .join(items.drop("text"), "item")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    contaminated = stage(
        contaminated.select(
            *join_keys, F.lit(True).alias("contaminated"), "n_items", "best.*"
        )
    )
    drop_staged(items, pairs)
    defaults = {"contaminated": False, "n_items": 0}
    return left_join_on_keys(docs, contaminated, join_keys).withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Find the document-item pairs whose shared seeds could reach ``min_coverage``.

    Every token of a tile is part of a shared seed, so the seeds give an upper bound on coverage.
    """
    schema = "item long, n_tokens long, seeds array<long>"
    item_seeds = items.select("item", "text").mapInArrow(
        partial(_extract_seeds, min_match=min_match), schema
    )
    seeds, metrics = stage_with_metrics(
        _prune_frequent_seeds(item_seeds, min_match, min_coverage), count=F.count("*")
    )
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds, metrics["count"])
    )

    schema = "doc_id long, digest long, n_tokens long, seeds array<long>"
    doc_seeds = texts.mapInArrow(
        partial(_extract_seeds, min_match=min_match, bloom=bloom), schema
    )
    doc_seeds = doc_seeds.select(
        "doc_id", "digest", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_counts = (
        doc_seeds.join(seeds, "seed")
        .groupBy("doc_id", "digest", "item", "n_tokens", "assumed")
        .count()
    )
    is_candidate = (F.col("assumed") + min_match * F.col("count")) / F.col(
        "n_tokens"
    ) >= min_coverage
    pairs = stage(shared_counts.where(is_candidate).select("doc_id", "digest", "item"))
    drop_staged(seeds)
    bloom.destroy()
    return pairs


def _prune_frequent_seeds(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as their combined coverage stays below ``min_coverage``.

    Without pruning, any document containing a phrase from the benchmark's template would pair with every item.
    ``assumed`` is the number of tokens covered by the pruned seeds.
    """
    seeds = item_seeds.select(
        "item", "n_tokens", F.posexplode("seeds").alias("place", "seed")
    )
    seeds = join_group_aggregates(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), ["seed"]
    )
    tokens = seeds.withColumn(
        "token", F.explode(F.sequence("place", F.col("place") + min_match - 1))
    )
    tokens = tokens.groupBy("item", "n_tokens", "token").agg(
        F.max("uses").alias("common")
    )
    tokens = tokens.withColumn(
        "assumed",
        F.count("*").over(Window.partitionBy("item").orderBy(F.desc("common"))),
    )
    cutoffs = tokens.where(F.col("assumed") / F.col("n_tokens") < min_coverage).groupBy(
        "item"
    )
    cutoffs = cutoffs.agg(
        F.min("common").alias("common"), F.max("assumed").alias("assumed")
    )
    rare_seeds = seeds.join(cutoffs, "item", "left").where(
        F.col("common").isNull() | (F.col("uses") < F.col("common"))
    )
    return rare_seeds.select(
        "seed", "item", "n_tokens", F.coalesce("assumed", F.lit(0)).alias("assumed")
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter. A seed's high bits select a word, and its low bits select the bits to set."""

    def build_probe_mask(shift: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")

    index_bits = min(n_seeds.bit_length() + 1, _MAX_FILTER_BITS)
    probes = seeds.select(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("word"),
        F.explode(F.array(*map(build_probe_mask, _PROBE_SHIFTS))),
    )
    nonzero_words = probes.groupBy("word").agg(F.bit_or("col").alias("bits")).toArrow()
    bitset = np.zeros(1 << index_bits, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _might_contain(bitset: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bits = bitset[
        (seeds.view(np.uint64) >> np.uint64(65 - len(bitset).bit_length())).view(
            np.int64
        )
    ]
    return (
        np.bitwise_and.reduce(
            [bits >> (seeds >> shift & 63) for shift in _PROBE_SHIFTS]
        )
        & 1
        == 1
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    content = from_binary_array(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
    )
    return hash_words(
        to_binary_array(
            RaggedArray(_ASCII_PUNCTUATION_TO_SPACE[content.values], content.offsets)
        )
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], min_match: int, bloom: Broadcast | None = None
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its token count and seeds, filtering the seeds through ``bloom`` if given."""
    for batch in chunks(batches):
        tokens = _tokenize(batch["text"])
        hashes = mix64(hash_windows(tokens, min_match)).view(np.int64)
        is_full_ngram = tokens.places() >= min_match - 1
        seeds = RaggedArray(hashes, tokens.offsets).where(
            is_full_ngram
            if bloom is None
            else is_full_ngram & _might_contain(bloom.value, hashes)
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_tokens", tokens.lengths
        )
        yield with_counts.append_column("seeds", seeds.to_arrow())


def _compute_tiles(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tile_type = pa.struct([(name, pa.int64()) for name in Tile._fields])
    for batch in chunks(batches):
        doc_tokens, item_tokens = _tokenize(batch["text"]), _tokenize(
            batch["item_text"]
        )
        tiles = [
            greedy_string_tiling(item_tokens.row(row), doc_tokens.row(row), min_match)
            for row in range(len(batch))
        ]
        n_covered = np.array(
            [sum(tile.length for tile in row_tiles) for row_tiles in tiles]
        )
        pairs = batch.select(["doc_id", "digest", "item"]).append_column(
            "coverage", n_covered / item_tokens.lengths
        )
        yield pairs.append_column("tiles", pa.array(tiles, pa.list_(tile_type)))
