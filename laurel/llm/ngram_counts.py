"""Sharded n-gram counting for Kneser-Ney smoothing.

Each text is tokenized on whitespace, padded with beginning-of-sequence (BOS) tokens and terminated by an
end-of-sequence (EOS) token. N-grams are sharded by their last two words, so a single shuffle co-locates each n-gram
with all its left extensions, which is enough to derive the counts for every order. Tasks pre-aggregate n-grams
map-side and send each shard one row of arrays.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurel.llm.arrays import (
    RaggedArray,
    argsort_by_shard,
    chunks,
    lengths_to_offsets,
    lag_words,
    concat_ranges,
    find_run_boundaries,
    hash_words,
)
from laurel.scratch import drop_staged, stage

# N-grams are several times larger than their source text. They are shuffled in up to this many passes, each of which
# cleans up its shuffle files, to keep disk usage close to the corpus size. The pass count does not affect results.
MAX_PASSES = 8
_MIN_PASS_BYTES = 64 << 20

# Target bytes of input text per n-gram shard.
SHARD_TEXT_BYTES = 5 << 20
_MAX_UNMERGED_NGRAMS = 1 << 20

_BEGIN = 0x243F6A8885A308D3
_END = 0x13198A2E03707344
_COUNT_COLUMNS = ["kind", "length", "key", "context", "suffix", "count", "occurrences"]
_NGRAM, _TOTAL, _SPECTRUM = range(3)


class NgramCounts(NamedTuple):
    """Counts for a single n-gram order.

    ``ngrams`` has each n-gram's ``key``, the keys of its ``context`` and ``suffix``, its raw ``occurrences`` and its
    ``count``: the raw count at the highest order, and the continuation count (distinct preceding words) below it.
    ``totals`` has the ``total`` count per ``context``. ``spectrum`` holds the counts of counts: the number of
    n-grams with each count from 1 to 4.
    """

    ngrams: DataFrame
    totals: DataFrame
    spectrum: Counter


def count_ngrams(
    texts: DataFrame, order: int, min_count: int, passes: int | None = None
) -> tuple[DataFrame, list[NgramCounts]]:
    """Return staged unigram counts (``key``, ``count``, ``occurrences``) and staged `NgramCounts` for orders 2 and up.

    Higher-order n-grams with fewer than ``min_count`` occurrences are pruned, but still contribute to the context
    totals and counts of counts.
    """
    text_bytes = count_text_bytes(texts)
    passes = passes or compute_num_passes(text_bytes)
    shards = max(
        text_bytes // passes // SHARD_TEXT_BYTES,
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def run_count_pass(pass_index: int) -> DataFrame:
        partition_fn = partial(
            _partition_ngrams,
            order=order,
            shards=shards,
            passes=passes,
            number=pass_index,
        )
        partial_counts = texts.mapInArrow(
            partition_fn, "shard long, ngrams array<long>, occurrences array<long>"
        )
        sharded = partial_counts.repartitionById(shards, F.col("shard").cast("int"))
        schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        return stage(
            sharded.mapInArrow(
                partial(_count_shard_ngrams, order=order, min_count=min_count), schema
            )
        )

    pass_results = [run_count_pass(pass_index) for pass_index in range(passes)]
    all_counts = reduce(DataFrame.union, pass_results)
    counts_of_counts: dict[int, Counter] = defaultdict(Counter)
    count_histogram = (
        all_counts.where(F.col("kind") == _SPECTRUM)
        .groupBy("length", "key")
        .sum("count")
    )
    for length, count, num_ngrams in count_histogram.collect():
        counts_of_counts[length][count] = num_ngrams

    def select_rows(kind: int, length: int) -> DataFrame:
        return all_counts.where(
            (F.col("kind") == kind) & (F.col("length") == length)
        ).drop("kind", "length")

    def build_order_counts(length: int) -> NgramCounts:
        totals = (
            select_rows(_TOTAL, length)
            .groupBy("context")
            .agg(F.sum("count").alias("total"))
        )
        return NgramCounts(
            stage(select_rows(_NGRAM, length)), stage(totals), counts_of_counts[length]
        )

    unigrams = stage(
        select_rows(_NGRAM, 1)
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in ("count", "occurrences")])
    )
    higher_order_counts = [build_order_counts(length) for length in range(2, order + 1)]
    drop_staged(*pass_results)
    return unigrams, higher_order_counts


def compute_ngram_keys(texts: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram keys up to ``order``, and its token count (words plus EOS)."""
    tokens = _tokenize(texts)
    words = lag_words(tokens, order, _BEGIN)
    keys = np.stack(
        [_hash_ngram(words[:length]) for length in range(1, order + 1)], axis=1
    )
    return RaggedArray(keys.ravel(), tokens.offsets * order), tokens.lengths - 1


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_passes(text_bytes: int) -> int:
    """Return the number of n-gram shuffle passes for a corpus of ``text_bytes`` bytes."""
    return min(text_bytes // _MIN_PASS_BYTES + 1, MAX_PASSES)


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    offsets = lengths_to_offsets(words.lengths + 2)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _BEGIN
    tokens[concat_ranges(offsets[:-1] + 1, words.lengths)] = words.values
    return RaggedArray(tokens, offsets)


def _hash_ngram(words: Sequence[np.ndarray]) -> np.ndarray:
    """XOR an n-gram's word hashes, given last word first, rotating each by its distance from the end."""
    key = words[0].copy()
    for lag, word in enumerate(words[1:], 1):
        key ^= word << np.uint64(lag) | word >> np.uint64(64 - lag)
    return key.view(np.int64)


def _sum_by_ngram(ngrams: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct rows of ``ngrams``, and each array in ``weights`` summed by n-gram."""
    keys = _hash_ngram(ngrams.T)
    sort_indices = np.argsort(keys)
    group_starts = find_run_boundaries(keys[sort_indices])[:-1]
    return ngrams.take(sort_indices[group_starts], axis=0), *[
        np.add.reduceat(weight[sort_indices], group_starts) for weight in weights
    ]


def _partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, passes: int, number: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = lag_words(_tokenize(batch["text"]), order, _BEGIN)
        rows_in_pass = np.flatnonzero(
            (words[0] != _BEGIN) & ((_hash_ngram(words[:2]) >> 32) % passes == number)
        )
        pass_ngrams = np.stack([word[rows_in_pass] for word in words], axis=1)
        ngrams, occurrences = _sum_by_ngram(
            pass_ngrams, np.ones(len(pass_ngrams), np.int64)
        )
        sort_indices, shard_ids = argsort_by_shard(_hash_ngram(ngrams.T[:2]), shards)
        shard_offsets = find_run_boundaries(shard_ids)
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]],
                "ngrams": RaggedArray(
                    ngrams.take(sort_indices, axis=0).ravel().view(np.int64),
                    shard_offsets * order,
                ).to_arrow(),
                "occurrences": RaggedArray(
                    occurrences[sort_indices], shard_offsets
                ).to_arrow(),
            }
        )


def _merge_shard_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> tuple[np.ndarray, ...]:
    """Return a shard's distinct n-grams and their occurrences, merging duplicates incrementally to limit memory."""
    partial_counts = [(np.empty((0, order), np.uint64), np.empty(0, np.int64))]
    for batch in batches:
        ngrams, occurrences = (
            batch[name].flatten().to_numpy() for name in ("ngrams", "occurrences")
        )
        partial_counts.append((ngrams.view(np.uint64).reshape(-1, order), occurrences))
        if sum(len(unmerged) for unmerged, _ in partial_counts[1:]) > max(
            _MAX_UNMERGED_NGRAMS, len(partial_counts[0][0])
        ):
            partial_counts = [_sum_by_ngram(*map(np.concatenate, zip(*partial_counts)))]
    return _sum_by_ngram(*map(np.concatenate, zip(*partial_counts)))


def _count_shard_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count one shard's n-grams of every order.

    Context totals, counts of counts and unigram counts are partial aggregates that must be summed across shards.
    """

    def build_batch(kind: int, length: int, **columns: np.ndarray) -> pa.RecordBatch:
        num_rows = len(columns["count"])
        columns |= {
            "kind": np.full(num_rows, kind),
            "length": np.full(num_rows, length),
        }
        return pa.record_batch(
            [
                columns.get(name, pa.nulls(num_rows, pa.int64()))
                for name in _COUNT_COLUMNS
            ],
            _COUNT_COLUMNS,
        )

    ngrams, occurrences = _merge_shard_ngrams(batches, order)
    counts = occurrences
    for length in range(order, 1, -1):
        yield build_batch(
            _SPECTRUM,
            length,
            key=np.arange(1, 5),
            count=np.bincount(np.minimum(counts, 5), minlength=5)[1:5],
        )
        meets_min_count = occurrences >= min_count
        words = ngrams[meets_min_count].T
        keys = {
            "key": _hash_ngram(words),
            "context": _hash_ngram(words[1:]),
            "suffix": _hash_ngram(words[:-1]),
        }
        yield build_batch(
            _NGRAM,
            length,
            **keys,
            count=counts[meets_min_count],
            occurrences=occurrences[meets_min_count],
        )

        # At the highest order, a context's total equals its own occurrence count, unless it consists of BOS tokens.
        needs_context_sum = (ngrams[:, 1] == _BEGIN) | (length < order)
        contexts, totals = _sum_by_ngram(
            ngrams[needs_context_sum, 1:], counts[needs_context_sum]
        )
        yield build_batch(_TOTAL, length, context=_hash_ngram(contexts.T), count=totals)
        ngrams, counts, occurrences = _sum_by_ngram(
            ngrams[:, :-1], np.ones_like(counts), occurrences
        )
        if length == order:
            needs_total = (occurrences >= min_count) | (length == 2)
            yield build_batch(
                _TOTAL,
                length,
                context=_hash_ngram(ngrams[needs_total].T),
                count=occurrences[needs_total],
            )
    yield build_batch(
        _NGRAM, 1, key=_hash_ngram(ngrams.T), count=counts, occurrences=occurrences
    )
