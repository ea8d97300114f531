"""Score and filter documents by perplexity under a language model trained on trusted text.

The model grows with its training data, so it is sharded and joined rather than broadcast. Each task sends each shard
one row with the n-gram keys of many texts, and the shard returns one weight sum per text. To avoid skew from hot keys,
texts are deduplicated before scoring and the most frequent n-grams are looked up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm import quantiles
from laurel.llm.arrays import RaggedArray, argsort_by_shard, chunks, find_run_boundaries
from laurel.llm.kneser_ney import LanguageModel
from laurel.llm.ngram_counts import (
    SHARD_TEXT_BYTES,
    compute_ngram_keys,
    compute_num_passes,
    count_text_bytes,
)
from laurel.llm.rows import left_join_on_keys, text_or_empty
from laurel.scratch import drop_staged, stage

# A frequent n-gram makes up at least this fraction of the training text, so there are at most a million per order.
_FREQUENT_SHARE = 1e-6
_FREQUENT_COUNT = 100

_NGRAMS_PER_SHARD = 1 << 20

# Rows with null ``texts`` hold model weights. The rest are lookup requests with ``length`` consecutive ``keys`` per text.
_MODEL_SCHEMA = "shard long, keys array<long>, weights array<float>"
_REQUEST_TEXT_SCHEMA = (
    "struct<digest: binary, length: long, known: double, n_tokens: long>"
)
_REQUEST_SCHEMA = f"shard long, keys array<long>, texts array<{_REQUEST_TEXT_SCHEMA}>"


def filter_by_perplexity(
    docs: DataFrame, model: LanguageModel, keep_fraction: float = 0.9
) -> DataFrame:
    """Add the `with_perplexity` columns, the ``threshold`` for the row's ``lang`` and a ``kept`` flag.

    The threshold is the ``keep_fraction`` quantile over all rows of the language, including duplicates. Rows equal
    to the threshold are kept. A text with no words has null perplexity and is not kept.
    """
    scored = with_perplexity(docs, model)
    sketches = quantiles.sketch(
        scored.select("lang", "perplexity"), ["lang"], F.col("perplexity")
    )
    thresholds = stage(
        quantiles.estimate_quantiles(
            sketches, ["lang"], {"threshold": keep_fraction}
        ).drop("n")
    )
    joined = left_join_on_keys(scored, thresholds, {"lang": F.col("lang")})
    return joined.withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))
    )


def with_perplexity(
    docs: DataFrame, model: LanguageModel, passes: int | None = None
) -> DataFrame:
    """Add ``n_words`` and ``perplexity`` over each text's words and end token. Perplexity is null if it has no words."""
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    n_bytes = count_text_bytes(texts)
    passes = passes or compute_num_passes(n_bytes)
    shards = max(
        model.size // _NGRAMS_PER_SHARD,
        n_bytes // passes // SHARD_TEXT_BYTES,
        spark.sparkContext.defaultParallelism,
    )

    is_frequent = F.col("occurrences") >= max(
        _FREQUENT_COUNT, _FREQUENT_SHARE * model.n_tokens
    )
    frequent = model.weights.where(is_frequent).select("key", "weight").toArrow()
    frequent = spark.sparkContext.broadcast(
        [column.to_numpy() for column in frequent.columns]
    )
    sharded_model = stage(
        model.weights.where(~is_frequent).mapInArrow(
            partial(_pack_model, shards=shards), _MODEL_SCHEMA
        )
    )
    build_requests = partial(
        _build_lookup_requests, order=model.order, shards=shards, frequent=frequent
    )

    def score_pass(pass_index: int) -> DataFrame:
        distinct_texts = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(passes)) == pass_index
        ).distinct()
        requests = distinct_texts.withColumn("digest", _digest()).mapInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        combined = sharded_model.unionByName(requests, allowMissingColumns=True)
        combined = combined.repartitionById(
            shards, F.col("shard").cast("int")
        ).sortWithinPartitions(F.isnotnull("texts"))
        sums = combined.mapInArrow(
            _join_shard, "digest binary, weight double, n_tokens long"
        )
        return stage(
            sums.groupBy("digest").agg(
                F.sum("weight").alias("weight"), F.sum("n_tokens").alias("n_tokens")
            )
        )

    totals = reduce(DataFrame.union, map(score_pass, range(passes)))
    drop_staged(sharded_model)
    frequent.destroy()
    perplexity = F.when(
        F.col("n_tokens") > 1,
        F.exp(-model.log_unknown - F.col("weight") / F.col("n_tokens")),
    )
    scores = totals.select(
        "digest",
        (F.col("n_tokens") - 1).alias("n_words"),
        perplexity.alias("perplexity"),
    )
    return left_join_on_keys(docs, scores, {"digest": _digest()})


class _WeightTable:
    """A hash table mapping n-gram keys to weights. Missing keys have weight 0."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        unique_keys, first_indices = np.unique(keys, return_index=True)
        self.index = pd.Index(unique_keys)
        self.weights = np.append(weights[first_indices].astype(float), 0.0)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each key and a mask of the missing keys."""
        indices = self.index.get_indexer(keys)
        return self.weights[indices], indices < 0


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _pack_model(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        weights = batch["weight"].to_numpy()
        order, shard_ids = argsort_by_shard(keys, shards)
        offsets = find_run_boundaries(shard_ids)
        packed = {
            "keys": RaggedArray(keys[order], offsets).to_arrow(),
            "weights": RaggedArray(weights[order], offsets).to_arrow(),
        }
        yield pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed})


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Look up frequent n-grams locally and build per-shard requests for the rest.

    Each text's local weight sum and token count are attached to exactly one request, so they are counted once.
    """
    table = _WeightTable(*frequent.value)
    for batch in chunks(batches):
        keys, n_tokens = compute_ngram_keys(batch["text"], order)
        weights, missing = table.look_up(keys.values)
        local_sums = np.add.reduceat(weights, keys.offsets[:-1])
        # Always request the last key so that every text has a request to attach its local sum to.
        # Shards do not store frequent keys, so this cannot double-count a weight.
        is_last = np.zeros(len(missing), bool)
        is_last[keys.offsets[1:] - 1] = True
        requested_keys = keys.where(missing | is_last)
        is_last = is_last[missing | is_last]

        sort_order, shard_ids = argsort_by_shard(requested_keys.values, shards)
        text_ids = requested_keys.owners()[sort_order]
        shard_offsets = find_run_boundaries(shard_ids)
        run_offsets = find_run_boundaries(shard_ids, text_ids)
        text_ids = text_ids[run_offsets[:-1]]
        has_last_key = is_last[sort_order[run_offsets[1:] - 1]]
        fields = [
            batch["digest"].take(text_ids),
            np.diff(run_offsets),
            local_sums[text_ids] * has_last_key,
            n_tokens[text_ids] * has_last_key,
        ]
        texts = pa.StructArray.from_arrays(
            fields, ["digest", "length", "known", "n_tokens"]
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]],
                "keys": RaggedArray(
                    requested_keys.values[sort_order], shard_offsets
                ).to_arrow(),
                "texts": RaggedArray(
                    texts, np.searchsorted(run_offsets, shard_offsets)
                ).to_arrow(),
            }
        )


def _join_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash join one shard: build a table from the model rows, which must come first, and probe it with the requests."""
    keys = [np.empty(0, np.int64)]
    weights = [np.empty(0, np.float32)]
    table = None
    for batch in batches:
        model = batch[: batch["texts"].null_count]
        requests = batch[batch["texts"].null_count :]
        keys.append(model["keys"].flatten().to_numpy().copy())
        weights.append(model["weights"].flatten().to_numpy().copy())
        if len(requests):
            table = table or _WeightTable(np.concatenate(keys), np.concatenate(weights))
            digests, lengths, local_sums, n_tokens = (
                requests["texts"].flatten().flatten()
            )
            key_weights, _ = table.look_up(requests["keys"].flatten().to_numpy())
            sums = (
                np.add.reduceat(key_weights, np.cumsum(lengths) - lengths)
                + local_sums.to_numpy()
            )
            yield pa.record_batch(
                {"digest": digests, "weight": sums, "n_tokens": n_tokens}
            )
