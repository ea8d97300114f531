"""Train an interpolated modified Kneser-Ney n-gram model from the output of `ngram_counts`.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).

The model is stored in additive form. Each n-gram has a weight, and a text's log-probability is the sum of the weights
of its n-grams of all orders, plus a per-word constant. Lookups are therefore independent, and the weights can be
sharded by n-gram hash. A weight is the n-gram's log gain over backing off plus its log backoff weight as a context.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.ngram_counts import NgramCounts, count_ngrams
from laurel.llm.rows import text_or_empty
from laurel.scratch import drop_staged, stage

# Discounts for counts of 1, 2 and 3+, used when there is too little data for a valid estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``weights`` has ``key``, ``weight`` and ``occurrences`` for each of ``size`` n-grams.

    ``log_unknown`` is the per-word constant, and ``n_tokens`` is the number of training words and EOS tokens.
    """

    order: int
    weights: DataFrame
    size: int
    log_unknown: float
    n_tokens: int


def train_language_model(
    corpus: DataFrame, order: int = 3, min_count: int = 2, passes: int | None = None
) -> LanguageModel:
    """Fit a model to the full ``text`` of every row in ``corpus``. Rows are not deduplicated.

    Counts and discounts cover all n-grams. Those of order 2 or higher with fewer than ``min_count`` occurrences
    are then pruned and their probability mass goes to lower orders, so a training text cannot inflate its own
    score. ``min_count=1`` disables pruning. With an empty corpus, every word has probability 1.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    unigrams, higher_order_counts = count_ngrams(
        corpus.select(text_or_empty().alias("text")), order, min_count, passes
    )
    lower_order_probs, log_unknown, n_tokens = _fit_unigrams(unigrams)
    weights_by_order = []
    for counts in higher_order_counts:
        probs, contexts = _fit_higher_order(counts, lower_order_probs)
        weights_by_order.append(stage(_compute_weights(lower_order_probs, contexts)))
        drop_staged(lower_order_probs, contexts)
        lower_order_probs = probs
    weights = reduce(
        DataFrame.union,
        weights_by_order,
        lower_order_probs.select("key", F.col("gain").alias("weight"), "occurrences"),
    )
    return LanguageModel(order, weights, weights.count(), log_unknown, n_tokens)


def discounts(counts_of_counts: Counter) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts[count] for count in (1, 2, 3)):
        return FALLBACK_DISCOUNTS
    base_discount = counts_of_counts[1] / (
        counts_of_counts[1] + 2 * counts_of_counts[2]
    )
    estimates = tuple(
        count
        - (count + 1)
        * base_discount
        * counts_of_counts[count + 1]
        / counts_of_counts[count]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _fit_unigrams(unigrams: DataFrame) -> tuple[DataFrame, float, int]:
    """Fit unigram probabilities, interpolated with a uniform distribution over the vocabulary and an unknown token."""
    aggregations = [
        F.sum("count").alias("total"),
        F.sum("occurrences").alias("occurrences"),
        F.count("*").alias("words"),
    ]
    count_buckets = (
        unigrams.groupBy(F.least("count", F.lit(5)).alias("band"))
        .agg(*aggregations)
        .collect()
    )
    counts_of_counts = Counter({row.band: row.words for row in count_buckets})
    total = sum(row.total for row in count_buckets)
    discount_values = discounts(counts_of_counts)
    total_discount = sum(
        discount_values[min(bucket, 3) - 1] * size
        for bucket, size in counts_of_counts.items()
    )
    unknown_prob = (
        total_discount / total / (counts_of_counts.total() + 1) if total else 1.0
    )
    probs = stage(
        _interpolate(
            unigrams,
            _discounted_count(discount_values) / (total or 1),
            F.lit(unknown_prob),
        )
    )
    drop_staged(unigrams)
    return probs, math.log(unknown_prob), sum(row.occurrences for row in count_buckets)


def _fit_higher_order(
    counts: NgramCounts, lower_order_probs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the interpolated probabilities for one order and the backoff weight of each of its contexts."""
    discounted_count = _discounted_count(discounts(counts.spectrum))
    context_sums = counts.ngrams.groupBy("context").agg(
        F.sum(discounted_count).alias("used"), F.sum("occurrences").alias("uses")
    )
    contexts = context_sums.join(counts.totals, "context").withColumn(
        "backoff", 1 - F.col("used") / F.col("total")
    )
    contexts = stage(contexts.drop("used"))
    drop_staged(counts.totals)
    suffix_probs = lower_order_probs.select(
        F.col("key").alias("suffix"), F.col("probability").alias("shorter")
    )
    joined = counts.ngrams.join(contexts, "context").join(suffix_probs, "suffix")
    probs = stage(
        _interpolate(
            joined,
            discounted_count / F.col("total"),
            F.col("backoff") * F.col("shorter"),
        )
    )
    drop_staged(counts.ngrams)
    return probs, contexts


def _interpolate(
    ngrams: DataFrame, discounted_prob: Column, backoff_prob: Column
) -> DataFrame:
    gain = F.log1p(discounted_prob / backoff_prob).cast("float")
    return ngrams.select(
        "key",
        "occurrences",
        (discounted_prob + backoff_prob).alias("probability"),
        gain.alias("gain"),
    )


def _compute_weights(probs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add each n-gram's log gain to its log backoff weight.

    Every n-gram is the next word's context unless it ends a text. Sequences of BOS tokens occur only as contexts.
    """
    joined = probs.join(contexts.withColumnRenamed("context", "key"), "key", "full")
    weight = F.coalesce("gain", F.lit(0.0)) + F.coalesce(F.log("backoff"), F.lit(0.0))
    return joined.select(
        "key",
        weight.cast("float").alias("weight"),
        F.coalesce("occurrences", "uses").alias("occurrences"),
    )


def _discounted_count(discount_values: Sequence[float]) -> Column:
    return F.col("count") - F.element_at(
        F.lit(list(discount_values)), F.least("count", F.lit(3)).cast("int")
    )
