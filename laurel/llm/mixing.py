"""Mix sources to target weights using Poisson resampling."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.expressions import let, scan
from laurel.llm.rows import left_join_on_keys, text_or_empty, unused_prefix
from laurel.scratch import stage, stage_with_metrics

# Beyond this many standard deviations from the mean, the Poisson tail probability is below double precision.
_POISSON_TAIL_STDDEVS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    exponent: float = 0.5,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share in expectation, and shuffle the documents.

    See `compute_sampling_rates` for the targets. A document's copy count is the Poisson quantile, at its source's
    rate, of a hash of ``seed`` and ``doc_id``, so sampling is deterministic across task retries. Each copy is a row,
    with a 1-based ``copy_no``, and rows are sorted by the pseudo-random ``shuffle_key``. Rows with the same
    ``doc_id`` within a source get the same number of copies; rows with a null id are sampled by their text.
    """
    rates = compute_sampling_rates(docs, weights, epochs, exponent, size)
    cdf_col = unused_prefix(docs) + "poisson"
    source_cdfs = stage(
        rates.select("source", build_poisson_cdf(F.col("rate")).alias(cdf_col))
    )
    hash_inputs = [
        F.lit(seed),
        F.col("doc_id"),
        F.when(F.col("doc_id").isNull(), F.col("text")),
    ]
    uniform = F.shiftrightunsigned(F.xxhash64(*hash_inputs), 11) / float(2**53)
    num_copies = poisson_quantile(F.col(cdf_col), uniform)
    copy_numbers = let(
        num_copies,
        lambda count: F.when(count > 0, F.sequence(F.lit(1).cast("long"), count)),
    )
    return (
        left_join_on_keys(docs, source_cdfs, {"source": F.col("source")})
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop(cdf_col)
        .withColumn("shuffle_key", F.xxhash64(*hash_inputs, "copy_no"))
        .orderBy("shuffle_key", "doc_id", "copy_no")
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    exponent: float = 0.5,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, target ``share`` and sampling ``rate`` (expected copies per document) of each ``source``.

    Shares are proportional to ``weights``, with zero for unlisted sources. Without ``weights``, they are
    proportional to source size raised to ``exponent``. The target size is ``epochs`` times the corpus size.
    ``size`` measures a document, in characters by default. Sources of size zero cannot be sampled and get no share.
    """
    if not all(
        math.isfinite(value) and value >= 0
        for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    source_sizes = docs.groupBy("source").agg(
        F.sum(F.length(text_or_empty()) if size is None else size).alias("size")
    )
    source_weights = source_sizes.withColumn(
        "weight", F.when(F.col("size") > 0, weight).otherwise(0.0)
    )
    source_weights, totals = stage_with_metrics(
        source_weights, size=F.sum("size"), weight=F.sum("weight")
    )
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = F.when(
        share > 0, share * float(epochs * (totals["size"] or 0)) / F.col("size")
    ).otherwise(0.0)
    return source_weights.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def build_poisson_cdf(rate: Column) -> Column:
    """Build the Poisson CDF at ``rate`` as a struct of the ``first`` count and ``cumulative`` probabilities from it.

    Terms are computed relative to the first and then normalized, since ``exp(-rate)`` underflows at large rates.
    """
    half_width = _POISSON_TAIL_STDDEVS * (F.sqrt(rate) + 1)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    max_count = F.ceil(rate + half_width)
    terms = scan(
        F.sequence(min_count + 1, max_count),
        F.lit(1.0),
        lambda term, count: term * rate / count,
    )
    cumulative_sums = F.slice(
        scan(terms, F.lit(0.0), lambda acc, term: acc + term),
        2,
        (max_count - min_count + 1).cast("int"),
    )
    cumulative_probs = let(
        cumulative_sums,
        lambda sums: F.transform(sums, lambda total: total / F.element_at(sums, -1)),
    )
    return F.struct(min_count.alias("first"), cumulative_probs.alias("cumulative"))


def poisson_quantile(cdf: Column, uniform: Column) -> Column:
    """Return the smallest count at which ``cdf`` (see `build_poisson_cdf`) exceeds ``uniform``, a value in [0, 1)."""
    return cdf["first"] + let(
        uniform,
        lambda sample: F.size(F.filter(cdf["cumulative"], lambda prob: prob <= sample)),
    )
