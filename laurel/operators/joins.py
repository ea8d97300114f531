"""Join helpers for skewed keys and sparse matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Bloom filter's bit array is at most 16 MB. Its false positive rate is about 5% at 20 million keys.
_SIEVE_SLOTS = 1 << 17
_BLOOM_FILTER_WORDS = 16


def join_group_aggregates(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to per-group ``aggregates`` on null-safe keys, allowing Spark to split skewed partitions.

    A window would send each group to one task. So would a plain join to an aggregate, because adaptive
    query execution only splits a join whose sides both come straight from a shuffle, and an aggregate is
    already partitioned by its keys. Null-safe keys hash differently, so the aggregate is reshuffled
    and a hot key is spread over many tasks. A small aggregate is still broadcast.

    Put the most selective key first: Spark sorts fastest on the leading one.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(aggregates.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def split_by_candidate_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into candidate matches in ``lookup`` and definite non-matches.

    Only the candidates need the exact join. The split uses a broadcast Bloom filter of bounded size on ``keys``,
    so more keys raise the false positive rate but never cause false negatives. Null keys match.
    """
    key_hash = F.xxhash64(*[f"`{key}`" for key in keys]).alias("_digest")
    slot = f"pmod(_digest, {_SIEVE_SLOTS})"
    word = f"int(pmod(shiftright(_digest, 32), {_BLOOM_FILTER_WORDS}))"
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    words = ", ".join(
        f"bit_or(if(word = {index}, bits, 0))" for index in range(_BLOOM_FILTER_WORDS)
    )
    bloom_filter = (
        lookup.select(
            [
                F.col(f"`{key}`").try_cast(rows.schema[key].dataType).alias(key)
                for key in keys
            ]
        )
        .select(key_hash)
        .selectExpr(f"{slot} AS _slot", f"{word} AS word", f"{bits} AS bits")
        .groupBy("_slot")
        .agg(F.expr(f"array({words})").alias("_words"))
    )
    probed = rows.select("*", key_hash).join(
        F.broadcast(bloom_filter), F.expr(f"_slot = {slot}"), "left"
    )
    might_contain = F.expr(f"(({bits}) & ~coalesce(_words[{word}], 0)) = 0")
    candidates, unmatched = (
        probed.where(condition).drop("_digest", "_slot", "_words")
        for condition in (might_contain, ~might_contain)
    )
    return candidates, unmatched


def join_sparse(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a ``lookup`` that matches few ``rows``, shuffling only candidates; see `split_by_candidate_keys`."""
    candidates, unmatched = split_by_candidate_keys(rows, lookup, keys)
    return candidates.join(lookup, list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
