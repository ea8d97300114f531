"""Exact token counts and a document length histogram for analysing context limits."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laurel.llm.arrays import slice_texts
from laurel.llm.rows import text_or_empty
from laurel.scratch import stage_with_metrics

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for byte-level BPE. Whitespace is matched in blocks of 1024, which gives the same
# splits as a plain quantifier but prevents a regex stack overflow on very long runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024})*\s{1,1024}(?!\S)|\s+"""

# Suffix sums are computed within blocks of 2**16 lengths, then across blocks (at most 2**15, given the text size limit).
_BLOCK_BITS = 16


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, or 0 if the text is null or empty.

    ``vocabulary`` is the path to a ``.tiktoken`` rank file, a ``.json`` tokenizer or a SentencePiece ``.model``, and
    defaults to `DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``. It is read on the driver and broadcast to the executors.
    No special tokens are added, and the first two formats encode special token strings as ordinary text.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"Expected a vocabulary file ending in one of {', '.join(_LOADERS)}, not {path.name}"
        )
    load_encoder = _LOADERS[path.suffix]
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(broadcast_vocabulary.value)
        for texts in batches:
            lengths = [
                len(encode(text))
                for text_slice in slice_texts(texts)
                for text in texts[text_slice].to_pylist()
            ]
            yield pa.array(lengths, pa.int64())

    return docs.withColumn(
        "n_tokens", encoded_length(F.make_valid_utf8(text_or_empty()))
    )


def build_length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens`` in ``token_counts``. Nulls count as 0; rows are not deduplicated.

    ``n_docs`` is the number of documents of that length. ``longer_docs`` and ``longer_tokens`` are suffix sums over
    greater lengths, and ``total_docs`` and ``total_tokens`` are corpus totals. ``quantile`` is the fraction of
    documents at or below that length, and ``truncated_tokens`` is the total if every document were truncated to it.
    """
    by_length = token_counts.groupBy(
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")
    )
    bin_docs = F.col("n_docs")
    bin_tokens = F.col("n_docs") * F.col("n_tokens")
    bins, totals = stage_with_metrics(
        by_length.agg(F.count("*").alias("n_docs")),
        docs=F.sum(bin_docs),
        tokens=F.sum(bin_tokens),
    )
    bins = bins.withColumn("block", F.shiftright("n_tokens", _BLOCK_BITS))

    block_window = Window.orderBy(F.desc("block"))
    block_offsets = bins.groupBy("block").agg(
        (F.sum(F.sum(bin_docs)).over(block_window) - F.sum(bin_docs)).alias(
            "later_docs"
        ),
        (F.sum(F.sum(bin_tokens)).over(block_window) - F.sum(bin_tokens)).alias(
            "later_tokens"
        ),
    )
    length_window = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    suffix_sums = bins.join(F.broadcast(block_offsets), "block").select(
        "n_tokens",
        "n_docs",
        (F.col("later_docs") + F.sum(bin_docs).over(length_window) - bin_docs).alias(
            "longer_docs"
        ),
        (
            F.col("later_tokens") + F.sum(bin_tokens).over(length_window) - bin_tokens
        ).alias("longer_tokens"),
        F.lit(totals["docs"]).cast("long").alias("total_docs"),
        F.lit(totals["tokens"]).cast("long").alias("total_tokens"),
    )
    return suffix_sums.withColumns(
        {
            "quantile": (F.col("total_docs") - F.col("longer_docs"))
            / F.col("total_docs"),
            "truncated_tokens": F.col("total_tokens")
            - F.col("longer_tokens")
            + F.col("n_tokens") * F.col("longer_docs"),
        }
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each ``probability``, return the smallest ``n_tokens`` whose cumulative fraction of documents reaches it."""
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("Probabilities must lie between 0 and 1")
    decimal_probabilities = F.array(
        *[F.lit(Decimal(str(probability))) for probability in probabilities]
    ).cast("array<decimal(16,15)>")
    rank = F.greatest(F.ceil(F.col("probability") * F.col("total_docs")), F.lit(1))
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    quantiles = histogram.withColumn(
        "probability", F.explode(decimal_probabilities)
    ).where(rank.between(cumulative_docs - F.col("n_docs") + 1, cumulative_docs))
    return quantiles.select(F.col("probability").cast("double"), "n_tokens")


def compute_truncation_totals(
    histogram: DataFrame, context_limits: Sequence[int]
) -> DataFrame:
    """Return truncation totals for each ``context_limit``.

    ``truncated_docs`` counts the documents over the limit, and ``truncated_tokens`` all tokens left after truncation.
    """
    limit = F.col("context_limit")
    exceeds_limit = F.col("n_tokens") > limit
    long_doc_count = F.max(
        F.when(exceeds_limit, F.col("longer_docs") + F.col("n_docs")).otherwise(0)
    )
    long_doc_tokens = F.max(
        F.when(
            exceeds_limit, F.col("longer_tokens") + F.col("n_docs") * F.col("n_tokens")
        ).otherwise(0)
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            long_doc_count.alias("truncated_docs"),
            (F.max("total_tokens") - long_doc_tokens + limit * long_doc_count).alias(
                "truncated_tokens"
            ),
        )
    )


def _load_tiktoken(content: bytes) -> Callable[[str], Sequence[int]]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_tokenizer_json(content: bytes) -> Callable[[str], Sequence[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Callable[[str], Sequence[int]]:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_tokenizer_json,
    ".model": _load_sentencepiece,
}
