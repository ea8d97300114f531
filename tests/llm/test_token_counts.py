import os
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laurel.llm.queries import read_table, token_length_histogram
from laurel.llm.token_counts import (
    count_tokens,
    build_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    column,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)


def vocabulary(filename: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def byte_level_lengths(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_edge_case_token_counts_are_exact_for_every_vocabulary_format(spark):
    rows = [
        (1, "twin 😀"),
        (1, "twin 😀"),
        (2, None),
        (3, ""),
        (4, "a <|endoftext|>  b\n\n"),
        (None, generate_text(1, 50_000)),
    ]
    docs = with_colliding_columns(make_df(spark, rows))
    texts = [text for _, text in rows]
    sp_tokenizer = SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    for filename, expected in (
        ("byte_bpe_50k.tiktoken", byte_level_lengths(texts)),
        ("byte_bpe_50k.json", byte_level_lengths(texts)),
        (
            "piece_bpe_32k.model",
            [len(sp_tokenizer.encode(text or "")) for text in texts],
        ),
    ):
        assert (
            column(in_order(count_tokens(docs, vocabulary(filename))), "n_tokens")
            == expected
        )


def test_counts_tokens_in_very_long_repetitive_texts(spark):
    texts = [" " * 1_200_000 + "x", "ab" * 100_000]
    assert column(
        in_order(count_tokens(make_df(spark, enumerate(texts)))), "n_tokens"
    ) == byte_level_lengths(texts)


def test_histogram_gives_exact_truncation_totals_and_quantiles(spark):
    lengths = np.array([0, 0, 1, 5, 5, 5, 9, 65_535, 65_536, 300_000])
    histogram = build_length_histogram(
        spark.createDataFrame(
            [(length or None,) for length in lengths.tolist()], "n_tokens long"
        )
    )
    for row in histogram.collect():
        assert (row.total_docs, row.total_tokens, row.n_docs) == (
            10,
            lengths.sum(),
            (lengths == row.n_tokens).sum(),
        )
        assert (row.quantile, row.truncated_tokens) == (
            (lengths <= row.n_tokens).mean(),
            np.minimum(lengths, row.n_tokens).sum(),
        )
    limits = [0, 1, 4, 5, 2048, 65_536, 10**6]
    expected_totals = [
        (limit, (lengths > limit).sum(), np.minimum(lengths, limit).sum())
        for limit in limits
    ]
    assert (
        sorted(map(tuple, compute_truncation_totals(histogram, limits).collect()))
        == expected_totals
    )
    expected_quantiles = {
        0.0: 0,
        0.2: 0,
        0.3: 1,
        0.31: 5,
        0.7: 9,
        0.99: 300_000,
        1.0: 300_000,
    }
    assert (
        dict(compute_length_quantiles(histogram, list(expected_quantiles)).collect())
        == expected_quantiles
    )


def test_handles_empty_table_and_rejects_unknown_format(spark):
    assert build_length_histogram(count_tokens(make_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="vocabulary file"):
        count_tokens(make_df(spark, []), "words.txt")


def test_query_counts_every_document(spark, small_data):
    lengths = byte_level_lengths(
        column(in_order(read_table(spark, small_data, "documents")), "text")
    )
    histogram_rows = token_length_histogram(spark, small_data).collect()
    assert sorted(
        row.n_tokens for row in histogram_rows for _ in range(row.n_docs)
    ) == sorted(lengths)
