import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from laurel.llm import quantiles
from laurel.llm.quality_rules import evaluate_quality
from laurel.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)


def counts_by_brute_force(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def assert_counts(rows: list[dict], texts: list[str | None]) -> None:
    expected = list(map(counts_by_brute_force, texts))
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        " \r\n",
        "😀#",
        "\x0b",
        "\xa0<|>",
        "a b c d e f g h ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}",
        f"{generate_text(3, 60_000)} {generate_text(3, 9)}",
    ]
    assert_counts(in_order(evaluate_quality(documents(spark, texts))), texts)


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def generate_code(seed: int) -> str:
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [(doc_id, generate_text(doc_id, 40), "en", "web") for doc_id in range(200)]
    rows += [
        (doc_id, generate_code(doc_id), "en", "code") for doc_id in range(200, 240)
    ]
    rows += [
        (300, generate_code(300), "en", "web"),
        (301, generate_code(301), "en", "tiny"),
        (302, generate_text(302, 40).upper(), "en", "web"),
    ]
    rejected = [
        (row["doc_id"], row["failed_rules"])
        for row in in_order(evaluate_quality(make_df(spark, rows)))
        if not row["kept"]
    ]
    assert rejected == [(300, ["symbols"]), (301, ["symbols"]), (302, ["capitals"])]


def test_handles_duplicates_nulls_and_column_collisions(spark):
    text = generate_text(1, 30)
    docs = with_colliding_columns(
        make_df(
            spark,
            [
                (1, text),
                (1, text),
                (2, ""),
                (2, text),
                (3, None, "en"),
                (None, text, None, "web"),
            ],
        )
    )
    result_df = evaluate_quality(docs.withColumn("KEPT", F.lit("stale")))
    assert column(in_order(result_df), "kept") == [True, True, False, True, False, True]
    assert "KEPT" not in result_df.columns


def test_empty_table(spark):
    assert in_order(evaluate_quality(make_df(spark, []))) == []


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 900), np.zeros(100))
    df = spark.createDataFrame(
        pa.table({"all": np.zeros(1000), "part": np.arange(1000) % 7, "value": values})
    )
    merged = quantiles.merge(
        quantiles.sketch(df, ["all", "part"], F.col("value")), ["all"]
    )
    probabilities = {"low": 0.05, "middle": 0.5, "top": 1.0}
    estimates = quantiles.estimate_quantiles(merged, ["all"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert exact <= estimates[name] <= exact * (1 + quantiles.RELATIVE_ERROR)


def test_query_matches_brute_force_counts_and_quality_labels(spark, medium_data):
    rows = in_order(quality_verdicts(spark, medium_data))
    assert_counts(
        rows, column(in_order(read_table(spark, medium_data, "documents")), "text")
    )
    labels = in_order(read_table(spark, medium_data, "labels"))
    labeled_results = [
        (rows[label["doc_id"]]["kept"], label["quality"])
        for label in labels
        if rows[label["doc_id"]]["n_words"] >= 20
    ]
    assert (
        np.mean([kept for kept, is_high_quality in labeled_results if is_high_quality])
        > 0.98
    )
    assert (
        np.mean(
            [kept for kept, is_high_quality in labeled_results if not is_high_quality]
        )
        < 0.05
    )
