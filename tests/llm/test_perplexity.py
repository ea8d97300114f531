import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from laurel.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, train_language_model
from laurel.llm.perplexity import filter_by_perplexity, with_perplexity
from laurel.llm.queries import perplexity_verdicts, read_table
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)

BEGIN, END = " begin", " end"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int, min_count: int):
        self.order, self.min_count = order, min_count
        ngram_counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.occurrences = Counter(
            ngram[start:] for ngram in ngram_counts.elements() for start in range(order)
        )
        self.followers, self.discounts, level_counts = (
            defaultdict(dict),
            {},
            ngram_counts,
        )
        for length in range(order, 0, -1):
            self.discounts[length] = discounts(Counter(level_counts.values()))
            for ngram, count in level_counts.items():
                self.followers[ngram[:-1]][ngram] = count
            level_counts = Counter(ngram[1:] for ngram in level_counts)

    def ngrams(self, text: str) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        discounted_probs = {
            candidate: (count - self.discounts[len(ngram)][min(count, 3) - 1])
            / sum(counts.values())
            for candidate, count in counts.items()
            if len(ngram) == 1 or self.occurrences[candidate] >= self.min_count
        }
        return discounted_probs.get(ngram, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.ngrams(text)])
        )


def generate_skewed_text(seed: int, num_words: int) -> str:
    """Generate Pareto-distributed text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.8))}" for _ in range(num_words))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts(Counter({1: 100, 2: 50, 3: 20, 4: 10})) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        discounts(Counter({1: 100}))
        == discounts(Counter({1: 100, 2: 1, 3: 50}))
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("order", "min_count", "passes"), [(2, 1, 1), (3, 2, 2), (4, 1, 1)]
)
def test_perplexity_matches_reference_regardless_of_pass_count(
    spark, as_on_a_cluster, order, min_count, passes
):
    train_texts = [generate_skewed_text(seed, seed % 25) for seed in range(150)]
    texts = [
        *train_texts[1:6],
        *(generate_skewed_text(seed, 12) for seed in range(200, 215)),
        "never seen words",
        "w1",
    ]
    reference = ReferenceKneserNeyModel(train_texts, order, min_count)
    vocabulary = [*reference.followers[()], ("unknown",)]
    assert sum(
        reference.probability(("w1",) * (order - 1) + unigram) for unigram in vocabulary
    ) == pytest.approx(1)

    model = train_language_model(
        documents(spark, train_texts), order, min_count, passes
    )
    actual = column(
        in_order(with_perplexity(documents(spark, texts), model, passes)), "perplexity"
    )
    assert actual == pytest.approx(list(map(reference.perplexity, texts)), rel=1e-5)


def test_filter_uses_per_language_thresholds_and_handles_edge_cases(spark):
    model = train_language_model(
        with_colliding_columns(
            documents(
                spark,
                [None, "", *(generate_skewed_text(seed, 50) for seed in range(20))],
            )
        )
    )
    rows = [
        (doc_id, generate_skewed_text(doc_id, 50), "known") for doc_id in range(8)
    ] + [
        (8, generate_skewed_text(8, 200_000), "known"),
        (9, generate_text(9, 50), "known"),
    ]
    rows += [
        (10, generate_text(9, 50)),
        (10, generate_text(9, 50)),
        (11, None),
        (12, " "),
        (None, generate_text(9, 50)),
    ]
    actual = in_order(
        filter_by_perplexity(with_colliding_columns(make_df(spark, rows)), model)
    )
    assert column(actual, "kept") == [True] * 9 + [
        False,
        True,
        True,
        False,
        False,
        True,
    ]
    assert column(actual, "n_words")[8:] == [200_000, 50, 50, 50, 0, 0, 50]


def test_empty_tables(spark):
    model = train_language_model(make_df(spark, []))
    assert in_order(filter_by_perplexity(make_df(spark, []), model)) == []
    assert column(
        in_order(with_perplexity(documents(spark, ["any words"]), model)), "perplexity"
    ) == [1.0]


def test_query_rejects_mostly_low_quality_documents(spark, medium_data):
    rows = in_order(perplexity_verdicts(spark, medium_data))
    labels = in_order(read_table(spark, medium_data, "labels"))
    retention_rates = {
        quality: np.mean(
            [
                rows[label["doc_id"]]["kept"]
                for label in labels
                if label["quality"] == quality
            ]
        )
        for quality in (0, 1)
    }
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.4
    assert 0.9 <= np.mean(column(rows, "kept")) < 0.92
