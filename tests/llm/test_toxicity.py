"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic test data."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laurel.llm.pooling import (
    PRIOR_WEIGHTS,
    build_pooling_features,
    fit_weights,
    predict_scores,
)
from laurel.llm.queries import read_table, toxicity_scores
from laurel.llm.sentences import split_sentences
from laurel.llm.string_kernel import Landmarks, SubsequenceKernel
from laurel.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
INSULTS = ["blockhead", "nitwit", "scoundrel"]


def kernel_by_brute_force(
    kernel: SubsequenceKernel, left_word: str, right_word: str
) -> float:
    def extract_features(word: str) -> Counter:
        features = Counter()
        for indices in combinations(range(len(word) + 2), kernel.length):
            if (gap := indices[-1] - indices[0] + 1 - kernel.length) <= kernel.max_gap:
                features[tuple(f" {word} "[i] for i in indices)] += kernel.decay**gap
        return features

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    left = extract_features(left_word)
    right = extract_features(right_word)
    return dot(left, right) / (np.sqrt(dot(left, left) * dot(right, right)) or 1)


@pytest.fixture(scope="module")
def machine(spark):
    rng, texts = random.Random(6), []
    for doc_id in range(300):
        sentences = [generate_text((doc_id, i), 8) for i in range(6)]
        if doc_id % 5 == 0:
            sentences[rng.randrange(6)] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(302)] + [
        (0, 1),
        (5, 0),
        (7, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        with_colliding_columns(documents(spark, [*texts, None, ""])),
        make_df(spark, labels, LABEL_SCHEMA),
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 5, 0.4), SubsequenceKernel(4, 1, 0.9)],
)
def test_kernel_matches_brute_force(kernel):
    words = ["nitwit", "nit", "niitwxit", "a", "", "banana", "schön😀"]
    expected = [
        [kernel_by_brute_force(kernel, word, landmark) ** 2 for landmark in words]
        for word in words
    ]
    np.testing.assert_allclose(
        Landmarks(kernel, words).project(words * 400, np.eye(len(words))),
        expected * 400,
        atol=1e-6,
    )


def test_split_sentences_normalizes_obfuscated_words():
    row_indices, word_ids, words = split_sentences(
        pa.array(["You N.i-t_w1it! Ok\nn i t w i t again", "", "x" * 40 + " go" * 31])
    )
    actual = [
        (row_idx, [words[word_id] for word_id in word_ids.row(i)])
        for i, row_idx in enumerate(row_indices)
    ]
    assert actual == [
        (0, ["you", "nitwit"]),
        (0, ["ok"]),
        (0, ["nitwit", "again"]),
        (2, ["x" * 32, "x" * 8] + ["go"] * 30),
        (2, ["go"]),
    ]


def test_pooling_features_contain_top_margins_and_density_per_document():
    margins = np.array([0.5, -3, 0.5, -0.25, 2])
    doc_indices = np.array([0, 0, 0, 0, 2])
    np.testing.assert_allclose(
        build_pooling_features(margins, doc_indices, 3, -1.0),
        [
            [1, 0.5, 0.5, -0.25, 10 * np.sqrt(0.5)],
            [1, -1, -1, -1, 0],
            [1, 2, -1, -1, 10],
        ],
    )


def test_single_insult_is_non_toxic_only_if_labeled_non_toxic():
    no_insults = [1, -1, -1, -1, 0]
    one_insult = [1, 1, -1, -1, 0.3]
    many_insults = [1, 1, 1, 1, 2]
    features = np.repeat([no_insults, one_insult, many_insults], 50, axis=0)
    weights = fit_weights(features, np.repeat([0, 0, 1], 50))
    assert (
        predict_scores(np.array([no_insults, one_insult, many_insults]), weights) >= 0.5
    ).tolist() == [False, False, True]
    assert min(weights[1:]) >= 0
    assert (
        fit_weights(features, np.repeat([0, 1, 1], 50))
        == fit_weights(features, np.zeros(150))
        == PRIOR_WEIGHTS
    )


def test_detects_obfuscated_insults_in_unseen_text(spark, machine):
    insult_variants = [
        *INSULTS,
        "bloockhead",
        "blockxheadd",
        "nitxwit",
        "N*I*T*W*I*T",
        "s c o u n d r e l",
        "scouundrrel",
        "scoundrels",
    ]
    toxic = [
        f"{generate_text(word, 40)} {word} {generate_text(len(word), 5)}"
        for word in insult_variants
    ]
    clean = [generate_text(("clean", i), 200) for i in range(50)]
    assert (
        column(
            in_order(score_toxicity(documents(spark, toxic + clean), machine)),
            "predicted",
        )
        == [1] * len(toxic) + [0] * 50
    )


def test_scores_edge_case_rows(spark, machine):
    rows = [
        (1, "nitwit"),
        (1, "nitwit"),
        (2, None),
        (3, ""),
        (4, "12 ?!"),
        (5, "z" * 300_000),
        (None, f"{generate_text(1, 400_000)} nitwit"),
    ]
    actual = in_order(
        score_toxicity(
            with_colliding_columns(make_df(spark, rows)).withColumn(
                "score", F.lit("stale")
            ),
            machine,
        )
    )
    assert column(actual, "predicted") == [1, 1, 0, 0, 0, 0, 1]
    assert all(0 < actual[2]["score"] <= row["score"] <= 1 for row in actual)


def test_empty_tables(spark, machine):
    assert in_order(score_toxicity(make_df(spark, []), machine)) == []
    untrained_model = train_toxicity(
        make_df(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert column(
        in_order(score_toxicity(documents(spark, ["nitwit"]), untrained_model)),
        "predicted",
    ) == [0]


def test_query_is_accurate_on_held_out_labels(spark, large_data):
    predictions = (
        toxicity_scores(spark, large_data)
        .where("held_out")
        .join(read_table(spark, large_data, "labels"), "doc_id")
        .toPandas()
    )
    # Allow for label noise: some toxic documents contain no insult, and some clean ones contain one by chance.
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.9
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01
