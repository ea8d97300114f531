import random
import string
from itertools import combinations

import pytest

from laurel.llm import jaccard
from laurel.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from laurel.llm.queries import near_duplicates, read_table
from laurel.scratch import stage
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.work import recorded_work

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int) -> frozenset:
    words = split_words((text or "").translate(LOWER))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def links_by_brute_force(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int]]:
    def is_similar(left_set: frozenset, right_set: frozenset) -> bool:
        return (
            0
            < 100 * (overlap := len(left_set & right_set))
            >= threshold_percent * (len(left_set) + len(right_set) - overlap)
        )

    return [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if is_similar(sets[left], sets[right])
    ]


def groups_by_brute_force(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple[int, int, int]]:
    sets = [shingles(text, shingle_size) for text in texts]
    roots, degrees = list(range(len(sets))), [0] * len(sets)
    for left, right in links_by_brute_force(sets, threshold_percent):
        degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
        min_root, max_root = sorted((roots[left], roots[right]))
        roots = [min_root if root == max_root else root for root in roots]
    return list(zip(map(len, sets), roots, degrees))


def groups(rows: list[dict]) -> list[tuple]:
    return [(row["n_shingles"], row["component_id"], row["n_links"]) for row in rows]


def generate_edit_chains() -> list[str | None]:
    """Generate chains of small edits, so that many pairs lie near any threshold and sizes cross band boundaries."""
    rng, texts = random.Random(2), []
    for length in (1, 3, 6, 12, 25, 40, 70, 110, 160, 400):
        words = generate_text(length, length).split()
        for step in range(30):
            position = rng.choice([len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 2)] = generate_text(
                (length, step), rng.randint(0, 2)
            ).split()
            texts.append(" ".join(words))
    texts += [texts[200].upper(), texts[200].replace(" ", "\t\n"), None, "", " \n"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "tile_shingles"),
    [(3, 90, 1 << 19), (5, 80, 2000), (1, 50, 1500), (2, 100, 600)],
)
def test_groups_match_brute_force_across_tile_sizes(
    spark, as_on_a_cluster, size, percent, tile_shingles
):
    texts = generate_edit_chains()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), size, percent / 100, tile_shingles
    )
    assert groups(in_order(groups_df)) == groups_by_brute_force(texts, size, percent)


def generate_near_duplicates(seed: str, num_texts: int, max_edits: int) -> list[str]:
    """Generate distinct near-duplicates of one text, each with up to ``max_edits`` words replaced."""
    rng, texts = random.Random(seed), []
    for index in range(num_texts):
        words = generate_text(seed, 300).split()
        for position in rng.sample(range(300), rng.randint(1, max_edits)):
            words[position] = f"edit{index}"
        texts.append(" ".join(words))
    return texts


def test_mixed_similarity_clusters_match_brute_force(spark, monkeypatch):
    texts = [
        *generate_near_duplicates("one", 120, 6),
        *generate_near_duplicates("other", 60, 12),
        *generate_edit_chains()[:40],
    ]
    texts += texts[:10]
    docs = documents(spark, texts)
    assert groups(
        in_order(find_near_duplicate_groups(docs, 3, 0.9, 8000))
    ) == groups_by_brute_force(texts, 3, 90)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 8000)
    roots = sorted({root for _, root, _ in groups_by_brute_force(texts, 5, 80)})
    assert column(in_order(drop_near_duplicates(docs)), "doc_id") == roots


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    assignment_counts = []
    original_compare = jaccard._compare

    def compare_spy(texts, assignments, *args):
        assignment_counts.append(assignments.count())
        return original_compare(texts, assignments, *args)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    rows = in_order(
        find_near_duplicate_groups(
            documents(spark, generate_near_duplicates("close", 3000, 1)), 3, 0.9
        )
    )
    assert set(groups(rows)) == {(298, 0, 2999)} and assignment_counts == [0]


def test_link_count_includes_each_duplicate_row(spark):
    text, similar_text = generate_near_duplicates("twins", 2, 1)
    docs = make_df(spark, [(1, text), (1, text), (1, text), (2, similar_text)])
    assert groups(in_order(find_near_duplicate_groups(docs))) == [(296, 1, 3)] * 4


def test_equivalence_class_pairs_are_listed_once(spark):
    texts = generate_edit_chains()
    sets = [shingles(text, 5) for text in texts]
    pairs, members = find_similar_pairs(documents(spark, texts), tile_shingles=3000)
    assert column(in_order(members), "class_id") == [
        sets.index(shingle_set) if shingle_set else None for shingle_set in sets
    ]
    assert sorted(map(tuple, pairs.collect())) == [
        (
            left,
            right,
            len(sets[left] & sets[right]),
            len(sets[left] & sets[right]) / len(sets[left] | sets[right]),
        )
        for left, right in links_by_brute_force(sets, 80)
        if (sets.index(sets[left]), sets.index(sets[right])) == (left, right)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{index}" for index in range(100_000)]
    texts = [" ".join(part) for part in (words, words[:90_000], words[10_001:])]
    assert groups(
        in_order(find_near_duplicate_groups(documents(spark, texts), 1, 0.9))
    ) == [(100_000, 0, 1), (90_000, 0, 1), (89_999, 2, 0)]


def test_handles_nulls_duplicates_and_column_collisions(spark):
    text_a = generate_text("one", 20)
    text_b = generate_text("other", 20)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, None),
        (3, None),
        (4, text_b),
        (5, "a"),
        (5, text_b),
        (None, text_a),
    ]
    docs = with_colliding_columns(make_df(spark, rows))
    assert groups(in_order(find_near_duplicate_groups(docs))) == [
        (16, 1, 1),
        (16, 1, 1),
        (0, 2, 0),
        (0, 3, 0),
        (16, 4, 1),
        (1, 4, 0),
        (16, 4, 1),
        (16, None, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and column(
        in_order(deduplicated_df), "doc_id"
    ) == [1, 2, 3, 4, None]


def test_empty_table(spark):
    assert in_order(find_near_duplicate_groups(make_df(spark, []))) == []


def test_query_matches_brute_force(spark, medium_data):
    texts = column(in_order(read_table(spark, medium_data, "documents")), "text")
    assert groups(
        in_order(near_duplicates(spark, medium_data))
    ) == groups_by_brute_force(texts, 3, 90)


def test_texts_without_a_candidate_pair_are_not_shuffled(spark, as_on_a_cluster):
    # Use long synthetic words so that the texts are much larger than any data derived from them.
    rng = random.Random(3)
    texts = [" ".join(rng.randbytes(200).hex() for _ in range(40)) for _ in range(200)]
    texts.append(texts[0] + " more")
    docs = stage(documents(spark, texts))
    with recorded_work(spark) as metrics:
        pairs, _ = find_similar_pairs(docs, 3, 0.9)
        id_pairs = [(row.left_id, row.right_id) for row in pairs.collect()]
    assert id_pairs == [(0, 200)]
    assert metrics.shuffled_bytes < sum(map(len, texts)) / 4
