import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.llm.decontamination import flag_contamination
from laurel.llm.queries import benchmark_contamination, read_table
from laurel.llm.tiling import greedy_string_tiling
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])

token_lists = st.lists(
    st.sampled_from([[2], [3], [2, 3] * 5, [2] * 12, list(range(4, 25))]), max_size=9
).map(lambda runs: sum(runs, []))


def tiles_by_brute_force(
    item: list, doc: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, "item end"], [*doc, "doc end"], []

    def match_at(item_start: int, doc_start: int) -> tuple[int, int, int]:
        length = 0
        while item[item_start + length] == doc[doc_start + length]:
            length += 1
        return item_start, doc_start, length

    while True:
        item_start, doc_start, length = max(
            (match_at(i, j) for i in range(len(item)) for j in range(len(doc))),
            key=lambda tile: tile[2],
        )
        if length < min_match:
            return tiles
        tiles.append((item_start, doc_start, length))
        item[item_start : item_start + length], doc[doc_start : doc_start + length] = [
            "item end"
        ] * length, ["doc end"] * length


@settings(deadline=None, derandomize=True, max_examples=150)
@given(token_lists, token_lists, st.sampled_from([1, 3, 4, 20]))
def test_rolling_hash_tiling_matches_brute_force(item, doc, min_match):
    assert greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    ) == tiles_by_brute_force(item, doc, min_match)


def test_detects_reordered_and_reformatted_items(spark):
    first, second, third = (generate_text(seed, 10) for seed in "abc")
    texts = [
        f"{third} {generate_text(1, 30)} {first} {generate_text(2, 5)} {second}",
        f"“{first.upper()}”—{second.replace(' ', ',\n')}",
        f"{generate_text(3, 100_000)} {first} {' '.join(second.split()[:5])}",
        f"{first} {' '.join(second.split()[:4])} {first}",
        " ".join(reversed(f"{first} {second} {third}".split())),
    ]
    rows = in_order(
        flag_contamination(
            documents(spark, texts),
            make_df(spark, [(7, f"{first}. {second}? {third}")], ITEM_SCHEMA),
        )
    )
    assert column(rows, "coverage") == [1.0, 2 / 3, 0.5, None, None]
    assert [tuple(tile.values()) for tile in rows[0]["tiles"]] == [
        (0, 40, 10),
        (10, 55, 10),
        (20, 0, 10),
    ]


def test_matches_brute_force_when_items_share_a_template(spark, as_on_a_cluster):
    rng = random.Random(3)
    phrases = [generate_text(seed, rng.randint(3, 9)) for seed in range(25)]
    items = sorted(
        {
            " ".join([phrases[0], *rng.sample(phrases, rng.randint(2, 4))])
            for _ in range(25)
        }
    )
    texts = [" ".join(rng.sample(phrases[:1] * 5 + phrases, 5)) for _ in range(50)]
    rows = in_order(
        flag_contamination(
            documents(spark, texts), make_df(spark, enumerate(items), ITEM_SCHEMA)
        )
    )
    for text, row in zip(texts, rows):
        coverages = [
            sum(tile[2] for tile in tiles_by_brute_force(item.split(), text.split(), 4))
            / len(item.split())
            for item in items
        ]
        assert row["n_items"] == sum(coverage >= 0.5 for coverage in coverages)
        assert row["item_id"] == (
            coverages.index(max(coverages)) if row["n_items"] else None
        )
    assert 0 < sum(column(rows, "contaminated")) < len(rows)


def test_handles_nulls_duplicates_and_column_collisions(spark):
    item = generate_text("item", 12)
    benchmark = make_df(
        spark,
        [(9, item), (4, item), (None, item), (5, None), (6, ""), (8, "too short")],
        ITEM_SCHEMA,
    )
    docs = make_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "too short"), (None, item)],
    )
    rows = in_order(
        flag_contamination(
            with_colliding_columns(docs), with_colliding_columns(benchmark)
        )
    )
    assert [(row["n_items"], row["item_id"]) for row in rows] == [
        (1, 4),
        (1, 4),
        (0, None),
        (0, None),
        (0, None),
        (1, 4),
    ]


def test_empty_tables(spark):
    assert (
        in_order(
            flag_contamination(
                make_df(spark, []),
                make_df(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA),
            )
        )
        == []
    )
    assert column(
        in_order(
            flag_contamination(
                documents(spark, [generate_text(1, 9)]), make_df(spark, [], ITEM_SCHEMA)
            )
        ),
        "contaminated",
    ) == [False]


def test_query_flags_documents_containing_a_benchmark_item(spark, medium_data):
    items = [row.text for row in read_table(spark, medium_data, "benchmark").collect()]
    exact_matches = [
        any(item in row["text"] for item in items)
        for row in in_order(read_table(spark, medium_data, "documents"))
    ]
    flags = column(
        in_order(benchmark_contamination(spark, medium_data)), "contaminated"
    )
    assert all(flag for flag, has_match in zip(flags, exact_matches) if has_match)
    assert 0 < sum(exact_matches) <= sum(flags) <= 1.2 * sum(exact_matches)
