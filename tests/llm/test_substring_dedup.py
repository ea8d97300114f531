import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laurel.llm.anchors import find_anchor_runs
from laurel.llm.arrays import from_binary_array
from laurel.llm.queries import read_table, repeated_substrings
from laurel.llm.substring_dedup import remove_repeated_substrings
from laurel.llm.suffix_array import SuffixSorter
from tests.llm.corpus import (
    column,
    documents,
    make_df,
    in_order,
    generate_text,
    with_colliding_columns,
)

repetitive_bytes = st.lists(
    st.sampled_from(
        [
            b"a" * 17,
            b"ab" * 20,
            b"\x00" * 9,
            b"\xff",
            b"b",
            b"abc" * 13,
            bytes(range(50)),
        ]
    ),
    min_size=8,
    max_size=40,
).map(b"".join)


def deduplicate_by_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed_mask[start : start + length] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def extract_dedup_results(
    rows: list[dict],
) -> list[tuple[list[tuple[int, int]], bytes]]:
    return [
        (
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in rows
    ]


@settings(deadline=None, derandomize=True, max_examples=150)
@given(
    repetitive_bytes,
    st.sampled_from([32, 47, 63, 64, 100]),
    st.sampled_from([16, 1000]),
)
def test_concatenated_buckets_form_suffix_array(content, depth, bucket_size):
    starts = np.arange(max(len(content) - depth + 1, 0))
    buckets = list(
        SuffixSorter(np.frombuffer(content, np.uint8), starts, depth).buckets(
            bucket_size
        )
    )
    suffix_array = [start for bucket, _ in buckets for start in bucket]
    windows = [content[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(starts) and windows == sorted(windows)
    assert [flag for _, group_start_flags in buckets for flag in group_start_flags] == [
        current != previous for current, previous in zip(windows, [None, *windows])
    ]


@settings(deadline=None, derandomize=True)
@given(st.lists(repetitive_bytes, max_size=3), st.sampled_from([10, 33, 40]))
def test_runs_cover_all_windows_and_anchors_are_content_defined(texts, width):
    covered, anchors = [], {}
    for row, start, count, anchor, repeats in zip(
        *find_anchor_runs(from_binary_array(pa.array(texts, pa.binary())), 40, width)
    ):
        windows = [
            texts[row][offset : offset + 40] for offset in range(start, start + count)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert repeats or len(set(windows)) == count
        covered += [(row, offset) for offset in range(start, start + count)]
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(100, 2 << 20), (100, 4000), (40, 800)]
)
def test_matches_brute_force_across_block_sizes(
    spark, as_on_a_cluster, length, block_bytes
):
    rng = random.Random(1)
    passages = [generate_text(seed, rng.randint(4, 40)) for seed in range(12)] + [
        "a" * 400,
        "ab " * 90,
    ]
    texts = [
        " ".join(rng.choice([*passages, generate_text((seed, i), 6)]) for i in range(6))
        for seed in range(120)
    ]
    texts += [texts[7]] * 60 + [
        None,
        "",
        "x" * (length - 1),
        "y" * length,
        "y" * length,
        "z" * (length + 1),
    ]
    rows = in_order(
        remove_repeated_substrings(documents(spark, texts), length, block_bytes)
    )
    assert extract_dedup_results(rows) == deduplicate_by_brute_force(texts, length)


def test_very_long_texts_are_not_truncated(spark):
    long_text = generate_text("long", 120_000)
    texts = [
        long_text + long_text[:5000],
        "-" * 300_000,
        generate_text("other", 50) + long_text[-700:],
    ]
    assert extract_dedup_results(
        in_order(remove_repeated_substrings(documents(spark, texts)))
    ) == deduplicate_by_brute_force(texts, 100)


def test_handles_multibyte_characters_duplicates_and_nulls(spark):
    shared = generate_text("shared", 30)
    duplicate = generate_text("twin", 30)
    rows = [
        (1, f"ä{shared}é"),
        (2, f"xĤ{shared}èy"),
        (3, duplicate),
        (3, duplicate),
        (4, None),
        (None, shared),
    ]
    actual = in_order(
        remove_repeated_substrings(with_colliding_columns(make_df(spark, rows)))
    )
    assert column(actual, "kept_text") == [
        rows[0][1],
        "xy",
        duplicate,
        duplicate,
        "",
        shared,
    ]
    assert actual[1]["kept_bytes"] == b"x\xc4\xa8y"


def test_shared_substring_is_kept_once_across_texts_with_same_id(spark):
    shared = generate_text("shared", 30)
    actual = in_order(
        remove_repeated_substrings(
            make_df(spark, [(1, f"{shared}!"), (1, f"{shared}?")])
        )
    )
    assert sorted(map(len, column(actual, "kept_text"))) == [1, len(shared) + 1]


def test_empty_table(spark):
    assert in_order(remove_repeated_substrings(make_df(spark, []))) == []


def test_query_matches_brute_force(spark, medium_data):
    texts = column(in_order(read_table(spark, medium_data, "documents")), "text")
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, deduplicate_by_brute_force(texts, 100)
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in in_order(repeated_substrings(spark, medium_data))
    ] == expected
