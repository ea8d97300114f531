"""Greedy string tiling for a single pair of texts.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching" (1993).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from laurel.llm.arrays import HASH_MULTIPLIER

# Sentinels that replace marked tokens and pad both ends, so those positions never match the other sequence.
_ITEM_MARK, _DOC_MARK = np.uint64(0), np.uint64(1)
_INITIAL_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of ``length`` tokens, starting at ``item_start`` in the item and ``doc_start`` in the document."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, until no run of ``min_match`` tokens remains.

    Tokens are 64-bit hashes. Ties are broken by the earliest position in the item, then in the document.
    """
    item = np.pad(item, 1, constant_values=_ITEM_MARK)
    doc = np.pad(doc, 1, constant_values=_DOC_MARK)
    tiles = []
    search_length = 2 * max(_INITIAL_SEARCH_LENGTH, min_match)
    while search_length > min_match:
        search_length = max(search_length // 2, min_match)
        match_heap = sorted(_find_maximal_matches(item, doc, search_length))
        while match_heap:
            negative_length, item_start, doc_start = heapq.heappop(match_heap)
            item_tokens = item[item_start : item_start - negative_length]
            doc_tokens = doc[doc_start : doc_start - negative_length]
            is_unmarked = item_tokens == doc_tokens
            if is_unmarked.all():
                item_tokens[:], doc_tokens[:] = _ITEM_MARK, _DOC_MARK
                tiles.append(Tile(item_start - 1, doc_start - 1, len(item_tokens)))
                continue
            for start, end in (
                np.flatnonzero(np.diff(is_unmarked, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if end - start >= search_length:
                    heapq.heappush(
                        match_heap, (start - end, item_start + start, doc_start + start)
                    )
    return tiles


def _find_maximal_matches(
    item: np.ndarray, doc: np.ndarray, search_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield maximal matches of at least ``search_length`` tokens as ``(-length, item_start, doc_start)``."""
    item_hashes = _compute_rolling_hashes(item, search_length)
    doc_hashes = _compute_rolling_hashes(doc, search_length)
    candidates = np.flatnonzero(np.isin(doc_hashes, item_hashes))
    candidates = candidates[np.argsort(doc_hashes[candidates])]
    lower_bounds, upper_bounds = (
        np.searchsorted(doc_hashes[candidates], item_hashes, side)
        for side in ("left", "right")
    )
    for item_start in np.flatnonzero(upper_bounds > lower_bounds).tolist():
        doc_starts = candidates[lower_bounds[item_start] : upper_bounds[item_start]]
        for doc_start in doc_starts[
            doc[doc_starts - 1] != item[item_start - 1]
        ].tolist():
            max_length = min(len(item) - item_start, len(doc) - doc_start)
            length = int(
                np.argmin(
                    item[item_start : item_start + max_length]
                    == doc[doc_start : doc_start + max_length]
                )
            )
            if length >= search_length:
                yield -length, item_start, doc_start


def _compute_rolling_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``width`` tokens, in time independent of ``width``."""
    inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
    prefix_sums = np.cumulative_sum(
        tokens * np.cumprod(np.full(len(tokens), HASH_MULTIPLIER)), include_initial=True
    )
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * np.cumprod(np.full(len(window_sums), inverse))
