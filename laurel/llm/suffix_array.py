"""Blockwise suffix sorting with a difference cover, for the text within a single task.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). A sample of suffixes is ranked
first. The rest are then sorted one bucket at a time by their `PERIOD`-byte prefix. Ties are broken by advancing
both suffixes by the same small offset to sampled positions and comparing the ranks there.

Only the first ``depth`` bytes are compared; suffixes that share those bytes form an equivalence class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from laurel.llm.arrays import changes

# Every residue modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

# STEP[i, j] is the smallest offset that moves both residues i and j into the difference cover.
STEP = np.array(
    [
        [
            min(
                step
                for step in range(PERIOD)
                if {(i + step) % PERIOD, (j + step) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for j in range(PERIOD)
        ]
        for i in range(PERIOD)
    ]
)

MIN_DEPTH = 2 * PERIOD
_WORD_BYTES = 8


class SuffixSorter:
    """Sorts the suffixes of ``text`` that begin at ``starts``. Each must have at least ``depth`` bytes."""

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.starts, self.depth = starts, depth
        # Ranks must not depend on bytes beyond ``depth``, even after the largest step.
        self.rank_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
        padded = np.concatenate([text, np.zeros(PERIOD + _WORD_BYTES, np.uint8)])
        self.words = np.ndarray(len(text) + PERIOD, ">u8", padded, strides=(1,))
        self.ranks = self._rank_sample(len(text))

    def buckets(self, size: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield consecutive suffix array buckets of about ``size``, each with a mask of equivalence class starts."""
        prefixes = self._word(self.starts)
        splitters = np.unique(np.sort(prefixes[::PERIOD])[:: max(1, size // PERIOD)])
        bucket_ids = np.searchsorted(splitters, prefixes, "right").astype(np.int32)
        for bucket in range(len(splitters) + 1):
            order, is_group_start = self._sort_by_head(
                self.starts[bucket_ids == bucket]
            )
            if len(order):
                self._resolve_ties(order, is_group_start)
                yield order, is_group_start

    def _word(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
        return self.words[positions].astype(np.uint64)

    def _sort_by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes at ``positions`` by their first `PERIOD` bytes."""
        prefixes = self._word(positions)
        prefix_order = np.argsort(prefixes)
        order = positions[prefix_order]
        is_group_start = changes(prefixes[prefix_order])
        _refine_ties(order, is_group_start, lambda tied: self._word(tied + _WORD_BYTES))
        return order, is_group_start

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank the sample by prefix doubling: a sampled position plus a multiple of `PERIOD` is also sampled."""
        sample = (np.arange(0, length, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        order, is_group_start = self._sort_by_head(sample[sample < length])
        ranks = np.zeros(length + self.depth, np.int32)
        ranks[order] = np.cumsum(is_group_start)
        sorted_depth = PERIOD
        while sorted_depth < self.rank_depth:
            offset = min(sorted_depth, self.rank_depth - sorted_depth)
            _refine_ties(order, is_group_start, ranks[offset:].take)
            ranks[order] = np.cumsum(is_group_start)
            sorted_depth += offset
        return ranks

    def _resolve_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Run three-way quicksort on all tied groups at once. The step depends on the pair, so there is no sort key."""
        tied_indices = np.flatnonzero(_is_tied(is_group_start))
        while len(tied_indices):
            group_starts = np.flatnonzero(is_group_start[tied_indices])
            group_sizes = np.diff(group_starts, append=len(tied_indices))
            suffixes = order[tied_indices]
            comparison = self._compare(
                suffixes,
                np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes),
            )
            partition_ids = 3 * np.repeat(group_starts, group_sizes) + comparison
            partition_order = np.argsort(partition_ids, kind="stable")
            order[tied_indices], is_group_start[tied_indices] = suffixes[
                partition_order
            ], changes(partition_ids[partition_order])
            tied_indices = tied_indices[
                _is_tied(is_group_start[tied_indices])
                & (comparison[partition_order] != 0)
            ]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs with equal prefixes by sample rank, then by the remaining bytes. Return -1, 0 or 1."""
        step = STEP[left % PERIOD, right % PERIOD]
        comparison = np.sign(self.ranks[left + step] - self.ranks[right + step])
        for offset in range(self.rank_depth, self.depth, _WORD_BYTES):
            words = self.words[min(offset, self.depth - _WORD_BYTES) :]
            left_words = words[left]
            right_words = words[right]
            resolved = np.flatnonzero((left_words != right_words) & (comparison == 0))
            comparison[resolved] = np.where(
                left_words[resolved] < right_words[resolved], -1, 1
            )
        return comparison


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a group of two or more."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _refine_ties(
    order: np.ndarray,
    is_group_start: np.ndarray,
    key_fn: Callable[[np.ndarray], np.ndarray],
) -> None:
    """Sort and split the tied groups of ``order`` by a secondary key, in place."""
    tied_indices = np.flatnonzero(_is_tied(is_group_start))
    keys, group_ids = key_fn(order[tied_indices]), np.cumsum(
        is_group_start[tied_indices]
    )
    needs_split = np.zeros(len(tied_indices) + 1, bool)
    needs_split[group_ids[changes(keys) & ~is_group_start[tied_indices]]] = True
    tied_indices, keys, group_ids = (
        column[needs_split[group_ids]] for column in (tied_indices, keys, group_ids)
    )
    key_order = np.argsort(keys)
    group_key_order = key_order[
        np.sort(group_ids[key_order] << 32 | np.arange(len(keys))) & 0xFFFFFFFF
    ]
    order[tied_indices] = order[tied_indices[group_key_order]]
    is_group_start[tied_indices] |= changes(keys[group_key_order])
