"""Task-local operations on word shingle sets: size bands, hash partitions, bitmap signatures and exact overlaps."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laurel.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    mix64,
    hash_windows,
    hash_words,
)


class JaccardSimilarity:
    """Tests for Jaccard similarity of at least ``threshold`` between sets of shingles, each ``words`` words long."""

    def __init__(self, words: int = 5, threshold: float = 0.8):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        self.words = words
        self.shared, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self.distance = 1 - self.shared / self.whole
        # Band ``b`` covers set sizes in ``[edges[b], edges[b + 1])``. Similar sets are at most one band apart.
        edges = [1]
        while edges[-1] < 2**31:
            edges.append(math.ceil(edges[-1] * max(threshold**-1.5, 1.25)))
        self.edges = np.array(edges)

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text that is too short forms one shingle."""
        words = hash_words(pc.ascii_lower(texts))
        is_complete = words.places() >= np.repeat(
            np.minimum(words.lengths, self.words) - 1, words.lengths
        )
        shingles = RaggedArray(
            mix64(hash_windows(words, self.words)), words.offsets
        ).where(is_complete)
        for row in range(len(texts)):
            shingles.row(row).sort()
        return shingles.where(changes(shingles.values, shingles.owners()))

    def holds(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their overlap and the sum of their sizes."""
        return self.whole * overlap >= self.shared * (total_size - overlap)

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, "right") - 1

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.shared // self.whole)

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.whole // self.shared

    def parts(
        self, sets: RaggedArray, bands: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Hash-partition each set's shingles. Return one key per partition and the number of keys each set may drop.

        The band determines the partition count. Each shingle in the symmetric difference of two similar sets changes
        at most one key, so they still share a key after dropping, provided all sets drop keys in the same order.
        """
        max_sizes = self.edges[bands + 1] - 1
        n_parts = (self.largest_partner(max_sizes) - max_sizes) * 9 // 8 + 4
        keys = RaggedArray(
            np.repeat(bands + 1, n_parts) << 32, lengths_to_offsets(n_parts)
        )
        sums = mix64((keys.values + keys.places()).view(np.uint64))
        set_ids = sets.owners()
        part_ids = (sets.values >> np.uint64(33)).view(np.int64) * n_parts[
            set_ids
        ] >> 31
        np.add.at(sums, keys.offsets[set_ids] + part_ids, sets.values)
        capped_sizes = np.minimum(sets.lengths, max_sizes)
        return (
            RaggedArray(sums.view(np.int64), keys.offsets),
            n_parts - (self.largest_partner(capped_sizes) - capped_sizes) - 1,
        )

    def links(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield row indices with their similar later rows and the overlaps. ``tile`` must be sorted by set size.

        Each pair is assigned to the band of its smaller set, the first group containing both, and one tile of that
        group. Pairs within the same ``core`` are already resolved and are skipped.
        """
        sets = self.sets(tile["text"].combine_chunks())
        sizes = sets.lengths
        chunk_ids = tile["chunk"].to_numpy()
        is_diagonal = tile["left"][0] == tile["right"][0]
        signatures = _build_bitmap_signatures(sets)
        diffs = _diff_from_majority(sets)
        earlier_groups = _pack_bitsets(tile["earlier_groups"].combine_chunks())
        cores = (
            tile["core"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        candidate_ends = np.searchsorted(sizes, self.largest_partner(sizes), "right")
        for row in np.flatnonzero(self.band(sizes) == tile["band"][0].as_py()):
            candidates = np.arange(row + 1, candidate_ends[row])
            unresolved = (cores[row] < 0) | (cores[candidates] != cores[row])
            candidates = candidates[
                unresolved & (is_diagonal | (chunk_ids[candidates] != chunk_ids[row]))
            ]
            candidates = candidates[
                ~(earlier_groups[candidates] & earlier_groups[row]).any(axis=1)
            ]
            total_sizes = sizes[row] + sizes[candidates]
            differing_bits = np.bitwise_count(
                signatures[candidates] ^ signatures[row]
            ).sum(axis=1, dtype=np.int64)
            candidates = candidates[
                self.holds((total_sizes - differing_bits) // 2, total_sizes)
            ]
            if len(candidates):
                total_sizes = sizes[row] + sizes[candidates]
                overlaps = (
                    total_sizes
                    - _count_symmetric_differences(
                        diffs.row(row), diffs.take(candidates)
                    )
                ) // 2
                is_similar = self.holds(overlaps, total_sizes)
                yield row, candidates[is_similar], overlaps[is_similar]


def find_majority_shingles(sets: RaggedArray) -> np.ndarray:
    """Return the sorted shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(sets.values, return_counts=True)
    return shingles[2 * counts > len(sets.lengths)]


def _build_bitmap_signatures(sets: RaggedArray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    See Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins" (2020).
    """
    width = int(sets.lengths.max()) // 32 + 1
    bits = (sets.values % np.uint64(64 * width)).view(np.int64)
    signatures = np.zeros(len(sets.lengths) * width, np.int64)
    np.bitwise_xor.at(signatures, sets.owners() * width + (bits >> 6), 1 << (bits & 63))
    return signatures.view(np.uint64).reshape(-1, width)


def _diff_from_majority(sets: RaggedArray) -> RaggedArray:
    """Return each set's symmetric difference with the majority shingles.

    Two diffs have the same symmetric difference as their original sets, and for near-duplicates the diffs are short.
    """
    majority = find_majority_shingles(sets)
    diffs = [
        np.setxor1d(sets.row(row), majority, assume_unique=True)
        for row in range(len(sets.lengths))
    ]
    return RaggedArray(
        np.concatenate(diffs), lengths_to_offsets(np.array([len(row) for row in diffs]))
    )


def _count_symmetric_differences(
    query: np.ndarray, candidates: RaggedArray
) -> np.ndarray:
    """Return the symmetric difference size between the sorted ``query`` and each candidate, via their intersection."""
    if not len(query):
        return candidates.lengths
    in_query = (
        query.take(np.searchsorted(query, candidates.values), mode="clip")
        == candidates.values
    )
    return (
        len(query)
        + candidates.lengths
        - 2 * np.diff(lengths_to_offsets(in_query)[candidates.offsets])
    )


def _pack_bitsets(lists: pa.ListArray) -> np.ndarray:
    """Encode each list as a packed bitset, with one bit per distinct value across all lists."""
    values, bit_indices = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    bitsets = np.zeros((len(lists), len(values) // 64 + 1), np.int64)
    np.bitwise_or.at(
        bitsets,
        (lists.value_parent_indices().to_numpy(), bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return bitsets
