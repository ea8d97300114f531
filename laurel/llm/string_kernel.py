"""A gap-weighted subsequence kernel on words, and a support vector machine over its Nyström features.

This is the normalised kernel from Lodhi et al., "Text classification using string kernels" (2002): two words are
similar if they share character subsequences, and a subsequence's weight decays with each skipped character.
The squared kernel is approximated using landmark words (Williams and Seeger, "Using the Nyström method to speed up
kernel machines", 2001).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd

from laurel.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    concat_ranges,
    mix64,
    slice_by_size,
)

# Characters per block. Every word has at least its two boundary markers, so the word index fits in 12 bits.
_BLOCK_CHARACTERS = 1 << 13
_WORD_SHIFT = np.uint64(52)
_GAP_BITS = np.uint64(3)


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel on subsequences of ``length`` characters with up to ``max_gap`` skips, each weighted by ``decay``."""

    length: int = 4
    max_gap: int = 2
    decay: float = 0.8

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 <= self.max_gap < 8:
            raise ValueError(
                "Subsequences need at least two characters, and may skip up to seven"
            )

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors for one block of words, as arrays of word index, subsequence hash and weight."""
        padded = [f" {word} " for word in words]
        characters = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_ids = np.repeat(
            np.arange(len(words), dtype=np.uint64), list(map(len, padded))
        )
        entries = []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            count = max(len(characters) - offsets[-1], 0)
            hashes = characters[:count]
            for offset in offsets:
                hashes = hashes * HASH_MULTIPLIER + characters[offset : offset + count]
            gap = np.uint64(offsets[-1] + 1 - self.length)
            packed = (
                word_ids[:count] << _WORD_SHIFT
                | mix64(hashes) >> np.uint64(15) << _GAP_BITS
                | gap
            )
            entries.append(packed[word_ids[:count] == word_ids[offsets[-1] :]])
        entries = np.sort(np.concatenate(entries))
        run_starts = np.flatnonzero(changes(entries >> _GAP_BITS))
        weights = np.add.reduceat(
            (self.decay ** np.arange(8))[(entries & np.uint64(7)).view(np.int64)],
            run_starts,
        )
        entries = entries[run_starts]
        word_ids = (entries >> _WORD_SHIFT).view(np.int64)
        hashes = entries & (np.uint64(1) << _WORD_SHIFT) - np.uint64(1)
        return (
            word_ids,
            hashes >> _GAP_BITS,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """An inverted index of the landmark words' subsequences, used to evaluate the kernel against them."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.size = kernel, len(words)
        blocks = [
            (word_ids + block.start, *rest)
            for block, (word_ids, *rest) in self._features(words)
        ]
        empty_block = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0)
        word_ids, hashes, weights = map(np.concatenate, zip(empty_block, *blocks))
        order = np.argsort(hashes)
        self.owners = word_ids[order]
        self.weights = weights[order]
        unique_hashes, self.firsts, self.counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self.index = pd.Index(unique_hashes)

    def project(self, words: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Compute the squared kernel between each word and each landmark, and multiply the result by ``matrix``."""
        projected = np.zeros((len(words), *matrix.shape[1:]), matrix.dtype)
        for block, (word_ids, hashes, weights) in self._features(words):
            indices = self.index.get_indexer(hashes)
            hits = np.flatnonzero(indices >= 0)
            word_ids = word_ids[hits]
            weights = weights[hits]
            indices = indices[hits]
            matches = concat_ranges(
                self.firsts[indices], counts := self.counts[indices]
            )
            flat_indices = (
                np.repeat(word_ids * self.size, counts) + self.owners[matches]
            )
            shape = block.stop - block.start, self.size
            products = np.bincount(
                flat_indices,
                np.repeat(weights, counts) * self.weights[matches],
                shape[0] * shape[1],
            )
            projected[block] = np.square(products, out=products).reshape(shape) @ matrix
        return projected

    def _features(self, words: Sequence[str]) -> Iterator[tuple[slice, tuple]]:
        for block in slice_by_size(
            np.fromiter(map(len, words), np.int64, len(words)) + 2, _BLOCK_CHARACTERS
        ):
            yield block, self.kernel.features(words[block])


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM. A word's margin is ``bias`` plus the weighted sum of its squared kernel with each landmark."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        positives: Mapping[str, float],
        negatives: Mapping[str, float],
    ) -> KernelMachine:
        """Minimise the L2-regularised squared hinge loss. ``positives`` and ``negatives`` map words to loss weights."""
        index = Landmarks(kernel, landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            index.project(landmarks, np.eye(len(landmarks)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = index.project(
            [*positives, *negatives],
            np.pad(whitening, ((0, 0), (0, 1))).astype(np.float32),
        )
        features[:, -1] = 1
        labels = np.repeat(np.float32([1, -1]), [len(positives), len(negatives)])
        weights = _solve_primal(
            features, labels, np.float32([*positives.values(), *negatives.values()])
        )
        return cls(
            kernel, tuple(landmarks), whitening @ weights[:-1], float(weights[-1])
        )


class WordScorer:
    """Evaluates a `KernelMachine` in one worker, caching word margins until the cache is full."""

    _REMEMBERED_WORDS = 1 << 18

    def __init__(self, model: KernelMachine):
        self.machine = model
        self.index = Landmarks(model.kernel, model.landmarks)
        self.remembered: dict[str, float] = {}

    def margins(self, words: Sequence[str]) -> np.ndarray:
        margins = np.fromiter(
            map(self.remembered.get, words, repeat(np.nan)), float, len(words)
        )
        cache_misses = np.flatnonzero(np.isnan(margins))
        uncached_words = [words[i] for i in cache_misses.tolist()]
        margins[cache_misses] = (
            self.index.project(uncached_words, self.machine.coefficients)
            + self.machine.bias
        )
        if len(self.remembered) < self._REMEMBERED_WORDS:
            self.remembered.update(zip(uncached_words, margins[cache_misses].tolist()))
        return margins


def _solve_primal(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, max_steps: int = 50
) -> np.ndarray:
    """Solve the primal by Newton's method (Chapelle, 2007). Each step is exact for the current support vectors."""

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ np.square(
            np.maximum(1 - labels * (features @ weights), 0)
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(max_steps):
        support = np.flatnonzero(labels * (features @ weights) < 1)
        gram = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for rows in np.array_split(support, len(support) // 4096 + 1):
            block = features[rows] * np.sqrt(costs[rows, None])
            gram += block.T @ block
            rhs += (labels[rows] * np.sqrt(costs[rows])) @ block
        direction = np.linalg.solve(gram, rhs).astype(np.float32) - weights
        prev_loss, weights = loss(weights), min(
            (weights + direction / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) >= 0.9999 * prev_loss:
            break
    return weights
