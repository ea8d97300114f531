"""Anchors (minimizers) for co-locating identical substrings without shuffling one row per byte.

A window's anchor is the smallest hash among its substrings of a given width (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). It depends only on the window's bytes, so identical
windows have the same anchor. Adjacent windows usually share an anchor too, so they can be shuffled as one run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from laurel.llm.arrays import (
    HASH_MULTIPLIER,
    RaggedArray,
    changes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slice_by_size,
)

# Windows hashed per chunk, sized so the arrays fit in the CPU cache. Longer texts are split into overlapping segments.
_WINDOWS_PER_CHUNK = 1 << 15
# Only periodic text produces longer runs. Splitting those yields short, duplicate runs.
_MAX_RUN_LENGTH = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``: ``count`` windows from byte ``start`` of text ``row``.

    ``repeats`` is true for every run that contains a duplicate window, but may have false positives.
    """

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    repeats: np.ndarray


def find_anchor_runs(texts: RaggedArray, length: int, width: int) -> AnchorRuns:
    """Group all ``length``-byte windows into runs by their ``width``-byte anchor. ``width`` must be at least 8."""
    empty = AnchorRuns(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    return AnchorRuns(
        *map(np.concatenate, zip(empty, *_iter_runs_by_chunk(texts, length, width)))
    )


def _iter_runs_by_chunk(
    texts: RaggedArray, length: int, width: int
) -> Iterator[AnchorRuns]:
    rows, window_starts, counts = _split_counts(
        np.maximum(texts.lengths - length + 1, 0), _WINDOWS_PER_CHUNK
    )
    byte_starts = texts.offsets[rows] + window_starts
    sizes = counts + length - 1
    for chunk in slice_by_size(sizes, _WINDOWS_PER_CHUNK):
        text = np.concatenate(
            [
                texts.values[pos : pos + size]
                for pos, size in zip(byte_starts[chunk], sizes[chunk])
            ]
        )
        offsets = lengths_to_offsets(sizes[chunk])[:-1]
        hashes = _hash_substrings(text, width)
        anchors = _sliding_minimum(hashes, length - width + 1)

        is_boundary = np.append(changes(anchors), True)
        is_boundary[offsets] = is_boundary[offsets + counts[chunk]] = True
        boundaries = np.flatnonzero(is_boundary)[:-1]
        # A run can only contain duplicate windows if its anchor re-enters the window between them.
        anchor_reenters = hashes[length - width :] == anchors
        anchor_reenters[boundaries] = False
        repeats = np.logical_or.reduceat(anchor_reenters, boundaries)

        segment = np.searchsorted(offsets, boundaries, "right") - 1
        in_segment = boundaries - offsets[segment] < counts[chunk][segment]
        run, run_offset, count = _split_counts(
            np.diff(boundaries, append=len(anchors)) * in_segment, _MAX_RUN_LENGTH
        )
        start = (
            (window_starts[chunk] - offsets)[segment[run]]
            + boundaries[run]
            + run_offset
        )
        yield AnchorRuns(
            rows[chunk][segment[run]],
            start,
            count,
            mix64(anchors[boundaries[run]]).view(np.int64),
            repeats[run],
        )


def _split_counts(
    counts: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each count into parts of at most ``limit``. Returns each part's index in ``counts``, offset and size."""
    n_parts = -(-counts // limit)
    index = np.repeat(np.arange(len(n_parts)), n_parts)
    offset = concat_ranges(np.zeros_like(n_parts), n_parts) * limit
    return index, offset, np.minimum(counts[index] - offset, limit)


def _hash_substrings(text: np.ndarray, width: int) -> np.ndarray:
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    current_width = 8
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = mix64(hashes[:-shift]) + hashes[shift:]
        current_width += shift
    return hashes * HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width += shift
    return values
