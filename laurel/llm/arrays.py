"""Vectorised helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text processed per chunk. Keeps a task's arrays small regardless of batch size.
CHUNK_BYTES = 2 << 20

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words of up to this many bytes use vectorised hashing in 8-byte blocks. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def argsort_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort ``keys`` by shard, and the shard ids in sorted order."""
    packed = np.sort(keys % shards << 32 | np.arange(len(keys)))
    return packed & 0xFFFFFFFF, packed >> 32


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    return np.flatnonzero(np.append(changes(*columns), True))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of about ``chunk_bytes`` bytes each. ``texts`` must not contain nulls."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], chunk_bytes):
            yield batch[row_slice]


def from_binary_array(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the bytes of an Arrow binary array, which must not contain nulls."""
    _, offsets, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(texts: RaggedArray) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array. The inverse of `from_binary_array`."""
    buffers = [
        None,
        pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(texts.offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, so that every input bit affects every output bit."""
    mixed = values * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and dictionary-encode the words. Returns each text's codes and the dictionary."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    codes = RaggedArray(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    return codes.where(pc.binary_length(words).to_numpy() > 0), encoded.dictionary


def hash_words(texts: pa.Array) -> RaggedArray:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    content = from_binary_array(texts)
    in_word = (content.values != ord(" ")) & (
        content.values - ord("\t") > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[content.offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1

    blocks = np.ndarray(
        len(in_word), "<u8", np.pad(content.values, (0, 8)), strides=(1,)
    )
    lengths = ends - starts
    hashes, remaining = lengths.view(np.uint64) * HASH_MULTIPLIER, slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        block = blocks[starts[remaining] + offset] & _LOW_BYTE_MASKS.take(
            lengths[remaining] - offset, mode="clip"
        )
        hashes[remaining] = mix64(hashes[remaining] + block)
        remaining = np.flatnonzero(lengths > offset + 8)
    hashes[remaining] = [
        xxhash.xxh3_64_intdigest(content.values[starts[index] : ends[index]])
        for index in remaining
    ]
    return RaggedArray(hashes, np.searchsorted(starts, content.offsets))


def lag_words(words: RaggedArray, count: int, padding: int = 0) -> list[np.ndarray]:
    """Return the words lagged by 0 to ``count - 1`` positions, filling the start of each row with ``padding``."""
    columns = [words.values]
    row_starts = words.offsets[:-1][words.lengths > 0]
    while len(columns) < count:
        columns.append(np.roll(columns[-1], 1))
        columns[-1][row_starts] = padding
    return columns


def hash_windows(words: RaggedArray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of the ``width`` words ending at each word (fewer at the start of a row)."""
    hashes = np.zeros(len(words.values), np.uint64)
    for column in reversed(lag_words(words, width)):
        hashes *= HASH_MULTIPLIER
        hashes += column
    return hashes
