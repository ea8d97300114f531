"""Exact substring deduplication: remove long substrings that occur earlier in the corpus, using suffix arrays.

A global suffix array would shuffle many bytes per byte of text. Identical windows have the same anchor
(see `anchors`), so the array is built in independent blocks partitioned by anchor instead:

1. Filter out anchors that occur only once, since their windows cannot be duplicates.
2. Extract the remaining runs of windows as segments. Identical segments are deduplicated before the shuffle.
3. Re-split skewed anchors (too many distinct segments for one block) with wider anchors, up to the full window.
4. Sort each block's suffixes with `SuffixSorter`. The earliest in each equivalence class is a first occurrence.
5. Treat all other windows from step 2 as duplicates and remove the bytes they cover.

Hashes are only used to distribute the work. Windows are compared byte by byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.anchors import AnchorRuns, find_anchor_runs
from laurel.llm.arrays import (
    RaggedArray,
    to_binary_array,
    from_binary_array,
    chunks,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from laurel.llm.expressions import let
from laurel.llm.rows import left_join_on_keys, text_or_empty
from laurel.llm.suffix_array import MIN_DEPTH, SuffixSorter
from laurel.scratch import drop_staged, stage, stage_with_metrics
from laurel.session import task_count

_DOCUMENT_KEY = ["doc_id", "digest"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_SCHEMA = "doc_id long, digest long, start long, anchor long, text binary"
_WINDOW_RUN_SCHEMA = "doc_id long, digest long, start long, count long"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"

# An anchor is considered skewed if its segments exceed this fraction of a block.
_ANCHOR_SHARE = 1 / 8
_OUTPUT_BYTES = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, block_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by offset; they may overlap but never cross documents. Adds
    ``removed_spans`` (maximal duplicate byte ranges as half-open offsets), ``kept_bytes`` and ``kept_text``.
    The latter also drops partial characters left at span boundaries. Each task sorts about ``block_bytes``
    at a time.

    Nothing is removed from null or short texts. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Rows with a null id are skipped and kept intact.
    """
    if min_length < MIN_DEPTH:
        raise ValueError(f"min_length must be at least {MIN_DEPTH}")
    join_keys = {"doc_id": F.col("doc_id").cast("long"), "digest": F.xxhash64("text")}
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        *[key.alias(name) for name, key in join_keys.items()], text_bytes.alias("text")
    )
    texts = texts.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_length))

    segments = _find_candidate_segments(texts, min_length)
    first_occurrences = _find_first_occurrences(segments, min_length, block_bytes)
    windows = segments.select(
        *_POSITION_KEY,
        (F.length("text") - min_length + 1).alias("count"),
        F.lit(False).alias("first"),
    )
    windows_by_doc = windows.union(
        first_occurrences.withColumn("first", F.lit(True))
    ).groupBy(*_DOCUMENT_KEY)
    windows_by_doc = windows_by_doc.agg(
        F.collect_list(F.struct("start", "count", "first")).alias("windows")
    )
    spans = windows_by_doc.mapInArrow(
        partial(_find_duplicate_spans, length=min_length),
        f"doc_id long, digest long, removed_spans {_SPANS_SCHEMA}",
    )
    spans = stage(spans.where(F.size("removed_spans") > 0))
    drop_staged(segments, first_occurrences)

    docs_with_spans = left_join_on_keys(docs, spans, join_keys).withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(_SPANS_SCHEMA))
    )
    gaps = _extract_gaps(text_bytes, F.col("removed_spans"))
    return docs_with_spans.withColumns(
        {
            "kept_bytes": F.concat_ws("", gaps).cast("binary"),
            "kept_text": F.concat_ws("", F.transform(gaps, _trim_partial_characters)),
        }
    )


def _anchor_widths(length: int) -> tuple[int, ...]:
    return length // 3, length * 4 // 5, length


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, along with their bytes."""
    anchor_params = {"length": length, "width": _anchor_widths(length)[0]}
    anchors_by_doc = stage(
        texts.select("doc_id", "text").mapInArrow(
            partial(_extract_anchors, **anchor_params),
            "doc_id long, anchors array<long>",
        )
    )
    anchors = anchors_by_doc.select("doc_id", F.explode("anchors").alias("anchor"))
    duplicate_anchors = stage(
        anchors.groupBy("anchor").count().where(F.col("count") > 1).select("anchor")
    )
    candidate_anchors = stage(
        anchors.join(duplicate_anchors, "anchor", "semi")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("wanted"))
    )
    drop_staged(anchors_by_doc, duplicate_anchors)
    segments = stage(
        texts.join(candidate_anchors, "doc_id").mapInArrow(
            partial(_extract_candidate_segments, **anchor_params), _SEGMENT_SCHEMA
        )
    )
    drop_staged(candidate_anchors)
    return segments


def _find_first_occurrences(
    segments: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return the runs of windows in ``segments`` that have no earlier occurrence."""
    balanced_dfs, staged_dfs, total_bytes = [], [], 0
    for next_width in [*_anchor_widths(length)[1:], None]:
        earliest = segments.groupBy("anchor", "text").agg(
            F.min(F.struct(*_POSITION_KEY)).alias("place")
        )
        distinct_segments, metrics = stage_with_metrics(
            earliest.select("place.*", "anchor", "text"), size=F.sum(F.length("text"))
        )
        total_bytes += metrics["size"] or 0
        staged_dfs.append(distinct_segments)
        if next_width is None:
            balanced_dfs.append(distinct_segments)
            break
        anchor_sizes = distinct_segments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("size")
        )
        skewed_anchors = stage(
            anchor_sizes.where(F.col("size") > block_bytes * _ANCHOR_SHARE).select(
                "anchor"
            )
        )
        staged_dfs.append(skewed_anchors)
        balanced_dfs.append(distinct_segments.join(skewed_anchors, "anchor", "anti"))
        if skewed_anchors.isEmpty():
            break
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "semi"
        ).repartition(task_count(segments.sparkSession), *_POSITION_KEY)
        segments = skewed_segments.mapInArrow(
            partial(_resplit_segments, length=length, width=next_width), _SEGMENT_SCHEMA
        )

    n_blocks = max(total_bytes // block_bytes, 2 * task_count(segments.sparkSession))
    segments_with_block = (
        reduce(DataFrame.unionByName, balanced_dfs)
        .withColumn("block", F.pmod("anchor", F.lit(n_blocks)))
        .drop("anchor")
    )
    first_occurrences = stage(
        segments_with_block.groupBy("block").applyInArrow(
            lambda block: _sort_block(block, length), _WINDOW_RUN_SCHEMA
        )
    )
    drop_staged(*staged_dfs)
    return first_occurrences


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's anchors: once per run, or twice if the run may contain a duplicate window."""
    for batch in chunks(batches):
        runs = find_anchor_runs(from_binary_array(batch["text"]), length, width)
        rows = np.repeat(runs.row, 1 + runs.repeats)
        anchors = np.repeat(runs.anchor, 1 + runs.repeats)
        anchors_by_doc = RaggedArray(
            anchors, np.searchsorted(rows, np.arange(len(batch) + 1))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "anchors": anchors_by_doc.to_arrow()}
        )


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        runs = find_anchor_runs(from_binary_array(batch["text"]), length, width)
        is_candidate = np.isin(runs.anchor, batch["wanted"].flatten().to_numpy())
        yield from _extract_segments(
            batch,
            np.zeros(len(batch), np.int64),
            AnchorRuns(*[column[is_candidate] for column in runs]),
            length,
        )


def _resplit_segments(
    batches: Iterator[pa.RecordBatch], length: int, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        yield from _extract_segments(
            batch,
            batch["start"].to_numpy(),
            find_anchor_runs(from_binary_array(batch["text"]), length, width),
            length,
        )


def _extract_segments(
    batch: pa.RecordBatch, base_offsets: np.ndarray, runs: AnchorRuns, length: int
) -> Iterator[pa.RecordBatch]:
    """Extract one segment per run. ``base_offsets`` holds the offset of each text in ``batch`` within its document."""
    texts = from_binary_array(batch["text"])
    sizes = runs.count + length - 1
    for run_slice in slice_by_size(sizes, _OUTPUT_BYTES):
        rows, starts = runs.row[run_slice], runs.start[run_slice]
        segment_bytes = texts.values[
            concat_ranges(texts.offsets[rows] + starts, sizes[run_slice])
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "start": base_offsets[rows] + starts,
                "anchor": runs.anchor[run_slice],
                "text": to_binary_array(
                    RaggedArray(segment_bytes, lengths_to_offsets(sizes[run_slice]))
                ),
            }
        )


def _sort_block(block: pa.Table, length: int) -> pa.Table:
    """Sort a block's suffixes and return the runs of windows that are first occurrences.

    Segments are concatenated in corpus order, so the smallest position in an equivalence class is the earliest.
    """
    block = block.sort_by([(name, "ascending") for name in _POSITION_KEY])
    segments = from_binary_array(block["text"].combine_chunks())
    suffixes = concat_ranges(segments.offsets[:-1], segments.lengths - length + 1)
    is_first = np.zeros(len(segments.values), bool)
    for order, is_group_start in SuffixSorter(
        segments.values, suffixes, length
    ).buckets():
        is_first[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(segments.offsets, starts, "right") - 1
    return pa.table(
        {
            **{name: block[name].take(rows) for name in _DOCUMENT_KEY},
            "start": block["start"].to_numpy()[rows] + starts - segments.offsets[rows],
            "count": ends - starts,
        }
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find each document's duplicate windows with a sweep line over its runs, and merge them into byte spans."""
    for batch in batches:
        windows = batch["windows"].flatten()
        rows = batch["windows"].value_parent_indices().to_numpy().astype(np.int64)
        starts = rows << 32 | windows.field("start").to_numpy()
        endpoints = np.concatenate([starts, starts + windows.field("count").to_numpy()])
        order = np.argsort(endpoints)
        endpoints = endpoints[order]
        deltas = np.repeat([1, -1], len(starts))[order]
        is_first = np.tile(windows.field("first").to_numpy(zero_copy_only=False), 2)[
            order
        ]
        is_duplicate = (
            (np.cumsum(deltas * ~is_first) > 0) & (np.cumsum(deltas * is_first) == 0)
        )[:-1] & (np.diff(endpoints) > 0)
        starts = endpoints[:-1][is_duplicate]
        ends = endpoints[1:][is_duplicate] + length - 1

        is_span_start = starts > np.append(-1, ends)[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = pa.StructArray.from_arrays(
            [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
        )
        spans_by_doc = RaggedArray(
            spans, np.searchsorted(starts >> 32, np.arange(len(batch) + 1))
        )
        yield batch.select(_DOCUMENT_KEY).append_column(
            "removed_spans", spans_by_doc.to_arrow()
        )


def _extract_gaps(text_bytes: Column, spans: Column) -> Column:
    """Return the bytes before, between and after the spans, as strings that may be invalid UTF-8."""

    def slice_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return let(text_bytes, slice_gaps)


def _trim_partial_characters(gap: Column) -> Column:
    return F.when(F.is_valid_utf8(gap), gap).otherwise(
        F.btrim(F.make_valid_utf8(gap), F.lit("\N{REPLACEMENT CHARACTER}"))
    )
