"""Linking of large near-duplicate groups without pairwise comparison.

Jaccard distance satisfies the triangle inequality, so two sets are guaranteed to link if their distances to a centroid
sum to at most the distance threshold. The classes close to a group's centroid form its core, whose links need only one
distance per class. All other pairs are still compared, so a poor centroid increases run time but never drops a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.arrays import chunks
from laurel.llm.shingle_sets import JaccardSimilarity, find_majority_shingles
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.scratch import keep, scratch_scope, stage

# Per-row overhead added to the shingle count, which bounds the number of short texts in a tile.
_ROW_OVERHEAD_SHINGLES = 256

# Margin that prevents floating-point error from assigning a class to a core.
_EPSILON = 1e-9


def load() -> Column:
    """Sum the tile capacity used by the aggregated classes: their shingles plus per-row overhead."""
    return F.sum(F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES)


def compute_num_chunks(
    total_load: Column, n_classes: Column, tile_shingles: int
) -> Column:
    """Return the number of chunks needed for ``total_load`` (see `load`), capped at one per class."""
    return F.least(F.ceil(total_load / tile_shingles), n_classes)


@scratch_scope()
def find_cores(
    texts: DataFrame,
    grouped: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    all_linked: bool,
) -> DataFrame:
    """Find the cores of groups that exceed one chunk.

    Returns at most one row per ``class``, with its ``doc_id`` and ``core``. Each member links to ``root``, the
    document nearest the centroid. With ``all_linked``, the core radius is small enough that all members also link
    to each other, and ``n_links`` counts each member's links within the core.
    """
    memberships = grouped.select(
        "doc_id",
        "digest",
        "class",
        "n_shingles",
        "copies",
        F.explode("groups").alias("core"),
    )
    large_groups = memberships.groupBy("core").agg(
        compute_num_chunks(load(), F.count("*"), tile_shingles).alias("chunks")
    )
    large_groups = stage(large_groups.where(F.col("chunks") > 1))
    if large_groups.isEmpty():
        return texts.sparkSession.range(0).selectExpr(
            "X'' class", "id doc_id", "id core", "id root", "id n_links"
        )

    distances = _compute_centroid_distances(
        texts, join_group_aggregates(memberships, large_groups, ["core"]), similarity
    )
    roots = distances.groupBy("core").agg(
        F.min(F.struct("distance", "doc_id")).alias("hub"), F.count("*").alias("size")
    )
    other_distance = F.col("distance" if all_linked else "hub.distance")
    within_radius = join_group_aggregates(distances, roots, ["core"]).where(
        F.col("distance") + other_distance < similarity.distance - _EPSILON
    )
    largest_group = F.max(F.struct("size", "core", F.col("hub.doc_id").alias("root")))
    members = within_radius.groupBy("class", "doc_id", "copies").agg(
        largest_group.alias("largest")
    )
    members = members.select(
        "class", "doc_id", "copies", "largest.core", "largest.root"
    )
    core_sizes = members.groupBy("core").agg(F.sum("copies").alias("size"))
    n_links = (F.col("size") - F.col("copies")).alias("n_links")
    return keep(
        stage(
            join_group_aggregates(members, core_sizes, ["core"]).select(
                "class", "doc_id", "core", "root", n_links
            )
        )
    )


def _compute_centroid_distances(
    texts: DataFrame, memberships: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each class's ``distance`` to the centroid of each of its groups (the majority shingles of one chunk)."""

    def compute_centroid(chunk: pa.Table) -> pa.Table:
        majority_shingles = find_majority_shingles(
            similarity.sets(chunk["text"].combine_chunks())
        )
        return pa.table(
            {"core": chunk["core"][:1], "centre": [majority_shingles.tobytes()]}
        )

    groups = F.collect_set(F.struct("core", "chunks")).alias("crowds")
    classes = stage(
        memberships.groupBy("doc_id", "digest", "class", "copies").agg(groups)
    )
    candidates, _ = split_by_candidate_keys(texts, classes, ["doc_id"])
    members = stage(candidates.join(classes, ["doc_id", "digest"]))
    members = members.select("class", "doc_id", "copies", "text", F.inline("crowds"))
    first_chunks = (
        members.where(F.pmod(F.xxhash64("class"), "chunks") == 0)
        .select("core", "text")
        .distinct()
    )
    centroids = stage(
        first_chunks.groupBy("core").applyInArrow(
            compute_centroid, "core long, centre binary"
        )
    )
    schema = "class binary, doc_id long, copies long, core long, chunks long, distance double"
    return stage(
        join_group_aggregates(members, centroids, ["core"]).mapInArrow(
            partial(_compute_batch_distances, similarity=similarity), schema
        )
    )


def _compute_batch_distances(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        shingle_sets = similarity.sets(batch["text"])
        distances = np.empty(len(batch))
        for row, centroid_bytes in enumerate(batch["centre"].to_pylist()):
            shingles = shingle_sets.row(row)
            centroid = np.frombuffer(centroid_bytes, np.uint64)
            intersection_size = len(
                np.intersect1d(shingles, centroid, assume_unique=True)
            )
            distances[row] = 1 - intersection_size / (
                len(shingles) + len(centroid) - intersection_size
            )
        yield batch.drop_columns(["text", "centre"]).append_column(
            "distance", distances
        )
