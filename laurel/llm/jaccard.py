"""Exact Jaccard similarity self-join on word shingles, partitioned into tiles by size band.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Each class is assigned to its size band, and also to the band below if a match could be that small.
3. Within a band, similar sets must share one of their rarer parts (`JaccardSimilarity.parts`), which act as blocking
   keys. Classes that share a part form a candidate group, identified by its smallest id. Most classes are in no
   group; near-duplicates are in a few.
4. In a large group, classes close to the centre are guaranteed to match (see `crowds`) and skip pairwise comparison.
5. Groups are split into tiles of bounded size. Within a tile, popcounts of bitmap signatures give an upper bound on
   each overlap, and the remaining pairs are verified by exact intersection (`JaccardSimilarity.links`).

Text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurel.llm.arrays import chunks
from laurel.llm.crowds import compute_num_chunks, find_cores, load
from laurel.llm.rows import left_join_on_keys, text_or_empty, unused_prefix
from laurel.llm.shingle_sets import JaccardSimilarity
from laurel.operators.components import find_component_roots
from laurel.operators.joins import join_group_aggregates, split_by_candidate_keys
from laurel.scratch import drop_staged, stage

TILE_SHINGLES = 1 << 19

_BAND_ASSIGNMENT_SCHEMA = "doc_id long, digest long, n_shingles long, class binary, band long, spare long, parts array<long>"
_TILE_KEY = ["group", "band", "left", "right"]


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Adds ``n_shingles``; ``component_id``, the smallest id in the document's connected component; and ``n_links``,
    the number of other rows it matches. Pairs are counted within each tile and never materialized.

    A text shorter than ``words`` words is a single shingle. Texts without words and rows with a null id match
    nothing. Duplicate rows match each other, and rows that share an id are always in the same component.
    """
    return left_join_on_keys(
        docs,
        _compute_group_attributes(
            docs, JaccardSimilarity(words, threshold), tile_shingles, count_links=True
        ),
        _document_keys(),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the smallest id in each `find_near_duplicate_groups` component, and deduplicate rows by id and text."""
    components = _compute_group_attributes(
        docs, JaccardSimilarity(words, threshold), TILE_SHINGLES, count_links=False
    )
    join_keys = {
        unused_prefix(docs) + name: key for name, key in _document_keys().items()
    }
    duplicates = (
        components.where(F.col("doc_id") != F.col("component_id"))
        .select(*_document_keys())
        .toDF(*join_keys)
    )
    return (
        docs.withColumns(join_keys)
        .dropDuplicates(list(join_keys))
        .join(duplicates, list(join_keys), "anti")
        .drop(*join_keys)
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct pairs of similar classes behind `find_near_duplicate_groups`, and each document's class.

    Pairs have ``left_id`` < ``right_id``, ``n_shared`` and ``jaccard``. Members have ``doc_id`` and ``class_id``,
    which is null for a document with no words or a null id.
    """
    texts = _select_texts(docs)
    similarity = JaccardSimilarity(words, threshold)
    members, candidates = _find_candidates(texts, similarity)
    chunk_assignments = _assign_chunks(
        candidates.withColumn("core", F.lit(None).cast("long")), tile_shingles
    )
    schema = "left_id long, right_id long, n_shared long, jaccard double"
    pairs = _compare(
        texts,
        chunk_assignments,
        lambda tile: _list_tile_pairs(tile, similarity),
        schema,
    )
    drop_staged(candidates)
    return pairs, members.select("doc_id", "class_id")


def _document_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "digest": F.xxhash64("text")}


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *[key.alias(name) for name, key in _document_keys().items()],
        text_or_empty().alias("text"),
    )


def _compute_group_attributes(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    tile_shingles: int,
    count_links: bool,
) -> DataFrame:
    """Compute the `find_near_duplicate_groups` columns per id and text. Skipping ``n_links`` allows larger cores."""
    texts = _select_texts(docs)
    members, candidates = _find_candidates(texts, similarity)
    cores = find_cores(
        texts, candidates, similarity, tile_shingles, all_linked=count_links
    )
    chunk_assignments = _assign_chunks(
        candidates.join(cores.select("class", "core"), "class", "left"), tile_shingles
    )
    summary_schema = "class binary, doc_id long, root long, n_links long"
    tile_summaries = _compare(
        texts,
        chunk_assignments,
        lambda tile: _summarise_tile(tile, similarity),
        summary_schema,
    )
    drop_staged(candidates)

    summaries = tile_summaries.unionByName(cores.drop("core"))
    valid_members = members.where(F.col("class").isNotNull())
    roots = find_component_roots(
        summaries.select("doc_id", "root").union(
            valid_members.select("doc_id", "class_id")
        )
    )
    link_counts = summaries.groupBy("class").agg(F.sum("n_links").alias("n_links"))
    joined = join_group_aggregates(members, link_counts, ["class"], "left").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    attributes = stage(
        joined.select(
            "doc_id",
            "digest",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            (
                F.coalesce("n_links", F.lit(0))
                + F.coalesce(F.col("copies") - 1, F.lit(0))
            ).alias("n_links"),
        )
    )
    drop_staged(members, tile_summaries, cores)
    return attributes if count_links else attributes.drop("n_links")


def _find_candidates(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class, and the candidate groups of classes that may match another."""
    band_assignments = stage(
        texts.mapInArrow(
            partial(_assign_bands, similarity=similarity), _BAND_ASSIGNMENT_SCHEMA
        )
    )
    members = band_assignments.where(F.isnotnull("n_shingles")).select(
        "doc_id", "digest", "n_shingles", "class"
    )
    first_member = F.min(F.struct("doc_id", "digest")).alias("first")
    classes = (
        members.where(F.col("class").isNotNull())
        .groupBy("class", "n_shingles")
        .agg(first_member, F.count("*").alias("copies"))
    )
    classes = stage(classes.select("first.*", "class", "n_shingles", "copies"))
    class_sizes = classes.select("class", F.col("doc_id").alias("class_id"), "copies")
    members = stage(members.distinct().join(class_sizes, "class", "left"))

    representatives = stage(
        band_assignments.drop("n_shingles", "class").join(
            classes, ["doc_id", "digest"], "semi"
        )
    )
    drop_staged(band_assignments)
    candidates = _assign_candidate_groups(representatives, classes)
    drop_staged(representatives, classes)
    return members, candidates


def _compare(
    texts: DataFrame,
    seats: DataFrame,
    report: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Replicate class texts to tiles using the chunk assignments in ``seats``, and apply ``report`` to each tile."""
    seats = stage(seats)
    candidate_texts, _ = split_by_candidate_keys(texts, seats, ["doc_id"])
    assigned_texts = candidate_texts.join(
        seats, ["doc_id", "digest"], "semi"
    ).distinct()
    tiles = assigned_texts.join(seats, ["doc_id", "digest"]).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    tiles = tiles.withColumns(
        {"left": F.least("chunk", "other"), "right": F.greatest("chunk", "other")}
    )
    tiles = tiles.drop("digest", "chunks", "other").groupBy(*_TILE_KEY)
    results = stage(
        tiles.applyInArrow(lambda tile: report(tile.sort_by("n_shingles")), schema)
    )
    drop_staged(seats)
    return results


def _assign_bands(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each document's size band, plus one with null ``n_shingles`` for the band below if needed."""
    for batch in chunks(batches):
        shingle_sets = similarity.sets(batch["text"])
        sizes = shingle_sets.lengths
        can_link = (sizes > 0) & batch["doc_id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        digests = [
            xxhash.xxh3_128_digest(shingle_sets.row(row)) for row in range(len(batch))
        ]
        own_band = similarity.band(sizes)
        min_band = similarity.band(similarity.smallest_partner(sizes))
        row_indices = np.concatenate(
            [np.arange(len(batch)), np.flatnonzero(min_band < own_band)]
        )
        bands = np.concatenate([own_band, min_band[min_band < own_band]])
        parts, num_spare_parts = similarity.parts(shingle_sets.take(row_indices), bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "digest": batch["digest"].take(row_indices),
                "n_shingles": pa.array(
                    sizes[row_indices], mask=bands < own_band[row_indices]
                ),
                "class": pa.array(digests, pa.binary(), mask=~can_link).take(
                    row_indices
                ),
                "band": bands,
                "spare": num_spare_parts,
                "parts": parts.to_arrow(),
            }
        )


def _assign_candidate_groups(
    representatives: DataFrame, classes: DataFrame
) -> DataFrame:
    """Assign candidate ``groups`` per class and band from its shared parts, skipping the ``spare`` most frequent.

    Empty and boilerplate-only parts are the most frequent, so they rarely generate candidates.
    """
    parts = representatives.select("doc_id", "band", F.explode("parts").alias("part"))
    shared_parts = parts.groupBy("part").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("group")
    )
    shared_parts = stage(shared_parts.where(F.col("holders") > 1))
    by_frequency_desc = F.sort_array(
        F.collect_set(F.struct("holders", "part", "group")), asc=False
    )
    doc_groups = (
        parts.join(shared_parts, "part")
        .groupBy("doc_id", "band")
        .agg(by_frequency_desc["group"].alias("groups"))
    )
    spare_counts = representatives.select(
        "doc_id", "digest", "band", F.col("spare").cast("int")
    ).distinct()
    required_groups = F.array_distinct(
        F.slice("groups", F.col("spare") + 1, F.size("groups"))
    )
    candidates = doc_groups.join(spare_counts, ["doc_id", "band"]).where(
        F.size("groups") > F.col("spare")
    )
    candidates = candidates.select(
        "doc_id", "digest", "band", required_groups.alias("groups")
    )
    candidates = stage(candidates.join(classes, ["doc_id", "digest"]))
    drop_staged(shared_parts)
    return candidates


def _assign_chunks(candidates: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign a ``chunk`` by hash, returning one row per class and group. Each tile is a pair of chunks.

    A group's largest core occupies its last chunks. These are paired only with the preceding ``chunks``, never
    with each other.
    """
    memberships = candidates.withColumn("group", F.explode("groups"))
    core_stats = memberships.groupBy("group", "band", "core").agg(
        load().alias("load"), F.count("*").alias("size")
    )
    largest_core = F.max(
        F.when(F.isnotnull("core"), F.struct("load", "size", "core"))
    ).alias("inner")
    groups = core_stats.groupBy("group", "band").agg(
        largest_core, F.sum("load").alias("load"), F.sum("size").alias("size")
    )
    core_load, core_size = (
        F.coalesce(f"inner.{name}", F.lit(0)) for name in ("load", "size")
    )
    groups = groups.where(F.col("size") > F.greatest(core_size, F.lit(1))).select(
        "group",
        "band",
        F.col("inner.core").alias("inner_core"),
        compute_num_chunks(core_load, core_size, tile_shingles).alias("inner"),
        compute_num_chunks(
            F.col("load") - core_load, F.col("size") - core_size, tile_shingles
        ).alias("outer"),
    )
    in_largest_core = F.col("core") == F.col("inner_core")
    class_hash = F.xxhash64("class")
    return (
        join_group_aggregates(memberships, groups, ["group", "band"])
        .withColumns(
            {
                "chunk": F.when(
                    in_largest_core, F.col("outer") + F.pmod(class_hash, "inner")
                ).otherwise(F.pmod(class_hash, "outer")),
                "chunks": F.col("outer")
                + F.when(in_largest_core, 0).otherwise(F.col("inner")),
                "earlier_groups": F.filter(
                    "groups", lambda group_id: group_id < F.col("group")
                ),
            }
        )
        .drop("groups", "inner_core", "inner", "outer")
    )


def _summarise_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Return each matched class's count of matching documents and its component's smallest id within this tile."""
    class_sizes = tile["copies"].to_numpy()
    roots = tile["doc_id"].to_numpy().copy()
    link_counts = np.zeros(len(tile), np.int64)
    for row, matches, _ in similarity.links(tile):
        link_counts[row] += class_sizes[matches].sum()
        link_counts[matches] += class_sizes[row]
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    summary = pa.table(
        {
            "class": tile["class"],
            "doc_id": tile["doc_id"],
            "root": roots,
            "n_links": link_counts,
        }
    )
    return summary.filter(link_counts > 0)


def _list_tile_pairs(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    pairs = [
        (np.full(len(matches), row), matches, overlaps)
        for row, matches, overlaps in similarity.links(tile)
    ]
    left, right, n_shared = np.concatenate([np.empty((3, 0), np.int64), *pairs], axis=1)
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    return pa.table(
        {
            "left_id": np.minimum(ids[left], ids[right]),
            "right_id": np.maximum(ids[left], ids[right]),
            "n_shared": n_shared,
            "jaccard": n_shared / (sizes[left] + sizes[right] - n_shared),
        }
    )
