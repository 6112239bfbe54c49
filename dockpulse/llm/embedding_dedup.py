"""Near-duplicate embedding detection using spherical k-means and blockwise cosine similarity.

Each vector's home cell is that of its nearest centroid. To avoid missing pairs across a boundary,
it is also replicated to every cell whose boundary is within half the match distance: if two vectors
in different cells match, at least one is that close. Cells are split into blocks of bounded size,
and each task multiplies two blocks. It emits match counts and only enough edges to preserve
connectivity, never all pairs. Identical vectors are compared once, and one vector is kept per
connected component.

Clustering before comparing follows Abbas et al., "SemDeDup" (2023).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    Batches,
    flatten_lists,
    list_column,
    numbers,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from dockpulse.llm.components import connected_components
from dockpulse.llm.corpus import deduplicate_by_id
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.lineage import checkpoint
from dockpulse.operators.ordering import get_max_group_size

BLOCK_VECTORS = 1024
SAMPLE_VECTORS = 20_000

_K_MEANS_PASSES = 15
_MIN_SAMPLES_PER_CELL = 8
_CELL_KEY = ["label", "dimension", "cell"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    block_vectors: int = BLOCK_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
    border_share: float = 1.0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two ``embedding`` values match if they have the same ``label`` and dimension and their cosine
    similarity, in double precision, is at least ``threshold``; this includes identical vectors.
    ``kept`` is true for the smallest ID in each component. Centroids are fitted on at most
    ``sample_vectors`` vectors, but every vector is indexed and every match is found. A
    ``border_share`` below 1 narrows the boundary margin within which vectors are replicated. In
    high dimensions this avoids most replication and misses few matches, but full recall is no
    longer guaranteed.

    A vector has no matches if it or its label is null, or if it is empty, all zeros, or contains a
    null or non-finite value. Rows with a null ``vec_id`` are dropped, and duplicate IDs resolve to
    the greatest embedding. Empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must be between 0 and 1")
    vectors = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    vectors = deduplicate_by_id(vectors, "vec_id", "embedding")
    is_valid = """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(double(x)) < double('inf'))"""
    distinct = checkpoint(
        vectors.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    sample = (
        distinct.orderBy(F.xxhash64("first_id"))
        .limit(sample_vectors)
        .select("embedding")
    )
    num_cells = get_max_group_size(distinct, "label") // block_vectors + 2
    centroids = spherical_k_means(
        _normalise_vectors(sample.toArrow()["embedding"].combine_chunks()), num_cells
    )

    def compare_block_pair(block_pair: pa.Table) -> pa.Table:
        return _compare_blocks(block_pair, threshold)

    margin = border_share * math.sqrt(2 - 2 * threshold) / 2
    matches = checkpoint(
        _explode_block_pairs(_assign_cells(distinct, centroids, margin), block_vectors)
        .groupBy(*_CELL_KEY, "left", "right")
        .applyInArrow(compare_block_pair, "first_id LONG, links LONG, root LONG")
    )
    components = connected_components(matches.select("first_id", "root"), "first_id")
    exact_duplicates = distinct.filter("copies > 1")
    first_id = F.coalesce("first_id", "vec_id").alias("first_id")
    component_id = F.coalesce("component_id", "first_id")
    return (
        skew_safe_join(vectors, exact_duplicates, ["label", "embedding"])
        .select("vec_id", first_id, "copies")
        .join(
            matches.groupBy("first_id").agg(F.sum("links").alias("links")),
            "first_id",
            "left",
        )
        .join(components, "first_id", "left")
        .select(
            "vec_id",
            F.expr("coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def spherical_k_means(unit_vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` unit-length centroids. ``unit_vectors`` must be in random order."""
    centroids = unit_vectors[
        : min(num_cells, len(unit_vectors) // _MIN_SAMPLES_PER_CELL + 1)
    ].copy()
    for _ in range(_K_MEANS_PASSES):
        sums = np.zeros_like(centroids)
        for start in range(0, len(unit_vectors), BLOCK_VECTORS):
            block = unit_vectors[start : start + BLOCK_VECTORS]
            np.add.at(sums, (block @ centroids.T).argmax(axis=1), block)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _assign_cells(
    vectors: DataFrame, centroids: np.ndarray, margin: float
) -> DataFrame:
    """Add each vector's ``home`` cell and all ``cells`` within ``margin`` of the vector."""

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(start, BLOCK_VECTORS)
                unit_vectors = _normalise_vectors(block["embedding"])
                common_dims = min(unit_vectors.shape[1], centroids.shape[1])
                cosines = unit_vectors[:, :common_dims] @ centroids[:, :common_dims].T
                home = cosines.argmax(axis=1)
                centroid_distances = np.sqrt(
                    np.maximum(2 - 2 * centroids[home] @ centroids.T, 0)
                )
                in_margin = (
                    cosines.max(axis=1, keepdims=True) - cosines
                    <= margin * centroid_distances + 1e-7
                )
                cells = list_column(
                    np.nonzero(in_margin)[1], sizes_to_offsets(in_margin.sum(axis=1))
                )
                yield block.append_column("home", pa.array(home)).append_column(
                    "cells", cells
                )

    schema = f"{vectors.schema.toDDL()}, home LONG, cells ARRAY<LONG>"
    return checkpoint(vectors.mapInArrow(assign_batches, schema))


def _explode_block_pairs(assigned: DataFrame, block_vectors: int) -> DataFrame:
    """Emit each vector once per block pair it is in; replica blocks come after home blocks."""
    exploded = assigned.selectExpr(
        "*", "size(embedding) AS dimension", "explode(cells) AS cell"
    )
    block_counts = exploded.groupBy(*_CELL_KEY).agg(
        F.expr(f"ceil(count_if(home = cell) / {block_vectors}) AS resident"),
        F.expr(f"ceil(count_if(home != cell) / {block_vectors}) AS visiting"),
    )
    hash_expr = "xxhash64(first_id, cell)"
    return (
        skew_safe_join(
            exploded, block_counts.filter("resident > 0"), _CELL_KEY, "inner"
        )
        .selectExpr(
            "*",
            f"if(home = cell, pmod({hash_expr}, resident), resident + pmod({hash_expr}, visiting)) AS block",
            "explode(sequence(0, resident - 1 + if(home = cell, visiting, 0))) AS other",
        )
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("resident", "visiting", "other")
    )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    ids, copies, cell, home, block = numbers(
        block_pair, "first_id", "copies", "cell", "home", "block"
    )
    left, right = (
        np.flatnonzero(block == side) for side in numbers(block_pair, "left", "right")
    )
    unit_vectors = _normalise_vectors(block_pair["embedding"].combine_chunks())
    is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left, right) else is_match
    )
    src, dst = left[src], right[dst]

    # Vectors replicated to each other's cells are compared twice; count them in the lower cell.
    cells, offsets = flatten_lists(block_pair["cells"].combine_chunks())
    should_count = home[dst] >= cell[0]
    replica_keys = src[~should_count] << 32 | home[dst[~should_count]]
    should_count[~should_count] = ~np.isin(
        replica_keys, offsets_to_row_indices(offsets) << 32 | cells
    )
    endpoints = np.concatenate([src[should_count], dst[should_count]])
    neighbours = np.roll(endpoints, should_count.sum())

    link_counts = np.bincount(endpoints, copies[neighbours], len(ids)).astype(np.int64)
    roots = ids.copy()
    while (roots[endpoints] != (neighbour_roots := roots[neighbours])).any():
        np.minimum.at(roots, endpoints, neighbour_roots)
    return pa.table({"first_id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise the vectors in double precision, zero-padding them to a common dimension."""
    values, offsets = flatten_lists(embeddings)
    matrix = np.zeros((len(embeddings), np.diff(offsets).max(initial=1)))
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
