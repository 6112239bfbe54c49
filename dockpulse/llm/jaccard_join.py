"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

1. Sets with similar MinHash signatures are grouped into a *family* around a pivot. This only
   affects performance: any grouping gives the same result.
2. ``prefix_index`` finds candidate family pairs, skipping blocks of its posting lists by position.
3. Each member is stored as a *delta*, its symmetric difference from the pivot. Distances from the
   pivot to a block of sets are computed once; each member's distances are derived from those and
   its delta, without rescanning the full sets.
4. Only enough edges to preserve connectivity are emitted. Members connected to their pivot within
   their block need no pairwise comparison, so a large near-duplicate group takes about linear time.

Both pruning techniques are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact
Set Similarity Join" (2017). Shingles are identified by 57-bit hashes, whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import prefix_index
from dockpulse.llm.batches import (
    Batches,
    Ragged,
    iter_numpy_rows,
    binary_column,
    split_batches,
    list_column,
    numbers,
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    rebatch_by_group,
)
from dockpulse.llm.components import connected_components
from dockpulse.llm.corpus import select_document_texts, checkpoint_with_broadcast_hint
from dockpulse.llm.hashing import SpanHasher, mix64, shingle_sets
from dockpulse.operators.joins import skew_safe_join
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics

SHINGLES_PER_BLOCK = 2**19

_BANDS = 8
_HASHES_PER_BAND = 3
_VOTES_FOR_PIVOT = 2
# Extra weight per set, in shingles, so the number of sets in a block is also bounded.
_PER_SET_OVERHEAD = 256
_BLOCK_SCHEMA = """block LONG, settled BOOLEAN, roots ARRAY<LONG>, family LONG, pivot ARRAY<LONG>,
    doc_ids ARRAY<LONG>, sizes ARRAY<LONG>, deltas ARRAY<LONG>, offsets ARRAY<LONG>"""


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    sketch_slots: int = prefix_index.SKETCH_SLOTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Each document is represented by the distinct ``width``-word shingles of its full text; shorter
    texts produce one shingle. Documents match if their Jaccard similarity is at least ``percent``
    percent, and ``component_id`` is the smallest ID in each connected component. A null, empty or
    blank text has no shingles and no matches. Rows with a null ``doc_id`` are dropped, and
    duplicate IDs resolve to the greatest text. Empty input produces empty output. Increase
    ``sketch_slots`` to reduce false-positive candidates in a very large corpus.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive, and percent above 50 and at most 100")
    texts = select_document_texts(docs)
    sketch = prefix_index.build_frequency_sketch(texts, width, sketch_slots)
    signatures, metrics = checkpoint_with_metrics(
        _compute_set_signatures(texts, width, percent, sketch),
        entries=F.expr("coalesce(sum(length(prefix)), 0) div 8"),
    )
    relations = checkpoint_with_broadcast_hint(_find_duplicates_and_pivots(signatures))
    distinct = signatures.join(relations.drop("size"), "doc_id", "left").filter(
        "twin IS NULL"
    )
    prefixes = distinct.select(
        F.coalesce("pivot", "doc_id").alias("family"), "size", "prefix"
    )
    candidates = prefix_index.find_candidate_families(
        prefixes, metrics["entries"], sketch, percent
    )
    candidates = checkpoint(candidates)

    assignments = _assign_blocks(relations.filter("twin IS NULL"), candidates)
    blocks = checkpoint(
        _build_delta_blocks(
            texts.join(checkpoint_with_broadcast_hint(assignments), "doc_id"),
            width,
            percent,
        )
    )
    edges = (
        relations.select("doc_id", "twin")
        .union(blocks.select(F.inline(F.arrays_zip("doc_ids", "roots"))))
        .union(_verify_candidates(blocks, candidates, percent))
    )
    return signatures.join(
        connected_components(edges, "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def _compute_set_signatures(
    texts: DataFrame, width: int, percent: int, sketch: np.ndarray
) -> DataFrame:
    def compute_signatures(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for chunk in split_batches(batches, "text"):
            shingles, offsets = sets = shingle_sets(hasher.words(chunk["text"]), width)
            mixed_hashes = mix64(shingles.view(np.uint64))
            columns = {
                "doc_id": chunk["doc_id"],
                "size": np.diff(offsets),
                "digest": row_sums(mixed_hashes.view(np.int64), offsets),
                "check": row_sums(mix64(mixed_hashes).view(np.int64), offsets),
                "bands": list_column(*_compute_lsh_bands(mixed_hashes, offsets)),
                "prefix": binary_column(
                    *prefix_index.extract_prefixes(sets, sketch, percent)
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id LONG, size LONG, digest LONG, check LONG, bands ARRAY<LONG>, prefix BINARY"
    return texts.mapInArrow(compute_signatures, schema)


def _compute_lsh_bands(shingles: np.ndarray, offsets: np.ndarray) -> Ragged:
    hashes32 = shingles.astype(np.uint32)
    non_empty = np.diff(offsets) > 0
    multipliers = (
        mix64(np.arange(_BANDS * _HASHES_PER_BAND, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    bands = np.zeros((len(non_empty), _BANDS), np.uint64)
    for i, multiplier in enumerate(multipliers):
        band = bands[:, i % _BANDS]
        band[non_empty] = mix64(
            band[non_empty]
            + np.minimum.reduceat(hashes32 * multiplier, offsets[:-1][non_empty])
        )
    return bands.view(np.int64).ravel(), _BANDS * np.arange(len(offsets))


def _find_duplicates_and_pivots(signatures: DataFrame) -> DataFrame:
    """Find documents with an identical (``twin``) or similar (``pivot``) set under a smaller ID."""
    bands_expr = (
        "transform(bands, band -> struct(band AS digest, bigint(NULL) AS check))"
    )
    bucket_keys = signatures.filter("size > 0").selectExpr(
        "doc_id", "size", f"inline(array_append({bands_expr}, struct(digest, check)))"
    )
    shared_buckets = (
        bucket_keys.groupBy("digest", "check")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    votes = (
        skew_safe_join(bucket_keys, shared_buckets, ["digest", "check"], "inner")
        .filter("first < doc_id")
        .groupBy("doc_id", "size")
        .agg(
            F.expr("min(first) FILTER (WHERE check IS NOT NULL) AS twin"),
            F.expr("collect_list(first) AS votes"),
        )
    )
    eligible_pivots = f"filter(votes, id -> size(filter(votes, vote -> vote = id)) >= {_VOTES_FOR_PIVOT})"
    relations = votes.selectExpr(
        "doc_id", "size", "twin", f"array_min({eligible_pivots}) AS pivot"
    )
    return relations.filter("twin IS NOT NULL OR pivot IS NOT NULL")


def _assign_blocks(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each set to compare to a ``block`` of its ``family``; every block gets the pivot."""
    members = members.selectExpr(
        "doc_id", "pivot AS family", f"size + {_PER_SET_OVERHEAD} AS weight"
    )
    families = (
        members.select("family", "weight")
        .union(candidates.select(F.explode(F.array("left", "right")), F.lit(0)))
        .groupBy("family")
        .agg(F.expr(f"sum(weight) div {SHINGLES_PER_BLOCK} + 1 AS blocks"))
    )
    assignments = skew_safe_join(members, families, ["family"], "inner").selectExpr(
        "doc_id", "family", "blocks", "pmod(xxhash64(doc_id), blocks) AS block"
    )
    pivots = families.selectExpr(
        "family", "family", "blocks", "explode(sequence(0, blocks - 1))"
    )
    return assignments.union(pivots)


def _build_delta_blocks(
    assigned_texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Delta-encode each block and compute the ``roots`` of its local connected components.

    Each block produces up to two rows: one for ``settled`` members and one for the rest. A member
    is settled within its family if it is connected to the pivot or the family has only one block.
    """

    def encode_deltas(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for chunk in rebatch_by_group(
            split_batches(batches, "text"), "family", "block"
        ):
            shingles, offsets = shingle_sets(hasher.words(chunk["text"]), width)
            sets = np.split(shingles, offsets[1:-1])
            doc_ids, family, block, num_blocks = numbers(
                chunk, "doc_id", "family", "block", "blocks"
            )
            rows = []
            for start, stop in pairwise(run_offsets(family, block)):
                members = _DeltaBlock(
                    family[start], doc_ids[start:stop], sets[start:stop]
                )
                roots = members.roots(percent)
                settled_mask = (roots == family[start]) | (num_blocks[start] == 1)
                for is_settled in set(settled_mask.tolist()):
                    indices = np.flatnonzero(settled_mask == is_settled)
                    state = {
                        "block": block[start],
                        "settled": is_settled,
                        "roots": roots[indices],
                    }
                    rows.append(state | vars(members.as_block(indices)))
            yield pa.RecordBatch.from_pylist(rows)

    partitioned = assigned_texts.repartition("family", "block").sortWithinPartitions(
        "family", "block"
    )
    return partitioned.mapInArrow(encode_deltas, _BLOCK_SCHEMA)


class _DeltaBlock:
    """A block of sets from one family, including the pivot, stored as deltas from that pivot."""

    def __init__(
        self, family: int, doc_ids: np.ndarray, sets: list[np.ndarray]
    ) -> None:
        self._family, self._doc_ids = family, doc_ids
        self._pivot = sets[np.argmax(doc_ids == family)]
        self._deltas = [
            np.setxor1d(self._pivot, member, assume_unique=True) for member in sets
        ]
        self._sizes, self._distances = np.array(
            [[*map(len, sets)], [*map(len, self._deltas)]]
        )

    def as_block(self, indices: np.ndarray) -> SimpleNamespace:
        """Return the members at ``indices`` in the flattened format used to compare blocks."""
        return SimpleNamespace(
            family=self._family,
            pivot=self._pivot,
            doc_ids=self._doc_ids[indices],
            sizes=self._sizes[indices],
            deltas=np.concatenate([self._deltas[i] for i in indices]),
            offsets=sizes_to_offsets(self._distances[indices]),
        )

    def roots(self, percent: int) -> np.ndarray:
        """Return each member's component root in this block; the pivot is always its own root."""
        matches_pivot = _meets_threshold(
            self._sizes + len(self._pivot), self._distances, percent
        )
        roots = np.where(matches_pivot, self._family, self._doc_ids)
        if not matches_pivot.all():
            unmatched = np.flatnonzero(~matches_pivot)
            all_indices = np.arange(len(roots))
            for is_match in _iter_matches(
                self.as_block(unmatched), self.as_block(all_indices), percent
            ):
                matched_roots = np.unique(roots[is_match])
                root = (
                    self._family if self._family in matched_roots else matched_roots[0]
                )
                roots[np.isin(roots, matched_roots)] = root
        return roots


def _verify_candidates(
    blocks: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Find edges between candidate families and from non-``settled`` members to sibling blocks."""

    def prepare_join_side(df: DataFrame, side: str) -> DataFrame:
        block_struct = F.struct("*").alias(f"{side}_block")
        return df.drop("roots").select(F.col("family").alias(side), block_struct)

    def compare_block_pairs(batches: Batches) -> Batches:
        for batch in batches:
            sides = (
                iter_numpy_rows([pa.RecordBatch.from_struct_array(column)])
                for column in batch.columns
            )
            edges = [
                edge for pair in zip(*sides) for edge in _spanning_links(*pair, percent)
            ]
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    cross_family = candidates.join(prepare_join_side(blocks, "left"), "left").select(
        "right", "left_block"
    )
    return (
        cross_family.union(prepare_join_side(blocks.filter("NOT settled"), "left"))
        .join(prepare_join_side(blocks, "right"), "right")
        .filter("left_block.family != right OR left_block.block != right_block.block")
        .drop("right")
        .hint("rebalance")
        .mapInArrow(compare_block_pairs, "one LONG, other LONG")
    )


def _spanning_links(
    left: SimpleNamespace, right: SimpleNamespace, percent: int
) -> Iterator[tuple[int, int]]:
    """Yield ID pairs with the same connected components as all matches between two blocks."""
    roots = right.doc_ids.copy()
    for doc_id, is_match in zip(left.doc_ids, _iter_matches(left, right, percent)):
        matched_roots = np.unique(roots[is_match])
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
        yield from ((doc_id, root) for root in matched_roots)


def _iter_matches(
    left: SimpleNamespace, right: SimpleNamespace, percent: int
) -> Iterator[np.ndarray]:
    """Yield a mask of matching right sets for each left set, reusing the left pivot's distances."""
    deltas = np.split(right.deltas, right.offsets[1:-1])
    if left.family != right.family:
        pivot_delta = np.setxor1d(left.pivot, right.pivot, assume_unique=True)
        deltas = [
            np.setxor1d(delta, pivot_delta, assume_unique=True) for delta in deltas
        ]
    pivot_distances = np.array([*map(len, deltas)])
    shingles = np.concatenate(deltas)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = offsets_to_row_indices(sizes_to_offsets(pivot_distances))[order]

    for size, delta in zip(left.sizes, np.split(left.deltas, left.offsets[1:-1])):
        # Each delta shingle changes the distance by -1 if it is also in the right delta, else +1.
        starts, stops = np.searchsorted(shingles, [delta, delta + 1])
        overlaps = np.bincount(
            set_indices[concat_ranges(starts, stops - starts)], minlength=len(deltas)
        )
        yield _meets_threshold(
            size + right.sizes, pivot_distances + len(delta) - 2 * overlaps, percent
        )


def _meets_threshold(
    size_sums: np.ndarray, distances: np.ndarray, percent: int
) -> np.ndarray:
    """Check the Jaccard threshold using each pair's total size and symmetric difference size."""
    return 100 * (size_sums - distances) >= percent * (size_sums + distances)
