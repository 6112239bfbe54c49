"""Candidate generation for a Jaccard join, using prefix and positional filtering.

Shingles are sorted in a global order, rarest first. If two sets meet the similarity threshold,
their first two shared shingles occur early in both, so only a short prefix of each set is added to
the inverted index. An entry's position determines its *reach*: the size of the largest set it can
still match. Each posting list is split into blocks of equal set size, each sorted by position. A
probe scans only the blocks within its reach, and skips the rest of a block at the first entry whose
reach is smaller than the probe's set size.

Entries are merged by *family* (a group of similar sets), so near-duplicates share a single entry.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import parcels
from dockpulse.llm.batches import (
    Batches,
    Ragged,
    iter_numpy_rows,
    split_batches,
    flatten_bytes,
    flatten_lists,
    numbers,
    duplicate_mask,
    sizes_to_offsets,
    iter_row_slices,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from dockpulse.llm.hashing import (
    SHINGLE_BITS,
    SpanHasher,
    mix64,
    shingle_sets,
    sort_rows,
)

SKETCH_SLOTS = 2**20
ENTRIES_PER_LIST = 2**14

_SKETCH_SLICES = 64
_PROBE_BATCH_SIZE = 2**20
_ENTRY_DTYPE = np.dtype(
    [("shingle", "u8"), ("family", "i8"), ("size", "i4"), ("reach", "i4")]
)


def build_frequency_sketch(
    texts: DataFrame, width: int, n_slots: int = SKETCH_SLOTS
) -> np.ndarray:
    """Return each shingle hash slot's document frequency in excess of the median slot.

    All texts are counted. The sketch affects only performance, never the join result.
    """

    def count_shingles(batches: Batches) -> Batches:
        hasher = SpanHasher()
        counts = np.zeros(n_slots, np.int64)
        for chunk in split_batches(batches, "text"):
            shingles, _ = shingle_sets(hasher.words(chunk["text"]), width)
            np.add.at(counts, shingles % n_slots, 1)
        if counts.any():
            slices = np.array_split(counts, _SKETCH_SLICES)
            yield pa.record_batch({"slice": np.arange(len(slices)), "counts": slices})

    def merge_counts(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for row in iter_numpy_rows(batches):
            totals[row.slice] += row.counts
        if totals:
            yield pa.record_batch(
                {"slice": list(totals), "counts": list(totals.values())}
            )

    schema = "slice LONG, counts ARRAY<LONG>"
    partial_counts = texts.select("text").mapInArrow(count_shingles, schema)
    slices = (
        partial_counts.repartition("slice")
        .mapInArrow(merge_counts, schema)
        .toArrow()
        .sort_by("slice")
    )
    if not len(slices):
        return np.zeros(n_slots, np.float32)
    counts, _ = flatten_lists(slices["counts"].combine_chunks())
    return np.maximum(counts - np.median(counts), 0).astype(np.float32)


def extract_prefixes(sets: Ragged, sketch: np.ndarray, percent: int) -> Ragged:
    """Return each set's prefix in the global shingle order.

    The prefix length is the maximum number of shingles that a matching set can lack, plus two.
    """
    shingles, offsets = sets
    log_frequency = np.frexp(sketch[shingles % len(sketch)])[1].astype(np.int64)
    sort_keys = log_frequency << SHINGLE_BITS | shingles
    sort_rows(sort_keys, offsets)
    sizes = np.diff(offsets)
    lengths = np.minimum(sizes, sizes * (100 - percent) // 100 + 2)
    return sort_keys[
        concat_ranges(offsets[:-1], lengths)
    ] % 2**SHINGLE_BITS, sizes_to_offsets(lengths)


def find_candidate_families(
    prefixes: DataFrame, entries: int, sketch: np.ndarray, percent: int
) -> DataFrame:
    """Return candidate family pairs (``left`` < ``right``), a superset of all matching pairs.

    ``prefixes`` has one row per set, with its ``family``, ``size`` and packed ``prefix``.
    """
    n_buckets = parcels.bucket_count(prefixes.sparkSession, entries, _ENTRY_DTYPE)

    def partition_entries(batches: Batches) -> Batches:
        entry_arrays = (
            _build_index_entries(chunk, percent)
            for chunk in split_batches(batches, "prefix")
        )
        for records in parcels.gathered(entry_arrays):
            records = _split_posting_lists(_merge_family_entries(records), sketch)
            yield parcels.serialize_by_bucket(
                records, mix64(records["shingle"]) % n_buckets
            )

    def probe_bucket(group: pa.Table) -> pa.Table:
        pair_counts = list(
            probe_posting_lists(
                _merge_family_entries(parcels.deserialize_records(group, _ENTRY_DTYPE))
            )
        )
        return pa.concat_tables(
            pair_counts or [_count_pairs(np.zeros((2, 0), np.int64))]
        )

    return (
        prefixes.mapInArrow(partition_entries, parcels.PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(probe_bucket, "left LONG, right LONG, count_all LONG")
        .groupBy("left", "right")
        .agg(F.sum("count_all").alias("shared"))
        .filter("shared >= 2")
        .drop("shared")
    )


def probe_posting_lists(entries: np.ndarray) -> Iterator[pa.Table]:
    """Count entry pairs that share a shingle and are within each other's reach, by family pair."""
    entries = entries[duplicate_mask(entries["shingle"])]
    if not len(entries):
        return
    entries = entries[
        np.lexsort((-entries["reach"], entries["size"], entries["shingle"]))
    ]
    size, reach = entries["size"], entries["reach"]
    list_keys = offsets_to_row_indices(run_offsets(entries["shingle"])) << 32
    block_starts = run_offsets(list_keys, size)
    block_ids = offsets_to_row_indices(block_starts)
    position_keys = (block_ids << 32) - reach

    ends = np.searchsorted(list_keys + size, list_keys + reach, "right")
    probes = np.flatnonzero(ends > np.arange(len(entries)) + 1)
    for batch_slice in iter_row_slices(
        sizes_to_offsets(ends[probes] - probes), _PROBE_BATCH_SIZE
    ):
        probe = probes[batch_slice]
        n_blocks = block_ids[ends[probe] - 1] - block_ids[probe] + 1
        probe, block = np.repeat(probe, n_blocks), concat_ranges(
            block_ids[probe], n_blocks
        )
        scan_starts = np.maximum(block_starts[block], probe + 1)
        scan_stops = np.searchsorted(
            position_keys, (block << 32) - size[probe], "right"
        )
        n_matches = np.maximum(scan_stops - scan_starts, 0)
        pairs = np.stack(
            [np.repeat(probe, n_matches), concat_ranges(scan_starts, n_matches)]
        )
        yield _count_pairs(entries["family"][pairs])


def _build_index_entries(batch: pa.RecordBatch, percent: int) -> np.ndarray:
    packed, offsets = flatten_bytes(batch["prefix"])
    lengths = np.diff(offsets) // 8
    family, size = (
        np.repeat(column, lengths) for column in numbers(batch, "family", "size")
    )
    # If this is the second shared shingle, the overlap is at most the suffix length plus one.
    max_overlap = size - concat_ranges(0, lengths) + 1
    reach = np.minimum(
        max_overlap * (100 + percent) // percent - size, size * 100 // percent
    )
    return parcels.as_records(_ENTRY_DTYPE, packed.view(np.uint64), family, size, reach)


def _merge_family_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries by shingle and family, keeping min size and max reach so no match is lost."""
    is_duplicate = duplicate_mask(entries["shingle"])
    singletons = entries[~is_duplicate]
    entries = entries[is_duplicate]
    entries = entries[np.lexsort((entries["family"], entries["shingle"]))]
    group_starts = run_offsets(entries["shingle"], entries["family"])[:-1]
    merged = entries[group_starts]
    merged["size"] = np.minimum.reduceat(entries["size"], group_starts)
    merged["reach"] = np.maximum.reduceat(entries["reach"], group_starts)
    return np.concatenate([singletons, merged])


def _split_posting_lists(entries: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Salt potentially skewed posting lists, producing one list for each pair of salts."""
    n_salts = (sketch[entries["shingle"] % len(sketch)] // ENTRIES_PER_LIST).astype(
        np.int64
    ) + 1
    salt = np.repeat(
        mix64(entries["family"].astype(np.uint64)).view(np.int64) % n_salts, n_salts
    )
    entries = np.repeat(entries, n_salts)
    other_salt = concat_ranges(0, n_salts)
    entries["shingle"] ^= mix64(
        (np.minimum(salt, other_salt) << 32 | np.maximum(salt, other_salt)).view("u8")
    )
    return entries


def _count_pairs(family_pairs: np.ndarray) -> pa.Table:
    pairs = pa.table(
        {"left": family_pairs.min(axis=0), "right": family_pairs.max(axis=0)}
    )
    return pairs.group_by(["left", "right"], use_threads=False).aggregate(
        [([], "count_all")]
    )
