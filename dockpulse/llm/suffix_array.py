"""Distributed suffix sorting using the difference cover modulo 3 (DC3) algorithm.

The input has one row per string, with a non-negative id ``string`` and its positive ``symbols``.

1. Sort and rank the triples starting at the sample positions (two out of every three).
2. The triple ranks form strings two thirds as long. Sort their suffixes recursively to rank the
   sample suffixes.
3. Merge in the remaining suffixes. Any two suffixes can be compared using at most two symbols and
   the ranks of the sample suffixes that follow them.

Both sorts are sample sorts, so each task sorts a range of bounded size, however often a triple or a
suffix repeats. Each recursion level triples the prefix length that is guaranteed to be sorted, and
the recursion stops once it reaches the requested depth.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006), and Kulla
and Sanders, "Scalable Parallel Suffix Array Construction" (2007).
"""

from collections.abc import Callable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from dockpulse.llm.batches import Batches, iter_numpy_rows
from dockpulse.llm.parcels import (
    PARCEL_SCHEMA,
    as_records,
    bucket_count,
    gathered,
    replies,
    deserialize_records,
    serialize_by_bucket,
)
from dockpulse.operators.lineage import checkpoint

RANK_DTYPE = np.dtype([("index", "i4"), ("rank", "i8")])
# For each of the two neighbours: the common prefix length and whether the preceding symbols match.
ADJACENT_DTYPE = np.dtype(
    [("index", "i4"), ("common", "i2", 2), ("same_before", "?", 2)]
)

_TRIPLE_DTYPE = np.dtype([("key", "S24"), ("string", "i8"), ("index", "i4")])
_SAMPLES_PER_BUCKET = 24

RecordBuilder = Callable[[SimpleNamespace], np.ndarray]
ReportBuilder = Callable[[np.ndarray, int], np.ndarray]


def suffix_ranks(strings: DataFrame, num_symbols: int, depth: int) -> DataFrame:
    """Rank all suffixes by their first ``depth`` symbols.

    Returns serialized ``RANK_DTYPE`` records bucketed by string. Ranks are not contiguous. Setting
    ``depth`` to the length of the longest string gives the full suffix array. ``num_symbols`` is
    the approximate total symbol count. ``strings`` is scanned several times.
    """

    def build_ranks(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        return as_records(
            RANK_DTYPE, suffixes["index"], (bucket << 32) + np.arange(len(suffixes)) + 1
        )

    return _sort_suffixes(strings, num_symbols, depth, 2, build_ranks, RANK_DTYPE)


def adjacent_prefixes(strings: DataFrame, num_symbols: int, depth: int) -> DataFrame:
    """Compare each suffix with its neighbours in sort order, up to ``depth`` symbols.

    Returns serialized ``ADJACENT_DTYPE`` records bucketed by string. A neighbour in another task's
    range is not fetched. It is reported with a common prefix of ``depth`` symbols and a different
    preceding symbol, so callers must treat the match as possible but unconfirmed.
    """

    def compare_adjacent(suffixes: np.ndarray, bucket: int) -> np.ndarray:
        is_equal = suffixes["around"][:-1] == suffixes["around"][1:]
        lcp = np.logical_and.accumulate(is_equal[:, 1:], axis=1).sum(axis=1)
        padded = np.pad(lcp, 1, constant_values=depth), np.pad(is_equal[:, 0], 1)
        return as_records(
            ADJACENT_DTYPE,
            suffixes["index"],
            *(sliding_window_view(x, 2) for x in padded),
        )

    return _sort_suffixes(
        strings, num_symbols, depth, max(depth, 2), compare_adjacent, ADJACENT_DTYPE
    )


def _sort_suffixes(
    strings: DataFrame,
    num_symbols: int,
    depth: int,
    prefix_length: int,
    build_report: ReportBuilder,
    report_dtype: np.dtype,
) -> DataFrame:
    """Range-partition and sort suffixes, returning ``build_report`` results bucketed by string.

    Each suffix record includes its first ``prefix_length`` symbols.
    """
    sample_size = 2 * num_symbols // 3 + 1
    ranks = _rank_triples(strings, sample_size)
    if depth > 3:
        reduced_strings = ranks.groupBy("bucket").applyInArrow(
            _assemble_symbols, "string LONG, symbols ARRAY<LONG>"
        )
        ranks = suffix_ranks(checkpoint(reduced_strings), sample_size, -(-depth // 3))
    ranks = ranks.groupBy("bucket").applyInArrow(
        _assemble_symbols, "string LONG, symbols ARRAY<LONG>"
    )
    ranked = checkpoint(strings.join(ranks.toDF("string", "ranks"), "string"))

    # ``around`` starts with the symbol before the suffix; ``ranks`` are 0 at non-sample positions.
    fields = [("index", "i4"), ("string", "i8"), ("residue", "i1"), ("ranks", "i8", 3)]
    suffix_dtype = np.dtype([*fields, ("around", "i8", prefix_length + 1)])
    buckets = bucket_count(strings.sparkSession, num_symbols, suffix_dtype)

    def build_residue_1_suffixes(row: SimpleNamespace) -> np.ndarray:
        suffixes = _build_suffix_records(row, suffix_dtype)
        return suffixes[suffixes["residue"] == 1]

    # Residue-1 suffixes compare with other sample suffixes by rank, and with residue 0 after one
    # symbol, so they can serve as splitters for all three residues.
    splitter_sample = _sample_records(
        ranked,
        build_residue_1_suffixes,
        suffix_dtype,
        3 * _SAMPLES_PER_BUCKET * buckets / (num_symbols + 1),
    )
    splitters = [
        _select_splitters(_build_sort_keys(splitter_sample, shift), buckets)
        for shift in (0, 1)
    ]

    def partition_suffixes(batches: Batches) -> Batches:
        for suffixes in gathered(
            _build_suffix_records(row, suffix_dtype) for row in iter_numpy_rows(batches)
        ):
            bucket_ids = np.empty(len(suffixes), np.int64)
            for shift, mask in enumerate(
                [suffixes["residue"] > 0, suffixes["residue"] == 0]
            ):
                bucket_ids[mask] = splitters[shift].searchsorted(
                    _build_sort_keys(suffixes[mask], shift)
                )
            yield serialize_by_bucket(suffixes, bucket_ids)

    def sort_bucket(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _merge_suffixes(deserialize_records(received, suffix_dtype))
        return build_report(suffixes, received["bucket"][0].as_py()), suffixes["string"]

    return replies(
        ranked.mapInArrow(partition_suffixes, PARCEL_SCHEMA),
        buckets,
        sort_bucket,
        num_symbols,
        report_dtype,
    )


def _rank_triples(strings: DataFrame, num_triples: int) -> DataFrame:
    """Rank the sample triples, returning serialized ``RANK_DTYPE`` records bucketed by string."""
    buckets = bucket_count(strings.sparkSession, num_triples, _TRIPLE_DTYPE)
    splitter_sample = _sample_records(
        strings,
        _build_triple_records,
        _TRIPLE_DTYPE,
        _SAMPLES_PER_BUCKET * buckets / num_triples,
    )
    splitters = np.unique(_select_splitters(splitter_sample["key"], buckets))

    def find_ranges(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        range_ids = splitters.searchsorted(keys)
        return range_ids, splitters.searchsorted(keys, "right") > range_ids

    def partition_triples(batches: Batches) -> Batches:
        for triples in gathered(map(_build_triple_records, iter_numpy_rows(batches))):
            # Frequent triples become splitters, which any task can rank. Salt them to avoid skew.
            range_ids, is_splitter = find_ranges(triples["key"])
            salted_buckets = (triples["string"] + triples["index"]) % buckets
            yield serialize_by_bucket(
                triples, np.where(is_splitter, salted_buckets, range_ids)
            )

    def rank_bucket(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        triples = deserialize_records(received, _TRIPLE_DTYPE)
        keys, inverse = np.unique(triples["key"], return_inverse=True)
        range_ids, is_splitter = find_ranges(keys)
        ranks = (range_ids << 32) + np.where(
            is_splitter, 2**32, np.arange(len(keys)) + 1
        )
        return (
            as_records(RANK_DTYPE, triples["index"], ranks[inverse]),
            triples["string"],
        )

    return replies(
        strings.mapInArrow(partition_triples, PARCEL_SCHEMA),
        buckets,
        rank_bucket,
        num_triples,
        RANK_DTYPE,
    )


def _sample_positions(row: SimpleNamespace) -> np.ndarray:
    """Return the residue-1 positions, then the residue-2 ones. Each group ends in a padded triple.

    Residues are offset by the string id so that copies of a text are spread across all three.
    """
    end = len(row.symbols) + 1
    return np.concatenate(
        [np.arange((residue - row.string) % 3, end, 3) for residue in (1, 2)]
    )


def _build_triple_records(row: SimpleNamespace) -> np.ndarray:
    triples = sliding_window_view(np.pad(row.symbols, (0, 3)), 3)[
        _sample_positions(row)
    ]
    return as_records(
        _TRIPLE_DTYPE, _encode_sort_keys(triples), row.string, np.arange(len(triples))
    )


def _build_suffix_records(row: SimpleNamespace, dtype: np.dtype) -> np.ndarray:
    index = np.arange(len(row.symbols))
    width = dtype["around"].shape[0]
    ranks = np.zeros(len(index) + 3, np.int64)
    ranks[_sample_positions(row)] = row.ranks
    ranks = sliding_window_view(ranks, 3)[: len(index)]
    context = sliding_window_view(np.pad(row.symbols, (1, width)), width)[: len(index)]
    return as_records(
        dtype, index, row.string, (index + row.string) % 3, ranks, context
    )


def _merge_suffixes(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by merging the residue-0 suffixes into the sorted sample suffixes."""
    residue_0, residue_1, residue_2 = (
        suffixes[suffixes["residue"] == residue] for residue in range(3)
    )
    residue_0 = residue_0[np.argsort(_build_sort_keys(residue_0, 1))]
    insert_positions = sum(
        np.sort(_build_sort_keys(group, shift)).searchsorted(
            _build_sort_keys(residue_0, shift)
        )
        for shift, group in ((1, residue_1), (2, residue_2))
    )
    sample = np.concatenate([residue_1, residue_2])
    return np.insert(
        sample[np.argsort(_build_sort_keys(sample, 0))], insert_positions, residue_0
    )


def _build_sort_keys(suffixes: np.ndarray, shift: int) -> np.ndarray:
    """Build keys from the first ``shift`` symbols and the next rank, breaking ties by position."""
    symbols = suffixes["around"][:, 1 : shift + 1]
    rank = suffixes["ranks"][:, shift]
    return _encode_sort_keys(
        np.column_stack([symbols, rank, suffixes["string"], suffixes["index"]])
    )


def _encode_sort_keys(columns: np.ndarray) -> np.ndarray:
    """Encode rows of non-negative integers as order-preserving byte strings."""
    return np.ascontiguousarray(columns, ">i8").view(f"S{8 * columns.shape[1]}").ravel()


def _sample_records(
    strings: DataFrame, build_records: RecordBuilder, dtype: np.dtype, share: float
) -> np.ndarray:
    """Collect a random fraction ``share`` of the records, typically a few dozen per bucket."""

    def sample_partition(batches: Batches) -> Batches:
        for row in iter_numpy_rows(batches):
            records = build_records(row)
            sampled = records[
                np.random.default_rng(row.string).random(len(records)) < share
            ]
            yield serialize_by_bucket(sampled, np.zeros(len(sampled), np.int64))

    return deserialize_records(
        strings.mapInArrow(sample_partition, PARCEL_SCHEMA).toArrow(), dtype
    )


def _select_splitters(keys: np.ndarray, buckets: int) -> np.ndarray:
    step = len(keys) // buckets + 1
    return np.sort(keys)[step::step]


def _assemble_symbols(received: pa.Table) -> pa.Table:
    ranks = deserialize_records(received, RANK_DTYPE)
    symbols = ranks["rank"][np.argsort(ranks["index"])]
    return pa.table({"string": received["bucket"][:1], "symbols": [symbols]})
