"""Exact substring deduplication using a distributed suffix array.

A *window* is a substring of ``min_bytes`` bytes. A byte is removed if any window covering it also
occurs elsewhere. Sorting one suffix per byte would shuffle dozens of times the corpus size, so the
suffix array is built on a reduced input that preserves every duplicate window:

1. Filter. Equal windows have the same minimizer, so a window whose minimizer occurs once is unique.
   Only the passages covered by the remaining windows are kept.
2. Parse. Passages are split into phrases at content-defined boundaries, so equal windows are split
   identically. Each phrase becomes one symbol.
3. Sort. ``suffix_array`` sorts the suffixes of these symbols and compares adjacent ones. A window
   is a duplicate if it lies within phrases shared with a neighbour, and is unique if no neighbour
   shares the complete phrases inside it.
4. Verify. Windows at the edges of a match extend into differing phrases and remain undecided. These
   are compared individually, which makes the result byte-exact.

Phrases and the windows in step 4 are compared using hashes of more than 60 bits.
"""

from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import parcels
from dockpulse.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_numpy_rows,
    split_batches,
    flatten_bytes,
    list_column,
    numbers,
    duplicate_mask,
    concat_ranges,
    run_offsets,
)
from dockpulse.llm.corpus import select_document_texts, checkpoint_with_broadcast_hint
from dockpulse.llm.hashing import SpanHasher, mix64
from dockpulse.llm.suffix_array import ADJACENT_DTYPE, adjacent_prefixes
from dockpulse.operators.joins import broadcast_if_fits, total_bytes
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics

MIN_BYTES = 400
PHRASES_PER_WINDOW = 5
SORT_DEPTH = 9

_GRAM_BYTES = 8
# A run of ``count`` consecutive windows starting at byte ``first``. They are duplicates if ``sure``
# is set or another candidate has the same hash.
_CANDIDATE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("first", "i4"), ("count", "i4"), ("hash", "u8"), ("sure", "?")]
)
_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("stop", "i4")])
_WINDOW_STATUS_SCHEMA = (
    "string LONG, sure ARRAY<LONG>, undecided ARRAY<LONG>, claims LONG"
)


def find_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents with duplicate text, checkpointed for joining.

    Each span (``start`` and ``stop`` in UTF-8 bytes) is a maximal range covered by windows that
    also occur at another position, in the same or another document, possibly overlapping. Every
    occurrence is marked. Null, empty and short texts have no windows; long texts are searched in
    full. Rows with a null ``doc_id`` are dropped, and duplicate ids keep their greatest text.
    Empty input produces empty output.
    """
    if not 2 * _GRAM_BYTES <= min_bytes <= 2**16:
        raise ValueError(f"min_bytes must be between {2 * _GRAM_BYTES} and {2**16}")
    texts = select_document_texts(docs)
    blocks, metrics = checkpoint_with_metrics(
        _parse_phrases(
            texts.join(
                checkpoint_with_broadcast_hint(_find_candidate_spans(texts, min_bytes)),
                "doc_id",
            ),
            min_bytes,
        ),
        symbols=F.expr("coalesce(sum(size(symbols)), 0)"),
    )
    strings = checkpoint(blocks.select("string", "symbols"))
    adjacent = adjacent_prefixes(strings, metrics["symbols"], SORT_DEPTH)
    return checkpoint_with_broadcast_hint(
        _verify_windows(
            blocks, _classify_windows(blocks, adjacent, min_bytes), min_bytes
        )
    )


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of a non-null text with its spans removed. Null spans remove nothing.

    With ``whole_characters``, partially removed characters are dropped to keep the UTF-8 valid.
    """

    def strip_spans(data: bytes, doc_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in doc_spans for field in ("start", "stop")),
            len(data),
        ]
        segments = (data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
        if whole_characters:
            segments = (
                segment.decode(errors="ignore").encode() for segment in segments
            )
        return b"".join(segments)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                strip_spans(data, doc_spans) if doc_spans else None
                for data, doc_spans in rows
            ],
            pa.binary(),
        )

    # Only serialize texts that have spans to the Python worker.
    data = text.cast("binary")
    return F.coalesce(strip_spans_udf(F.when(spans.isNotNull(), data), spans), data)


def _find_candidate_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of windows whose minimizer and following text occur more than once."""
    num_grams = min_bytes // 4
    estimated_minimizers = (
        2 * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // num_grams
    )
    # A collision only adds a false-positive candidate, so one in a few thousand is acceptable.
    dropped_bits = max(64 - 12 - estimated_minimizers.bit_length(), 0)

    def generate_candidates(batches: Batches) -> Iterable[np.ndarray]:
        hasher = SpanHasher()
        for chunk in split_batches(batches, "text"):
            data, offsets = flatten_bytes(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            is_window_start = _window_start_mask(offsets, min_bytes)
            for base in range(0, len(data) - min_bytes + 1, CHUNK_BYTES):
                segment = data[base : base + CHUNK_BYTES + min_bytes - 1]
                minimizers = _minimizers(segment, num_grams)[
                    : len(segment) - min_bytes + 1
                ]
                runs = run_offsets(
                    minimizers, is_window_start[base : base + len(minimizers)]
                )
                is_valid = is_window_start[base + runs[:-1]]
                run_starts = base + runs[:-1][is_valid]
                positions = minimizers[runs[:-1][is_valid]].astype(np.int64)
                hashes = (
                    hasher.spans(
                        segment, positions, positions + min_bytes - num_grams + 1
                    )
                    >> dropped_bits
                )
                rows = np.searchsorted(offsets, run_starts, "right") - 1
                windows = (
                    doc_ids[rows],
                    run_starts - offsets[rows],
                    np.diff(runs)[is_valid],
                )
                yield parcels.as_records(_CANDIDATE_DTYPE, *windows, hashes, False)

    buckets = parcels.bucket_count(
        texts.sparkSession, estimated_minimizers, _CANDIDATE_DTYPE
    )
    candidates = texts.mapInArrow(
        lambda batches: _partition_candidates(generate_candidates(batches), buckets),
        parcels.PARCEL_SCHEMA,
    )
    return _upheld_spans(candidates, buckets, min_bytes)


def _parse_phrases(candidate_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Concatenate passages into ``text`` blocks with phrase offsets (``cuts``) and ``symbols``."""
    boundary_threshold = 2**64 * PHRASES_PER_WINDOW // min_bytes

    def extract_passages(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", 8 * CHUNK_BYTES):
            columns = chunk["doc_id"], chunk["text"].cast(pa.binary()), chunk["spans"]
            # Split long passages into overlapping chunks so that each window lies in exactly one.
            rows = [
                {"doc_id": doc_id, "start": start, "text": text[start:stop]}
                for doc_id, text, spans in zip(
                    *(column.to_pylist() for column in columns)
                )
                for span in spans
                for start in range(
                    span["start"], span["stop"] - min_bytes + 1, CHUNK_BYTES
                )
                for stop in [min(start + CHUNK_BYTES + min_bytes - 1, span["stop"])]
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def parse_partition(batches: Batches) -> Batches:
        hasher = SpanHasher()
        for block in split_batches(extract_passages(batches), "text"):
            data, offsets = flatten_bytes(block["text"])
            phrase_offsets = np.union1d(
                np.flatnonzero(_gram_hashes(data) < boundary_threshold), offsets
            )
            # Mark the last phrase of each passage so that matches cannot cross passage boundaries.
            hashes = hasher.spans(
                data, phrase_offsets[:-1], phrase_offsets[1:]
            ) >> 2 ^ np.isin(phrase_offsets[1:], offsets)
            doc_ids, starts = numbers(block, "doc_id", "start")
            locations = {"doc_ids": [doc_ids], "starts": [starts], "offsets": [offsets]}
            phrases = {
                "cuts": [phrase_offsets],
                "symbols": [hashes.astype(np.int64) + 1],
            }
            yield pa.record_batch(locations | phrases | {"text": [data.tobytes()]})

    array_fields = (
        f"{name} ARRAY<LONG>"
        for name in ("doc_ids", "starts", "offsets", "cuts", "symbols")
    )
    blocks = candidate_docs.mapInArrow(
        parse_partition, f"{', '.join(array_fields)}, text BINARY"
    )
    return blocks.withColumn("string", F.monotonically_increasing_id())


def _classify_windows(
    blocks: DataFrame, adjacent: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the run boundaries of ``sure`` and ``undecided`` windows for each block."""

    def classify_block(block_table: pa.Table, adjacent_table: pa.Table) -> pa.Table:
        [block] = iter_numpy_rows(block_table.to_batches())
        matches = parcels.deserialize_records(adjacent_table, ADJACENT_DTYPE)
        confirmed, undecided = _classify_block_windows(
            block, matches[np.argsort(matches["index"])], min_bytes
        )
        runs = {
            "sure": [_run_boundaries(confirmed)],
            "undecided": [_run_boundaries(undecided)],
        }
        num_candidates = len(runs["sure"][0]) // 2 + np.count_nonzero(undecided)
        return pa.table({"string": [block.string], **runs, "claims": [num_candidates]})

    phrases = blocks.select("string", "offsets", "cuts")
    cogrouped = phrases.groupBy("string").cogroup(adjacent.groupBy("bucket"))
    return cogrouped.applyInArrow(classify_block, _WINDOW_STATUS_SCHEMA)


def _verify_windows(
    blocks: DataFrame, window_status: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the spans of duplicate windows confirmed by the suffix array or by hash comparison.

    Every map task writes to every bucket, so both are sized by the number of candidates, which is
    far smaller than the number of windows.
    """
    window_status, metrics = checkpoint_with_metrics(
        window_status,
        size=total_bytes(window_status),
        claims=F.zeroifnull(F.sum("claims")),
    )
    buckets = parcels.bucket_count(
        blocks.sparkSession, metrics["claims"], _CANDIDATE_DTYPE
    )

    def emit_candidates(batches: Batches) -> Batches:
        hasher = SpanHasher()
        candidates = (
            _build_candidates(block, min_bytes, hasher)
            for block in iter_numpy_rows(batches)
        )
        for buffered in parcels.gathered(
            parcels.attach_buckets(records, keys % buckets)
            for records, keys in candidates
        ):
            yield parcels.serialize_by_bucket(buffered["record"], buffered["bucket"])

    window_status = broadcast_if_fits(window_status, metrics["size"])
    classified_blocks = blocks.drop("cuts", "symbols").join(window_status, "string")
    return _upheld_spans(
        classified_blocks.mapInArrow(emit_candidates, parcels.PARCEL_SCHEMA),
        buckets,
        min_bytes,
    )


def _classify_block_windows(
    block: SimpleNamespace, matches: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-byte masks of confirmed duplicate windows and windows that need verification.

    A window is classified by the suffix at its first phrase boundary. It can be in both masks:
    confirmed by one neighbour, and needed to verify the other. This ensures that when two equal
    windows are not linked by a chain of confirmed neighbours, a copy of each is verified.
    """
    phrase_offsets = block.cuts
    block_size = block.offsets[-1]
    breakpoints = np.concatenate(
        [
            phrase_offsets,
            phrase_offsets - min_bytes + _GRAM_BYTES,
            phrase_offsets - min_bytes + 1,
        ]
    )
    bounds = np.unique(np.maximum(breakpoints, 0))
    starts = bounds[:-1]
    first_phrase = np.searchsorted(phrase_offsets, starts, "right")
    num_contained = (
        np.searchsorted(phrase_offsets, starts + min_bytes - _GRAM_BYTES, "right")
        - first_phrase
        - 1
    )
    num_spanned = (
        np.searchsorted(phrase_offsets, starts + min_bytes - 1, "right") - first_phrase
    )

    window_matches = matches[np.minimum(first_phrase, len(matches) - 1)]
    confirmed = (
        window_matches["same_before"]
        & (window_matches["common"] >= num_spanned[:, None])
        & (phrase_offsets[first_phrase] < block_size)[:, None]
    )
    may_match = (
        window_matches["common"] >= np.minimum(num_contained, SORT_DEPTH)[:, None]
    )
    undecided = (may_match & ~confirmed).any(axis=1) | (num_contained < 0)
    is_window_start = _window_start_mask(block.offsets, min_bytes)
    counts = np.diff(bounds)
    return (
        np.repeat(confirmed.any(axis=1), counts) & is_window_start,
        np.repeat(undecided, counts) & is_window_start,
    )


def _build_candidates(
    block: SimpleNamespace, min_bytes: int, hasher: SpanHasher
) -> tuple[np.ndarray, np.ndarray]:
    """Return a candidate and partition key per confirmed run and per distinct undecided window."""

    def build_records(positions: np.ndarray, *fields: np.ndarray | int) -> np.ndarray:
        rows = np.searchsorted(block.offsets, positions, "right") - 1
        doc_positions = positions + (block.starts - block.offsets[:-1])[rows]
        return parcels.as_records(
            _CANDIDATE_DTYPE, block.doc_ids[rows], doc_positions, *fields
        )

    run_lengths = np.diff(block.sure, prepend=0, append=len(block.text))
    confirmed = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    undecided_starts = concat_ranges(
        block.undecided[::2], np.diff(block.undecided)[::2]
    )
    data = np.frombuffer(block.text, np.uint8)
    stops = undecided_starts + [[min_bytes], [min_bytes // 2]]
    hashes, prefix_hashes = hasher.spans(
        data, np.tile(undecided_starts, 2), stops.ravel()
    ).reshape(2, -1)
    hashes, unique_indices, inverse, counts = np.unique_all(hashes)
    confirmed[undecided_starts] |= counts[inverse] > 1
    run_starts, run_stops = _run_boundaries(confirmed).reshape(-1, 2).T
    runs = build_records(run_starts, run_stops - run_starts, 0, True)
    # An already confirmed window gets a count of 0: it is only emitted for others to match against.
    windows = build_records(
        undecided_starts[unique_indices],
        ~confirmed[undecided_starts[unique_indices]],
        hashes,
        False,
    )
    # The partition key includes a second hash, so more buckets mean fewer collisions.
    return np.concatenate([runs, windows]), np.append(
        _hash_by_position(runs), hashes + prefix_hashes[unique_indices]
    )


def _run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return alternating start and stop indices for the runs of true values in ``mask``."""
    return np.flatnonzero(np.diff(np.pad(mask, 1)))


def _hash_by_position(claims: np.ndarray) -> np.ndarray:
    return mix64((claims["doc_id"] + claims["first"]).astype(np.uint64))


def _partition_candidates(claims: Iterable[np.ndarray], buckets: int) -> Batches:
    """Partition candidates by hash and serialize them.

    Map-side duplicates are confirmed immediately, and all but one are partitioned by position
    instead to avoid skew.
    """
    for candidates in parcels.gathered(claims):
        order = np.argsort(candidates["hash"])
        duplicate_indices = np.flatnonzero(np.diff(candidates["hash"][order]) == 0)
        candidates["sure"][order[duplicate_indices + 1]] = True
        partition_keys = np.where(
            candidates["sure"], _hash_by_position(candidates), candidates["hash"]
        )
        candidates["sure"][order[duplicate_indices]] = True
        yield parcels.serialize_by_bucket(candidates, partition_keys % buckets)


def _upheld_spans(sent: DataFrame, buckets: int, min_bytes: int) -> DataFrame:
    """Return each document's confirmed ``spans``, merging overlapping or adjacent ones."""

    def confirm_candidates(bucket_table: pa.Table) -> pa.Table:
        candidates = parcels.deserialize_records(bucket_table, _CANDIDATE_DTYPE)
        is_duplicate = candidates["sure"] | duplicate_mask(candidates["hash"])
        candidates = candidates.compress(is_duplicate & (candidates["count"] > 0))
        stop = candidates["first"] + candidates["count"] + (min_bytes - 1)
        spans = parcels.as_records(
            _SPAN_DTYPE, candidates["doc_id"], candidates["first"], stop
        )
        return pa.table(
            parcels.serialize_by_bucket(
                spans, mix64(spans["doc_id"].astype(np.uint64)) % buckets
            )
        )

    def merge_spans(bucket_table: pa.Table) -> pa.Table:
        spans = parcels.deserialize_records(bucket_table, _SPAN_DTYPE)
        doc_ids, rows = np.unique(spans["doc_id"], return_inverse=True)
        starts, stops = (
            np.sort((rows << 32) + spans[field]) for field in ("start", "stop")
        )
        is_gap = np.concatenate([[True], starts[1:] > stops[:-1], [True]])
        starts = starts[is_gap[:-1]]
        stops = stops[is_gap[1:]]
        merged = pa.StructArray.from_arrays(
            [starts % 2**32, stops % 2**32], ["start", "stop"]
        )
        spans_by_doc = list_column(merged, run_offsets(starts >> 32))
        return pa.table({"doc_id": doc_ids, "spans": spans_by_doc})

    return (
        sent.groupBy("bucket")
        .applyInArrow(confirm_candidates, parcels.PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            merge_spans, "doc_id LONG, spans ARRAY<STRUCT<start: LONG, stop: LONG>>"
        )
    )


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the byte positions where a full window fits within the row."""
    window_counts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    return np.repeat(np.tile([True, False], len(window_counts)), run_lengths)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash every n-gram of ``_GRAM_BYTES`` bytes. The upper bits of each hash are well mixed."""
    grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
    return grams * np.uint64(0xBF58476D1CE4E5B9)


def _minimizers(data: np.ndarray, num_grams: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each ``num_grams`` consecutive n-grams."""
    min_hashes = _gram_hashes(data)
    min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
    width = 1
    while width < num_grams:
        step = min(width, num_grams - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes.astype(np.uint32)
