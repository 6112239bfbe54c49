"""Batched shuffling of large numbers of small records.

With one row per fingerprint or suffix, Spark's overhead would be several times the record size.
Tasks therefore buffer records as NumPy structured arrays and emit one serialized batch (a *parcel*)
per non-empty bucket. Spark groups the parcels by bucket, and the bucket count scales with data
volume. Parcels are byte-transposed (the first byte of every record, then the second, and so on)
for better compression.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockpulse.llm.batches import run_offsets
from dockpulse.llm.hashing import mix64
from dockpulse.session import get_shuffle_partitions

PARCEL_SCHEMA = "bucket LONG, records BINARY"
BUCKET_BYTES = 2**24
DIRECT_SENDERS = 128


def bucket_count(spark: SparkSession, n_records: int, dtype: np.dtype) -> int:
    """Return a bucket count that limits each bucket to roughly ``BUCKET_BYTES``."""
    return max(
        get_shuffle_partitions(spark), n_records * dtype.itemsize // BUCKET_BYTES + 1
    )


def as_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from fields in dtype order. All but the first may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def attach_buckets(records: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Pair each ``record`` with its destination ``bucket``."""
    return as_records(_bucketed_dtype(records.dtype), buckets, records)


def gathered(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer and concatenate record arrays, flushing at ``BUCKET_BYTES`` and at end of input."""
    buffer, buffered_bytes = [], 0
    for records in arrays:
        buffer.append(records)
        buffered_bytes += records.nbytes
        if buffered_bytes >= BUCKET_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)


def serialize_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one parcel per bucket, preserving order within each bucket."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    offsets = run_offsets(buckets)
    byte_matrix = (
        records.take(order).view(np.uint8).reshape(len(records), records.itemsize)
    )
    payloads = [
        byte_matrix[start:stop].tobytes("F")
        for start, stop in pairwise(offsets.tolist())
    ]
    columns = [buckets[offsets[:-1]], pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, ["bucket", "records"])


def deserialize_records(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all parcels into a single structured array."""
    payloads = parcels["records"].to_pylist() or [b""]
    byte_matrices = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1).T
        for payload in payloads
    ]
    return np.frombuffer(b"".join(matrix.tobytes() for matrix in byte_matrices), dtype)


def replies(
    parcels: DataFrame,
    n_source_buckets: int,
    process_bucket: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    n_records: int,
    dtype: np.dtype,
) -> DataFrame:
    """Apply ``process_bucket`` to each bucket and serialize its output by destination bucket.

    ``process_bucket`` returns records and their destination buckets. If many source buckets each
    wrote to many small destinations, parcels would be nearly empty. In that case, records are
    shuffled through intermediate relay buckets, each of which serves several destinations.
    """
    by_bucket = parcels.groupBy("bucket")
    if n_source_buckets <= DIRECT_SENDERS:
        return by_bucket.applyInArrow(
            lambda group: pa.table(serialize_by_bucket(*process_bucket(group))),
            PARCEL_SCHEMA,
        )
    n_relays = bucket_count(parcels.sparkSession, n_records, _bucketed_dtype(dtype))

    def route_to_relays(group: pa.Table) -> pa.Table:
        bucketed = attach_buckets(*process_bucket(group))
        return pa.table(
            serialize_by_bucket(
                bucketed, mix64(bucketed["bucket"].astype(np.uint64)) % n_relays
            )
        )

    def route_to_destinations(group: pa.Table) -> pa.Table:
        bucketed = deserialize_records(group, _bucketed_dtype(dtype))
        return pa.table(serialize_by_bucket(bucketed["record"], bucketed["bucket"]))

    relayed = by_bucket.applyInArrow(route_to_relays, PARCEL_SCHEMA)
    return relayed.groupBy("bucket").applyInArrow(route_to_destinations, PARCEL_SCHEMA)


def _bucketed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("bucket", "i8"), ("record", dtype)])
