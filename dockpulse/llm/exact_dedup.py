"""Exact deduplication by exchanging Golomb-coded fingerprints.

Each partition sorts short fingerprints of its texts and sends each range to its owner, using under
two bytes per document. Owners reply with one bit per fingerprint, set if another partition also
sent it. Only the texts of duplicate candidates are shuffled, and they are compared byte for byte,
so a fingerprint collision adds work but never drops a document.

The algorithm follows Sanders, Schlag and Müller, "Communication Efficient Algorithms for
Fundamental Big Data Problems" (2013).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm import golomb
from dockpulse.llm.batches import Batches, numbers, sizes_to_offsets, run_offsets
from dockpulse.llm.corpus import select_document_texts, checkpoint_with_broadcast_hint
from dockpulse.operators.lineage import checkpoint, checkpoint_with_metrics

FALSE_POSITIVE_RATE = 2**-10
FINGERPRINTS_PER_TASK = 2_000_000


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts of any length are duplicates if they are equal after ``normalise_whitespace``, and the
    smallest ID in each group is kept. Null and empty texts form one group. Rows with a null
    ``doc_id`` are dropped, and duplicate IDs resolve to the greatest text. Empty input produces
    empty output.
    """
    texts = select_document_texts(docs)
    digests, metrics = checkpoint_with_metrics(
        texts.select(
            "doc_id", F.sha2(normalise_whitespace("text"), 256).alias("text_sha256")
        ),
        documents=F.count("*"),
    )
    candidates = find_duplicate_candidates(
        digests, metrics["documents"], false_positive_rate
    )
    groups = _group_identical_texts(
        texts.join(checkpoint_with_broadcast_hint(candidates), "doc_id", "left_semi")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def find_duplicate_candidates(
    digests: DataFrame, documents: int, false_positive_rate: float
) -> DataFrame:
    """Return the IDs of all duplicated documents and about ``false_positive_rate`` of the rest."""
    parallelism = digests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-documents // FINGERPRINTS_PER_TASK))
    range_size = int(documents / false_positive_rate) // num_partitions + 1
    hash_prefix = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", (hash_prefix % (range_size * num_partitions)).alias("fingerprint")
    )

    senders = checkpoint(
        fingerprints.coalesce(num_partitions).mapInArrow(
            lambda batches: _encode_fingerprint_messages(batches, range_size),
            """sender LONG, doc_ids ARRAY<LONG>, copies ARRAY<LONG>,
            owner ARRAY<LONG>, coded ARRAY<BINARY>""",
        )
    )
    replies = (
        senders.select("sender", F.inline(F.arrays_zip("owner", "coded")))
        .groupBy("owner")
        .applyInArrow(
            _build_duplicate_bitmaps,
            "sender LONG, owner LONG, bits LONG, bitmap BINARY",
        )
        .groupBy("sender")
        .agg(
            F.sort_array(F.collect_list(F.struct("owner", "bits", "bitmap"))).alias(
                "replies"
            )
        )
    )
    senders_with_replies = senders.drop("owner", "coded").join(
        checkpoint_with_broadcast_hint(replies), "sender"
    )
    return senders_with_replies.mapInArrow(_decode_duplicate_bitmaps, "doc_id LONG")


def _encode_fingerprint_messages(batches: Batches, range_size: int) -> Batches:
    """Yield one row per sender, encoding each fingerprint once regardless of its ``copies``."""
    for batch in _coalesce_sender_batches(batches):
        doc_ids, fingerprints = numbers(
            batch.sort_by("fingerprint"), "doc_id", "fingerprint"
        )
        runs = run_offsets(fingerprints)
        owners, remainders = np.divmod(fingerprints[runs[:-1]], range_size)
        owner_offsets = run_offsets(owners)
        encoded = [
            golomb.encode(remainders[start:stop])
            for start, stop in pairwise(owner_offsets)
        ]
        state = {"sender": doc_ids[:1], "doc_ids": [doc_ids], "copies": [np.diff(runs)]}
        yield pa.record_batch(
            state | {"owner": [owners[owner_offsets[:-1]]], "coded": [encoded]}
        )


def _coalesce_sender_batches(batches: Batches) -> Batches:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= FINGERPRINTS_PER_TASK:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in messages["coded"].to_pylist()]
    sizes = list(map(len, decoded))
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(counts[inverse] > 1, sizes_to_offsets(sizes)[1:-1])
    bitmaps = [np.packbits(mask).tobytes() for mask in duplicate_masks]
    routing_columns = {"sender": messages["sender"], "owner": messages["owner"]}
    return pa.table(routing_columns | {"bits": sizes, "bitmap": bitmaps})


def _decode_duplicate_bitmaps(batches: Batches) -> Batches:
    for batch in batches:
        for doc_ids, copies, replies in zip(
            batch["doc_ids"], batch["copies"], batch["replies"]
        ):
            bitmaps = [
                np.unpackbits(
                    np.frombuffer(reply["bitmap"], np.uint8), count=reply["bits"]
                )
                for reply in replies.as_py()
            ]
            copies = copies.values.to_numpy()
            is_candidate = np.repeat(
                (np.concatenate(bitmaps) > 0) | (copies > 1), copies
            )
            yield pa.record_batch({"doc_id": doc_ids.values.filter(is_candidate)})


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group by the full normalised text and return ``doc_id``, ``keep_id`` and ``group_size``.

    Duplicates are pre-aggregated per input partition to avoid skew: the task handling a text gets
    one small row per partition, regardless of the number of duplicates.
    """
    partial_groups = checkpoint(
        candidates.select("doc_id", normalise_whitespace("text").alias("text"))
        .withColumn("partition", F.spark_partition_id())
        .groupBy("text", "partition")
        .agg(F.min("doc_id").alias("bundle"), F.collect_list("doc_id").alias("doc_ids"))
    )
    text_window = Window.partitionBy("text")
    group_stats = partial_groups.select(
        "bundle",
        F.min("bundle").over(text_window).alias("keep_id"),
        F.sum(F.size("doc_ids")).over(text_window).alias("group_size"),
    )
    groups = partial_groups.select("bundle", "doc_ids").join(group_stats, "bundle")
    return groups.select(F.explode("doc_ids").alias("doc_id"), "keep_id", "group_size")
