"""Hierarchical packing of documents into training sequences of several lengths (tiers).

1. Assign tiers. Each document is split into windows of the maximum length, and the remainder is
   assigned to the shortest tier that fits it.
2. Pack. Within pools of bounded size, tiers are packed in descending order, longest piece first.
3. Fill. A sequence's remaining capacity is filled with the longest pieces that fit, from its own
   tier and then from shorter ones. A piece is split only when none fits. Only the last sequence
   of a pool can be partially filled.
4. Balance. Training steps have the same token count and contain sequences of one tier with
   similar attention cost, which avoids straggler devices.

Stages 2 to 4 use only lengths; token ids are written once and joined to the final plan. The result
is independent of input partitioning. Tiers and balanced steps follow Yao et al.,
"Hierarchical Balance Packing" (2025).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockpulse.llm.batches import Batches, binary_column, split_batches, concat_ranges
from dockpulse.llm.corpus import select_document_texts, new_shared_path
from dockpulse.llm.tokenizing import (
    TOKEN_DTYPE,
    TEXT_CHUNK_BYTES,
    build_library_encoder,
    append_end_id,
)
from dockpulse.llm.vocabulary import Vocabulary, read_tokenizer
from dockpulse.operators.lineage import checkpoint_with_metrics
from dockpulse.operators.ordering import add_global_row_number

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 2**16
POOL_PIECES = 2**13

_PIECES_SCHEMA = "ARRAY<STRUCT<length: LONG, doc_id: LONG, start: LONG, offset: LONG>>"


class _Piece(NamedTuple):
    length: int
    doc_id: int
    start: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_pieces: int = POOL_PIECES,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Every token of a document, including the appended ``end_id``, belongs to exactly one piece.
    A piece holds ``length`` packed ``ids`` from position ``start`` of document ``doc_id``, which
    has ``doc_tokens`` tokens in total. It is placed at ``offset`` in sequence ``sequence_id``,
    which has capacity ``tier`` and belongs to training step ``step_id``. Sequence and step ids
    are consecutive and zero-based.

    Null or empty text produces only the end id, and long text spans multiple sequences. Rows with
    a null ``doc_id`` are dropped, and documents are deduplicated by ``doc_id``, keeping the maximum
    text. Pieces of equal length are ordered by ``doc_id``. Empty input returns an empty DataFrame.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or any(step_tokens % tier for tier in tiers):
        raise ValueError("tiers must be positive lengths that divide step_tokens")
    windows = _tokenize_in_windows(
        select_document_texts(docs), end_id, tiers[-1], tokenizer_file
    )
    sequences = _plan_sequences(
        windows.select("length", "doc_id", "start"), tiers, pool_pieces
    )
    plan = _balance_steps(sequences, tiers, step_tokens).select("*", F.inline("pieces"))

    window_offset = F.col("start") % tiers[-1]
    plan = plan.drop("pieces").withColumn("window", F.col("start") - window_offset)
    tokens = windows.select(
        "doc_id", F.col("start").alias("window"), "doc_tokens", "ids"
    )
    ids = F.substring(
        "ids",
        window_offset * TOKEN_DTYPE.itemsize + 1,
        F.col("length") * TOKEN_DTYPE.itemsize,
    )
    # A shuffle hash join with the narrow plan as the build side avoids sorting the token ids.
    return tokens.join(plan.hint("shuffle_hash"), ["doc_id", "window"]).select(
        *("doc_id", "start", "length", ids.alias("ids"), "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id"),
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence with packed ``ids`` padded to the tier and piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        F.col("tier") * TOKEN_DTYPE.itemsize,
        F.lit(TOKEN_DTYPE.type(pad_id).tobytes()),
    )
    group_keys = ["sequence_id", "step_id", "tier"]
    return (
        pieces.groupBy(*group_keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(
            *group_keys,
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_in_windows(
    texts: DataFrame, end_id: int, window_size: int, tokenizer_file: str | None
) -> DataFrame:
    """Tokenize texts into rows of at most ``window_size`` token ids.

    The result is stored as Parquet so that lengths can be read without scanning the ids.
    """
    definition = read_tokenizer(tokenizer_file)
    vocabulary = Vocabulary.parse(definition)

    def tokenize(batches: Batches) -> Batches:
        encoder = build_library_encoder(definition, vocabulary)
        for chunk in split_batches(batches, "text", TEXT_CHUNK_BYTES):
            ids, offsets = append_end_id(*encoder.encode(chunk["text"]), end_id)
            doc_lengths = np.diff(offsets)
            window_counts = -(-doc_lengths // window_size)
            rows = np.repeat(np.arange(len(doc_lengths)), window_counts)
            starts = window_size * concat_ranges(0, window_counts)
            boundaries = np.append(offsets[rows] + starts, len(ids))
            doc_columns = {
                "doc_id": chunk["doc_id"].take(rows),
                "doc_tokens": doc_lengths[rows],
            }
            window_columns = {
                "start": starts,
                "length": np.diff(boundaries),
                "ids": binary_column(ids, boundaries),
            }
            yield pa.record_batch(doc_columns | window_columns)

    path = new_shared_path(texts.sparkSession, "token_windows")
    texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        tokenize, "doc_id LONG, doc_tokens LONG, start LONG, length LONG, ids BINARY"
    ).write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return texts.sparkSession.read.parquet(path)


def _plan_sequences(
    windows: DataFrame, tiers: list[int], pool_pieces: int
) -> DataFrame:
    """Build the packing plan: one row per sequence with its ``tier`` and ``pieces``."""
    tiered = windows.withColumn("tier", _tier_for_length(F.col("length"), tiers))
    single_piece = F.array(F.struct("length", "doc_id", "start", F.lit(0))).cast(
        _PIECES_SCHEMA
    )
    full_sequences = tiered.where(F.col("length") == tiers[-1]).select(
        "tier", single_piece.alias("pieces")
    )
    remainders = tiered.where(F.col("length") < tiers[-1])
    n_pools = remainders.count() // pool_pieces + 1
    schema = StructType.fromDDL(f"tier LONG, pieces {_PIECES_SCHEMA}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pending = {tier: [] for tier in tiers}
        columns = (pool[name].to_pylist() for name in ("tier", *_Piece._fields))
        for tier, *piece in sorted(zip(*columns)):
            pending[tier].append(_Piece(*piece))
        return pa.Table.from_pylist(
            list(_pack_pending_pieces(pending)), to_arrow_schema(schema)
        )

    pooled = remainders.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)))
    return full_sequences.unionByName(
        pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    )


def _tier_for_length(length: Column, tiers: list[int]) -> Column:
    return F.coalesce(*(F.when(length <= tier, tier) for tier in tiers)).cast("long")


def _pack_pending_pieces(pending: dict[int, list[_Piece]]) -> Iterator[dict]:
    """Drain ``pending`` into packed sequences. It must be sorted by ascending tier and length."""
    for tier in reversed(pending):
        while pending[tier]:
            pieces, offset = [], 0
            while offset < tier and any(pending.values()):
                piece = _pop_best_fit(pending, tier - offset)
                pieces.append(piece._asdict() | {"offset": offset})
                offset += piece.length
            yield {"tier": tier, "pieces": pieces}


def _pop_best_fit(pending: dict[int, list[_Piece]], capacity: int) -> _Piece:
    """Pop the longest piece that fits within ``capacity``.

    If none fits, split the shortest piece, return its head and requeue the remainder by length.
    """
    for pieces in reversed(pending.values()):
        if n_fitting := bisect_left(pieces, (capacity + 1,)):
            return pieces.pop(n_fitting - 1)
    length, doc_id, start = next(filter(None, pending.values())).pop(0)
    remainder = _Piece(length - capacity, doc_id, start + capacity)
    insort(
        next(pieces for tier, pieces in pending.items() if remainder.length <= tier),
        remainder,
    )
    return _Piece(capacity, doc_id, start)


def _balance_steps(
    sequences: DataFrame, tiers: list[int], step_tokens: int
) -> DataFrame:
    """Assign sequence ids by tier and attention cost, then split each tier into training steps."""
    counts = {str(tier): F.count_if(F.col("tier") == tier) for tier in tiers}
    sequences, counts = checkpoint_with_metrics(sequences, **counts)
    cost = F.expr(
        "aggregate(pieces, 0L, (cost, piece) -> cost + piece.length * piece.length)"
    )
    # Break ties by hash so that windows from one long document do not fill an entire step.
    keyed = sequences.withColumns({"cost": cost, "draw": F.xxhash64("pieces")})
    numbered, _ = add_global_row_number(
        keyed, ["tier", "cost", "draw", "pieces"], "number"
    )

    step_id = F.lit(None)
    sequence_offset = 0
    step_offset = 0
    for tier in tiers:
        batch_size = step_tokens // tier
        count = counts[str(tier)]
        tier_step_id = F.expr(
            f"{step_offset} + (number - 1 - {sequence_offset}) div {batch_size}"
        )
        step_id = F.when(F.col("tier") == tier, tier_step_id).otherwise(step_id)
        sequence_offset += count
        step_offset += -(-count // batch_size)
    sequence_id = (F.col("number") - 1).alias("sequence_id")
    return numbered.select(sequence_id, "tier", step_id.alias("step_id"), "pieces")
