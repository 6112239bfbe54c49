"""On-disk storage for token ids, range-coded in independent, checksummed blocks.

A store is a directory of Parquet files, so Spark commits it atomically on any file system. Each row
holds one block of complete documents, indexed by ``first_doc_id``, ``last_doc_id`` and
``n_tokens``. Files, rows and documents are sorted by ascending ``doc_id``. The block layout is
little-endian:

    "CMR1" | CRC-32 of the rest | CRC-32 of the packed ids | number of documents (32 bits)
    doc_ids (64 bits each) | token counts (32 bits each) | token ids, see ``range_coder``
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import range_coder
from dockpulse.llm.batches import (
    Batches,
    binary_column,
    split_batches,
    flatten_bytes,
    sizes_to_offsets,
)
from dockpulse.llm.corpus import select_document_texts, checkpoint_with_broadcast_hint
from dockpulse.llm.tokenizing import (
    TOKEN_DTYPE,
    TEXT_CHUNK_BYTES,
    build_library_encoder,
    append_end_id,
)
from dockpulse.llm.vocabulary import Vocabulary, read_tokenizer
from dockpulse.operators.ordering import add_running_totals

BLOCK_IDS = 2**21

_MAGIC = b"CMR1"
# Readers load a whole row group at once, and by default Parquet writes at least 100 blocks to each.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2**24, "parquet.page.size.row.check.min": 1}


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the ids to a new directory.

    A null or empty text is stored as just ``end_id``, and a document with more than ``block_ids``
    tokens gets its own block. Rows with a null ``doc_id`` are dropped, and duplicate ids keep
    their greatest text. Empty input produces a store with no blocks.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)
    vocabulary = Vocabulary.parse(tokenizer_json)

    def tokenize(batches: Batches) -> Batches:
        encoder = build_library_encoder(tokenizer_json, vocabulary)
        for chunk in split_batches(batches, "text", TEXT_CHUNK_BYTES):
            ids = binary_column(*append_end_id(*encoder.encode(chunk["text"]), end_id))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    def encode_partition(batches: Batches) -> Batches:
        for documents in _rebatch_into_blocks(tokenize(batches), block_ids):
            doc_ids = documents["doc_id"].to_numpy()
            packed, offsets = flatten_bytes(documents["ids"])
            ids = packed.view(TOKEN_DTYPE)
            index_entry = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
            block = encode_block(doc_ids, ids, np.diff(offsets) // TOKEN_DTYPE.itemsize)
            yield pa.record_batch(
                index_entry | {"n_tokens": [len(ids)], "block": [block]}
            )

    (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            encode_partition,
            "first_doc_id LONG, last_doc_id LONG, n_tokens LONG, block BINARY",
        )
        .write.options(**_SMALL_ROW_GROUPS)
        .parquet(path, compression="none")
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset) and packed ``ids``.

    The read fails if either checksum of any block does not match.
    """

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, ids, sizes = decode_block(block.as_py())
                offsets = sizes_to_offsets(sizes)
                starts = start + offsets[:-1]
                packed = binary_column(ids, offsets)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "ids": packed}
                )

    blocks = spark.read.parquet(path)
    index = blocks.select("first_doc_id", "n_tokens")
    ends = add_running_totals(index, [], ["first_doc_id"], {"end": F.col("n_tokens")})
    starts = ends.selectExpr("first_doc_id", "end - n_tokens AS start")
    blocks_with_offsets = blocks.join(
        checkpoint_with_broadcast_hint(starts), "first_doc_id"
    ).select("start", "block")
    return blocks_with_offsets.mapInArrow(
        decode_partition, "doc_id LONG, start LONG, ids BINARY"
    )


def encode_block(doc_ids: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> bytes:
    """Encode a block from concatenated token ids and per-document token counts."""
    body = (
        struct.pack(
            "<II", zlib.crc32(ids.astype(TOKEN_DTYPE, copy=False)), len(doc_ids)
        )
        + doc_ids.astype("<i8").tobytes()
        + sizes.astype("<u4").tobytes()
        + range_coder.compress(ids)
    )
    return _build_block_header(body) + body


def decode_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a block into ``(doc_ids, ids, sizes)``. Data loaders need only this to read a store."""
    header, body = block[:8], block[8:]
    if header != _build_block_header(body):
        raise ValueError("damaged token block: the stored bytes fail their checksum")
    checksum, num_docs = struct.unpack_from("<II", body)
    doc_ids = np.frombuffer(body, "<i8", num_docs, 8)
    sizes = np.frombuffer(body, "<u4", num_docs, 8 + doc_ids.nbytes)
    ids = range_coder.decompress(body[8 + doc_ids.nbytes + sizes.nbytes :])
    if zlib.crc32(ids) != checksum:
        raise ValueError("damaged token block: the decoded ids fail their checksum")
    return doc_ids, ids, sizes


def _build_block_header(body: bytes) -> bytes:
    return _MAGIC + struct.pack("<I", zlib.crc32(body))


def _rebatch_into_blocks(
    tokenized: Batches, block_ids: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in tokenized:
        combined = pa.concat_batches([*pending, batch])
        *full_blocks, remainder = split_batches(
            [combined], "ids", block_ids * TOKEN_DTYPE.itemsize
        )
        yield from full_blocks
        pending = [remainder]
    yield from pending
