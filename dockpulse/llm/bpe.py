"""Byte-pair encoding (BPE) using an inverted index of symbol pairs, and the matching decoder.

Words not yet seen in a partition are concatenated into a single linked list of symbols. The index
maps each mergeable pair's rank to its positions. Merges run in ascending rank order, vectorized
over all positions, and newly created pairs are added to the index. The iteration count scales with
the number of ranks in use, not the number of words. Neither encoding nor decoding needs a shuffle.
"""

import heapq
import unicodedata
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from dockpulse.llm.batches import (
    Batches,
    binary_column,
    split_batches,
    flatten_bytes,
    concat_ranges,
    run_offsets,
)
from dockpulse.llm.corpus import text_or_empty
from dockpulse.llm.tokenizing import TOKEN_DTYPE, TEXT_CHUNK_BYTES, WordEncoder
from dockpulse.llm.vocabulary import Vocabulary, read_tokenizer

# Byte-level BPE pre-tokenization pattern. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SENTINEL = -1
_ENCODED_SCHEMA = "doc_id LONG, ids BINARY"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text STRING"


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize each row's ``text`` without truncation, returning ``doc_id`` and packed ``ids``.

    Added tokens in the text map to their own token ids. Null or empty text produces no tokens.
    Rows map one-to-one, so null and duplicate doc ids pass through and empty input stays empty.
    """
    encode = partial(_encode_batches, Vocabulary.parse(read_tokenizer(tokenizer_file)))
    return _select_texts(docs).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, the packed ``ids`` and their decoded ``text``, including added tokens.

    Null ``ids`` decode to an empty string, out-of-vocabulary ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    decode = partial(_decode_batches, Vocabulary.parse(read_tokenizer(tokenizer_file)))
    rows = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return rows.mapInArrow(decode, _DECODED_SCHEMA)


def encode_and_decode(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Like ``decode_documents(encode_documents(docs))``, but with one Python worker per task."""
    vocabulary = Vocabulary.parse(read_tokenizer(tokenizer_file))
    return _select_texts(docs).mapInArrow(
        lambda batches: _decode_batches(
            vocabulary, _encode_batches(vocabulary, batches)
        ),
        _DECODED_SCHEMA,
    )


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Encode the texts and return their concatenated token ids."""
    added_tokens = sorted(vocabulary.added, key=len, reverse=True)
    added_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
    )
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    # Whether recently added characters count as letters depends on the library's Unicode version.
    unassigned_chars = {
        char for char in set("".join(texts)) if unicodedata.category(char) == "Cn"
    }
    pre_tokens, added_ids = [], {}
    for text in texts:
        for index, part in enumerate(added_pattern.split(text)):
            if index % 2:
                # Use a single-symbol placeholder for the added token so it cannot be merged.
                added_ids[len(pre_tokens)] = vocabulary.added[part]
                pre_tokens.append(" ")
            elif unassigned_chars and not unassigned_chars.isdisjoint(part):
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                pre_tokens += (part[start:stop] for _, (start, stop) in spans)
            else:
                pre_tokens += pre_tokenize(part)
    data, offsets = flatten_bytes(pa.array(pre_tokens, pa.string()))
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[list(added_ids)]] = list(added_ids.values())
    return PairIndex(symbols, offsets, vocabulary.merges).merge_all()


class PairIndex:
    """Doubly linked list of pre-token symbols, with an index from merge rank to pair positions."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray
    ) -> None:
        self._merges = merges
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._rank_of_pair = np.argsort(pairs)
        self._pairs = np.append(pairs[self._rank_of_pair], np.iinfo(np.int64).max)

        # Index _SENTINEL is an extra trailing element that terminates both ends of every pre-token.
        self._symbols = np.append(symbols, _SENTINEL)
        self._next = np.arange(len(self._symbols)) + 1
        self._previous = self._next - 2
        self._next[offsets - 1] = self._previous[offsets] = _SENTINEL

        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs(np.arange(len(symbols)))

    def merge_all(self) -> np.ndarray:
        """Apply merges in ascending rank order and return the remaining symbols."""
        while self._active_ranks:
            self._merge(heapq.heappop(self._active_ranks))
        return self._symbols[self._symbols != _SENTINEL]

    def _merge(self, rank: int) -> None:
        left, right, merged = self._merges[rank]
        pos = np.concatenate(self._positions.pop(rank))
        # Lazy deletion: entries invalidated by earlier merges are filtered out here.
        pos = pos[
            (self._symbols[pos] == left) & (self._symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._without_overlaps(np.sort(pos))
        right_pos = self._next[pos]
        next_pos = self._next[right_pos]
        self._symbols[pos], self._symbols[right_pos] = merged, _SENTINEL
        self._next[pos], self._previous[next_pos] = next_pos, pos
        affected = np.sort(np.concatenate([self._previous[pos], pos]))
        self._add_pairs(affected[run_offsets(affected)[:-1]])

    def _without_overlaps(self, pos: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, starting with the leftmost."""
        run_ids = np.cumsum(np.append(True, self._next[pos[:-1]] != pos[1:]))
        return pos[concat_ranges(0, np.diff(run_offsets(run_ids))) % 2 == 0]

    def _add_pairs(self, pos: np.ndarray) -> None:
        pairs = self._symbols[pos] << 32 | self._symbols[self._next[pos]]
        order = np.argsort(pairs)
        pos, pairs = pos[order], pairs[order]
        runs = run_offsets(pairs)
        unique_pairs = pairs[runs[:-1]]
        indices = np.searchsorted(self._pairs, unique_pairs)
        matches = np.flatnonzero(self._pairs[indices] == unique_pairs)
        ranks = self._rank_of_pair[indices[matches]].tolist()
        for rank, start, stop in zip(
            ranks, runs[matches].tolist(), runs[matches + 1].tolist()
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(pos[start:stop])


def _select_texts(docs: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text)


def _encode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    encoder = WordEncoder(vocabulary, lambda texts: encode_texts(texts, vocabulary))
    for chunk in split_batches(batches, "text", TEXT_CHUNK_BYTES):
        ids = binary_column(*encoder.encode(chunk["text"]))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})


def _decode_batches(vocabulary: Vocabulary, batches: Batches) -> Batches:
    tokens = pa.concat_arrays([vocabulary.tokens, pa.array([b""])])
    for chunk in split_batches(batches, "ids"):
        packed, offsets = flatten_bytes(chunk["ids"])
        token_bytes = tokens.take(np.minimum(packed.view(TOKEN_DTYPE), len(tokens) - 1))
        data, token_offsets = flatten_bytes(token_bytes)
        texts = binary_column(data, token_offsets[offsets // TOKEN_DTYPE.itemsize])
        yield chunk.append_column("text", _decode_utf8(texts))


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
