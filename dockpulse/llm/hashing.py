"""Vectorised 64-bit hashing of words, word shingles and other byte spans in batches of texts."""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dockpulse.llm.batches import (
    Ragged,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    translate,
)

SHINGLE_BITS = 57

_BASE = 0x9E3779B97F4A7C15
# At about 1,000 bytes or more, some inputs collide for every polynomial base modulo 2**64.
_MAX_ROLLING_HASH_BYTES = 768
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


class SpanHasher:
    """Polynomial rolling hash that hashes any number of byte spans after one prefix-sum pass."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.zeros(0, np.uint64)

    def spans(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``data[start:stop]`` for each (start, stop) pair."""
        if len(data) >= len(self._powers):
            self._powers, self._inverse_powers = (
                np.full(len(data) + 2**16, base, np.uint64).cumprod()
                for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.multiply(data + np.uint16(1), self._powers[: len(data)], out=prefix_sums[1:])
        prefix_sums.cumsum(out=prefix_sums)
        hashes = mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * self._inverse_powers[starts]
        )
        for i in np.flatnonzero(stops - starts > _MAX_ROLLING_HASH_BYTES):
            digest = hashlib.blake2b(data[starts[i] : stops[i]], digest_size=8).digest()
            hashes[i] = int.from_bytes(digest)
        return hashes

    def words(self, texts: pa.Array) -> Ragged:
        """Split each text on ASCII whitespace and hash its words, lowercasing ASCII letters."""
        data, offsets = flatten_bytes(texts)
        in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[:-1] != in_word[1:]
        is_boundary[offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:])
        hashes = self.spans(translate(data, _LOWER_CASE), starts, ends + 1)
        return hashes, np.searchsorted(starts, offsets)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as sorted ``SHINGLE_BITS``-bit hashes.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    hashes, offsets = words
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    combined = padded.copy()
    for shift in range(1, width):
        combined *= np.uint64(_BASE)
        combined[:-shift] += padded[shift:]
    counts = np.maximum(np.diff(offsets) - width + 1, np.minimum(np.diff(offsets), 1))
    starts = offsets[:-1] + (width - 1) * np.arange(len(counts))
    shingles = (
        mix64(combined[concat_ranges(starts, counts)]) >> 64 - SHINGLE_BITS
    ).view(np.int64)

    offsets = sizes_to_offsets(counts)
    sort_rows(shingles, offsets)
    is_first = np.diff(shingles, prepend=-1, append=-1) != 0
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(row_sums(is_first[:-1], offsets))


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
