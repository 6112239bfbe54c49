"""An adaptive, context-mixing range coder for one block of token ids.

Three predictions are mixed for every id: the id frequencies so far (order 0), and the id that
usually follows the previous id (order 1) and the previous two ids (order 2). Mixture weights are
learned separately for each confidence state of the order-1 and order-2 predictions. Every block
starts from an empty model, so blocks decode independently.

A block is split into lanes of consecutive ids, each with its own 64-bit range coder. The lanes
advance in lockstep and share the model, so each step codes thousands of ids with a few vectorized
operations. Integer-only arithmetic makes the output deterministic across machines.
"""

import struct

import numpy as np

from dockpulse.llm.batches import sizes_to_offsets, concat_ranges

IDS_PER_LANE = 512
MAX_ALPHABET = 2**19

_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD = 2**32
_ORDER_2_BITS = 18
_MAX_CONFIDENCE = 15
# Next confidence level of a prediction after a miss (even indices) or a hit (odd indices).
_CONFIDENCE_TRANSITIONS = np.clip(
    np.arange(_MAX_CONFIDENCE + 1)[:, None] + [-1, 6], 0, _MAX_CONFIDENCE
).ravel()
_STEPS_PER_REFRESH = 64
_HEADER_FORMAT = "<QI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def compress(ids: np.ndarray) -> bytes:
    """Compress a block of token ids.

    The output is a header (id count and alphabet size), a 16-bit word count per lane, and the
    encoded 32-bit words.
    """
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"ids must be below {MAX_ALPHABET}")
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )

    model = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    words = np.zeros(n_lanes * (n_steps + 2), "<u4")
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    write_pos = lane_starts.copy()
    for row in ids_by_step:
        model.predict()
        start, size = model.learn(row.astype(np.int64))
        unit = width >> _TOTAL_BITS
        increment = unit * start
        low += increment
        _propagate_carry(words, write_pos[np.flatnonzero(low < increment)] - 1)
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD)
        words[write_pos[renorm_lanes]] = low[renorm_lanes] >> 32
        write_pos[renorm_lanes] += 1
        low[renorm_lanes] <<= 32
        width[renorm_lanes] <<= 32
    words[write_pos], words[write_pos + 1] = low >> 32, low % _WORD

    word_counts = write_pos + 2 - lane_starts
    header = struct.pack(_HEADER_FORMAT, len(ids), alphabet_size)
    return (
        header
        + word_counts.astype("<u2").tobytes()
        + words[concat_ranges(lane_starts, word_counts)].tobytes()
    )


def decompress(compressed: bytes | memoryview) -> np.ndarray:
    """Decode a block produced by ``compress`` back into token ids."""
    n_ids, alphabet_size = struct.unpack_from(_HEADER_FORMAT, compressed)
    n_lanes, n_steps = _lane_shape(n_ids)
    read_pos = sizes_to_offsets(
        np.frombuffer(compressed, "<u2", n_lanes, _HEADER_BYTES)
    )[:-1]
    words = np.frombuffer(compressed, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).astype(
        np.uint64
    )

    model = _MixtureModel(alphabet_size, n_lanes)
    code = words[read_pos] << 32 | words[read_pos + 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    read_pos += 2
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for row in ids_by_step:
        model.predict()
        unit = width >> _TOTAL_BITS
        row[:] = ids = model.id_at((code // unit).view(np.int64))
        start, size = model.learn(ids)
        code -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _WORD)
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[read_pos[renorm_lanes]]
        read_pos[renorm_lanes] += 1
        width[renorm_lanes] <<= 32
    return ids_by_step.T.ravel()[:n_ids]


class _MixtureModel:
    """Per-lane next-id distribution: scaled frequencies plus a point mass (spike) per prediction."""

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._alphabet = alphabet_size
        self._id_counts = np.zeros(alphabet_size, np.int64)
        # Per confidence state: how often 0, 1 or 2 was the highest order to predict the id.
        self._wins = np.ones((2 * (_MAX_CONFIDENCE + 1) ** 2, 3), np.int64)
        # One cell per order-1 context, then per hashed order-2 context: prediction * 16 + confidence.
        self._cells = np.zeros(alphabet_size + 2**_ORDER_2_BITS, np.int64)
        self._contexts = np.repeat([[0], [alphabet_size]], n_lanes, axis=1)
        self._steps = 0
        self._new_ids = []
        self._new_wins = []
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's predictions and their mixture weights."""
        cells = self._cells.take(self._contexts)
        self._guesses, self._trust = cells >> 4, cells & _MAX_CONFIDENCE
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = self._trust[0] << 5 | self._trust[1] << 1 | predictions_agree
        self._scale = self._scale_by_state.take(self._state)
        self._spikes = self._spikes_by_state.take(self._state, axis=1)

    def id_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Map cumulative frequencies to ids after subtracting the point masses, lower id first."""
        if self._id_of_point is None:
            self._id_of_point = np.repeat(
                np.arange(self._alphabet, dtype=np.int32), self._sizes
            )
        starts = self._scale * self._starts.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts[0] += self._spikes[1] * second_is_lower
        starts[1] += self._spikes[0] * ~second_is_lower
        mass_below = np.minimum(np.maximum(cum_freq - starts, 0), self._spikes)
        unscaled = (cum_freq - mass_below[0] - mass_below[1]) // self._scale
        return self._id_of_point.take(unscaled).astype(np.int64)

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's predicted interval, and update the model."""
        hit = self._guesses == ids
        mass_below = self._spikes * (self._guesses < ids)
        hit_mass = self._spikes * hit
        start = self._scale * self._starts.take(ids) + mass_below[0] + mass_below[1]
        size = self._scale * self._sizes.take(ids) + hit_mass[0] + hit_mass[1]

        predictions = self._guesses + (ids - self._guesses) * (self._trust == 0)
        cells = predictions << 4 | _CONFIDENCE_TRANSITIONS.take(self._trust << 1 | hit)
        self._cells.put(self._contexts, cells)
        bigrams = (self._contexts[0] * self._alphabet + ids).view(np.uint64)
        hashed = bigrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - _ORDER_2_BITS)
        self._contexts[0], self._contexts[1] = (
            ids,
            hashed.view(np.int64) + self._alphabet,
        )

        self._new_ids.append(ids)
        self._new_wins.append(
            3 * self._state + np.maximum(hit[0], hit[1] * np.uint8(2))
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._refresh()
        return start.view(np.uint64), size.view(np.uint64)

    def _refresh(self) -> None:
        """Rebuild integer frequencies and weights, giving every id a nonzero probability."""
        updates = (self._id_counts, self._new_ids), (self._wins.ravel(), self._new_wins)
        for counts, pending in updates:
            if pending:
                counts += np.bincount(np.concatenate(pending), minlength=len(counts))
                pending.clear()
        remaining_mass = 2**_FREQUENCY_BITS - self._alphabet
        self._sizes = 1 + self._id_counts * remaining_mass // max(
            self._id_counts.sum(), 1
        )
        self._starts = sizes_to_offsets(self._sizes)
        self._id_of_point = None
        weights = self._wins.T[1:] * (2**_WEIGHT_BITS - 1) // self._wins.sum(axis=1)
        self._scale_by_state = 2**_WEIGHT_BITS - weights.sum(axis=0)
        self._spikes_by_state = np.ascontiguousarray(weights << _FREQUENCY_BITS)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = n_ids // IDS_PER_LANE + 1
    return n_lanes, -(-n_ids // n_lanes)


def _propagate_carry(words: np.ndarray, positions: np.ndarray) -> None:
    while len(positions):
        words[positions] += 1
        positions = positions[words[positions] == 0] - 1
