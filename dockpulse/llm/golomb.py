"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Each gap between consecutive values is split into a unary quotient and a fixed-width remainder.
All remainders are stored before the quotients, so both encoding and decoding can be vectorised.
Uniformly distributed values take about log2(mean gap) + 1.5 bits each.
"""

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative 64-bit integers, choosing the divisor from their mean gap."""
    gaps = np.diff(values.astype("<i8"), prepend=0)
    mean_gap = gaps.mean() if len(gaps) else 0
    width = min(62, round(math.log2(max(1, mean_gap * math.log(2)))))
    gap_bytes = gaps.view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(gap_bytes, axis=1, bitorder="little")[:, :width]
    quotient_ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(quotient_ends.max(initial=0), np.uint8)
    quotients[quotient_ends - 1] = 1
    bits = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER_FORMAT, len(gaps), width) + bits.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
