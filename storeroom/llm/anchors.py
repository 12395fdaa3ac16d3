"""Content-chosen anchors of fixed-length byte windows, found with rolling hashes in numpy.

Two equal windows pick the same anchor at the same offset, wherever they lie,
so repeated passages can be looked for by anchor instead of by position.
"""

from __future__ import annotations

import numpy as np

_POSITION_BITS = np.uint64(31)  # texts stay below 2 GB, Spark's limit for one value
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES, OTHER_VALUES = np.random.default_rng(20240115).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[0] = 1
    filled = 1
    while filled < n:
        step = np.uint64(pow(base, filled, 1 << 64))
        take = min(filled, n - filled)
        out[filled : filled + take] = out[:take] * step
        filled += take
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, whose low bits alone are weak."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Hashes of any slices of one byte string, after one pass over it.

    Hashes with ``OTHER_VALUES`` for the bytes are independent of the usual ones.
    """

    powers = _powers(_BASE, 1 << 16)
    inverses = _powers(_BASE_INVERSE, 1 << 16)

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        n = len(data) + 1
        if n > len(RollingHash.powers):
            size = 1 << (n - 1).bit_length()
            RollingHash.powers, RollingHash.inverses = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        self.sums = np.zeros(n, dtype=np.uint64)
        np.cumsum(values[data] * RollingHash.powers[: n - 1], out=self.sums[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * RollingHash.inverses[starts])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all slices of one length, in order."""
        m = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:m]) * RollingHash.inverses[:m])


def window_groups(hashes: RollingHash, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the starts of all ``window``-byte slices by the anchor they pick.

    Returns, per group, the anchor's hash, the anchor's position and the first
    and last window start.  The anchor is the ``gram``-byte slice with the
    least hash, the leftmost of equals.
    """
    grams = hashes.every(gram)
    span = window - gram + 1
    low = ((grams >> _POSITION_BITS) << _POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    change = np.flatnonzero(low[1:] != low[:-1]) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [len(low)]]) - 1
    anchor = (low[first] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    return grams[anchor], anchor, first, last
