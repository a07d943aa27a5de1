"""Whole-batch byte arithmetic on Arrow text columns.

The operators that compare text work on its UTF-8 bytes with numpy, a few
megabytes at a time, instead of looping over words in Python. A string's
fingerprint is a polynomial hash modulo 2**64, taken from prefix sums, so
that of any substring costs two lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; arrays of 64-bit numbers take eight times it.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUE_OF_BYTE = np.random.RandomState(20240501).randint(1, 1 << 62, 256).astype(np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end and where each starts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def pieces(starts: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text is alone in its range."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h = h * np.uint64(0xA24BAED4963EE407)
    return h ^ (h >> np.uint64(32))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(way: str, base: int, n: int) -> np.ndarray:
    if len(_powers[way]) < n:
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[way] = np.cumprod(steps, dtype=np.uint64)
    return _powers[way][:n]


class Fingerprints:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUE_OF_BYTE[data] * _power_table("up", _BASE, n), out=self.sums[1:])
        self.down = _power_table("down", _INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, by their start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def runs(symbols: np.ndarray, inside: np.ndarray, starts: np.ndarray
         ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of symbols that are ``inside``, and each text's first run.

    A run ends with its text. The second array has one entry more than there
    are texts.
    """
    n = len(symbols)
    if n == 0:
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    before, after = np.zeros(n + 1, bool), np.zeros(n + 1, bool)
    before[1:], after[:n - 1] = inside, inside[1:]
    before[starts] = False
    after[starts[1:][starts[1:] > 0] - 1] = False
    first = np.flatnonzero(inside & ~before[:n])
    last = np.flatnonzero(inside & ~after[:n])
    return Fingerprints(symbols).of(first, last + 1), np.searchsorted(first, starts)


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of the first word of each text.

    A word is a run of digits, letters and non-ASCII characters, with A-Z in
    lower case.
    """
    low = _LOWER[data]
    return runs(low, _IN_WORD[low], starts)


_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[:33] = ord(" ")
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")


def shapes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``words``, for the shapes of what stands between spaces: "Word2!!" is "Aa0!"."""
    kinds = _SHAPE[data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[starts[:-1][starts[:-1] < len(new)]] = True
    kept = kinds[new]
    return runs(kept, kept != ord(" "), np.concatenate([[0], np.cumsum(new)])[starts])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values, by the first of them."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:len(out) - step], out[step:])
        have += step
    return out


def sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    """Largest of each ``width`` neighbouring values, by the first of them."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.maximum(out[:len(out) - step], out[step:])
        have += step
    return out
