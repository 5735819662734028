"""Vectorised hashing of texts that lie back to back in one Arrow buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

# A random 64-bit value per byte keeps sums over similar texts apart.
BYTE_VALUES = np.random.default_rng(20240).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Space, tab, newline, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# All of ASCII but letters and digits.
IS_PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes hashed at a time; the working arrays take some 40 times as much memory.
SPAN = 1 << 20


def joined_texts(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n + 1 offsets between them.

    A null text counts as an empty one.
    """
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], column.type)
    array = pc.fill_null(array.cast(pa.large_binary()), b"")
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(bounds), np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(count: int, base: int) -> np.ndarray:
    """1, base, base squared, ... modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHasher:
    """Hashes any range of a byte slice in constant time from one running sum."""

    def __init__(self, span: int):
        self.up = powers(span + 1, _MULTIPLIER)
        self.down = powers(span + 1, _INVERSE)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self.__init__(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        """Equal for equal bytes wherever they start; ``starts`` may be a slice or positions."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 word numbers at which the texts begin.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1]
    begins = begins[begins < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hasher: RangeHasher) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + SPAN, "right")))
        low = starts[done]
        sums = hasher.sums(data[low : ends[upto - 1]])
        out[done:upto] = hasher.ranges(sums, starts[done:upto] - low, ends[done:upto] - low)
        done = upto
    return out


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` consecutive values."""
    count = max(0, len(values) - width + 1)
    out = np.zeros(count, np.uint64)
    for k in range(width):
        out *= np.uint64(_MULTIPLIER)
        out += values[k : k + count]
    return mix(out)


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
