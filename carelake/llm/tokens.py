"""Words, shingles and hashes of Arrow text columns, computed for many texts at once.

A text is read as UTF-8 bytes; a word is a run of bytes other than ASCII white
space, and ASCII capitals are lowered first where asked.  Everything is done on
whole NumPy arrays over slices of a record batch, so memory follows the slice
and not the batch; a text longer than a slice is handled on its own.  A null
text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
WHITE_SPACE = (9, 10, 11, 12, 13, 32)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers, _inverses = tables
    return _powers[:n], _inverses[:n]


def prefix_hashes(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the strings ``data[start:end]`` of given starts and
    ends, equal for equal bytes, from prefix sums computed once."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return lambda start, end: mixed((sums[end] - sums[start]) * inverse[start])


@dataclass
class Words:
    """Words of several texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal bytes."""
        return prefix_hashes(self.data)(self.starts, self.ends)

    def inside(self) -> np.ndarray:
        """Marks the bytes that belong to words."""
        return ~_IS_SPACE[self.data]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows with about ``limit`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Words of the texts whose bytes lie between neighbouring ``offsets``."""
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingles_of(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles, and where each text's shingles begin.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    counts = np.diff(first)
    short = (counts > 0) & (counts < width)
    full = np.maximum(counts - width + 1, 0)
    begins = np.concatenate([[0], np.cumsum(full + short)])
    out = np.zeros(begins[-1], dtype=np.uint64)
    if len(words) >= width:
        rolled = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for k in range(width):
            rolled = rolled * np.uint64(_BASE) + words[k : k + len(rolled)]
        which = np.repeat(np.arange(len(counts)), full)
        at = np.arange(full.sum()) - np.repeat(np.cumsum(full) - full, full)
        out[begins[which] + at] = mixed(rolled[first[which] + at])
    for i in np.flatnonzero(short):
        value = int(counts[i])
        for word in words[first[i] : first[i + 1]].tolist():
            value = (value * _BASE + word) & 0xFFFFFFFFFFFFFFFF
        out[begins[i]] = value
    return out, begins
