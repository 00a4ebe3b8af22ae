"""Vectorised word splitting and hashing over Arrow text columns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_rng = np.random.default_rng(20240501)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)  # one random code per byte value
STEP = np.uint64(0x9E3779B97F4A7C15 | 3)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit hashes (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset at which each text begins; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts in order; text ``d`` holds words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        length = self.end - self.start
        span = np.diff(np.append(self.start, len(self.data)))
        at = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, span)
        codes = BYTE_CODES.copy()
        codes[SPACE] = 0
        part = codes[self.data[self.start[0]:]] * powers(int(span.max()))[at]
        return mixed(np.add.reduceat(part, self.start - self.start[0]) + length.astype(np.uint64))


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Maximal runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    if not len(data):
        return Words(data, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    solid = ~SPACE[data]
    edge = np.empty(len(data) + 1, bool)  # a word begins at i, or the text before i ended
    edge[0] = edge[-1] = True
    edge[1:-1] = solid[1:] != solid[:-1]
    edge[offsets] = True
    cut = np.flatnonzero(edge)
    run = solid[cut[:-1]]
    start, end = cut[:-1][run], cut[1:][run]
    return Words(data, start, end, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str, most: int = 2_000_000, rows: int = 50_000):
    """Consecutive parts of ``batch`` with about ``most`` bytes of text and ``rows`` rows; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = min(begin + rows, max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1))
        yield batch.slice(begin, end - begin)
        begin = end


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of several runs, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
