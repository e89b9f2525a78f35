"""Words, spans and their hashes for whole Arrow text columns at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. Null texts count as empty. Everything works on the UTF-8
bytes of a column with numpy, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_HASH_BLOCK = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a text column: byte spans [start, end) in data; row i holds words first[i] to first[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """Row number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; other letters stay."""
    return _LOWER[data]


def find_words(column: pa.Array, lower: bool = False) -> Words:
    """All words of a text column; lower turns A-Z into a-z and leaves other letters."""
    data, offsets = column_bytes(column)
    if lower:
        data = lower_case(data)
    solid = ~SPACE[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # words never run on into the next row
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    start = np.flatnonzero(opens)
    return Words(data, offsets, start, np.flatnonzero(closes) + 1, np.searchsorted(start, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes have equal hashes. start must ascend."""
    out = np.zeros(len(start), np.uint64)
    a = 0
    power = inverse = np.ones(1, np.uint64)
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(start, start[a] + _HASH_BLOCK)))
        low, high = int(start[a]), int(end[a:b].max())
        if high - low + 1 > len(power):
            power, inverse = (_powers(x, high - low + 1) for x in (_BASE, _BASE_INVERSE))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * power[: high - low], out=sums[1:])
        s, e = start[a:b] - low, end[a:b] - low
        out[a:b] = (sums[e] - sums[s]) * inverse[s]
        a = b
    return mix(out)


def windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of n words, and the n_rows + 1 bounds of each row's runs.

    A row with one to n - 1 words has one run: all its words. A row without words has none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], runs)
    size = np.repeat(np.minimum(count, n), runs)
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        on = size > k
        step = hashes[np.where(on, at + k, 0)] if len(hashes) else out
        out = np.where(on, mix(out * np.uint64(_BASE) + step), out)
    return out, bounds


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive offsets."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with up to max_bytes of text each; a longer text comes alone."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = np.cumsum(np.nan_to_num(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
