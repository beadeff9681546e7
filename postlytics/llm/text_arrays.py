"""Texts of an Arrow batch as flat NumPy arrays: bytes, words, shingles and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
#: ASCII letters and digits, and every byte of a longer UTF-8 sequence, belong to words.
WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def utf8(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the offsets of their starts (one more than texts). Null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose texts hold about `limit` bytes, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, low = np.cumsum(sizes), 0
        while low < batch.num_rows:
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(low, high - low)
            low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: np.uint64, length: int) -> tuple[np.ndarray, np.ndarray]:
    known = _powers.get(int(base))
    if known is None or len(known[0]) < length:
        size = max(length, 1 << 16)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        tables = []
        for factor in (base, inverse):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            tables.append(np.cumprod(row, dtype=np.uint64))
        known = _powers[int(base)] = (tables[0], tables[1])
    return known


class SpanHashes:
    """64-bit hashes of any span of a sequence, each in constant time; equal spans hash alike wherever they stand."""

    def __init__(self, values: np.ndarray, base: np.uint64 = BASE):
        powers, self._inverse = _power_table(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the byte at which it starts, and the first word of each text (one more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = WORD_BYTE[data]
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends = inside[:-1] & ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return SpanHashes(data).of(begin, end), begin, np.searchsorted(begin, offsets)


def shingles(word_hashes: np.ndarray, first_word: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words, and the first shingle of each text (one more than texts).

    A text of fewer than n words is one shingle; a text without words has none.
    """
    counts = np.diff(first_word)
    per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_text)])
    starts = np.arange(first[-1]) - np.repeat(first[:-1], per_text) + np.repeat(first_word[:-1], per_text)
    ends = np.minimum(starts + n, np.repeat(first_word[1:], per_text))
    return SpanHashes(word_hashes, WORD_BASE).of(starts, ends), first


def distinct(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each text, and the first of each text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(first)))
