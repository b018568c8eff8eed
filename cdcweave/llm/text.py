"""Vectorised text primitives shared by the corpus operators.

They work on whole Arrow string columns: words are byte spans found with table
lookups, and a word's identity is a 64-bit fingerprint, so no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that separate words: ASCII white space (a blank and \t\n\v\f\r).
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that are no part of a plain word: all ASCII but digits and letters.
NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:0x80] = True
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows; a null row is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


#: Rows in a slice at most, so that a row number fits beside a 52-bit fingerprint.
_SLICE_ROWS = 1 << 12


def batches_by_size(table: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``limit`` bytes of text each (one row at least)."""
    _, offsets = string_buffers(table.column(column))
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        end = min(end, start + _SLICE_ROWS)
        yield table.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n + 1 word offsets of the rows.

    Words are maximal runs of non-separator bytes and never cross a row's end.
    """
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


_TABLES = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span, equal for equal spans in any batch or process."""
    if len(_TABLES[0]) < len(data) + 1:
        _TABLES[:] = [_powers(_BASE, 2 * len(data) + 1), _powers(_INVERSE, 2 * len(data) + 1)]
    forward, back = _TABLES
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingles of each row as sorted 52-bit fingerprints, with row offsets.

    A row of fewer words, but not none, has its whole word sequence as its only
    shingle. Takes up to 4,096 rows, as ``batches_by_size`` cuts them.
    """
    counts = np.diff(offsets)
    keys = words.copy()
    for k in range(1, size):
        keys *= _BASE
        keys[:len(words) - k] += words[k:]
    shingles = np.where(counts >= size, counts - size + 1, 0)
    first = np.ones(len(words), bool)  # positions where a whole shingle starts
    for k in range(1, size):
        first[np.maximum(offsets[1:] - k, offsets[:-1])[counts >= k]] = False
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), shingles)
    keys = keys[first]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = whole[more] * _BASE + words[offsets[short[more]] + k]
    keys = np.append(keys, whole + counts[short].astype(np.uint64))
    row = np.append(row, short.astype(np.uint64))
    keys = distinct((row << np.uint64(52)) | (mix(keys) >> np.uint64(12)))
    bounds = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), np.append(bounds, len(keys))
