"""Cutting texts at blanks where every byte-level tokeniser cuts too.

A tokeniser's split never joins a visible character with the blank behind it, so
a text's token ids are those of its pieces, one after another. Pieces repeat a
lot: each distinct one is tokenised once and its ids are copied to all places.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cdcweave.llm import text as tx

#: Distinct strings whose ids a task remembers.
MEMORY = 300_000
#: Longer pieces are tokenised each time, so that memory stays bounded.
LONGEST_KEPT = 100


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all rows in order, and the n + 1 piece offsets of the rows.

    A piece starts at a row's start and at each blank behind a visible character.
    Characters that might be Unicode white space count as invisible.
    """
    ahead = np.concatenate([np.zeros(3, np.uint8), data])
    visible = (ahead[2:-1] > 0x20) & (ahead[1:-2] != 0xC2) & ((ahead[:-3] < 0xE1) | (ahead[:-3] > 0xE3))
    starts = (data == 0x20) & visible
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(starts, offsets)


class Memory:
    """The ids of strings met lately, in bounded memory.

    When the younger half is full, it replaces the older one. What is asked for
    again moves back to the younger half, so frequent strings stay.
    """

    def __init__(self, limit: int = MEMORY):
        self._young, self._old, self._half = {}, {}, limit // 2

    def get(self, name: str) -> bytes | None:
        """The ids kept for a string, if there are any."""
        if (ids := self._young.get(name)) is None and (ids := self._old.get(name)) is not None:
            self._young[name] = ids
        return ids

    def keep(self, name: str, ids: bytes) -> bytes:
        """Remember the ids of a string, unless it is very long, and return them."""
        if len(name) <= LONGEST_KEPT:
            if len(self._young) >= self._half:
                self._young, self._old = {}, self._young
            self._young[name] = ids
        return ids


class PieceEncoder:
    """Token ids of whole texts by way of their distinct pieces.

    ``encode`` takes a list of strings and returns the ids of each as int32 bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode, self._known = encode, Memory()

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column in one array, and the n + 1 offsets of its rows (null: no ids)."""
        data, offsets = tx.string_buffers(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        pieces, rows = cut(data, offsets)
        coded = pieces.dictionary_encode()
        names, places = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        held = [self._known.get(name) for name in names]
        missing = [i for i, ids in enumerate(held) if ids is None]
        for i, ids in zip(missing, self._encode([names[i] for i in missing]), strict=True):
            held[i] = self._known.keep(names[i], ids)
        lengths = np.fromiter(map(len, held), np.int64, len(held)) // 4
        ids, ends = gather(np.frombuffer(b"".join(held), np.int32), np.cumsum(lengths) - lengths, lengths, places)
        return ids, np.append(0, ends)[rows]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of ``values`` one after another, and where each ends."""
    counts = lengths[picks]
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0)
    return values[at + np.repeat(starts[picks] - ends + counts, counts)], ends
