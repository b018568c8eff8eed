"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start afresh and carry a checksum. The model mixes three
predictions: the id that last followed the two ids before (order 2), the one that
last followed the id before (order 1), and the magnitude of the ids so far (order 0).
The weights follow how often each was right. A range coder turns the mixture's
chance of the actual id into bits.

As blocks do not depend on each other, many are coded at once: each step of the
loops below handles one id of every block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block.
BLOCK_IDS = 2048
#: Contexts of order 1 and 2 that a block tells apart.
_CONTEXTS = (1 << 9, 1 << 11)
_SCALE = 1 << 16
#: Weight of the order-0 prediction, and the ids after which its magnitudes are counted afresh.
_SPREAD, _RENEW = 1 << 22, 64
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
#: Magnitudes of ids: 0, 1, 2-3, 4-7 and so on, by their first id.
_FIRST = np.array([0, *(1 << np.arange(20))], np.int64)
_SIZE = np.array([1, *(1 << np.arange(20))], np.int64)
_MAGNITUDE = np.repeat(np.arange(len(_SIZE)), _SIZE)
#: Odds of each level of trust, from 0 to 15 in steps of 1/4096.
_ODDS = np.minimum(np.arange(1024) * 4096 // (1024 - np.arange(1024)), 15 * 4096)


class _Model:
    """What each of several blocks expects next.

    The weights are relative: that of order 0 stays as it is until its magnitudes are
    counted afresh, and those of the other orders are set against it.
    """

    def __init__(self, blocks: int):
        self.rows, self.step = np.arange(blocks), 0
        self.guesses = [np.full(blocks * size, -1, np.int32) for size in _CONTEXTS]
        self.trust = [np.full(blocks, _SCALE // 4, np.int64) for _ in _CONTEXTS]
        self.magnitudes = np.ones((len(_SIZE), blocks), np.int64)
        self.base = np.zeros((len(_SIZE) + 1, blocks), np.int64)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)

    def expect(self, count: int) -> None:
        """Set up the mixture for the next id of the first ``count`` blocks."""
        if self.step % _RENEW == 0 or self.step == 8:
            self.unit = np.maximum(1, _SPREAD * self.magnitudes // (self.magnitudes.sum(0) * _SIZE[:, None]))
            np.cumsum(self.unit * _SIZE[:, None], axis=0, out=self.base[1:])
        self.step += 1
        last, before = self.last[:count] * 40503, self.before[:count] * 60493
        self.slots = [self.rows[:count] * size + ((context >> 3) & (size - 1)) for size, context in zip(_CONTEXTS, (last, last + before))]
        self.guess = [table.take(slot) for table, slot in zip(self.guesses, self.slots)]
        self.known = [guess >= 0 for guess in self.guess]
        self.total, self.share = self.base[-1, :count], []
        for known, trust in zip(self.known, self.trust):
            self.share.append((self.total >> 12) * _ODDS.take(trust[:count] >> 6) * known)
            self.total = self.total + self.share[-1]

    def _alone(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the order-0 prediction starts, and how wide it is."""
        size = _MAGNITUDE.take(ids)
        at = size * len(self.rows) + self.rows[:len(ids)]
        unit = self.unit.take(at)
        return self.base.take(at) + (ids - _FIRST.take(size)) * unit, unit

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each id's part of the mixture starts, and how wide it is."""
        start, width = self._alone(ids)
        for guess, share in zip(self.guess, self.share):
            start += share * (guess < ids)
            width += share * (guess == ids)
        return start, width

    def find(self, point: np.ndarray) -> np.ndarray:
        """The id whose part of the mixture holds each point."""
        rest, hit = point.copy(), np.full(len(point), -1, np.int64)
        # A missing guess stands for id 0 and adds nothing to its part.
        guesses = [np.maximum(guess, 0) for guess in self.guess]
        for one, other in ((0, 1), (1, 0)):
            start, width = self._alone(guesses[one])
            start += self.share[other] * (guesses[other] < guesses[one])
            end = start + width + self.share[one] + self.share[other] * (guesses[other] == guesses[one])
            np.copyto(hit, guesses[one], where=(point >= start) & (point < end))
            rest -= self.share[one] * (point >= end)
        size = np.clip((rest >= self.base[:, :len(point)]).sum(0) - 1, 0, len(_SIZE) - 1)
        at = size * len(self.rows) + self.rows[:len(point)]
        return np.where(hit >= 0, hit, _FIRST.take(size) + (rest - self.base.take(at)) // self.unit.take(at))

    def learn(self, ids: np.ndarray) -> None:
        """Adapt to the ids that came."""
        count = len(ids)
        for order in (0, 1):
            trust = self.trust[order][:count]
            trust += ((self.guess[order] == ids) * _SCALE - trust >> 5) * self.known[order]
            np.clip(trust, 64, _SCALE - _SCALE // 16, out=trust)
            self.guesses[order][self.slots[order]] = ids
        self.magnitudes[_MAGNITUDE[ids], self.rows[:count]] += 8
        self.before[:count], self.last[:count] = self.last[:count], ids


def _renewed(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose range got narrow, and their range cut so that its upper 32 bits are settled."""
    narrow = np.flatnonzero(width <= _LOW)
    base, span = low[narrow], width[narrow]
    open_ = (base ^ (base + span - np.uint64(1))) >> _WORD != 0
    width[narrow] = np.where(open_, (~base + np.uint64(1)) & _LOW, span)
    return narrow, low[narrow] >> _WORD


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids (0 to about a million) in blocks, each with its length and checksum in front."""
    parts = [ids[i:i + BLOCK_IDS].astype(np.int64) for i in range(0, len(ids), BLOCK_IDS)]
    if not parts:
        return []
    table = np.zeros((len(parts), BLOCK_IDS), np.int64)
    for row, part in zip(table, parts):
        row[:len(part)] = part
    model, low, width = _Model(len(parts)), np.zeros(len(parts), np.uint64), np.full(len(parts), 2**64 - 1, np.uint64)
    words, used = np.zeros((len(parts), BLOCK_IDS + 2), np.uint32), np.zeros(len(parts), np.int64)
    for step in range(len(parts[0])):
        count = len(parts) if step < len(parts[-1]) else len(parts) - 1
        own = table[:count, step]
        model.expect(count)
        start, size = model.interval(own)
        unit = width[:count] // model.total.astype(np.uint64)
        low[:count] += unit * start.astype(np.uint64)
        width[:count] = unit * size.astype(np.uint64)
        narrow, settled = _renewed(low[:count], width[:count])
        words[narrow, used[narrow]] = settled
        used[narrow] += 1
        low[narrow] <<= _WORD
        width[narrow] <<= _WORD
        model.learn(own)
    rows = np.arange(len(parts))
    words[rows, used], words[rows, used + 1] = low >> _WORD, low & _LOW
    return [struct.pack("<II", len(part), zlib.crc32(part.astype("<u4").tobytes())) + line[:end + 2].astype("<u4").tobytes()
            for part, line, end in zip(parts, words, used.tolist())]


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of blocks that ``encode`` made; raises ValueError if a checksum fails."""
    if not blocks:
        return np.zeros(0, np.int64)
    heads = [struct.unpack_from("<II", block) for block in blocks]
    order = sorted(range(len(blocks)), key=lambda i: -heads[i][0])
    lengths = np.array([heads[i][0] for i in order])
    words = np.zeros((len(blocks), max(map(len, blocks)) // 4 + 2), np.uint64)
    for row, i in enumerate(order):
        line = np.frombuffer(blocks[i], "<u4", offset=8)
        words[row, :len(line)] = line
    model, low, width = _Model(len(blocks)), np.zeros(len(blocks), np.uint64), np.full(len(blocks), 2**64 - 1, np.uint64)
    code, used = words[:, 0] << _WORD | words[:, 1], np.full(len(blocks), 2)
    out = np.zeros((len(blocks), lengths[0]), np.int64)
    for step in range(lengths[0]):
        count = int((lengths > step).sum())
        model.expect(count)
        unit = width[:count] // model.total.astype(np.uint64)
        own = model.find(np.minimum(((code[:count] - low[:count]) // unit).astype(np.int64), model.total - 1))
        start, size = model.interval(own)
        low[:count] += unit * start.astype(np.uint64)
        width[:count] = unit * size.astype(np.uint64)
        narrow, _ = _renewed(low[:count], width[:count])
        code[narrow] = code[narrow] << _WORD | words[narrow, np.minimum(used[narrow], words.shape[1] - 1)]  # damaged blocks may run out
        used[narrow] += 1
        low[narrow] <<= _WORD
        width[narrow] <<= _WORD
        model.learn(own)
        out[:count, step] = own
    parts: list[np.ndarray] = [np.zeros(0, np.int64)] * len(blocks)
    for row, i in enumerate(order):
        parts[i] = out[row, :lengths[row]]
        if zlib.crc32(parts[i].astype("<u4").tobytes()) != heads[i][1]:
            raise ValueError(f"block {i} is damaged: its checksum does not fit")
    return np.concatenate(parts)
