"""A context-mixing range coder for token ids below 65,536.

Ids are coded in blocks that can each be decoded alone, so all blocks of an array are coded in
step, one id of each at a time, with vector operations over the blocks.

Three predictions are mixed into one distribution for every id. Order 0 is the frequency of
each id in the whole array. Orders 1 and 2 name the id that most often follows the one or two
ids before, weighted by how often it does. All are counted once for the array and stored with
its blocks; of orders 1 and 2 only the contexts that save more bits than they take.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 1024  # ids
_WHOLE = 1 << 20  # parts that order 0 shares among the ids
_SLOTS = 1 << 18  # contexts of two ids share this many places
_ENTRY_BITS = 24  # about what a stored context takes
# Parts that orders 1 and 2 add to their id, by how sure they are; the first is for contexts that are not stored.
_PARTS = np.array([0, *(_WHOLE >> 6 << k for k in range(11))])
_DIGIT, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _pair_slot(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return last * 40503 + before * 23757 & _SLOTS - 1


class _Model:
    """The mixed predictions for an array; encoder and decoder ask it in the same way."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.share = counts, np.zeros(1 << 16, np.int64)
        used = np.flatnonzero(counts)
        if len(used):
            self.share[used] = 1 + counts[used] * (_WHOLE - len(used)) // counts.sum()
            self.share[counts.argmax()] += _WHOLE - self.share.sum()
        self.start = np.cumsum(self.share) - self.share
        # Orders 1 and 2: the id that follows each context, plus 65,536 times how sure that is.
        self.after = np.zeros(1 << 16, np.int32), np.zeros(_SLOTS, np.int32)

    def count_contexts(self, grid: np.ndarray) -> None:
        """Find what follows each context in ``grid``, which has a block in each row."""
        last, before = np.zeros_like(grid), np.zeros_like(grid)
        last[:, 1:], before[:, 2:] = grid[:, :-1], grid[:, :-2]
        for after, slot in zip(self.after, (last, _pair_slot(last, before))):
            keys = np.sort((slot << 16 | grid).reshape(-1))
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            times, keys = np.diff(np.r_[first, len(keys)]), keys[first]
            first = np.flatnonzero(np.r_[True, keys[1:] >> 16 != keys[:-1] >> 16])
            best = np.maximum.reduceat(times << 16 | keys & 0xFFFF, first)
            held, guess = best >> 16, best & 0xFFFF
            failed = np.add.reduceat(times, first) - held
            sure = np.clip(np.rint(np.log2(held / (failed + 0.4))).astype(int) + 7, 1, len(_PARTS) - 1)
            saved = held * np.log2(1 + _PARTS[sure] / self.share[guess]) - (held + failed) * np.log2(1 + _PARTS[sure] / _WHOLE)
            kept = saved > _ENTRY_BITS
            after[keys[first[kept]] >> 16] = guess[kept] | sure[kept] << 16

    def predict(self, last: np.ndarray, before: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids that orders 1 and 2 predict after ``before`` and ``last``, and the parts that each adds to its id."""
        found = self.after[0][last], self.after[1][_pair_slot(last, before)]
        return [entry & 0xFFFF for entry in found], [_PARTS[entry >> 16] for entry in found]

    def interval(self, guess: list[np.ndarray], parts: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mixed distribution has ``ids``: before them lie smaller ids with what is added to these."""
        return (self.start[ids] + parts[0] * (guess[0] < ids) + parts[1] * (guess[1] < ids),
                self.share[ids] + parts[0] * (guess[0] == ids) + parts[1] * (guess[1] == ids))

    def packed(self) -> bytes:
        tables = [_split_bytes(self.counts)]
        for after in self.after:
            slots = np.flatnonzero(after)
            tables += [len(slots).to_bytes(4, "little"), _split_bytes(np.diff(slots, prepend=0)), _split_bytes(after[slots])]
        return zlib.compress(b"".join(tables))

    @classmethod
    def unpacked(cls, tables: bytes) -> _Model:
        data, at = zlib.decompress(tables), 4 << 16
        model = cls(_join_bytes(data[:at]))
        for after in model.after:
            size = 4 * int.from_bytes(data[at:at + 4], "little")
            steps, entries = data[at + 4:at + 4 + size], data[at + 4 + size:at + 4 + 2 * size]
            after[_join_bytes(steps).cumsum()] = _join_bytes(entries)
            at += 4 + 2 * size
        return model


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[bytes]]:
    """The tables of all predictions, and ``ids`` in blocks of ``BLOCK`` that start with the CRC-32 of theirs."""
    counts = np.bincount(ids, minlength=1 << 16)
    model, blocks = _Model(counts), -(-len(ids) // BLOCK)
    if not blocks:
        return model.packed(), []
    grid = np.full(blocks * BLOCK, counts.argmax(), np.int64)
    grid[:len(ids)] = ids
    grid = grid.reshape(blocks, BLOCK)
    model.count_contexts(grid)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    # Digits of 32 bits, a column for each block; a carry makes one larger until all are settled at the end.
    digits, used = np.zeros((BLOCK + 4, blocks), np.uint64), np.ones(blocks, np.int64)
    last = before = np.zeros(blocks, np.int64)
    for now in np.ascontiguousarray(grid.T):
        guess, parts = model.predict(last, before)
        start, share = model.interval(guess, parts, now)
        unit = size // (_WHOLE + parts[0] + parts[1]).astype(np.uint64)
        moved = low + unit * start.astype(np.uint64)
        carry = np.flatnonzero(moved < low)
        digits[used[carry] - 1, carry] += np.uint64(1)
        low, size = moved, unit * share.astype(np.uint64)
        small = np.flatnonzero(size <= _LOW)
        digits[used[small], small] = low[small] >> _DIGIT
        used[small] += 1
        low[small] <<= _DIGIT
        size[small] <<= _DIGIT
        last, before = now, last
    for rest in (low >> _DIGIT, low & _LOW):
        digits[used, np.arange(blocks)] = rest
        used += 1
    for at in range(int(used.max()) - 1, 0, -1):
        digits[at - 1] += digits[at] >> _DIGIT
    coded = np.ascontiguousarray(digits[:used.max()].astype("<u4").T)
    return model.packed(), [_checksum(ids[k * BLOCK:(k + 1) * BLOCK]) + coded[k, 1:used[k]].tobytes() for k in range(blocks)]


def decode_ids(tables: bytes, blocks: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of :func:`encode_ids`; a block whose checksum differs raises ``ValueError``."""
    model = _Model.unpacked(tables)
    owner = np.repeat(np.arange(1 << 16, dtype=np.uint16), model.share)
    data = np.zeros((len(blocks), max(map(len, blocks), default=0) // 4 + 2), np.uint64)
    for k, block in enumerate(blocks):
        data[k, :len(block) // 4 - 1] = np.frombuffer(block[:len(block) // 4 * 4], "<u4", offset=4)
    size = np.full(len(blocks), 2**64 - 1, np.uint64)
    code, used = data[:, 0] << _DIGIT | data[:, 1], np.full(len(blocks), 2)
    grid = np.zeros((BLOCK, len(blocks)), np.uint16)
    last = before = np.zeros(len(blocks), np.int64)
    for step in range(BLOCK if blocks else 0):
        guess, parts = model.predict(last, before)
        whole = _WHOLE + parts[0] + parts[1]
        unit = size // whole.astype(np.uint64)
        place = np.minimum(code // unit, (whole - 1).astype(np.uint64)).astype(np.int64)
        # The id is a predicted one if the place lies in its interval; else leave out what was added before the place.
        rest, inside = place, []
        for own, other, added, others in zip(guess, guess[::-1], parts, parts[::-1]):
            begin = model.start[own] + others * (other < own)
            past = place >= begin
            inside.append(past & (place < begin + model.share[own] + added + others * (other == own)))
            rest = rest - added * past
        now = np.where(inside[0], guess[0], np.where(inside[1], guess[1], owner[np.clip(rest, 0, _WHOLE - 1)])).astype(np.int64)
        start, share = model.interval(guess, parts, now)
        code -= unit * start.astype(np.uint64)
        size = unit * share.astype(np.uint64)
        small = np.flatnonzero(size <= _LOW)
        code[small] = code[small] << _DIGIT | data[small, np.minimum(used[small], data.shape[1] - 1)]
        size[small] <<= _DIGIT
        used[small] += 1
        grid[step] = now
        last, before = now, last
    ids = grid.T.reshape(-1)[:count]
    for k, block in enumerate(blocks):
        if _checksum(ids[k * BLOCK:(k + 1) * BLOCK]) != block[:4]:
            raise ValueError(f"block {k} is damaged")
    return ids


def _split_bytes(numbers: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones and so on, which compresses better."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _join_bytes(data: bytes) -> np.ndarray:
    """The numbers of :func:`_split_bytes`."""
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].astype(np.int64)


def _checksum(ids: np.ndarray) -> bytes:
    return zlib.crc32(ids.astype("<u4").tobytes()).to_bytes(4, "little")
