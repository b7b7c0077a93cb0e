"""Minimal perfect hashes of byte strings: every key has its own slot, and no slot is free.

Keys fall into small buckets. From the largest bucket to the smallest, each gets the first
displacement that takes all its keys to free slots; a bucket of one key names its slot. The
keys are stored by slot, so that a string that is no key is noticed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnguard.llm.wordblocks import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_TRIES = 256  # displacements looked at together


def digests(words: Sequence[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of every word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


@dataclass
class PerfectHash:
    """``seeds`` holds a displacement for each bucket, or -1 - slot where a bucket has one key."""

    seeds: np.ndarray
    keys: pa.Array

    @classmethod
    def of(cls, words: Sequence[bytes]) -> PerfectHash:
        """The hash of distinct ``words``."""
        size = len(words)
        if len(set(words)) < size:
            raise ValueError("keys must be distinct")
        hashes = digests(words)
        buckets = _bucket(hashes, size)
        order, counts = np.argsort(buckets, kind="stable"), np.bincount(buckets, minlength=_buckets(size))
        ends, free = np.cumsum(counts), np.ones(size, bool)
        seeds, slots = np.zeros(len(counts), np.int64), np.zeros(size, np.int64)
        for bucket in np.argsort(-counts, kind="stable"):
            if counts[bucket] < 2:
                break
            held = order[ends[bucket] - counts[bucket]:ends[bucket]]
            base = 0
            while True:
                tries = np.arange(base, base + _TRIES)
                at = np.sort(_slot(hashes[held], tries[:, None], size), axis=1)
                fits = free[at].all(1) & (at[:, 1:] != at[:, :-1]).all(1)
                if fits.any():
                    break
                base += _TRIES
                if base > 100 * size + 10_000:
                    raise ValueError("no displacement parts the keys")
            seeds[bucket] = base + int(fits.argmax())
            slots[held] = _slot(hashes[held], seeds[bucket], size)
            free[slots[held]] = False
        alone = np.flatnonzero(counts == 1)
        left = np.flatnonzero(free)
        seeds[alone], slots[order[ends[alone] - 1]] = -1 - left, left
        return cls(seeds, pa.array(words, pa.binary()).take(pa.array(np.argsort(slots))))

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each word, and -1 for words that are no keys; ``hashes`` are their :func:`digests`."""
        seed = self.seeds[_bucket(hashes, len(self.keys))]
        slots = np.where(seed < 0, -1 - seed, _slot(hashes, np.maximum(seed, 0), len(self.keys)))
        same = pc.equal(self.keys.take(pa.array(slots)), words).to_numpy(zero_copy_only=False)
        return np.where(same, slots, -1)


def _buckets(size: int) -> int:
    return size // 2 + 1


def _bucket(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes[:, 0] % np.uint64(_buckets(size))).astype(np.int64)


def _slot(hashes: np.ndarray, displacement: np.ndarray, size: int) -> np.ndarray:
    """The slot of each key under a displacement; every displacement gives unrelated slots."""
    return (mix(hashes[:, 1] + np.asarray(displacement, np.uint64) * _STEP) % np.uint64(size)).astype(np.int64)
