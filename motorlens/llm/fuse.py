"""Static binary-fuse filters: is a key perhaps in a fixed set? About nine bits a key.

A key has one slot in each of three neighbouring segments, and the three bytes
there combine to the key's fingerprint. The filter never misses a key of its
set, and takes one other key in 256 for one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    codes = (keys ^ np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(32))


def _places(codes: np.ndarray, segment: int, slots: int) -> np.ndarray:
    """The three slots of each key, one row each."""
    first = ((codes >> np.uint64(32)) * np.uint64(slots - 2 * segment) >> np.uint64(32)).astype(np.int64)
    turn = [(codes >> np.uint64(shift)).astype(np.int64) & (segment - 1) for shift in (14, 0)]
    return np.stack([first, (first + segment) ^ turn[0], (first + 2 * segment) ^ turn[1]])


def _prints(codes: np.ndarray) -> np.ndarray:
    return (codes ^ (codes >> np.uint64(40))).astype(np.uint8)


def _peeled(places: np.ndarray, slots: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys with a slot of their own, round by round, each round without the keys before it; None if some never have one."""
    keys = np.tile(np.arange(places.shape[1]), 3)
    count = np.bincount(places.ravel(), minlength=slots)
    total = np.bincount(places.ravel(), keys, slots).astype(np.int64)
    rounds, left, alone = [], places.shape[1], np.flatnonzero(count == 1)
    while len(alone):
        found, first = np.unique(total[alone], return_index=True)
        rounds.append((found, alone[first]))
        left -= len(found)
        touched = places[:, found].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(found, 3))
        alone = np.unique(touched[count[touched] == 1])
    return None if left else rounds


class FuseFilter(NamedTuple):
    """A filter as it is stored: the seed that worked, the length of a segment, and one byte per slot."""

    seed: int
    segment: int
    slots: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build the filter of 64-bit keys; repeated keys count once."""
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = 1 << int(np.log(n) / np.log(3.33) + 2.25)
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        slots = (max(1, int(np.ceil(room / segment)) - 2) + 2) * segment
        seed = 0
        while (rounds := _peeled(places := _places(codes := _mixed(keys, seed), segment, slots), slots)) is None:
            seed += 1
        table, prints = np.zeros(slots, np.uint8), _prints(codes)
        for found, own in reversed(rounds):
            table[own] = prints[found] ^ np.bitwise_xor.reduce(table[places[:, found]])
        return cls(seed, segment, table.tobytes())

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where a key is certainly not in the set."""
        table, codes = np.frombuffer(self.slots, np.uint8), _mixed(keys.astype(np.uint64), self.seed)
        return np.bitwise_xor.reduce(table[_places(codes, self.segment, len(table))]) == _prints(codes)
