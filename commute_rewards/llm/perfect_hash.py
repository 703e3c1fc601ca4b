"""A minimal perfect hash: distinct 64-bit numbers to the slots 0 to n - 1, without storing the numbers."""

from __future__ import annotations

import numpy as np

from commute_rewards.llm.text import mix

ROOM = 2  # bits per number at each level


class PerfectHash:
    """Levels of bits. A number sits at the first level where no other one shares its bit; that bit's rank is its slot.

    About two levels are looked at per number, whatever their count. A number that was not built in gets an arbitrary
    slot or -1, so whoever stores something under the slots keeps a fingerprint with it.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        """bits: the packed bits of all levels, each from a whole byte on. sizes: bits of each level."""
        self.bits, self.sizes = bits, sizes.astype(np.uint64)
        self.starts = np.append(0, np.cumsum(sizes)).astype(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(bits), dtype=np.int64))

    @classmethod
    def build(cls, names: np.ndarray) -> PerfectHash:
        """names: distinct, as uint64."""
        levels, sizes = [np.zeros(0, np.uint8)], []
        while len(names):
            size = max(8, -(-ROOM * len(names) // 8) * 8)
            place = cls.place(names, len(sizes), np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little"))
            sizes.append(size)
            names = names[~alone[place]]
        return cls(np.concatenate(levels), np.array(sizes, np.int64))

    @staticmethod
    def place(names: np.ndarray, level: int, size: np.uint64) -> np.ndarray:
        return mix(names + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % size

    def slots(self, names: np.ndarray) -> np.ndarray:
        found = np.full(len(names), -1, np.int64)
        open_ = np.arange(len(names))
        for level, size in enumerate(self.sizes):
            if not len(open_):
                break
            place = self.place(names[open_], level, size) + self.starts[level]
            byte, bit = (place >> np.uint64(3)).astype(np.int64), (place & np.uint64(7)).astype(np.uint8)
            hit = (self.bits[byte] >> bit) & 1 == 1
            lower = np.bitwise_count(self.bits[byte] & ((np.uint8(1) << bit) - np.uint8(1)))
            found[open_[hit]] = (self.before[byte] + lower)[hit]
            open_ = open_[~hit]
        return found


def name_of(keys: np.ndarray) -> np.ndarray:
    """A 64-bit number for each integer key, different for different keys."""
    names = keys.astype(np.int64).view(np.uint64)
    names = (names ^ (names >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return names ^ (names >> np.uint64(27))


def fingerprint(names: np.ndarray) -> np.ndarray:
    """32 bits that tell a stored name from others that get the same slot."""
    return (mix(names ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(16)).astype(np.uint32)
