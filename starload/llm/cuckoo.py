"""A cuckoo filter over 64-bit keys whose operations work on whole arrays.

The filter answers "was this key added?" with no false "no" and few false
"yes", and unlike a Bloom filter it can forget keys. Each key leaves a 16-bit
fingerprint in one of two buckets of four slots.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_U = np.uint64


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of fitting size that holds the distinct ``keys``."""
        size = 1 << max(1, int(np.ceil(np.log2(max(len(keys), 1) / (SLOTS * 0.8) + 1))))
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if made._add(keys):
                return made
            size *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        prints = np.maximum(keys >> _U(48), _U(1)).astype(np.uint16)
        first = (keys & _U(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The second bucket of a fingerprint; applied twice it gives the first back."""
        jump = (prints.astype(np.uint64) * _U(0x5BD1E995)) & _U(len(self.table) - 1)
        return bucket ^ jump.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def _add(self, keys: np.ndarray, max_kicks: int = 500) -> bool:
        """Add keys that are not in yet; False when the table is too full for them."""
        prints, bucket, second = self._places(keys)
        fuller = (self.table[bucket] != 0).sum(1) > (self.table[second] != 0).sum(1)
        bucket = np.where(fuller, second, bucket)
        for kick in range(max_kicks):
            if not len(prints):
                return True
            # One key per bucket and pass, so that no two write to one slot.
            turn = np.zeros(len(bucket), bool)
            turn[np.unique(bucket, return_index=True)[1]] = True
            free = self.table[bucket] == 0
            placed = turn & free.any(axis=1)
            self.table[bucket[placed], free[placed].argmax(axis=1)] = prints[placed]
            # Where a bucket is full, the key takes a slot and its holder moves on.
            moved = turn & ~placed
            slot = (kick + prints[moved].astype(np.int64)) % SLOTS
            evicted = self.table[bucket[moved], slot]
            self.table[bucket[moved], slot] = prints[moved]
            prints[moved] = evicted
            bucket[moved] = self._other(bucket[moved], evicted)
            prints, bucket = prints[~placed], bucket[~placed]
        return not len(prints)

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added before."""
        prints, first, second = self._places(keys)
        for _ in range(2):  # the first bucket of each key, then the other of those not found there
            waiting, missing = np.arange(len(prints)), [np.zeros(0, np.int64)]
            while len(waiting):
                one_each = np.unique(first[waiting], return_index=True)[1]
                turn = waiting[one_each]
                held = self.table[first[turn]] == prints[turn, None]
                found = held.any(axis=1)
                self.table[first[turn[found]], held[found].argmax(axis=1)] = 0
                missing.append(turn[~found])
                waiting = np.delete(waiting, one_each)
            rest = np.concatenate(missing)
            prints, first, second = prints[rest], second[rest], first[rest]
