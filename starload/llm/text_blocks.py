"""Words, lines and n-grams of many texts at once, as numpy arrays.

Arrow hands a task its texts as one run of UTF-8 bytes. A ``Block`` cuts that
run into words and lines and hashes any span of it without a Python loop over
words: a polynomial hash of every prefix gives the hash of every span by one
subtraction and one multiplication, all modulo 2**64.

White space is the space and the bytes 0x09-0x0D; each is one byte in UTF-8
and never part of a longer character. Texts are taken in blocks of about
``BLOCK_BYTES``, so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(20240521).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 8 * BLOCK_BYTES:  # one very long text: use its tables once
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


class Block:
    """Some whole texts: ``data`` holds their bytes, text i is ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = True):
        self.data = data
        self.offsets = offsets.astype(np.int64)
        self.n_texts = len(offsets) - 1
        self.in_word = ~_SPACE[data]
        self._values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
        self._sums: np.ndarray | None = None

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span; equal spans of bytes get equal hashes."""
        power, inverse = _power_tables(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._values[self.data] * power[:len(self.data)], out=self._sums[1:])
        spans = (self._sums[end] - self._sums[start]) * inverse[start]
        return mix(spans + (end - start).astype(np.uint64))

    def code_points_before(self) -> np.ndarray:
        """For each byte position, the number of characters that start before it."""
        counts = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=counts[1:])
        return counts

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every word, in order."""
        inside = self.in_word
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        start = np.flatnonzero(first)
        return start, np.flatnonzero(last) + 1, self.text_of(start)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; a text with k line feeds has k + 1 lines."""
        feeds = np.flatnonzero(self.data == 0x0A)
        of_feed = self.text_of(feeds)
        texts = np.arange(self.n_texts)
        start = np.concatenate([self.offsets[:-1], feeds + 1])
        end = np.concatenate([feeds, self.offsets[1:]])
        by_start = np.lexsort((start, np.concatenate([texts, of_feed])))
        by_end = np.lexsort((end, np.concatenate([of_feed, texts])))
        return start[by_start], end[by_end], np.concatenate([texts, of_feed])[by_start]

    def stripped(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spans without white space at both ends; blank spans become empty."""
        places = np.append(np.flatnonzero(self.in_word), len(self.data))
        i, j = np.searchsorted(places, start), np.searchsorted(places, end)
        blank = i >= j
        return np.where(blank, start, places[i]), np.where(blank, start, places[np.maximum(j, 1) - 1] + 1)


def blocks(texts: pa.Array, fold_case: bool = True,
           block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """Cut an Arrow array of texts into blocks of whole texts, with each block's
    first row. A null text counts as an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        low, high = int(offsets[row]), int(offsets[stop])
        yield row, Block(data[low:high], offsets[row:stop + 1] - low, fold_case)
        row = stop


def windows(hashes: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = (total + hashes[k:k + n]) * _U(_BASE)
    first = np.flatnonzero(texts[:n] == texts[length - 1:length - 1 + n])
    return mix(total[first]), first


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
