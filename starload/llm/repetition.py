"""Quality rules on repetition: how much of a text lies inside repeated passages.

For several n-gram lengths, every run of n words is hashed, runs that occur
twice or more within a text are marked, and the characters of all marked words
are measured against all characters in words. Repeated lines are measured in
the same way. A text fails when one of these shares passes its limit, or when
symbols are dense. The work is one pass over the texts, without a shuffle.

Null and empty texts have no words and fail the length rule. Each input row
gives one output row, so repeated ids and null ids pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.text_blocks import Block, blocks, mix, repeated, windows

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionLimits:
    """Largest accepted shares. ``ngram_shares`` maps an n-gram length to the share
    of word characters that may lie inside repeated n-grams of that length."""
    ngram_shares: dict[int, float] = field(default_factory=lambda: {5: 0.45, 7: 0.45, 10: 0.45})
    line_share: float = 0.40
    symbols_per_word: float = 0.10
    min_words: int = 50
    repeated_word_percent: int = 50


SCHEMA = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
 n_repeat_words bigint, base_failed boolean, kept boolean, top_ngram_share double, dup_line_share double"""


def _per_text(values: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(texts, weights=values, minlength=n).astype(np.int64)


def _measure(block: Block, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    n = block.n_texts
    start, end, text = block.words()
    points = block.code_points_before()
    chars = points[end] - points[start]
    hashes = block.hashes(start, end)
    n_words = np.bincount(text, minlength=n)
    word_chars = _per_text(chars, text, n)

    def inside_repeats(length: int) -> np.ndarray:
        """Which words lie in a run of ``length`` words that its text holds twice."""
        keys, first = windows(hashes, text, length)
        hit = first[repeated(mix(keys + text[first].astype(np.uint64)))]
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, hit, 1)
        np.add.at(edges, hit + length, -1)
        return np.cumsum(edges[:-1]) > 0

    repeat_words = np.bincount(text[inside_repeats(3)], minlength=n)
    share = np.zeros(n)
    failed = np.zeros(n, bool)
    for length, limit in limits.ngram_shares.items():
        covered = _per_text(chars * inside_repeats(length), text, n) / np.maximum(word_chars, 1)
        share = np.maximum(share, covered)
        failed |= covered > limit

    line_start, line_end, line_text = block.lines()
    word_places = np.concatenate([[0], np.cumsum(block.in_word)])
    filled = word_places[line_end] > word_places[line_start]
    line_start, line_end, line_text = line_start[filled], line_end[filled], line_text[filled]
    keys = mix(block.hashes(line_start, line_end) + line_text.astype(np.uint64))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    dup_lines = np.bincount(line_text[later], minlength=n)
    line_chars = _per_text((points[line_end] - points[line_start]) * later, line_text, n)
    line_share = line_chars / np.maximum(np.diff(points[block.offsets]), 1)

    symbols = np.bincount(block.text_of(np.flatnonzero(_SYMBOLS[block.data])), minlength=n)
    base_failed = (n_words < limits.min_words) | (100 * repeat_words > limits.repeated_word_percent * n_words)
    failed |= (line_share > limits.line_share) | (symbols > limits.symbols_per_word * n_words)
    return {"n_words": n_words, "word_chars": word_chars, "n_symbols": symbols, "n_dup_lines": dup_lines,
            "n_repeat_words": repeat_words, "base_failed": base_failed, "kept": ~base_failed & ~failed,
            "top_ngram_share": share, "dup_line_share": line_share}


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """Measures and verdict of every row of ``docs(doc_id, text)``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, block in blocks(batch.column(1), fold_case=False):
                found = _measure(block, limits)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, block.n_texts), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(measure, SCHEMA)


def keep_unrepetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes the rules."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_measure(block, limits)["kept"] for _, block in blocks(batch.column(place), fold_case=False)]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(keep, docs.schema)
