"""Find benchmark questions in documents, also when their values were changed.

Texts become templates: numbers, names and units turn into typed placeholders,
all other words are taken without case and outer punctuation. Every run of
``WINDOW`` template words is hashed, and the windows of documents and benchmark
items are joined on the hash. Matches at one alignment count as far as their
placeholders agree: wherever the item repeats a value, the document repeats
one too. Where it has several for one, the most frequent counts, and windows with
another are left out. A document is contaminated by an item when such windows make up at
least ``min_share`` of the item's windows.

Only windows whose bit is set in a bitmap of all benchmark windows leave the
scan of the documents. The bitmap has a fixed size, whatever the benchmark's.

An item without a telling window, because it is short or mostly numbers and names,
is one window as a whole and is found only with its own values. With fewer than ``MIN_LITERALS`` words
it is found only where it is the whole text.

Null and empty texts hold no windows. Rows with a null id are left out; rows that share an id count
as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text_blocks import Block, blocks, mix, windows

WINDOW = 5
MIN_LITERALS = 3
BITMAP_BITS = 24
UNITS = ["mm", "cm", "m", "km", "in", "ft", "yd", "mi", "inch", "inches", "foot", "feet", "yard", "yards", "mile",
         "miles", "meter", "meters", "metre", "metres", "g", "kg", "mg", "lb", "lbs", "oz", "pound", "pounds",
         "ounce", "ounces", "gram", "grams", "ml", "l", "liter", "liters", "litre", "litres", "gallon", "gallons",
         "s", "sec", "second", "seconds", "min", "minute", "minutes", "h", "hour", "hours", "day", "days", "week",
         "weeks", "month", "months", "year", "years", "percent", "dollar", "dollars", "cent", "cents", "euro",
         "euros", "mph", "km/h", "degree", "degrees"]

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (0xA11CE5, 0xB0B5, 0xC0DE5))
_CORE = np.zeros(256, bool)
_CORE[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
       *range(0x80, 0x100)]] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?:")] = True


def _unit_hashes() -> np.ndarray:
    _, block = next(blocks(pa.array([" ".join(UNITS)])))
    start, end, _ = block.words()
    return np.sort(block.hashes(start, end))


def _template(block: Block, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its template value, its own hash, whether it is a slot, and its text."""
    start, end, text = block.words()
    if not len(start):
        none = np.zeros(0, np.uint64)
        return none, none, np.zeros(0, bool), text
    places = np.append(np.flatnonzero(_CORE[block.data]), len(block.data))
    i, j = np.searchsorted(places, start), np.searchsorted(places, end)
    bare = i < j
    left = np.where(bare, places[i], start)
    right = np.where(bare, places[np.maximum(j, 1) - 1] + 1, end)
    own = block.hashes(left, right)
    head = block.data[left]
    number = (head >= ord("0")) & (head <= ord("9"))
    after_number = np.zeros(len(own), bool)
    after_number[1:] = number[:-1] & (text[1:] == text[:-1])
    opens = np.ones(len(own), bool)  # starts a text, a line or a sentence
    feeds = np.concatenate([[0], np.cumsum(block.data == 0x0A)])
    opens[1:] = ((text[1:] != text[:-1]) | _SENTENCE_END[block.data[end[:-1] - 1]]
                 | (feeds[start[1:]] > feeds[end[:-1]]))
    name = (head >= ord("A")) & (head <= ord("Z")) & ~opens
    unit = after_number & ~number & np.isin(own, units)
    value = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, own)))
    return value, own, number | unit | name, text


def template_windows(texts: DataFrame, id_column: str, bitmap: np.ndarray | None = None,
                     lengths: list[int] | None = None) -> DataFrame:
    """Windows of the template of each text: ``id, key, place, slots, n_windows, whole``; ``slots``
    holds the hashed values that placeholders stand for. With a bitmap, only windows in it.

    Runs of words with their own values follow, ``whole`` words long: all runs of the given
    ``lengths``, or without these each text that has no telling window.
    """
    units = _unit_hashes()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                value, own, slot, text = _template(block, units)
                keys, first = windows(value, text, WINDOW)
                literals = np.concatenate([[0], np.cumsum(~slot)])
                told = literals[first + WINDOW] - literals[first] >= MIN_LITERALS if len(first) else first > 0
                keys, first = keys[told], first[told]
                counted = np.bincount(text[first], minlength=block.n_texts)
                n_words = np.bincount(text, minlength=block.n_texts)
                untold = (counted == 0) & (n_words > 0)
                runs = [(keys, first, np.zeros(len(keys), np.int64))]
                for length in np.unique(n_words[untold]) if lengths is None else lengths:
                    keys, first = windows(own, text, int(length))
                    if length < MIN_LITERALS:
                        alone = n_words[text[first]] == length
                        keys, first = keys[alone], first[alone]
                    if lengths is None:
                        only = (untold & (n_words == length))[text[first]]
                        keys, first = keys[only], first[only]
                    runs.append((keys, first, np.full(len(keys), length)))
                keys, first, whole = (np.concatenate(c) for c in zip(*runs, strict=True))
                if bitmap is not None:
                    bit = keys >> np.uint64(64 - BITMAP_BITS)
                    hit = (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
                    keys, first, whole = keys[hit], first[hit], whole[hit]
                of = text[first]
                begins = np.searchsorted(text, np.arange(block.n_texts))
                ends = np.where(whole > 0, first, first + WINDOW)
                slots = [own[a:b][slot[a:b]].view(np.int64) for a, b in zip(first, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + row)), pa.array(keys.view(np.int64)),
                     pa.array(first - begins[of]), pa.array(slots, pa.list_(pa.int64())), pa.array(np.maximum(counted, 1)[of]),
                     pa.array(whole)],
                    ["id", "key", "place", "slots", "n_windows", "whole"])

    return (texts.where(f"{id_column} is not null").selectExpr(f"cast({id_column} as bigint) id", "text")
            .mapInArrow(find, "id bigint, key bigint, place bigint, slots array<bigint>, n_windows bigint, whole bigint"))


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit per possible key prefix, set for those that occur."""
    words = (items.selectExpr(f"shiftrightunsigned(key, {64 - BITMAP_BITS}) bit")
             .groupBy(F.expr("shiftright(bit, 6)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).collect())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    for row in words:
        bitmap[row["word"]] = row["bits"]
    return bitmap.view(np.uint64)


def _agreeing(windows: str) -> str:
    """The places of those ``windows(place, slots, doc_slots)`` whose placeholders agree.

    The one-element arrays bind a value to a name, so that it is computed once.
    """
    slots = f"flatten(transform({windows}, w -> arrays_zip(w.slots, w.doc_slots)))"
    votes = (f"transform(array({slots}), s -> transform(array_distinct(s), d -> "
             "struct(d.slots as value, size(filter(s, o -> o = d)) as n, d.doc_slots as held)))[0]")
    # Of each of the item's values, the votes that another one beats.
    beaten = (f"transform(array({votes}), v -> transform(filter(v, a -> exists(v, b -> a.value = b.value"
              " and (b.n > a.n or b.n = a.n and b.held > a.held))), a -> struct(a.value as slots, a.held as doc_slots)))[0]")
    return (f"transform(array({beaten}), no -> transform(filter({windows}, w -> "
            "not arrays_overlap(arrays_zip(w.slots, w.doc_slots), no)), w -> w.place))[0]")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, share)`` for every document that holds a benchmark item."""
    items = template_windows(benchmark, "item_id")
    lengths = [row["whole"] for row in items.where("whole > 0").select("whole").distinct().collect()]
    held = template_windows(docs, "doc_id", _bitmap(items), lengths).select(
        F.col("id").alias("doc_id"), "key", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots"))
    pairs = held.join(items.withColumnRenamed("id", "item_id"), "key")
    aligned = (pairs.groupBy("doc_id", "item_id", (F.col("doc_place") - F.col("place")).alias("shift"))
               .agg(F.collect_set(F.struct("place", "slots", "doc_slots")).alias("windows"),
                    F.max("n_windows").alias("n_windows"))
               .select("doc_id", "item_id", "n_windows", F.expr(_agreeing("windows")).alias("places")))
    return (aligned.groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
                 F.max("n_windows").alias("n_windows"))
            .select("doc_id", "item_id", (F.col("found") / F.col("n_windows")).alias("share"))
            .where(F.col("share") >= min_share))
