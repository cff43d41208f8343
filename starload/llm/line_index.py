"""Line dedup that can be extended by new documents and undone for deleted ones.

The index has three tables. ``postings`` lists which document holds which long
line. ``counts`` holds, per line, the exact number of documents and the largest
document id, which keeps its copy of the line. ``filters`` holds cuckoo filters
of all counted lines: one for each shard of the key space and inserted batch.

An insertion first sums the new documents' lines per key, then asks the shard's
filters: a line they have never seen goes straight into ``counts``; only the
others are looked up there. A deletion takes the documents' postings away,
recounts the lines they held, and makes the filters forget lines that no
document holds any more. Inserting documents and deleting them again therefore
leaves the counts as they were.

A line's key is a 64-bit hash of the line without white space at both ends and
with A-Z in lower case; lines under ``min_chars`` characters are never dropped.
Null and empty texts are one empty line. Rows with a null id keep all their
lines; rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.cuckoo import CuckooFilter
from starload.llm.text_blocks import Block, blocks, mix
from starload.session import stored

MIN_CHARS = 20
KEYS_PER_SHARD = 500_000


@dataclass(frozen=True)
class LineIndex:
    postings: DataFrame  # doc_id, key
    counts: DataFrame    # shard, key, n_docs, keeper, batch (whose filter holds the key)
    filters: DataFrame   # shard, batch, slots
    shards: int
    batches: int


def _line_keys(block: Block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and key of every line; the key is 0 for short lines."""
    start, end, text = block.lines()
    left, right = block.stripped(start, end)
    points = block.code_points_before()
    keys = np.maximum(block.hashes(left, right).view(np.int64), 1 - (1 << 63))
    keys[keys == 0] = 1
    return start, end, text, np.where(points[right] - points[left] >= min_chars, keys, 0)


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, key)`` for every distinct long line of each row of ``docs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                _, _, text, keys = _line_keys(block, min_chars)
                text, keys = text[keys != 0], keys[keys != 0]
                once = np.unique(mix(keys.view(np.uint64) + text.astype(np.uint64)), return_index=True)[1]
                once.sort()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[once] + row)), pa.array(keys[once])], ["doc_id", "key"])

    return (docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(find, "doc_id bigint, key bigint"))


def _summed(postings: DataFrame, shards: int) -> DataFrame:
    return (postings.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
            .select(F.expr(f"cast(pmod(key, {shards}) as int)").alias("shard"), "key", "n_docs", "keeper"))


COUNTS = ["shard", "key", "n_docs", "keeper", "batch"]


def _ask_filters(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """Mark the keys that one of the shard's filters may hold."""
    keys = new["key"].to_numpy()
    seen = np.zeros(len(keys), bool)
    for slots in filters["slots"]:
        seen |= CuckooFilter.from_bytes(slots).contains(keys)
    return new.assign(seen=seen)


def _make_filter(counted: pd.DataFrame) -> pd.DataFrame:
    slots = CuckooFilter.for_keys(counted["key"].to_numpy()).to_bytes()
    return counted[["shard", "batch"]].head(1).assign(slots=slots)


def _forget(gone: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter of one batch without the given keys."""
    def less(slots: bytes) -> bytes:
        held = CuckooFilter.from_bytes(slots)
        held.remove(gone["key"].to_numpy())
        return held.to_bytes()
    return filters.assign(slots=[less(slots) for slots in filters["slots"]])


def insert(docs: DataFrame, index: LineIndex | None = None, min_chars: int = MIN_CHARS) -> LineIndex:
    """Add documents, whose ids must be new to the index."""
    postings = stored(long_lines(docs, min_chars).distinct(), "line_postings")
    shards = index.shards if index else max(16, postings.count() // KEYS_PER_SHARD)
    batch = index.batches if index else 0
    summed = _summed(postings, shards)
    if index is None:
        fresh = counts = stored(summed.withColumn("batch", F.lit(batch)), "line_counts")
    else:
        asked = stored(summed.groupBy("shard").cogroup(index.filters.groupBy("shard"))
                       .applyInPandas(_ask_filters, "shard int, key bigint, n_docs bigint, keeper bigint, seen boolean"),
                       "line_lookups")
        seen = asked.where("seen").drop("seen")
        known = index.counts.join(seen.select("key"), "key", "left_semi").select(COUNTS)
        mistaken = seen.join(known.select("key"), "key", "left_anti").select(seen.columns)
        fresh = stored(asked.where("not seen").drop("seen").unionByName(mistaken)
                       .withColumn("batch", F.lit(batch)), "line_counts")
        merged = (known.unionByName(seen.join(known.select("key", "batch"), "key").select(COUNTS))
                  .groupBy("shard", "key", "batch")
                  .agg(F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")))
        untouched = index.counts.join(seen.select("key"), "key", "left_anti").select(COUNTS)
        counts = stored(untouched.unionByName(merged).unionByName(fresh), "line_counts")
        postings = index.postings.unionByName(postings)
    filters = stored(fresh.groupBy("shard").applyInPandas(_make_filter, "shard int, batch int, slots binary"),
                     "line_filters")
    return LineIndex(postings, counts, index.filters.unionByName(filters) if index else filters, shards, batch + 1)


def insert_in_batches(docs: DataFrame, batches: int = 2) -> LineIndex:
    """An index of all documents. A line of a later batch is first looked for in the filters of the earlier ones."""
    index = None
    for i in range(batches):
        index = insert(docs.where(F.expr(f"pmod(xxhash64(doc_id), {batches}) = {i}")), index)
    return index


def delete(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """Take documents, given by ``doc_id``, out of the index again."""
    ids = doc_ids.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    postings = stored(index.postings.join(ids, "doc_id", "left_anti"), "line_postings")
    touched = index.postings.join(ids, "doc_id", "left_semi").select("key").distinct()
    before = index.counts.join(touched, "key", "left_semi")
    recounted = (_summed(postings.join(touched, "key", "left_semi"), index.shards)
                 .join(before.select("key", "batch"), "key").select(COUNTS))
    counts = stored(index.counts.join(touched, "key", "left_anti").select(COUNTS).unionByName(recounted),
                    "line_counts")
    gone = before.join(counts.select("key"), "key", "left_anti").select("shard", "batch", "key")
    filters = (gone.groupBy("shard", "batch").cogroup(index.filters.groupBy("shard", "batch"))
               .applyInPandas(_forget, "shard int, batch int, slots binary"))
    return LineIndex(postings, counts, stored(filters, "line_filters"), index.shards, index.batches)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = 3,
                        min_chars: int = MIN_CHARS, counts: bool = True) -> DataFrame:
    """``docs`` without the long lines that at least ``min_docs`` indexed documents hold,
    each of which stays in the document with the largest id. All columns stay;
    with ``counts``, ``n_lines`` (before) and ``n_dropped`` are added in place of columns of that name.
    Texts that lose nothing are unchanged."""
    repeated = index.counts.where(F.col("n_docs") >= min_docs).select("key", "keeper")
    drops = (index.postings.join(repeated, "key").where("doc_id <> keeper")
             .groupBy("doc_id").agg(F.collect_list("key").alias("drop")))
    names = [c for c in docs.columns if not counts or c not in ("n_lines", "n_dropped")]
    columns = [f"c{i}" for i in range(len(names))]  # whatever the documents' columns are called, none clashes
    source = docs.select(*[F.col(f"`{c}`") for c in names]).toDF(*columns)
    place = names.index("text")
    text = f"coalesce({columns[place]}, '')"
    joined = (source.join(drops.hint("shuffle_hash"), source[columns[names.index("doc_id")]] == drops["doc_id"], "left")
              .select(*columns, "drop", F.expr(f"length({text}) - length(replace({text}, '\\n', '')) + 1L").alias("n_lines")))

    def without(text: str, keys: np.ndarray) -> tuple[str, int]:
        _, block = next(blocks(pa.array([text], pa.string())))
        start, end, _, own = _line_keys(block, min_chars)
        stay = ~np.isin(own, keys)
        data = block.data.tobytes()
        return (b"\n".join(data[a:b] for a, b in zip(start[stay], end[stay], strict=True)).decode(),
                int((~stay).sum()))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drop = batch.column(len(columns))
            texts, dropped = batch.column(place).to_pylist(), np.zeros(len(batch), np.int64)
            for row in np.flatnonzero(drop.is_valid().to_numpy(zero_copy_only=False)):
                texts[row], dropped[row] = without(texts[row], drop[row].values.to_numpy())
            arrays = [batch.column(i) for i in range(len(columns))]
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, batch.column(len(columns) + 1), pa.array(dropped)],
                                             [*columns, "n_lines", "n_dropped"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields)
    cleaned = joined.mapInArrow(clean, f"{fields}, n_lines bigint, n_dropped bigint")
    return cleaned.toDF(*names, "n_lines", "n_dropped") if counts else cleaned.select(columns).toDF(*names)
