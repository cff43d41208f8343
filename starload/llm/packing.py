"""Pack tokenised documents into fixed-length training sequences.

How well documents pack depends only on their lengths, and there are at most
``max_tokens`` different lengths. So Spark counts the pieces of each length,
the packing is planned on these few counts, and the pieces then take their
places by rank within their length. Nothing but the counts reaches the driver,
and the plan is as good for all documents at once as for a few.

The plan is made best-two-fit: fill a sequence greedily with the longest piece
that fits, then swap its shortest piece for two unpacked ones that fill the
widened gap more tightly. A filling is repeated while there are pieces for it,
so each step uses up a length and the number of fillings depends on
``max_tokens`` alone.

Every document ends with the separator id 0. Longer documents are cut into
full-length pieces, the first of which may be shorter. A null text counts as
an empty one. Each row is packed by itself, so repeated and null ids are kept. The strings of the
tokenizer's special tokens become these tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.byte_bpe import byte_bpe
from starload.session import stored

SEPARATOR = 0
PIECES_PER_BUCKET = 200_000


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and,
    if asked for, the token ids themselves."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_file)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                tokens = np.append(np.asarray(encoder.encode(text.as_py() or ""), "<u4"),
                                   np.uint32(SEPARATOR)).astype("<u4")
                edges = [0, *range((len(tokens) - 1) % max_tokens + 1, len(tokens) + 1, max_tokens)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(tokens[a:b].tobytes()))
                    if with_ids:
                        ids.append(tokens[a:b].astype(np.int32))
            arrays = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                      *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)


def plan_fillings(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Fill sequences of ``len(counts) - 1`` tokens from ``counts[n]`` pieces of length n.

    Returns ``(how many sequences, lengths of the pieces in each)`` per filling.
    """
    room = len(counts) - 1
    lengths = np.arange(room + 1)
    left = counts.astype(np.int64).copy()
    left[0] = 0
    fillings = []
    while left.any():
        free, gap, held = left.copy(), room, []
        while gap and (fits := np.flatnonzero(free[:gap + 1])).size:
            longest = int(fits[-1])
            n = int(min(free[longest], gap // longest))
            held += [longest] * n
            free[longest] -= n
            gap -= n * longest
        if gap and len(held) > 1:
            wide = gap + held[-1]
            # For each first piece, the longest second one that is no longer and still fits.
            longest_to = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = np.flatnonzero(free[:wide + 1])
            most = np.minimum(wide - first, np.where(free[first] > 1, first, first - 1))
            second = longest_to[most]
            total = np.where(second > 0, first + second, 0)
            if len(first) and total.max() > held[-1]:
                best = int(total.argmax())
                held[-1:] = [int(first[best]), int(second[best])]
        used = np.bincount(held, minlength=room + 1)
        times = int((left[used > 0] // used[used > 0]).min())
        left -= times * used
        fillings.append((times, sorted(held, reverse=True)))
    return fillings


def _places(fillings: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows ``length, first rank, first sequence, offset, pieces per sequence``, ordered by the first two."""
    rows, taken, sequence = [], {}, 0
    for times, held in fillings:
        offset = 0
        for length in dict.fromkeys(held):
            n = held.count(length)
            rows.append((length, taken.get(length, 0), sequence, offset, n))
            taken[length] = taken.get(length, 0) + times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and ``offset``, their place."""
    pieces = stored(token_pieces(docs, tokenizer_file, max_tokens, with_ids), "token_pieces")
    buckets = max(32, pieces.count() // PIECES_PER_BUCKET)
    pieces = pieces.withColumn("_bucket", F.expr(f"pmod(xxhash64(doc_id, start, ids_crc32), {buckets})"))
    # A length may hold most of the pieces, so ranks are dealt out by bucket.
    sizes = stored(pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "piece_counts")
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = sizes.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = (pieces.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")))
        .join(before.drop("_n"), ["length", "_bucket"])
        .withColumn("_rank", F.col("_rank") - 1 + F.coalesce("_before", F.lit(0)))
        .select(*[c for c in pieces.columns if c != "_bucket"], "_rank"))
    places = _places(plan_fillings(counts))
    top = int(counts.max()) + 1  # orders (length, rank) pairs as single numbers
    keys = places[:, 0] * top + places[:, 1]
    names = ranked.columns[:-1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy()
            rank = batch.column(len(names)).to_numpy()
            _, first, sequence, offset, n = places[np.searchsorted(keys, length * top + rank, "right") - 1].T
            nth = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence + nth // np.maximum(n, 1)),
                 pa.array(offset + nth % np.maximum(n, 1) * length)], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema.fields[:-1])
    return ranked.mapInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of a packing that was made ``with_ids``: ``sequence_id, doc_ids, ids``."""
    held = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(held.alias("held"))
            .selectExpr("sequence_id", "held.doc_id as doc_ids", "flatten(held.ids) as ids"))
