"""The exact nearest neighbours of many vectors, from an index ordered by impact.

Components become whole numbers, ``floor(scale * x)``, and a score is the inner product of two vectors.

Vectors and queries are dealt into blocks, and each block of queries meets each block of vectors in one
task; only the best ``k`` of each meeting go on. A task indexes its vectors by component: a segment
lists the vectors whose component has the same quantised value, its impact. For a query, each segment
has a highest possible contribution. Segments are processed from the greatest contribution down and added
up per vector. Once only segments without a positive one remain, a vector's sum bounds its score. The
exact scores of the most promising vectors give a threshold, and whatever lies below it is out for certain.
While many vectors remain possible, further segments lower the bounds; then the possible ones are scored exactly.
So every result is proven, and the number of processed segments only decides how many vectors need exact scores.

A vector that is null or holds a null or a component that is not finite takes no part, nor does a null id.
Vectors of different lengths are compared as if the shorter one ended in zeros. Rows that share an id are one
vector, the first of them by its components. Scores are exact below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 12
LEVEL = 8  # components within a segment differ by less
SEEDS = 32
FEW = 4  # one in so many vectors may be scored exactly


def whole_vectors(table: pa.Table, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ids and whole-number components of a table's valid rows, ordered by id, one row per id."""
    ids = table.column("vec_id").combine_chunks()
    lists = table.column("embedding").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.fill_null(lists.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    valid = lists.is_valid().to_numpy(zero_copy_only=False)
    valid[row[~np.isfinite(values)]] = False
    vectors = np.zeros((len(sizes), int(sizes.max(initial=0))))
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    ids, vectors = ids.to_numpy(zero_copy_only=False)[valid], np.floor(scale * vectors[valid])
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
    return ids[first], vectors[first]


class ImpactIndex:
    """Vectors by the quantised value of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        levels = np.floor(vectors.T / LEVEL)
        order = np.argsort(levels, axis=1, kind="stable")
        ordered = np.take_along_axis(levels, order, axis=1)
        new = np.ones(ordered.shape, bool)
        new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
        self.postings = order.ravel()
        self.start = np.append(np.flatnonzero(new), new.size)
        self.size = np.diff(self.start)
        self.component = self.start[:-1] // max(len(ids), 1)
        self.low = ordered[new] * LEVEL

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id, without ``own_id``."""
        weight = query[self.component]
        most = np.maximum(weight * self.low, weight * (self.low + LEVEL - 1))
        bounds = np.zeros(len(self.ids))
        here = np.searchsorted(self.ids, own_id)
        others = np.ones(len(self.ids), bool)
        others[here:here + 1] = self.ids[here:here + 1] != own_id
        left, next_most = np.ones(len(most), bool), 0.0
        while True:
            chosen = left & (most > next_most)
            edges = np.flatnonzero(np.diff(chosen, prepend=False, append=False)).reshape(-1, 2)
            if len(edges):
                listed = np.concatenate([self.postings[self.start[a]:self.start[b]] for a, b in edges])
                bounds += np.bincount(listed, np.repeat(most[chosen], self.size[chosen]), len(bounds))
            left &= ~chosen
            seeds = np.argpartition(bounds, -SEEDS)[-SEEDS:] if len(bounds) > SEEDS else np.arange(len(bounds))
            scores = np.sort((self.vectors[seeds] @ query)[others[seeds]])
            least = scores[-k] if len(scores) >= k else -np.inf
            possible = np.flatnonzero((bounds >= least) & others)
            if len(possible) <= len(bounds) // FEW + SEEDS or not left.any():
                break
            next_most = np.quantile(most[left], 0.7) if left.sum() > 8 else -np.inf
            if next_most == most[left].max():
                next_most = -np.inf
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible[best]], scores[best]


def nearest(vectors: DataFrame, is_query: str, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the highest scores for each row of ``vectors``
    (``vec_id, embedding``) that meets the SQL condition ``is_query``, ties to the smaller id."""
    rows = vectors.where("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    queries = rows.where(is_query)
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    n_blocks, n_parts = n_rows // BLOCK_VECTORS + 1, n_queries // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "embedding", F.expr(f"cast(pmod(xxhash64(vec_id), {n_own}) as int)").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def meet(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, whole = whole_vectors(own, scale)
        query_ids, wanted = whole_vectors(asked, scale)
        width = max(whole.shape[1], wanted.shape[1])
        whole, wanted = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (whole, wanted))
        found = []
        if len(ids):
            index = ImpactIndex(ids, whole)
            found = [(q, *index.search(q, vector, k)) for q, vector in zip(query_ids, wanted, strict=True)]
        return pa.table({"query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         "vec_id": pa.array(np.concatenate([f[1] for f in found] or [np.zeros(0)]).astype(np.int64)),
                         "score": pa.array(np.concatenate([f[2] for f in found] or [np.zeros(0)]).astype(np.int64))})

    best = (dealt(rows, "block", n_blocks, "part", n_parts).groupBy("block", "part")
            .cogroup(dealt(queries, "part", n_parts, "block", n_blocks).groupBy("block", "part"))
            .applyInArrow(meet, "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
