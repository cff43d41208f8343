"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns; its members are the conversations that start with it. Packing a
shared opening once instead of per member saves its tokens, counted in words.

Turns get whole-number ids from a dictionary, so that a conversation is a short list of numbers. Equal conversations
become one sequence with a count. The sequences are dealt into shards by range, so each subtree lies in one
shard or spans neighbours. A shard builds a ternary search tree: each node leads to its next turns through a
binary search tree of their ids, balanced because the sorted sequences are inserted median first. A pass from
the last created node to the first, children before parents, adds up members, leaves and savings.

Only openings shared by the last sequence of a shard and the first of the next are split over shards. Each shard
knows the length of these, counts what belongs to it alone, and leaves what an earlier shard counts. The parts then
add up to the whole node, in one grouped sum over these few boundary nodes.

Turns are ordered by ``turn``, null first, then by role and text. A null role or text is empty, and repeated rows are
turns of their own. Rows without ``conv_id`` are left out. A conversation must fit in memory as numbers; the ids
of the members that end at one node are read as a stream, however many they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import stored

SHARD_TURNS = 1 << 18
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256(b"").hexdigest()
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, key binary, parent_key binary")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns, words``: each conversation's turn ids in order, and the number of words of each turn."""
    rows = (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                    *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))))
    # 128 bits stand for a turn until it has its id, so texts never move.
    keyed = rows.withColumn("key", F.struct(*(F.xxhash64(F.lit(i), "role", "text").alias(f"h{i}") for i in (1, 2))))
    turns = keyed.select("conv_id", "turn", "key", F.regexp_count("text", F.lit(WORD)).alias("words"), F.lit(0).alias("place"))
    ties = stored(turns.groupBy("conv_id", "turn").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                  .where("low <> high").select(F.col("conv_id").alias("c"), F.col("turn").alias("t")), "tied_turns")
    if not ties.isEmpty():  # only these need their texts compared
        tied = (keyed.join(ties, F.expr("conv_id = c and turn <=> t"), "left_semi")
                .withColumn("rank", F.rank().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text")))
                .select(F.col("conv_id").alias("c"), F.col("turn").alias("t"), F.col("key").alias("k"), "rank").distinct())
        turns = (turns.drop("place").join(tied, F.expr("conv_id = c and turn <=> t and key = k"), "left")
                 .select("conv_id", "turn", "key", "words", F.coalesce("rank", F.lit(0)).alias("place")))
    dictionary = stored(turns.groupBy("key").agg(F.first("words").alias("words"))
                        .withColumn("id", F.monotonically_increasing_id()), "turn_ids")
    return (turns.drop("words").join(dictionary, "key").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "place", "id", "words"))).alias("held"))
            .select("conv_id", F.col("held.id").alias("turns"), F.col("held.words").alias("words")))


def _distinct(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: its smallest ``conv_id``, number of members and the digest of their ids."""
    keys = [F.xxhash64(F.lit(i), "turns").alias(f"h{i}") for i in (1, 2)]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first, n, hashed = None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            h1, h2, ids = (c.to_pylist() for c in batch.columns)
            start = 0
            while start < len(ids):
                key, stop = (h1[start], h2[start]), start + 1
                while stop < len(ids) and h1[stop] == key[0] and h2[stop] == key[1]:
                    stop += 1
                text = ",".join(map(str, ids[start:stop])).encode()
                if key == current:
                    hashed.update(b"," + text)
                else:
                    if current is not None:
                        done.append((first, n, hashed.hexdigest()))
                    current, first, n, hashed = key, ids[start], 0, hashlib.sha256(text)
                n, start = n + stop - start, stop
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["conv_id", "n", "ends"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (first, n, hashed.hexdigest())], ["conv_id", "n", "ends"])

    ends = (sequences.select(*keys, "conv_id").repartition("h1", "h2").sortWithinPartitions("h1", "h2", "conv_id")
            .mapInArrow(digest, "conv_id bigint, n bigint, ends string"))
    return sequences.join(ends, "conv_id")


class TernaryTree:
    """Sequences in a ternary search tree. Node 0 is the empty sequence; 0 also means that a link leads nowhere."""

    def __init__(self) -> None:
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.lower, self.higher, self.next = [0], [0], [0]
        self.n, self.first, self.ends = [0], [None], [NOBODY]

    def _add(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.words, words), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.lower, 0), (self.higher, 0), (self.next, 0),
                              (self.n, 0), (self.first, None), (self.ends, NOBODY)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int], conv_id: int, n: int, ends: str) -> list[int]:
        """Add a sequence with ``n`` members, the smallest being ``conv_id``; returns its nodes from the root."""
        path = [0]
        for turn, count in zip(turns, words, strict=True):
            links, at = self.next, path[-1]
            while links[at] and self.turn[links[at]] != turn:
                at = links[at]
                links = self.lower if turn < self.turn[at] else self.higher
            if not links[at]:
                links[at] = self._add(turn, count, path[-1])
            path.append(links[at])
        self.n[path[-1]], self.first[path[-1]], self.ends[path[-1]] = n, conv_id, ends
        return path


def shard_nodes(rows: list[dict]) -> list[dict]:
    """The nodes of one shard. ``shared_before`` and ``shared_after`` are the numbers of turns that its first and
    last sequence share with the neighbouring shard, -1 without one.

    Nodes within these are only this shard's part of them and have a ``key``; a node below one has a ``parent_key``.
    """
    rows = sorted(rows, key=lambda r: r["turns"])
    tree, paths = TernaryTree(), {}
    ranges = [(0, len(rows))]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            r = rows[middle]
            path = tree.insert(r["turns"], r["words"], r["conv_id"], r["n"], r["ends"])
            if middle in (0, len(rows) - 1):
                paths[middle] = path
            ranges += [(low, middle), (middle + 1, high)]
    before, after = rows[0]["shared_before"], rows[0]["shared_after"]
    counted_before = set(paths[0][:before + 1])
    goes_on = paths[len(rows) - 1][after] if after >= 0 else None  # has further turns in the next shard, if none here
    keys = {}
    for shared, place in ((before, 0), (after, len(rows) - 1)):
        hashed = hashlib.blake2b(digest_size=16)
        for node in paths[place][:shared + 1]:
            hashed.update(tree.turn[node].to_bytes(8, "little", signed=True))
            keys[node] = hashed.digest()
    size = len(tree.turn)
    children, below, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        parent, own = tree.parent[node], node not in counted_before
        leaves[node] += not below[node] and node != goes_on
        saved[node] += (tree.n[node] - own) * tree.words[node]
        if node:
            below[parent] += 1
            children[parent] += own
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            tree.n[parent] += tree.n[node]
            if tree.first[parent] is None or tree.first[node] < tree.first[parent]:
                tree.first[parent] = tree.first[node]
    return [{"conv_id": tree.first[i], "depth": tree.depth[i],
             "parent_conv_id": tree.first[p] if i and p not in keys else None, "n_convs": tree.n[i],
             "n_children": children[i], "n_leaves": leaves[i], "saved_tokens": saved[i], "ends_sha256": tree.ends[i],
             "key": keys.get(i), "parent_key": keys.get(p)} for i, p in enumerate(tree.parent)]


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """All nodes of the trie of ``sequences`` (``conv_id, turns, words``, one row per conversation).

    ``conv_id`` is a node's smallest member and ``parent_conv_id`` its parent's; ``n_leaves`` and ``saved_tokens``
    cover the node and all below it. ``ends_sha256`` is the digest of the members that end here.
    """
    sequences = stored(sequences.select("conv_id", "turns", "words"), "conversations")
    distinct = stored(_distinct(sequences), "distinct_conversations")
    n_shards = (distinct.agg(F.sum(F.size("turns"))).first()[0] or 0) // SHARD_TURNS + 1
    shards = stored(distinct.repartitionByRange(n_shards, "turns").withColumn("shard", F.spark_partition_id()), "trie_shards")
    # One row per shard: how far its ends agree with those of its neighbours.
    by_shard = Window.orderBy("shard")
    ends = (shards.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
            .select("shard", "low", "high", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after")))

    def shared(a: str, b: str) -> str:
        return (f"coalesce(array_position(transform(sequence(0, least(size({a}), size({b}))), "
                f"i -> not (get({a}, i) <=> get({b}, i))), true) - 1, -1)")

    ends = ends.selectExpr("shard", f"if(before is null, -1, {shared('low', 'before')}) shared_before",
                           f"if(after is null, -1, {shared('high', 'after')}) shared_after")

    def build(rows: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(shard_nodes(rows.to_pylist()), pa.schema(
            [(f.split()[0], {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]])
             for f in NODES.split(", ")]))

    nodes = stored(shards.join(ends, "shard").groupBy("shard").applyInArrow(build, NODES), "trie_nodes")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    merged = stored(nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *(F.sum(c).alias(c) for c in sums),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NOBODY, F.col("ends_sha256"))), F.lit(NOBODY)).alias("ends_sha256"),
        F.first("parent_key").alias("parent_key")), "boundary_nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    inner = nodes.where("key is null")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_key is not null").drop("key", "parent_conv_id").unionByName(merged.drop("key"))
    return (inner.where("parent_key is null").select(columns)
            .unionByName(below.join(parents, "parent_key", "left").select(columns)))
