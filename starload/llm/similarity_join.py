"""Exact join of documents whose word n-gram sets have a high Jaccard similarity.

A document is the set of its distinct runs of ``SHINGLE`` words, here called
tokens. Candidates come from token-combination prefixes. All tokens have one
global order, rare ones first. Two sets that are similar enough leave out few of
each other's tokens, so their prefixes must share some: a document extends its
prefix until, whichever tokens it may leave out, one rare token or two frequent
tokens of one class remain. Rare tokens are indexed singly and frequent ones in
pairs of their class, so that very common passages don't bring unlike documents
together. The number of classes follows the set size by powers of two; a document
near a power also uses the classes of the size below, for its smaller partners.

No group is ever paired out. Equal sets are one node. Of each index key, every
node is first compared with one hub; the links found there join most of a group
of copies. Only nodes that share a key and are still in different components are
then compared, and size and position filters leave few of those. Any link that is not
compared lies within one component, so the components are exact. Before any text
moves, counts of tokens by cells rule out most pairs that are not similar.

Tokens are 64-bit hashes; sets are compared whole. Null, empty and blank texts
have no tokens and link with nothing. Rows that share an id and differ in text are
nodes of their own but take the same id; rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text_blocks import Block, blocks, mix, windows
from starload.operators.linking import link_components
from starload.operators.transforms import may_be_among
from starload.session import discard, stored

MOST_FREQUENT = 1 << 17
FLUSH_TOKENS = 1 << 21
# Cells of a set's sketch, and how many tokens each holds on average unless the limits forbid it.
FEWEST_CELLS, MOST_CELLS = 64, 4096
TOKENS_PER_CELL = 4
PARTNERS = 4096  # texts compared with one other in a task
_U = np.uint64


def token_sets(block: Block, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all texts of a block, ordered by text and distinct within it, and
    where each text's begin. Texts shorter than a run of words are one token."""
    start, end, text = block.words()
    words = block.hashes(start, end)
    keys, first = windows(words, text, shingle)
    of = text[first]
    n_words = np.bincount(text, minlength=block.n_texts)
    short = np.flatnonzero((n_words > 0) & (n_words < shingle))
    begins = np.searchsorted(text, short)
    whole = np.zeros(len(short), np.uint64)
    for k in range(shingle - 1):
        more = n_words[short] > k
        whole[more] = mix(whole[more] * _U(31) + words[begins[more] + k])
    keys, of = np.concatenate([keys, whole]), np.concatenate([of, short])
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    keys, of = keys[new], of[new]
    return keys, np.searchsorted(of, np.arange(block.n_texts + 1))


def _set_hashes(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One 64-bit hash per token set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + _U(7)))])
    return mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def _sketches(tokens: np.ndarray, begins: np.ndarray) -> pa.Array:
    """How many tokens of each set fall into each of its cells; null if some count needs more than a byte.

    Two sets share at most as many tokens as the smaller counts of all cells add up to. That says little
    when cells hold many tokens, so large sets have more cells: always a power of two, so that the cells of
    the larger of two sets can be added up to those of the smaller.
    """
    sizes = np.diff(begins)
    wanted = np.ceil(np.log2(np.maximum(sizes, 1) / TOKENS_PER_CELL)).astype(np.int64)
    cells = 1 << np.clip(wanted, FEWEST_CELLS.bit_length() - 1, MOST_CELLS.bit_length() - 1)
    starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(cells)])
    own = (tokens & np.repeat(cells - 1, sizes).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(np.repeat(starts[:-1], sizes) + own, minlength=starts[-1])
    data = counts.astype(np.uint8).tobytes()
    large = np.zeros(len(sizes), bool)
    large[np.searchsorted(starts, np.flatnonzero(counts > 255), "right") - 1] = True
    return pa.array([None if no else data[a:b] for a, b, no in
                     zip(starts.tolist(), starts[1:].tolist(), large.tolist(), strict=False)], pa.binary())


def _may_be_similar(a: pa.Array, b: pa.Array, percent: int) -> np.ndarray:
    """Whether the sets of each two sketches may share ``percent`` in a hundred of their tokens; true without a sketch."""
    may = np.ones(len(a), bool)
    cells = np.stack([pc.fill_null(pc.binary_length(x), 0).to_numpy(zero_copy_only=False) for x in (a, b)], axis=1)
    for pair in np.unique(cells[(cells > 0).all(axis=1)], axis=0):
        rows = np.flatnonzero((cells == pair).all(axis=1))
        fewest = int(pair.min())
        for some in np.array_split(rows, -(-len(rows) * int(pair.max()) // FLUSH_TOKENS)):
            x, y = (np.frombuffer(b"".join(side.take(pa.array(some)).to_pylist()), np.uint8)
                    .reshape(len(some), -1, fewest).sum(axis=1, dtype=np.int32) for side in (a, b))
            most = np.minimum(x, y).sum(axis=1)
            may[some] = 100 * most >= percent * (x.sum(axis=1) + y.sum(axis=1) - most)
    return may


def frequent_tokens(docs: DataFrame, shingle: int, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` of the tokens that most documents hold, sorted, with their counts.

    A task reports the tokens that it sees twice or more within some million; a token
    that is frequent overall is so in some tasks. The counts only order the tokens, so
    that a count may miss a few documents without any effect on the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= max(2, size // most)
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])],
                                              ["token", "n"])

        for batch in batches:
            for _, block in blocks(batch.column(0)):
                held.append(token_sets(block, shingle)[0])
                size += len(held[-1])
                if size >= FLUSH_TOKENS:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counts = stored(docs.select("text").mapInArrow(count, "token bigint, n bigint")
                    .groupBy("token").agg(F.sum("n").alias("n")), "token_counts")
    # The smallest power of two that leaves few enough tokens.
    powers = counts.groupBy(F.expr("cast(log2(n) as int) p")).count().collect()
    floor = next(p for p in range(65) if sum(r["count"] for r in powers if r["p"] >= p) <= most)
    found = counts.where(F.col("n") >= (1 << min(floor, 62))).toPandas()
    tokens = found["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["n"].to_numpy(np.int64)[order]


def _keys_of(tokens: np.ndarray, counts: np.ndarray, level: int, percent: int) -> tuple[np.ndarray, ...]:
    """Index keys of one set with the classes of ``level``: key, tokens known not to be
    shared when this key is the first one shared, and whether a partner of the same size
    or larger is sure to share such a key.

    ``tokens`` are in global order; ``counts`` is 0 for rare ones.
    """
    n = len(tokens)
    classes = 1 << max(level - 1, 0)
    common = counts > 0 if level >= 3 else np.zeros(n, bool)
    n_rare = n - int(common.sum())
    of_class = (tokens % _U(classes)).astype(np.int64)
    adds = np.ones(n, np.int64)  # tokens that may be left out before the prefix shares nothing
    frequent = np.flatnonzero(common)
    adds[frequent[np.unique(of_class[frequent], return_index=True)[1]]] = 0
    covered = np.cumsum(adds)
    loose = n - -(-percent * n // 100)
    tight = n - -(-2 * percent * n // (100 + percent))
    end = int(np.searchsorted(covered, loose + 1)) + 1
    sure = int(np.searchsorted(covered, tight + 1)) + 1
    single = np.arange(min(end, n_rare))
    keys, places, last = [tokens[single]], [single], [single]
    paired = frequent[frequent < end]
    paired = paired[np.argsort(of_class[paired], kind="stable")]
    for step in range(1, len(paired)):
        a, b = paired[:-step], paired[step:]
        same = of_class[a] == of_class[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        keys.append(mix(mix(tokens[a] + _U(level)) ^ tokens[b]))
        places.append(np.full(len(a), n_rare))
        last.append(b)
    return np.concatenate(keys), np.concatenate(places), np.concatenate(last) < sure


def indexed_sets(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """For every document: ``doc_id, node`` (a hash of its set), ``size``, ``sketch`` and its index ``entries``.

    A task gives the entries of equal sets once, so that a large group of copies has few.
    """
    common, counts = frequent_tokens(docs, shingle)
    common, counts = np.append(common, _U(0xFFFFFFFFFFFFFFFF)), np.append(counts, 0)
    shared = docs.sparkSession.sparkContext.broadcast((common, counts))
    entry = pa.list_(pa.struct([("key", pa.int64()), ("place", pa.int32()), ("sure", pa.bool_())]))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        given: set[int] = set()
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                tokens, begins = token_sets(block, shingle)
                at = np.searchsorted(common, tokens)
                often = np.where(common[at] == tokens, counts[at], 0)
                sizes = np.diff(begins)
                nodes = _set_hashes(tokens, begins)
                keys, places, sure, ends = [], [], [], [0]
                n_entries = 0
                for a, b, node in zip(begins, begins[1:], nodes.tolist(), strict=False):
                    if a < b and node not in given:
                        given.add(node)
                        order = np.lexsort((tokens[a:b], often[a:b]))
                        own, own_counts = tokens[a:b][order], often[a:b][order]
                        n = int(b - a)
                        level = n.bit_length() - 1
                        least = -(-percent * n // 100)
                        # Without frequent tokens in the prefix, all classes give the same entries.
                        below = least < 1 << level and np.count_nonzero(own_counts == 0) <= n - least
                        for k in range(level - below, level + 1):
                            found = _keys_of(own, own_counts, k, percent)
                            n_entries += len(found[0])
                            for held, new in zip((keys, places, sure), found, strict=True):
                                held.append(new)
                    ends.append(n_entries)
                flat = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(keys or [np.zeros(0, np.uint64)]).view(np.int64)),
                     pa.array(np.concatenate(places or [np.zeros(0)]).astype(np.int32)),
                     pa.array(np.concatenate(sure or [np.zeros(0, bool)]))], ["key", "place", "sure"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, block.n_texts), pa.array(nodes), pa.array(sizes),
                     _sketches(tokens, begins), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat).cast(entry)],
                    ["doc_id", "node", "size", "sketch", "entries"])

    return (docs.where("doc_id is not null").selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(index, "doc_id bigint, node bigint, size bigint, sketch binary, "
                               "entries array<struct<key:bigint,place:int,sure:boolean>>"))


def _similar(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets are similar enough.

    Pairs whose sketches rule it out go first. One text stands for each node. All texts that are compared with one ``b`` meet its text in a task, or in
    several if they are many; sets are built there, since texts are smaller to move than hashes.
    """
    one_each = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_may_be_similar(batch.column(2), batch.column(3), percent))).select(["a", "b"])

    sketched = pairs
    for side in ("a", "b"):
        sketched = sketched.join(one_each.select(F.col("node").alias(side), F.col("sketch").alias(f"of_{side}")), side)
    pairs = stored(sketched.select("a", "b", "of_a", "of_b").mapInArrow(possible, "a bigint, b bigint"), "candidate_pairs")
    parts = pairs.groupBy("b").agg(F.expr(f"1 + count(*) div {PARTNERS}").alias("parts"))
    asked = pairs.join(parts, "b").select("a", "b", F.expr("pmod(a, parts)").alias("part"))
    wanted = (asked.select("b", "part", "a", F.col("a").alias("node"))
              .unionByName(asked.select("b", "part", F.lit(None).cast("bigint").alias("a"), F.col("b").alias("node")).distinct()))
    wanted = stored(wanted.join(one_each.drop("sketch"), "node"), "compared_documents")
    # Most texts are compared with none, so they stay where they are.
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = (texts.where(may_be_among(wanted.select("doc_id").distinct(), "doc_id")).join(wanted, "doc_id")
            .select("b", "part", "a", "node", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.uint64)
        for batch in batches:
            b, a, wanted = (batch.column(i).to_pylist() for i in (0, 2, 3))
            links = []
            for row, block in blocks(batch.column(4)):
                tokens, begins = token_sets(block, shingle)
                for i, node in enumerate(_set_hashes(tokens, begins).tolist(), row):
                    if node != wanted[i]:
                        continue  # another text under the same id
                    own = tokens[begins[i - row]:begins[i - row + 1]]
                    if a[i] is None:
                        held = own
                        continue
                    at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                    same = int(np.count_nonzero(held[at] == own))
                    if 100 * same >= percent * (len(own) + len(held) - same):
                        links.append((a[i], b[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return stored(rows.repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())
                  .mapInArrow(compare, "a bigint, b bigint"), "similar_pairs")


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``(doc_id, node, size, component)`` for every document with an id."""
    indexed = stored(indexed_sets(docs, shingle, percent), "indexed_sets")
    nodes = stored(indexed.select("doc_id", "node", "size", "sketch"), "nodes")
    # Most keys belong to one node. Only the others' entries are worth moving.
    several = stored(indexed.select("node", F.explode("entries.key").alias("key"))
                     .groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .where("low < high").select("key"), "several_nodes")
    entries = stored(indexed.select("node", "size", F.inline("entries")).where(may_be_among(several, "key"))
                     .join(several, "key")
                     .groupBy("key", "node", "size", "place").agg(F.max("sure").alias("sure")), "index_entries")
    discard(indexed)
    discard(several)

    def fits(a: str, b: str) -> str:
        """Whether two entries of one key can belong to similar sets."""
        smaller = f"if({a}size <= {b}size, {a}sure, {b}sure) or ({a}size = {b}size and ({a}sure or {b}sure))"
        least = f"{percent} * ({a}size + {b}size) <= {100 + percent} * least({a}size - {a}place, {b}size - {b}place)"
        return (f"({smaller}) and 100 * least({a}size, {b}size) >= {percent} * greatest({a}size, {b}size)"
                f" and {least}")

    hubs = entries.groupBy("key").agg(F.min(F.struct("place", "size", "node", "sure")).alias("hub"))
    with_hub = (entries.join(hubs, "key").where("node <> hub.node").where(fits("", "hub."))
                .select(F.col("node").alias("a"), F.col("hub.node").alias("b")).distinct())
    found = _similar(docs, nodes, with_hub, shingle, percent)
    labels = link_components(found)
    # Entries of one key that agree in component, size and place stand for each other.
    labelled = entries.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    labelled = stored(labelled.join(mixed, "key", "left_semi"), "open_keys")
    discard(entries)
    profile = ["key", "component", "size", "place", "sure"]
    profiles = labelled.select(profile).distinct()
    x, y = profiles.alias("x"), profiles.alias("y")
    open_pairs = (x.join(y, F.expr("x.key = y.key and x.component < y.component and " + fits("x.", "y.")))
                  .select(F.struct(*[f"x.{c}" for c in profile]).alias("x"), F.struct(*[f"y.{c}" for c in profile]).alias("y")))
    member = labelled.select("node", F.struct(*profile).alias("profile"))
    rest = (open_pairs.join(member.select(F.col("node").alias("a"), F.col("profile").alias("x")), "x")
            .join(member.select(F.col("node").alias("b"), F.col("profile").alias("y")), "y")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = link_components(found.unionByName(_similar(docs, nodes, rest, shingle, percent)))
    return (nodes.join(labels, "node", "left")
            .select("doc_id", "node", "size", F.coalesce("component", "node").alias("component")))


def similarity_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document with an id.

    Documents link when their sets share at least ``percent`` in a hundred of the tokens
    that either has; ``component_id`` is the smallest id that links lead to.
    """
    grouped = _grouped(docs, shingle, percent)
    # Sets without tokens are equal but link with nothing. Written first, the smallest ids have a
    # shuffle of their own or are broadcast, so that the join can split a component with very many rows.
    smallest = stored(grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")),
                      "component_ids")
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.expr("if(size = 0, doc_id, component_id)").alias("component_id")))


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one of each component: of its smallest id, one row stays.

    Rows without tokens or without an id all stay. An id usually stands for one row, or all its rows
    stay or go; only of the other ids are rows told apart by their token sets.
    """
    grouped = stored(_grouped(docs, shingle, percent), "grouped_documents")
    first = stored(grouped.where("size > 0").groupBy("component")
                   .agg(F.min(F.struct("doc_id", "node")).alias("first")).select("first.*"), "first_documents")
    # An id's rows that may stay: those without tokens, and one for each component that it is the first of.
    firsts = first.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_first"))
    ids = (grouped.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("size") == 0).alias("n_blank"))
           .join(firsts, "doc_id", "left").withColumn("n_kept", F.expr("n_blank + coalesce(n_first, 0)")))
    touched = stored(ids.where("n_kept < n").select("doc_id", "n_kept"), "ids_with_copies")
    whole = docs.join(touched.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    partly = touched.where("n_kept > 0").select("doc_id")
    if not partly.limit(1).count():
        return whole

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                tokens, begins = token_sets(block, shingle)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, block.n_texts), pa.array(_set_hashes(tokens, begins)),
                     pa.array(np.diff(begins))], ["row", "node", "size"])

    rows = docs.join(partly, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), "text")
    row_type = rows.schema["row"].dataType.simpleString()
    told = (rows.mapInArrow(nodes, f"row {row_type}, node bigint, size bigint")
            .withColumn("doc_id", F.col("row.doc_id").cast("bigint")))
    order = Window.partitionBy("doc_id", "node").orderBy("row.text")
    one_each = (told.where("size > 0").join(first, ["doc_id", "node"], "left_semi")
                .withColumn("place", F.row_number().over(order)).where("place = 1"))
    return whole.unionByName(one_each.select("row.*")).unionByName(told.where("size = 0").select("row.*"))
