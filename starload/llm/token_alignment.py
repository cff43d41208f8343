"""Align the tokens of two tokenizers over a corpus and score each aligned pair of ids.

A byte-level BPE tokenizer A and a piece tokenizer B cut the same bytes. Where tokens of both end
together, a group of tokens ends, and its last two tokens are linked. How often two ids are linked in
the whole corpus tells how well they translate into each other.

The links are kept as an inverted index. Documents are taken in blocks; for every pair of ids a block
has a bitmap of the documents that link it, as positions while they are few. Further bitmaps, one
per binary digit, hold how many more links than one a document has. A block's documents are its own,
so the bitmaps of all blocks side by side are their union, and the numbers of set bits add up: those of
the first bitmaps to documents, those of all, times their digit's weight, to links. The same
bitmaps then carry each pair's count back to its documents.

Pairs are dealt out by their id of B, so that the task that knows a pair's count also knows the best
partner of its B id. Only packed blocks move, never a row per link. Bitmaps are read one by one and added up,
so memory follows the number of different pairs, which the vocabularies bound, and a block's size.

A text that is null or empty, or that a tokenizer doesn't give back byte by byte, has no tokens. Every
row is a document of its own, also if ids repeat or are null.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.byte_bpe import ByteBpe, byte_bpe
from starload.session import stored

SHARDS = 16
BLOCK_LINKS = 1 << 22
BLOCK_DOCUMENTS = 1 << 16
CHUNK_CHARACTERS = 1 << 20
BLOCKS_PER_TASK = 256
DENSE = 16  # pairs in more than one of so many documents have a bitmap, others a list of positions

DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string"
INDEXED = f"block bigint, place int, {DOCUMENT}, shard int, digit int, n_documents int, pairs binary, sizes binary, " \
          "positions binary, bitmaps binary"


@dataclass(frozen=True)
class Alignment:
    """``documents``: one row per document with its numbers of tokens, groups and links and the scores of its
    links. ``pairs``: ``a, b, documents, links, best`` for each pair of ids that is linked anywhere."""
    documents: DataFrame
    pairs: DataFrame


class TokenizerPair:
    """Both tokenizers with what each token is in bytes and in digits."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a: ByteBpe = byte_bpe(byte_file, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.n_a, self.n_b = max(self.a.token_bytes) + 1, self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.n_b)))]
        self.a_bytes = [self.a.token_bytes.get(i, b"") for i in range(self.n_a)]
        self.a_length, self.b_length = (np.array([len(b) for b in table]) for table in (self.a_bytes, self.b_bytes))
        # Token i of A followed by "," is entry 2 * i, before the end of its side 2 * i + 1; then those of B.
        self.written = np.array([f"{i}{end}" for n, ends in ((self.n_a, ",|"), (self.n_b, ",;"))
                                 for i in range(n) for end in ends], "S")

    def tokens(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of every text; both lists are empty if one of them doesn't spell the text."""
        found = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            whole = " " + text
            a = self.a.encode(whole) if text else []
            same = all(b"".join(map(table.__getitem__, ids)) == whole.encode()
                       for table, ids in ((self.b_bytes, b), (self.a_bytes, a)))
            found.append((a, b) if text and same else ([], []))
        return found


@functools.lru_cache(maxsize=1)
def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    """Both tokenizers, loaded once per process."""
    return TokenizerPair(byte_file, piece_file)


def link_tokens(pair: TokenizerPair, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int, str]]]:
    """The links of all texts as ``b * n_a + a``, the text of each, and per text the numbers of tokens
    and groups and the digest of its groups."""
    tokens = pair.tokens(texts)
    n_a, n_b = (np.array([len(t[i]) for t in tokens], np.int64) for i in (0, 1))
    a, b = (np.fromiter(chain.from_iterable(t[i] for t in tokens), np.int64, int(n.sum())) for i, n in ((0, n_a), (1, n_b)))
    a_end, b_end = np.cumsum(pair.a_length[a]), np.cumsum(pair.b_length[b])
    ends = np.zeros((2, int(a_end[-1]) + 1 if len(a) else 1), bool)
    ends[0, a_end], ends[1, b_end] = True, True
    a_last, b_last = ends[1, a_end], ends[0, b_end]
    last_a, last_b = np.flatnonzero(a_last), np.flatnonzero(b_last)
    # Written in order, each group's tokens of A come before its tokens of B.
    before_b, before_a = np.append(0, last_b + 1), last_a + 1
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + before_b[np.cumsum(a_last) - a_last]] = 2 * a + a_last
    written[np.arange(len(b)) + before_a[np.cumsum(b_last) - b_last]] = 2 * (pair.n_a + b) + b_last
    a_stop, stop = np.cumsum(n_a), np.cumsum(n_a + n_b)
    groups = np.diff(np.searchsorted(last_a, np.append(0, a_stop)))
    rows = []
    for i in range(len(texts)):
        text = pair.written[written[stop[i] - n_a[i] - n_b[i]:stop[i]]].tobytes().translate(None, b"\0")
        rows.append((int(n_a[i]), int(n_b[i]), int(groups[i]), hashlib.sha256(text[:-1]).hexdigest() if text else ""))
    return b[last_b] * pair.n_a + a[last_a], np.repeat(np.arange(len(texts)), groups), rows


def bitmap_rows(links: np.ndarray, places: np.ndarray, n_documents: int, n_a: int) -> Iterator[dict]:
    """The index of a block: per shard and binary digit its pairs, their numbers of documents and their bitmaps.

    Digit 0 has every document that links the pair, digit k those whose further links have bit k - 1.
    """
    key, times = np.unique(links * BLOCK_DOCUMENTS + places, return_counts=True)
    pair, place = key // BLOCK_DOCUMENTS, key % BLOCK_DOCUMENTS
    shard = pair // n_a % SHARDS
    for digit in range(int(times.max(initial=1) - 1).bit_length() + 1):
        chosen = np.ones(len(pair), bool) if digit == 0 else (times - 1 >> digit - 1) & 1 == 1
        for s in range(SHARDS):
            own = chosen & (shard == s)
            if not own.any():
                continue
            pairs, of, sizes = np.unique(pair[own], return_inverse=True, return_counts=True)
            dense = sizes * DENSE > n_documents
            bits = np.zeros((int(dense.sum()), n_documents), bool)
            in_bits = dense[of]
            bits[(np.cumsum(dense) - 1)[of[in_bits]], place[own][in_bits]] = True
            yield {"shard": s, "digit": digit, "n_documents": n_documents, "pairs": pairs.astype("<i8").tobytes(),
                   "sizes": sizes.astype("<i4").tobytes(), "positions": place[own][~in_bits].astype("<u2").tobytes(),
                   "bitmaps": np.packbits(bits, axis=1).tobytes()}


def linked_places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """For every set bit of an index row, the pair's number in the row and the document's place."""
    sizes, n = np.frombuffer(row["sizes"], "<i4"), row["n_documents"]
    dense = sizes * DENSE > n
    packed = np.frombuffer(row["bitmaps"], np.uint8).reshape(int(dense.sum()), -1 if dense.any() else 0)
    in_bits, place = np.nonzero(np.unpackbits(packed, axis=1, count=n)) if dense.any() else (np.zeros(0, int),) * 2
    listed = np.repeat(np.flatnonzero(~dense), sizes[~dense])
    return (np.concatenate([listed, np.flatnonzero(dense)[in_bits]]),
            np.concatenate([np.frombuffer(row["positions"], "<u2").astype(np.int64), place]))


def _index(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Rows of documents, and rows of the index of their blocks, which leave the documents' columns null."""
    schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()),
                        ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                        ("shard", pa.int32()), ("digit", pa.int32()), ("n_documents", pa.int32()),
                        *((name, pa.binary()) for name in ("pairs", "sizes", "positions", "bitmaps"))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_file, piece_file)
        block, links, places, n_links, n_documents = TaskContext.get().partitionId() << 32, [], [], 0, 0

        def finish() -> Iterator[pa.RecordBatch]:
            for row in bitmap_rows(np.concatenate(links), np.concatenate(places), n_documents, pair.n_a):
                yield pa.RecordBatch.from_pylist([{"block": block, **row}], schema)

        for batch in batches:
            start = 0
            while start < batch.num_rows:
                stop, size, texts = start, 0, []
                room = BLOCK_DOCUMENTS - n_documents
                while stop < batch.num_rows and size < CHUNK_CHARACTERS and len(texts) < room:
                    texts.append(batch.column(1)[stop].as_py() or "")
                    size, stop = size + len(texts[-1]), stop + 1
                found, of, rows = link_tokens(pair, texts)
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, "place": n_documents + i, "doc_id": batch.column(0)[start + i].as_py(), "n_a": r[0],
                      "n_b": r[1], "n_groups": r[2], "groups_sha256": r[3]} for i, r in enumerate(rows)], schema)
                links.append(found)
                places.append(of + n_documents)
                n_links, n_documents, start = n_links + len(found), n_documents + len(texts), stop
                if n_links >= BLOCK_LINKS or n_documents == BLOCK_DOCUMENTS:
                    yield from finish()
                    block, links, places, n_links, n_documents = block + 1, [], [], 0, 0
        if links:
            yield from finish()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(index, INDEXED)


class PairSums:
    """Sums per pair, added up as they come: ``pairs`` and a column for documents and for links."""

    def __init__(self) -> None:
        self.pairs, self.sums = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_new = 0

    def add(self, pairs: np.ndarray, sums: np.ndarray) -> None:
        self._new.append((pairs, sums))
        self._n_new += len(pairs)
        if self._n_new > max(len(self.pairs), 1 << 20):
            self.settle()

    def settle(self) -> None:
        """Merge what was added into the sorted pairs."""
        pairs = np.concatenate([self.pairs, *(p for p, _ in self._new)])
        sums = np.concatenate([self.sums, *(s for _, s in self._new)])
        order = np.argsort(pairs, kind="stable")
        first = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        self.pairs = pairs[order][first]
        self.sums = np.add.reduceat(sums[order], first) if len(first) else sums
        self._new, self._n_new = [], 0


def _summed(rows: DataFrame) -> DataFrame:
    """``shard, pairs, sums`` of each task's index rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, PairSums] = {}
        for batch in batches:
            for shard, digit, pairs, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n = np.frombuffer(sizes, "<i4").astype(np.int64)
                held.setdefault(shard, PairSums()).add(
                    np.frombuffer(pairs, "<i8"), np.stack([n * (digit == 0), n << max(digit - 1, 0)], axis=1))
        for shard, sums in held.items():
            sums.settle()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "pairs": [sums.pairs.tobytes()],
                                              "sums": [sums.sums.tobytes()]})

    return rows.select("shard", "digit", "pairs", "sizes").mapInArrow(count, "shard int, pairs binary, sums binary")


def _totals(partial: DataFrame, n_a: int) -> DataFrame:
    """``shard, pairs, sums, best`` over all tasks; ``best`` marks the most linked pairs of each id of B."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = PairSums(), None
        for batch in batches:
            for shard, pairs, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.add(np.frombuffer(pairs, "<i8"), np.frombuffer(sums, "<i8").reshape(-1, 2))
        held.settle()
        b = held.pairs // n_a
        first = np.flatnonzero(np.diff(b, prepend=-1))
        most = np.repeat(np.maximum.reduceat(held.sums[:, 1], first), np.diff(np.append(first, len(b))))
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([shard], pa.int32()), "pairs": [held.pairs.tobytes()], "sums": [held.sums.tobytes()],
            "best": [(held.sums[:, 1] == most).tobytes()]})

    return partial.groupBy("shard").applyInArrow(total, "shard int, pairs binary, sums binary, best binary")


def _scores(index: DataFrame, totals: DataFrame) -> DataFrame:
    """``block, best, count_sum``: what the links of one shard add to each document of a block."""
    n_parts = index.agg(F.count_distinct("block")).first()[0] // BLOCKS_PER_TASK + 1
    empty = {name: F.lit(None).cast("binary") for name in ("positions", "bitmaps", "sizes")}
    known = (totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"))
             .select("shard", "part", F.lit(-1).cast("bigint").alias("block"), F.lit(0).alias("digit"),
                     F.lit(0).alias("n_documents"), "pairs", *(c.alias(n) for n, c in empty.items()), "sums", "best"))
    asked = index.select("shard", F.expr(f"cast(pmod(xxhash64(block), {n_parts}) as int)").alias("part"), "block", "digit",
                         "n_documents", "pairs", *empty, F.lit(None).cast("binary").alias("sums"),
                         F.lit(None).cast("binary").alias("best"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, added = None, None

        def finish() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "added": [added.tobytes()]})

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if row["block"] != block and added is not None:
                    yield finish()
                    added = None
                block = row["block"]
                if block == -1:  # the totals of a shard, before the blocks that ask for them
                    known = np.frombuffer(row["pairs"], "<i8")
                    links = np.frombuffer(row["sums"], "<i8").reshape(-1, 2)[:, 1]
                    best = np.frombuffer(row["best"], bool)
                    continue
                if added is None:
                    added = np.zeros((2, row["n_documents"]), np.int64)
                at = np.searchsorted(known, np.frombuffer(row["pairs"], "<i8"))
                pair, place = linked_places(row)
                weight = 1 << max(row["digit"] - 1, 0)
                for k, values in enumerate((best[at], links[at])):
                    found = np.bincount(place, weights=values[pair], minlength=row["n_documents"])
                    added[k] += weight * found.astype(np.int64)
        if added is not None:
            yield finish()

    return (known.unionByName(asked).repartition("shard", "part").sortWithinPartitions("shard", "part", "block")
            .mapInArrow(score, "block bigint, added binary"))


def align(docs: DataFrame, byte_file: str, piece_file: str) -> Alignment:
    """Align two tokenizers over all texts of ``docs``.

    ``byte_file`` is the ``.json`` file of a byte-level BPE tokenizer, ``piece_file`` a sentencepiece model that
    puts a space before the text. Of ``documents``, ``n_best`` counts a document's links that are the most
    frequent one of their B id in the corpus, ties included, and ``count_sum`` adds up the counts of its links.
    """
    n_a = tokenizer_pair(byte_file, piece_file).n_a
    rows = stored(_index(docs, byte_file, piece_file), "token_links")
    index = rows.where("shard is not null")
    totals = stored(_totals(_summed(index), n_a), "pair_totals")
    scores = _scores(index, totals)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, added = None, None
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            blocks = column["block"].to_numpy()
            edges = np.flatnonzero(np.diff(blocks, prepend=-1))
            for start, stop in zip(edges, np.append(edges[1:], len(blocks)), strict=True):
                if blocks[start] != block:
                    block, added = blocks[start], np.zeros((2, BLOCK_DOCUMENTS), np.int64)
                is_score = column["place"].slice(start, stop - start).is_null().to_numpy(zero_copy_only=False)
                n_scores = int(is_score.sum())  # these come first
                for i in range(start, start + n_scores):
                    part = np.frombuffer(column["added"][i].as_py(), "<i8").reshape(2, -1)
                    added[:, :part.shape[1]] += part
                own = {name: c.slice(start + n_scores, stop - start - n_scores) for name, c in column.items()}
                place = own["place"].to_numpy()
                # Exactly one token of each side ends where a group does.
                own |= {"n_links": own["n_groups"], "n_best": pa.array(added[0][place]), "count_sum": pa.array(added[1][place])}
                yield pa.RecordBatch.from_arrays([own[name] for name in names], names)

    documents = (rows.where("shard is null").select("block", "place", *[n for n in names if n in rows.columns])
                 .unionByName(scores, allowMissingColumns=True).repartition("block")
                 .sortWithinPartitions("block", F.col("place").asc_nulls_first())
                 .mapInArrow(finish, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                     "count_sum bigint, groups_sha256 string"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, sums, best in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                b, a = np.divmod(np.frombuffer(pairs, "<i8"), n_a)
                n_documents, links = np.frombuffer(sums, "<i8").reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a, b, n_documents, links, np.frombuffer(best, bool))],
                                                 ["a", "b", "documents", "links", "best"])

    return Alignment(documents, totals.select("pairs", "sums", "best").mapInArrow(
        unpack, "a bigint, b bigint, documents bigint, links bigint, best boolean"))
