"""Score texts with a bigram model smoothed by deleted interpolation.

The chance of a word is a mixture of its maximum-likelihood estimate after the
word before it and its estimate regardless of context. The mixture weight
depends on how often the context occurs: contexts fall into buckets by powers of
two, and each bucket's weight is learned by expectation-maximisation on counts
from which the text at hand was deleted, so that every training text serves as
held-out text for the others.

Counts of all words and word pairs of the training texts are exact and stay in tables.
The most frequent words, at most ``LISTED`` of them, are numbered and known to every
task. This list only saves work: pairs of two very frequent words are summed within
the tasks, so that no word pair is hot when the others are shuffled to their counts, and
their scores fit in a table of fixed size. Which words are listed has no effect on scores.

Word pairs travel in blocks: a task sorts the pairs of many texts at once and sends one
row of packed numbers to each part of the pair space, where numpy adds up the counts.
The number of parts grows with the texts, so that a part always fits in one task.

Null and empty texts are the end token alone. Each row is a text of its own, but
rows that share an id are scored as one text; rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.text_blocks import Block, blocks, mix
from starload.session import stored

NUMBER_BITS = 17
LISTED = (1 << NUMBER_BITS) - 2
HEAD_BITS = 10
FLUSH_WORDS = 1 << 20
PART_BYTES = 1 << 22  # of text for each part of the pair space
RATIO_BINS = 240  # of the binary logarithm of pair estimate / word estimate, in steps of 1/4
LOW = (1 << NUMBER_BITS) - 1
WORD = np.uint64(1 << 63)  # set in all word hashes, which as signed numbers are negative
PACKED = ["runs", "ids", "times", "texts", "seen", "context", "word", "unlisted", "cell", "block"]
RARE = ["ids", "times", "seen", "word", "other"]
END = -1  # stands for the end of a text among word hashes


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and the text of each, in order."""
    start, end, text = block.words()
    n_tokens = np.bincount(text, minlength=block.n_texts) + 1
    hashes = np.full(len(text) + block.n_texts, END, np.int64)
    hashes[np.arange(len(text)) + text] = np.minimum((block.hashes(start, end) | WORD).view(np.int64), END - 1)
    return hashes, np.repeat(np.arange(block.n_texts), n_tokens)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; each task sums its own words first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(held: list[np.ndarray]) -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

        held, size = [], 0
        for batch in batches:
            for _, block in blocks(batch.column(0)):
                held.append(_tokens(block)[0])
                size += len(held[-1])
                if size >= FLUSH_WORDS:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    return (docs.select("text").mapInArrow(count, "word bigint, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Vocabulary:
    """The frequent words, numbered from 2 in falling order of count, and the totals of all words.

    Number 0 stands for any other word; number 1 is the context at the start of a text.
    """

    def __init__(self, counts: DataFrame):
        totals = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.expr(f"if(word = {END}, n, 0)"))).first()
        self.n_tokens, self.n_words, n_texts = int(totals[0] or 0), int(totals[1]), int(totals[2] or 0)
        powers = counts.groupBy(F.expr("cast(log2(n) as int) p")).count().collect()
        floor = next(p for p in range(65) if sum(r["count"] for r in powers if r["p"] >= p) <= LISTED)
        found = counts.where(F.col("n") >= (1 << min(floor, 62))).toPandas().sort_values(["n", "word"], ascending=False)
        words, counted = found["word"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
        order = np.argsort(words)
        self.words, self.numbers = words[order], order + 2
        self.counts = np.concatenate([[0, n_texts], counted]).astype(float)

    def numbers_of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.numbers[at], 0)

    def counts_of(self, key: np.ndarray, other: np.ndarray, key_n: np.ndarray,
                  other_n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the context and the word of each pair occur. ``key_n`` and ``other_n`` are the
        counts of words that are not listed."""
        listed, follows = key >= 0, other >> NUMBER_BITS > 0
        number = np.where(listed, key >> NUMBER_BITS, np.maximum(other, 0) & LOW)
        context = np.where(~listed & follows, key_n, np.where(other < 0, other_n, self.counts[number]))
        number = np.where(listed, key & LOW, np.where(follows, other & LOW, 0))
        return context, np.where(listed | follows, self.counts[number], key_n)

    def estimates(self, context: np.ndarray, word: np.ndarray, seen: np.ndarray,
                  but: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chances of a word after its context and anywhere, the first without ``but`` of the
        occurrences. One unseen word is added to the counts, so that every word has a chance."""
        return (seen - but) / np.maximum(context - but, 1), np.maximum(word, 1) / (self.n_tokens + 1)


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes: their width, then the lowest byte of each, last the highest. All get the
    width that the largest needs. Files and shuffles compress small numbers well in this order."""
    low, high = (int(numbers.min()), int(numbers.max())) if len(numbers) else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    return bytes([width]) + numbers.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _unpack(column: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of each row, one row at a time; none for a null."""
    for value in column:
        packed = value.as_py() or b"\1"
        planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
        yield planes.T.copy().view(f"<i{packed[0]}").ravel().astype(np.int64)


def _pairs(words: np.ndarray, numbers: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pair that each word forms with the one before it, as ``key`` and ``other``, and its cell in
    the table of pairs of two very frequent words, or -1.

    The key of two listed words is made of both numbers. Otherwise it is the hash of a word that is
    not listed, so that no key is hot: the pair's word if possible, and ``other`` is the context's
    number or hash; else the context, and ``other`` is the word's number with a higher bit set.
    """
    before, hashes = np.ones(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    inside = text[1:] == text[:-1]
    before[1:] = np.where(inside, numbers[:-1], 1)
    hashes[1:] = words[:-1]
    listed, context = numbers > 0, before > 0
    key = np.where(listed, np.where(context, before << NUMBER_BITS | numbers, hashes), words)
    other = np.where(listed, np.where(context, 0, numbers | 1 << NUMBER_BITS), np.where(context, before, hashes))
    head = listed & context & (np.maximum(before, numbers) < 1 << HEAD_BITS)
    return key, other, np.where(head, before << HEAD_BITS | numbers, -1)


def score_texts(docs: DataFrame, held_out: str, smoothing: float = 0.1) -> DataFrame:
    """Scores of all ``docs(doc_id, text)``, learned from the rows where the SQL condition
    ``held_out`` is false.

    ``base_score`` is the log10 probability under single-word counts with additive
    ``smoothing``; ``score`` is that of the interpolated model.
    """
    source = docs.where("doc_id is not null").selectExpr(
        "cast(doc_id as bigint) doc_id", "text", f"{held_out} as held_out")
    counts = stored(word_counts(source.where("not held_out")), "word_counts")
    vocabulary = Vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    floor = vocabulary.n_tokens + smoothing * (vocabulary.n_words + 1)
    events = _pair_events(source, shared, counts)
    weights = _learn_weights(events, shared)

    def chance(known: Vocabulary, context: np.ndarray, word: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The log10 probability of each pair's word after the pair's context."""
        after, single = known.estimates(context, word, seen, np.zeros(1))
        weight = weights[_bucket(context)]
        return np.log10(weight * after + (1 - weight) * single)

    head = np.arange(1 << 2 * HEAD_BITS)
    seen = np.zeros(len(head))
    for row in events.where("cell is not null").select("cell", "seen").toArrow().to_batches():  # len(head) at most
        for cell, total in zip(_unpack(row.column(0)), _unpack(row.column(1)), strict=True):
            seen[cell] = total
    # Numbers that no word has are never looked up.
    often = np.zeros(1 << HEAD_BITS)
    often[:len(vocabulary.counts)] = vocabulary.counts[:len(often)]
    head_scores = chance(vocabulary, often[head >> HEAD_BITS], often[head & (1 << HEAD_BITS) - 1], seen)
    table = docs.sparkSession.sparkContext.broadcast(head_scores)

    def base(count: np.ndarray) -> np.ndarray:
        return np.log10((count + smoothing) / floor)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with its sums over listed words and pairs of very frequent ones."""
        known, scores = shared.value, table.value
        gain = base(known.counts)
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                words, text = _tokens(block)
                numbers = known.numbers_of(words)
                cell = _pairs(words, numbers, text)[2]
                listed, n = numbers > 0, block.n_texts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), batch.column(2).slice(row, n),
                     pa.array(np.bincount(text, minlength=n)), pa.array(np.bincount(text[listed], minlength=n)),
                     pa.array(np.bincount(text[listed], gain[numbers[listed]], n).astype(float)),
                     pa.array(np.bincount(text[cell >= 0], scores[cell[cell >= 0]], n).astype(float))], columns)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the other words and pairs, one row for each row of pairs."""
        for batch in batches:
            for block, runs, ids, times, seen, context, word, unlisted in zip(
                    batch.column(0), *map(_unpack, batch.columns[1:]), strict=True):
                gains = unlisted * (word > 0), np.where(unlisted, base(word), 0), chance(shared.value, context, word, seen)
                ids, place = np.unique(ids, return_inverse=True)
                sums = [np.bincount(place, np.abs(times) * np.repeat(g, runs), len(ids)).astype(float) for g in gains]
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary()) for v in (
                    block.as_py(), _pack(ids), *(v.tobytes() for v in sums))], ["block", "ids", "n_known", "base", "score"])

    def by_text(table: pa.Table) -> pa.Table:
        """Add up the sums of one block of texts."""
        ids, place = np.unique(np.concatenate(list(_unpack(table["ids"]))), return_inverse=True)
        n_known, gain, score = (np.bincount(place, np.frombuffer(b"".join(table[c].to_pylist())), len(ids)).astype(float)
                                for c in ("n_known", "base", "score"))
        return pa.table([pa.array(ids), pa.nulls(len(ids), pa.bool_()), pa.array(np.zeros(len(ids), np.int64)),
                         pa.array(n_known.astype(np.int64)), pa.array(gain), pa.array(score)], names=columns)

    columns = ["doc_id", "held_out", "n_tokens", "n_known", "base", "score"]
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base double, score double"
    pairs = events.where("ids is not null").select("block", "runs", "ids", "times", "seen", "context", "word", "unlisted")
    others = (pairs.mapInArrow(rest, "block binary, ids binary, n_known binary, base binary, score binary")
              .groupBy("block").applyInArrow(by_text, schema))
    return (source.mapInArrow(sums, schema).unionByName(others).groupBy("doc_id")
            .agg(F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
                 F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"))


def _pair_events(source: DataFrame, shared, counts: DataFrame) -> DataFrame:
    """The word pairs of all texts with their counts, as rows of packed numbers.

    For each pair of a row: ``runs``, how many texts of the row have it; ``seen``, how often all training
    texts do; ``context`` and ``word``, how often its words occur; ``unlisted``, whether its second word is
    not listed. For each text with the pair: ``ids``, its id, and ``times``, how often it has the pair
    (negative for held-out texts).

    Rows with the same ``block`` come from the same texts.

    Pairs of two very frequent words have no ``ids``; ``texts`` says how many training texts have the pair
    ``times`` times. One more row a part gives each such pair's ``cell`` in the table and how often it is ``seen``.
    """
    n_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = n_bytes // PART_BYTES + 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size, n_texts = shared.value, [], 0, 0
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                words, text = _tokens(block)
                texts = batch.slice(row, block.n_texts)
                held.append((*_pairs(words, known.numbers_of(words), text), text + n_texts,
                             texts.column(0).to_numpy(), texts.column(2).to_numpy(zero_copy_only=False).astype(bool)))
                size += len(words)
                n_texts += block.n_texts
                if size >= FLUSH_WORDS:
                    yield from _by_part(*map(np.concatenate, zip(*held, strict=True)), n_parts)
                    held, size, n_texts = [], 0, 0
        if held:
            yield from _by_part(*map(np.concatenate, zip(*held, strict=True)), n_parts)

    def total(table: pa.Table) -> pa.Table:
        return _count_part(table, shared.value)

    packed = ", ".join(f"{name} binary" for name in PACKED)
    rare = ", ".join(f"{name} bigint" for name in RARE)
    found = stored(source.mapInArrow(pairs, "part bigint, key binary, other binary, runs binary, ids binary, "
                                            "times binary, texts binary, block binary")
                   .groupBy("part").applyInArrow(total, f"{packed}, rare array<struct<{rare}>>"), "word_pairs")
    # Only pairs of two words that are not listed lack the count of their context.
    contexts = counts.select(F.col("word").alias("other"), F.col("n").alias("context"))
    rare = found.select(F.inline("rare")).join(contexts, "other", "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = {name: [_pack(batch[name].to_numpy())] for name in batch.schema.names}
            yield _row(PACKED, runs=[_pack(np.ones(len(batch)))], unlisted=[_pack(np.ones(len(batch)))],
                       block=[_pack(batch["ids"].to_numpy()[:1])], **row)

    rare = rare.select("ids", "times", "seen", F.coalesce("context", F.lit(0)).alias("context"), "word")
    return found.drop("rare").unionByName(stored(rare.mapInArrow(pack, packed), "rare_pairs"))


def _row(names: list[str], **values: list) -> pa.RecordBatch:
    """Rows of binary columns; columns without values are null."""
    n = len(next(iter(values.values())))
    return pa.RecordBatch.from_arrays([pa.array(values.get(name, [None] * n), pa.binary()) for name in names], names)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _by_part(key: np.ndarray, other: np.ndarray, cell: np.ndarray, text: np.ndarray, ids: np.ndarray,
             held_out: np.ndarray, n_parts: int) -> Iterator[pa.RecordBatch]:
    """The pairs of some texts, in one row for each part of the pair space, and another one for its pairs
    of two very frequent words. All pairs with the same key are in the same part."""
    names = ["key", "other", "runs", "ids", "times", "texts", "block"]
    for head in (False, True):
        chosen = np.flatnonzero((cell >= 0) & ~held_out[text] if head else cell < 0)
        if not len(chosen):
            continue
        pair = key[chosen] ^ mix(other[chosen]).view(np.int64)
        order = np.argsort(pair, kind="stable")  # texts stay in order
        part = (mix(key[chosen]) % np.uint64(n_parts)).astype(np.uint16 if n_parts < 1 << 16 else np.int64)
        order = order[np.argsort(part[order], kind="stable")]
        chosen, pair, part = chosen[order], pair[order], part[order]
        first = _starts(pair, text[chosen])
        times = np.diff(np.append(first, len(chosen)))
        chosen, pair, part = chosen[first], pair[first], part[first]
        if head:  # the texts that have a pair equally often are counted, not named
            order = np.lexsort((times, pair, part))
            chosen, pair, part, times = chosen[order], pair[order], part[order], times[order]
            first = _starts(pair, times)
            texts = np.diff(np.append(first, len(chosen)))
            chosen, pair, part, times = chosen[first], pair[first], part[first], times[first]
        else:
            times = np.where(held_out[text[chosen]], -times, times)
        first = _starts(pair)
        runs = np.diff(np.append(first, len(chosen)))
        by_part = _starts(part)
        pair_at = np.append(np.searchsorted(first, by_part), len(first))
        at = np.append(by_part, len(chosen))
        for i, number in enumerate(part[by_part].tolist()):
            some, of = slice(at[i], at[i + 1]), chosen[first[pair_at[i]:pair_at[i + 1]]]
            row = _row(names, key=[_pack(np.diff(key[of], prepend=0))], other=[_pack(other[of])],
                       runs=[_pack(runs[pair_at[i]:pair_at[i + 1]])], times=[_pack(times[some])],
                       block=[_pack(ids[:1])],
                       **{"texts": [_pack(texts[some])]} if head else {"ids": [_pack(ids[text[chosen[some]]])]})
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *row.columns], ["part", *names])


def _count_part(table: pa.Table, known: Vocabulary) -> pa.Table:
    """Add up the pairs of one part over all its rows and give each row its counts."""
    key, other, runs, ids, times, texts = (list(_unpack(table[name])) for name in
                                           ("key", "other", "runs", "ids", "times", "texts"))
    own = [np.add.reduceat(np.maximum(t, 0) * (x if len(x) else 1), np.cumsum(r) - r)
           for t, x, r in zip(times, texts, runs, strict=True)]
    end = np.cumsum([len(r) for r in runs])
    key, other, own = np.concatenate([np.cumsum(k) for k in key]), np.concatenate(other), np.concatenate(own)
    pair = np.unique(key ^ mix(other).view(np.int64), return_inverse=True)[1]
    seen = np.bincount(pair, own).astype(np.int64)[pair]
    # A word that is not listed is the key of all pairs that end in it, so these add up to its count.
    single = np.flatnonzero(key < 0)
    word = np.unique(key[single], return_inverse=True)[1]
    key_n = np.zeros(len(key), np.int64)
    key_n[single] = np.bincount(word, np.where(other[single] < 1 << NUMBER_BITS, own[single], 0)).astype(np.int64)[word]
    context, word = known.counts_of(key, other, key_n, np.zeros(len(key), np.int64))
    unlisted, rare = (key < 0) & (other >> NUMBER_BITS <= 0), other < 0

    rows, rest = [], []
    for i, stop in enumerate(end):
        of = slice(stop - len(runs[i]), stop)
        one = ~rare[of]
        each = np.repeat(one, runs[i])
        rows.append({"runs": _pack(runs[i][one]), "times": _pack(times[i][each]), "seen": _pack(seen[of][one]),
                     "context": _pack(context[of][one]), "word": _pack(word[of][one]),
                     "unlisted": _pack(unlisted[of][one]), "block": table["block"][i].as_py(),
                     **({"texts": _pack(texts[i])} if len(texts[i]) else {"ids": _pack(ids[i][each])})})
        if not one.all():
            rest.append([ids[i][~each], times[i][~each],
                         *(np.repeat(v[of][~one], runs[i][~one]) for v in (seen, key_n, other))])
    head = np.unique(np.concatenate([np.arange(stop - len(r), stop) for stop, r, x in zip(end, runs, texts, strict=True)
                                     if len(x)] or [np.zeros(0, np.int64)]))
    if len(head):
        rows.append({"cell": _pack(key[head] >> NUMBER_BITS << HEAD_BITS | key[head] & LOW), "seen": _pack(seen[head])})
    rest = [np.concatenate(c) for c in zip(*rest, strict=True)] or [np.zeros(0, np.int64)] * len(RARE)
    rare = pa.StructArray.from_arrays([pa.array(c) for c in rest], RARE)
    return pa.table([*(pa.array([r.get(name) for r in rows], pa.binary()) for name in PACKED),
                     pa.ListArray.from_arrays(pa.array([0] + [len(rare)] * len(rows), pa.int32()), rare)],
                    names=[*PACKED, "rare"])


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.log2(context + 1).astype(np.int64)


def _learn_weights(events: DataFrame, shared, steps: int = 100) -> np.ndarray:
    """The weight of the pair estimate per bucket of context counts.

    A task sums its tokens by bucket and by the ratio of the two estimates, each taken
    without the token's own text; these sums are all that expectation-maximisation needs.
    """

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = shared.value, np.zeros(64 * RATIO_BINS)
        for batch in batches:
            for runs, times, texts, seen, context, word in zip(*map(_unpack, batch.columns), strict=True):
                trained = times > 0
                seen, context, word = (np.repeat(v, runs)[trained] for v in (seen, context, word))
                n = times[trained] * (texts if len(texts) else 1)
                after, single = known.estimates(context, word, seen, times[trained])
                with np.errstate(divide="ignore"):
                    step = np.clip(np.round(4 * np.log2(after / single)) + RATIO_BINS // 2, 0, RATIO_BINS - 1)
                sums += np.bincount(_bucket(context) * RATIO_BINS + step.astype(np.int64), weights=n, minlength=len(sums))
        filled = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["cell", "n"])

    found = (events.where("runs is not null").select("runs", "times", "texts", "seen", "context", "word")
             .mapInArrow(ratios, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect())
    sums = np.zeros(64 * RATIO_BINS)
    for row in found:
        sums[row["cell"]] = row["n"]
    sums = sums.reshape(64, RATIO_BINS)
    ratio = 2.0 ** ((np.arange(RATIO_BINS) - RATIO_BINS // 2) / 4)
    ratio[0] = 0  # the pair occurs in no other text
    weight = np.full(64, 0.5)
    for _ in range(steps):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = np.where(sums.sum(1) > 0, (sums * share).sum(1) / np.maximum(sums.sum(1), 1e-9), weight)
        weight = np.clip(weight, 1e-6, 1 - 1e-6)
    weight[0] = 0  # a context that never occurs tells nothing
    return weight
