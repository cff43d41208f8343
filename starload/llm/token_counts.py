"""Count the tokens of texts under a unigram tokenizer, without building them.

Of all ways to cut a word into vocabulary pieces, the tokenizer takes the one with
the best sum of scores. An Aho-Corasick automaton lists all pieces in a word; going
through them by where they end, each place keeps its best score and the number of
tokens on the way there. Ties go to the piece that starts first, as in the tokenizer.
A character that is no piece scores ten less than the worst piece and becomes one
token per byte. Pieces don't reach over a space or a line feed, so each distinct
word is counted once per task and the texts add up their words.

Null and empty texts have no tokens. Each input row gives one output row.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 1 << 20
SHORT = 64  # characters of a word that is worth remembering


def unigram_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log-probabilities. Files of merge ranks have
    none, so the chance of a piece follows Zipf's law on its rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), -math.log(i + 2.7)) for i in range(model.get_piece_size())]


class UnigramCounter:
    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.letters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """The number of tokens of a word, its leading space mark included."""
        best, tokens = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0  # characters before it have had their unknown token considered

        def unknown_to(end: int) -> None:
            # The last candidate for a place, as it starts last.
            nonlocal done
            while done < end:
                if word[done] not in self.letters and best[done] + self.unknown > best[done + 1]:
                    best[done + 1] = best[done] + self.unknown
                    tokens[done + 1] = tokens[done] + len(word[done].encode())
                done += 1

        for last, (length, score) in self.automaton.iter(word):
            unknown_to(last)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                tokens[last + 1] = tokens[start] + 1
        unknown_to(len(word))
        return tokens[-1]


@functools.lru_cache(maxsize=1)
def _counter(model_file: str) -> UnigramCounter:
    return UnigramCounter(unigram_vocabulary(model_file))


def token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs(doc_id, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = _counter(model_file), {}
        feed = counter.count("\n")

        def of_word(word: str) -> int:
            first, *more = word.split("\n")
            return counter.count(first) + sum(feed + (counter.count(part) if part else 0) for part in more)

        for batch in batches:
            totals = np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch.column(1)):
                text = (text.as_py() or "").replace(SPACE, " ")
                if not text:
                    continue
                total = 0
                for word in (text[1:] if text[0] == " " else text).split(" "):
                    n = known.get(word)
                    if n is None:
                        n = of_word(SPACE + word)
                        if len(known) >= REMEMBERED:
                            known.clear()
                        if len(word) <= SHORT:
                            known[word] = n
                    total += n
                totals[row] = total
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals)], ["doc_id", "n_tokens"])

    return (docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
            .mapInArrow(count, "doc_id bigint, n_tokens bigint"))
