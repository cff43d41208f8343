"""Tell the language of web pages by weighing several kinds of evidence.

Evidence is added up as log-probabilities per language:

* the text: the page's visible text under byte-trigram counts per language, learned
  from labelled documents. Trigrams fall into ``2**12`` cells, so the model has a fixed
  size; long texts don't outweigh the rest without limit, since neighbouring trigrams
  tell much the same (``text_weight``);
* the language that the page's markup declares, and an address ending or a path part
  that names one, each right with a stated chance;
* the host: languages that its pages declare, smoothed towards those of the domain
  above it, and these towards those of all pages. Hosts are counted by grouped
  aggregation, so a host with a third of all pages is summed before it is shuffled.

A page without text, markup and address gets the most common language. Each row gives
one row. Languages are those of the labelled documents; without any, the language is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.text_blocks import Block, blocks
from starload.session import stored

CELLS = 1 << 12


def _cells(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The cell and the text of every trigram of bytes, with A-Z in lower case."""
    data = block.data.astype(np.uint32)
    data = np.where((data >= 65) & (data <= 90), data + 32, np.where(block.in_word, data, 32))
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets))
    same = text[:-2] == text[2:]
    return (grams >> np.uint32(20)).astype(np.int64)[same], text[:-2][same]


def trigram_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled(lang, text)`` and log-probabilities, one row per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for row, block in blocks(batch.column(1)):
                cells, text = _cells(block)
                langs = np.array(batch.column(0).slice(row, block.n_texts).to_pylist(), object)
                for lang in set(langs):
                    own = np.bincount(cells[(langs == lang)[text]], minlength=CELLS)
                    sums[lang] = sums.get(lang, 0) + own
        for lang, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * CELLS), pa.array(np.arange(CELLS)), pa.array(own)],
                                             ["lang", "cell", "n"])

    counts = (labelled.where("lang is not null").select(F.lower("lang").alias("lang"), "text")
              .mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
              .toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.ones((len(langs), CELLS))
    table[counts["lang"].map(langs.index).to_numpy(int), counts["cell"].to_numpy(int)] += counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def page_languages(pages: DataFrame, labelled: DataFrame, text_weight: float = 0.1, markup_right: float = 0.9,
                   address_right: float = 0.8, prior_strength: float = 20.0) -> DataFrame:
    """``(page_id, lang, probability, markup_lang, address_lang)`` for every page, languages in lower case."""
    langs, model = trigram_model(labelled)
    if not langs:
        return pages.selectExpr("cast(page_id as bigint) page_id", "cast(null as string) lang",
                                "cast(null as double) probability", "cast(null as string) markup_lang",
                                "cast(null as string) address_lang")
    either = "|".join(re.escape(lang) for lang in sorted(langs, key=len, reverse=True))  # zh-tw before zh
    visible = F.regexp_replace(F.coalesce("html", F.lit("")),
                               r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<nav\b.*?</nav>|<[^>]*>", " ")
    evidence = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), visible.alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", rf"(?i)<html[^>]*\blang\s*=\s*[\"']?({either})\b", 1)), F.lit(""))
        .alias("markup_lang"),
        F.nullif(F.regexp_extract(F.lower("url"), rf"://[^/?#]*\.({either})(?:[/?#:]|$)|://[^/?#]+/({either})(?:[/?#]|$)", 0),
                 F.lit("")).alias("_address"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1)).alias("host"))
    evidence = evidence.withColumn(
        "address_lang", F.nullif(F.regexp_extract("_address", rf"({either})(?:[/?#:]|$)", 1), F.lit(""))).drop("_address")

    # Declared languages per host, smoothed by those of the domain above and of all pages.
    counts = stored(evidence.groupBy("host").agg(
        *[F.count_if(F.col("markup_lang") == lang).alias(f"n{i}") for i, lang in enumerate(langs)]), "host_languages")
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(langs))]
    everywhere = np.array([x or 0 for x in counts.agg(*sums).first()], float) + 1
    everywhere /= everywhere.sum()
    domain = F.regexp_replace("host", r"^[^.]*\.(?=[^.]*\.)", "").alias("domain")
    above = counts.groupBy(domain).agg(*sums)

    def smoothed(own: str, prior: list) -> list:
        total = " + ".join(f"{own}.n{i}" for i in range(len(langs)))
        return [(F.col(f"{own}.n{i}") + prior_strength * p) / (F.expr(total) + prior_strength)
                for i, p in enumerate(prior)]

    priors = (counts.select("*", domain).alias("h").join(above.alias("d"), "domain")
              .select("host", F.array(*smoothed("h", smoothed("d", [F.lit(float(p)) for p in everywhere]))).alias("prior")))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = np.log(np.array(batch.column("prior").to_pylist(), float).reshape(len(batch), len(langs)))
            for row, block in blocks(batch.column("text")):
                cells, text = _cells(block)
                for k in range(len(langs)):
                    score[row:row + block.n_texts, k] += text_weight * np.bincount(
                        text, weights=model[k, cells], minlength=block.n_texts)
            for column, right in (("markup_lang", markup_right), ("address_lang", address_right)):
                told = np.array([langs.index(x) if x else -1 for x in batch.column(column).to_pylist()], int)
                wrong = (1 - right) / max(len(langs) - 1, 1)
                some = np.flatnonzero(told >= 0)
                score[some] += np.log(wrong)
                score[some, told[some]] += np.log(right) - np.log(wrong)
            score = np.exp(score - score.max(axis=1, keepdims=True, initial=-np.inf))
            best = score.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), pa.array([langs[k] for k in best], pa.string()),
                 pa.array(score.max(axis=1, initial=0) / score.sum(axis=1)), batch.column("markup_lang"), batch.column("address_lang")],
                ["page_id", "lang", "probability", "markup_lang", "address_lang"])

    return evidence.join(priors, "host").mapInArrow(
        decide, "page_id bigint, lang string, probability double, markup_lang string, address_lang string")
