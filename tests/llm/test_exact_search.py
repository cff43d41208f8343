"""Exact search against the scores of all pairs, with vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starload.llm import exact_search


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_results_equal_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", block // 8)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, centres[0]) for i in range(300, 380)]  # many equal vectors, so many ties
    rows += [(400, None), (405, [None] * 12), (410, [math.inf] * 12), (415, [0.5]), (420, []), (None, centres[0]), rows[5]]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("block", F.lit("x"))
    got = exact_search.nearest(df, "vec_id % 5 = 0", k=7).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [0.5]), (2, [-1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, exact_search.nearest(rows, "vec_id = 0").collect())) == [(0, 1, 1, 32768), (0, 2, 2, -65536)]
    assert exact_search.nearest(rows.where("false"), "vec_id = 0").count() == 0
