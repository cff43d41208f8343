"""The conversation trie against prefixes counted one by one. All conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.llm import conversation_trie


def _nodes(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    rows = []
    for prefix, ids in members.items():
        inside = [p for p in members if p[:len(prefix)] == prefix]
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == prefix)
        rows.append((min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), len(below[prefix]),
                     sum(not below[p] for p in inside),
                     sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in inside if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [1 << 18, 12])
def test_nodes_equal_counted_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    rows = [(c, t if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]), rng.choice(["a", "b c", "", None]))
            for c in range(60) for t in range(rng.randint(1, 5))]
    rows += [(c, t, "user", "the same for many") for c in range(100, 140) for t in range(3)]
    rows += rows[:10] + [(None, 0, "user", "a row without a conversation")]
    rng.shuffle(rows)
    held = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            held[c].append((turn is not None, turn or 0, role or "", text or ""))
    expected = _nodes({c: tuple((role, text) for _, _, role, text in sorted(turns)) for c, turns in held.items()})
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("key", F.lit(1))
    got = conversation_trie.prefix_nodes(conversation_trie.turn_sequences(df.repartition(5)))
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_no_conversation_has_no_node(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_nodes(conversation_trie.turn_sequences(empty)).count() == 0
