"""Token alignment against token ends compared one by one, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import token_alignment
from starload.llm.byte_bpe import byte_letters


def _ends(tokens):
    ends, at = {}, 0
    for i, token in tokens:
        at += len(token)
        ends[at] = i
    return ends


def test_links_equal_common_ends(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCUMENTS", 16)
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    a, b, letters = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file), byte_letters()
    a.encode_special_tokens = True
    rng = random.Random(6)
    parts = ["The ", "house", "holder ", "unbelievably", " ", "  ", "\n", "é", "漢字", "😀", "<|endoftext|>", "<s>", "12345", "▁", "the the "]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(1, 30)))) for i in range(60)] + [(60, None), (61, ""), (None, "no id"), (62, " " * 9000)]
    rows += rows[:3]

    expected, links = [], Counter()
    for doc_id, text in rows:
        whole = " " + (text or "")
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(whole, add_special_tokens=False).ids]
        of_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != whole.encode() for side in (of_a, of_b)):
            expected.append((doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = _ends(of_a), _ends(of_b)
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= end) for side in (ends_a, ends_b)))
            before = end
        own = [(ends_a[e], ends_b[e]) for e in set(ends_a) & set(ends_b)]
        links.update(own)
        expected.append((doc_id, len(of_a), len(of_b), own, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, of), n in links.items():
        best[of] = max(best[of], n)
    expected = [(i, n_a, n_b, len(own), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), digest)
                for i, n_a, n_b, own, digest in expected]

    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("block", F.lit("x")).repartition(3)
    found = token_alignment.align(df, a_file, b_file)
    assert sorted(map(tuple, found.documents.collect()), key=str) == sorted(expected, key=str)
    pairs = found.pairs.collect()
    assert {(r.a, r.b): r.links for r in pairs} == dict(links)
    assert all(r.best == (r.links == best[r.b]) and 1 <= r.documents <= r.links for r in pairs)


def test_no_documents(spark):
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert found.documents.count() == found.pairs.count() == 0
