"""The corpus operators against brute-force versions, on small texts invented for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import (
    decontamination, interpolated_lm, language_id, license_scan, line_index, packing, repetition, similarity_join,
    token_counts, url_filter,
)
from starload.llm.cuckoo import CuckooFilter

WORDS = [f"w{i}x" for i in range(400)]
LINE = "a line that many of the invented documents share"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base = rng.choices(WORDS, k=90)
    texts: list[str | None] = [None, "", " \n\t ", "One two", "one  TWO", "é漢😀 ünï", LINE, "x " * 60]
    texts += [" ".join(rng.choices(WORDS, k=60)) + "\n" + LINE.upper() + " " for _ in range(4)]
    for _ in range(12):  # near copies with a few changed words
        copy = list(base)
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(90)] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    return [(i, t) for i, t in enumerate(texts)] + [(None, "a row without an id")]


def _frame(spark, rows=None):
    """Documents with extra columns whose names the operators use themselves."""
    return (spark.createDataFrame(_texts() if rows is None else rows, "doc_id long, text string")
            .withColumn("key", F.lit("k")).withColumn("n_lines", F.lit(-1)).withColumn("node", F.lit(0)))


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_repetition_measures(spark):
    got = repetition.repetition_report(_frame(spark)).collect()
    assert len(got) == len(_texts())
    for row, (_, text) in zip(got, _texts(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = list(zip(words, words[1:], words[2:], strict=False))
        twice = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert row.kept is False or len(words) >= 50
    kept = repetition.keep_unrepetitive(_frame(spark))
    assert kept.columns == _frame(spark).columns and kept.count() == sum(r.kept for r in got)


@pytest.mark.parametrize(("shingle", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_groups(spark, shingle, percent):
    rows = [(i, t) for i, t in _texts() if i is not None]
    sets = {i: {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if (w := _words(t)) else set()
            for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = similarity_join.similarity_components(_frame(spark), shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_sketches_rule_out_large_sets_that_are_half_equal():
    tokens = np.random.default_rng(5).integers(1, 1 << 63, 60_000, dtype=np.uint64)
    sets = [tokens[:20_000], tokens[10_000:30_000], tokens[500:20_500], tokens[:16_500], tokens[:300], tokens[20:320]]
    begins = np.cumsum([0, *map(len, sets)])
    sketches = similarity_join._sketches(np.concatenate(sets), begins)
    pairs = [(0, 1), (0, 2), (0, 3), (3, 0), (4, 5), (0, 4)]
    a, b = (sketches.take([p[side] for p in pairs]) for side in (0, 1))
    assert similarity_join._may_be_similar(a, b, 80).tolist() == [False, True, True, True, True, False]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c = (" ".join(WORDS[k:k + 60]) for k in (0, 100, 200))
    rows = [(1, a), (2, a + " more"), (2, b), (3, c), (3, c), (3, c.upper()), (4, None), (4, ""), (4, a), (5, b), (None, a)]
    kept = similarity_join.drop_near_copies(_frame(spark, rows))
    assert kept.columns == _frame(spark).columns
    got = sorted(((r.doc_id, (r.text or "").lower()) for r in kept.collect()), key=str)
    assert got == sorted([(1, a), (2, b), (3, c), (4, ""), (4, ""), (None, a)], key=str)
    unique = similarity_join.drop_near_copies(_frame(spark, [(1, a), (2, a), (3, b)]))
    assert sorted(r.doc_id for r in unique.collect()) == [1, 3]


def test_shared_lines_stay_in_the_largest_document(spark):
    docs = _frame(spark)
    got = line_index.drop_repeated_lines(docs, line_index.insert(docs)).collect()
    holders = [i for i, t in _texts() if i is not None and LINE in (t or "").lower()]
    assert {r.doc_id for r in got if r.n_dropped} == set(holders[:-1])
    for row in got:
        assert row.n_lines == (dict(_texts())[row.doc_id] or "").count("\n") + 1
        assert (LINE in (row.text or "").lower()) == (row.doc_id == holders[-1])


def test_line_dedup_equals_a_plain_count(spark):
    rng = random.Random(9)
    lines = [f"  Shared line number {i} of the invented texts " for i in range(6)] + ["short", "", "\tEin längerer Satz, é ü ö\r"]
    rows = [(i, None if i == 3 else "\n".join(rng.choice(lines).upper() if rng.random() < 0.3 else rng.choice(lines)
                                              for _ in range(rng.randint(1, 7)))) for i in range(40)]
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(" \t\n\v\f\r").translate(low)

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= 20 and len(ids) >= 3}
    docs = _frame(spark, rows).withColumn("_drop", F.lit(1)).withColumn("doc.x", F.lit(2))
    index = line_index.insert_in_batches(docs, 3)
    got = {r.doc_id: r for r in line_index.drop_repeated_lines(docs, index).collect()}
    for i, text in rows:
        kept = [line for line in (text or "").split("\n") if gone.get(key(line), i) == i]
        assert (got[i].text or "") == "\n".join(kept)
        assert (got[i].n_lines, got[i].n_dropped) == ((text or "").count("\n") + 1, (text or "").count("\n") + 1 - len(kept))
    same = line_index.drop_repeated_lines(docs, index, counts=False)
    assert same.columns == docs.columns and {r.n_lines for r in same.collect()} == {-1}


def test_deleting_documents_undoes_their_insertion(spark):
    docs = _frame(spark).where("doc_id is not null")
    first, second = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")

    def counts(index):
        return {tuple(r) for r in index.counts.select("key", "n_docs", "keeper").collect()}

    before = line_index.insert(first)
    both = line_index.insert(second, before)
    assert counts(both) == counts(line_index.insert(docs))
    assert counts(line_index.delete(both, second)) == counts(before)


def test_cuckoo_filter_remembers_and_forgets():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000, dtype=np.uint64)
    held = CuckooFilter.for_keys(keys)
    assert held.contains(keys).all()
    held.remove(keys[:2500])
    assert held.contains(keys[2500:]).all() and held.contains(keys[:2500]).mean() < 0.01


def test_changed_benchmark_questions_are_found(spark):
    item = "how many km does the red train of Anna travel in 3 hours if Anna rides 3 times and rests once"
    changed = item.replace("Anna", "Boris").replace("3", "7")
    mixed = item.replace("Anna", "Boris", 1)  # one person became two
    docs = _frame(spark, [(1, "before it " + changed + " and after"), (2, " ".join(WORDS[:40])), (3, None), (4, mixed)])
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()} >= {(1, 9)}
    assert decontamination.contaminated(docs.where("doc_id in (2, 3)"), benchmark).count() == 0


def test_a_conflicting_value_leaves_out_only_its_windows(spark):
    item = ("the old farmer sells 3 apples at the market near our small town and then gives away 3 pears "
            "to all the children who wait there")
    rows = [(1, item.replace("3 pears", "4 pears")), (2, item.replace("3 apples", "5 apples").replace("3 pears", "7 pears")),
            (3, item)]
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r.doc_id: r.share for r in decontamination.contaminated(_frame(spark, rows), benchmark).collect()}
    assert got[3] == 1 and got[1] == got[2] and 0.5 < got[1] < 1


def test_items_without_a_telling_window_are_found_as_a_whole(spark):
    items = [(1, "Solve 3x = 12."), (2, "Add 17 25 31 44 58 62"), (3, "Why?"), (4, " "), (5, None)]
    rows = [(1, "first solve 3x = 12. then rest"), (2, "solve 3x = 15."), (3, "now add 17 25 31 44 58 62"),
            (4, "add 17 25 31 44 58 63"), (5, "but why"), (6, ""), (7, "3x = 12."), (8, " WHY! ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contaminated(_frame(spark, rows), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share) for r in got) == [(1, 1, 1.0), (3, 2, 1.0), (8, 3, 1.0)]


def test_packing_is_gapless_and_gives_the_texts_back(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*_texts(), (50, "a <|endoftext|> inside"), (51, " " * 200_000 + "end\n" + "\n\t" * 5000 + "x")]
    packed = packing.pack(_frame(spark, texts), file, max_tokens=128, with_ids=True)
    rows = packed.orderBy("sequence_id", "offset").collect()
    for _, held in itertools.groupby(rows, key=lambda r: r.sequence_id):
        end = 0
        for row in held:
            assert row.offset == end and len(row.ids) == row.length
            end += row.length
        assert end <= 128
    assert packing.sequences(packed).count() == len({r.sequence_id for r in rows})
    assert packing.sequences(packed).count() == -(-sum(r.length for r in rows) // 128)  # no sequence more than needed
    encoder = Tokenizer.from_file(file)
    for doc_id, text in texts:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    exact = Tokenizer(models.Unigram(token_counts.unigram_vocabulary(file), 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\n\n", "é", "漢", "ing", "<s>", "▁", "\t", "aaaa"]
    rows = _texts() + [(i, "".join(rng.choices(parts, k=9))) for i in range(100, 300)]
    got = token_counts.token_counts(_frame(spark, rows), file).collect()
    assert [r.n_tokens for r in got] == [len(exact.encode(t or "").ids) for _, t in rows]


def test_language_model_beats_single_words_on_held_out_texts(spark):
    phrase = "one two three four five six seven eight nine ten".split()
    rng = random.Random(2)
    texts = []
    for i in range(200):
        start = rng.randrange(10)
        texts.append((i, " ".join((phrase * 4)[start:start + 20])))
    got = interpolated_lm.score_texts(_frame(spark, [*texts, (200, None), (None, "x")]), "doc_id % 10 = 0").collect()
    assert len(got) == 201 and all(r.n_tokens == (1 if r.doc_id == 200 else 21) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)


def test_scores_do_not_depend_on_which_words_are_listed(spark, monkeypatch):
    rng = random.Random(4)
    docs = _frame(spark, [(i, " ".join(rng.choices(WORDS[:80], range(80, 0, -1), k=30))) for i in range(60)]
                  + [(60, "never seen " + WORDS[0] + " seen"), (61, None)])
    whole = sorted(interpolated_lm.score_texts(docs, "doc_id % 10 = 0").collect())
    for most in (20, 0):
        monkeypatch.setattr(interpolated_lm, "LISTED", most)
        some = sorted(interpolated_lm.score_texts(docs, "doc_id % 10 = 0").collect())
        assert [r[:5] for r in some] == [r[:5] for r in whole]
        assert np.allclose([r[5:] for r in some], [r[5:] for r in whole])


@pytest.mark.parametrize("part_bytes", [1 << 22, 100])
def test_language_model_scores_equal_plain_counts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(interpolated_lm, "PART_BYTES", part_bytes)
    weight = np.linspace(0, 0.9, 64)
    monkeypatch.setattr(interpolated_lm, "_learn_weights", lambda events, shared: weight)
    monkeypatch.setattr(interpolated_lm, "LISTED", 12)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(WORDS[:60], range(60, 0, -1), k=rng.randrange(40))) for i in range(50)}
    texts |= {50: None, 60: "Never seen\tbefore never seen", 61: texts[7], 70: texts[7]}
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    trained = [w for i, w in words.items() if i % 10]
    single = Counter(w for text in trained for w in text)
    pairs = Counter(p for text in trained for p in zip(["", *text], text))
    n, starts = sum(single.values()), len(trained)

    def chance(before, word):
        context = starts if before == "" else single[before]
        share = weight[int(math.log2(context + 1))]
        return share * pairs[before, word] / max(context, 1) + (1 - share) * max(single[word], 1) / (n + 1)

    got = interpolated_lm.score_texts(_frame(spark, list(texts.items())), "doc_id % 10 = 0").collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        text = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            r.doc_id % 10 == 0, len(text), sum(single[w] > 0 for w in text), n)
        assert r.base_score == pytest.approx(
            sum(math.log10((single[w] + 0.1) / (n + 0.1 * (len(single) + 1))) for w in text))
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["", *text], text)))


def test_rare_word_pairs_count_in_a_large_vocabulary(spark):
    n = 140_000  # more words than are listed, each twice
    texts = [(10 * i + k, " ".join(f"r{j}" for j in range(1000 * i, 1000 * i + 1000)))
             for i in range(n // 1000) for k in (1, 2)]
    docs = _frame(spark, [*texts, (0, "r5 r6 r7 r8 r9"), (10, "r9 r7 r5 r8 r6")])
    got = {r.doc_id: r.score for r in interpolated_lm.score_texts(docs, "doc_id % 10 = 0").where("held_out").collect()}
    assert got[0] > got[10] + 3


def test_page_language_from_markup_text_and_address(spark):
    docs = spark.createDataFrame([("en", "the cat and the dog " * 20), ("de", "der hund und die katze " * 20), (None, "x")],
                                 "lang string, text string")
    pages = spark.createDataFrame(
        [(1, "http://a.example/x", "<html lang='en'><p>the dog and the cat the dog</p>"),
         (2, "http://b.example/de/1", "<p>der hund und die katze</p>"), (3, None, None)],
        "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language_id.page_languages(pages, docs).collect()}
    assert got[1] == "en" and got[2] == "de" and len(got) == 3


def test_languages_with_regions_and_signs(spark):
    docs = spark.createDataFrame([("zh-TW", "aaa bbb " * 20), ("zh", "ccc ddd " * 20), ("x(", "eee fff " * 20)],
                                 "lang string, text string")
    pages = spark.createDataFrame([(1, "http://a.example/x", "<html lang='ZH-tw'><p>aaa bbb</p>"),
                                   (2, "http://b.example/x", "<html lang='zh'><p>ccc</p>")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.lang, r.markup_lang) for r in language_id.page_languages(pages, docs).collect()}
    assert got == {1: ("zh-tw", "zh-tw"), 2: ("zh", "zh")}


def test_url_rules_and_link_trust(spark):
    pages = spark.createDataFrame(
        [(1, "http://A.example.net/en/x?q", None), (2, "https://b.net", None), (3, "no address", ""), (4, None, None),
         (5, "http://friend.info/", '<a href="http://bad.net/">x</a>'), (6, "http://bad.net/", ""),
         (7, "http://plain.info/", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("b.net", "", None, "allow") and got[3] == got[4] == ("", "", None, "allow")
    assert got[5][3] == "block" and got[6][2:] == ("net/", "block") and got[7][3] == "allow"


def test_hosts_without_pages_are_seeds_too(spark):
    link = '<a href="http://{}">x</a>'
    pages = [(i, "http://fan.info/", link.format(f"spam.net/{i}")) for i in range(3)]
    pages += [(3, "http://reader.info/", link.format("x.example.net/en/a") + link.format("plain.info"))]
    pages += [(4, "http://buyer.info/", link.format("Example.com/de/a?b"))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(frame).collect()}
    assert got == {0: "block", 1: "block", 2: "block", 3: "allow", 4: "block"}


def test_distrust_adds_up_over_long_paths(spark):
    def page(i, host, *targets):
        return i, f"http://{host}/", "".join(f'<a href="http://{t}/">x</a>' for t in targets)

    chains = [[f"c{k}s{i}.info" for i in range(8)] + [f"bad{k}.net"] for k in range(4)]
    hops = [(host, target) for chain in chains for host, target in itertools.pairwise(chain)]
    pages = [page(0, "far.info", *(chain[0] for chain in chains))]
    pages += [page(i, *hop) for i, hop in enumerate(hops, 1)]
    pages += [page(100 + k, chain[-1]) for k, chain in enumerate(chains)]
    got = {r.page_id: r for r in url_filter.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0].verdict == "block" and got[0].distrust == pytest.approx(4 * 0.85 ** 9)


def test_licences_are_found_in_running_text(spark):
    text = "some words before it. Licensed under the Apache License, Version 2.0. and more words"
    docs = _frame(spark, [(1, text), (2, "the licence of the poet"), (3, None), (4, "")])
    assert [(r.doc_id, r.license, r.first_word) for r in license_scan.find_licenses(docs).collect()] == [(1, "Apache-2.0", 4)]


def test_each_licence_notice_is_found_as_itself_only(spark):
    notices = [(name, text.replace("[", "").replace("]", "")) for name, text in license_scan.NOTICES]
    docs = _frame(spark, [(i, f"Some words of a file. {text}. And others.") for i, (_, text) in enumerate(notices)])
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(notices)}


def test_licences_without_a_notice_of_their_own_are_no_neighbour(spark):
    texts = ["This work is licensed under the GNU General Public License, version 1.", "Licensed under CC BY-NC 2.0.",
             "This work is licensed under the GNU Library General Public License, version 2.",
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 3.0.",
             "Redistribution and use in source and binary forms, with or without modification, are permitted"]
    assert license_scan.find_licenses(_frame(spark, list(enumerate(texts)))).count() == 0


def test_short_licence_notices_are_found(spark):
    docs = _frame(spark, [(1, "All rights reserved."), (2, "(c) the poet, all rights reserved"), (3, "all rights"),
                          (4, "All Rights Reserved. " + " ".join(WORDS[:20])), (5, "all the rights reserved for it")])
    got = {(r.doc_id, r.license, r.first_word, r.share) for r in license_scan.find_licenses(docs).collect()}
    assert got == {(1, "proprietary", 0, 1.0), (2, "proprietary", 3, 1.0), (4, "proprietary", 0, 1.0)}
    four = license_scan.find_licenses(docs, [("own", "the poet, all rights")]).collect()
    assert [(r.doc_id, r.first_word) for r in four] == [(2, 1)]


def test_language_model_without_training_texts(spark):
    texts = _frame(spark, [(1, "some words here"), (2, None)])
    got = sorted(interpolated_lm.score_texts(texts, "true").collect())
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(1, 4, 0, 0), (2, 1, 0, 0)]
    assert interpolated_lm.score_texts(texts.where("false"), "false").count() == 0
