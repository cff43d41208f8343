"""Find licence notices in texts.

Texts and notices are cut into overlapping windows of ``WINDOW`` words. Each window has
``BANDS`` MinHash values over its runs of three words, one value per band. A document window is
looked up by band, so one that is equal to a notice's window is always retrieved, and one
with a Jaccard similarity of a third is with a chance of 1 - (2/3)**BANDS, about 96 percent.
A text that holds four fifths of a notice's runs has equal windows. What is retrieved is
verified exactly: the share of the notice's runs that stand in the text where the notice
would lie, and that the words which decide between it and its neighbours, such as a version,
are all there. Notices too short for such a window are looked up by each of their runs; one
of fewer than three words is found only where it is the whole text.

Notices are a fixed list, so their hashes are constants in the plan, and the scan needs
neither a shuffle of the texts nor a Python process. Words are taken without case and
punctuation. Null and empty texts hold no notice. Each row's matches stand by themselves,
so repeated and null ids are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SPAN = WINDOW - 2  # runs of three words in a window
BANDS = 8
#: Licence identifiers and the words of their usual notices. Words in square brackets, at least
#: three together, decide between this licence and its neighbours and must stand as they are.
NOTICES = [
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("Apache-1.1", "Licensed under the [Apache License, Version 1.1]"),
    ("MIT", "Released [under the MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "[Permission to use, copy, modify, and/or distribute this software] for any purpose with or without fee is "
            "hereby granted"),
    ("GPL-3.0", "This work is licensed under the [GNU General Public License, version 3]"),
    ("GPL-3.0", "it under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
                "[either version 3] of the License"),
    ("GPL-2.0", "This work is licensed under the [GNU General Public License, version 2]"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "[GNU General Public License version 2]"),
    ("GPL-2.0", "it under the terms of the [GNU General Public License] as published by the Free Software Foundation; "
                "[either version 2] of the License"),
    ("AGPL-3.0", "it under the terms of the [GNU Affero General Public License] as published by the Free Software "
                 "Foundation, [either version 3] of the License"),
    ("LGPL-3.0", "it under the terms of the [GNU Lesser General Public License] as published by the Free Software "
                 "Foundation, [either version 3] of the License"),
    ("LGPL-3.0", "This work is licensed under the [GNU Lesser General Public License, version 3]"),
    ("LGPL-2.1", "it under the terms of the [GNU Lesser General Public License] as published by the Free Software "
                 "Foundation; [either version 2.1] of the License"),
    ("LGPL-2.1", "This work is licensed under the [GNU Lesser General Public License, version 2.1]"),
    ("BSD-2-Clause", "and/or other materials provided with the [distribution. THIS SOFTWARE IS PROVIDED BY]"),
    ("BSD-3-Clause", "[Neither the name of] the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("MPL-1.1", "The contents of this file are subject to the [Mozilla Public License Version 1.1]"),
    ("EPL-2.0", "made available under the terms of the [Eclipse Public License 2.0]"),
    ("Unlicense", "This is free and unencumbered software [released into the public domain]"),
    *((f"CC-{short.replace(' ', '-')}-4.0", text) for short, long in {
        "BY": "Attribution", "BY SA": "Attribution-ShareAlike", "BY ND": "Attribution-NoDerivatives",
        "BY NC": "Attribution-NonCommercial", "BY NC SA": "Attribution-NonCommercial-ShareAlike",
        "BY NC ND": "Attribution-NonCommercial-NoDerivatives"}.items()
      for text in (f"Licensed under [CC {short} 4.0]", f"Licensed under a [Creative Commons {long} 4.0 International License]")),
    ("proprietary", "All rights reserved"),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced"),
]

#: The hash of each run of three words. The one-element arrays bind a value to a
#: name; written as columns, the planner would repeat the splitting for every word.
_WORDS = "transform(split(lower(text), '[^\\\\p{L}\\\\p{N}]+'), w -> xxhash64(w))"
_RUNS = (f"transform(array(filter({_WORDS}, h -> h <> xxhash64(''))), w -> "
          "transform(sequence(1, greatest(size(w) - 2, 1)), i -> xxhash64(get(w, i - 1), get(w, i), get(w, i + 1))))[0]")


def _band(k: int, runs: str, at: str) -> str:
    """MinHash value ``k`` of the window whose first run is number ``at``, from 0."""
    values = ", ".join(f"get({runs}, {at} + {j}) ^ {_MASKS[k]}L" for j in range(SPAN))
    return f"least({values})"


_MASKS = [(0x9E3779B97F4A7C15 * (k + 1)) % (1 << 63) for k in range(BANDS)]


def _notices(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """The notices' runs of three words, those that must be there, and the band values of all windows, if they have any."""
    frame = docs.sparkSession.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)],
                                              "notice int, license string, text string")
    bands = ", ".join(_band(k, "runs", "i") for k in range(BANDS))
    worded = frame.where(F.col("text").rlike(r"[\p{L}\p{N}]")).withColumn("runs", F.expr(_RUNS))
    deciding = (frame.select("notice", F.explode(F.regexp_extract_all("text", F.lit(r"\[([^\]]*)\]"), F.lit(1))).alias("text"))
                .select("notice", F.explode(F.expr(_RUNS)).alias("run")).groupBy("notice").agg(F.collect_set("run").alias("deciding")))
    return worded.join(deciding, "notice", "left").select(
        "notice", "license", "runs", F.coalesce("deciding", F.expr("array()")).alias("deciding"), F.expr(
            f"if(size(runs) < {SPAN}, array(), transform(sequence(0, size(runs) - {SPAN}), i -> array({bands})))")
        .alias("windows"))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_share: float = 0.8) -> DataFrame:
    """``(doc_id, license, first_word, share)``: each notice that a row of ``docs(doc_id, text)`` holds,
    with the place of its best match, counted in words from 0."""
    known = _notices(docs, notices).collect()
    windows = {}  # band, value -> notice and place; band number BANDS holds the runs of short notices
    for row in known:
        for place, values in enumerate(row["windows"]):
            for band, value in enumerate(values):
                windows.setdefault((band, value), set()).add((row["notice"], place))
        if not row["windows"]:
            for place, run in enumerate(row["runs"]):
                windows.setdefault((BANDS, run), set()).add((row["notice"], place))
    looked_up = [", ".join(f"{value}L" if value > -(1 << 63) else "bigint('-9223372036854775808')"
                           for b, value in windows if b == band) or "null" for band in range(BANDS + 1)]
    hit = " or ".join(f"{_band(k, 'runs', 'i')} in ({values})" for k, values in enumerate(looked_up[:BANDS]))
    spark = docs.sparkSession
    places = spark.createDataFrame([(band, value, notice, place) for (band, value), of in windows.items()
                                    for notice, place in of], "band int, value bigint, notice int, place int")
    whole = spark.createDataFrame([(row["notice"], row["license"], row["runs"], row["deciding"]) for row in known],
                                  "notice int, license string, wanted array<bigint>, deciding array<bigint>")

    # A band's value is the smallest of its window's runs, so only windows that hold some run
    # of a notice can match; the others need no MinHash.
    own = ", ".join(f"{run}L" for run in {run for row in known for run in row["runs"]})
    last = f"(size(runs) - {SPAN})"
    around = (f"array_distinct(flatten(transform(filter(sequence(0, {last}), i -> runs[i] in ({own})"
              f" or runs[i + {SPAN - 1}] in ({own})), i -> sequence(greatest(i - {SPAN - 1}, 0),"
              f" least(i + {SPAN - 1}, {last})))))")
    short = f"filter(sequence(0, size(runs) - 1), i -> runs[i] in ({looked_up[BANDS]}))"
    hits = (f"if(not arrays_overlap(runs, array({own})), array(),"
            f" array_union({short}, if({last} < 0, array(), filter({around}, i -> {hit}))))" if known else "array()")
    longest = max((len(row["runs"]) for row in known), default=1)
    # Of each window that was retrieved, keep the surroundings only: the longest notice on either side.
    kept = (f"struct(at, greatest(at - {longest}, 0) as low,"
            f" slice(runs, greatest(at - {longest}, 0) + 1, {2 * longest + WINDOW}) as around)")
    found = (docs.where("text <> ''").select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        # The outer form keeps the planner from evaluating the scan once more as a filter.
        F.explode_outer(F.expr(f"transform(array({_RUNS}), runs -> transform({hits}, at -> {kept}))[0]")).alias("f"))
        .where("f is not null").select("doc_id", "f.*"))
    bands = ", ".join(f"struct({k} as band, {_band(k, 'around', '(at - low)')} as value)" for k in range(BANDS))
    bands += f", struct({BANDS} as band, around[at - low] as value)"
    near = found.withColumn("b", F.explode(F.expr(f"array({bands})")))
    matches = (near.join(F.broadcast(places), (F.col("b.band") == places["band"]) & (F.col("b.value") == places["value"]))
               .join(F.broadcast(whole), "notice")
               .withColumn("first_word", F.greatest(F.col("at") - F.col("place"), F.lit(0)))
               .withColumn("held", F.expr("slice(around, first_word - low + 1, size(wanted))"))
               .where("size(array_except(deciding, held)) = 0")
               .withColumn("share", F.expr("size(array_intersect(wanted, held)) / size(array_distinct(wanted))")))
    return (matches.where(F.col("share") >= min_share).groupBy("doc_id", "license")
            .agg(F.max(F.struct("share", (-F.col("first_word")).alias("back"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.back")).alias("first_word"), F.col("best.share").alias("share")))
