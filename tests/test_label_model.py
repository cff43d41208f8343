"""Label parsing compared with a plain-Python model of the same rules on
randomly generated label files."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starload.operators import codelists


def _clean(x: str) -> str:
    return x.strip(";").strip(" ").replace("'", "").strip(" ")


def model_pairs(files):
    out = []
    for name, body in files:
        field = None
        for no, line in enumerate(body.split("\n")[:-1], 1):
            line = line[:-1] if line.endswith("\r") else line
            text = re.sub(r"[ \t\r\n\f\v]+", " ", line)
            segment = text.split("*")[1] if "*" in text else ""
            head = segment.split("-", 1)[0].strip(" ").replace(" & ", "&").lower()
            if "/*" in text and "-" in text and head != "":
                field = head
                continue
            if "=" in text and field is not None:
                left, right = text.split("=", 1)
                out.append((name, no, field, _clean(left).title(), _clean(right).title()))
    return sorted(out)


WORDS = st.sampled_from(["ALPHA", "beta", "O''NEIL", "NEW-TOWN", "ST.", "X9", "A/B", "CO, LTD", "2ND"])
GAP = st.sampled_from(["", " ", "  ", "\t", " \t "])

HEADER = st.builds(lambda a, b, g, d, closed: f"{g}/* {a}{b} - {d}{' */' if closed else ''}",
                   WORDS, st.sampled_from(["", " & OTHER", "&X"]), GAP, WORDS, st.booleans())
NOTE = st.builds(lambda w: f"/* {w} has no dash */", st.sampled_from(["NOTE", "SEEN", "AB"]))
PAIR = st.builds(lambda g1, c, g2, g3, lab, end: f"{g1}'{c}'{g2}={g3}'{lab}'{end}",
                 GAP, WORDS, GAP, GAP, WORDS, st.sampled_from(["", " ;", ";"]))
NUMBER_PAIR = st.builds(lambda g, n, lab: f"{g}{n} = '{lab}'", GAP, st.integers(0, 999), WORDS)
OTHER = st.sampled_from(["", "value $x", ";", "proc format x=1 ;", "*/", "run ;"])
LINE = st.one_of(HEADER, NOTE, PAIR, NUMBER_PAIR, OTHER)


@st.composite
def label_file(draw):
    lines = draw(st.lists(LINE, min_size=1, max_size=25))
    end = draw(st.sampled_from(["\n", "\r\n"]))
    tail = draw(st.sampled_from(["", "trailing = 'x'"]))
    return end.join(lines) + end + tail


@settings(max_examples=15, deadline=None)
@given(st.lists(label_file(), min_size=1, max_size=3))
def test_pairs_match_the_model(spark, bodies):
    files = [(f"f{i}.sas", body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(files, "file_name string, body string")
    got = sorted(tuple(r) for r in codelists.label_pairs(df).collect())
    assert got == model_pairs(files)
