"""Code-list extraction on a small invented label file, with LF and CRLF line
ends, tabs around ``=`` and the same text split over two files."""

from __future__ import annotations

from starload.operators import codelists

# Invented label text covering headers, pairs, quotes and comments.
LABEL_TEXT = """proc format library=demo ;

/* YR - Four-digit year */

/* HOME & BORN - Country codes */
value land
   7 =  'NORTH-EAST ISLES/U.K. SIDE '
  12 =  'OSTRA, UPPER' ;

/* SEEN is a day count */

/* GATE - Entry points, described
   on two lines */
value $gate
  'AAA'\t=\t'PORT O''HARA, ZZ     '
  'B2B' = 'MILL, OLD TOWN, YY'
  '007' = 'NO CODE (X9X)'
  'CC ' = 'FERRY,XX (SUB)'
;

/* WHY - Reasons:
   1 = work
*/
"""

EXPECTED_PAIRS = [
    ("home&born", "7", "North-East Isles/U.K. Side"),
    ("home&born", "12", "Ostra, Upper"),
    ("gate", "Aaa", "Port Ohara, Zz"),
    ("gate", "B2B", "Mill, Old Town, Yy"),
    ("gate", "007", "No Code (X9X)"),
    ("gate", "Cc", "Ferry,Xx (Sub)"),
    ("why", "1", "Work"),
]


def _files(spark, bodies):
    return spark.createDataFrame(list(bodies.items()), "file_name string, body string")


def test_dictionary_and_pairs_with_lf_and_crlf(spark):
    for body in (LABEL_TEXT, LABEL_TEXT.replace("\n", "\r\n")):
        files = _files(spark, {"a.sas": body})
        fields = [r.field for r in codelists.label_dictionary(files).orderBy("line_no").collect()]
        assert fields == ["yr", "home&born", "gate", "why"]
        pairs = [(r.field, r.code, r.label) for r in codelists.label_pairs(files).orderBy("line_no").collect()]
        assert pairs == EXPECTED_PAIRS


def test_description_keeps_first_line_only(spark):
    files = _files(spark, {"a.sas": LABEL_TEXT})
    desc = {r.field: r.description for r in codelists.label_dictionary(files).collect()}
    assert desc["gate"] == "Entry points, described"
    assert desc["why"] == "Reasons:"


def test_files_keep_their_own_sections(spark):
    head, tail = LABEL_TEXT.split("/* GATE")
    files = _files(spark, {"b.sas": "/* GATE" + tail, "a.sas": head + "  'ZZZ' = 'ORPHAN'\n"})
    sections = codelists.label_sections(files)
    first_b = sections.where("file_name = 'b.sas' and line_no = 1").first()
    assert first_b.field == "gate"
    orphan = codelists.label_pairs(files).where("code = 'Zzz'").first()
    assert orphan.field == "home&born" and orphan.file_name == "a.sas"


def test_pairs_above_first_header_and_trailing_text_are_ignored(spark):
    body = "options x=1 ;\n/* A - first */\n 1 = 'ONE'\n 2 = 'TWO'"
    pairs = codelists.label_pairs(_files(spark, {"a.sas": body})).collect()
    assert [(p.line_no, p.code, p.label) for p in pairs] == [(3, "1", "One")]


def test_lookups(spark):
    files = _files(spark, {"a.sas": LABEL_TEXT.replace("/* GATE", "/* I94PORT").replace(
        "/* HOME & BORN", "/* I94CIT & I94RES")})
    pairs = codelists.label_pairs(files)
    countries = sorted(tuple(r) for r in codelists.lookup_countries(pairs).collect())
    assert countries == [(7, "North-East Isles/U.K. Side"), (12, "Ostra, Upper")]
    ports = {r.port_code: r for r in codelists.lookup_ports(pairs).collect()}
    assert ports["AAA"].port_city == "Port Ohara" and ports["AAA"].port_state == "ZZ"
    assert ports["B2B"].port_state == "YY"
    assert ports["007"].port_state is None and ports["007"].port_city == "No Code (X9X)"
    assert ports["CC"].port_state == "XX (SUB)"
    untrimmed = {r.port_code: r for r in codelists.lookup_ports(pairs, trim_state=False).collect()}
    assert untrimmed["AAA"].port_state == " ZZ"


def test_header_without_dash_does_not_start_a_section(spark):
    body = "/* A - first */\n 1 = 'ONE'\n/* B has no dash */\n 2 = 'TWO'\n"
    pairs = codelists.label_pairs(_files(spark, {"a.sas": body})).collect()
    assert {p.field for p in pairs} == {"a"}
