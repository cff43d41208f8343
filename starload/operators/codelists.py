"""Code-list extraction from label description files.

A label file is text in which a comment header ``/* NAME - description */``
names a field and the ``code = 'label'`` lines below it list that field's
codes. The job runs over any number of files: lines are exploded from each
file's text, the field of each line comes from a window over its own file,
and each lookup is a filter of the resulting pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions import columns as C

# Field names of the five lookups in the label files.
COUNTRY_FIELD = "i94cit&i94res"
PORT_FIELD = "i94port"
MODE_FIELD = "i94mode"
STATE_FIELD = "i94addr"
VISA_FIELD = "i94visa"


def label_lines(files: DataFrame) -> DataFrame:
    """``(file_name, body)`` -> ``(file_name, line_no, line)``.

    Lines end at LF or CRLF; the CR is dropped, and text after the last line
    end is not a line. ``line_no`` counts from 1 in each file.
    """
    parts = files.select("file_name", F.posexplode(F.split("body", "\n")).alias("pos", "line"),
                         F.size(F.split("body", "\n")).alias("_parts"))
    return (parts.where(F.col("pos") < F.col("_parts") - 1)
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line")))


def collapsed_lines(files: DataFrame) -> DataFrame:
    """Lines with every whitespace run turned into one space: ``(file_name, line_no, text)``."""
    return label_lines(files).select("file_name", "line_no", C.collapse_whitespace("line").alias("text"))


def _classify(lines: DataFrame) -> DataFrame:
    """Add ``header_field`` and ``description`` to header lines (null elsewhere).

    A header holds both ``/*`` and ``-``. Its field is the text after the first
    ``*`` up to the next ``*``, before the first ``-``, trimmed, lower-cased,
    with `` & `` closed up to ``&``; an empty field makes no header.
    """
    text = F.col("text")
    segment = F.regexp_extract(text, r"^[^*]*\*([^*]*)", 1)
    name = F.lower(F.replace(F.btrim(F.substring_index(segment, "-", 1), F.lit(" ")),
                             F.lit(" & "), F.lit("&")))
    rest = F.when(segment.contains("-"),
                  F.btrim(F.regexp_extract(segment, r"^[^-]*-(.*)$", 1), F.lit(" "))).otherwise(F.lit(""))
    candidate = text.contains("/*") & text.contains("-")
    is_header = candidate & (name != "")
    return (lines
            .withColumn("header_field", F.when(is_header, name))
            .withColumn("description", F.when(is_header, rest)))


def label_sections(files: DataFrame) -> DataFrame:
    """Each line with the field of the nearest header at or above it in its file.

    Lines above a file's first header have a null field. The window is per
    file, so files never share state.
    """
    classified = _classify(collapsed_lines(files))
    w = (Window.partitionBy("file_name").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return classified.withColumn("field", F.last("header_field", ignorenulls=True).over(w))


def label_dictionary(files: DataFrame) -> DataFrame:
    """One ``(file_name, line_no, field, description)`` row per header line."""
    return (_classify(collapsed_lines(files))
            .where(F.col("header_field").isNotNull())
            .select("file_name", "line_no", F.col("header_field").alias("field"), "description"))


def raw_pairs(files: DataFrame) -> DataFrame:
    """Pair lines split at their first ``=``: ``(file_name, line_no, field, left, right)``.

    A pair line is a non-header line holding ``=`` below a header of its file,
    inside a comment or not.
    """
    sections = label_sections(files)
    parts = F.split(F.col("text"), "=", 2)
    return (sections
            .where(F.col("header_field").isNull() & F.col("field").isNotNull()
                   & F.col("text").contains("="))
            .select("file_name", "line_no", "field",
                    parts.getItem(0).alias("left"), parts.getItem(1).alias("right")))


def clean_tokens(files: DataFrame) -> DataFrame:
    """Both sides of each pair cleaned but not re-cased: ``(file_name, line_no, code, label)``."""
    return raw_pairs(files).select("file_name", "line_no",
                                   C.clean_token("left").alias("code"),
                                   C.clean_token("right").alias("label"))


def label_pairs(files: DataFrame) -> DataFrame:
    """Every code/label pair, cleaned and title-cased, with its field."""
    return raw_pairs(files).select(
        "file_name", "line_no", "field",
        C.title_case(C.clean_token("left")).alias("code"),
        C.title_case(C.clean_token("right")).alias("label"))


def _field(pairs: DataFrame, field: str) -> DataFrame:
    return pairs.where(F.col("field") == field)


def lookup_countries(pairs: DataFrame) -> DataFrame:
    """Country codes (whole numbers, null otherwise) and names, one row per pair."""
    return _field(pairs, COUNTRY_FIELD).select(
        C.int_code("code").alias("country_code"), F.col("label").alias("country_name"))


def lookup_ports(pairs: DataFrame, trim_state: bool = True) -> DataFrame:
    """Ports with city and state split at the last comma and codes upper-cased.

    The state part is upper-cased and, unless ``trim_state`` is false, trimmed
    so that it can match a state code.
    """
    state = C.upper_codes(C.split_state("label"))
    if trim_state:
        state = F.btrim(state, F.lit(" "))
    return _field(pairs, PORT_FIELD).select(
        "file_name", "line_no",
        C.upper_codes("code").alias("port_code"),
        F.col("label").alias("port_name"),
        C.split_city("label").alias("port_city"),
        state.alias("port_state"))


def lookup_modes(pairs: DataFrame) -> DataFrame:
    """Travel mode codes as whole numbers and their labels."""
    return _field(pairs, MODE_FIELD).select(
        C.int_code("code").alias("trans_code"), F.col("label").alias("trans_name"))


def lookup_states(pairs: DataFrame) -> DataFrame:
    """Address state codes, upper-cased text (99 stays text), and their names."""
    return _field(pairs, STATE_FIELD).select(
        C.upper_codes("code").alias("state_code"), F.col("label").alias("state_name"))


def lookup_visas(pairs: DataFrame) -> DataFrame:
    """Visa category codes as whole numbers and their labels."""
    return _field(pairs, VISA_FIELD).select(
        C.int_code("code").alias("reason_code"), F.col("label").alias("reason_travel"))


def latest_listing(pairs: DataFrame, field: str, code: str, label: str) -> DataFrame:
    """One label per code of ``field``: the last listing by file name, then line number."""
    rows = _field(pairs, field)
    ranked = rows.groupBy("code").agg(
        F.max_by("label", F.struct("file_name", "line_no")).alias("label"))
    return ranked.select(F.col("code").alias(code), F.col("label").alias(label))


def extract_code_lists(pairs: DataFrame) -> DataFrame:
    """The five lookups as one long table ``(lookup, code, name, port_city, port_state)``.

    Integer codes are written without leading zeros; port and state codes are text.
    """
    none = F.lit(None).cast("string")
    countries = lookup_countries(pairs).select(
        F.lit("countries").alias("lookup"), F.col("country_code").cast("string").alias("code"),
        F.col("country_name").alias("name"), none.alias("port_city"), none.alias("port_state"))
    ports = lookup_ports(pairs).select(
        F.lit("ports").alias("lookup"), F.col("port_code").alias("code"),
        F.col("port_name").alias("name"), "port_city", "port_state")
    modes = lookup_modes(pairs).select(
        F.lit("modes").alias("lookup"), F.col("trans_code").cast("string").alias("code"),
        F.col("trans_name").alias("name"), none.alias("port_city"), none.alias("port_state"))
    states = lookup_states(pairs).select(
        F.lit("states").alias("lookup"), F.col("state_code").alias("code"),
        F.col("state_name").alias("name"), none.alias("port_city"), none.alias("port_state"))
    visas = lookup_visas(pairs).select(
        F.lit("visas").alias("lookup"), F.col("reason_code").cast("string").alias("code"),
        F.col("reason_travel").alias("name"), none.alias("port_city"), none.alias("port_state"))
    return countries.unionByName(ports).unionByName(modes).unionByName(states).unionByName(visas)
