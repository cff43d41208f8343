"""Column -> Column helpers for arrival records and code-list text.

Every helper returns a native expression, so it stays inside whole-stage code
generation and never calls Python per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day counts in the raw records start here.
EPOCH_1960 = "1960-01-01 00:00:00"
SECONDS_PER_DAY = 86400
MAX_ABS_DAYS = 100_000_000

# Travel mode codes and their labels; every other value is "Not Reported".
MODE_LABELS = {1: "Air", 2: "Sea", 3: "Land"}
# Visa category codes and their labels; every other value is "Not Reported".
VISA_LABELS = {1: "Business", 2: "Pleasure", 3: "Student"}
NOT_REPORTED = "Not Reported"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_to(c: ColumnOrName, type_name: str = "int") -> Column:
    """Whole number toward zero; null for null, NaN, infinities and values out of range."""
    return _col(c).try_cast(type_name)


def days_since_1960(c: ColumnOrName) -> Column:
    """1960-01-01 plus ``c`` days as ``timestamp_ntz``, cut toward zero to whole seconds.

    Null and NaN give null rather than a sentinel date.
    """
    x = _col(c)
    # Beyond about 270,000 years the microsecond count would overflow; such values are null.
    in_range = ~F.isnan(x) & (F.abs(x) < MAX_ABS_DAYS)
    seconds = F.when(in_range, x * SECONDS_PER_DAY).try_cast("bigint")
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH_1960).cast("timestamp_ntz"))


def date_since_1960(c: ColumnOrName) -> Column:
    """1960-01-01 plus the whole part of ``c`` in days, as a date; null for null, NaN and absurd counts."""
    x = _col(c)
    return F.date_add(F.lit(EPOCH_1960).cast("date"), F.when(F.abs(x) < MAX_ABS_DAYS, x).try_cast("int"))


def _eight_digit_date(x: Column, year_at: int, month_at: int, day_at: int) -> Column:
    """A date from eight digits with year, month and day at the given positions;
    null unless the text is exactly eight digits naming a real calendar date.

    Built from the parts rather than through a date pattern, which is cheaper
    per row and gives the same dates.
    """
    def part(at: int, n: int) -> Column:
        return F.substring(x, at, n).cast("int")

    stamp = F.try_make_timestamp_ntz(part(year_at, 4), part(month_at, 2), part(day_at, 2),
                                     F.lit(0), F.lit(0), F.lit(0))
    return F.when(x.rlike("^[0-9]{8}$"), F.to_date(stamp))


def parse_mmddyyyy(c: ColumnOrName) -> Column:
    """Date from exactly eight digits read as month, day, year; otherwise null."""
    return _eight_digit_date(_col(c), year_at=5, month_at=1, day_at=3)


def parse_yyyymmdd(c: ColumnOrName) -> Column:
    """Date from exactly eight digits read as year, month, day; otherwise null."""
    return _eight_digit_date(_col(c), year_at=1, month_at=5, day_at=7)


def decode_codes(c: ColumnOrName, labels: Mapping[int, str], default: str = NOT_REPORTED) -> Column:
    """Label a numeric code by exact equality; anything else, null included, gets ``default``."""
    x = _col(c)
    expr = None
    for code, label in labels.items():
        expr = F.when(x == code, label) if expr is None else expr.when(x == code, label)
    return expr.otherwise(default)


def decode_mode(c: ColumnOrName) -> Column:
    """Travel mode label: Air, Sea, Land, or Not Reported for anything else."""
    return decode_codes(c, MODE_LABELS)


def decode_visa(c: ColumnOrName) -> Column:
    """Visa category label: Business, Pleasure, Student, or Not Reported for anything else."""
    return decode_codes(c, VISA_LABELS)


def collapse_whitespace(c: ColumnOrName) -> Column:
    """Each run of whitespace becomes one space, at the ends as well."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def clean_token(c: ColumnOrName) -> Column:
    """Strip ``;`` at both ends, trim spaces, delete every apostrophe, trim again."""
    x = F.btrim(_col(c), F.lit(";"))
    x = F.btrim(x, F.lit(" "))
    x = F.translate(x, "'", "")
    return F.btrim(x, F.lit(" "))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    Letters include accented ones; digits, spaces and punctuation end a run, so
    ``o'hara 2nd north-east`` becomes ``O'Hara 2Nd North-East``. Unlike
    ``initcap``, which only breaks at spaces.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)

    def same_length(changed, original):
        # A few letters change length when re-cased (such as a sharp s); they stay as written.
        return F.when(F.length(changed) == F.length(original), changed).otherwise(original)

    def title_run(run):
        head, tail = F.substring(run, 1, 1), F.substring(run, 2, 1 << 30)
        return F.concat(same_length(F.upper(head), head), same_length(F.lower(tail), tail))

    titled = F.transform(runs, lambda run: F.when(run.rlike(r"^\p{L}"), title_run(run)).otherwise(run))
    return F.array_join(titled, "")


def upper_codes(c: ColumnOrName) -> Column:
    """Every letter upper-cased; digits and other characters unchanged."""
    return F.upper(_col(c))


def split_city(c: ColumnOrName) -> Column:
    """Text before the last comma, or all of it when there is none."""
    return F.regexp_replace(_col(c), ",[^,]*$", "")


def split_state(c: ColumnOrName) -> Column:
    """Text after the last comma, unchanged; null when there is no comma."""
    x = _col(c)
    return F.when(x.contains(","), F.substring_index(x, ",", -1))


def int_code(c: ColumnOrName) -> Column:
    """A code written as a whole number, as an int; null for anything else."""
    x = _col(c)
    return F.when(x.rlike("^[+-]?[0-9]+$"), x.try_cast("int"))


@functools.cache
def _accented_letters() -> tuple[str, str]:
    """Every letter written as a base letter with marks, and the base letters in the same order."""
    bases = {chr(i): unicodedata.normalize("NFD", chr(i))[0] for i in range(0xC0, sys.maxunicode + 1)
             if unicodedata.decomposition(chr(i)) and unicodedata.category(chr(i)) in ("Ll", "Lu")
             and all(unicodedata.combining(m) for m in unicodedata.normalize("NFD", chr(i))[1:])
             and not unicodedata.decomposition(chr(i)).startswith("<")}
    return "".join(bases), "".join(bases.values())


def comparable_name(c: ColumnOrName) -> Column:
    """A name for comparison: trimmed, inner white space as one space, lower-case, without accents."""
    accented, plain = _accented_letters()
    x = F.lower(F.btrim(collapse_whitespace(c), F.lit(" ")))
    return F.regexp_replace(F.translate(x, accented, plain), r"\p{Mn}", "")
