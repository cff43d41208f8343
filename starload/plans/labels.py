"""Jobs that read the code-list description files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import columns as C
from starload.operators import codelists
from starload.plans.inputs import airports, label_files, pairs
from starload.schemas import struct_of
from starload.session import run_dir
from starload.sources.readers import read_delimited
from starload.sources.sinks import write_csv

# File name (without extension) of each lookup's CSV file.
LOOKUP_FILES = {
    "countries": "i94cit&i94res", "ports": "i94port", "modes": "i94mode",
    "states": "i94addr", "visas": "i94visa",
}

LOOKUP_LONG = struct_of(
    "code string, name string, port_city string, port_state string")


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label file lines with whitespace runs closed to one space."""
    return codelists.collapsed_lines(label_files(spark, data_dir))


def label_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label file line with the field of the nearest header above it."""
    return codelists.label_sections(label_files(spark, data_dir)).select("file_name", "line_no", "field")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary: one field and description per header line."""
    return codelists.label_dictionary(label_files(spark, data_dir))


def label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code/label pair, cleaned and title-cased, with its field."""
    return pairs(spark, data_dir)


def clean_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides of each pair cleaned, case unchanged."""
    return codelists.clean_tokens(label_files(spark, data_dir))


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport names title-cased, as code-list labels are shown."""
    return airports(spark, data_dir).select("ident", C.title_case("name").alias("titled"))


def upper_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port and state codes upper-cased again after title-casing."""
    return (pairs(spark, data_dir)
            .where(F.col("field").isin(codelists.PORT_FIELD, codelists.STATE_FIELD))
            .select("file_name", "line_no", "field", C.upper_codes("code").alias("code")))


def split_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port labels split at their last comma, the state part left as written."""
    return (pairs(spark, data_dir).where(F.col("field") == codelists.PORT_FIELD)
            .select("file_name", "line_no", F.col("label").alias("port_name"),
                    C.split_city("label").alias("port_city"), C.split_state("label").alias("port_state")))


def lookup_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country code list used for citizenship and residence."""
    return codelists.lookup_countries(pairs(spark, data_dir))


def lookup_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The port list with city, state and upper-case codes."""
    return codelists.lookup_ports(pairs(spark, data_dir))


def lookup_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travel mode list."""
    return codelists.lookup_modes(pairs(spark, data_dir))


def lookup_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address state list with its catch-all code."""
    return codelists.lookup_states(pairs(spark, data_dir))


def lookup_visas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visa category list, found inside the field's comment."""
    return codelists.lookup_visas(pairs(spark, data_dir))


def write_code_lists(spark: SparkSession, files: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV file per lookup under ``out_dir`` (replacing old ones) and
    return the five lookups read back from those files as one long table.

    Values keep their leading and trailing spaces in the files.
    """
    long = codelists.extract_code_lists(codelists.label_pairs(files)).cache()
    try:
        for lookup, file_stem in LOOKUP_FILES.items():
            write_csv(long.where(F.col("lookup") == lookup).drop("lookup"),
                      os.path.join(out_dir, file_stem), single_file=True)
    finally:
        long.unpersist()
    frames = [read_delimited(spark, os.path.join(out_dir, stem), LOOKUP_LONG)
              .select(F.lit(lookup).alias("lookup"), "*")
              for lookup, stem in LOOKUP_FILES.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extract_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn the label files into the five lookups, written as CSV files and read back."""
    return write_code_lists(spark, label_files(spark, data_dir), run_dir(spark, "code_lists"))


# Typed schemas of the lookup files that are read back as tables.
LOOKUP_FILE_SCHEMAS = {
    "countries": struct_of("country_code int, country_name string, port_city string, port_state string"),
    "visas": struct_of("reason_code int, reason_travel string, port_city string, port_state string"),
    "modes": struct_of("trans_code int, trans_name string, port_city string, port_state string"),
}


def scan_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lookup files, then read the country, visa and mode files back with
    declared integer codes (inference would turn ``060`` into 60 only by accident).

    Columns: lookup, code, name.
    """
    out_dir = run_dir(spark, "scan_lookup_csv")
    write_code_lists(spark, label_files(spark, data_dir), out_dir)
    frames = []
    for lookup, schema in LOOKUP_FILE_SCHEMAS.items():
        code, name = schema.fieldNames()[:2]
        rows = read_delimited(spark, os.path.join(out_dir, LOOKUP_FILES[lookup]), schema,
                              header=True, check_header=False)
        frames.append(rows.select(F.lit(lookup).alias("lookup"), F.col(code).alias("code"),
                                  F.col(name).alias("name")))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The port lookup written as a CSV file, returned as the file's text lines
    (header first), so quoting and kept spaces can be seen."""
    out = os.path.join(run_dir(spark, "sink_csv"), "ports")
    ports = codelists.lookup_ports(pairs(spark, data_dir)).drop("file_name", "line_no")
    write_csv(ports, out, single_file=True)
    return spark.read.text(out).select(F.col("value").alias("line"))
