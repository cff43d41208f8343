"""Table registry: schema, key columns and not-null columns of every star table.

Jobs look tables up here by name, so a misspelt name fails before anything is
dropped or written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct_of(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` with flat column types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw arrival records as exported: 28 columns, numbers as doubles.
RAW_ARRIVALS = struct_of(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, "
    "i94visa double, count double, dtadfile string, visapost string, occup string, "
    "entdepa string, entdepd string, entdepu string, matflag string, biryear double, "
    "dtaddto string, gender string, insnum string, airline string, admnum double, "
    "fltno string, visatype string")

# Raw columns that the fact table leaves out.
RAW_DROPPED = ("dtadfile", "visapost", "matflag")

# Fact column names, in the order of the raw columns they come from once the
# dropped ones are removed.
FACT_NAMES = (
    "cicid", "year", "month", "citizenship", "country", "port", "arrival_date", "mode",
    "address", "departure_date", "age", "visa", "count", "occupation", "arrival_flag",
    "departure_flag", "update_flag", "birth_year", "date_allowed_to", "gender",
    "ins_number", "airline", "admission_number", "flight_number", "visa_type")

IMMIGRATIONS = struct_of(
    "cicid bigint, year int, month int, citizenship int, country int, port string, "
    "arrival_date timestamp_ntz, mode int, address string, departure_date timestamp_ntz, "
    "age int, visa int, count int, occupation string, arrival_flag string, "
    "departure_flag string, update_flag string, birth_year int, date_allowed_to date, "
    "gender string, ins_number string, airline string, admission_number bigint, "
    "flight_number string, visa_type string")

DECODED_VIEW = struct_of(
    "cicid bigint, i94yr int, i94mon int, i94cit int, i94res int, i94port string, "
    "arrival_date timestamp_ntz, mode int, mode_text string, i94addr string, "
    "departure_date timestamp_ntz, i94bir int, visa int, visa_text string, matflag string, "
    "biryear int, gender string, airline string, admnum bigint, fltno string, visatype string")

# Demographics file columns, in file order.
DEMOGRAPHICS_FILE = struct_of(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, foreign_born int, "
    "average_household_size double, state_code string, race string, count int")

DEMOGRAPHICS = struct_of(
    "city string, median_age double, male_population int, female_population int, "
    "total_population int, number_of_veterans int, foreign_born int, "
    "average_household_size double, race string, count int, state string, state_code string")

# Airport code file columns, in file order.
AIRPORTS_FILE = struct_of(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string")

AIRPORT_CODES = struct_of(
    "id_airport string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string")

CITIES = struct_of("city_id int, name string, state string, state_code string")
COUNTRIES = struct_of("country_id int, country string")
VISA_CODES = struct_of("visa_id int, type string")
TRAVEL_MODE = struct_of("travel_id int, transportation string")
PORTS = struct_of("port_code string, port_name string, port_city string, port_state string")
STATES = struct_of("state_code string, state_name string")

LABEL_TEXTS = struct_of("file_name string, body string")


@dataclass(frozen=True)
class TableSpec:
    """A star table: its schema, the columns that must be unique together, and
    the columns that must never be null."""

    name: str
    schema: T.StructType
    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        """Column names in table order."""
        return [f.name for f in self.schema.fields]


REGISTRY: dict[str, TableSpec] = {
    spec.name: spec for spec in (
        TableSpec("immigrations", IMMIGRATIONS, (("cicid",), ("admission_number",)),
                  ("cicid", "admission_number"), ("country", "arrival_date", "cicid")),
        TableSpec("countries", COUNTRIES, (("country_id",),), ("country_id",)),
        TableSpec("demographics", DEMOGRAPHICS, (("city", "state_code", "race"),),
                  ("city", "state_code", "race")),
        TableSpec("cities", CITIES, (("city_id",),), ("city_id",)),
        TableSpec("airport_codes", AIRPORT_CODES, (("id_airport",),), ("id_airport",)),
        TableSpec("visa_codes", VISA_CODES, (("visa_id",),), ("visa_id",)),
        TableSpec("travel_mode", TRAVEL_MODE, (("travel_id",),), ("travel_id",)),
        TableSpec("ports", PORTS, (("port_code",),), ("port_code",)),
        TableSpec("states", STATES, (("state_code",),), ("state_code",)),
    )
}

STAR_TABLES = tuple(REGISTRY)


def _origins(source: str, meanings: dict[str, tuple[str | None, str]]) -> dict[str, tuple[str, str | None, str]]:
    return {column: (source, field, meaning) for column, (field, meaning) in meanings.items()}


# What the fact columns hold, in the order of FACT_NAMES.
_FACT_MEANINGS = (
    "Record id", "Year of arrival", "Month of arrival", "Country of citizenship, as a code",
    "Country of residence, as a code", "Port of entry, as a code", "Date of arrival", "Mode of travel, as a code",
    "State of the first address", "Date of departure", "Age in years", "Visa category, as a code",
    "Weight of the record in totals", "Occupation in the country", "Arrival flag", "Departure flag", "Update flag",
    "Year of birth", "Date until which the stay is admitted", "Gender", "Service number", "Airline of arrival",
    "Admission number", "Flight number", "Class of admission")

# Where each column of the star tables comes from: raw table, field there, and what it holds.
ORIGINS: dict[str, dict[str, tuple[str, str | None, str]]] = {
    "immigrations": _origins("arrivals_raw", dict(zip(FACT_NAMES, zip(
        (c for c in RAW_ARRIVALS.fieldNames() if c not in RAW_DROPPED), _FACT_MEANINGS, strict=True), strict=True))),
    "demographics": _origins("city_demographics", {
        "city": ("city", "City name"),
        "median_age": ("median_age", "Median age of the city's people"),
        "male_population": ("male_population", "Male people of the city"),
        "female_population": ("female_population", "Female people of the city"),
        "total_population": ("total_population", "All people of the city"),
        "number_of_veterans": ("number_of_veterans", "Veterans in the city"),
        "foreign_born": ("foreign_born", "People of the city born abroad"),
        "average_household_size": ("average_household_size", "People per household of the city"),
        "race": ("race", "Race group that the row counts"),
        "count": ("count", "People of the race group in the city"),
        "state": ("state", "State name"),
        "state_code": ("state_code", "Two-letter state code"),
    }),
    "airport_codes": _origins("airport_list", {
        "id_airport": ("ident", "Airport id"),
        "type": ("type", "Kind and size of the airport"),
        "name": ("name", "Airport name"),
        "elevation_ft": ("elevation_ft", "Height above the sea in feet"),
        "continent": ("continent", "Two-letter continent code"),
        "iso_country": ("iso_country", "Two-letter country code"),
        "iso_region": ("iso_region", "Country and region code"),
        "municipality": ("municipality", "Town that the airport serves"),
        "gps_code": ("gps_code", "Code for navigation"),
        "iata_code": ("iata_code", "Code on tickets and baggage"),
        "local_code": ("local_code", "Code within the country"),
        "coordinates": ("coordinates", "Longitude and latitude in degrees"),
    }),
    "cities": _origins("city_demographics", {
        "city_id": (None, "Number of the city, from 0 in the order of state and name"),
        "name": ("city", "City name"),
        "state": ("state", "State name"),
        "state_code": ("state_code", "Two-letter state code"),
    }),
    "countries": _origins("label_texts", {
        "country_id": ("i94cit&i94res", "Country code of citizenship and residence"),
        "country": ("i94cit&i94res", "Country name"),
    }),
    "visa_codes": _origins("label_texts", {
        "visa_id": ("i94visa", "Visa category code"),
        "type": ("i94visa", "Visa category"),
    }),
    "travel_mode": _origins("label_texts", {
        "travel_id": ("i94mode", "Travel mode code"),
        "transportation": ("i94mode", "Travel mode"),
    }),
    "ports": _origins("label_texts", {
        "port_code": ("i94port", "Port of entry code"),
        "port_name": ("i94port", "Port name with its state or country"),
        "port_city": ("i94port", "City part of the port name"),
        "port_state": ("i94port", "State or country part of the port name"),
    }),
    "states": _origins("label_texts", {
        "state_code": ("i94addr", "State code of addresses"),
        "state_name": ("i94addr", "State name"),
    }),
}


def spec(name: str) -> TableSpec:
    """Look a table up, failing on an unknown name."""
    try:
        return REGISTRY[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(REGISTRY)}") from None
