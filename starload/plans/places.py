"""Jobs on city demographics and the airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import columns as C
from starload.operators import codelists
from starload.operators.transforms import surrogate_key as add_surrogate_key
from starload.plans.analytics import city_figures
from starload.plans.inputs import airports, demographics, pairs

HOME_COUNTRY = "US"
EARTH_RADIUS_KM = 6371.0
DECIMAL = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def distinct_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (state_code, state, city) of the demographics, the city named ``name``."""
    return (demographics(spark, data_dir)
            .select("state_code", "state", F.col("city").alias("name")).distinct())


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense id from 0 for each airport in ident order."""
    keyed = add_surrogate_key(airports(spark, data_dir).select("ident"), ["ident"], "airport_id")
    return keyed.select("ident", "airport_id")


def demographics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """City demographics rolled up to states, each city counted once."""
    cities = city_figures(demographics(spark, data_dir))
    known = F.col("foreign_born").isNotNull()
    per_state = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum(F.when(known, F.col("total_population"))).alias("_known_population"))
    share = F.when(F.col("_known_population") > 0,
                   F.col("foreign_born") / F.col("_known_population"))
    return per_state.select("state_code", "cities", "population", "foreign_born",
                            share.cast("double").alias("foreign_born_share"))


def home_airports(airport_rows: DataFrame) -> DataFrame:
    """Home-country airports with ``state_code``: the region text after its first hyphen."""
    return (airport_rows.where(F.col("iso_country") == HOME_COUNTRY)
            .withColumn("state_code", F.regexp_extract("iso_region", "^[^-]*-(.*)$", 1)))


def airports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-country airports per state and airport type."""
    return (home_airports(airports(spark, data_dir))
            .groupBy("state_code", "type").agg(F.count(F.lit(1)).alias("airports")))


def normalise_place(c) -> F.Column:
    """Trimmed, inner whitespace runs closed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def match_airports_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-country airports linked to demographic cities by town name and state.

    Both sides are keyed on (state, normalised name); the city side is reduced
    to one spelling per key first, so the join is one-to-one per airport.
    """
    towns = (home_airports(airports(spark, data_dir)).where(F.col("municipality").isNotNull())
             .select("ident", "state_code", normalise_place(F.col("municipality")).alias("_town")))
    cities = (demographics(spark, data_dir)
              .select("state_code", F.regexp_replace("city", r"^\s+|\s+$", "").alias("city"),
                      normalise_place(F.col("city")).alias("_town"))
              .groupBy("state_code", "_town").agg(F.min("city").alias("city")))
    return towns.join(cities, ["state_code", "_town"]).select("ident", "city", "state_code")


def letter_pairs(names: DataFrame, key: str) -> DataFrame:
    """How often each pair of neighbouring characters occurs in ``name``, both ends marked."""
    marked = F.concat(F.lit("^"), F.col("name"), F.lit("$"))
    grams = F.transform(F.sequence(F.lit(1), F.length("name") + 1), lambda i: marked.substr(i, F.lit(2)))
    return (names.select("state_code", F.col("name").alias(key), F.explode(grams).alias("gram"))
            .groupBy("state_code", key, "gram").agg(F.count(F.lit(1)).alias(f"{key}_n")))


def similar_names(left: DataFrame, right: DataFrame, part: int = 5) -> DataFrame:
    """``(state_code, a, b, edits)``: names of one state that few edits turn into each other.

    Both inputs have ``state_code, name``. ``edits`` inserts, deletes or replaces single
    characters, at most one for every ``part`` characters of the longer name. An edit changes two
    pairs of neighbouring characters, so similar names share most of theirs: only names that do
    are compared.
    """
    a, b = letter_pairs(left.distinct(), "a"), letter_pairs(right.distinct(), "b")
    longer = F.greatest(F.length("a"), F.length("b"))
    most = F.floor(longer / part)
    return (a.join(b, ["state_code", "gram"]).groupBy("state_code", "a", "b")
            .agg(F.sum(F.least("a_n", "b_n")).alias("shared")).where(F.col("shared") >= longer + 1 - 2 * most)
            .select("state_code", "a", "b", F.levenshtein("a", "b").alias("edits")).where(F.col("edits") <= most))


def match_ports_to_cities_of(code_pairs: DataFrame, demo: DataFrame) -> DataFrame:
    """Each port with the city of its state whose name is spelt most like the port's, if any is.

    Case, accents and extra spaces don't count. Of equally similar cities the first by name is
    taken; ``population`` is its largest listed one. A repeated port code takes its last listing.
    """
    listing = F.struct("file_name", "line_no")
    ports = (codelists.lookup_ports(code_pairs).groupBy("port_code")
             .agg(F.max_by(F.struct("port_city", "port_state"), listing).alias("port"))
             .select("port_code", "port.*", C.comparable_name("port.port_city").alias("a")))
    cities = (demo.groupBy("state_code", F.btrim("city").alias("city")).agg(F.max("total_population").alias("population"))
              .withColumn("b", C.comparable_name("city")))
    similar = similar_names(ports.select(F.col("port_state").alias("state_code"), F.col("a").alias("name")),
                            cities.select("state_code", F.col("b").alias("name")))
    best = (similar.join(cities, ["state_code", "b"]).groupBy(F.col("state_code").alias("port_state"), "a")
            .agg(F.min(F.struct("edits", "city", "population")).alias("best")))
    return (ports.join(best, ["port_state", "a"], "left")
            .select("port_code", "port_city", "port_state", "best.city", "best.edits",
                    F.col("best.population").cast("bigint").alias("population")))


def match_ports_to_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports of entry linked to their city in the demographics, even where spelt differently."""
    return match_ports_to_cities_of(pairs(spark, data_dir), demographics(spark, data_dir))


def airports_nearby_of(airport_rows: DataFrame, km: float = 100.0) -> DataFrame:
    """``(ident, nearby, nearby_type, distance_km)`` for every two airports at most ``km`` apart.

    The distance runs over the surface of a sphere. Airports are points in space, sorted into
    cubes with edges of ``km``: whatever is near lies in the same or a neighbouring cube, also
    across the 180th meridian and at the poles. Airports without two valid coordinates take no part.
    """
    parts = [F.regexp_extract("coordinates", rf"^\s*{DECIMAL}\s*,\s*{DECIMAL}\s*$", i).try_cast("double") for i in (1, 2)]
    points = (airport_rows.select("ident", "type", parts[0].alias("longitude"), parts[1].alias("latitude"))
              .where("longitude between -180 and 180 and latitude between -90 and 90")
              .select("ident", "type", F.radians("longitude").alias("x"), F.radians("latitude").alias("y")))
    place = (F.cos("y") * F.cos("x"), F.cos("y") * F.sin("x"), F.sin("y"))
    cubes = points.select("*", *(F.floor(p * (EARTH_RADIUS_KM / km)).alias(f"c{i}") for i, p in enumerate(place)))
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    around = cubes.select(F.col("ident").alias("nearby"), F.col("type").alias("nearby_type"),
                          F.col("x").alias("x2"), F.col("y").alias("y2"), "c0", "c1", "c2")
    for i in range(3):
        around = around.withColumn("step", F.explode(steps)).withColumn(f"c{i}", F.col(f"c{i}") + F.col("step")).drop("step")
    half = (F.pow(F.sin((F.col("y2") - F.col("y")) / 2), 2)
            + F.cos("y") * F.cos("y2") * F.pow(F.sin((F.col("x2") - F.col("x")) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    return (cubes.join(around, ["c0", "c1", "c2"]).where("ident <> nearby")
            .select("ident", "nearby", "nearby_type", distance.alias("distance_km")).where(F.col("distance_km") <= km))


def airports_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every airport, the other airports within 100 km."""
    return airports_nearby_of(airports(spark, data_dir))
