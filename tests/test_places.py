"""Similar names and near airports against comparisons of all pairs."""

from __future__ import annotations

import math
import random

from starload.functions import columns as C
from starload.plans import places


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_comparable_names(spark):
    names = {"  São   Paulo ": "sao paulo", "NÎMES": "nimes", "évry": "evry", "Øster\tås": "øster as", "": "", None: None}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.out for r in df.select("name", C.comparable_name("name").alias("out")).collect()} == names


def test_every_similar_name_is_found(spark):
    rng = random.Random(2)
    # Made-up names over few letters, so that many are nearly alike and pairs of letters repeat.
    left, right = ({"".join(rng.choice("aab ") for _ in range(rng.randint(0, 14))) for _ in range(130)} for _ in range(2))
    frames = [spark.createDataFrame([("XX", n) for n in names] + [(None, "aaaa")], "state_code string, name string")
              for names in (left, right)]
    got = {(r.a, r.b): r.edits for r in places.similar_names(*frames).collect()}
    expected = {(a, b): _edits(a, b) for a in left for b in right if 5 * _edits(a, b) <= max(len(a), len(b))}
    assert got == expected and any(expected.values())


def test_misspelt_port_finds_its_city(spark):
    # Made-up ports and cities.
    pairs = spark.createDataFrame(
        [("a", 1, "i94port", "Abc", "Old Name, XX"), ("b", 1, "i94port", "Abc", "Port Sanderso, XX"),
         ("a", 2, "i94port", "Def", "Sandersonville, YY"), ("a", 3, "i94port", "Ghi", "Nowhere")],
        "file_name string, line_no int, field string, code string, label string")
    demo = spark.createDataFrame(
        [("Port Sanderson ", "XX", 5), ("Port Sanderson", "XX", 7), ("Port Sandersom", "XX", 9), ("Old Name", "YY", 1)],
        "city string, state_code string, total_population int")
    got = {r.port_code: tuple(r)[1:] for r in places.match_ports_to_cities_of(pairs, demo).collect()}
    assert got == {"ABC": ("Port Sanderso", "XX", "Port Sandersom", 1, 9), "DEF": ("Sandersonville", "YY", None, None, None),
                   "GHI": ("Nowhere", None, None, None, None)}


def test_airports_near_the_date_line_and_the_poles(spark):
    rng = random.Random(4)
    spots = [(rng.uniform(-1, 1) + 180 * rng.choice((-1, 1)), rng.uniform(-1, 1)) for _ in range(120)]
    spots += [(rng.uniform(-180, 180), rng.choice((-1, 1)) * rng.uniform(88.5, 90)) for _ in range(120)]
    spots = [(x - 360 * (x > 180) + 360 * (x < -180), y) for x, y in spots] + [(10.0, 50.0), (10.0, 50.0), (0.0, 90.0)]
    texts = [f" {x!r} , {y!r}" for x, y in spots] + ["10,50,1", "10", None, "181, 0", "x, 1"]
    df = spark.createDataFrame([(f"A{i}", "heliport", t) for i, t in enumerate(texts)],
                               "ident string, type string, coordinates string")

    def vector(x, y):
        x, y = math.radians(x), math.radians(y)
        return math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)

    expected = {}
    for i, a in enumerate(spots):
        for j, b in enumerate(spots):
            km = 2 * 6371 * math.asin(min(1, math.dist(vector(*a), vector(*b)) / 2))
            if i != j and km <= 100:
                expected[f"A{i}", f"A{j}"] = km
    got = {(r.ident, r.nearby): r.distance_km for r in places.airports_nearby_of(df).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 for k in got)
