"""Travellers present by day against a count of every stay's days. All stays are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from starload import schemas
from starload.operators.codelists import STATE_FIELD
from starload.plans import capacity
from starload.plans.analytics import CodeLists
from starload.plans.inputs import pairs


def test_running_sums_equal_a_count_of_every_day(spark, small_dir):
    rng = random.Random(5)
    lists = CodeLists(pairs(spark, small_dir))
    listed = sorted(r.code for r in lists.of(STATE_FIELD).collect() if r.code != "99")[:2]
    as_of, start = dt.date(2016, 2, 10), dt.datetime(2016, 1, 1)
    stays = [(rng.choice([*listed, listed[0].lower(), None]), None if i % 11 == 0 else start + dt.timedelta(hours=rng.randint(0, 1100)),
              None if i % 3 == 0 else start + dt.timedelta(hours=rng.randint(0, 1500)), rng.randint(1, 3))
             for i in range(150)]
    row = {f.name: None for f in schemas.IMMIGRATIONS.fields}
    facts = spark.createDataFrame([row | {"address": a, "arrival_date": x, "departure_date": y, "count": n}
                                   for a, x, y, n in stays], schemas.IMMIGRATIONS)
    present, unknown = Counter(), Counter()
    for address, first, left, n in stays:
        if first is None or left is not None and left.date() < first.date():
            continue
        day, last = first.date(), min(left.date() if left else as_of, as_of)
        while day <= last:
            key = day, address if address in listed else "99"
            present[key] += n
            unknown[key] += 0 if left else n
            day += dt.timedelta(1)
    got = capacity.visitors_present_by_day_of(facts, lists, as_of).collect()
    assert {(r.day, r.state_code): (r.present, r.no_departure) for r in got} == {k: (present[k], unknown[k]) for k in present}
    assert len(got) == len(present)
