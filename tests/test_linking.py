"""Connected components against a brute-force union-find on small graphs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from starload.operators.linking import component_sizes, connected_components


def _brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in edges:
        find(node)
        if key is not None:
            by_key.setdefault(key, []).append(node)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.one_of(st.none(), st.sampled_from("abcdefghij"))),
                min_size=1, max_size=50))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(df)).collect()}
    assert got == _brute(edges)
    direct = {r.node: (r.component, r.size) for r in connected_components(df, sizes=True).collect()}
    assert direct == got


def test_long_chain_and_hot_key(spark):
    chain = [(i, f"c{i}") for i in range(1, 40)] + [(i + 1, f"c{i}") for i in range(1, 40)]
    hot = [(1000 + i, "hot") for i in range(300)]
    lonely = [(5000, None), (5001, "solo")]
    edges = chain + hot + lonely
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(df)).collect()}
    assert got == _brute(edges)


def test_link_repeat_visitors_on_the_tables(spark, small_dir, odd_dir):
    from starload.plans.travellers import link_repeat_visitors
    from tests.compare import duck

    for folder in (small_dir, odd_dir):
        raw = duck(folder).sql(
            "select distinct try_cast(trunc(cicid) as bigint), insnum, try_cast(trunc(admnum) as bigint) "
            "from arrivals_raw").fetchall()
        edges = [(c, f"i:{ins}" if ins is not None else None) for c, ins, _ in raw]
        edges += [(c, f"a:{adm}" if adm is not None else None) for c, _, adm in raw]
        got = {r.cicid: (r.traveller_id, r.records) for r in link_repeat_visitors(spark, folder).collect()}
        assert got == _brute(edges)


def test_days_between_visits(spark, small_dir):
    from starload.plans.analytics import CodeLists
    from starload.plans.inputs import pairs
    from starload.plans.travellers import repeat_visit_intervals_of, visit_intervals
    from tests.test_transforms import _raw, _rec

    # Made-up records: traveller 1 arrives on days 10, 14, 15 and 25; traveller 5 on days 3 and 9.
    raw = _raw(spark, [_rec(1, 1, arrdate=14.0, i94cit=1.0), _rec(2, 1, arrdate=10.7, i94cit=2.0),
                       _rec(3, 1, arrdate=15.0), _rec(3, 1, arrdate=15.0), _rec(4, 1, arrdate=25.0),
                       _rec(9, 1, arrdate=None), _rec(5, 2, arrdate=3.0), _rec(6, 2, arrdate=9.0), _rec(7, 2, arrdate=9.2),
                       _rec(8, 8, arrdate=9.0, i94cit=1.0)])
    owner = {1: 1, 2: 1, 3: 1, 4: 1, 9: 1, 5: 5, 6: 5, 7: 5, 8: 8}
    travellers = spark.createDataFrame(list(owner.items()), "cicid long, traveller_id long")
    found = visit_intervals(raw, travellers)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 1), (1, 1, 10), (1, 1, 4), (5, None, 6)]
    report = repeat_visit_intervals_of(found.withColumn("citizenship", found["citizenship"] * 0 - 1),
                                       CodeLists(pairs(spark, small_dir)))
    assert [tuple(r) for r in report.collect()] == [("Unknown", 2, 4, 5.25, 5.0)]  # lengths 1, 4, 6, 10
    odd = repeat_visit_intervals_of(found.where("traveller_id = 1").withColumn("citizenship", found["citizenship"] * 0),
                                    CodeLists(pairs(spark, small_dir)))
    assert [tuple(r) for r in odd.collect()] == [("Unknown", 1, 3, 5.0, 4.0)]
