"""Brigade components and catalog search against brute-force versions."""

import datetime

from bombsight.operators import brigades as BR
from bombsight.operators import catalog as CA
from bombsight.sources.tables import REVIEW_SCHEMA, read_table


def _review(game, name, day, rating):
    return (hash((game, name, day, rating)) & 0xFFFF, game, name, "pc", rating, day, "en", "negative", "normal", "x", -0.5)


def test_components_match_union_find(spark):
    d1, d2, d3 = datetime.date(2024, 1, 10), datetime.date(2024, 3, 1), datetime.date(2024, 5, 1)
    rows = []
    # Three bomb days (20+ low ratings, no prior week): names shared across days chain them.
    for i in range(20):
        rows.append(_review("A", f"a{i}", d1, 0))
        rows.append(_review("B", f"b{i}", d2, 1))
        rows.append(_review("C", f"c{i}", d3, 2))
    rows.append(_review("A", "b3", d1, 0))   # links day A/d1 with B/d2
    rows.append(_review("C", "solo", d3, 9))  # high rating: not a bomb review
    rows.append(_review("A", "late", d1 + datetime.timedelta(days=1), 0))  # not a flagged day
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = {r.name: (r.component, r.component_size) for r in BR.brigade_components(df).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    days = {}
    for r in rows:
        if r[4] < 3 and r[5] in (d1, d2, d3):
            days.setdefault((r[1], r[5]), set()).add(r[2])
    for names in days.values():
        names = sorted(names)
        for n in names[1:]:
            parent[find(n)] = find(names[0])
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    assert got == expected


def test_search_catalog_matches_nested_loop(spark, odd):
    queries = read_table(spark, odd, "catalog_queries")
    catalog = read_table(spark, odd, "catalog_games")
    got = sorted((r.query_id, r.id) for r in CA.search_catalog(queries, catalog).collect())
    expected = []
    for q in queries.collect():
        text = (q.query or "").strip().lower()
        if not text:
            continue
        for g in catalog.collect():
            if text in g.name.lower():
                expected.append((q.query_id, g.id))
    assert got == sorted(expected)
