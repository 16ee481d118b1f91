"""Connected components over long chains, hubs and odd links."""

from bombsight.functions.components import connected_components
from bombsight.operators.brigades import connected_names
from bombsight.session import new_run_dir


def test_long_chain_hub_and_odd_links(spark):
    links = [(i, i + 1) for i in range(10, 200)] + [(500, i) for i in range(501, 560)] + [(7, 7), (3, None), (2, 1), (1, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), new_run_dir(spark, "t")).collect()
    expected = {i: 10 for i in range(10, 201)} | {i: 500 for i in range(500, 560)} | {7: 7, 1: 1, 2: 1}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_brigade_of_a_hundred_and_fifty_linked_days(spark):
    edges = [(f"n{i:04d}", f"d{i + k}") for i in range(150) for k in (0, 1)]
    found = connected_names(spark.createDataFrame(edges, "name string, day string")).collect()
    assert {r["component"] for r in found} == {"n0000"} and len(found) == 150
