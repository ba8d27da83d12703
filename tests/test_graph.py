"""Connected components on graphs small enough to check by hand or by union-find."""

import random

from poolscope.operators import graph
from poolscope.operators.graph import connected_components


def label(spark, edges, kind="bigint"):
    rows = connected_components(spark.createDataFrame(edges, f"src {kind}, dst {kind}")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_small_graphs(spark):
    assert label(spark, []) == {}
    assert label(spark, [(2, 2), (None, 4), (5, None)]) == {2: 2}
    assert label(spark, [(3, 1), (1, 3), (3, 1), (9, 8), (9, 9)]) == {1: 1, 3: 1, 8: 8, 9: 8}
    assert label(spark, [("b", "c"), ("c", "a")], "string") == {"a": "a", "b": "a", "c": "a"}


def test_star_around_the_largest_node(spark):
    assert set(label(spark, [(1000, k) for k in range(300)]).values()) == {0}


def test_shuffled_chain_of_thousands_is_one_component(spark):
    names = list(range(4000))
    random.Random(5).shuffle(names)
    found = label(spark, list(zip(names, names[1:])))
    assert len(found) == 4000 and set(found.values()) == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    assert label(spark, edges) == {x: find(x) for x in root}


def test_neighbour_counts_in_many_cells(spark, monkeypatch):
    """Equal to a count over all pairs, and no step sorts a mask for every link."""
    monkeypatch.setattr(graph, "SET_BLOCK", 50)
    monkeypatch.setattr(graph, "WORDS", 1)
    rng = random.Random(4)
    used = {(k % 100, None if k < 100 else "x"): {rng.randrange(90) for _ in range(rng.randint(1, 3))} for k in range(200)}
    rows = [(*node, via) for node, vias in used.items() for via in vias] * 2 + [(1000, "x", None)]
    found = graph.distinct_neighbour_counts(spark.createDataFrame(rows, "a int, b string, via int"), ["a", "b"], "via")
    assert "SortAggregate" not in found._jdf.queryExecution().executedPlan().toString()
    want = {(*node, len(vias), sum(bool(vias & other) for other in used.values())) for node, vias in used.items()}
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in found.collect())
