"""Connected components against a union-find on generated graphs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rosterflow.operators.graph import connected_components


def union_find(nodes, members):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, key in members:
        if node in parent:
            by_key.setdefault(key, []).append(node)
    for group in by_key.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


graphs = st.tuples(
    st.sets(st.integers(1, 40), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(1, 45), st.sampled_from(["k1", "k2", "k3", "k4", "k5", "k6"])),
             max_size=40))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(graph=graphs)
def test_components_match_union_find(spark, graph):
    nodes, members = graph
    node_df = spark.createDataFrame([(n,) for n in sorted(nodes)], "node long")
    member_df = spark.createDataFrame(members, "node long, key string")
    got = {r.node: r.component for r in connected_components(node_df, member_df).collect()}
    assert got == union_find(sorted(nodes), members)


def test_long_chain_settles(spark):
    # a path 1-2-3-...-12 where consecutive nodes share a key
    members = [(n, f"k{n}") for n in range(1, 13)] + [(n + 1, f"k{n}") for n in range(1, 12)]
    node_df = spark.createDataFrame([(n,) for n in range(1, 13)], "node long")
    member_df = spark.createDataFrame(members, "node long, key string")
    got = {r.node: r.component for r in connected_components(node_df, member_df).collect()}
    assert set(got.values()) == {1}
