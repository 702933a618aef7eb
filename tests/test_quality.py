"""Identity clusters against a brute-force union-find, and the reconciliation report."""

from __future__ import annotations

from rosterflow.plans import quality
from rosterflow.sources.tables import Tables
from tests import fixtures


def brute_force_clusters(spark, table_dir):
    nodes, members = quality.identity_memberships(Tables(spark, table_dir))
    node_ids = [r.node for r in nodes.collect()]
    parent = {n: n for n in node_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in members.collect():
        if r.node in parent:
            by_key.setdefault(r.key, []).append(r.node)
    for group in by_key.values():
        for other in group[1:]:
            a, b = find(group[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in node_ids:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_identity_clusters_match_union_find(spark, tiny_dir):
    got = {r.empl_no: (r.cluster_id, r.cluster_size)
           for r in quality.staff_identity_clusters(spark, tiny_dir).collect()}
    assert got == brute_force_clusters(spark, tiny_dir)


def test_identity_clusters_chain(spark, scratch):
    # made-up employees and identifiers: 1-2 share an ssn, 3-5 share a unique id
    employee = fixtures.frame(spark, "employee", [
        (1, "111-11-1111", "A", None, "A", None, None),
        (2, "111111111", "B", None, "B", None, None),
        (3, "333-33-3333", "C", None, "C", None, None),
        (4, None, "D", None, "D", None, None)])
    empuser = fixtures.frame(spark, "empuser", [(3, 32001, "U1 ", None), (5, 32001, "u1", None)])
    pem_040 = fixtures.frame(spark, "pem_040", [
        (5, "555-55-5555", "E", None, "E", None, None, None, None),
        (2, "999-99-9999", "B", None, "B", None, None, None, None)])
    pem_043 = fixtures.frame(spark, "pem_043", [("999-99-9999", "X9", None, None, None, None, None, None, None)])
    for name, df in dict(employee=employee, empuser=empuser, pem_040=pem_040, pem_043=pem_043).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    got = {r.empl_no: (r.cluster_id, r.cluster_size)
           for r in quality.staff_identity_clusters(spark, scratch).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 2), 5: (3, 2), 4: (4, 1)}
