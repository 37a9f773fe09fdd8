"""Query clusters against a union-find over the same click edges."""

from __future__ import annotations

import tempfile

from logtally.plans import graph, log_reports


def union_find_clusters(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for q, u in edges:
        a, b = find(("q", q)), find(("u", u))
        if a != b:
            parent[a] = b
    members = {}
    for q, _ in edges:
        members.setdefault(find(("q", q)), set()).add(q)
    out = {}
    for qs in members.values():
        smallest = min(qs)
        for q in qs:
            out[q] = (smallest, len(qs))
    return out


def test_small_graph_with_a_chain(spark):
    # Queries linked only through a chain of shared URLs, plus a lone pair.
    rows = [("d", "u1"), ("c", "u1"), ("c", "u2"), ("b", "u2"), ("b", "u3"), ("a", "u3"), ("z", "u9")]
    clicks = spark.createDataFrame(rows, "query string, click_url string")
    got = {r.query_text: (r.cluster, r.cluster_queries)
           for r in graph.query_clusters(clicks, tempfile.mkdtemp(prefix="run-") + "/g").collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "z": ("z", 1)}


def test_query_clusters_match_union_find(spark, small_tables):
    clicks = log_reports.clicks_of(spark, small_tables)
    edges = [(r.q, r.u) for r in graph.click_edges(clicks).collect()]
    got = {r.query_text: (r.cluster, r.cluster_queries) for r in graph.run_query_clusters(spark, small_tables).collect()}
    assert got == union_find_clusters(edges)
