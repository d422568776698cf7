"""Approximate and iterative operators against exact brute-force answers."""

import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from autolien.operators import graph
from autolien.operators.graph import bipartite_components
from autolien.plans.analytics import approx_lender_heavy_hitters
from autolien.plans import jobs


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    # Made-up ids: one holds a third of the rows, a few hold 1-3%, and far more are rare than are tracked.
    rows = [(1,)] * 34000 + [(2,)] * 3000 + [(3,)] * 1000 + [(4,)] * 600 + [(None,)] * 5000 + [(1000 + i,) for i in range(56400)]
    df = spark.createDataFrame([(r and str(r),) for r, in rows], "creditor_id string").repartition(7)
    n, exact = len(rows), Counter(r for r, in rows if r is not None)
    got = {r["creditor_tax_id"]: r["rows_est"] for r in approx_lender_heavy_hitters(df).collect()}
    assert set(got) == {1, 2, 3}
    assert all(abs(exact[key] - est) <= 0.001 * n for key, est in got.items())
    assert approx_lender_heavy_hitters(df.limit(0)).collect() == []


def test_lender_heavy_hitters_against_exact(spark, sf001):
    got = {r["creditor_tax_id"]: r for r in jobs.approx_lender_heavy_hitters(spark, sf001).collect()}
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{sf001}/registrations.parquet'").fetchone()[0]
    ids = con.execute(f"""
        SELECT id, count(*) FROM (
          SELECT CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE))
                      THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END AS id
          FROM '{sf001}/registrations.parquet') x WHERE id IS NOT NULL GROUP BY id""").fetchall()
    for key, c in ids:
        if c >= 0.01 * n:
            assert key in got
        if c < 0.005 * n:
            assert key not in got
        if key in got:
            assert abs(got[key]["rows_est"] - c) <= 0.001 * n
            assert abs(got[key]["share_est"] - got[key]["rows_est"] / n) < 1e-12


def test_approx_distinct_within_tolerance(spark, sf001):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_vehicles_by_lender(spark, sf001).collect()}
    base = jobs.financed_registrations_v2(spark, sf001)
    exact = (base.where((F.col("financed") == "SI") & F.col("reg_date").isNotNull() & F.col("vehicle_id").isNotNull())
             .groupBy(F.trunc("reg_date", "month").alias("m"), "financier")
             .agg(F.count_distinct(F.regexp_replace("vehicle_id", r"[ \t\n\x0B\f\r]", "")).alias("n")))
    exact = {(r[0], r[1]): r[2] for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        tol = 0.05 * n if n >= 100 else 5
        assert abs(approx[k] - n) <= tol


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for vid, vin in rows:
        if vid is None:
            continue
        node = re.sub(r"[ \t\n\x0b\f\r]", "", vid)
        parent.setdefault(node, node)
        hub = vin.strip(" ").upper() if vin is not None else ""
        if hub:
            if hub in first:
                a, b = find(node), find(first[hub])
                if a != b:
                    lo, hi = sorted([a, b], key=lambda s: s.encode())
                    parent[hi] = lo
            else:
                first[hub] = node
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        cid = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (cid, len(members))
    return out


def test_bipartite_components_chain(spark):
    # A chain a-b-c-d through hubs, plus an isolated node.
    edges = spark.createDataFrame([("d", "h3"), ("c", "h3"), ("c", "h2"), ("b", "h2"), ("b", "h1"), ("a", "h1")],
                                  "node string, hub string")
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "node string")
    got = {r["node"]: r["component"] for r in bipartite_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_hubs_of_a_single_node_are_not_searched(spark, monkeypatch):
    searched = []
    monkeypatch.setattr(graph, "components", lambda edges, find=graph.components: searched.append(edges.count()) or find(edges))
    edges = spark.createDataFrame([(f"n{i}", f"h{i}") for i in range(50)] + [("n1", "h2"), ("n1", "h2"), ("n7", None)], "node string, hub string")
    got = {r["node"]: (r["component"], r["size"]) for r in bipartite_components(edges.select("node"), edges).collect()}
    assert got == {f"n{i}": (f"n{i}", 1) for i in range(50)} | {"n1": ("n1", 2), "n2": ("n1", 2)}
    assert searched[0] <= 3


def test_vehicle_identity_clusters_against_union_find(spark, odd_dir):
    rows = duckdb.sql(f"SELECT vehicle_id, vin FROM '{odd_dir}/registrations.parquet' UNION ALL "
                      f"SELECT vehicle_id, vin FROM '{odd_dir}/registry.parquet'").fetchall()
    got = {r[0]: (r[1], r[2]) for r in jobs.vehicle_identity_clusters(spark, odd_dir).collect()}
    assert got == _brute_components(rows)
