"""Operators without SQL, checked against brute-force versions computed here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from velotale.functions.geo import EARTH_RADIUS_M
from velotale.operators import completions as C
from velotale.operators import graphs as G
from velotale.operators import places as P
from velotale.plans import places as jobs


def haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lng2) - math.radians(lng1)) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def test_nearest_place_equals_brute_force_near_poles_and_date_line(spark):
    rng = random.Random(5)
    centres = [(52.0, 4.5), (0.0, 179.99), (0.0, -179.99), (89.99, 10.0), (-89.98, -120.0), (60.0, 179.97)]
    places = []
    for pid in range(300):
        clat, clng = centres[pid % len(centres)]
        lat = max(-90.0, min(90.0, clat + rng.uniform(-0.06, 0.06)))
        lng = (clng + rng.uniform(-0.12, 0.12) + 180.0) % 360.0 - 180.0
        places.append((pid, f"T{pid}", "C", lat, lng, None, None))
    points = []
    for seq in range(400):
        clat, clng = centres[seq % len(centres)]
        lat = max(-90.0, min(90.0, clat + rng.uniform(-0.08, 0.08)))
        lng = (clng + rng.uniform(-0.15, 0.15) + 180.0) % 360.0 - 180.0
        points.append((1, seq, lat, lng))
    gaz = spark.createDataFrame(places, "place_id long, town string, country string, lat double, lng double, population long, alt_names array<string>")
    pts = spark.createDataFrame(points, "activity_id long, seq int, lat double, lng double")
    got = {r.seq: (r.place_id, r.distance_m) for r in P.nearest_place(pts, gaz, 5000.0).collect()}
    want = {}
    for _, seq, lat, lng in points:
        best = min(((round(haversine(lat, lng, p[3], p[4])), p[0]) for p in places))
        if best[0] <= 5000:
            want[seq] = (best[1], best[0])
    assert got == want


def test_grid_join_plans_no_nested_loop(spark, sf001):
    plan = jobs.nearest_place(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("d", "d"), ("q", "p")]
    nodes = sorted({t for e in edges for t in e} | {"lonely"})
    e = spark.createDataFrame(edges, "from_town string, to_town string")
    n = spark.createDataFrame([(t,) for t in nodes], "town string")
    got = {r.town: (r.component, r.size) for r in G.connected_components(n, e).collect()}
    assert got == union_find(nodes, edges)


def test_long_chain_gets_one_label(spark):
    links = [(i, i + 1) for i in range(1, 400)]
    got = {r.node: r.component for r in G.component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 401)}


def power_rank(nodes, edges, d=0.85, tol=1e-14):
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    r = np.full(n, 1.0 / n)
    while True:
        spread = np.where(out > 0, 0.0, r).sum() / n
        nxt = d * (m @ np.divide(r, out, out=np.zeros(n), where=out > 0) + spread) + (1 - d) / n
        if np.abs(nxt - r).max() < tol:
            return {t: nxt[idx[t]] for t in nodes}
        r = nxt


def test_rank_equals_power_iteration(spark):
    edges = [("a", "b", 3.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0), ("d", "a", 1.0)]
    nodes = ["a", "b", "c", "d", "sink_only"]
    e = spark.createDataFrame(edges, "from_town string, to_town string, weight double")
    n = spark.createDataFrame([(t,) for t in nodes], "town string")
    got = {r.town: r.rank for r in G.place_rank(n, e).collect()}
    want = power_rank(nodes, edges)
    assert got.keys() == want.keys()
    for t in nodes:
        assert got[t] == pytest.approx(want[t], abs=1e-10)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-10)


def test_latency_quantiles_within_rank_error(spark, sf001):
    from velotale.sources.tables import read_table

    calls = C.distinct_calls(read_table(spark, sf001, "completions")).where(F.col("latency_ms").isNotNull())
    by_kind = {}
    for r in calls.select("kind", "latency_ms").collect():
        by_kind.setdefault(r.kind, []).append(r.latency_ms)
    got = {r.kind: r for r in C.completion_latency_quantiles(calls).collect()}
    assert got.keys() == by_kind.keys()
    for kind, values in by_kind.items():
        values.sort()
        n = len(values)
        assert got[kind].calls == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[kind][col]
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1e-9


def test_sketched_athletes_match_exact_counts(spark):
    rows = [(pid, pid * 1000 + a, a) for pid in range(30) for a in range(pid * 3 + 1)]
    matched = spark.createDataFrame(rows, "place_id long, activity_id long, athlete_id long")
    approx = {r.place_id: r.athletes_approx for r in P.place_popularity_approx(matched).collect()}
    for pid in range(30):
        true = pid * 3 + 1
        if true < 20:
            assert approx[pid] == true
        else:
            assert abs(approx[pid] - true) <= 0.05 * true


def test_story_report_wraps_like_textwrap(spark, sf001):
    import textwrap

    from velotale.plans import completions as jobs_c

    got = {r.call_id: r for r in jobs_c.story_report(spark, sf001).collect()}
    from velotale.sources.tables import read_table

    calls = read_table(spark, sf001, "completions").where("kind = 'route_story' AND status = 'ok'").collect()
    want = {}
    for c in calls:
        if c.content is None or not c.content.strip():
            continue
        text = textwrap.fill(" ".join(c.content.split()), width=80, break_long_words=True, break_on_hyphens=True)
        heading = " ".join(w[:1].upper() + w[1:].lower() for w in c.theme.replace("_", " ").split(" ")) if c.theme else "Unknown"
        want[c.call_id] = (heading, text, len(text.split("\n")))
    assert {k: (r.heading, r.wrapped, r.line_count) for k, r in got.items()} == want


def test_sketched_athletes_on_the_tables(spark, sf001):
    exact = {r.place_id: (r.rides, r.athletes) for r in jobs.place_popularity(spark, sf001).collect()}
    approx = {r.place_id: (r.rides, r.athletes_approx) for r in jobs.place_popularity_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    close = 0
    for pid, (rides, athletes) in exact.items():
        assert approx[pid][0] == rides
        if athletes < 20:
            assert approx[pid][1] == athletes
        close += abs(approx[pid][1] - athletes) <= 0.05 * athletes
    assert close >= 0.95 * len(exact)


def test_place_rank_on_the_tables_equals_power_iteration(spark, sf001):
    nodes, edges = jobs._place_graph(spark, sf001)
    node_list = sorted(r.town for r in nodes.collect())
    edge_list = [(r.from_town, r.to_town, float(r.rides)) for r in edges.collect()]
    got = {r.town: r.rank for r in jobs.place_rank(spark, sf001).collect()}
    want = power_rank(node_list, edge_list)
    assert got.keys() == want.keys()
    for town in node_list:
        assert got[town] == pytest.approx(want[town], abs=1e-10)
