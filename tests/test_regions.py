"""Travel times found by way of regions, on small networks made up here."""

from __future__ import annotations

import heapq
import math
import os
import random

import pytest

from tarmac.operators import graph as GR
from tarmac.operators import regions as R
from tarmac.session import checkpoint_dir


def _times(arcs, source):
    best, heap = {source: 0.0}, [(0.0, source)]
    while heap:
        d, n = heapq.heappop(heap)
        for u, v, w in arcs.get(n, []) if d <= best[n] else []:
            if d + w < best.get(v, math.inf):
                best[v] = d + w
                heapq.heappush(heap, (d + w, v))
    return best


def test_times_by_region_match_dijkstra(spark):
    rng, side = random.Random(5), 12
    arcs = {}
    for n in range(side * side):
        for m in ([n + 1] if (n + 1) % side else []) + ([n + side] if n + side < side * side else []):
            for u, v in ((n, m), (m, n)):
                if rng.random() < 0.8:
                    arcs.setdefault(u, []).append((u, v, rng.choice([0.0, 1.0, rng.random() * 9])))
    table = spark.createDataFrame([a for row in arcs.values() for a in row], "u long, v long, w double")
    # Some nodes have no known place, and one source has no roads.
    places = spark.createDataFrame([(n, n // 5) for n in range(side * side) if n % 7], "node long, place long")
    sources = spark.createDataFrame([(0,), (77,), (999,)], "src long")
    got = {(r.src, r.node): r.d for r in R.travel_times_by_region(table, places, sources, sizes=(9, 20)).collect()}
    want = {(s, n): d for s in (0, 77, 999) for n, d in _times(arcs, s).items()}
    assert got == pytest.approx(want)


def test_a_long_road_takes_few_rounds(spark):
    rows = [(n, n + 1, 1.0, f"LINESTRING (33.{n:04d} 39.0, 33.{n + 1:04d} 39.0)") for n in range(400)]
    edges = spark.createDataFrame(rows, "u long, v long, weight_time double, geometry string")
    stored = checkpoint_dir(spark).removeprefix("file:")
    before = len(os.listdir(stored)) if os.path.isdir(stored) else 0
    found = GR.shortest_travel_time_from_node(edges, spark.createDataFrame([(0,)], "node_id long"))
    assert {r.node_id: r.travel_time for r in found.collect()} == {n: float(n) for n in range(401)}
    assert len(os.listdir(stored)) - before < 40
