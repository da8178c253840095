"""Graph, streaming and clustering jobs against brute force computed in the test.

The ``odd`` tables carry repeated rows, self loops, NULL weights and malformed
WKT; the expected answers are computed here with plain Python over the same
Parquet files (union-find, Dijkstra, a pandas de-duplication).
"""

from __future__ import annotations

import heapq
import math
import os
import re
import tempfile

import pandas as pd
import pytest

from support import table_dir
from tarmac.functions import wkt as W
from tarmac.plans import jobs
from tarmac.streaming import gps


def _pandas(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(table_dir(folder), f"{table}.parquet"))


def _point(text):
    if text is None:
        return None
    m = re.match(W.POINT_RE.replace("(?i)", ""), text.strip(), re.IGNORECASE)
    if not m:
        return None
    x, y = float(m.group(1)), float(m.group(2))
    return (x, y) if math.isfinite(x) and math.isfinite(y) else None


def test_connected_components_match_union_find(spark):
    edges = _pandas("odd", "road_edges")
    parent: dict[int, int] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in zip(edges.u, edges.v):
        ru, rv = find(int(u)), find(int(v))
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members: dict[int, list[int]] = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    keys = edges[["u", "v", "key"]].drop_duplicates()
    edge_count: dict[int, int] = {}
    for u in keys.u:
        r = find(int(u))
        edge_count[r] = edge_count.get(r, 0) + 1
    want = {}
    for root, nodes in members.items():
        low = min(nodes)
        for n in nodes:
            want[n] = (low, len(nodes), edge_count.get(root, 0))
    got = {r.node_id: (r.component_id, r.component_nodes, r.component_edges)
           for r in jobs.connected_road_components(spark, table_dir("odd")).collect()}
    assert got == want


def _dijkstra(arcs: dict[int, dict[int, float]], source: int) -> dict[int, float]:
    dist = {source: 0.0}
    heap = [(0.0, source)]
    while heap:
        d, n = heapq.heappop(heap)
        if d > dist.get(n, math.inf):
            continue
        for m, w in arcs.get(n, {}).items():
            nd = d + w
            if nd < dist.get(m, math.inf):
                dist[m] = nd
                heapq.heappush(heap, (nd, m))
    return dist


def _arcs(folder: str) -> dict[int, dict[int, float]]:
    edges = _pandas(folder, "road_edges")
    edges = edges[edges.weight_time.notna() & (edges.weight_time >= 0)]
    arcs: dict[int, dict[int, float]] = {}
    for u, v, w in zip(edges.u, edges.v, edges.weight_time):
        row = arcs.setdefault(int(u), {})
        row[int(v)] = min(row.get(int(v), math.inf), float(w))
    return arcs


def test_shortest_travel_time_matches_dijkstra(spark):
    nodes = _pandas("odd", "road_nodes")
    best = None
    for node_id, text in zip(nodes.node_id, nodes.geometry):
        p = _point(text)
        if p is None:
            continue
        d = math.hypot(p[0] - 33.5, p[1] - 39.0)
        if best is None or (d, node_id) < best:
            best = (d, int(node_id))
    want = _dijkstra(_arcs("odd"), best[1])
    got = {r.node_id: r.travel_time for r in jobs.shortest_travel_time_from_node(spark, table_dir("odd")).collect()}
    assert set(got) == set(want)
    for n, d in want.items():
        assert got[n] == pytest.approx(d, rel=1e-9, abs=1e-9)


def test_trace_route_travel_time_matches_dijkstra(spark):
    folder = "sf0.001"
    nodes = [(int(i), _point(t)) for i, t in zip(_pandas(folder, "road_nodes").node_id, _pandas(folder, "road_nodes").geometry)]
    nodes = [(i, p) for i, p in nodes if p is not None]

    def nearest(x, y):
        best = None
        for i, (nx, ny) in nodes:
            d = math.hypot(nx - x, ny - y)
            if d <= 0.0005 and (best is None or (d, i) < best):
                best = (d, i)
        return None if best is None else best[1]

    arcs = _arcs(folder)
    want = {}
    traces = _pandas(folder, "gps_traces")
    for trace_id, text in zip(traces.trace_id, traces.line_wkt):
        if text is None or not re.match(r"(?is)^LINESTRING\s*\(", text.strip()):
            continue
        body = re.match(r"(?is)^LINESTRING\s*\((.*)\)$", text.strip())
        if not body:
            continue
        pts = [p.split() for p in body.group(1).split(",")]
        if len(pts) < 2 or any(len(p) != 2 for p in pts):
            continue
        start, end = (float(pts[0][0]), float(pts[0][1])), (float(pts[-1][0]), float(pts[-1][1]))
        a, b = nearest(*start), nearest(*end)
        if a is None or b is None:
            continue
        d = _dijkstra(arcs, a).get(b)
        want[int(trace_id)] = (a, b, d)
    got = {r.trace_id: (r.from_node, r.to_node, r.travel_time)
           for r in jobs.trace_route_travel_time(spark, table_dir(folder)).collect()}
    assert set(got) == set(want)
    for t, (a, b, d) in want.items():
        assert got[t][:2] == (a, b)
        assert (got[t][2] is None and d is None) or got[t][2] == pytest.approx(d, rel=1e-9)


def _expected_clean(folder: str) -> pd.DataFrame:
    pts = _pandas(folder, "gps_points")
    pts = pts.assign(point_wkt=pts.point_wkt.map(lambda t: t.strip() if isinstance(t, str) else t))
    pts = pts[pts.point_wkt.map(lambda t: _point(t) is not None)]
    pts = pts.sort_values(["received_at", "recorded_at", "vehicle_id", "trip_id"])
    return pts.drop_duplicates(["ping_id", "point_wkt"], keep="first")


def test_stream_ingest_matches_batch_and_survives_restart(spark):
    want = _expected_clean("odd")
    scratch = tempfile.mkdtemp(prefix="ingest-")
    clean, quarantine, checkpoint = (os.path.join(scratch, n) for n in ("clean", "quarantine", "checkpoint"))
    source = os.path.join(table_dir("odd"), "gps_points.parquet")
    gps.ingest_points(spark, source, clean, quarantine, checkpoint)
    # A second start with the same checkpoint finds nothing new and must not add rows.
    gps.ingest_points(spark, source, clean, quarantine, checkpoint)
    got = gps.read_table(spark, clean, gps.CLEAN_COLUMNS).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["ping_id", "point_wkt"], suffixes=("", "_want"))
    assert len(merged) == len(want)
    assert (merged.received_at.values == merged.received_at_want.values).all()
    raw = _pandas("odd", "gps_points")
    bad = raw.point_wkt.map(lambda t: _point(t) is None).sum()
    assert spark.read.parquet(quarantine).count() == bad


def test_stream_zone_counts_match_batch_zone_join(spark):
    from pyspark.sql import functions as F

    got = jobs.stream_zone_fix_counts_hourly(spark, table_dir("odd"))
    from tarmac.operators import zones as Z
    from tarmac.sources.tables import gps_probes, read_table

    probes = gps_probes(read_table(spark, table_dir("odd"), "gps_points"))
    covered = Z.points_covered_by_zones(probes, read_table(spark, table_dir("odd"), "zones"))
    want = covered.groupBy("zone_id", F.date_trunc("hour", "recorded_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("fixes"), F.countDistinct("vehicle_id").alias("vehicles")
    )
    assert sorted(got.collect()) == sorted(want.collect())


def test_speed_profiles_are_stable(spark):
    rows = jobs.speed_profile_clustering(spark, table_dir("sf0.001")).toPandas()
    k = rows.cluster.nunique()
    assert k == 5
    centres = rows.groupby("cluster").speed.mean().sort_index()
    assert list(centres.index) == list(range(k))
    assert (centres.diff().dropna() > 0).all()
    for c, m in centres.items():
        assert rows[rows.cluster == c].centroid.iloc[0] == pytest.approx(m, rel=1e-9)
    nearest = rows.speed.map(lambda s: min(range(k), key=lambda i: (abs(s - centres[i]), i)))
    assert (nearest == rows.cluster).all()


def test_sampled_betweenness_matches_brute_force(spark):
    from pyspark.sql import functions as F

    from tarmac.operators import graph as GR
    from tarmac.sources.tables import read_table

    folder = "sf0.001"
    edges = read_table(spark, table_dir(folder), "road_edges")
    got = {r.node_id: r.betweenness for r in GR.approx_betweenness_centrality(edges, samples=4).collect()}
    nodes = GR.travel_arcs(edges).select(F.col("u").alias("node")).union(GR.travel_arcs(edges).select("v")).distinct()
    sources = [r.node for r in nodes.orderBy(F.xxhash64(F.col("node"), F.lit(7)), "node").limit(4).collect()]
    arcs = _arcs(folder)
    all_nodes = set(arcs) | {v for row in arcs.values() for v in row}
    hits = {n: 0 for n in all_nodes}
    for s in sources:
        dist = _dijkstra(arcs, s)
        pred = {}
        for u, row in arcs.items():
            if u not in dist:
                continue
            for v, w in row.items():
                if v != s and v in dist and abs(dist[u] + w - dist[v]) <= 1e-9 * max(1.0, dist[v]):
                    pred[v] = min(pred.get(v, u), u)
        for v in pred:
            a = pred[v]
            while a != s:
                hits[a] += 1
                a = pred[a]
    scale = len(all_nodes) / 4
    assert set(got) == all_nodes
    for n in all_nodes:
        assert got[n] == pytest.approx(hits[n] * scale)


def _parts_without(adj: dict[int, set[int]], removed: int, start_nodes) -> int:
    seen = {removed}
    parts = 0
    for s in start_nodes:
        if s in seen:
            continue
        parts += 1
        stack = [s]
        seen.add(s)
        while stack:
            n = stack.pop()
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
    return parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_critical_nodes_match_removal(spark, folder):
    edges = _pandas(folder, "road_edges")
    adj: dict[int, set[int]] = {}
    for u, v in zip(edges.u, edges.v):
        u, v = int(u), int(v)
        adj.setdefault(u, set())
        adj.setdefault(v, set())
        if u != v:
            adj[u].add(v)
            adj[v].add(u)
    want = {}
    for node, nbrs in adj.items():
        if len(nbrs) < 2:
            continue
        parts = _parts_without(adj, node, sorted(nbrs))
        if parts >= 2:
            want[node] = parts
    got = {r.node_id: r.split_into for r in jobs.critical_nodes(spark, table_dir(folder)).collect()}
    assert got == want


def _fix_files(folder: str, order: list[int]) -> list[str]:
    """The fixes in four files by arrival, to be taken by a stream in this order of their quarters."""
    import pyarrow.parquet as pq

    raw = pq.read_table(os.path.join(table_dir("odd"), "gps_points.parquet")).sort_by("received_at")
    bounds = [raw.num_rows * i // 4 for i in range(5)]
    paths = []
    for place, i in enumerate(order):
        paths.append(os.path.join(folder, f"part-{place}.parquet"))
        pq.write_table(raw.slice(bounds[i], bounds[i + 1] - bounds[i]), paths[-1])
        os.utime(paths[-1], (1_000_000 + place, 1_000_000 + place))
    return paths


def test_streams_keep_the_earliest_copy_whatever_the_file_order_and_restart(spark):
    scratch = tempfile.mkdtemp(prefix="streams-")
    late, data = os.path.join(scratch, "late"), os.path.join(scratch, "data")
    source = os.path.join(data, "gps_points.parquet")
    os.makedirs(late)
    os.makedirs(source)
    for name in ("road_edges", "zones"):
        os.symlink(os.path.join(table_dir("odd"), f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    files = _fix_files(late, [2, 3, 0, 1])
    runs = (jobs.stream_ingest_points, jobs.stream_match_points_to_roads, jobs.stream_zone_fix_counts_hourly)
    for part in (files[:2], files[2:]):
        for path in part:
            os.rename(path, os.path.join(source, os.path.basename(path)))
        got = [run(spark, data, os.path.join(scratch, f"table-{i}"), os.path.join(scratch, f"from-{i}")) for i, run in enumerate(runs)]
    want = _expected_clean("odd")
    clean = got[0].toPandas().merge(want, on=["ping_id", "point_wkt"], suffixes=("", "_want"))
    assert len(clean) == len(want) == got[0].count()
    assert (clean.received_at.values == clean.received_at_want.values).all()
    whole = [run(spark, table_dir("odd")) for run in runs]
    for a, b in zip(got, whole):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    roads = jobs.find_road_from_point(spark, table_dir("odd")).select("ping_id", "point_wkt", "u", "v", "key")
    assert sorted(map(str, got[1].select(roads.columns).collect())) == sorted(map(str, roads.collect()))


def _lines(folder: str):
    edges = _pandas(folder, "road_edges")
    out = []
    for text in edges.geometry:
        if text is None:
            continue
        body = re.match(r"(?is)^LINESTRING\s*\((.*)\)$", text.strip())
        if not body:
            continue
        pts = [p.split() for p in body.group(1).split(",")]
        if len(pts) < 2 or any(len(p) != 2 for p in pts):
            continue
        try:
            xy = [(float(a), float(b)) for a, b in pts]
        except ValueError:
            continue
        if all(math.isfinite(v) for p in xy for v in p):
            out.append((text.strip(), xy[0], xy[-1]))
    return out


def test_detect_cycles_matches_brute_force(spark):
    folder = "odd"
    lines = _lines(folder)
    succ: dict[int, list[int]] = {}
    for i, (ga, _, end) in enumerate(lines):
        for j, (gb, start, _) in enumerate(lines):
            if ga != gb and math.hypot(end[0] - start[0], end[1] - start[1]) <= 0.0005:
                succ.setdefault(i, []).append(j)
    triples = []
    for a, bs in succ.items():
        for b in bs:
            for c in succ.get(b, []):
                if lines[c][0] not in (lines[a][0], lines[b][0]) and a in succ.get(c, []):
                    triples.append((lines[a][0], lines[b][0], lines[c][0]))
    want = sorted(triples)[:100]
    got = [tuple(r) for r in jobs.detect_cycles(spark, table_dir(folder)).collect()]
    assert got == want


@pytest.mark.parametrize("speeds", ["table", "far", "dominant", "two"])
def test_speed_profiles_are_near_optimal(spark, speeds):
    import numpy as np

    from tarmac.operators.clustering import cluster_speeds

    made_up = {
        "far": [*np.random.default_rng(1).normal(12, 4, 3000), 4e4, 9e5, 1e7],
        "dominant": [10.0] * 5000 + [1.0, 2.0, 30.0, 31.0],
        "two": [3.0, 3.0, 8.0],
    }
    if speeds == "table":
        rows = jobs.speed_profile_clustering(spark, table_dir("sf0.001")).toPandas()
    else:
        rows = cluster_speeds(spark.createDataFrame([(float(x),) for x in made_up[speeds]], "speed double")).toPandas()
    assert rows.cluster.nunique() == min(5, rows.speed.nunique())
    if speeds == "two":
        return
    x = np.sort(rows.speed.to_numpy())
    n, k = len(x), 5
    s1 = np.concatenate([[0.0], np.cumsum(x)])
    s2 = np.concatenate([[0.0], np.cumsum(x * x)])

    def cost(i, j):
        m = j - i
        return s2[j] - s2[i] - (s1[j] - s1[i]) ** 2 / m

    best = np.full((k + 1, n + 1), np.inf)
    best[0, 0] = 0.0
    for g in range(1, k + 1):
        for j in range(g, n + 1):
            i = np.arange(g - 1, j)
            best[g, j] = (best[g - 1, i] + cost(i, j)).min()
    sse = float(((rows.speed - rows.centroid) ** 2).sum())
    assert sse <= 1.05 * best[k, n] + 1e-9
