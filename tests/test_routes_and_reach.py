"""Trip routes and one-way reachability against plain Python, on tables and on small networks made up for these tests."""

from __future__ import annotations

import random

import pytest

from support import table_dir
from tarmac.operators import graph, reachability, routes
from tarmac.operators import spatial_join as SJ
from tarmac.operators.trips import located_fixes
from tarmac.sources.tables import parsed_edges, read_table

TOLERANCE = 0.0005


def jump(a: tuple, b: tuple) -> int:
    """What it costs to go from road ``a`` to road ``b``, each (u, v, key)."""
    return int(a != b and not (b[0] == a[1] and b[1] != a[0]))


def cheapest_route(fixes: list[dict[tuple, float]]) -> float:
    best = {road: dist / TOLERANCE for road, dist in fixes[0].items()}
    for fix in fixes[1:]:
        best = {road: dist / TOLERANCE + min(c + jump(a, road) for a, c in best.items()) for road, dist in fix.items()}
    return min(best.values())


@pytest.mark.parametrize("settle_every", [256, 2])
def test_routes_are_cheapest(spark, monkeypatch, settle_every):
    monkeypatch.setattr(routes, "SETTLE_EVERY", settle_every)
    rng = random.Random(settle_every)
    for _ in range(60):
        fixes = [{(rng.randint(0, 3), rng.randint(0, 3), rng.randint(0, 1)): rng.random() * TOLERANCE for _ in range(rng.randint(1, 6))} for _ in range(40)]
        route, found = routes.Route(TOLERANCE), []
        for i, fix in enumerate(fixes):
            route.add(i, [(*road, dist) for road, dist in fix.items()])
            found += route.settled()
        found += route.finish()
        assert [ping for ping, _, _ in found] == list(range(len(fixes)))
        own = sum(fixes[i][road[:3]] / TOLERANCE for i, road, _ in found) + sum(jump(a[1][:3], b[1][:3]) for a, b in zip(found, found[1:]))
        assert own == pytest.approx(cheapest_route(fixes)) == pytest.approx(sum(cost for *_, cost in found))


def test_all_trips_of_a_table(spark):
    folder = table_dir("sf0.001")
    points, edges = (read_table(spark, folder, name) for name in ("gps_points", "road_edges"))
    near = SJ.points_near_lines(located_fixes(points.filter("trip_id IS NOT NULL")), parsed_edges(edges.select("u", "v", "key", "geometry")), TOLERANCE)
    trips: dict[tuple, dict] = {}
    for r in near.select("vehicle_id", "trip_id", "recorded_at", "ping_id", "u", "v", "key", "dist").collect():
        trips.setdefault((r.vehicle_id, r.trip_id), {}).setdefault((r.recorded_at, r.ping_id), {})[r.u, r.v, r.key] = r.dist
    found: dict[tuple, list] = {}
    for r in routes.match_trips_to_routes(points, edges).orderBy("seq").collect():
        found.setdefault((r.vehicle_id, r.trip_id), []).append(r)
    assert found.keys() == trips.keys()
    for trip, fixes in trips.items():
        assert [r.ping_id for r in found[trip]] == [ping for _, ping in sorted(fixes)]
        assert [r.seq for r in found[trip]] == list(range(1, len(fixes) + 1))
        assert found[trip][0].route_cost == pytest.approx(cheapest_route([fixes[f] for f in sorted(fixes)]))


def reached(arcs: set[tuple[int, int]], start: int) -> set[int]:
    seen, queue = {start}, [start]
    for node in queue:
        new = {v for u, v in arcs if u == node} - seen
        seen |= new
        queue += new
    return seen


def expected_traps(arcs: set[tuple[int, int]]) -> dict[int, tuple]:
    nodes = {x for arc in arcs for x in arc}
    ahead = {x: reached(arcs, x) for x in nodes}
    area = {x: min(y for y in ahead[x] if x in ahead[y]) for x in nodes}
    size = {a: sum(b == a for b in area.values()) for a in area.values()}
    found = {}
    for x in nodes:
        part = reached(arcs | {(v, u) for u, v in arcs}, x)
        core = min({area[y] for y in part}, key=lambda a: (-size[a], a))
        found[x] = (area[x], size[area[x]], x in ahead[core], core in ahead[x])
    return found


def test_one_way_traps(spark):
    chain = {(i, i + 1) for i in range(100, 112)}
    ring = {(200 + i, 200 + (i + 1) % 11) for i in range(11)}
    leaving = {(210, 300), (300, 301), (302, 205), (400, 400)}
    arcs = chain | ring | leaving | {(u + 1000, v + 1000) for v, u in ring | leaving} | {(1, 2), (2, 1), (2, 3), (4, 1)}
    rows = [(u, v) for u, v in arcs] * 2
    found = reachability.find_one_way_traps(spark.createDataFrame(rows, "u long, v long")).collect()
    assert len(found) == len({r.node_id for r in found})
    assert {r.node_id: (r.area_id, r.area_nodes, r.can_enter, r.can_leave) for r in found} == expected_traps(arcs)


def test_critical_roads(spark):
    rng = random.Random(3)
    tree = {(i, rng.randint(0, i - 1), 0) for i in range(1, 40)}
    more = {(rng.randint(0, 39), rng.randint(0, 39), 0) for _ in range(9)} | {(1, 0, 1), (50, 51, 0), (51, 50, 0), (60, 60, 0)}
    roads = {(min(u, v), max(u, v), key) for u, v, key in tree | more if u != v}
    want = {}
    for road in roads:
        left = {(a, b) for a, b, _ in roads - {road}}
        sides = [reached(left | {(b, a) for a, b in left}, end) for end in road[:2]]
        if sides[0] != sides[1]:
            want[road] = min(map(len, sides))
    rows = [*tree, *more, *[(v, u, key) for u, v, key in tree]]
    found = graph.critical_roads(spark.createDataFrame(rows, "u long, v long, key long")).collect()
    assert {(r.node_a, r.node_b, r.key): r.cut_off_nodes for r in found} == want and want


def test_forest_tour_nests_nodes_below_their_parents(spark):
    rng = random.Random(5)
    links = {(i, i + 1) for i in range(60)} | {tuple(sorted(rng.sample(range(100, 150), 2))) for _ in range(90)}
    forest = {r.node: r for r in graph.rooted_forest(spark.createDataFrame(sorted(links), "a long, b long")).collect()}
    assert set(forest) == {end for link in links for end in link}
    both = links | {(b, a) for a, b in links}
    for node, row in forest.items():
        above, at = set(), row
        while at.parent is not None:
            assert (at.node, at.parent) in both
            at = forest[at.parent]
            above.add(at.node)
        assert {n for n in reached(both, node) if forest[n].enter < row.enter and row.leave < forest[n].leave} == above


def test_critical_places_of_a_long_road(spark):
    """A road of 3,000 links with a ring in its middle: far more links in a row than a search from its end could follow."""
    rows = [(i, i + 1, 0) for i in range(3000)] + [(1500, 1510, 0)]
    edges = spark.createDataFrame(rows, "u long, v long, key long")
    nodes = {r.node_id: r.split_into for r in graph.critical_nodes(edges).collect()}
    assert nodes == {i: 2 for i in range(1, 3000) if not 1500 < i < 1510}
    roads = {(r.node_a, r.node_b): r.cut_off_nodes for r in graph.critical_roads(edges).collect()}
    assert roads == {(i, i + 1): min(i + 1, 3000 - i) for i in range(3000) if not 1500 <= i < 1510}
