"""Invariants of the grid joins and checks on the physical plans.

Results must not depend on the grid cell size, self-joins must be symmetric,
and no spatial job may plan a Cartesian product, a nested-loop join over two
tables or a Python UDF.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import table_dir
from tarmac.operators import proximity as X
from tarmac.operators import spatial_join as SJ
from tarmac.operators.topology import _triangles
from tarmac.plans import jobs
from tarmac.sources.tables import read_table


@pytest.mark.parametrize("cell_size", [0.0007, 0.002, 0.013])
def test_point_line_pairs_do_not_depend_on_cell_size(spark, cell_size):
    nodes = read_table(spark, table_dir("odd"), "road_nodes")
    edges = read_table(spark, table_dir("odd"), "road_edges")
    points = X.node_points(nodes, "node_id")
    lines = X.edge_lines(edges)

    def pairs(c):
        got = SJ.points_near_lines(points, lines, 0.0005, cell_size=c)
        return Counter((r.n_node_id, r.u, r.v, r.key) for r in got.select("n_node_id", "u", "v", "key").collect())

    assert pairs(cell_size) == pairs(None)


def test_line_pairs_do_not_depend_on_cell_size(spark):
    edges = read_table(spark, table_dir("sf0.001"), "road_edges")
    from tarmac.operators.topology import _line_pairs

    def pairs(c):
        from tarmac.sources.tables import parsed_edges

        rows = parsed_edges(edges).select("geometry", "segs", "xmin", "ymin", "xmax", "ymax")
        right = rows.select(*[F.col(n).alias(f"r_{n}") for n in rows.columns])
        got = SJ.lines_near_lines(rows, right, 0.0005, cell_size=c)
        return Counter((r.geometry, r.r_geometry) for r in got.select("geometry", "r_geometry").collect())

    assert pairs(0.0009) == pairs(None) == Counter(
        (r.geometry, r.r_geometry) for r in _line_pairs(edges, 0.0005).select("geometry", "r_geometry").collect()
    )


def test_self_joins_are_symmetric(spark):
    data = table_dir("odd")
    inter = Counter(tuple(r) for r in jobs.compute_road_intersections(spark, data).collect())
    assert inter == Counter((b, a) for a, b in inter.elements())
    conflicts = Counter(tuple(r) for r in jobs.check_directional_conflicts(spark, data).collect())
    assert conflicts == Counter((b, a, db, da) for a, b, da, db in conflicts.elements())


SPATIAL_JOBS = [
    "find_edges_near_nodes",
    "anchor_edges_to_nodes",
    "estimate_node_to_node_travel",
    "compute_road_intersections",
    "check_directional_conflicts",
    "detect_cycles",
    "find_road_from_point",
    "match_line_to_road",
    "find_connected_intersection_from_line",
    "point_in_polygon_join",
    "line_intersects_polygon_join",
    "polygon_overlaps_join",
    "point_distance_join",
    "zone_daily_fix_counts",
]


@pytest.mark.parametrize("name", SPATIAL_JOBS)
def test_spatial_plans_have_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, name)(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, (name, banned)


SHUFFLED_JOBS = [
    "estimate_betweenness_proxy",
    "estimate_node_road_centrality",
    "check_directional_conflicts",
    "compute_road_class_accessibility",
    "road_usage_from_points",
    "road_congestion_by_hour",
    "trip_speed_profile",
    "match_trips_to_routes",
]


@pytest.mark.parametrize("name", SHUFFLED_JOBS)
def test_parsed_lines_never_pass_through_the_driver(spark, name):
    # These tables are so small that Spark would choose to broadcast one side of the grid join.
    df = getattr(jobs, name)(spark, table_dir("sf0.001"))
    assert "BroadcastHashJoin [_cell" not in df._jdf.queryExecution().executedPlan().toString()


def test_triangles_are_sought_among_row_numbers(spark):
    follows = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 3)], "a long, b long")
    assert {tuple(r) for r in _triangles(follows, follows).collect()} == {(1, 2, 3), (2, 3, 1), (3, 1, 2)}
    assert [tuple(r) for r in _triangles(follows.filter("a = 2"), follows).collect()] == [(2, 3, 1)]


def test_pairs_do_not_depend_on_which_side_is_spread(spark):
    nodes, edges = (read_table(spark, table_dir("odd"), name) for name in ("road_nodes", "road_edges"))
    points, lines = X.node_points(nodes, "node_id"), X.edge_lines(edges)
    columns = ["n_node_id", "u", "v", "key", "dist"]
    lines_spread, points_spread = (
        Counter(tuple(r) for r in SJ.points_near_lines(points, lines, 0.001, spread_points=spread).select(*columns).collect()) for spread in (False, True)
    )
    assert points_spread == lines_spread


def test_pairs_of_node_and_road_are_found_once(spark):
    # The join of these pairs with themselves reads them from storage.
    plan = jobs.estimate_node_to_node_travel(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "road_edges" not in plan


def test_candidate_roads_are_not_shuffled_again(spark):
    plan = jobs.find_road_from_point(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # The one exchange by fix puts its copies together.
    assert plan.count("Exchange hashpartitioning(ping_id") == 1


@pytest.mark.parametrize("name", ["compute_road_intersections", "check_directional_conflicts"])
def test_two_roads_are_measured_in_one_order_only(spark, name):
    plan = getattr(jobs, name)(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"geometry#\d+ < r_geometry#\d+", plan)
