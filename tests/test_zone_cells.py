"""Joins of roads and points with zones that are large beside them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tarmac.functions import geometry as G
from tarmac.operators import spatial_join as SJ
from tarmac.operators import zones as Z
from tarmac.sources.tables import parsed_edges, parsed_nodes

ZONES = [
    (1, "POLYGON ((-0.05 -0.05, 0.05 -0.05, 0.05 0.05, 0 0.05, 0 0, -0.05 0, -0.05 -0.05), (0.01 -0.04, 0.03 -0.04, 0.03 -0.02, 0.01 -0.04))"),
    (2, "POLYGON ((0.004 0.004, 0.036 0.008, 0.02 0.036, 0.004 0.004))"),
    (3, "POLYGON ((0.016 0.016, 0.0161 0.016, 0.0161 0.0161, 0.016 0.016))"),
]
BOX = ("xmin", "ymin", "xmax", "ymax")


def _tables(spark):
    """Made-up roads of very different lengths, many with ends on whole thousandths, where cells begin."""
    draw = random.Random(5)
    roads = []
    for i in range(1500):
        x, y = (round(draw.uniform(-0.06, 0.06), draw.choice((3, 5))) for _ in "xy")
        reach = draw.choice((0.0, 0.0005, 0.0005, 0.0005, 0.001, 0.004, 0.05))
        roads.append((i, 0, 0, "street", 1.0, f"LINESTRING ({x} {y}, {x + draw.choice((-1, 0, 1)) * reach} {y + draw.uniform(-1, 1) * reach})"))
    edges = spark.createDataFrame(roads, "u long, v long, key long, highway string, length double, geometry string")
    return edges, spark.createDataFrame(ZONES, "zone_id long, geometry string")


def test_roads_in_zones_equal_a_test_of_every_pair(spark):
    edges, zones = _tables(spark)
    every = parsed_edges(edges).crossJoin(Z.zone_side(zones)).cache()

    def found(rows):
        return sorted((r.zone_id, r.u) for r in rows.select("zone_id", "u").collect())

    meets = G.line_intersects_polygon("verts", "segs", "z_rsegs")
    assert found(Z.linestring_touches_polygon(edges, zones)) == found(every.filter(meets))
    assert found(Z.line_intersects_polygon_join(edges, zones)) == found(every.filter(G.polygon_covers_line("verts", "segs", "z_rsegs")))
    on_border = G.line_meets_rings("segs", "z_rsegs") & ~G.line_enters_polygon_interior("verts", "segs", "z_rsegs")
    assert found(Z.lines_touching_zone_boundary(edges, zones)) == found(every.filter(on_border))
    inside = every.filter(meets).groupBy("zone_id").agg(F.count("u").alias("n"), F.sum(G.covered_length("segs", "z_rsegs")).alias("length"))
    expected = {r.zone_id: (r.n, round(r.length, 9)) for r in inside.collect()}
    assert {r.zone_id: (r.num_segments, round(r.inside_length, 9)) for r in Z.zone_road_length_clipped(edges, zones).collect()} == expected


def test_points_within_a_distance_equal_a_test_of_every_pair(spark):
    """Made-up points on a raster, so that many are exactly as far away as allowed."""
    points = spark.range(900).selectExpr("id AS node_id", "concat('POINT (', id % 30 / 200 - 0.075, ' ', id div 30 / 200 - 0.075, ')') AS geometry", "0D AS x", "0D AS y")
    zones = spark.createDataFrame(ZONES, "zone_id long, geometry string")
    every = parsed_nodes(points).crossJoin(Z.zone_side(zones)).withColumn("dist", G.point_polygon_distance("px", "py", "z_rsegs")).cache()
    for distance in (0.0, 0.015, 0.05, 0.5):
        found = sorted(map(tuple, Z.point_distance_join(points, zones, distance).select("zone_id", "node_id").collect()))
        assert found == sorted(map(tuple, every.filter(F.col("dist") <= distance).select("zone_id", "node_id").collect()))


def test_roads_far_from_a_border_need_no_exact_test(spark):
    zones = spark.createDataFrame([(1, "POLYGON ((0 0, 0.2 0, 0.2 0.2, 0 0.2, 0 0))")], "zone_id long, geometry string")
    streets = [(i, 0, 0, f"LINESTRING ({i % 50 / 250} {i // 50 / 250}, {i % 50 / 250 + 0.0005} {i // 50 / 250})") for i in range(2500)]
    lines = parsed_edges(spark.createDataFrame(streets, "u long, v long, key long, geometry string"))
    pairs = SJ.boxes_zones_candidates(lines, SJ.zones_in_cells(Z.zone_side(zones)), BOX, near=("verts", "segs"))
    kinds = {r.z_inside: r["count"] for r in pairs.groupBy("z_inside").count().collect()}
    assert sum(kinds.values()) == 2500
    assert kinds[False] < 250


def test_points_clear_of_the_distance_need_no_exact_test(spark):
    zones = spark.createDataFrame([(1, "POLYGON ((0 0, 0.2 0, 0.2 0.2, 0 0.2, 0 0))")], "zone_id long, geometry string")
    points = spark.range(2500).selectExpr("id % 50 / 100 AS px", "id div 50 / 100 AS py")
    pairs = SJ.boxes_zones_candidates(points, SJ.zones_in_cells(Z.zone_side(zones), 0.5), ("px", "py", "px", "py"), reach=0.5)
    assert pairs.filter("z_inside").count() > 2000


def test_no_zones(spark):
    edges, zones = _tables(spark)
    assert not Z.linestring_touches_polygon(edges, zones.limit(0)).count()
    assert not Z.zone_road_length_by_class(edges, zones.limit(0)).count()
