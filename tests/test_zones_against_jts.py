"""Zone predicates against the JTS geometry library that ships with Spark."""

from __future__ import annotations

import random

import pytest
from support import table_dir

from tarmac.operators import zones as Z

RING = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (3 3, 7 4, 6 7, 3 3))"
FILLS = "POLYGON ((3 3, 7 4, 6 7, 3 3))"
TWICE = "POLYGON ((20 0, 30 0, 30 0, 30 10, 20 0))"
# The hole leaves the shell through two of its vertices.
HOLE_ACROSS = "POLYGON ((40 0, 50 0, 50 3, 50 7, 50 10, 40 10, 40 0), (48 5, 50 3, 52 5, 50 7, 48 5))"


def slanted(seed: int, n: int = 12) -> list[str]:
    """Made-up neighbours that share one slanted side."""
    rng, out = random.Random(seed), []
    for i in range(n):
        a, b, c, d = ((round(rng.uniform(0, 1) + 3 * i, 7), round(y + rng.uniform(0, 0.4), 7)) for y in (0, 1, 0.3, 0.7))
        c, d = (c[0] + 1.5, c[1]), (d[0] - 1.5, d[1])
        out += [f"POLYGON (({', '.join(f'{x} {y}' for x, y in (a, b, p, a))}))" for p in (c, d)]
    return out


def zone_frame(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), "zone_id long, geometry string").selectExpr(
        "zone_id", "'z' AS name", "'park' AS kind", "8 AS admin_level", "geometry"
    )


def parse(spark, text):
    return spark._jvm.org.locationtech.jts.io.WKTReader().read(text)


def check_pairs(spark, zones):
    simple = {r.zone_id for r in Z.zone_side(zones).select("zone_id").collect()}
    shapes = {r.zone_id: parse(spark, r.geometry.strip()) for r in zones.collect() if r.zone_id in simple}
    covers = {(a, b) for a, x in shapes.items() for b, y in shapes.items() if x.covers(y)}
    overlaps = {(a, b) for a, x in shapes.items() for b, y in shapes.items() if x.overlaps(y)}
    assert {tuple(r) for r in Z.polygon_overlaps_join(zones).collect()} == covers
    assert {tuple(r) for r in Z.true_polygon_overlaps(zones).collect()} == overlaps
    return simple


def test_made_up_shapes(spark):
    shapes = [RING, FILLS, TWICE, HOLE_ACROSS, *slanted(1)]
    assert check_pairs(spark, zone_frame(spark, shapes)) == set(range(len(shapes))) - {3}


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_shipped_zones(spark, folder):
    check_pairs(spark, spark.read.parquet(f"{table_dir(folder)}/zones.parquet"))


def test_roads_along_slanted_borders(spark):
    shapes = slanted(2)
    lines = [f"LINESTRING ({', '.join(s[10:-2].split(', ')[:2])})" for s in shapes[::2]]
    columns = "osmid highway name ref oneway reversed lanes maxspeed width bridge tunnel junction access service".split()
    edges = spark.createDataFrame([(i, i + 1, 0, t) for i, t in enumerate(lines)], "u long, v long, key long, geometry string")
    edges = edges.selectExpr("*", *(f"CAST(NULL AS string) AS {c}" for c in columns), "1D AS length", "1D AS weight_time")
    zones = zone_frame(spark, shapes)
    both = {(k, i) for i in range(len(lines)) for k in (2 * i, 2 * i + 1)}
    assert {(r.zone_id, r.u) for r in Z.line_intersects_polygon_join(edges, zones).collect()} == both
    assert {(r.zone_id, r.u) for r in Z.lines_touching_zone_boundary(edges, zones).collect()} == both
