"""Encounters, traffic totals, SQL geometry functions and shared areas against brute force and JTS, on data made up here and on tables."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from support import table_dir
from tarmac.functions.sql import register
from tarmac.operators import cube, overlap, sightings
from tarmac.operators import zones as Z
from tarmac.sources.tables import GPS_POINTS, parsed_traces, read_table

SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
RING = "POLYGON ((-1 -1, 5 -1, 5 5, -1 5, -1 -1), (1 1, 2 1, 2 2, 1 1))"
SHAPES = [
    SQUARE, RING, "POLYGON ((1 1, 2 1, 2 2, 1 1))", "POLYGON ((3 3, 6 3, 6 6, 3 3))", "POLYGON ((4 0, 8 0, 8 4, 4 0))",
    "POINT (1 1)", "POINT (4 2)", "POINT (9 9)", "LINESTRING (1 1, 3 3)", "LINESTRING (0 0, 4 0)", "LINESTRING (-3 2, 9 2)", "LINESTRING (6 0, 6 9)",
]


def made_up_fixes() -> list[tuple]:
    rng, start = random.Random(2), datetime(2026, 3, 2, 23, 30)
    rows = []
    for i in range(600):
        at = start + timedelta(seconds=rng.randint(0, 5_000))
        x, y = (rng.choice([0.0, 0.0005, 0.003]) + rng.random() * 0.001 - 0.0005 for _ in range(2))
        rows.append((i, i % 7, i % 3 or None, at, at, f"POINT ({x} {y})", None, None, None, rng.choice(["gps", None])))
    return rows


@pytest.fixture(scope="module")
def fixes(spark):
    return spark.createDataFrame(made_up_fixes() + made_up_fixes()[:50], GPS_POINTS).repartition(3)


def test_encounters(fixes):
    seen = [(r[1], r[2], r[3], *map(float, r[5][7:-1].split())) for r in made_up_fixes() if r[2]]
    want: dict[tuple, tuple] = {}
    for a in seen:
        for b in seen:
            apart = math.dist(a[3:], b[3:])
            if a[0] < b[0] and apart <= 0.0005 and abs(a[2] - b[2]) <= timedelta(seconds=300):
                n, first, least = want.get((*a[:2], *b[:2]), (0, a[2], 1.0))
                want[*a[:2], *b[:2]] = (n + 1, min(first, a[2], b[2]), min(least, apart))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in sightings.vehicle_encounters(fixes).collect()}
    assert found.keys() == want.keys() and len(want) > 20
    assert all(found[k][0] == n and found[k][2] == pytest.approx(least) for k, (n, _, least) in want.items())


def test_days_can_be_added_one_by_one(spark, fixes, scratch_dir):
    whole, parts = f"{scratch_dir}/totals-whole", f"{scratch_dir}/totals-parts"
    cube.add_days(fixes, whole)
    for day in ("2026-03-03", "2026-03-02"):
        cube.add_days(fixes.filter(f"to_date(recorded_at) = '{day}'"), parts)
    found, again = ({tuple(r)[:7]: tuple(r)[7:] for r in cube.fix_cube(spark, t).collect()} for t in (whole, parts))
    assert found == again
    assert found[False, False, False, None, None, None, None] == (600, 7)
    assert sum(n for (*by, _, _, _, _), (n, _) in found.items() if by == [True, False, False]) == 600
    assert len([k for k in found if k[:3] == (False, False, True)]) == 2


def test_sql_functions_match_jts(spark):
    register(spark)
    read = spark._jvm.org.locationtech.jts.io.WKTReader().read
    spark.createDataFrame([(s,) for s in SHAPES], "wkt string").createOrReplaceTempView("shapes")
    asked = spark.sql(
        "SELECT a.wkt AS a, b.wkt AS b, st_distance(a.wkt, b.wkt) AS dist, st_intersects(a.wkt, b.wkt) AS meets, st_within(a.wkt, b.wkt) AS inside"
        " FROM shapes a CROSS JOIN shapes b"
    )
    assert "Python" not in asked._jdf.queryExecution().toString()
    for r in asked.collect():
        a, b = read(r.a), read(r.b)
        assert (pytest.approx(r.dist), r.meets) == (a.distance(b), a.intersects(b)), (r.a, r.b)
        assert r.inside == (a.within(b) if r.b.startswith("POLYGON") else None), (r.a, r.b)
    unusable = spark.sql("SELECT st_distance('junk', 'POINT (1 1)'), st_within(NULL, 'POINT (1 1)'), st_geomfromwkt(' POINT (1 1)\t'), st_geomfromwkt('POINT (1)')")
    assert tuple(unusable.first()) == (None, None, "POINT (1 1)", None)


def test_traces_and_zones_match_jts(spark):
    folder = table_dir("odd")
    zones, traces = read_table(spark, folder, "zones"), read_table(spark, folder, "gps_traces")
    read = spark._jvm.org.locationtech.jts.io.WKTReader().read
    simple = {r.zone_id for r in Z.zone_side(zones).select("zone_id").collect()}
    shapes = {r.zone_id: read(r.geometry.strip()) for r in zones.collect() if r.zone_id in simple}
    want = {}
    for r in parsed_traces(traces).select("trace_id", "line_wkt").collect():
        line = read(r.line_wkt)
        for zone, shape in shapes.items():
            if (dist := line.distance(shape)) <= 0.0005:
                want[r.trace_id, zone] = (pytest.approx(dist), line.intersects(shape), line.within(shape))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in Z.trace_zone_relations(traces, zones).collect()} == want


def test_shared_areas_match_jts(spark):
    read = spark._jvm.org.locationtech.jts.io.WKTReader().read
    rng = random.Random(4)
    stars = []
    for i in range(12):
        turns = sorted(rng.random() * 2 * math.pi for _ in range(9))
        points = [(round(i % 4 + r * math.cos(t), 7), round(i // 4 + r * math.sin(t), 7)) for t in turns for r in [rng.uniform(0.3, 1.5)]]
        stars.append(f"POLYGON (({', '.join(f'{x} {y}' for x, y in [*points, points[0]])}))")
    shapes = [s for s in [*SHAPES[:5], SQUARE, *stars] if read(s).isValid()]
    zones = spark.createDataFrame(list(enumerate(shapes)), "zone_id long, geometry string").selectExpr(
        "zone_id", "'z' AS name", "'park' AS kind", "8 AS admin_level", "geometry"
    )
    want = {}
    for a, x in enumerate(map(read, shapes)):
        for b, y in enumerate(map(read, shapes)):
            if a < b and (area := x.intersection(y).getArea()) > 1e-12:
                want[a, b] = tuple(pytest.approx(v) for v in (area, area / x.getArea(), area / y.getArea()))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in overlap.zone_overlap_area(zones).collect()} == want
