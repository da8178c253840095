"""Hand-made shapes with known answers for the WKT parser and the polygon predicates.

B is the square (0 0)-(4 4), H the same square with the hole (1 1)-(3 3), U a
U shape whose notch runs from x 2 to 4 above y 2. The expected answers are
those of the usual OGC definitions of covers and intersects.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tarmac.functions import wkt as W
from tarmac.operators import zones as Z
from tarmac.sources.tables import ROAD_EDGES, ROAD_NODES, ZONES

B = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
H = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"
U = "POLYGON ((0 0, 6 0, 6 4, 4 4, 4 2, 2 2, 2 4, 0 4, 0 0))"
BOWTIE = "POLYGON ((0 0, 4 4, 4 0, 0 4, 0 0))"


def _zones(spark, shapes):
    rows = [(zid, f"zone {zid}", "district", 8, wkt) for zid, wkt in shapes.items()]
    return spark.createDataFrame(rows, ZONES)


def _edges(spark, lines):
    blank = {f.name: None for f in ROAD_EDGES.fields}
    rows = [Row(**{**blank, "u": i, "v": i + 100, "key": 0, "oneway": "False", "osmid": str(i), "reversed": "False",
                   "geometry": wkt}) for i, wkt in lines.items()]
    return spark.createDataFrame(rows, ROAD_EDGES)


def _nodes(spark, points):
    rows = [(i, None, None, "3", None, None, None, wkt) for i, wkt in points.items()]
    return spark.createDataFrame(rows, ROAD_NODES)


@pytest.mark.parametrize(
    "text, kind, reason",
    [
        ("POINT (1 2)", "point", "valid"),
        ("\tPOINT (1.5 -2e1)\n", "point", "valid"),
        ("POINT (nan nan)", "point", "unparsable"),
        ("junk", "point", "unparsable"),
        (None, "point", "null"),
        ("", "point", "unparsable"),
        ("POINT (33.5)", "point", "unparsable"),
        ("POINT EMPTY", "point", "unsupported"),
        ("LINESTRING (0 0, 1 1)", "point", "unsupported"),
        ("LINESTRING (0 0)", "linestring", "unparsable"),
        ("LINESTRING (33.51 39.01, 33.52", "linestring", "unparsable"),
        ("MULTILINESTRING ((33.5 39.0, 33.6 39.1))", "linestring", "unsupported"),
        ("POINT (33.5 39.0)", "linestring", "unsupported"),
        (H, "polygon", "valid"),
        (BOWTIE, "polygon", "valid"),
        ("POLYGON ((0 0, 4 0, 4 4, 0 4))", "polygon", "unparsable"),
    ],
)
def test_wkt_reason(spark, text, kind, reason):
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(W.wkt_reason("g", kind)).first()[0] == reason


def test_zone_simplicity_drops_bowtie(spark):
    from tarmac.sources.tables import parsed_zones

    zones = _zones(spark, {1: B, 2: H, 3: U, 4: BOWTIE, 5: "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))", 6: None})
    assert sorted(r.zone_id for r in parsed_zones(zones).collect()) == [1, 2, 3]


def test_line_predicates(spark):
    zones = _zones(spark, {1: B, 2: U})
    lines = {
        1: "LINESTRING (0 0, 0 4)",
        2: "LINESTRING (0 0, 4 4)",
        3: "LINESTRING (-1 2, 5 2)",
        4: "LINESTRING (1 3, 5 3)",
        5: "LINESTRING (10 10, 11 11)",
        6: "  LINESTRING (4 1, 6 1)\t",
    }
    edges = _edges(spark, lines)
    covered = {(r.zone_id, r.u) for r in Z.line_intersects_polygon_join(edges, zones).collect()}
    touching = {(r.zone_id, r.u) for r in Z.linestring_touches_polygon(edges, zones).collect()}
    border = {(r.zone_id, r.u) for r in Z.lines_touching_zone_boundary(edges, zones).collect()}
    # B covers lines 1 (its border) and 2 (diagonal); line 3 crosses out; U does not cover line 4.
    assert covered == {(1, 1), (1, 2), (2, 1), (2, 6)}
    assert touching == {(1, 1), (1, 2), (1, 3), (1, 4), (1, 6), (2, 1), (2, 2), (2, 3), (2, 4), (2, 6)}
    # Line 6 runs from B's border outwards; line 1 lies on the left border of both shapes.
    assert border == {(1, 1), (1, 6), (2, 1)}


def test_points_and_holes(spark):
    zones = _zones(spark, {1: B, 2: H})
    nodes = _nodes(spark, {1: "POINT (0 2)", 2: "POINT (2 2)", 3: "POINT (1 2)", 4: "POINT (5 5)", 5: "POINT (0.5 0.5)"})
    pairs = {(r.zone_id, r.node_id) for r in Z.point_in_polygon_join(nodes, zones).collect()}
    # The hole's interior (2 2) is outside H; its border (1 2) is covered.
    assert pairs == {(1, 1), (1, 2), (1, 3), (1, 5), (2, 1), (2, 3), (2, 5)}


def test_polygon_covers_and_overlaps(spark):
    square26 = "POLYGON ((2 2, 6 2, 6 6, 2 6, 2 2))"
    inner = "POLYGON ((1.5 1.5, 2.5 1.5, 2.5 2.5, 1.5 2.5, 1.5 1.5))"
    zones = _zones(spark, {1: B, 2: H, 3: square26, 4: inner})
    covers = {(r.window_zone_id, r.object_zone_id) for r in Z.polygon_overlaps_join(zones).collect()}
    # Each zone covers itself; B covers H (and the inner square); H covers neither B nor the square in its hole.
    assert covers == {(1, 1), (2, 2), (3, 3), (4, 4), (1, 2), (1, 4)}
    overlaps = {(r.zone_a, r.zone_b) for r in Z.true_polygon_overlaps(zones).collect()}
    # The small square pokes into the (2 2)-(6 6) square; inside H's hole it shares no area with H.
    assert overlaps == {(1, 3), (3, 1), (2, 3), (3, 2), (3, 4), (4, 3)}


def test_point_distance_join_is_zero_inside(spark):
    zones = _zones(spark, {1: B})
    nodes = _nodes(spark, {1: "POINT (2 2)", 2: "POINT (4.5 2)", 3: "POINT (5 5)"})
    got = {r.node_id for r in Z.point_distance_join(nodes, zones, distance=0.5).collect()}
    assert got == {1, 2}


def test_clip_cut_pieces(spark):
    from tarmac.operators.edges import clip_edges_cut_to_bbox

    # Made-up lines: one crossing the box twice, one inside, one touching a corner only.
    edges = _edges(
        spark,
        {
            1: "LINESTRING (-1 1, 1 1, 1 3, -1 3)",
            2: "LINESTRING (0.5 0.5, 1 1)",
            3: "LINESTRING (-1 -1, 0 0, 1 -1)",
        },
    )
    got = clip_edges_cut_to_bbox(edges, 0.0, 0.0, 2.0, 2.0).orderBy("u", "piece").collect()
    assert [(r.u, r.piece, r.vertex_count) for r in got] == [(1, 1, 3), (2, 1, 2)]
    assert got[0].piece_length == pytest.approx(2.0)
    assert got[0].wkt.startswith("LINESTRING (0.0 1.0, 1.0 1.0, 1.0 2.0")


def test_buffer_polygon_closes(spark):
    from tarmac.operators.nodes import buffer_and_filter_points

    nodes = _nodes(spark, {1: "POINT (1 1)"})
    text = buffer_and_filter_points(nodes, radius=0.5).first().buffer_wkt
    coords = text[len("POLYGON ((") : -2].split(", ")
    assert len(coords) == 33 and coords[0] == coords[-1]
    df = spark.createDataFrame([(text,)], "g string")
    assert df.select(W.wkt_reason("g", "polygon")).first()[0] == "valid"
    assert df.select(F.size(F.element_at(W.polygon_rings("g"), 1))).first()[0] == 33


def _clip_python(pts, box):
    x0, y0, x1, y1 = box
    pieces, open_ = [], False
    for (ax, ay), (bx, by) in zip(pts, pts[1:]):
        dx, dy = bx - ax, by - ay
        t0, t1, out = 0.0, 1.0, False
        for p, q in ((-dx, ax - x0), (dx, x1 - ax), (-dy, ay - y0), (dy, y1 - ay)):
            if p == 0:
                out = out or q < 0
            elif p < 0:
                t0 = max(t0, q / p)
            else:
                t1 = min(t1, q / p)
        if out or t0 > t1:
            open_ = False
            continue
        p0 = (ax, ay) if t0 == 0 else (ax + t0 * dx, ay + t0 * dy)
        p1 = (bx, by) if t1 == 1 else (ax + t1 * dx, ay + t1 * dy)
        if open_ and t0 == 0:
            pieces[-1].append(p1)
        else:
            pieces.append([p0, p1])
        open_ = t1 == 1
    lengths = [sum(math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(p, p[1:])) for p in pieces]
    return [(p, ln) for p, ln in zip(pieces, lengths) if ln > 0]


def test_clip_cut_matches_python_on_real_lines(spark):
    import re

    from support import table_dir
    from tarmac.operators.edges import clip_edges_cut_to_bbox
    from tarmac.sources.tables import read_table

    box = (33.495, 38.995, 33.505, 39.005)
    edges = read_table(spark, table_dir("sf0.01"), "road_edges")
    got = {(r.u, r.v, r.key, r.piece): (r.vertex_count, r.piece_length)
           for r in clip_edges_cut_to_bbox(edges, *box).collect()}
    want = {}
    for r in edges.select("u", "v", "key", "geometry").dropDuplicates(["u", "v", "key"]).collect():
        m = re.match(r"(?is)^LINESTRING\s*\((.*)\)$", (r.geometry or "").strip())
        if not m:
            continue
        try:
            pts = [tuple(float(c) for c in p.split()) for p in m.group(1).split(",")]
        except ValueError:
            continue
        if len(pts) < 2 or any(len(p) != 2 for p in pts):
            continue
        for i, (piece, ln) in enumerate(_clip_python(pts, box), start=1):
            want[(r.u, r.v, r.key, i)] = (len(piece), ln)
    assert set(got) == set(want) and len(want) > 50
    for k, (n, ln) in want.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(ln, rel=1e-12, abs=1e-15)


def test_clipped_zone_length(spark):
    zones = _zones(spark, {1: B, 2: H, 3: U})
    edges = _edges(
        spark,
        {
            1: "LINESTRING (-1 2, 5 2)",  # crosses B: 4 inside; crosses H's hole: 2 inside; U: along notch floor
            2: "LINESTRING (0 0, 0 4)",  # on the border of all three
            3: "LINESTRING (1 3, 5 3)",  # in U leaves through the notch: 1 inside
        },
    )
    from tarmac.operators import zones as Zm

    got = {(r.zone_id, r.num_segments): round(r.inside_length, 12) for r in Zm.zone_road_length_clipped(edges, zones).collect()}
    # Zone 1 (B): 4 + 4 + 3. Zone 2 (H, hole 1..3): 2 + 4 + 3, since line 3 runs along the hole's top
    # border (which H includes) from 1 to 3 and inside H from 3 to 4. Zone 3 (U): 5 + 4 + (1..2 and 4..5) 2.
    assert got == {(1, 3): 11.0, (2, 3): 9.0, (3, 3): 11.0}
