"""Joins between zones (district polygons) and nodes, roads, GPS fixes and each other.

Only simple zones take part: usable WKT polygons whose rings cross neither
themselves nor each other (``simple_zone_ids``). "Covers" means no point of the
object lies outside the closed polygon: the border counts, a hole's interior
does not (its border does).

Zones are taken apart into cells (see ``tarmac.functions.cover``). What lies in a
cell inside a zone needs no test; the exact one runs only near the zone's border.
Line and polygon predicates cut each segment where it meets a ring and test the
midpoint of every piece, which is exact for concave shapes and holes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import geometry as G
from tarmac.functions import grid
from tarmac.functions import sql_fragments as _sql
from tarmac.functions.frames import utc_day, with_columns_once
from tarmac.functions.sql import register
from tarmac.operators import spatial_join as SJ
from tarmac.sources.tables import NODE_COLUMNS, gps_probes, number, parsed_edges, parsed_nodes, parsed_traces


def simple_zone_ids(parsed: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Ids of parsed zones whose rings are simple and do not cross one another.

    Ring segments are exploded and self-joined per zone on grid cells, so only
    segments that are close are compared; a zone with many vertices never
    compares all its segment pairs. Adjacent segments of one ring share an
    endpoint by construction and are not counted as crossing; a vertex given
    twice adds no segment. Two rings also cross when one has parts on both sides
    of the other, which they can do at vertices alone.
    """
    per_ring = F.expr(f"transform(rings, (r, i) -> named_struct('ring', i, 's', filter({G.segments_sql('r')}, s -> s.l2 > 0)))")
    segs = parsed.select("zone_id", F.posexplode(per_ring).alias("_ri", "ring_segs")).select(
        "zone_id",
        F.col("ring_segs.ring").alias("ring"),
        F.size("ring_segs.s").alias("ring_len"),
        F.posexplode("ring_segs.s").alias("idx", "seg"),
    )
    left = segs.select("zone_id", "ring", "ring_len", "idx", "seg")
    right = segs.select(
        "zone_id", F.col("ring").alias("o_ring"), F.col("idx").alias("o_idx"), F.col("seg").alias("o_seg")
    )

    def cells(seg: str):
        return grid.segment_cells(seg, cell_size, 0.0)

    lft = left.withColumn("_lc", F.array_distinct(cells("seg"))).withColumn("_cell", F.explode("_lc"))
    rgt = right.withColumn("_rc", F.array_distinct(cells("o_seg"))).withColumn("_cell", F.explode("_rc"))
    pairs = lft.join(rgt, ["zone_id", "_cell"]).filter(
        F.col("_cell") == F.array_min(F.array_intersect("_lc", "_rc"))
    )
    same_ring = F.col("ring") == F.col("o_ring")
    later = (F.col("o_ring") > F.col("ring")) | (same_ring & (F.col("o_idx") > F.col("idx")))
    adjacent = same_ring & (
        (F.col("o_idx") == F.col("idx") + 1) | ((F.col("idx") == 0) & (F.col("o_idx") == F.col("ring_len") - 1))
    )
    bad_same = same_ring & ~adjacent & G.segments_intersect("seg", "o_seg")
    bad_other = ~same_ring & G.segments_cross_properly("seg", "o_seg")
    bad = pairs.filter(later & (bad_same | bad_other)).select("zone_id").distinct()
    states = G.boundary_pieces_sql("a.s", "b.s")
    sides = f"exists(array({states}), st -> exists(st, q -> NOT q.b AND q.i) AND exists(st, q -> NOT q.b AND NOT q.i))"
    both_sides = F.expr(f"exists(_rings, a -> exists(_rings, b -> a.ring != b.ring AND {sides}))")
    with_holes = with_columns_once(parsed.filter("size(rings) > 1").select("zone_id", "rings"), {"_rings": per_ring})
    crossed = with_holes.filter(both_sides).select("zone_id")
    return parsed.select("zone_id").join(bad.unionByName(crossed), "zone_id", "left_anti")


def zone_side(zones: DataFrame) -> DataFrame:
    """Simple zones as (zone_id, z_rsegs, z box)."""
    from tarmac.sources.tables import parsed_zones

    return parsed_zones(zones).select(
        "zone_id",
        F.col("rsegs").alias("z_rsegs"),
        F.col("xmin").alias("z_xmin"),
        F.col("ymin").alias("z_ymin"),
        F.col("xmax").alias("z_xmax"),
        F.col("ymax").alias("z_ymax"),
    )


def points_covered_by_zone_cells(points: DataFrame, zones_in_cells: DataFrame) -> DataFrame:
    """(point row, zone) pairs where the zone covers the point, for zones from ``spatial_join.zones_in_cells``."""
    cands = SJ.boxes_zones_candidates(points, zones_in_cells, ("px", "py", "px", "py"))
    return cands.filter(F.col("z_inside") | G.polygon_covers_point("px", "py", "z_rsegs"))


def points_covered_by_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """(point row, zone) pairs where the zone covers the point (points carry px, py)."""
    return points_covered_by_zone_cells(points, SJ.zones_in_cells(zone_side(zones)))


def point_in_polygon_join(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone paired with every node row it covers, border included."""
    points = parsed_nodes(nodes).select("node_id", "x", "y", "px", "py")
    return points_covered_by_zones(points, zones).select("zone_id", "node_id", "x", "y")


def point_distance_join(nodes: DataFrame, zones: DataFrame, distance: float = 0.5) -> DataFrame:
    """Each zone paired with every node row within ``distance`` of it (0 inside)."""
    points = parsed_nodes(nodes).select("node_id", "x", "y", "px", "py")
    cands = SJ.boxes_zones_candidates(points, SJ.zones_in_cells(zone_side(zones), distance), ("px", "py", "px", "py"), reach=distance)
    dist = G.point_polygon_distance("px", "py", "z_rsegs")
    return cands.filter(F.col("z_inside") | (dist <= F.lit(distance))).select("zone_id", "node_id", "x", "y")


def filter_points_within_polygon(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Node rows covered by at least one zone, each input row once.

    Copies of a node share its id, so a semi-join on the covered ids keeps
    every copy exactly once however many zones cover it.
    """
    rows = parsed_nodes(nodes)
    covered = points_covered_by_zones(rows.select("node_id", "px", "py"), zones).select("node_id")
    return rows.join(covered, "node_id", "left_semi").select(*NODE_COLUMNS)


_BOX = ("xmin", "ymin", "xmax", "ymax")


def _edge_zone_candidates(edges: DataFrame, zones: DataFrame, inside: bool = True) -> DataFrame:
    lines = parsed_edges(edges).select("u", "v", "key", "geometry", "verts", "segs", *_BOX)
    return SJ.boxes_zones_candidates(lines, SJ.zones_in_cells(zone_side(zones)), _BOX, near=("verts", "segs"), inside=inside)


def line_intersects_polygon_join(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone paired with every road row it wholly covers (border runs included)."""
    cands = _edge_zone_candidates(edges, zones)
    # A covered line lies inside the zone's box, which is cheap to test first.
    cands = cands.filter(
        (F.col("xmin") >= F.col("z_xmin"))
        & (F.col("xmax") <= F.col("z_xmax"))
        & (F.col("ymin") >= F.col("z_ymin"))
        & (F.col("ymax") <= F.col("z_ymax"))
    )
    covered = cands.filter(F.col("z_inside") | G.polygon_covers_line("verts", "segs", "z_rsegs"))
    return covered.select("zone_id", "u", "v", "key", "geometry")


def linestring_touches_polygon(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Each zone paired with every road row that shares at least one point with it."""
    cands = _edge_zone_candidates(edges, zones)
    hits = cands.filter(F.col("z_inside") | G.line_intersects_polygon("verts", "segs", "z_rsegs"))
    return hits.select("zone_id", "u", "v", "key", "geometry")


def lines_touching_zone_boundary(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Road rows meeting a zone's rings without any point strictly inside its area."""
    cands = _edge_zone_candidates(edges, zones, inside=False)
    meets_ring = G.line_meets_rings("segs", "z_rsegs")
    touching = cands.filter(meets_ring & ~G.line_enters_polygon_interior("verts", "segs", "z_rsegs"))
    return touching.select("zone_id", "u", "v", "key", "geometry")


def _road_length_in_zones(edges: DataFrame, zones: DataFrame, whole: Column, near_border: Column, total: str) -> DataFrame:
    """Per zone and road class: rows meeting the zone and the sum of a length.

    ``whole`` is the length of a road inside the zone, ``near_border`` that of one
    that its border may cut. Roads inside are added up by cell before they meet
    the zones, so a zone costs as many rows as it has cells, not roads.
    """
    lines = parsed_edges(edges).select("highway", "length", "verts", "segs", *_BOX)
    cells = SJ.zones_in_cells(zone_side(zones))
    sums = F.count(F.lit(1)).alias("num_segments"), F.sum("_length").alias(total)
    inside = SJ.by_inside_cells(with_columns_once(lines, {"_length": whole}).select("highway", "_length", *_BOX), SJ.inside_levels(cells), _BOX)
    by_cell = SJ.join_zone_cells(inside.groupBy("_key", "_cell", "highway").agg(*sums), cells)
    near = SJ.boxes_zones_candidates(lines, cells, _BOX, inside=False)
    measured = with_columns_once(near, {"_length": near_border})
    hits = measured.filter(G.line_intersects_polygon("verts", "segs", "z_rsegs")).groupBy("zone_id", "highway").agg(*sums)
    both = by_cell.select(*hits.columns).unionByName(hits)
    return both.groupBy("zone_id", "highway").agg(F.sum("num_segments").alias("num_segments"), F.sum(total).alias(total))


def zone_road_length_by_class(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and road class: rows intersecting the zone and their total (uncut) length."""
    return _road_length_in_zones(edges, zones, F.col("length"), F.col("length"), "total_length")


def zone_road_length_clipped(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and road class: rows meeting the zone and the planar length of road inside it.

    Unlike ``zone_road_length_by_class``, which counts each meeting row's whole
    ``length``, lines are cut at the zone's border and only the parts inside
    (border included, holes excluded) are measured, in the units of the
    coordinates.
    """
    whole = F.expr("aggregate(segs, 0D, (total, s) -> total + sqrt(s.l2))")
    return _road_length_in_zones(edges, zones, whole, G.covered_length("segs", "z_rsegs"), "inside_length")


def trace_zone_relations(traces: DataFrame, zones: DataFrame, distance: float = 0.0005) -> DataFrame:
    """Each trace with every zone within ``distance`` of it: how far away, whether they share a point, and whether it stays inside.

    A trace that stays clear of the border by more than that is inside or left out at once.
    For the others, the answers come from the SQL geometry functions.
    """
    register(traces.sparkSession)
    lines = parsed_traces(traces).select("trace_id", "line_wkt", *_BOX)
    grown = {side: F.col(side) + sign * distance for side, sign in zip(_BOX, (-1, -1, 1, 1))}
    sides = zone_side(zones).join(zones.select("zone_id", F.col("geometry").alias("zone_wkt")), "zone_id")
    near = SJ.boxes_zones_candidates(lines.withColumns(grown), SJ.zones_in_cells(sides), _BOX)
    measured = near.withColumn("measured", F.expr("IF(z_inside, 0D, st_distance(line_wkt, zone_wkt))"))
    found = with_columns_once(measured, {"dist": F.col("measured")}).filter(F.col("dist") <= distance)
    return found.select(
        "trace_id", "zone_id", "dist", (F.col("dist") == 0).alias("intersects"), F.expr("z_inside OR st_within(line_wkt, zone_wkt)").alias("within")
    )


def zone_node_profile(nodes: DataFrame, zones: DataFrame) -> DataFrame:
    """Per simple zone (even one covering nothing): covered node rows, dead ends and major junctions."""
    points = parsed_nodes(nodes).select("px", "py", number(F.col("street_count")).alias("sc"))
    pairs = points_covered_by_zones(points, zones)
    counts = pairs.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("sc") == 1, 1)).alias("dead_ends"),
        F.count(F.when(F.col("sc") >= 4, 1)).alias("major_intersections"),
    )
    all_zones = zone_side(zones).select("zone_id")
    return all_zones.join(counts, "zone_id", "left").select(
        "zone_id",
        F.coalesce("nodes", F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce("dead_ends", F.lit(0)).cast("bigint").alias("dead_ends"),
        F.coalesce("major_intersections", F.lit(0)).cast("bigint").alias("major_intersections"),
    )


def zone_daily_fix_counts(points: DataFrame, zones: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per zone and UTC day: distinct fixes inside the zone and approximate distinct vehicles.

    The vehicle count is a HyperLogLog++ sketch per group (mergeable, fixed
    size), so a hot vehicle or a busy zone costs no more memory than a quiet
    one; it is capped at the exact fix count.
    """
    probes = gps_probes(points).select("ping_id", "vehicle_id", "recorded_at", "px", "py")
    pairs = points_covered_by_zones(probes, zones)
    daily = pairs.groupBy("zone_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.approx_count_distinct("vehicle_id", relative_sd).alias("approx_vehicles"),
    )
    return daily.select("zone_id", "day", "fixes", F.least("approx_vehicles", "fixes").alias("approx_vehicles"))


def _zone_pair_side(zones: DataFrame, prefix: str) -> DataFrame:
    from tarmac.sources.tables import parsed_zones

    z = parsed_zones(zones)
    return z.select(
        F.col("zone_id").alias(f"{prefix}_zone_id"),
        F.col("rsegs").alias(f"{prefix}_rsegs"),
        F.col("xmin").alias(f"{prefix}_xmin"),
        F.col("ymin").alias(f"{prefix}_ymin"),
        F.col("xmax").alias(f"{prefix}_xmax"),
        F.col("ymax").alias(f"{prefix}_ymax"),
    )


def _pieces_inside_outside(states_col: str) -> tuple[F.Column, F.Column]:
    """(some boundary piece strictly inside, some piece strictly outside) the other polygon."""
    states = F.col(states_col)
    inside = F.exists(states, lambda st: st["i"] & ~st["b"])
    outside = F.exists(states, lambda st: ~st["i"] & ~st["b"])
    return inside, outside


def _zone_pairs(zones: DataFrame) -> DataFrame:
    pairs = SJ.zones_zones_candidates(_zone_pair_side(zones, "a"), _zone_pair_side(zones, "b"))
    pairs = with_columns_once(
        pairs, {"a_states": G.boundary_pieces("a_rsegs", "b_rsegs"), "b_states": G.boundary_pieces("b_rsegs", "a_rsegs")}
    )
    a_in, a_out = _pieces_inside_outside("a_states")
    b_in, b_out = _pieces_inside_outside("b_states")
    # Where b's boundary only follows a's, b may as well fill a hole of a: a point inside b tells.
    pairs = with_columns_once(pairs, {"p": G.interior_point("b_rsegs")})
    return pairs.select(
        "a_zone_id",
        "b_zone_id",
        a_in.alias("a_in"),
        a_out.alias("a_out"),
        b_in.alias("b_in"),
        b_out.alias("b_out"),
        G.odd_crossings("p.x", "p.y", "a_rsegs").alias("a_holds_b_point"),
    )


def polygon_overlaps_join(zones: DataFrame) -> DataFrame:
    """Ordered (window, object) zone pairs where the window covers the whole object.

    No piece of the object's boundary may leave the window, and no piece of the
    window's boundary (a hole's ring, say) may lie strictly inside the object,
    and the object must not merely fill a hole of the window.
    Every zone covers itself.
    """
    pairs = _zone_pairs(zones)
    covers = ~F.col("b_out") & ~F.col("a_in") & F.col("a_holds_b_point")
    return pairs.filter(covers).select(
        F.col("a_zone_id").alias("window_zone_id"), F.col("b_zone_id").alias("object_zone_id")
    )


def true_polygon_overlaps(zones: DataFrame) -> DataFrame:
    """Ordered pairs of distinct zones whose areas overlap while neither contains the other."""
    pairs = _zone_pairs(zones).filter(F.col("a_zone_id") != F.col("b_zone_id"))
    share_area = F.col("a_in") | F.col("b_in")
    a_has_outside = F.col("a_out") | F.col("b_in")
    b_has_outside = F.col("b_out") | F.col("a_in")
    return pairs.filter(share_area & a_has_outside & b_has_outside).select(
        F.col("a_zone_id").alias("zone_a"), F.col("b_zone_id").alias("zone_b")
    )


def point_crosses_linestring(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Each road row paired with every node row lying on its line, ends included."""
    points = parsed_nodes(nodes).select("node_id", "x", "y", "px", "py")
    lines = parsed_edges(edges).select("u", "v", "key", "segs", "xmin", "ymin", "xmax", "ymax")
    return SJ.points_on_lines(points, lines).select("node_id", "x", "y", "u", "v", "key")


# Reference SQL (DuckDB, tables as views under their own names): every point
# against every ring segment of the zones whose box holds it, by ray crossing,
# never the grid, as an independent check.
_NODES_IN_ZONES = f"""WITH {_sql.NODES_CTE}, {_sql.zones_cte()},
nodes_rn AS (SELECT *, row_number() OVER () AS nrow FROM nodes_ok),
{_sql.covered_points_cte('nodes_rn', 'nrow')}"""

POINT_IN_POLYGON_JOIN_SQL = f"""{_NODES_IN_ZONES}
SELECT c.zone_id, n.node_id, n.x, n.y FROM covered c JOIN nodes_rn n USING (nrow)"""

FILTER_POINTS_WITHIN_POLYGON_SQL = f"""{_NODES_IN_ZONES}
SELECT n.node_id, n.y, n.x, n.street_count, n.highway, n.junction, n.ref, n.g_trim AS geometry
FROM nodes_rn n WHERE n.nrow IN (SELECT nrow FROM covered)"""

ZONE_NODE_PROFILE_SQL = f"""{_NODES_IN_ZONES}
SELECT z.zone_id, count(c.nrow) AS nodes,
       count(c.nrow) FILTER (WHERE TRY_CAST(trim(n.street_count) AS DOUBLE) = 1) AS dead_ends,
       count(c.nrow) FILTER (WHERE TRY_CAST(trim(n.street_count) AS DOUBLE) >= 4) AS major_intersections
FROM zones_simple z LEFT JOIN covered c USING (zone_id) LEFT JOIN nodes_rn n USING (nrow)
GROUP BY z.zone_id"""

POINT_DISTANCE_JOIN_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.zones_cte()},
nodes_rn AS (SELECT *, row_number() OVER () AS nrow FROM nodes_ok),
near AS (
    SELECT q.nrow, z.zone_id,
           bool_or({_sql.on_segment("{'x': q.px, 'y': q.py}", 's.s0', 's.s1')}) AS border,
           sum(CASE WHEN (s.s0.y > q.py) <> (s.s1.y > q.py)
                     AND q.px < s.s0.x + (q.py - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y) THEN 1 ELSE 0 END) AS crossings,
           min({_sql.point_segment_distance('q.px', 'q.py', 's.s0', 's.s1')}) AS ring_dist
    FROM nodes_rn q JOIN zones_simple z
      ON q.px BETWEEN z.zxmin - 0.5 - 1e-9 AND z.zxmax + 0.5 + 1e-9 AND q.py BETWEEN z.zymin - 0.5 - 1e-9 AND z.zymax + 0.5 + 1e-9
    JOIN zsegs s ON s.zone_id = z.zone_id
    GROUP BY q.nrow, z.zone_id
)
SELECT near.zone_id, n.node_id, n.x, n.y FROM near JOIN nodes_rn n USING (nrow)
WHERE border OR crossings % 2 = 1 OR ring_dist <= 0.5"""

LINES_MEETING_ZONES = f"""WITH {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE}, {_sql.zones_cte()},
verts AS (SELECT erow, k, pts[k] AS p FROM (SELECT erow, pts, unnest(range(1, len(pts) + 1)) AS k FROM edges_rn)),
vertex_in AS (
    SELECT q.erow, z.zone_id, q.k,
           bool_or({_sql.on_segment('q.p', 's.s0', 's.s1')}) AS border,
           sum(CASE WHEN (s.s0.y > q.p.y) <> (s.s1.y > q.p.y)
                     AND q.p.x < s.s0.x + (q.p.y - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y) THEN 1 ELSE 0 END) AS crossings
    FROM verts q JOIN zones_simple z ON q.p.x BETWEEN z.zxmin AND z.zxmax AND q.p.y BETWEEN z.zymin AND z.zymax
    JOIN zsegs s ON s.zone_id = z.zone_id
    GROUP BY q.erow, z.zone_id, q.k
),
meets AS (
    SELECT DISTINCT e.erow, s.zone_id FROM segs e JOIN zsegs s ON {_sql.box_overlap('e.s0', 'e.s1', 's.s0', 's.s1', 0.0)}
    WHERE {_sql.segments_intersect('e.s0', 'e.s1', 's.s0', 's.s1')}
),
hits AS (
    SELECT erow, zone_id FROM vertex_in WHERE border OR crossings % 2 = 1
    UNION SELECT erow, zone_id FROM meets
)"""

LINESTRING_TOUCHES_POLYGON_SQL = f"""{LINES_MEETING_ZONES}
SELECT h.zone_id, e.u, e.v, e.key, e.g_trim AS geometry FROM hits h JOIN edges_rn e USING (erow)"""

ZONE_ROAD_LENGTH_BY_CLASS_SQL = f"""{LINES_MEETING_ZONES}
SELECT h.zone_id, e.highway, count(*) AS num_segments, sum(e.length) AS total_length
FROM hits h JOIN edges_rn e USING (erow) GROUP BY h.zone_id, e.highway"""


def _along(point: str, line: str) -> str:
    """The piece of ``line`` around ``point`` runs along ring segment ``s``: both lie on one line, by their ends."""

    def turn(a: str, b: str, c: str) -> str:
        return f"({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x) = 0"

    a, b = f"{line}.s0", f"{line}.s1"
    one_line = f"(({turn('s.s0', 's.s1', a)} AND {turn('s.s0', 's.s1', b)}) OR ({turn(a, b, 's.s0')} AND {turn(a, b, 's.s1')}))"
    beside = " AND ".join(f"{point}.{c} BETWEEN least(s.s0.{c}, s.s1.{c}) AND greatest(s.s0.{c}, s.s1.{c})" for c in "xy")
    return f"(s.s0 <> s.s1 AND {beside} AND {one_line})"


def _piece_states_sql() -> str:
    """CTEs ``piece_state`` (per edge row, zone and piece: on border, inside) and ``vertex_state``
    (per edge row, zone and vertex), for edge rows whose box meets a simple zone's box."""
    cross_t = (
        "CASE WHEN (l.s1.x - l.s0.x) * (z.s1.y - z.s0.y) - (l.s1.y - l.s0.y) * (z.s1.x - z.s0.x) <> 0 AND "
        f"{_sql.segments_intersect('l.s0', 'l.s1', 'z.s0', 'z.s1')} THEN greatest(0.0, least(1.0, "
        "((z.s0.x - l.s0.x) * (z.s1.y - z.s0.y) - (z.s0.y - l.s0.y) * (z.s1.x - z.s0.x)) / "
        "((l.s1.x - l.s0.x) * (z.s1.y - z.s0.y) - (l.s1.y - l.s0.y) * (z.s1.x - z.s0.x)))) END"
    )

    def proj(p: str) -> str:
        l2 = "((l.s1.x - l.s0.x) * (l.s1.x - l.s0.x) + (l.s1.y - l.s0.y) * (l.s1.y - l.s0.y))"
        return (
            f"CASE WHEN {_sql.on_segment(p, 'l.s0', 'l.s1')} THEN "
            f"CASE WHEN {l2} = 0 THEN 0.0 ELSE (({p}.x - l.s0.x) * (l.s1.x - l.s0.x) + ({p}.y - l.s0.y) * (l.s1.y - l.s0.y)) / {l2} END END"
        )

    def state(px: str, py: str, line: str = "") -> str:
        p = f"{{'x': {px}, 'y': {py}}}"
        along = f" OR {_along(p, line)}" if line else ""
        crosses = (
            f"((s.s0.y > {py}) <> (s.s1.y > {py}) AND {px} < s.s0.x + ({py} - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y))"
        )
        return f"bool_or({_sql.on_segment(p, 's.s0', 's.s1')}{along}) AS border, sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) % 2 = 1 AS odd"

    return f"""pairs_lz AS (
    SELECT e.erow, z.zone_id FROM edges_rn e JOIN zones_simple z
      ON e.exmin <= z.zxmax AND z.zxmin <= e.exmax AND e.eymin <= z.zymax AND z.zymin <= e.eymax
),
lsegs AS (SELECT p.erow, p.zone_id, s.i, s.s0, s.s1 FROM pairs_lz p JOIN segs s USING (erow)),
cut_raw AS (
    SELECT l.erow, l.zone_id, l.i, unnest([{cross_t}, {proj('z.s0')}, {proj('z.s1')}]) AS t
    FROM lsegs l JOIN zsegs z ON z.zone_id = l.zone_id
    UNION ALL SELECT erow, zone_id, i, 0.0 FROM lsegs
    UNION ALL SELECT erow, zone_id, i, 1.0 FROM lsegs
),
cuts AS (SELECT DISTINCT erow, zone_id, i, t FROM cut_raw WHERE t IS NOT NULL),
ordered AS (SELECT *, lag(t) OVER (PARTITION BY erow, zone_id, i ORDER BY t) AS t0 FROM cuts),
mids AS (
    SELECT o.erow, o.zone_id, o.i, o.t, l.s0, l.s1,
           l.s0.x + (o.t0 + o.t) / 2 * (l.s1.x - l.s0.x) AS mx, l.s0.y + (o.t0 + o.t) / 2 * (l.s1.y - l.s0.y) AS my
    FROM ordered o JOIN lsegs l USING (erow, zone_id, i) WHERE o.t0 IS NOT NULL
),
piece_state AS (
    SELECT m.erow, m.zone_id, m.i, m.t, {state('m.mx', 'm.my', 'm')}
    FROM mids m JOIN zsegs s ON s.zone_id = m.zone_id GROUP BY m.erow, m.zone_id, m.i, m.t
),
lverts AS (
    SELECT p.erow, p.zone_id, k, e.pts[k] AS v
    FROM pairs_lz p JOIN (SELECT erow, pts, unnest(range(1, len(pts) + 1)) AS k FROM edges_rn) e USING (erow)
),
vertex_state AS (
    SELECT q.erow, q.zone_id, q.k, {state('q.v.x', 'q.v.y')}
    FROM lverts q JOIN zsegs s ON s.zone_id = q.zone_id GROUP BY q.erow, q.zone_id, q.k
)"""


_PIECES = f"WITH {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE}, {_sql.zones_cte()}, {_piece_states_sql()}"

LINE_INTERSECTS_POLYGON_JOIN_SQL = f"""{_PIECES},
covered AS (
    SELECT erow, zone_id FROM (
        SELECT erow, zone_id, border OR odd AS c FROM piece_state
        UNION ALL SELECT erow, zone_id, border OR odd FROM vertex_state
    ) GROUP BY erow, zone_id HAVING bool_and(c)
)
SELECT c.zone_id, e.u, e.v, e.key, e.g_trim AS geometry FROM covered c JOIN edges_rn e USING (erow)"""

LINES_TOUCHING_ZONE_BOUNDARY_SQL = f"""{_PIECES},
meets AS (
    SELECT DISTINCT l.erow, l.zone_id FROM lsegs l JOIN zsegs z ON z.zone_id = l.zone_id
    WHERE {_sql.segments_intersect('l.s0', 'l.s1', 'z.s0', 'z.s1')}
),
inside AS (
    SELECT erow, zone_id FROM piece_state WHERE NOT border AND odd
    UNION SELECT erow, zone_id FROM vertex_state WHERE NOT border AND odd
)
SELECT m.zone_id, e.u, e.v, e.key, e.g_trim AS geometry
FROM meets m JOIN edges_rn e USING (erow)
WHERE (m.erow, m.zone_id) NOT IN (SELECT (erow, zone_id) FROM inside)"""


def _zone_pair_states_sql() -> str:
    """CTE ``zstate``: per ordered pair of simple zones (a, b) with meeting boxes, whether some piece of
    a's boundary, cut by b's rings, lies strictly inside b (``a_in``) or strictly outside it (``a_out``)."""
    cross_t = (
        "CASE WHEN (l.s1.x - l.s0.x) * (z.s1.y - z.s0.y) - (l.s1.y - l.s0.y) * (z.s1.x - z.s0.x) <> 0 AND "
        f"{_sql.segments_intersect('l.s0', 'l.s1', 'z.s0', 'z.s1')} THEN greatest(0.0, least(1.0, "
        "((z.s0.x - l.s0.x) * (z.s1.y - z.s0.y) - (z.s0.y - l.s0.y) * (z.s1.x - z.s0.x)) / "
        "((l.s1.x - l.s0.x) * (z.s1.y - z.s0.y) - (l.s1.y - l.s0.y) * (z.s1.x - z.s0.x)))) END"
    )
    l2 = "((l.s1.x - l.s0.x) * (l.s1.x - l.s0.x) + (l.s1.y - l.s0.y) * (l.s1.y - l.s0.y))"

    def proj(p: str) -> str:
        return (
            f"CASE WHEN {_sql.on_segment(p, 'l.s0', 'l.s1')} THEN CASE WHEN {l2} = 0 THEN 0.0 ELSE "
            f"(({p}.x - l.s0.x) * (l.s1.x - l.s0.x) + ({p}.y - l.s0.y) * (l.s1.y - l.s0.y)) / {l2} END END"
        )

    p = "{'x': m.mx, 'y': m.my}"
    crosses = "((s.s0.y > m.my) <> (s.s1.y > m.my) AND m.mx < s.s0.x + (m.my - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y))"
    return f"""zpairs AS (
    SELECT a.zone_id AS za, b.zone_id AS zb FROM zones_simple a JOIN zones_simple b
      ON a.zxmin <= b.zxmax AND b.zxmin <= a.zxmax AND a.zymin <= b.zymax AND b.zymin <= a.zymax
),
lsegs AS (SELECT p.za, p.zb, s.r, s.i, s.s0, s.s1 FROM zpairs p JOIN zsegs s ON s.zone_id = p.za),
cut_raw AS (
    SELECT l.za, l.zb, l.r, l.i, unnest([{cross_t}, {proj('z.s0')}, {proj('z.s1')}]) AS t
    FROM lsegs l JOIN zsegs z ON z.zone_id = l.zb
    UNION ALL SELECT za, zb, r, i, 0.0 FROM lsegs
    UNION ALL SELECT za, zb, r, i, 1.0 FROM lsegs
),
cuts AS (SELECT DISTINCT za, zb, r, i, t FROM cut_raw WHERE t IS NOT NULL),
ordered AS (SELECT *, lag(t) OVER (PARTITION BY za, zb, r, i ORDER BY t) AS t0 FROM cuts),
mids AS (
    SELECT o.za, o.zb, o.r, o.i, o.t, l.s0, l.s1,
           l.s0.x + (o.t0 + o.t) / 2 * (l.s1.x - l.s0.x) AS mx, l.s0.y + (o.t0 + o.t) / 2 * (l.s1.y - l.s0.y) AS my
    FROM ordered o JOIN lsegs l USING (za, zb, r, i) WHERE o.t0 IS NOT NULL
),
piece AS (
    SELECT m.za, m.zb, bool_or({_sql.on_segment(p, 's.s0', 's.s1')} OR {_along(p, 'm')}) AS border,
           sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) % 2 = 1 AS odd
    FROM mids m JOIN zsegs s ON s.zone_id = m.zb GROUP BY m.za, m.zb, m.r, m.i, m.t
),
zstate AS (
    SELECT za, zb, bool_or(NOT border AND odd) AS a_in, bool_or(NOT border AND NOT odd) AS a_out
    FROM piece GROUP BY za, zb
)"""


_ZONE_PAIRS = f"""WITH {_sql.zones_cte()}, {_zone_pair_states_sql()},
level AS (SELECT zone_id, (ys[1] + ys[2]) / 2 AS y FROM (
    SELECT zone_id, list_sort(list(DISTINCT s0.y)) AS ys FROM zsegs GROUP BY zone_id)),
inner_point AS (SELECT zone_id, y, (xs[1] + xs[2]) / 2 AS x FROM (
    SELECT l.zone_id, l.y, list_sort(list(s.s0.x + (l.y - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y))) AS xs
    FROM level l JOIN zsegs s ON s.zone_id = l.zone_id AND (s.s0.y > l.y) <> (s.s1.y > l.y) GROUP BY l.zone_id, l.y)),
holds AS (
    SELECT s.zone_id AS za, p.zone_id AS zb FROM inner_point p JOIN zsegs s ON (s.s0.y > p.y) <> (s.s1.y > p.y)
     AND p.x < s.s0.x + (p.y - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y)
    GROUP BY s.zone_id, p.zone_id HAVING count(*) % 2 = 1),
both_ways AS (
    SELECT s.za, s.zb, s.a_in, s.a_out, t.a_in AS b_in, t.a_out AS b_out
    FROM zstate s JOIN zstate t ON t.za = s.zb AND t.zb = s.za
)"""

POLYGON_OVERLAPS_JOIN_SQL = f"""{_ZONE_PAIRS}
SELECT za AS window_zone_id, zb AS object_zone_id FROM both_ways SEMI JOIN holds USING (za, zb)
WHERE NOT b_out AND NOT a_in"""

TRUE_POLYGON_OVERLAPS_SQL = f"""{_ZONE_PAIRS}
SELECT za AS zone_a, zb AS zone_b FROM both_ways
WHERE za <> zb AND (a_in OR b_in) AND (a_out OR b_in) AND (b_out OR a_in)"""
