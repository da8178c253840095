"""The WKT and distance rules as DuckDB SQL text.

Each job that can be stated in plain SQL carries a ``*_SQL`` constant beside
its code: a brute-force statement of what it returns, over the tables
registered as views under their own names (``road_nodes``, ``road_edges``,
``zones``, ``gps_points``, ``gps_traces``). Tests run those statements in
DuckDB and compare them with the Spark jobs, so a candidate lost by the grid or
a slip in a Spark expression shows up. The statements never use the grid.

The fragments below build that SQL: trimming, WKT validity and parsing, and
the planar point-to-segment distance with the same endpoint ordering the Spark
expressions use.
"""

from __future__ import annotations

NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
VERTEX = rf"\s*({NUM})\s+({NUM})\s*"


def trim(col: str) -> str:
    """White space (including tabs and line breaks) removed from both ends."""
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def point_x(t: str) -> str:
    return rf"TRY_CAST(regexp_extract({t}, '(?i)^POINT\s*\(\s*({NUM})\s+({NUM})\s*\)$', 1) AS DOUBLE)"


def point_y(t: str) -> str:
    return rf"TRY_CAST(regexp_extract({t}, '(?i)^POINT\s*\(\s*({NUM})\s+({NUM})\s*\)$', 2) AS DOUBLE)"


def point_ok(t: str) -> str:
    """Trimmed text ``t`` is WKT POINT with two finite coordinates."""
    return (
        rf"(coalesce(regexp_full_match({t}, '(?i)POINT\s*\(\s*{NUM}\s+{NUM}\s*\)'), false)"
        f" AND isfinite({point_x(t)}) AND isfinite({point_y(t)}))"
    )


def line_body(t: str) -> str:
    return rf"string_split(regexp_extract({t}, '(?is)^LINESTRING\s*\((.*)\)$', 1), ',')"


def line_ok(t: str) -> str:
    """Trimmed text ``t`` is WKT LINESTRING with two or more finite vertices."""
    body = line_body(t)
    return (
        rf"(coalesce(regexp_full_match({t}, '(?is)LINESTRING\s*\(.*\)'), false)"
        f" AND len({body}) >= 2"
        f" AND list_bool_and(list_transform({body}, lambda v: coalesce(regexp_full_match(v, '{VERTEX}'), false)"
        f" AND isfinite(TRY_CAST(regexp_extract(v, '^{VERTEX}$', 1) AS DOUBLE))"
        f" AND isfinite(TRY_CAST(regexp_extract(v, '^{VERTEX}$', 2) AS DOUBLE)))))"
    )


def line_points(t: str) -> str:
    """List of {x, y} structs of a usable line's vertices."""
    return (
        f"list_transform({line_body(t)}, lambda v: {{'x': TRY_CAST(regexp_extract(v, '^{VERTEX}$', 1) AS DOUBLE),"
        f" 'y': TRY_CAST(regexp_extract(v, '^{VERTEX}$', 2) AS DOUBLE)}})"
    )


# Usable node and edge rows with parsed coordinates, as CTEs for other statements.
NODES_CTE = f"""nodes_ok AS (
    SELECT *, {trim('geometry')} AS g_trim, {point_x(trim('geometry'))} AS px, {point_y(trim('geometry'))} AS py
    FROM road_nodes
    WHERE {point_ok(trim('geometry'))}
)"""

EDGES_CTE = f"""edges_ok AS (
    SELECT *, {trim('geometry')} AS g_trim, {line_points(trim('geometry'))} AS pts
    FROM road_edges
    WHERE {line_ok(trim('geometry'))}
)"""

# One row per segment of every usable edge row, endpoints in the fixed order
# (lexicographic), with a row number standing in for the edge row's identity.
SEGMENTS_CTE = """edges_rn AS (
    SELECT *, row_number() OVER () AS erow,
           list_min(list_transform(pts, lambda p: p.x)) AS exmin, list_max(list_transform(pts, lambda p: p.x)) AS exmax,
           list_min(list_transform(pts, lambda p: p.y)) AS eymin, list_max(list_transform(pts, lambda p: p.y)) AS eymax
    FROM edges_ok
),
segs AS (
    SELECT erow, i,
           CASE WHEN a.x > b.x OR (a.x = b.x AND a.y > b.y) THEN b ELSE a END AS s0,
           CASE WHEN a.x > b.x OR (a.x = b.x AND a.y > b.y) THEN a ELSE b END AS s1
    FROM (SELECT erow, i, pts[i] AS a, pts[i + 1] AS b
          FROM (SELECT erow, pts, unnest(range(1, len(pts))) AS i FROM edges_rn))
)"""


def point_segment_distance(px: str, py: str, s0: str = "s0", s1: str = "s1") -> str:
    """Planar distance from (px, py) to the segment s0-s1 (a zero-length segment is a point)."""
    dx = f"({s1}.x - {s0}.x)"
    dy = f"({s1}.y - {s0}.y)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"(CASE WHEN {len2} = 0 THEN 0.0 ELSE greatest(0.0, least(1.0, "
        f"(({px} - {s0}.x) * {dx} + ({py} - {s0}.y) * {dy}) / {len2})) END)"
    )
    ex = f"({px} - {s0}.x - {t} * {dx})"
    ey = f"({py} - {s0}.y - {t} * {dy})"
    return f"sqrt({ex} * {ex} + {ey} * {ey})"


def node_edge_pairs_cte(radius: float) -> str:
    """``pairs``: (node row, edge row, least distance) for every pair within ``radius`` (inclusive).

    Brute force over segments with a box filter; node rows are numbered too.
    """
    return f"""nodes_rn AS (SELECT *, row_number() OVER () AS nrow FROM nodes_ok),
pairs AS (
    SELECT n.nrow, s.erow, min({point_segment_distance('n.px', 'n.py')}) AS dist
    FROM nodes_rn n JOIN edges_rn e
      ON n.px BETWEEN e.exmin - {radius} - 1e-9 AND e.exmax + {radius} + 1e-9
     AND n.py BETWEEN e.eymin - {radius} - 1e-9 AND e.eymax + {radius} + 1e-9
    JOIN segs s ON s.erow = e.erow
    GROUP BY n.nrow, s.erow
)"""


def orient(a: str, b: str, c: str) -> str:
    """Sign of the cross product (b - a) x (c - a) for {x, y} structs."""
    return f"sign(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def on_segment(p: str, s0: str, s1: str) -> str:
    """Point struct ``p`` lies on the closed segment s0-s1 (exactly collinear, between the ends)."""
    return (
        f"({orient(s0, s1, p)} = 0 AND {p}.x BETWEEN least({s0}.x, {s1}.x) AND greatest({s0}.x, {s1}.x) "
        f"AND {p}.y BETWEEN least({s0}.y, {s1}.y) AND greatest({s0}.y, {s1}.y))"
    )


def segments_intersect(a0: str, a1: str, b0: str, b1: str) -> str:
    """The closed segments a0-a1 and b0-b1 share at least one point."""
    proper = (
        f"({orient(a0, a1, b0)} * {orient(a0, a1, b1)} < 0 AND {orient(b0, b1, a0)} * {orient(b0, b1, a1)} < 0)"
    )
    touch = (
        f"({on_segment(b0, a0, a1)} OR {on_segment(b1, a0, a1)} OR {on_segment(a0, b0, b1)} "
        f"OR {on_segment(a1, b0, b1)})"
    )
    return f"({proper} OR {touch})"


def segment_distance(a0: str, a1: str, b0: str, b1: str) -> str:
    """Least distance between two segments: 0 when they meet, else the least endpoint distance."""
    d = (
        f"least({point_segment_distance(f'{a0}.x', f'{a0}.y', b0, b1)}, "
        f"{point_segment_distance(f'{a1}.x', f'{a1}.y', b0, b1)}, "
        f"{point_segment_distance(f'{b0}.x', f'{b0}.y', a0, a1)}, "
        f"{point_segment_distance(f'{b1}.x', f'{b1}.y', a0, a1)})"
    )
    return f"CASE WHEN {segments_intersect(a0, a1, b0, b1)} THEN 0.0 ELSE {d} END"


def box_overlap(a0: str, a1: str, b0: str, b1: str, grow: float) -> str:
    """The boxes of two segments meet once one is grown by ``grow``."""
    g = f"({grow!r} + 1e-9)"
    return (
        f"least({a0}.x, {a1}.x) - {g} <= greatest({b0}.x, {b1}.x) AND least({b0}.x, {b1}.x) <= greatest({a0}.x, {a1}.x) + {g} "
        f"AND least({a0}.y, {a1}.y) - {g} <= greatest({b0}.y, {b1}.y) AND least({b0}.y, {b1}.y) <= greatest({a0}.y, {a1}.y) + {g}"
    )


def polygon_ok_and_rings(t: str) -> tuple[str, str, str]:
    """(well formed, rings, closed) SQL for trimmed text ``t``: a WKT POLYGON whose rings have four
    or more finite vertices; its rings as lists of {x, y}; and whether every ring closes."""
    body = rf"regexp_extract({t}, '(?is)^POLYGON\s*\(\s*\((.*)\)\s*\)$', 1)"
    ring_texts = rf"regexp_split_to_array({body}, '\)\s*,\s*\(')"
    vertex_ok = (
        f"coalesce(regexp_full_match(v, '{VERTEX}'), false) "
        f"AND isfinite(TRY_CAST(regexp_extract(v, '^{VERTEX}$', 1) AS DOUBLE)) "
        f"AND isfinite(TRY_CAST(regexp_extract(v, '^{VERTEX}$', 2) AS DOUBLE))"
    )
    to_point = (
        f"{{'x': TRY_CAST(regexp_extract(v, '^{VERTEX}$', 1) AS DOUBLE), "
        f"'y': TRY_CAST(regexp_extract(v, '^{VERTEX}$', 2) AS DOUBLE)}}"
    )
    rings = f"list_transform({ring_texts}, lambda rt: list_transform(string_split(rt, ','), lambda v: {to_point}))"
    ring_ok = (
        f"list_bool_and(list_transform({ring_texts}, lambda rt: len(string_split(rt, ',')) >= 4 "
        f"AND list_bool_and(list_transform(string_split(rt, ','), lambda v: {vertex_ok}))))"
    )
    closed = "list_bool_and(list_transform(rings, lambda r: r[1].x = r[len(r)].x AND r[1].y = r[len(r)].y))"
    ok = rf"(coalesce(regexp_full_match({t}, '(?is)POLYGON\s*\(\s*\(.*\)\s*\)'), false) AND {ring_ok})"
    return ok, rings, closed


def zones_cte() -> str:
    """``zones_simple``: usable zones whose rings cross neither themselves nor each other, and
    ``zsegs``: their ring segments (endpoints ordered) with ring and segment numbers."""
    ok, rings, closed = polygon_ok_and_rings(trim("geometry"))
    a0, a1, b0, b1 = "a.s0", "a.s1", "b.s0", "b.s1"
    proper = f"({orient(a0, a1, b0)} * {orient(a0, a1, b1)} < 0 AND {orient(b0, b1, a0)} * {orient(b0, b1, a1)} < 0)"
    return f"""zones_parsed AS (
    SELECT zone_id, {rings} AS rings FROM zones WHERE {ok}
),
zones_closed AS (SELECT * FROM zones_parsed WHERE {closed}),
zring AS (SELECT zone_id, unnest(range(1, len(rings) + 1)) AS r, rings FROM zones_closed),
zsegs_all AS (
    SELECT zone_id, r, i, len(rings[r]) - 1 AS n,
           CASE WHEN a.x > b.x OR (a.x = b.x AND a.y > b.y) THEN b ELSE a END AS s0,
           CASE WHEN a.x > b.x OR (a.x = b.x AND a.y > b.y) THEN a ELSE b END AS s1
    FROM (SELECT zone_id, r, i, rings, rings[r][i] AS a, rings[r][i + 1] AS b
          FROM (SELECT zone_id, r, rings, unnest(range(1, len(rings[r]))) AS i FROM zring))
),
bad AS (
    SELECT DISTINCT a.zone_id FROM zsegs_all a JOIN zsegs_all b
      ON a.zone_id = b.zone_id AND (b.r > a.r OR (b.r = a.r AND b.i > a.i))
    WHERE (a.r = b.r AND NOT (b.i = a.i + 1 OR (a.i = 1 AND b.i = a.n)) AND {segments_intersect(a0, a1, b0, b1)})
       OR (a.r <> b.r AND {proper})
),
zones_simple AS (
    SELECT z.zone_id, list_min(list_transform(z.rings[1], lambda p: p.x)) AS zxmin,
           list_max(list_transform(z.rings[1], lambda p: p.x)) AS zxmax,
           list_min(list_transform(z.rings[1], lambda p: p.y)) AS zymin,
           list_max(list_transform(z.rings[1], lambda p: p.y)) AS zymax
    FROM zones_closed z WHERE z.zone_id NOT IN (SELECT zone_id FROM bad)
),
zsegs AS (SELECT s.* FROM zsegs_all s JOIN zones_simple USING (zone_id))"""


def covered_points_cte(points: str, key: str) -> str:
    """``covered``: ({key}, zone_id) for points of ``points`` (with ``px, py``) covered by a simple zone."""
    p = "{'x': q.px, 'y': q.py}"
    on = on_segment(p, "s.s0", "s.s1")
    crosses = "((s.s0.y > q.py) <> (s.s1.y > q.py) AND q.px < s.s0.x + (q.py - s.s0.y) * (s.s1.x - s.s0.x) / (s.s1.y - s.s0.y))"
    return f"""point_zone AS (
    SELECT q.{key}, z.zone_id, bool_or({on}) AS border, sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) AS crossings
    FROM {points} q JOIN zones_simple z ON q.px BETWEEN z.zxmin AND z.zxmax AND q.py BETWEEN z.zymin AND z.zymax
    JOIN zsegs s ON s.zone_id = z.zone_id
    GROUP BY q.{key}, z.zone_id
),
covered AS (SELECT {key}, zone_id FROM point_zone WHERE border OR crossings % 2 = 1)"""


def polygon_usable(t: str) -> str:
    """Trimmed text ``t`` is a usable WKT POLYGON: rings of four or more finite vertices that close."""
    ok, rings, closed = polygon_ok_and_rings(t)
    closed_t = closed.replace("list_transform(rings,", f"list_transform({rings},")
    return f"({ok} AND {closed_t})"


_EMPTY = r"(?i)^(POINT|LINESTRING|POLYGON|MULTIPOINT|MULTILINESTRING|MULTIPOLYGON|GEOMETRYCOLLECTION)(\s+(Z|M|ZM))?\s+EMPTY$"
_MULTI = r"(?is)^(MULTIPOINT|MULTILINESTRING|MULTIPOLYGON)\s*\([-+0-9.eE,()\s]*\)$"
_COLLECTION = r"(?is)^GEOMETRYCOLLECTION\s*\(.*\)$"
_DIMENSIONED = r"(?is)^(POINT|LINESTRING|POLYGON)\s+(Z|M|ZM)\s*\(.*\)$"


def wkt_reason(col: str, expected: str) -> str:
    """'null', 'valid', 'unsupported' or 'unparsable' for column ``col`` read as the ``expected`` kind."""
    t = trim(col)
    kinds = {"point": point_ok(t), "linestring": line_ok(t), "polygon": polygon_usable(t)}
    others = " OR ".join(v for k, v in kinds.items() if k != expected)
    special = " OR ".join(f"regexp_matches({t}, '{p}')" for p in (_EMPTY, _MULTI, _COLLECTION, _DIMENSIONED))
    return (
        f"CASE WHEN {col} IS NULL THEN 'null' WHEN {kinds[expected]} THEN 'valid' "
        f"WHEN {others} OR {special} THEN 'unsupported' ELSE 'unparsable' END"
    )


def any_kind_usable(col: str) -> str:
    t = trim(col)
    return f"({point_ok(t)} OR {line_ok(t)} OR {polygon_usable(t)})"
