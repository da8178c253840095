"""Planar geometry as Spark SQL expressions.

Every distance is planar, in the units of the coordinates (degrees for the road
tables); no projection is applied. Each helper composes Spark SQL expression
text from the SQL text of its inputs (column names, struct fields or lambda
variables) and the public wrappers turn the result into one ``Column`` with a
single ``F.expr`` call. Building deep expressions through the DataFrame
function API costs one driver round trip per node; composing text costs none.
Nothing here is a Python UDF: everything runs inside the JVM.

Segments are structs ``{ax, ay, bx, by, dx, dy, l2}`` with endpoints in a fixed
(lexicographic) order, so a line and its reversed twin give bit-for-bit equal
distances, and with the direction and squared length computed once.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = "CAST('Infinity' AS DOUBLE)"

_names = itertools.count()


def fresh(prefix: str) -> str:
    """A lambda variable name unique within any expression built in this process."""
    return f"{prefix}_{next(_names)}"


# ---- SQL text builders -----------------------------------------------------------------


def segments_sql(verts: str) -> str:
    """Array of the consecutive segments of a vertex array, each built with its endpoints ordered once."""
    i, o = fresh("i"), fresh("o")
    a, b = f"{verts}[{i} - 1]", f"{verts}[{i}]"
    swap = f"({a}.x > {b}.x OR ({a}.x = {b}.x AND {a}.y > {b}.y))"
    ordered = f"IF({swap}, named_struct('p', {b}, 'q', {a}), named_struct('p', {a}, 'q', {b}))"
    seg = (
        f"named_struct('ax', {o}.p.x, 'ay', {o}.p.y, 'bx', {o}.q.x, 'by', {o}.q.y, "
        f"'dx', {o}.q.x - {o}.p.x, 'dy', {o}.q.y - {o}.p.y, "
        f"'l2', ({o}.q.x - {o}.p.x) * ({o}.q.x - {o}.p.x) + ({o}.q.y - {o}.p.y) * ({o}.q.y - {o}.p.y))"
    )
    return f"transform(sequence(1, size({verts}) - 1), {i} -> element_at(transform(array({ordered}), {o} -> {seg}), 1))"


def ring_segments_sql(rings: str) -> str:
    r = fresh("r")
    return f"flatten(transform({rings}, {r} -> {segments_sql(r)}))"


def point_segment_distance_sql(px: str, py: str, s: str) -> str:
    t = (
        f"IF({s}.l2 = 0, 0D, greatest(0D, least(1D, "
        f"(({px} - {s}.ax) * {s}.dx + ({py} - {s}.ay) * {s}.dy) / {s}.l2)))"
    )
    ex = f"({px} - {s}.ax - ({t}) * {s}.dx)"
    ey = f"({py} - {s}.ay - ({t}) * {s}.dy)"
    return f"sqrt({ex} * {ex} + {ey} * {ey})"


def point_line_distance_sql(px: str, py: str, segs: str) -> str:
    acc, s = fresh("acc"), fresh("s")
    return f"aggregate({segs}, {INF}, ({acc}, {s}) -> least({acc}, {point_segment_distance_sql(px, py, s)}))"


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def _within_box(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    return (
        f"({px} >= least({ax}, {bx}) AND {px} <= greatest({ax}, {bx}) "
        f"AND {py} >= least({ay}, {by}) AND {py} <= greatest({ay}, {by}))"
    )


def point_on_segment_sql(px: str, py: str, s: str) -> str:
    """The point lies on the closed segment: exactly collinear and between the ends."""
    a = (f"{s}.ax", f"{s}.ay", f"{s}.bx", f"{s}.by")
    return f"({_orient(*a, px, py)} = 0 AND {_within_box(*a, px, py)})"


def _orients(s: str, t: str) -> tuple[str, str, str, str]:
    a = (f"{s}.ax", f"{s}.ay", f"{s}.bx", f"{s}.by")
    c = (f"{t}.ax", f"{t}.ay", f"{t}.bx", f"{t}.by")
    return (
        _orient(*a, c[0], c[1]),
        _orient(*a, c[2], c[3]),
        _orient(*c, a[0], a[1]),
        _orient(*c, a[2], a[3]),
    )


def segments_intersect_sql(s: str, t: str) -> str:
    """Two closed segments share at least one point."""
    o1, o2, o3, o4 = _orients(s, t)
    proper = f"({o1} * {o2} < 0 AND {o3} * {o4} < 0)"
    touch = (
        f"({point_on_segment_sql(f'{t}.ax', f'{t}.ay', s)} OR {point_on_segment_sql(f'{t}.bx', f'{t}.by', s)} "
        f"OR {point_on_segment_sql(f'{s}.ax', f'{s}.ay', t)} OR {point_on_segment_sql(f'{s}.bx', f'{s}.by', t)})"
    )
    return f"({proper} OR {touch})"


def segments_cross_properly_sql(s: str, t: str) -> str:
    """Two segments cross at a single point interior to both."""
    o1, o2, o3, o4 = _orients(s, t)
    return f"({o1} * {o2} < 0 AND {o3} * {o4} < 0)"


def _same_line_sql(s: str, t: str) -> str:
    """Both ends of one segment lie exactly on the line through the other."""
    o1, o2, o3, o4 = _orients(s, t)
    return f"(({o1} = 0 AND {o2} = 0) OR ({o3} = 0 AND {o4} = 0))"


def segment_segment_distance_sql(s: str, t: str) -> str:
    d = (
        f"least({point_segment_distance_sql(f'{s}.ax', f'{s}.ay', t)}, "
        f"{point_segment_distance_sql(f'{s}.bx', f'{s}.by', t)}, "
        f"{point_segment_distance_sql(f'{t}.ax', f'{t}.ay', s)}, "
        f"{point_segment_distance_sql(f'{t}.bx', f'{t}.by', s)})"
    )
    return f"IF({segments_intersect_sql(s, t)}, 0D, {d})"


def line_line_distance_sql(segs_a: str, segs_b: str) -> str:
    acc, s, acc2, t = fresh("acc"), fresh("s"), fresh("acc"), fresh("t")
    inner = f"aggregate({segs_b}, {INF}, ({acc2}, {t}) -> least({acc2}, {segment_segment_distance_sql(s, t)}))"
    return f"aggregate({segs_a}, {INF}, ({acc}, {s}) -> least({acc}, {inner}))"


def lines_intersect_sql(segs_a: str, segs_b: str) -> str:
    s, t = fresh("s"), fresh("t")
    return f"exists({segs_a}, {s} -> exists({segs_b}, {t} -> {segments_intersect_sql(s, t)}))"


def point_on_line_sql(px: str, py: str, segs: str) -> str:
    s = fresh("s")
    return f"exists({segs}, {s} -> {point_on_segment_sql(px, py, s)})"


def _crosses_ray(px: str, py: str, s: str) -> str:
    """The segment crosses the horizontal ray from the point towards +x (half-open in y)."""
    return f"(({s}.ay > {py}) != ({s}.by > {py}) AND {px} < {s}.ax + ({py} - {s}.ay) * {s}.dx / {s}.dy)"


def on_border_sql(px: str, py: str, ring_segs: str) -> str:
    s = fresh("s")
    return f"exists({ring_segs}, {s} -> {point_on_segment_sql(px, py, s)})"


def odd_crossings_sql(px: str, py: str, ring_segs: str) -> str:
    acc, s = fresh("acc"), fresh("s")
    count = f"aggregate({ring_segs}, 0, ({acc}, {s}) -> {acc} + IF({_crosses_ray(px, py, s)}, 1, 0))"
    return f"({count} % 2 = 1)"


def strictly_inside_sql(px: str, py: str, ring_segs: str) -> str:
    """Strictly inside the polygon's area: on no ring, odd ray crossings over shell and holes."""
    return f"(NOT {on_border_sql(px, py, ring_segs)} AND {odd_crossings_sql(px, py, ring_segs)})"


def covers_point_sql(px: str, py: str, ring_segs: str) -> str:
    """The closed polygon contains the point: border included, holes excluded except their border."""
    return f"({on_border_sql(px, py, ring_segs)} OR {odd_crossings_sql(px, py, ring_segs)})"


def point_polygon_distance_sql(px: str, py: str, ring_segs: str) -> str:
    return f"IF({covers_point_sql(px, py, ring_segs)}, 0D, {point_line_distance_sql(px, py, ring_segs)})"


def pieces_sql(s: str, ring_segs: str) -> str:
    """The pieces segment ``s`` is cut into where it meets any ring: midpoint ``x, y``, length and ``border``.

    Cut parameters along ``s`` are its two ends, each crossing with a ring
    segment and each ring vertex lying on ``s`` (which covers touching and the
    ends of collinear overlaps). A piece runs along the border when ``s`` and a
    ring segment beside it lie on one line. That is decided from the segments'
    ends: the midpoint is rounded, and often falls just off a slanted border.
    """
    t = fresh("t")

    def proj(x: str, y: str) -> str:
        return f"IF({s}.l2 = 0, 0D, (({x} - {s}.ax) * {s}.dx + ({y} - {s}.ay) * {s}.dy) / {s}.l2)"

    denom = f"({s}.dx * {t}.dy - {s}.dy * {t}.dx)"
    u = f"((({t}.ax - {s}.ax) * {t}.dy - ({t}.ay - {s}.ay) * {t}.dx) / {denom})"
    none = "CAST(array() AS array<double>)"
    crossing = f"IF({segments_cross_properly_sql(s, t)}, array(greatest(0D, least(1D, {u}))), {none})"
    on_a = f"IF({point_on_segment_sql(f'{t}.ax', f'{t}.ay', s)}, array({proj(f'{t}.ax', f'{t}.ay')}), {none})"
    on_b = f"IF({point_on_segment_sql(f'{t}.bx', f'{t}.by', s)}, array({proj(f'{t}.bx', f'{t}.by')}), {none})"
    cuts = f"flatten(transform({ring_segs}, {t} -> concat({crossing}, {on_a}, {on_b})))"
    params = f"array_sort(array_distinct(concat(array(0D, 1D), {cuts})))"
    p, k, m, r = fresh("p"), fresh("k"), fresh("m"), fresh("r")
    mid = f"({p}[{k} - 1] + {p}[{k}]) / 2"
    mids = (
        f"transform(sequence(1, size({p}) - 1), {k} -> named_struct("
        f"'x', {s}.ax + {mid} * {s}.dx, 'y', {s}.ay + {mid} * {s}.dy, 'len', ({p}[{k}] - {p}[{k} - 1]) * sqrt({s}.l2)))"
    )
    beside = f"({r}.l2 > 0 AND {_within_box(f'{r}.ax', f'{r}.ay', f'{r}.bx', f'{r}.by', f'{m}.x', f'{m}.y')} AND {_same_line_sql(s, r)})"
    border = f"({on_border_sql(f'{m}.x', f'{m}.y', ring_segs)} OR exists({ring_segs}, {r} -> {beside}))"
    with_border = f"named_struct('x', {m}.x, 'y', {m}.y, 'len', {m}.len, 'border', {border})"
    # The sorted parameters are bound once through a one-element transform.
    return f"transform(flatten(transform(array({params}), {p} -> {mids})), {m} -> {with_border})"


def covered_length_sql(segs: str, ring_segs: str) -> str:
    """Planar length of the part of a line inside the closed polygon (border included)."""
    acc, s, sub, m = fresh("acc"), fresh("s"), fresh("acc"), fresh("m")
    piece = f"IF({m}.border OR {odd_crossings_sql(f'{m}.x', f'{m}.y', ring_segs)}, {m}.len, 0D)"
    per_seg = f"aggregate({pieces_sql(s, ring_segs)}, 0D, ({sub}, {m}) -> {sub} + {piece})"
    return f"aggregate({segs}, 0D, ({acc}, {s}) -> {acc} + {per_seg})"


def interior_point_sql(ring_segs: str) -> str:
    """A point strictly inside a polygon: between the two leftmost borders, halfway between its two lowest vertices."""
    v, y, t, x = fresh("v"), fresh("y"), fresh("t"), fresh("x")
    ys = f"slice(array_sort(array_distinct(flatten(transform({ring_segs}, {v} -> array({v}.ay, {v}.by))))), 1, 2)"
    cross = f"filter({ring_segs}, {t} -> ({t}.ay > {y}) != ({t}.by > {y}))"
    xs = f"array_sort(transform({cross}, {t} -> {t}.ax + ({y} - {t}.ay) * {t}.dx / {t}.dy))"
    level = f"transform(array({ys}), {v} -> ({v}[0] + {v}[1]) / 2)"
    point = f"element_at(transform(array({xs}), {x} -> named_struct('x', ({x}[0] + {x}[1]) / 2, 'y', {y})), 1)"
    return f"element_at(transform({level}, {y} -> {point}), 1)"


def covers_line_sql(verts: str, segs: str, ring_segs: str) -> str:
    """The closed polygon covers every point of the line (vertices and every piece)."""
    v, s, m = fresh("v"), fresh("s"), fresh("m")
    vertices_in = f"forall({verts}, {v} -> {covers_point_sql(f'{v}.x', f'{v}.y', ring_segs)})"
    pieces_in = (
        f"forall({segs}, {s} -> forall({pieces_sql(s, ring_segs)}, "
        f"{m} -> {m}.border OR {odd_crossings_sql(f'{m}.x', f'{m}.y', ring_segs)}))"
    )
    return f"({vertices_in} AND {pieces_in})"


def line_meets_rings_sql(segs: str, ring_segs: str) -> str:
    s, t = fresh("s"), fresh("t")
    return f"exists({segs}, {s} -> exists({ring_segs}, {t} -> {segments_intersect_sql(s, t)}))"


def line_intersects_polygon_sql(verts: str, segs: str, ring_segs: str) -> str:
    """The line shares a point with the closed polygon: a covered vertex or a segment meeting a ring."""
    v = fresh("v")
    vertex_in = f"exists({verts}, {v} -> {covers_point_sql(f'{v}.x', f'{v}.y', ring_segs)})"
    return f"({vertex_in} OR {line_meets_rings_sql(segs, ring_segs)})"


def line_enters_interior_sql(verts: str, segs: str, ring_segs: str) -> str:
    """Some point of the line lies strictly inside the polygon's area."""
    v, s, m = fresh("v"), fresh("s"), fresh("m")
    vertex_inside = f"exists({verts}, {v} -> {strictly_inside_sql(f'{v}.x', f'{v}.y', ring_segs)})"
    piece_inside = (
        f"exists({segs}, {s} -> exists({pieces_sql(s, ring_segs)}, "
        f"{m} -> NOT {m}.border AND {odd_crossings_sql(f'{m}.x', f'{m}.y', ring_segs)}))"
    )
    return f"({vertex_inside} OR {piece_inside})"


def boundary_pieces_sql(segs: str, ring_segs: str) -> str:
    """For each piece of one boundary cut by another polygon's rings: on its border, strictly inside."""
    s, m = fresh("s"), fresh("m")
    state = (
        f"named_struct('b', {m}.border, "
        f"'i', {odd_crossings_sql(f'{m}.x', f'{m}.y', ring_segs)})"
    )
    return f"flatten(transform({segs}, {s} -> transform({pieces_sql(s, ring_segs)}, {m} -> {state})))"


# ---- Column wrappers ---------------------------------------------------------------------


def point_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance between two points (plain column arithmetic, inside whole-stage codegen)."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def segments(verts: str) -> Column:
    return F.expr(segments_sql(verts))


def segment_ends(segs: str) -> Column:
    """The end points of segments alone: about half of what ``segments`` holds."""
    s = fresh("s")
    return F.expr(f"transform({segs}, {s} -> named_struct('ax', {s}.ax, 'ay', {s}.ay, 'bx', {s}.bx, 'by', {s}.by))")


def segments_of_ends(ends: str) -> Column:
    """The segments that ``segment_ends`` was given, to the last bit."""
    s = fresh("s")
    dx, dy = f"({s}.bx - {s}.ax)", f"({s}.by - {s}.ay)"
    own = f"'ax', {s}.ax, 'ay', {s}.ay, 'bx', {s}.bx, 'by', {s}.by"
    return F.expr(f"transform({ends}, {s} -> named_struct({own}, 'dx', {dx}, 'dy', {dy}, 'l2', {dx} * {dx} + {dy} * {dy}))")


def ring_segments(rings: str) -> Column:
    return F.expr(ring_segments_sql(rings))


def point_line_distance(px: str, py: str, segs: str) -> Column:
    return F.expr(point_line_distance_sql(px, py, segs))


def line_line_distance(segs_a: str, segs_b: str) -> Column:
    return F.expr(line_line_distance_sql(segs_a, segs_b))


def lines_intersect(segs_a: str, segs_b: str) -> Column:
    return F.expr(lines_intersect_sql(segs_a, segs_b))


def point_on_line(px: str, py: str, segs: str) -> Column:
    return F.expr(point_on_line_sql(px, py, segs))


def polygon_covers_point(px: str, py: str, ring_segs: str) -> Column:
    return F.expr(covers_point_sql(px, py, ring_segs))


def point_polygon_distance(px: str, py: str, ring_segs: str) -> Column:
    return F.expr(point_polygon_distance_sql(px, py, ring_segs))


def polygon_covers_line(verts: str, segs: str, ring_segs: str) -> Column:
    return F.expr(covers_line_sql(verts, segs, ring_segs))


def line_intersects_polygon(verts: str, segs: str, ring_segs: str) -> Column:
    return F.expr(line_intersects_polygon_sql(verts, segs, ring_segs))


def line_meets_rings(segs: str, ring_segs: str) -> Column:
    return F.expr(line_meets_rings_sql(segs, ring_segs))


def line_enters_polygon_interior(verts: str, segs: str, ring_segs: str) -> Column:
    return F.expr(line_enters_interior_sql(verts, segs, ring_segs))


def boundary_pieces(segs: str, ring_segs: str) -> Column:
    return F.expr(boundary_pieces_sql(segs, ring_segs))


def segments_intersect(s: str, t: str) -> Column:
    return F.expr(segments_intersect_sql(s, t))


def segments_cross_properly(s: str, t: str) -> Column:
    return F.expr(segments_cross_properly_sql(s, t))


def covered_length(segs: str, ring_segs: str) -> Column:
    return F.expr(covered_length_sql(segs, ring_segs))


def interior_point(ring_segs: str) -> Column:
    return F.expr(interior_point_sql(ring_segs))


def odd_crossings(px: str, py: str, ring_segs: str) -> Column:
    return F.expr(odd_crossings_sql(px, py, ring_segs))
