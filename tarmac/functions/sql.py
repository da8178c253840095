"""Geometry functions for SQL: after ``register(spark)``, queries can call them on WKT text.

.. code-block:: sql

    SELECT zone_id, count(*) FROM zones JOIN road_nodes n ON st_within(n.geometry, zones.geometry) GROUP BY zone_id

They are SQL functions, which Spark puts into the query's plan as built-in
expressions. No Python runs when they are called, and they can be used in
views, joins and filters. A join on them alone compares every row with every
other; join on a grid cell as well where tables are large.

========================  ==========================================================================
``st_geomfromwkt(a)``     The text without outer white space; NULL if it is no usable WKT
``st_distance(a, b)``     Least planar distance, 0 if the two share a point
``st_intersects(a, b)``   Whether the two share a point, be it only on a border
``st_within(a, b)``       Whether no point of ``a`` lies outside the polygon ``b`` and one at least
                          off its border; NULL if ``b`` is no polygon
========================  ==========================================================================

Usable are ``POINT``, ``LINESTRING`` and ``POLYGON`` with finite coordinates;
all functions return NULL for anything else. A polygon's border belongs to it,
the inside of its holes does not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tarmac.functions import geometry as G
from tarmac.functions import wkt as W

POINT, LINE, POLYGON = 0, 1, 2


def _parts(text: str) -> str:
    """The kind of a geometry, its rings (one for a line, a point twice for a point) and their segments; NULL if unusable."""
    trimmed = W.on_trimmed_sql

    def shape(kind: int, rings: str, name: str) -> str:
        segments = G.ring_segments_sql(name)
        return W.let_sql(rings, name, f"IF({name} IS NULL, NULL, named_struct('kind', {kind}, 'rings', {name}, 'segs', {segments}))")

    point = W.let_sql(trimmed(text, W.point_sql), "p1_", "IF(p1_ IS NULL, NULL, array(array(p1_, p1_)))")
    line = W.let_sql(trimmed(text, W.line_sql), "l1_", "IF(l1_ IS NULL, NULL, array(l1_))")
    return f"coalesce({shape(POINT, point, 'pr_')}, {shape(LINE, line, 'lr_')}, {shape(POLYGON, trimmed(text, W.polygon_sql), 'yr_')})"


def _covers_start(polygon: str, other: str) -> str:
    start = f"{other}.rings[0][0]"
    return f"({polygon}.kind = {POLYGON} AND {G.covers_point_sql(f'{start}.x', f'{start}.y', f'{polygon}.segs')})"


def _intersects(a: str, b: str) -> str:
    return f"({_covers_start(a, b)} OR {_covers_start(b, a)} OR {G.lines_intersect_sql(f'{a}.segs', f'{b}.segs')})"


def _distance(a: str, b: str) -> str:
    return f"IF({_intersects(a, b)}, 0D, {G.line_line_distance_sql(f'{a}.segs', f'{b}.segs')})"


def _within(a: str, b: str) -> str:
    vertices = f"flatten({a}.rings)"
    covered = G.covers_line_sql(vertices, f"{a}.segs", f"{b}.segs")
    inside = G.line_enters_interior_sql(vertices, f"{a}.segs", f"{b}.segs")
    # A polygon can run around a hole of the other, which its own border never shows.
    middle = W.let_sql(G.interior_point_sql(G.segments_sql("h_")), "m_", G.strictly_inside_sql("m_.x", "m_.y", f"{a}.segs"))
    around_hole = f"exists(slice({b}.rings, 2, size({b}.rings)), h_ -> {middle})"
    return f"IF({b}.kind != {POLYGON}, NULL, {covered} AND IF({a}.kind = {POLYGON}, NOT {around_hole}, {inside}))"


def _on_both(body) -> str:
    known = f"IF(ga_ IS NULL OR gb_ IS NULL, NULL, {body('ga_', 'gb_')})"
    return W.let_sql(_parts("a"), "ga_", W.let_sql(_parts("b"), "gb_", known))


def register(spark: SparkSession) -> None:
    """Make the functions callable in this session's SQL."""
    usable = f"IF({_parts('a')} IS NULL, NULL, regexp_replace(a, '^\\\\s+|\\\\s+$', ''))"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION st_geomfromwkt(a STRING) RETURNS STRING RETURN {usable}")
    for name, kind, body in (("st_distance", "DOUBLE", _distance), ("st_intersects", "BOOLEAN", _intersects), ("st_within", "BOOLEAN", _within)):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a STRING, b STRING) RETURNS {kind} RETURN {_on_both(body)}")
