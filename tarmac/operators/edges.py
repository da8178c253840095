"""Road-segment analytics over the edge table.

Each function takes the edge table as read (see ``tarmac.sources.tables``) and
returns a DataFrame. Unless stated otherwise only rows whose trimmed geometry is
a usable WKT LINESTRING take part, repeated rows count each time, and the
output geometry is the trimmed text. All work is built-in expressions and
aggregations, so Catalyst prunes columns, pushes filters into the Parquet scan
and runs partial (map-side) aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.sources.tables import EDGE_COLUMNS, number, parsed_edges


def _usable(edges: DataFrame) -> DataFrame:
    """Usable rows with their vertices only (no segments), for jobs that need no geometry work."""
    return parsed_edges(edges, with_segments=False)


def summarize_roads_by_type(edges: DataFrame) -> DataFrame:
    """Per road class: segment count, total, longest and mean length; largest total first.

    NULL and list text such as ``['residential', 'tertiary']`` are classes of
    their own; rows without a length are left out.
    """
    rows = _usable(edges).filter(F.col("length").isNotNull())
    return (
        rows.groupBy("highway")
        .agg(
            F.count(F.lit(1)).alias("num_segments"),
            F.sum("length").alias("total_length"),
            F.max("length").alias("max_length"),
            F.avg("length").alias("avg_length"),
        )
        .orderBy(F.col("total_length").desc(), F.col("highway").asc_nulls_first())
    )


def summarize_road_types(edges: DataFrame) -> DataFrame:
    """Per road class: segment count and total length; most segments first."""
    rows = _usable(edges).filter(F.col("length").isNotNull())
    return (
        rows.groupBy("highway")
        .agg(F.count(F.lit(1)).alias("num_segments"), F.sum("length").alias("total_length"))
        .orderBy(F.col("num_segments").desc(), F.col("highway").asc_nulls_first())
    )


def _start_cells(rows: DataFrame, cell_size: float) -> DataFrame:
    # Output cells truncate toward zero, so cell 0 spans -size to +size.
    start = F.element_at("verts", 1)
    return rows.withColumn("cell_x", (start["x"] / F.lit(cell_size)).cast("int")).withColumn(
        "cell_y", (start["y"] / F.lit(cell_size)).cast("int")
    )


def compute_grid_coverage(edges: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Per grid cell of each segment's first vertex: count, total and mean length."""
    rows = _start_cells(_usable(edges).filter(F.col("length").isNotNull()), cell_size)
    return rows.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("num_roads"),
        F.sum("length").alias("total_length"),
        F.avg("length").alias("avg_length"),
    )


def compute_density_heatmap(edges: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Road length per grid cell of each segment's first vertex."""
    rows = _start_cells(_usable(edges).filter(F.col("length").isNotNull()), cell_size)
    return rows.groupBy("cell_x", "cell_y").agg(F.sum("length").alias("total_road_length"))


def clip_edges_to_bbox(
    edges: DataFrame, min_x: float = 33.4, min_y: float = 38.9, max_x: float = 33.6, max_y: float = 39.1
) -> DataFrame:
    """Segments lying within a closed box, not wholly on its border; nothing is cut."""
    rows = parsed_edges(edges)
    in_box = (
        (F.col("xmin") >= min_x) & (F.col("xmax") <= max_x) & (F.col("ymin") >= min_y) & (F.col("ymax") <= max_y)
    )

    def mid_strictly_inside(s):
        mx = (s["ax"] + s["bx"]) / 2
        my = (s["ay"] + s["by"]) / 2
        return (mx > min_x) & (mx < max_x) & (my > min_y) & (my < max_y)

    return rows.filter(in_box).filter(F.exists("segs", mid_strictly_inside)).select(*EDGE_COLUMNS)


def find_short_segments(edges: DataFrame, length_threshold: float = 5.0) -> DataFrame:
    """Segments strictly shorter than the threshold, shortest first."""
    rows = _usable(edges).filter(F.col("length") < F.lit(length_threshold))
    return rows.select(*EDGE_COLUMNS).orderBy("length", "u", "v", "key")


def estimate_connected_components(edges: DataFrame) -> DataFrame:
    """Usable segment count and the number of distinct geometry kinds of their buffers.

    A buffered line is always a polygon, so ``type_count`` is 1 for a non-empty
    table and 0 otherwise; no buffer needs to be built to know that.
    """
    total = F.count(F.lit(1))
    return _usable(edges).agg(
        total.alias("total_edges"), F.when(total > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("type_count")
    )


def summarize_bridges_tunnels(edges: DataFrame) -> DataFrame:
    """Segment count per (bridge, tunnel) tag pair where at least one tag is set."""
    rows = _usable(edges).filter(F.col("bridge").isNotNull() | F.col("tunnel").isNotNull())
    return rows.groupBy("bridge", "tunnel").agg(F.count(F.lit(1)).alias("count"))


def top_longest_named_roads(edges: DataFrame, top_n: int = 10) -> DataFrame:
    """Names with the greatest summed length, with their segment counts."""
    rows = _usable(edges).filter(F.col("name").isNotNull())
    per_name = rows.groupBy("name").agg(
        F.sum("length").alias("total_length"), F.count(F.lit(1)).alias("segments")
    )
    return per_name.orderBy(F.col("total_length").desc_nulls_last(), F.col("name").asc()).limit(top_n)


def compute_bottleneck_score(edges: DataFrame) -> DataFrame:
    """``length * weight_time / (width + 0.1)`` where all three are known."""
    rows = _usable(edges).withColumn("width", number(F.col("width")))
    rows = rows.filter(F.col("length").isNotNull() & F.col("weight_time").isNotNull() & F.col("width").isNotNull())
    score = F.try_divide(F.col("length") * F.col("weight_time"), F.col("width") + F.lit(0.1))
    return rows.select("geometry", "length", "width", "weight_time", score.alias("bottleneck_score"))


def speed_expression() -> F.Column:
    """Estimated speed of a segment: length over travel time (plus a tiny guard)."""
    return F.try_divide(F.col("length"), F.col("weight_time") + F.lit(0.000001))


def compute_speed_estimation(edges: DataFrame) -> DataFrame:
    """``length / (weight_time + 1e-6)`` where both are known."""
    rows = _usable(edges).filter(F.col("length").isNotNull() & F.col("weight_time").isNotNull())
    return rows.select("geometry", "length", "weight_time", speed_expression().alias("estimated_speed"))


def average_speed_by_road_type(edges: DataFrame) -> DataFrame:
    """Mean numeric ``maxspeed`` per class over all rows; most segments first.

    The count is of non-NULL ``highway`` values, so the NULL class reports 0.
    """
    return (
        edges.groupBy("highway")
        .agg(
            F.avg(number(F.col("maxspeed"))).alias("avg_maxspeed"),
            F.count("highway").alias("segment_count"),
        )
        .orderBy(F.col("segment_count").desc(), F.col("highway").asc_nulls_first())
    )


def average_travel_time(edges: DataFrame) -> DataFrame:
    """Mean ``weight_time`` over all rows, as one row."""
    return edges.agg(F.avg("weight_time").alias("avg_travel_time"))


def fastest_road_segments(edges: DataFrame, top_n: int = 10) -> DataFrame:
    """Rows with the highest numeric ``maxspeed``; unreadable limits last.

    Sorted numerically, so '120' ranks above '90'; ties by osmid, then travel
    time and class. A distributed top-k: each partition keeps its best rows.
    """
    speed = number(F.col("maxspeed"))
    return (
        edges.select("osmid", "highway", "maxspeed", "weight_time")
        .orderBy(
            speed.desc_nulls_last(),
            F.col("osmid").asc(),
            F.col("weight_time").asc_nulls_last(),
            F.col("highway").asc_nulls_last(),
        )
        .limit(top_n)
    )


def detect_subnetworks_by_attribute(edges: DataFrame, attribute: str = "highway") -> DataFrame:
    """Row count per non-NULL value of an attribute, highest first; ignores connectivity."""
    return (
        edges.filter(F.col(attribute).isNotNull())
        .groupBy(attribute)
        .agg(F.count(F.lit(1)).alias("segment_count"))
        .orderBy(F.col("segment_count").desc(), F.col(attribute).asc())
    )



# Reference SQL (DuckDB, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent check.
_EDGES_OK = f"WITH {_sql.EDGES_CTE}"

SUMMARIZE_ROADS_BY_TYPE_SQL = f"""{_EDGES_OK}
SELECT highway, count(*) AS num_segments, sum(length) AS total_length, max(length) AS max_length,
       avg(length) AS avg_length
FROM edges_ok WHERE length IS NOT NULL GROUP BY highway"""

SUMMARIZE_ROAD_TYPES_SQL = f"""{_EDGES_OK}
SELECT highway, count(*) AS num_segments, sum(length) AS total_length
FROM edges_ok WHERE length IS NOT NULL GROUP BY highway"""

COMPUTE_GRID_COVERAGE_SQL = f"""{_EDGES_OK}
SELECT CAST(trunc(pts[1].x / 0.01) AS INTEGER) AS cell_x, CAST(trunc(pts[1].y / 0.01) AS INTEGER) AS cell_y,
       count(*) AS num_roads, sum(length) AS total_length, avg(length) AS avg_length
FROM edges_ok WHERE length IS NOT NULL GROUP BY ALL"""

COMPUTE_DENSITY_HEATMAP_SQL = f"""{_EDGES_OK}
SELECT CAST(trunc(pts[1].x / 0.01) AS INTEGER) AS cell_x, CAST(trunc(pts[1].y / 0.01) AS INTEGER) AS cell_y,
       sum(length) AS total_road_length
FROM edges_ok WHERE length IS NOT NULL GROUP BY ALL"""

CLIP_EDGES_TO_BBOX_SQL = f"""{_EDGES_OK}
SELECT u, v, key, osmid, highway, name, ref, oneway, reversed, lanes, maxspeed, width, bridge, tunnel,
       junction, access, service, length, weight_time, g_trim AS geometry
FROM edges_ok
WHERE list_bool_and(list_transform(pts, lambda p: p.x BETWEEN 33.4 AND 33.6 AND p.y BETWEEN 38.9 AND 39.1))
  AND list_bool_or(list_transform(range(1, len(pts)), lambda i:
        (pts[i].x + pts[i + 1].x) / 2 > 33.4 AND (pts[i].x + pts[i + 1].x) / 2 < 33.6
    AND (pts[i].y + pts[i + 1].y) / 2 > 38.9 AND (pts[i].y + pts[i + 1].y) / 2 < 39.1))"""

FIND_SHORT_SEGMENTS_SQL = f"""{_EDGES_OK}
SELECT u, v, key, osmid, highway, name, ref, oneway, reversed, lanes, maxspeed, width, bridge, tunnel,
       junction, access, service, length, weight_time, g_trim AS geometry
FROM edges_ok WHERE length < 5.0"""

ESTIMATE_CONNECTED_COMPONENTS_SQL = f"""{_EDGES_OK}
SELECT count(*) AS total_edges, CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS BIGINT) AS type_count
FROM edges_ok"""

SUMMARIZE_BRIDGES_TUNNELS_SQL = f"""{_EDGES_OK}
SELECT bridge, tunnel, count(*) AS count FROM edges_ok
WHERE bridge IS NOT NULL OR tunnel IS NOT NULL GROUP BY bridge, tunnel"""

TOP_LONGEST_NAMED_ROADS_SQL = f"""{_EDGES_OK}
SELECT name, sum(length) AS total_length, count(*) AS segments FROM edges_ok
WHERE name IS NOT NULL GROUP BY name
ORDER BY total_length DESC NULLS LAST, name COLLATE "binary" LIMIT 10"""

COMPUTE_BOTTLENECK_SCORE_SQL = f"""{_EDGES_OK}
SELECT g_trim AS geometry, length, TRY_CAST(trim(width) AS DOUBLE) AS width, weight_time,
       length * weight_time / (TRY_CAST(trim(width) AS DOUBLE) + 0.1) AS bottleneck_score
FROM edges_ok
WHERE length IS NOT NULL AND weight_time IS NOT NULL AND TRY_CAST(trim(width) AS DOUBLE) IS NOT NULL"""

COMPUTE_SPEED_ESTIMATION_SQL = f"""{_EDGES_OK}
SELECT g_trim AS geometry, length, weight_time, length / (weight_time + 0.000001) AS estimated_speed
FROM edges_ok WHERE length IS NOT NULL AND weight_time IS NOT NULL"""

AVERAGE_SPEED_BY_ROAD_TYPE_SQL = """
SELECT highway, avg(TRY_CAST(trim(maxspeed) AS DOUBLE)) AS avg_maxspeed, count(highway) AS segment_count
FROM road_edges GROUP BY highway"""

AVERAGE_TRAVEL_TIME_SQL = "SELECT avg(weight_time) AS avg_travel_time FROM road_edges"

FASTEST_ROAD_SEGMENTS_SQL = """
SELECT osmid, highway, maxspeed, weight_time FROM road_edges
ORDER BY TRY_CAST(trim(maxspeed) AS DOUBLE) DESC NULLS LAST, osmid COLLATE "binary",
         weight_time ASC NULLS LAST, highway ASC NULLS LAST
LIMIT 10"""

DETECT_SUBNETWORKS_BY_ATTRIBUTE_SQL = """
SELECT highway, count(*) AS segment_count FROM road_edges WHERE highway IS NOT NULL GROUP BY highway"""


def _clip_pieces_sql(min_x: float, min_y: float, max_x: float, max_y: float) -> str:
    """Pieces of the line in ``verts`` inside a closed box, as arrays of vertices.

    Each segment is clipped with the Liang-Barsky parameters; a piece continues
    while consecutive clipped segments join at a vertex inside the box.
    """
    ax, ay, bx, by = "verts[i - 1].x", "verts[i - 1].y", "verts[i].x", "verts[i].y"
    dx, dy = f"({bx} - {ax})", f"({by} - {ay})"
    sides = [
        (f"-{dx}", f"({ax} - {min_x!r}D)"),
        (f"{dx}", f"({max_x!r}D - {ax})"),
        (f"-{dy}", f"({ay} - {min_y!r}D)"),
        (f"{dy}", f"({max_y!r}D - {ay})"),
    ]
    t0 = "greatest(0D, " + ", ".join(f"IF({p} < 0, {q} / ({p}), 0D)" for p, q in sides) + ")"
    t1 = "least(1D, " + ", ".join(f"IF({p} > 0, {q} / ({p}), 1D)" for p, q in sides) + ")"
    outside = " OR ".join(f"({p} = 0 AND {q} < 0)" for p, q in sides)
    clip = (
        f"named_struct('keep', NOT ({outside}) AND {t0} < {t1}, 't0', {t0}, 't1', {t1}, "
        f"'p0', IF({t0} = 0, verts[i - 1], named_struct('x', {ax} + {t0} * {dx}, 'y', {ay} + {t0} * {dy})), "
        f"'p1', IF({t1} = 1, verts[i], named_struct('x', {ax} + {t1} * {dx}, 'y', {ay} + {t1} * {dy})))"
    )
    clips = f"transform(sequence(1, size(verts) - 1), i -> {clip})"
    empty = "CAST(array() AS array<array<struct<x: double, y: double>>>)"
    step = (
        "IF(NOT c.keep, named_struct('pieces', acc.pieces, 'open', false), "
        "IF(acc.open AND c.t0 = 0, "
        "named_struct('pieces', concat(slice(acc.pieces, 1, size(acc.pieces) - 1), "
        "array(concat(element_at(acc.pieces, -1), array(c.p1)))), 'open', c.t1 = 1), "
        "named_struct('pieces', concat(acc.pieces, array(array(c.p0, c.p1))), 'open', c.t1 = 1)))"
    )
    pieces = f"aggregate({clips}, named_struct('pieces', {empty}, 'open', false), (acc, c) -> {step}, acc -> acc.pieces)"
    length = (
        "aggregate(sequence(1, size(pc) - 1), 0D, (acc, j) -> acc + "
        "sqrt((pc[j].x - pc[j - 1].x) * (pc[j].x - pc[j - 1].x) + (pc[j].y - pc[j - 1].y) * (pc[j].y - pc[j - 1].y)))"
    )
    return f"filter(transform({pieces}, pc -> named_struct('verts', pc, 'len', {length})), p -> p.len > 0)"


def clip_edges_cut_to_bbox(
    edges: DataFrame, min_x: float = 33.4, min_y: float = 38.9, max_x: float = 33.6, max_y: float = 39.1
) -> DataFrame:
    """Cut each usable line at a closed box and keep the pieces inside, numbered from the line's start.

    A piece runs from its entry point through the original vertices inside to
    its exit point; pieces of zero length (single touch points) are dropped.
    Lines whose box misses the clip box are skipped before any clipping.
    """
    rows = parsed_edges(edges).filter(
        (F.col("xmax") >= min_x) & (F.col("xmin") <= max_x) & (F.col("ymax") >= min_y) & (F.col("ymin") <= max_y)
    )
    pieces = rows.select("u", "v", "key", F.posexplode(F.expr(_clip_pieces_sql(min_x, min_y, max_x, max_y))).alias("i", "p"))
    vertex_text = F.transform("p.verts", lambda v: F.concat_ws(" ", v["x"].cast("string"), v["y"].cast("string")))
    return pieces.select(
        "u",
        "v",
        "key",
        (F.col("i") + 1).cast("int").alias("piece"),
        F.size("p.verts").cast("int").alias("vertex_count"),
        F.col("p.len").alias("piece_length"),
        F.concat(F.lit("LINESTRING ("), F.array_join(vertex_text, ", "), F.lit(")")).alias("wkt"),
    )
