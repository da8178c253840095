"""Junction analytics over the node table.

Functions take the node table as read and keep only rows whose trimmed geometry
is a usable WKT POINT; repeated rows count each time. ``street_count`` is read
as a number, so '3.0' is 3.

Scores relative to the network centre need one global aggregate first. It is a
single row, so it is joined back with a broadcast (its size is fixed at one
row); nothing is collected to the driver and pasted into a second query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import geometry as G
from tarmac.functions import sql_fragments as _sql
from tarmac.sources.tables import NODE_COLUMNS, number, parsed_nodes


def _with_count(nodes: DataFrame) -> DataFrame:
    return parsed_nodes(nodes).withColumn("street_count", number(F.col("street_count")))


def _counted(nodes: DataFrame) -> DataFrame:
    return _with_count(nodes).filter(F.col("street_count").isNotNull())


def _centre_scores(rows: DataFrame) -> DataFrame:
    centre = rows.agg(F.avg("x").alias("cx"), F.avg("y").alias("cy"))
    return rows.crossJoin(F.broadcast(centre)).withColumn(
        "distance_to_center", G.point_distance(F.col("px"), F.col("py"), F.col("cx"), F.col("cy"))
    )


def compute_accessibility_score(nodes: DataFrame) -> DataFrame:
    """``street_count / (distance to the mean centre + 1e-6)`` per node row."""
    rows = _centre_scores(_counted(nodes))
    score = F.col("street_count") / (F.col("distance_to_center") + F.lit(0.000001))
    return rows.select("x", "y", "street_count", "geometry", "distance_to_center", score.alias("accessibility_score"))


def compute_intersection_score(nodes: DataFrame) -> DataFrame:
    """``0.6 * street_count + 0.4 / (distance to the mean centre + 1e-6)`` per node row."""
    rows = _centre_scores(_counted(nodes))
    score = F.lit(0.6) * F.col("street_count") + F.lit(0.4) / (F.col("distance_to_center") + F.lit(0.000001))
    return rows.select("x", "y", "street_count", "geometry", "distance_to_center", score.alias("intersection_score"))


def compute_dead_end_nodes(nodes: DataFrame) -> DataFrame:
    """Rows where exactly one street meets (the tag as given; nothing is recounted)."""
    return _counted(nodes).filter(F.col("street_count") == 1).select("x", "y", "street_count", "geometry")


def find_nearest_node(nodes: DataFrame, latitude: float = 39.0, longitude: float = 33.5) -> DataFrame:
    """The one node row closest to a location (latitude first); ties by node_id.

    Planned as a distributed top-1: every partition keeps its best row and
    only those meet in the final task.
    """
    rows = parsed_nodes(nodes).withColumn(
        "distance", G.point_distance(F.col("px"), F.col("py"), F.lit(longitude), F.lit(latitude))
    )
    return rows.select(*NODE_COLUMNS, "distance").orderBy("distance", "node_id").limit(1)


def detect_major_intersections(nodes: DataFrame, min_degree: int = 4) -> DataFrame:
    """Rows where at least ``min_degree`` streets meet."""
    return _with_count(nodes).filter(F.col("street_count") >= F.lit(min_degree)).select(*NODE_COLUMNS)


def compute_intersection_density(nodes: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Node rows per grid cell (truncated toward zero), densest first."""
    rows = parsed_nodes(nodes)
    cells = rows.select(
        (F.col("x") / F.lit(cell_size)).cast("int").alias("cell_x"),
        (F.col("y") / F.lit(cell_size)).cast("int").alias("cell_y"),
    )
    return (
        cells.groupBy("cell_x", "cell_y")
        .agg(F.count(F.lit(1)).alias("intersection_count"))
        .orderBy(F.col("intersection_count").desc(), "cell_x", "cell_y")
    )


def estimate_urban_radius(nodes: DataFrame) -> DataFrame:
    """Greatest distance from the street-count-weighted centre, and the row count."""
    rows = _counted(nodes)
    centre = rows.agg(
        F.try_divide(F.sum(F.col("x") * F.col("street_count")), F.sum("street_count")).alias("cx"),
        F.try_divide(F.sum(F.col("y") * F.col("street_count")), F.sum("street_count")).alias("cy"),
    )
    dist = G.point_distance(F.col("px"), F.col("py"), F.col("cx"), F.col("cy"))
    per_row = rows.crossJoin(F.broadcast(centre)).select(dist.alias("d"))
    return per_row.agg(F.max("d").alias("urban_radius"), F.count(F.lit(1)).alias("total_nodes"))


def intersection_distribution_by_radius(
    nodes: DataFrame, center_x: float = 33.5, center_y: float = 39.0, bin_size: float = 0.01
) -> DataFrame:
    """Histogram of node rows by ``floor(distance / bin_size)`` around a centre."""
    rows = parsed_nodes(nodes)
    dist = G.point_distance(F.col("px"), F.col("py"), F.lit(center_x), F.lit(center_y))
    return (
        rows.select(F.floor(dist / F.lit(bin_size)).cast("bigint").alias("radius_bin"))
        .groupBy("radius_bin")
        .agg(F.count(F.lit(1)).alias("node_count"))
        .orderBy("radius_bin")
    )


def range_query_polygon(
    nodes: DataFrame, min_x: float = 33.4, min_y: float = 38.9, max_x: float = 33.6, max_y: float = 39.1
) -> DataFrame:
    """Node rows whose point lies in a closed rectangle.

    The same bounds are also put on the raw ``x``/``y`` columns (equal to the
    parsed point by the table's contract) so Parquet can skip row groups.
    """
    rows = nodes.filter(F.col("x").between(min_x, max_x) & F.col("y").between(min_y, max_y))
    rows = parsed_nodes(rows).filter(F.col("px").between(min_x, max_x) & F.col("py").between(min_y, max_y))
    return rows.select(*NODE_COLUMNS)


def buffer_and_filter_points(nodes: DataFrame, radius: float = 0.01, sides: int = 32) -> DataFrame:
    """Each node's point replaced by a closed ``sides``-gon of the given radius; nothing filtered."""
    rows = parsed_nodes(nodes)
    step = 2.0 / sides  # in units of pi

    def vertex(k):
        angle = F.pmod(k, F.lit(sides)) * F.lit(step) * F.lit(3.141592653589793)
        x = F.col("px") + F.lit(radius) * F.cos(angle)
        y = F.col("py") + F.lit(radius) * F.sin(angle)
        return F.concat_ws(" ", x.cast("string"), y.cast("string"))

    ring = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(sides)), vertex), ", ")
    return rows.select("node_id", "x", "y", F.concat(F.lit("POLYGON (("), ring, F.lit("))")).alias("buffer_wkt"))


# Reference SQL (DuckDB, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent check.
_NODES_OK = f"WITH {_sql.NODES_CTE}"
_COUNTED = f"""{_NODES_OK},
counted AS (SELECT *, TRY_CAST(trim(street_count) AS DOUBLE) AS sc FROM nodes_ok
            WHERE TRY_CAST(trim(street_count) AS DOUBLE) IS NOT NULL)"""

COMPUTE_ACCESSIBILITY_SCORE_SQL = f"""{_COUNTED},
centre AS (SELECT avg(x) AS cx, avg(y) AS cy FROM counted),
scored AS (SELECT c.*, sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy)) AS d FROM counted c, centre)
SELECT x, y, sc AS street_count, g_trim AS geometry, d AS distance_to_center,
       sc / (d + 0.000001) AS accessibility_score FROM scored"""

COMPUTE_INTERSECTION_SCORE_SQL = f"""{_COUNTED},
centre AS (SELECT avg(x) AS cx, avg(y) AS cy FROM counted),
scored AS (SELECT c.*, sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy)) AS d FROM counted c, centre)
SELECT x, y, sc AS street_count, g_trim AS geometry, d AS distance_to_center,
       0.6 * sc + 0.4 / (d + 0.000001) AS intersection_score FROM scored"""

COMPUTE_DEAD_END_NODES_SQL = f"""{_COUNTED}
SELECT x, y, sc AS street_count, g_trim AS geometry FROM counted WHERE sc = 1"""

FIND_NEAREST_NODE_SQL = f"""{_NODES_OK}
SELECT node_id, y, x, street_count, highway, junction, ref, g_trim AS geometry,
       sqrt((px - 33.5) * (px - 33.5) + (py - 39.0) * (py - 39.0)) AS distance
FROM nodes_ok ORDER BY distance, node_id LIMIT 1"""

DETECT_MAJOR_INTERSECTIONS_SQL = f"""{_COUNTED}
SELECT node_id, y, x, sc AS street_count, highway, junction, ref, g_trim AS geometry FROM counted WHERE sc >= 4"""

COMPUTE_INTERSECTION_DENSITY_SQL = f"""{_NODES_OK}
SELECT CAST(trunc(x / 0.01) AS INTEGER) AS cell_x, CAST(trunc(y / 0.01) AS INTEGER) AS cell_y,
       count(*) AS intersection_count FROM nodes_ok GROUP BY ALL"""

ESTIMATE_URBAN_RADIUS_SQL = f"""{_COUNTED},
centre AS (SELECT CASE WHEN sum(sc) = 0 THEN NULL ELSE sum(x * sc) / sum(sc) END AS cx,
                  CASE WHEN sum(sc) = 0 THEN NULL ELSE sum(y * sc) / sum(sc) END AS cy FROM counted)
SELECT max(sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))) AS urban_radius, count(*) AS total_nodes
FROM counted, centre"""

INTERSECTION_DISTRIBUTION_BY_RADIUS_SQL = f"""{_NODES_OK}
SELECT CAST(floor(sqrt((px - 33.5) * (px - 33.5) + (py - 39.0) * (py - 39.0)) / 0.01) AS BIGINT) AS radius_bin,
       count(*) AS node_count FROM nodes_ok GROUP BY ALL"""

RANGE_QUERY_POLYGON_SQL = f"""{_NODES_OK}
SELECT node_id, y, x, street_count, highway, junction, ref, g_trim AS geometry FROM nodes_ok
WHERE px BETWEEN 33.4 AND 33.6 AND py BETWEEN 38.9 AND 39.1"""
