"""Network-wide summaries: tag counts, edge density and a geometry profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import wkt as W
from tarmac.functions import sql_fragments as _sql


def count_intersections(nodes: DataFrame, column: str = "highway") -> DataFrame:
    """Number of distinct values of a node column, NULL counting as one value.

    ``countDistinct`` skips NULL, so this counts the rows of a ``distinct``
    projection instead (a partial aggregation, then one shuffle).
    """
    return nodes.select(column).distinct().agg(F.count(F.lit(1)).alias("distinct_values"))


def high_degree_nodes(nodes: DataFrame, column: str = "highway", threshold: int = 4) -> DataFrame:
    """Values of a node column (NULL included) occurring in at least ``threshold`` rows."""
    return (
        nodes.groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") >= F.lit(threshold))
    )


def calculate_edge_density(edges: DataFrame, nodes: DataFrame, column: str = "highway") -> DataFrame:
    """Edge rows divided by distinct node-column values (NULL as one); 0.0 with no nodes."""
    n_edges = edges.agg(F.count(F.lit(1)).alias("n_edges"))
    n_values = count_intersections(nodes, column)
    ratio = F.coalesce(F.try_divide(F.col("n_edges").cast("double"), F.col("distinct_values")), F.lit(0.0))
    return n_edges.crossJoin(n_values).select(ratio.alias("edge_density"))


def _profile(label: str, xs: F.Column, ys: F.Column, rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.array_min(xs)).alias("min_x"),
        F.min(F.array_min(ys)).alias("min_y"),
        F.max(F.array_max(xs)).alias("max_x"),
        F.max(F.array_max(ys)).alias("max_y"),
    ).select(F.lit(label).alias("label"), "*")


def summarize_geometry(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Usable-geometry count and bounding box of all vertices, for nodes and for edges."""
    pts = nodes.select(W.point_struct("geometry").alias("p")).filter(F.col("p").isNotNull()).select("p.x", "p.y")
    node_profile = _profile("nodes", F.array(F.col("x")), F.array(F.col("y")), pts)
    verts = edges.select(W.line_vertices("geometry").alias("verts")).filter(F.col("verts").isNotNull())
    edge_profile = _profile(
        "edges",
        F.transform("verts", lambda v: v["x"]),
        F.transform("verts", lambda v: v["y"]),
        verts,
    )
    return node_profile.unionByName(edge_profile)


# Reference SQL (DuckDB, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent check.
COUNT_INTERSECTIONS_SQL = "SELECT count(*) AS distinct_values FROM (SELECT DISTINCT highway FROM road_nodes)"

HIGH_DEGREE_NODES_SQL = "SELECT highway, count(*) AS count FROM road_nodes GROUP BY highway HAVING count(*) >= 4"

CALCULATE_EDGE_DENSITY_SQL = """
SELECT coalesce(CAST(e.n AS DOUBLE) / nullif(d.n, 0), 0.0) AS edge_density
FROM (SELECT count(*) AS n FROM road_edges) e,
     (SELECT count(*) AS n FROM (SELECT DISTINCT highway FROM road_nodes)) d"""

SUMMARIZE_GEOMETRY_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE}
SELECT 'nodes' AS label, count(*) AS count, min(px) AS min_x, min(py) AS min_y, max(px) AS max_x,
       max(py) AS max_y FROM nodes_ok
UNION ALL
SELECT 'edges', count(*), min(list_min(list_transform(pts, lambda p: p.x))), min(list_min(list_transform(pts, lambda p: p.y))),
       max(list_max(list_transform(pts, lambda p: p.x))), max(list_max(list_transform(pts, lambda p: p.y))) FROM edges_ok"""
