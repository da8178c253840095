"""Node and road-segment proximity joins.

All joins here are inner: unmatched rows vanish. "Per node" means per distinct
``(x, y)``: coincident node rows merge and their pairs add up. Repeated rows
count each time, which falls out naturally because every (node row, edge row)
pair is produced exactly once by the grid join (see
``tarmac.operators.spatial_join``); no row ids or de-duplication are needed.

Distances are planar, from a point to the nearest point of a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.operators import spatial_join as SJ
from tarmac.operators.edges import speed_expression
from tarmac.session import cut_lineage
from tarmac.sources.tables import EDGE_COLUMNS, NODE_COLUMNS, number, parsed_edges, parsed_nodes

EDGE_JOIN_COLUMNS = [*EDGE_COLUMNS, "verts", "segs", "xmin", "ymin", "xmax", "ymax"]


def node_points(nodes: DataFrame, *extra: str) -> DataFrame:
    """Usable node rows as (n_x, n_y, px, py, ...) with node columns prefixed ``n_``."""
    rows = parsed_nodes(nodes)
    return rows.select(
        F.col("x").alias("n_x"),
        F.col("y").alias("n_y"),
        "px",
        "py",
        *[F.col(c).alias(f"n_{c}") for c in extra],
    )


def edge_lines(edges: DataFrame) -> DataFrame:
    return parsed_edges(edges).select(*EDGE_JOIN_COLUMNS)


def node_edge_pairs(
    nodes: DataFrame, edges: DataFrame, radius: float, *, strict: bool = False, node_extra: tuple[str, ...] = ()
) -> DataFrame:
    """Every (node row, edge row) pair within ``radius`` of each other."""
    return SJ.points_near_lines(node_points(nodes, *node_extra), edge_lines(edges), radius, strict=strict, spread_points=True)


def find_edges_near_nodes(edges: DataFrame, nodes: DataFrame, distance: float = 0.001) -> DataFrame:
    """Every (edge row, node row) pair strictly closer than ``distance``."""
    pairs = node_edge_pairs(nodes, edges, distance, strict=True)
    return pairs.select(*EDGE_COLUMNS, F.col("n_x").alias("x"), F.col("n_y").alias("y"))


def edge_ends(edges: DataFrame) -> DataFrame:
    """Usable edge rows with their first (sx, sy) and last (ex, ey) vertex."""
    rows = parsed_edges(edges)
    return rows.select(
        *EDGE_COLUMNS,
        F.element_at("verts", 1)["x"].alias("sx"),
        F.element_at("verts", 1)["y"].alias("sy"),
        F.element_at("verts", -1)["x"].alias("ex"),
        F.element_at("verts", -1)["y"].alias("ey"),
    )


def node_end_pairs(
    nodes: DataFrame, edges: DataFrame, tolerance: float, *, strict: bool, node_extra: tuple[str, ...] = ()
) -> DataFrame:
    """(node row, edge row) pairs where the node is near either end; once per pair."""
    return SJ.points_near_points(
        node_points(nodes, *node_extra),
        edge_ends(edges),
        tolerance,
        strict=strict,
        right_points=[("sx", "sy"), ("ex", "ey")],
    )


def anchor_edges_to_nodes(edges: DataFrame, nodes: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Attach each edge row to node rows strictly closer than ``tolerance`` to either end."""
    pairs = node_end_pairs(nodes, edges, tolerance, strict=True)
    return pairs.select(*EDGE_COLUMNS, F.col("n_x").alias("node_x"), F.col("n_y").alias("node_y"))


def estimate_node_road_centrality(edges: DataFrame, nodes: DataFrame, distance: float = 0.0005) -> DataFrame:
    """Per node location: count and total length of edges within ``distance``."""
    pairs = node_edge_pairs(nodes, edges, distance)
    return pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y")).agg(
        F.count(F.lit(1)).alias("connected_roads"), F.sum("length").alias("total_road_length")
    )


def local_average_speed_per_node(edges: DataFrame, nodes: DataFrame, distance: float = 0.0005) -> DataFrame:
    """Per node location: mean estimated speed of edges within ``distance``."""
    pairs = node_edge_pairs(nodes, edges, distance)
    return pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y")).agg(
        F.avg(speed_expression()).alias("avg_speed")
    )


def classify_intersection_types(
    nodes: DataFrame, edges: DataFrame, min_degree: int = 3, distance: float = 0.0005
) -> DataFrame:
    """Node locations whose street count and number of nearby edges both reach ``min_degree``."""
    counted = nodes.withColumn("street_count", number(F.col("street_count"))).filter(
        F.col("street_count") >= F.lit(min_degree)
    )
    pairs = node_edge_pairs(counted, edges, distance, node_extra=("street_count",))
    return (
        pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y"), F.col("n_street_count").alias("street_count"))
        .agg(F.count(F.lit(1)).alias("touching_roads"))
        .filter(F.col("touching_roads") >= F.lit(min_degree))
    )


def assign_traffic_proxy_to_edges(edges: DataFrame, nodes: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Per (geometry, length): mean numeric street count of nodes near either end."""
    with_count = nodes.withColumn("street_count", number(F.col("street_count")))
    pairs = node_end_pairs(with_count, edges, tolerance, strict=False, node_extra=("street_count",))
    return pairs.groupBy("geometry", "length").agg(F.avg("n_street_count").alias("avg_connected_street_count"))


def compute_road_class_accessibility(nodes: DataFrame, edges: DataFrame, radius: float = 0.001) -> DataFrame:
    """Per node location and road class: edges strictly closer than ``radius``."""
    pairs = node_edge_pairs(nodes, edges, radius, strict=True)
    return (
        pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y"), "highway")
        .agg(F.count(F.lit(1)).alias("nearby_roads"))
        .orderBy("x", "y", F.col("nearby_roads").desc(), F.col("highway").asc_nulls_first())
    )


def estimate_node_to_node_travel(
    edges: DataFrame, nodes: DataFrame, max_distance: float = 0.002, tolerance: float = 0.0005
) -> DataFrame:
    """For close node pairs near one common edge: least length and least travel time.

    Pairs of nodes are found per edge with a second grid join keyed by the
    edge as well as the cell, so only node pairs that are actually close are
    formed; the nodes near one long edge are never paired all with all. Both
    sides of it are the same pairs of node and edge, which are stored.
    """
    near = cut_lineage(
        node_edge_pairs(nodes, edges, tolerance).select("u", "v", "key", "length", "weight_time", "n_x", "n_y", "px", "py")
    )
    left = near.select(
        "u", "v", "key", "length", "weight_time", F.col("n_x").alias("x1"), F.col("n_y").alias("y1"), "px", "py"
    )
    right = near.select("u", "v", "key", F.col("n_x").alias("x2"), F.col("n_y").alias("y2"), "px", "py").select(
        "u", "v", "key", "x2", "y2", F.col("px").alias("qx"), F.col("py").alias("qy")
    )
    triples = SJ.points_near_points(left, right, max_distance, strict=True, keys=["u", "v", "key"])
    triples = triples.filter((F.col("x1") != F.col("x2")) & (F.col("y1") != F.col("y2")))
    return triples.groupBy(
        F.col("x1").alias("node1_x"), F.col("y1").alias("node1_y"), F.col("x2").alias("node2_x"), F.col("y2").alias("node2_y")
    ).agg(F.min("length").alias("shortest_distance"), F.min("weight_time").alias("estimated_time"))


def detect_entry_exit_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    min_x: float = 33.4,
    min_y: float = 38.9,
    max_x: float = 33.6,
    max_y: float = 39.1,
) -> DataFrame:
    """Distinct node rows lying exactly on some edge and not strictly inside the box."""
    rows = parsed_nodes(nodes)
    strictly_inside = (F.col("px") > min_x) & (F.col("px") < max_x) & (F.col("py") > min_y) & (F.col("py") < max_y)
    points = rows.filter(~strictly_inside).select(*NODE_COLUMNS, "px", "py")
    on_road = SJ.points_on_lines(points, edge_lines(edges).select("segs", "xmin", "ymin", "xmax", "ymax"))
    return on_road.select(*NODE_COLUMNS).dropDuplicates(["node_id"])


# Reference SQL (DuckDB, tables as views under their own names): brute force
# over every segment with a box filter, never the grid, as an independent check.
def _pairs_sql(radius: float) -> str:
    return f"WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE}, {_sql.node_edge_pairs_cte(radius)}"


_EDGE_COLS_SQL = (
    "e.u, e.v, e.key, e.osmid, e.highway, e.name, e.ref, e.oneway, e.reversed, e.lanes, e.maxspeed, e.width, "
    "e.bridge, e.tunnel, e.junction, e.access, e.service, e.length, e.weight_time, e.g_trim AS geometry"
)

FIND_EDGES_NEAR_NODES_SQL = f"""{_pairs_sql(0.001)}
SELECT {_EDGE_COLS_SQL}, n.x, n.y
FROM pairs p JOIN nodes_rn n USING (nrow) JOIN edges_rn e USING (erow) WHERE p.dist < 0.001"""

ESTIMATE_NODE_ROAD_CENTRALITY_SQL = f"""{_pairs_sql(0.0005)}
SELECT n.x, n.y, count(*) AS connected_roads, sum(e.length) AS total_road_length
FROM pairs p JOIN nodes_rn n USING (nrow) JOIN edges_rn e USING (erow) WHERE p.dist <= 0.0005
GROUP BY n.x, n.y"""

LOCAL_AVERAGE_SPEED_PER_NODE_SQL = f"""{_pairs_sql(0.0005)}
SELECT n.x, n.y, avg(e.length / (e.weight_time + 0.000001)) AS avg_speed
FROM pairs p JOIN nodes_rn n USING (nrow) JOIN edges_rn e USING (erow) WHERE p.dist <= 0.0005
GROUP BY n.x, n.y"""

CLASSIFY_INTERSECTION_TYPES_SQL = f"""{_pairs_sql(0.0005)}
SELECT n.x, n.y, TRY_CAST(trim(n.street_count) AS DOUBLE) AS street_count, count(*) AS touching_roads
FROM pairs p JOIN nodes_rn n USING (nrow) WHERE p.dist <= 0.0005
  AND TRY_CAST(trim(n.street_count) AS DOUBLE) >= 3
GROUP BY ALL HAVING count(*) >= 3"""

COMPUTE_ROAD_CLASS_ACCESSIBILITY_SQL = f"""{_pairs_sql(0.001)}
SELECT n.x, n.y, e.highway, count(*) AS nearby_roads
FROM pairs p JOIN nodes_rn n USING (nrow) JOIN edges_rn e USING (erow) WHERE p.dist < 0.001
GROUP BY ALL"""

_ENDS_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE},
ends AS (SELECT *, pts[1] AS s, pts[len(pts)] AS t FROM edges_ok),
end_pairs AS (
    SELECT e.*, n.x AS node_x, n.y AS node_y, TRY_CAST(trim(n.street_count) AS DOUBLE) AS nsc,
           least(sqrt((n.px - e.s.x) ** 2 + (n.py - e.s.y) ** 2), sqrt((n.px - e.t.x) ** 2 + (n.py - e.t.y) ** 2)) AS d
    FROM nodes_ok n JOIN ends e
      ON n.px BETWEEN least(e.s.x, e.t.x) - 0.0006 AND greatest(e.s.x, e.t.x) + 0.0006
     AND n.py BETWEEN least(e.s.y, e.t.y) - 0.0006 AND greatest(e.s.y, e.t.y) + 0.0006
)"""

ANCHOR_EDGES_TO_NODES_SQL = f"""{_ENDS_SQL}
SELECT {_EDGE_COLS_SQL}, e.node_x, e.node_y FROM end_pairs e WHERE e.d < 0.0005"""

ASSIGN_TRAFFIC_PROXY_TO_EDGES_SQL = f"""{_ENDS_SQL}
SELECT g_trim AS geometry, length, avg(nsc) AS avg_connected_street_count
FROM end_pairs WHERE d <= 0.0005 GROUP BY g_trim, length"""

_ON_SEGMENT_SQL = (
    "sign((s.s1.x - s.s0.x) * (n.py - s.s0.y) - (s.s1.y - s.s0.y) * (n.px - s.s0.x)) = 0 "
    "AND n.px BETWEEN least(s.s0.x, s.s1.x) AND greatest(s.s0.x, s.s1.x) "
    "AND n.py BETWEEN least(s.s0.y, s.s1.y) AND greatest(s.s0.y, s.s1.y)"
)

_ON_LINE_PAIRS_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE},
nodes_rn AS (SELECT *, row_number() OVER () AS nrow FROM nodes_ok),
on_line AS (
    SELECT n.nrow, s.erow FROM nodes_rn n JOIN edges_rn e
      ON n.px BETWEEN e.exmin AND e.exmax AND n.py BETWEEN e.eymin AND e.eymax
    JOIN segs s ON s.erow = e.erow
    WHERE {_ON_SEGMENT_SQL}
    GROUP BY n.nrow, s.erow
)"""

POINT_CROSSES_LINESTRING_SQL = f"""{_ON_LINE_PAIRS_SQL}
SELECT n.node_id, n.x, n.y, e.u, e.v, e.key FROM on_line JOIN nodes_rn n USING (nrow) JOIN edges_rn e USING (erow)"""

DETECT_ENTRY_EXIT_NODES_SQL = f"""{_ON_LINE_PAIRS_SQL}
SELECT DISTINCT n.node_id, n.y, n.x, n.street_count, n.highway, n.junction, n.ref, n.g_trim AS geometry
FROM on_line JOIN nodes_rn n USING (nrow)
WHERE NOT (n.px > 33.4 AND n.px < 33.6 AND n.py > 38.9 AND n.py < 39.1)"""

ESTIMATE_NODE_TO_NODE_TRAVEL_SQL = f"""{_pairs_sql(0.0005)},
near AS (SELECT p.erow, n.x, n.y, n.px, n.py FROM pairs p JOIN nodes_rn n USING (nrow) WHERE p.dist <= 0.0005)
SELECT a.x AS node1_x, a.y AS node1_y, b.x AS node2_x, b.y AS node2_y,
       min(e.length) AS shortest_distance, min(e.weight_time) AS estimated_time
FROM near a JOIN near b ON a.erow = b.erow JOIN edges_rn e ON e.erow = a.erow
WHERE sqrt((a.px - b.px) * (a.px - b.px) + (a.py - b.py) * (a.py - b.py)) < 0.002
  AND a.x <> b.x AND a.y <> b.y
GROUP BY a.x, a.y, b.x, b.y"""
