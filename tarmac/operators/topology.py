"""Topology checks on the road network: intersections, conflicts, cycles, junction shapes.

Adjacency means "close in space": these checks measure geometry, not node ids.
Self-joins of the edge table run as grid joins in which each ordered pair of
rows meets once (in the smallest cell both lines share), so both orders of a
pair appear and repeated rows pair once per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.operators import spatial_join as SJ
from tarmac.operators.proximity import node_edge_pairs
from tarmac.session import cut_lineage
from tarmac.sources.tables import parsed_edges

_LINE_SIDE = ["geometry", "segs", "xmin", "ymin", "xmax", "ymax"]


def _line_pairs(edges: DataFrame, radius: float, extra: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    rows = parsed_edges(edges).select(*_LINE_SIDE, *extra)
    right = rows.select(*[F.col(c).alias(f"r_{c}") for c in rows.columns])
    return SJ.lines_near_lines(rows, right, radius, where=where)


def _both_orders(pairs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Each pair of rows as it is and turned round. ``names`` gives the result's columns and where they come from."""
    turned = {c: c[2:] if c.startswith("r_") else f"r_{c}" for c in names.values()}
    orders = [F.struct(*[F.col(c).alias(name) for name, c in names.items()]), F.struct(*[F.col(turned[c]).alias(name) for name, c in names.items()])]
    return pairs.select(F.inline(F.array(*orders)))


# Nearness has no direction, so of two rows with different texts only one order has to be measured.
_ONE_ORDER = "geometry < r_geometry"


def compute_road_intersections(edges: DataFrame) -> DataFrame:
    """Ordered pairs of rows whose lines share a point and whose trimmed texts differ."""
    return _both_orders(_line_pairs(edges, 0.0, where=F.expr(_ONE_ORDER)), {"road_a": "geometry", "road_b": "r_geometry"})


def check_directional_conflicts(edges: DataFrame, distance: float = 0.0005) -> DataFrame:
    """Ordered pairs of rows within ``distance`` whose texts differ and whose one-way flags differ."""
    with_flag = edges.filter(F.col("oneway").isNotNull())
    pairs = _line_pairs(with_flag, distance, extra=("oneway",), where=F.expr(f"{_ONE_ORDER} AND oneway <> r_oneway"))
    return _both_orders(pairs, {"road_a": "geometry", "road_b": "r_geometry", "dir_a": "oneway", "dir_b": "r_oneway"})


def estimate_betweenness_proxy(nodes: DataFrame, edges: DataFrame, distance: float = 0.001) -> DataFrame:
    """Per node location: edges within ``distance`` (inclusive), highest first. No paths."""
    pairs = node_edge_pairs(nodes, edges, distance)
    return (
        pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y"))
        .agg(F.count(F.lit(1)).alias("intersecting_paths"))
        .orderBy(F.col("intersecting_paths").desc(), "x", "y")
    )


def classify_junction_shapes(nodes: DataFrame, edges: DataFrame, distance: float = 0.0005) -> DataFrame:
    """Label each node location by its count of nearby edge rows (directed rows count)."""
    pairs = node_edge_pairs(nodes, edges, distance)
    counts = pairs.groupBy(F.col("n_x").alias("x"), F.col("n_y").alias("y")).agg(
        F.count(F.lit(1)).alias("touching_roads")
    )
    n = F.col("touching_roads")
    label = (
        F.when(n == 1, "dead-end")
        .when(n == 2, "T/Y")
        .when(n == 3, "3-way")
        .when(n == 4, "4-way")
        .otherwise("complex")
    )
    return counts.withColumn("junction_type", label)


def _triangles(ab: DataFrame, follows: DataFrame) -> DataFrame:
    """Triples (a, b, c) with (a, b) from ``ab`` where b, c and a follow each other in ``follows`` (a, b)."""
    bc = follows.select(F.col("a").alias("b"), F.col("b").alias("c"))
    ca = follows.select(F.col("a").alias("c"), F.col("b").alias("a"))
    return ab.join(bc.hint("merge"), "b").join(ca.hint("merge"), ["c", "a"], "left_semi").select("a", "b", "c")


def detect_cycles(edges: DataFrame, tolerance: float = 0.0005, limit: int = 100) -> DataFrame:
    """Directed triangles (a, b, c): each row's last vertex within ``tolerance`` of the next one's first.

    Which row follows which comes from a grid join of end points against start
    points. Copies of one row are folded into a multiplicity first, so triangles
    are found over distinct rows and then repeated as often as their rows repeat.
    Triangles are paths of length two closed by a semi-join, so the work follows
    the local degree. They are sought among row numbers alone; only the first
    ``limit`` texts that begin a triangle have theirs written out and sorted.
    """
    rows = parsed_edges(edges, with_segments=False).select(
        "u",
        "v",
        "key",
        "geometry",
        F.element_at("verts", 1)["x"].alias("sx"),
        F.element_at("verts", 1)["y"].alias("sy"),
        F.element_at("verts", -1)["x"].alias("ex"),
        F.element_at("verts", -1)["y"].alias("ey"),
    )
    distinct_rows = rows.groupBy("u", "v", "key", "geometry", "sx", "sy", "ex", "ey").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # Stored, because row numbers may change when they are computed again.
    numbered = cut_lineage(distinct_rows.drop("u", "v", "key").withColumn("id", F.monotonically_increasing_id()))
    ends = numbered.select(F.col("id").alias("a"), F.col("geometry").alias("a_text"), F.col("ex").alias("px"), F.col("ey").alias("py"))
    starts = numbered.select(F.col("id").alias("b"), F.col("geometry").alias("b_text"), F.col("sx").alias("qx"), F.col("sy").alias("qy"))
    near = SJ.points_near_points(ends, starts, tolerance)
    follows = cut_lineage(near.filter(F.col("a_text") != F.col("b_text")).select("a", "b"))

    begin = _triangles(follows, follows).select(F.col("a").alias("id")).distinct()
    first_texts = numbered.join(begin.hint("merge"), "id", "left_semi").select("geometry").distinct().orderBy("geometry").limit(limit)
    first = numbered.join(first_texts, "geometry", "left_semi").select(F.col("id").alias("a"))
    found = _triangles(follows.join(first, "a", "left_semi"), follows)
    for row, edge in (("a", "edge1"), ("b", "edge2"), ("c", "edge3")):
        found = found.join(numbered.select(F.col("id").alias(row), F.col("geometry").alias(edge), F.col("copies").alias(f"{row}_copies")), row)
    weighted = found.select("edge1", "edge2", "edge3", (F.col("a_copies") * F.col("b_copies") * F.col("c_copies")).alias("n"))
    top = weighted.orderBy("edge1", "edge2", "edge3").limit(limit)
    expanded = top.select("edge1", "edge2", "edge3", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    return expanded.select("edge1", "edge2", "edge3").orderBy("edge1", "edge2", "edge3").limit(limit)


# Reference SQL (DuckDB, tables as views under their own names): brute force
# over every segment with a box filter, never the grid, as an independent check.
ESTIMATE_BETWEENNESS_PROXY_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE},
{_sql.node_edge_pairs_cte(0.001)}
SELECT n.x, n.y, count(*) AS intersecting_paths
FROM pairs p JOIN nodes_rn n USING (nrow) WHERE p.dist <= 0.001 GROUP BY n.x, n.y"""

CLASSIFY_JUNCTION_SHAPES_SQL = f"""WITH {_sql.NODES_CTE}, {_sql.EDGES_CTE}, {_sql.SEGMENTS_CTE},
{_sql.node_edge_pairs_cte(0.0005)}
SELECT n.x, n.y, count(*) AS touching_roads,
       CASE count(*) WHEN 1 THEN 'dead-end' WHEN 2 THEN 'T/Y' WHEN 3 THEN '3-way' WHEN 4 THEN '4-way'
                     ELSE 'complex' END AS junction_type
FROM pairs p JOIN nodes_rn n USING (nrow) WHERE p.dist <= 0.0005 GROUP BY n.x, n.y"""

_SEGMENT_PAIRS = """WITH {edges}, {segs},
seg_pairs AS (
    SELECT a.erow AS ea, b.erow AS eb, min({dist}) AS dist
    FROM segs a JOIN segs b ON {overlap}
    GROUP BY a.erow, b.erow
)"""


def _segment_pairs_sql(grow: float) -> str:
    return _SEGMENT_PAIRS.format(
        edges=_sql.EDGES_CTE,
        segs=_sql.SEGMENTS_CTE,
        dist=_sql.segment_distance("a.s0", "a.s1", "b.s0", "b.s1"),
        overlap=_sql.box_overlap("a.s0", "a.s1", "b.s0", "b.s1", grow),
    )


COMPUTE_ROAD_INTERSECTIONS_SQL = f"""{_segment_pairs_sql(0.0)}
SELECT a.g_trim AS road_a, b.g_trim AS road_b
FROM seg_pairs p JOIN edges_rn a ON a.erow = p.ea JOIN edges_rn b ON b.erow = p.eb
WHERE p.dist = 0 AND a.g_trim <> b.g_trim"""

CHECK_DIRECTIONAL_CONFLICTS_SQL = f"""{_segment_pairs_sql(0.0005)}
SELECT a.g_trim AS road_a, b.g_trim AS road_b, a.oneway AS dir_a, b.oneway AS dir_b
FROM seg_pairs p JOIN edges_rn a ON a.erow = p.ea JOIN edges_rn b ON b.erow = p.eb
WHERE p.dist <= 0.0005 AND a.g_trim <> b.g_trim AND a.oneway IS NOT NULL AND b.oneway IS NOT NULL
  AND a.oneway <> b.oneway"""

DETECT_CYCLES_SQL = f"""WITH {_sql.EDGES_CTE},
e AS (SELECT row_number() OVER () AS id, g_trim, pts[1] AS s, pts[len(pts)] AS t FROM edges_ok),
succ AS (
    SELECT a.id AS a, b.id AS b FROM e a JOIN e b
      ON b.s.x BETWEEN a.t.x - 0.0005 - 1e-9 AND a.t.x + 0.0005 + 1e-9
     AND b.s.y BETWEEN a.t.y - 0.0005 - 1e-9 AND a.t.y + 0.0005 + 1e-9
    WHERE sqrt((a.t.x - b.s.x) * (a.t.x - b.s.x) + (a.t.y - b.s.y) * (a.t.y - b.s.y)) <= 0.0005
      AND a.g_trim <> b.g_trim
)
SELECT ea.g_trim AS edge1, eb.g_trim AS edge2, ec.g_trim AS edge3
FROM succ ab JOIN succ bc ON bc.a = ab.b JOIN succ ca ON ca.a = bc.b AND ca.b = ab.a
JOIN e ea ON ea.id = ab.a JOIN e eb ON eb.id = ab.b JOIN e ec ON ec.id = bc.b
WHERE ec.g_trim <> ea.g_trim AND ec.g_trim <> eb.g_trim
ORDER BY edge1, edge2, edge3 LIMIT 100"""
