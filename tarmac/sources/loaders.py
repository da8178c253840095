"""Loading, validation and data-quality jobs for the geometry tables.

Each job is a DataFrame transformation: nothing is collected to the driver.
Profiles (row count and extent) are attached with ``DataFrame.observe``, so
they are gathered by the same job that produces the rows and read afterwards
from the ``Observation``; no second pass over the table is made.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.functions import wkt as W
from tarmac.sources.tables import number


def load_nodes(nodes: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed node rows with a usable point; others are dropped.

    Adds the parsed ``geom`` struct; ``street_count`` becomes a number and
    ``geometry`` the trimmed text. Pass an ``Observation`` to receive the kept
    row count and the extent of the kept points once the result is computed.
    """
    geom = W.parse_point("geometry")
    rows = (
        nodes.withColumn("geom", geom)
        .filter(F.col("geom").isNotNull())
        .select(
            "node_id",
            "x",
            "y",
            number(F.col("street_count")).alias("street_count"),
            "highway",
            "junction",
            "ref",
            W.trim_ws(F.col("geometry")).alias("geometry"),
            "geom",
        )
    )
    if observation is not None:
        rows = rows.observe(
            observation,
            F.count(F.lit(1)).alias("count"),
            F.min(F.col("geom.xmin")).alias("min_x"),
            F.min(F.col("geom.ymin")).alias("min_y"),
            F.max(F.col("geom.xmax")).alias("max_x"),
            F.max(F.col("geom.ymax")).alias("max_y"),
        )
    return rows


LOADED_EDGE_COLUMNS = [
    "u",
    "v",
    "key",
    "osmid",
    "highway",
    "name",
    "ref",
    "oneway",
    "maxspeed",
    "width",
    "bridge",
    "tunnel",
    "length",
    "weight_time",
    "geometry",
]


def load_edges(edges: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Every edge row, typed, with its parsed line and whether it is usable.

    Nothing is dropped: ``geometry_valid`` marks rows whose trimmed text is a
    WKT LINESTRING with two or more finite vertices, ``vertex_count`` counts
    their vertices and ``geom`` holds the parse. ``width`` becomes a number
    ('3 m' and '4,5' give NULL). ``geometry`` keeps its raw text. Pass an
    ``Observation`` for the row count and extent of the usable lines.
    """
    geom = W.parse_line("geometry")
    rows = edges.withColumn("geom", geom).select(
        *[number(F.col(c)).alias(c) if c == "width" else F.col(c) for c in LOADED_EDGE_COLUMNS],
        F.col("geom").isNotNull().alias("geometry_valid"),
        F.size(F.element_at(F.col("geom.rings"), 1)).cast("int").alias("vertex_count"),
        "geom",
    )
    rows = rows.withColumn("vertex_count", F.when(F.col("geometry_valid"), F.col("vertex_count")))
    if observation is not None:
        valid = F.col("geometry_valid")
        rows = rows.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(valid, 1)).alias("usable"),
            F.min(F.col("geom.xmin")).alias("min_x"),
            F.min(F.col("geom.ymin")).alias("min_y"),
            F.max(F.col("geom.xmax")).alias("max_x"),
            F.max(F.col("geom.ymax")).alias("max_y"),
        )
    return rows


def parse_zone_geometry(zones: DataFrame) -> DataFrame:
    """Per zone: whether its polygon parses, ring and vertex counts and shell box."""
    rings = W.polygon_rings("geometry")
    parsed = zones.select("zone_id", rings.alias("rings"))
    ok = F.col("rings").isNotNull()
    shell = F.element_at(F.col("rings"), 1)
    xs = F.transform(shell, lambda v: v["x"])
    ys = F.transform(shell, lambda v: v["y"])
    return parsed.select(
        "zone_id",
        ok.alias("parsed"),
        F.when(ok, F.size("rings")).cast("int").alias("ring_count"),
        F.when(ok, F.aggregate("rings", F.lit(0), lambda acc, r: acc + F.size(r))).cast("int").alias("vertex_count"),
        F.when(ok, F.array_min(xs)).alias("xmin"),
        F.when(ok, F.array_min(ys)).alias("ymin"),
        F.when(ok, F.array_max(xs)).alias("xmax"),
        F.when(ok, F.array_max(ys)).alias("ymax"),
    )


def any_kind_reason(col: str) -> F.Column:
    """'valid' when the text is a usable 2-D POINT, LINESTRING or POLYGON, else why not."""
    base = W.wkt_reason(col, "point")
    return F.when(base == "unsupported", F.when(W.parse_any(col).isNotNull(), "valid").otherwise("unsupported")).otherwise(
        base
    )


class Validation(NamedTuple):
    """Rows split by whether their WKT parses: ``valid`` as they came, ``rejected`` with a reason."""

    valid: DataFrame
    rejected: DataFrame


def validate_wkt(table: DataFrame, geometry_col: str = "geometry") -> Validation:
    """Split rows by whether their geometry text is usable WKT of any supported kind.

    Only syntax counts, not the kind a table expects nor topology. Valid rows
    keep every column unchanged; rejected rows gain ``reason``.
    """
    reason = any_kind_reason(geometry_col)
    tagged = table.withColumn("_reason", reason)
    valid = tagged.filter(F.col("_reason") == "valid").drop("_reason")
    rejected = tagged.filter(F.col("_reason") != "valid").withColumnRenamed("_reason", "reason")
    return Validation(valid, rejected)


WKT_TABLES = {
    "road_nodes": ("geometry", "point"),
    "road_edges": ("geometry", "linestring"),
    "zones": ("geometry", "polygon"),
    "gps_points": ("point_wkt", "point"),
    "gps_traces": ("line_wkt", "linestring"),
}


def wkt_reason_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and reason ('valid', 'null', 'unparsable', 'unsupported'), the row count."""
    parts = []
    for name, df in tables.items():
        column, kind = WKT_TABLES[name]
        reasons = df.select(F.lit(name).alias("table_name"), W.wkt_reason(column, kind).alias("reason"))
        parts.append(reasons.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("count")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out



# Reference SQL (DuckDB, tables as views under their own names) stating what the
# jobs above return, used by the tests as an independent check.
LOAD_NODES_SQL = f"""WITH {_sql.NODES_CTE}
SELECT node_id, x, y, TRY_CAST(trim(street_count) AS DOUBLE) AS street_count, highway, junction, ref,
       g_trim AS geometry FROM nodes_ok"""

LOAD_EDGES_SQL = f"""
SELECT u, v, key, osmid, highway, name, ref, oneway, maxspeed, TRY_CAST(trim(width) AS DOUBLE) AS width, bridge,
       tunnel, length, weight_time, geometry, {_sql.line_ok(_sql.trim('geometry'))} AS geometry_valid,
       CASE WHEN {_sql.line_ok(_sql.trim('geometry'))} THEN CAST(len({_sql.line_body(_sql.trim('geometry'))}) AS INTEGER) END
         AS vertex_count
FROM road_edges"""

_ZONE_OK, _ZONE_RINGS, _ = _sql.polygon_ok_and_rings(_sql.trim("geometry"))

PARSE_ZONE_GEOMETRY_SQL = f"""WITH z AS (
    SELECT zone_id, {_sql.polygon_usable(_sql.trim('geometry'))} AS parsed,
           CASE WHEN {_ZONE_OK} THEN {_ZONE_RINGS} END AS rings FROM zones
)
SELECT zone_id, parsed,
       CASE WHEN parsed THEN CAST(len(rings) AS INTEGER) END AS ring_count,
       CASE WHEN parsed THEN CAST(list_sum(list_transform(rings, lambda r: len(r))) AS INTEGER) END AS vertex_count,
       CASE WHEN parsed THEN list_min(list_transform(rings[1], lambda p: p.x)) END AS xmin,
       CASE WHEN parsed THEN list_min(list_transform(rings[1], lambda p: p.y)) END AS ymin,
       CASE WHEN parsed THEN list_max(list_transform(rings[1], lambda p: p.x)) END AS xmax,
       CASE WHEN parsed THEN list_max(list_transform(rings[1], lambda p: p.y)) END AS ymax
FROM z"""

VALIDATE_WKT_GEOMETRY_SQL = f"SELECT * FROM road_nodes WHERE {_sql.any_kind_usable('geometry')}"

VALIDATE_EDGE_WKT_SQL = f"SELECT * FROM road_edges WHERE {_sql.any_kind_usable('geometry')}"

WKT_REASON_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, reason, count(*) AS count FROM "
    f"(SELECT {_sql.wkt_reason(column, kind)} AS reason FROM {name}) GROUP BY reason"
    for name, (column, kind) in WKT_TABLES.items()
)
