"""Declared schemas and readers for the road-network tables.

Tables are read with a declared schema, never inferred, so a file with a missing
or retyped column fails at read time rather than deep inside a query. Readers
take a folder and a table name; they name no location of their own.

Parsed frames add geometry columns next to the raw text and keep every input
column, so an operator can return the table's own columns unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import geometry as G
from tarmac.functions.frames import with_columns_once
from tarmac.functions import wkt as W

ROAD_NODES = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("street_count", T.StringType()),
        T.StructField("highway", T.StringType()),
        T.StructField("junction", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

ROAD_EDGES = T.StructType(
    [
        T.StructField("u", T.LongType()),
        T.StructField("v", T.LongType()),
        T.StructField("key", T.LongType()),
        T.StructField("osmid", T.StringType()),
        T.StructField("highway", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ref", T.StringType()),
        T.StructField("oneway", T.StringType()),
        T.StructField("reversed", T.StringType()),
        T.StructField("lanes", T.StringType()),
        T.StructField("maxspeed", T.StringType()),
        T.StructField("width", T.StringType()),
        T.StructField("bridge", T.StringType()),
        T.StructField("tunnel", T.StringType()),
        T.StructField("junction", T.StringType()),
        T.StructField("access", T.StringType()),
        T.StructField("service", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("weight_time", T.DoubleType()),
        T.StructField("geometry", T.StringType()),
    ]
)

ZONES = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("admin_level", T.IntegerType()),
        T.StructField("geometry", T.StringType()),
    ]
)

GPS_POINTS = T.StructType(
    [
        T.StructField("ping_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("point_wkt", T.StringType()),
        T.StructField("speed_kmh", T.DoubleType()),
        T.StructField("heading_deg", T.DoubleType()),
        T.StructField("accuracy_m", T.DoubleType()),
        T.StructField("provider", T.StringType()),
    ]
)

GPS_TRACES = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("line_wkt", T.StringType()),
        T.StructField("point_count", T.IntegerType()),
    ]
)

SCHEMAS = {
    "road_nodes": ROAD_NODES,
    "road_edges": ROAD_EDGES,
    "zones": ZONES,
    "gps_points": GPS_POINTS,
    "gps_traces": GPS_TRACES,
}

NODE_COLUMNS = [f.name for f in ROAD_NODES.fields]
EDGE_COLUMNS = [f.name for f in ROAD_EDGES.fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the road-network data set with its declared schema.

    Parsing WKT is the costly step of most jobs and runs right after the scan.
    A table stored in fewer splits than the cluster has cores (one large row
    group, say) is spread round-robin over the default parallelism first, so
    the parsing uses every core; a large table already scans in many splits
    and is left as it is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def number(text_col) -> F.Column:
    """Text read as a number ('3.0' gives 3.0); NULL when NULL or not numeric."""
    return W.trim_ws(text_col).try_cast("double")


def parsed_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows with a usable point: geometry trimmed, parsed px/py added.

    Every road_nodes column is kept; rows whose trimmed geometry is not WKT
    POINT with two finite coordinates are dropped. Repeated rows stay.
    """
    parsed = with_columns_once(nodes, {"_pt": W.point_struct("geometry"), "g_trim": W.trim_ws(F.col("geometry"))})
    return (
        parsed.filter(F.col("_pt").isNotNull())
        .withColumn("px", F.col("_pt.x"))
        .withColumn("py", F.col("_pt.y"))
        .withColumn("geometry", F.col("g_trim"))
        .drop("g_trim", "_pt")
    )


def _line_columns(verts_col: str = "verts") -> dict[str, F.Column]:
    verts = F.col(verts_col)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return {
        "segs": G.segments(verts_col),
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def parsed_edges(edges: DataFrame, with_segments: bool = True) -> DataFrame:
    """Edge rows with a usable line: geometry trimmed, vertices, segments and box added.

    Adds ``verts`` (array of x/y), ``segs`` (array of segments) and the line's
    bounding box ``xmin, ymin, xmax, ymax``, each computed once per row. Rows
    whose trimmed geometry is not WKT LINESTRING with two or more finite
    vertices are dropped. Jobs that only need the vertices pass
    ``with_segments=False`` to skip the segment arrays and box.
    """
    parsed = with_columns_once(
        edges, {"verts": W.line_vertices("geometry"), "g_trim": W.trim_ws(F.col("geometry"))}
    )
    usable = parsed.filter(F.col("verts").isNotNull()).withColumn("geometry", F.col("g_trim")).drop("g_trim")
    return with_columns_once(usable, _line_columns()) if with_segments else usable


def parsed_zones(zones: DataFrame, simple_only: bool = True) -> DataFrame:
    """Zone rows with a usable polygon: rings, ring segments and shell box added.

    With ``simple_only`` (the default, and what every polygon join uses) zones
    whose rings cross themselves or each other are dropped as well; see
    ``tarmac.operators.zones.simple_zone_ids``.
    """
    parsed = with_columns_once(
        zones, {"rings": W.polygon_rings("geometry"), "g_trim": W.trim_ws(F.col("geometry"))}
    )
    usable = parsed.filter(F.col("rings").isNotNull()).withColumn("geometry", F.col("g_trim")).drop("g_trim")
    shell = F.element_at(F.col("rings"), 1)
    xs = F.transform(shell, lambda v: v["x"])
    ys = F.transform(shell, lambda v: v["y"])
    out = with_columns_once(
        usable,
        {
            "rsegs": G.ring_segments("rings"),
            "xmin": F.array_min(xs),
            "ymin": F.array_min(ys),
            "xmax": F.array_max(xs),
            "ymax": F.array_max(ys),
        },
    )
    if simple_only:
        from tarmac.operators.zones import simple_zone_ids

        out = out.join(simple_zone_ids(out), "zone_id", "left_semi")
    return out


def gps_probes(points: DataFrame, keys: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One probe per distinct (ping_id, trimmed point_wkt), or per ``keys``, with a usable point.

    A fix can arrive more than once; the probe keeps the fields of its
    earliest-received copy: ``vehicle_id``, ``trip_id``, ``recorded_at``,
    ``received_at``, its place ``px, py`` and the columns in ``extra``. Copies of
    one fix are pre-aggregated map-side, so a device that repeats many fixes
    cannot make one reducer hot.
    """
    parsed = with_columns_once(points, {"_pt": W.point_struct("point_wkt"), "wkt_trim": W.trim_ws(F.col("point_wkt"))})
    valid = (
        parsed.filter(F.col("_pt").isNotNull())
        .withColumn("px", F.col("_pt.x"))
        .withColumn("py", F.col("_pt.y"))
        .withColumn("point_wkt", F.col("wkt_trim"))
        .drop("wkt_trim", "_pt")
    )
    keys = keys or ["ping_id", "point_wkt"]
    names = ["ping_id", "point_wkt", "vehicle_id", "trip_id", "recorded_at", "received_at", "px", "py", *(extra or [])]
    fields = [n for n in names if n not in keys]
    order = [n for n in ("received_at", "recorded_at", "vehicle_id", "trip_id", "point_wkt") if n not in keys]
    first = F.min_by(F.struct(*fields), F.struct(*order))
    return valid.groupBy(*keys).agg(first.alias("f")).select(*[n if n in keys else f"f.{n}" for n in names])


def parsed_traces(traces: DataFrame) -> DataFrame:
    """Trace rows with a usable line: trimmed text, vertices, segments, box and ends."""
    parsed = with_columns_once(
        traces, {"verts": W.line_vertices("line_wkt"), "wkt_trim": W.trim_ws(F.col("line_wkt"))}
    )
    usable = parsed.filter(F.col("verts").isNotNull()).withColumn("line_wkt", F.col("wkt_trim")).drop("wkt_trim")
    cols = _line_columns()
    cols.update(
        {
            "sx": F.element_at("verts", 1)["x"],
            "sy": F.element_at("verts", 1)["y"],
            "ex": F.element_at("verts", -1)["x"],
            "ey": F.element_at("verts", -1)["y"],
        }
    )
    return with_columns_once(usable, cols)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of one table (header line, RFC 4180 quoting) with its declared schema.

    Every column is read as text and cast to its declared type; a value that
    does not cast becomes NULL instead of failing the job.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
