"""Where vehicles were seen, when, and next to whom: joins of GPS fixes on time.

Both joins split vehicles by time, so one that sends a large part of all fixes
is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.functions import wkt as W
from tarmac.functions.frames import with_columns_once
from tarmac.functions.geometry import point_distance
from tarmac.operators import spatial_join as SJ
from tarmac.operators.trips import located_fixes

HOUR = 3600


def _slot(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def last_fix_before_trace(traces: DataFrame, points: DataFrame) -> DataFrame:
    """Per trace, its vehicle's latest fix before the start, how long ago that was and how far away.

    Of fixes taken at one time the one with the greatest id counts. Traces and fixes of a vehicle meet within an hour;
    only the last fix of each hour is carried on to later ones.
    """
    starts = with_columns_once(traces, {"verts": W.line_vertices("line_wkt")}).select(
        "trace_id", "vehicle_id", F.col("started_at").alias("at"), F.element_at("verts", 1).alias("start")
    )
    fix = F.struct(F.col("recorded_at"), F.col("ping_id"), F.col("px").alias("x"), F.col("py").alias("y")).alias("fix")
    fixes = located_fixes(points).select("vehicle_id", F.col("recorded_at").alias("at"), fix)
    both = starts.withColumn("fix", F.lit(None).cast(fixes.schema["fix"].dataType)).unionByName(fixes, allowMissingColumns=True)
    both = both.withColumn("hour", _slot(F.col("at"), HOUR))

    hours = both.groupBy("vehicle_id", "hour").agg(F.max("fix").alias("latest"))
    earlier = Window.partitionBy("vehicle_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("vehicle_id", "hour", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    # At one time, traces come before fixes.
    within = Window.partitionBy("vehicle_id", "hour").orderBy("at", F.col("fix").isNotNull(), "fix.ping_id")
    seen = both.withColumn("found", F.last("fix", ignorenulls=True).over(within)).filter("fix IS NULL")
    found = seen.join(carried, ["vehicle_id", "hour"]).withColumn("found", F.coalesce("found", "carried"))
    return found.select(
        "trace_id",
        "vehicle_id",
        "found.ping_id",
        "found.recorded_at",
        "found.x",
        "found.y",
        ((F.unix_micros("at") - F.unix_micros("found.recorded_at")) / 1e6).alias("gap_s"),
        point_distance(F.col("found.x"), F.col("found.y"), F.col("start.x"), F.col("start.y")).alias("dist"),
    )


def vehicle_encounters(points: DataFrame, distance: float = 0.0005, seconds: int = 300) -> DataFrame:
    """Per pair of trips of different vehicles that came within ``distance`` degrees and ``seconds`` of each other: how often,
    when first, and how close.

    Fixes meet in a grid cell and a slot of time. One of the two looks into the neighbouring slots and cells as well.
    """
    fixes = located_fixes(points.filter("trip_id IS NOT NULL"))
    slot, reach = 4 * seconds, F.expr(f"INTERVAL {seconds} SECONDS")
    a = fixes.select(
        F.col("vehicle_id").alias("vehicle_a"), F.col("trip_id").alias("trip_a"), F.col("recorded_at").alias("at_a"), "px", "py", _slot(F.col("recorded_at"), slot).alias("slot")
    )
    b = fixes.select(
        F.col("vehicle_id").alias("vehicle_b"),
        F.col("trip_id").alias("trip_b"),
        F.col("recorded_at").alias("at_b"),
        F.col("px").alias("qx"),
        F.col("py").alias("qy"),
        F.explode(F.sequence(_slot(F.col("recorded_at") - reach, slot), _slot(F.col("recorded_at") + reach, slot))).alias("slot"),
    )
    near = SJ.points_near_points(a, b, distance, keys=["slot"])
    apart = F.abs(F.unix_micros("at_a") - F.unix_micros("at_b"))
    met = near.filter((F.col("vehicle_a") < F.col("vehicle_b")) & (apart <= seconds * 1_000_000))
    return met.groupBy("vehicle_a", "trip_a", "vehicle_b", "trip_b").agg(
        F.count(F.lit(1)).alias("meetings"), F.min(F.least("at_a", "at_b")).alias("first_at"), F.min("dist").alias("min_dist")
    )


# Reference SQL (DuckDB, tables as views under their own names).
_FIXES = f"""SELECT ping_id, vehicle_id, trip_id, recorded_at, {_sql.point_x(_sql.trim('point_wkt'))} AS x, {_sql.point_y(_sql.trim('point_wkt'))} AS y
    FROM gps_points WHERE {_sql.point_ok(_sql.trim('point_wkt'))}"""
_ONCE = "QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1"

LAST_FIX_BEFORE_TRACE_SQL = f"""WITH fixes AS ({_FIXES} {_ONCE}),
starts AS (
    SELECT *, CASE WHEN {_sql.line_ok(_sql.trim('line_wkt'))} THEN ({_sql.line_points(_sql.trim('line_wkt'))})[1] END AS start FROM gps_traces
),
found AS (
    SELECT t.trace_id, t.vehicle_id, t.started_at, t.start, f.ping_id, f.recorded_at, f.x, f.y
    FROM starts t LEFT JOIN fixes f ON f.vehicle_id = t.vehicle_id AND f.recorded_at < t.started_at
    QUALIFY row_number() OVER (PARTITION BY t.trace_id ORDER BY f.recorded_at DESC NULLS LAST, f.ping_id DESC) = 1
)
SELECT trace_id, vehicle_id, ping_id, recorded_at AT TIME ZONE 'UTC' AS recorded_at, x, y,
       (epoch_us(started_at) - epoch_us(recorded_at)) / 1e6 AS gap_s, sqrt((x - start.x) ** 2 + (y - start.y) ** 2) AS dist
FROM found"""

VEHICLE_ENCOUNTERS_SQL = f"""WITH fixes AS ({_FIXES} AND trip_id IS NOT NULL {_ONCE})
SELECT a.vehicle_id AS vehicle_a, a.trip_id AS trip_a, b.vehicle_id AS vehicle_b, b.trip_id AS trip_b, count(*) AS meetings,
       min(least(a.recorded_at, b.recorded_at)) AT TIME ZONE 'UTC' AS first_at, min(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS min_dist
FROM fixes a JOIN fixes b ON a.vehicle_id < b.vehicle_id
     AND b.recorded_at BETWEEN a.recorded_at - INTERVAL 300 SECONDS AND a.recorded_at + INTERVAL 300 SECONDS
WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 0.0005
GROUP BY ALL"""
