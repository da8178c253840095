"""What GPS fixes tell about trips and about the providers that deliver them.

A fix may arrive more than once; its earliest-received copy counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.functions.frames import utc_day
from tarmac.operators import matching as M
from tarmac.sources.tables import gps_probes, number, parsed_edges

EARTH_RADIUS_M = 6_371_009
LATE_SECONDS = 600


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two points given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))


def located_fixes(points: DataFrame) -> DataFrame:
    """One row per ``ping_id``: its earliest-received copy with a usable point, whose place is ``px, py``."""
    return gps_probes(points, ["ping_id"])


def trip_speed_profile(points: DataFrame, edges: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Per trip, the roads driven in order, with the speed between fixes and the posted limit.

    Fixes without a trip, a usable point or a road within ``tolerance`` degrees
    are left out first. A row is an unbroken run of fixes on one road. Its speed
    is the distance from each of its fixes back to the trip's fix before it,
    summed, over the summed time; NULL where no time has passed.
    """
    fixes = located_fixes(points.filter("trip_id IS NOT NULL"))
    lines = parsed_edges(edges).select(
        "u", "v", "key", "highway", number(F.col("maxspeed")).alias("posted_kmh"), "segs", "xmin", "ymin", "xmax", "ymax"
    )
    matched = M.match_probes_to_lines(fixes, lines, tolerance)
    trip = Window.partitionBy("vehicle_id", "trip_id").orderBy("recorded_at", "ping_id")
    road = F.struct("u", "v", "key")
    steps = matched.withColumns(
        {
            "is_new": (~road.eqNullSafe(F.lag(road).over(trip))).cast("long"),
            "metres": great_circle_m(F.lag("px").over(trip), F.lag("py").over(trip), F.col("px"), F.col("py")),
            "micros": F.unix_micros("recorded_at") - F.unix_micros(F.lag("recorded_at").over(trip)),
        }
    ).withColumn("seq", F.sum("is_new").over(trip))
    return (
        steps.groupBy("vehicle_id", "trip_id", "seq")
        .agg(
            *(F.first(c).alias(c) for c in ("u", "v", "key", "highway", "posted_kmh")),
            F.count(F.lit(1)).alias("fixes"),
            F.min("recorded_at").alias("entered_at"),
            F.sum("metres").alias("metres"),
            F.sum("micros").alias("micros"),
        )
        .withColumn("speed_kmh", F.when(F.col("micros") > 0, F.col("metres") / F.col("micros") * 3.6e6))
        .drop("metres", "micros")
    )


def late_fix_report(points: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per provider and UTC day of recording: all fixes, those received ``late_seconds`` or more later, and their delays.

    Fixes without a provider are a group of their own. The delays are NULL where no fix was late.
    """
    first = F.min(F.struct("received_at", "recorded_at", "provider")).alias("f")
    micros = F.unix_micros("received_at") - F.unix_micros("recorded_at")
    fixes = points.groupBy("ping_id").agg(first).select("f.*").select("provider", utc_day(F.col("recorded_at")).alias("day"), micros.alias("micros"))
    late = F.when(F.col("micros") >= late_seconds * 1_000_000, F.col("micros") / 1e6)
    return fixes.groupBy("provider", "day").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(late).alias("late_fixes"),
        F.avg(late).alias("mean_delay_s"),
        F.max(late).alias("max_delay_s"),
    )


# Reference SQL (DuckDB, tables as views under their own names).
TRIP_SPEED_PROFILE_SQL = f"""WITH {M.ROAD_MATCH_CTE},
fixes AS (
    SELECT ping_id, vehicle_id, trip_id, recorded_at, {_sql.trim('point_wkt')} AS point_wkt FROM gps_points
    WHERE trip_id IS NOT NULL AND {_sql.point_ok(_sql.trim('point_wkt'))}
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
),
limits AS (SELECT DISTINCT u, v, key, TRY_CAST(trim(maxspeed) AS DOUBLE) AS posted_kmh FROM road_edges),
steps AS (
    SELECT f.*, b.u, b.v, b.key, b.highway, l.posted_kmh,
           lag((b.u, b.v, b.key)) OVER trip IS DISTINCT FROM (b.u, b.v, b.key) AS is_new,
           epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER trip) AS micros,
           radians(p.px) AS lon, radians(p.py) AS lat, lag(radians(p.px)) OVER trip AS lon0, lag(radians(p.py)) OVER trip AS lat0
    FROM fixes f JOIN best b USING (ping_id, point_wkt) JOIN p USING (ping_id, point_wkt) JOIN limits l USING (u, v, key)
    WINDOW trip AS (PARTITION BY f.vehicle_id, f.trip_id ORDER BY f.recorded_at, f.ping_id)
),
runs AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY vehicle_id, trip_id ORDER BY recorded_at, ping_id)::BIGINT AS seq,
           2 * 6371009 * asin(sqrt(sin((lat - lat0) / 2) ** 2 + cos(lat0) * cos(lat) * sin((lon - lon0) / 2) ** 2)) AS metres
    FROM steps
)
SELECT vehicle_id, trip_id, seq, any_value(u) AS u, any_value(v) AS v, any_value(key) AS key, any_value(highway) AS highway,
       any_value(posted_kmh) AS posted_kmh, count(*) AS fixes, min(recorded_at) AT TIME ZONE 'UTC' AS entered_at,
       CASE WHEN sum(micros) > 0 THEN sum(metres) / sum(micros) * 3.6e6 END AS speed_kmh
FROM runs GROUP BY vehicle_id, trip_id, seq"""

LATE_FIX_REPORT_SQL = f"""WITH fixes AS (
    SELECT provider, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, (epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS delay FROM gps_points
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
)
SELECT provider, day, count(*) AS fixes, count(*) FILTER (delay >= {LATE_SECONDS}) AS late_fixes,
       avg(delay) FILTER (delay >= {LATE_SECONDS}) AS mean_delay_s, max(delay) FILTER (delay >= {LATE_SECONDS}) AS max_delay_s
FROM fixes GROUP BY provider, day"""
