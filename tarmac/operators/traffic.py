"""Traffic reports built on matched GPS fixes, road rows and zones, and the edge table that routing reads.

A fix may arrive more than once, and its earliest-received copy counts; road
rows that agree in ``u, v, key`` are copies of one segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import geometry as G
from tarmac.functions import sql_fragments as _sql
from tarmac.functions import wkt as W
from tarmac.functions.frames import with_columns_once
from tarmac.operators import matching as M
from tarmac.operators import spatial_join as SJ
from tarmac.operators import zones as Z
from tarmac.operators.trips import great_circle_m, located_fixes
from tarmac.sources.tables import gps_probes, number, parsed_edges

SEGMENT = ["u", "v", "key"]


def build_routing_edges(edges: DataFrame) -> DataFrame:
    """One row per segment with ``length_m``, ``speed_kmh``, ``speed_source`` and ``travel_time`` in seconds.

    A missing length is measured along the line. A missing or unreadable speed
    limit becomes the mean limit of the segment's road class, or else of the whole
    network; ``speed_source`` says which. A travel time from the map export is kept
    unless it is negative. What cannot be derived stays NULL.
    """
    limit = number(F.col("maxspeed"))
    rows = edges.dropDuplicates(SEGMENT).select(
        *SEGMENT, "highway", "length", "weight_time", F.when((limit > 0) & (limit < float("inf")), limit).alias("posted"), "geometry"
    )
    rows = with_columns_once(rows, {"verts": F.when(F.col("length").isNull(), W.line_vertices("geometry"))})
    steps = F.size("verts") - 1
    metres = F.zip_with(F.slice("verts", 1, steps), F.slice("verts", 2, steps), lambda a, b: great_circle_m(a["x"], a["y"], b["x"], b["y"]))
    measured = F.when(F.col("verts").isNotNull(), F.aggregate(metres, F.lit(0.0), lambda total, m: total + m))
    classes = rows.groupBy(F.col("highway").alias("class")).agg(F.avg("posted").alias("class_mean"))
    network = rows.agg(F.avg("posted").alias("network_mean"))
    known = rows.join(classes, F.col("highway").eqNullSafe(F.col("class")), "left").crossJoin(network)
    speeds = {"posted": "posted", "class": "class_mean", "network": "network_mean"}
    filled = known.select(
        *SEGMENT,
        F.coalesce("length", measured).alias("length_m"),
        F.coalesce(*speeds.values()).alias("speed_kmh"),
        F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(name)) for name, c in speeds.items())).alias("speed_source"),
        "weight_time",
    )
    driven = F.coalesce(F.when(F.col("weight_time") >= 0, F.col("weight_time")), 3.6 * F.col("length_m") / F.col("speed_kmh"))
    return filled.withColumn("travel_time", driven).drop("weight_time")


def road_congestion_by_hour(points: DataFrame, edges: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Per segment and UTC hour of day: reported speeds against the speed that length and travel time imply.

    Fixes without a speed, a usable point or a road within ``tolerance`` degrees
    are left out. Both directions of a street lie on one line, so the lower
    ``u, v, key`` stands for both. The median is exact; it holds a counter per
    distinct speed of a group, not the group's fixes.
    """
    fixes = gps_probes(points.filter("speed_kmh IS NOT NULL"), ["ping_id"], ["speed_kmh"])
    lines = parsed_edges(edges).select(*SEGMENT, "length", "weight_time", "segs", "xmin", "ymin", "xmax", "ymax")
    hour = F.pmod(F.floor(F.unix_seconds("recorded_at") / 3600), F.lit(24)).cast("int")
    expected = F.try_divide(3.6 * F.first("length"), F.first("weight_time") + F.lit(0.000001))
    per_hour = M.match_probes_to_lines(fixes, lines, tolerance).groupBy(*SEGMENT, hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.median("speed_kmh").alias("median_kmh"),
        expected.alias("expected_kmh"),
    )
    return per_hour.withColumn("speed_ratio", F.try_divide("median_kmh", "expected_kmh"))


def bottleneck_roads_by_zone(edges: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` segments with the highest bottleneck score among those that share a point with a zone.

    The score is ``length * weight_time / (width + 0.1)``; segments that lack one
    of the three have none. Each task ranks its own segments first, so a zone that
    holds most of the network sends on no more than ``top_n`` from each.
    """
    width = number(F.col("width"))
    scored = edges.dropDuplicates(SEGMENT).withColumn("bottleneck_score", F.try_divide(F.col("length") * F.col("weight_time"), width + F.lit(0.1)))
    lines = parsed_edges(scored.filter("bottleneck_score IS NOT NULL"))
    near = SJ.lines_zones_candidates(
        lines.select(*SEGMENT, "highway", "name", "bottleneck_score", "verts", "segs", "xmin", "ymin", "xmax", "ymax"), Z.zone_side(zones)
    )
    worst_first = Window.partitionBy("zone_id").orderBy(F.desc("bottleneck_score"), *SEGMENT)
    found = near.filter(G.line_intersects_polygon("verts", "segs", "z_rsegs")).select("zone_id", *SEGMENT, "highway", "name", "bottleneck_score")
    ranked = found.withColumn("rank", F.row_number().over(worst_first)).filter(F.col("rank") <= top_n)
    return ranked.select("zone_id", "rank", *SEGMENT, "highway", "name", "bottleneck_score")


def zone_trip_flows(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips from each zone to each zone, their vehicles and mean duration in minutes.

    A trip runs from its first fix to its last. Where zones overlap it counts in
    every pair that fits; a trip that starts or ends outside all zones counts in none.
    """
    place = F.struct("px", "py", "recorded_at")
    order = F.struct("recorded_at", "ping_id")
    trips = (
        located_fixes(points.filter("trip_id IS NOT NULL"))
        .groupBy("vehicle_id", "trip_id")
        .agg(F.min_by(place, order).alias("start"), F.max_by(place, order).alias("end"))
        .withColumn("minutes", (F.unix_micros("end.recorded_at") - F.unix_micros("start.recorded_at")) / 6e7)
    )
    ends = F.explode(F.array(*(F.struct(F.lit(e == "start").alias("is_start"), F.col(f"{e}.px"), F.col(f"{e}.py")) for e in ("start", "end"))))
    covered = Z.points_covered_by_zones(trips.select("vehicle_id", "trip_id", "minutes", ends.alias("e")).select("vehicle_id", "trip_id", "minutes", "e.*"), zones)
    both = covered.groupBy("vehicle_id", "trip_id").agg(
        F.first("minutes").alias("minutes"),
        F.collect_list(F.when(F.col("is_start"), F.col("zone_id"))).alias("origins"),
        F.collect_list(F.when(~F.col("is_start"), F.col("zone_id"))).alias("goals"),
    )
    pairs = both.withColumn("from_zone", F.explode("origins")).withColumn("to_zone", F.explode("goals"))
    return pairs.groupBy("from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("vehicle_id").alias("vehicles"), F.avg("minutes").alias("mean_minutes")
    )


# Reference SQL (DuckDB, tables as views under their own names).
_STEP = """2 * 6371009 * asin(sqrt(sin(radians(pts[i + 1].y - pts[i].y) / 2) ** 2
        + cos(radians(pts[i].y)) * cos(radians(pts[i + 1].y)) * sin(radians(pts[i + 1].x - pts[i].x) / 2) ** 2))"""

BUILD_ROUTING_EDGES_SQL = f"""WITH e AS (
    SELECT *, TRY_CAST(trim(maxspeed) AS DOUBLE) AS read FROM road_edges
    QUALIFY row_number() OVER (PARTITION BY u, v, key) = 1
),
p AS (SELECT *, CASE WHEN read > 0 AND isfinite(read) THEN read END AS posted FROM e),
lines AS (SELECT u, v, key, {_sql.line_points(_sql.trim('geometry'))} AS pts FROM e WHERE {_sql.line_ok(_sql.trim('geometry'))}),
steps AS (SELECT u, v, key, pts, unnest(range(1, len(pts))) AS i FROM lines),
lengths AS (SELECT u, v, key, sum({_STEP}) AS metres FROM steps GROUP BY u, v, key),
filled AS (
    SELECT p.u, p.v, p.key, coalesce(length, metres) AS length_m, posted, weight_time,
           avg(posted) OVER (PARTITION BY highway) AS class_mean, avg(posted) OVER () AS network_mean
    FROM p LEFT JOIN lengths USING (u, v, key)
)
SELECT u, v, key, length_m, coalesce(posted, class_mean, network_mean) AS speed_kmh,
       CASE WHEN posted IS NOT NULL THEN 'posted' WHEN class_mean IS NOT NULL THEN 'class' WHEN network_mean IS NOT NULL THEN 'network' END AS speed_source,
       CASE WHEN weight_time >= 0 THEN weight_time ELSE 3.6 * length_m / coalesce(posted, class_mean, network_mean) END AS travel_time
FROM filled"""

ROAD_CONGESTION_BY_HOUR_SQL = f"""WITH {M.ROAD_MATCH_CTE},
fixes AS (
    SELECT ping_id, vehicle_id, recorded_at, speed_kmh, {_sql.trim('point_wkt')} AS point_wkt FROM gps_points
    WHERE speed_kmh IS NOT NULL AND {_sql.point_ok(_sql.trim('point_wkt'))}
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
),
expected AS (SELECT u, v, key, any_value(3.6 * length / (weight_time + 0.000001)) AS expected_kmh FROM road_edges GROUP BY u, v, key),
hours AS (
    SELECT u, v, key, (epoch_us(recorded_at) // 3600000000 % 24)::INT AS hour, count(*) AS fixes,
           count(DISTINCT vehicle_id) AS vehicles, median(speed_kmh) AS median_kmh
    FROM fixes JOIN best USING (ping_id, point_wkt) GROUP BY ALL
)
SELECT h.*, expected_kmh, median_kmh / nullif(expected_kmh, 0) AS speed_ratio FROM hours h JOIN expected USING (u, v, key)"""

BOTTLENECK_ROADS_BY_ZONE_SQL = f"""{Z.LINES_MEETING_ZONES},
scored AS (
    SELECT DISTINCT h.zone_id, e.u, e.v, e.key, e.highway, e.name,
           e.length * e.weight_time / (TRY_CAST(trim(e.width) AS DOUBLE) + 0.1) AS bottleneck_score
    FROM hits h JOIN edges_rn e USING (erow)
)
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY bottleneck_score DESC, u, v, key)::INT AS rank,
       u, v, key, highway, name, bottleneck_score
FROM scored WHERE bottleneck_score IS NOT NULL QUALIFY rank <= 10"""

ZONE_TRIP_FLOWS_SQL = f"""WITH {_sql.zones_cte()},
fixes AS (
    SELECT ping_id, vehicle_id, trip_id, recorded_at, {_sql.trim('point_wkt')} AS t FROM gps_points
    WHERE trip_id IS NOT NULL AND {_sql.point_ok(_sql.trim('point_wkt'))}
    QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY received_at) = 1
),
located AS (SELECT *, {_sql.point_x('t')} AS px, {_sql.point_y('t')} AS py FROM fixes),
{_sql.covered_points_cte('located', 'ping_id')},
trips AS (
    SELECT vehicle_id, trip_id, arg_min(ping_id, (recorded_at, ping_id)) AS first_id, arg_max(ping_id, (recorded_at, ping_id)) AS last_id,
           (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 6e7 AS minutes
    FROM fixes GROUP BY vehicle_id, trip_id
)
SELECT a.zone_id AS from_zone, b.zone_id AS to_zone, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles, avg(minutes) AS mean_minutes
FROM trips JOIN covered a ON a.ping_id = first_id JOIN covered b ON b.ping_id = last_id GROUP BY a.zone_id, b.zone_id"""
