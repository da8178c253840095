"""Runnable jobs: one function per analysis, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the road-network tables as Parquet
(``road_nodes``, ``road_edges``, ``zones``, ``gps_points``, ``gps_traces``).
Every job reads the whole tables it needs with their declared schemas and
returns a DataFrame. Zone, graph, clustering and streaming jobs run Spark jobs
when called; the others are lazy. Jobs that write files put them in a fresh folder under the session's warehouse directory
unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import session as S
from tarmac.operators import clustering as CL
from tarmac.operators import cube as CU
from tarmac.operators import edges as E
from tarmac.operators import graph as GR
from tarmac.operators import matching as M
from tarmac.operators import nodes as N
from tarmac.operators import overlap as OV
from tarmac.operators import proximity as X
from tarmac.operators import reachability as RE
from tarmac.operators import routes as RT
from tarmac.operators import sightings as SG
from tarmac.operators import summary as SM
from tarmac.operators import topology as T
from tarmac.operators import traffic as TF
from tarmac.operators import trips as TR
from tarmac.operators import zones as Z
from tarmac.sources import csv as C
from tarmac.sources import layout as L
from tarmac.sources import loaders as LD
from tarmac.sources.tables import parsed_traces, read_table, table_path
from tarmac.streaming import gps, sessions


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_nodes")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_edges")


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_points")


def _traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_traces")


# Loading, validation and output ------------------------------------------------


def load_nodes(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Typed node rows with a usable point; ``observation`` receives the kept count and extent."""
    return LD.load_nodes(_nodes(spark, data_dir), observation).drop("geom")


def load_edges(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Every typed edge row with its usability flag; ``observation`` receives the counts and extent."""
    return LD.load_edges(_edges(spark, data_dir), observation).drop("geom")


def parse_zone_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return LD.parse_zone_geometry(_zones(spark, data_dir))


def summarize_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.summarize_geometry(_nodes(spark, data_dir), _edges(spark, data_dir))


def wkt_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["road_nodes", "road_edges", "zones", "gps_points", "gps_traces"]
    return LD.wkt_reason_counts({n: read_table(spark, data_dir, n) for n in names})


def _validate_and_write(spark: SparkSession, table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    result = LD.validate_wkt(table)
    target = out_dir or S.output_dir(spark, name)
    C.write_csv(result.rejected, target + "_rejected")
    if not result.valid.isEmpty():
        C.write_csv(result.valid, target)
    return result.valid


def validate_wkt_geometry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Node rows whose WKT parses, written as a clean CSV; rejects written with reasons."""
    return _validate_and_write(spark, _nodes(spark, data_dir), "valid_nodes", out_dir)


def validate_edge_wkt(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edge rows whose WKT parses, written as a clean CSV; rejects written with reasons."""
    return _validate_and_write(spark, _edges(spark, data_dir), "valid_edges", out_dir)


def write_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the edge table as CSV and return what reads back from the folder."""
    target = out_dir or S.output_dir(spark, "edges_csv")
    C.write_csv(_edges(spark, data_dir), target, single_file=single_file)
    return C.read_csv(spark, target)


def prepare_csv_compatible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded nodes with their parsed geometry turned back into WKT text."""
    return C.prepare_csv_compatible(LD.load_nodes(_nodes(spark, data_dir)))


def export_dead_ends(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dead-end node rows, written as one CSV file with a header."""
    rows = N.compute_dead_end_nodes(_nodes(spark, data_dir))
    target = out_dir or S.output_dir(spark, "dead_ends")
    C.write_csv(rows, target, single_file=True)
    return rows


def cluster_by_location(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The edge table rewritten clustered by start cell; returns the written table."""
    target = out_dir or S.output_dir(spark, "edges_by_cell")
    return L.cluster_by_location(spark, _edges(spark, data_dir), target)


# Edge analytics -----------------------------------------------------------------


def summarize_roads_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summarize_roads_by_type(_edges(spark, data_dir))


def summarize_road_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summarize_road_types(_edges(spark, data_dir))


def compute_grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compute_grid_coverage(_edges(spark, data_dir))


def compute_density_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compute_density_heatmap(_edges(spark, data_dir))


def clip_edges_to_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clip_edges_to_bbox(_edges(spark, data_dir))


def find_short_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.find_short_segments(_edges(spark, data_dir))


def estimate_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.estimate_connected_components(_edges(spark, data_dir))


def summarize_bridges_tunnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.summarize_bridges_tunnels(_edges(spark, data_dir))


def top_longest_named_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.top_longest_named_roads(_edges(spark, data_dir))


def compute_bottleneck_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compute_bottleneck_score(_edges(spark, data_dir))


def compute_speed_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.compute_speed_estimation(_edges(spark, data_dir))


def average_speed_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_speed_by_road_type(_edges(spark, data_dir))


def average_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_travel_time(_edges(spark, data_dir))


def fastest_road_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fastest_road_segments(_edges(spark, data_dir))


def detect_subnetworks_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.detect_subnetworks_by_attribute(_edges(spark, data_dir))


# Node analytics and summaries -----------------------------------------------------


def compute_accessibility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.compute_accessibility_score(_nodes(spark, data_dir))


def compute_intersection_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.compute_intersection_score(_nodes(spark, data_dir))


def compute_dead_end_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.compute_dead_end_nodes(_nodes(spark, data_dir))


def find_nearest_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.find_nearest_node(_nodes(spark, data_dir))


def detect_major_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.detect_major_intersections(_nodes(spark, data_dir))


def compute_intersection_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.compute_intersection_density(_nodes(spark, data_dir))


def estimate_urban_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.estimate_urban_radius(_nodes(spark, data_dir))


def intersection_distribution_by_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.intersection_distribution_by_radius(_nodes(spark, data_dir))


def range_query_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.range_query_polygon(_nodes(spark, data_dir))


def buffer_and_filter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.buffer_and_filter_points(_nodes(spark, data_dir))


def count_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.count_intersections(_nodes(spark, data_dir))


def high_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.high_degree_nodes(_nodes(spark, data_dir))


def calculate_edge_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return SM.calculate_edge_density(_edges(spark, data_dir), _nodes(spark, data_dir))


# Proximity and topology ----------------------------------------------------------


def find_edges_near_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.find_edges_near_nodes(_edges(spark, data_dir), _nodes(spark, data_dir))


def anchor_edges_to_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.anchor_edges_to_nodes(_edges(spark, data_dir), _nodes(spark, data_dir))


def estimate_node_road_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.estimate_node_road_centrality(_edges(spark, data_dir), _nodes(spark, data_dir))


def local_average_speed_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.local_average_speed_per_node(_edges(spark, data_dir), _nodes(spark, data_dir))


def classify_intersection_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.classify_intersection_types(_nodes(spark, data_dir), _edges(spark, data_dir))


def assign_traffic_proxy_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.assign_traffic_proxy_to_edges(_edges(spark, data_dir), _nodes(spark, data_dir))


def compute_road_class_accessibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.compute_road_class_accessibility(_nodes(spark, data_dir), _edges(spark, data_dir))


def estimate_node_to_node_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.estimate_node_to_node_travel(_edges(spark, data_dir), _nodes(spark, data_dir))


def detect_entry_exit_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.detect_entry_exit_nodes(_nodes(spark, data_dir), _edges(spark, data_dir))


def compute_road_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.compute_road_intersections(_edges(spark, data_dir))


def check_directional_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.check_directional_conflicts(_edges(spark, data_dir))


def estimate_betweenness_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.estimate_betweenness_proxy(_nodes(spark, data_dir), _edges(spark, data_dir))


def classify_junction_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.classify_junction_shapes(_nodes(spark, data_dir), _edges(spark, data_dir))


def detect_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.detect_cycles(_edges(spark, data_dir))


# Matching ---------------------------------------------------------------------------


def find_road_from_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.find_road_from_point(_points(spark, data_dir), _edges(spark, data_dir))


def find_nearest_intersection(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.find_nearest_intersection(_points(spark, data_dir), _nodes(spark, data_dir))


def match_line_to_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.match_line_to_road(_traces(spark, data_dir), _edges(spark, data_dir))


def find_connected_intersection_from_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.find_connected_intersection_from_line(_traces(spark, data_dir), _nodes(spark, data_dir))


def road_usage_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.road_usage_from_points(_points(spark, data_dir), _edges(spark, data_dir))


def trip_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GPS trip, the roads driven in order with their speeds and posted limits."""
    return TR.trip_speed_profile(_points(spark, data_dir), _edges(spark, data_dir))


def late_fix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider and day, how many GPS fixes came late and by how much."""
    return TR.late_fix_report(_points(spark, data_dir))


def match_trips_to_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fix of a GPS trip, the road and direction driven, chosen so that the whole trip hangs together."""
    return RT.match_trips_to_routes(_points(spark, data_dir), _edges(spark, data_dir))


def last_fix_before_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GPS trace, where and when its vehicle was last seen before."""
    return SG.last_fix_before_trace(_traces(spark, data_dir), _points(spark, data_dir))


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips of different vehicles that were at one place at about one time."""
    return SG.vehicle_encounters(_points(spark, data_dir))


def fix_cube(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Fixes and vehicles by day, map cell and provider in every combination.

    The totals per day are added to ``table``. Give the same one again with the fixes of a new day to go on from there.
    """
    table = table or S.output_dir(spark, "fix_totals")
    CU.add_days(_points(spark, data_dir), table)
    return CU.fix_cube(spark, table)


# Zones ------------------------------------------------------------------------------


def point_in_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.point_in_polygon_join(_nodes(spark, data_dir), _zones(spark, data_dir))


def line_intersects_polygon_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.line_intersects_polygon_join(_edges(spark, data_dir), _zones(spark, data_dir))


def polygon_overlaps_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.polygon_overlaps_join(_zones(spark, data_dir))


def point_distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.point_distance_join(_nodes(spark, data_dir), _zones(spark, data_dir))


def linestring_touches_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.linestring_touches_polygon(_edges(spark, data_dir), _zones(spark, data_dir))


def point_crosses_linestring(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.point_crosses_linestring(_nodes(spark, data_dir), _edges(spark, data_dir))


def filter_points_within_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.filter_points_within_polygon(_nodes(spark, data_dir), _zones(spark, data_dir))


def lines_touching_zone_boundary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.lines_touching_zone_boundary(_edges(spark, data_dir), _zones(spark, data_dir))


def true_polygon_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.true_polygon_overlaps(_zones(spark, data_dir))


def zone_road_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_road_length_by_class(_edges(spark, data_dir), _zones(spark, data_dir))


def zone_road_length_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road length inside each zone per class, with lines cut at zone borders."""
    return Z.zone_road_length_clipped(_edges(spark, data_dir), _zones(spark, data_dir))


def trace_zone_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS traces with the zones at or near them, answered by the SQL geometry functions."""
    return Z.trace_zone_relations(_traces(spark, data_dir), _zones(spark, data_dir))


def zone_overlap_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area that each two zones share, and its share of both."""
    return OV.zone_overlap_area(_zones(spark, data_dir))


def zone_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_node_profile(_nodes(spark, data_dir), _zones(spark, data_dir))


def zone_daily_fix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.zone_daily_fix_counts(_points(spark, data_dir), _zones(spark, data_dir))


# Network graph ---------------------------------------------------------------------------


def connected_road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.connected_road_components(_edges(spark, data_dir))


def find_one_way_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junctions that one-way streets let drivers reach but not leave, or leave but not reach."""
    return RE.find_one_way_traps(_edges(spark, data_dir))


def shortest_travel_time_from_node(
    spark: SparkSession, data_dir: str, latitude: float = 39.0, longitude: float = 33.5
) -> DataFrame:
    """Least travel time from the node nearest a location to every node it reaches."""
    source = N.find_nearest_node(_nodes(spark, data_dir), latitude, longitude).select("node_id")
    return GR.shortest_travel_time_from_node(_edges(spark, data_dir), source)


def trace_route_travel_time(spark: SparkSession, data_dir: str, tolerance: float = 0.0005) -> DataFrame:
    """Per GPS trace: least network travel time between the nodes nearest its two ends."""
    traces = parsed_traces(_traces(spark, data_dir))
    nodes = _nodes(spark, data_dir)
    starts = M.nearest_node_to_points(
        traces.select("trace_id", F.col("sx").alias("qx"), F.col("sy").alias("qy")), nodes, ["trace_id"], tolerance
    ).select("trace_id", F.col("node_id").alias("from_node"))
    ends = M.nearest_node_to_points(
        traces.select("trace_id", F.col("ex").alias("qx"), F.col("ey").alias("qy")), nodes, ["trace_id"], tolerance
    ).select("trace_id", F.col("node_id").alias("to_node"))
    routes = starts.join(ends, "trace_id")
    timed = GR.route_travel_times(_edges(spark, data_dir), routes)
    return timed.select("trace_id", "from_node", "to_node", "travel_time")


def critical_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junctions whose removal splits their part of the road graph."""
    return GR.critical_nodes(_edges(spark, data_dir))


def critical_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads whose closure cuts a part of the network off."""
    return GR.critical_roads(_edges(spark, data_dir))


def approx_betweenness_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled betweenness of every node over least travel-time paths."""
    return GR.approx_betweenness_centrality(_edges(spark, data_dir))


def speed_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.speed_profile_clustering(_edges(spark, data_dir))


def clip_edges_cut_to_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.clip_edges_cut_to_bbox(_edges(spark, data_dir))


# Streams ----------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The table and checkpoint folders given by the caller, or new ones."""
    table = table or S.output_dir(spark, name)
    return table, checkpoint or os.path.join(S.checkpoint_dir(spark), "streams", os.path.basename(table))


def stream_ingest_points(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Clean GPS fixes once the stream has taken every row (bad rows go to a quarantine table).

    Give the same ``table`` and ``checkpoint`` again to go on where an earlier run stopped.
    """
    clean, checkpoint = _stream_paths(spark, "gps_clean", table, checkpoint)
    gps.ingest_points(spark, table_path(data_dir, "gps_points"), clean, clean + "_quarantine", checkpoint)
    return gps.read_table(spark, clean, gps.CLEAN_COLUMNS)


def stream_match_points_to_roads(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The table of fix-to-road matches once the stream has taken every row; restarts like ``stream_ingest_points``."""
    table, checkpoint = _stream_paths(spark, "gps_matches", table, checkpoint)
    gps.match_points_stream(spark, table_path(data_dir, "gps_points"), _edges(spark, data_dir), table, checkpoint)
    return gps.read_table(spark, table, [*gps.KEY, "vehicle_id", "recorded_at", "u", "v", "key", "dist"])


def stream_zone_fix_counts_hourly(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Fixes and distinct vehicles per zone and UTC hour once the stream has taken every row; restarts like ``stream_ingest_points``."""
    table, checkpoint = _stream_paths(spark, "zone_hour_contributions", table, checkpoint)
    gps.zone_hour_contributions_stream(spark, table_path(data_dir, "gps_points"), _zones(spark, data_dir), table, checkpoint)
    return gps.zone_hour_counts(gps.read_table(spark, table, [*gps.KEY, "zone_id", "vehicle_id", "window_start"]))


def stream_vehicle_sessions(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each vehicle's drives, with their start, end and fixes, once the stream has taken every row; restarts like ``stream_ingest_points``."""
    table, checkpoint = _stream_paths(spark, "vehicle_sessions", table, checkpoint)
    sessions.follow_vehicles(spark, table_path(data_dir, "gps_points"), table, checkpoint)
    return sessions.read_sessions(spark, table)


# Traffic reports --------------------------------------------------------------------------


def build_routing_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The edge table that routing needs, written as Parquet for later jobs; returns the written table."""
    target = out_dir or S.output_dir(spark, "routing_edges")
    rows = TF.build_routing_edges(_edges(spark, data_dir))
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def road_congestion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when traffic slows: reported against implied speed per segment and hour of day."""
    return TF.road_congestion_by_hour(_points(spark, data_dir), _edges(spark, data_dir))


def bottleneck_roads_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worst bottleneck roads of each zone."""
    return TF.bottleneck_roads_by_zone(_edges(spark, data_dir), _zones(spark, data_dir))


def zone_trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """GPS trips from each zone to each zone, and how long they take."""
    return TF.zone_trip_flows(_points(spark, data_dir), _zones(spark, data_dir))
