"""Writing, layout and data-quality jobs: round trips, rejected rows, layout bounds, observed profiles."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from support import table_dir
from tarmac.functions import wkt as W
from tarmac.plans import jobs
from tarmac.sources import loaders as LD
from tarmac.sources.tables import ROAD_NODES, read_table


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="out-"), f"{name}-{uuid.uuid4().hex}")


def test_write_csv_job_reads_back_every_row(spark):
    data = table_dir("odd")
    got = jobs.write_csv(spark, data, out_dir=_fresh("edges"))
    assert got.count() == read_table(spark, data, "road_edges").count()
    assert got.columns == read_table(spark, data, "road_edges").columns


def test_validation_reports_reasons_and_writes_nothing_without_valid_rows(spark):
    # Made-up node rows whose geometry is never usable.
    rows = [(i, 0.0, 0.0, "1", None, None, None, g) for i, g in enumerate([None, "junk", "POINT EMPTY", "LINESTRING (0 0)"])]
    bad = spark.createDataFrame(rows, ROAD_NODES)
    result = LD.validate_wkt(bad)
    assert result.valid.count() == 0
    assert sorted(r.reason for r in result.rejected.collect()) == ["null", "unparsable", "unparsable", "unsupported"]
    data = table_dir("odd")
    out = _fresh("valid_nodes")
    valid = jobs.validate_wkt_geometry(spark, data, out_dir=out)
    assert valid.count() == spark.read.csv(out, header=True, multiLine=True, escape='"').count()
    assert os.path.isdir(out + "_rejected")


def test_cluster_by_location_keeps_rows_and_bounds_files(spark):
    data = table_dir("sf0.01")
    out = _fresh("layout")
    laid = jobs.cluster_by_location(spark, data, out_dir=out)
    edges = read_table(spark, data, "road_edges")
    cols = edges.columns
    assert laid.select(*cols).exceptAll(edges).count() == 0
    assert edges.exceptAll(laid.select(*cols)).count() == 0
    spans = []
    for name in sorted(f for f in os.listdir(out) if f.endswith(".parquet")):
        meta = pq.ParquetFile(os.path.join(out, name)).metadata
        if meta.num_rows == 0:
            continue
        idx = meta.schema.names.index("cell_x")
        stats = [meta.row_group(i).column(idx).statistics for i in range(meta.num_row_groups)]
        spans.append((min(s.min for s in stats if s.has_min_max), max(s.max for s in stats if s.has_min_max)))
    assert len(spans) > 1
    # Files hold consecutive ranges of start cells: a file's range overlaps the next one's at most at one cell.
    for (lo1, hi1), (lo2, hi2) in zip(sorted(spans), sorted(spans)[1:]):
        assert hi1 <= lo2


def test_prepare_csv_compatible_round_trips_points(spark):
    df = jobs.prepare_csv_compatible(spark, table_dir("odd"))
    assert "geom" not in df.columns and df.columns[-1] == "wkt"
    back = df.select("x", "y", W.point_struct("wkt").alias("p"))
    assert back.filter((F.col("p.x") != F.col("x")) | (F.col("p.y") != F.col("y")) | F.col("p").isNull()).count() == 0


def test_load_profiles_are_observed(spark):
    nodes = read_table(spark, table_dir("odd"), "road_nodes")
    obs = Observation("nodes_profile")
    rows = LD.load_nodes(nodes, obs)
    n = rows.count()
    profile = obs.get
    assert profile["count"] == n
    assert profile["min_x"] == rows.agg(F.min("geom.xmin")).first()[0]
    edges = read_table(spark, table_dir("odd"), "road_edges")
    obs_e = Observation("edges_profile")
    loaded = LD.load_edges(edges, obs_e)
    total = loaded.count()
    assert obs_e.get["rows"] == total == edges.count()
    assert obs_e.get["usable"] == loaded.filter("geometry_valid").count()


def test_daily_vehicle_estimates_are_close(spark):
    from tarmac.operators import zones as Z
    from tarmac.sources.tables import gps_probes

    data = table_dir("sf0.1")
    got = jobs.zone_daily_fix_counts(spark, data)
    probes = gps_probes(read_table(spark, data, "gps_points"))
    covered = Z.points_covered_by_zones(probes, read_table(spark, data, "zones"))
    from tarmac.functions.frames import utc_day

    exact = covered.groupBy("zone_id", utc_day(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("fixes_exact"), F.countDistinct("vehicle_id").alias("vehicles")
    )
    joined = got.join(exact, ["zone_id", "day"]).collect()
    assert len(joined) == got.count() == exact.count()
    assert all(r.fixes == r.fixes_exact and r.approx_vehicles <= r.fixes for r in joined)
    close = sum(abs(r.approx_vehicles - r.vehicles) <= 0.05 * r.vehicles for r in joined)
    assert close >= 0.95 * len(joined)
