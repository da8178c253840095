"""Vehicle sessions from a stream that stops, restarts and repeats a batch, against pandas over the whole table."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from support import table_dir
from tarmac.streaming import gps, sessions


def expected(table) -> list[tuple]:
    rows = table.to_pandas()
    times = {c: rows[c].dt.tz_localize(None) if rows[c].dt.tz is not None else rows[c] for c in ("recorded_at", "received_at")}
    rows = rows.assign(**times)
    rows = rows[rows.received_at - rows.recorded_at <= pd.Timedelta(hours=24)]
    fixes = rows[["vehicle_id", "ping_id", "recorded_at"]].drop_duplicates().sort_values(["vehicle_id", "recorded_at"])
    new = (fixes.vehicle_id != fixes.vehicle_id.shift()) | (fixes.recorded_at.diff() > pd.Timedelta(minutes=30))
    found = fixes.groupby(new.cumsum()).agg({"vehicle_id": "first", "recorded_at": ["min", "max", "count"]})
    return sorted(found.itertuples(index=False, name=None))


def test_sessions_survive_a_restart(spark, scratch_dir):
    source, table, checkpoint = (os.path.join(scratch_dir, f"sessions-{name}") for name in ("in", "table", "checkpoint"))
    os.makedirs(source)
    whole = pq.read_table(f"{table_dir('odd')}/gps_points.parquet").sort_by("received_at")
    third = len(whole) // 3 + 1
    for part in range(3):
        path = f"{source}/{part}.parquet"
        pq.write_table(whole.slice(part * third, third), path)
        os.utime(path, (1_000_000 + part, 1_000_000 + part))
        if part != 1:
            sessions.follow_vehicles(spark, source, table, checkpoint)
    # A run that broke off leaves files, but is not listed.
    half = spark.createDataFrame([(1, None, None, 1)], "vehicle_id long, started_at timestamp, ended_at timestamp, fixes long")
    half.write.parquet(f"{table}/batch_id=0/run=0")
    found = sessions.read_sessions(spark, table).toPandas()
    assert sorted(found.itertuples(index=False, name=None)) == expected(whole)
    remembered = gps.read_batches(spark, f"{table}_recent", last_only=True).count()
    assert remembered < len(whole) / 5
    assert gps.read_batches(spark, table).count() > 0


def write_days(source: str, days: list[int]) -> None:
    """One made-up vehicle that reports every 20 minutes, a file per day, to be taken in the order given."""
    os.makedirs(source, exist_ok=True)
    begun = datetime(2026, 3, 2)
    for at, day in enumerate(days):
        times = pa.array([begun + timedelta(days=day, minutes=20 * i) for i in range(72)], pa.timestamp("us", "UTC"))
        ids = pa.array([day * 72 + i for i in range(72)], pa.int64())
        rows = {"ping_id": ids, "vehicle_id": pa.array([1] * 72, pa.int64()), "recorded_at": times, "received_at": times, "point_wkt": ["POINT (1 1)"] * 72}
        pq.write_table(pa.table(rows), f"{source}/{day}.parquet")
        os.utime(f"{source}/{day}.parquet", (1_000_000 + at, 1_000_000 + at))


def test_small_files_share_a_batch(spark, scratch_dir):
    source, table, checkpoint = (os.path.join(scratch_dir, f"small-{name}") for name in ("in", "table", "checkpoint"))
    write_days(source, [0, 1, 2, 3, 4])
    gps.ingest_points(spark, source, table, table + "_bad", checkpoint)
    assert spark.read.parquet(f"{table}_runs").count() == 1
    assert gps.read_table(spark, table, ["ping_id"]).count() == 5 * 72


def test_files_out_of_order_do_not_split_a_drive(spark, scratch_dir):
    source, table, checkpoint = (os.path.join(scratch_dir, f"order-{name}") for name in ("in", "table", "checkpoint"))
    for day in (0, 3, 1, 2):
        write_days(source, [day])
        os.utime(f"{source}/{day}.parquet")
        sessions.follow_vehicles(spark, source, table, checkpoint)
    found = [tuple(r) for r in sessions.read_sessions(spark, table).collect()]
    assert [(v, end - start, n) for v, start, end, n in found] == [(1, timedelta(days=4, minutes=-20), 4 * 72)]
