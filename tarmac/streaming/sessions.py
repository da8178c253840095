"""Split each vehicle's time into drives while its GPS fixes arrive.

A micro-batch joins its fixes with what can still change: fixes of the last day,
which may arrive again, and the open drives. Drives that no further fix can reach
are written to the table of finished ones and forgotten. What remains goes into
a new version of the open part, so a stop or a repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.streaming.gps import read_batches, read_fix_stream, run_stream, write_batch

SILENCE_S = 30 * 60
LATEST_S = 24 * 60 * 60
SPAN = ["vehicle_id", "started_at", "ended_at", "fixes"]
FIX = ["vehicle_id", "ping_id", "recorded_at"]


def _later(time: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + seconds * 1_000_000)


def _spans(fixes: DataFrame) -> DataFrame:
    """Fixes summed up per vehicle and half hour. No pause within one is long enough to end a drive."""
    slot = F.floor(F.unix_micros("recorded_at") / (SILENCE_S * 1_000_000)).alias("slot")
    times = [F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"), F.count(F.lit(1)).alias("fixes")]
    return fixes.groupBy("vehicle_id", slot).agg(*times).drop("slot")


def _numbered(spans: DataFrame) -> DataFrame:
    """Spans with the ``drive`` they belong to: a new one after every silence of more than half an hour."""
    vehicle = Window.partitionBy("vehicle_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(vehicle.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("started_at") > _later(before, SILENCE_S), F.lit(True))
    return spans.withColumn("new", new.cast("int")).withColumn("drive", F.sum("new").over(vehicle)).drop("new")


def _joined(numbered: DataFrame) -> DataFrame:
    return (
        numbered.groupBy("vehicle_id", "drive")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("fixes").alias("fixes"))
        .select(*SPAN)
    )


def follow_vehicles(spark: SparkSession, source: str, table: str, checkpoint: str) -> StreamingQuery:
    """Keep the drives of all vehicles in ``table`` and the tables beside it.

    ``source`` is read in order of arrival. Rows received more than a day after they were recorded go to ``<table>_late``
    unchanged. Start again with the same folders to go on after a stop.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        delay = F.unix_micros("received_at") - F.unix_micros("recorded_at")
        in_time = delay <= LATEST_S * 1_000_000
        write_batch(batch.filter(~in_time), f"{table}_late", batch_id)
        now = batch.agg(F.max(F.unix_micros("received_at")).alias("now")).first().now or 0
        fixes, spans = batch.filter(in_time).select(*FIX), None
        if batch_id:
            fixes = fixes.unionByName(read_batches(spark, f"{table}_recent", last_only=True))
            spans = read_batches(spark, f"{table}_open", last_only=True)
        fixes = fixes.distinct()
        # No row that counts can still arrive with an earlier time.
        settled = F.timestamp_micros(F.lit(now - LATEST_S * 1_000_000))
        recent = fixes.filter(F.col("recorded_at") >= settled)
        old = _spans(fixes.filter(F.col("recorded_at") < settled))
        old = old if spans is None else old.unionByName(spans)
        drives = _numbered(old.withColumn("old", F.lit(True)).unionByName(_spans(recent).withColumn("old", F.lit(False))))
        end = F.max("ended_at").over(Window.partitionBy("vehicle_id", "drive"))
        drives = drives.withColumn("finished", _later(end, SILENCE_S) < settled)
        write_batch(_joined(drives.filter("finished")), table, batch_id)
        write_batch(_joined(drives.filter("old AND NOT finished")), f"{table}_open", batch_id)
        write_batch(recent, f"{table}_recent", batch_id)

    return run_stream(read_fix_stream(spark, source).writeStream.foreachBatch(handle), checkpoint)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All drives so far: finished ones, and the open ones as far as they have come.

    Files that appear at the same moment may be taken out of order, so fixes can follow a finished drive. Both are one drive here.
    """
    open_ = read_batches(spark, f"{table}_open", last_only=True).unionByName(_spans(read_batches(spark, f"{table}_recent", last_only=True)))
    return _joined(_numbered(read_batches(spark, table).select(*SPAN).unionByName(open_)))
