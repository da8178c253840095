"""Streaming jobs over GPS fixes: ingest, road matching and hourly zone counts.

Fixes are read with Structured Streaming (``readStream`` with the declared
schema), in arrival order. Each micro-batch is handled by ``foreachBatch`` with
ordinary DataFrame operations and written to a new folder
``batch_id=N/run=<id>`` of the target table; nothing already written is ever
deleted or overwritten:

* the stream's checkpoint records which batches are committed; a batch
  replayed after a stop or a lost executor writes a second run folder for the
  same batch, and readers keep exactly one complete run per batch (the least
  run id), so restarts neither lose nor double-count rows;
* a fix may arrive again, even hours later or from an older file taken later.
  Batches never look back: each stores its own copies with their arrival time,
  and readers keep the earliest-received copy of every fix. A batch so costs
  what it brings, however long the stream has run;
* within a batch, copies of one fix are reduced to the earliest-received one
  with a grouped ``min_by`` (partial aggregation, so a device repeating many
  fixes does not make a reducer hot).

Tables are Parquet folders partitioned by ``batch_id``; ``read_table`` gives
their rows. The zone counts are kept as per-fix contributions and summed on
read, so a late fix updates its hour as soon as its batch commits.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import wkt as W
from tarmac.functions.frames import utc_hour_start, with_columns_once
from tarmac.operators import matching as M
from tarmac.operators import spatial_join as SJ
from tarmac.operators import zones as Z
from tarmac.sources.tables import GPS_POINTS

KEY = ["ping_id", "point_wkt"]
ARRIVAL = ["received_at", "recorded_at", "vehicle_id", "trip_id"]
BATCH_BYTES = 256_000_000
CLEAN_COLUMNS = [
    "ping_id",
    "vehicle_id",
    "trip_id",
    "recorded_at",
    "received_at",
    "point_wkt",
    "x",
    "y",
    "speed_kmh",
    "heading_deg",
    "accuracy_m",
    "provider",
]


def _as_stream_path(path: str) -> str:
    """A folder streams as is; a single file is given as a one-file glob pattern.

    The file source watches folders or glob patterns, not plain file paths.
    """
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"[{name[0]}]{name[1:]}")
    return path


def read_fix_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """GPS fixes at ``path`` (a folder of files, or one file) as a stream, oldest files first.

    A micro-batch takes files up to ``batch_bytes``, or one larger file, so the number of
    batches follows the amount of data and not the number of files it came in.
    """
    path = _as_stream_path(path)
    return (
        spark.readStream.schema(GPS_POINTS)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
        .parquet(path)
    )


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Store what one micro-batch adds to ``table``.

    The files of a run appear one by one, so a run counts only once it is listed in the table's list of runs, which
    gets one small file after the data is complete.
    """
    run = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(os.path.join(table, f"batch_id={batch_id}", f"run={run}"))
    listed = df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("of_batch"), F.lit(run).alias("of_run"))
    listed.coalesce(1).write.mode("append").parquet(f"{table}_runs")


def read_batches(spark: SparkSession, table: str, last_only: bool = False) -> DataFrame:
    """All rows of ``table``, or those of its last batch: of each batch one complete run, the one with the least id."""
    runs = spark.read.parquet(f"{table}_runs").groupBy("of_batch").agg(F.min("of_run").alias("of_run"))
    if last_only:
        runs = runs.orderBy(F.desc("of_batch")).limit(1)
    rows = spark.read.parquet(table)
    same = (rows["batch_id"] == runs["of_batch"]) & (rows["run"].cast("string") == runs["of_run"])
    return rows.join(F.broadcast(runs), same, "left_semi").drop("batch_id", "run")


def _split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid fixes with x, y and trimmed text, invalid rows unchanged)."""
    parsed = with_columns_once(batch, {"_pt": W.point_struct("point_wkt"), "wkt_trim": W.trim_ws(F.col("point_wkt"))})
    invalid = parsed.filter(F.col("_pt").isNull()).select(*[f.name for f in GPS_POINTS.fields])
    valid = (
        parsed.filter(F.col("_pt").isNotNull())
        .withColumn("x", F.col("_pt.x"))
        .withColumn("y", F.col("_pt.y"))
        .withColumn("point_wkt", F.col("wkt_trim"))
        .drop("wkt_trim", "_pt")
    )
    return valid, invalid


def earliest_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the earliest-received copy."""
    rest = [c for c in rows.columns if c not in keys]
    first = F.min_by(F.struct(*rest), F.struct(*ARRIVAL))
    return rows.groupBy(*keys).agg(first.alias("f")).select(*keys, *[F.col(f"f.{c}").alias(c) for c in rest])


def _probes(batch: DataFrame) -> DataFrame:
    """The batch's distinct valid fixes with their place (px, py) and arrival."""
    valid, _ = _split_batch(batch)
    fixes = earliest_copies(valid.select(*CLEAN_COLUMNS), KEY)
    return fixes.select(*KEY, *ARRIVAL, F.col("x").alias("px"), F.col("y").alias("py"))


def run_stream(query_builder, checkpoint: str) -> StreamingQuery:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def ingest_points(
    spark: SparkSession,
    source: str,
    clean_table: str,
    quarantine_table: str,
    checkpoint: str,
) -> StreamingQuery:
    """Validate fixes as they arrive: quarantine bad rows, append clean rows.

    Runs until the source has no unprocessed files (``availableNow``); start it
    again with the same ``checkpoint`` to pick up new files where it stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = _split_batch(batch)
        write_batch(invalid, quarantine_table, batch_id)
        write_batch(earliest_copies(valid.select(*CLEAN_COLUMNS), KEY), clean_table, batch_id)

    return run_stream(read_fix_stream(spark, source).writeStream.foreachBatch(handle), checkpoint)


def match_points_stream(
    spark: SparkSession,
    source: str,
    edges: DataFrame,
    match_table: str,
    checkpoint: str,
    tolerance: float = 0.0005,
) -> StreamingQuery:
    """Match fixes to road rows as they arrive, keeping a table of matches.

    The road side is prepared once (parsed and stored in the shared checkpoint
    folder) and every micro-batch joins its new fixes against it.
    """
    from tarmac.session import cut_lineage

    lines = cut_lineage(M.road_lines(edges))

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = M.match_probes_to_lines(_probes(batch), lines, tolerance)
        write_batch(best.select(*KEY, *ARRIVAL, "u", "v", "key", "dist"), match_table, batch_id)

    return run_stream(read_fix_stream(spark, source).writeStream.foreachBatch(handle), checkpoint)


def zone_hour_contributions_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    contributions_table: str,
    checkpoint: str,
) -> StreamingQuery:
    """Record, as fixes arrive, each fix's (zone, UTC hour) contribution.

    A fix counts in the hour holding the ``recorded_at`` of its earliest
    received copy, however late it arrives; ``zone_hour_counts`` sums the table.
    """
    cells = SJ.zones_in_cells(Z.zone_side(zones))

    def handle(batch: DataFrame, batch_id: int) -> None:
        covered = Z.points_covered_by_zone_cells(_probes(batch), cells)
        rows = covered.select(*KEY, "zone_id", *ARRIVAL, utc_hour_start(F.col("recorded_at")).alias("window_start"))
        write_batch(rows, contributions_table, batch_id)

    return run_stream(read_fix_stream(spark, source).writeStream.foreachBatch(handle), checkpoint)


def read_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The rows of a table that a stream here has written: of every fix only the earliest-received copy."""
    rows = read_batches(spark, table)
    return earliest_copies(rows, [*KEY, "zone_id"] if "zone_id" in rows.columns else KEY).select(*columns)


def zone_hour_counts(contributions: DataFrame) -> DataFrame:
    """Per (zone, hour window): fixes and distinct vehicles, from recorded contributions."""
    return contributions.groupBy("zone_id", "window_start").agg(
        F.count(F.lit(1)).alias("fixes"), F.countDistinct("vehicle_id").alias("vehicles")
    )
