"""Traffic totals by day, map cell and provider, kept so that new days are added without reading old fixes.

``add_days`` stores one row per day, cell and provider with a count and a sketch
of the vehicles. Sketches merge, so ``fix_cube`` gets the totals of every
combination from the stored rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.frames import utc_day
from tarmac.sources.tables import gps_probes

CELL = 0.01
# 2**12 registers: a standard error of 1.6 %.
SKETCH_BITS = 12
DIMENSIONS = ("day", "cell", "provider")


def day_totals(points: DataFrame, cell: float = CELL) -> DataFrame:
    """Per UTC day, map cell and provider: fixes and a sketch of their vehicles. Of copies of a fix the earliest-received counts."""
    located = gps_probes(points, ["ping_id", "recorded_at"], ["provider"])
    index = F.struct(*[F.expr(f"try_cast({p} / {cell}D AS int)").alias(f"cell_{c}") for p, c in (("px", "x"), ("py", "y"))])
    return (
        located.select(utc_day(F.col("recorded_at")).alias("day"), index.alias("cell"), "provider", "vehicle_id")
        .groupBy(*DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("fixes"), F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))
    )


def add_days(points: DataFrame, table: str) -> None:
    """Add the totals of ``points`` to ``table``. Each fix may be added once; a day may be added in parts."""
    day_totals(points).write.mode("append").parquet(table)


def fix_cube(spark: SparkSession, table: str) -> DataFrame:
    """Fixes and vehicles for every combination of day, cell and provider, from each alone to the grand total."""
    stored = spark.read.parquet(table)
    split = {d: (F.grouping(d) == 0) for d in DIMENSIONS}
    fixes = F.sum("fixes")
    vehicles = F.least(F.hll_sketch_estimate(F.hll_union_agg("vehicles")), fixes)
    cube = stored.cube(*DIMENSIONS).agg(*[s.alias(f"by_{d}") for d, s in split.items()], fixes.alias("total"), vehicles.alias("seen"))
    return cube.select(
        "by_day", "by_cell", "by_provider", "day", "cell.cell_x", "cell.cell_y", "provider", F.col("total").alias("fixes"), F.col("seen").alias("vehicles")
    )
