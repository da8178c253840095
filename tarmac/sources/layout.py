"""Write the edge table laid out by location.

Rows are range-partitioned on their start cell and sorted within each file,
so rows of one cell are stored together and every Parquet file and row group
carries tight min/max statistics on ``cell_x``/``cell_y``. Range and join
queries that filter on those columns then skip whole files and row groups.

All rows of a cell lie in one file, so a query of one place reads one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import sql_fragments as _sql
from tarmac.functions import wkt as W
from tarmac.functions.frames import with_columns_once
from tarmac.sources.tables import EDGE_COLUMNS


def with_start_cells(edges: DataFrame, cell_size: float = 0.01) -> DataFrame:
    """Add ``cell_x, cell_y`` = floor of the first vertex over ``cell_size``; NULL if unusable."""
    starts = with_columns_once(edges, {"_start": F.element_at(W.line_vertices("geometry"), 1)})
    start = F.col("_start")
    return starts.select(
        *EDGE_COLUMNS,
        F.floor(start["x"] / F.lit(cell_size)).cast("bigint").alias("cell_x"),
        F.floor(start["y"] / F.lit(cell_size)).cast("bigint").alias("cell_y"),
    )


def cluster_by_location(
    spark: SparkSession, edges: DataFrame, path: str, cell_size: float = 0.01, files: int | None = None
) -> DataFrame:
    """Write ``edges`` to the new folder ``path`` clustered by start cell and return the written table."""
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A cell lies in one file; only rows without a cell are spread, by their nodes.
    spare = F.when(F.col("cell_x").isNull(), F.xxhash64("u", "v", "key"))
    laid = (
        with_start_cells(edges, cell_size)
        .repartitionByRange(n, F.col("cell_x").asc_nulls_last(), F.col("cell_y").asc_nulls_last(), spare)
        .sortWithinPartitions(F.col("cell_x").asc_nulls_last(), F.col("cell_y").asc_nulls_last(), "u", "v", "key")
    )
    laid.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their own names): every edge row with the
# floor cells of its first vertex, NULL when its geometry is unusable.
CLUSTER_BY_LOCATION_SQL = f"""
SELECT *,
       CASE WHEN {_sql.line_ok(_sql.trim('geometry'))}
            THEN CAST(floor({_sql.line_points(_sql.trim('geometry'))}[1].x / 0.01) AS BIGINT) END AS cell_x,
       CASE WHEN {_sql.line_ok(_sql.trim('geometry'))}
            THEN CAST(floor({_sql.line_points(_sql.trim('geometry'))}[1].y / 0.01) AS BIGINT) END AS cell_y
FROM road_edges"""
