"""Speed profiles: one-dimensional k-means over estimated segment speeds.

The clustering is exact to a fixed point of Lloyd's algorithm and close to the
optimum:

1. The speeds are summed up in bins, at first between approximate quantiles.
   Bins that spread too far are split at their mean, and the summary is made
   again, until the spread inside bins is a negligible part of the clustering's
   cost. Extreme and rare speeds so get bins of their own.
2. The optimal split of those bins into ``k`` contiguous groups is found by
   dynamic programming over the bin summaries (one-dimensional k-means is
   solved exactly by contiguous splits of the sorted values).
3. Lloyd iterations then run over every row in Spark, each one a single
   grouped aggregate, until no row changes its cluster. Every row ends in the
   cluster of its nearest centroid (ties to the lower number) and every centroid
   is the mean of its rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.edges import speed_expression
from tarmac.session import cut_lineage
from tarmac.sources.tables import parsed_edges

# With bins that hold this part of the cost, the split found costs at most 1.05 times the least possible:
# leaving out a part s inside bins makes the cost at most 1 / (1 - 2 * sqrt(s)) times the least.
INSIDE_BINS = 5e-4


def _best_split(count: np.ndarray, mean: np.ndarray, inside: np.ndarray, k: int) -> tuple[list[float], float]:
    """Centroids and cost of the optimal split of weighted bins into ``k`` contiguous groups.

    ``inside`` is each bin's squared distance to its own ``mean``.
    """
    # Extended precision, so that one far speed does not blur the costs of all others.
    count, mean = count.astype(np.longdouble), mean.astype(np.longdouble)
    total, squares = count * mean, count * mean * mean
    n = len(count)
    c, s, q = (np.concatenate([np.zeros(1, np.longdouble), np.cumsum(x)]) for x in (count, total, squares))
    i = np.arange(n + 1)[:, None]
    j = np.arange(n + 1)[None, :]
    cnt = c[j] - c[i]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = (q[j] - q[i]) - np.where(cnt > 0, (s[j] - s[i]) ** 2 / cnt, 0.0)
    cost = np.where(j > i, np.maximum(cost, 0), np.inf)
    best = np.full((k + 1, n + 1), np.inf)
    arg = np.zeros((k + 1, n + 1), dtype=int)
    best[0, 0] = 0.0
    for g in range(1, k + 1):
        totals = best[g - 1][:, None] + cost
        arg[g] = np.argmin(totals, axis=0)
        best[g] = totals[arg[g], np.arange(n + 1)]
    cuts = [n]
    for g in range(k, 0, -1):
        cuts.append(arg[g, cuts[-1]])
    cuts = cuts[::-1]
    centres = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        w = c[b] - c[a]
        if w > 0:
            centres.append(float((s[b] - s[a]) / w))
    return centres, float(best[k, n]) + float(inside.sum())


def _first_centres(rows: DataFrame, k: int, bins: int) -> list[float]:
    """Centroids of a near-optimal split of all speeds; fewer than ``k`` only where there are fewer speeds."""
    borders = set(rows.approxQuantile("speed", [i / bins for i in range(1, bins)], 1e-3))
    while borders:
        splits = [-float("inf"), *sorted(borders), float("inf")]
        spread = F.when(F.min("speed") == F.max("speed"), 0.0).otherwise(F.var_pop("speed") * F.count("speed"))
        found = (
            Bucketizer(splits=splits, inputCol="speed", outputCol="bin")
            .transform(rows)
            .groupBy("bin")
            .agg(F.count("speed").alias("n"), F.avg("speed").alias("mean"), spread.alias("inside"), F.max("speed").alias("top"))
            .orderBy("bin")
            .toPandas()
        )
        inside = found["inside"].to_numpy()
        centres, cost = _best_split(found["n"].to_numpy(), found["mean"].to_numpy(), inside, min(k, len(found)))
        allowed = INSIDE_BINS * cost if len(found) >= k else 0.0
        if inside.sum() <= allowed:
            return centres
        wide = found[inside > allowed / len(found)]
        # A bin starts at its border, so the highest speed is one that surely parts a bin whose mean rounds to its end.
        more = set(wide["mean"]) | set(wide["top"]) if borders.issuperset(wide["mean"]) else set(wide["mean"])
        if borders.issuperset(more):
            return centres
        borders |= more
    return []


def _assign(rows: DataFrame, centres: list[float]) -> DataFrame:
    # Nearest centroid, ties to the lower number: compare in order, keep strict improvements.
    best_idx = F.lit(0)
    best_d = F.abs(F.col("speed") - F.lit(centres[0]))
    for idx, c in enumerate(centres[1:], start=1):
        d = F.abs(F.col("speed") - F.lit(c))
        better = d < best_d
        best_idx = F.when(better, F.lit(idx)).otherwise(best_idx)
        best_d = F.least(best_d, d)
    return rows.withColumn("cluster", best_idx)


def speed_profile_clustering(edges: DataFrame, k: int = 5, bins: int = 500) -> DataFrame:
    """Each usable edge row with its speed, its cluster (0..k-1 by ascending centroid) and centroid."""
    rows = parsed_edges(edges).filter(F.col("length").isNotNull() & F.col("weight_time").isNotNull())
    rows = rows.select("u", "v", "key", speed_expression().alias("speed")).filter(F.col("speed").isNotNull())
    return cluster_speeds(rows, k, bins)


def cluster_speeds(rows: DataFrame, k: int = 5, bins: int = 500) -> DataFrame:
    """``rows`` with the ``cluster`` and ``centroid`` of their ``speed``, which is never NULL."""
    # Every round reads the speeds again, so they are stored once in the shared checkpoint folder.
    rows = cut_lineage(rows)
    centres, sizes = _first_centres(rows, k, bins), None
    if not centres:
        return rows.select("*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("centroid"))
    while True:
        found = _assign(rows, centres).groupBy("cluster").agg(F.avg("speed").alias("m"), F.count("speed").alias("n")).orderBy("cluster").collect()
        centres = [r["m"] for r in found]
        # Clusters are ranges of speed, so equal sizes mean equal clusters.
        if sizes == [r["n"] for r in found]:
            break
        sizes = [r["n"] for r in found]
    lookup = F.array(*[F.lit(c) for c in centres])
    return _assign(rows, centres).select(
        *rows.columns, F.col("cluster").cast("int"), F.element_at(lookup, F.col("cluster") + 1).alias("centroid")
    )
