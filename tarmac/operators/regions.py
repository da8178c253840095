"""Least travel times from a few nodes to all others, by way of regions.

Following roads one by one takes as many rounds as the longest route has roads.
Here neighbouring nodes are grouped into regions of bounded size. Within a
region, all that matters to the rest of the network is how long it takes from
one of its border nodes to another, so its inside is replaced by arcs between
those. This is done again with regions of regions. What remains has few nodes
and short routes. Once the times at its nodes are known, they are carried back
into the regions. All regions are worked on side by side.

Where roads lie only decides which nodes share a region. Any grouping gives the
same times.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import wkt as W
from tarmac.functions.frames import with_columns_once
from tarmac.session import cut_lineage

#: Nodes per region, for regions of nodes, of what those leave, and so on. A region's table of times has the square of it.
SIZES = (256, 512, 1024)
_PLACE_BITS = 26


def node_places(edges: DataFrame) -> DataFrame:
    """(node, place): a number for where the node lies, similar for most nodes that are close (Z-order)."""
    lines = with_columns_once(edges.select("u", "v", "geometry"), {"verts": W.line_vertices("geometry")}).filter("verts IS NOT NULL")
    ends = F.array(F.struct(F.col("u").alias("node"), F.element_at("verts", 1).alias("at")), F.struct(F.col("v").alias("node"), F.element_at("verts", -1).alias("at")))
    at = lines.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.min("end.at").alias("at"))
    x, y = (f"CAST(floor(at.{c} * 1e5) AS BIGINT)" for c in "xy")
    bits = f"shiftleft(shiftright({x}, i) & 1L, 2 * i) | shiftleft(shiftright({y}, i) & 1L, 2 * i + 1)"
    return at.select("node", F.expr(f"aggregate(sequence(0, {_PLACE_BITS}), 0L, (z, i) -> z | {bits})").alias("place"))


def _regions(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` (node, place) with the ``region`` each belongs to: at most ``size`` nodes that follow one another by place."""
    parts = nodes.count() // (64 * size) + 1
    dealt = nodes.repartitionByRange(parts, "place", "node").withColumn("part", F.spark_partition_id())
    rank = F.row_number().over(Window.partitionBy("part").orderBy("place", "node")) - 1
    return cut_lineage(dealt.select("node", "place", (F.shiftleft(F.col("part").cast("long"), 32) + F.floor(rank / size)).alias("region")))


def _between_borders(arcs: pd.DataFrame) -> pd.DataFrame:
    """Arcs between the border nodes of one region that stand for all ways through its inside."""
    ends = pd.concat([arcs[["u", "u_border"]].set_axis(["node", "border"], axis=1), arcs[["v", "v_border"]].set_axis(["node", "border"], axis=1)])
    ends = ends.drop_duplicates("node").sort_values("border", ascending=False, kind="stable")
    names, borders = ends["node"].to_numpy(), int(ends["border"].sum())
    row = pd.Index(names)
    cost = np.full((len(names), len(names)), np.inf)
    cost[row.get_indexer(arcs["u"]), row.get_indexer(arcs["v"])] = arcs["w"]
    for k in range(len(names) - 1, borders - 1, -1):
        left = cost[:k, :k]
        np.minimum(left, cost[:k, k, None] + cost[None, k, :k], out=left)
    cost = cost[:borders, :borders]
    np.fill_diagonal(cost, np.inf)
    # An arc is spare if two shorter ones take no longer.
    spare = np.zeros(cost.shape, bool)
    for k in range(borders):
        there, on = cost[:, k, None], cost[None, k, :]
        spare |= (there + on <= cost) & (there < cost) & (on < cost)
    u, v = np.nonzero(np.isfinite(cost) & ~spare)
    return pd.DataFrame({"u": names[u], "v": names[v], "w": cost[u, v]})


def _into_region(arcs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Times from each source to the nodes inside one region, given those to its border nodes."""
    if arcs.empty or known.empty:
        return pd.DataFrame({"src": [], "node": [], "d": []}).astype({"src": "int64", "node": "int64"})
    arcs = arcs.sort_values("v")
    names = pd.Index(pd.unique(pd.concat([arcs["u"], arcs["v"], known["node"]])))
    source, sources = pd.factorize(known["src"])
    time = np.full((len(sources), len(names)), np.inf)
    time[source, names.get_indexer(known["node"])] = known["d"]
    given = np.isfinite(time)
    tail, cost = names.get_indexer(arcs["u"]), arcs["w"].to_numpy()
    heads, first = np.unique(arcs["v"].to_numpy(), return_index=True)
    heads = names.get_indexer(heads)
    while True:
        reached = np.minimum.reduceat(time[:, tail] + cost, first, axis=1)
        if not (reached < time[:, heads]).any():
            break
        time[:, heads] = np.minimum(time[:, heads], reached)
    s, n = np.nonzero(np.isfinite(time) & ~given)
    return pd.DataFrame({"src": np.asarray(sources)[s], "node": names.to_numpy()[n], "d": time[s, n]})


def travel_times_by_region(arcs: DataFrame, places: DataFrame, sources: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """(src, node, d): least total cost from each of a few ``sources`` (src) to every node it reaches over ``arcs`` (u, v, w), w >= 0."""
    from tarmac.operators.graph import least_travel_times

    arcs, sources = cut_lineage(arcs.filter("u != v")), cut_lineage(sources.select("src").distinct())
    nodes = arcs.select(F.explode(F.array("u", "v")).alias("node")).distinct().join(places, "node", "left")
    insides = []
    for size in sizes:
        regions = _regions(nodes, size)
        for end in ("u", "v"):
            arcs = arcs.join(regions.select(F.col("node").alias(end), F.col("region").alias(f"{end}_region")), end)
        arcs = cut_lineage(arcs)
        crossing = arcs.filter("u_region != v_region")
        border = cut_lineage(crossing.select(F.explode(F.array("u", "v")).alias("node")).union(sources).distinct())
        inside = arcs.filter("u_region = v_region").select(F.col("u_region").alias("region"), "u", "v", "w")
        insides.append((inside, regions))
        for end in ("u", "v"):
            marks = border.select(F.col("node").alias(end), F.lit(True).alias(f"{end}_border"))
            inside = inside.join(marks, end, "left").fillna(False, [f"{end}_border"])
        through = inside.groupBy("region").applyInPandas(_between_borders, "u long, v long, w double")
        arcs = cut_lineage(crossing.select("u", "v", "w").unionByName(through))
        nodes = regions.join(border, "node", "left_semi").select("node", "place")
    known = cut_lineage(least_travel_times(arcs, sources))
    for inside, regions in reversed(insides):
        at = known.join(regions.select("node", "region"), "node")
        found = inside.groupBy("region").cogroup(at.groupBy("region")).applyInPandas(_into_region, "src long, node long, d double")
        known = cut_lineage(known.unionByName(found))
    return known
