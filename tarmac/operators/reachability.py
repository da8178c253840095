"""Who reaches whom along one-way streets.

Everything here rests on one table: for each node, the least rank among all
nodes from which it can be reached. A round takes the least value of the node's
predecessors, and that of one node further up, whose distance doubles with each
round. So long one-way chains need few rounds. Rounds are checkpointed to the
shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.graph import component_labels
from tarmac.session import cut_lineage


def least_upstream(arcs: DataFrame, ranks: DataFrame) -> DataFrame:
    """(``node``, ``low``): the least ``rank`` of the node itself and of all nodes that reach it along ``arcs`` (u, v).

    Every node also looks at one node upstream of it, ``hop``, at first a predecessor and after each round the hop of the
    last one, twice as far away.
    """
    before = arcs.groupBy(F.col("v").alias("node")).agg(F.min_by("u", F.xxhash64("u", "v")).alias("hop"))
    state = cut_lineage(ranks.select("node", F.col("rank").alias("low"), F.lit(True).alias("moved")).join(before, "node", "left"))
    while not state.filter("moved").isEmpty():
        news = state.filter("moved").select(F.col("node").alias("u"), F.col("low").alias("offer"))
        offers = arcs.join(news, "u").groupBy(F.col("v").alias("node")).agg(F.min("offer").alias("offer"))
        upstream = state.select(F.col("node").alias("hop"), F.col("low").alias("further"), F.col("hop").alias("next"))
        low = F.least("low", "offer", "further")
        joined = state.join(offers, "node", "left").join(upstream, "hop", "left")
        state = cut_lineage(joined.select("node", low.alias("low"), (low < F.col("low")).alias("moved"), F.col("next").alias("hop")))
    return state.select("node", "low")


def _renamed(arcs: DataFrame, names: DataFrame) -> DataFrame:
    """``arcs`` between the new names of their ends, given as (``node``, ``name``), without loops and repeats."""
    tail = names.select(F.col("node").alias("u"), F.col("name").alias("a"))
    head = names.select(F.col("node").alias("v"), F.col("name").alias("b"))
    return arcs.join(tail, "u").join(head, "v").filter("a != b").select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()


def _backwards(arcs: DataFrame) -> DataFrame:
    return arcs.select(F.col("v").alias("u"), F.col("u").alias("v"))


def round_trips(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(``node``, ``area``): nodes that reach each other share an area, named after its least node id.

    A node whose least upstream and least downstream node are the same lies on a round trip with it. Nodes that differ
    in either cannot share an area, so only arcs between the undecided that agree in both go into the next round.
    """
    found = []
    left = nodes
    while not arcs.isEmpty():
        ranks = left.select("node", F.col("node").alias("rank"))
        up = least_upstream(arcs, ranks).withColumnRenamed("low", "up")
        down = least_upstream(_backwards(arcs), ranks).withColumnRenamed("low", "down")
        both = cut_lineage(up.join(down, "node"))
        found.append(both.filter("up = down").select("node", F.col("up").alias("area")))
        undecided = both.filter("up != down")
        tail = undecided.select(F.col("node").alias("u"), "up", "down")
        head = undecided.select(F.col("node").alias("v"), "up", "down")
        arcs = cut_lineage(arcs.join(tail, "u").join(head, ["v", "up", "down"]).select("u", "v"))
        left = undecided.select("node")
    return reduce(DataFrame.unionByName, found, left.select("node", F.col("node").alias("area")))


def two_way_areas(arcs: DataFrame) -> DataFrame:
    """(``node``, ``area``): nodes of ``arcs`` that reach each other share an area, named after its least node id.

    Streets open both ways are merged first. They make up most of a road network, so little is left to search.
    """
    both_ways = arcs.join(_backwards(arcs), ["u", "v"], "left_semi")
    nodes = arcs.select(F.explode(F.array("u", "v")).alias("a")).distinct()
    merged = both_ways.filter("u < v").select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(nodes.withColumn("b", F.col("a")))
    hubs = cut_lineage(component_labels(merged).select("node", F.col("component").alias("name")))
    areas = round_trips(cut_lineage(_renamed(arcs, hubs)), hubs.select(F.col("name").alias("node")).distinct())
    return hubs.join(areas.withColumnRenamed("node", "name"), "name").select("node", "area")


def find_one_way_traps(edges: DataFrame) -> DataFrame:
    """Per node id of the edge table: its area, and whether drivers get there from the core of its part and back.

    Nodes in an area reach each other. The core is the largest area of a connected part of the network, the one with the
    least id if several are. A trap can be entered from the core but not left again.
    """
    arcs = cut_lineage(edges.select("u", "v").distinct())
    areas = cut_lineage(two_way_areas(arcs))
    onward = cut_lineage(_renamed(arcs, areas.withColumnRenamed("area", "name")))
    sizes = areas.groupBy("area").agg(F.count(F.lit(1)).alias("area_nodes"))
    links = onward.select(F.col("u").alias("a"), F.col("v").alias("b"))
    parts = component_labels(links.unionByName(sizes.select(F.col("area").alias("a"), F.col("area").alias("b"))))
    sized = sizes.join(parts.select(F.col("node").alias("area"), F.col("component").alias("part")), "area")
    core = sized.groupBy("part").agg(F.min(F.struct((-F.col("area_nodes")).alias("less"), "area")).getField("area").alias("core"))
    sized = cut_lineage(sized.join(core, "part").select("area", "area_nodes", (F.col("area") != F.col("core")).alias("other")))

    # The core ranks first, so whatever it reaches ends up with its rank.
    ranks = sized.select(F.col("area").alias("node"), F.struct("other", "area").alias("rank"))
    entered = least_upstream(onward, ranks).select(F.col("node").alias("area"), (~F.col("low.other")).alias("can_enter"))
    left = least_upstream(_backwards(onward), ranks).select(F.col("node").alias("area"), (~F.col("low.other")).alias("can_leave"))
    about = sized.select("area", "area_nodes").join(entered, "area").join(left, "area")
    return areas.join(about, "area").select(F.col("node").alias("node_id"), F.col("area").alias("area_id"), "area_nodes", "can_enter", "can_leave")
