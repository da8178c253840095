"""Graph analyses over node ids: connected components and least travel times.

The road graph here is the ``u``/``v`` columns of the edge table, not geometry.
All algorithms are iterative DataFrame jobs: every round is a few joins and
grouped minimums, and the working tables are written with reliable
``checkpoint()`` to the session's shared checkpoint folder each round, so the
lineage stays short and a lost executor recomputes at most one round.

* Components use the alternating large-star / small-star rounds of Kiveris et
  al., "Connected Components in MapReduce and Beyond" (SoCC 2014), which need a
  number of rounds logarithmic in the graph size rather than its diameter.
  Grouped minimums are partial aggregations, so a node with a huge
  neighbourhood (the star centre the algorithm converges to) is reduced
  map-side before any shuffle.
* Least travel times are a frontier Bellman-Ford: only nodes improved in the
  last round relax their arcs. Several sources run together, keyed by source,
  and a source stops expanding paths longer than the best known route to all
  of its targets, which is exact for non-negative costs. From few sources to
  all nodes, regions of the network are crossed in one step (see
  ``tarmac.operators.regions``).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.regions import node_places, travel_times_by_region
from tarmac.session import cut_lineage as _cut


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.col("a").alias("n"), F.col("b").alias("m")).unionByName(
        pairs.select(F.col("b").alias("n"), F.col("a").alias("m"))
    )
    low = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("low"))
    out = both.join(low, "n").filter(F.col("m") > F.col("n")).select(F.col("m").alias("a"), F.col("low").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(F.greatest("a", "b").alias("n"), F.least("a", "b").alias("m"))
    low = oriented.groupBy("n").agg(F.min("m").alias("low"))
    spokes = oriented.join(low, "n").select(F.col("m").alias("a"), F.col("low").alias("b"))
    centre = low.select(F.col("n").alias("a"), F.col("low").alias("b"))
    return spokes.unionByName(centre).filter(F.col("a") != F.col("b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) with the least node id of each component as its label.

    ``links`` holds undirected pairs ``(a, b)``; self pairs only add the node.
    """
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    pairs = _cut(
        links.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    # Pairs are kept as (larger, smaller). Once no node is both a leaf (a) and a centre (b), every
    # component is a star around its least id and the labels are final.
    while not pairs.select("a").intersect(pairs.select(F.col("b").alias("a"))).isEmpty():
        pairs = _cut(_small_star(_large_star(pairs)))
    # A converged star links every node to its component's least id.
    low = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).groupBy("node").agg(
        F.min("low").alias("low")
    )
    return nodes.join(low, "node", "left").select(
        "node", F.least(F.col("node"), F.coalesce("low", F.col("node"))).alias("component")
    )


def connected_road_components(edges: DataFrame) -> DataFrame:
    """Per node id of the edge table: its component's least id, node count and distinct edge count.

    Direction is ignored and every row counts whatever its geometry; repeated
    rows change nothing.
    """
    keys = edges.select("u", "v", "key").distinct()
    labels = component_labels(keys.select(F.col("u").alias("a"), F.col("v").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_nodes"))
    edge_counts = (
        keys.join(labels.select(F.col("node").alias("u"), "component"), "u")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("component_edges"))
    )
    return (
        labels.join(sizes, "component")
        .join(edge_counts, "component", "left")
        .select(
            F.col("node").alias("node_id"),
            F.col("component").alias("component_id"),
            "component_nodes",
            F.coalesce("component_edges", F.lit(0)).cast("bigint").alias("component_edges"),
        )
    )


def travel_arcs(edges: DataFrame) -> DataFrame:
    """Directed arcs (u -> v) with the least non-negative ``weight_time`` among parallel rows."""
    return (
        edges.filter(F.col("weight_time").isNotNull() & (F.col("weight_time") >= 0))
        .groupBy("u", "v")
        .agg(F.min("weight_time").alias("w"))
    )


def shortcut_arcs(arcs: DataFrame, levels: int = 2, max_fanout: int = 64) -> DataFrame:
    """Arcs plus exact shortcuts: the cheapest composed path of up to ``2**levels`` hops.

    Each level joins the arc table with itself on the middle node and keeps the
    least cost per (u, v). A relaxation round over the result advances
    ``2**levels`` hops at once, so a least-cost search needs that many times
    fewer rounds, and the costs it finds are unchanged (every shortcut is a
    real path). Middle nodes whose in-degree times out-degree exceeds
    ``max_fanout`` are not composed through, so a hub cannot blow the table up;
    paths through hubs are still found by the plain arcs.
    """
    out = arcs
    for _ in range(levels):
        deg_in = out.groupBy(F.col("v").alias("m")).agg(F.count(F.lit(1)).alias("din"))
        deg_out = out.groupBy(F.col("u").alias("m")).agg(F.count(F.lit(1)).alias("dout"))
        middles = deg_in.join(deg_out, "m").filter(F.col("din") * F.col("dout") <= max_fanout).select("m")
        first = out.select("u", F.col("v").alias("m"), F.col("w").alias("w1")).join(middles, "m", "left_semi")
        second = out.select(F.col("u").alias("m"), "v", F.col("w").alias("w2"))
        composed = first.join(second, "m").filter(F.col("u") != F.col("v"))
        composed = composed.select("u", "v", (F.col("w1") + F.col("w2")).alias("w"))
        out = _cut(out.unionByName(composed).groupBy("u", "v").agg(F.min("w").alias("w")))
    return out


def least_travel_times(arcs: DataFrame, sources: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(src, node, d): least total cost from each source over directed arcs.

    ``sources`` has a ``src`` column; ``arcs`` has ``u, v, w`` with ``w >= 0``.
    With ``targets`` (``src, tgt``), a source stops extending paths that are
    already longer than its best known cost to every one of its targets;
    distances to the targets stay exact, other nodes may be left out.

    Each round relaxes the arcs of the nodes improved in the previous round and
    merges the results into the best-known table, which is checkpointed once
    per round with a flag marking the rows that changed.
    """
    arcs = arcs.select(F.col("u").alias("node"), "v", "w")
    best = _cut(
        sources.select("src", F.col("src").alias("node"), F.lit(0.0).alias("d"), F.lit(True).alias("changed")).distinct()
    )
    while not best.filter("changed").isEmpty():
        frontier = best.filter("changed").select("src", "node", "d")
        reached = frontier.join(arcs, "node").groupBy("src", F.col("v").alias("node")).agg(
            F.min(F.col("d") + F.col("w")).alias("nd")
        )
        if targets is not None:
            to_target = targets.join(
                best.select("src", F.col("node").alias("tgt"), F.col("d").alias("td")), ["src", "tgt"], "left"
            )
            bound = to_target.groupBy("src").agg(F.max(F.coalesce("td", F.lit(float("inf")))).alias("bound"))
            reached = reached.join(bound, "src").filter(F.col("nd") <= F.col("bound")).drop("bound")
        merged = best.select("src", "node", "d").join(reached, ["src", "node"], "full_outer")
        improved = F.col("nd").isNotNull() & (F.col("d").isNull() | (F.col("nd") < F.col("d")))
        best = _cut(
            merged.select(
                "src",
                "node",
                F.when(improved, F.col("nd")).otherwise(F.col("d")).alias("d"),
                improved.alias("changed"),
            )
        )
    return best.select("src", "node", "d")


def shortest_travel_time_from_node(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Least travel time from the node in ``source`` (column ``node_id``) to every reachable node."""
    best = travel_times_by_region(travel_arcs(edges), node_places(edges), source.select(F.col("node_id").alias("src")))
    return best.select(F.col("node").alias("node_id"), F.col("d").alias("travel_time"))


def route_travel_times(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """For rows with ``from_node, to_node``: the least travel time between them (NULL if unreachable)."""
    pairs = routes.select(F.col("from_node").alias("src"), F.col("to_node").alias("tgt")).distinct()
    best = least_travel_times(shortcut_arcs(travel_arcs(edges)), pairs.select("src").distinct(), targets=pairs)
    found = best.select(F.col("src").alias("from_node"), F.col("node").alias("to_node"), F.col("d").alias("travel_time"))
    return routes.join(found, ["from_node", "to_node"], "left")


def subtree_sizes(parents: DataFrame) -> DataFrame:
    """(src, node, size) for trees given as (src, node, parent), a NULL parent at the top; ``size`` counts the node itself.

    Every round doubles the depth below a node that its count covers: it adds
    the counts of the nodes exactly as far down as the count reaches so far.
    """
    state = _cut(parents.select("src", "node", F.col("parent").alias("jump"), F.lit(1).cast("long").alias("size")))
    while not state.filter(F.col("jump").isNotNull()).isEmpty():
        below = state.filter(F.col("jump").isNotNull()).groupBy("src", F.col("jump").alias("node")).agg(F.sum("size").alias("more"))
        ahead = state.select("src", F.col("node").alias("jump"), F.col("jump").alias("next"))
        state = _cut(
            state.join(below, ["src", "node"], "left")
            .join(ahead, ["src", "jump"], "left")
            .select("src", "node", F.col("next").alias("jump"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"))
        )
    return state.select("src", "node", "size")


# Seconds added per arc, so that of routes taking equally long the one with fewer arcs is shortest. It also
# makes every step of a route cost something: streets without travel time could lead a route in circles.
PER_ARC = 1e-6


def approx_betweenness_centrality(edges: DataFrame, samples: int = 16, seed: int = 7) -> DataFrame:
    """Estimated betweenness of every node over least travel-time paths, from sampled sources.

    ``samples`` source nodes are picked by a seeded hash of their id. One
    multi-source least-cost search gives every node's cost from each source;
    each reached node then keeps one predecessor on a least-cost path (the
    smallest id among those nearer to the source whose arc is tight), which
    forms one shortest-path tree per source. A node lies strictly inside the
    paths to all nodes below it in the tree, so its score is the summed size of
    its subtrees without itself, scaled by (nodes / samples) as in sampled
    Brandes estimation.
    """
    arcs = travel_arcs(edges).withColumn("w", F.col("w") + PER_ARC)
    nodes = arcs.select(F.col("u").alias("node")).unionByName(arcs.select(F.col("v").alias("node"))).distinct()
    n_nodes = nodes.count()
    sources = nodes.orderBy(F.xxhash64(F.col("node"), F.lit(seed)), "node").limit(samples).select(
        F.col("node").alias("src")
    )
    dist = travel_times_by_region(arcs, node_places(edges), sources)
    tight = (
        arcs.join(dist.select("src", F.col("node").alias("u"), F.col("d").alias("du")), "u")
        .join(dist.select("src", F.col("node").alias("v"), F.col("d").alias("dv")), ["src", "v"])
        .filter((F.col("v") != F.col("src")) & (F.col("du") < F.col("dv")))
        .filter(F.abs(F.col("du") + F.col("w") - F.col("dv")) <= F.lit(1e-9) * F.greatest(F.lit(1.0), F.col("dv")))
    )
    pred = tight.groupBy("src", "v").agg(F.min("u").alias("up"))
    tree = pred.select("src", F.col("v").alias("node"), F.when(F.col("up") != F.col("src"), F.col("up")).alias("parent"))
    inner = subtree_sizes(tree).groupBy("node").agg(F.sum(F.col("size") - 1).alias("hits"))
    k = max(1, min(samples, n_nodes))
    scale = F.lit(float(n_nodes) / k)
    return nodes.join(inner, "node", "left").select(
        F.col("node").alias("node_id"),
        (F.coalesce("hits", F.lit(0)) * scale).alias("betweenness"),
        F.lit(k).alias("sources"),
    )


def spanning_forest(links: DataFrame) -> DataFrame:
    """(node, a, b): links of a spanning forest over distinct undirected ``links`` (a, b), one for every node but each tree's root.

    Borůvka's rounds: every part picks the least of the links that leave it, and parts joined by picked links become one.
    Links are compared by a hash, so parts join in short chains, and each round leaves at most half of them.
    """
    left = _cut(links.select("a", "b", F.struct(F.xxhash64("a", "b").alias("order"), "a", "b").alias("link")))
    found = []
    while not found or not left.isEmpty():
        sides = left.select("a", "b", "link").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b"), "link"))
        picked = _cut(sides.groupBy("a").agg(F.min(F.struct("link", "b")).alias("to")).select(F.col("a").alias("node"), F.col("to.b").alias("top"), "to.link"))
        # Two parts that pick each other pick the same link. The one with the lesser name stays.
        theirs = picked.select(F.col("node").alias("top"), F.col("top").alias("back"))
        hooked = _cut(picked.join(theirs, "top").filter("back != node OR node > top").select("node", "top", "link"))
        found.append(hooked.select("node", "link.a", "link.b"))
        names = hooked.select("node", "top", F.lit(True).alias("moved"))
        while not names.filter("moved").isEmpty():
            ahead = names.select(F.col("node").alias("top"), F.col("top").alias("next"))
            names = _cut(names.join(ahead, "top", "left").select("node", F.coalesce("next", "top").alias("top"), F.col("next").isNotNull().alias("moved")))
        for end in ("a", "b"):
            left = left.join(names.select(F.col("node").alias(end), "top"), end, "left").withColumn(end, F.coalesce("top", end)).drop("top")
        ends = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        left = _cut(left.filter("a != b").groupBy(*ends).agg(F.min("link").alias("link")))
    return reduce(DataFrame.unionByName, found)


def rooted_forest(links: DataFrame) -> DataFrame:
    """(node, parent, enter, leave) of a spanning forest over distinct undirected ``links`` (a, b); a root has no parent.

    ``enter`` and ``leave`` number the steps of a tour around each tree: a node lies below another of its tree if and only
    if its steps lie between the other's. The tour goes along every link once each way, and the number of steps left is
    added up over distances that double with each round, so deep trees need few rounds.
    """
    tree = _cut(spanning_forest(links).withColumn("id", 2 * F.monotonically_increasing_id()))
    back = tree.select((F.col("id") + 1).alias("id"), F.col("b").alias("a"), F.col("a").alias("b"))
    around = Window.partitionBy("a").orderBy("b")
    # Who comes to a node by one link leaves it by the next one. At a root, the tour ends after the last.
    turns = tree.select("id", "a", "b").unionByName(back).select(
        F.col("id").bitwiseXOR(F.lit(1)).alias("id"), F.col("a").alias("node"), F.lead("id").over(around).alias("after"), F.first("id").over(around).alias("first")
    )
    inner = tree.select("node", F.lit(True).alias("inner"))
    turns = turns.join(inner, "node", "left").select("id", F.coalesce("after", F.when(F.col("inner"), F.col("first"))).alias("next"))
    steps = _cut(turns.withColumn("n", F.lit(1).cast("long")))
    while not steps.filter("next IS NOT NULL").isEmpty():
        ahead = steps.select(F.col("id").alias("next"), F.col("next").alias("further"), F.col("n").alias("more"))
        going = steps.join(ahead, "next").select("id", F.col("further").alias("next"), (F.col("n") + F.col("more")).alias("n"))
        steps = _cut(going.unionByName(steps.filter("next IS NULL")))
    there = steps.select("id", (-F.col("n")).alias("there"))
    again = steps.select((F.col("id") - 1).alias("id"), (-F.col("n")).alias("again"))
    down = F.col("there") < F.col("again")
    inner = tree.select("id", "a", "b").join(there, "id").join(again, "id").select(
        F.when(down, F.col("b")).otherwise(F.col("a")).alias("node"),
        F.when(down, F.col("a")).otherwise(F.col("b")).alias("parent"),
        F.least("there", "again").alias("enter"),
        F.greatest("there", "again").alias("leave"),
    )
    roots = tree.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(tree.select("node"), "node", "left_anti")
    whole = roots.select("node", F.lit(None).cast("long").alias("parent"), F.lit(-(2**62)).alias("enter"), F.lit(0).cast("long").alias("leave"))
    return _cut(inner.unionByName(whole))


def subtree_totals(nodes: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """For trees given as (node, parent, ...): each column in ``totals`` put together over the node and all nodes below it.

    ``totals`` names what puts values together, such as a sum or ``F.bit_xor``. Like ``subtree_sizes``, each round doubles the
    depth that a total covers.
    """
    state = _cut(nodes.select("node", F.col("parent").alias("jump"), *totals))
    while not state.filter("jump IS NOT NULL").isEmpty():
        reach = state.filter("jump IS NOT NULL").select(F.col("jump").alias("node"), *totals)
        own = state.select("node", *totals)
        grown = own.unionByName(reach).groupBy("node").agg(*[f(name).alias(name) for name, f in totals.items()])
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("next"))
        jumps = state.select("node", "jump").join(ahead, "jump", "left").select("node", F.col("next").alias("jump"))
        state = _cut(grown.join(jumps, "node"))
    return state.drop("jump")


def critical_roads(edges: DataFrame) -> DataFrame:
    """Roads whose closure splits what hangs together, with the number of nodes in the smaller part.

    A road is a pair of nodes with a key, whatever its direction. Only roads of a spanning forest can be critical, and
    only if no other link leads out of the tree below them. Each of those other links gets a random-looking 128-bit mark
    at both of its ends. Below a road, marks of links that stay inside cancel out, so what is left is zero only if none
    leaves; the odds that others cancel too are negligible at any size.
    """
    roads = edges.filter("u != v").select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"), "key").distinct()
    links = _cut(roads.groupBy("a", "b").agg(F.count(F.lit(1)).alias("roads"), F.min("key").alias("key")))
    labels = _cut(component_labels(links.select("a", "b")))
    parents = rooted_forest(links.select("a", "b")).select("node", "parent")
    tree = parents.filter("parent IS NOT NULL").select(F.least("node", "parent").alias("a"), F.greatest("node", "parent").alias("b"), "node")
    others = links.join(tree, ["a", "b"], "left_anti")
    marks = [F.xxhash64("a", "b").alias("mark"), F.xxhash64(F.lit("second"), "b", "a").alias("mark2")]
    ends = others.select(F.explode(F.array("a", "b")).alias("node"), *marks).groupBy("node").agg(*[F.bit_xor(m).alias(m) for m in ("mark", "mark2")])
    marked = parents.join(ends, "node", "left").fillna(0, ["mark", "mark2"]).withColumn("size", F.lit(1).cast("long"))
    below = subtree_totals(marked, {"size": F.sum, "mark": F.bit_xor, "mark2": F.bit_xor})
    sizes = labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("all")), "component").select("node", "all")
    single = tree.join(links.filter("roads = 1"), ["a", "b"]).join(below.filter("mark = 0 AND mark2 = 0"), "node").join(sizes, "node")
    return single.select(
        F.col("a").alias("node_a"), F.col("b").alias("node_b"), "key", F.least(F.col("size"), F.col("all") - F.col("size")).alias("cut_off_nodes")
    )


def critical_nodes(edges: DataFrame) -> DataFrame:
    """Node ids whose removal splits their part of the road graph, with the number of parts.

    The graph is the simple undirected graph of ``u``/``v`` (direction, repeats
    and self loops ignored). Without a node, its part falls into as many pieces
    as there are blocks that it belongs to, where links on a common ring share a
    block. Blocks are found after Tarjan and Vishkin, "An Efficient Parallel
    Biconnectivity Algorithm" (1985): in a spanning forest, where each node
    stands for the link to its parent, a node shares its parent's block if some
    other link leads from below it to outside of what lies below the parent, and
    two nodes joined by another link share one if neither lies below the other.
    """
    links = _cut(edges.filter("u != v").select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct())
    forest = rooted_forest(links)
    inner = forest.filter("parent IS NOT NULL")
    others = links.join(inner.select(F.least("node", "parent").alias("a"), F.greatest("node", "parent").alias("b")), ["a", "b"], "left_anti")
    for end in ("a", "b"):
        others = others.join(forest.select(F.col("node").alias(end), F.col("enter").alias(f"{end}_enter"), F.col("leave").alias(f"{end}_leave")), end)
    others = _cut(others)

    # The first and the last node on the tour that a link leads to from a node or from below it.
    led = others.select("a", F.col("b_enter").alias("to")).unionByName(others.select(F.col("b").alias("a"), F.col("a_enter").alias("to")))
    led = led.groupBy(F.col("a").alias("node")).agg(F.min("to").alias("low"), F.max("to").alias("high"))
    reach = forest.join(led, "node", "left").select("node", "parent", F.least("enter", "low").alias("low"), F.greatest("enter", "high").alias("high"))
    reach = subtree_totals(reach, {"low": F.min, "high": F.max})
    above = inner.select(F.col("node").alias("parent"), "enter", "leave")
    along = inner.select("node", "parent").join(reach, "node").join(above, "parent").filter("low < enter OR high > leave")
    across = others.filter("a_leave < b_enter OR b_leave < a_enter")
    shared = along.select(F.col("node").alias("a"), F.col("parent").alias("b")).unionByName(across.select("a", "b"))
    blocks = component_labels(shared.unionByName(inner.select(F.col("node").alias("a"), F.col("node").alias("b"))))
    joined = inner.select("node", "parent").join(blocks, "node").select(F.explode(F.array("node", "parent")).alias("node_id"), "component")
    return joined.groupBy("node_id").agg(F.countDistinct("component").alias("split_into")).filter("split_into >= 2")
