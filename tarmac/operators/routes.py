"""Match whole GPS trips to connected routes.

The nearest road is often the wrong one: a parallel street, a crossing, or the
other direction. Here a trip takes the cheapest way through the roads near its
fixes. Distance from a road costs, and so does a jump to a road that does not
begin where the last one ends (the Viterbi algorithm of map matching).

Trips are dealt to tasks and read as a stream of fixes in order. A task holds
the ways that can still win, and drops what they have in common as soon as it is
decided, so neither a long trip nor a vehicle with many trips fills its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import spatial_join as SJ
from tarmac.operators.trips import located_fixes
from tarmac.sources.tables import parsed_edges

JUMP = 1.0
SETTLE_EVERY = 256
SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("vehicle_id", "trip_id", "seq", "ping_id", "u", "v", "key")),
        ("dist", pa.float64()),
        ("cost", pa.float64()),
    ]
)

Road = tuple[int, int, int, float]


class Route:
    """The cheapest ways through the fixes seen so far, one for each road that the last fix may lie on."""

    def __init__(self, tolerance: float):
        self.tolerance = tolerance
        self.costs: list[float] = []
        self.roads: list[Road] = []
        # Per open fix: ping_id, its roads, and for each the road before it and what this step costs.
        self.open: list[tuple[int, list[Road], list[int], list[float]]] = []
        self.wait = SETTLE_EVERY

    def add(self, ping_id: int, roads: list[Road]) -> None:
        """Go on to the next fix, which lies near ``roads`` (u, v, key, distance)."""
        before, steps, costs = [], [], []
        reached = self._reached()
        cheapest = min(range(len(self.costs)), key=self.costs.__getitem__, default=-1)
        same = {road[:3]: i for i, road in enumerate(self.roads)}
        for u, v, key, dist in roads:
            step = dist / self.tolerance
            if cheapest < 0:
                source, total = -1, 0.0
            else:
                source, total, step_jump = cheapest, self.costs[cheapest] + JUMP, JUMP
                follow = next((i for i in reached.get(u, ()) if self.roads[i][0] != v), None)
                for i in (same.get((u, v, key)), follow):
                    if i is not None and self.costs[i] < total:
                        source, total, step_jump = i, self.costs[i], 0.0
                step += step_jump
            before.append(source)
            steps.append(step)
            costs.append(total + dist / self.tolerance)
        self.open.append((ping_id, roads, before, steps))
        self.costs, self.roads = costs, roads

    def _reached(self) -> dict[int, list[int]]:
        """Per node, the roads that end there: the cheapest, and the cheapest that comes from another node."""
        ends: dict[int, list[int]] = {}
        for i in sorted(range(len(self.roads)), key=self.costs.__getitem__):
            kept = ends.setdefault(self.roads[i][1], [])
            if not kept or len(kept) == 1 and self.roads[kept[0]][0] != self.roads[i][0]:
                kept.append(i)
        return ends

    def settled(self) -> Iterator[tuple[int, Road, float]]:
        """Fixes whose road no later fix can change. Looks only now and then, less often while ways stay apart."""
        if len(self.open) < self.wait:
            return
        alive, last = set(range(len(self.costs))), len(self.open) - 1
        while last >= 0 and len(alive) > 1:
            alive = {self.open[last][2][i] for i in alive}
            last -= 1
        if last < 0 or not alive:
            self.wait *= 2
            return
        yield from self._walk(last, alive.pop())
        self.open = self.open[last + 1 :]
        self.wait = len(self.open) + SETTLE_EVERY

    def finish(self) -> Iterator[tuple[int, Road, float]]:
        """The rest of the cheapest way."""
        if self.open:
            yield from self._walk(len(self.open) - 1, min(range(len(self.costs)), key=self.costs.__getitem__))

    def _walk(self, last: int, road: int) -> list[tuple[int, Road, float]]:
        way = []
        for ping_id, roads, before, steps in reversed(self.open[: last + 1]):
            way.append((ping_id, roads[road], steps[road]))
            road = before[road]
        return way[::-1]


def _fixes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, list[Road]]]:
    """(trip, ping_id, roads) from rows sorted by trip and fix."""
    held, roads = None, []
    for batch in batches:
        for vehicle, trip, ping, *road in zip(*(c.to_pylist() for c in batch.columns)):
            if held != (vehicle, trip, ping):
                if held:
                    yield held[:2], held[2], roads
                held, roads = (vehicle, trip, ping), []
            roads.append(tuple(road))
    if held:
        yield held[:2], held[2], roads


def _follow(tolerance: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trip, route, seq, out = None, Route(tolerance), 0, []

        def take(found) -> None:
            nonlocal seq
            for ping_id, road, cost in found:
                seq += 1
                out.append((*trip, seq, ping_id, *road, cost))

        for own, ping_id, roads in _fixes(batches):
            if own != trip:
                take(route.finish())
                trip, route, seq = own, Route(tolerance), 0
            route.add(ping_id, roads)
            take(route.settled())
            if len(out) >= 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)], schema=SCHEMA)
                out = []
        take(route.finish())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)], schema=SCHEMA)

    return run


def match_trips_to_routes(points: DataFrame, edges: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Per fix of a trip, the road it was driven on, so that the whole trip is cheapest.

    A fix costs its distance from the road over ``tolerance`` degrees. Going to another road costs 1, unless that road
    begins where the last one ends and doesn't lead back. Fixes without a road in reach are left out. ``route_cost`` is the
    cost of the trip; of routes that cost the same, any may be chosen.
    """
    lines = parsed_edges(edges.select("u", "v", "key", "geometry").dropDuplicates(["u", "v", "key", "geometry"]))
    near = SJ.points_near_lines(located_fixes(points.filter("trip_id IS NOT NULL")), lines.drop("geometry", "verts"), tolerance)
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["vehicle_id", "trip_id", "recorded_at", "ping_id"]
    stream = near.repartition(n, "vehicle_id", "trip_id").sortWithinPartitions(*order)
    fields = ", ".join(f"{f.name} {'double' if f.type == pa.float64() else 'long'}" for f in SCHEMA)
    driven = stream.select("vehicle_id", "trip_id", "ping_id", "u", "v", "key", "dist").mapInArrow(_follow(tolerance), fields)
    trip = Window.partitionBy("vehicle_id", "trip_id")
    return driven.withColumn("route_cost", F.sum("cost").over(trip)).drop("cost")
