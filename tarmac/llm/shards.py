"""Deal rows to shards of equal size on a consistent-hash ring with bounded loads.

Every shard stands on the ring at many places, its virtual nodes. A key belongs
to the first virtual node clockwise from its hash. A shard takes no more rows
than its capacity; the rest continue clockwise to the next shard that has room.
Adding a shard or rows therefore moves few of the others, and no shard can grow
beyond its capacity.

The ring is cut into ``CELLS`` equal cells, and virtual nodes stand at their
borders. Only the number of keys in each cell reaches the Spark driver, which
decides how many keys of a cell go where. The keys themselves are numbered
within their cell and look their shard up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
CELLS = 1 << CELL_BITS
VIRTUAL_NODES = 256


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that each cell of the ring belongs to. A virtual node whose place is taken is left out."""
    at: dict[int, tuple[bytes, int]] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            place = hashlib.sha256(f"{shard}:{node}".encode()).digest()
            cell = int.from_bytes(place[:8], "big") >> (64 - CELL_BITS)
            at[cell] = min(at.get(cell, (place, shard)), (place, shard))
    owner = at[min(at)][1]
    owners = [owner] * CELLS
    for cell in range(CELLS - 1, -1, -1):
        owner = at[cell][1] if cell in at else owner
        owners[cell] = owner
    return owners


def deal_cells(counts: dict[int, int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """Which keys of each cell go to which shard, as (cell, first key, keys, shard).

    In each round every shard takes what has arrived, in ring order, until it is
    full. What is left moves on to the next shard with room.
    """
    if sum(capacity) < sum(counts.values()):
        raise ValueError("the shards have no room for all keys")
    room = list(capacity)
    arrived = [(cell, 0, n, cell) for cell, n in sorted(counts.items()) if n]
    dealt = []
    while arrived:
        left = []
        for cell, first, n, at in arrived:
            taken = min(n, room[owners[at]])
            if taken:
                room[owners[at]] -= taken
                dealt.append((cell, first, taken, owners[at]))
            if taken < n:
                left.append((cell, first + taken, n - taken, at))
        onward = _next_with_room(owners, room) if left else []
        arrived = [(cell, first, n, onward[at]) for cell, first, n, at in left]
    return dealt


def _next_with_room(owners: list[int], room: list[int]) -> list[int]:
    """For each cell, the next one clockwise whose shard is not full."""
    onward, ahead = [0] * len(owners), -1
    for cell in range(2 * len(owners) - 1, -1, -1):
        onward[cell % len(owners)] = ahead
        if room[owners[cell % len(owners)]]:
            ahead = cell % len(owners)
    return onward


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """Room per shard: its even share and ``slack`` of that on top. Without slack, shares differ by one row at most."""
    return [int((rows // shards + (shard < rows % shards)) * (1 + slack)) for shard in range(shards)]


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``rows`` with their ``shard`` and a gapless ``slot`` in it, from 0; columns of these names are replaced.

    ``key`` should hold few equal values: rows with one key, and those without a
    key, share a cell, whose rows are numbered together. Which of them comes first
    is settled by the other columns that can be compared.
    """
    spark = rows.sparkSession
    cell = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - CELL_BITS).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell).count().collect()}
    owners = ring_owners(shards, virtual_nodes)
    filled = [0] * shards
    plan = []
    for number, first, n, shard in deal_cells(counts, owners, capacities(sum(counts.values()), shards, slack)):
        plan.append((number, first, first + n, shard, filled[shard] - first))
        filled[shard] += n
    deal = spark.createDataFrame(plan, "cell int, since long, until long, shard int, shift long")
    own = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])
    comparable = [f.name for f in rows.schema if f.name not in ("shard", "slot") and f.dataType.typeName() not in ("map", "variant")]
    order = Window.partitionBy("cell").orderBy("hash", "rest")
    ranked = rows.select(own.alias("row"), cell.alias("cell"), F.xxhash64(F.col(key)).alias("hash"), F.xxhash64(*comparable).alias("rest"))
    ranked = ranked.withColumn("rank", F.row_number().over(order) - 1)
    # At most one row per cell and shard, whatever the size of the table.
    placed = ranked.join(F.broadcast(deal), "cell").filter("rank >= since AND rank < until")
    return placed.select("row.*", "shard", (F.col("rank") + F.col("shift")).alias("slot"))


def write_shards(rows: DataFrame, path: str, key: str, shards: int, slack: float = 0.0) -> None:
    """Write each shard as one folder ``shard=N`` of Parquet files below the new folder ``path``, in slot order."""
    dealt = assign_shards(rows, key, shards, slack)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
