"""All comparisons within groups of any size, without a task or a result that grows with a group.

A group is cut into blocks of about ``size`` members by a hash of their ids,
and every pair of blocks becomes one small unit of work, so a group that holds
a third of all rows is spread over the cluster. A unit reports, per member, how
many partners it has there and the least id it is connected to; adding those up
gives link counts and components without ever writing the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIRS_AT_ONCE = 400_000
UNIT_ROWS = 2_000


def block_pairs(members: DataFrame, size: int) -> DataFrame:
    """``members`` (``grp``, ``id``, ...) with a row per pair of blocks they take part in: ``a`` <= ``b``, own ``slot``.

    Groups of one member are left out.
    """
    counts = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / size).cast("int")
    rows = members.join(counts, "grp").withColumn("slot", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    return (
        rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"a": F.least("slot", "other"), "b": F.greatest("slot", "other")})
        .drop("n", "other")
    )


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete units from batches sorted by ``grp, a, b``, several small units at a time."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rest.append(batch)
        if sum(x.num_rows for x in rest) < UNIT_ROWS:
            continue
        table = pa.Table.from_batches(rest)
        last = _starts(table)[-1]
        if last:
            yield table.slice(0, last)
            rest = table.slice(last).combine_chunks().to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _starts(table: pa.Table) -> np.ndarray:
    new = np.ones(table.num_rows, dtype=bool)
    same = np.ones(table.num_rows - 1, dtype=bool)
    for name in ("grp", "a", "b"):
        col = table.column(name).to_numpy()
        same &= col[1:] == col[:-1]
    new[1:] = ~same
    return np.flatnonzero(new)


def candidate_pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the two sides of every pair that these units have to compare, in bounded portions."""
    starts = np.append(_starts(table), table.num_rows)
    slot, a, b = (table.column(c).to_numpy() for c in ("slot", "a", "b"))
    stop = np.repeat(starts[1:], np.diff(starts))
    ahead = stop - np.arange(len(stop)) - 1
    begun, total = 0, np.cumsum(ahead)
    while begun < len(ahead):
        before = total[begun - 1] if begun else 0
        until = max(begun + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")))
        n = ahead[begun:until]
        left = np.repeat(np.arange(begun, until), n)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        wanted = (a[left] == b[left]) | (slot[left] != slot[right])
        yield left[wanted], right[wanted]
        begun = until


def linked(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the summed weight of its partners in the given pairs, and the least id it is connected to."""
    links = np.bincount(left, weights=weights[right], minlength=len(ids)) + np.bincount(right, weights=weights[left], minlength=len(ids))
    root = ids.copy()
    while len(left):
        low = np.minimum(root[left], root[right])
        if (root[left] == low).all() and (root[right] == low).all():
            break
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
    return links.astype(np.int64), root


def _dealt(units: DataFrame) -> DataFrame:
    n = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(n, "grp", "a", "b").sortWithinPartitions("grp", "a", "b")


def with_partners(units: DataFrame, accept: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """The rows of ``units`` (``grp, a, b, slot, id``) that ``accept`` finds at least one partner for in their unit.

    With a rough test that misses no link, only what is left has to travel with all that the exact one needs.
    """
    kept = ["grp", "a", "b", "slot", "id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            found = np.zeros(table.num_rows, dtype=bool)
            for i, j in candidate_pairs(table):
                ok = accept(table, i, j)
                found[i[ok]] = True
                found[j[ok]] = True
            yield from table.select(kept).filter(pa.array(found)).to_batches()

    return _dealt(units).mapInArrow(run, units.select(*kept).schema)


def compare(units: DataFrame, accept: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(``id``, ``links``, ``root``) for every member that ``accept`` finds a partner for; an id may have several rows.

    ``accept`` gets a table of rows and the two sides of pairs among them, and
    says which pairs are links. ``units`` comes from ``block_pairs`` and has a ``weight``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            found = [(i[ok], j[ok]) for i, j in candidate_pairs(table) for ok in [accept(table, i, j)]]
            left, right = (np.concatenate([f[side] for f in found]) for side in (0, 1))
            ids = table.column("id").to_numpy()
            links, root = linked(ids, table.column("weight").to_numpy(), left, right)
            at = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"id": ids[at], "links": links[at], "root": root[at]})

    return _dealt(units).mapInArrow(run, "id long, links long, root long")
