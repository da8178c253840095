"""Near-duplicate embeddings: random projections decoded to E8 lattice points, verified by cosine.

Each of ``TABLES`` tables projects a unit vector to ``8 * DECODED`` random
directions and names its cell by the nearest E8 lattice points. A vector lives
in its own cell and also visits neighbouring cells, those where one of its
lattice points is replaced by the nearest one of the other half of the lattice.
Vectors that meet in a cell are compared roughly first, by sketches of one byte a
component whose error is known. Only those that may have a partner there send their
whole vector to the cell, where they are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import block_pairs, compare, with_partners
from tarmac.llm.text import mix, stored
from tarmac.operators.graph import component_labels

TABLES = 16
DECODED = 2
SCALE = 0.45
BLOCK = 256


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum of coordinates."""
    r = np.rint(x)
    off = x - r
    odd = np.flatnonzero(r.sum(axis=-1) % 2)
    worst = np.abs(off[odd]).argmax(axis=-1)
    r[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return r


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The E8 point nearest to each row, and the nearest one in the other half of the lattice, both doubled."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell names of unit vectors, shaped (vectors, TABLES, 1 + DECODED); the first is a vector's own cell."""
    random = np.random.default_rng(8)
    out = np.empty((len(unit), TABLES, 1 + DECODED), dtype=np.int64)
    for t in range(TABLES):
        codes = []
        for _ in range(DECODED):
            projected = unit @ random.normal(size=(unit.shape[1], 8)) * SCALE
            weights = mix(random.integers(1, 2**62, size=8).astype(np.uint64))
            codes.append([(p.astype(np.uint64) * weights).sum(axis=1, dtype=np.uint64) for p in lattice_points(projected)])
        for k in range(1 + DECODED):
            name = np.full(len(unit), t + 1, dtype=np.uint64)
            for d in range(DECODED):
                name = mix(name * np.uint64(31) + codes[d][int(k == d + 1)])
            out[:, t, k] = name.view(np.int64)
    return out


def sketches(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors in signed bytes, the value of one step of each, and the length of what the rounding took from each."""
    step = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / step[:, None])
    return rounded.astype(np.int8), step, np.sqrt(((unit - rounded * step[:, None]) ** 2).sum(axis=1))


def may_reach(threshold: float, sketch: np.ndarray, step: np.ndarray, lost: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs can have a cosine of at least ``threshold``, by their sketches; never misses one that has."""
    x = sketch.astype(np.float32)
    # Products of bytes add up exactly in single precision below 2**24, which holds for 1,040 components.
    x = x if x.shape[1] <= 1040 else x.astype(np.float64)
    most = lost[i] + lost[j] + lost[i] * lost[j] + 1e-9
    out = np.empty(len(i), dtype=bool)
    for at in range(0, len(i), 50_000):
        part = slice(at, at + 50_000)
        a, b = i[part], j[part]
        out[part] = np.einsum("ij,ij->i", x[a], x[b]) * (step[a] * step[b]) + most[part] >= threshold
    return out


def _met_before(all_cells: np.ndarray, ids: np.ndarray, cell: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs are compared in another cell: each pair counts in the first table where it meets, and there in one cell only."""
    lo, hi = np.where(ids[i] < ids[j], i, j), np.where(ids[i] < ids[j], j, i)
    chosen = np.zeros(len(i), dtype=np.int64)
    open_ = np.ones(len(i), dtype=bool)
    for t in range(TABLES):
        x, y = all_cells[lo, t], all_cells[hi, t]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
        met = open_ & shared.any(axis=1)
        chosen = np.where(met, x[np.arange(len(x)), shared.argmax(axis=1)], chosen)
        open_ &= ~met
    return chosen != cell[i]


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``, for links of at least ``threshold`` cosine.

    ``vectors`` has ``vec_id`` and ``embedding``. A vector that is null, empty,
    zero or holds a null or non-finite number links with nothing, and only
    vectors of one length are compared. Equal vectors link with each other and
    are looked up once. Rows with a null ``vec_id`` are left out, and of several rows with one id the
    least vector counts.
    """
    rows = vectors.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    usable = (
        F.col("embedding").isNotNull()
        & F.exists("embedding", lambda v: v != 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    )
    vector = F.when(usable, F.col("embedding").cast("array<double>"))
    rows = stored(rows.select("vec_id", F.xxhash64(vector).alias("h"), vector.alias("vector")))
    equal = rows.filter("vector IS NOT NULL").groupBy("h", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    distinct = equal.select("id", "weight", "vector")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
                where = cells(x)
                sketch, step, lost = sketches(x)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "weight": part.column("weight"),
                        "unit": pa.array([v.tobytes() for v in x], pa.binary()),
                        "cells": pa.array([c.tobytes() for c in where], pa.binary()),
                        "sketch": pa.array([v.tobytes() for v in sketch], pa.binary()),
                        "step": step,
                        "lost": lost,
                        "names": pa.array([np.unique(c).tolist() for c in where], pa.list_(pa.int64())),
                    }
                )

    placed = stored(distinct.mapInArrow(place, "id long, weight long, unit binary, cells binary, sketch binary, step double, lost double, names array<long>"))
    names = placed.select("id", F.explode("names").alias("grp"))
    units = block_pairs(names, BLOCK)

    def near(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        sketch, step, lost = table.column("sketch").to_pylist(), table.column("step").to_numpy(), table.column("lost").to_numpy()
        sizes = np.array([len(v) for v in sketch])
        ok = sizes[i] == sizes[j]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            place_of = np.zeros(len(sketch), dtype=np.int64)
            place_of[own] = np.arange(len(own))
            x = np.frombuffer(b"".join(sketch[k] for k in own), np.int8).reshape(len(own), -1)
            at = np.flatnonzero(ok & (sizes[i] == size))
            ok[at] = may_reach(threshold, x, step[own], lost[own], place_of[i[at]], place_of[j[at]])
        return ok

    likely = with_partners(units.join(placed.select("id", "sketch", "step", "lost"), "id"), near)

    def accept(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        unit, where = table.column("unit").to_pylist(), table.column("cells").to_pylist()
        sizes = np.array([len(u) for u in unit])
        ok = sizes[i] == sizes[j]
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            place_of = np.zeros(len(unit), dtype=np.int64)
            place_of[own] = np.arange(len(own))
            x = np.frombuffer(b"".join(unit[k] for k in own)).reshape(len(own), -1)
            at = np.flatnonzero(ok & (sizes[i] == size))
            for part in np.array_split(at, len(at) // 50_000 + 1):
                ok[part] = np.einsum("ij,ij->i", x[place_of[i[part]]], x[place_of[j[part]]]) >= threshold
        at = np.flatnonzero(ok)
        every = np.frombuffer(b"".join(where), dtype=np.int64).reshape(len(where), TABLES, -1)
        ok[at] = ~_met_before(every, table.column("id").to_numpy(), table.column("grp").to_numpy(), i[at], j[at])
        return ok

    found = stored(compare(likely.join(placed.select("id", "weight", "unit", "cells"), "id"), accept))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = (
        equal.join(links, "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select("h", "vector", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    )
    return rows.join(groups, ["h", "vector"], "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )
