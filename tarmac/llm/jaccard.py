"""Join of similar texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one class. Classes that agree on all hashes of
a MinHash band are candidates. Candidate pairs are then compared a few MinHash
values at a time: given the matches so far, the posterior probability that the
similarity reaches the threshold is known, and a pair is dropped when it falls
below ``TOLERANCE``. What is left is verified on the whole n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import block_pairs, compare
from tarmac.llm.text import mix, shingles, span_hashes, stored, text_bytes, text_slices, word_spans
from tarmac.operators.graph import component_labels

WORDS = 5
THRESHOLD = 0.8
BANDS = 25
ROWS = 5
STEP = 25
TOLERANCE = 1e-5
BLOCK = 256


def _minhash(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values, shaped (texts, BANDS * ROWS), of the non-empty sets that begin at ``starts``."""
    keys = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)).astype(np.uint32)
    out = np.empty((len(starts), BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        h = (grams ^ keys[2 * k]) * (keys[2 * k + 1] | np.uint32(1))
        h ^= h >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(h * np.uint32(0x2C1B3C6D), starts)
    return out


def least_matches(threshold: float) -> list[int]:
    """After each ``STEP`` MinHash values, the fewest matches with which a pair may still reach ``threshold``.

    With a uniform prior, m matches among n values give the similarity a
    Beta(m + 1, n - m + 1) posterior; its tail above the threshold is a binomial sum.
    """
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        tail = np.cumsum([math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(n + 2)])
        out.append(int(np.argmax(tail[: n + 1] >= TOLERANCE)))
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text that has a word: its id, its sorted distinct n-gram hashes and its MinHash values."""
    for batch in batches:
        for part in text_slices(batch, limit=500_000):
            raw, offsets = text_bytes(pc.utf8_lower(part.column("text")))
            starts, ends, bounds = word_spans(raw, offsets)
            if not len(starts):
                continue
            grams, bounds = shingles(span_hashes(raw, starts, ends), bounds, WORDS)
            grams = (grams >> np.uint64(32)).astype(np.uint32)
            full = np.flatnonzero(np.diff(bounds))
            owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
            both = np.unique((owner << np.uint64(32)) | grams)
            grams, owner = both.astype(np.uint32), both >> np.uint64(32)
            first = np.searchsorted(owner, full.astype(np.uint64))
            last = np.append(first[1:], len(grams))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": part.column("id").take(pa.array(full)),
                    "grams": pa.array([grams[a:b].tobytes() for a, b in zip(first, last)], pa.binary()),
                    "mins": pa.array([m.tobytes() for m in _minhash(grams, first)], pa.binary()),
                }
            )


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mins = np.frombuffer(b"".join(batch.column("mins").to_pylist()), dtype=np.uint32).reshape(batch.num_rows, BANDS, ROWS)
        name = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (batch.num_rows, 1))
        for r in range(ROWS):
            name = mix(name * np.uint64(31) + mins[:, :, r])
        ids = np.repeat(batch.column("id").to_numpy(), BANDS)
        yield pa.RecordBatch.from_pydict({"id": ids, "band": name.ravel().view(np.int64)})


def _overlaps(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact sizes of the common n-gram sets of the pairs."""
    sets = [np.frombuffer(g, dtype=np.uint32) for g in table.column("grams").to_pylist()]
    out = np.empty(len(i), dtype=np.int64)
    edge = np.append(np.flatnonzero(np.diff(table.column("grp").to_numpy())) + 1, len(sets))
    unit = np.searchsorted(edge, i, side="right")
    order = np.argsort(unit, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(unit[order])) + 1):
        if len(part) <= 3:
            out[part] = [len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in zip(i[part], j[part])]
            continue
        rows, back = np.unique(np.concatenate([i[part], j[part]]), return_inverse=True)
        grams = np.concatenate([sets[r] for r in rows])
        owner = np.repeat(np.arange(len(rows)), [len(sets[r]) for r in rows])
        _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
        column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
        common = np.zeros((len(rows), len(rows)), dtype=np.float32)
        for low in range(0, int(column.max()) + 1, 4096):
            here = (column >= low) & (column < low + 4096)
            x = np.zeros((len(rows), 4096), dtype=np.float32)
            x[owner[here], column[here] - low] = 1
            common += x @ x.T
        out[part] = common[back[: len(part)], back[len(part) :]]
    return out


def join_similar(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id``, ``class_id``, ``n_links``, ``component_id`` and ``kept``.

    ``docs`` has ``doc_id`` and ``text``. Words are runs without white space, in
    lower case; the n-grams are of ``WORDS`` words, or all words of a shorter
    text. ``class_id`` is the least id with the same n-gram set, ``n_links``
    the number of other documents at least ``threshold`` similar, equal ones
    included, ``component_id`` the least id reachable over links, and ``kept``
    marks the one document of each component that has that id. Texts that are
    null or have no word link with nothing. Rows with a null ``doc_id`` are
    left out, and repeated ids count once, with their greatest text.
    """
    ids = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = stored(ids.mapInArrow(_describe, "id long, grams binary, mins binary"))
    prints = sets.select("id", F.xxhash64("grams").alias("h"), F.xxhash64("mins", F.length("grams")).alias("h2"))
    prints = prints.groupBy("id").agg(F.max(F.struct("h", "h2")).alias("p")).select("id", "p.h", "p.h2")
    classes = prints.groupBy("h", "h2").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("weight"))
    classes = stored(classes)
    reps = classes.select(F.col("rep").alias("id"), "h", "weight")

    # Candidate groups: classes joined by any common band, each held together by the band's least id.
    bands = sets.select("id", "mins").mapInArrow(_bands, "id long, band long").join(reps.select("id"), "id")
    low = bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stars = bands.join(low, "band").filter("id <> b").select(F.col("id").alias("a"), "b").distinct()
    groups = stored(component_labels(stars))
    members = (
        sets.join(groups.select(F.col("node").alias("id"), F.col("component").alias("grp")), "id")
        .join(reps, "id")
        .filter(F.xxhash64("grams") == F.col("h"))
        .drop("h")
        .dropDuplicates(["id"])
    )
    fewest = least_matches(threshold)

    def accept(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        mins = np.frombuffer(b"".join(table.column("mins").to_pylist()), dtype=np.uint32).reshape(table.num_rows, -1)
        alive, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int64)
        for step, least in enumerate(fewest):
            cut = slice(step * STEP, (step + 1) * STEP)
            part = mins[:, cut]
            matches = matches + np.concatenate([(part[i[x]] == part[j[x]]).sum(axis=1) for x in np.array_split(alive, len(alive) // 50_000 + 1)])
            alive, matches = alive[matches >= least], matches[matches >= least]
        out = np.zeros(len(i), dtype=bool)
        if len(alive):
            sizes = np.array([len(g) // 4 for g in table.column("grams").to_pylist()])
            common = _overlaps(table, i[alive], j[alive])
            out[alive] = common >= threshold * (sizes[i[alive]] + sizes[j[alive]] - common) - 1e-9
        return out

    found = stored(compare(block_pairs(members, BLOCK), accept))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.filter("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    per_class = (
        classes.join(links.withColumnRenamed("id", "rep"), "rep", "left")
        .join(labels.withColumnRenamed("node", "rep"), "rep", "left")
        .select("h", "h2", "rep", F.coalesce("component", "rep").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"))
    )
    known = prints.join(per_class, ["h", "h2"]).select(F.col("id").alias("doc_id"), "rep", "links", "component")
    return (
        ids.select(F.col("id").alias("doc_id")).distinct()
        .join(known, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("rep", "doc_id").alias("class_id"),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "doc_id").alias("component_id"),
            (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )
