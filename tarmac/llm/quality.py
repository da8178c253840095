"""Quality scores from preference pairs: a Bradley-Terry model over how a text is written.

A good text should beat a bad one: for a pair the model's probability is the
logistic function of the difference of the two scores, and a score is linear in
the features below. They describe style (which kinds of characters follow each
other, repetition, word and line lengths), not topic or language, so scoring
needs one pass and no vocabulary. The model is fitted on every labelled text.
Texts are dealt by hash to groups of a few thousand, where good ones meet bad
ones; each step of the fit sums over all groups.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import SPACE, span_hashes, stored, text_bytes, text_slices, word_spans

GROUP_TEXTS = 4000
OPPONENTS = 8
# Texts of the rarer label go to several groups where there are fewer than this for each.
LEAST_IN_GROUP = 64
THRESHOLD = 0.3

# Kinds of bytes: other control, white space, line end, lower, upper, digit, sentence marks, quotes and brackets,
# other symbols, and bytes of non-ASCII letters.
KINDS = 10
KIND = np.zeros(256, dtype=np.int64)
KIND[SPACE] = 1
KIND[10] = 2
KIND[33:127] = 8
KIND[97:123], KIND[65:91], KIND[48:58] = 3, 4, 5
KIND[[ord(c) for c in ".,;:?"]] = 6
KIND[[ord(c) for c in "\"'()[]-"]] = 7
KIND[128:] = 9
N_FEATURES = KINDS * KINDS + 9


def style_features(texts: pa.Array) -> np.ndarray:
    """One row of ``N_FEATURES`` numbers per text; null and empty texts give all zeros but the constant."""
    raw, offsets = text_bytes(texts)
    n, sizes = len(texts), np.diff(offsets)
    out = np.zeros((n, N_FEATURES))
    out[:, -1] = 1
    if not len(raw):
        return out
    doc = np.repeat(np.arange(n), sizes)
    kinds = KIND[raw]
    same = doc[1:] == doc[:-1]
    pairs = (doc[1:] * KINDS + kinds[1:]) * KINDS + kinds[:-1]
    out[:, : KINDS * KINDS] = np.bincount(pairs[same], minlength=n * KINDS * KINDS).reshape(n, -1)
    out[:, : KINDS * KINDS] = np.sqrt(out[:, : KINDS * KINDS] / np.maximum(sizes, 1)[:, None])
    starts, ends, bounds = word_spans(raw, offsets)
    words = np.maximum(np.diff(bounds), 1)
    if len(starts):
        h, owner = span_hashes(raw, starts, ends), np.repeat(np.arange(n), np.diff(bounds))
        order = np.lexsort((h, owner))
        new = np.ones(len(h), dtype=bool)
        new[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        distinct = np.bincount(owner[order][new], minlength=n)
        again = np.zeros(len(h), dtype=bool)
        again[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])
        run = np.bincount(owner[again], minlength=n)
        length = np.bincount(owner, weights=ends - starts, minlength=n) / words
        square = np.bincount(owner, weights=(ends - starts) ** 2.0, minlength=n) / words
        lines = np.bincount(doc[raw == 10], minlength=n) + 1
        more = [distinct / words, distinct / np.sqrt(words) / 10, run / words, run > 2, length / 10]
        more += [np.sqrt(np.maximum(square - length**2, 0)) / 10, np.log1p(words) / 10, np.log1p(words / lines) / 10]
        out[:, KINDS * KINDS : -1] = np.column_stack(more)
    return out


def _matrix(rows: bytes) -> np.ndarray:
    return np.frombuffer(rows, np.float32).reshape(-1, N_FEATURES).astype(float)


def _over_groups(groups: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray], merge: np.ufunc = np.add) -> np.ndarray:
    """``measure`` of the good and bad rows of every group, merged over all groups. A task sends on one array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for good, bad in zip(batch.column("good"), batch.column("bad")):
                own = measure(_matrix(good.as_py()), _matrix(bad.as_py()))
                found = own if found is None else merge(found, own)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"task": pa.array([TaskContext.get().partitionId()], pa.int32()), "found": pa.array([found.tobytes()], pa.binary())})

    # In order of tasks, so that rounding is the same in every run.
    parts = sorted(groups.mapInArrow(run, "task int, found binary").collect())
    return functools.reduce(merge, (np.frombuffer(p.found) for p in parts))


def _slope(w: np.ndarray, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Number of pairs of a group, then gradient and curvature of their logistic loss at ``w``.

    Every row meets ``OPPONENTS`` rows of the other side, spread evenly.
    """
    if not len(good) or not len(bad):
        return np.zeros(1 + len(w) + len(w) ** 2)
    n = max(len(good), len(bad))
    at = np.arange(n * OPPONENTS)
    diff = good[at % len(good)] - bad[(at * 7 + at // n) % len(bad)]
    p = 1 / (1 + np.exp(-np.clip(diff @ w, -35, 35)))
    return np.concatenate([[len(diff)], diff.T @ (p - 1), ((diff * (p * (1 - p))[:, None]).T @ diff).ravel()])


def _parting(groups: DataFrame, w: np.ndarray) -> float:
    """The score that parts the labels: with both weighted alike, half of all scores are below it."""

    def ends(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        s = np.concatenate([good @ w, bad @ w])
        return np.array([s.min(), -s.max()])

    low, high = _over_groups(groups, ends, np.minimum) * [1, -1]
    high, n = np.nextafter(high, np.inf), None
    for _ in range(4):
        edges = np.linspace(low, high, 1001)
        below = _over_groups(groups, lambda good, bad: np.concatenate([np.searchsorted(np.sort(x @ w), edges) for x in (good, bad)]).astype(float)).reshape(2, -1)
        n = below[:, -1:] if n is None else n
        at = max(1, int(np.argmax((below / n).mean(axis=0) >= 0.5 - 1e-9)))
        low, high = edges[at - 1], edges[at]

    def beside(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        s = np.concatenate([good @ w, bad @ w])
        return np.array([(-s[s < high]).min(initial=np.inf), s[s >= high].min(initial=np.inf)])

    last, following = _over_groups(groups, beside, np.minimum) * [-1, 1]
    return (last + following) / 2 if np.isfinite(following) else last


def fit_preferences(groups: DataFrame, ridge: float = 1e-4) -> np.ndarray:
    """Weights under which good rows beat bad rows of their group, by Newton's method on the logistic loss.

    ``groups`` has a row per group: the features of its ``good`` and its ``bad``
    texts as 32-bit floats. The last weight, on the constant, shifts scores so that
    the one which parts the labels lands on ``THRESHOLD``.
    """
    w = np.zeros(N_FEATURES)
    for _ in range(30):
        n, *sums = _over_groups(groups, functools.partial(_slope, w))
        gradient = np.array(sums[: len(w)]) / n + ridge * w
        curve = np.reshape(sums[len(w) :], (len(w), -1)) / n + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, gradient)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    w[-1] += np.log(THRESHOLD / (1 - THRESHOLD)) - _parting(groups, w)
    return w


def learn_quality(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from all ``labels`` (``doc_id``, ``quality``) over the texts of ``docs``.

    Without texts of both labels there is nothing to compare; all scores are then 0.5.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                x = style_features(part.column("text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([r.tobytes() for r in x], pa.binary())], names=["doc_id", "x"])

    # Features are far smaller than texts, so they are what the join sends over the network.
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    described = texts.mapInArrow(describe, texts.select("doc_id", F.lit(b"").alias("x")).schema)
    rated = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = stored(described.join(rated, "doc_id").select(F.xxhash64("doc_id").alias("h"), "quality", "x"))
    n = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    if len(n) < 2:
        return np.zeros(N_FEATURES)
    size = -(-max(n.values()) // GROUP_TEXTS)
    copies = {q: min(size, -(-LEAST_IN_GROUP * size // n[q])) for q in n}
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = rows.select("*", copy.alias("copy")).select(F.pmod(F.pmod("h", F.lit(size)) + F.col("copy"), F.lit(size)).alias("grp"), "quality", "x")

    def pack(table: pa.Table) -> pa.Table:
        quality, x = table.column("quality").to_pylist(), table.column("x").to_pylist()
        sides = [b"".join(sorted(r for r, q in zip(x, quality) if q == side)) for side in (1, 0)]
        return pa.table({name: pa.array([rows], pa.binary()) for name, rows in zip(("good", "bad"), sides)})

    return fit_preferences(stored(dealt.groupBy("grp").applyInArrow(pack, "good binary, bad binary")))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``quality_score`` in 0 to 1; ``THRESHOLD`` and above is good. A null text scores as an empty one."""
    kept = [c for c in docs.columns if c != "quality_score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                s = 1 / (1 + np.exp(-np.clip(style_features(part.column("text")) @ weights, -35, 35)))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(s)], names=[*kept, "quality_score"])

    schema = docs.select(*kept).withColumn("quality_score", F.lit(0.0)).schema
    return docs.select(*kept).mapInArrow(score, schema)
