"""Exact removal of long repeated passages by a depth-limited radix sort of suffixes.

Two suffixes matter to each other only through their first ``WINDOW`` bytes, so
the sort stops there: suffixes in one group after the last pass start the same
window, and a group of two or more is a repeated window.

Passes go from the most significant digit down, and groups of one leave at once.
The first digit is a byte string that every window names by itself: the one of
``DIGIT`` bytes in it with the least hash. Neighbouring suffixes mostly name the
same one and travel as one run, a row per run instead of per byte. The second
digit is all the bytes of a run; runs that agree on it are repeated as a whole.
Only suffixes of runs that share the first digit but not the second are then
told apart one by one, on their whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import BYTE_CODES, mix, powers, stored, text_bytes, text_slices, unzipped_slices, zipped_texts

WINDOW = 200
DIGIT = 80


def _string_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes from each position on, as far as there are that many."""
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[raw] * up[: len(raw)], dtype=np.uint64, out=sums[1:])
    n = max(0, len(raw) - size + 1)
    return mix((sums[size : size + n] - sums[:n]) * down[:n])


def suffix_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes that name the same first digit.

    Gives, per run, the text it lies in, its first suffix within that text, the
    number of suffixes, and the two digits. Only suffixes of at least ``WINDOW``
    bytes take part.
    """
    digits = _string_hashes(raw, DIGIT)
    n = len(raw) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int32, np.int32, np.int64, np.int64))
    # The least 32-bit hash of each window wins, the leftmost one among equals.
    least = (digits & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(digits), dtype=np.uint64)
    width, reach = WINDOW - DIGIT + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    named = (least[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + WINDOW <= offsets[1:][text]
    new = np.ones(n, dtype=bool)
    new[1:] = (named[1:] != named[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    edges = np.flatnonzero(np.append(new | ~inside, True))
    last = edges[np.searchsorted(edges, first, side="right")]
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[raw] * up[: len(raw)], dtype=np.uint64, out=sums[1:])
    second = mix((sums[last + WINDOW - 1] - sums[first]) * down[first] + mix((named[first] - first).astype(np.uint64)))
    return (
        text[first],
        (first - offsets[text[first]]).astype(np.int32),
        (last - first).astype(np.int32),
        digits[named[first]].view(np.int64),
        second.view(np.int64),
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            text, first, count, digit, rest = suffix_runs(*text_bytes(part.column("text")))
            ids = part.column("doc_id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (first, count, digit, rest))], names=["doc_id", "first", "count", "digit", "rest"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the listed runs with the hash of its whole window."""
    for batch in batches:
        for part in unzipped_slices(batch):
            raw, offsets = text_bytes(part.column("text"))
            hashes = _string_hashes(raw, WINDOW)
            runs = part.column("runs").combine_chunks() if isinstance(part.column("runs"), pa.ChunkedArray) else part.column("runs")
            owner = np.repeat(np.arange(part.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            fields = runs.flatten()
            first, count, alone = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            text = np.repeat(owner, count)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(text)),
                    pa.array(at.astype(np.int32)),
                    pa.array(np.repeat(alone, count).astype(bool)),
                    pa.array(hashes[offsets[text] + at].view(np.int64)),
                ],
                names=["doc_id", "first", "alone", "window"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``first``, ``count``): suffixes ``first`` to ``first + count - 1`` of the text start a repeated window.

    ``docs`` has ``doc_id``, each once, and ``text``; positions are UTF-8 bytes.
    """
    runs = docs.mapInArrow(_runs, "doc_id long, first int, count int, digit long, rest long")
    groups = runs.groupBy("digit").agg(F.count(F.lit(1)).alias("n"), F.min("rest").alias("low"), F.max("rest").alias("high")).filter("n > 1")
    groups = stored(groups.select("digit", (F.col("low") == F.col("high")).alias("same")))
    shared = stored(runs.join(groups, "digit"))
    split = shared.filter("NOT same")
    classes = split.groupBy("digit", "rest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "first", "count")).alias("run"))
    classes = stored(classes)
    whole = shared.filter("same").select("doc_id", "first", "count")
    within = split.join(classes.filter("n > 1").select("digit", "rest"), ["digit", "rest"]).select("doc_id", "first", "count")
    listed = classes.select("run.*", (F.col("n") == 1).alias("alone")).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "alone")).alias("runs"))
    windows = zipped_texts(docs).join(listed, "doc_id").mapInArrow(_windows, "doc_id long, first int, alone boolean, window long")
    windows = stored(windows)
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
    single = windows.filter("alone").join(twice, "window").select("doc_id", "first", F.lit(1).alias("count"))
    return whole.unionByName(within).unionByName(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without every byte that lies in a ``WINDOW``-byte string which starts anywhere else as well.

    Strings are judged on the texts as given, in the same or another document,
    and overlapping ones count; they never reach across two documents. ``text``
    becomes ``kept`` (binary: a cut may fall inside a character), with ``n_bytes``
    before, ``n_removed`` and ``n_spans``, the number of gaps. A null text counts
    as an empty one, and a document without ``doc_id`` stays whole. Other columns stay, but for those named like the new ones.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND length(text) > 0")
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("_spans"))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [c for c in docs.columns if c not in ("text", *new)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in unzipped_slices(batch):
                kept, sizes, removed, gaps = [], [], [], []
                for text, spans in zip(part.column("text"), part.column("_spans")):
                    raw = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                    gone = np.zeros(len(raw) + 1, dtype=np.int64)
                    if spans.is_valid:
                        first, count = (spans.values.field(i).to_numpy() for i in range(2))
                        np.add.at(gone, first, 1)
                        np.add.at(gone, first + count + WINDOW - 1, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    kept.append(raw[~gone].tobytes())
                    sizes.append(len(raw))
                    removed.append(int(gone.sum()))
                    gaps.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                columns = [*(part.column(c) for c in others), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, gaps))]
                yield pa.RecordBatch.from_arrays(columns, names=[*others, *new])

    zero = F.lit(0).cast("long")
    schema = docs.select(*others).withColumns({"kept": F.lit(b""), "n_bytes": zero, "n_removed": zero, "n_spans": zero}).schema
    return zipped_texts(docs.select(*others, "text")).join(spans, "doc_id", "left").select(*others, "text", "_spans").mapInArrow(cut, schema)
