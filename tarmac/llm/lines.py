"""Reversible removal of lines that several documents share.

The exact state is a reference table: one row per line key and document that
holds it. From it follow, per key, the number of documents and the first one.
Beside it every shard of the key space has a cuckoo filter with the keys found
in at least two documents. A batch of documents asks the filters first, and only
lines that pass look into the exact table, so new text costs little more than
reading it. Documents can be taken out again: their references go, keys that
fall back to one document leave the filters, and their lines return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import SPACE, mix, span_hashes, stored, text_bytes, text_slices

SHORTEST = 10
SHARD_LINES = 500_000
SLOTS = 4
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints, with removal; about 1 in 8,000 unknown keys passes.

    A fingerprint lies in one of two buckets of ``SLOTS`` and pushes another one
    on to its second bucket when both are full. Those without a place after
    ``MOVES`` pushes are kept in ``stash`` with their bucket, so none is ever lost.
    """

    MOVES = 50

    def __init__(self, slots: np.ndarray, stash: np.ndarray):
        self.slots, self.stash = slots, stash

    @classmethod
    def sized(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for about ``keys`` keys."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, keys) / (0.8 * SLOTS)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16), np.zeros(0, dtype=np.int64))

    @classmethod
    def from_bytes(cls, slots: bytes, stash: bytes) -> CuckooFilter:
        return cls(np.frombuffer(slots, np.uint16).reshape(-1, SLOTS).copy(), np.frombuffer(stash, np.int64))

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = mix(keys)
        return (h >> np.uint64(20)).astype(np.int64) & (len(self.slots) - 1), (h % np.uint64(65535)).astype(np.uint16) + np.uint16(1)

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ ((mix(print_.astype(np.uint64)) >> np.uint64(8)).astype(np.int64) & (len(self.slots) - 1))

    def insert(self, keys: np.ndarray) -> None:
        bucket, print_ = self._place(keys)
        for move in range(self.MOVES):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.slots[bucket, slot] == 0)
                    put = free[np.unique(bucket[free], return_index=True)[1]]
                    self.slots[bucket[put], slot] = print_[put]
                    bucket, print_ = np.delete(bucket, put), np.delete(print_, put)
                bucket = self._other(bucket, print_)
            if not len(bucket):
                return
            pushed = np.unique(bucket, return_index=True)[1]
            slot = move % SLOTS
            out = self.slots[bucket[pushed], slot]
            self.slots[bucket[pushed], slot] = print_[pushed]
            print_[pushed] = out
            bucket[pushed] = self._other(bucket[pushed], out)
        self.stash = np.concatenate([self.stash, bucket << 16 | print_])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bucket, print_ = self._place(keys)
        found = np.zeros(len(keys), dtype=bool)
        for place in (bucket, self._other(bucket, print_)):
            found |= (self.slots[place] == print_[:, None]).any(axis=1) | np.isin(place << 16 | print_, self.stash)
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted, each once."""
        first, prints = self._place(keys)
        for bucket, other, print_ in zip(first, self._other(first, prints), prints):
            for place in (bucket, other):
                at = np.flatnonzero(self.slots[place] == print_)
                stashed = np.flatnonzero(self.stash == (place << 16 | int(print_)))
                if len(at):
                    self.slots[place, at[0]] = 0
                elif len(stashed):
                    self.stash = np.delete(self.stash, stashed[0])
                else:
                    continue
                break


class LineIndex(NamedTuple):
    """``references``: ``key, doc_id``; ``filters``: ``shard, slots, stash``, one row for each of ``shards``."""

    references: DataFrame
    filters: DataFrame
    shards: int


def line_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 128-bit name of every line's key as two columns, whether it is long enough to count, and each text's first line.

    The key is the line without white space at its ends and with A-Z in lower case.
    """
    raw, offsets = text_bytes(texts)
    # One line end after each text makes every line, the last one too, end with one.
    raw = np.insert(LOWER[raw], offsets[1:], 10)
    ends = np.flatnonzero(raw == 10)
    starts = np.append(0, ends[:-1] + 1)
    solid = np.flatnonzero(~SPACE[raw])
    first, stop = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    blank = first == stop
    solid = np.append(solid, 0)
    begin, end = np.where(blank, starts, solid[first]), np.where(blank, starts, solid[stop - 1] + 1)
    characters = np.append(0, np.cumsum(raw & 0xC0 != 0x80))
    names = np.column_stack([span_hashes(raw, begin, end), span_hashes(raw ^ np.uint8(0xA5), begin, end)])
    return names, characters[end] - characters[begin] >= SHORTEST, np.searchsorted(ends, offsets + np.arange(len(offsets)))


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            names, counts, bounds = line_keys(part.column("text"))
            owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
            at = np.flatnonzero(counts)
            at = at[np.unique(np.column_stack([owner, names])[at], axis=0, return_index=True)[1]] if len(at) else at
            keys = pa.Array.from_buffers(pa.binary(16), len(at), [None, pa.py_buffer(names[at].tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([keys, part.column("doc_id").take(pa.array(owner[at]))], names=["key", "doc_id"])


def _shards(references: DataFrame) -> int:
    """As many shards as keep each at about ``SHARD_LINES`` references, and enough for every core."""
    least = int(references.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-references.count() // SHARD_LINES))


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def line_references(docs: DataFrame) -> DataFrame:
    """Each line key once per document that holds it."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    return rows.mapInArrow(_references, "key binary, doc_id long")


def _repeated(references: DataFrame) -> DataFrame:
    counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))
    return counts.filter("n_docs > 1")


_FILTER = "shard int, slots binary, stash binary"


def _row(shard: int, cuckoo: CuckooFilter) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "slots": [cuckoo.slots.tobytes()], "stash": [cuckoo.stash.tobytes()]})


def build_filters(references: DataFrame, shards: int) -> DataFrame:
    """New filters holding every key that at least two documents have."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cuckoo = CuckooFilter.sized(2 * len(rows))
        cuckoo.insert(rows["h"].to_numpy().view(np.uint64))
        return _row(key[0], cuckoo)

    return _repeated(references).select(_shard(F.col("key"), shards).alias("shard"), F.xxhash64("key", F.lit(1)).alias("h")).groupBy("shard").applyInPandas(build, _FILTER)


def index_lines(docs: DataFrame) -> LineIndex:
    """An index of ``docs``, which have ``doc_id`` and ``text``; each document comes once."""
    references = stored(line_references(docs))
    return _indexed(references)


def _indexed(references: DataFrame) -> LineIndex:
    shards = _shards(references)
    return LineIndex(references, stored(build_filters(references, shards)), shards)


def _changed(index: LineIndex, references: DataFrame, keys: DataFrame) -> LineIndex:
    """The index with new references; filters of shards gain or lose those of ``keys`` whose standing changed.

    An index that has outgrown its shards twofold gets new filters instead.
    """
    if _shards(references) > 2 * index.shards:
        return _indexed(references)
    touched = keys.select("key").distinct()
    before = _repeated(index.references.join(touched, "key", "left_semi")).select("key", F.lit(1).alias("was"))
    after = _repeated(references.join(touched, "key", "left_semi")).select("key", F.lit(1).alias("is"))
    turns = before.join(after, "key", "full").filter("was IS NULL OR is IS NULL")
    turns = turns.select(_shard(F.col("key"), index.shards).alias("shard"), F.xxhash64("key", F.lit(1)).alias("h"), F.col("is").isNotNull().alias("add"))

    def update(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        h, add = new["h"].to_numpy().view(np.uint64), new["add"].to_numpy(dtype=bool)
        cuckoo = CuckooFilter.from_bytes(old["slots"][0], old["stash"][0]) if len(old) else CuckooFilter.sized(2 * len(h))
        cuckoo.remove(h[~add])
        cuckoo.insert(h[add])
        return _row(key[0], cuckoo)

    filters = index.filters.groupBy("shard").cogroup(turns.groupBy("shard")).applyInPandas(update, _FILTER)
    return LineIndex(references, stored(filters), index.shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with more documents, none of which it has yet."""
    new = stored(line_references(docs))
    return _changed(index, index.references.unionByName(new), new)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index without the documents whose ``doc_id`` is in ``ids``."""
    gone = index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return _changed(index, stored(index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti")), gone)


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without lines that an earlier document of the index holds too, and with ``n_lines`` and ``n_dropped``.

    A line goes where its key has at least ``SHORTEST`` characters, at least two
    indexed documents hold it and this is not the one with the smallest id. All
    copies of such a line within a document share its fate. A null or empty text
    is one empty line and comes back empty; a row without ``doc_id`` keeps its lines.
    Columns of ``docs`` named like the two new ones are replaced.
    """
    own = line_references(docs)
    asked = own.select("key").distinct().select("key", _shard(F.col("key"), index.shards).alias("shard"), F.xxhash64("key", F.lit(1)).alias("h"))

    def probe(key: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(filters):
            return keys.iloc[:0][["key"]]
        cuckoo = CuckooFilter.from_bytes(filters["slots"][0], filters["stash"][0])
        return keys.loc[cuckoo.holds(keys["h"].to_numpy().view(np.uint64)), ["key"]]

    suspects = stored(asked.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(probe, "key binary"))
    held = _repeated(index.references.join(suspects, "key", "left_semi")).select("key", "first_doc")
    gone = own.join(held, "key").filter("doc_id <> first_doc").groupBy("doc_id").agg(F.collect_set("key").alias("_gone"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    new = docs.select(*kept).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, _, bounds = line_keys(part.column("text"))
                out, dropped = [], []
                for text, keys, first, stop in zip(part.column("text").to_pylist(), part.column("_gone").to_pylist(), bounds[:-1], bounds[1:]):
                    gone = set(keys or ())
                    stay = [x for x, name in zip((text or "").split("\n"), names[first:stop]) if name.tobytes() not in gone] if gone else None
                    out.append(text or "" if stay is None else "\n".join(stay))
                    dropped.append(0 if stay is None else int(stop - first) - len(stay))
                columns = [pa.array(out, pa.string()) if c == "text" else part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(bounds)), pa.array(dropped, pa.int64())], names=[*kept, "n_lines", "n_dropped"])

    return docs.select(*kept).join(gone, "doc_id", "left").select(*kept, "_gone").mapInArrow(rebuild, new.schema)
