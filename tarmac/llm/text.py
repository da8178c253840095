"""Arrow and numpy helpers shared by the corpus operators.

Texts reach Python as Arrow batches. ``text_slices`` cuts a batch so that a
task holds the temporary arrays of a few megabytes of text at a time, however
many rows a batch has; one long text is a slice of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir

SLICE_BYTES = 2_000_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    Later steps then start from compressed columns on shared storage, so a lost
    executor costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``column`` holds at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def zipped_texts(df: DataFrame) -> DataFrame:
    """``df`` with each ``text`` as a zstd frame, for joins that send whole texts over the network.

    The shuffle's own fast compression leaves words about half as large again. Nulls stay.
    """
    others = [c for c in df.columns if c != "text"]

    def zip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            frames = [codec.compress(t.as_py().encode()) if t.is_valid else None for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(frames, pa.binary())], names=[*others, "text"])

    return df.mapInArrow(zip_batches, df.select(*others, F.col("text").cast("binary")).schema)


def unzipped_slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Like ``text_slices``, for a batch whose texts were zipped: only one slice is unzipped at a time."""
    codec = zstandard.ZstdDecompressor()
    at = batch.schema.get_field_index("text")
    frames = batch.column(at)
    sizes = np.array([zstandard.frame_content_size(f.as_py()) if f.is_valid else 0 for f in frames], dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        texts = [codec.decompress(f.as_py()).decode() if f.is_valid else None for f in frames.slice(start, stop - start)]
        yield batch.slice(start, stop - start).set_column(at, "text", pa.array(texts, pa.string()))
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` in one array, and where each text starts (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0x9E3779B97F4A7C15 | 5
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 4096)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
        if size > 4 * SLICE_BYTES:
            return _powers.pop("up")[:n], _powers.pop("down")[:n]
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte string ``raw[start:end]``, equal for equal strings wherever they lie."""
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[raw] * up[: len(raw)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes without white space), and the first word of each text."""
    solid = ~SPACE[raw]
    first = np.zeros(len(raw) + 1, dtype=bool)
    first[offsets] = True
    before = np.concatenate([[False], solid[:-1]]) if len(raw) else solid
    starts = np.flatnonzero(solid & (~before | first[:-1]))
    after = np.concatenate([solid[1:], [False]]) if len(raw) else solid
    ends = np.flatnonzero(solid & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, with new text bounds.

    A text of fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out[-1]) - np.repeat(out[:-1], made) + np.repeat(bounds[:-1], made)
    stop = np.repeat(bounds[1:], made)
    total = np.zeros(len(at), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for _ in range(size):
            inside = at < stop
            total = total * np.uint64(BASE) + np.where(inside, words[np.minimum(at, len(words) - 1)], 0) if len(words) else total
            at = at + 1
    return mix(total), out
