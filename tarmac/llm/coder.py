"""Token-id files: adaptive context-mixing range coding in independent blocks.

A block holds the ids of consecutive documents. They are cut into up to
``LANES`` equal lanes that are coded in step, one id of every lane at a time, so
that numpy works on thousands of ids at once; all lanes teach and use one model.
The model mixes three predictions of the next id:

* order 2: the id seen last after the same two ids,
* order 1: the id seen last after the same id,
* order 0: all ids by how often they have occurred in the block.

The weight of the first two is how often such a prediction, at its present run
of successes, has been right so far. The mixed distribution drives a range coder
per lane. The decoder repeats the same steps, so nothing of the model is stored.

Files are Parquet: a row per block with its place and its coded bytes, which
start with a checksum. A damaged block is noticed and costs no other block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.text import text_slices
from tarmac.llm.tokens import tokenizer

BLOCK_IDS = 1 << 20
LANES = 2048
LANE_IDS = 256
REFRESH = 16
STREAKS = 8
PAIRS = 1 << 18
TOTAL = np.uint64(1 << 28)
LEAST = np.uint64(1 << 22)
MOST_COUNTED = 1 << 21
BOTTOM, TOP, WORD = np.uint64(1 << 32), np.uint64(1 << 48), np.uint64(16)
BLOCK_SCHEMA = "part int, block int, ids_before long, n_ids long, data binary"


class _Mixer:
    """The adaptive model. ``weigh`` gives this step's predictions, ``learn`` takes the ids that came."""

    def __init__(self, lanes: int, size: int):
        self.counts = np.ones(size, dtype=np.int64)
        self.after_one, self.after_two = np.zeros(size, np.int32), np.zeros(PAIRS, np.int32)
        self.runs = np.zeros(size, np.int8), np.zeros(PAIRS, np.int8)
        self.right, self.tried = np.full((2, STREAKS), 0.4), np.full((2, STREAKS), 2.0)
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.recent: list[np.ndarray] = []
        self._refresh()

    def _refresh(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
        while self.counts.sum() > MOST_COUNTED:
            self.counts = self.counts // 2 + 1
        self.below = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.uint64)
        self._at: np.ndarray | None = None

    @property
    def at(self) -> np.ndarray:
        """The id at each place of order 0's range."""
        if self._at is None:
            self._at = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        return self._at

    def weigh(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Predicted ids of orders 2 and 1 and the shares of ``TOTAL`` they get; the rest is order 0's."""
        self.two, self.one = self.after_two[self.pair], self.after_one[self.last]
        self.run_two, self.run_one = self.runs[1][self.pair], self.runs[0][self.last]
        chance = self.right / self.tried
        free = float(TOTAL - LEAST)
        share_two = chance[1] * free
        two = share_two[self.run_two]
        one = np.where(self.one == self.two, 0, (free - two) * chance[0][self.run_one])
        return self.two, self.one, two.astype(np.uint64), one.astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        for k, (guess, run, table, where) in enumerate(
            ((self.one, self.run_one, self.after_one, self.last), (self.two, self.run_two, self.after_two, self.pair))
        ):
            hit = guess == ids
            self.tried[k] += np.bincount(run, minlength=STREAKS)
            self.right[k] += np.bincount(run[hit], minlength=STREAKS)
            table[where] = ids
            self.runs[k][where] = np.where(hit, np.minimum(run + 1, STREAKS - 1), 0)
        self.pair = (self.last * 40503 + ids * 2654435) % PAIRS
        self.last = ids
        self.recent.append(ids)
        if len(self.recent) == REFRESH:
            self._refresh()


def _lanes(n: int) -> tuple[int, int]:
    lanes = int(min(LANES, max(1, n // LANE_IDS)))
    return lanes, -(-n // lanes)


def encode_ids(ids: np.ndarray) -> bytes:
    """Coded form of non-negative ids below 2**20."""
    n, size = len(ids), int(ids.max()) + 1 if len(ids) else 1
    lanes, steps = _lanes(n)
    grid = np.zeros(lanes * steps, dtype=np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Mixer(lanes, size)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(2**64 - 1))
    lane_of, words = [], []
    for now in grid:
        two, one, share_two, share_one = model.weigh()
        rest, total = TOTAL - share_two - share_one, model.below[-1]
        begin = model.below[now] * rest // total
        width = model.below[now + 1] * rest // total - begin
        begin += share_two + share_one
        is_two = (now == two) & (share_two > 0)
        is_one = (now == one) & (share_one > 0) & ~is_two
        begin = np.where(is_two, 0, np.where(is_one, share_two, begin)).astype(np.uint64)
        width = np.where(is_two, share_two, np.where(is_one, share_one, width))
        unit = span // TOTAL
        low, span = low + unit * begin, unit * width
        for at in _settle(low, span):
            lane_of.append(at)
            words.append((low[at] >> np.uint64(48)).astype("<u2"))
            low[at] <<= WORD
            span[at] <<= WORD
        model.learn(now)
    for _ in range(4):
        lane_of.append(np.arange(lanes))
        words.append((low >> np.uint64(48)).astype("<u2"))
        low <<= WORD
    lane = np.concatenate(lane_of)
    stream = np.concatenate(words)[np.argsort(lane, kind="stable")]
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    return np.array([n, size], dtype="<u8").tobytes() + sizes.tobytes() + stream.tobytes()


def _settle(low: np.ndarray, span: np.ndarray) -> Iterator[np.ndarray]:
    """Lanes whose highest 16 bits are final, again and again until every lane has room for the next id."""
    while True:
        fixed = (low ^ (low + span)) < TOP
        short = ~fixed & (span < BOTTOM)
        if short.any():
            span[short] = (~low[short] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        at = np.flatnonzero(fixed | short)
        if not len(at):
            return
        yield at


def decode_ids(data: bytes) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    n, size = (int(x) for x in np.frombuffer(data, "<u8", 2))
    lanes, steps = _lanes(n)
    sizes = np.frombuffer(data, "<u4", lanes, 16).astype(np.int64)
    words = np.frombuffer(data, "<u2", offset=16 + 4 * lanes).astype(np.uint64)
    words = np.append(words, np.uint64(0))
    at_word = np.cumsum(sizes) - sizes
    model = _Mixer(lanes, size)
    low, span, code = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(2**64 - 1)), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << WORD | words[at_word]
        at_word += 1
    grid = np.empty((steps, lanes), dtype=np.int64)
    for step in range(steps):
        two, one, share_two, share_one = model.weigh()
        rest, total = TOTAL - share_two - share_one, model.below[-1]
        unit = span // TOTAL
        value = np.minimum((code - low) // unit, TOTAL - np.uint64(1))
        guessed = share_two + share_one
        is_two, is_any = value < share_two, value < guessed
        inner = np.where(is_any, 0, value - guessed).astype(np.uint64)
        now = model.at[(((inner + np.uint64(1)) * total - np.uint64(1)) // rest).astype(np.int64)]
        now = np.where(is_two, two, np.where(is_any, one, now)).astype(np.int64)
        begin = model.below[now] * rest // total
        width = model.below[now + 1] * rest // total - begin
        begin = np.where(is_two, 0, np.where(is_any, share_two, begin + guessed)).astype(np.uint64)
        width = np.where(is_two, share_two, np.where(is_any, share_one, width))
        low, span = low + unit * begin, unit * width
        for at in _settle(low, span):
            code[at] = code[at] << WORD | words[at_word[at]]
            at_word[at] += 1
            low[at] <<= WORD
            span[at] <<= WORD
        grid[step] = now
        model.learn(now)
    return grid.T.ravel()[:n]


def encode_block(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """Checksum, document ids and lengths, and the coded ids."""
    body = np.array([len(doc_ids)], "<u8").tobytes() + doc_ids.astype("<i8").tobytes() + counts.astype("<u8").tobytes() + encode_ids(ids)
    return np.array([zlib.crc32(body)], "<u4").tobytes() + body


def decode_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths and all ids of a block; a block that fails its checksum raises ``ValueError``."""
    body = data[4:]
    if zlib.crc32(body) != int(np.frombuffer(data, "<u4", 1)[0]):
        raise ValueError("token block fails its checksum")
    n = int(np.frombuffer(body, "<u8", 1)[0])
    return np.frombuffer(body, "<i8", n, 8), np.frombuffer(body, "<u8", n, 8 + 8 * n).astype(np.int64), decode_ids(body[8 + 16 * n :])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Write the ids of all texts, each followed by ``end_id``, to new files at ``path`` in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; ``vocabulary`` is a tokenizer file
    that all executors can read. A null text is an empty one; rows without a ``doc_id`` are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = tokenizer(vocabulary), np.array([end_id], "<u4").tobytes()
        part, block, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, held = [], [], 0

        def finish() -> pa.RecordBatch:
            nonlocal block, before, held
            ids = np.frombuffer(b"".join(texts), "<u4")
            data = encode_block(np.array(doc_ids), np.array([len(t) // 4 for t in texts]), ids)
            row = pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before]), pa.array([len(ids)]), pa.array([data], pa.binary())],
                names=["part", "block", "ids_before", "n_ids", "data"],
            )
            block, before, held = block + 1, before + len(ids), 0
            doc_ids.clear()
            texts.clear()
            return row

        for batch in batches:
            for piece in text_slices(batch):
                for doc_id, ids in zip(piece.column("doc_id").to_pylist(), words.encode(piece.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= BLOCK_IDS:
                        yield finish()
        if held:
            yield finish()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("data")):
                doc_ids, counts, ids = decode_block(data.as_py())
                ids = ids.astype("<u4")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(start + ends - counts), pa.array(counts), pa.array([ids[e - c : e].tobytes() for c, e in zip(counts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(starts), "part").select((F.col("part_start") + F.col("ids_before")).alias("start"), "data")
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
