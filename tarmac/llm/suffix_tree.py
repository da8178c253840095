"""Language-model scores from a probabilistic suffix tree over words.

A state of the tree is a context of zero to ``DEPTH`` words with a distribution
over the next word. The empty context knows every word of the training texts. A
longer one gives the words that followed it at least ``LEAST_TIMES`` times their
discounted share and spreads the rest like its suffix does, so probabilities sum
to one. It stays only if it pays: the divergence of its distribution from that of
its suffix, times how often it occurs, must reach ``LEAST_GAIN`` nats, both taken
from the tree before any context is dropped. A word is scored by the longest
context before it that is a state.

Texts are read once into blocks of word numbers. No process ever holds the tree.
Three times each block sends a number for every n-gram or context in it to the
shard that the key's hash falls in, and gets back the sum over all blocks: first
how often the n-gram occurs, then what the context leaves to its suffix, then what
the context gains. A key is sent once per block, so frequent ones burden no shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import mix, span_hashes, stored, text_bytes, text_slices, word_spans

DEPTH = 2
LEAST_TIMES = 2
LEAST_GAIN = 4.0
DISCOUNT = 0.5
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 2_000_000
END = np.uint64(0x5851F42D4C957F2D)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BLOCK = "block long, docs binary, held binary, sizes binary, vocabulary binary, words binary, n_train long, n_words long"


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, each text closed by ``END``, and the number per text."""
    raw, offsets = text_bytes(part.column("text"))
    raw = LOWER[raw]
    starts, ends, bounds = word_spans(raw, offsets)
    return np.insert(span_hashes(raw, starts, ends), bounds[1:], END), np.diff(bounds) + 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, parts = TaskContext.get().partitionId() << 32, []

    def finish() -> pa.RecordBatch:
        nonlocal number, parts
        docs, held, sizes, words = (np.concatenate(x) for x in zip(*parts))
        vocabulary, index = np.unique(words, return_inverse=True)
        row = [number, docs.tobytes(), held.tobytes(), sizes.astype(np.int64).tobytes(), vocabulary.tobytes(), index.astype(np.uint32).tobytes(), int(sizes[~held].sum()), len(words)]
        number, parts = number + 1, []
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["block", "docs", "held", "sizes", "vocabulary", "words", "n_train", "n_words"])

    for batch in batches:
        for part in text_slices(batch):
            words, sizes = _words(part)
            parts.append((part.column("doc_id").to_numpy(), part.column("held_out").to_numpy(zero_copy_only=False), sizes, words))
            if sum(len(p[3]) for p in parts) >= BLOCK_WORDS:
                yield finish()
    if parts:
        yield finish()


class _Block(NamedTuple):
    docs: np.ndarray
    held: np.ndarray
    sizes: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, row: dict) -> _Block:
        kinds = {"docs": np.int64, "held": bool, "sizes": np.int64, "vocabulary": np.uint64, "words": np.uint32}
        return cls(*(np.frombuffer(row[name], kind) for name, kind in kinds.items()))

    @property
    def train(self) -> np.ndarray:
        """Whether each word belongs to a training text."""
        return np.repeat(~self.held, self.sizes)

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """By depth and word: the hash of the word with that many before it, and whether the text has them."""
        hashes, n = self.vocabulary[self.words], len(self.words)
        place = np.arange(n) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        out = np.zeros((DEPTH + 1, n), dtype=np.uint64)
        out[0] = mix(hashes)
        for depth in range(1, DEPTH + 1):
            out[depth, 1:] = mix(out[depth - 1, :-1] * np.uint64(31) + hashes[1:])
        return out, place >= np.arange(DEPTH + 1)[:, None]


class _Sums(NamedTuple):
    """Sorted keys of a block and its own sum for each."""

    keys: np.ndarray
    sums: np.ndarray


class _Model:
    """What a block knows of the tree, from the sums over all blocks that it has got so far."""

    def __init__(self, row: dict, n_train: int):
        self.block, self.n_train = _Block.read(row), n_train
        self.train = self.block.train
        grams, inside = self.block.grams()
        self.where = list(inside)
        self.asked = [np.unique(g[i], return_inverse=True) for g, i in zip(grams, inside)]
        if "times" in row:
            self.times = np.stack(self._replies(row["times"]))
            # The context of a word is the n-gram that ends before it. Only one that recurs can have frequent next words.
            self.seen = np.zeros((DEPTH, len(self.train)))
            self.seen[:, 1:] = self.times[:-1, :-1]
            self.known = inside[1:] & (self.seen >= LEAST_TIMES)
            self.where = list(self.known)
            self.asked = [np.unique(g[:-1][k[1:]], return_inverse=True) for g, k in zip(grams, self.known)]
            # The number of distinct words comes first, under a key of its own.
            self.distinct = np.frombuffer(row["rest"][0], np.float64)[0] if "rest" in row else 0.0
            self.rest, self.gains = (self._replies(row[name][1:]) if name in row else None for name in ("rest", "gain"))

    def _replies(self, parts: list[bytes]) -> list[np.ndarray]:
        """The sums that came back, at the words whose keys they belong to."""
        sums, out = np.frombuffer(b"".join(parts), np.float64), []
        for where, (keys, index) in zip(self.where, self.asked):
            out.append(np.zeros(len(where)))
            out[-1][where] = sums[: len(keys)][index]
            sums = sums[len(keys) :]
        return out

    def _add(self, values: list[np.ndarray]) -> list[_Sums]:
        return [_Sums(keys, np.bincount(index, v[where], len(keys))) for v, where, (keys, index) in zip(values, self.where, self.asked)]

    def count(self) -> list[_Sums]:
        """How often each n-gram occurs in training texts."""
        return self._add([self.train] * (DEPTH + 1))

    def leave(self) -> list[_Sums]:
        """The number of distinct words, and the occurrences that each context leaves to its suffix."""
        times = np.maximum(self.times, 1)
        rest = np.where(times[1:] >= LEAST_TIMES, DISCOUNT / times[1:], 1.0) * self.train
        return [_Sums(np.zeros(1, np.uint64), np.array([(self.train / times[0]).sum()])), *self._add(list(rest))]

    def base(self) -> np.ndarray:
        """Probability of each word by its frequency alone."""
        return (self.times[0] + 0.5) / (self.n_train + 0.5 * (round(self.distinct) + 1))

    def climb(self, states: np.ndarray) -> Iterator[np.ndarray]:
        """Probability of each word by contexts of up to 0, 1, ... words, where only ``states`` count."""
        p = self.base()
        yield p
        for depth in range(DEPTH):
            at = np.flatnonzero(states[depth])
            times = self.times[depth + 1, at]
            p = p.copy()
            p[at] = (np.where(times >= LEAST_TIMES, times - DISCOUNT, 0.0) + self.rest[depth][at] * p[at]) / self.seen[depth, at]
            yield p

    def gain(self) -> list[_Sums]:
        """Nats that the training texts gain by each context over its suffix."""
        logs = [np.log(p) for p in self.climb(self.known)]
        return [_Sums(np.zeros(1, np.uint64), np.zeros(1)), *self._add([(b - a) * self.train for a, b in zip(logs, logs[1:])])]

    def score(self) -> np.ndarray:
        """Probability of each word by the tree."""
        *_, p = self.climb(self.known & (np.stack(self.gains) >= LEAST_GAIN))
        return p


def _with_sums(blocks: DataFrame, name: str, ask: Callable[[dict], list[_Sums]], shards: int) -> DataFrame:
    """``blocks`` with a column ``name``: for the keys that ``ask`` finds in a block, the sums over all blocks, by shard."""
    borders = np.array([(s << 64) // shards for s in range(1, shards)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                for part, (keys, sums) in enumerate(ask(row)):
                    cuts = np.searchsorted(keys, borders)
                    sent = [(row["block"], part * shards + s, k.tobytes(), x.tobytes()) for s, (k, x) in enumerate(zip(np.split(keys, cuts), np.split(sums, cuts))) if len(k)]
                    if sent:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*sent), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names=["block", "shard", "keys", "sums"])

    def add(key: tuple[pa.Scalar], asked: pa.Table) -> pa.Table:
        # In order of blocks, so that rounding is the same in every run.
        asked = asked.sort_by("block")
        keys = [np.frombuffer(k, np.uint64) for k in asked.column("keys").to_pylist()]
        _, index = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(index, np.concatenate([np.frombuffer(x, np.float64) for x in asked.column("sums").to_pylist()]))[index]
        replies = [part.tobytes() for part in np.split(total, np.cumsum([len(k) for k in keys])[:-1])]
        return pa.table({"block": asked.column("block"), "shard": asked.column("shard"), "sums": pa.array(replies, pa.binary())})

    asked = blocks.mapInArrow(send, "block long, shard int, keys binary, sums binary")
    sums = stored(asked.groupBy("shard").applyInArrow(add, "block long, shard int, sums binary"))
    replies = sums.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "sums")))["sums"].alias(name))
    return blocks.join(replies, "block")


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; the model learns from rows
    where that is false. Words are runs without ASCII white space, with A-Z in lower
    case, and every text ends with one more token; a null text is only that.
    Scores are log10 probabilities of the whole text: ``base_score`` by word
    frequency alone, ``score`` by the tree. Rows without a ``doc_id`` are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    blocks = stored(rows.filter("doc_id IS NOT NULL").mapInArrow(_blocks, _BLOCK))
    n_train, n_words = blocks.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // SHARD_WORDS)
    blocks = blocks.drop("n_train", "n_words")
    for name, ask in (("times", _Model.count), ("rest", _Model.leave), ("gain", _Model.gain)):
        blocks = _with_sums(blocks, name, lambda row, ask=ask: ask(_Model(row, n_train)), shards)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                model = _Model(batch.slice(at, 1).to_pylist()[0], n_train)
                block = model.block
                first = np.cumsum(block.sizes) - block.sizes
                sums = [np.add.reduceat(x, first) for x in ((model.times[0] > 0).astype(np.int64), np.log10(model.base()), np.log10(model.score()))]
                columns = [block.docs, block.held, block.sizes, sums[0], np.full(len(first), n_train), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.mapInArrow(score, schema)
