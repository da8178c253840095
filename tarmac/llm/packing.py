"""Packing documents into training sequences, each filled with lexically close texts.

Documents are tokenized and cut at sequence length; full pieces are sequences as
they are. The remaining tails are dealt into shards of about ``SHARD`` tails.
Every shard has a BM25 inverted index over token ids. A seed tail opens a window
and the index returns its best unused neighbours, which fill the window in order
of score. The last one is cut to fit and its rest stays in the index, so windows
have no padding. What a shard has left at the end is cut into lengths that are
powers of two, which need none either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import stored, text_slices
from tarmac.llm.tokens import tokenizer

LENGTH = 1024
SHARD = 2000
K1, B = 1.2, 0.75
_PIECE = "doc_id long, start long, doc_tokens long, ids binary"
_PACKED = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long"


class Bm25Index:
    """Inverted index over the token ids of some texts; a posting holds the text's full BM25 weight for the term."""

    def __init__(self, texts: list[np.ndarray]):
        n, sizes = len(texts), np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(n, dtype=np.int64), sizes)
        both, tf = np.unique(np.concatenate(texts).astype(np.int64) * n + owner, return_counts=True)
        term, self.doc = both // n, both % n
        self.terms, self.begin, df = np.unique(term, return_index=True, return_counts=True)
        self.end = self.begin + df
        self.idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * sizes[self.doc] / max(1.0, sizes.mean()))
        self.weight = np.repeat(self.idf, df) * tf * (K1 + 1) / (tf + norm)
        # A text asks for all its terms that another text has too.
        row = np.repeat(np.arange(len(df)), df)
        shared = np.flatnonzero(df[row] > 1)
        order = shared[np.argsort(self.doc[shared], kind="stable")]
        self.queries = np.split(row[order], np.searchsorted(self.doc[order], np.arange(1, n)))
        self.size = n

    def scores(self, text: int) -> np.ndarray:
        """BM25 score of every text for the query made from ``text``."""
        spans = [slice(self.begin[t], self.end[t]) for t in self.queries[text]]
        if not spans:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.size)


def fill_windows(texts: list[np.ndarray], length: int) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (text, first token, end), each exactly ``length`` long, and the powers of two at the end."""
    index = Bm25Index(texts)
    at, end = np.zeros(len(texts), dtype=np.int64), np.array([len(t) for t in texts])
    unused, left = np.ones(len(texts), dtype=bool), int(end.sum())
    windows = []
    for seed in np.argsort(-end, kind="stable"):
        while unused[seed]:
            target = length if left >= length else 1 << (left.bit_length() - 1)
            scores = np.where(unused, index.scores(seed), -1)
            scores[seed] = np.inf
            best = np.argpartition(-scores, min(32, len(scores) - 1))[:32] if len(scores) > 32 else np.arange(len(scores))
            order = best[np.lexsort((best, -scores[best]))]
            window, room = [], target
            while room:
                for text in order:
                    if room and unused[text]:
                        take = min(room, int(end[text] - at[text]))
                        window.append((int(text), int(at[text]), int(at[text]) + take))
                        at[text] += take
                        unused[text] = at[text] < end[text]
                        room -= take
                order = np.lexsort((np.arange(len(scores)), -scores)) if room else order
            windows.append(window)
            left -= target
    return windows


def pack_documents(docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``vocabulary`` is the path of a
    tokenizer file that all executors can read. Each document is its ids and then
    ``end_id``, so a null or empty text is that one token. Returns per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``
    there. Every id lies in exactly one piece. Repeated rows are packed as often as they occur.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stop = tokenizer(vocabulary).encode, np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    ids += stop
                    rows += [(doc_id, s // 4, len(ids) // 4, ids[s : s + 4 * length]) for s in range(0, len(ids), 4 * length)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["doc_id", "start", "doc_tokens", "ids"])

    def pack(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        texts = [np.frombuffer(x, dtype="<u4") for x in table.column("ids").to_pylist()]
        starts = table.column("start").to_pylist()
        rows = []
        for number, window in enumerate(fill_windows(texts, length)):
            offset = 0
            for text, first, last in window:
                rows.append((text, starts[text] + first, texts[text][first:last].tobytes(), 2 * (key[0].as_py() << 32 | number) + 1, offset))
                offset += last - first
        source, start, ids, sequence, offset = zip(*rows)
        source = pa.array(source)
        return pa.table(
            {
                "doc_id": table.column("doc_id").take(source),
                "start": pa.array(start, pa.int64()),
                "doc_tokens": table.column("doc_tokens").take(source),
                "ids": pa.array(ids, pa.binary()),
                "sequence_id": pa.array(sequence, pa.int64()),
                "offset": pa.array(offset, pa.int64()),
            }
        )

    pieces = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECE))
    is_full = F.length("ids") == 4 * length
    full = pieces.filter(is_full).withColumns({"sequence_id": 2 * F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    tails = pieces.filter(~is_full)
    shards = tails.count() // SHARD + 1
    sharded = tails.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)))
    packed = sharded.groupBy("shard").applyInArrow(lambda key, table: pack(key, table.drop(["shard"])), _PACKED)
    return full.select(*packed.columns).unionByName(packed)
