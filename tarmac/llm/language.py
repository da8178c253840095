"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts every n-gram of every labelled text, per language, inside the
tasks; only one count table of languages x buckets leaves them. Scoring adds up
the log-probabilities of a text's n-grams from that matrix, which is broadcast:
its size is the number of languages times ``BUCKETS``, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import text_slices

BUCKETS = 1 << 15
ORDERS = (2, 3)
UNKNOWN = "und"
LETTER = r"\p{L}"


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the texts, one row per order, and where each text starts.

    Texts are framed by a space; an n-gram that would run past its text goes to
    the extra bucket ``BUCKETS``, which no model counts.
    """
    codes = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) + 2 for t in texts])])
    padded = np.concatenate([codes, np.zeros(max(ORDERS), np.uint32)])
    out = np.empty((len(ORDERS), len(codes)), dtype=np.int32)
    for row, order in enumerate(ORDERS):
        h = np.full(len(codes), order, dtype=np.uint32)
        for i in range(order):
            h = (h ^ padded[i : i + len(codes)]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        out[row] = h % np.uint32(BUCKETS)
        for i in range(1, order):
            out[row, starts[1:] - i] = BUCKETS
    return out, starts


def _lowered(batch: pa.RecordBatch) -> list[str]:
    return pc.utf8_lower(pc.fill_null(batch.column("text"), "")).to_pylist()


def learn_languages(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names in order, and the log-probability of each n-gram bucket in each language.

    ``examples`` has ``text`` and ``lang``; rows without a language or without
    text teach nothing. With no examples at all the list is empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch):
                langs = np.array(part.column("lang").to_pylist(), dtype=object)
                texts = _lowered(part)
                for lang in set(langs):
                    grams, _ = ngram_buckets([texts[i] for i in np.flatnonzero(langs == lang)])
                    seen = np.bincount(grams.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                    totals[lang] = totals[lang] + seen if lang in totals else seen
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": seen[at]})

    rows = examples.select("text", "lang").filter("lang IS NOT NULL AND text IS NOT NULL")
    counted = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    if not table.num_rows:
        return [], np.zeros((BUCKETS + 1, 0), np.float32)
    names = sorted(set(table.column("lang").to_pylist()))
    counts = np.full((BUCKETS, len(names)), 0.5)
    where = {name: i for i, name in enumerate(names)}
    cols = np.array([where[x] for x in table.column("lang").to_pylist()])
    counts[table.column("bucket").to_numpy(), cols] += table.column("n").to_numpy()
    logs = np.log(counts / counts.sum(axis=0))
    return names, np.vstack([logs, np.zeros(len(names))]).astype(np.float32)


def identify_languages(docs: DataFrame, names: list[str], logs: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the posterior of that language under equal priors.

    A text that is null or has no letter, or any text when nothing was learned,
    is ``und`` with score 0. Ties go to the first language by name. Columns of
    ``docs`` named like the two new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    model = docs.sparkSession.sparkContext.broadcast(logs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                pred = np.full(part.num_rows, UNKNOWN, dtype=object)
                best = np.zeros(part.num_rows)
                known = pc.fill_null(pc.match_substring_regex(part.column("text"), LETTER), False)
                at = np.flatnonzero(known.to_numpy(zero_copy_only=False))
                if len(at) and names:
                    grams, starts = ngram_buckets(_lowered(part.take(pa.array(at))))
                    total = sum(np.add.reduceat(model.value[row], starts[:-1], axis=0, dtype=np.float64) for row in grams)
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    pred[at] = np.array(names, dtype=object)[odds.argmax(axis=1)]
                    best[at] = 1 / odds.sum(axis=1)
                columns = [part.column(c) for c in kept] + [pa.array(pred, pa.string()), pa.array(best)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "lang_score"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.select(*kept).mapInArrow(score, schema)
