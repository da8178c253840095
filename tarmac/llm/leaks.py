"""Benchmark passages inside documents, found despite edits.

A document leaks an item when some stretch of it is within ``1 - SIMILARITY``
edits per word of the item (words inserted, dropped or replaced). The search
works on item-sized windows of the text:

1. A window within that distance shares several runs of consecutive words with
   the item (the q-gram lemma), so only windows with that many are looked at.
2. The CGK random walk maps window and item to sequences whose Hamming distance
   follows their edit distance. Two fall in one bucket when ``SAMPLED``
   positions agree; ``WALKS * TABLES`` repetitions make a miss unlikely.
3. What shares a bucket is verified by its exact edit distance.

Only the benchmark is sent to the executors, ``ITEMS_AT_ONCE`` items at a time;
documents are read where they lie and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import mix, span_hashes, text_bytes, text_slices, word_spans

SIMILARITY = 0.8
GRAM = 1, 2, 3  # for items of one word, of fewer than LONG_ITEM, and of more
LONG_ITEM = 10
ITEMS_AT_ONCE = 10_000
WALKS, TABLES, SAMPLED = 6, 12, 2

# Punctuation separates words like white space does.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32
# Scripts without spaces between words: each character, with its marks, is a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*)"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in lower case and without punctuation, and the first word of each text."""
    raw, offsets = text_bytes(pc.replace_substring_regex(pc.utf8_lower(texts), UNSPACED, r" \1 "))
    raw = PLAIN[raw]
    starts, ends, bounds = word_spans(raw, offsets)
    return span_hashes(raw, starts, ends), bounds


def allowed_edits(size: int) -> int:
    """The most edits with which a passage still counts as an item of ``size`` words."""
    return int((1 - SIMILARITY) * size + 1e-9)


def grams_of(words: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(31) + words[i : i + len(out)])
    return out


def random_walk(rows: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
    """CGK embeddings of word sequences, padded at the end: each step shows a word and moves on at random by word."""
    steps = 2 * rows.shape[1]
    at, line = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
    out = np.zeros((len(rows), steps), dtype=np.uint64)
    for step in range(steps):
        seen = np.where(at < sizes, rows[line, np.minimum(at, rows.shape[1] - 1)], np.uint64(0))
        out[:, step] = seen
        at += (mix(seen + np.uint64(walk * 100_003 + step + 1)) & np.uint64(1)).astype(np.int64)
    return out


def share_bucket(left: np.ndarray, right: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    """Which rows of ``left`` meet row ``which`` of ``right`` in a bucket of any table; all are ``size`` words."""
    out = np.zeros(len(left), dtype=bool)
    random = np.random.default_rng(size)
    for walk in range(WALKS):
        same = random_walk(left, np.full(len(left), size), walk) == random_walk(right, np.full(len(right), size), walk)[which]
        for _ in range(TABLES):
            out |= same[:, random.choice(size, min(SAMPLED, size), replace=False)].all(axis=1)
    return out


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, and where the first such stretch ends."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best = distance, 0
    for end, word in enumerate(text.tolist(), 1):
        match = masks.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rises, falls = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(rises & top) - bool(falls & top)
        rises, falls = rises << 1 & every, falls << 1 & every
        up, down = falls | ~(diagonal | rises) & every, rises & diagonal
        best = min(best, (distance, end))
    return best


class Items:
    """Benchmark items with an index from their word n-grams."""

    def __init__(self, ids: list[int], texts: pa.Array):
        words, bounds = words_of(texts)
        self.items = [(i, words[a:b]) for i, a, b in zip(ids, bounds[:-1], bounds[1:]) if b > a]
        self.sizes = np.array([len(w) for _, w in self.items], dtype=np.int64)
        self.edits = np.array([allowed_edits(n) for n in self.sizes], dtype=np.int64)
        self.index = []
        for gram in GRAM:
            mine = [k for k, n in enumerate(self.sizes) if gram == GRAM[int(n > 1) + int(n >= LONG_ITEM)]]
            grams = [grams_of(self.items[k][1], gram) for k in mine]
            flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
            owner = np.repeat(np.array(mine, dtype=np.int64), [len(g) for g in grams])
            place = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)]).astype(np.int64)
            order = np.argsort(flat, kind="stable")
            self.index.append((gram, flat[order], owner[order], place[order]))

    def find(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, first word, end, edits) of the best match of every item in every text that leaks it."""
        found = []
        for gram, known, owner, place in self.index:
            if not len(known) or len(words) < gram:
                continue
            grams = grams_of(words, gram)
            low = np.searchsorted(known, grams)
            hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == grams)
            text = np.searchsorted(bounds, hit, side="right") - 1
            hit, text = hit[hit + gram <= bounds[text + 1]], text[hit + gram <= bounds[text + 1]]
            times = np.searchsorted(known, grams[hit], side="right") - low[hit]
            entry = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            text, item, start = np.repeat(text, times), owner[entry], np.repeat(hit, times) - place[entry]
            # One line per text, item and window start, in order, with the number of shared n-grams.
            order = np.lexsort((start, item, text))
            text, item, start = text[order], item[order], start[order]
            new = np.ones(len(start), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] != start[:-1])
            first = np.flatnonzero(new)
            weight = np.diff(np.append(first, len(start)))
            text, item, start = text[first], item[first], start[first]
            # Starts differ by at most the allowed edits within one match, so its n-grams lie that close together.
            if not len(start):
                continue
            line = (text * len(self.items) + item) * (2 * len(words) + 2) + start + len(words)
            total = np.append(0, np.cumsum(weight))
            near = total[np.searchsorted(line, line + self.edits[item], side="right")] - total[np.searchsorted(line, line - self.edits[item])]
            need = self.sizes[item] - gram + 1 - gram * self.edits[item]
            some = np.flatnonzero(near >= np.maximum(1, need))
            found += self._verify(words, bounds, text[some], item[some], start[some])
        return found

    def _verify(self, words: np.ndarray, bounds: np.ndarray, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> list:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for size in np.unique(self.sizes[item]):
            at = np.flatnonzero(self.sizes[item] == size)
            for part in np.array_split(at, len(at) // 5_000 + 1):
                begin = np.clip(start[part], bounds[text[part]], np.maximum(bounds[text[part]], bounds[text[part] + 1] - size))
                spots = begin[:, None] + np.arange(size)
                windows = np.where(spots < bounds[text[part] + 1][:, None], words[np.minimum(spots, len(words) - 1)], np.uint64(1))
                asked, which = np.unique(item[part], return_inverse=True)
                wanted = np.stack([self.items[k][1] for k in asked])
                for k in np.flatnonzero(share_bucket(windows, wanted, which, size)):
                    t, i, edits = int(text[part[k]]), int(item[part[k]]), int(self.edits[item[part[k]]])
                    low, high = max(int(bounds[t]), int(begin[k]) - 2 * edits), min(int(bounds[t + 1]), int(begin[k]) + int(size) + 2 * edits)
                    distance, end = best_match(self.items[i][1], words[low:high])
                    if distance <= edits:
                        back, length = best_match(self.items[i][1][::-1], words[low : low + end][::-1])
                        match = distance, low + end - length - int(bounds[t]), low + end - int(bounds[t])
                        best[t, i] = min(best.get((t, i), match), match)
        return [(t, self.items[i][0], first, end, distance) for (t, i), (distance, first, end) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``item_id``, ``first_word``, ``end_word``, ``edits``) of every benchmark item found in a document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. An item gives one row per document, for its closest and then
    earliest occurrence. Items of fewer than five words allow no edit, so only exact
    copies of them count; items without a word are not searched. Repeated rows of
    either table repeat the result.
    """
    schema = "doc_id long, item_id long, first_word long, end_word long, edits long"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, -(-items.count() // ITEMS_AT_ONCE))

    def search(part: int) -> DataFrame:
        table = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        model = docs.sparkSession.sparkContext.broadcast(Items(table.column("item_id").to_pylist(), table.column("text").combine_chunks()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in text_slices(batch):
                    ids = piece.column("doc_id").to_pylist()
                    rows = [(ids[t], *rest) for t, *rest in model.value.find(*words_of(piece.column("text")))]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "item_id", "first_word", "end_word", "edits"])

        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, map(search, range(parts)))
