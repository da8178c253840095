"""Find the usual form of rare spellings: words one letter apart, of which one is far more common.

Two words are near if they differ by exactly one inserted, deleted or replaced
letter. Instead of comparing words, every word's edits are generated as hashes
and looked up in Bloom filters of the vocabulary, which every task holds. The
filters have one section per word length. Only edits found there are spelt out
and sent to a join with the vocabulary, which removes the false ones.

An edit is hashed without building it: the hash of a word is a sum over its
letters, so one edit changes one term, or shifts the terms behind it.

Filters are broadcast ``FILTER_WORDS`` 64-bit words at a time, so their size in
memory is bounded whatever the vocabulary; a larger one takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import BYTE_CODES, mix, powers, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = "a-zÀ-ÿ"
SHORTEST = 7
LEAST_COUNT = 2
USUAL = 10

BITS_PER_WORD = 16
FILTER_WORDS = 2_000_000
LONGEST_SECTION = 64


def count_words(docs: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """(``word``, ``n``) of all words of ``text`` with enough letters and occurrences.

    A word is a longest run of the letters A to Z and those from U+00C0 to U+00FF; only A to Z are
    lower-cased. A missing text has none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= least)


class Words:
    """The letters of a batch of words, with running sums from which each word's hash and those of its edits follow."""

    def __init__(self, words: pa.Array):
        self.words = words.to_pylist()
        self.raw = np.frombuffer("".join(self.words).encode("latin-1"), dtype=np.uint8)
        self.lengths = np.fromiter(map(len, self.words), dtype=np.int64, count=len(self.words))
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.owner = np.repeat(np.arange(len(self.words)), self.lengths)
        self.up, self.down = powers(len(self.raw) + 2)
        self.sums = np.zeros(len(self.raw) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[self.raw] * self.up[: len(self.raw)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self) -> np.ndarray:
        return mix((self.sums[self.ends] - self.sums[self.starts]) * self.down[self.starts])

    def without_letter(self) -> tuple[np.ndarray, np.ndarray]:
        """Letters that can go, one of each run of equal ones, and the hash of the word without each."""
        at = np.arange(len(self.raw))
        first = at == self.starts[self.owner]
        first[1:] |= self.raw[1:] != self.raw[:-1]
        at = np.flatnonzero(first)
        word = self.owner[at]
        start, end = self.starts[word], self.ends[word]
        total = self.sums[at] - self.sums[start] + (self.sums[end] - self.sums[at + 1]) * self.down[1]
        return at, mix(total * self.down[start])

    def with_letter(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Letters that ``letter`` can replace, lesser ones only so that each pair is met once, and the new hashes."""
        at = np.flatnonzero(self.raw < letter)
        word = self.owner[at]
        start, end = self.starts[word], self.ends[word]
        change = (BYTE_CODES[letter] - BYTE_CODES[self.raw[at]]) * self.up[at]
        return at, mix((self.sums[end] - self.sums[start] + change) * self.down[start])


class Sections:
    """Where the filter keeps words of each length; lengths from ``LONGEST_SECTION`` on share a section."""

    def __init__(self, counts: dict[int, int]):
        self.sizes = np.zeros(LONGEST_SECTION + 1, dtype=np.uint64)
        for length, n in counts.items():
            self.sizes[length] = -(-n * BITS_PER_WORD // 64)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)[:-1]]).astype(np.uint64)
        self.total = int(self.sizes.sum())

    def place(self, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The filter word of each hash, and its four bits there. Only lengths that have a section are meaningful."""
        section = np.minimum(lengths, LONGEST_SECTION)
        slot = self.first[section] + ((hashes >> np.uint64(32)) * self.sizes[section] >> np.uint64(32))
        bits = np.zeros(len(hashes), dtype=np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return slot.astype(np.int64), bits


def _filter_bits(vocabulary: DataFrame, sections: Sections) -> DataFrame:
    """(``slot``, ``bits``) of the Bloom filter over the whole vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                words = Words(batch.column(0))
                slot, bits = sections.place(words.hashes(), words.lengths)
                yield pa.RecordBatch.from_pydict({"slot": slot, "bits": bits.view(np.int64)})

    return vocabulary.select("word").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits"))


def likely_edits(vocabulary: DataFrame, sections: Sections, first: int, bloom, letters: list[int]) -> DataFrame:
    """(``word``, ``n``, ``edit``) for edits that the filter words from ``first`` on take for words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bloom.value

        def known(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            slot, bits = sections.place(hashes, lengths)
            slot -= first
            inside = (slot >= 0) & (slot < len(table)) & (sections.sizes[np.minimum(lengths, LONGEST_SECTION)] > 0)
            return inside & (table[np.where(inside, slot, 0)] & bits == bits)

        with np.errstate(over="ignore"):
            for batch in batches:
                words = Words(batch.column("word"))
                at, hashes = words.without_letter()
                at = at[known(hashes, words.lengths[words.owner[at]] - 1)]
                found = [(at, "")]
                for letter in letters:
                    at, hashes = words.with_letter(letter)
                    found.append((at[known(hashes, words.lengths[words.owner[at]])], chr(letter)))
                edits, owners = [], []
                for at, new in found:
                    own = words.owner[at]
                    for word, i in zip(own.tolist(), (at - words.starts[own]).tolist()):
                        text = words.words[word]
                        edits.append(text[:i] + new + text[i + 1 :])
                    owners.append(own)
                rows = batch.take(pa.array(np.concatenate(owners)))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(edits, pa.string())], names=["word", "n", "edit"])

    return vocabulary.select("word", "n").mapInArrow(run, "word string, n long, edit string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(``word``, ``n``, ``near``, ``near_n``) for each two words one letter apart, both ways round."""
    spark = vocabulary.sparkSession
    length = F.least(F.char_length("word"), F.lit(LONGEST_SECTION))
    sections = Sections({r[0]: r[1] for r in vocabulary.groupBy(length).count().collect()})
    # At most the 90 letters that words consist of.
    letters = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0])
    bits = stored(_filter_bits(vocabulary, sections))
    found = None
    for first in range(0, sections.total, FILTER_WORDS):
        part = bits.filter((F.col("slot") >= first) & (F.col("slot") < first + FILTER_WORDS)).toArrow()
        table = np.zeros(min(FILTER_WORDS, sections.total - first), dtype=np.uint64)
        table[part.column("slot").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        edits = likely_edits(vocabulary, sections, first, spark.sparkContext.broadcast(table), letters)
        found = edits if found is None else found.unionByName(edits)
    if found is None:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = found.join(vocabulary.select(F.col("word").alias("edit"), F.col("n").alias("edit_n")), "edit")
    sides = F.explode(
        F.array(
            F.struct("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n")),
            F.struct(F.col("edit").alias("word"), F.col("edit_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        )
    )
    return pairs.select(sides.alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for each (``word``, ``form``): where the forms lead in the end.

    Each round doubles the steps taken. A form is at least ``USUAL`` times as common as the word, so paths are short
    and never lead back.
    """
    paths = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")))
    while not paths.filter("moved").isEmpty():
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = paths.join(ahead, "root", "left")
        paths = stored(step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
    return paths.select("word", "root")


def group_spellings(docs: DataFrame) -> DataFrame:
    """Per word of the corpus: its usual ``form``, the ``root`` its forms lead to, and how many words are near.

    The form is the most common near word, the first in code-point order if several are, provided it is ``USUAL`` times
    as common as the word.
    """
    vocabulary = stored(count_words(docs))
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.less") >= F.col("n") * USUAL
    words = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.when(usual, F.col("best.form")).alias("form"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
    roots = follow_forms(words.filter("form IS NOT NULL"))
    return words.join(roots, "word", "left").select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), "n_near")
