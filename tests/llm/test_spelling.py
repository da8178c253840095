"""Spelling variants against a comparison of all words with all words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tarmac.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 10 * words[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (words[w], form[w], words.get(form[w]), root(w), len(near[w])) for w in words}


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    words = ["".join(rng.choice("abÀéz") for _ in range(rng.randint(7, 9))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=[2.0 ** -(i % 12) for i in range(150)], k=400)) for _ in range(30)]
    # A chain of forms, equal letters in a row, a very long word and its variant, upper case, other letters between.
    chain = ["kettenwort"] * 2 + ["kettenworte"] * 20 + ["kettenworten"] * 200 + ["aaaaaaaa"] * 3 + ["aaaaaaa"] * 30
    long = "lang" * 5_000
    return [*texts, " ".join(chain), f"{long} {long} {long}x {long}x", "ÉTUDIANT étudiant Étudiant ETUDIANT etudiant", "straßenbahnŁstraßenbahn", None, "", "1 2"]


@pytest.mark.parametrize("filter_words", [2_000_000, 50])
def test_forms_match_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in spelling.group_spellings(docs).collect()}
    assert found == expected(texts)
    assert found["kettenwort"][3] == "kettenworten"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "short words", "x", 1)], SCHEMA)
    assert spelling.group_spellings(docs).count() == 0
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_most_chance_edits_are_filtered_out(spark):
    words = [("".join(random.Random(i).choice(spelling.LOWER) for _ in range(10)), 2) for i in range(3_000)]
    vocabulary = spark.createDataFrame(words, "word string, n long")
    sections = spelling.Sections({10: len(words)})
    bits = spelling._filter_bits(vocabulary, sections).collect()
    table = spelling.np.zeros(sections.total, dtype="uint64")
    for r in bits:
        table[r.slot] = r.bits & (2**64 - 1)
    bloom = spark.sparkContext.broadcast(table)
    likely = spelling.likely_edits(vocabulary, sections, 0, bloom, [ord(c) for c in spelling.LOWER]).count()
    assert likely < 0.03 * 3_000 * 10 * 13.5
