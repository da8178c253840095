"""Corpus operators against plain Python on small documents made up for these tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import blocks, coder, jaccard, language, leaks, lines, packing, quality, repeats, suffix_tree, vectors

SYLLABLES = ["ka", "lo", "mi", "ter", "on", "sha", "ru", "bel", "ist", "va", "é", "ño"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    base = [sentence(rng, 120) for _ in range(6)]
    near = [b.replace(" ", " X ", 1) for b in base[:3]]
    shared = sentence(rng, 60)
    mixed = [f"{sentence(rng, 40)}\n{shared}\n{sentence(rng, 30)}" for _ in range(4)]
    odd = [None, "", " ", "\n\n", "one", "ab" * 400, "!!! ... 123", "<|endoftext|> x", "a  b \n  c", "\U0001f600 é" * 5]
    return [*base, base[0], base[0], *near, *mixed, *odd, sentence(rng, 30_000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "other") for i, t in enumerate(texts)]
    # ``n``, ``key`` and ``links`` clash with names the operators use inside.
    return spark.createDataFrame([(*r, 7, "k", 1) for r in rows], "doc_id long, text string, lang string, source string, n int, key string, links int").repartition(3)


def test_near_copies_match_brute_force(docs, texts):
    found = {r.doc_id: r for r in jaccard.join_similar(docs).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().replace(" ", "_").replace(" ", "_").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    for i, a in enumerate(sets):
        partners = [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) / len(a | b) >= 0.8]
        assert found[i].n_links == len(partners)
        assert found[i].component_id == min([i, *partners])
    assert len(found) == len(texts)


def test_repeated_passages_match_brute_force(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[p : p + 200] for b in raw for p in range(len(b) - 199))
    for r in repeats.remove_repeats(docs).collect():
        b, gone = raw[r.doc_id], np.zeros(len(raw[r.doc_id]), bool)
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = True
        assert bytes(r.kept) == bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (r.n_bytes, r.n_removed, r.n) == (len(b), gone.sum(), 7)


def test_line_index_is_reversible(spark):
    # Made-up lines; "A shared line" differs in case and blanks only.
    rows = [(1, "a shared line\nown text one"), (2, " A Shared LINE \nshort\nshort"), (3, "a shared line"), (4, None), (5, "short\na shared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    state = lambda index: {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_repeated_lines(docs, index).collect()}
    index = lines.index_lines(docs.filter("doc_id <= 4"))
    assert state(index)[2] == ("short\nshort", 1) and state(index)[3] == ("", 1) and state(index)[4] == ("", 0)
    more = lines.add_documents(index, docs.filter("doc_id = 5"))
    assert state(more) == state(lines.index_lines(docs))
    alone = lines.remove_documents(more, docs.filter("doc_id <> 3"))
    assert state(alone)[3] == ("a shared line", 0)


def test_cuckoo_filter_keeps_and_removes_keys():
    keys = np.random.default_rng(1).integers(1, 2**62, 5000).astype(np.uint64)
    cuckoo = lines.CuckooFilter.sized(3000)
    cuckoo.insert(keys)
    assert cuckoo.holds(keys).all()
    cuckoo.remove(keys[:2500])
    assert cuckoo.holds(keys[2500:]).all() and cuckoo.holds(keys[:2500]).mean() < 0.01


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(5)
    items = [sentence(rng, n) for n in (6, 12, 25, 60)]
    words = items[2].split()
    edited = " ".join([*words[:5], "new", *words[6:12], *words[13:20], "more", *words[20:]])
    far = " ".join(w if i % 3 else "zz" for i, w in enumerate(words))
    texts = [f"{sentence(rng, 50)} {x} {sentence(rng, 9)}" for x in (*items, edited, far, "")] + [None, "", items[3].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in leaks.find_leaks(docs, bench).collect()}
    assert found == {(0, 0): 0, (1, 1): 0, (2, 2): 0, (3, 3): 0, (4, 2): 3, (9, 3): 0}
    assert leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_short_and_unspaced_items_leak():
    # Made-up items and texts.
    items = leaks.Items([0, 1, 2, 3], pa.array(["lomi", "Ter on, sha", "\u4eca\u65e5\u306f\u5929\u6c17\u304c\u3044\u3044\u3067\u3059", "?!"]))
    texts = ["ka lomi ka", "ka ter on sha.", "ter on ka sha", "\u3042\u4eca\u65e5\u306f\u5929\u6c17\u304c\u826f\u3044\u3067\u3059\u306d", "lomis", "", None]
    assert sorted(items.find(*leaks.words_of(pa.array(texts)))) == [(0, 0, 1, 2, 0), (1, 1, 1, 4, 0), (3, 2, 1, 11, 1)]


def test_neighbours_share_any_terms():
    # Made-up token ids: the third and fourth text share only the more frequent terms of the first.
    texts = [np.arange(40), np.arange(12), np.arange(12, 40), np.arange(12, 40), np.arange(50, 60)]
    scores = packing.Bm25Index(texts).scores(0)
    assert scores[2] == scores[3] > scores[1] > scores[4] == 0


def test_packing_holds_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, bytes(p.ids)))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for i, t in enumerate(texts):
        ids = np.array([*model.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(by_doc[i])) == ids
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    path, where = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), os.path.join(scratch_dir, "token-files")
    model = Tokenizer.from_file(path)
    coder.write_token_files(docs, where, path, 1)
    start = 0
    for r, t in zip(sorted(coder.read_token_files(spark, where).collect()), texts):
        ids = [*model.encode(t or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damaged_block_is_noticed():
    block = bytearray(coder.encode_block(np.array([1]), np.array([3]), np.array([5, 6, 7])))
    assert coder.decode_block(bytes(block))[2].tolist() == [5, 6, 7]
    block[-1] ^= 1
    with pytest.raises(ValueError):
        coder.decode_block(bytes(block))


def test_suffix_tree_base_and_gain(docs, texts):
    split = lambda t: [w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in (t or "").replace("\n", " ").split(" ") if w] + [None]
    held = F.col("doc_id") % 5 == 1
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in split(t))
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = suffix_tree.score_texts(docs.withColumn("held_out", held)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / total) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_suffix_tree_models_rare_phrases_of_large_corpora(spark):
    # Made-up texts: a phrase that occurs four times among six million words of filler.
    phrase = " ".join(f"w{i}" for i in range(40))
    filler = spark.range(60).selectExpr("id AS doc_id", "repeat('ka lo mi ', 33334) AS text", "false AS held_out")
    few = spark.createDataFrame([(100 + i, phrase, i == 4) for i in range(5)], "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r for r in suffix_tree.score_texts(filler.union(few)).collect()}
    assert found[104].score > found[104].base_score / 4


def test_suffix_tree_does_not_depend_on_partitions(spark):
    # Made-up texts that share a phrase, which each holds once.
    rng = random.Random(7)
    phrase = sentence(rng, 30)
    docs = spark.createDataFrame([(i, f"{sentence(rng, 20)} {phrase}") for i in range(12)], "doc_id long, text string").withColumn("held_out", F.lit(False))
    one, many = ({r.doc_id: r.score for r in suffix_tree.score_texts(docs.repartition(n)).collect()} for n in (1, 12))
    assert all(math.isclose(one[i], many[i], rel_tol=1e-9) for i in range(12))


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(20, 64))
    x = np.vstack([centre, centre[:10] + 0.2 * rng.normal(size=(10, 64)), centre[:5], centre[:1] + 0.02 * rng.normal(size=(600, 64))])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None], [1.0, 0.0], [2.0, 0.0]]
    rows = [(i, v) for i, v in enumerate([*x.tolist(), *odd])]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(len(x))] == (near.sum(axis=1) - 1).tolist()
    assert [found[len(x) + i].n_links for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert found[30].component_id == 0 and not found[30].kept


def test_sketches_of_vectors_miss_no_link():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 48)) ** 3
    x = np.vstack([x, x + 0.35 * np.abs(x).mean() * rng.normal(size=x.shape)])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    i, j = np.triu_indices(len(x), 1)
    cosine = (unit[i] * unit[j]).sum(axis=1)
    for threshold in (0.9, *np.sort(cosine)[-200::20]):
        likely = vectors.may_reach(threshold, *vectors.sketches(unit), i, j)
        assert likely[cosine >= threshold].all() and not likely[cosine < threshold - 0.1].any()


def test_vectors_without_a_partner_stay_out_of_the_exact_comparison(spark):
    members = spark.range(40).select((F.col("id") % 2).alias("grp"), "id", F.when(F.col("id") < 6, 0).otherwise(F.col("id")).alias("value"))
    units = blocks.block_pairs(members, 4)

    def same(table, i, j):
        value = table.column("value").to_numpy()
        return value[i] == value[j]

    kept = blocks.with_partners(units, same)
    assert {r.id for r in kept.collect()} == set(range(6))
    assert kept.columns == ["grp", "a", "b", "slot", "id"]


def test_pairs_that_only_visit_a_cell_count_once():
    """Made-up cells: in the first table the two vectors share only a cell that is neither's own."""
    cells = np.arange(2 * vectors.TABLES * (1 + vectors.DECODED), dtype=np.int64).reshape(2, vectors.TABLES, -1) + 100
    cells[0, 0, 1] = cells[1, 0, 2] = 7
    cells[0, 1, 0] = cells[1, 1, 0] = 8
    one, other = np.array([0]), np.array([1])
    met = [bool(vectors._met_before(cells, np.array([5, 6]), np.full(2, cell), one, other)[0]) for cell in (7, 8)]
    assert met == [False, True]


def test_languages_of_odd_texts(spark):
    # Made-up sentences in two invented languages.
    rng = random.Random(1)
    rows = [(i, sentence(rng, 20) if i % 2 else sentence(rng, 20).replace("a", "w"), "ab"[i % 2]) for i in range(80)]
    docs = spark.createDataFrame([*rows, (80, None, "a"), (81, "12 !?", None), (82, "", "b")], "doc_id long, text string, lang string")
    names, logs = language.learn_languages(docs.filter("doc_id < 60"))
    found = {r.doc_id: r for r in language.identify_languages(docs, names, logs).collect()}
    assert all(found[i].lang_pred == "ab"[i % 2] for i in range(60, 80))
    assert [found[i].lang_pred for i in (80, 81, 82)] == ["und"] * 3
    names, logs = language.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_languages(docs, names, logs).collect()} == {"und"}


def test_quality_separates_clean_from_broken_text(spark):
    # Deliberately broken texts, made up for this test: shouting and one word repeated.
    rng = random.Random(2)
    good = [sentence(rng, 50).capitalize() + "." for _ in range(60)]
    bad = [sentence(rng, 50).upper().replace(" ", "!! ") if i % 2 else " ".join(["ka"] * 60) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(good + bad), (120, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 3], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    assert all((scores[i] >= quality.THRESHOLD) == (i < 60) for i in range(0, 120, 3)) and 0 <= scores[120] <= 1
    assert {r.quality_score for r in quality.score_quality(docs, quality.learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_quality_learns_from_every_labelled_text(spark, monkeypatch):
    # Made up for this test: few of the bad texts shout, and only they tell that shouting is bad.
    monkeypatch.setattr(quality, "GROUP_TEXTS", 50)
    monkeypatch.setattr(quality, "LEAST_IN_GROUP", 4)
    rng = random.Random(3)
    texts = [sentence(rng, 30) + "." for _ in range(300)] + [sentence(rng, 30).upper() for _ in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(309)], "doc_id long, quality int")
    met, fit = [], quality.fit_preferences
    monkeypatch.setattr(quality, "fit_preferences", lambda groups: met.extend(groups.collect()) or fit(groups))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()
    assert all((r.quality_score >= quality.THRESHOLD) == (r.doc_id < 300) for r in scored)
    assert len(met) == 6 and sum(len(g.good) for g in met) == 300 * 4 * quality.N_FEATURES
    bad = {g.bad[i : i + 4 * quality.N_FEATURES] for g in met for i in range(0, len(g.bad), 4 * quality.N_FEATURES)}
    assert bad == {x.astype("f4").tobytes() for x in quality.style_features(pa.array(texts[300:]))}


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert jaccard.join_similar(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert lines.drop_repeated_lines(none, lines.index_lines(none)).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert suffix_tree.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0


def test_folds_follow_crc32(spark):
    from tarmac.llm.text import fold

    rows = spark.range(50).select("id", fold(F.col("id"), 4).alias("f")).collect()
    assert all(r.f == zlib.crc32(str(r.id).encode()) % 4 for r in rows)
