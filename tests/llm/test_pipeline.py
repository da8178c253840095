"""Stages of the corpus pipeline on documents and benchmark items made up for these tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_only_telling_items_cost_documents(spark, scratch_dir):
    items = ["water", "the quick brown fox jumps over it", "水是生命之源泉", None, ""]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = ["Water is wet.", "See the quick brown fox jumps over it now", "他说水是生命之源泉吗", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in enumerate(texts)], SCHEMA)
    left = corpus_pipeline.unleaked(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [0, 3, 4]


def test_repeated_lines_go(spark, scratch_dir):
    line = "A line that two documents hold."
    docs = spark.createDataFrame([(1, line, "en", "a", 0), (2, f"{line}\nNew here.", "en", "a", 0), (3, line, None, None, None)], SCHEMA)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.new_lines(spark, docs, scratch_dir).collect()}
    assert found == {1: (line, len(line)), 2: ("New here.", 9)}
