"""Line removal against a plain loop over all lines, with filters that have to grow."""

from __future__ import annotations

from collections import defaultdict

from support import table_dir
from tarmac.llm import lines

WHITE = " \t\n\v\f\r"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def _expected(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    split = {i: (t or "").split("\n") for i, t in texts.items()}
    holders = defaultdict(set)
    for i, rows in split.items():
        for row in rows:
            holders[_key(row)].add(i)
    out = {}
    for i, rows in split.items():
        stay = [r for r in rows if len(_key(r)) < 10 or min(holders[_key(r)]) == i]
        out[i] = ("\n".join(stay), len(rows), len(rows) - len(stay))
    return out


def _found(docs, index) -> dict[int, tuple[str, int, int]]:
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(docs, index).collect()}


def test_whole_table_equals_plain_loop(spark):
    docs = spark.read.parquet(f"{table_dir('odd')}/documents.parquet").select("doc_id", "text")
    assert _found(docs, lines.index_lines(docs)) == _expected({r.doc_id: r.text for r in docs.collect()})


def test_growing_index_equals_new_one(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 5)
    # Made-up texts: every line of ten or more characters comes back in later documents.
    texts = {i: f"  Shared line {i % 7}\nown line number {i}\nshort\n\ncommon to all of them" for i in range(60)} | {60: None, 61: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    index = lines.index_lines(docs.filter("doc_id < 6"))
    few = index.shards
    index = lines.add_documents(index, docs.filter("doc_id >= 6"))
    assert index.shards > few
    assert _found(docs, index) == _expected(texts)
    index = lines.remove_documents(index, docs.filter("doc_id < 3"))
    rest = docs.filter("doc_id >= 3")
    assert _found(rest, index) == _expected({i: t for i, t in texts.items() if i >= 3})
