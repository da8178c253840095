"""Sharding on a ring with bounded loads, on rows made up for these tests."""

from __future__ import annotations

from collections import Counter

import pytest

from tarmac.llm import shards

SCHEMA = "doc_id long, text string, shard string, rank int"


def dealt(spark, ids, n, **options):
    rows = [(i, f"text {i}", "old", 7) for i in ids]
    return shards.assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), "doc_id", n, **options).collect()


@pytest.mark.parametrize("rows, n", [(5003, 24), (10, 24), (1, 3), (240, 24), (0, 4)])
def test_shards_are_even_and_gapless(spark, rows, n):
    found = dealt(spark, range(rows), n)
    assert sorted(r.doc_id for r in found) == list(range(rows)) and {r["rank"] for r in found} <= {7}
    sizes = Counter(r.shard for r in found)
    assert all(sizes[s] in (rows // n, -(-rows // n)) for s in range(n)) and sum(sizes.values()) == rows
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))


def test_missing_keys_and_repeated_rows(spark):
    found = dealt(spark, [None] * 30 + [4] * 30 + [5, 6], 4)
    assert sorted(Counter(r.shard for r in found).values()) == [15, 15, 16, 16]
    assert len({(r.shard, r.slot) for r in found}) == 62


def test_few_rows_move(spark):
    before = {r.doc_id: r.shard for r in dealt(spark, range(20_000), 24, slack=0.1)}
    grown = {r.doc_id: r.shard for r in dealt(spark, range(20_000), 25, slack=0.1)}
    without = {r.doc_id: r.shard for r in dealt(spark, range(200, 20_000), 24, slack=0.1)}
    assert sum(before[i] != grown[i] for i in before) < 0.12 * len(before)
    assert sum(before[i] != without[i] for i in without) < 0.02 * len(before)


def test_full_shards_pass_keys_on_clockwise():
    owners = [0, 0, 1, 2] + [2] * (shards.CELLS - 4)
    assert shards.deal_cells({0: 3, 1: 2, 2: 1}, owners, [4, 1, 9]) == [(0, 0, 3, 0), (1, 0, 1, 0), (2, 0, 1, 1), (1, 1, 1, 2)]
    with pytest.raises(ValueError):
        shards.deal_cells({0: 3}, owners, [1, 1, 0])


def test_shards_are_written_in_order(spark, scratch_dir):
    path = f"{scratch_dir}/shards"
    docs = spark.createDataFrame([(i, "t") for i in range(100)], "doc_id long, text string")
    shards.write_shards(docs, path, "doc_id", 3)
    back = spark.read.parquet(path).collect()
    assert sorted(Counter(r.shard for r in back).values()) == [33, 33, 34]
    assert sorted(r.doc_id for r in back) == list(range(100))
