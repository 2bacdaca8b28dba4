from collections import Counter

import pytest

from tidemark.llm.sharding import lookup_table, place, write_shards


def test_shards_hold_equal_numbers_of_slots():
    held = Counter(lookup_table(["a", "b", "c"], 101))
    assert sorted(held.values()) == [33, 34, 34]


def test_removing_a_shard_moves_few_other_slots():
    names = [f"s{i}" for i in range(20)]
    before, after = lookup_table(names, 10_007), lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(before, after) if a != 19)
    assert moved < 0.2 * len(before)


def test_table_size_must_be_prime():
    with pytest.raises(ValueError):
        lookup_table(["a"], 100)
    with pytest.raises(ValueError):
        lookup_table(["a", "a"], 101)


def test_equal_keys_share_a_shard_and_all_rows_stay(spark, tmp_path):
    rows = [(i % 50, None if i % 7 == 0 else "t", "old") for i in range(500)] + [(None, "x", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, placement string")
    placed = place(docs, shards=["a", "b", "c"], size=101)
    assert placed.columns == ["doc_id", "text", "placement"]
    shards = {}
    for row in placed.collect():
        shards.setdefault(row["doc_id"], set()).add(row["placement"]["shard"])
    assert len(shards) == 51 and all(len(s) == 1 for s in shards.values())
    write_shards(placed, str(tmp_path / "out"), files_per_shard=2)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == len(rows)
    assert place(docs.limit(0)).count() == 0
