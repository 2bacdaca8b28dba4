import hashlib

from tidemark.llm import exact_dedup
from tidemark.llm.exact_dedup import TextIndex, build_index, drop_copies, find_copies, find_known, grow_directory

SCHEMA = "doc_id long, text string, key string"


def test_copies_match_a_plain_grouping(spark):
    texts = ["a", "b", "a", None, "", "A", "a ", "é", "é", "long " * 50_000, "long " * 50_000, "a"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "a", "x"), (None, "alone", "x")]
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(text or "", []).append(i)
    found = find_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    by_hash = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_hash[row["text_sha256"]]
        keep = max((i for i in ids if i is not None), default=None)
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), row["doc_id"] == keep)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a", "k"), (2, "a", "l"), (2, "a", "l"), (3, None, None), (None, "", "m"), (None, "b", "n")]
    kept = drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, "a", "l"), (3, None, None), (None, "b", "n")], key=str)


def test_new_texts_are_looked_up_in_a_stored_index(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 20)
    texts = [f"text {i % 700}" for i in range(1000)] + ["hot"] * 30 + [None]
    old = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)
    _, built = build_index(old, bucket_entries=50)
    index = TextIndex.open(spark, built.path)
    sizes = [row["count"] for row in index.entries.groupBy("bucket").count().collect()]
    assert len(sizes) > 10 and max(sizes) <= 50 and sum(sizes) == 702
    new = [(1, "text 5"), (2, "text 699"), (3, "hot"), (4, "Hot"), (5, ""), (None, "text 5"), (1, "text 5"), (7, "text 700")]
    found = find_known(spark.createDataFrame(new, "doc_id long, text string"), index).collect()
    expected = [(1, 705, 2), (2, 699, 1), (3, 1029, 30), (4, None, None), (5, 1030, 1), (None, 705, 2), (1, 705, 2), (7, None, None)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    _, index = build_index(empty)
    assert find_known(spark.createDataFrame([(1, "a", "k")], SCHEMA), index).collect() == [(1, None, None)]
    assert find_copies(empty).count() == 0
    assert drop_copies(empty).count() == 0


def test_overfull_buckets_are_split_and_the_directory_doubles():
    assert grow_directory({0: 3, 7: 3}, capacity=6, max_depth=3) == [0]
    # the lower half is split again, the upper half keeps one bucket for both of its slots
    slots = grow_directory({0: 5, 2: 5, 7: 3}, capacity=5, max_depth=3)
    assert len(slots) == 4 and slots[2] == slots[3] and len(set(slots)) == 3
    # a single prefix can't be split below the last bit
    assert len(grow_directory({5: 100}, capacity=5, max_depth=3)) == 8
