import random

from tidemark.llm.decontamination import drop_leaks, find_leaks, shingle_set


def test_found_items_match_brute_force(spark):
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "don't"]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([2, 3, 4, 5, 6, 12, 40])))) for i in range(60)]
    items += [(60, items[5][1]), (None, items[9][1]), (61, None), (62, "")]
    docs = [(0, None, "x"), (1, "", "x"), (2, "w1 w2", "x")]
    for i in range(3, 150):
        words = draw.choices(vocabulary, k=draw.choice([4, 30, 2000]))
        passage = items[draw.randrange(60)][1].split()
        for _ in range(draw.randint(0, 2)):
            passage[draw.randrange(len(passage))] = "CHANGED"
        at = draw.randrange(len(words))
        docs.append((i, ", ".join(words[:at] + [w.upper() for w in passage] + words[at:]), "x"))
    expected = set()
    for doc_id, text, _ in docs:
        for item_id, item in items:
            width = min(5, len((item or "").split()))
            wanted, there = (shingle_set(t, width) if width else set() for t in (item, text))
            if wanted and len(wanted & there) >= 0.8 * len(wanted):
                expected.add((doc_id, item_id, len(wanted & there) / len(wanted)))
    table = spark.createDataFrame(docs, "doc_id long, text string, containment string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(expected) > 50
    assert {tuple(row) for row in find_leaks(table, benchmark).collect()} == expected
    kept = drop_leaks(table, benchmark)
    assert kept.columns == table.columns
    assert {row["doc_id"] for row in kept.collect()} == {d[0] for d in docs} - {e[0] for e in expected}
    assert find_leaks(table, benchmark.limit(0)).count() == 0
    assert find_leaks(table.limit(0), benchmark).count() == 0


def test_items_in_scripts_without_spaces(spark):
    items = [(1, "天空为什么是蓝色的"), (2, "水在多少度沸腾")]
    docs = [(1, "有人问天空为什么是蓝色的呢"), (2, "天空是蓝色的"), (3, "Quiz: 水在多少度沸腾?")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row["doc_id"], row["item_id"]) for row in found.collect()) == [(1, 1), (3, 2)]
