import random

import numpy as np

from tidemark.llm.near_dedup import keep_one_of_each, multiset, near_classes, overlap, overlaps, signature
from tidemark.llm.shingles import shingle_hashes, word_hashes


def test_agreement_of_signatures_estimates_the_weighted_similarity():
    draw = np.random.default_rng(2)
    differences = []
    for _ in range(300):
        elements = np.sort(draw.integers(0, 2**63, 60).astype(np.uint64))
        a, b = draw.integers(1, 40, 60), draw.integers(1, 40, 60)
        b[:30] = a[:30]
        agreed = (signature(elements, a) == signature(elements, b)).mean()
        differences.append(agreed - overlap((elements, a), (elements, b)))
    assert abs(np.mean(differences)) < 0.01


def test_overlaps_are_those_of_all_pairs():
    draw = np.random.default_rng(3)
    sets = [multiset(draw.integers(0, 9000, n).astype(np.uint64) // np.uint64(k)) for n in (1, 50, 20_000) for k in (1, 3000, 9000)]
    assert overlaps(sets[:4], sets).tolist() == [[overlap(a, b) for b in sets] for a in sets[:4]]
    assert not overlaps([multiset(np.uint64([1]))], [multiset(np.uint64([2]))]).any()


def classes_by_brute_force(texts):
    sets = [multiset(shingle_hashes(h)) for h in word_hashes(texts)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and len(sets[i][0]) and len(sets[j][0]) and overlap(sets[i], sets[j]) >= 0.8:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_alike_texts_are_found_among_hundreds_that_share_most_words(spark):
    """Made-up form letters: all resemble each other at about 0.75, and pairs of them at more than 0.8."""
    draw = random.Random(5)
    form = [f"form{i}" for i in range(400)]
    texts = []
    for letter in range(150):
        words = form + [f"own{letter}x{i}" for i in range(62)]
        changed = draw.randint(40, 55)
        texts += [" ".join(words), " ".join(words[:-changed] + [f"end{letter}x{i}" for i in range(changed)])]
    label = classes_by_brute_force(texts)
    assert 150 < len(set(label)) < 250
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row["doc_id"]: row["class_id"] for row in near_classes(table).collect()} == dict(enumerate(label))


def documents():
    """Made-up texts: bases, near copies of them, copies with other case and signs, and odd rows."""
    draw = random.Random(7)
    vocabulary = [f"word{i}" for i in range(500)]
    rows = [(0, None), (1, ""), (2, "..."), (3, "one two"), (4, "One, two!")]
    for base in range(60):
        words = draw.choices(vocabulary, k=draw.choice([20, 80, 300]))
        for copy in range(draw.randint(1, 5)):
            changed = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 40)):
                changed[draw.randrange(len(words))] = draw.choice(vocabulary)
            rows.append((len(rows), " ".join(changed) if copy % 2 else ", ".join(changed).upper()))
    rows.append((len(rows), "spam and eggs " * 30_000))
    rows.append((len(rows), "spam and eggs " * 29_000))
    return rows


def test_classes_match_brute_force(spark):
    rows = documents()
    label = classes_by_brute_force([text for _, text in rows])
    table = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string")
    found = {row["doc_id"]: (row["class_id"], row["class_size"]) for row in near_classes(table).collect()}
    assert found == {i: (label[i], label.count(label[i])) for i in range(len(rows))}
    kept = keep_one_of_each(table)
    assert kept.columns == table.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(set(label))


def test_null_and_repeated_ids_and_empty_tables(spark):
    text = "a text of more than five words"
    rows = [(None, text), (5, text), (5, text), (None, "alone among all these other rows")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, near_classes(table).collect()), key=str)
    assert found == sorted([(None, 5, 3), (5, 5, 3), (5, 5, 3), (None, None, 1)], key=str)
    assert sorted(map(tuple, keep_one_of_each(table).collect()), key=str) == sorted([rows[1], rows[3]], key=str)
    assert near_classes(table.limit(0)).count() == 0
    assert keep_one_of_each(table.limit(0)).count() == 0
