"""Ranked search against a plain scan of all documents. All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np

from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import Search, Vectors, rank_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id string, score string", "item_id long, text string, rank int"


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, best):
    """Every document scored for every item, term by term."""
    counts = [(i, Counter(plain_terms(text))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_terms(text))
    out = set()
    for item, own in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if c[t])
            scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1) if score}
    return out


def test_equals_a_scan_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 7)
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(60)] + ["É", "é", "日本", "A", "a"]
    docs = [(i, draw.choice(" \n,.-") .join(draw.choices(vocabulary, range(1, 66), k=draw.randint(1, 40)))) for i in range(400)]
    docs += [(500 + i, docs[0][1]) for i in range(20)] + [(600, None), (601, ""), (602, "..."), (None, "w1"), (603, "w1 " * 100_000), (3, "w2")]
    items = [(i, " ".join(draw.choices(vocabulary, k=8))) for i in range(20)] + [(20, None), (21, "?"), (22, "unseen"), (23, docs[0][1]), (1, "w5"), (24, "w1 w1")]
    found = rank_documents(spark.createDataFrame([(*d, "x", "x") for d in docs], DOCS), spark.createDataFrame([(*i, 0) for i in items], ITEMS), best=10)
    assert {tuple(r) for r in found.collect()} == scan(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "x", "x")], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
    assert rank_documents(docs, items).count() == 1


def test_terms():
    for text in ["Ab-cD_9é\xa0x\x85y", "", "Ünï  code\t\n42", "[a]{b}`c^@/:"]:
        assert [t.decode() for t in terms(text.encode())] == plain_terms(text)


def test_subtrees_out_of_reach_are_left_out():
    """Documents of far subjects are not scored, and the best ones stay exact."""
    draw = np.random.default_rng(4)
    subject = np.repeat(np.arange(20), 200)
    values = draw.integers(1, 9, (len(subject), 3)) + 1000
    vectors = Vectors(np.arange(len(subject) + 1) * 3, (subject[:, None] * 3 + np.arange(3)).ravel(), values.ravel())
    weights = np.zeros((60, 20), np.int64)
    weights[np.arange(60), np.arange(60) // 3] = draw.integers(1, 9, 60)
    search = Search(weights, best=5)
    search.add(vectors, np.arange(len(subject)))
    assert search.scored < 0.3 * len(subject) * 20
    for item in range(20):
        scores = np.where(subject == item, values @ weights[item * 3 : item * 3 + 3, item], 0)
        best = sorted(zip(-scores, range(len(scores))))[:5]
        assert list(zip(-search.scores[item], search.ids[item])) == best
