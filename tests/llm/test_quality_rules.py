"""Quality rules: held-out accuracy, the compiled expression, and odd rows. All texts here are made up for the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import Rule, RuleEnsemble, score_quality, score_quality_job, statistics, tree_rules


def test_held_out_documents(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    scored = score_quality_job(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = {(r["quality"], r["predicted"]): r["count"] for r in scored.groupBy("quality", "predicted").count().collect()}
    assert counts[0, 0] > 0.9 * (counts[0, 0] + counts.get((0, 1), 0))
    assert counts[1, 1] > 0.98 * (counts[1, 1] + counts.get((1, 0), 0))


def test_rules_of_a_described_tree():
    described = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 0 <= 0.25)
      Predict: 0.0
     Else (feature 0 > 0.25)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""
    found = [rule.bounds for rule in tree_rules(described, ["a"])]
    assert found == [(("a", "<=", 0.5),), (("a", "<=", 0.25),), (("a", "<=", 0.5), ("a", ">", 0.25)), (("a", ">", 0.5),)]


def test_compiled_score_equals_the_sum_of_rules(spark):
    rules = (Rule((("a", "<=", 0.5), ("b", ">", 2.0)), 1.5), Rule((("b", ">", 1.0),), -0.5))
    rows = spark.createDataFrame([(a / 4, float(b)) for a in range(5) for b in range(4)], "a double, b double")
    for row in rows.select("a", "b", RuleEnsemble(rules, 0.25).probability().alias("p")).collect():
        logit = 0.25 + 1.5 * (row.a <= 0.5 and row.b > 2) - 0.5 * (row.b > 1)
        assert row.p == pytest.approx(1 / (1 + math.exp(-logit)))


def test_statistics(spark):
    texts = ["", "Aa aa 12!\nx\nx", "\n \n"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", *(c.alias(n) for n, c in statistics(F.col("text")).items()))
    empty, mixed, blank = (next(r for r in rows.collect() if r.text == t) for t in texts)
    assert [empty[n] for n in statistics(F.col("text")) if n != "different_lines"] == [0] * 8
    assert (mixed.letters, mixed.capitals, mixed.digits, mixed.signs) == (6 / 13, 1 / 6, 2 / 13, 1 / 13)
    assert (mixed.different_words, mixed.doubled_words, mixed.different_lines) == (3 / 5, 2 / 5, 2 / 3)
    assert blank.word_length == 0 and blank.different_lines == 2 / 3


def test_odd_rows(spark):
    rows = [(i, "NOISE ## " * 5 if i % 3 == 0 else f"a fine text with number {i}", "x", 0.5) for i in range(60)]
    odd = [(None, "a", "x", 0.5), (70, None, "x", 0.5), (71, "", "x", 0.5), (72, "fine words " * 100_000, "x", 0.5), (1, "a fine text", "x", 0.5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, label string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(None, 1), (5, None)], "doc_id long, quality int")
    found = score_quality(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in found if r.doc_id in range(2, 60))
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert {r.predicted for r in score_quality(docs, labels.filter("quality = 1")).collect()} == {1}
    assert score_quality(docs.limit(0), labels).collect() == []
