import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.language_id import drop_undetermined, identify, language_set, proportions


def test_held_out_documents_are_told_right(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND lang IS NOT NULL")
    right = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert found.count() > 150 and right > 0.95


def test_labels_and_ids_of_held_out_documents_are_not_used(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    hidden = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    changed = docs.withColumn("lang", F.when(hidden, F.lit("xx")).otherwise(F.col("lang")))
    columns = ["doc_id", "lang_pred", "score"]
    assert identify(docs).select(columns).exceptAll(identify(changed).select(columns)).isEmpty()


def test_a_language_must_explain_enough_to_be_chosen():
    draw = np.random.default_rng(1)
    first = np.column_stack([draw.normal(-8, 1, 300), draw.normal(-20, 1, 300), draw.normal(-19, 1, 300)])
    chosen, shares = language_set(first)
    assert chosen.tolist() == [0] and shares[0] == pytest.approx(1)
    both = first.copy()
    both[200:] = both[200:, [1, 0, 2]]
    chosen, shares = language_set(both)
    assert chosen.tolist() == [0, 1] and shares == pytest.approx([2 / 3, 1 / 3], abs=0.02)


def test_odd_rows(spark):
    rows = [(i, text, lang, "x") for i in range(40) for text, lang in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    odd = [(100, None, "en", "x"), (101, "", None, "x"), (102, "123 !?", "de", "x"), (None, "the dog", None, "x"), (103, "the dog and " * 200_000, None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, languages string")
    found = {row["doc_id"]: row for row in identify(docs).collect()}
    assert [found[i]["lang_pred"] for i in (100, 101, 102, None, 103)] == ["und", "und", "und", "en", "en"]
    assert found[100]["score"] == 0
    kept = drop_undetermined(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert identify(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {row["lang_pred"] for row in identify(unlabelled).collect()} == {"und"}
    assert {row["doc_id"] for row in drop_undetermined(unlabelled).collect()} == {*range(40), None, 103}


def test_only_letters_tell_a_language(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(9)] + [(20, "½ ² ①", None), (21, "_ 7", None), (22, "日本", None)]
    found = {row["doc_id"]: row["lang_pred"] for row in identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (found[20], found[21], found[22]) == ("und", "und", "en")


def test_a_language_with_little_text_wins_nothing_by_it(spark):
    rows = [(i, "the cat and the dog said hi to him and his child", "en") for i in range(50)] + [(60, "zq", "xx"), (61, "hi", None), (62, "child", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row["doc_id"]: row["lang_pred"] for row in identify(docs).collect()}
    assert (found[61], found[62]) == ("en", "en")


def test_proportions_equal_a_fine_search():
    """Estimated shares of two languages against the best of all shares in steps of 0.001."""
    draw = np.random.default_rng(7)
    words = draw.normal(-9, 2, (200, 2))
    shares, fit = proportions(words)
    grid = np.arange(1, 1000) / 1000
    likelihood = np.log(np.exp(words) @ np.stack([grid, 1 - grid])).sum(0)
    assert fit == pytest.approx(likelihood.max(), abs=0.05) and shares[0] == pytest.approx(grid[likelihood.argmax()], abs=0.05)
