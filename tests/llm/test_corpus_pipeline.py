"""What each stage of the corpus pipeline does with odd and unlabelled rows. All texts are made up for the tests."""

import pytest

import corpus_pipeline

LONG = " ".join(f"word{k} of a longer text" for k in range(60))
LEAKED = "which of these five rivers flows through the old town"
ROWS = [
    (1, None), (2, ""), (3, "12 !?"), (4, LONG), (5, LONG), (6, LONG + " with an end"), (7, f"some words before {LEAKED} and after"),
    (8, "a clean text of its own about nothing much"), (8, "a clean text of its own about nothing much"),
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, LEAKED)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("stage,kept", [
    ("language identification", [4, 5, 6, 7, 8, 8]),
    ("exact deduplication", [2, 3, 5, 6, 7, 8]),
    ("near deduplication", [1, 2, 3, 4, 7, 8]),
    ("benchmark decontamination", [1, 2, 3, 4, 5, 6, 8, 8]),
])
def test_documents_that_stay(spark, folder, stage, kept):
    docs = spark.createDataFrame([(i, text, None, "x") for i, text in ROWS], "doc_id long, text string, lang string, label string")
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns and sorted(r.doc_id for r in found.collect()) == kept
    assert STAGES[stage](spark, docs.limit(0), folder).collect() == []


def test_every_document_is_packed(spark, folder):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    pieces = STAGES["packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in ROWS}
    assert [r.length for r in pieces if r.doc_id in (1, 2)] == [1, 1]
