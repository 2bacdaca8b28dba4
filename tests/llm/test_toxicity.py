from pyspark.sql import functions as F

from tidemark.llm.toxicity import score_toxicity


def test_unseen_toxic_documents_are_found(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    scored = score_toxicity(docs, labels.filter(~unseen)).join(labels.filter(unseen), "doc_id")
    counts = {(row["toxic"], row["is_toxic"]): row["count"] for row in scored.groupBy("toxic", "is_toxic").count().collect()}
    assert counts[1, True] > 0.75 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.01 * counts[0, False]


def test_odd_rows(spark):
    rows = [(i, f"bad awful thing {i}" if i % 3 == 0 else f"fine good thing {i}", "x") for i in range(60)]
    odd = [(None, "bad"), (70, None), (71, ""), (72, "good " * 200_000), (0, "again")]
    docs = spark.createDataFrame(rows + [(*row, "x") for row in odd], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)] + [(None, 1, 1), (5, None, 0)], "doc_id long, quality int, toxic int")
    found = score_toxicity(docs, labels).collect()
    assert len(found) == docs.count()
    assert all(0 <= row["p_toxic"] <= 1 for row in found)
    assert all(row["is_toxic"] == (row["doc_id"] % 3 == 0) for row in found if row["doc_id"] in range(1, 60))
    unlabelled = score_toxicity(docs, labels.limit(0)).collect()
    assert {(row["p_quality"], row["p_toxic"]) for row in unlabelled} == {(0.5, 0.5)}
    assert score_toxicity(docs.limit(0), labels).count() == 0
