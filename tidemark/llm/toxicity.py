"""Toxicity prediction by a chain of linear classifiers.

The categories are predicted one after the other. Each has a logistic model over
the words of a text and the beginnings of its words; every model after the first
also gets the probabilities of the categories before it. It is trained with
out-of-fold probabilities, which come from models that have not seen the text, so
that it learns to trust them as far as they hold on new texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tidemark.llm.shingles import words
from tidemark.sources.tables import new_run_dir, table_scan

#: Label columns in the order of the chain; the last is the one to decide on.
CATEGORIES = ("quality", "toxic")
#: Labelled documents that the models are fitted on, about.
TRAINING_DOCUMENTS = 12_000
FOLDS = 2
#: Probability from which a category is taken to hold; the weights are shrunk, and so are the probabilities of rare ones.
THRESHOLD = 0.25
#: Hashed features: a word, and its first letters.
_FEATURES = 1 << 18
_BEGINNING = 5
#: Tasks that fit a model: few, as the sample is small and every step of the fit waits for all of them.
_TASKS = 4


def features(text: str | None) -> np.ndarray:
    """Numbers of the different features of a text, ascending."""
    found = set(words(text))
    found |= {b"^" + word[:_BEGINNING] for word in found if len(word) >= _BEGINNING}
    return np.unique(np.fromiter((zlib.crc32(f) % _FEATURES for f in found), np.int64, len(found)))


def probability(logit: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Link:
    """One linear model of the chain: weights of features and of earlier probabilities."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, found: np.ndarray, earlier: Sequence[float]) -> float:
        return float(probability(self.weights[found].sum() + self.earlier @ np.array(earlier, float) + self.bias))


def predict(chain: Sequence[Link], text: str | None) -> list[float]:
    """Probability of every category, in the order of the chain."""
    found, scores = features(text), []
    for link in chain:
        scores.append(link.probability(found, scores))
    return scores


def _fit_link(rows: DataFrame, category: str, before: int) -> Link:
    """Fit one model on ``found``, ``earlier`` (``before`` probabilities) and the label; even without rows."""
    if rows.isEmpty():
        return Link(np.zeros(_FEATURES, np.float32), np.zeros(before), 0.0)

    @F.udf(VectorUDT())
    def vector(found: list[int], earlier: list[float]) -> SparseVector:
        return SparseVector(_FEATURES + before, [*found, *range(_FEATURES, _FEATURES + before)], [1.0] * len(found) + list(earlier))

    training = rows.select(vector("found", "earlier").alias("features"), F.col(category).cast("double").alias("label"))
    model = LogisticRegression(maxIter=20, regParam=0.002, elasticNetParam=0.5).fit(training.cache())
    training.unpersist()
    weights = model.coefficients.toArray()
    return Link(weights[:_FEATURES].astype(np.float32), weights[_FEATURES:], float(model.intercept))


def draw_labels(labels: DataFrame, id_col: str, categories: Sequence[str], documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``documents`` labelled ids, drawn by a hash; each id once, with its largest labels.

    Rows without id or without any of the labels are left out.
    """
    known = labels.select(id_col, *categories).dropna().groupBy(id_col).agg(*(F.max(c).alias(c) for c in categories))
    share = documents / max(1, known.count())
    return known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES, text_col: str = "text") -> list[Link]:
    """Fit the chain on all rows of ``labelled``, which has texts and a 0/1 column per category."""
    spark = labelled.sparkSession
    drawn = labelled.select(F.col(text_col).alias("text"), *categories)

    @F.pandas_udf(ArrayType(IntegerType()))
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text).astype(np.int32) for text in texts], dtype=object)

    path = new_run_dir(spark, "toxicity")
    fold = F.pmod(F.xxhash64("text", F.lit("fold")), F.lit(FOLDS)).alias("fold")
    drawn.select(found("text").alias("found"), fold, *categories).repartition(_TASKS).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("earlier", F.array().cast("array<double>"))

    chain: list[Link] = []
    for before, category in enumerate(categories):
        if before + 1 < len(categories):
            folds = [_fit_link(rows.filter(F.col("fold") != k), category, before) for k in range(FOLDS)]
        chain.append(_fit_link(rows, category, before))
        if before + 1 < len(categories):
            rows = rows.withColumn("earlier", F.concat("earlier", F.array(_out_of_fold(spark, folds))))
    return chain


def _out_of_fold(spark: SparkSession, folds: list[Link]) -> Column:
    """The probability that the model of a row's own fold, which never saw it, gives."""
    shared = spark.sparkContext.broadcast(folds)

    @F.pandas_udf(DoubleType())
    def score(fold: pd.Series, found: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([shared.value[k].probability(x.astype(np.int64), e) for k, x, e in zip(fold, found, earlier)], dtype=float)

    return score("fold", "found", "earlier")


def scores(spark: SparkSession, chain: Sequence[Link], text: Column) -> Column:
    """Probabilities of all categories of each text, an array in the order of the chain."""
    shared = spark.sparkContext.broadcast(chain)

    @F.pandas_udf(ArrayType(DoubleType()))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([predict(shared.value, text) for text in texts], dtype=object)

    return score(text.cast("string"))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """The probability of every category for every document, and the decision on the last.

    ``labels`` has ``id_col`` and a 0/1 column per category for some documents.
    Returns ``id_col``, ``p_<category>`` each, and ``is_<last category>``. A NULL
    text is scored as an empty one; repeated rows are answered each. Where
    no document has labels, all probabilities are even.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    chain = fit_chain(texts.join(F.broadcast(draw_labels(labels, id_col, categories)), id_col), categories)
    scored = docs.select(F.col(id_col), scores(docs.sparkSession, chain, F.col(text_col)).alias("__scores"))
    columns = [F.col("__scores")[k].alias(f"p_{category}") for k, category in enumerate(categories)]
    decided = (F.col("__scores")[len(categories) - 1] >= THRESHOLD).alias(f"is_{categories[-1]}")
    return scored.select(id_col, *columns, decided)


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality and toxicity of all documents."""
    return score_toxicity(table_scan(spark, source_dir, "documents"), table_scan(spark, source_dir, "labels"))
