"""Text quality by a sparse ensemble of readable rules.

A small forest of shallow decision trees is grown on statistics of labelled texts,
such as the share of capitals or of words that occur before. Every path from a
root to a node is a rule: a conjunction of bounds on statistics. A logistic model
with a lasso penalty then gives each rule a weight, and most of them none. What is
left is compiled into one Spark column expression, so scoring needs neither the
trees nor Python.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.toxicity import draw_labels
from tidemark.sources.tables import new_run_dir, table_scan

#: Labelled documents that the rules are learned from, about.
TRAINING_DOCUMENTS = 10_000
TREES, DEPTH = 20, 3
#: Weight of the lasso penalty.
PENALTY = 0.001
#: The sample is small, and every step of a fit waits for all of its tasks.
_TASKS = 4


def statistics(text: Column) -> dict[str, Column]:
    """Measures of a whole text, all 0 for an empty one."""
    words, lines = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != ""), F.split(text, "\n")

    def count(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, kind, ""))

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))

    letters, repeated = count(r"\p{L}+"), F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: a == b)
    return {
        "length": F.log1p(F.length(text)),
        "letters": share(letters, F.length(text)),
        "capitals": share(count(r"\p{Lu}+"), letters),
        "digits": share(count(r"\p{N}+"), F.length(text)),
        "signs": share(count(r"[^\p{L}\p{N}\s]+"), F.length(text)),
        "word_length": share(F.length(text), F.size(words)),
        "different_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "doubled_words": share(F.size(F.filter(repeated, lambda same: same)), F.size(words)),
        "different_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
    }


@dataclass(frozen=True)
class Rule:
    """A conjunction of bounds, each ``(statistic, "<=" or ">", bound)``."""

    bounds: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def holds(self) -> Column:
        return reduce(and_, (F.col(s) <= b if sign == "<=" else F.col(s) > b for s, sign, b in self.bounds))

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{s} {sign} {b:.4g}" for s, sign, b in self.bounds)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules over the columns of ``statistics``."""

    rules: tuple[Rule, ...]
    bias: float

    def probability(self) -> Column:
        """The probability of label 1, as a column expression."""
        logit = reduce(lambda total, rule: total + F.when(rule.holds(), rule.weight).otherwise(0.0), self.rules, F.lit(self.bias))
        return 1 / (1 + F.exp(-logit))


def tree_rules(description: str, names: Sequence[str]) -> list[Rule]:
    """The different rules in a forest's ``toDebugString``, one for each node below a root.

    Of several bounds on one side of a statistic, a rule keeps the tightest.
    """
    rules, path = {}, []
    for indent, feature, sign, bound in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        while path and path[-1][0] >= len(indent):
            path.pop()
        path.append((len(indent), names[int(feature)], sign, float(bound)))
        tightest: dict[tuple[str, str], float] = {}
        for _, name, side, value in path:
            known = tightest.get((name, side), value)
            tightest[name, side] = min(known, value) if side == "<=" else max(known, value)
        rules[Rule(tuple((*key, value) for key, value in sorted(tightest.items())))] = None
    return list(rules)


def fit_rules(labelled: DataFrame, label: str, names: Sequence[str]) -> RuleEnsemble:
    """Learn an ensemble from rows with the statistics ``names`` and a 0/1 ``label``.

    With one kind of label only, or none, there are no rules: the score is then
    near that label for all texts, or even.
    """
    rows = labelled.select(F.col(label).cast("double").alias("label"), *names).coalesce(_TASKS).cache()
    good, all_rows = rows.agg(F.sum("label"), F.count("*")).first()
    if not all_rows or good in (0, all_rows):
        share = ((good or 0) + 1) / (all_rows + 2)
        return RuleEnsemble((), math.log(share / (1 - share)))
    training = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(training)
    rules = tree_rules(forest.toDebugString, names)
    held = rows.select("label", array_to_vector(F.array(*(rule.holds().cast("double") for rule in rules))).alias("features")).cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=50).fit(held)
    held.unpersist()
    rows.unpersist()
    weighted = (Rule(rule.bounds, float(weight)) for rule, weight in zip(rules, lasso.coefficients) if weight)
    return RuleEnsemble(tuple(weighted), float(lasso.intercept))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality"
) -> DataFrame:
    """The probability that ``label`` is 1 for every document: ``id_col``, ``score``, ``predicted``.

    ``labels`` has ``id_col`` and the 0/1 column ``label`` for some documents.
    A NULL text is scored as an empty one. Repeated rows, and rows with a NULL id,
    are scored each. Without any label every score is 0.5.
    """
    measures = statistics(F.coalesce(F.col("text").cast("string"), F.lit("")))
    path = f"{new_run_dir(docs.sparkSession, 'quality')}/statistics"
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    texts.select("id", *(column.alias(name) for name, column in measures.items())).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    drawn = draw_labels(labels, id_col, [label], TRAINING_DOCUMENTS).toDF("id", "label")
    ensemble = fit_rules(measured.join(F.broadcast(drawn), "id"), "label", list(measures))
    scored = measured.select(F.col("id").alias(id_col), ensemble.probability().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels; ``held_out`` marks the others' documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table_scan(spark, source_dir, "labels").filter(~held_out)
    return score_quality(table_scan(spark, source_dir, "documents"), labels).withColumn("held_out", held_out)
