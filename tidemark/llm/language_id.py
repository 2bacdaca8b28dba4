"""Language identification of texts that may mix languages.

Every language has a model of letter trigrams. A document is a mixture: each of
its words comes from one language, with unknown proportions, which expectation-
maximisation estimates from the likelihoods of the words. The set of languages
is chosen by penalised likelihood: a language stays only when it explains the
words better by more than what one more proportion is worth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from tidemark.sources.tables import table_scan

UNDETERMINED = "und"
#: Labelled documents per language that the models are fitted on, about.
TRAINING_DOCUMENTS = 3000
#: Hashed trigrams; two that collide share a count.
_GRAMS = 1 << 16
#: Trigrams of all languages together that are added to each, so that one with little text is like their average.
_SHARED = 1000
_STEPS = 12
#: Words that are weighed at a time.
_PART_BYTES = 1 << 20

_CODES = np.zeros(256, np.uint32)
_CODES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = np.arange(1, 155)


def trigrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a lower-case UTF-8 text, and where its words begin among them.

    Word boundaries count as a letter; white space, digits and signs only separate.
    """
    codes = _CODES[np.frombuffer(b" " + data + b" ", np.uint8)]
    grams = ((codes[:-2] * 155 + codes[1:-1]) * 155 + codes[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = codes[1:-1] > 0
    begins = inside & (codes[:-2] == 0)
    return grams[inside], np.flatnonzero(begins[inside])


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _parts(text: str) -> Iterator[bytes]:
    """The text in lower case, cut at spaces into parts of about _PART_BYTES."""
    data, at = text.lower().encode("utf-8", "replace"), 0
    while at < len(data):
        end = len(data) if len(data) - at <= _PART_BYTES else data.rfind(b" ", at, at + _PART_BYTES) + 1 or at + _PART_BYTES
        yield data[at:end]
        at = end


def proportions(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns that best explain the rows, and the log-likelihood.

    ``likelihoods`` are log-likelihoods of words by language.
    """
    best = likelihoods.max(axis=1, keepdims=True)
    scaled = np.exp(likelihoods - best)
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_STEPS):
        weights = weights * ((1 / (scaled @ weights)) @ scaled) / len(scaled)
    return weights, float(np.log(scaled @ weights).sum() + best.sum())


def language_set(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and proportions of the languages of a document, largest share first."""
    penalty = 0.5 * math.log(len(likelihoods)) + 2
    chosen = np.arange(likelihoods.shape[1])
    weights, fit = proportions(likelihoods)
    while len(chosen) > 1:
        rest = np.delete(np.arange(len(chosen)), weights.argmin())
        fewer, fit_without = proportions(likelihoods[:, chosen[rest]])
        if fit - fit_without > penalty:
            break
        chosen, weights, fit = chosen[rest], fewer, fit_without
    order = np.argsort(-weights, kind="stable")
    return chosen[order], weights[order]


class LanguageModel:
    """Trigram log-probabilities: one row per trigram, one column per language."""

    def __init__(self, languages: Sequence[str], counts: np.ndarray):
        self.languages = list(languages)
        together = counts.sum(axis=0) + 0.5
        smoothed = counts + _SHARED * together / together.sum()
        self.table = np.ascontiguousarray(np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T.astype(np.float32))

    def mixture(self, text: str | None) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first; none without letters."""
        if not self.languages or not has_letter(text):
            return []
        words = []
        for part in _parts(text):
            grams, begins = trigrams(part)
            if len(begins):
                words.append(np.add.reduceat(self.table[grams], begins, axis=0))
        if not words:
            return []
        chosen, shares = language_set(np.concatenate(words).astype(np.float64))
        return [(self.languages[i], min(1.0, float(share))) for i, share in zip(chosen, shares)]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on about ``documents`` different texts of each language, drawn by a hash.

    Rows without text or language are left out. Without any row the model knows
    no language.
    """
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, _GRAMS)))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, documents / sizes[lang])))
    drawn = usable.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    drawn = drawn.groupBy("lang", F.xxhash64("text")).agg(F.first("text").alias("text")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {lang: np.zeros(_GRAMS, np.int64) for lang in languages}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for part in _parts(text):
                    counts[lang] += np.bincount(trigrams(part)[0], minlength=_GRAMS)
        yield pd.DataFrame({"lang": list(counts), "counts": [c.tobytes() for c in counts.values()]})

    total = np.zeros((len(languages), _GRAMS))
    for row in drawn.repartition(8).mapInPandas(count, "lang string, counts binary").toLocalIterator():
        total[languages.index(row["lang"])] += np.frombuffer(row["counts"], np.int64)
    return LanguageModel(languages, total)


def languages_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """The languages of each text: an array of structs ``lang`` and ``share``, largest first.

    It is empty where the text is NULL or has no letter.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(ArrayType(StructType().add("lang", StringType()).add("share", DoubleType())))
    def mixtures(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (shared.value.mixture(text) for text in texts)
            yield pd.Series([[{"lang": lang, "share": share} for lang, share in x] for x in found], dtype=object)

    return mixtures(text.cast("string"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The language of every document, learned from the labelled ones not held out.

    Returns ``id_col``, ``held_out``, ``lang_pred`` (the language with the
    largest share, ``und`` for a text that is NULL or has no letter), ``score``
    (that share) and ``languages`` (all, with shares). Repeated rows are
    answered each; other columns are ignored.
    """
    model = fit(docs.filter(~held_out(id_col)), text_col, lang_col)
    found = docs.select(
        F.col(id_col), held_out(id_col).alias("held_out"), languages_of(docs.sparkSession, model, F.col(text_col)).alias("languages")
    )
    first = F.get("languages", F.lit(0))
    return found.select(
        id_col,
        "held_out",
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
        "languages",
    )


def drop_undetermined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the documents whose language can't be told, columns unchanged.

    Those are documents whose text is NULL or has no letter. Where no document
    has a label there is no language to learn, and all that have a letter stay.
    Repeated rows all stay.
    """
    model = fit(docs.filter(~held_out(id_col)), text_col, lang_col)
    if not model.languages:
        model = LanguageModel(["any"], np.zeros((1, _GRAMS)))
    return docs.filter(F.size(languages_of(docs.sparkSession, model, F.col(text_col))) > 0)


def identify_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(table_scan(spark, source_dir, "documents"))
