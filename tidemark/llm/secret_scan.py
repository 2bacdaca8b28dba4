"""Finding credentials in texts.

Three strict rules find values assigned to names such as ``password``, access
keys with a fixed prefix, and long hexadecimal strings. Secrets that follow no
rule are found by how they are spelled: one character Markov model has learned
random strings, another ordinary words and identifiers, and a string that the
first explains much better than the second is reported. Both models learn from
the documents themselves, labelled by the strict rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tidemark.sources.tables import table_scan

#: The strict rules, in order: kind, pattern, group that must have a length, that length.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: The same matches as the last rule keeps, without looking at shorter ones.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that the models judge.
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
RANDOM = "random"
#: How much likelier a string must be as a random one, as a logarithm per character.
MARGIN = 1.5
#: Documents that the models are fitted on, about.
TRAINING_DOCUMENTS = 10_000

_SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-."
#: Of each byte: its place among the symbols, after 0 for the start and for all others. Case is ignored,
#: so that joined words such as class names read like words.
_CODES = np.zeros(256, np.int64)
_CODES[list(_SYMBOLS.upper().encode())] = _CODES[list(_SYMBOLS.encode())] = np.arange(1, len(_SYMBOLS) + 1)
_SIZE = len(_SYMBOLS) + 1

Span = tuple[str, int, int]


def strict_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the strict rules find, by start and then by rule."""
    spans = []
    for order, (kind, pattern, group, length) in enumerate(RULES):
        for match in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= length:
                spans.append((match.start(), order, match.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def transitions(string: str) -> np.ndarray:
    """Numbers of the pairs of neighbouring characters, the start counting as one."""
    codes = _CODES[np.frombuffer(b" " + string.encode("ascii"), np.uint8)]
    return codes[:-1] * _SIZE + codes[1:]


class RandomnessModel:
    """Log-likelihood ratio of random strings to ordinary ones, per pair of characters."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        def log_probabilities(counts: np.ndarray) -> np.ndarray:
            smoothed = counts.reshape(_SIZE, _SIZE) + 1.0
            return np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).ravel()

        self.ratios = log_probabilities(random) - log_probabilities(ordinary)

    def ratio(self, string: str) -> float:
        return float(self.ratios[transitions(string)].sum())

    def spans(self, text: str) -> list[Span]:
        """What the strict rules find, and further strings that look random."""
        found = strict_spans(text)
        further = []
        at = reach = 0  # strict spans that begin before the string ends, and how far they go
        for match in _STRING.finditer(text):
            start, end = match.span()
            while at < len(found) and found[at][1] < end:
                reach = max(reach, found[at][2])
                at += 1
            if reach <= start and self.ratio(match[0]) > MARGIN * (end - start):
                further.append((RANDOM, start, end))
        return sorted(found + further, key=lambda span: span[1]) if further else found


def labelled_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Transitions in the values that the strict rules find, and in all other words."""
    spans = strict_spans(text)
    random = [transitions(_WORD.findall(text[a:b])[-1]) for _, a, b in spans]
    rest, at = [], 0
    for _, a, b in spans:
        rest.append(text[at : max(a, at)])
        at = max(at, b)
    rest.append(text[at:])
    ordinary = [transitions(word) for part in rest for word in _WORD.findall(part)]
    empty = [np.zeros(0, np.int64)]
    return tuple(np.bincount(np.concatenate(x + empty), minlength=_SIZE**2) for x in (random, ordinary))


def fit(docs: DataFrame, text_col: str = "text", documents: int = TRAINING_DOCUMENTS) -> RandomnessModel:
    """Fit on about ``documents`` texts, drawn by a hash of the text."""
    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    share = documents / max(1, texts.count())
    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, _SIZE**2), np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += labelled_counts(text)
        yield pd.DataFrame({"counts": [total.tobytes()]})

    total = np.zeros((2, _SIZE**2))
    for part in drawn.repartition(8).mapInPandas(count, "counts binary").collect():
        total += np.frombuffer(part["counts"], np.int64).reshape(2, -1)
    return RandomnessModel(*total)


def secrets_in(spark: SparkSession, model: RandomnessModel, text: Column) -> Column:
    """Spans of secrets in each text: an array of ``kind``, ``start`` and ``end``.

    Positions count code points, the end is exclusive. A NULL text has none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())))
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (shared.value.spans(text or "") for text in texts)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], dtype=object)

    return find(text.cast("string"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: ``id_col`` and ``secrets``, spans by start.

    Other columns are ignored, repeated rows answered each.
    """
    spans = secrets_in(docs.sparkSession, fit(docs, text_col), F.col(text_col))
    return docs.select(F.col(id_col), spans.alias("secrets"))


def find_secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    found = find_secrets(table_scan(spark, source_dir, "documents"))
    strict = F.filter("secrets", lambda s: s["kind"] != RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in RULES),
        F.sha2(written(strict), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
