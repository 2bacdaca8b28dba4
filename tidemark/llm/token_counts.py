"""Counting tokens without encoding most words.

Before any text is read, every string of the vocabulary is encoded once. Those
that come out as a single token are proven whole: a pre-split word found among
them counts as one token, with no merging. Only the other words are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.vocabulary import Merger, shared_text, tokenizer_path
from tidemark.sources.tables import table_scan

#: Longest text, in tokens, that a model with this context takes whole.
TOKEN_LIMIT = 512
#: Pieces whose counts a worker remembers before it starts afresh.
MEMO_PIECES = 1_000_000

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The tokenizer always splits before a space that a visible character follows.
_PIECES = re.compile(f" (?=[^{_SPACE}])")
#: A space, letters, and ASCII punctuation behind them: two pre-split words at most.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """The strings of a vocabulary that the tokenizer encodes as one token."""
    tokenizer = Tokenizer.from_str(vocabulary)
    words = [token.decode("utf-8", "ignore") for token in Merger(vocabulary).tokens]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return frozenset(word for word, tokens in zip(words, encoded) if len(tokens) == 1)


class TokenCounter(dict):
    """Token counts of whole texts: maps a piece that follows a space to its tokens."""

    def __init__(self, vocabulary: str, whole: frozenset[str]):
        super().__init__()
        self._whole, self._merger, self._tokenizer = whole, Merger(vocabulary), Tokenizer.from_str(vocabulary)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]

    def _tokens(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _piece(self, piece: str) -> int:
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            return self._tokens(piece)
        return sum(1 if word in self._whole else len(self._merger.merge(word)) for word in plain.groups() if word)

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMO_PIECES:
            self.clear()
        self[piece] = found = self._piece(" " + piece)
        return found

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for NULL. Special strings count as one token each."""
        if not text:
            return 0
        if any(special in text for special in self._special):
            return self._tokens(text)
        first, *pieces = _PIECES.split(text)
        return self._piece(first) * bool(first) + sum(map(self.__getitem__, pieces))


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text as column ``name``.

    ``vocabulary_path`` names a byte-level ``tokenizers`` file. A NULL text has
    no tokens. A column called ``name`` is replaced; all rows are kept as they
    are, repeated ones included.
    """
    vocabulary = shared_text(docs.sparkSession, vocabulary_path)
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(vocabulary.value))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary.value, whole.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return docs.withColumn(name, tokens(F.col(text_col).cast("string")))


def count_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = table_scan(spark, source_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
