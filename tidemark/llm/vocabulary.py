"""Reading byte-pair vocabularies and merging single words with them.

A vocabulary file of the ``tokenizers`` library spells bytes as printable
characters. ``Merger`` turns it into a plain byte vocabulary and merges one word
at a time, many times faster than a whole tokenizer call. It stands on a
property that ``Merger`` checks when it is built: ids grow in the order of the
merges, so the lowest id among neighbouring pairs is always the next merge.
"""

from __future__ import annotations

import json
import os

import tiktoken
from pyspark.sql import SparkSession

WORD_END = "</w>"
#: Stands for the end of a word inside ``Merger``; words that hold it can't be merged.
END_MARK = "\0"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_text(spark: SparkSession, path: str):
    """The vocabulary file (a few MB) as a broadcast, so that only the driver reads it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def byte_spelling() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merger:
    """Merges single words by the vocabulary of a ``tokenizers`` JSON file.

    ``ends`` tells whether the vocabulary marks the ends of words.
    """

    def __init__(self, text: str):
        model = json.loads(text)["model"]
        spelling, vocab = byte_spelling(), model["vocab"]
        self.ends = model.get("end_of_word_suffix") == WORD_END
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        ids = [vocab["".join(pair)] for pair in merges]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {}
        for token, i in vocab.items():
            end = self.ends and token.endswith(WORD_END)
            word = token.removesuffix(WORD_END) if end else token
            if all(c in spelling for c in word):
                ranks[bytes(spelling[c] for c in word) + END_MARK.encode() * end] = i
        self.tokens = ranks
        self._words = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def merge(self, word: str) -> list[int]:
        """The ids of one pre-split word."""
        return self._words.encode_ordinary(word + END_MARK if self.ends else word)
