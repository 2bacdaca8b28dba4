"""Finding benchmark items inside documents.

An item counts as contained in a document when at least ``CONTAINMENT`` of its
different five-word shingles occur there, however long the document is. An item
of fewer words is one shingle of its own length. In scripts that put no spaces
between words, such as Chinese or Thai, each character counts as a word. The
items are partitioned by size. An item's signature is the set of its shingles
with the smallest hashes; all items of a partition have signatures of the same
length, one more than the shingles that its largest item may miss. A document
that contains an item therefore has at least one shingle of the signature, and
the search misses nothing. What it finds is verified on the words themselves.

The items are matched against all documents in blocks of bounded size, so they
travel to the documents and no document is moved.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tidemark.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes, words
from tidemark.sources.tables import table_scan

CONTAINMENT = 0.8
#: Characters of item texts that are sent to the executors at a time.
BLOCK_CHARS = 16_000_000
_FILTER_BITS = 22
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def spaced(text: str | None) -> str:
    """The text with spaces around characters of scripts that use none."""
    text = text or ""
    return text if text.isascii() else _UNSPACED.sub(r" \1 ", text)


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """The different runs of ``width`` words of a text."""
    w = words(spaced(text))
    return set(zip(*(w[k:] for k in range(width))))


class ItemIndex:
    """Signatures of a block of items, looked up by shingle hash."""

    def __init__(self, texts: Sequence[str | None], containment: float):
        self.texts, self.containment = texts, containment
        self.widths: list[int] = []  # words in a shingle of each item
        signatures, owners = [np.empty(0, np.uint64)], [np.empty(0, int)]
        for item, hashes in enumerate(word_hashes([spaced(text) for text in texts])):
            self.widths.append(min(len(hashes), SHINGLE_WORDS))
            if not len(hashes):
                continue
            shingles = np.unique(shingle_hashes(hashes))
            largest = 2 ** len(shingles).bit_length() - 1  # of its partition
            signature = shingles[: largest - math.ceil(containment * largest) + 1]
            signatures.append(signature)
            owners.append(np.full(len(signature), item))
        self.document_widths = sorted(set(self.widths) - {0})
        hashes = np.concatenate(signatures)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners = hashes[order], np.concatenate(owners)[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Items that share a signature shingle with a document of these words."""
        found = set()
        for width in self.document_widths:
            if len(hashes) < width:
                continue
            shingles = shingle_hashes(hashes, width)
            hits = np.unique(shingles[self.filter[shingles >> np.uint64(64 - _FILTER_BITS)]])
            first, last = np.searchsorted(self.hashes, hits), np.searchsorted(self.hashes, hits, "right")
            found |= {int(item) for a, b in zip(first, last) for item in self.owners[a:b]}
        return found

    def contained(self, texts: Sequence[str | None]) -> Iterator[list[tuple[int, float]]]:
        """For each text, the items it contains and the share of their shingles."""
        for text, hashes in zip(texts, word_hashes([spaced(text) for text in texts])):
            candidates = self.candidates(hashes)
            there = {width: shingle_set(text, width) for width in {self.widths[item] for item in candidates}}
            found = []
            for item in sorted(candidates):
                wanted = shingle_set(self.texts[item], self.widths[item])
                share = len(wanted & there[self.widths[item]]) / len(wanted)
                if share >= self.containment:
                    found.append((item, share))
            yield found


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The items' ids and texts in blocks of up to BLOCK_CHARS characters (or one item)."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select(id_col, text_col).toLocalIterator():
        if ids and size + len(text or "") > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
    if ids:
        yield ids, texts


def contained_items(
    benchmark: DataFrame, text: Column, item_id_col: str = "item_id", text_col: str = "text", containment: float = CONTAINMENT
) -> list[Column]:
    """For each block of items, a column of those that the text in column ``text`` contains.

    Each is an array of structs of the item's id and ``containment``, ordered as
    the items. NULL and empty texts contain nothing, and items without a word are
    never found; repeated items are found each. An item of a few ordinary words is
    found wherever they follow each other: leave such items out of ``benchmark``
    where that isn't wanted.
    """
    sc = benchmark.sparkSession.sparkContext
    kind = ArrayType(StructType().add(item_id_col, benchmark.schema[item_id_col].dataType).add("containment", DoubleType()))

    def finder(block: Broadcast) -> Column:
        @F.pandas_udf(kind)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            ids, texts = block.value
            index = ItemIndex(texts, containment)
            for batch in batches:
                found = index.contained(batch.tolist())
                yield pd.Series([[{item_id_col: ids[i], "containment": share} for i, share in items] for items in found], dtype=object)

        return find(text)

    return [finder(sc.broadcast(block)) for block in item_blocks(benchmark, item_id_col, text_col)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """One row per document and item it contains: ``id_col``, ``item_id_col``, ``containment``.

    Columns beside the ids and texts are ignored; an empty table on either side
    gives no rows.
    """
    text = F.col(text_col).cast("string")
    leaks = None
    for items in contained_items(benchmark, text, item_id_col):
        rows = docs.select(F.col(id_col), items.alias("__items")).select(id_col, F.inline("__items"))
        leaks = rows if leaks is None else leaks.unionByName(rows)
    if leaks is None:
        item_type = benchmark.schema[item_id_col].dataType
        leaks = docs.limit(0).select(id_col, F.lit(None).cast(item_type).alias(item_id_col), F.lit(None).cast("double").alias("containment"))
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, columns unchanged."""
    for items in contained_items(benchmark, F.col(text_col).cast("string")):
        docs = docs.filter(F.size(items) == 0)
    return docs


def find_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All benchmark items found in all documents."""
    return find_leaks(table_scan(spark, source_dir, "documents"), table_scan(spark, source_dir, "benchmark"))
