"""Exact ranked search: the best documents for every item of a query table.

A document is a sparse vector with a whole number for each term, which grows with
the term's occurrences and shrinks with the document's length; an item has the
weights of its terms, greater for rarer ones. A document's score for an item is
their inner product.

Documents are held in ball trees, one for each batch of them. A node knows the
centre of its documents and the radius around it, and with them a bound on any
score inside: the centre's own score plus the radius times the item's length,
rounded up by more than all rounding errors together. The radius is taken over the
terms of similar items only, so documents in another language stay close. Nodes are visited from the
highest bound on, and those that can't reach the best scores found so far are left
out. At the leaves all scores are computed exactly in whole numbers.

Items are taken in blocks of bounded size, with one search of all documents for
each block. A block's vectors hold only terms that occur in its items, as no other
term adds to a score.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.tables import new_run_dir, table_scan

BEST = 50
#: Items, and bytes of their texts, that are searched for together, about.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 18
#: Documents of a leaf.
LEAF = 128
#: Similar items that share a radius.
GROUP_ITEMS = 16
#: Sums of whole numbers up to this are exact in doubles.
_EXACT = 1 << 53

#: Only ASCII letters and digits, in lower case, and characters beyond ASCII make up terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that so many documents hold."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


def term_values(times: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth in a document."""
    return 1_000_000_000 * times // (1000 * times + 20 * length_factor)


@dataclass
class Vectors:
    """Sparse rows of whole numbers; row k has the entries from ``starts[k]`` to ``starts[k + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self, which: np.ndarray) -> Vectors:
        n = np.diff(self.starts)[which]
        starts = np.concatenate(([0], np.cumsum(n)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[which] - starts[:-1], n)
        return Vectors(starts, self.columns[at], self.values[at])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        sums = np.concatenate(([0.0], np.cumsum(self.values * dense[self.columns])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]


def halves(vectors: Vectors, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Some rows in two halves, parted between two rows that lie far from each other."""
    here = vectors.rows(rows)
    squares = np.bincount(np.repeat(np.arange(len(rows)), np.diff(here.starts)), here.values.astype(float) ** 2, len(rows))
    ends = [np.bincount(here.columns, here.values, width) / len(rows)]
    for _ in range(2):
        far = int(np.argmax(squares - 2 * here.times(ends[-1])))
        entries = slice(here.starts[far], here.starts[far + 1])
        ends.append(np.bincount(here.columns[entries], here.values[entries], width).astype(float))
    order = np.argsort(here.times(ends[1] - ends[2]), kind="stable")
    return rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]


@dataclass
class Node:
    """Documents around a centre, with a radius over the terms of each group of items."""

    centre: np.ndarray
    radii: np.ndarray
    rows: np.ndarray
    children: tuple[Node, ...] = ()


class Search:
    """The best documents so far for each item of a block."""

    def __init__(self, weights: np.ndarray, best: int = BEST):
        """``weights`` has a row for each term and a column for each item."""
        self.weights, self.best = weights, best
        (self.width, items), self.scored = weights.shape, 0
        self.scores, self.ids = np.zeros((items, best), np.int64), np.full((items, best), np.iinfo(np.int64).max)
        # Both sides of the product are scaled, which makes the bounds closer: rare terms don't fill the radius.
        self.scale = np.sqrt(np.maximum(weights.max(1, initial=0), 1).astype(float))
        self.scaled = weights / self.scale[:, None]
        self.lengths = np.linalg.norm(self.scaled, axis=0)
        self.up = 1 + np.finfo(float).eps * 8 * (self.width + 8)  # more than the rounding errors of any sum here
        item, term = np.nonzero(self.scaled.T)
        own = Vectors(np.searchsorted(item, np.arange(items + 1)), term, self.scaled[term, item])
        self.group = np.zeros(items, int)
        waiting, groups = [np.arange(items)], 0
        while waiting:
            rows = waiting.pop()
            if len(rows) > GROUP_ITEMS:
                waiting.extend(halves(own, rows, self.width))
            else:
                self.group[rows], groups = groups, groups + 1
        self.in_group = np.stack([weights[:, self.group == g].any(1) for g in range(groups)], 1).astype(float)

    def build(self, vectors: Vectors, rows: np.ndarray) -> Node:
        """A ball tree over some rows."""
        if len(rows) <= LEAF:
            here = vectors.rows(rows)
            dense = np.zeros((len(rows), self.width))
            dense[np.repeat(np.arange(len(rows)), np.diff(here.starts)), here.columns] = here.values
            centre = dense.mean(0)
            dense -= centre
            return Node(centre, np.sqrt((dense**2 @ self.in_group).max(0)) * self.up, rows)
        children = tuple(self.build(vectors, half) for half in halves(vectors, rows, self.width))
        centre = sum(len(child.rows) * child.centre for child in children) / len(rows)
        radii = [np.sqrt((child.centre - centre) ** 2 @ self.in_group) + child.radii for child in children]
        return Node(centre, np.maximum(*radii) * self.up, rows, children)

    def bounds(self, node: Node, items: np.ndarray) -> np.ndarray:
        """At least the score of any document of the node, for some of the items."""
        return (node.centre @ self.scaled[:, items] + node.radii[self.group[items]] * self.lengths[items]) * self.up

    def add(self, vectors: Vectors, ids: np.ndarray) -> None:
        """Search some more documents."""
        scaled = Vectors(vectors.starts, vectors.columns, vectors.values * self.scale[vectors.columns])
        root, turn = self.build(scaled, np.arange(len(ids))), 0
        items = np.arange(self.weights.shape[1])
        bounds = self.bounds(root, items)
        waiting = [(-bounds.max(initial=0), turn, root, items, bounds)]
        while waiting:
            _, _, node, items, bounds = heapq.heappop(waiting)
            items = items[bounds >= np.maximum(self.scores[items, -1], 1)]
            if not len(items):
                continue
            if not node.children:
                self._score(vectors.rows(node.rows), ids[node.rows], items)
            for child in node.children:
                turn += 1
                bounds = self.bounds(child, items)
                heapq.heappush(waiting, (-bounds.max(), turn, child, items, bounds))

    def _score(self, vectors: Vectors, ids: np.ndarray, items: np.ndarray) -> None:
        columns, place = np.unique(vectors.columns, return_inverse=True)
        weights = self.weights[np.ix_(columns, items)]
        exact = float if int(vectors.values.max(initial=0)) * int(weights.sum(0).max(initial=0)) < _EXACT else object
        rows = np.zeros((len(ids), len(columns)), exact)
        rows[np.repeat(np.arange(len(ids)), np.diff(vectors.starts)), place] = vectors.values
        scores = (rows @ weights.astype(exact)).T.astype(np.int64)
        self.scored += scores.size
        better = (scores >= np.maximum(self.scores[items, -1:], 1)).any(1)
        items, scores = items[better], scores[better]
        scores = np.hstack((self.scores[items], scores))
        ids = np.hstack((self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))))
        order = np.lexsort((ids, -scores))[:, : self.best]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _vectorise(docs: DataFrame, vocabulary: Sequence[bytes], path: str) -> DataFrame:
    """``id``, ``n`` terms, and ``columns`` and ``times`` of those in the vocabulary, for each document with a term."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast({term: k for k, term in enumerate(vocabulary)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = shared.value
        for batch in batches:
            rows = []
            for name, text in zip(batch["id"], batch["text"]):
                found = terms(text)
                known = np.fromiter((k for k in map(number.get, found) if k is not None), np.int32)
                if found:
                    rows.append((name, len(found), *np.unique(known, return_counts=True)))
            yield pd.DataFrame(rows, columns=["id", "n", "columns", "times"])

    docs.mapInPandas(count, "id long, n long, columns array<int>, times array<int>").write.parquet(path)
    return spark.read.parquet(path)


def _search_block(docs: DataFrame, items: Sequence[set[bytes]], best: int, path: str) -> DataFrame:
    """``place`` in ``items``, ``doc_id`` and ``score`` of documents, the best of each item among them."""
    vocabulary = sorted(set().union(*items))
    vectors = _vectorise(docs, vocabulary, path)
    n_docs, length = vectors.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for column, df in vectors.select(F.explode("columns").alias("column")).groupBy("column").count().collect():
        holding[column] = df
    number = {term: k for k, term in enumerate(vocabulary)}
    weights = np.zeros((len(vocabulary), len(items)), np.int64)
    for place, own in enumerate(items):
        weights[[number[term] for term in own], place] = 1
    shared = docs.sparkSession.sparkContext.broadcast(weights * term_weights(n_docs, holding)[:, None])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Search(shared.value, best)
        for batch in batches:
            if len(batch):
                sizes = batch["columns"].str.len().to_numpy(np.int64)
                factor = 50 + np.array([50 * n * n_docs // length for n in batch["n"].tolist()], np.int64)
                columns, times = (np.concatenate(batch[c].to_list()).astype(np.int64) for c in ("columns", "times"))
                values = term_values(times, np.repeat(factor, sizes))
                found.add(Vectors(np.concatenate(([0], np.cumsum(sizes))), columns, values), batch["id"].to_numpy(np.int64))
        place, rank = np.nonzero(found.scores)
        yield pd.DataFrame({"place": place, "doc_id": found.ids[place, rank], "score": found.scores[place, rank]})

    return vectors.filter("size(columns) > 0").mapInPandas(search, "place int, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case. Only scores above 0 count; of equal ones the smaller id comes
    first. ``id_col`` must hold whole numbers; documents without an id can't be
    named and are left out, also of all counts. Repeated rows are ranked each.
    Items that share an id are ranked as one text. NULL and empty texts have no
    terms, so they neither find anything nor are found.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "ranked-search")
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    texts = texts.filter("id IS NOT NULL AND text IS NOT NULL")
    wanted = items.select(F.col(f"`{item_id}`").alias("item"), F.col(f"`{item_text}`").cast("binary").alias("text")).filter("text IS NOT NULL")
    n, size = wanted.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / BLOCK_ITEMS), math.ceil(size / BLOCK_BYTES))
    place_and_item = StructType().add("place", "integer").add("item", wanted.schema["item"].dataType)
    found = None
    for block in range(blocks):
        own: dict = {}
        for item, text in wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            own.setdefault(item, set()).update(terms(text))
        names = spark.createDataFrame(list(enumerate(own)), place_and_item)
        part = _search_block(texts, list(own.values()), best, f"{path}/{block}").join(F.broadcast(names), "place")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best).select(
        F.col("item").alias(item_id), "rank", F.col("doc_id").alias(id_col), "score"
    )


def rank_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return rank_documents(table_scan(spark, source_dir, "documents"), table_scan(spark, source_dir, "benchmark"))
