"""Near-duplicate detection by weighted MinHash over five-word shingles.

A document is the multiset of its shingles. Its signature comes from Poisson
processes: every shingle fires points at random times, each for one position of
the signature, and the earliest point of a position is its value. A shingle that
occurs several times has further processes for its higher levels, which are
grouped into blocks of doubling width so that a count of n needs log n of them;
points above the count are discarded. Two documents agree at a position with the
probability of their weighted Jaccard similarity. Only points up to the time by
which all positions are filled are ever followed.

Documents with equal multisets are reduced to one before anything else. The
others meet where a band of their signatures agrees. A few members of such a bucket
are all compared; in a larger one each is compared with a leader, never all with
each other. Every pair is verified on the multisets themselves. A leader can be
unlike two members that are alike, so a second round takes the classes found so far
and compares those that meet where two or three bands agree: there the buckets are
smaller and the leaders closer. What is then still apart in a large bucket is
compared completely: every member outside the bucket's largest class with all
members of other classes. Blocks of members are compared as matrices of their
shingles, so neither a bucket nor its pairs are ever gathered in one place, and
texts that share a band are never left uncompared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from tidemark.llm.shingles import mix, shingle_hashes, word_hashes
from tidemark.sources.tables import new_run_dir, table_scan

SIMILARITY = 0.8
#: 20 bands of 4 positions: a pair at similarity 0.8 misses all of them 3 times in 100,000.
BANDS, BAND_ROWS = 20, 4
POSITIONS = BANDS * BAND_ROWS
#: The rounds, each with the sets of bands that must agree, as distances from a first one; every band is the first in turn.
ROUNDS = (((0,),), ((0, 1), (0, 3), (0, 1, 5), (0, 2, 7), (0, 4, 9)))
#: Contents with near duplicates are sent to all executors up to this many (about 100 bytes each), else joined by shuffle.
BROADCAST_CONTENTS = 500_000
#: Members of a bucket that are all compared with each other.
FEW = 16
#: Texts and characters on either side of a block comparison.
SIDE_TEXTS, SIDE_CHARS = 512, 4_000_000
#: Columns of the matrices that are multiplied at a time.
_COLUMNS = 4096


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def multiset(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different shingles, ascending, and how often each occurs."""
    return np.unique(shingles, return_counts=True)


def _points(elements: np.ndarray, rate: float, horizon: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points of a Poisson process for each element: (number of the element, time, hash).

    An element's points don't depend on the others or on the horizon.
    """
    owners, times, points = [], [], []
    owner, clock, drawn, ahead = np.arange(len(elements)), np.zeros(len(elements)), 0, 1
    while len(owner):
        turns = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        draws = mix(elements[owner][:, None] + turns)
        waits = np.log(_uniform(draws)) / -rate
        waits[:, 0] += clock
        arrivals = np.cumsum(waits, axis=1)
        row, column = np.nonzero(arrivals <= horizon)
        owners.append(owner[row])
        times.append(arrivals[row, column])
        points.append(mix(draws[row, column]))
        going_on = arrivals[:, -1] <= horizon
        owner, clock = owner[going_on], arrivals[going_on, -1]
        drawn += ahead
        ahead = 4 + int(1.5 * rate * horizon)
    return np.concatenate(owners), np.concatenate(times), np.concatenate(points)


def signature(shingles: np.ndarray, counts: np.ndarray, positions: int = POSITIONS) -> np.ndarray:
    """Weighted MinHash signature of a multiset that isn't empty."""
    horizon = (math.log(positions) + 4) / counts.sum()
    while True:
        times, points = [], []
        width, below = 1, 0  # a block covers the levels from below + 1 to below + width
        while below < counts.max():
            there = counts > below
            owner, time, point = _points(mix(shingles[there] + np.uint64(below)), positions * width, horizon)
            counted = below + _uniform(mix(point)) * width <= counts[there][owner] if width > 1 else slice(None)
            times.append(time[counted])
            points.append(point[counted])
            below += width
            width = below
        time, point = np.concatenate(times), np.concatenate(points)
        latest_first = np.argsort(-time, kind="stable")
        values = np.zeros(positions, np.uint64)
        values[(point % np.uint64(positions)).astype(int)[latest_first]] = point[latest_first]
        if values.all():
            return values
        horizon *= 2


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def overlaps(a: Sequence[tuple[np.ndarray, np.ndarray]], b: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``overlap`` of every multiset in ``a`` with every one in ``b``.

    A shingle has a column for each different count of it, as wide as the step
    from the next lower count, and a text is in those up to its own count.
    """
    shared = np.intersect1d(np.concatenate([x[0] for x in a]), np.concatenate([x[0] for x in b]))
    sides = []
    for sets in (a, b):
        shingles, counts = (np.concatenate(x) for x in zip(*sets))
        there = np.isin(shingles, shared)
        owner = np.repeat(np.arange(len(sets)), [len(x[0]) for x in sets])[there]
        sides.append((owner, np.searchsorted(shared, shingles[there]), counts[there].astype(np.int64)))
    steps, place = np.unique(np.concatenate([np.stack(side[1:], 1) for side in sides]), axis=0, return_inverse=True)
    first = np.searchsorted(steps[:, 0], np.arange(len(shared)))
    width = np.diff(steps[:, 1], prepend=0)
    width[first] = steps[first, 1]
    cells = []
    for (owner, shingle, _), last in zip(sides, np.split(place.ravel(), [len(sides[0][0])])):
        n = last - first[shingle] + 1
        column = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first[shingle], n)
        order = np.argsort(column, kind="stable")
        cells.append((np.repeat(owner, n)[order], column[order]))
    common = np.zeros((len(a), len(b)))
    for at in range(0, len(steps), _COLUMNS):
        parts = []
        for sets, (owner, column) in zip((a, b), cells):
            here = slice(*np.searchsorted(column, (at, at + _COLUMNS)))
            part = np.zeros((len(sets), min(_COLUMNS, len(steps) - at)))
            part[owner[here], column[here] - at] = 1
            parts.append(part)
        common += (parts[0] * width[at : at + _COLUMNS]) @ parts[1].T
    size_a, size_b = (np.array([x[1].sum() for x in sets], float) for sets in (a, b))
    return common / np.maximum(1, size_a[:, None] + size_b - common)


@F.pandas_udf(StructType().add("content", BinaryType()).add("bands", ArrayType(LongType())))
def _signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A digest of each text's multiset and its band hashes; both NULL without any word."""
    numbers = np.arange(BANDS, dtype=np.uint64)
    for texts in batches:
        content, bands = [], []
        for hashes in word_hashes(texts.tolist()):
            if not len(hashes):
                content.append(None)
                bands.append(None)
                continue
            shingles, counts = multiset(shingle_hashes(hashes))
            content.append(hashlib.blake2b(shingles.tobytes() + counts.tobytes(), digest_size=16).digest())
            band = numbers
            for row in signature(shingles, counts).reshape(BANDS, BAND_ROWS).T:
                band = mix(band ^ row) + numbers
            bands.append(band.view(np.int64))
        yield pd.DataFrame({"content": pd.Series(content, dtype=object), "bands": pd.Series(bands, dtype=object)})


@F.pandas_udf(DoubleType())
def _similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for a, b in batches:
        pairs = zip(word_hashes(a.tolist()), word_hashes(b.tolist()))
        yield pd.Series([overlap(multiset(shingle_hashes(x)), multiset(shingle_hashes(y))) for x, y in pairs], dtype=float)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` from a table in the shared folder, so that later steps don't repeat its work."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _buckets(agreeing: Sequence[Sequence[int]]) -> Column:
    """One key for each set of bands and each first band, from the column ``bands``."""
    keys = []
    for distances in agreeing:
        turned = [F.concat(F.slice("bands", d + 1, BANDS), F.slice("bands", 1, d)) if d else F.col("bands") for d in distances]
        together = F.arrays_zip(*(bands.alias(f"band{k}") for k, bands in enumerate(turned)))
        keys.append(F.transform(together, lambda bands: F.xxhash64(bands, F.lit(str(distances)))))
    return F.concat(*keys)


def _pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of members that share a bucket but not yet a class, with their labels.

    ``members`` has ``bucket``, ``node`` and ``label``. Up to FEW members of a
    bucket are all paired. In a larger one, every class's representative is
    paired with the bucket's leader: both are smallest values of a hash, so they
    are combined before the shuffle and no bucket is gathered in one place.
    """
    draw = F.struct(F.xxhash64("node", F.pmod("bucket", F.lit(4))).alias("draw"), "node", "label")
    chosen = members.groupBy("bucket", "label").agg(F.min(draw).alias("own"), F.count("*").alias("n"))
    buckets = chosen.groupBy("bucket").agg(F.min("own").alias("leader"), F.count("*").alias("classes"), F.sum("n").alias("n"))
    buckets = buckets.filter("classes > 1")
    led = chosen.select("bucket", "own").join(buckets.filter(F.col("n") > FEW), "bucket").filter("own.label <> leader.label")
    small = members.join(buckets.filter(F.col("n") <= FEW).select("bucket"), "bucket")
    other = small.toDF(*(f"other_{c}" for c in small.columns))
    both = small.join(other, (F.col("bucket") == F.col("other_bucket")) & (F.col("node") < F.col("other_node")) & (F.col("label") != F.col("other_label")))
    pairs = led.select(F.struct("own.node", "own.label").alias("x"), F.struct("leader.node", "leader.label").alias("y"))
    pairs = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    pairs = pairs.unionByName(both.select(F.struct("node", "label").alias("x"), F.struct(F.col("other_node").alias("node"), F.col("other_label").alias("label")).alias("y")))
    return pairs.distinct().select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.label").alias("label_a"), F.col("y.label").alias("label_b"))


def _spanning(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """As many of the links as connect what all of them connect."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    for a, b in links:
        if (x := top(a)) != (y := top(b)):
            above[x] = y
            yield a, b


def _links_in_large(members: DataFrame, texts: DataFrame, similarity: float, path: str) -> DataFrame:
    """Links ``a``, ``b`` between the classes that are left in buckets of more than FEW members.

    ``members`` has ``bucket``, ``node`` and ``label``. Members outside the
    largest class of a bucket, its home, are its guests. Buckets with the same home
    mostly hold the same texts, as a group of copies meets in all its bands; they
    are compared as one bucket where that takes fewer comparisons. Guests and all
    members are dealt into blocks, and each block of guests is compared with each
    of members.
    """
    classes = members.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    homes = classes.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("home"), F.sum("n").alias("n"), F.count("*").alias("classes"))
    homes = homes.filter((F.col("n") > FEW) & (F.col("classes") > 1))
    homes = _written(homes.select("bucket", F.xxhash64("home.label").alias("family"), F.col("home.label").alias("home"), "n", (F.col("n") - F.col("home.n")).alias("guests")), f"{path}/homes")
    guest = (F.col("label") != F.col("home")).alias("guest")
    different = members.join(homes, "bucket").select("family", "node", guest).distinct()
    together = different.groupBy("family").agg((F.count("*") * F.sum(F.col("guest").cast("long"))).alias("together"))
    alone = homes.groupBy("family").agg(F.sum(F.col("n") * F.col("guests")).alias("alone"))
    merged = alone.join(together, "family").filter("together < alone").select("family", F.lit(True).alias("merged"))
    homes = homes.join(merged, "family", "left").select("bucket", "home", F.when(F.col("merged"), F.col("family")).otherwise(F.col("bucket")).alias("shared"))
    apart = members.join(homes, "bucket").select(F.col("shared").alias("bucket"), "node", "label", guest).distinct()
    apart = _written(apart.join(texts.select("node", F.length("text").alias("chars")), "node"), f"{path}/apart")

    def blocks(which: Column) -> Column:
        texts_in, chars_in = F.count(F.when(which, 1)), F.sum(F.when(which, F.col("chars")))
        return F.ceil(F.greatest(texts_in / SIDE_TEXTS, chars_in / SIDE_CHARS, F.lit(1))).cast("int")

    grid = apart.groupBy("bucket").agg(blocks(F.col("guest")).alias("rows"), blocks(F.lit(True)).alias("columns"))
    dealt = apart.drop("chars").join(grid, "bucket")
    row, column = F.pmod(F.xxhash64("node", F.lit(1)), "rows").cast("int"), F.pmod(F.xxhash64("node", F.lit(2)), "columns").cast("int")
    guests = dealt.filter("guest").select("node", "label", "guest", "bucket", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    hosts = dealt.select("node", "label", F.lit(False).alias("guest"), "bucket", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), column.alias("column"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        label, names = pd.factorize(block["label"])
        guest = block["guest"].to_numpy(bool)
        if guest.all() or not guest.any():
            return pd.DataFrame({"a": [], "b": []}, dtype=object)
        sets = [multiset(shingle_hashes(x)) for x in word_hashes(block["text"].tolist())]
        a, b = np.flatnonzero(guest), np.flatnonzero(~guest)
        alike = overlaps([sets[i] for i in a], [sets[i] for i in b]) >= similarity
        x, y = np.nonzero(alike & (label[a][:, None] != label[b]))
        found = np.unique(np.stack((label[a][x], label[b][y]), 1), axis=0)
        links = list(_spanning(found.tolist()))
        return pd.DataFrame({"a": [names[i] for i, _ in links], "b": [names[j] for _, j in links]}, dtype=object)

    return guests.unionByName(hosts).join(texts, "node").groupBy("bucket", "row", "column").applyInPandas(compare, "a binary, b binary")


def components(links: DataFrame, path: str) -> DataFrame:
    """Connected components of the links ``a``, ``b``: ``node`` and ``label``, its smallest node.

    In each pass a node takes the smallest label around it, and then the label
    of that label, until none changes.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
    labels, turn = _written(labels, f"{path}-0"), 0
    while True:
        turn += 1
        around = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        lower = labels.withColumn("old", F.col("label")).unionByName(around).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("further"))
        lower = lower.join(jump, "label").select("node", "old", F.least("label", "further").alias("label"))
        lower = _written(lower, f"{path}-{turn}")
        labels = lower.select("node", "label")
        if lower.filter("label <> old").isEmpty():
            return labels


def _grouped(docs: DataFrame, text_col: str, similarity: float) -> tuple[DataFrame, DataFrame]:
    """(``docs`` with the column ``__content``, ``node`` and ``label`` of all contents that share a band)."""
    path = new_run_dir(docs.sparkSession, "near-duplicates")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    signed = docs.withColumn("__signed", _signed(text))
    signed = signed.withColumns({"__content": F.col("__signed.content"), "__bands": F.col("__signed.bands")}).drop("__signed")
    signed = _written(signed, f"{path}/signed")

    contents = signed.filter("__content IS NOT NULL")
    alike = contents.groupBy(F.col("__content").alias("node")).agg(F.first("__bands").alias("bands"))
    members = alike.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    nodes = members.join(shared, "bucket", "left_semi").select("node").distinct()
    nodes = _written(alike.join(nodes, "node", "left_semi"), f"{path}/nodes")
    texts = contents.select(F.col("__content").alias("node"), text.alias("text")).join(nodes.select("node"), "node", "left_semi")
    texts = _written(texts.groupBy("node").agg(F.min("text").alias("text")), f"{path}/texts")

    labels = nodes.select("node", F.col("node").alias("label"))
    for turn, agreeing in enumerate((*ROUNDS, None)):
        buckets = F.col("bands") if agreeing is None else _buckets(agreeing)
        members = nodes.join(labels, "node").select("node", "label", F.explode(buckets).alias("bucket"))
        if agreeing is None:
            links = _links_in_large(members, texts, similarity, f"{path}/large")
        else:
            a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
            verified = _pairs(members).join(a, "a").join(b, "b").filter(_similarity("text_a", "text_b") >= similarity)
            links = verified.select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        links = _written(links.distinct(), f"{path}/links-{turn}")
        if not links.isEmpty():
            joined = components(links, f"{path}/classes-{turn}").toDF("label", "lower")
            labels = labels.join(joined, "label", "left").select("node", F.coalesce("lower", "label").alias("label"))
    return signed, labels


def near_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document: ``id_col``, ``class_id``, ``class_size``.

    Documents are linked when the weighted Jaccard similarity of their shingles
    is at least ``similarity``; a class is all that is connected by links and is
    named by its smallest id. A text under five words is one shingle. A NULL
    text, or one without any word, is like no other: its class is itself. A row
    with a NULL id has its class named by the other rows. Repeated rows count
    each.
    """
    signed, labels = _grouped(docs.select(id_col, text_col), text_col, similarity)
    rows = signed.select(F.col(id_col).alias("id"), F.col("__content").alias("node"))
    alike = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    alike = alike.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    classes = alike.groupBy("label").agg(F.min("id").alias("class_id"), F.sum("n").alias("class_size"))
    named = alike.join(classes, "label").filter("class_size > 1").select("node", "class_id", "class_size")
    return rows.join(named, "node", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("class_size").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of every near-duplicate class, columns unchanged.

    The smallest id stays; rows that share it are told apart by their content.
    Documents without any word all stay.
    """
    signed, labels = _grouped(docs, text_col, similarity)
    first = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("__content").alias("node"))
    own = signed.filter("__content IS NOT NULL").groupBy("__content").agg(F.min(first).alias("first"), F.count("*").alias("n"))
    own = own.join(labels.withColumnRenamed("node", "__content"), "__content", "left").withColumn("label", F.coalesce("label", "__content"))
    classes = own.groupBy("label").agg(F.min("first").alias("stays"), F.sum("n").alias("size")).filter("size > 1")
    alike = own.join(classes, "label").select(
        "__content", (F.col("stays.node") == F.col("__content")).alias("__stays"), F.col("stays.id").alias("__first")
    )
    alike = _written(alike, f"{new_run_dir(docs.sparkSession, 'near-duplicates')}/alike")
    if alike.count() <= BROADCAST_CONTENTS:  # the texts then stay where they are
        alike = F.broadcast(alike)
    found = signed.join(alike, "__content", "left")
    chosen = found.filter(F.col("__stays") & F.col(id_col).eqNullSafe(F.col("__first"))).dropDuplicates(["__content"])
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return found.filter(F.col("__stays").isNull()).select(*columns).unionByName(chosen.select(*columns))


def near_classes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_classes(table_scan(spark, source_dir, "documents"))
