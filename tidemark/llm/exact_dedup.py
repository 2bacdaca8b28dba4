"""Exact deduplication through an extendible-hash index kept in shared files.

Every text gets a 64-bit key. The index covers the key space with buckets, each
owning the keys that share some leading bits. A directory maps the leading bits
of a key to its bucket: a bucket with too many entries is split in two, and the
directory doubles whenever the bucket to split already uses all its bits.
Different texts under one key are chained: they are told apart by comparing
their bytes, which happens only for keys that occur more than once.

Each bucket is a folder of a Parquet table, written by one task. A text is looked
up through the directory, in its own bucket alone, so a few new texts read only a
few buckets of an index stored earlier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import new_run_dir, table_scan

#: Entries of a bucket before it is split.
BUCKET_ENTRIES = 65_536
#: Repeated keys are sent to all executors up to this many (8 bytes each), else joined by shuffle.
BROADCAST_KEYS = 1_000_000
#: Entries of texts with more copies than this are sent to all executors; there is at most one per so many rows.
HOT_COPIES = 10_000


def grow_directory(counts: dict[int, int], capacity: int, max_depth: int) -> list[int]:
    """Bucket number of every directory slot.

    ``counts`` has the entries per ``max_depth``-bit key prefix. Starting from
    one bucket, overfull buckets are split until each holds at most ``capacity``
    entries or uses ``max_depth`` bits. The result has 2 ** depth slots.
    """
    entries = [0]
    for prefix in range(2**max_depth):
        entries.append(entries[-1] + counts.get(prefix, 0))

    def held(prefix: int, depth: int) -> int:
        width = 2 ** (max_depth - depth)
        return entries[(prefix + 1) * width] - entries[prefix * width]

    depth = 0
    slots = [(0, 0)]  # the bucket of each slot: its prefix and how many bits it has
    overfull = [(0, 0)]
    while overfull:
        prefix, bits = overfull.pop()
        if held(prefix, bits) <= capacity or bits == max_depth:
            continue
        if bits == depth:
            slots = [bucket for bucket in slots for _ in range(2)]
            depth += 1
        width = 2 ** (depth - bits - 1)
        for half in (2 * prefix, 2 * prefix + 1):
            slots[half * width : (half + 1) * width] = [(half, bits + 1)] * width
            overfull.append((half, bits + 1))
    numbers: dict[tuple[int, int], int] = {}
    return [numbers.setdefault(bucket, len(numbers)) for bucket in slots]


def _slot(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``key`` and ``sha`` (SHA-256) of each text; NULL counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), F.unhex(F.sha2(text, 256)).alias("sha"))


@dataclass(frozen=True)
class TextIndex:
    """An index of texts, stored under ``path``.

    ``entries`` has one row per different text: ``bucket``, ``key``, ``sha``,
    ``keep_id`` (the largest id) and ``group_size``. ``directory`` gives the
    ``bucket`` of each of its 2 ** ``depth`` slots.
    """

    path: str
    entries: DataFrame
    directory: DataFrame
    depth: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> TextIndex:
        directory = spark.read.parquet(f"{path}/directory")
        ids = spark.read.parquet(f"{path}/rows").schema["id"].dataType.simpleString()
        entries = spark.read.schema(f"key long, sha binary, keep_id {ids}, group_size long, bucket int")
        return cls(path, entries.parquet(f"{path}/entries"), directory, directory.count().bit_length() - 1)

    def match(self, fingerprints: DataFrame) -> DataFrame:
        """``fingerprints`` with the ``keep_id`` and ``group_size`` of their entries, NULL where there is none."""
        columns = [*fingerprints.columns, "keep_id", "group_size"]
        placed = (
            fingerprints.withColumn("slot", _slot(F.col("key"), self.depth))
            .join(F.broadcast(self.directory), "slot")
            .drop("slot")
        )
        place = ["bucket", "key", "sha"]
        hot = F.broadcast(self.entries.filter(F.col("group_size") > HOT_COPIES))
        others = placed.join(hot, place, "left_anti").join(self.entries, place, "left")
        return placed.join(hot, place).select(columns).unionByName(others.select(columns))


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_entries: int = BUCKET_ENTRIES
) -> tuple[DataFrame, TextIndex]:
    """Index all texts of ``docs``; returns their fingerprints and the index.

    Both are stored under the shared working folder. A NULL text counts as empty.
    Only equal bytes count as equal.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "exact-index")
    _fingerprints(docs, id_col, text_col).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("id"), F.max("sha").alias("sha")).write.parquet(f"{path}/keys")
    keys = spark.read.parquet(f"{path}/keys")

    # keys are spread evenly, so two bits more than an even split needs leave no bucket overfull
    bits = (keys.count() // bucket_entries).bit_length() + 2
    prefixes = keys.groupBy(_slot(F.col("key"), bits).alias("prefix")).count()
    slots = grow_directory(dict(prefixes.collect()), bucket_entries, bits)
    spark.createDataFrame(list(enumerate(slots)), "slot long, bucket int").coalesce(1).write.parquet(f"{path}/directory")
    directory = spark.read.parquet(f"{path}/directory")

    repeated = keys.filter("n > 1").select("key")
    if repeated.count() <= BROADCAST_KEYS:
        repeated = F.broadcast(repeated)
    text = F.coalesce(F.col(text_col), F.lit(""))
    chained = (
        docs.select(F.col(id_col).alias("id"), text.alias("text"))
        .withColumn("key", F.xxhash64("text"))
        .join(repeated, "key", "left_semi")
        .groupBy("key", "text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    single = keys.filter("n = 1").select("key", "sha", F.col("id").alias("keep_id"), F.col("n").alias("group_size"))
    (
        single.unionByName(chained)
        .withColumn("slot", _slot(F.col("key"), len(slots).bit_length() - 1))
        .join(F.broadcast(directory), "slot")
        .drop("slot")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .write.partitionBy("bucket")
        .parquet(f"{path}/entries")
    )
    return rows, TextIndex.open(spark, path)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy of its text that stays.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (lowercase hex). Of equal texts, the row with the largest id stays; a NULL
    id stays only where the whole group has none. Rows that repeat both id and
    text are one document and share one answer. Other columns are ignored; an
    empty table gives no rows.
    """
    rows, index = build_index(docs, id_col, text_col)
    return index.match(rows).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def find_known(docs: DataFrame, index: TextIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look new documents up in an index stored earlier, without reading the old texts.

    Returns per row of ``docs`` its ``id_col``, and the ``keep_id`` and
    ``group_size`` of the equal text in the index, both NULL for a new text.
    """
    found = index.match(_fingerprints(docs, id_col, text_col))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each different text, all its columns unchanged.

    The row with the largest id stays; among rows that also share the id, any
    one does.
    """
    _, index = build_index(docs, id_col, text_col)
    groups = index.entries.filter("group_size > 1").select(
        F.col("sha").alias("__sha"), F.col("keep_id").alias("__keep_id")
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn("__text_sha", F.unhex(F.sha2(text, 256)))
    if groups.count() <= BROADCAST_KEYS // 5:
        groups = F.broadcast(groups)
    found = keyed.join(groups, F.col("__text_sha") == F.col("__sha"), "left")
    alone = found.filter(F.col("__sha").isNull())
    chosen = found.filter(F.col("__sha").isNotNull() & F.col(id_col).eqNullSafe(F.col("__keep_id")))
    return alone.unionByName(chosen.dropDuplicates(["__text_sha"])).select(*(F.col(f"`{c}`") for c in docs.columns))


def find_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return find_copies(table_scan(spark, source_dir, "documents"))
