"""Placing documents on shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard prefers the slots in an order
of its own (an offset and a step derived from its name, which visit all slots
because their number is prime). The shards take turns, each claiming the first
free slot in its order, until the table is full. All shards so hold the same
number of slots, give or take one, and when a shard is added or removed most
slots keep their owner. A document's key hashes to a slot, and a lookup in the
broadcast table gives its shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_scan

#: Slots of the lookup table: a prime, far above the number of shards.
TABLE_SIZE = 65_537
#: The table is broadcast, so its size is bounded (12 bytes a slot).
MAX_TABLE_SIZE = 2_000_003
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of every slot, filled by turns in order of preference.

    ``shards`` are distinct names, fewer than ``size``, which must be prime.
    """
    if not _is_prime(size) or size > MAX_TABLE_SIZE:
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}")
    if not 0 < len(set(shards)) == len(shards) < size:
        raise ValueError("shards must be distinct names, at least one and fewer than slots")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1)
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        table[at[shard]] = shard
    return table


def place(
    docs: DataFrame, key_cols: Sequence[str] = ("doc_id",), shards: Sequence[str] = SHARDS, size: int = TABLE_SIZE
) -> DataFrame:
    """``docs`` with a column ``placement``: struct of ``slot`` and ``shard``.

    The key is hashed over ``key_cols`` with their types; NULLs are values like
    any other, so rows with equal keys always share a shard. A column of that
    name in ``docs`` is replaced. No row is moved: see ``write_shards``.
    """
    rows = [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))]
    table = docs.sparkSession.createDataFrame(rows, "__slot int, __shard string")
    slot = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in key_cols)), F.lit(size)).cast("int")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "placement"]
    return (
        docs.withColumn("__at", slot)
        .join(F.broadcast(table), F.col("__at") == F.col("__slot"))
        .select(*columns, F.struct(F.col("__slot").alias("slot"), F.col("__shard").alias("shard")).alias("placement"))
    )


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed documents under ``path``, one folder per shard.

    Rows of a shard are dealt over ``files_per_shard`` tasks, so a shard larger
    than one task's memory or disk is still written in parallel.
    """
    part = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in placed.columns if c != "placement")), F.lit(files_per_shard))
    (
        placed.withColumn("shard", F.col("placement.shard"))
        .repartition(F.col("shard"), part)
        .drop("placement")
        .write.partitionBy("shard")
        .parquet(path)
    )


def place_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slot and shard of every document, with the size of its text in bytes."""
    placed = place(table_scan(spark, source_dir, "documents"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return placed.select("doc_id", "placement.slot", "placement.shard", size.alias("n_bytes"))
