"""Pulling rows above a mark from a relational database over JDBC.

The mark filter is a DataFrame ``where`` on a JDBC relation, which Spark sends
to the database as a ``WHERE`` clause, so only new rows cross the network. For
a parallel read, the key's range among the new rows is first asked of the
database (a pushed-down ``MIN``/``MAX``), then the read is split into
``num_partitions`` ranges of the key; the first range also returns NULL keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.incremental import incremental_scan

_RANGE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.TimestampType)


def _relation(spark: SparkSession, options: Mapping[str, str], table: str, fetch_size: int) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .load()
    )


def jdbc_incremental_scan(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    watermark_col: str,
    since,
    key: str,
    num_partitions: int = 4,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Rows of a database table whose watermark is strictly above ``since``.

    ``options`` are Spark's JDBC options (``url``, ``driver``, ``user``, ...);
    credentials come from the caller. The read is partitioned on ``key`` when
    it is numeric or temporal and the new rows have a key range; otherwise it
    is a single read.
    """
    plain = _relation(spark, options, table, fetch_size)
    batch = incremental_scan(plain, watermark_col, since)
    key_type = plain.schema[key].dataType
    if num_partitions <= 1 or not isinstance(key_type, _RANGE_TYPES):
        return batch
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None or hi is None or lo == hi:
        return batch
    if isinstance(key_type, T.TimestampType):
        lo, hi = lo.isoformat(sep=" "), hi.isoformat(sep=" ")
    parted = (
        spark.read.format("jdbc")
        .options(**options)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("partitionColumn", key)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )
    return incremental_scan(parted, watermark_col, since)
