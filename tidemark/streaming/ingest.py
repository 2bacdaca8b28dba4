"""Structured Streaming jobs over files landing in a folder.

Sources are read with ``readStream`` and an explicit schema; the file source's
checkpoint records which files were consumed, so a restarted query continues
where it stopped and never reads a file twice.

Sinks use ``foreachBatch`` to store each micro-batch, already reduced to one row
per key, in a folder of its own (``ChangeTable``). The folder is named after the
stream and the micro-batch, so a micro-batch that is replayed after a failure
overwrites its own rows and no others, and streams with separate checkpoints can
feed one table. A micro-batch costs as much as it holds, however large the table
has grown; the newest row per key is picked when the table is read.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import upper_code, utc_date
from tidemark.operators.cleaning import any_null, latest_per_key
from tidemark.operators.incremental import dedupe_batch
from tidemark.sources.schemas import SHOP_KEYS, shop_schema
from tidemark.sources.tables import is_folder, new_run_dir, table_path

ARRIVED = "_arrived"


class ChangeTable:
    """A table kept as the changes of each micro-batch, in arrival order."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, replacing what an earlier attempt at it left."""
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        arrived = batch.withColumn(ARRIVED, F.lit(time.time_ns() // 1000))
        arrived.write.mode("overwrite").parquet(f"{self.root}/stream={stream}/batch={batch_id}")

    def changes(self) -> DataFrame:
        """All stored changes, with the time at which their micro-batch arrived."""
        schema = T.StructType([*self.schema.fields, T.StructField(ARRIVED, T.LongType())])
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.root)
        except AnalysisException:  # nothing has arrived yet
            return self.spark.createDataFrame([], schema)

    def current(self, keys: Sequence[str], order_col: str = ARRIVED, null_keys: str = "keep") -> DataFrame:
        """The last row per key by ``order_col``, as in ``latest_per_key``."""
        return latest_per_key(self.changes(), keys, order_col, null_keys=null_keys).drop(ARRIVED)


def run_available(stream: DataFrame, sink, checkpoint: str) -> None:
    """Consume everything available now, then stop; resumable from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet") -> DataFrame:
    """A stream over the Parquet files landing in ``folder`` that match ``file_glob``."""
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(folder)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A stream over the source table ``name``, stored as one file or as a folder of files."""
    if is_folder(spark, table_path(source_dir, name)):
        return read_files(spark, table_path(source_dir, name), shop_schema(name))
    return read_files(spark, source_dir, shop_schema(name), f"{name}.parquet")


# ---------------------------------------------------------------- change ingestion


def ingest_changes(
    stream: DataFrame, keys: Sequence[str], watermark_col: str, bronze_root: str, checkpoint: str
) -> DataFrame:
    """Ingest a stream of change rows into bronze and return bronze.

    Within a micro-batch the newest row per key wins; a later arrival replaces
    an earlier one whole. Rows without a watermark are dropped; NULL-key rows
    are all kept. Runs until the files available now are consumed; call again
    to continue.
    """
    table = ChangeTable(stream.sparkSession, bronze_root, stream.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.store(dedupe_batch(batch.where(F.col(watermark_col).isNotNull()), keys, watermark_col), batch_id)

    run_available(stream, sink, checkpoint)
    return table.current(keys)


# ---------------------------------------------------------------- daily payments


def daily_payment_groups(payments: DataFrame, dedupe_delay: str = "3 days") -> DataFrame:
    """Valid payments per UTC day and cleaned method, as a streaming aggregate.

    Rows without a time or with an amount not above 0 are ignored. Identical
    rows count once: the dedupe key includes the event time, so its state is
    dropped once the event-time watermark passes. Rows with a NULL id are
    never deduplicated. ``dedupe_delay`` bounds the state: a row arriving
    further behind the newest event time already seen is left out, so set it
    to the longest delay that payments can have. A backlog consumed in one
    micro-batch loses nothing.
    """
    valid = payments.where(F.col("updated_at").isNotNull() & (F.col("amount") > 0))
    cols = payments.columns
    keyed = (
        valid.where(~any_null(["payment_id"]))
        .withWatermark("updated_at", dedupe_delay)
        .dropDuplicates(cols)
    )
    unkeyed = valid.where(F.col("payment_id").isNull()).withWatermark("updated_at", dedupe_delay)
    rows = keyed.unionByName(unkeyed)
    return rows.groupBy(
        F.window("updated_at", "1 day").alias("w"), upper_code("payment_method").alias("method")
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def daily_payments_from_groups(groups: DataFrame) -> DataFrame:
    """Per day: payments, exact amount and distinct cleaned methods."""
    return groups.groupBy(utc_date("window_start").alias("day")).agg(
        F.sum("payments").cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(20,2)").alias("amount"),
        F.count("method").alias("methods"),
    )


def stream_daily_payments(payments: DataFrame, state_root: str, dedupe_delay: str = "3 days") -> DataFrame:
    """Aggregate valid payments per day from a stream of payments.

    The streaming state holds one group per (day, method) plus the dedupe keys
    still inside ``dedupe_delay``. Each micro-batch stores the groups it
    changed; the per-day report is a small aggregate over the latest of each.
    """
    groups = daily_payment_groups(payments, dedupe_delay).select(F.col("w.start").alias("window_start"), "method", "payments", "amount")
    table = ChangeTable(payments.sparkSession, f"{state_root}/groups", groups.schema)
    query = (
        groups.writeStream.outputMode("update")
        .foreachBatch(table.store)
        .option("checkpointLocation", f"{state_root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_payments_from_groups(table.current(["window_start", "method"], null_keys="group"))


# ---------------------------------------------------------------- inventory levels


def levels_from_movements(movements: DataFrame) -> DataFrame:
    """Stock on hand, movement count and last movement time per product."""
    return (
        movements.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("change_qty"), F.lit(0)).cast("bigint").alias("on_hand"),
            F.count(F.lit(1)).alias("movements"),
            F.max("updated_at").alias("last_movement_at"),
        )
    )


def stream_inventory_levels(movements: DataFrame, state_root: str) -> DataFrame:
    """Consume the movements available now and return the stock levels.

    A movement sent again counts once, as its newest version. Each micro-batch
    is stored with one row per movement; the levels are summed from the newest
    versions when they are read.
    """
    table = ChangeTable(movements.sparkSession, f"{state_root}/movements", movements.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.store(dedupe_batch(batch.where(F.col("updated_at").isNotNull()), ["log_id"], "updated_at"), batch_id)

    run_available(movements, sink, f"{state_root}/checkpoint")
    return levels_from_movements(table.current(["log_id"], "updated_at"))


# ---------------------------------------------------------------- jobs


def stream_ingest_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order lines of ``source_dir`` into bronze and return it."""
    root = new_run_dir(spark, "stream-ingest")
    items = read_table(spark, source_dir, "shop_order_items")
    return ingest_changes(items, [SHOP_KEYS["shop_order_items"]], "updated_at", f"{root}/bronze", f"{root}/checkpoint")


def stream_daily_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid payments per day, from a stream of the payments of ``source_dir``."""
    return stream_daily_payments(read_table(spark, source_dir, "shop_payments"), new_run_dir(spark, "stream-payments"))


def stream_inventory_levels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock levels per product, from a stream of the movements of ``source_dir``."""
    return stream_inventory_levels(read_table(spark, source_dir, "shop_inventory_log"), new_run_dir(spark, "stream-inventory"))


# ---------------------------------------------------------------- expected SQL


def _bronze_order_items_sql() -> str:
    from tidemark.plans.sql_fragments import bronze_sql

    return bronze_sql("shop_order_items")


STREAM_INGEST_CHANGES_SQL = _bronze_order_items_sql()

STREAM_DAILY_PAYMENTS_SQL = """
WITH v AS (SELECT * FROM shop_payments WHERE updated_at IS NOT NULL AND amount > 0),
d AS (SELECT DISTINCT * FROM v WHERE payment_id IS NOT NULL
      UNION ALL SELECT * FROM v WHERE payment_id IS NULL)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS payments, sum(amount) AS amount,
       count(DISTINCT upper(trim(payment_method, ' '))) AS methods
FROM d GROUP BY 1
"""
