"""Incremental maintenance of silver and gold: merges instead of rebuilds.

Tables that are merged by key are kept as numbered loads (``KeyedTable``): a merge
writes the changed rows, and marks for keys that lost theirs, and nothing else.
Readers put the loads together. The fact is partitioned by order month, and a
merge rewrites only the months it touches with Spark's dynamic partition
overwrite. Their new content comes from bronze alone, so it is written straight
into the table, which Spark changes only once all of it has been written.

Also here: the Type 2 customer history, one row per period in which a
customer's cleaned name and city stayed the same.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_key, title_text
from tidemark.operators.cleaning import latest_per_key
from tidemark.operators.incremental import DELETED, LOAD, current_rows, incremental_scan
from tidemark.plans.retail import (
    ShopFrames,
    build_dim_customer,
    clean_customers,
    clean_orders,
    model_from_bronze,
)
from tidemark.sources.tables import ShopSources

MONTH = "order_month"


class KeyedTable:
    """A table with a key at ``path``, kept as loads in folders numbered from 0."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark, self.path, self.keys = spark, path, list(keys)

    def write(self, rows: DataFrame, number: int = 0, replaced: DataFrame | None = None) -> None:
        """Store load ``number``, in place of what an earlier attempt at it left.

        ``rows`` has one row per non-NULL key. Keys of ``replaced`` without a new
        row are removed from the table.
        """
        if replaced is not None:
            gone = replaced.select(*self.keys).dropna().distinct().join(rows, self.keys, "left_anti")
            rows = rows.unionByName(gone.withColumn(DELETED, F.lit(True)), allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self.path}/{LOAD}={number}")

    def next_number(self) -> int:
        return self.spark.read.parquet(self.path).agg(F.max(LOAD)).first()[0] + 1

    def read(self) -> DataFrame:
        """The current rows."""
        loads = self.spark.read.option("mergeSchema", True).parquet(self.path)
        return current_rows(loads.where(F.col(LOAD) == 0), loads.where(F.col(LOAD) > 0), self.keys).drop(LOAD)


def _last_files(spark: SparkSession, path: str, partition_col: str) -> dict[int, str]:
    """The last file name of each partition with rows. Every write gives new names."""
    files = spark.read.parquet(path).select(partition_col, F.col("_metadata.file_name").alias("_file"))
    return {r[0]: r[1] for r in files.groupBy(partition_col).agg(F.max("_file")).collect()}


def _swap_partitions(spark: SparkSession, content: DataFrame, path: str, partition_col: str) -> set[int]:
    """Replace exactly the partitions present in ``content`` at ``path``; the others that have rows are returned.

    ``content`` must not read the table.
    """
    before = _last_files(spark, path, partition_col)
    writer = content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    writer.partitionBy(partition_col).parquet(path)
    after = _last_files(spark, path, partition_col)
    return {value for value, name in before.items() if after.get(value) == name}


def empty_partitions(spark: SparkSession, path: str, partition_col: str, values: Sequence[int]) -> None:
    """Overwrite the given partitions of the table at ``path`` with no rows.

    Dynamic partition overwrite only replaces partitions that receive rows, so
    a partition that should become empty is overwritten through a static
    ``INSERT OVERWRITE ... PARTITION`` on a short-lived external table over
    ``path`` (dropping an external table keeps its files).
    """
    if not values:
        return
    name = f"tidemark_partitions_{uuid.uuid4().hex}"
    fields = [f for f in spark.read.parquet(path).schema.fields if f.name != partition_col]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for value in values:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (`{partition_col}` = {int(value)}) "
                f"SELECT {empty} WHERE false"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# ---------------------------------------------------------------- Type 1 customer dimension


def merge_dim_customer(dim: KeyedTable, changes: DataFrame) -> None:
    """Bring a stored customer dimension up to date with a batch of changed
    customer rows; only these customers are built and written. A later change
    replaces the stored row, as a watermark load replaces bronze rows; rows
    without a customer id are not part of it."""
    batch = changes.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    dim.write(build_dim_customer(clean_customers(batch)), dim.next_number())


# ---------------------------------------------------------------- silver orders


def store_mark(spark: SparkSession, mark_path: str, mark_us: int | None) -> None:
    """Append a run's high mark (epoch microseconds) to a small marks table."""
    frame = spark.createDataFrame([(mark_us,)], "_mark_us bigint").select(
        F.timestamp_micros("_mark_us").alias("high_mark"), F.current_timestamp().alias("stored_at")
    )
    frame.coalesce(1).write.mode("append").parquet(mark_path)


def read_mark(spark: SparkSession, mark_path: str) -> tuple[int | None, int]:
    """The newest stored high mark as epoch microseconds, None if none is stored, and the number of runs that stored one."""
    try:
        marks = spark.read.parquet(mark_path)
        return tuple(marks.agg(F.max(F.unix_micros("high_mark")), F.count(F.lit(1))).first())
    except AnalysisException:
        return None, 0


def merge_silver_orders(silver: KeyedTable, bronze_orders: DataFrame, mark_path: str) -> int | None:
    """Merge the bronze orders changed since the silver run's own stored mark.

    Each changed key loses its old silver row, even when its new row is
    dropped by the cleaning rules; the cleaned new rows are added. NULL-key
    rows are never matched: new ones are added as a full rebuild would. After
    the merge the largest bronze watermark seen is stored at ``mark_path``
    for the next run, and returned. A run that stopped before that is repeated as
    the same load, so nothing is added twice. The first run builds the table.
    """
    spark = silver.spark
    since, runs = read_mark(spark, mark_path)
    changed = incremental_scan(bronze_orders, "updated_at", since)
    silver.write(clean_orders(changed), runs, replaced=changed)
    new_mark = bronze_orders.agg(F.max(F.unix_micros("updated_at"))).first()[0]
    store_mark(spark, mark_path, new_mark if since is None or new_mark is None else max(since, new_mark))
    return new_mark


# ---------------------------------------------------------------- fact by month


def _month_of(order_date_sk: Column) -> Column:
    """The order month as ``yyyyMM``; 0 without a date, so that every partition has a number."""
    return F.coalesce(F.floor(order_date_sk / 100), F.lit(0)).cast("int")


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Store the fact partitioned by order month (rows without a date in month 0)."""
    fact.withColumn(MONTH, _month_of(F.col("order_date_sk"))).write.mode(
        "errorifexists"
    ).option("compression", "zstd").partitionBy(MONTH).parquet(path)


def affected_orders(new: ShopFrames, changes: ShopFrames, stored: DataFrame) -> DataFrame:
    """Orders whose fact rows a batch of changes can alter: changed orders,
    orders of changed lines and payments, and orders whose ``stored`` rows lack
    a customer or product key that has now arrived. The fact holds keys only,
    so a renamed customer or product alters nothing."""
    unknown_customer = stored.where(F.col("customer_sk").isNull()).select("order_id")
    unknown_product = stored.where(F.col("product_sk").isNull()).select("order_item_id")
    ids = [
        changes.orders.select("order_id"),
        changes.order_items.select("order_id"),
        changes.payments.select("order_id"),
        new.orders.join(changes.customers.select("customer_id"), "customer_id", "left_semi")
        .join(unknown_customer, "order_id", "left_semi").select("order_id"),
        new.order_items.join(changes.products.select("product_id"), "product_id", "left_semi")
        .join(unknown_product, "order_item_id", "left_semi").select("order_id"),
    ]
    out = ids[0]
    for i in ids[1:]:
        out = out.unionByName(i)
    return out.where(F.col("order_id").isNotNull()).distinct()


def merge_fact_by_month(
    spark: SparkSession, fact_path: str, new_bronze: ShopFrames, changes: ShopFrames, staging_root: str
) -> list:
    """Rewrite only the month partitions of the stored fact that the changes touch.

    A month is touched when it holds a fact row of an affected order, or such an
    order's date now falls into it. The touched months (at most one per calendar
    month) are the only values brought to the driver. The new content of those
    months is built from their orders alone and swapped in; a touched month left
    without rows is emptied. The affected orders are kept in a new folder under
    ``staging_root``. ``new_bronze`` must not be derived from the stored fact.
    """
    stored = spark.read.parquet(fact_path)
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    affected_orders(new_bronze, changes, stored).write.parquet(staging)
    orders = spark.read.parquet(staging)
    old_months = stored.join(orders, "order_id", "left_semi").select(MONTH)
    dated = new_bronze.orders.withColumn(MONTH, _month_of(date_key("order_date")))
    new_months = dated.join(orders, "order_id", "left_semi").select(MONTH)
    months = [r[MONTH] for r in old_months.unionByName(new_months).distinct().collect()]
    if not months:
        return []
    touched = dated.where(F.col(MONTH).isin(months)).drop(MONTH)
    ids = touched.select("order_id")
    part = replace(
        new_bronze, orders=touched, order_items=new_bronze.order_items.join(ids, "order_id", "left_semi"),
        payments=new_bronze.payments.join(ids, "order_id", "left_semi"),
    )
    content = model_from_bronze(spark, part).fact.withColumn(MONTH, _month_of(F.col("order_date_sk")))
    kept = _swap_partitions(spark, content, fact_path, MONTH)
    empty_partitions(spark, fact_path, MONTH, [m for m in months if m in kept])
    return months


def fact_month_summary(fact: DataFrame) -> DataFrame:
    """Lines and exact line total per order month of a stored fact; NULL for rows without a date."""
    return fact.groupBy(F.nullif(F.col(MONTH), F.lit(0)).alias(MONTH)).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(32,2)").alias("line_total")
    )


# ---------------------------------------------------------------- Type 2 history


_MICROS_PER_DAY = 86_400_000_000


def scd2_customer_history(customers: DataFrame) -> DataFrame:
    """One row per period during which a customer's cleaned name and city held.

    Versions: rows with an id and a time; identical rows count once; of rows
    sharing an id and time the greatest (name, then city) wins. A version
    equal to the previous one (NULL equal to NULL) starts no period.
    ``customer_sk`` is the hash of the id and the period start, stable across
    runs.

    The previous version of each version, and the next period start of each
    period, are found in two levels so that a customer with a very long
    history is never ordered whole in one task: windows run per customer and
    UTC day, and a day's first row looks back to the last row of the
    customer's previous day through a window over one row per day.
    """
    versions = latest_per_key(
        customers.where(F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull()),
        ["customer_id", "updated_at"],
        "name",
        ["city"],
    ).select(
        "customer_id", "updated_at", title_text("name").alias("name"), title_text("city").alias("city"),
        F.floor(F.unix_micros("updated_at") / F.lit(_MICROS_PER_DAY)).cast("long").alias("_day"),
    )
    in_day = Window.partitionBy("customer_id", "_day").orderBy("updated_at")
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    last_of_day = versions.groupBy("customer_id", "_day").agg(
        F.max(F.struct("updated_at", "name", "city")).alias("_last")
    )
    prev_day_last = last_of_day.select(
        "customer_id", "_day", F.lag("_last").over(by_day).alias("_prev_day_last")
    )
    flagged = versions.select(
        "*",
        F.lag("name").over(in_day).alias("_lag_name"),
        F.lag("city").over(in_day).alias("_lag_city"),
        (F.row_number().over(in_day) == 1).alias("_first_in_day"),
    ).join(prev_day_last, ["customer_id", "_day"], "inner")
    prev_name = F.when(F.col("_first_in_day"), F.col("_prev_day_last.name")).otherwise(F.col("_lag_name"))
    prev_city = F.when(F.col("_first_in_day"), F.col("_prev_day_last.city")).otherwise(F.col("_lag_city"))
    has_prev = ~(F.col("_first_in_day") & F.col("_prev_day_last").isNull())
    same = prev_name.eqNullSafe(F.col("name")) & prev_city.eqNullSafe(F.col("city"))
    starts = flagged.where(~has_prev | ~same).select("customer_id", "_day", "name", "city", "updated_at")

    first_start = starts.groupBy("customer_id", "_day").agg(F.min("updated_at").alias("_first"))
    next_day_first = first_start.select(
        "customer_id", "_day", F.lead("_first").over(by_day).alias("_next_day_first")
    )
    periods = starts.select(
        "*", F.lead("updated_at").over(in_day).alias("_next_in_day")
    ).join(next_day_first, ["customer_id", "_day"], "inner").select(
        "customer_id", "name", "city", F.col("updated_at").alias("valid_from"),
        F.coalesce("_next_in_day", "_next_day_first").alias("valid_to"),
    )
    return periods.select(
        F.sha2(F.concat_ws("|", F.col("customer_id").cast("string"),
                           F.unix_micros("valid_from").cast("string")), 256).alias("customer_sk"),
        "customer_id", "name", "city", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def scd2_customer_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_customer_history(ShopSources(spark, source_dir).table("shop_customers"))


SCD2_CUSTOMER_HISTORY_SQL = """
WITH v AS (
  SELECT customer_id, updated_at, name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at
                                 ORDER BY name DESC NULLS LAST, city DESC NULLS LAST) AS rn
    FROM shop_customers WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL) WHERE rn = 1),
c AS (SELECT customer_id, updated_at,
             array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                 lambda w: concat(upper(w[1]), w[2:])), ' ') AS name,
             array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '),
                 lambda w: concat(upper(w[1]), w[2:])), ' ') AS city FROM v),
s AS (SELECT *, lag(name) OVER w AS pn, lag(city) OVER w AS pc, row_number() OVER w AS r
      FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)),
p AS (SELECT customer_id, name, city, updated_at AS valid_from FROM s
      WHERE r = 1 OR NOT (pn IS NOT DISTINCT FROM name AND pc IS NOT DISTINCT FROM city))
SELECT sha256(CAST(customer_id AS VARCHAR) || '|' || CAST(epoch_us(valid_from) AS VARCHAR)) AS customer_sk,
       customer_id, name, city, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM p
"""
