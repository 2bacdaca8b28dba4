"""Stock reports from the inventory movement log.

Running stock per product is a prefix sum over that product's movements in
time order. A best-selling product may own a large share of all movements, so
the prefix sum is computed in two levels: movements are bucketed per product
and hour, each bucket's total is summed over earlier buckets of the product (a
window over at most one row per hour), and each movement adds its running sum
within its own bucket. No task ever sorts all movements of one product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.incremental import late_rows
from tidemark.plans import sql_fragments as q
from tidemark.sources.tables import ShopSources

_MICROS_PER_HOUR = 3_600_000_000


def inventory_on_hand(bronze_log: DataFrame) -> DataFrame:
    """Stock on hand, number of movements and last movement time per product."""
    return (
        bronze_log.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum("change_qty"), F.lit(0)).cast("bigint").alias("on_hand"),
            F.count(F.lit(1)).alias("movements"),
            F.max("updated_at").alias("last_movement_at"),
        )
    )


def _movements(bronze_log: DataFrame) -> DataFrame:
    return bronze_log.where(F.col("product_id").isNotNull() & F.col("change_qty").isNotNull())


def daily_stock_movement(bronze_log: DataFrame) -> DataFrame:
    """Inflow, outflow, net change and closing stock per product and UTC day.

    Days are aggregated first; the closing stock is a running sum over the
    product's days, a window over at most one row per calendar day.
    """
    per_day = (
        _movements(bronze_log)
        .groupBy("product_id", utc_date("updated_at").alias("day"))
        .agg(
            F.sum(F.when(F.col("change_qty") > 0, F.col("change_qty")).otherwise(0)).cast("bigint").alias("inflow"),
            F.sum(F.when(F.col("change_qty") < 0, F.col("change_qty")).otherwise(0)).cast("bigint").alias("outflow"),
        )
        .withColumn("net", F.col("inflow") + F.col("outflow"))
    )
    upto = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("closing_stock", F.sum("net").over(upto).cast("bigint"))


def running_stock(bronze_log: DataFrame) -> DataFrame:
    """Each movement with the product's stock right after it.

    Movements are ordered by ``updated_at``, then ``log_id`` (NULL last), then
    the quantity, so ties resolve the same way on every run.
    """
    moves = _movements(bronze_log).withColumn(
        "_hour", F.floor(F.unix_micros("updated_at") / F.lit(_MICROS_PER_HOUR)).cast("long")
    )
    per_hour = moves.groupBy("product_id", "_hour").agg(F.sum("change_qty").alias("_hour_net"))
    before = Window.partitionBy("product_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.select(
        "product_id", "_hour", F.coalesce(F.sum("_hour_net").over(before), F.lit(0)).alias("_offset")
    )
    within = (
        Window.partitionBy("product_id", "_hour")
        .orderBy(F.col("updated_at"), F.col("log_id").asc_nulls_last(), F.col("change_qty"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    moves = moves.withColumn("_in_hour", F.sum("change_qty").over(within))
    joined = moves.join(offsets, ["product_id", "_hour"], "inner")
    return joined.select(
        "log_id",
        "product_id",
        "change_qty",
        "updated_at",
        (F.col("_offset") + F.col("_in_hour")).cast("bigint").alias("stock_after"),
    )


def negative_stock_products(bronze_log: DataFrame) -> DataFrame:
    """Products whose running stock ever drops below zero, when it first did,
    the lowest level reached and how many movements leave it negative."""
    stock = running_stock(bronze_log)
    negative = F.col("stock_after") < 0
    return (
        stock.groupBy("product_id")
        .agg(
            F.min(F.when(negative, F.col("updated_at"))).alias("first_negative_at"),
            F.min("stock_after").alias("lowest_stock"),
            F.count(F.when(negative, 1)).alias("negative_movements"),
        )
        .where(F.col("negative_movements") > 0)
    )


def last_movement_day(bronze_log: DataFrame) -> dt.date | None:
    """The UTC day of the newest movement of any product."""
    return _movements(bronze_log).select(F.max(utc_date("updated_at"))).first()[0]


def stock_spans(bronze_log: DataFrame, until: dt.date | None) -> DataFrame:
    """Per product and day with movements: the closing stock and the last day it held.

    A closing stock holds until the day before the next movement, the newest
    one up to ``until``. Built on the per-day movement table, so each
    product's window holds at most one row per day.
    """
    by_day = Window.partitionBy("product_id").orderBy("day")
    following = F.date_sub(F.lead("day").over(by_day), 1)
    last = F.greatest(F.col("day"), F.lit(until).cast("date"))
    return daily_stock_movement(bronze_log).select("product_id", "day", "closing_stock", F.coalesce(following, last).alias("last_day"))


def stockout_days_by_product(bronze_log: DataFrame) -> DataFrame:
    """Per product: days from its first movement to the end of the log, how many
    of them ended with no stock (at or below zero), the first and last such day
    and their share.

    Days without movements count as the day before them, so a product that
    stays empty is out of stock every day. Sales on those days understate
    demand, which is why forecasts leave them out.
    """
    spans = stock_spans(bronze_log, last_movement_day(bronze_log)).withColumn("days", F.datediff("last_day", "day") + 1)
    empty = F.col("closing_stock") <= 0
    out = spans.groupBy("product_id").agg(
        F.sum("days").alias("days_covered"),
        F.coalesce(F.sum(F.when(empty, F.col("days"))), F.lit(0)).alias("stockout_days"),
        F.min(F.when(empty, F.col("day"))).alias("first_stockout_day"),
        F.max(F.when(empty, F.col("last_day"))).alias("last_stockout_day"),
    )
    return out.withColumn("stockout_share", F.col("stockout_days") / F.col("days_covered"))


def late_rows_report(log: DataFrame, block_size: int = 10_000) -> DataFrame:
    """Movements a strict watermark load run per block of 10,000 log ids skips."""
    return late_rows(log, "log_id", "updated_at", block_size, ["log_id", "product_id", "updated_at"])


# ---------------------------------------------------------------- jobs


def inventory_on_hand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory_on_hand(ShopSources(spark, source_dir).bronze("shop_inventory_log"))


def daily_stock_movement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_stock_movement(ShopSources(spark, source_dir).bronze("shop_inventory_log"))


def negative_stock_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return negative_stock_products(ShopSources(spark, source_dir).bronze("shop_inventory_log"))


def stockout_days_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stockout_days_by_product(ShopSources(spark, source_dir).bronze("shop_inventory_log"))


def late_rows_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rows_report(ShopSources(spark, source_dir).table("shop_inventory_log"))


# ---------------------------------------------------------------- expected SQL

INVENTORY_ON_HAND_SQL = q.with_bronze(
    ["shop_inventory_log"],
    """SELECT product_id, coalesce(sum(change_qty), 0) AS on_hand, count(*) AS movements,
       max(updated_at) AS last_movement_at
FROM b_inventory_log WHERE product_id IS NOT NULL GROUP BY product_id""",
)

DAILY_STOCK_MOVEMENT_SQL = q.with_bronze(
    ["shop_inventory_log"],
    """, d AS (SELECT product_id, CAST(timezone('UTC', updated_at) AS DATE) AS day,
              sum(CASE WHEN change_qty > 0 THEN change_qty ELSE 0 END) AS inflow,
              sum(CASE WHEN change_qty < 0 THEN change_qty ELSE 0 END) AS outflow
       FROM b_inventory_log WHERE product_id IS NOT NULL AND change_qty IS NOT NULL GROUP BY 1, 2)
SELECT product_id, day, inflow, outflow, inflow + outflow AS net,
       sum(inflow + outflow) OVER (PARTITION BY product_id ORDER BY day) AS closing_stock FROM d""",
)

NEGATIVE_STOCK_PRODUCTS_SQL = q.with_bronze(
    ["shop_inventory_log"],
    """, r AS (SELECT product_id, updated_at,
              sum(change_qty) OVER (PARTITION BY product_id ORDER BY updated_at, log_id NULLS LAST, change_qty
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
       FROM b_inventory_log WHERE product_id IS NOT NULL AND change_qty IS NOT NULL)
SELECT product_id, min(updated_at) FILTER (WHERE s < 0) AS first_negative_at, min(s) AS lowest_stock,
       count(*) FILTER (WHERE s < 0) AS negative_movements
FROM r GROUP BY product_id HAVING count(*) FILTER (WHERE s < 0) > 0""",
)

STOCKOUT_DAYS_BY_PRODUCT_SQL = q.with_bronze(
    ["shop_inventory_log"],
    """, d AS (SELECT product_id, CAST(timezone('UTC', updated_at) AS DATE) AS day, sum(change_qty) AS net
       FROM b_inventory_log WHERE product_id IS NOT NULL AND change_qty IS NOT NULL GROUP BY 1, 2),
s AS (SELECT product_id, day, sum(net) OVER (PARTITION BY product_id ORDER BY day) AS closing_stock FROM d),
e AS (SELECT product_id, CAST(unnest(generate_series(day,
             coalesce(lead(day) OVER (PARTITION BY product_id ORDER BY day) - 1, (SELECT max(day) FROM d)),
             INTERVAL 1 DAY)) AS DATE) AS day, closing_stock FROM s)
SELECT product_id, count(*) AS days_covered, count(*) FILTER (WHERE closing_stock <= 0) AS stockout_days,
       min(day) FILTER (WHERE closing_stock <= 0) AS first_stockout_day,
       max(day) FILTER (WHERE closing_stock <= 0) AS last_stockout_day,
       (count(*) FILTER (WHERE closing_stock <= 0)) / count(*) AS stockout_share
FROM e GROUP BY product_id""",
)

LATE_ROWS_REPORT_SQL = """
WITH l AS (SELECT *, floor((log_id - (SELECT min(log_id) FROM shop_inventory_log)) / 10000) AS blk
           FROM shop_inventory_log WHERE log_id IS NOT NULL),
b AS (SELECT blk, max(updated_at) AS mx FROM l GROUP BY blk),
m AS (SELECT blk, max(mx) OVER (ORDER BY blk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
      FROM b)
SELECT log_id, product_id, updated_at, mark_before FROM l JOIN m USING (blk)
WHERE updated_at IS NULL OR updated_at <= mark_before
"""
