"""Further facts over the shop's star schema: sales by the customer of their time,
payments by line, and how far each order got."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import date_key, utc_date
from tidemark.operators.modeling import join_child_total, lookup_surrogate_key
from tidemark.plans import sql_fragments as q
from tidemark.plans.merges import SCD2_CUSTOMER_HISTORY_SQL, scd2_customer_history
from tidemark.plans.retail import ShopModel
from tidemark.sources.tables import new_run_dir, overwrite_table

# ---------------------------------------------------------------- customer versions


def versions_in_force(days: DataFrame, periods: DataFrame) -> DataFrame:
    """The customer version in force at the end of each day: an as-of join.

    ``days`` has ``customer_id`` and ``day``; ``periods`` is a Type 2 history.
    Each pair of ``days`` gets the latest period that began by the end of the day
    (UTC), or the customer's first one if all began later, as ``version`` with
    ``valid_from``, ``customer_sk`` and ``city``; NULL without any period.

    Both sides are first reduced to a row per customer and day, so the window that
    looks back never sees more rows of a customer than there are days, however
    many orders and versions they have.
    """
    version = F.struct("valid_from", "customer_sk", "city")
    begun = periods.groupBy("customer_id", utc_date("valid_from").alias("day")).agg(
        F.max(version).alias("last"), F.min(version).alias("first"), F.lit(False).alias("asked")
    )
    asked = days.dropna().select("customer_id", "day").distinct().withColumn("asked", F.lit(True))
    both = begun.unionByName(asked, allowMissingColumns=True).groupBy("customer_id", "day").agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.max("asked").alias("asked")
    )
    customer = Window.partitionBy("customer_id").orderBy("day")
    so_far = F.max("last").over(customer.rowsBetween(Window.unboundedPreceding, 0))
    earliest = F.min("first").over(customer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    found = both.withColumn("version", F.coalesce(so_far, earliest))
    return found.where("asked").select("customer_id", "day", "version")


def build_fact_orders_type2(fact: DataFrame, silver_orders: DataFrame, periods: DataFrame) -> DataFrame:
    """The order-line fact with the customer version in force on the order date.

    Past sales so keep the city of their time when a customer moves. ``fact`` is
    the order-line fact and ``periods`` the Type 2 customer history. Every fact
    row stays, once; without an order date or a known customer the version's
    columns are NULL.
    """
    orders = silver_orders.where("order_id IS NOT NULL").select("order_id", "customer_id", F.col("order_date").alias("day"))
    headers = orders.join(versions_in_force(orders, periods), ["customer_id", "day"], "left")
    return fact.join(headers, "order_id", "left").select(
        "order_id", "order_item_id", "customer_id", "version.customer_sk", "version.valid_from", "version.city",
        "product_sk", "order_date_sk", "line_total",
    )


# ---------------------------------------------------------------- payments by line


def allocate_payments(fact: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Split each order's payments over its lines in proportion to their totals, to the cent.

    Every line first gets its share rounded down. The cents left over go to the
    lines that lost most by rounding, one each, so the shares of an order add up
    to its payments exactly. Lines of unpaid orders get 0. An order's lines are
    ranked in one task; an order has few.
    """
    lines = fact.select("order_id", "order_item_id", "product_sk", "line_total")
    paid = join_child_total(lines, silver_payments, "order_id", "amount", "paid")
    order = Window.partitionBy("order_id")

    def cents(amount):
        return (amount * 100).cast("decimal(19,0)")

    part = paid.withColumns({
        "paid": cents(F.coalesce("paid", F.lit(0))),
        "own": cents(F.col("line_total")),
        "billed": F.sum(cents(F.col("line_total"))).over(order).cast("decimal(19,0)"),
    })
    part = part.withColumn("lost", F.expr("paid * own % billed")).withColumn("whole", F.expr("(paid * own - lost) / billed").cast("decimal(19,0)"))
    left = F.col("paid") - F.sum("whole").over(order)
    extra = F.when(F.row_number().over(order.orderBy(F.desc("lost"))) <= left, 1).otherwise(0)
    return part.withColumn("cents", F.col("whole") + extra).select(
        "order_id", "order_item_id", "product_sk", "line_total", (F.col("cents") / 100).cast("decimal(20,2)").alias("paid_share")
    )


# ---------------------------------------------------------------- fulfilment


def build_fact_order_fulfilment(
    silver_orders: DataFrame,
    dim_customer: DataFrame,
    silver_payments: DataFrame,
    bronze_shipments: DataFrame,
    bronze_returns: DataFrame,
    bronze_refunds: DataFrame,
) -> DataFrame:
    """One row per order with its milestones: paid, shipped, returned, refunded.

    Each milestone has the time it was first reached, NULL if it wasn't;
    ``paid`` and ``refunded`` are exact sums, 0 without any. Times are reported as
    found, even out of order. The events of all tables are put one below the other
    and reduced to a row per order before a single join, so several payments,
    parcels, returns and refunds never multiply each other.
    """
    refunds = bronze_refunds.where(F.col("amount") > 0).groupBy("return_id").agg(
        F.min("updated_at").alias("refunded_at"), F.sum("amount").alias("refunded")
    )
    events = [
        silver_payments.select("order_id", F.col("updated_at").alias("paid_at"), F.col("amount").cast("decimal(20,2)").alias("paid")),
        bronze_shipments.select("order_id", "shipped_at"),
        bronze_returns.select("order_id", "return_id", F.col("updated_at").alias("returned_at"))
        .join(refunds, "return_id", "left")
        .select("order_id", "returned_at", "refunded_at", "refunded"),
    ]
    every = events[0].unionByName(events[1], allowMissingColumns=True).unionByName(events[2], allowMissingColumns=True)
    times, sums = ["paid_at", "shipped_at", "returned_at", "refunded_at"], ["paid", "refunded"]
    reached = every.where("order_id IS NOT NULL").groupBy("order_id").agg(*(F.min(c).alias(c) for c in times), *(F.sum(c).alias(c) for c in sums))
    orders = silver_orders.where("order_id IS NOT NULL").select("order_id", "customer_id", "order_date", "status")
    orders = lookup_surrogate_key(orders, dim_customer.where("customer_id IS NOT NULL"), "customer_id", "customer_sk")
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)").alias(c) for c in sums}
    return orders.join(reached, "order_id", "left").select(
        "order_id", "customer_sk", date_key("order_date").alias("order_date_sk"), "status",
        "paid_at", money["paid"], "shipped_at", "returned_at", "refunded_at", money["refunded"],
    )


# ---------------------------------------------------------------- jobs


def build_fact_orders_type2_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the customer version in force on the order date."""
    model = ShopModel(spark, source_dir)
    return build_fact_orders_type2(model.fact, model.orders, scd2_customer_history(model.sources.table("shop_customers")))


def allocate_payments_to_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order line's part of what was paid for its order."""
    model = ShopModel(spark, source_dir)
    return allocate_payments(model.fact, model.payments)


def build_fact_order_fulfilment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fulfilment fact, store it as a gold table and read it back."""
    model = ShopModel(spark, source_dir)
    children = (model.sources.bronze(name) for name in ("shop_shipments", "shop_returns", "shop_refunds"))
    path = f"{new_run_dir(spark, 'fulfilment')}/gold/fact_order_fulfilment"
    overwrite_table(build_fact_order_fulfilment(model.orders, model.dim_customer, model.payments, *children), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- expected SQL

FACT_ORDERS_TYPE2_SQL = q.with_fact(
    f"""SELECT f.order_id, f.order_item_id, o.customer_id, p.customer_sk, p.valid_from, p.city,
       f.product_sk, f.order_date_sk, f.line_total
FROM fact f LEFT JOIN s_orders o ON f.order_id = o.order_id
LEFT JOIN (SELECT *, min(valid_from) OVER (PARTITION BY customer_id) AS begins FROM ({SCD2_CUSTOMER_HISTORY_SQL})) p
  ON p.customer_id = o.customer_id AND o.order_date IS NOT NULL
 AND (p.valid_from < timezone('UTC', CAST(o.order_date + 1 AS TIMESTAMP)) OR p.valid_from = p.begins)
 AND (p.valid_to IS NULL OR p.valid_to >= timezone('UTC', CAST(o.order_date + 1 AS TIMESTAMP)))"""
)

FACT_ORDER_FULFILMENT_SQL = q.with_fact(
    f"""SELECT o.order_id, c.customer_sk, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_sk, o.status,
  (SELECT min(updated_at) FROM s_payments p WHERE p.order_id = o.order_id) AS paid_at,
  coalesce((SELECT sum(amount) FROM s_payments p WHERE p.order_id = o.order_id), 0) AS paid,
  (SELECT min(shipped_at) FROM ({q.bronze_sql('shop_shipments')}) s WHERE s.order_id = o.order_id) AS shipped_at,
  (SELECT min(updated_at) FROM ({q.bronze_sql('shop_returns')}) r WHERE r.order_id = o.order_id) AS returned_at,
  (SELECT min(f.updated_at) FROM ({q.bronze_sql('shop_refunds')}) f JOIN ({q.bronze_sql('shop_returns')}) r
     ON f.return_id = r.return_id WHERE r.order_id = o.order_id AND f.amount > 0) AS refunded_at,
  coalesce((SELECT sum(f.amount) FROM ({q.bronze_sql('shop_refunds')}) f JOIN ({q.bronze_sql('shop_returns')}) r
     ON f.return_id = r.return_id WHERE r.order_id = o.order_id AND f.amount > 0), 0) AS refunded
FROM s_orders o LEFT JOIN dim_customer c ON c.customer_id = o.customer_id WHERE o.order_id IS NOT NULL"""
)
