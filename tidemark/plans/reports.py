"""Business reports over the shop's star schema.

Each report is a function of the fact and dimension DataFrames plus a ``*_job``
that builds them from a source folder. Reports aggregate the large fact as
early as possible (partial aggregates before any shuffle or join), so joins to
dimensions run over per-day, per-order or per-product summaries rather than
over every line, and a hot product or customer never puts its lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import hours_between, lower_code, month_key, upper_code
from tidemark.plans import sql_fragments as q
from tidemark.plans.retail import ShopModel, build_dim_date, clean_orders, clean_payments
from tidemark.sources.tables import ShopSources

REVENUE = "decimal(32,2)"


def _order_month(sk: str = "order_date_sk"):
    return F.floor(F.col(sk) / 100).cast("int")


def _revenue(col: str = "line_total"):
    return F.sum(col).cast(REVENUE)


# ---------------------------------------------------------------- revenue


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, units, lines and orders per order day; every status counts."""
    return (
        fact.where(F.col("order_date_sk").isNotNull())
        .groupBy("order_date_sk")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").cast("bigint").alias("units"),
            _revenue().alias("revenue"),
        )
    )


def revenue_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per product category and order month.

    The fact is first summed per (month, product), which collapses the lines
    of a best-selling product map-side; only those summaries meet the
    product dimension.
    """
    per_product = (
        fact.withColumn("order_month", _order_month())
        .groupBy("order_month", "product_sk")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    cats = dim_product.where(F.col("product_sk").isNotNull()).select("product_sk", "category_name")
    joined = per_product.join(cats, "product_sk", "left")
    return joined.groupBy("order_month", "category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


def revenue_by_city(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, orders and revenue per cleaned customer city (exact match)."""
    per_order = fact.groupBy("customer_sk", "order_id").agg(F.sum("line_total").alias("revenue"))
    cities = dim_customer.where(F.col("customer_sk").isNotNull()).select("customer_sk", "city")
    joined = per_order.join(cities, "customer_sk", "left")
    return joined.groupBy("city").agg(
        F.countDistinct("customer_sk").alias("customers"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )


def month_over_month_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, and the growth."""
    monthly = (
        fact.where(F.col("order_date_sk").isNotNull())
        .groupBy(_order_month().alias("order_month"))
        .agg(_revenue().alias("revenue"))
    )
    m = F.col("order_month")
    prev_key = F.when(m % 100 == 1, (F.floor(m / 100) - 1) * 100 + 12).otherwise(m - 1).cast("int")
    prev = monthly.select(
        F.col("order_month").alias("_prev_month"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.withColumn("_prev_month", prev_key).join(prev, "_prev_month", "left")
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0,
    )
    return joined.select("order_month", "revenue", "prev_revenue", growth.alias("growth"))


def weekend_vs_weekday_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekend against weekday revenue through the calendar dimension.

    The fact is reduced to one row per day before meeting the calendar, whose
    size is bounded by the calendar span rather than by the data.
    """
    per_day = (
        fact.where(F.col("order_date_sk").isNotNull())
        .groupBy("order_date_sk")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
    )
    days = dim_date.select(F.col("date_sk").alias("order_date_sk"), "is_weekend")
    joined = per_day.join(days, "order_date_sk", "inner")
    out = joined.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(REVENUE).alias("revenue"),
    )
    return out.withColumn("revenue_per_day", F.col("revenue").cast("double") / F.col("days"))


def top_products_by_revenue(fact: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties go to the smaller key.

    The ranking is a distributed top-k (each task keeps its best ``n``), so
    only ``n`` rows per task reach the final merge.
    """
    per_product = (
        fact.where(F.col("product_sk").isNotNull())
        .groupBy("product_sk")
        .agg(_revenue().alias("revenue"))
    )
    top = per_product.orderBy(F.col("revenue").desc(), F.col("product_sk").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_sk").asc())).cast("int"),
    )
    names = dim_product.where(F.col("product_sk").isNotNull()).select(
        "product_sk", "product_id", "product_name"
    )
    return ranked.join(names, "product_sk", "left").select(
        "rank", "product_sk", "product_id", "product_name", "revenue"
    )


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Orders, lines, revenue and first and last order day per customer."""
    return (
        fact.where(F.col("customer_sk").isNotNull())
        .groupBy("customer_sk")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            _revenue().alias("revenue"),
            F.min("order_date_sk").alias("first_order_date_sk"),
            F.max("order_date_sk").alias("last_order_date_sk"),
        )
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many orders have each number of lines, and their units."""
    per_order = (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_size"), F.sum("qty").alias("units"))
    )
    return per_order.groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").cast("bigint").alias("units")
    )


def order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 order value per month.

    ``percentile_approx`` is a mergeable sketch with rank error about
    ``1/accuracy`` that returns values seen in the data; it aggregates
    partially per task, unlike an exact percentile that would gather every
    order value of a month in one task.
    """
    per_order = (
        fact.where(F.col("order_date_sk").isNotNull())
        .groupBy("order_id", _order_month().alias("order_month"))
        .agg(F.sum("line_total").alias("value"))
    )
    qs = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return per_order.groupBy("order_month").agg(qs.alias("_q")).select(
        "order_month",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def products_bought_together(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders.

    Products found in fewer than ``min_orders`` orders cannot be part of a
    qualifying pair, so they are pruned first (a counting pass); the
    remaining (order, product) pairs are deduplicated and joined on the order,
    keeping each unordered pair once, and the pair counts aggregate partially
    before the shuffle. The join key is the order, so a best-selling product
    does not concentrate work in one task.
    """
    items = (
        fact.where(F.col("order_id").isNotNull() & F.col("product_sk").isNotNull())
        .select("order_id", "product_sk")
        .distinct()
    )
    frequent = (
        items.groupBy("product_sk")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_orders)
        .select("product_sk")
    )
    kept = items.join(frequent, "product_sk", "left_semi")
    a = kept.select("order_id", F.col("product_sk").alias("product_a"))
    b = kept.select("order_id", F.col("product_sk").alias("product_b"))
    pairs = a.join(b, "order_id", "inner").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def return_rate_by_product(fact: DataFrame, bronze_returns: DataFrame) -> DataFrame:
    """Share of each product's lines that belong to returned orders."""
    returned = (
        bronze_returns.where(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    per_order = (
        fact.where(F.col("product_sk").isNotNull())
        .groupBy("order_id", "product_sk")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    flagged = per_order.join(returned, "order_id", "left")
    out = flagged.groupBy("product_sk").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("_returned").isNotNull(), F.col("lines")).otherwise(0))
        .cast("bigint")
        .alias("returned_lines"),
    )
    return out.withColumn("return_rate", F.col("returned_lines") / F.col("lines"))


def dangling_date_keys(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact lines whose date key has no calendar row (NULL keys included), per month.

    The fact is summed per (date key, order) first; the calendar's size is
    bounded by its fixed range.
    """
    per_order = fact.groupBy("order_date_sk", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    days = calendar.select(F.col("date_sk").alias("order_date_sk"))
    missing = per_order.join(F.broadcast(days), "order_date_sk", "left_anti")
    return missing.groupBy(_order_month().alias("order_month")).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


# ---------------------------------------------------------------- orders and payments


def order_status_by_month(silver_orders: DataFrame) -> DataFrame:
    """Orders per month of order date and normalised status."""
    return silver_orders.groupBy(
        month_key("order_date").alias("order_month"), "status"
    ).agg(F.count(F.lit(1)).alias("orders"))


def payment_method_mix(silver_payments: DataFrame) -> DataFrame:
    """Payments, amount and share of the total per cleaned payment method."""
    per_method = silver_payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    total = silver_payments.select(F.sum("amount")).scalar()
    return per_method.withColumn("share", F.col("amount").cast("double") / total.cast("double"))


def payment_totals_per_order(bronze_payments: DataFrame) -> DataFrame:
    """Exact total of valid (positive) payments per order, and how many."""
    valid = bronze_payments.where(F.col("amount") > 0).where(F.col("order_id").isNotNull())
    return valid.groupBy("order_id").agg(
        F.sum("amount").alias("total_paid"), F.count(F.lit(1)).alias("payments")
    )


def _billed(silver_items: DataFrame) -> DataFrame:
    return (
        silver_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("line_total").alias("billed"))
    )


def _paid(silver_payments: DataFrame) -> DataFrame:
    return (
        silver_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )


def order_payment_reconciliation(
    silver_orders: DataFrame, silver_items: DataFrame, silver_payments: DataFrame
) -> DataFrame:
    """Billed against paid per order, classified as paid, underpaid or overpaid.

    All three inputs are summed per order and joined on ``order_id``, so they
    share one hash partitioning and each is shuffled once.
    """
    orders = silver_orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    joined = orders.join(_billed(silver_items), "order_id", "left").join(
        _paid(silver_payments), "order_id", "left"
    )
    billed = F.coalesce(F.col("billed"), F.lit(0)).cast(REVENUE)
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(20,2)")
    out = joined.select("order_id", billed.alias("billed"), paid.alias("paid"))
    out = out.withColumn("difference", (F.col("paid") - F.col("billed")).cast("decimal(33,2)"))
    state = (
        F.when(F.col("paid") == F.col("billed"), "paid")
        .when(F.col("paid") < F.col("billed"), "underpaid")
        .otherwise("overpaid")
    )
    return out.withColumn("state", state)


def unpaid_orders(
    silver_orders: DataFrame, silver_items: DataFrame, silver_payments: DataFrame
) -> DataFrame:
    """Live (not cancelled) orders with no valid payment, with what they billed."""
    live = silver_orders.where(
        F.col("order_id").isNotNull() & (F.col("status") != F.lit("CANCELLED"))
    ).select("order_id", "customer_id", "order_date", "status")
    paid_orders = silver_payments.where(F.col("order_id").isNotNull()).select("order_id")
    unpaid = live.join(paid_orders, "order_id", "left_anti")
    out = unpaid.join(_billed(silver_items), "order_id", "left")
    return out.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce(F.col("billed"), F.lit(0)).cast(REVENUE).alias("billed"),
    )


def customer_cohort_retention(silver_orders: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort ordering again k months later.

    Orders are first reduced to distinct (customer, month) pairs, so a
    customer with thousands of orders contributes at most one row per month
    to the per-customer window.
    """
    months = (
        silver_orders.where(F.col("order_date").isNotNull())
        .select(
            "customer_id",
            (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_m"),
        )
        .distinct()
    )
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    with_cohort = months.withColumn("_c", first)
    cohort_month = (F.floor(F.col("_c") / 12) * 100 + F.col("_c") % 12 + 1).cast("int")
    return with_cohort.groupBy(
        cohort_month.alias("cohort_month"), (F.col("_m") - F.col("_c")).cast("int").alias("months_since")
    ).agg(F.countDistinct("customer_id").alias("customers"))


def refund_totals_by_reason(bronze_returns: DataFrame, bronze_refunds: DataFrame) -> DataFrame:
    """Returns, matched positive refunds and refunded money per normalised reason."""
    refunds = (
        bronze_refunds.where((F.col("amount") > 0) & F.col("return_id").isNotNull())
        .groupBy("return_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amt"))
    )
    returns = bronze_returns.select("return_id", lower_code("reason").alias("reason"))
    joined = returns.join(refunds, "return_id", "left")
    return joined.groupBy("reason").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast("decimal(20,2)").alias("refunded"),
    )


def shipment_lead_time(bronze_shipments: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Shipments, mean lead time in hours and early shipments per carrier."""
    shipped = bronze_shipments.where(F.col("shipped_at").isNotNull()).select(
        "order_id", upper_code("carrier").alias("carrier"), "shipped_at"
    )
    orders = silver_orders.where(F.col("order_id").isNotNull()).select("order_id", "order_date")
    joined = shipped.join(orders, "order_id", "inner").withColumn(
        "lead_hours", hours_between("shipped_at", "order_date")
    )
    return joined.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("lead_hours").alias("avg_lead_hours"),
        F.count(F.when(F.col("lead_hours") < 0, 1)).alias("early_shipments"),
    )


def carrier_delivery_sla(bronze_shipments: DataFrame, silver_orders: DataFrame, hours: float = 48.0) -> DataFrame:
    """Per cleaned carrier and order month: shipments and the share shipped
    within ``hours`` of midnight UTC of the order date.

    Shipments without a ship time or whose order has no date are left out.
    """
    shipped = bronze_shipments.where(F.col("shipped_at").isNotNull()).select(
        "order_id", upper_code("carrier").alias("carrier"), "shipped_at"
    )
    orders = silver_orders.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull()).select(
        "order_id", "order_date"
    )
    joined = shipped.join(orders, "order_id", "inner").withColumn(
        "_lead", hours_between("shipped_at", "order_date")
    )
    out = joined.groupBy("carrier", month_key("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(F.col("_lead") <= hours, 1)).alias("on_time"),
    )
    return out.withColumn("on_time_share", F.col("on_time") / F.col("shipments"))


def approx_distinct_customers_daily(silver_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers ordering per day.

    Uses a DataSketches HLL sketch per day: a mergeable partial aggregate whose
    size is bounded by ``2**lg_config_k`` whatever the number of orders. Small
    days stay in the sketch's exact coupon-list mode; large days have a
    relative standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% at
    the default), well inside a 5% bound.
    """
    return (
        silver_orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("order_date")
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
        .select(
            "order_date",
            F.hll_sketch_estimate("_sketch").cast("double").alias("approx_customers"),
        )
    )


def heavy_hitter_products(order_items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Counting per product is a partial aggregate whose state is one counter per
    product and task, so even a product with a tenth of all lines costs one
    row per task in the shuffle; the threshold compares with the total line
    count computed as a scalar subquery.
    """
    lines = order_items.where(F.col("product_id").isNotNull())
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * F.lit(share)).select(
        "product_id", F.col("_n").cast("double").alias("approx_lines")
    )


# ---------------------------------------------------------------- jobs


def daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_revenue(ShopModel(spark, source_dir).fact)


def revenue_by_category_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return revenue_by_category_month(m.fact, m.dim_product)


def revenue_by_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return revenue_by_city(m.fact, m.dim_customer)


def month_over_month_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return month_over_month_revenue(ShopModel(spark, source_dir).fact)


def weekend_vs_weekday_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return weekend_vs_weekday_sales(m.fact, m.dim_date())


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return top_products_by_revenue(m.fact, m.dim_product)


def customer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(ShopModel(spark, source_dir).fact)


def basket_size_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_distribution(ShopModel(spark, source_dir).fact)


def order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_value_quantiles(ShopModel(spark, source_dir).fact)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(ShopModel(spark, source_dir).fact)


def return_rate_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return return_rate_by_product(m.fact, m.sources.bronze("shop_returns"))


def dangling_date_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines outside a one-year (2026) calendar."""
    m = ShopModel(spark, source_dir)
    return dangling_date_keys(m.fact, build_dim_date(spark, "2026-01-01", "2026-12-31"))


def order_status_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_by_month(clean_orders(ShopSources(spark, source_dir).bronze("shop_orders")))


def payment_method_mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_method_mix(clean_payments(ShopSources(spark, source_dir).bronze("shop_payments")))


def payment_totals_per_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_totals_per_order(ShopSources(spark, source_dir).bronze("shop_payments"))


def order_payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return order_payment_reconciliation(m.orders, m.order_items, m.payments)


def unpaid_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShopModel(spark, source_dir)
    return unpaid_orders(m.orders, m.order_items, m.payments)


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(clean_orders(ShopSources(spark, source_dir).bronze("shop_orders")))


def refund_totals_by_reason_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return refund_totals_by_reason(src.bronze("shop_returns"), src.bronze("shop_refunds"))


def shipment_lead_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return shipment_lead_time(src.bronze("shop_shipments"), clean_orders(src.bronze("shop_orders")))


def carrier_delivery_sla_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return carrier_delivery_sla(src.bronze("shop_shipments"), clean_orders(src.bronze("shop_orders")))


def approx_distinct_customers_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_daily(clean_orders(ShopSources(spark, source_dir).bronze("shop_orders")))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_products(ShopSources(spark, source_dir).table("shop_order_items"))


# ---------------------------------------------------------------- expected SQL

_MONTH = "CAST(floor(order_date_sk / 100) AS INTEGER)"

DAILY_REVENUE_SQL = q.with_fact(
    """SELECT order_date_sk, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(qty) AS units, sum(line_total) AS revenue
FROM fact WHERE order_date_sk IS NOT NULL GROUP BY order_date_sk"""
)

REVENUE_BY_CATEGORY_MONTH_SQL = q.with_fact(
    f"""SELECT {_MONTH} AS order_month, d.category_name, count(*) AS lines, sum(qty) AS units,
       sum(line_total) AS revenue
FROM fact f LEFT JOIN dim_product d ON f.product_sk = d.product_sk GROUP BY ALL"""
)

REVENUE_BY_CITY_SQL = q.with_fact(
    """SELECT d.city, count(DISTINCT f.customer_sk) AS customers, count(DISTINCT f.order_id) AS orders,
       sum(f.line_total) AS revenue
FROM fact f LEFT JOIN dim_customer d ON f.customer_sk = d.customer_sk GROUP BY d.city"""
)

MONTH_OVER_MONTH_REVENUE_SQL = q.with_fact(
    f""", monthly AS (SELECT {_MONTH} AS order_month, sum(line_total) AS revenue
                 FROM fact WHERE order_date_sk IS NOT NULL GROUP BY 1)
SELECT m.order_month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM monthly m LEFT JOIN monthly p ON p.order_month =
  CASE WHEN m.order_month % 100 = 1 THEN (m.order_month // 100 - 1) * 100 + 12 ELSE m.order_month - 1 END"""
)

WEEKEND_VS_WEEKDAY_SALES_SQL = q.with_fact(
    f""", cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, dayofweek(d) IN (0, 6) AS is_weekend
   FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d
         FROM s_orders))
SELECT c.is_weekend, count(DISTINCT c.date_sk) AS days, count(*) AS lines, sum(f.line_total) AS revenue,
       CAST(sum(f.line_total) AS DOUBLE) / count(DISTINCT c.date_sk) AS revenue_per_day
FROM fact f JOIN cal c ON f.order_date_sk = c.date_sk GROUP BY c.is_weekend"""
)

TOP_PRODUCTS_BY_REVENUE_SQL = q.with_fact(
    """, per AS (SELECT product_sk, sum(line_total) AS revenue FROM fact
            WHERE product_sk IS NOT NULL GROUP BY product_sk),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_sk) AS INTEGER) AS rank, *
           FROM per)
SELECT r.rank, r.product_sk, d.product_id, d.product_name, r.revenue
FROM ranked r LEFT JOIN dim_product d ON r.product_sk = d.product_sk WHERE r.rank <= 10"""
)

CUSTOMER_LIFETIME_VALUE_SQL = q.with_fact(
    """SELECT customer_sk, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(line_total) AS revenue, min(order_date_sk) AS first_order_date_sk,
       max(order_date_sk) AS last_order_date_sk
FROM fact WHERE customer_sk IS NOT NULL GROUP BY customer_sk"""
)

BASKET_SIZE_DISTRIBUTION_SQL = q.with_fact(
    """SELECT basket_size, count(*) AS orders, sum(units) AS units FROM (
  SELECT order_id, count(*) AS basket_size, sum(qty) AS units FROM fact
  WHERE order_id IS NOT NULL GROUP BY order_id) GROUP BY basket_size"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = q.with_fact(
    """, items AS (SELECT DISTINCT order_id, product_sk FROM fact
              WHERE order_id IS NOT NULL AND product_sk IS NOT NULL)
SELECT a.product_sk AS product_a, b.product_sk AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_sk < b.product_sk
GROUP BY 1, 2 HAVING count(*) >= 5"""
)

RETURN_RATE_BY_PRODUCT_SQL = q.with_fact(
    f""", b_returns AS ({q.bronze_sql('shop_returns')}),
ret AS (SELECT DISTINCT order_id FROM b_returns WHERE order_id IS NOT NULL)
SELECT product_sk, count(*) AS lines, count(r.order_id) AS returned_lines,
       count(r.order_id) / count(*) AS return_rate
FROM fact f LEFT JOIN ret r ON f.order_id = r.order_id
WHERE product_sk IS NOT NULL GROUP BY product_sk"""
)

DANGLING_DATE_KEYS_SQL = q.with_fact(
    f""", cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk FROM
  (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d))
SELECT {_MONTH} AS order_month, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM fact WHERE order_date_sk IS NULL OR order_date_sk NOT IN (SELECT date_sk FROM cal)
GROUP BY 1"""
)

ORDER_STATUS_BY_MONTH_SQL = q.with_fact(
    """SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month, status,
       count(*) AS orders FROM s_orders GROUP BY 1, 2"""
)

PAYMENT_METHOD_MIX_SQL = q.with_fact(
    """SELECT payment_method, count(*) AS payments, sum(amount) AS amount,
       CAST(sum(amount) AS DOUBLE) / CAST((SELECT sum(amount) FROM s_payments) AS DOUBLE) AS share
FROM s_payments GROUP BY payment_method"""
)

PAYMENT_TOTALS_PER_ORDER_SQL = q.with_bronze(
    ["shop_payments"],
    """SELECT order_id, sum(amount) AS total_paid, count(*) AS payments FROM b_payments
WHERE amount > 0 AND order_id IS NOT NULL GROUP BY order_id""",
)

ORDER_PAYMENT_RECONCILIATION_SQL = q.with_fact(
    """, billed AS (SELECT order_id, sum(line_total) AS billed FROM s_order_items GROUP BY order_id),
paid_ AS (SELECT order_id, sum(amount) AS paid FROM s_payments GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM s_orders WHERE order_id IS NOT NULL)
SELECT o.order_id, coalesce(b.billed, 0) AS billed, coalesce(p.paid, 0) AS paid,
       coalesce(p.paid, 0) - coalesce(b.billed, 0) AS difference,
       CASE WHEN coalesce(p.paid, 0) = coalesce(b.billed, 0) THEN 'paid'
            WHEN coalesce(p.paid, 0) < coalesce(b.billed, 0) THEN 'underpaid' ELSE 'overpaid' END AS state
FROM o LEFT JOIN billed b ON o.order_id = b.order_id LEFT JOIN paid_ p ON o.order_id = p.order_id"""
)

UNPAID_ORDERS_SQL = q.with_fact(
    """, billed AS (SELECT order_id, sum(line_total) AS billed FROM s_order_items GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.status, coalesce(b.billed, 0) AS billed
FROM s_orders o LEFT JOIN billed b ON o.order_id = b.order_id
WHERE o.order_id IS NOT NULL AND o.status <> 'CANCELLED'
  AND NOT EXISTS (SELECT 1 FROM s_payments p WHERE p.order_id = o.order_id)"""
)

CUSTOMER_COHORT_RETENTION_SQL = q.with_fact(
    """, m AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS mi
          FROM s_orders WHERE order_date IS NOT NULL),
c AS (SELECT customer_id, mi, min(mi) OVER (PARTITION BY customer_id) AS ci FROM m)
SELECT CAST((ci // 12) * 100 + ci % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(mi - ci AS INTEGER) AS months_since, count(DISTINCT customer_id) AS customers
FROM c GROUP BY 1, 2"""
)

REFUND_TOTALS_BY_REASON_SQL = q.with_bronze(
    ["shop_returns", "shop_refunds"],
    """, r AS (SELECT return_id, count(*) AS n, sum(amount) AS amt FROM b_refunds
          WHERE amount > 0 AND return_id IS NOT NULL GROUP BY return_id)
SELECT lower(trim(t.reason, ' ')) AS reason, count(*) AS returns, coalesce(sum(r.n), 0) AS refunds,
       coalesce(sum(r.amt), 0) AS refunded
FROM b_returns t LEFT JOIN r ON t.return_id = r.return_id GROUP BY 1""",
)

SHIPMENT_LEAD_TIME_SQL = q.with_fact(
    f""", b_shipments AS ({q.bronze_sql('shop_shipments')}),
j AS (SELECT upper(trim(s.carrier, ' ')) AS carrier,
             (epoch_us(s.shipped_at) - epoch_us(CAST(o.order_date AS TIMESTAMP))) / 3600000000.0 AS lead_hours
      FROM b_shipments s JOIN s_orders o ON s.order_id = o.order_id WHERE s.shipped_at IS NOT NULL)
SELECT carrier, count(*) AS shipments, avg(lead_hours) AS avg_lead_hours,
       count(*) FILTER (WHERE lead_hours < 0) AS early_shipments FROM j GROUP BY carrier"""
)

CARRIER_DELIVERY_SLA_SQL = q.with_fact(
    f""", b_shipments AS ({q.bronze_sql('shop_shipments')}),
j AS (SELECT upper(trim(s.carrier, ' ')) AS carrier,
             CAST(year(o.order_date) * 100 + month(o.order_date) AS INTEGER) AS order_month,
             (epoch_us(s.shipped_at) - epoch_us(CAST(o.order_date AS TIMESTAMP))) / 3600000000.0 AS lead_hours
      FROM b_shipments s JOIN s_orders o ON s.order_id = o.order_id
      WHERE s.shipped_at IS NOT NULL AND o.order_date IS NOT NULL)
SELECT carrier, order_month, count(*) AS shipments, count(*) FILTER (WHERE lead_hours <= 48) AS on_time,
       (count(*) FILTER (WHERE lead_hours <= 48)) / count(*) AS on_time_share
FROM j GROUP BY 1, 2"""
)

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(count(*) AS DOUBLE) AS approx_lines FROM shop_order_items
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shop_order_items WHERE product_id IS NOT NULL)
"""
