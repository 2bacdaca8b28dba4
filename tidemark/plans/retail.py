"""The shop's silver and gold layers: cleaning rules, dimensions and the fact.

Every function maps DataFrames to a DataFrame and does no I/O. The ``*_job``
functions at the end run them over the source tables in one folder; those
whose inputs are the bronze images compute the images directly
(``ShopSources.bronze``), which equals what a full load writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (
    date_key,
    date_parts,
    fill_default,
    line_total,
    restrict_domain,
    surrogate_key,
    title_text,
    trim_text,
    upper_code,
    weekday_attributes,
)
from tidemark.operators.cleaning import (
    flag_missing,
    latest_per_key,
    require_not_null,
    require_positive,
)
from tidemark.operators.modeling import (
    date_spine,
    date_spine_between,
    join_child_total,
    join_header_lines,
    lookup_attribute,
    lookup_surrogate_key,
)
from tidemark.plans import sql_fragments as q
from tidemark.sources.tables import ShopSources

# Order statuses kept as they are; every other value becomes UNKNOWN.
VALID_STATUSES = ["PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED"]
UNKNOWN_STATUS = "UNKNOWN"
UNCATEGORIZED = "Uncategorized"

DIM_DATE_COLUMNS = ["date_sk", "full_date", "year", "month", "day", "day_of_week", "is_weekend"]
FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_sk",
    "product_sk",
    "order_date_sk",
    "status",
    "qty",
    "price",
    "line_total",
    "total_paid",
]


# ---------------------------------------------------------------- silver


def clean_customers(bronze_customers: DataFrame) -> DataFrame:
    """Newest row per customer, title-cased name and city, missing-city flag.

    NULL ids form one group; NULL times lose; ties go to the greatest name,
    then city. A blank city becomes '' and is not flagged.
    """
    latest = latest_per_key(bronze_customers, "customer_id", "updated_at", ["name", "city"])
    cleaned = latest.select(
        "customer_id",
        title_text("name").alias("name"),
        title_text("city").alias("city"),
        "updated_at",
    )
    return flag_missing(cleaned, "city", "is_city_missing")


def clean_products(bronze_products: DataFrame, bronze_categories: DataFrame) -> DataFrame:
    """Trim product names and attach the trimmed category name.

    A product with no matching category, or whose category has a NULL name,
    gets 'Uncategorized'. A category with two rows yields two product rows.
    """
    categories = bronze_categories.select(
        "category_id", trim_text("category_name").alias("category_name")
    )
    products = bronze_products.withColumn("product_name", trim_text("product_name"))
    joined = lookup_attribute(products, categories, "category_id", "category_name", UNCATEGORIZED)
    return joined.select("category_id", "product_id", "product_name", "updated_at", "category_name")


def clean_orders(bronze_orders: DataFrame) -> DataFrame:
    """Drop orders without a customer and normalise status to six values."""
    kept = require_not_null(bronze_orders, "customer_id")
    return kept.withColumn(
        "status", restrict_domain(upper_code("status"), VALID_STATUSES, UNKNOWN_STATUS)
    )


def clean_order_items(bronze_order_items: DataFrame) -> DataFrame:
    """Keep lines with positive quantity and price and add the line total."""
    kept = require_positive(bronze_order_items, ["qty", "price"])
    return kept.withColumn("line_total", line_total("qty", "price"))


def clean_payments(bronze_payments: DataFrame) -> DataFrame:
    """Keep positive amounts and normalise the payment method's case and spacing."""
    kept = require_positive(bronze_payments, "amount")
    return kept.withColumn("payment_method", upper_code("payment_method"))


# ---------------------------------------------------------------- gold


def build_dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Type 1 customer dimension keyed by the hash of ``customer_id``."""
    return silver_customers.select(
        surrogate_key("customer_id").alias("customer_sk"),
        "customer_id",
        "name",
        "city",
        "is_city_missing",
    )


def build_dim_product(silver_products: DataFrame) -> DataFrame:
    """Type 1 product dimension with the category folded in."""
    return silver_products.select(
        surrogate_key("product_id").alias("product_sk"),
        "product_id",
        "product_name",
        "category_id",
        "category_name",
    )


def _calendar(days: DataFrame) -> DataFrame:
    parts = date_parts("full_date")
    wk = weekday_attributes("full_date")
    return days.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        wk["day_of_week"].alias("day_of_week"),
        wk["is_weekend"].alias("is_weekend"),
    )


def build_dim_date(
    spark: SparkSession,
    start=None,
    end=None,
    orders: DataFrame | None = None,
    date_col: str = "order_date",
) -> DataFrame:
    """Calendar dimension, one row per day.

    With ``start`` and ``end`` the range is fixed (start after end is an
    error). Otherwise it spans the smallest to the largest non-NULL
    ``date_col`` of ``orders``, computed as a lazy aggregate.
    """
    if start is not None and end is not None:
        return _calendar(date_spine(spark, start, end))
    if orders is None:
        raise ValueError("build_dim_date needs start and end dates, or orders to span")
    bounds = orders.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return _calendar(date_spine_between(bounds, F.col("_lo"), F.col("_hi")))


def build_fact_orders(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    silver_payments: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """The order-line fact.

    Each silver line joined to its silver order (other lines vanish), with
    the customer and product surrogate keys looked up from the dimensions
    (NULL when absent), the order date as ``yyyyMMdd`` and the order's payment
    total as double (0.0 when unpaid) repeated on each of its lines.

    Plan shape: payments are summed per order first so lines never fan out;
    order-level lookups (customer key, payment total) happen at order grain,
    and the product key is attached to the lines before the line-to-order
    join, so the lines are shuffled once, by ``order_id``, when the product
    dimension is small enough to broadcast at run time. The product keys are
    grouped by product, so the optimizer sees that their join adds no rows and
    leaves it out of reports that don't use the key. A surrogate key is the hash of
    its natural key, so the lookups bring the dimensions' short natural keys, and
    only the finished lines get the long hashes, which would fill the shuffles.
    """
    orders = silver_orders.select("order_id", "customer_id", "order_date", "status")
    known = dim_customer.where(F.col("customer_id").isNotNull()).withColumn("_customer", F.col("customer_id"))
    orders = lookup_surrogate_key(orders, known, "customer_id", "_customer")
    orders = join_child_total(orders, silver_payments, "order_id", "amount", "total_paid")
    orders = orders.select(
        "order_id",
        "_customer",
        date_key("order_date").alias("order_date_sk"),
        "status",
        fill_default(F.col("total_paid").cast("double"), 0.0).alias("total_paid"),
    )
    lines = silver_order_items.select(
        "order_item_id", "order_id", "product_id", "qty", "price", "line_total"
    )
    keys = dim_product.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.max("product_id").alias("_product"))
    lines = lookup_surrogate_key(lines, keys, "product_id", "_product").drop("product_id")
    fact = join_header_lines(lines, orders, "order_id")
    return fact.withColumns({"customer_sk": surrogate_key("_customer"), "product_sk": surrogate_key("_product")}).select(*FACT_COLUMNS)


@dataclass
class ShopFrames:
    """The six shop tables the star schema is built from, by role."""

    customers: DataFrame
    products: DataFrame
    categories: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame

    @classmethod
    def bronze_of(cls, sources: ShopSources) -> ShopFrames:
        """The bronze images of the six source tables."""
        b = sources.bronze
        return cls(b("shop_customers"), b("shop_products"), b("shop_categories"),
                   b("shop_orders"), b("shop_order_items"), b("shop_payments"))


class ShopModel:
    """Silver tables, dimensions and the fact over six bronze frames.

    Each attribute is a lazy DataFrame; nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, bronze: ShopFrames | None = None):
        self.spark = spark
        self.sources = ShopSources(spark, source_dir) if source_dir is not None else None
        if bronze is None:
            bronze = ShopFrames.bronze_of(self.sources)
        self.customers = clean_customers(bronze.customers)
        self.products = clean_products(bronze.products, bronze.categories)
        self.orders = clean_orders(bronze.orders)
        self.order_items = clean_order_items(bronze.order_items)
        self.payments = clean_payments(bronze.payments)
        self.dim_customer = build_dim_customer(self.customers)
        self.dim_product = build_dim_product(self.products)
        self.fact = build_fact_orders(
            self.orders, self.order_items, self.payments, self.dim_customer, self.dim_product
        )

    def dim_date(self, start=None, end=None) -> DataFrame:
        return build_dim_date(self.spark, start, end, orders=self.orders)


def model_from_bronze(spark: SparkSession, bronze: ShopFrames) -> ShopModel:
    return ShopModel(spark, bronze=bronze)


# ---------------------------------------------------------------- jobs


def clean_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """clean_customers over the raw customer history standing in for bronze."""
    return clean_customers(ShopSources(spark, source_dir).table("shop_customers"))


def clean_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return clean_products(src.table("shop_products"), src.table("shop_categories"))


def clean_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_orders(ShopSources(spark, source_dir).table("shop_orders"))


def clean_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_order_items(ShopSources(spark, source_dir).table("shop_order_items"))


def clean_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_payments(ShopSources(spark, source_dir).table("shop_payments"))


def build_dim_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dim_customer(clean_customers_job(spark, source_dir))


def build_dim_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dim_product(clean_products_job(spark, source_dir))


def build_dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar over the span of order dates in the raw orders table."""
    orders = ShopSources(spark, source_dir).table("shop_orders")
    return build_dim_date(spark, orders=orders)


def latest_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest whole row per customer id of the raw change history (NULL ids one group)."""
    return latest_per_key(ShopSources(spark, source_dir).table("shop_customers"), "customer_id", "updated_at")


def build_fact_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShopModel(spark, source_dir).fact


# ---------------------------------------------------------------- expected SQL

CLEAN_CUSTOMERS_SQL = q.clean_customers_sql("shop_customers")
CLEAN_PRODUCTS_SQL = q.clean_products_sql("shop_products", "shop_categories")
CLEAN_ORDERS_SQL = q.clean_orders_sql("shop_orders")
CLEAN_ORDER_ITEMS_SQL = q.clean_order_items_sql("shop_order_items")
CLEAN_PAYMENTS_SQL = q.clean_payments_sql("shop_payments")
DIM_CUSTOMER_SQL = q.dim_customer_sql(f"({CLEAN_CUSTOMERS_SQL})")
DIM_PRODUCT_SQL = q.dim_product_sql(f"({CLEAN_PRODUCTS_SQL})")
DIM_DATE_SQL = f"""
SELECT {q.date_key_sql('d')} AS date_sk, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d
      FROM shop_orders)
"""
FACT_ORDERS_SQL = q.with_fact("SELECT * FROM fact")
LATEST_PER_KEY_SQL = q.latest_sql("shop_customers", ["customer_id"], "updated_at", ["name", "city"])
