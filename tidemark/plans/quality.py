"""Source health: column profiles, orphaned references and rejected rows.

These run beside the loads to show what the cleaning rules drop and how dirty
each source is, so a change in a source shows up between loads instead of as
silently missing rows in the reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.incremental import bronze_image
from tidemark.plans.sql_fragments import with_bronze
from tidemark.sources.schemas import SHOP_KEYS, SHOP_TABLE_DDL, SHOP_TABLES
from tidemark.sources.tables import ShopSources, new_run_dir

# Characters that count as padding around text: space, tab and no-break space.
PAD_CHARS = " \t\u00a0"
_PAD_CLASS = "[ \\t\\u00a0]"

# Foreign keys of the shop model: (child table, child column, parent table).
SHOP_RELATIONS = [
    ("shop_orders", "customer_id", "shop_customers"),
    ("shop_products", "category_id", "shop_categories"),
    ("shop_order_items", "order_id", "shop_orders"),
    ("shop_order_items", "product_id", "shop_products"),
    ("shop_payments", "order_id", "shop_orders"),
    ("shop_shipments", "order_id", "shop_orders"),
    ("shop_returns", "order_id", "shop_orders"),
    ("shop_refunds", "return_id", "shop_returns"),
    ("shop_inventory_log", "product_id", "shop_products"),
]

PROFILE_SCHEMA = (
    "table_name string, column_name string, rows bigint, nulls bigint, blanks bigint, "
    "padded bigint, distinct_values bigint, duplicate_rows bigint"
)


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with NULL, blank, padded and distinct counts.

    All statistics, the distinct-row count included, come from one
    aggregation over the table: Spark evaluates the several exact distinct
    counts in one pass by expanding each row once per distinct group.
    """
    stats = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        stats.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            blank = F.btrim(c, F.lit(PAD_CHARS)) == F.lit("")
            padded = ~blank & c.rlike(f"^{_PAD_CLASS}|{_PAD_CLASS}\\z")
            stats.append(F.count(F.when(blank, 1)).alias(f"b{i}"))
            stats.append(F.count(F.when(padded, 1)).alias(f"p{i}"))
        else:
            stats.append(F.lit(0).cast("bigint").alias(f"b{i}"))
            stats.append(F.lit(0).cast("bigint").alias(f"p{i}"))
        stats.append(F.countDistinct(c).alias(f"d{i}"))
    stats.append(F.countDistinct(F.struct(*[F.col(c) for c in df.columns])).alias("_distinct_rows"))
    wide = df.agg(*stats)
    per_column = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"b{i}").alias("blanks"),
                F.col(f"p{i}").alias("padded"),
                F.col(f"d{i}").alias("distinct_values"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return wide.select(
        F.lit(name).alias("table_name"),
        F.col("_rows").alias("rows"),
        (F.col("_rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        F.explode(per_column).alias("_c"),
    ).select(
        "table_name",
        "_c.column_name",
        "rows",
        "_c.nulls",
        "_c.blanks",
        "_c.padded",
        "_c.distinct_values",
        "duplicate_rows",
    )


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        one = profile_table(name, df)
        out = one if out is None else out.unionByName(one)
    return out


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """References from ``child.column`` into ``parent.parent_key``.

    The child is first counted per referenced value, so a value referenced by
    a large share of rows (a guest customer, a best-selling product) becomes a
    single row before it meets the parent keys.
    """
    per_value = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_v")).distinct()
    matched = per_value.join(keys.withColumn("_hit", F.lit(True)), "_v", "left")
    is_ref = F.col("_v").isNotNull()
    orphan = is_ref & F.col("_hit").isNull()
    return matched.agg(
        F.coalesce(F.sum(F.when(is_ref, F.col("_n"))), F.lit(0)).cast("bigint").alias("refs"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.sum(F.when(~is_ref, F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.count(F.when(orphan, 1)).alias("orphan_values"),
    )


def orphan_keys_report(tables: dict[str, DataFrame], relations=SHOP_RELATIONS, keys=SHOP_KEYS) -> DataFrame:
    out = None
    for child, column, parent in relations:
        one = orphan_keys(tables[child], column, tables[parent], keys[parent]).select(
            F.lit(f"{child}.{column}").alias("child"), F.lit(parent).alias("parent"),
            "refs", "orphans", "null_refs", "orphan_values",
        )
        out = one if out is None else out.unionByName(one)
    return out


def quarantine_rejected_rows(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows the silver rules drop, each with the rule it breaks.

    The complement of ``clean_orders``, ``clean_order_items`` and
    ``clean_payments``: kept rows plus quarantined rows give back the input.
    """
    def bad(c):
        return F.col(c).isNull() | (F.col(c) <= 0)

    rejected_orders = orders.where(F.col("customer_id").isNull()).select(
        F.lit("shop_orders").alias("source_table"), F.col("order_id").alias("row_id"),
        F.lit("null_customer").alias("rule"),
    )
    rejected_items = order_items.where(bad("qty") | bad("price")).select(
        F.lit("shop_order_items").alias("source_table"), F.col("order_item_id").alias("row_id"),
        F.when(bad("qty"), F.lit("bad_qty")).otherwise(F.lit("bad_price")).alias("rule"),
    )
    rejected_payments = payments.where(bad("amount")).select(
        F.lit("shop_payments").alias("source_table"), F.col("payment_id").alias("row_id"),
        F.lit("bad_amount").alias("rule"),
    )
    return rejected_orders.unionByName(rejected_items).unionByName(rejected_payments)


# ---------------------------------------------------------------- jobs


#: What can become of a source line on its way to the order-line fact, first reason first.
LINE_OUTCOMES = ["never_loaded", "replaced", "bad_qty", "bad_price", "no_order", "null_customer", "in_fact"]


def account_for_order_lines(order_items: DataFrame, bronze_orders: DataFrame) -> DataFrame:
    """Why the order-line fact holds less than the source: lines and amount per outcome.

    ``order_items`` is the source table with all its versions. Every row has the
    first outcome of ``LINE_OUTCOMES`` that fits, so lines and amounts add up to
    those of the source. The amount is quantity times price, 0 where either is
    NULL. All seven outcomes are returned, with 0 where no line has them.

    Replaced versions are what the loaded lines have beyond their newest ones, so
    only totals are compared and no version is looked up.
    """
    value = F.coalesce(F.col("qty").cast("decimal(10,0)") * F.col("price"), F.lit(0))
    totals = [F.count(F.lit(1)).alias("lines"), F.sum(value.cast("decimal(21,2)")).alias("amount")]
    loaded = F.when(F.col("updated_at").isNull(), "never_loaded").otherwise("replaced")
    source = order_items.groupBy(loaded.alias("outcome")).agg(*totals)

    orders = bronze_orders.where(F.col("order_id").isNotNull()).select("order_id", F.col("customer_id").isNotNull().alias("_named"))
    fate = (
        F.when(~F.coalesce(F.col("qty") > 0, F.lit(False)), "bad_qty")
        .when(~F.coalesce(F.col("price") > 0, F.lit(False)), "bad_price")
        .when(F.col("_named").isNull(), "no_order")
        .when(~F.col("_named"), "null_customer")
        .otherwise("in_fact")
    )
    newest = bronze_image(order_items, SHOP_KEYS["shop_order_items"], "updated_at").join(orders, "order_id", "left")
    current = newest.groupBy(fate.alias("outcome")).agg(*totals)
    superseded = current.select(F.lit("replaced").alias("outcome"), (-F.col("lines")).alias("lines"), (-F.col("amount")).alias("amount"))

    every = order_items.sparkSession.createDataFrame([(o,) for o in LINE_OUTCOMES], "outcome string")
    found = source.unionByName(current).unionByName(superseded)
    return every.join(found, "outcome", "left").groupBy("outcome").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(32,2)").alias("amount"),
    )


def data_quality_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return data_quality_profile({t: src.table(t) for t in SHOP_TABLES})


def orphan_keys_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = ShopSources(spark, source_dir)
    return orphan_keys_report({t: src.table(t) for t in SHOP_TABLES})


def quarantine_rejected_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected rows as a quarantine table next to silver and read it back."""
    src = ShopSources(spark, source_dir)
    rejected = quarantine_rejected_rows(
        src.table("shop_orders"), src.table("shop_order_items"), src.table("shop_payments")
    )
    path = f"{new_run_dir(spark, 'quarantine')}/silver/quarantine"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def account_for_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every order line of ``source_dir``."""
    src = ShopSources(spark, source_dir)
    return account_for_order_lines(src.table("shop_order_items"), src.bronze("shop_orders"))


# ---------------------------------------------------------------- expected SQL


def _profile_sql(table: str) -> str:
    parts = []
    for col_def in SHOP_TABLE_DDL[table].split(", "):
        col, typ = col_def.split(" ", 1)
        if typ == "STRING":
            blank = f"count(*) FILTER (WHERE trim({col}, ' \t' || chr(160)) = '')"
            padded = (f"count(*) FILTER (WHERE trim({col}, ' \t' || chr(160)) <> '' AND "
                      f"regexp_matches({col}, '^[ \t' || chr(160) || ']|[ \t' || chr(160) || ']$'))")
        else:
            blank = padded = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS nulls, {blank} AS blanks, {padded} AS padded, "
            f"count(DISTINCT {col}) AS distinct_values, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in SHOP_TABLES)

ORPHAN_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{col}' AS child, '{p}' AS parent, count({col}) AS refs,
       count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {SHOP_KEYS[p]} FROM {p}
                        WHERE {SHOP_KEYS[p]} IS NOT NULL)) AS orphans,
       count(*) FILTER (WHERE {col} IS NULL) AS null_refs,
       count(DISTINCT {col}) FILTER (WHERE {col} NOT IN (SELECT {SHOP_KEYS[p]} FROM {p}
                        WHERE {SHOP_KEYS[p]} IS NOT NULL)) AS orphan_values
FROM {c}"""
    for c, col, p in SHOP_RELATIONS
)

QUARANTINE_REJECTED_ROWS_SQL = """
SELECT 'shop_orders' AS source_table, order_id AS row_id, 'null_customer' AS rule
FROM shop_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'shop_order_items', order_item_id,
       CASE WHEN qty IS NULL OR qty <= 0 THEN 'bad_qty' ELSE 'bad_price' END
FROM shop_order_items WHERE qty IS NULL OR qty <= 0 OR price IS NULL OR price <= 0
UNION ALL
SELECT 'shop_payments', payment_id, 'bad_amount' FROM shop_payments WHERE amount IS NULL OR amount <= 0
"""

ACCOUNT_FOR_ORDER_LINES_SQL = with_bronze(
    ["shop_orders", "shop_order_items"],
    """SELECT o.outcome, count(l.outcome) AS lines, CAST(coalesce(sum(l.amount), 0) AS DECIMAL(32,2)) AS amount
FROM (VALUES ('never_loaded'), ('replaced'), ('bad_qty'), ('bad_price'), ('no_order'), ('null_customer'), ('in_fact')) o(outcome)
LEFT JOIN (
  SELECT 'never_loaded' AS outcome, coalesce(qty * price, 0) AS amount FROM shop_order_items WHERE updated_at IS NULL
  UNION ALL
  SELECT 'replaced', coalesce(qty * price, 0)
  FROM (SELECT * FROM shop_order_items WHERE updated_at IS NOT NULL EXCEPT ALL SELECT * FROM b_order_items)
  UNION ALL
  SELECT CASE WHEN qty IS NULL OR qty <= 0 THEN 'bad_qty' WHEN price IS NULL OR price <= 0 THEN 'bad_price'
              WHEN b.order_id IS NULL THEN 'no_order' WHEN b.customer_id IS NULL THEN 'null_customer'
              ELSE 'in_fact' END, coalesce(qty * price, 0)
  FROM b_order_items i LEFT JOIN b_orders b ON i.order_id = b.order_id
) l ON o.outcome = l.outcome GROUP BY 1""",
)
