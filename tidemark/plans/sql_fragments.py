"""Expected SQL building blocks, in DuckDB's dialect, for checking the Spark jobs.

Each job module states what its query returns as a SQL constant built from
these pieces: the bronze image of a source, the five silver tables, the two
dimensions and the order-line fact. They mirror the definitions in plain SQL,
with window functions where the Spark code uses partial aggregates.
"""

from __future__ import annotations

from tidemark.sources.schemas import SHOP_KEYS, SHOP_TABLE_DDL


def columns_of(table: str) -> list[str]:
    return [part.strip().split()[0] for part in SHOP_TABLE_DDL[table].split(", ")]


def latest_sql(source: str, keys: list[str], order_col: str, rest: list[str], where: str = "TRUE") -> str:
    """Newest row per key (NULL keys one group), ties to the greatest ``rest``."""
    order = ", ".join([f"{order_col} DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    part = ", ".join(keys)
    return (
        f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {part} ORDER BY {order}) AS _rn FROM {source} WHERE {where}) WHERE _rn = 1"
    )


def bronze_sql(table: str, where: str = "TRUE") -> str:
    """The bronze image of a shop table as a query: a full load's result."""
    key = SHOP_KEYS[table]
    rest = [c for c in columns_of(table) if c not in (key, "updated_at")]
    cond = f"updated_at IS NOT NULL AND ({where})"
    return (
        latest_sql(table, [key], "updated_at", rest, f"{key} IS NOT NULL AND {cond}")
        + f" UNION ALL SELECT * FROM {table} WHERE {key} IS NULL AND {cond}"
    )


def initcap_sql(expr: str) -> str:
    """Spark's initcap: capitalise each space-separated word, lowercase the rest."""
    return (
        f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
        f"lambda w: concat(upper(w[1]), w[2:])), ' ')"
    )


def trim_sql(expr: str) -> str:
    """Strip ASCII spaces only, as Spark's trim does."""
    return f"trim({expr}, ' ')"


def clean_customers_sql(source: str) -> str:
    latest = latest_sql(source, ["customer_id"], "updated_at", ["name", "city"])
    return (
        f"SELECT customer_id, {initcap_sql(trim_sql('name'))} AS name, "
        f"{initcap_sql(trim_sql('city'))} AS city, updated_at, city IS NULL AS is_city_missing "
        f"FROM ({latest})"
    )


def clean_products_sql(products: str, categories: str) -> str:
    return (
        f"SELECT p.category_id, p.product_id, {trim_sql('p.product_name')} AS product_name, "
        f"p.updated_at, coalesce({trim_sql('c.category_name')}, 'Uncategorized') AS category_name "
        f"FROM {products} p LEFT JOIN {categories} c ON p.category_id = c.category_id"
    )


def clean_orders_sql(source: str) -> str:
    st = f"upper({trim_sql('status')})"
    return (
        f"SELECT order_id, customer_id, order_date, "
        f"CASE WHEN {st} IN ('PLACED','SHIPPED','DELIVERED','CANCELLED','RETURNED') "
        f"THEN {st} ELSE 'UNKNOWN' END AS status, updated_at "
        f"FROM {source} WHERE customer_id IS NOT NULL"
    )


def clean_order_items_sql(source: str) -> str:
    return (
        f"SELECT order_item_id, order_id, product_id, qty, price, updated_at, "
        f"CAST(round(CAST(qty AS DECIMAL(18,0)) * price, 2) AS DECIMAL(22,2)) AS line_total "
        f"FROM {source} WHERE qty > 0 AND price > 0"
    )


def clean_payments_sql(source: str) -> str:
    return (
        f"SELECT payment_id, order_id, amount, upper({trim_sql('payment_method')}) AS payment_method, "
        f"updated_at FROM {source} WHERE amount > 0"
    )


def dim_customer_sql(silver: str) -> str:
    return (
        f"SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_sk, customer_id, name, city, "
        f"is_city_missing FROM {silver}"
    )


def dim_product_sql(silver: str) -> str:
    return (
        f"SELECT sha256(CAST(product_id AS VARCHAR)) AS product_sk, product_id, product_name, "
        f"category_id, category_name FROM {silver}"
    )


def date_key_sql(expr: str) -> str:
    return f"CAST(strftime({expr}, '%Y%m%d') AS INTEGER)"


# The silver layer and the gold dimensions and fact over the bronze images of
# the six shop tables, as common table expressions named s_*, dim_* and fact.
SILVER_AND_FACT_CTES = f"""
b_customers AS ({bronze_sql('shop_customers')}),
b_products AS ({bronze_sql('shop_products')}),
b_categories AS ({bronze_sql('shop_categories')}),
b_orders AS ({bronze_sql('shop_orders')}),
b_order_items AS ({bronze_sql('shop_order_items')}),
b_payments AS ({bronze_sql('shop_payments')}),
s_customers AS ({clean_customers_sql('b_customers')}),
s_products AS ({clean_products_sql('b_products', 'b_categories')}),
s_orders AS ({clean_orders_sql('b_orders')}),
s_order_items AS ({clean_order_items_sql('b_order_items')}),
s_payments AS ({clean_payments_sql('b_payments')}),
dim_customer AS ({dim_customer_sql('s_customers')}),
dim_product AS ({dim_product_sql('s_products')}),
paid AS (SELECT order_id, sum(amount) AS total_paid FROM s_payments GROUP BY order_id),
fact AS (
  SELECT i.order_id, i.order_item_id, dc.customer_sk, dp.product_sk,
         {date_key_sql('o.order_date')} AS order_date_sk, o.status, i.qty, i.price, i.line_total,
         CAST(coalesce(p.total_paid, 0) AS DOUBLE) AS total_paid
  FROM s_order_items i
  JOIN s_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customer dc ON o.customer_id = dc.customer_id
  LEFT JOIN paid p ON o.order_id = p.order_id
  LEFT JOIN dim_product dp ON i.product_id = dp.product_id
)
"""


def with_fact(select: str) -> str:
    """A query over the silver tables, dimensions and fact of the bronze images."""
    return f"WITH {SILVER_AND_FACT_CTES} {select}"


def with_bronze(tables: list[str], select: str) -> str:
    """A query over the bronze images of the given shop tables, named b_<name>."""
    ctes = ", ".join(f"b_{t.removeprefix('shop_')} AS ({bronze_sql(t)})" for t in tables)
    return f"WITH {ctes} {select}"
