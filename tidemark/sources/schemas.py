"""Declared schemas of the shop's operational tables and of the load control table.

These are the column lists and types the loaders expect from each source. The
key is the first column of every shop table; the watermark is ``updated_at``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared source schemas (Spark DDL), in column order, and each table's key.
SHOP_TABLE_DDL = {
    "shop_customers": "customer_id BIGINT, name STRING, city STRING, updated_at TIMESTAMP",
    "shop_products": "product_id BIGINT, product_name STRING, category_id BIGINT, updated_at TIMESTAMP",
    "shop_categories": "category_id BIGINT, category_name STRING, updated_at TIMESTAMP",
    "shop_orders": "order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING, updated_at TIMESTAMP",
    "shop_order_items": "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, qty INT, price DECIMAL(10,2), updated_at TIMESTAMP",
    "shop_payments": "payment_id BIGINT, order_id BIGINT, amount DECIMAL(10,2), payment_method STRING, updated_at TIMESTAMP",
    "shop_shipments": "shipment_id BIGINT, order_id BIGINT, carrier STRING, shipped_at TIMESTAMP, updated_at TIMESTAMP",
    "shop_returns": "return_id BIGINT, order_id BIGINT, reason STRING, updated_at TIMESTAMP",
    "shop_refunds": "refund_id BIGINT, return_id BIGINT, amount DECIMAL(10,2), updated_at TIMESTAMP",
    "shop_inventory_log": "log_id BIGINT, product_id BIGINT, change_qty INT, updated_at TIMESTAMP",
}

SHOP_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_categories": "category_id",
    "shop_orders": "order_id",
    "shop_order_items": "order_item_id",
    "shop_payments": "payment_id",
    "shop_shipments": "shipment_id",
    "shop_returns": "return_id",
    "shop_refunds": "refund_id",
    "shop_inventory_log": "log_id",
}

SHOP_TABLES = list(SHOP_TABLE_DDL)

CONTROL_DDL = (
    "source_table STRING, target_table STRING, tier INT, watermark_col STRING, "
    "primary_key STRING, last_loaded_ts TIMESTAMP, is_active BOOLEAN"
)


def ddl_schema(ddl: str) -> T.StructType:
    """A ``StructType`` from a DDL column list (needs an active session)."""
    return T.StructType.fromDDL(ddl)


def shop_schema(table: str) -> T.StructType:
    """The declared schema of a shop table."""
    return ddl_schema(SHOP_TABLE_DDL[table])


def control_schema() -> T.StructType:
    return ddl_schema(CONTROL_DDL)
