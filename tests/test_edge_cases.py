"""Hand-built edge cases of the cleaning rules and the fact, and the whole
pipeline on a small bicycle shop."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tidemark.plans import retail
from tidemark.plans import warehouse as w
from tidemark.sources.schemas import SHOP_TABLE_DDL, SHOP_TABLES
from tidemark.sources.tables import ShopSources


def _ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, T.StructType.fromDDL(SHOP_TABLE_DDL[table]))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_products_categories(spark):
    products = frame(spark, "shop_products", [
        (1, "  Mouse ", 10, _ts(1)), (2, "Pad", 99, _ts(1)), (3, "Cable", None, _ts(1)),
        (4, "Lamp", 11, _ts(1)), (5, "Desk", 12, _ts(1)),
    ])
    categories = frame(spark, "shop_categories", [
        (10, " Electronics ", _ts(1)), (11, None, _ts(1)), (12, "   ", _ts(1)),
    ])
    got = {r["product_id"]: (r["product_name"], r["category_name"])
           for r in retail.clean_products(products, categories).collect()}
    assert got == {
        1: ("Mouse", "Electronics"),
        2: ("Pad", "Uncategorized"),
        3: ("Cable", "Uncategorized"),
        4: ("Lamp", "Uncategorized"),
        5: ("Desk", ""),
    }


def test_order_status_and_missing_customer(spark):
    orders = frame(spark, "shop_orders", [
        (1, 7, dt.date(2026, 1, 1), " placed ", _ts(1)),
        (2, 7, dt.date(2026, 1, 1), "x", _ts(1)),
        (3, 7, dt.date(2026, 1, 1), None, _ts(1)),
        (4, None, dt.date(2026, 1, 1), "SHIPPED", _ts(1)),
        (5, -1, dt.date(2026, 1, 1), "canceled", _ts(1)),
    ])
    got = {r["order_id"]: r["status"] for r in retail.clean_orders(orders).collect()}
    assert got == {1: "PLACED", 2: "UNKNOWN", 3: "UNKNOWN", 5: "UNKNOWN"}


@pytest.mark.parametrize("qty,price", [(0, "1.00"), (-1, "1.00"), (None, "1.00"), (1, "0.00"), (1, "-2.00"), (1, None)])
def test_bad_lines_are_dropped(spark, qty, price):
    items = frame(spark, "shop_order_items", [(1, 1, 1, qty, Decimal(price) if price else None, _ts(1))])
    assert retail.clean_order_items(items).count() == 0


def test_fact_totals_and_missing_keys(spark):
    customers = frame(spark, "shop_customers", [(1, "a", "x", _ts(1))])
    products = frame(spark, "shop_products", [(101, "p", 1, _ts(1))])
    categories = frame(spark, "shop_categories", [(1, "c", _ts(1))])
    orders = frame(spark, "shop_orders", [
        (5001, 1, dt.date(2026, 1, 2), "PLACED", _ts(1)),
        (5002, 42, dt.date(2026, 1, 3), "PLACED", _ts(1)),
    ])
    items = frame(spark, "shop_order_items", [
        (1, 5001, 101, 1, Decimal("10.00"), _ts(1)),
        (2, 5001, 101, 2, Decimal("5.50"), _ts(1)),
        (3, 5002, 777, 1, Decimal("1.00"), _ts(1)),
        (4, 9999, 101, 1, Decimal("1.00"), _ts(1)),
    ])
    payments = frame(spark, "shop_payments", [
        (1, 5001, Decimal("15.00"), "upi", _ts(1)), (2, 5001, Decimal("6.00"), "card", _ts(1)),
    ])
    model = retail.ShopModel(spark, bronze=retail.ShopFrames(customers, products, categories, orders, items,
                                                             payments))
    got = {r["order_item_id"]: r for r in model.fact.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["total_paid"] == got[2]["total_paid"] == 21.0
    assert got[3]["total_paid"] == 0.0
    assert got[1]["customer_sk"] == sha("1") and got[1]["product_sk"] == sha("101")
    assert got[3]["customer_sk"] is None and got[3]["product_sk"] is None
    assert got[2]["line_total"] == Decimal("11.00") and got[1]["order_date_sk"] == 20260102


def _write(spark, folder, table, rows):
    frame(spark, table, rows).coalesce(1).write.parquet(f"{folder}/{table}.parquet")


def test_small_shop_end_to_end(spark, tmp_path):
    """A made-up bicycle shop: the first run loads every row, a second none, a
    third only what changed, and gold follows."""
    from tidemark.sources.schemas import SHOP_KEYS

    land = str(tmp_path / "land")
    rows = {
        "shop_customers": [(31, "lise moen", "Bergen", _ts(2)), (32, "tor vik", None, _ts(3)), (33, "no orders", "Voss", _ts(3))],
        "shop_products": [(71, " Bell", 5, _ts(1)), (72, "Tyre 28", 6, _ts(1)), (73, "Pump", 9, _ts(1))],
        "shop_categories": [(5, "Small parts", _ts(1)), (6, "Wheels", _ts(1))],
        "shop_orders": [(801, 31, dt.date(2026, 2, 27), "shipped", _ts(4)), (802, 32, dt.date(2026, 2, 28), "placed", _ts(4)),
                        (803, None, dt.date(2026, 2, 28), "placed", _ts(4))],
        "shop_order_items": [(1, 801, 71, 3, Decimal("4.50"), _ts(4)), (2, 801, 72, 2, Decimal("31.00"), _ts(4)),
                             (3, 802, 73, 1, Decimal("18.25"), _ts(4)), (4, 803, 71, 1, Decimal("4.50"), _ts(4))],
        "shop_payments": [(1, 801, Decimal("50.00"), "card", _ts(5)), (2, 801, Decimal("25.50"), "card", _ts(5))],
    }
    for table in SHOP_TABLES:
        _write(spark, land, table, rows.get(table, []))
    specs = [w.SourceSpec(t, "bronze." + t.removeprefix("shop_"), 1 if t in rows else 2, SHOP_KEYS[t]) for t in SHOP_TABLES]
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    w.register_sources(warehouse, specs)
    sources = ShopSources(spark, land)

    def load() -> int:
        return sum(r.rows_loaded for r in w.tiered_load(warehouse, sources))

    def fact() -> dict:
        w.refresh_silver(warehouse)
        counts = {r["table_name"]: r["row_count"] for r in w.refresh_gold(warehouse, "2026-02-01", "2026-02-28").collect()}
        assert counts["dim_customer"] == 3 and counts["dim_product"] == 3 and counts["dim_date"] == 28
        gold = spark.read.parquet(warehouse.layer_path("gold", "fact_orders"))
        return {r["order_item_id"]: (r["line_total"], r["total_paid"], r["order_date_sk"], r["status"], r["customer_sk"]) for r in gold.collect()}

    assert load() == sum(map(len, rows.values()))
    assert fact() == {
        1: (Decimal("13.50"), 75.5, 20260227, "SHIPPED", sha("31")),
        2: (Decimal("62.00"), 75.5, 20260227, "SHIPPED", sha("31")),
        3: (Decimal("18.25"), 0.0, 20260228, "PLACED", sha("32")),
    }
    assert load() == 0
    frame(spark, "shop_payments", [(3, 802, Decimal("18.25"), "upi", _ts(9))]).write.mode("append").parquet(f"{land}/shop_payments.parquet")
    assert load() == 1
    assert fact()[3][1] == 18.25
