"""Stock reports against their expected SQL, and the two-level running sum
against a plain per-product window on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.plans import inventory as inv

CASES = [
    ("inventory_on_hand", inv.inventory_on_hand_job, inv.INVENTORY_ON_HAND_SQL),
    ("daily_stock_movement", inv.daily_stock_movement_job, inv.DAILY_STOCK_MOVEMENT_SQL),
    ("negative_stock_products", inv.negative_stock_products_job, inv.NEGATIVE_STOCK_PRODUCTS_SQL),
    ("late_rows_report", inv.late_rows_report_job, inv.LATE_ROWS_REPORT_SQL),
    ("stockout_days_by_product", inv.stockout_days_by_product_job, inv.STOCKOUT_DAYS_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_running_stock_equals_plain_window(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        # one hot product with most movements, spread over several hours
        product = 1 if i % 4 else 2 + i % 3
        rows.append((i, product, (i * 7) % 11 - 6, base + dt.timedelta(minutes=17 * i)))
    rows.append((None, 1, 5, base))
    df = spark.createDataFrame(rows, "log_id long, product_id long, change_qty int, updated_at timestamp")
    got = {(r["log_id"], r["product_id"]): r["stock_after"] for r in inv.running_stock(df).collect()}
    w = Window.partitionBy("product_id").orderBy(
        "updated_at", F.col("log_id").asc_nulls_last(), "change_qty"
    ).rowsBetween(Window.unboundedPreceding, 0)
    exp = {(r["log_id"], r["product_id"]): r["s"]
           for r in df.withColumn("s", F.sum("change_qty").over(w)).collect()}
    assert got == exp


def test_an_empty_product_is_out_of_stock_until_its_next_movement(spark):
    def at(day):
        return dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)

    rows = [(1, 1, 5, at(1)), (2, 1, -5, at(3)), (3, 1, 4, at(8)), (4, 2, -1, at(9)), (5, 3, 2, at(10))]
    log = spark.createDataFrame(rows, "log_id long, product_id long, change_qty int, updated_at timestamp")
    found = {r["product_id"]: tuple(r)[1:] for r in inv.stockout_days_by_product(log).collect()}
    day = lambda n: dt.date(2026, 1, n)
    assert found == {1: (10, 5, day(3), day(7), 0.5), 2: (2, 2, day(9), day(10), 1.0), 3: (1, 0, None, None, 0.0)}
