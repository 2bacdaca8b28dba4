"""Type 2 customer history and bucketed merges."""

from __future__ import annotations

import datetime as dt

from conftest import assert_same_rows

from tidemark.plans import merges


def test_scd2_matches_expected_sql(spark, sf_dir, duck):
    assert_same_rows(merges.scd2_customer_history_job(spark, sf_dir), duck, merges.SCD2_CUSTOMER_HISTORY_SQL)


def test_scd2_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(merges.scd2_customer_history_job(spark, odd_dir), duck_odd,
                     merges.SCD2_CUSTOMER_HISTORY_SQL,
                     ["customer_id", "name", "city", "valid_from", "valid_to", "is_current"])


def test_scd2_keys_are_unique_and_stable(spark, odd_dir):
    first = merges.scd2_customer_history_job(spark, odd_dir)
    keys = [r["customer_sk"] for r in first.collect()]
    assert len(keys) == len(set(keys))
    again = {r["customer_sk"] for r in merges.scd2_customer_history_job(spark, odd_dir).collect()}
    assert again == set(keys)


def _ts(d):
    return dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc)


def test_unchanged_versions_start_no_period(spark):
    rows = [
        (1, "ann", "x", _ts(1)), (1, " Ann ", "X", _ts(2)), (1, "ann", "y", _ts(3)),
        (1, "ann", "y", _ts(3)), (2, "bo", None, _ts(1)), (2, "bo", None, _ts(4)),
    ]
    df = spark.createDataFrame(rows, "customer_id long, name string, city string, updated_at timestamp")
    got = sorted((r["customer_id"], r["city"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day,
                  r["is_current"]) for r in merges.scd2_customer_history(df).collect())
    assert got == [(1, "X", 1, 3, False), (1, "Y", 3, None, True), (2, None, 1, None, True)]


def test_a_merge_writes_only_changed_rows(spark, tmp_path):
    table = merges.KeyedTable(spark, str(tmp_path / "t"), ["k"])
    table.write(spark.createDataFrame([(i, f"v{i}") for i in range(200)] + [(None, "n")], "k long, v string"))
    changes = spark.createDataFrame([(5, "new")], "k long, v string")
    table.write(changes, table.next_number())
    written = spark.read.parquet(str(tmp_path / "t")).groupBy("_load").count().collect()
    assert {r["_load"]: r["count"] for r in written} == {0: 201, 1: 1}
    got = {r["k"]: r["v"] for r in table.read().collect()}
    assert len(got) == 201 and got[5] == "new" and got[6] == "v6" and table.read().columns == ["k", "v"]
    # a key whose new row was dropped is gone, and comes back with a later row
    table.write(changes.limit(0), 2, replaced=changes)
    assert 5 not in {r["k"] for r in table.read().collect()}
    table.write(changes, 3)
    assert table.read().where("k = 5").count() == 1


def test_a_repeated_silver_merge_adds_nothing(spark, tmp_path):
    """A run that stops before its mark is stored is repeated as the same load."""
    schema = "order_id long, customer_id long, order_date date, status string, updated_at timestamp"
    rows = [(1, 1, None, "placed", _ts(1)), (2, 2, None, "placed", _ts(1)), (None, 3, None, "placed", _ts(1))]
    silver, marks = merges.KeyedTable(spark, str(tmp_path / "silver"), ["order_id"]), str(tmp_path / "marks")
    merges.merge_silver_orders(silver, spark.createDataFrame(rows, schema), marks)
    rows = [(1, None, None, "placed", _ts(2)), *rows[1:], (None, 4, None, "placed", _ts(3))]
    bronze = spark.createDataFrame(rows, schema)
    changed = bronze.where("updated_at > '2026-01-01 12:00:00'")
    silver.write(merges.clean_orders(changed), 1, replaced=changed)  # stopped here
    merges.merge_silver_orders(silver, bronze, marks)
    merges.merge_silver_orders(silver, bronze, marks)
    assert sorted(r["customer_id"] for r in silver.read().collect()) == [2, 3, 4]


def test_scd2_long_history_over_many_days(spark):
    """One customer with many versions across days and within days, compared
    with a plain per-customer window."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(300):
        city = ["a", "b", None][(i // 3) % 3] if i % 7 else "a"
        rows.append((1, "x", city, base + dt.timedelta(hours=5 * i)))
    rows += [(2, "y", "c", base), (2, "y", "c", base + dt.timedelta(days=9))]
    df = spark.createDataFrame(rows, "customer_id long, name string, city string, updated_at timestamp")
    got = {(r["customer_id"], r["valid_from"], r["valid_to"]) for r in merges.scd2_customer_history(df).collect()}
    w = Window.partitionBy("customer_id").orderBy("updated_at")
    v = df.select("customer_id", "updated_at", F.initcap("city").alias("city"))
    starts = v.withColumn("_p", F.lag("city").over(w)).withColumn("_r", F.row_number().over(w)).where(
        (F.col("_r") == 1) | ~F.col("_p").eqNullSafe(F.col("city"))
    )
    exp = {(r["customer_id"], r["updated_at"], r["nxt"]) for r in
           starts.withColumn("nxt", F.lead("updated_at").over(w)).collect()}
    assert got == exp


def test_month_left_without_rows_is_emptied(spark, tmp_path):
    from decimal import Decimal

    from pyspark.sql import types as T

    from tidemark.plans.retail import ShopFrames
    from tidemark.sources.schemas import SHOP_TABLE_DDL

    def frame(table, rows):
        return spark.createDataFrame(rows, T.StructType.fromDDL(SHOP_TABLE_DDL[table]))

    t0, t1 = _ts(1), _ts(20)
    customers = frame("shop_customers", [(1, "a", "x", t0)])
    products = frame("shop_products", [(7, "p", 1, t0)])
    categories = frame("shop_categories", [(1, "c", t0)])
    items = frame("shop_order_items", [(1, 100, 7, 1, Decimal("2.00"), t0), (2, 200, 7, 1, Decimal("3.00"), t0)])
    payments = frame("shop_payments", [])
    old_orders = frame("shop_orders", [(100, 1, dt.date(2026, 1, 5), "PLACED", t0),
                                       (200, 1, dt.date(2026, 2, 5), "PLACED", t0)])
    # the only February order moves to March
    changed = frame("shop_orders", [(200, 1, dt.date(2026, 3, 1), "PLACED", t1)])
    new_orders = old_orders.where("order_id <> 200").unionByName(changed)
    path = str(tmp_path / "fact")
    old = ShopFrames(customers, products, categories, old_orders, items, payments)
    merges.write_fact_by_month(retail_fact(spark, old), path)
    new = ShopFrames(customers, products, categories, new_orders, items, payments)
    empty = [frame(t, []) for t in ("shop_customers", "shop_products", "shop_categories")]
    changes = ShopFrames(*empty, changed, frame("shop_order_items", []), payments)
    merges.merge_fact_by_month(spark, path, new, changes, str(tmp_path / "stage"))
    got = {r["order_month"]: r["lines"] for r in merges.fact_month_summary(spark.read.parquet(path)).collect()}
    assert got == {202601: 1, 202603: 1}
    # the months' rows are written once, into the table itself
    assert spark.read.parquet(str(tmp_path / "stage" / "*")).columns == ["order_id"]


def test_dated_orders_leave_the_month_without_dates(spark, tmp_path):
    """A first date empties the month of undated rows, an arriving customer
    fills in the key, and a renamed product rewrites nothing."""
    from decimal import Decimal

    from pyspark.sql import types as T

    from tidemark.plans.retail import ShopFrames
    from tidemark.sources.schemas import SHOP_TABLE_DDL

    def frame(table, rows):
        return spark.createDataFrame(rows, T.StructType.fromDDL(SHOP_TABLE_DDL[table]))

    tables = ["customers", "products", "categories", "orders", "order_items", "payments"]
    shop = {
        "customers": [(1, "a", "x", _ts(1))],
        "products": [(7, "p", 1, _ts(1))],
        "categories": [(1, "c", _ts(1))],
        "orders": [(100, 1, None, "PLACED", _ts(1)), (200, 2, dt.date(2026, 2, 5), "PLACED", _ts(1))],
        "order_items": [(1, 100, 7, 1, Decimal("2.00"), _ts(1)), (2, 200, 7, 1, Decimal("3.00"), _ts(1))],
        "payments": [],
    }
    path = str(tmp_path / "fact")

    def frames(rows):
        return ShopFrames(*(frame(f"shop_{t}", rows.get(t, [])) for t in tables))

    def merge(changes):
        for table, rows in changes.items():
            ids = {row[0] for row in rows}
            shop[table] = [row for row in shop[table] if row[0] not in ids] + rows
        return merges.merge_fact_by_month(spark, path, frames(shop), frames(changes), str(tmp_path / "stage"))

    def lines():
        return {r["order_month"]: r["lines"] for r in merges.fact_month_summary(spark.read.parquet(path)).collect()}

    merges.write_fact_by_month(retail_fact(spark, frames(shop)), path)
    assert lines() == {None: 1, 202602: 1}
    merge({"orders": [(100, 1, dt.date(2026, 3, 1), "PLACED", _ts(9))]})
    assert lines() == {202602: 1, 202603: 1}
    assert merge({"products": [(7, "new name", 1, _ts(10))]}) == []
    assert merge({"customers": [(2, "late", "y", _ts(11))]}) == [202602]
    assert spark.read.parquet(path).where("customer_sk IS NULL").count() == 0


def retail_fact(spark, frames):
    from tidemark.plans.retail import ShopModel

    return ShopModel(spark, bronze=frames).fact
