"""Silver and gold transforms against their expected SQL, on clean and odd data."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows
from pyspark.sql import types as T

from tidemark.plans import retail

CASES = [
    ("clean_customers", retail.clean_customers_job, retail.CLEAN_CUSTOMERS_SQL),
    ("clean_products", retail.clean_products_job, retail.CLEAN_PRODUCTS_SQL),
    ("clean_orders", retail.clean_orders_job, retail.CLEAN_ORDERS_SQL),
    ("clean_order_items", retail.clean_order_items_job, retail.CLEAN_ORDER_ITEMS_SQL),
    ("clean_payments", retail.clean_payments_job, retail.CLEAN_PAYMENTS_SQL),
    ("build_dim_customer", retail.build_dim_customer_job, retail.DIM_CUSTOMER_SQL),
    ("build_dim_product", retail.build_dim_product_job, retail.DIM_PRODUCT_SQL),
    ("build_dim_date", retail.build_dim_date_job, retail.DIM_DATE_SQL),
    ("build_fact_orders", retail.build_fact_orders_job, retail.FACT_ORDERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def _ts(day):
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def test_newest_version_of_each_customer_is_cleaned(spark):
    """Made-up customers: versions out of order, padded names, and cities missing in two ways."""
    versions = [
        (11, "OLD NAME", "Oslo", _ts(3)),
        (11, "   ingrid   dahl ", " tromsø", _ts(20)),
        (11, "ingrid dahl", "Oslo", _ts(8)),
        (12, "PELLE", "Malmö", _ts(2)),
        (12, "pelle svensson", None, _ts(2) + dt.timedelta(hours=1)),
        (13, "Bo", "", _ts(1)),
    ]
    cleaned = retail.clean_customers(spark.createDataFrame(versions, CUSTOMER_SCHEMA))
    found = {r["customer_id"]: (r["name"], r["city"], r["is_city_missing"]) for r in cleaned.collect()}
    assert found == {
        11: ("Ingrid   Dahl", "Tromsø", False),
        12: ("Pelle Svensson", None, True),
        13: ("Bo", "", False),
    }


def test_odd_customer_rows(spark):
    df = spark.createDataFrame(
        [
            (3, "o'NEIL mary-ann", "  ", _ts(1)),
            (4, "b", "x", _ts(2)),
            (4, "c", "x", _ts(2)),
            (4, "z", "x", None),
            (None, "n1", "a", _ts(1)),
            (None, "n2", "a", _ts(3)),
        ],
        CUSTOMER_SCHEMA,
    )
    rows = {r["customer_id"]: r for r in retail.clean_customers(df).collect()}
    assert rows[3]["name"] == "O'neil Mary-ann"
    assert rows[3]["city"] == "" and rows[3]["is_city_missing"] is False
    assert rows[4]["name"] == "C"
    assert rows[None]["name"] == "N2"
    assert len(rows) == 3


def test_dim_date_bounds(spark):
    leap = retail.build_dim_date(spark, "2024-02-28", "2024-03-01").collect()
    assert [r["date_sk"] for r in leap] == [20240228, 20240229, 20240301]
    assert retail.build_dim_date(spark, "2026-01-04", "2026-01-04").first()["day_of_week"] == "Sunday"
    assert retail.build_dim_date(spark, "2026-01-01", "2026-12-31").count() == 365
    with pytest.raises(ValueError):
        retail.build_dim_date(spark, "2026-01-02", "2026-01-01")


def test_fact_has_one_row_per_surviving_line(spark, odd_dir):
    m = retail.ShopModel(spark, odd_dir)
    surviving = m.order_items.join(m.orders.select("order_id"), "order_id", "left_semi")
    assert m.fact.count() == surviving.count()
    assert m.fact.select("order_item_id").where("order_item_id IS NOT NULL").distinct().count() == (
        surviving.select("order_item_id").where("order_item_id IS NOT NULL").distinct().count()
    )


def test_long_surrogate_keys_are_not_shuffled(spark, sf_dir):
    """The fact's hashed keys are computed on the finished lines, above all joins."""
    plan = retail.build_fact_orders_job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    lines, _, joined = plan.partition("Join")
    assert lines.count("sha2") == 2 and "sha2" not in joined
