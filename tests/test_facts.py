"""Facts beyond the order lines: customer versions, payments by line, fulfilment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from tidemark.plans import facts
from tidemark.plans.merges import scd2_customer_history
from tidemark.plans.retail import ShopModel

CASES = [
    ("build_fact_orders_type2", facts.build_fact_orders_type2_job, facts.FACT_ORDERS_TYPE2_SQL),
    ("build_fact_order_fulfilment", facts.build_fact_order_fulfilment_job, facts.FACT_ORDER_FULFILMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _at(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


def test_sales_keep_the_city_of_their_time(spark):
    customers = spark.createDataFrame(
        [(1, "ann", "oslo", _at(5)), (1, "ann", "rome", _at(10, 23)), (2, "bo", "lima", _at(20))],
        "customer_id long, name string, city string, updated_at timestamp",
    )
    days = [(1, 3), (1, 9), (1, 10), (1, 25), (2, 1), (3, 1), (1, None)]
    orders = spark.createDataFrame([(k, c, d and dt.date(2026, 1, d)) for k, (c, d) in enumerate(days)], "order_id long, customer_id long, order_date date")
    fact = orders.select("order_id", F.lit(7).alias("order_item_id"), F.lit("p").alias("product_sk"), F.lit(1).alias("order_date_sk"), F.lit(2).alias("line_total"))
    found = facts.build_fact_orders_type2(fact.unionByName(fact.where("order_id = 0")), orders, scd2_customer_history(customers))
    cities = sorted((r.order_id, r.city) for r in found.collect())
    # before the first version its city counts; a move late on the order day counts for that day
    assert cities == [(0, "Oslo"), (0, "Oslo"), (1, "Oslo"), (2, "Rome"), (3, "Rome"), (4, "Lima"), (5, None), (6, None)]


def test_payment_shares_of_few_lines(spark):
    lines = [(1, k, "p", Decimal("1.00")) for k in range(3)] + [(2, 9, "p", Decimal("5.00")), (3, None, "p", Decimal("0.01")), (3, None, "q", Decimal("0.03"))]
    fact = spark.createDataFrame(lines, "order_id long, order_item_id long, product_sk string, line_total decimal(22,2)")
    payments = spark.createDataFrame([(1, Decimal("5.00")), (1, Decimal("5.00")), (3, Decimal("0.02")), (None, Decimal("8.00"))], "order_id long, amount decimal(10,2)")
    shares = sorted((r.order_id, r.paid_share) for r in facts.allocate_payments(fact, payments).collect())
    assert shares == [(1, Decimal("3.33")), (1, Decimal("3.33")), (1, Decimal("3.34")), (2, 0), (3, Decimal("0.00")), (3, Decimal("0.02"))] or shares == [
        (1, Decimal("3.33")), (1, Decimal("3.33")), (1, Decimal("3.34")), (2, 0), (3, Decimal("0.01")), (3, Decimal("0.01"))]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_payment_shares_add_up(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    model = ShopModel(spark, source_dir)
    shares = facts.allocate_payments_to_lines_job(spark, source_dir).cache()
    assert shares.count() == model.fact.count()
    assert shares.where("paid_share IS NULL OR paid_share < 0").isEmpty()
    paid = model.payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    orders = shares.groupBy("order_id").agg(F.sum("paid_share").alias("shared"), F.sum("line_total").alias("billed")).join(paid, "order_id", "left")
    orders = orders.withColumn("paid", F.coalesce("paid", F.lit(0))).cache()
    assert orders.where("shared <> paid").isEmpty()
    exact = F.col("paid").cast("double") * F.col("line_total").cast("double") / F.col("billed").cast("double")
    assert shares.join(orders, "order_id").where(F.abs(F.col("paid_share").cast("double") - exact) >= 0.01 - 1e-9).isEmpty()


def test_milestones_never_multiply(spark):
    def frame(rows, columns):
        return spark.createDataFrame(rows, columns)

    orders = frame([(1, 5, dt.date(2026, 1, 1), "PLACED"), (2, 6, None, "PLACED")], "order_id long, customer_id long, order_date date, status string")
    customers = frame([(5, "five")], "customer_id long, customer_sk string")
    payments = frame([(1, Decimal("1.00"), _at(2)), (1, Decimal("2.00"), _at(3))], "order_id long, amount decimal(10,2), updated_at timestamp")
    shipments = frame([(1, None), (1, _at(5)), (1, _at(4))], "order_id long, shipped_at timestamp")
    returns = frame([(1, 10, _at(8)), (1, 11, _at(7)), (2, None, _at(9))], "order_id long, return_id long, updated_at timestamp")
    refunds = frame([(10, Decimal("0.50"), _at(9)), (10, Decimal("0.25"), _at(10)), (11, Decimal("-9.00"), _at(1)), (None, Decimal("7.00"), _at(1))], "return_id long, amount decimal(10,2), updated_at timestamp")
    one, two = sorted(facts.build_fact_order_fulfilment(orders, customers, payments, shipments, returns, refunds).collect())
    assert (one.customer_sk, one.paid, one.refunded) == ("five", Decimal("3.00"), Decimal("0.75"))
    reached = one.paid_at, one.shipped_at, one.returned_at, one.refunded_at
    assert reached == tuple(_at(d).astimezone().replace(tzinfo=None) for d in (2, 4, 7, 9))
    assert (two.customer_sk, two.paid, two.paid_at, two.refunded) == (None, 0, None, 0) and two.returned_at
