"""Reports over the star schema against their expected SQL, plus the
approximate reports against exact brute-force answers."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from tidemark.plans import reports as r
from tidemark.plans.retail import ShopModel

CASES = [
    ("daily_revenue", r.daily_revenue_job, r.DAILY_REVENUE_SQL),
    ("revenue_by_category_month", r.revenue_by_category_month_job, r.REVENUE_BY_CATEGORY_MONTH_SQL),
    ("revenue_by_city", r.revenue_by_city_job, r.REVENUE_BY_CITY_SQL),
    ("month_over_month_revenue", r.month_over_month_revenue_job, r.MONTH_OVER_MONTH_REVENUE_SQL),
    ("weekend_vs_weekday_sales", r.weekend_vs_weekday_sales_job, r.WEEKEND_VS_WEEKDAY_SALES_SQL),
    ("top_products_by_revenue", r.top_products_by_revenue_job, r.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("customer_lifetime_value", r.customer_lifetime_value_job, r.CUSTOMER_LIFETIME_VALUE_SQL),
    ("basket_size_distribution", r.basket_size_distribution_job, r.BASKET_SIZE_DISTRIBUTION_SQL),
    ("products_bought_together", r.products_bought_together_job, r.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("return_rate_by_product", r.return_rate_by_product_job, r.RETURN_RATE_BY_PRODUCT_SQL),
    ("dangling_date_keys", r.dangling_date_keys_job, r.DANGLING_DATE_KEYS_SQL),
    ("order_status_by_month", r.order_status_by_month_job, r.ORDER_STATUS_BY_MONTH_SQL),
    ("payment_method_mix", r.payment_method_mix_job, r.PAYMENT_METHOD_MIX_SQL),
    ("payment_totals_per_order", r.payment_totals_per_order_job, r.PAYMENT_TOTALS_PER_ORDER_SQL),
    ("order_payment_reconciliation", r.order_payment_reconciliation_job, r.ORDER_PAYMENT_RECONCILIATION_SQL),
    ("unpaid_orders", r.unpaid_orders_job, r.UNPAID_ORDERS_SQL),
    ("customer_cohort_retention", r.customer_cohort_retention_job, r.CUSTOMER_COHORT_RETENTION_SQL),
    ("refund_totals_by_reason", r.refund_totals_by_reason_job, r.REFUND_TOTALS_BY_REASON_SQL),
    ("shipment_lead_time", r.shipment_lead_time_job, r.SHIPMENT_LEAD_TIME_SQL),
    ("approx_top_products", r.approx_top_products_job, r.APPROX_TOP_PRODUCTS_SQL),
    ("carrier_delivery_sla", r.carrier_delivery_sla_job, r.CARRIER_DELIVERY_SLA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_top_products_has_ten_ranks(spark, sf_dir):
    ranks = [row["rank"] for row in r.top_products_by_revenue_job(spark, sf_dir).collect()]
    assert sorted(ranks) == list(range(1, 11))


def test_distinct_customers_within_five_percent(spark, sf_dir, duck):
    got = {row["order_date"]: row["approx_customers"]
           for row in r.approx_distinct_customers_daily_job(spark, sf_dir).collect()}
    from tidemark.plans import sql_fragments as q

    exact = dict(duck.execute(q.with_fact(
        "SELECT order_date, count(DISTINCT customer_id) FROM s_orders "
        "WHERE order_date IS NOT NULL GROUP BY 1")).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_error(spark, sf_dir):
    m = ShopModel(spark, sf_dir)
    from pyspark.sql import functions as F

    values = (
        m.fact.where(F.col("order_date_sk").isNotNull())
        .groupBy("order_id", F.floor(F.col("order_date_sk") / 100).alias("order_month"))
        .agg(F.sum("line_total").alias("v"))
        .collect()
    )
    by_month = {}
    for row in values:
        by_month.setdefault(row["order_month"], []).append(float(row["v"]))
    got = r.order_value_quantiles(m.fact).collect()
    assert {row["order_month"] for row in got} == set(by_month)
    for row in got:
        vals = sorted(by_month[row["order_month"]])
        n = len(vals)
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = row[col]
            assert est in vals
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            assert lo <= (qv + 0.01) * n and hi >= (qv - 0.01) * n
