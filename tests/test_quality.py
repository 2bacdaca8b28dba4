"""Source health jobs and the plain newest-row-per-key query against expected SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from tidemark.plans import quality, retail

CASES = [
    ("data_quality_profile", quality.data_quality_profile_job, quality.DATA_QUALITY_PROFILE_SQL),
    ("orphan_keys_report", quality.orphan_keys_report_job, quality.ORPHAN_KEYS_REPORT_SQL),
    ("quarantine_rejected_rows", quality.quarantine_rejected_rows_job, quality.QUARANTINE_REJECTED_ROWS_SQL),
    ("account_for_order_lines", quality.account_for_order_lines_job, quality.ACCOUNT_FOR_ORDER_LINES_SQL),
    ("latest_per_key", retail.latest_per_key_job, retail.LATEST_PER_KEY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_quarantine_and_silver_partition_the_input(spark, odd_dir):
    from tidemark.sources.tables import ShopSources

    src = ShopSources(spark, odd_dir)
    items = src.table("shop_order_items")
    rejected = quality.quarantine_rejected_rows(src.table("shop_orders"), items, src.table("shop_payments"))
    kept = retail.clean_order_items(items).count()
    dropped = rejected.where("source_table = 'shop_order_items'").count()
    assert kept + dropped == items.count()


def test_every_order_line_has_one_outcome(spark):
    import datetime as dt
    from decimal import Decimal

    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    items = spark.createDataFrame(
        [
            (1, 10, 7, 2, Decimal("1.50"), None),  # never loaded
            (2, 10, 7, 1, Decimal("5.00"), early),  # replaced by the next
            (2, 10, 7, 3, Decimal("5.00"), late),
            (2, 10, 7, 3, Decimal("5.00"), late),  # sent again
            (3, 10, 7, None, Decimal("4.00"), late),
            (4, 10, 7, 1, Decimal("-1.00"), late),
            (5, None, 7, 1, Decimal("2.00"), late),
            (6, 11, 7, 1, Decimal("3.00"), late),
            (None, 10, 7, 1, Decimal("0.10"), late),
            (None, 10, 7, 1, Decimal("0.10"), late),  # without a key nothing is replaced
        ],
        "order_item_id long, order_id long, product_id long, qty int, price decimal(10,2), updated_at timestamp",
    )
    orders = spark.createDataFrame([(10, 1), (11, None), (None, 1)], "order_id long, customer_id long")
    found = {r.outcome: (r.lines, str(r.amount)) for r in quality.account_for_order_lines(items, orders).collect()}
    assert found == {
        "never_loaded": (1, "3.00"), "replaced": (2, "20.00"), "bad_qty": (1, "0.00"), "bad_price": (1, "-1.00"),
        "no_order": (1, "2.00"), "null_customer": (1, "3.00"), "in_fact": (3, "15.20"),
    }
    nothing = quality.account_for_order_lines(items.limit(0), orders).collect()
    assert len(nothing) == 7 and {r.lines for r in nothing} == {0}
