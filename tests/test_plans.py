"""Plan shape of the report jobs: no cross products, no Python UDFs, and the
large tables read only the columns a job needs."""

from __future__ import annotations

import pytest

from tidemark.plans import inventory, merges, quality, reports, retail

JOBS = {
    **{n: getattr(reports, n) for n in dir(reports) if n.endswith("_job")},
    **{n: getattr(inventory, n) for n in dir(inventory) if n.endswith("_job")},
    **{n: getattr(quality, n) for n in dir(quality) if n.endswith("_job") and not n.startswith("quarantine")},
    **{n: getattr(retail, n) for n in dir(retail) if n.endswith("_job")},
    "scd2_customer_history_job": merges.scd2_customer_history_job,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_product_or_python(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans a {bad}"


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REVENUE_REPORTS = [
    "daily_revenue", "month_over_month_revenue", "weekend_vs_weekday_sales", "basket_size_distribution",
    "order_value_quantiles", "customer_lifetime_value",
]


@pytest.mark.parametrize("name", REVENUE_REPORTS)
def test_reports_without_a_product_column_read_no_products(spark, small_dir, name):
    plan = _formatted(getattr(reports, f"{name}_job")(spark, small_dir))
    assert "shop_products.parquet" not in plan and "shop_categories.parquet" not in plan


def test_daily_revenue_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _formatted(reports.daily_revenue_job(spark, small_dir))
    # the customer key and the payment total are unused and their lookups are
    # unique per key, so the optimizer drops those joins and never scans them
    assert "shop_customers.parquet" not in plan and "shop_payments.parquet" not in plan
    assert "PushedFilters: [IsNotNull(updated_at), IsNotNull(order_item_id)]" in plan


def test_newest_row_per_key_combines_before_the_shuffle(spark):
    """A key holding most rows is reduced inside each map task: the plan has a
    partial max below the exchange, so the hot key crosses the shuffle as one
    row per task."""
    from tidemark.operators.cleaning import latest_per_key

    rows = [(1 if i % 3 else i, f"v{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v string, t long")
    plan = _formatted(latest_per_key(df, "k", "t"))
    # formatted plans list operator details from the scan upwards
    partial = plan.index("partial_max(struct(")
    exchange = plan.index("Arguments: hashpartitioning(k")
    final = plan.index("Functions [1]: [max(struct(")
    assert partial < exchange < final


def test_running_stock_windows_are_per_product_hour(spark, small_dir):
    from tidemark.plans.inventory import running_stock
    from tidemark.sources.tables import ShopSources

    import re

    plan = _formatted(running_stock(ShopSources(spark, small_dir).bronze("shop_inventory_log")))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [sum(")]
    per_movement = [w for w in windows if w.startswith("Arguments: [sum(change_qty")]
    per_hour = [w for w in windows if w.startswith("Arguments: [sum(_hour_net")]
    # movements are only ordered within a product and hour; the window over a
    # whole product sees one row per hour
    assert per_movement and all(re.search(r"\], \[product_id#\d+L, _hour#\d+L\], \[", w) for w in per_movement)
    assert per_hour and len(windows) == len(per_movement) + len(per_hour)
