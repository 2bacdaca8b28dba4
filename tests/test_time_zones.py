"""Day-based results do not depend on the session time zone."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from tidemark.plans import inventory, reports, retail, warehouse
from tidemark.streaming import ingest

CASES = [
    ("daily_stock_movement", inventory.daily_stock_movement_job, inventory.DAILY_STOCK_MOVEMENT_SQL),
    ("late_rows_report", inventory.late_rows_report_job, inventory.LATE_ROWS_REPORT_SQL),
    ("shipment_lead_time", reports.shipment_lead_time_job, reports.SHIPMENT_LEAD_TIME_SQL),
    ("build_dim_date", retail.build_dim_date_job, retail.DIM_DATE_SQL),
    ("incremental_scan", warehouse.incremental_scan_job, warehouse.INCREMENTAL_SCAN_SQL),
    ("replay_daily_loads", warehouse.replay_daily_loads_job, warehouse.REPLAY_DAILY_LOADS_SQL),
    ("load_backlog", warehouse.load_backlog_job, warehouse.LOAD_BACKLOG_SQL),
    ("stream_daily_payments", ingest.stream_daily_payments_job, ingest.STREAM_DAILY_PAYMENTS_SQL),
]


@pytest.fixture()
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_another_session_time_zone(far_zone, small_dir, name, job, sql):
    from conftest import duck_for

    assert_same_rows(job(far_zone, small_dir), duck_for(small_dir), sql)


@pytest.fixture()
def far_machine_zone(monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz", "date"])
def test_marks_of_every_type_survive_both_zones(far_zone, far_machine_zone, tmp_path, kind):
    """A second load finds nothing new, and then only the newer row, whatever the watermark's type."""
    from pyspark.sql import functions as F

    from tidemark.plans.warehouse import SourceSpec, Warehouse, load_backlog, register_sources, tiered_load

    def rows(*days):
        text = F.concat(F.lit("2026-03-"), F.col("id").cast("string"), F.lit(" 23:30:00"))
        moment = F.concat(text, F.lit("Z")).cast("timestamp") if kind == "timestamp" else text.cast("timestamp_ntz").cast(kind)
        return far_zone.createDataFrame([(d,) for d in days], "id long").withColumn("updated_at", moment)

    warehouse_ = Warehouse(far_zone, str(tmp_path / "warehouse"))
    control = register_sources(warehouse_, [SourceSpec("things", "bronze.things", 1, "id")])
    state = {"things": rows(10, 11)}
    loaded = [tiered_load(warehouse_, state.get)[0].rows_loaded, tiered_load(warehouse_, state.get)[0].rows_loaded]
    state["things"] = rows(10, 11, 12)
    assert loaded == [2, 0]
    assert tiered_load(warehouse_, state.get)[0].rows_loaded == 1
    assert load_backlog(control, state.get).first()["rows_pending"] == 3
