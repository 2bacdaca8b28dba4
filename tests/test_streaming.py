"""Streaming ingestion, daily payment totals and inventory levels."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows

from tidemark.plans.inventory import INVENTORY_ON_HAND_SQL
from tidemark.streaming import ingest

CASES = [
    ("stream_ingest_changes", ingest.stream_ingest_changes_job, ingest.STREAM_INGEST_CHANGES_SQL),
    ("stream_daily_payments", ingest.stream_daily_payments_job, ingest.STREAM_DAILY_PAYMENTS_SQL),
    ("stream_inventory_levels", ingest.stream_inventory_levels_job, INVENTORY_ON_HAND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


SCHEMA = "log_id long, product_id long, change_qty int, updated_at timestamp"


def _ts(h):
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)


def _land(path, rows):
    import pyarrow as pa
    import pyarrow.parquet as pq

    cols = list(zip(*rows))
    table = pa.table(
        {
            "log_id": pa.array(cols[0], pa.int64()),
            "product_id": pa.array(cols[1], pa.int64()),
            "change_qty": pa.array(cols[2], pa.int32()),
            "updated_at": pa.array(cols[3], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, path)


def test_levels_follow_late_corrections_across_batches(spark, tmp_path):
    """A movement re-sent later with a newer time and another product moves
    its quantity between products; an older re-send changes nothing; a stop
    and restart resumes from the checkpoint without reading a file twice."""
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL(SCHEMA)
    land = tmp_path / "land"
    land.mkdir()
    root = str(tmp_path / "state")
    _land(land / "part0.parquet", [(1, 10, 5, _ts(1)), (2, 10, -2, _ts(2)), (None, 11, 4, _ts(3))])
    first = ingest.stream_inventory_levels(ingest.read_files(spark, str(land), schema), root)
    assert {r["product_id"]: r["on_hand"] for r in first.collect()} == {10: 3, 11: 4}
    _land(land / "part1.parquet", [(1, 11, 5, _ts(5)), (2, 10, -9, _ts(0)), (3, 10, 1, _ts(6))])
    levels = ingest.stream_inventory_levels(ingest.read_files(spark, str(land), schema), root)
    got = {r["product_id"]: (r["on_hand"], r["movements"]) for r in levels.collect()}
    assert got == {10: (-1, 2), 11: (9, 2)}


ITEMS = "order_item_id long, order_id long, product_id long, qty int, price decimal(10,2), updated_at timestamp"


def test_later_arrival_wins_across_micro_batches(spark, tmp_path):
    """Within one micro-batch the newest row per key wins; a change arriving
    in a later micro-batch replaces the stored row even when it is older."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from decimal import Decimal

    from pyspark.sql import types as T

    def land(path, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table({
            "order_item_id": pa.array(cols[0], pa.int64()), "order_id": pa.array(cols[1], pa.int64()),
            "product_id": pa.array(cols[2], pa.int64()), "qty": pa.array(cols[3], pa.int32()),
            "price": pa.array(cols[4], pa.decimal128(10, 2)),
            "updated_at": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
        }), path)

    folder = tmp_path / "land"
    folder.mkdir()
    schema = T.StructType.fromDDL(ITEMS)
    root = tmp_path / "state"
    land(folder / "a.parquet", [(1, 10, 5, 1, Decimal("2.00"), _ts(5)), (1, 10, 5, 3, Decimal("2.00"), _ts(6)),
                                (None, 10, 5, 1, Decimal("1.00"), _ts(1)), (2, 10, 5, 1, Decimal("1.00"), None)])

    def run():
        changes = ingest.read_files(spark, str(folder), schema)
        return ingest.ingest_changes(changes, ["order_item_id"], "updated_at", str(root / "bronze"), str(root / "ck"))

    run()
    land(folder / "b.parquet", [(1, 10, 5, 9, Decimal("2.00"), _ts(2))])
    got = sorted(((r["order_item_id"], r["qty"]) for r in run().collect()), key=repr)
    assert got == sorted([(1, 9), (None, 1)], key=repr)


def test_daily_payments_over_two_runs_equal_one_run(spark, sf_dir, tmp_path):
    """Payments landing in two files, consumed by two runs of the stream from
    one checkpoint, give the same days as one run over the whole table."""
    from pyspark.sql import functions as F

    from tidemark.sources.schemas import shop_schema

    payments = spark.read.parquet(f"{sf_dir}/shop_payments.parquet")
    land = str(tmp_path / "land")
    cut = F.col("updated_at") <= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))
    payments.where(cut).coalesce(1).write.mode("append").parquet(land)
    root = str(tmp_path / "state")
    ingest.stream_daily_payments(ingest.read_files(spark, land, shop_schema("shop_payments")), root)
    payments.where(~cut | F.col("updated_at").isNull()).coalesce(1).write.mode("append").parquet(land)
    twice = ingest.stream_daily_payments(ingest.read_files(spark, land, shop_schema("shop_payments")), root)
    once = ingest.stream_daily_payments_job(spark, sf_dir)
    got = sorted(tuple(r) for r in twice.collect())
    exp = sorted(tuple(r) for r in once.collect())
    assert got == exp


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_tables_stored_as_folders(spark, sf_dir, duck, tmp_path, name, job, sql):
    for table in ("shop_order_items", "shop_payments", "shop_inventory_log"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), duck, sql)


def test_empty_tables(spark, sf_dir, tmp_path):
    for table in ("shop_order_items", "shop_payments", "shop_inventory_log"):
        spark.read.parquet(f"{sf_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert [job(spark, str(tmp_path)).count() for _, job, _ in CASES] == [0, 0, 0]


def test_two_streams_feed_one_table_and_replays_change_nothing(spark, tmp_path):
    """Each stream has its own checkpoint, so both begin with micro-batch 0."""
    from pyspark.sql import types as T

    schema = T.StructType.fromDDL(SCHEMA)
    for name, rows in (("a", [(1, 10, 5, _ts(1)), (None, 10, 1, _ts(1))]), ("b", [(2, 10, 7, _ts(1)), (1, 11, 6, _ts(0))])):
        (tmp_path / name).mkdir()
        _land(tmp_path / name / "part.parquet", rows)
        changes = ingest.read_files(spark, str(tmp_path / name), schema)
        bronze = ingest.ingest_changes(changes, ["log_id"], "updated_at", str(tmp_path / "bronze"), str(tmp_path / f"checkpoint-{name}"))
    expected = {(1, 6), (None, 1), (2, 7)}
    assert {(r["log_id"], r["change_qty"]) for r in bronze.collect()} == expected
    # as after a failure between the sink and the checkpoint: the commit of stream b is gone
    for commit in (tmp_path / "checkpoint-b" / "commits").iterdir():
        commit.unlink()
    changes = ingest.read_files(spark, str(tmp_path / "b"), schema)
    again = ingest.ingest_changes(changes, ["log_id"], "updated_at", str(tmp_path / "bronze"), str(tmp_path / "checkpoint-b"))
    assert again.count() == 3
    assert {(r["log_id"], r["change_qty"]) for r in again.collect()} == expected


def test_a_cluster_must_name_a_shared_folder():
    from types import SimpleNamespace

    from tidemark.sources.tables import shared_root

    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://cluster:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
