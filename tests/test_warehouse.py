"""Watermark loads, the control history and layer refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_multiset, assert_same_rows, rows_of
from pyspark.sql import functions as F

from tidemark.operators.incremental import incremental_scan, merge_upsert, tier_tables
from tidemark.plans import sql_fragments as sqlf
from tidemark.plans import warehouse as w
from tidemark.sources.schemas import SHOP_TABLES
from tidemark.sources.tables import ShopSources

CASES = [
    ("tiered_load", w.tiered_load_job, w.TIERED_LOAD_SQL),
    ("incremental_load_table", w.incremental_load_table_job, w.INCREMENTAL_LOAD_TABLE_SQL),
    ("control_current_state", w.control_current_state_job, w.CONTROL_CURRENT_STATE_SQL),
    ("repeat_load_noop", w.repeat_load_noop_job, w.REPEAT_LOAD_NOOP_SQL),
    ("resume_after_failed_load", w.resume_after_failed_load_job, w.RESUME_AFTER_FAILED_LOAD_SQL),
    ("refresh_silver", w.refresh_silver_job, w.REFRESH_SILVER_SQL),
    ("refresh_gold", w.refresh_gold_job, w.REFRESH_GOLD_SQL),
    ("refresh_warehouse", w.refresh_warehouse_job, w.REFRESH_WAREHOUSE_SQL),
    ("initial_load", w.initial_load_job, w.INITIAL_LOAD_SQL),
    ("incremental_scan", w.incremental_scan_job, w.INCREMENTAL_SCAN_SQL),
    ("high_watermark", w.high_watermark_job, w.HIGH_WATERMARK_SQL),
    ("row_counts", w.row_counts_job, w.ROW_COUNTS_SQL),
    ("tier_tables", w.tier_tables_job, w.TIER_TABLES_SQL),
    ("advance_watermark", w.advance_watermark_job, w.ADVANCE_WATERMARK_SQL),
    ("validate_source_schemas", w.validate_source_schemas_job, w.VALIDATE_SOURCE_SCHEMAS_SQL),
    ("load_backlog", w.load_backlog_job, w.LOAD_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf_dir, duck, name, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_bronze_after_tiered_load_equals_bronze_image(spark, odd_dir, duck_odd, tmp_path):
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    sources = ShopSources(spark, odd_dir)
    warehouse.init_control(sources.table("load_control"))
    w.tiered_load(warehouse, sources)
    for table in SHOP_TABLES:
        assert_same_rows(warehouse.bronze_for_source(table), duck_odd, sqlf.bronze_sql(table))


def test_two_loads_equal_one_load(spark, sf_dir, tmp_path):
    """Loading the orders as they stood at a cut and then in full gives the
    same bronze as one full load, and the mark never decreases."""
    sources = ShopSources(spark, sf_dir)
    cut = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    full = sources.table("shop_orders")
    early = full.where(F.col("updated_at") <= F.lit(cut))

    def load(root, frames):
        warehouse = w.Warehouse(spark, str(tmp_path / root))
        warehouse.init_control(sources.table("load_control"))
        marks = []
        for frame in frames:
            row = next(r for r in warehouse.control_rows() if r["source_table"] == "shop_orders")
            marks.append(w.incremental_load(warehouse, row, frame, warehouse.next_run_id()).new_mark_us)
        return warehouse.bronze_for_source("shop_orders"), marks

    twice, marks = load("twice", [early, full])
    once, _ = load("once", [full])
    assert marks[0] <= marks[1]
    names = twice.columns
    assert_same_multiset(rows_of(twice, names), rows_of(once, names))


def _ts(y, mo, d, us=0):
    return dt.datetime(y, mo, d, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def test_scan_is_strictly_above_the_mark(spark):
    mark = _ts(2026, 6, 30)
    df = spark.createDataFrame(
        [(1, mark), (2, _ts(2026, 6, 29)), (3, _ts(2026, 6, 30, 1)), (4, None)], "id long, updated_at timestamp"
    )
    assert [r["id"] for r in incremental_scan(df, "updated_at", mark).collect()] == [3]
    assert sorted(r["id"] for r in incremental_scan(df, "updated_at", None).collect()) == [1, 2, 3]


def test_scan_filter_reaches_the_parquet_reader(spark, sf_dir):
    scan = incremental_scan(ShopSources(spark, sf_dir).table("shop_payments"), "updated_at", "2026-01-01")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_merge_upsert_edge_cases(spark):
    schema = "id long, v string, updated_at timestamp"
    target = spark.createDataFrame(
        [(1, "old", _ts(2026, 1, 2)), (2, "gone from source", _ts(2026, 1, 1)), (None, "null key", _ts(2026, 1, 1))],
        schema,
    )
    changes = spark.createDataFrame(
        [(1, None, _ts(2026, 1, 1)), (3, "new", _ts(2026, 1, 3)), (None, "null change", _ts(2026, 1, 3))], schema
    )
    got = {(r["id"], r["v"]) for r in merge_upsert(target, changes, "id").collect()}
    # a matched key is replaced whole, NULLs included, even by an older change;
    # a key missing from the changes stays; NULL keys never match
    assert got == {(1, None), (2, "gone from source"), (3, "new"), (None, "null key"), (None, "null change")}


def test_tier_without_active_rows_raises(spark, sf_dir):
    control = ShopSources(spark, sf_dir).table("load_control")
    with pytest.raises(ValueError):
        tier_tables(control, 4)
    with pytest.raises(ValueError):
        tier_tables(control.withColumn("is_active", F.lit(False)), 3)


def test_empty_batch_writes_nothing(spark, sf_dir, tmp_path):
    sources = ShopSources(spark, sf_dir)
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.init_control(sources.table("load_control"))
    row = next(r for r in warehouse.control_rows() if r["source_table"] == "shop_refunds")
    empty = sources.table("shop_refunds").where(F.lit(False))
    res = w.incremental_load(warehouse, row, empty, 1)
    assert res.rows_loaded == 0 and res.target_path is None
    after = next(r for r in warehouse.control_rows() if r["source_table"] == "shop_refunds")
    assert after["_mark_us"] == row["_mark_us"] and after["target_path"] is None
    assert not (tmp_path / "wh" / "bronze").exists() and not (tmp_path / "wh" / "staging").exists()
    with pytest.raises(ValueError, match="shop_refunds"):
        warehouse.bronze_for_source("shop_refunds")


def test_invalid_source_stops_before_any_write(spark, sf_dir, tmp_path):
    sources = ShopSources(spark, sf_dir)

    def resolver(name):
        df = sources.table(name)
        return df.drop("amount") if name == "shop_payments" else df

    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.init_control(sources.table("load_control"))
    with pytest.raises(ValueError, match="shop_payments"):
        w.tiered_load(warehouse, resolver)
    assert not (tmp_path / "wh" / "bronze").exists()


def test_replay_daily_loads(spark, sf_dir, duck):
    assert_same_rows(w.replay_daily_loads_job(spark, sf_dir), duck, w.REPLAY_DAILY_LOADS_SQL)


def test_replay_final_bronze_equals_one_load(spark, odd_dir, duck_odd, tmp_path):
    root = str(tmp_path / "replay")
    source = ShopSources(spark, odd_dir).table("shop_orders")
    marks = w.replay_daily_loads(spark, source, "order_id", "updated_at", root)
    assert marks.agg(F.sum("rows_loaded")).first()[0] == source.where("updated_at IS NOT NULL").count()
    assert_same_rows(spark.read.parquet(f"{root}/bronze"), duck_odd, sqlf.bronze_sql("shop_orders"))


def test_backlog_is_empty_after_a_load(spark, sf_dir, tmp_path):
    sources = ShopSources(spark, sf_dir)
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.init_control(sources.table("load_control"))
    w.tiered_load(warehouse, sources)
    backlog = w.load_backlog(warehouse.control_table(), sources)
    assert backlog.agg(F.sum("rows_pending")).first()[0] == 0


def test_register_sources_then_load(spark, sf_dir, tmp_path):
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    specs = [
        w.SourceSpec("shop_categories", "bronze.categories", 1, "category_id"),
        w.SourceSpec("shop_refunds", "bronze.refunds", 2, "refund_id"),
        w.SourceSpec("shop_wishlists", "bronze.wishlists", 2, "wishlist_id", is_active=False),
    ]
    control = w.register_sources(warehouse, specs)
    assert control.schema.simpleString() == (
        "struct<source_table:string,target_table:string,tier:int,watermark_col:string,"
        "primary_key:string,last_loaded_ts:timestamp,is_active:boolean>"
    )
    marks = {r["source_table"]: r["last_loaded_ts"] for r in control.collect()}
    assert {m.year for m in marks.values()} == {1900}
    results = w.tiered_load(warehouse, ShopSources(spark, sf_dir))
    assert sorted(r.source_table for r in results) == ["shop_categories", "shop_refunds"]
    assert w.register_sources(warehouse, specs[:1]).count() == 3


def test_second_warehouse_refresh_gives_same_counts(spark, small_dir, tmp_path):
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    sources = ShopSources(spark, small_dir)
    control = sources.table("load_control")
    first = sorted(tuple(r) for r in w.refresh_warehouse(warehouse, control, sources).collect())
    second = sorted(tuple(r) for r in w.refresh_warehouse(warehouse, control, sources).collect())
    assert first == second and len(first) == 19


def test_failed_load_stops_later_layers(spark, small_dir, tmp_path):
    sources = ShopSources(spark, small_dir)

    def resolver(name):
        if name == "shop_refunds":
            raise RuntimeError("source unavailable")
        return sources(name)

    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.init_control(sources.table("load_control"))
    with pytest.raises(RuntimeError, match="source unavailable"):
        w.tiered_load(warehouse, resolver, validate=False)
    rows = {r["source_table"]: r for r in warehouse.control_rows()}
    # tiers 1 and 2 committed; in tier 3 every source but the failed one committed
    assert rows["shop_orders"]["target_path"] and rows["shop_refunds"]["target_path"] is None
    assert rows["shop_returns"]["target_path"] and rows["shop_inventory_log"]["target_path"]
    with pytest.raises(RuntimeError):
        w.refresh_warehouse(w.Warehouse(spark, str(tmp_path / "wh2")), sources.table("load_control"), resolver)
    assert not (tmp_path / "wh2" / "silver").exists() and not (tmp_path / "wh2" / "gold").exists()


def test_a_load_writes_only_its_batch(spark, tmp_path):
    """One changed row writes one row, an unchanged source nothing, a stop before
    the commit leaves nothing to see, and compaction changes no row."""
    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    w.register_sources(warehouse, [w.SourceSpec("things", "bronze.things", 1, "id")])
    rows = [(1, "a", _ts(2026, 1, 1)), (2, "b", _ts(2026, 1, 1)), (2, "newest", _ts(2026, 1, 2)), (None, "n", _ts(2026, 1, 1))]
    source = lambda _: spark.createDataFrame(rows, "id long, v string, updated_at timestamp")
    written = lambda: {p: spark.read.parquet(p).count() for p in warehouse.load_paths().get(("things", "bronze.things"), [])}
    values = lambda: sorted(r["v"] for r in warehouse.bronze_for_source("things").collect())

    w.prepare_load(warehouse, warehouse.control_rows()[0], source(""), 1)
    assert written() == {}
    w.tiered_load(warehouse, source)
    assert values() == ["a", "n", "newest"]
    rows.append((1, "changed", _ts(2026, 1, 5)))
    first = written()
    w.tiered_load(warehouse, source)
    w.tiered_load(warehouse, source)
    assert sorted((written().items() - first.items()), key=str)[0][1] == 1 and len(written()) == 2
    assert values() == ["changed", "n", "newest"]
    w.compact(warehouse, "things")
    assert list(written().values()) == [3] and values() == ["changed", "n", "newest"]
    rows.append((None, "n2", _ts(2026, 1, 6)))
    w.tiered_load(warehouse, source)
    assert values() == ["changed", "n", "n2", "newest"]


def _things(spark, root):
    warehouse = w.Warehouse(spark, str(root / "wh"))
    w.register_sources(warehouse, [w.SourceSpec("things", "bronze.things", 1, "id"), w.SourceSpec("absent", "bronze.absent", 3, "id")])
    return warehouse


def test_columns_that_the_source_gains_are_kept(spark, tmp_path):
    warehouse = _things(spark, tmp_path)
    old = spark.createDataFrame([(1, _ts(2026, 1, 1)), (2, _ts(2026, 1, 1)), (None, _ts(2026, 1, 1))], "id long, updated_at timestamp")
    new = spark.createDataFrame([(1, "x", _ts(2026, 1, 2)), (None, "y", _ts(2026, 1, 2)), (2, "late", _ts(2026, 1, 1))], "id long, city string, updated_at timestamp")
    w.tiered_load(warehouse, lambda _: old, tiers=[1])
    w.tiered_load(warehouse, lambda _: new, tiers=[1])
    for _ in range(2):
        bronze = warehouse.bronze_for_source("things")
        assert bronze.columns == ["id", "city", "updated_at"]
        assert sorted(((r.id, r.city) for r in bronze.collect()), key=str) == [(1, "x"), (2, None), (None, "y"), (None, None)]
        w.compact(warehouse, "things")


def test_deleted_keys_leave_bronze_until_they_return(spark, tmp_path):
    warehouse = _things(spark, tmp_path)
    source = spark.createDataFrame([(1, "a", _ts(2026, 1, 1)), (2, "b", _ts(2026, 1, 1)), (None, "n", _ts(2026, 1, 1))], "id long, v string, updated_at timestamp")
    w.tiered_load(warehouse, lambda _: source, tiers=[1])
    marks = [r["_mark_us"] for r in warehouse.control_rows()]
    left = {"things": source.where("id = 1")}
    assert [(r.source_table, r.row_key) for r in w.propagate_deletes(warehouse, left).collect()] == [("things", "2")]
    assert w.propagate_deletes(warehouse, left).collect() == []
    assert sorted(r.v for r in warehouse.bronze_for_source("things").collect()) == ["a", "n"]
    assert [r["_mark_us"] for r in warehouse.control_rows()] == marks
    back = spark.createDataFrame([(2, "again", _ts(2026, 1, 5))], source.schema)
    w.tiered_load(warehouse, lambda _: back, tiers=[1])
    assert sorted(r.v for r in warehouse.bronze_for_source("things").collect()) == ["a", "again", "n"]


def test_rows_that_came_late_are_repaired_once(spark, tmp_path):
    warehouse, schema = _things(spark, tmp_path), "id long, v string, updated_at timestamp"
    first = spark.createDataFrame(
        [(1, "old", _ts(2026, 1, 1)), (2, "newest", _ts(2026, 1, 9)), (None, "n", _ts(2026, 1, 1))], schema
    )
    w.tiered_load(warehouse, lambda _: first, tiers=[1])
    marks = [r["_mark_us"] for r in warehouse.control_rows()]
    late = spark.createDataFrame(
        [(1, "new", _ts(2026, 1, 5)), (2, "older", _ts(2026, 1, 5)), (3, "added", _ts(2026, 1, 5)), (4, "no time", None),
         (None, "n", _ts(2026, 1, 1)), (None, "m", _ts(2026, 1, 5)), (None, "m", _ts(2026, 1, 5))], schema
    )
    whole = {"things": first.unionByName(late)}
    repaired = [(r.row_key, r.replaced_updated_at is not None) for r in w.repair_missed(warehouse, whole).collect()]
    assert sorted(repaired, key=str) == [("1", True), ("3", False), (None, False), (None, False), (None, False)]
    for _ in range(2):
        bronze = warehouse.bronze_for_source("things")
        assert bronze.columns == ["id", "v", "updated_at"]
        assert sorted(r.v for r in bronze.collect()) == ["added", "m", "m", "n", "n", "new", "newest"]
        assert w.repair_missed(warehouse, whole).collect() == []
        w.compact(warehouse, "things")
    assert [r["_mark_us"] for r in warehouse.control_rows()] == marks


def test_one_tier_needs_no_other(spark, sf_dir, tmp_path):
    sources, read = ShopSources(spark, sf_dir), []

    def resolver(name):
        read.append(name)
        return sources(name)

    warehouse = w.Warehouse(spark, str(tmp_path / "wh"))
    warehouse.init_control(sources.table("load_control"))
    with pytest.raises(ValueError):
        w.tiered_load(warehouse, resolver, tiers=[2, 9])
    assert warehouse.load_paths() == {}
    w.tiered_load(warehouse, resolver, tiers=["2"])
    assert set(read) == {"shop_orders", "shop_order_items", "shop_payments"}
    assert {r.rows_loaded for r in w.tiered_load(warehouse, resolver, tiers=[2])} == {0}


def test_one_tier_report(spark, sf_dir, duck):
    assert_same_rows(w.load_one_tier_job(spark, sf_dir, "2"), duck, w.LOAD_ONE_TIER_SQL)


def test_publishing_twice_doubles_nothing(spark, small_dir, tmp_path):
    sources, warehouse = ShopSources(spark, small_dir), w.Warehouse(spark, str(tmp_path / "wh"))
    counts = {(r.layer, r.table_name.rpartition(".")[2]): r.row_count for r in w.refresh_warehouse(warehouse, sources.table("load_control"), sources).collect()}
    for _ in range(2):
        found = {(r.schema_name, r.table_name): r for r in w.publish_tables(warehouse).collect()}
        assert {name: r.row_count for name, r in found.items()} == counts
    assert found["bronze", "customers"].column_names == ["customer_id", "name", "city", "updated_at"]
    assert spark.table("bronze.orders").count() == counts["bronze", "orders"]
