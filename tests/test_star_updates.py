"""Silver and gold after updates from changed rows, against rebuilds of all tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_literal
from tidemark.plans.star_updates import UNITS, StarTables, UnitTable
from tidemark.plans.warehouse import Warehouse, propagate_deletes, refresh_gold, refresh_silver, tiered_load
from tidemark.sources.tables import new_run_dir, table_scan


def rows(df, columns):
    return Counter(map(tuple, df.select(columns).collect()))


def check_against_rebuild(star, before, report):
    """Compare all tables with a rebuild, and the report with what changed since ``before``."""
    refresh_silver(star.warehouse)
    refresh_gold(star.warehouse)
    now = {}
    for row in report:
        layer, name = row["layer"], row["table_name"]
        rebuilt = star.spark.read.parquet(star.warehouse.layer_path(layer, name))
        now[name] = rows(star.read(name), rebuilt.columns)
        assert now[name] == rows(rebuilt, rebuilt.columns), name
        old = before.get(name, Counter())
        expected = (now[name].total(), (now[name] - old).total(), (old - now[name]).total())
        assert (row["row_count"], row["rows_added"], row["rows_removed"]) == expected, name
    assert len(now) == sum(map(len, UNITS.values()))
    return now


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_updates_end_where_a_rebuild_does(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    warehouse = Warehouse(spark, new_run_dir(spark, "star"))
    warehouse.init_control(table_scan(spark, source_dir, "load_control"))
    early = F.col("updated_at") <= ts_literal("2026-05-01 00:00:00")
    tiered_load(warehouse, lambda name: table_scan(spark, source_dir, name).where(early), tiers=[1, 2])
    star = StarTables(warehouse)
    first = check_against_rebuild(star, {}, star.refresh().collect())

    tiered_load(warehouse, lambda name: table_scan(spark, source_dir, name), tiers=[1, 2])
    second = check_against_rebuild(star, first, star.refresh().collect())
    again = star.refresh().collect()
    assert star.progress()[1] == 2
    assert all(row["rows_added"] == row["rows_removed"] == 0 < row["row_count"] for row in again)

    orders = table_scan(spark, source_dir, "shop_orders").where("order_id % 5 > 0")
    customers = table_scan(spark, source_dir, "shop_customers").where("customer_id % 7 > 0")
    assert propagate_deletes(warehouse, {"shop_orders": orders, "shop_customers": customers}).count() > 0
    check_against_rebuild(star, second, star.refresh().collect())


def test_a_changed_unit_is_stored_once(spark, tmp_path):
    """Old and new rows of a unit lie in one place; equal rows keep their number."""
    table = UnitTable(spark, str(tmp_path / "table"), "id")
    schema = "id long, name string"
    first = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, "d")]
    second = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (4, "e"), (5, "f"), (5, "f")]
    for run, given in enumerate((first, second)):
        table.update(run, lambda _, given=given: spark.createDataFrame(given, schema))
        assert rows(table.read(run + 1), ["id", "name"]) == Counter(given)
    changes = {(r.id, r.name): r["_times"] for r in table.changes(1).collect()}
    assert changes == {(1, "a"): 1, (3, "c"): -1, (4, "d"): -1, (4, "e"): 1, (5, "f"): 2}
    assert [folder.name for folder in (tmp_path / "table").iterdir()] == ["rows"]
