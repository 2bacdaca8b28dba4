"""Bringing silver and gold up to date from changed rows alone.

After a bronze load, a rebuild of all nine tables costs as much as the shop's
whole history. ``StarTables`` keeps the same tables and recomputes only what the
load can have changed. Changes carry through: a renamed category reaches its
products, and a customer who arrives after their orders reaches these orders' lines.

Each table is divided into units of rows that are replaced together, such as the
lines of one order. A refresh finds the units that may have changed, recomputes
them from the current rows below, compares them with the stored ones, and stores
those that differ as one more run of the table. Everything else stays unwritten.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.retail import (
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_orders,
    clean_customers,
    clean_order_items,
    clean_orders,
    clean_payments,
    clean_products,
)
from tidemark.plans.warehouse import Warehouse

#: The unit of a row, the run that stored it, how often the table has it since then, and how often
#: that run added it (negative: removed it).
UNIT, RUN, COPIES, TIMES = "_unit", "_run", "_copies", "_times"

#: Of each table, by layer: the unit of a row, a number computed from columns that cleaning leaves as
#: they are. Rows without a key are spread over units by their other columns.
UNITS = {
    "silver": {
        "customers": "coalesce(customer_id, 0)",
        "products": "coalesce(product_id, xxhash64(category_id))",
        "orders": "coalesce(order_id, xxhash64(customer_id, order_date, updated_at))",
        "order_items": "coalesce(order_item_id, xxhash64(order_id, product_id, updated_at))",
        "payments": "coalesce(payment_id, xxhash64(order_id, updated_at))",
    },
    "gold": {
        "dim_customer": "coalesce(customer_id, 0)",
        "dim_product": "coalesce(product_id, xxhash64(category_id))",
        "dim_date": "date_sk",
        "fact_orders": "order_id",
    },
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class UnitTable:
    """A table at ``path`` whose rows are replaced in units, kept as numbered runs."""

    def __init__(self, spark: SparkSession, path: str, unit: str):
        self.spark, self.path, self.unit = spark, path, unit

    def with_unit(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(UNIT, F.expr(f"bigint({self.unit})"))

    def _store(self, part: str, rows: DataFrame, run: int) -> DataFrame:
        """Store a part of a run in place of what an earlier attempt left, and read it back."""
        path = f"{self.path}/{part}/{RUN}={run}"
        rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def read(self, runs: int) -> DataFrame:
        """The rows after the first ``runs`` runs, with their units."""
        stored = self.spark.read.parquet(f"{self.path}/rows").where(F.col(RUN) < runs)
        first, later = stored.where(F.col(RUN) == 0), stored.where(F.col(RUN) > 0)
        newest = later.groupBy(UNIT).agg(F.max(RUN).alias(RUN))
        later = later.where(F.col(COPIES) > 0).join(newest, [UNIT, RUN], "left_semi")
        later = later.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("long"), COPIES)))
        return first.join(newest, UNIT, "left_anti").unionByName(later).drop(RUN, COPIES, TIMES)

    def changes(self, run: int) -> DataFrame:
        """The rows that a run added or removed, with their units and ``_times``."""
        return self.spark.read.parquet(f"{self.path}/rows/{RUN}={run}").where(F.col(TIMES) != 0).drop(COPIES)

    def update(self, run: int, build: Callable[[DataFrame | None], DataFrame], units: DataFrame | None = None) -> None:
        """Store as run ``run`` what differs from the runs before it.

        ``units`` has the units that may have changed, in column ``_unit``; without
        it, all are compared. They are stored first, so that Spark knows how few
        they are and need not shuffle the tables they are looked up in. ``build``
        gets them and returns the current rows of at least these units. A unit that
        differs is stored with its removed rows, so that one pass over old and new rows
        finds both what the table holds now and what has changed.
        """
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        if run == 0:
            self._store("rows", self.with_unit(build(None)).withColumns({COPIES: one, TIMES: one}), 0)
            return
        old = self.read(run)
        if units is None:
            new = self.with_unit(build(None))
        else:
            units = self._store("units", units.select(UNIT).dropna().distinct(), run)
            new = self.with_unit(build(units)).join(units, UNIT, "left_semi")
            old = old.join(units, UNIT, "left_semi")
        both = new.withColumns({COPIES: one, TIMES: one}).unionByName(old.withColumns({COPIES: none, TIMES: -one}))
        rows = both.repartition(UNIT).groupBy(*new.columns).agg(F.sum(COPIES).alias(COPIES), F.sum(TIMES).alias(TIMES))
        differs = F.max(F.abs(TIMES)).over(Window.partitionBy(UNIT)) > 0
        self._store("rows", rows.withColumn("_differs", differs).where("_differs").drop("_differs"), run)


class StarTables:
    """The silver and gold tables of a warehouse, updated in place of being rebuilt.

    They are stored under ``updated`` in the warehouse's folder, with the bronze run
    that they have been brought up to.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.root = f"{warehouse.root}/updated"
        self.tables = {
            name: UnitTable(self.spark, f"{self.root}/{layer}/{name}", unit)
            for layer, tables in UNITS.items()
            for name, unit in tables.items()
        }

    def progress(self) -> tuple[int, int]:
        """The last bronze run that is included, and how many refreshes have been completed."""
        try:
            marks = self.spark.read.schema("bronze_run long").parquet(f"{self.root}/marks")
        except AnalysisException:  # never refreshed
            return 0, 0
        return tuple(marks.agg(F.max("bronze_run"), F.count(F.lit(1))).first())

    def read(self, name: str) -> DataFrame:
        """The current rows of a silver or gold table."""
        return self.tables[name].read(self.progress()[1]).drop(UNIT)

    def refresh(self) -> DataFrame:
        """Include all bronze loads since the last refresh, and report what that changed.

        Returns per table its ``layer``, ``table_name`` and ``row_count``, and the
        rows added and removed; a changed row counts in both. Without a new load,
        nothing is written. A refresh that was stopped is repeated as the same run.
        The first one builds all tables.
        """
        included, run = self.progress()
        newest = self.warehouse.next_run_id() - 1
        if run and newest == included:
            return self._report(run, None)
        self._update_silver(run, included)
        self._update_gold(run)
        self.spark.createDataFrame([(newest,)], "bronze_run long").coalesce(1).write.mode("append").parquet(f"{self.root}/marks")
        return self._report(run + 1, run)

    def _update_silver(self, run: int, included: int) -> None:
        tables = self.warehouse.bronze_tables()
        names = (*UNITS["silver"], "categories")
        missing = [f"shop_{name}" for name in names if f"shop_{name}" not in tables]
        if missing:
            raise ValueError(f"no bronze table was loaded from {', '.join(missing)}")
        bronze = {name: tables[f"shop_{name}"] for name in names}
        changed = self.warehouse.loaded_since(included, {f"shop_{name}": bronze[name] for name in names}) if run else {}
        clean = {
            "customers": clean_customers,
            "products": lambda products: clean_products(products, bronze["categories"]),
            "orders": clean_orders,
            "order_items": clean_order_items,
            "payments": clean_payments,
        }

        def update(name: str) -> None:
            table = self.tables[name]

            def build(units: DataFrame | None) -> DataFrame:
                if units is None:
                    return clean[name](bronze[name])
                return clean[name](table.with_unit(bronze[name]).join(units, UNIT, "left_semi").drop(UNIT))

            units = table.with_unit(changed[f"shop_{name}"]).select(UNIT) if run else None
            if run and name == "products":
                renamed = bronze[name].join(changed["shop_categories"].select("category_id"), "category_id", "left_semi")
                units = units.unionByName(table.with_unit(renamed).select(UNIT))
            table.update(run, build, units)

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(update, clean))

    def _update_gold(self, run: int) -> None:
        silver = {name: self.tables[name].read(run + 1) for name in UNITS["silver"]}

        def update_dimension(name: str, source: str, build: Callable[[DataFrame], DataFrame]) -> None:
            def rows(units: DataFrame | None) -> DataFrame:
                return build(silver[source] if units is None else silver[source].join(units, UNIT, "left_semi"))

            self.tables[name].update(run, rows, self.tables[source].changes(run) if run else None)

        update_dimension("dim_customer", "customers", build_dim_customer)
        update_dimension("dim_product", "products", build_dim_product)
        self.tables["dim_date"].update(run, lambda _: build_dim_date(self.spark, orders=silver["orders"]))

        dimensions = [self.tables[name].read(run + 1) for name in ("dim_customer", "dim_product")]

        def fact(units: DataFrame | None) -> DataFrame:
            parts = [silver[name] for name in ("orders", "order_items", "payments")]
            if units is not None:
                ids = units.withColumnRenamed(UNIT, "order_id")
                parts = [part.join(ids, "order_id", "left_semi") for part in parts]
            return build_fact_orders(*parts, *dimensions)

        self.tables["fact_orders"].update(run, fact, self._changed_orders(run, silver) if run else None)

    def _changed_orders(self, run: int, silver: dict[str, DataFrame]) -> DataFrame:
        """Orders whose lines in the fact may differ, as units.

        Beside changed orders, lines and payments these are orders of customers and
        products that have entered or left their dimension. The fact holds only
        keys of these, so a new name alters nothing.
        """
        def moved(name: str, key: str) -> DataFrame:
            counts = self.tables[name].changes(run).groupBy(key).agg(F.sum(TIMES).alias(TIMES))
            return counts.where(F.col(TIMES) != 0).select(key)

        ids = [self.tables[name].changes(run).select("order_id") for name in ("orders", "order_items", "payments")]
        ids.append(silver["orders"].join(moved("dim_customer", "customer_id"), "customer_id", "left_semi").select("order_id"))
        ids.append(silver["order_items"].join(moved("dim_product", "product_id"), "product_id", "left_semi").select("order_id"))
        return _union(ids).withColumnRenamed("order_id", UNIT)

    def _report(self, runs: int, run: int | None) -> DataFrame:
        zero, parts = F.lit(0).cast("long"), []
        for layer, names in UNITS.items():
            for name in names:
                label = [F.lit(layer).alias("layer"), F.lit(name).alias("table_name")]
                rows = self.tables[name].read(runs).agg(F.count(F.lit(1)).alias("row_count"))
                parts.append(rows.select(*label, "row_count", zero.alias("rows_added"), zero.alias("rows_removed")))
                if run is not None:
                    added, removed = F.greatest(TIMES, zero), F.greatest(-F.col(TIMES), zero)
                    changes = self.tables[name].changes(run).agg(F.sum(added).alias("rows_added"), F.sum(removed).alias("rows_removed"))
                    parts.append(changes.select(*label, zero.alias("row_count"), "rows_added", "rows_removed"))
        return _union(parts).groupBy("layer", "table_name").agg(*(F.sum(c).alias(c) for c in ("row_count", "rows_added", "rows_removed")))
