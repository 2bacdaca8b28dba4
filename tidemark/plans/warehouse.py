"""Bronze loading by high-water mark, the control history, and layer refreshes.

Layout under a warehouse root (any Hadoop-compatible path):

* ``control/`` - append-only control history: the seven control columns plus
  ``target_path`` (the folder of the load that set the mark) and ``run_id``.
  The current state is the newest row per (source, target); each commit is a
  small file in its own folder, so loads of one tier can commit side by side.
* ``bronze/<target>/<token>/`` - the batch of one load, written once, with the
  newest row of each key. Row count and new mark derive from this one copy, so a
  row arriving in the source during a load can never raise the mark without being
  loaded. A load writes its batch and nothing else, however large the table has
  grown. Readers take the loads that the control history names, the newer ones
  first; columns that the source has gained since are NULL in the older ones.
  Keys deleted at the source are loads too, of rows that say so. ``compact``
  replaces all loads by one when reading has become slow.
* ``silver/<table>/`` and ``gold/<table>/`` - rebuilt in place by refreshes.

A load writes its data first and commits the control row second. A failure in
between leaves a folder that no control row names, so the rerun repeats the
interrupted load and ends exactly as an uninterrupted run. This assumes one
writer per warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.cleaning import any_null, latest_per_key
from tidemark.operators.incremental import (
    CONTROL_COLUMNS,
    DELETED,
    LOAD,
    advance_watermark,
    control_current_state,
    current_rows,
    dedupe_batch,
    high_watermark,
    incremental_scan,
    parse_keys,
    tier_tables,
    watermark_micros,
)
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
from tidemark.plans import sql_fragments as sqlf
from tidemark.sources.schemas import SHOP_KEYS, SHOP_TABLES
from tidemark.sources.tables import ShopSources, new_run_dir, overwrite_table, row_counts, table_scan
from tidemark.sources.validation import invalid_sources, validate_sources

HISTORY_SCHEMA = (
    "source_table string, target_table string, tier int, watermark_col string, "
    "primary_key string, _mark_us bigint, is_active boolean, target_path string, run_id bigint"
)

HISTORY_READ_SCHEMA = (
    "source_table string, target_table string, tier int, watermark_col string, "
    "primary_key string, last_loaded_ts timestamp, is_active boolean, target_path string, run_id bigint"
)

#: How many rows of the source a loaded row stands for.
PULLED = "_pulled"
#: The watermark of the row that a repaired row replaced.
REPLACED = "_replaced"
#: Begins the folder names of compacted tables, which replace all earlier loads.
FULL = "full-"

SourceResolver = Callable[[str], DataFrame]


def _token() -> str:
    return uuid.uuid4().hex


class Warehouse:
    """The folders and control history of one warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths

    @property
    def control_dir(self) -> str:
        return f"{self.root}/control"

    def layer_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # ------------------------------------------------------------ control

    def history(self) -> DataFrame:
        """Every committed control row, partitioned by ``run_id``. Read with the
        history's own schema, so the small commit files need no footer reads."""
        return self.spark.read.schema(HISTORY_READ_SCHEMA).parquet(self.control_dir)

    def has_history(self) -> bool:
        try:
            self.history()
            return True
        except AnalysisException:
            return False

    def current_control(self) -> DataFrame:
        """The current control state: newest history row per (source, target)."""
        return control_current_state(self.history())

    def control_table(self) -> DataFrame:
        """The current control state with just the seven control columns."""
        return self.current_control().select(*CONTROL_COLUMNS)

    def _write_history(self, rows: list[dict], label: str) -> None:
        """Append control rows to the history (one writer per warehouse)."""
        frame = self.spark.createDataFrame(
            [tuple(r[c] for c in ("source_table", "target_table", "tier", "watermark_col",
                                  "primary_key", "_mark_us", "is_active", "target_path", "run_id"))
             for r in rows],
            HISTORY_SCHEMA,
        )
        frame = frame.select(
            "source_table", "target_table", "tier", "watermark_col", "primary_key",
            F.timestamp_micros("_mark_us").alias("last_loaded_ts"),
            "is_active", "target_path", "run_id",
        )
        frame.coalesce(1).write.mode("append").partitionBy("run_id").parquet(self.control_dir)

    def init_control(self, control: DataFrame) -> None:
        """Start the history from a control table (run 0) unless one exists."""
        if self.has_history():
            return
        start = control.select(
            *CONTROL_COLUMNS[:5],
            F.unix_micros("last_loaded_ts").alias("_mark_us"),
            "is_active",
        ).collect()
        rows = [dict(r.asDict(), target_path=None, run_id=0) for r in start]
        self._write_history(rows, "init")

    def control_rows(self) -> list[dict]:
        """Current control rows as dicts, marks as epoch microseconds.

        The control table holds one row per source, so it is small enough to
        bring to the driver; no data rows ever are.
        """
        cur = self.current_control().select(
            *CONTROL_COLUMNS[:5],
            F.unix_micros("last_loaded_ts").alias("_mark_us"),
            "is_active", "target_path", "run_id",
        )
        return [r.asDict() for r in cur.collect()]

    def next_run_id(self) -> int:
        return max(r["run_id"] for r in self.control_rows()) + 1

    def load_paths(self) -> dict[tuple[str, str], list[str]]:
        """The folders of the committed loads of each (source, target), oldest
        first, from the newest compaction on. One row per load reaches the driver."""
        loads = self.history().where(F.col("target_path").isNotNull())
        paths: dict[tuple[str, str], list[str]] = {}
        for r in loads.select("source_table", "target_table", "target_path", "run_id").orderBy("run_id", "last_loaded_ts").collect():
            own = paths.setdefault((r["source_table"], r["target_table"]), [])
            if r["target_path"].rpartition("/")[2].startswith(FULL):
                own.clear()
            own.append(r["target_path"])
        return paths

    def bronze_tables(self, with_load: bool = False) -> dict[str, DataFrame]:
        """The current rows of every loaded source, by source table.

        The last load wins per key; rows with a NULL key all stay. The columns
        are those of the last load and then any that only older ones have.
        ``with_load`` adds the run that loaded each row as column ``_load``.
        """
        paths, tables = self.load_paths(), {}
        for r in self.control_rows():
            own = paths.get((r["source_table"], r["target_table"]))
            if own:
                oldest, newer = self.spark.read.parquet(own[0]), None
                columns = oldest.columns
                if len(own) > 1:
                    newer = self.spark.read.option("mergeSchema", True).parquet(*own[1:])
                    columns = [*self.spark.read.parquet(own[-1]).columns, *newer.columns, *columns]
                rows = current_rows(oldest, newer, parse_keys(r["primary_key"]))
                own_columns = [c for c in dict.fromkeys(columns) if c not in (LOAD, PULLED, DELETED, REPLACED)]
                tables[r["source_table"]] = rows.select(*own_columns, *([LOAD] if with_load else []))
        return tables

    def bronze(self, target_table: str) -> DataFrame:
        """The current rows of a bronze table; raises if it was never written."""
        tables = self.bronze_tables()
        for r in self.control_rows():
            if r["target_table"] == target_table and r["source_table"] in tables:
                return tables[r["source_table"]]
        raise ValueError(f"bronze table {target_table} does not exist")

    def bronze_for_source(self, source_table: str) -> DataFrame:
        return _bronze_reader(self)(source_table)

    def loaded_since(self, run_id: int, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """All rows that loads after run ``run_id`` stored for the sources in ``tables``,
        with the columns of these. Rows that only mark a key as deleted are among them,
        NULL elsewhere."""
        loads = self.history().where((F.col("run_id") > run_id) & F.col("target_path").isNotNull())
        paths: dict[str, set[str]] = {}
        for source, path in loads.select("source_table", "target_path").collect():
            paths.setdefault(source, set()).add(path)
        found = {}
        for name, table in tables.items():
            rows = self.spark.createDataFrame([], table.schema)
            if name in paths:
                stored = self.spark.read.option("mergeSchema", True).parquet(*sorted(paths[name]))
                rows = rows.unionByName(stored, allowMissingColumns=True)
            found[name] = rows.select(table.columns)
        return found


@dataclass
class LoadResult:
    """What one load did. Marks are epoch microseconds."""

    source_table: str
    target_table: str
    tier: int
    rows_loaded: int
    old_mark_us: int | None
    new_mark_us: int | None
    target_path: str | None
    committed: bool = False


class PendingLoad:
    """A load whose bronze data is written but whose mark is not yet committed."""

    def __init__(self, warehouse: Warehouse, row: dict, result: LoadResult, run_id: int):
        self.warehouse = warehouse
        self.row = row
        self.result = result
        self.run_id = run_id

    def commit(self) -> LoadResult:
        """Store the new mark and the load's folder; a no-op for an empty batch."""
        res = self.result
        if res.rows_loaded > 0:
            row = dict(self.row)
            row["_mark_us"] = res.new_mark_us
            row["target_path"] = res.target_path
            row["run_id"] = self.run_id
            self.warehouse._write_history([row], row["source_table"])
        res.committed = True
        return res


def prepare_load(warehouse: Warehouse, row: dict, source: DataFrame, run_id: int) -> PendingLoad:
    """Pull the batch above the row's mark and write it as a new load.

    The load holds the newest row per key and every NULL-key row. The number of
    rows pulled and the largest watermark are computed from the written copy, so
    they describe exactly what readers get. An empty batch writes nothing.
    """
    spark = warehouse.spark
    wm = row["watermark_col"]
    old_mark = row["_mark_us"]
    batch = incremental_scan(source, wm, old_mark)
    base = LoadResult(row["source_table"], row["target_table"], row["tier"], 0, old_mark, old_mark,
                      row["target_path"])
    if batch.isEmpty():
        return PendingLoad(warehouse, row, base, run_id)

    path = warehouse.layer_path("bronze", f"{row['target_table']}/{_token()}")
    newest = latest_per_key(batch, parse_keys(row["primary_key"]), wm, null_keys="keep", count_col=PULLED)
    newest.withColumn(LOAD, F.lit(run_id).cast("bigint")).write.mode("errorifexists").option("compression", "zstd").parquet(path)
    written = spark.read.parquet(path)
    stats = written.agg(F.sum(PULLED).alias("n"), F.max(watermark_micros(written, wm)).alias("mx")).first()
    new_mark = stats["mx"] if old_mark is None else max(old_mark, stats["mx"])
    result = LoadResult(row["source_table"], row["target_table"], row["tier"], stats["n"], old_mark, new_mark, path)
    return PendingLoad(warehouse, row, result, run_id)


def commit_loads(warehouse: Warehouse, pending: list[PendingLoad]) -> list[LoadResult]:
    """Commit the marks of several written loads in one control-history write."""
    rows = []
    for p in pending:
        res = p.result
        if res.rows_loaded > 0:
            rows.append(dict(p.row, _mark_us=res.new_mark_us, target_path=res.target_path, run_id=p.run_id))
        res.committed = True
    if rows:
        warehouse._write_history(rows, "tier")
    return [p.result for p in pending]


def incremental_load(warehouse: Warehouse, row: dict, source: DataFrame, run_id: int) -> LoadResult:
    """Load one source into bronze: pull above the mark, dedupe, upsert, advance the mark."""
    return prepare_load(warehouse, row, source, run_id).commit()


def compact(warehouse: Warehouse, source_table: str) -> None:
    """Write the current rows of a bronze table as one load that replaces all earlier ones.

    Call it when many small loads have made reading slow. The mark stays, and
    so do the old folders, for readers that have already begun.
    """
    row = next(r for r in warehouse.control_rows() if r["source_table"] == source_table)
    run_id = warehouse.next_run_id()
    path = warehouse.layer_path("bronze", f"{row['target_table']}/{FULL}{_token()}")
    warehouse.bronze_for_source(source_table).withColumn(LOAD, F.lit(run_id).cast("bigint")).write.parquet(path)
    warehouse._write_history([dict(row, target_path=path, run_id=run_id)], "compact")


def propagate_deletes(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Remove from bronze the rows whose key the source no longer has.

    ``sources`` holds the sources to compare, whole, by name; only their keys are
    read. Watermarks play no part, so a deleted row is found however old it is.
    The removed keys are written as one more load that marks them as deleted, and
    a later load can bring a key back. NULL-key rows and all marks stay. Returns
    ``source_table``, ``row_key`` (the key as text) and ``updated_at`` (the row's
    watermark in bronze) of the removed rows; a second run removes nothing.
    """
    spark, run_id = warehouse.spark, warehouse.next_run_id()
    tables, removed = warehouse.bronze_tables(), spark.createDataFrame([], "source_table string, row_key string, updated_at timestamp")
    rows = []
    for r in warehouse.control_rows():
        name = r["source_table"]
        if name not in sources or name not in tables:
            continue
        keys, wm = parse_keys(r["primary_key"]), r["watermark_col"]
        known = tables[name].select(*keys, wm).dropna(subset=keys)
        path = warehouse.layer_path("bronze", f"{r['target_table']}/{_token()}")
        gone = known.join(sources[name].select(*keys).distinct(), keys, "left_anti")
        gone = gone.select(*(F.col(f.name) if f.name in gone.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in tables[name].schema))
        gone.withColumns({LOAD: F.lit(run_id).cast("bigint"), DELETED: F.lit(True)}).write.parquet(path)
        gone = spark.read.parquet(path)
        if not gone.isEmpty():
            rows.append(dict(r, target_path=path, run_id=run_id))
            removed = removed.unionByName(gone.select(F.lit(name).alias("source_table"), F.concat_ws(",", *keys).alias("row_key"), F.col(wm).cast("timestamp").alias("updated_at")))
    if rows:
        warehouse._write_history(rows, "deletes")
    return removed


def _missed_rows(bronze: DataFrame, source: DataFrame, keys: Sequence[str], watermark_col: str) -> DataFrame:
    """The rows that bronze lacks against one load of the whole source, with ``_replaced``."""
    image = latest_per_key(source.where(F.col(watermark_col).isNotNull()), keys, watermark_col, null_keys="keep")
    shared = [c for c in image.columns if c in bronze.columns]
    mark = bronze.schema[watermark_col].dataType
    own = bronze.dropna(subset=keys).select(*keys, F.struct(*shared).alias("_own"))
    found = image.dropna(subset=keys).withColumn("_new", F.struct(*shared)).join(own, keys, "left")
    old = F.col(f"_own.{watermark_col}")
    differs = (F.col(watermark_col) == old) & ~F.col("_new").eqNullSafe(F.col("_own"))
    keyed = found.where(F.col("_own").isNull() | (F.col(watermark_col) > old) | differs)
    keyed = keyed.select(*image.columns, old.alias(REPLACED))
    unkeyed = image.where(any_null(keys)).select(*shared).exceptAll(bronze.where(any_null(keys)).select(*shared))
    return keyed.unionByName(unkeyed.withColumn(REPLACED, F.lit(None).cast(mark)), allowMissingColumns=True)


def repair_missed(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Load the rows that loads by watermark skip for good, as they reached the source late.

    ``sources`` holds the sources to compare, whole, by name. Bronze then has what
    one load of the whole source gives: a missing key is added, an outdated row is
    replaced whole, and a bronze row newer than the source's stays. NULL-key rows
    are added as often as bronze lacks them; rows without a watermark stay out.
    Only the repaired rows are written, as one more load per table, and all marks
    stay. A column that bronze doesn't have yet is no reason to replace a row.
    Returns ``source_table``, ``row_key`` (the key as text), ``updated_at`` and
    ``replaced_updated_at`` (NULL for an added row) of the rows written.
    """
    spark, run_id = warehouse.spark, warehouse.next_run_id()
    tables, rows = warehouse.bronze_tables(), []
    repaired = spark.createDataFrame([], "source_table string, row_key string, updated_at timestamp, replaced_updated_at timestamp")
    for r in warehouse.control_rows():
        name = r["source_table"]
        if name not in sources or name not in tables:
            continue
        keys, wm = parse_keys(r["primary_key"]), r["watermark_col"]
        path = warehouse.layer_path("bronze", f"{r['target_table']}/{_token()}")
        missed = _missed_rows(tables[name], sources[name], keys, wm)
        missed.withColumn(LOAD, F.lit(run_id).cast("bigint")).write.parquet(path)
        missed = spark.read.parquet(path)
        if not missed.isEmpty():
            rows.append(dict(r, target_path=path, run_id=run_id))
            key = F.when(~any_null(keys), F.concat_ws(",", *keys))
            repaired = repaired.unionByName(missed.select(
                F.lit(name).alias("source_table"), key.alias("row_key"), F.col(wm).cast("timestamp").alias("updated_at"),
                F.col(REPLACED).cast("timestamp").alias("replaced_updated_at"),
            ))
    if rows:
        warehouse._write_history(rows, "repair")
    return repaired


def _active_tiers(rows: list[dict]) -> list[int]:
    return sorted({r["tier"] for r in rows if r["is_active"]})


def tiered_load(
    warehouse: Warehouse,
    sources: SourceResolver,
    parallelism: int = 4,
    validate: bool = True,
    tiers: Sequence[int | str] | None = None,
) -> list[LoadResult]:
    """Load every active source, lower tiers first.

    Tables of one tier load concurrently (``parallelism`` Spark jobs at a
    time) and all finish before the next tier starts; the marks of the
    tier's written loads are then committed together, in one
    control-history write. A failure stops the later tiers and leaves their
    marks. With ``validate``, the sources are first checked against their
    declared schemas and nothing is written if one fails. ``tiers`` picks some
    tiers only; the sources of others, like inactive ones, are then never read.
    Asking for a tier with no active row raises ``ValueError`` before anything is
    written.
    """
    rows = warehouse.control_rows()
    tiers = _active_tiers(rows) if tiers is None else sorted({int(tier) for tier in tiers})
    active = [r for r in rows if r["is_active"] and r["tier"] in tiers]
    if missing := set(tiers) - {r["tier"] for r in active}:
        raise ValueError(f"no active tables found for tier {min(missing)}")
    if validate:
        report = validate_sources(warehouse.spark, active, sources, count_rows=False)
        bad = invalid_sources(report)
        if bad:
            raise ValueError(f"sources failed validation, nothing loaded: {sorted(bad)}")
    run_id = max(r["run_id"] for r in rows) + 1
    results: list[LoadResult] = []
    for tier in tiers:
        tier_rows = [r for r in active if r["tier"] == tier]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [
                pool.submit(lambda r=r: prepare_load(warehouse, r, sources(r["source_table"]), run_id))
                for r in tier_rows
            ]
            pending, errors = [], []
            for f in futures:
                try:
                    pending.append(f.result())
                except Exception as exc:
                    errors.append(exc)
        results.extend(commit_loads(warehouse, pending))
        if errors:
            raise errors[0]
    return results


LOAD_RESULT_SCHEMA = "tier int, source_table string, rows_loaded bigint, _mark_us bigint"


def load_results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    """The per-source outcome of a tiered load: rows pulled and the stored mark."""
    frame = spark.createDataFrame(
        [(r.tier, r.source_table, r.rows_loaded, r.new_mark_us) for r in results], LOAD_RESULT_SCHEMA
    )
    return frame.select(
        "tier", "source_table", "rows_loaded", F.timestamp_micros("_mark_us").alias("new_mark")
    )


# Mark every newly registered source starts from: load everything.
INITIAL_MARK = "1900-01-01 00:00:00"


@dataclass
class SourceSpec:
    """One source to load: where from, where to, in which tier, by what."""

    source_table: str
    target_table: str
    tier: int
    primary_key: str
    watermark_col: str = "updated_at"
    is_active: bool = True


def register_sources(warehouse: Warehouse, specs: list[SourceSpec]) -> DataFrame:
    """Start a warehouse's control history with one row per source.

    Every mark starts at 1900-01-01 UTC. Does nothing to a warehouse that
    already has a history. Returns the current control table.
    """
    from tidemark.functions.columns import epoch_micros

    if not warehouse.has_history():
        mark = epoch_micros(INITIAL_MARK)
        rows = [
            dict(source_table=s.source_table, target_table=s.target_table, tier=s.tier,
                 watermark_col=s.watermark_col, primary_key=s.primary_key, _mark_us=mark,
                 is_active=s.is_active, target_path=None, run_id=0)
            for s in specs
        ]
        warehouse._write_history(rows, "init")
    return warehouse.control_table()


# ---------------------------------------------------------------- silver and gold

SILVER_TABLES = ["customers", "products", "orders", "order_items", "payments"]
GOLD_TABLES = ["dim_customer", "dim_product", "dim_date", "fact_orders"]


def write_tables(tables: dict[str, tuple[DataFrame, str]], parallelism: int = 4) -> None:
    """Overwrite several independent tables, as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(overwrite_table, df, path) for df, path in tables.values()]
        for f in futures:
            f.result()


def _bronze_reader(warehouse: Warehouse) -> Callable[[str], DataFrame]:
    tables = warehouse.bronze_tables()

    def read(source_table: str) -> DataFrame:
        if source_table not in tables:
            raise ValueError(f"no bronze table was loaded from {source_table}")
        return tables[source_table]

    return read


def refresh_silver(warehouse: Warehouse) -> DataFrame:
    """Rebuild the five silver tables from bronze and report their row counts.

    Tier-3 bronze tables are not read. A missing bronze table raises an error
    naming it, before anything is written. The five tables are written as
    concurrent jobs; counts are read back from the written tables.
    """
    b = _bronze_reader(warehouse)
    frames = {
        "customers": clean_customers(b("shop_customers")),
        "products": clean_products(b("shop_products"), b("shop_categories")),
        "orders": clean_orders(b("shop_orders")),
        "order_items": clean_order_items(b("shop_order_items")),
        "payments": clean_payments(b("shop_payments")),
    }
    write_tables({n: (df, warehouse.layer_path("silver", n)) for n, df in frames.items()})
    return row_counts({name: warehouse.spark.read.parquet(warehouse.layer_path("silver", name))
                       for name in SILVER_TABLES})


def silver(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.read.parquet(warehouse.layer_path("silver", name))


def refresh_gold(warehouse: Warehouse, start=None, end=None) -> DataFrame:
    """Rebuild the four gold tables from silver and report their row counts.

    The calendar spans the silver order dates unless ``start`` and ``end``
    are given. The four tables are written as concurrent jobs.
    """
    spark = warehouse.spark

    def s(name: str) -> DataFrame:
        return silver(warehouse, name)

    dim_customer = build_dim_customer(s("customers"))
    dim_product = build_dim_product(s("products"))
    frames = {
        "dim_customer": dim_customer,
        "dim_product": dim_product,
        "dim_date": build_dim_date(spark, start, end, orders=s("orders")),
        "fact_orders": build_fact_orders(s("orders"), s("order_items"), s("payments"),
                                         dim_customer, dim_product),
    }
    write_tables({n: (df, warehouse.layer_path("gold", n)) for n, df in frames.items()})
    return row_counts({name: spark.read.parquet(warehouse.layer_path("gold", name))
                       for name in GOLD_TABLES})


def refresh_warehouse(
    warehouse: Warehouse, control: DataFrame, sources: SourceResolver, start=None, end=None
) -> DataFrame:
    """Tiered bronze load, then the silver refresh, then the gold refresh.

    A failed step raises and stops the later ones. Returns one row per
    written table: layer, name and row count after the run.
    """
    warehouse.init_control(control)
    tiered_load(warehouse, sources)
    silver_counts = refresh_silver(warehouse)
    gold_counts = refresh_gold(warehouse, start, end)
    tables = warehouse.bronze_tables()
    bronze = {r["target_table"]: tables[r["source_table"]] for r in warehouse.control_rows() if r["source_table"] in tables}
    parts = [row_counts(bronze).withColumn("layer", F.lit("bronze"))] if bronze else []
    parts += [silver_counts.withColumn("layer", F.lit("silver")),
              gold_counts.withColumn("layer", F.lit("gold"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("layer", "table_name", "row_count")


def publish_tables(warehouse: Warehouse) -> DataFrame:
    """Make the tables of all layers readable by name, such as ``gold.fact_orders``.

    Creates the schemas ``silver`` and ``gold`` and those named in the control
    table's targets where they are missing, and points external tables of the
    session's catalog at the warehouse. Silver and gold tables are read where they
    lie. The current rows of each bronze table are written to a new folder first,
    so a table that is being read keeps its files. Publishing again replaces the
    tables; others in these schemas stay. Returns ``schema_name``, ``table_name``,
    ``column_names`` and ``row_count`` as the named tables have them.
    """
    spark, bronze = warehouse.spark, warehouse.bronze_tables()
    loaded = {r["target_table"]: bronze[r["source_table"]] for r in warehouse.control_rows() if r["source_table"] in bronze}
    paths = {name: warehouse.layer_path("published", f"{name}/{_token()}") for name in loaded}
    write_tables({name: (df, paths[name]) for name, df in loaded.items()})
    paths |= {f"{layer}.{name}": warehouse.layer_path(layer, name) for layer, names in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)) for name in names}
    found = []
    for full_name, path in paths.items():
        schema, _, name = full_name.rpartition(".")
        schema = schema or "bronze"
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
        spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
        spark.sql(f"CREATE TABLE `{schema}`.`{name}` USING parquet LOCATION '{path}'")
        table = spark.table(f"`{schema}`.`{name}`")
        found.append((schema, name, table.columns, table.count()))
    return spark.createDataFrame(found, "schema_name string, table_name string, column_names array<string>, row_count bigint")


def initial_load(batch: DataFrame, keys, watermark_col: str, path: str) -> bool:
    """Create a bronze table at ``path`` from the first non-empty batch.

    Keeps one row per non-NULL key (newest, ties to the greatest remaining
    columns) and every NULL-key row. Returns False, creating nothing, when the
    batch is empty.
    """
    if batch.isEmpty():
        return False
    dedupe_batch(batch, parse_keys(keys), watermark_col).write.mode("errorifexists").parquet(path)
    return True


# ---------------------------------------------------------------- jobs


def _fresh_warehouse(spark: SparkSession, source_dir: str, label: str) -> tuple[Warehouse, ShopSources]:
    """An empty warehouse under the shared root, started from the source folder's control table."""
    warehouse = Warehouse(spark, new_run_dir(spark, label))
    warehouse.init_control(table_scan(spark, source_dir, "load_control"))
    return warehouse, ShopSources(spark, source_dir)


def incremental_load_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the customer source into an empty bronze from its control row."""
    warehouse, sources = _fresh_warehouse(spark, source_dir, "incremental-load")
    row = next(r for r in warehouse.control_rows() if r["source_table"] == "shop_customers")
    res = incremental_load(warehouse, row, sources("shop_customers"), warehouse.next_run_id())
    return spark.createDataFrame([(res.source_table, res.rows_loaded)], "source_table string, rows_loaded bigint")


def tiered_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, sources = _fresh_warehouse(spark, source_dir, "tiered-load")
    return load_results_frame(spark, tiered_load(warehouse, sources))


def load_one_tier_job(spark: SparkSession, source_dir: str, tier: int | str = 2) -> DataFrame:
    """Load the sources of one tier; the control table afterwards, with the rows pulled from each source loaded."""
    warehouse, sources = _fresh_warehouse(spark, source_dir, "one-tier")
    results = tiered_load(warehouse, sources, tiers=[tier])
    pulled = spark.createDataFrame([(r.source_table, r.target_table, r.rows_loaded) for r in results], "source_table string, target_table string, rows_loaded bigint")
    control = warehouse.control_table().join(pulled, ["source_table", "target_table"], "left")
    return control.select("source_table", "tier", "rows_loaded", "last_loaded_ts")


def publish_named_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a warehouse and publish the tables of its three layers by name."""
    warehouse = Warehouse(spark, new_run_dir(spark, "publish"))
    refresh_warehouse(warehouse, table_scan(spark, source_dir, "load_control"), ShopSources(spark, source_dir))
    return publish_tables(warehouse)


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames, computed on the cluster."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _loaded_state(warehouse: Warehouse) -> tuple[dict, dict, dict]:
    """Marks and bronze tables by source, and the folders of all loads."""
    marks = {r["source_table"]: r["_mark_us"] for r in warehouse.control_rows()}
    return marks, warehouse.bronze_tables(), warehouse.load_paths()


def repeat_load_noop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the tiered load twice over unchanged sources; describe the second run."""
    warehouse, sources = _fresh_warehouse(spark, source_dir, "repeat-load")
    tiered_load(warehouse, sources)
    before, tables_before, paths_before = _loaded_state(warehouse)
    second = tiered_load(warehouse, sources)
    after, tables_after, paths_after = _loaded_state(warehouse)
    out = []
    for res in second:
        name = res.source_table
        unchanged = paths_before == paths_after or _same_rows(tables_before[name], tables_after[name])
        out.append((name, res.rows_loaded, before[name] == after[name], unchanged))
    return spark.createDataFrame(
        out, "source_table string, rows_loaded bigint, mark_unchanged boolean, bronze_unchanged boolean"
    )


def bronze_state(warehouse: Warehouse) -> DataFrame:
    """Per active source: rows in its bronze table and its stored mark."""
    rows = [r for r in warehouse.control_rows() if r["is_active"]]
    marks = warehouse.spark.createDataFrame(
        [(r["source_table"], r["_mark_us"]) for r in rows], "source_table string, _mark_us bigint"
    ).select("source_table", F.timestamp_micros("_mark_us").alias("final_mark"))
    tables = warehouse.bronze_tables()
    written = {r["source_table"]: tables[r["source_table"]] for r in rows if r["source_table"] in tables}
    if not written:
        return marks.select("source_table", F.lit(0).cast("bigint").alias("bronze_rows"), "final_mark")
    counts = row_counts(written, "source_table").withColumnRenamed("row_count", "bronze_rows")
    return marks.join(counts, "source_table", "left").select(
        "source_table", F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"), "final_mark"
    )


def resume_after_failed_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop a tiered load after the orders batch is written but before its
    mark is committed, then rerun the tiered load; report the final state."""
    warehouse, sources = _fresh_warehouse(spark, source_dir, "resume-load")
    tiered_load(warehouse, sources, tiers=[1])
    row = next(r for r in warehouse.control_rows() if r["source_table"] == "shop_orders")
    prepare_load(warehouse, row, sources("shop_orders"), warehouse.next_run_id())
    tiered_load(warehouse, sources)
    return bronze_state(warehouse)


def control_current_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current control state, with run ids, after one tiered load."""
    warehouse, sources = _fresh_warehouse(spark, source_dir, "control-state")
    tiered_load(warehouse, sources)
    return warehouse.current_control().select(*CONTROL_COLUMNS, "run_id")


def refresh_silver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, sources = _fresh_warehouse(spark, source_dir, "refresh-silver")
    tiered_load(warehouse, sources)
    return refresh_silver(warehouse)


def refresh_gold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse, sources = _fresh_warehouse(spark, source_dir, "refresh-gold")
    tiered_load(warehouse, sources)
    refresh_silver(warehouse)
    return refresh_gold(warehouse)


def refresh_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_dir(spark, "refresh-warehouse"))
    control = table_scan(spark, source_dir, "load_control")
    return refresh_warehouse(warehouse, control, ShopSources(spark, source_dir))


def initial_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the products bronze table from its first batch and read it back."""
    batch = incremental_scan(table_scan(spark, source_dir, "shop_products"), "updated_at", None)
    path = f"{new_run_dir(spark, 'initial-load')}/bronze/products"
    if not initial_load(batch, "product_id", "updated_at", path):
        return batch.limit(0)
    return spark.read.parquet(path)


# Mark used by the payments scan: the last microsecond of 2026-06-30, UTC.
PAYMENTS_SCAN_MARK = "2026-06-30 23:59:59.999999"


def incremental_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_scan(table_scan(spark, source_dir, "shop_payments"), "updated_at", PAYMENTS_SCAN_MARK)


def high_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest watermark of every shop table, and how many rows carry one."""
    out = None
    for name in SHOP_TABLES:
        one = high_watermark(table_scan(spark, source_dir, name), "updated_at").select(
            F.lit(name).alias("source_table"), "high_mark", "rows_with_mark"
        )
        out = one if out is None else out.unionByName(one)
    return out


def row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts({name: table_scan(spark, source_dir, name) for name in SHOP_TABLES})


def tier_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return tier_tables(table_scan(spark, source_dir, "load_control"), 3)


def advance_watermark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance the orders and payments marks to their full batches' maxima and
    store the new control table."""
    control = table_scan(spark, source_dir, "load_control")
    marks = None
    for name in ("shop_orders", "shop_payments"):
        batch = incremental_scan(table_scan(spark, source_dir, name), "updated_at", None)
        one = batch.agg(F.max("updated_at").alias("new_mark")).select(F.lit(name).alias("source_table"), "new_mark")
        marks = one if marks is None else marks.unionByName(one)
    path = f"{new_run_dir(spark, 'advance-watermark')}/control"
    advance_watermark(control, marks).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validate_source_schemas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    control = table_scan(spark, source_dir, "load_control")
    active = [r.asDict() for r in control.where(F.col("is_active")).collect()]
    return validate_sources(spark, active, ShopSources(spark, source_dir))


# ---------------------------------------------------------------- expected SQL

def _union_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t, k=SHOP_KEYS[t]) for t in SHOP_TABLES)


_ACTIVE_LOADS = _union_sql(
    "SELECT '{t}' AS source_table, count(updated_at) AS n, max(updated_at) AS mx, "
    "count(DISTINCT {k}) FILTER (WHERE updated_at IS NOT NULL) "
    "+ count(*) FILTER (WHERE updated_at IS NOT NULL AND {k} IS NULL) AS bronze_rows FROM {t}"
)

TIERED_LOAD_SQL = f"""
SELECT c.tier, c.source_table, l.n AS rows_loaded, l.mx AS new_mark
FROM load_control c JOIN ({_ACTIVE_LOADS}) l ON c.source_table = l.source_table WHERE c.is_active
"""

LOAD_ONE_TIER_SQL = f"""
SELECT c.source_table, c.tier, CASE WHEN c.tier = 2 AND c.is_active THEN l.n END AS rows_loaded,
       CASE WHEN c.tier = 2 AND c.is_active THEN coalesce(l.mx, c.last_loaded_ts) ELSE c.last_loaded_ts END AS last_loaded_ts
FROM load_control c LEFT JOIN ({_ACTIVE_LOADS}) l ON c.source_table = l.source_table
"""

INCREMENTAL_LOAD_TABLE_SQL = (
    "SELECT 'shop_customers' AS source_table, count(updated_at) AS rows_loaded FROM shop_customers"
)

CONTROL_CURRENT_STATE_SQL = f"""
SELECT c.source_table, c.target_table, c.tier, c.watermark_col, c.primary_key,
       CASE WHEN c.is_active THEN l.mx ELSE c.last_loaded_ts END AS last_loaded_ts, c.is_active,
       CASE WHEN c.is_active THEN 1 ELSE 0 END AS run_id
FROM load_control c LEFT JOIN ({_ACTIVE_LOADS}) l ON c.source_table = l.source_table
"""

REPEAT_LOAD_NOOP_SQL = """
SELECT source_table, 0 AS rows_loaded, true AS mark_unchanged, true AS bronze_unchanged
FROM load_control WHERE is_active
"""

RESUME_AFTER_FAILED_LOAD_SQL = f"""
SELECT c.source_table, l.bronze_rows, l.mx AS final_mark
FROM load_control c JOIN ({_ACTIVE_LOADS}) l ON c.source_table = l.source_table WHERE c.is_active
"""

REFRESH_SILVER_SQL = sqlf.with_fact(
    """SELECT 'customers' AS table_name, count(*) AS row_count FROM s_customers
UNION ALL SELECT 'products', count(*) FROM s_products
UNION ALL SELECT 'orders', count(*) FROM s_orders
UNION ALL SELECT 'order_items', count(*) FROM s_order_items
UNION ALL SELECT 'payments', count(*) FROM s_payments"""
)

_GOLD_COUNTS = """SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', date_diff('day', min(order_date), max(order_date)) + 1 FROM s_orders
UNION ALL SELECT 'fact_orders', count(*) FROM fact"""

REFRESH_GOLD_SQL = sqlf.with_fact(_GOLD_COUNTS)

REFRESH_WAREHOUSE_SQL = sqlf.with_fact(
    f"""SELECT 'bronze' AS layer, c.target_table AS table_name, l.bronze_rows AS row_count
FROM load_control c JOIN ({_ACTIVE_LOADS}) l ON c.source_table = l.source_table WHERE c.is_active
UNION ALL SELECT 'silver', 'customers', count(*) FROM s_customers
UNION ALL SELECT 'silver', 'products', count(*) FROM s_products
UNION ALL SELECT 'silver', 'orders', count(*) FROM s_orders
UNION ALL SELECT 'silver', 'order_items', count(*) FROM s_order_items
UNION ALL SELECT 'silver', 'payments', count(*) FROM s_payments
UNION ALL SELECT 'gold', table_name, row_count FROM ({_GOLD_COUNTS})"""
)

INITIAL_LOAD_SQL = sqlf.bronze_sql("shop_products")

INCREMENTAL_SCAN_SQL = (
    "SELECT * FROM shop_payments WHERE updated_at > TIMESTAMPTZ '2026-06-30 23:59:59.999999+00'"
)

HIGH_WATERMARK_SQL = _union_sql(
    "SELECT '{t}' AS source_table, max(updated_at) AS high_mark, count(updated_at) AS rows_with_mark FROM {t}"
)

ROW_COUNTS_SQL = _union_sql("SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}")

TIER_TABLES_SQL = """
SELECT source_table, target_table, watermark_col, primary_key, last_loaded_ts
FROM load_control WHERE tier = 3 AND is_active
"""

ADVANCE_WATERMARK_SQL = """
SELECT c.source_table, c.target_table, c.tier, c.watermark_col, c.primary_key,
       CASE WHEN m.mx IS NOT NULL AND m.mx > c.last_loaded_ts THEN m.mx ELSE c.last_loaded_ts END
         AS last_loaded_ts, c.is_active
FROM load_control c LEFT JOIN (
  SELECT 'shop_orders' AS source_table, max(updated_at) AS mx FROM shop_orders
  UNION ALL SELECT 'shop_payments', max(updated_at) FROM shop_payments) m
ON c.source_table = m.source_table
"""

VALIDATE_SOURCE_SCHEMAS_SQL = _union_sql(
    "SELECT '{t}' AS source_table, true AS ok, CAST([] AS VARCHAR[]) AS missing_columns, "
    "count(*) AS row_count FROM {t}"
)


# ---------------------------------------------------------------- daily replay


def replay_daily_loads(spark: SparkSession, source: DataFrame, keys, watermark_col: str, root: str) -> DataFrame:
    """Catch bronze up as if the source had been loaded once per UTC day.

    Load k pulls the rows stamped on day k (everything above the previous
    mark and before the next midnight) and stores the running maximum as its
    mark. All daily loads run as one job: each day's deduplicated batch is a
    ``load_date`` partition of ``root/bronze_daily``; the per-day results,
    including empty days between the first and last day, are stored at
    ``root/marks``; the compacted bronze (newest row per key over all days,
    every NULL-key row) is written to ``root/bronze``. Because later days carry
    later watermarks, that bronze equals a single load of the whole table.
    """
    from tidemark.functions.columns import utc_date
    from tidemark.operators.modeling import date_spine_between

    keys = parse_keys(keys)
    stamped = incremental_scan(source, watermark_col, None).withColumn("load_date", utc_date(watermark_col))
    daily = dedupe_batch(stamped, [*keys, "load_date"], watermark_col)
    # Range-partition by (day, key) so each day is written by one or a few
    # tasks (a hot day is split by key) instead of one file per task and day.
    daily = daily.repartitionByRange("load_date", *keys)
    daily.write.mode("errorifexists").partitionBy("load_date").parquet(f"{root}/bronze_daily")

    per_day = stamped.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.max(watermark_col).alias("_day_max")
    )
    bounds = per_day.agg(F.min("load_date").alias("_lo"), F.max("load_date").alias("_hi"))
    days = date_spine_between(bounds, F.col("_lo"), F.col("_hi"), "load_date")
    upto = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    results = days.join(per_day, "load_date", "left").select(
        "load_date",
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.max("_day_max").over(upto).alias("mark"),
    )
    results.write.mode("errorifexists").parquet(f"{root}/marks")

    deltas = spark.read.parquet(f"{root}/bronze_daily").drop("load_date")
    dedupe_batch(deltas, keys, watermark_col).write.mode("errorifexists").parquet(f"{root}/bronze")
    return spark.read.parquet(f"{root}/marks")


def replay_daily_loads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the orders source as one load per UTC day over its whole history."""
    return replay_daily_loads(
        spark, table_scan(spark, source_dir, "shop_orders"), "order_id", "updated_at",
        new_run_dir(spark, "replay-daily"),
    )


REPLAY_DAILY_LOADS_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', updated_at) AS DATE) AS d, updated_at FROM shop_orders
           WHERE updated_at IS NOT NULL),
span AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS load_date FROM r),
per AS (SELECT d, count(*) AS n, max(updated_at) AS mx FROM r GROUP BY d)
SELECT s.load_date, coalesce(p.n, 0) AS rows_loaded,
       max(p.mx) OVER (ORDER BY s.load_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
FROM span s LEFT JOIN per p ON s.load_date = p.d
"""


# ---------------------------------------------------------------- backlog


def load_backlog(control: DataFrame, sources: SourceResolver) -> DataFrame:
    """Per active control row: how many source rows wait above its stored mark.

    ``rows_pending`` counts rows a load would pull now; ``oldest_pending`` and
    ``newest_pending`` bound their watermarks, and ``lag_hours`` is how far the
    stored mark trails the newest pending row. Rows without a watermark are
    never pending. Each source costs one aggregate over a scan whose mark
    filter reaches the Parquet reader.
    """
    marks = control.where(F.col("is_active")).withColumn("last_loaded_ts", F.unix_micros("last_loaded_ts"))
    out = None
    for r in marks.collect():
        wm, mark = r["watermark_col"], r["last_loaded_ts"]
        pending = incremental_scan(sources(r["source_table"]), wm, mark)
        micros = watermark_micros(pending, wm)
        one = pending.agg(F.count(F.lit(1)).alias("rows_pending"), F.min(micros).alias("oldest"), F.max(micros).alias("newest"))
        one = one.select(
            F.lit(r["source_table"]).alias("source_table"),
            F.lit(r["tier"]).cast("int").alias("tier"),
            F.timestamp_micros(F.lit(mark).cast("long")).alias("last_loaded_ts"),
            "rows_pending",
            F.timestamp_micros("oldest").alias("oldest_pending"),
            F.timestamp_micros("newest").alias("newest_pending"),
            ((F.col("newest") - F.lit(mark).cast("long")) / F.lit(3_600_000_000.0)).alias("lag_hours"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def load_backlog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backlog of every active source against the control table as stored."""
    return load_backlog(table_scan(spark, source_dir, "load_control"), ShopSources(spark, source_dir))


LOAD_BACKLOG_SQL = f"""
SELECT c.source_table, c.tier, c.last_loaded_ts, p.n AS rows_pending, p.lo AS oldest_pending,
       p.hi AS newest_pending, (epoch_us(p.hi) - epoch_us(c.last_loaded_ts)) / 3600000000.0 AS lag_hours
FROM load_control c JOIN ({_union_sql(
    "SELECT '{t}' AS source_table, count(*) FILTER (WHERE updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00') AS n, "
    "min(updated_at) FILTER (WHERE updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00') AS lo, "
    "max(updated_at) FILTER (WHERE updated_at > TIMESTAMPTZ '1900-01-01 00:00:00+00') AS hi FROM {t}")}) p
ON c.source_table = p.source_table WHERE c.is_active
"""
