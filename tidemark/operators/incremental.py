"""High-water-mark loading: scan above a mark, deduplicate, upsert, advance.

A "mark" is the largest watermark value already loaded for a source. A load
pulls the rows strictly above it; rows arriving later with a time at or below
it are skipped for good, as in any strict watermark load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import to_utc_datetime, ts_literal
from tidemark.operators.cleaning import any_null, latest_per_key

CONTROL_COLUMNS = [
    "source_table",
    "target_table",
    "tier",
    "watermark_col",
    "primary_key",
    "last_loaded_ts",
    "is_active",
]


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def parse_keys(primary_key: str | Sequence[str]) -> list[str]:
    """Key columns from a control row: a name, a comma-separated list, or a list."""
    if isinstance(primary_key, str):
        return [k.strip() for k in primary_key.split(",") if k.strip()]
    return list(primary_key)


def mark_literal(value, data_type: T.DataType) -> Column:
    """A literal comparable with a watermark column of ``data_type``.

    Timestamps become instants in UTC; zone-less timestamp columns compare
    against the same wall-clock time in UTC. Other types are plain literals.
    """
    if isinstance(data_type, T.TimestampNTZType):
        moment = to_utc_datetime(value)
        return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(data_type, T.TimestampType):
        return ts_literal(value)
    if isinstance(data_type, T.DateType):
        return F.lit(to_utc_datetime(value).date())
    return F.lit(value).cast(data_type)


def watermark_micros(df: DataFrame, watermark_col: str) -> Column:
    """A watermark column as microseconds since the epoch, the form in which marks are stored.

    Dates and zone-less timestamps are taken as UTC, as ``mark_literal`` does,
    whatever the session's time zone.
    """
    wm, data_type = F.col(watermark_col), df.schema[watermark_col].dataType
    if isinstance(data_type, T.DateType):
        return F.unix_date(wm).cast("long") * F.lit(86_400_000_000)
    if isinstance(data_type, T.TimestampNTZType):
        wm = F.concat(wm.cast("string"), F.lit("Z"))
    return F.unix_micros(wm.cast("timestamp"))


def incremental_scan(df: DataFrame, watermark_col: str, since) -> DataFrame:
    """Rows whose watermark is strictly above ``since``; NULL watermarks never pass.

    ``since=None`` means "from the start": every row with a non-NULL watermark.
    The comparison is a plain column-versus-literal filter, so Spark pushes it
    into the Parquet scan and skips row groups whose statistics rule them out.
    """
    wm = F.col(watermark_col)
    if since is None:
        return df.where(wm.isNotNull())
    return df.where(wm > mark_literal(since, df.schema[watermark_col].dataType))


def dedupe_batch(batch: DataFrame, keys: str | Sequence[str], watermark_col: str) -> DataFrame:
    """One row per non-NULL key (newest, ties to the greatest remaining columns);
    NULL-key rows all kept, since a NULL key can never match a target row."""
    return latest_per_key(batch, keys, watermark_col, null_keys="keep")


def bronze_image(df: DataFrame, keys: str | Sequence[str], watermark_col: str = "updated_at") -> DataFrame:
    """What a full load from an empty target leaves in bronze, computed directly."""
    return dedupe_batch(incremental_scan(df, watermark_col, None), keys, watermark_col)


def merge_upsert(target: DataFrame, changes: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key.

    Matched target rows are replaced whole (NULL fields included, even by an
    older change), new keys are inserted and every other target row stays, so
    source deletes never reach the target. NULL keys never match: NULL-key
    changes are inserted and NULL-key target rows stay. Changes are expected to
    hold one row per non-NULL key (see ``dedupe_batch``). The result has the
    target's columns and types.
    """
    keys = _as_list(keys)
    aligned = changes.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )
    changed_keys = aligned.where(~any_null(keys)).select(*keys)
    kept = target.join(changed_keys, keys, "left_anti")
    return kept.unionByName(aligned)


#: Columns that a load adds to its rows: its number, and whether the row's key was deleted.
LOAD, DELETED = "_load", "_deleted"


def current_rows(oldest: DataFrame, newer: DataFrame | None, keys: str | Sequence[str]) -> DataFrame:
    """The current rows of a table that is kept as numbered loads, with their column ``_load``.

    Every load has one row per non-NULL key, and the last load that has a key
    wins; with ``_deleted`` set there, the key is gone. NULL-key rows all stay.
    Columns that a load lacks are NULL in its rows. Only the newer loads are
    grouped by key; the oldest one, usually by far the largest, is merely rid of
    their keys, and as long as these are few it isn't shuffled.
    """
    keys = _as_list(keys)
    rows = oldest
    if newer is not None:
        latest = latest_per_key(newer, keys, LOAD, null_keys="keep")
        replaced = newer.where(~any_null(keys)).select(*keys).distinct()
        rows = oldest.join(replaced, keys, "left_anti").unionByName(latest, allowMissingColumns=True)
    if DELETED in rows.columns:
        rows = rows.where(~F.coalesce(DELETED, F.lit(False))).drop(DELETED)
    return rows


def high_watermark(df: DataFrame, watermark_col: str) -> DataFrame:
    """One row: the largest watermark (NULL only if none) and how many rows carry one."""
    return df.agg(
        F.max(watermark_col).alias("high_mark"),
        F.count(watermark_col).alias("rows_with_mark"),
    )


def tier_tables(control: DataFrame, tier: int) -> DataFrame:
    """The active control rows of one tier, with what a load needs.

    Raises ``ValueError`` when the tier has no active row, so a misconfigured
    tier fails loudly instead of loading nothing.
    """
    rows = control.where((F.col("tier") == F.lit(tier)) & F.col("is_active")).select(
        "source_table", "target_table", "watermark_col", "primary_key", "last_loaded_ts"
    )
    if rows.isEmpty():
        raise ValueError(f"no active tables found for tier {tier}")
    return rows


def advance_watermark(control: DataFrame, marks: DataFrame) -> DataFrame:
    """Move the marks of loaded sources to their batch maximum.

    ``marks`` has ``source_table`` and ``new_mark`` (and may have
    ``target_table`` to address one target of a source). A NULL new mark, or
    one below the stored mark, leaves the stored mark: marks never decrease.
    Every other control row is unchanged.
    """
    on = ["source_table"] + (["target_table"] if "target_table" in marks.columns else [])
    m = marks.select(*on, F.col("new_mark").alias("_new_mark"))
    joined = control.join(m, on, "left")
    old = F.col("last_loaded_ts")
    new = F.col("_new_mark").cast(control.schema["last_loaded_ts"].dataType)
    return joined.withColumn(
        "last_loaded_ts",
        F.when(new.isNotNull() & (old.isNull() | (new > old)), new).otherwise(old),
    ).select(*control.columns)


def control_current_state(history: DataFrame) -> DataFrame:
    """Current control state from an append-only history with a ``run_id``.

    One row per (source_table, target_table): the row with the largest run_id.
    """
    return latest_per_key(history, ["source_table", "target_table"], "run_id")


def running_max_before(per_step: DataFrame, step_col: str, value_col: str, chunk: int = 4096) -> DataFrame:
    """For each step, the maximum of ``value_col`` over all earlier steps (NULL if none).

    A prefix maximum computed in two levels so that no single task sees every
    step: steps are grouped into chunks of ``chunk`` consecutive steps; the
    maximum before a step is the larger of the maximum of earlier steps in its
    chunk (a window partitioned by chunk) and the maximum of all earlier chunks
    (a window over the much smaller per-chunk table).
    """
    steps = per_step.withColumn("_chunk", F.floor(F.col(step_col) / F.lit(chunk)).cast("long"))
    within = Window.partitionBy("_chunk").orderBy(step_col).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("_in_chunk", F.max(value_col).over(within))
    chunks = steps.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_chunk", F.max("_chunk_max").over(before).alias("_before_chunk"))
    return steps.join(chunks, "_chunk", "inner").select(
        step_col, F.greatest("_in_chunk", "_before_chunk").alias("max_before")
    )


def late_rows(
    log: DataFrame,
    arrival_col: str,
    watermark_col: str,
    block_size: int,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Rows that a strict watermark load, run once per arrival block, skips for good.

    Arrival order is ``arrival_col`` (for example an increasing id); load k
    takes the ids in block k (consecutive ranges of ``block_size`` ids from the
    smallest id) and stores the largest watermark seen so far. A row is late
    when its watermark is at or below the mark stored before its block, or
    NULL. ``mark_before`` is that mark (NULL for the first block). Rows with a
    NULL arrival value are left out.

    The log is reduced to one maximum per block, the running maximum over
    blocks is a two-level prefix scan (``running_max_before``), and the marks
    join back to the log on the block number.
    """
    columns = list(columns or [arrival_col, watermark_col])
    keyed = log.where(F.col(arrival_col).isNotNull())
    first_id = keyed.select(F.min(arrival_col)).scalar()
    blocked = keyed.withColumn(
        "_block", F.floor((F.col(arrival_col) - first_id) / F.lit(block_size)).cast("long")
    )
    per_block = blocked.groupBy("_block").agg(F.max(watermark_col).alias("_block_max"))
    marks = running_max_before(per_block, "_block", "_block_max").withColumnRenamed(
        "max_before", "mark_before"
    )
    joined = blocked.join(marks, "_block", "inner")
    wm = F.col(watermark_col)
    late = joined.where(wm.isNull() | (wm <= F.col("mark_before")))
    return late.select(*columns, "mark_before")


def snapshot_diff(old: DataFrame, new: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """How a table changed between two snapshots: rows per kind of change.

    Non-NULL keys are matched with a full outer join: a key only in ``new``
    is ``added``, only in ``old`` is ``removed``, in both with any column
    different (NULL equal to NULL) is ``replaced``, otherwise ``unchanged``.
    NULL-key rows cannot be matched, so they are compared as multisets: rows
    only in ``new`` are ``added``, rows only in ``old`` are ``removed``, and
    rows in both are ``unchanged``. Returns ``change, rows``.
    """
    keys = _as_list(keys)
    cols = [c for c in old.columns if c not in keys]
    o = old.where(~any_null(keys)).select(*keys, F.struct(*cols).alias("_old"))
    n = new.where(~any_null(keys)).select(*keys, F.struct(*cols).alias("_new"))
    joined = o.join(n, keys, "full")
    kind = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(F.col("_old").eqNullSafe(F.col("_new")), F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    keyed = joined.select(kind.alias("change"))
    old_null = old.where(any_null(keys))
    new_null = new.where(any_null(keys))
    unkeyed = (
        new_null.exceptAll(old_null).select(F.lit("added").alias("change"))
        .unionByName(old_null.exceptAll(new_null).select(F.lit("removed").alias("change")))
        .unionByName(new_null.intersectAll(old_null).select(F.lit("unchanged").alias("change")))
    )
    return keyed.unionByName(unkeyed).groupBy("change").agg(F.count(F.lit(1)).alias("rows"))
