"""Join and aggregation building blocks of the star schema.

None of these force a join strategy. Spark's adaptive execution turns a join
into a broadcast only when the runtime size of one side is under
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and splits skewed partitions of
sort-merge joins, so a dimension that grows with the data is never broadcast
blindly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import fill_default


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def lookup_attribute(
    df: DataFrame, lookup: DataFrame, key: str, attr: str, default=None
) -> DataFrame:
    """Copy ``attr`` from ``lookup`` by ``key``; unmatched rows keep a default.

    A lookup with several rows for one key yields one output row per match.
    """
    joined = df.join(lookup.select(key, attr), key, "left")
    if default is not None:
        joined = joined.withColumn(attr, fill_default(attr, default))
    return joined


def lookup_surrogate_key(df: DataFrame, dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Resolve a natural key to a dimension's surrogate key; unmatched rows get NULL."""
    return df.join(dim.select(key, sk), key, "left")


def sum_by_key(
    df: DataFrame, keys: str | Sequence[str], measure: str, alias: str | None = None
) -> DataFrame:
    """Grouped exact sum; a DECIMAL(p,s) measure sums to DECIMAL(p+10,s)."""
    return df.groupBy(*_as_list(keys)).agg(F.sum(measure).alias(alias or measure))


def join_child_total(parent: DataFrame, child: DataFrame, key: str, measure: str, alias: str | None = None) -> DataFrame:
    """Put the exact total of a child table's measure on each parent row; NULL without children.

    The child is summed before the join, so several children never repeat a
    parent. Children with a NULL key have no parent.
    """
    return parent.join(sum_by_key(child.where(F.col(key).isNotNull()), key, measure, alias), key, "left")


def join_header_lines(lines: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Put header columns on each line; unmatched lines and headers drop out."""
    return lines.join(headers, key, "inner")


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])


def date_spine(spark: SparkSession, start, end, name: str = "full_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    A start after the end raises ``ValueError``.
    """
    start_d, end_d = _as_date(start), _as_date(end)
    if start_d > end_d:
        raise ValueError(f"date range start {start_d} is after its end {end_d}")
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))
        ).alias(name)
    )


def date_spine_between(bounds: DataFrame, start: Column, end: Column, name: str = "full_date") -> DataFrame:
    """One row per day between two DATE expressions of a one-row ``bounds`` frame.

    Used when the range comes from the data (for example the span of order
    dates): the bounds stay a lazy aggregate instead of a value collected to
    the driver. The output grows with the calendar span, not with the data.
    """
    return bounds.where(start.isNotNull() & end.isNotNull()).select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias(name)
    )
