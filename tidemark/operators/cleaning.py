"""Row filters, flags and per-key deduplication.

``latest_per_key`` is the workhorse: it picks the newest whole row per key with
a single grouped ``max`` over a struct whose first field is the order column and
whose other fields are the tie-breaking columns. A ``max`` is a partial
aggregate, so every map task first reduces its own rows per key and only one
row per key and task crosses the shuffle. A hot key that holds a third of all
rows therefore never lands whole in one task, which a window sorted per key
would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def require_not_null(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the required columns."""
    cond = None
    for c in _as_list(cols):
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def require_positive(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Keep rows where every listed measure is above zero; NULL fails."""
    cond = None
    for c in _as_list(cols):
        term = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = term if cond is None else cond & term
    return df.where(cond)


def flag_missing(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Add a boolean column that is true exactly when ``col`` is NULL."""
    return df.withColumn(flag, F.col(col).isNull())


def any_null(cols: Sequence[str]) -> Column:
    """True when any of the columns is NULL."""
    cond = None
    for c in cols:
        term = F.col(c).isNull()
        cond = term if cond is None else cond | term
    return cond


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order_col: str,
    tiebreak: Sequence[str] | None = None,
    null_keys: str = "group",
    count_col: str | None = None,
) -> DataFrame:
    """Keep the newest whole row per key.

    The winner has the largest ``order_col``; NULL times lose to any time.
    Ties go to the row greatest in ``tiebreak`` (default: the remaining columns
    left to right), comparing strings as binary and treating NULL as lowest.
    Identical rows count once.

    ``null_keys="group"`` makes all rows with a NULL key one group, as a
    ``GROUP BY`` does; ``null_keys="keep"`` passes every NULL-key row through
    unchanged, as a load that can never match a NULL key does. ``count_col`` adds
    the number of rows that each kept row stands for.
    """
    keys = _as_list(keys)
    columns = df.columns
    rest = [c for c in columns if c not in keys and c != order_col]
    if tiebreak is None:
        tiebreak = rest
    tiebreak = list(tiebreak)
    others = [c for c in rest if c not in tiebreak]
    ordered = [order_col, *tiebreak, *others]
    fields = [F.col(c).alias(f"f{i}") for i, c in enumerate(ordered)]

    keyed = df
    if null_keys == "keep":
        keyed = df.where(~any_null(keys))
    elif null_keys != "group":
        raise ValueError(f"null_keys must be 'group' or 'keep', not {null_keys!r}")

    counts = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    best = keyed.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"), *counts)
    picked = best.select(
        *[F.col(k) for k in keys],
        *[F.col(f"_best.f{i}").alias(c) for i, c in enumerate(ordered)],
        *([count_col] if count_col else []),
    ).select(*columns, *([count_col] if count_col else []))
    if null_keys == "keep":
        unkeyed = df.where(any_null(keys))
        picked = picked.unionByName(unkeyed.withColumn(count_col, F.lit(1).cast("bigint")) if count_col else unkeyed)
    return picked
