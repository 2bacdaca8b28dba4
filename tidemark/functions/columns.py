"""Column expressions shared by the cleaning, modelling and loading code.

Every function here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII spaces; tabs and U+00A0 stay."""
    return F.trim(_col(c))


def title_text(c: ColumnOrName) -> Column:
    """Trim, then capitalise each space-separated word and lowercase the rest.

    Letters after a hyphen or an apostrophe are lowercased, so
    ``"o'NEIL mary-ann"`` becomes ``"O'neil Mary-ann"``.
    """
    return F.initcap(F.trim(_col(c)))


def upper_code(c: ColumnOrName) -> Column:
    """Trim and uppercase a code such as a status or a payment method."""
    return F.upper(F.trim(_col(c)))


def lower_code(c: ColumnOrName) -> Column:
    """Trim and lowercase a free-text code such as a return reason."""
    return F.lower(F.trim(_col(c)))


def restrict_domain(c: ColumnOrName, allowed: Iterable[str], fallback: str) -> Column:
    """Keep values found in ``allowed``; anything else, NULL included, becomes ``fallback``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(fallback))


def fill_default(c: ColumnOrName, value) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def line_total(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times price, rounded half away from zero to two places.

    ``INT * DECIMAL(10,2)`` is exact in Spark (DECIMAL(21,2)); rounding keeps it
    exact and yields DECIMAL(22,2).
    """
    return F.round(_col(qty) * _col(price), 2)


def surrogate_key(c: ColumnOrName) -> Column:
    """Lowercase hex SHA-256 of the key's decimal text; NULL gives NULL.

    The key is unsalted, so the same natural key always hashes to the same
    surrogate key on every run, and equal ids of different entities collide.
    """
    return F.sha2(_col(c).cast("string"), 256)


def date_key(c: ColumnOrName) -> Column:
    """A DATE as the integer ``yyyyMMdd``; NULL gives NULL.

    Computed arithmetically so it does not depend on the session time zone.
    """
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(c: ColumnOrName) -> Column:
    """A DATE as the integer ``yyyyMM``; NULL gives NULL."""
    d = _col(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def date_parts(c: ColumnOrName) -> dict[str, Column]:
    """Year, month and day of month of a DATE."""
    d = _col(c)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def weekday_attributes(c: ColumnOrName) -> dict[str, Column]:
    """Full English day name (``Monday``) and a Saturday-or-Sunday flag."""
    d = _col(c)
    return {
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hours_between(later: ColumnOrName, earlier_date: ColumnOrName) -> Column:
    """Hours from midnight UTC of ``earlier_date`` to the instant ``later``, as double."""
    later_us = F.unix_micros(_col(later).cast("timestamp"))
    earlier_us = F.unix_date(_col(earlier_date)).cast("long") * F.lit(_MICROS_PER_DAY)
    return (later_us - earlier_us).cast("double") / F.lit(float(_MICROS_PER_HOUR))


def to_utc_datetime(value) -> _dt.datetime | None:
    """Normalise a mark given as text, date or datetime to an aware UTC datetime.

    Naive values and zone-less text are taken as UTC.
    """
    if value is None:
        return None
    if isinstance(value, int):
        return _EPOCH + _dt.timedelta(microseconds=value)
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        value = _dt.datetime.fromisoformat(text)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def ts_literal(value) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone.

    ``value`` may be epoch microseconds, ISO text (UTC unless it names a
    zone), a date or a datetime (UTC when naive).

    Built from epoch microseconds, which Catalyst folds to a constant, so a
    comparison against it still reaches the Parquet reader as a pushed filter.
    """
    micros = epoch_micros(value)
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def epoch_micros(value) -> int | None:
    """Microseconds since the epoch of a mark given as int, text, date or datetime."""
    if value is None or isinstance(value, int):
        return value
    delta = to_utc_datetime(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
