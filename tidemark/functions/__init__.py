"""Column-level functions: text cleanup, keys, dates and timestamp literals."""

from tidemark.functions.columns import (
    date_key,
    date_parts,
    fill_default,
    hours_between,
    line_total,
    lower_code,
    month_key,
    restrict_domain,
    surrogate_key,
    title_text,
    to_utc_datetime,
    trim_text,
    ts_literal,
    upper_code,
    utc_date,
    weekday_attributes,
)

__all__ = [
    "date_key",
    "date_parts",
    "fill_default",
    "hours_between",
    "line_total",
    "lower_code",
    "month_key",
    "restrict_domain",
    "surrogate_key",
    "title_text",
    "to_utc_datetime",
    "trim_text",
    "ts_literal",
    "upper_code",
    "utc_date",
    "weekday_attributes",
]
