"""DataFrame operators: per-key deduplication, upserts, marks, joins and aggregates."""

from tidemark.operators.cleaning import (
    flag_missing,
    latest_per_key,
    require_not_null,
    require_positive,
)
from tidemark.operators.incremental import (
    advance_watermark,
    bronze_image,
    control_current_state,
    dedupe_batch,
    high_watermark,
    incremental_scan,
    late_rows,
    merge_upsert,
    tier_tables,
)
from tidemark.operators.modeling import (
    date_spine,
    join_child_total,
    join_header_lines,
    lookup_attribute,
    lookup_surrogate_key,
    sum_by_key,
)

__all__ = [
    "advance_watermark",
    "bronze_image",
    "control_current_state",
    "date_spine",
    "dedupe_batch",
    "flag_missing",
    "high_watermark",
    "incremental_scan",
    "join_child_total",
    "join_header_lines",
    "late_rows",
    "latest_per_key",
    "lookup_attribute",
    "lookup_surrogate_key",
    "merge_upsert",
    "require_not_null",
    "require_positive",
    "sum_by_key",
    "tier_tables",
]
