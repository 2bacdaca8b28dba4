"""Sources and sinks: source tables, declared schemas, JDBC pulls and layer writes."""

from tidemark.sources.schemas import SHOP_KEYS, SHOP_TABLE_DDL, SHOP_TABLES, shop_schema
from tidemark.sources.tables import (
    ShopSources,
    new_run_dir,
    overwrite_table,
    row_counts,
    shared_root,
    table_path,
    table_scan,
)

__all__ = [
    "SHOP_KEYS",
    "SHOP_TABLES",
    "SHOP_TABLE_DDL",
    "ShopSources",
    "new_run_dir",
    "overwrite_table",
    "row_counts",
    "shared_root",
    "shop_schema",
    "table_path",
    "table_scan",
]
