"""Checking sources against their declared schemas before a load."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.schemas import SHOP_TABLE_DDL, ddl_schema

RESULT_SCHEMA = "source_table string, ok boolean, missing_columns array<string>, row_count bigint"


def _open(resolver: Callable[[str], DataFrame], name: str) -> DataFrame | None:
    try:
        df = resolver(name)
        df.schema  # resolving the schema touches the source's metadata only
        return df
    except AnalysisException:
        return None


def missing_columns(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns, in declared order, that are absent or of another type."""
    have = {f.name: f.dataType for f in actual.fields}
    return [f.name for f in declared.fields if have.get(f.name) != f.dataType]


def validate_sources(
    spark: SparkSession,
    control_rows: list[dict],
    resolver: Callable[[str], DataFrame],
    declared: Mapping[str, str] = SHOP_TABLE_DDL,
    count_rows: bool = True,
) -> DataFrame:
    """One row per active control row: does the source exist, does it hold its
    declared columns with their types, and are its watermark and key columns
    present. Row counts (NULL when ``count_rows`` is off or the source is
    missing) are aggregates over each existing source; names compare
    exactly."""
    checks = []
    counts = []
    for row in control_rows:
        name = row["source_table"]
        df = _open(resolver, name)
        if df is None:
            checks.append((name, False, [], None))
            continue
        ddl = declared.get(name)
        missing = missing_columns(df.schema, ddl_schema(ddl)) if ddl else []
        needed = [row["watermark_col"], *[k.strip() for k in row["primary_key"].split(",")]]
        ok = not missing and all(c in df.columns for c in needed)
        checks.append((name, ok, missing, True))
        if count_rows:
            counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("source_table"), "row_count"))
    found = spark.createDataFrame(
        [(n, ok, m) for n, ok, m, _ in checks],
        "source_table string, ok boolean, missing_columns array<string>",
    )
    if counts:
        counted = counts[0]
        for c in counts[1:]:
            counted = counted.unionByName(c)
        found = found.join(counted, "source_table", "left")
    else:
        found = found.withColumn("row_count", F.lit(None).cast("bigint"))
    return found.select("source_table", "ok", "missing_columns", "row_count")


def invalid_sources(report: DataFrame) -> list[str]:
    """Names of the sources a validation report marks as not ok."""
    return [r["source_table"] for r in report.where(~F.col("ok")).select("source_table").collect()]
