"""Session settings the jobs are designed for.

``tuned(builder)`` applies them to a ``SparkSession.Builder``; ``apply(spark)``
sets the runtime-changeable ones on an existing session. Adaptive execution
sizes shuffle partitions and join strategies from runtime statistics and splits
skewed join partitions; the session time zone is UTC so timestamps print as
stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def tuned(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.config("spark.ui.enabled", "false")
