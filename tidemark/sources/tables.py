"""Reading source tables, writing layer tables and counting rows.

Tables are Parquet directories addressed by path, so the same code runs on a
local folder, HDFS or an object store. Writes go to paths chosen by the caller
or to fresh folders under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.incremental import bronze_image
from tidemark.sources.schemas import SHOP_KEYS, SHOP_TABLE_DDL


def table_path(source_dir: str, name: str) -> str:
    """Where a source table named ``name`` lives under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a whole source table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(source_dir, name))


class ShopSources:
    """The shop's source tables under one folder, read lazily on demand.

    ``table(name)`` reads a source with its declared schema, which spares the
    Parquet footer reads of schema inference and fixes the column types the
    reports expect. Calling the object, ``sources(name)``, reads the source
    with the schema found in its files: loads and validation use that form,
    so bronze keeps the source's own columns and types and a drifted source
    fails validation instead of being read as NULLs. ``bronze(name)`` is what
    a full watermark load from an empty bronze leaves: rows with a watermark,
    the newest per non-NULL key, every NULL-key row kept.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        ddl = SHOP_TABLE_DDL.get(name)
        if ddl is None:
            return table_scan(self.spark, self.source_dir, name)
        return self.spark.read.schema(ddl).parquet(table_path(self.source_dir, name))

    def bronze(self, name: str) -> DataFrame:
        return bronze_image(self.table(name), SHOP_KEYS[name], "updated_at")

    def __call__(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.source_dir, name)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reads, is a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return status.isDirectory()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a private temporary folder, registered
    as its checkpoint directory. On a cluster that would be a different folder on
    each machine, so there a missing setting raises ``ValueError``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one job run under the shared root."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Replace the contents of the table at ``path``.

    The caller must not be reading ``path`` in ``df``; layers that rebuild
    from another layer never do.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table with its row count, repeats and NULL rows included.

    Each count is a global aggregate (Parquet answers it from file footers when
    nothing else is asked), and the per-table rows are unioned into one frame.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
