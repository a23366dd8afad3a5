"""Writing tables: full refresh, write-once, materialisation and views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Codec of the warehouse's layers: their files are a third smaller than with Spark's
# default, for little more CPU time.
COMPRESSION = "zstd"


def full_refresh(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh ``path`` and return the stored copy.

    Cuts the lineage: later readers scan Parquet instead of re-running the
    plan, and nondeterministic steps (sampled range bounds) are fixed.
    """
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False


def fs_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as an object of it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its file system."""
    fs, hpath = fs_path(spark, path)
    return fs.exists(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling run created."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_if_empty(df: DataFrame, path: str, expected_rows: int = 1) -> DataFrame:
    """Write ``df`` only when ``path`` has no table or one of fewer than ``expected_rows``."""
    spark = df.sparkSession
    if table_exists(spark, path) and spark.read.parquet(path).count() >= expected_rows:
        return spark.read.parquet(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir``.

    The checkpoint folder is the shared location the cluster provides for
    lineage cuts.  When it is unset on a local master a private temporary
    folder is used; on a cluster it must be configured.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        import tempfile

        base = tempfile.mkdtemp(prefix="ledgerlake-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/ledgerlake/{uuid.uuid4().hex}"


def publish_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames by name for ad-hoc ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
