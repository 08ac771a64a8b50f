"""Partitioned state tables in the store: one partition per run period, replaced on rerun.

Writes use dynamic partition overwrite, so a rerun replaces only its own
period and never duplicates it, and a lazy plan reading other periods is
unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_period(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("run_period",)) -> None:
    """Replace the partitions present in ``df`` (dynamic overwrite); other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, partition_cols: tuple[str, ...] = ("run_period",)) -> DataFrame:
    """Read a partitioned store table, keeping partition values as text (no date inference)."""
    df = spark.read.parquet(path)
    return df.withColumns({c: F.col(c).cast("string") for c in partition_cols if c in df.columns})


def read_period(spark: SparkSession, path: str, run_period: str, column: str = "run_period") -> DataFrame:
    """Rows of one period (partition pruning keeps the scan to that folder)."""
    return read_partitioned(spark, path).where(F.col(column) == run_period)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists in the store (through the Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
