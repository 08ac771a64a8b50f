"""Table access: reading the shop's tables from a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order of raw invoice lines as the shop exports them.
RAW_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")
RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
    "InvoiceDate string, UnitPrice double, CustomerID string, Country string"
)
HISTORY_SCHEMA = (
    "run_period string, ari double, silhouette_current double, centroid_shift_mean double, overall_status string"
)

# Name of the column that records a row's position in its source files.
FILE_ORDER = "_file_order"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_in_file_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with ``_file_order``: a sortable (time written, file, row) position in storage order.

    Appended state tables (history, stored models) give the later record of a
    rerun precedence; that order is the order rows were written to the files.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    fields = {"written": "file_modification_time", "file": "file_path", "row": "row_index"}
    position = F.struct(*(F.col(f"_metadata.{field}").alias(name) for name, field in fields.items()))
    return df.withColumn(FILE_ORDER, position)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Give a scan of few splits (such as one row group) at least the cluster's parallelism.

    Per-line work (id and time parsing) then runs on every core.  Large inputs
    already arrive in many splits and pass through untouched, so this never
    adds a shuffle of a big table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines read with the declared schema (no schema discovery over file footers)."""
    lines = spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "retail_lines"))
    return spread_small_scan(lines.select(*RAW_COLUMNS))
