"""Streaming jobs over invoice lines arriving as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.dates import parse_invoice_time, whole_days_between
from segmentkit.functions.ids import canonical_customer_id, id_is_missing
from segmentkit.functions.numeric import exact_line_value
from segmentkit.operators.transactions import clean_transactions
from segmentkit.sources.store_tables import exists, read_partitioned, write_period
from segmentkit.tables import RAW_SCHEMA

BATCH = "batch_id"


def read_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice lines as a stream of Parquet files arriving in ``folder`` (optionally only files matching ``file_glob``)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True, wait: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query


def _await_all(queries: list, available_now: bool) -> list:
    """Queries of one job run side by side; with available-now triggers, wait for all of them."""
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def stream_clean_lines(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append clean lines to a Parquet table; the file sink's log makes output exactly-once."""
    writer = clean_transactions(lines).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, available_now)


def _changes_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_period(batch.withColumn(BATCH, F.lit(batch_id)), path, (BATCH,))

    return write


def _start_update_query(df: DataFrame, path: str, checkpoint: str, available_now: bool):
    writer = df.writeStream.outputMode("update").foreachBatch(_changes_sink(path)).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, wait=False)


def latest_values(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The most recent value of each key across the per-batch change partitions."""
    changes = read_partitioned(spark, path, ()).withColumn(BATCH, F.col(BATCH).cast("bigint"))
    if not keys:
        latest = changes.agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
        return latest.select(*[F.col(f"_v.{v}").alias(v) for v in values])
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_rfm(lines: DataFrame, root: str, available_now: bool = True) -> list:
    """Keep per-customer spend and latest purchase, and per-customer distinct invoices, up to date.

    Two stateful queries: an aggregation by customer (latest time, exact spend)
    and an aggregation of (customer, invoice) pairs seen for the first time.
    """
    clean = clean_transactions(lines)
    spend = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_purchase"),
        F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice"))).alias("money"),
    )
    invoices = clean.where(F.col("InvoiceNo").isNotNull()).dropDuplicates(["CustomerID", "InvoiceNo"]).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Frequency")
    )
    return _await_all(
        [
            _start_update_query(spend, f"{root}/spend", f"{root}/_checkpoints/spend", available_now),
            _start_update_query(invoices, f"{root}/invoices", f"{root}/_checkpoints/invoices", available_now),
        ],
        available_now,
    )


def rfm_from_stream_state(spark: SparkSession, root: str) -> DataFrame:
    """The RFM table from the streamed state; the snapshot is the latest clean purchase seen plus a day."""
    spend = latest_values(spark, f"{root}/spend", ["CustomerID"], ["last_purchase", "money"])
    if exists(spark, f"{root}/invoices"):
        invoices = latest_values(spark, f"{root}/invoices", ["CustomerID"], ["Frequency"])
    else:
        invoices = spark.createDataFrame([], "CustomerID string, Frequency bigint")
    joined = spend.join(invoices, "CustomerID", "left")
    snapshot = spend.agg(F.max("last_purchase")).scalar() + F.expr("INTERVAL 1 DAY")
    return joined.select(
        "CustomerID",
        whole_days_between(F.col("last_purchase"), snapshot).alias("Recency"),
        F.coalesce(F.col("Frequency"), F.lit(0)).cast("bigint").alias("Frequency"),
        F.coalesce(F.col("money"), F.lit(0).cast("decimal(38,4)")).cast("double").alias("Monetary"),
    )


def stream_data_summary(lines: DataFrame, root: str, available_now: bool = True) -> list:
    """Keep the raw-line quality counts and the exact set of canonical customer ids up to date."""
    ts = parse_invoice_time(F.col("InvoiceDate"))
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(id_is_missing(F.col("CustomerID"))).alias("missing_customer_ids"),
        F.count_if(F.col("Quantity") < 0).alias("negative_quantities"),
        F.min(ts).alias("date_min"),
        F.max(ts).alias("date_max"),
    )
    ids = lines.select(canonical_customer_id(F.col("CustomerID")).alias("cid")).where(F.col("cid").isNotNull())
    distinct_ids = ids.dropDuplicates(["cid"]).agg(F.count(F.lit(1)).alias("unique_customers"))
    return _await_all(
        [
            _start_update_query(counts, f"{root}/counts", f"{root}/_checkpoints/counts", available_now),
            _start_update_query(distinct_ids, f"{root}/customers", f"{root}/_checkpoints/customers", available_now),
        ],
        available_now,
    )


def summary_from_stream_state(spark: SparkSession, root: str) -> DataFrame:
    counts = latest_values(spark, f"{root}/counts", [], ["total_rows", "missing_customer_ids", "negative_quantities", "date_min", "date_max"])
    customers = latest_values(spark, f"{root}/customers", [], ["unique_customers"]).select("unique_customers").scalar()
    return counts.select(
        "total_rows", "missing_customer_ids", "negative_quantities",
        F.coalesce(customers, F.lit(0)).cast("bigint").alias("unique_customers"), "date_min", "date_max",
    )
