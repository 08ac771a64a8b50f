"""Customers' purchases kept up to date: every batch of lines is taken in once, and lines of earlier batches are not read again.

Two tables lie under the state's folder, both partitioned by batch. ``invoices`` has each customer's invoice under
the batch that brought it first, so that lines which come later don't count it again. ``changes`` has what a batch adds to each
customer: the latest purchase, the number of new invoices and the money. A customer's state is the sum of its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.functions.numeric import exact_line_value
from segmentkit.operators.rfm import one_day
from segmentkit.sources.store_tables import exists, read_partitioned, write_period
from segmentkit.store import cut_lineage

BATCH = "batch"


def take_in(clean: DataFrame, root: str) -> None:
    """Add clean lines with a column ``batch``; lines may be of any age and in any order.

    A batch taken in again, also after a run that broke off, replaces itself; it must then have the same lines.
    """
    spark = clean.sparkSession
    money = F.sum(exact_line_value(F.col("Quantity"), F.col("UnitPrice"))).alias("money")
    invoices = cut_lineage(clean.groupBy(BATCH, "CustomerID", "InvoiceNo").agg(F.max("InvoiceDate").alias("last_purchase"), money))
    first = F.min(BATCH).over(Window.partitionBy("CustomerID", "InvoiceNo"))
    marked = invoices.withColumn("is_new", F.col("InvoiceNo").isNotNull() & (F.col(BATCH) == first))
    if exists(spark, f"{root}/invoices"):
        taken = [r[0] for r in invoices.select(BATCH).distinct().collect()]  # the names of this call's batches
        seen = read_partitioned(spark, f"{root}/invoices", (BATCH,)).where(~F.col(BATCH).isin(taken))
        known = seen.select("CustomerID", "InvoiceNo", F.lit(True).alias("known"))
        marked = marked.join(known, ["CustomerID", "InvoiceNo"], "left").withColumn("is_new", F.col("is_new") & F.col("known").isNull())
    marked = cut_lineage(marked)
    write_period(marked.where("is_new").select("CustomerID", "InvoiceNo", BATCH), f"{root}/invoices", (BATCH,))
    added = marked.groupBy(BATCH, "CustomerID").agg(
        F.max("last_purchase").alias("last_purchase"), F.count_if("is_new").alias("invoices"), F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(38,4)").alias("money")
    )
    write_period(added, f"{root}/changes", (BATCH,))


def customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's latest purchase, invoices and money over all batches, as ``rfm.customer_features`` takes them."""
    changes = read_partitioned(spark, f"{root}/changes", (BATCH,))
    return changes.groupBy("CustomerID").agg(F.max("last_purchase").alias("last_purchase"), F.sum("invoices").alias("Frequency"), F.sum("money").alias("money"))


def customers_after_each_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same after every batch, in the order of their names: also ``batch``, its ``number`` from 0, and ``snapshot``, one day after the latest purchase until then.

    Batches must have been taken in together or in the order of their names: an invoice counts from the batch that was taken in with it first.
    """
    changes = read_partitioned(spark, f"{root}/changes", (BATCH,))
    in_order = Window.orderBy(BATCH)  # one row per batch
    batches = changes.groupBy(BATCH).agg(F.max("last_purchase").alias("latest")).select(
        BATCH, (F.row_number().over(in_order) - 1).alias("number"), (F.max("latest").over(in_order) + one_day()).alias("snapshot")
    )
    batches = cut_lineage(batches)
    own = Window.partitionBy("CustomerID").orderBy("number")
    states = changes.join(F.broadcast(batches.drop("snapshot")), BATCH).select(
        "CustomerID",
        F.max("last_purchase").over(own).alias("last_purchase"),
        F.sum("invoices").over(own).alias("Frequency"),
        F.sum("money").over(own).alias("money"),
        F.sequence("number", F.coalesce(F.lead("number").over(own) - 1, F.lit(batches.count() - 1))).alias("numbers"),
    )
    return states.withColumn("number", F.explode("numbers")).drop("numbers").join(F.broadcast(batches), "number")
