"""Products that the customers of a segment buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.store import cut_lineage

FIRST_PRODUCTS = 40
BUSY_CUSTOMER = 10_000  # invoices


def label_lines(lines: DataFrame, labels: DataFrame, busy: int = BUSY_CUSTOMER) -> DataFrame:
    """``lines`` with the ``cluster`` of their customer, from ``labels``: ``CustomerID, Frequency, cluster``.

    A customer with ``busy`` invoices or more can hold a large share of all lines. These few customers are sent to every task, so their
    lines stay where they are and no task has to sort them all.
    """
    few = F.broadcast(labels.where(F.col("Frequency") >= busy).select("CustomerID", "cluster"))
    others = lines.join(few, "CustomerID", "left_anti").join(labels.where(F.col("Frequency") < busy).select("CustomerID", "cluster"), "CustomerID")
    return lines.join(few, "CustomerID").unionByName(others)


def _pairs(items: DataFrame) -> DataFrame:
    """``cluster, product_a, product_b, baskets`` for all pairs of products in the baskets of ``items``."""
    a, b = (items.select("cluster", "basket", F.col("product").alias(name)) for name in ("product_a", "product_b"))
    return a.join(b, ["cluster", "basket"]).where("product_a < product_b").groupBy("cluster", "product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def frequent_bundles(baskets: DataFrame, top: int = 20, first_products: int = FIRST_PRODUCTS) -> DataFrame:
    """For each cluster the ``top`` pairs of products that most baskets hold: ``cluster, position, product_a, product_b, baskets, lift``.

    ``baskets`` has ``cluster, basket, product``, where ``basket`` is any key. ``lift`` compares a pair's baskets with those expected if
    its products were bought independently. Ties go by the products' names.

    No pair is in more baskets than either product. So the pairs of each cluster's most frequent products are counted first; the
    last of the best ``top`` among them is a bound, and rarer products can't reach it and are left out of the full count.
    """
    items = cut_lineage(baskets.where("basket is not null and product is not null").select("cluster", "basket", "product").distinct())
    counts = cut_lineage(items.groupBy("cluster", "product").agg(F.count(F.lit(1)).alias("held")))
    by_count = Window.partitionBy("cluster").orderBy(F.desc("held"), "product")
    frequent = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= first_products)
    sample = _pairs(items.join(frequent.select("cluster", "product"), ["cluster", "product"]))
    ranked = sample.withColumn("place", F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("baskets"))))
    bounds = ranked.where(F.col("place") == top).select("cluster", F.col("baskets").alias("least"))
    able = counts.join(bounds, "cluster", "left").where("least is null or held >= least").select("cluster", "product")
    best = Window.partitionBy("cluster").orderBy(F.desc("baskets"), "product_a", "product_b")
    found = _pairs(items.join(able, ["cluster", "product"])).withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    totals = items.groupBy("cluster").agg(F.count_distinct("basket").alias("total"))
    for side in ("a", "b"):
        found = found.join(counts.select("cluster", F.col("product").alias(f"product_{side}"), F.col("held").alias(f"held_{side}")), ["cluster", f"product_{side}"])
    lift = F.col("baskets").cast("double") * F.col("total") / (F.col("held_a").cast("double") * F.col("held_b"))
    return found.join(totals, "cluster").select("cluster", "position", "product_a", "product_b", "baskets", lift.alias("lift"))
