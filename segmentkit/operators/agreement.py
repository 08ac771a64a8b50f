"""Agreement between baseline and current cluster labels of the same customers."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentkit.functions.grading import ARI_ADVICE
from segmentkit.settings import Thresholds


def align_customers(baseline: DataFrame, current: DataFrame, baseline_col: str = "Cluster_KMeans", current_col: str = "cluster") -> DataFrame:
    """``CustomerID, baseline_cluster, current_cluster`` for customers present in both (exact id text)."""
    b = baseline.select("CustomerID", F.col(baseline_col).cast("int").alias("baseline_cluster"))
    c = current.select("CustomerID", F.col(current_col).cast("int").alias("current_cluster"))
    return b.join(c, "CustomerID", "inner")


def customer_overlap(baseline: DataFrame, current: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """One row: customers in the baseline, in the current snapshot, in both, and a low-overlap flag.

    One full outer join on the id and one aggregate of three conditional counts.
    """
    b = baseline.select("CustomerID", F.lit(True).alias("_in_b"))
    c = current.select("CustomerID", F.lit(True).alias("_in_c"))
    counts = b.join(c, "CustomerID", "full_outer").agg(
        F.count_if(F.col("_in_b").isNotNull()).alias("n_baseline"),
        F.count_if(F.col("_in_c").isNotNull()).alias("n_current"),
        F.count_if(F.col("_in_b").isNotNull() & F.col("_in_c").isNotNull()).alias("n_common"),
    )
    return counts.withColumn("low_overlap", F.col("n_common") < t.low_overlap)


def contingency(pairs: DataFrame) -> DataFrame:
    """Customer count per (baseline_cluster, current_cluster) pair that occurs."""
    return pairs.groupBy("baseline_cluster", "current_cluster").agg(F.count(F.lit(1)).alias("customers"))


def _pairs(c: int) -> int:
    return c * (c - 1) // 2


def ari_from_counts(cells: list[tuple[int, int, int]]) -> tuple[int, float]:
    """Adjusted Rand index from contingency cells, in exact integers; 1.0 when undefined.

    ARI = 2(S T - A B) / ((A + B) T - 2 A B) with S, A, B the pair counts over
    cells, baseline totals and current totals, and T over all shared customers.
    """
    n = sum(c for _, _, c in cells)
    rows: dict[int, int] = {}
    cols: dict[int, int] = {}
    for a, b, c in cells:
        rows[a] = rows.get(a, 0) + c
        cols[b] = cols.get(b, 0) + c
    s = sum(_pairs(c) for _, _, c in cells)
    a_sum = sum(_pairs(c) for c in rows.values())
    b_sum = sum(_pairs(c) for c in cols.values())
    t = _pairs(n)
    denominator = (a_sum + b_sum) * t - 2 * a_sum * b_sum
    if denominator == 0:
        return n, 1.0
    return n, float(Fraction(2 * (s * t - a_sum * b_sum), denominator))


def round4(x: float | None) -> float | None:
    """Round half to even at 4 decimals on the binary value, as the DataFrame helper does."""
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None
    return float(np.rint(x * 10000.0) / 10000.0)


def adjusted_rand_index(pairs: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """One row ``n_common, low_overlap, ari`` (rounded half to even at 4 decimals).

    The contingency table (clusters x clusters) is the only thing collected.
    """
    cells = [(r[0], r[1], r[2]) for r in contingency(pairs).collect()]
    n, ari = ari_from_counts(cells)
    return pairs.sparkSession.createDataFrame(
        [(n, n < t.low_overlap, round4(ari))], "n_common bigint, low_overlap boolean, ari double"
    )


def segment_migration(pairs: DataFrame) -> DataFrame:
    """How shared customers moved: count per (baseline, current) pair and share of the baseline cluster."""
    cells = contingency(pairs)
    per_baseline = Window.partitionBy("baseline_cluster")
    return cells.withColumn("share_of_baseline", F.col("customers") / F.sum("customers").over(per_baseline))


SEGMENT_MIGRATION_TEMPLATE = """
SELECT baseline_cluster, current_cluster, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY baseline_cluster) AS share_of_baseline
FROM ({pairs}) GROUP BY baseline_cluster, current_cluster
"""


def _agreement_sql() -> dict[str, str]:
    from segmentkit.operators.kmeans import KMEANS_FIXED_START_SQL
    from segmentkit.operators.rfm import RFM_SQL

    pairs = f"""SELECT s.CustomerID, CAST(s.Cluster_KMeans AS INTEGER) AS baseline_cluster, CAST(k.cluster AS INTEGER) AS current_cluster
FROM segment_baseline s JOIN ({KMEANS_FIXED_START_SQL}) k ON s.CustomerID = k.CustomerID"""
    ari = f"""WITH cells AS (SELECT baseline_cluster AS b, current_cluster AS c, count(*) AS n FROM ({pairs}) GROUP BY 1, 2),
sums AS (
  SELECT coalesce((SELECT sum(n * (n - 1) // 2) FROM cells), 0) AS s,
         coalesce((SELECT sum(t * (t - 1) // 2) FROM (SELECT sum(n) AS t FROM cells GROUP BY b)), 0) AS a,
         coalesce((SELECT sum(t * (t - 1) // 2) FROM (SELECT sum(n) AS t FROM cells GROUP BY c)), 0) AS bb,
         coalesce((SELECT sum(n) FROM cells), 0) AS total),
parts AS (SELECT *, total * (total - 1) // 2 AS t, (a + bb) * (total * (total - 1) // 2) - 2 * a * bb AS den FROM sums)
SELECT CAST(total AS BIGINT) AS n_common, total < 50 AS low_overlap,
       CASE WHEN den = 0 THEN 1.0 ELSE round_even(CAST(2 * (s * t - a * bb) AS DOUBLE) / CAST(den AS DOUBLE) * 10000, 0) / 10000 END AS ari
FROM parts"""
    ari_status = f"""SELECT ari,
  CASE WHEN ari >= 0.8 THEN 'STABLE' WHEN ari >= 0.6 THEN 'WARNING' ELSE 'CRITICAL' END AS status,
  CASE WHEN ari >= 0.8 THEN '{ARI_ADVICE['STABLE']}' WHEN ari >= 0.6 THEN '{ARI_ADVICE['WARNING']}' ELSE '{ARI_ADVICE['CRITICAL']}' END AS recommendation
FROM ({ari})"""
    overlap = f"""SELECT (SELECT count(*) FROM segment_baseline) AS n_baseline, (SELECT count(*) FROM ({RFM_SQL})) AS n_current,
  (SELECT count(*) FROM segment_baseline s JOIN ({RFM_SQL}) r ON s.CustomerID = r.CustomerID) AS n_common,
  (SELECT count(*) FROM segment_baseline s JOIN ({RFM_SQL}) r ON s.CustomerID = r.CustomerID) < 50 AS low_overlap"""
    return {
        "align_customers": pairs,
        "ari": ari,
        "ari_status": ari_status,
        "customer_overlap": overlap,
        "segment_migration": SEGMENT_MIGRATION_TEMPLATE.format(pairs=pairs),
    }


_SQL = _agreement_sql()
ALIGN_CUSTOMERS_SQL = _SQL["align_customers"]
ARI_SQL = _SQL["ari"]
ARI_STATUS_SQL = _SQL["ari_status"]
CUSTOMER_OVERLAP_SQL = _SQL["customer_overlap"]
SEGMENT_MIGRATION_SQL = _SQL["segment_migration"]
