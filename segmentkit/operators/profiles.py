"""Cluster profiles (mean unscaled features per cluster), their drift, and segment actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.grading import drift_grade
from segmentkit.functions.numeric import round_half_even
from segmentkit.settings import FEATURES, Thresholds

# Playbooks hold one action per cluster id; broadcast them only up to this size.
BROADCAST_ROW_LIMIT = 100_000


def cluster_profiles(labelled: DataFrame, cluster_col: str = "Cluster_KMeans") -> DataFrame:
    """Per cluster: customers and mean Recency, Frequency, Monetary, rounded half to even at 2 decimals."""
    return labelled.groupBy(F.col(cluster_col).cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("customers"), *[round_half_even(F.avg(f), 2).alias(f) for f in FEATURES]
    )


def align_profiles(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Baseline and current means side by side; a cluster missing on either side is absent."""
    b = baseline.select("cluster", *[F.col(f).alias(f"baseline_{f.lower()}") for f in FEATURES])
    c = current.select("cluster", *[F.col(f).alias(f"current_{f.lower()}") for f in FEATURES])
    return b.join(c, "cluster", "inner")


def profile_drift(aligned: DataFrame, keys: tuple[str, ...] = ("cluster",)) -> DataFrame:
    """Signed relative change per feature: (current - baseline) / (|baseline| + 1e-9), 4 decimals."""
    cols = []
    for f in FEATURES:
        b, c = F.col(f"baseline_{f.lower()}"), F.col(f"current_{f.lower()}")
        cols.append(round_half_even((c - b) / (F.abs(b) + F.lit(1e-9)), 4).alias(f"{f}_pct_change"))
    return aligned.select(*keys, *cols)


def profile_drift_flags(drift: DataFrame, t: Thresholds = Thresholds(), keys: tuple[str, ...] = ("cluster",)) -> DataFrame:
    """Largest absolute drift per cluster and its grade."""
    top = round_half_even(F.greatest(*[F.abs(F.col(f"{f}_pct_change")) for f in FEATURES]), 4)
    return drift.select(*keys, top.alias("max_drift")).withColumn("status", drift_grade(F.col("max_drift"), t))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup table only after checking its size; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= max_rows else df


def segment_actions(segments: DataFrame, playbook: DataFrame, cluster_col: str = "Cluster_KMeans") -> DataFrame:
    """Every customer with its cluster's marketing action (null when the playbook has none)."""
    actions = playbook.select(F.col("cluster").cast("int").alias("cluster"), "action")
    customers = segments.select("CustomerID", F.col(cluster_col).cast("int").alias("cluster"))
    return customers.join(broadcast_if_small(actions), "cluster", "left").select("CustomerID", "cluster", "action")


CLUSTER_PROFILES_SQL = """
SELECT CAST(Cluster_KMeans AS INTEGER) AS cluster, count(*) AS customers,
       round_even(avg(Recency) * 100, 0) / 100 AS Recency,
       round_even(avg(Frequency) * 100, 0) / 100 AS Frequency,
       round_even(avg(Monetary) * 100, 0) / 100 AS Monetary
FROM segment_baseline GROUP BY Cluster_KMeans
"""
SEGMENT_ACTIONS_SQL = """
SELECT s.CustomerID, CAST(s.Cluster_KMeans AS INTEGER) AS cluster, p.action
FROM segment_baseline s LEFT JOIN segment_playbook p ON s.Cluster_KMeans = p.cluster
"""


def _profile_sql() -> dict[str, str]:
    from segmentkit.operators.kmeans import KMEANS_FIXED_START_SQL
    from segmentkit.operators.rfm import RFM_SQL

    r2 = "round_even(avg({f}) * 100, 0) / 100"
    current = f"""SELECT k.cluster, {r2.format(f='r.Recency')} AS Recency, {r2.format(f='r.Frequency')} AS Frequency,
  {r2.format(f='r.Monetary')} AS Monetary
FROM ({RFM_SQL}) r JOIN ({KMEANS_FIXED_START_SQL}) k ON r.CustomerID = k.CustomerID GROUP BY k.cluster"""
    aligned = f"""SELECT b.cluster, b.Recency AS baseline_recency, b.Frequency AS baseline_frequency, b.Monetary AS baseline_monetary,
  c.Recency AS current_recency, c.Frequency AS current_frequency, c.Monetary AS current_monetary
FROM ({CLUSTER_PROFILES_SQL}) b JOIN ({current}) c ON b.cluster = c.cluster"""
    pct = "round_even((current_{f} - baseline_{f}) / (abs(baseline_{f}) + 1e-9) * 10000, 0) / 10000"
    drift = f"""SELECT cluster, {pct.format(f='recency')} AS Recency_pct_change, {pct.format(f='frequency')} AS Frequency_pct_change,
  {pct.format(f='monetary')} AS Monetary_pct_change FROM ({aligned})"""
    flags = f"""SELECT cluster, m AS max_drift,
  CASE WHEN m < 0.15 THEN 'STABLE' WHEN m < 0.3 THEN 'WARNING' ELSE 'CRITICAL' END AS status
FROM (SELECT cluster, round_even(greatest(abs(Recency_pct_change), abs(Frequency_pct_change), abs(Monetary_pct_change)) * 10000, 0) / 10000 AS m
      FROM ({drift}))"""
    return {"aligned": aligned, "drift": drift, "flags": flags}


# Reference SQL (DuckDB): baseline against current profiles and their drift.
_SQL = _profile_sql()
ALIGN_PROFILES_SQL = _SQL["aligned"]
PROFILE_DRIFT_SQL = _SQL["drift"]
PROFILE_DRIFT_FLAGS_SQL = _SQL["flags"]
