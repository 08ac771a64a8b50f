"""Training and weekly monitoring on one shared store, as a scheduler would start them from the first day on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.dates import parse_invoice_time
from segmentkit.operators import agreement, kmeans
from segmentkit.plans import monitoring, training
from segmentkit.settings import ClusteringSettings
from segmentkit.sources.store_tables import read_partitioned, read_period

MONITOR, TRAIN = "monitor", "train"


def run_cycle(lines: DataFrame, root: str, runs: list[tuple[str, str]]) -> DataFrame:
    """Carry out ``runs``, pairs of MONITOR or TRAIN and a start time, on the store ``root``; one row per monitoring run.

    Each run sees the lines dated before its start. Monitoring compares with what the last training run
    stored, before the first one with the baseline that the first monitoring run stored.
    """
    spark = lines.sparkSession
    nothing = [spark.createDataFrame([], schema) for schema in (
        "run_period string, CustomerID string, Recency bigint, Frequency bigint, Monetary double, Cluster_KMeans int",
        "run_period string, cluster int, center array<double>",
        "run_period string, feature string, position int, mean double, scale double",
    )]
    rows = None
    for kind, start in runs:
        period = start[:10]
        known = lines.where(parse_invoice_time(F.col("InvoiceDate")) < F.lit(start).cast("timestamp_ntz"))
        if kind == TRAIN:
            training.train_segments(known, root, period)
            continue
        run = monitoring.monitor_stability(known, *(monitoring.trained_tables(spark, root) or nothing), None, root, period)
        labelled = read_period(spark, f"{root}/current_labels", period)
        centres = kmeans.stored_centres(read_partitioned(spark, f"{root}/current_centroids"), period)
        as_lists = [F.array(*(F.array(*map(F.lit, c)) for _, c in sorted(found.items()))) for found in (run.baseline.centres, centres)]
        row = run.report_frame.withColumns({
            "baseline_period": F.lit(run.baseline.period),
            "reference_available": F.lit(run.baseline.reference_available),
            "n_common": F.lit(agreement.align_customers(run.baseline.segments, labelled).count()).cast("bigint"),
            "baseline_centers": as_lists[0],
            "current_centers": as_lists[1],
        })
        rows = row if rows is None else rows.unionByName(row)
    return rows


class BrokenOff(RuntimeError):
    """Raised to end a training run between two tables."""


def interrupt_training(lines: DataFrame, root: str, first: str, second: str, tables: tuple[str, ...], settings: ClusteringSettings = ClusteringSettings()) -> DataFrame:
    """Train for the period ``first``, then try ``second`` again and again: each try but the last breaks off after storing one of ``tables``.

    Each run sees the lines dated before its period. Returns the baseline that monitoring finds after every try of ``second``, one row
    per cluster, with the table after which the try broke off ("none" for the last one).
    """
    spark = lines.sparkSession
    known = {p: lines.where(parse_invoice_time(F.col("InvoiceDate")) < F.lit(p).cast("timestamp_ntz")) for p in (first, second)}
    training.train_segments(known[first], root, first, settings, run_elbow=False)
    rows = []
    for broken_after in (*tables, "none"):

        def stop(table: str, last: str = broken_after) -> None:
            if table == last:
                raise BrokenOff(table)

        try:
            training.train_segments(known[second], root, second, settings, run_elbow=False, on_stored=stop)
        except BrokenOff:
            pass
        segments, centres, scalers = monitoring.trained_tables(spark, root)
        counts = {r["Cluster_KMeans"]: (r["run_period"], r["count"]) for r in segments.groupBy("run_period", "Cluster_KMeans").count().collect()}
        scaler = sorted((r["position"], r["mean"], r["scale"]) for r in scalers.collect())
        for r in centres.collect():  # as many rows as clusters
            period, customers = counts[r["cluster"]]
            rows.append((broken_after, period, r["cluster"], r["center"], [m for _, m, _ in scaler], [s for _, _, s in scaler], customers))
    return spark.createDataFrame(rows, "broken_after string, run_period string, cluster int, center array<double>, feature_mean array<double>, feature_scale array<double>, customers bigint")
