"""Weekly stability monitoring against the stored baseline.

The current snapshot is cleaned, scored, standardised with its own statistics
and clustered afresh; it is compared with the baseline on four signals
(adjusted Rand index of shared customers, centroid shift, silhouette drop
since the previous run, profile drift), graded, and recorded: labelled
snapshot and centres, drift table, report document, history record (the
period replaced, never duplicated), run metrics and alert rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import agreement, centroids, features, kmeans, profiles, report, silhouette
from segmentkit.operators import history as hist
from segmentkit.operators.rfm import compute_rfm
from segmentkit.operators.scoring import score_rfm
from segmentkit.operators.transactions import clean_invoices
from segmentkit.plans.training import METRICS_PARTITIONS, TRAINING, centroid_rows
from segmentkit.settings import CENTRE_COLUMNS, FEATURES, Z_FEATURES, ClusteringSettings
from segmentkit.sources.models import CENTROIDS, SCALERS, read_models, store_models
from segmentkit.sources.reports import save_report
from segmentkit.sources.runs import latest_run, open_run, record_run
from segmentkit.sources.snapshots import write_snapshot
from segmentkit.sources.store_tables import exists, read_period, write_period
from segmentkit.store import cut_lineage
from segmentkit.tables import HISTORY_SCHEMA

BASELINE = "baselines"
SCORED_COLUMNS = ("CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score", "RFM_Segment")


@dataclass
class Baseline:
    period: str
    reference_available: bool
    segments: DataFrame  # CustomerID, Recency, Frequency, Monetary, Cluster_KMeans
    centres: kmeans.Centres

    def summary(self, spark: SparkSession) -> DataFrame:
        counts = self.segments.agg(F.count(F.lit(1)).alias("customers"), F.count_distinct("Cluster_KMeans").alias("clusters")).first()
        return spark.createDataFrame(
            [(self.period, self.reference_available, counts["customers"], int(counts["clusters"]))],
            "baseline_period string, reference_available boolean, customers bigint, clusters int",
        )


def _scored(lines: DataFrame | None, rfm: DataFrame | None) -> DataFrame:
    return cut_lineage(score_rfm(compute_rfm(clean_invoices(lines)) if rfm is None else cut_lineage(rfm)))


def recluster_snapshot(lines: DataFrame | None, settings: ClusteringSettings = ClusteringSettings(), rfm: DataFrame | None = None) -> tuple[DataFrame, kmeans.Centres, DataFrame]:
    """Scored customers of a snapshot with a fresh scaler and a fresh seeded k-means fit.

    With ``rfm``, the customers' features as ``customer_state`` keeps them up to date, no lines are read.
    Returns (scored rows with ``Cluster_KMeans`` and ``c_*``, centres, the z-points with labels).
    """
    scored = _scored(lines, rfm)
    points = features.standardize(scored, keep=tuple(scored.columns))
    labelled, centres = kmeans.fit_kmeans(points, settings)
    rows = labelled.select(*SCORED_COLUMNS, F.col("cluster").alias("Cluster_KMeans"), *CENTRE_COLUMNS)
    return rows, centres, labelled


def stored_baseline_complete(segments: DataFrame, centroids_table: DataFrame, scalers_table: DataFrame) -> str | None:
    """The baseline's period when segments exist and both model tables hold that period, else None."""
    periods = segments.select("run_period").distinct().limit(2).collect()
    if len(periods) != 1:
        return None
    period = periods[0][0]
    has_centres = centroids_table.where(F.col("run_period") == period).limit(1).count() > 0
    has_scaler = scalers_table.where(F.col("run_period") == period).limit(1).count() > 0
    return period if has_centres and has_scaler else None


def bootstrapped_baseline(spark: SparkSession, root: str, run_period: str) -> Baseline | None:
    """The latest baseline that a run before ``run_period`` fitted and stored under ``root``, if any."""
    found = latest_run(spark, root, BASELINE, before=run_period)
    if found is None:
        return None
    period, folder = found
    centres = kmeans.stored_centres(read_models(spark, folder, CENTROIDS), period)
    return Baseline(period, True, read_period(spark, f"{folder}/segments", period).drop("run_period"), centres)


def choose_baseline(segments: DataFrame, centroids_table: DataFrame, scalers_table: DataFrame, current: DataFrame,
                    current_centres: kmeans.Centres, current_scaler: features.Scaler, root: str, run_period: str) -> Baseline:
    """Use the given baseline when complete, else one that an earlier run stored, else store the current fit as that of ``run_period``.

    ``current`` holds the current customers with ``Cluster_KMeans``.
    """
    spark = segments.sparkSession
    period = stored_baseline_complete(segments, centroids_table, scalers_table)
    if period is not None:
        centres = kmeans.stored_centres(centroids_table, period)
        return Baseline(period, True, segments.select("CustomerID", *("Recency", "Frequency", "Monetary"), "Cluster_KMeans"), centres)
    earlier = bootstrapped_baseline(spark, root, run_period)
    if earlier is not None:
        return earlier
    labels = current.select("CustomerID", "Recency", "Frequency", "Monetary", "Cluster_KMeans")
    folder = open_run(spark, root, BASELINE, run_period)
    stored = write_snapshot(labels, folder, "segments", run_period)
    store_models(
        folder,
        centroids=centroid_rows(spark, current_centres, run_period),
        scalers=current_scaler.to_frame(spark).withColumn("run_period", F.lit(run_period)),
    )
    record_run(spark, root, BASELINE, run_period, folder)
    return Baseline(run_period, False, stored, current_centres)


def stored_history(spark: SparkSession, root: str, seed: DataFrame | None) -> DataFrame:
    """The monitoring history: the records of this store's own runs, and those of ``seed`` for all other periods."""
    path = f"{root}/history"
    own = spark.createDataFrame([], HISTORY_SCHEMA)
    if exists(spark, path):
        own = spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*hist.HISTORY_FIELDS)
    if seed is None:
        return own
    return seed.select(*hist.HISTORY_FIELDS).join(own.select("run_period"), "run_period", "left_anti").unionByName(own)


def append_history(spark: SparkSession, root: str, record: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Record a run: its period's partition is replaced, so a rerun leaves one record."""
    write_period(record.select(*hist.HISTORY_FIELDS), f"{root}/history")
    return stored_history(spark, root, seed)


@dataclass
class MonitoringRun:
    report: report.StabilityReport
    baseline: Baseline
    report_frame: DataFrame
    alerts: DataFrame
    metrics: DataFrame
    history: DataFrame


def signals(spark: SparkSession, run_period: str, baseline: Baseline, labelled: DataFrame, centres: kmeans.Centres,
            history: DataFrame, silhouette_anchors: int | None = None) -> tuple[report.StabilityReport, DataFrame]:
    """The four signals of a run; ``labelled`` holds current customers with RFM, z-features and ``cluster``.

    Returns the report and the profile-drift table.
    """
    pairs = agreement.align_customers(baseline.segments, labelled)
    ari = agreement.adjusted_rand_index(pairs).first()["ari"]
    shift = centroids.shift_summary(baseline.centres, centres)
    pts = labelled.select("CustomerID", "cluster", *Z_FEATURES)
    if silhouette_anchors is None:
        now = silhouette.exact_silhouette(pts).first()["silhouette"]
    else:
        now = silhouette.sampled_silhouette(pts, max_anchors=silhouette_anchors).first()["silhouette"]
    before = hist.previous_silhouette_for(history, run_period).first()["silhouette_previous"]
    sil = report.compare_silhouette(before, now)
    aligned = profiles.align_profiles(profiles.cluster_profiles(baseline.segments), profiles.cluster_profiles(labelled, "cluster"))
    drift = profiles.profile_drift(aligned)
    flags = {r["cluster"]: (r["max_drift"], r["status"]) for r in profiles.profile_drift_flags(drift).collect()}
    return report.StabilityReport(run_period, ari, shift, sil, flags), drift


def trained_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """What the latest complete training run under ``root`` stored: its customers' segments, centres and scaler."""
    found = latest_run(spark, root, TRAINING)
    if found is None:
        return None
    period, folder = found
    return read_period(spark, f"{folder}/segments", period), read_models(spark, folder, CENTROIDS), read_models(spark, folder, SCALERS)


def stored_scaler(scalers_table: DataFrame, period: str) -> features.Scaler | None:
    """The scaler stored for a training period (one row per feature), or None."""
    rows = scalers_table.where(F.col("run_period") == period).select("feature", "position", "mean", "scale").distinct().collect()
    by_feature = {r["feature"]: r for r in rows}
    if set(by_feature) != set(FEATURES):
        return None
    return features.Scaler(FEATURES, tuple(float(by_feature[f]["mean"]) for f in FEATURES), tuple(float(by_feature[f]["scale"]) for f in FEATURES))


def monitor_stability(lines: DataFrame | None, baseline_segments: DataFrame, centroids_table: DataFrame, scalers_table: DataFrame,
                      history_seed: DataFrame | None, root: str, run_period: str,
                      settings: ClusteringSettings = ClusteringSettings(), silhouette_anchors: int | None = None,
                      reuse_baseline_scaler: bool = False, rfm: DataFrame | None = None) -> MonitoringRun:
    """Run weekly monitoring for ``run_period`` and record its state under ``root``.

    By default the current snapshot is standardised with its own statistics,
    so centres of the two runs live in different z-spaces (a uniform change in
    spend is invisible to the shift).  ``reuse_baseline_scaler`` standardises
    with the stored baseline scaler instead, when one is stored.
    ``silhouette_anchors`` switches the silhouette to the linear anchored estimate. With ``rfm``, the customers'
    features as ``customer_state`` keeps them up to date, no lines are read.
    """
    spark = baseline_segments.sparkSession
    scored = _scored(lines, rfm)
    scaler = features.fit_scaler(scored)
    if reuse_baseline_scaler:
        period = stored_baseline_complete(baseline_segments, centroids_table, scalers_table)
        scaler = (stored_scaler(scalers_table, period) if period else None) or scaler
    points = features.apply_scaler(scored, scaler, keep=tuple(scored.columns))
    labelled, centres = kmeans.fit_kmeans(points, settings)
    labelled = write_snapshot(labelled, root, "current_labels", run_period)
    write_period(centroid_rows(spark, centres, run_period), f"{root}/current_centroids")

    current = labelled.withColumnRenamed("cluster", "Cluster_KMeans")
    baseline = choose_baseline(baseline_segments, centroids_table, scalers_table, current, centres, scaler, root, run_period)
    history = stored_history(spark, root, history_seed)
    result, drift = signals(spark, run_period, baseline, labelled, centres, history, silhouette_anchors)

    write_period(drift.withColumn("run_period", F.lit(run_period)), f"{root}/profile_drift")
    frame = result.to_frame(spark)
    save_report(frame, root, run_period)
    new_history = append_history(spark, root, result.history_record(spark), history_seed)
    metrics = result.metrics(spark)
    write_period(metrics, f"{root}/run_metrics", METRICS_PARTITIONS)
    alerts = result.alerts(spark)
    write_period(alerts, f"{root}/alerts")
    return MonitoringRun(result, baseline, frame, alerts, read_period(spark, f"{root}/run_metrics", run_period), new_history)
