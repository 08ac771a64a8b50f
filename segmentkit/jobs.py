"""Ready-to-run jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

A data folder holds the shop's tables as Parquet (``retail_lines``,
``segment_baseline``, ``model_centroids``, ``model_scalers``,
``stability_history``, ``segment_playbook``).  Jobs that keep state write it
under the store (see ``segmentkit.store``), in a folder per data folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.functions.grading import ARI_ADVICE
from segmentkit.operators import agreement, bundles, centroids, features, kmeans, mixture, profiles, projection, report, silhouette
from segmentkit.operators import history as hist
from segmentkit.operators import rfm as rfm_ops
from segmentkit.operators import scoring
from segmentkit.operators import transactions as tx
from segmentkit.plans import backfill, cycle, monitoring, training
from segmentkit.settings import CENTRE_COLUMNS, FEATURES, ClusteringSettings
from segmentkit.sources import csv_export, customer_state, deliveries, models, reports
from segmentkit.sources.snapshots import write_snapshot
from segmentkit.sources.store_tables import read_period, write_period
from segmentkit.store import cut_lineage, dataset_store
from segmentkit.streaming import jobs as streams
from segmentkit.tables import raw_lines, read_in_file_order, read_table, table_path


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase lines of the folder's raw invoice lines."""
    return tx.clean_transactions(raw_lines(spark, data_dir))


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table; later steps of a job read its stored per-customer table, not the lines."""
    return rfm_ops.compute_rfm(tx.clean_invoices(raw_lines(spark, data_dir)))


def drop_anonymous_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that carry a customer id."""
    return tx.drop_anonymous(raw_lines(spark, data_dir))


def drop_returns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with a positive quantity."""
    return tx.drop_returns(raw_lines(spark, data_dir))


def normalize_customer_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw customer id spelling with its canonical id."""
    return tx.normalize_customer_ids(raw_lines(spark, data_dir))


def parse_invoice_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice time text with its parsed timestamp."""
    return tx.parse_invoice_dates(raw_lines(spark, data_dir))


def line_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line with its money value."""
    return tx.with_line_total(raw_lines(spark, data_dir))


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchase lines."""
    return _clean(spark, data_dir)


def data_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality summary of the raw lines."""
    return tx.data_summary(raw_lines(spark, data_dir))


def cleaning_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning."""
    return tx.cleaning_counts(raw_lines(spark, data_dir))


def snapshot_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean purchase and the recency snapshot."""
    return rfm_ops.snapshot_date(_clean(spark, data_dir))


def recency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days from each customer's latest clean purchase to the snapshot (latest purchase + 1 day)."""
    return _rfm(spark, data_dir).select("CustomerID", "Recency")


def frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per customer among clean lines."""
    return _rfm(spark, data_dir).select("CustomerID", "Frequency")


def monetary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total spend per customer over clean lines."""
    return _rfm(spark, data_dir).select("CustomerID", "Monetary")


def rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table: recency, frequency and spend per customer."""
    return _rfm(spark, data_dir)


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM table with quintile scores, segment code and total score."""
    return scoring.score_rfm(_rfm(spark, data_dir))


def rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile-scored customers with segment code and total score."""
    return scored_customers(spark, data_dir)


def rfm_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer count, means and exact medians of R, F, M and the mean RFM score, for run logging."""
    return rfm_ops.rfm_diagnostics(scored_customers(spark, data_dir))


def approx_rfm_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM diagnostics with approximate medians (bounded memory for very large customer counts)."""
    return rfm_ops.rfm_diagnostics(_rfm(spark, data_dir), approximate_medians=True)


def frequency_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global position of each customer by frequency, ties broken by id text."""
    return scoring.frequency_rank(_rfm(spark, data_dir)).select("CustomerID", "Frequency", "frequency_rank")


def r_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency quintile score: 5 for the most recent buyers, ties share a score."""
    return scoring.recency_score(_rfm(spark, data_dir)).select("CustomerID", "Recency", "R_Score")


def f_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency quintile score over the tie-broken frequency position."""
    return scoring.frequency_score(_rfm(spark, data_dir)).select("CustomerID", "Frequency", "F_Score")


def m_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monetary quintile score: 5 for the biggest spenders, ties share a score."""
    return scoring.monetary_score(_rfm(spark, data_dir)).select("CustomerID", "Monetary", "M_Score")


def quintile_edge_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile edges of Recency, frequency position and Monetary, and whether any coincide."""
    return scoring.quintile_edge_report(_rfm(spark, data_dir))


def rfm_segment_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend per RFM segment (the flagship report)."""
    return scoring.segment_summary(scored_customers(spark, data_dir))


def rfm_segment_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each stored customer's segment code from its scores and check it."""
    return scoring.check_segment_codes(read_table(spark, data_dir, "segment_baseline"))


def rfm_total_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each stored customer's total score from its scores and check it."""
    return scoring.check_total_scores(read_table(spark, data_dir, "segment_baseline"))


def monthly_rfm_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM at the start of every month, for backfilling monthly training."""
    return rfm_ops.monthly_rfm_backfill(_clean(spark, data_dir))


# ---------------------------------------------------------------- clustering

# The weekly monitoring run that the stability jobs report on by default.
DEFAULT_MONITOR_PERIOD = "2024-07-08"
# The monthly training run that the training jobs write by default.
DEFAULT_TRAINING_PERIOD = "2024-07-01"


def baseline_period(spark: SparkSession, data_dir: str) -> str:
    """The training period of the stored baseline segmentation (its single run_period)."""
    periods = read_table(spark, data_dir, "segment_baseline").select("run_period").distinct().limit(2).collect()
    if len(periods) != 1:
        raise ValueError(f"the baseline must hold exactly one run_period, found {[p[0] for p in periods]}")
    return periods[0][0]


def z_points(spark: SparkSession, data_dir: str, keep_rfm: bool = False) -> DataFrame:
    """Z-features of the current snapshot (optionally keeping the unscaled RFM columns)."""
    keep = ("CustomerID", *FEATURES) if keep_rfm else ("CustomerID",)
    return features.standardize(_rfm(spark, data_dir), keep=keep)


def baseline_centres(spark: SparkSession, data_dir: str) -> kmeans.Centres:
    """The k-means centres stored for the baseline's training period."""
    return kmeans.stored_centres(read_table(spark, data_dir, "model_centroids"), baseline_period(spark, data_dir))


def current_clusters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, kmeans.Centres]:
    """Current clusters: three Lloyd updates from the stored baseline centres, then a final assignment.

    Returns (customers with RFM, z-features, ``cluster`` and ``c_*``; final centres).
    """
    points = z_points(spark, data_dir, keep_rfm=True)
    return kmeans.fixed_start_kmeans(points, baseline_centres(spark, data_dir))


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the RFM features, the input of clustering."""
    return z_points(spark, data_dir)


def kmeans_fixed_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible current clusters: fixed-start k-means from the stored baseline centres."""
    return current_clusters(spark, data_dir)[0].select("CustomerID", "cluster", *CENTRE_COLUMNS)


def kmeans_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest stored baseline centre for each customer of the current snapshot."""
    assigned = kmeans.assign(z_points(spark, data_dir), baseline_centres(spark, data_dir))
    return assigned.select("CustomerID", "cluster", "distance")


def kmeans_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded k-means (ten k-means++ restarts) on the z-features: clusters and centres per customer."""
    return kmeans.fit_kmeans(z_points(spark, data_dir))[0].select("CustomerID", "cluster", *CENTRE_COLUMNS)


def elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least inertia over seeded restarts for k = 2..10, to guide the choice of k."""
    return kmeans.elbow(z_points(spark, data_dir))


def _fitted_mixture(spark: SparkSession, data_dir: str, settings: ClusteringSettings = ClusteringSettings()):
    """A four-component mixture fitted by EM from the seeded k-means solution."""
    points = z_points(spark, data_dir)
    _, centres = kmeans.fit_kmeans(points, settings)
    mix, _, _ = mixture.fit_mixture(points, centres, settings)
    return mix, points


def gmm_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, means and covariances of the fitted Gaussian mixture."""
    return _fitted_mixture(spark, data_dir)[0].to_frame(spark)


def gmm_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable mixture component of each customer."""
    mix, points = _fitted_mixture(spark, data_dir)
    return mixture.assign_components(points, mix)


def silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of the current clusters over every pair of customers."""
    return silhouette.exact_silhouette(current_clusters(spark, data_dir)[0])


def silhouette_sampled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the current clusters from at most 2,000 hash-chosen anchors (linear in n)."""
    return silhouette.sampled_silhouette(current_clusters(spark, data_dir)[0])


def pca_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal-component coordinates of each customer with its current cluster, for plotting."""
    labelled, _ = current_clusters(spark, data_dir)
    return projection.project(labelled, keep=("CustomerID", "cluster")).select("CustomerID", "pc1", "pc2", "cluster")


def pca_explained_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share and loadings of the first two principal components."""
    return projection.explained_variance(z_points(spark, data_dir))


# ---------------------------------------------------------------- stability signals


def _baseline_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored baseline segmentation."""
    return read_table(spark, data_dir, "segment_baseline")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current cluster of each customer present in both."""
    return agreement.align_customers(_baseline_segments(spark, data_dir), current_clusters(spark, data_dir)[0])


def align_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current cluster of each customer present in both."""
    return _pairs(spark, data_dir)


def customer_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in the baseline, in the current snapshot and in both, with a low-overlap flag."""
    return agreement.customer_overlap(_baseline_segments(spark, data_dir), _rfm(spark, data_dir))


def ari_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted Rand index between baseline and current labels of shared customers."""
    return agreement.adjusted_rand_index(_pairs(spark, data_dir))


def ari_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjusted Rand index graded, with advice."""
    ari = agreement.adjusted_rand_index(_pairs(spark, data_dir)).first()["ari"]
    status = report.grade_ari(ari)
    return spark.createDataFrame([(ari, status, ARI_ADVICE[status])], "ari double, status string, recommendation string")


def segment_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How shared customers moved between baseline and current clusters."""
    return agreement.segment_migration(_pairs(spark, data_dir))


def _centre_pair(spark: SparkSession, data_dir: str) -> tuple[kmeans.Centres, kmeans.Centres]:
    """Stored baseline centres and the current clusters' final centres."""
    return baseline_centres(spark, data_dir), current_clusters(spark, data_dir)[1]


def align_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current centres paired by cluster id (mismatched shapes fail)."""
    return centroids.align_centroids(spark, *_centre_pair(spark, data_dir))


def centroid_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance each cluster centre moved from the baseline."""
    return centroids.centroid_shift(spark, *_centre_pair(spark, data_dir))


def centroid_shift_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum centroid shift, graded on the mean, with advice."""
    return centroids.centroid_shift_status(spark, *_centre_pair(spark, data_dir))


def matched_centroid_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid shift after least-total-distance matching of clusters, immune to renumbering."""
    return centroids.matched_centroid_shift(spark, *_centre_pair(spark, data_dir))


def cluster_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled recency, frequency and spend per cluster of the baseline segmentation."""
    return profiles.cluster_profiles(_baseline_segments(spark, data_dir))


def segment_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each baseline customer with the marketing action of its cluster."""
    return profiles.segment_actions(_baseline_segments(spark, data_dir), read_table(spark, data_dir, "segment_playbook"))


def _aligned_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current cluster profiles side by side."""
    labelled, _ = current_clusters(spark, data_dir)
    return profiles.align_profiles(profiles.cluster_profiles(_baseline_segments(spark, data_dir)), profiles.cluster_profiles(labelled, "cluster"))


def align_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current cluster profiles side by side by cluster id."""
    return _aligned_profiles(spark, data_dir)


def profile_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each cluster's mean recency, frequency and spend from the baseline."""
    return profiles.profile_drift(_aligned_profiles(spark, data_dir))


def profile_drift_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster graded by its largest absolute profile drift."""
    return profiles.profile_drift_flags(profiles.profile_drift(_aligned_profiles(spark, data_dir)))


# ---------------------------------------------------------------- history and report


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring history of the data folder, one record per period."""
    return hist.latest_per_period(read_in_file_order(spark, data_dir, "stability_history"))


def history_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring history, one record per period (later reruns win)."""
    return history(spark, data_dir)


def previous_silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period, the silhouette of the latest earlier period to compare against."""
    return hist.previous_silhouette(history(spark, data_dir))


def latest_run_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """The latest monitoring record before the run period."""
    return hist.latest_run(history(spark, data_dir), run_period)


def stability_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARI and silhouette per period with threshold flags, for a trend chart."""
    return hist.stability_trend(history(spark, data_dir))


def _stored_baseline(spark: SparkSession, data_dir: str) -> monitoring.Baseline:
    """The stored baseline: segments, period and centres."""
    segments = _baseline_segments(spark, data_dir)
    return monitoring.Baseline(baseline_period(spark, data_dir), True, segments, baseline_centres(spark, data_dir))


def stability_signals(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD, silhouette_anchors: int | None = None) -> report.StabilityReport:
    """The four signals against the stored baseline, with current clusters from the fixed-start k-means."""
    labelled, centres = current_clusters(spark, data_dir)
    result, _ = monitoring.signals(spark, run_period, _stored_baseline(spark, data_dir), labelled, centres, history(spark, data_dir), silhouette_anchors)
    return result


def silhouette_drop_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Silhouette drop since the previous monitoring run, graded, with advice."""
    now = silhouette.exact_silhouette(current_clusters(spark, data_dir)[0]).first()["silhouette"]
    before = hist.previous_silhouette_for(history(spark, data_dir), run_period).first()["silhouette_previous"]
    s = report.compare_silhouette(before, now)
    return spark.createDataFrame(
        [(s["silhouette_previous"], s["silhouette_current"], s["silhouette_drop"], s["status"], s["recommendation"])],
        "silhouette_previous double, silhouette_current double, silhouette_drop double, status string, recommendation string",
    )


def overall_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most severe status over all signals of the run."""
    return spark.createDataFrame([(stability_signals(spark, data_dir).overall_status,)], "overall_status string")


def stability_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row stability report combining the four graded signals."""
    return stability_signals(spark, data_dir).to_frame(spark)


def stability_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert row per signal and per cluster, marking those that need attention."""
    return stability_signals(spark, data_dir).alerts(spark)


def report_json_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Save the run's report as one JSON document per period and read it back."""
    root = dataset_store(spark, data_dir)
    reports.save_report(stability_signals(spark, data_dir, run_period).to_frame(spark), root, run_period)
    return reports.load_report(spark, root, run_period)


def history_append_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Record this run in the stored history, replacing any earlier record of its period."""
    root = dataset_store(spark, data_dir) + "/signals"
    record = stability_signals(spark, data_dir, run_period).history_record(spark)
    return monitoring.append_history(spark, root, record, seed=history(spark, data_dir))


def stability_run_metrics_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """The run's tags, statuses and metrics, stored under its period and read back."""
    root = dataset_store(spark, data_dir) + "/signals"
    metrics = stability_signals(spark, data_dir, run_period).metrics(spark)
    write_period(metrics, f"{root}/run_metrics", training.METRICS_PARTITIONS)
    stored = read_period(spark, f"{root}/run_metrics", run_period).where("stage = 'stability_monitoring'")
    return stored.select("run_period", "stage", "kind", "name", "number", "text")


# ---------------------------------------------------------------- stores and workflows


def raw_snapshot_write_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """Store the raw lines as the period's columnar snapshot (overwritten) and read them back."""
    return write_snapshot(raw_lines(spark, data_dir), dataset_store(spark, data_dir), "raw_lines", run_period)


def segment_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the baseline segmentation to its dated CSV folder and read it back."""
    segments = _baseline_segments(spark, data_dir)
    period = baseline_period(spark, data_dir)
    return csv_export.segment_export_round_trip(segments, dataset_store(spark, data_dir), period)


def model_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the models by period, read them back and express the latest centres in original units."""
    root = dataset_store(spark, data_dir)
    cents = models.with_stored_order(read_in_file_order(spark, data_dir, "model_centroids"))
    scales = read_table(spark, data_dir, "model_scalers")
    models.store_models(root, centroids=cents, scalers=scales)
    stored_c = models.read_models(spark, root, models.CENTROIDS)
    stored_s = models.read_models(spark, root, models.SCALERS)
    return models.centres_in_original_units(stored_c, stored_s).select("run_period", "cluster", *FEATURES)


def train_segments_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """Monthly training from the raw lines: scored, clustered customers (all outputs stored)."""
    run = training.train_segments(raw_lines(spark, data_dir), dataset_store(spark, data_dir) + "/training_runs", run_period)
    return run.segments


def training_run_metrics_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """Tags, parameters and metrics of a monthly training run as a long table."""
    run = training.train_segments(raw_lines(spark, data_dir), dataset_store(spark, data_dir) + "/training_runs", run_period)
    return run.metrics


def _monitor(spark: SparkSession, data_dir: str, run_period: str) -> monitoring.MonitoringRun:
    """Run weekly monitoring on the folder's tables, keeping state in its store."""
    return monitoring.monitor_stability(
        raw_lines(spark, data_dir),
        _baseline_segments(spark, data_dir),
        read_table(spark, data_dir, "model_centroids"),
        read_table(spark, data_dir, "model_scalers"),
        history(spark, data_dir),
        dataset_store(spark, data_dir) + "/monitoring",
        run_period,
    )


def monitor_stability_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Weekly monitoring: fresh reclustering compared with the stored baseline; the report row."""
    return _monitor(spark, data_dir, run_period).report_frame


def baseline_bootstrap_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Whether the stored baseline is complete, or a baseline was fitted and stored from current data."""
    segments = _baseline_segments(spark, data_dir)
    cents = read_table(spark, data_dir, "model_centroids")
    scales = read_table(spark, data_dir, "model_scalers")
    period = monitoring.stored_baseline_complete(segments, cents, scales)
    if period is not None:
        return monitoring.Baseline(period, True, segments, kmeans.stored_centres(cents, period)).summary(spark)
    stored = monitoring.bootstrapped_baseline(spark, dataset_store(spark, data_dir) + "/monitoring", run_period)
    if stored is not None:
        return stored.summary(spark)
    rows, centres, labelled = monitoring.recluster_snapshot(raw_lines(spark, data_dir))
    scaler = features.fit_scaler(rows)
    baseline = monitoring.choose_baseline(segments, cents, scales, rows, centres, scaler, dataset_store(spark, data_dir) + "/monitoring", run_period)
    return baseline.summary(spark)


def weekly_monitoring_backfill_job(spark: SparkSession, data_dir: str, last_week: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Replay weekly monitoring for every Monday after the baseline period, building the history."""
    period = baseline_period(spark, data_dir)
    first = (dt.date.fromisoformat(period) + dt.timedelta(days=1)).isoformat()
    return backfill.replay_weekly_monitoring(
        _clean(spark, data_dir),
        _baseline_segments(spark, data_dir),
        baseline_centres(spark, data_dir),
        history(spark, data_dir),
        first,
        last_week,
        root=dataset_store(spark, data_dir) + "/weekly_backfill",
    )


def recluster_snapshot_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_MONITOR_PERIOD) -> DataFrame:
    """Score and recluster the current snapshot afresh; labelled rows and centres are stored."""
    root = dataset_store(spark, data_dir) + "/reclustered"
    rows, centres, _ = monitoring.recluster_snapshot(raw_lines(spark, data_dir))
    stored = write_snapshot(rows, root, "current_labels", run_period)
    write_period(training.centroid_rows(spark, centres, run_period), f"{root}/current_centroids")
    return stored


def load_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's raw deliveries as typed invoice lines; damaged records are kept in a quarantine table."""
    return deliveries.load_deliveries(read_table(spark, data_dir, "shop_export"), dataset_store(spark, data_dir) + "/deliveries")


def _all_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of the known invoices and of all deliveries."""
    delivered = load_export_job(spark, data_dir).where("accepted").drop("record_id", "accepted")
    return _clean(spark, data_dir).unionByName(tx.clean_transactions(delivered))


def _label_by_stored_model(spark: SparkSession, data_dir: str, customers: DataFrame) -> DataFrame:
    """``customers`` with the nearest ``cluster`` of the latest stored model."""
    scalers = read_table(spark, data_dir, "model_scalers")
    period, centres = models.latest_centres(models.with_stored_order(read_in_file_order(spark, data_dir, "model_centroids")), scalers)
    points = features.apply_scaler(customers, monitoring.stored_scaler(scalers, period), keep=tuple(customers.columns))
    return kmeans.assign(points, centres).select(*customers.columns, "cluster")


def _with_actions(spark: SparkSession, data_dir: str, labelled: DataFrame) -> DataFrame:
    playbook = read_table(spark, data_dir, "segment_playbook").select(F.col("cluster").cast("int"), "action")
    return labelled.join(profiles.broadcast_if_small(playbook), "cluster", "left")


def refresh_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's segment and marketing action today: new deliveries taken in, the latest stored model applied."""
    customers = _label_by_stored_model(spark, data_dir, rfm_ops.compute_rfm(_all_clean_lines(spark, data_dir)))
    return _with_actions(spark, data_dir, customers).select("CustomerID", *FEATURES, "cluster", "action")


def daily_segment_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers whose segment changed with each daily delivery, and their new marketing action.

    Known lines and deliveries are taken into the stored purchases of each customer, every one as a batch of its own.
    """
    root = dataset_store(spark, data_dir)
    loaded = deliveries.load_deliveries(read_table(spark, data_dir, "shop_export"), f"{root}/daily_deliveries", keep=("delivery",)).where("accepted")
    delivered = tx.clean_transactions(loaded.withColumnRenamed("delivery", customer_state.BATCH).drop("record_id", "accepted"))
    known = _clean(spark, data_dir).withColumn(customer_state.BATCH, F.lit("0 known lines"))  # before all dates
    customer_state.take_in(known.unionByName(delivered), f"{root}/purchases")
    after = customer_state.customers_after_each_batch(spark, f"{root}/purchases")
    batch = F.struct(customer_state.BATCH, "number")
    customers = rfm_ops.customer_features(after, F.col("snapshot"), keep=(batch.alias("after"),))
    labelled = _label_by_stored_model(spark, data_dir, customers)
    before = F.lag("cluster").over(Window.partitionBy("CustomerID").orderBy("after.number"))
    changed = labelled.withColumn("from_cluster", before).where("after.number > 0 and not from_cluster <=> cluster")
    found = _with_actions(spark, data_dir, changed)
    return found.select(F.col(f"after.{customer_state.BATCH}").alias("delivery"), "CustomerID", "from_cluster", F.col("cluster").alias("to_cluster"), "action")


def segment_bundles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pairs of products that each segment's customers buy together most often."""
    lines = cut_lineage(_all_clean_lines(spark, data_dir).select("CustomerID", "InvoiceNo", "StockCode", "InvoiceDate", "Quantity", "UnitPrice"))
    labels = _label_by_stored_model(spark, data_dir, rfm_ops.compute_rfm(lines)).select("CustomerID", "Frequency", "cluster")
    basket = F.when(F.col("InvoiceNo").isNotNull(), F.struct("CustomerID", "InvoiceNo"))
    return bundles.frequent_bundles(bundles.label_lines(lines, labels).select("cluster", basket.alias("basket"), F.col("StockCode").alias("product")))


def behaviour_clusters_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers clustered on five buying features: RFM, distinct products and mean basket value."""
    clean = _clean(spark, data_dir)
    products = clean.groupBy("CustomerID").agg(F.count_distinct("StockCode").alias("Products"))
    customers = rfm_ops.compute_rfm(clean).join(products, "CustomerID").withColumn("BasketValue", F.col("Monetary") / F.col("Frequency"))
    chosen = (*FEATURES, "Products", "BasketValue")
    z_names, c_names = (tuple(f"{prefix}_{f.lower()}" for f in chosen) for prefix in ("z", "c"))
    points = features.standardize(customers, chosen, z_names, keep=("CustomerID", *chosen))
    labelled, _ = kmeans.fit_kmeans(points, k=k, z_cols=z_names, names=c_names)
    return labelled.select("CustomerID", *chosen, "cluster", F.array(*c_names).alias("center"))


def monthly_segment_migration_job(spark: SparkSession, data_dir: str, first_month: str = "2022-02-01", last_month: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """How customers move between RFM segments from month to month."""
    return scoring.monthly_migration(scoring.segments_by_period(rfm_ops.monthly_rfm_backfill(_clean(spark, data_dir), first_month, last_month)))


def segment_map_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """The training run's plot table: every customer's position on two axes with both cluster labels."""
    return training.train_segments(raw_lines(spark, data_dir), dataset_store(spark, data_dir) + "/training_runs", run_period).plot


def monthly_training_backfill_job(spark: SparkSession, data_dir: str, first_month: str = "2022-07-01", last_month: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """Scaler and clusters fitted afresh for every past month, stored under their months."""
    return backfill.retrain_monthly(_clean(spark, data_dir), dataset_store(spark, data_dir) + "/monthly_training", first_month, last_month)


def monitoring_cycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two weeks of monitoring, a training run and two more weeks on a store that starts empty."""
    runs = [(cycle.MONITOR, "2024-06-17 06:00:00"), (cycle.MONITOR, "2024-06-24 06:00:00"), (cycle.TRAIN, "2024-07-01 00:00:00"),
            (cycle.MONITOR, "2024-07-01 06:00:00"), (cycle.MONITOR, "2024-07-08 06:00:00")]
    return cycle.run_cycle(raw_lines(spark, data_dir), f"{dataset_store(spark, data_dir)}/cycles/{uuid.uuid4().hex}", runs)


def recalibrate_clusters_job(spark: SparkSession, data_dir: str, run_period: str = DEFAULT_TRAINING_PERIOD) -> DataFrame:
    """Inertia and silhouette of a fresh fit for every k from 2 to 10; the best one is stored."""
    return training.recalibrate(_rfm(spark, data_dir), dataset_store(spark, data_dir), run_period)


def interrupted_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline in use after training runs that broke off at each stored table, and after the one that ended."""
    root = f"{dataset_store(spark, data_dir)}/interrupted/{uuid.uuid4().hex}"
    return cycle.interrupt_training(raw_lines(spark, data_dir), root, "2024-06-01", "2024-07-01", ("scaler", "profile", "customers", "mixture", "centroids"))


# ---------------------------------------------------------------- streaming


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's invoice lines, one file or a folder of part files, read as a stream."""
    return streams.read_line_stream(spark, f"{table_path(data_dir, 'retail_lines')}*")


def streaming_clean_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines appended by a stream over the invoice lines; the clean table as it stands."""
    root = dataset_store(spark, data_dir) + "/streaming/clean_lines"
    streams.stream_clean_lines(_line_stream(spark, data_dir), f"{root}/table", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/table")


def streaming_rfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM maintained by stateful streaming queries over the invoice lines."""
    root = dataset_store(spark, data_dir) + "/streaming/rfm"
    streams.stream_rfm(_line_stream(spark, data_dir), root)
    return streams.rfm_from_stream_state(spark, root)


def streaming_data_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-line quality summary maintained by streaming queries."""
    root = dataset_store(spark, data_dir) + "/streaming/data_summary"
    streams.stream_data_summary(_line_stream(spark, data_dir), root)
    return streams.summary_from_stream_state(spark, root)


# ---------------------------------------------------------------- reference SQL of the period jobs

# Reference SQL (DuckDB): the latest history record before the default monitoring period.
LATEST_RUN_SQL = hist.LATEST_RUN_SQL_TEMPLATE.format(history=hist.HISTORY_SCAN_SQL, period=DEFAULT_MONITOR_PERIOD)

# Reference SQL (DuckDB): silhouette drop of the default monitoring period against the history.
SILHOUETTE_DROP_SQL = f"""
WITH now AS ({silhouette.SILHOUETTE_SQL}),
before AS (SELECT silhouette_current AS s FROM ({hist.HISTORY_SCAN_SQL})
           WHERE CAST(run_period AS DATE) < DATE '{DEFAULT_MONITOR_PERIOD}' AND silhouette_current IS NOT NULL
           ORDER BY CAST(run_period AS DATE) DESC LIMIT 1),
d AS (SELECT coalesce((SELECT s FROM before), now.silhouette) AS silhouette_previous, now.silhouette AS silhouette_current FROM now),
r AS (SELECT *, round_even((silhouette_previous - silhouette_current) * 10000, 0) / 10000 AS silhouette_drop FROM d)
SELECT silhouette_previous, silhouette_current, silhouette_drop,
  CASE WHEN silhouette_drop <= 0.05 THEN 'STABLE' WHEN silhouette_drop <= 0.1 THEN 'WARNING' ELSE 'CRITICAL' END AS status,
  CASE WHEN silhouette_drop <= 0.05 THEN '{report.SILHOUETTE_ADVICE["STABLE"]}'
       WHEN silhouette_drop <= 0.1 THEN '{report.SILHOUETTE_ADVICE["WARNING"]}'
       ELSE '{report.SILHOUETTE_ADVICE["CRITICAL"]}' END AS recommendation
FROM r
"""

# Reference SQL (DuckDB): the most severe status over all signals of the default monitoring period.
OVERALL_STATUS_SQL = f"""
WITH statuses AS (
  SELECT status FROM ({agreement.ARI_STATUS_SQL})
  UNION ALL SELECT status FROM ({centroids.CENTROID_SHIFT_STATUS_SQL})
  UNION ALL SELECT status FROM ({SILHOUETTE_DROP_SQL})
  UNION ALL SELECT status FROM ({profiles.PROFILE_DRIFT_FLAGS_SQL}))
SELECT CASE max(CASE status WHEN 'CRITICAL' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END)
       WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'STABLE' END AS overall_status
FROM statuses
"""

# Reference SQL (DuckDB): one alert row per signal and per profile flag.
STABILITY_ALERTS_SQL = f"""
WITH rows AS (
  SELECT 'ari' AS signal, CAST(NULL AS INTEGER) AS cluster, ari AS value, status, recommendation FROM ({agreement.ARI_STATUS_SQL})
  UNION ALL SELECT 'centroid_shift_mean', NULL, centroid_shift_mean, status, recommendation FROM ({centroids.CENTROID_SHIFT_STATUS_SQL})
  UNION ALL SELECT 'silhouette_drop', NULL, silhouette_drop, status, recommendation FROM ({SILHOUETTE_DROP_SQL})
  UNION ALL SELECT 'profile_drift', cluster, max_drift, status, NULL FROM ({profiles.PROFILE_DRIFT_FLAGS_SQL}))
SELECT '{DEFAULT_MONITOR_PERIOD}' AS run_period, signal, cluster, value, status, recommendation,
       status IN ('WARNING', 'CRITICAL') AS is_alert
FROM rows
"""

# Reference SQL (DuckDB): the history after recording the default monitoring period.
HISTORY_APPEND_SQL = f"""
SELECT * FROM ({hist.HISTORY_SCAN_SQL}) WHERE run_period <> '{DEFAULT_MONITOR_PERIOD}'
UNION ALL
SELECT '{DEFAULT_MONITOR_PERIOD}', a.ari, s.silhouette_current, c.centroid_shift_mean, o.overall_status
FROM ({agreement.ARI_SQL}) a, ({SILHOUETTE_DROP_SQL}) s, ({centroids.CENTROID_SHIFT_STATUS_SQL}) c, ({OVERALL_STATUS_SQL}) o
"""

# Reference SQL (DuckDB): tags, statuses and metrics of the default monitoring period as a long table.
STABILITY_RUN_METRICS_SQL = f"""
WITH a AS ({agreement.ARI_STATUS_SQL}), c AS ({centroids.CENTROID_SHIFT_STATUS_SQL}), s AS ({SILHOUETTE_DROP_SQL}),
o AS ({OVERALL_STATUS_SQL}), f AS ({profiles.PROFILE_DRIFT_FLAGS_SQL}),
rows AS (
  SELECT 'tag' AS kind, 'run_period' AS name, CAST(NULL AS DOUBLE) AS number, '{DEFAULT_MONITOR_PERIOD}' AS text
  UNION ALL SELECT 'tag', 'pipeline_stage', NULL, 'stability_monitoring'
  UNION ALL SELECT 'tag', 'overall_status', NULL, overall_status FROM o
  UNION ALL SELECT 'metric', 'ari', ari, NULL FROM a WHERE ari IS NOT NULL
  UNION ALL SELECT 'metric', 'centroid_shift_mean', centroid_shift_mean, NULL FROM c WHERE centroid_shift_mean IS NOT NULL
  UNION ALL SELECT 'metric', 'centroid_shift_max', centroid_shift_max, NULL FROM c WHERE centroid_shift_max IS NOT NULL
  UNION ALL SELECT 'metric', 'silhouette_previous', silhouette_previous, NULL FROM s WHERE silhouette_previous IS NOT NULL
  UNION ALL SELECT 'metric', 'silhouette_current', silhouette_current, NULL FROM s WHERE silhouette_current IS NOT NULL
  UNION ALL SELECT 'metric', 'silhouette_drop', silhouette_drop, NULL FROM s WHERE silhouette_drop IS NOT NULL
  UNION ALL SELECT 'param', 'ari_status', NULL, status FROM a
  UNION ALL SELECT 'param', 'centroid_shift_status', NULL, status FROM c
  UNION ALL SELECT 'param', 'silhouette_status', NULL, status FROM s
  UNION ALL SELECT 'param', 'overall_status', NULL, overall_status FROM o
  UNION ALL SELECT 'metric', 'cluster_' || cluster || '_profile_max_drift', max_drift, NULL FROM f WHERE max_drift IS NOT NULL
  UNION ALL SELECT 'param', 'cluster_' || cluster || '_profile_status', NULL, status FROM f)
SELECT '{DEFAULT_MONITOR_PERIOD}' AS run_period, 'stability_monitoring' AS stage, kind, name, number, text FROM rows
"""
