"""Monthly training: raw invoice lines to scored, clustered customers with stored models.

Steps (each result is stored under the training period, replacing a rerun):
data summary and cleaning counts; raw snapshot; RFM and quintile scores;
scaler; elbow curve; k-means (seeded restarts) and a Gaussian mixture started
from it; cluster profile; model tables; dated export; run metrics.

Labels are column expressions of the fitted models applied to the scored
rows, so scores, k-means and mixture labels never need a customer join.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators import features, kmeans, mixture, profiles, projection, silhouette
from segmentkit.operators.rfm import compute_rfm, rfm_diagnostics
from segmentkit.operators.scoring import score_rfm
from segmentkit.operators.transactions import clean_invoices, quality_report
from segmentkit.settings import FEATURES, Z_FEATURES, ClusteringSettings
from segmentkit.sources.csv_export import export_segments
from segmentkit.sources.models import store_models
from segmentkit.sources.runs import open_run, record_run
from segmentkit.sources.snapshots import write_snapshot
from segmentkit.sources.store_tables import read_period, write_period
from segmentkit.store import cut_lineage, release_files

TRAINING, RECALIBRATION = "training_runs", "recalibrations"
METRICS_PARTITIONS = ("stage", "run_period")
SEGMENT_COLUMNS = (
    "CustomerID", "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score", "RFM_Score", "RFM_Segment",
    "Cluster_KMeans", "Cluster_GMM",
)


@dataclass
class TrainingRun:
    run_period: str
    segments: DataFrame
    scaler: features.Scaler
    centres: kmeans.Centres
    mixture: mixture.Mixture
    metrics: DataFrame
    export_path: str
    plot: DataFrame  # CustomerID, pc1, pc2 and both labels
    folder: str  # where this run's tables lie


def centroid_rows(spark: SparkSession, centres: kmeans.Centres, run_period: str) -> DataFrame:
    rows = [(run_period, int(i), [float(x) for x in c]) for i, c in sorted(centres.items())]
    return spark.createDataFrame(rows, "run_period string, cluster int, center array<double>")


def training_metrics(spark: SparkSession, run_period: str, summary: dict, diagnostics: dict, settings: ClusteringSettings,
                     centres: kmeans.Centres, kmeans_silhouette, gmm_silhouette, profile_rows, silhouette_anchors: int | None = None, stage: str = "training") -> DataFrame:
    """Tags, params and metrics of a training run as a long table."""
    p = run_period
    rows = [
        (p, stage, "tag", "run_period", None, p),
        (p, stage, "tag", "pipeline_stage", None, stage),
        (p, stage, "tag", "model_type", None, "KMeans+GMM"),
    ]
    for key, value in summary.items():
        rows.append((p, stage, "param", f"data_{key}", None, None if value is None else str(value)))
    rows += [
        (p, stage, "param", "n_clusters", None, str(settings.k)),
        (p, stage, "param", "kmeans_random_state", None, str(settings.seed)),
        (p, stage, "param", "kmeans_n_init", None, str(settings.restarts)),
        (p, stage, "param", "kmeans_centroids_shape", None, f"({len(centres)}, {len(next(iter(centres.values())))})"),
    ]
    for key, value in diagnostics.items():
        if value is not None:
            rows.append((p, stage, "metric", key if key.startswith("rfm_") else f"rfm_{key}", float(value), None))
    estimated = "" if silhouette_anchors is None else "_estimate"
    if silhouette_anchors is not None:
        rows.append((p, stage, "param", "silhouette_anchors", None, str(silhouette_anchors)))
    for name, value in ((f"kmeans_silhouette{estimated}", kmeans_silhouette), (f"gmm_silhouette{estimated}", gmm_silhouette)):
        if value is not None:
            rows.append((p, stage, "metric", name, float(value), None))
    for r in profile_rows:
        for f in FEATURES:
            if r[f] is not None:
                rows.append((p, stage, "metric", f"cluster_{r['cluster']}_{f.lower()}_mean", float(r[f]), None))
    return spark.createDataFrame(rows, "run_period string, stage string, kind string, name string, number double, text string")


def _silhouettes(labelled: DataFrame, label_cols: tuple[str, ...], anchors: int | None) -> dict[str, float | None]:
    """The silhouette of each labelling, None where its labels allow none."""
    if anchors is None:
        return silhouette.exact_silhouettes(labelled, label_cols)
    found: dict[str, float | None] = dict.fromkeys(label_cols)
    for label_col in label_cols:
        with suppress(ValueError):
            found[label_col] = silhouette.sampled_silhouette(labelled, label_col, max_anchors=anchors).first()["silhouette"]
    return found


def recalibrate(rfm: DataFrame, root: str, run_period: str, settings: ClusteringSettings = ClusteringSettings()) -> DataFrame:
    """Judge every number of clusters in ``settings.elbow_k`` afresh and store the best model, with its scaler and the customers' labels.

    Returns one row per k: ``k, centers, customers, inertia, silhouette, chosen``. The greatest silhouette is chosen, of equal ones the
    smallest k. The stored tables come into use together, as the run kind ``RECALIBRATION`` (see ``runs``).
    """
    spark = rfm.sparkSession
    scaler = features.fit_scaler(rfm)
    points = cut_lineage(features.apply_scaler(rfm, scaler, keep=tuple(rfm.columns)))
    found = kmeans.fit_every_k(points, settings)
    labels = {k: f"k{k}" for k in found}
    every = points.select(*Z_FEATURES, *(kmeans.nearest_centre(found[k]).getField("cluster").alias(name) for k, name in labels.items()))
    scores = silhouette.exact_silhouettes(every, tuple(labels.values())) if labels else {}
    rows = []
    for k, centres in found.items():
        labelled = kmeans.assign(points, centres)
        sizes = {r["cluster"]: r for r in labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("distance") ** 2).alias("inertia")).collect()}
        rows.append((k, [list(centres[i]) for i in range(k)], [sizes[i]["n"] for i in range(k)], float(sum(r["inertia"] for r in sizes.values())), scores[labels[k]]))
    best = min(rows, key=lambda r: (-r[4], r[0]))[0] if rows else None
    if best is not None:
        folder = open_run(spark, root, RECALIBRATION, run_period)
        store_models(folder, scalers=scaler.to_frame(spark).withColumn("run_period", F.lit(run_period)), centroids=centroid_rows(spark, found[best], run_period))
        segments = kmeans.assign(points, found[best]).select(*rfm.columns, F.col("cluster").alias("Cluster_KMeans"))
        write_snapshot(segments, folder, "segments", run_period)
        record_run(spark, root, RECALIBRATION, run_period, folder)
    schema = "k int, centers array<array<double>>, customers array<bigint>, inertia double, silhouette double, chosen boolean"
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], schema)


def train_segments(lines: DataFrame, root: str, run_period: str, settings: ClusteringSettings = ClusteringSettings(),
                   run_elbow: bool = True, silhouette_anchors: int | None = None, on_stored: Callable[[str], None] = lambda table: None) -> TrainingRun:
    """Run the monthly training on raw invoice lines and store every output under ``root``.

    The outputs come into use together, once all are stored (see ``runs``). ``on_stored`` is called after each model table, the labelled
    customers and the profile with its name. The run's silhouettes are exact; with ``silhouette_anchors`` they are estimated from
    so many customers, in time linear in n, and stored under names that say so.
    """
    spark, store = lines.sparkSession, root
    root = open_run(spark, store, TRAINING, run_period)
    raw = write_snapshot(lines, root, "raw_lines", run_period)
    quality = quality_report(raw).withColumn("run_period", F.lit(run_period))
    write_period(quality, f"{root}/training/data_quality")
    summary = read_period(spark, f"{root}/training/data_quality", run_period).drop("run_period").first().asDict()

    scored = score_rfm(compute_rfm(clean_invoices(raw)))
    scored = write_snapshot(scored, root, "rfm_scores", run_period)
    diagnostics = rfm_diagnostics(scored).first().asDict()
    release_files(spark)  # all that was shuffled to get from lines to customers

    scaler = features.fit_scaler(scored)
    store_models(root, scalers=scaler.to_frame(spark).withColumn("run_period", F.lit(run_period)))
    on_stored("scaler")
    points = features.apply_scaler(scored, scaler, keep=tuple(scored.columns))

    if run_elbow:
        curve = kmeans.elbow(points.select("CustomerID", *Z_FEATURES), settings).withColumn("run_period", F.lit(run_period))
        write_period(curve, f"{root}/training/elbow")

    centres = kmeans.fit_centres(points.select("CustomerID", *Z_FEATURES), settings)
    mix, _, _ = mixture.fit_mixture(points.select("CustomerID", *Z_FEATURES), centres, settings)
    labelled = points.select(
        *points.columns,
        kmeans.nearest_centre(centres).getField("cluster").alias("Cluster_KMeans"),
        mixture.most_probable(mix).alias("Cluster_GMM"),
    )
    segments = write_snapshot(labelled.select(*SEGMENT_COLUMNS), root, "segments", run_period)
    on_stored("customers")

    labels = ("Cluster_KMeans", "Cluster_GMM")
    placed = projection.project(features.apply_scaler(segments, scaler, keep=("CustomerID", *labels)), keep=("CustomerID", *labels))
    plot = write_snapshot(placed.select("CustomerID", "pc1", "pc2", *labels), root, "segment_map", run_period)

    profile = profiles.cluster_profiles(segments, "Cluster_KMeans")
    write_period(profile.withColumn("run_period", F.lit(run_period)), f"{root}/training/cluster_profiles")
    on_stored("profile")
    store_models(root, mixtures=mix.to_frame(spark).withColumn("run_period", F.lit(run_period)))
    on_stored("mixture")
    store_models(root, centroids=centroid_rows(spark, centres, run_period))
    on_stored("centroids")
    export_path = export_segments(segments, root, run_period)

    scores = _silhouettes(labelled, labels, silhouette_anchors)
    metrics = training_metrics(spark, run_period, summary, diagnostics, settings, centres, *(scores[label] for label in labels), profile.collect(), silhouette_anchors)
    write_period(metrics, f"{root}/run_metrics", METRICS_PARTITIONS)
    record_run(spark, store, TRAINING, run_period, root)
    return TrainingRun(run_period, segments, scaler, centres, mix, metrics, export_path, plot, root)
