"""Three-level grading of stability signals and their advice texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentkit.functions.numeric import nan_to_null
from segmentkit.settings import Thresholds

STABLE, WARNING, CRITICAL = "STABLE", "WARNING", "CRITICAL"

# Advice attached to each grade, per signal (shown in reports and alerts).
ARI_ADVICE = {
    STABLE: "Cluster structure is consistent. No action needed.",
    WARNING: "Moderate cluster drift detected. Review RFM distribution changes and consider re-evaluating optimal k.",
    CRITICAL: "Significant cluster instability. Re-run elbow analysis, recalibrate the number of clusters, and investigate data distribution shifts.",
}
SHIFT_ADVICE = {
    STABLE: "Centroids are stable. No recalibration needed.",
    WARNING: "Moderate centroid drift. Monitor next period before re-training.",
    CRITICAL: "High centroid drift. Trigger re-training with updated data.",
}
SILHOUETTE_ADVICE = {
    STABLE: "Cluster quality maintained.",
    WARNING: "Cluster quality slightly degraded. Consider re-evaluating k.",
    CRITICAL: "Significant cluster quality drop. Re-run elbow analysis and recalibrate model.",
}


def _grade(stable: Column, warning: Column) -> Column:
    # Null (and NaN, turned null by the callers) falls through to CRITICAL.
    return F.when(stable, F.lit(STABLE)).when(warning, F.lit(WARNING)).otherwise(F.lit(CRITICAL))


def ari_grade(ari: Column, t: Thresholds = Thresholds()) -> Column:
    v = nan_to_null(ari)
    return _grade(v >= t.ari_stable, v >= t.ari_warning)


def shift_grade(shift_mean: Column, t: Thresholds = Thresholds()) -> Column:
    v = nan_to_null(shift_mean)
    return _grade(v < t.shift_warning, v < t.shift_critical)


def silhouette_drop_grade(drop: Column, t: Thresholds = Thresholds()) -> Column:
    v = nan_to_null(drop)
    return _grade(v <= t.silhouette_drop_warning, v <= t.silhouette_drop_critical)


def drift_grade(max_drift: Column, t: Thresholds = Thresholds()) -> Column:
    v = nan_to_null(max_drift)
    return _grade(v < t.drift_warning, v < t.drift_critical)

