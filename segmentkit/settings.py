"""Run settings: thresholds, model parameters and sizing knobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Grading thresholds of the four stability signals.

    ARI: STABLE at >= ari_stable, WARNING at >= ari_warning.
    Mean centroid shift: STABLE below shift_warning, WARNING below shift_critical.
    Silhouette drop: STABLE at <= silhouette_drop_warning, WARNING at <= silhouette_drop_critical.
    Max profile drift: STABLE below drift_warning, WARNING below drift_critical.
    """

    ari_stable: float = 0.80
    ari_warning: float = 0.60
    shift_warning: float = 0.5
    shift_critical: float = 1.0
    silhouette_drop_warning: float = 0.05
    silhouette_drop_critical: float = 0.10
    drift_warning: float = 0.15
    drift_critical: float = 0.30
    low_overlap: int = 50
    good_silhouette: float = 0.5


@dataclass(frozen=True)
class ClusteringSettings:
    """k-means and mixture parameters (the defaults of the monthly training)."""

    k: int = 4
    seed: int = 42
    restarts: int = 10
    max_iter: int = 300
    tol: float = 1e-4
    elbow_k: tuple[int, ...] = tuple(range(2, 11))
    gmm_max_iter: int = 100
    gmm_tol: float = 1e-3
    gmm_reg_covar: float = 1e-6


FEATURES = ("Recency", "Frequency", "Monetary")
Z_FEATURES = ("z_recency", "z_frequency", "z_monetary")
CENTRE_COLUMNS = ("c_recency", "c_frequency", "c_monetary")
