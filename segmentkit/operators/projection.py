"""Principal-component view of the standardised features for plotting segments.

The 3x3 population covariance is one aggregate; its eigen-decomposition is
model-sized work on the Spark driver, and the projection is a column
expression per customer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.settings import Z_FEATURES


def principal_axes(points: DataFrame, z_cols: tuple[str, ...] = Z_FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (rows) of the population covariance.

    Each axis is signed so that its largest-magnitude entry is positive.
    """
    dim = len(z_cols)
    pairs = [(i, j) for i in range(dim) for j in range(i, dim)]
    row = points.agg(*[F.covar_pop(z_cols[i], z_cols[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    cov = np.zeros((dim, dim))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(row[f"c{i}{j}"] or 0.0)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, axes = values[order], vectors[:, order].T
    for a in axes:
        if a[np.argmax(np.abs(a))] < 0:
            a *= -1
    return values, axes


def explained_variance(points: DataFrame, components: int = 2) -> DataFrame:
    """``component, ratio, loading`` of the leading principal components."""
    spark: SparkSession = points.sparkSession
    values, axes = principal_axes(points)
    total = float(values.sum())
    rows = [(c + 1, float(values[c] / total) if total else 0.0, [float(x) for x in axes[c]]) for c in range(components)]
    return spark.createDataFrame(rows, "component int, ratio double, loading array<double>")


def project(points: DataFrame, components: int = 2, keep: tuple[str, ...] = ("CustomerID",)) -> DataFrame:
    """Coordinates ``pc1, pc2, ...`` of every point on the leading principal axes."""
    _, axes = principal_axes(points)
    cols = [F.col(k) for k in keep]
    for c in range(components):
        expr = None
        for z, w in zip(Z_FEATURES, axes[c]):
            term = F.col(z) * F.lit(float(w))
            expr = term if expr is None else expr + term
        cols.append(expr.alias(f"pc{c + 1}"))
    return points.select(*cols)
