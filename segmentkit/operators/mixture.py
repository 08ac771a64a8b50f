"""Full-covariance Gaussian mixture fitted by expectation maximisation on DataFrames.

Each EM iteration is one pass over the points: inside every task numpy
evaluates the E-step (log-densities from the current, model-sized parameters)
and reduces its partition to the M-step's sufficient statistics
(responsibility sums, first and second moments), one row per partition.  The
fit starts from a k-means solution, adds a small ridge to every covariance
diagonal and stops when the mean log-likelihood per point gains less than ``tol``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.shipping import ship_with_tasks
from segmentkit.settings import Z_FEATURES, ClusteringSettings

ship_with_tasks(__name__)

_LOG_2PI = math.log(2 * math.pi)


@dataclass(frozen=True)
class Mixture:
    weights: tuple[float, ...]
    means: tuple[tuple[float, ...], ...]
    covariances: tuple[tuple[tuple[float, ...], ...], ...]

    @property
    def k(self) -> int:
        return len(self.weights)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (i, float(w), [float(x) for x in m], [[float(x) for x in row] for row in c])
            for i, (w, m, c) in enumerate(zip(self.weights, self.means, self.covariances))
        ]
        return spark.createDataFrame(rows, "cluster int, weight double, mean array<double>, covariance array<array<double>>")


def _log_density(mix: Mixture, c: int, z_cols: tuple[str, ...], with_constant: bool) -> Column:
    cov = np.array(mix.covariances[c])
    precision = np.linalg.inv(cov)
    _, logdet = np.linalg.slogdet(cov)
    d = [F.col(z) - F.lit(float(mu)) for z, mu in zip(z_cols, mix.means[c])]
    quad = None
    dim = len(z_cols)
    for i in range(dim):
        for j in range(i, dim):
            coef = float(precision[i, j]) * (1.0 if i == j else 2.0)
            term = F.lit(coef) * d[i] * d[j]
            quad = term if quad is None else quad + term
    const = math.log(mix.weights[c]) - 0.5 * logdet - (0.5 * dim * _LOG_2PI if with_constant else 0.0)
    return F.lit(const) - F.lit(0.5) * quad


def most_probable(mix: Mixture, z_cols: tuple[str, ...] = Z_FEATURES) -> Column:
    """Component maximising ln w - 1/2 ln det S - 1/2 (z-m)' S^-1 (z-m); ties to the lower id."""
    options = [F.struct(_log_density(mix, c, z_cols, False).alias("score"), F.lit(-c).alias("neg_id")) for c in range(mix.k)]
    best = options[0] if len(options) == 1 else F.greatest(*options)
    return (-best.getField("neg_id")).cast("int")


def _partition_statistics(mix: "Mixture", z_cols: tuple[str, ...]):
    """Per-partition E-step and sufficient statistics in numpy (one output row per partition)."""
    weights = np.array(mix.weights)
    means = np.array(mix.means)
    precisions = np.array([np.linalg.inv(np.array(c)) for c in mix.covariances])
    logdets = np.array([np.linalg.slogdet(np.array(c))[1] for c in mix.covariances])
    k, dim = len(weights), len(z_cols)
    cols = list(z_cols)

    def stats(batches):
        ll = 0.0
        n = 0
        resp_sum = np.zeros(k)
        first = np.zeros((k, dim))
        second = np.zeros((k, dim, dim))
        for pdf in batches:
            if pdf.empty:
                continue
            z = pdf[cols].to_numpy(float)
            logp = np.empty((len(z), k))
            for c in range(k):
                d = z - means[c]
                quad = np.einsum("ij,jk,ik->i", d, precisions[c], d)
                logp[:, c] = np.log(weights[c]) - 0.5 * (dim * _LOG_2PI + logdets[c]) - 0.5 * quad
            top = logp.max(axis=1, keepdims=True)
            lse = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
            r = np.exp(logp - lse[:, None])
            ll += float(lse.sum())
            n += len(z)
            resp_sum += r.sum(axis=0)
            first += r.T @ z
            second += np.einsum("ic,ij,ik->cjk", r, z, z)
        yield pd.DataFrame(
            {
                "n": [n],
                "ll": [ll],
                "resp": [resp_sum.tolist()],
                "first": [first.ravel().tolist()],
                "second": [second.ravel().tolist()],
            }
        )

    return stats


_STATS_SCHEMA = "n bigint, ll double, resp array<double>, first array<double>, second array<double>"


def _statistics(points: DataFrame, mix: Mixture, z_cols: tuple[str, ...]) -> dict:
    """One pass: mean log-likelihood and per-component responsibility moments.

    Each partition returns one row of partial sums; only those rows (one per
    partition) reach the Spark driver, where they are added up.
    """
    k, dim = mix.k, len(z_cols)
    rows = points.select(*z_cols).mapInPandas(_partition_statistics(mix, z_cols), _STATS_SCHEMA).collect()
    n = sum(r["n"] for r in rows)
    ll = sum(r["ll"] for r in rows)
    resp = np.sum([np.array(r["resp"]) for r in rows if r["n"]], axis=0) if n else np.zeros(k)
    first = np.sum([np.array(r["first"]).reshape(k, dim) for r in rows if r["n"]], axis=0) if n else np.zeros((k, dim))
    second = np.sum([np.array(r["second"]).reshape(k, dim, dim) for r in rows if r["n"]], axis=0) if n else np.zeros((k, dim, dim))
    out = {"n": n, "ll": ll / n if n else float("nan")}
    for c in range(k):
        out[f"s{c}"] = float(resp[c])
        for i in range(dim):
            out[f"m{c}_{i}"] = float(first[c, i])
            for j in range(i, dim):
                out[f"q{c}_{i}_{j}"] = float(second[c, i, j])
    return out


def _m_step(stats, k: int, dim: int, reg: float) -> Mixture:
    n = stats["n"]
    weights, means, covs = [], [], []
    for c in range(k):
        nk = float(stats[f"s{c}"]) + 10 * np.finfo(float).eps
        mu = np.array([stats[f"m{c}_{i}"] for i in range(dim)]) / nk
        second = np.zeros((dim, dim))
        for i in range(dim):
            for j in range(i, dim):
                second[i, j] = second[j, i] = stats[f"q{c}_{i}_{j}"] / nk
        cov = second - np.outer(mu, mu) + reg * np.eye(dim)
        weights.append(nk / n)
        means.append(tuple(mu))
        covs.append(tuple(tuple(row) for row in cov))
    total = sum(weights)
    return Mixture(tuple(w / total for w in weights), tuple(means), tuple(covs))


def mean_log_likelihood(points: DataFrame, mix: Mixture, z_cols: tuple[str, ...] = Z_FEATURES) -> float:
    return float(_statistics(points, mix, z_cols)["ll"])


def mixture_from_labels(points: DataFrame, label_col: str, k: int, reg: float, z_cols: tuple[str, ...] = Z_FEATURES) -> Mixture:
    """Initial parameters from hard labels (such as a k-means solution)."""
    dim = len(z_cols)
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for i in range(dim):
        aggs.append(F.sum(z_cols[i]).alias(f"m{i}"))
        for j in range(i, dim):
            aggs.append(F.sum(F.col(z_cols[i]) * F.col(z_cols[j])).alias(f"q{i}_{j}"))
    rows = {r[label_col]: r for r in points.groupBy(label_col).agg(*aggs).collect()}
    n = sum(r["cnt"] for r in rows.values())
    stats = {"n": n}
    for c in range(k):
        r = rows.get(c)
        stats[f"s{c}"] = float(r["cnt"]) if r else 0.0
        for i in range(dim):
            stats[f"m{c}_{i}"] = float(r[f"m{i}"]) if r else 0.0
            for j in range(i, dim):
                stats[f"q{c}_{i}_{j}"] = float(r[f"q{i}_{j}"]) if r else 0.0
    return _m_step(stats, k, dim, reg)


def order_components(mix: Mixture) -> Mixture:
    """Number components by ascending mean Monetary, then Frequency, then Recency."""
    order = sorted(range(mix.k), key=lambda c: (mix.means[c][2], mix.means[c][1], mix.means[c][0]))
    return Mixture(
        tuple(mix.weights[c] for c in order), tuple(mix.means[c] for c in order), tuple(mix.covariances[c] for c in order)
    )


def fit_mixture(points: DataFrame, start: dict[int, tuple[float, ...]], settings: ClusteringSettings = ClusteringSettings(), z_cols: tuple[str, ...] = Z_FEATURES) -> tuple[Mixture, int, float]:
    """EM started from the hard labelling of k-means centres ``start``.

    Returns (mixture, iterations, mean log-likelihood of the last E-step).
    """
    from segmentkit.operators.kmeans import stored_points, nearest_centre

    k, dim = len(start), len(z_cols)
    cached = stored_points(points)
    labelled = cached.withColumn("cluster", nearest_centre(start, z_cols).getField("cluster"))
    mix = mixture_from_labels(labelled, "cluster", k, settings.gmm_reg_covar, z_cols)
    previous = -math.inf
    ll = previous
    iterations = 0
    for iterations in range(1, settings.gmm_max_iter + 1):
        stats = _statistics(cached, mix, z_cols)
        ll = float(stats["ll"])
        mix = _m_step(stats, k, dim, settings.gmm_reg_covar)
        if abs(ll - previous) < settings.gmm_tol:
            break
        previous = ll
    return order_components(mix), iterations, ll


def assign_components(points: DataFrame, mix: Mixture, z_cols: tuple[str, ...] = Z_FEATURES) -> DataFrame:
    """``CustomerID, cluster``: the most probable component of each point."""
    return points.select("CustomerID", most_probable(mix, z_cols).alias("cluster"))
