"""Many k-means fits at once: k-means++ seeding and Lloyd iterations for every (k, seed) together.

An elbow curve needs 90 fits (k = 2..10, ten seeds each).  Here every pass
over the points serves all models still running: inside each task numpy
assigns the partition's points to each model's centres and reduces them to
per-model, per-cluster sums; an aggregate adds the partitions up, so only
(models x k) rows reach the Spark driver per pass.

Seeding is exact k-means++: the first centre is a uniform draw, each next
centre a draw with probability proportional to the squared distance to the
nearest chosen centre.  Each task draws its own candidate per model by
weighted reservoir sampling (largest ``log(u) / weight``), and the best
candidate over all tasks wins, which is a draw from the whole data set.
A point's draw is a hash of its id, the seed, k and the round, so a seeded fit
gives the same clusters however the points are partitioned.

Lloyd iterations stop per model when the total squared centre movement is at
most ``tol`` times the mean feature variance, or after ``max_iter``.

With ``groups`` (model index -> group), each model is fitted on the points of its
group only, as numbered in the column ``GROUP``. So fits for many periods share their
passes too, and give the same clusters as fits by themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.shipping import ship_with_tasks
from segmentkit.settings import Z_FEATURES

ship_with_tasks(__name__)

_SEED_SCHEMA = "model int, key double, point array<double>"
_SUMS_SCHEMA = "model int, cluster int, entry int, total double"
# Name of the column with the hash of a point's id, from which its draws are made.
DRAW = "_draw"
# Name of the column with the number of a point's group.
GROUP = "_group"
Groups = dict[int, int] | None


def _uniform(ids: np.ndarray, *purpose: int) -> np.ndarray:
    """One number between 0 and 1 per id hash, independent for every purpose."""
    salt = np.random.default_rng(purpose).integers(0, 2**64, dtype=np.uint64)
    with np.errstate(over="ignore"):
        mixed = (ids.view(np.uint64) ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(30))) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54


def _parts(pdf: pd.DataFrame, models: dict, groups: Groups):
    """The rows of a batch with the models that are fitted on them."""
    if groups is None:
        return [(pdf, list(models))] if len(pdf) else []
    return [(rows, [m for m in models if groups[m] == group]) for group, rows in pdf.groupby(GROUP)]


def _columns(zc: list[str], groups: Groups) -> list[str]:
    return zc if groups is None else [*zc, GROUP]


def _seed_round(models: dict[int, tuple[int, int, np.ndarray]], round_no: int, zc: list[str], groups: Groups = None):
    """Per task: one weighted-reservoir candidate per model for the next centre."""

    def draw(batches):
        best = {m: (-math.inf, None) for m in models}
        for rows, fitted in (part for pdf in batches for part in _parts(pdf, models, groups)):
            z, ids = rows[zc].to_numpy(float), rows[DRAW].to_numpy(np.int64)
            for m in fitted:
                k, seed, chosen = models[m]
                keys = np.log(_uniform(ids, seed, k, round_no))
                if len(chosen):
                    d2 = ((z[:, None, :] - chosen[None, :, :]) ** 2).sum(-1).min(axis=1)
                    with np.errstate(divide="ignore"):
                        keys = np.where(d2 > 0, keys / d2, -np.inf)
                i = int(np.argmax(keys))
                if keys[i] > best[m][0]:
                    best[m] = (float(keys[i]), z[i])
        rows = [(m, key, p) for m, (key, p) in best.items() if p is not None]
        yield pd.DataFrame(rows, columns=["model", "key", "point"]).astype({"model": "int32"})

    return draw


def _lloyd_pass(models: dict[int, np.ndarray], zc: list[str], groups: Groups = None):
    """Per task: assignment of every point for each model, reduced to sums per cluster.

    The entries of a cluster are its size, the sum of each feature, and the sum of squared distances.
    """

    def reduce(batches):
        acc = {m: np.zeros((len(c), len(zc) + 2)) for m, c in models.items()}
        for rows, fitted in (part for pdf in batches for part in _parts(pdf, models, groups)):
            z = rows[zc].to_numpy(float)
            for m in fitted:
                centres = models[m]
                d2 = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
                lab = d2.argmin(axis=1)
                columns = (None, *z.T, d2[np.arange(len(z)), lab])
                for entry, weights in enumerate(columns):
                    acc[m][:, entry] += np.bincount(lab, weights=weights, minlength=len(centres))
        for m, a in acc.items():
            cluster, entry = np.indices(a.shape, dtype=np.int32)
            yield pd.DataFrame({"model": np.int32(m), "cluster": cluster.ravel(), "entry": entry.ravel(), "total": a.ravel()})

    return reduce


def _sums(points: DataFrame, models: dict[int, np.ndarray], zc: list[str], groups: Groups = None) -> dict[int, np.ndarray]:
    """For each model and cluster the size, feature sums and squared distances; they are added up on the cluster."""
    partial = points.select(*_columns(zc, groups)).mapInPandas(_lloyd_pass(models, zc, groups), _SUMS_SCHEMA)
    out = {m: np.zeros((len(c), len(zc) + 2)) for m, c in models.items()}
    for r in partial.groupBy("model", "cluster", "entry").agg(F.sum("total").alias("total")).collect():
        out[r["model"]][r["cluster"], r["entry"]] = r["total"]
    return out


def kmeans_plus_plus(points: DataFrame, specs: list[tuple[int, int]], z_cols: tuple[str, ...] = Z_FEATURES, groups: Groups = None) -> dict[int, np.ndarray]:
    """Seed every model ``(k, seed)`` of ``specs`` by k-means++; returns model index -> k x d centres."""
    zc = list(z_cols)
    chosen = {m: np.zeros((0, len(zc))) for m in range(len(specs))}
    if DRAW not in points.columns:
        points = points.withColumn(DRAW, F.xxhash64("CustomerID"))
    for round_no in range(max(k for k, _ in specs)):
        active = {m: (k, seed, chosen[m]) for m, (k, seed) in enumerate(specs) if len(chosen[m]) < k}
        if not active:
            break
        rows = points.select(DRAW, *_columns(zc, groups)).mapInPandas(_seed_round(active, round_no, zc, groups), _SEED_SCHEMA).collect()  # tasks x models
        best: dict[int, tuple[float, tuple]] = {}
        for r in rows:
            if r["model"] not in best or r["key"] > best[r["model"]][0]:
                best[r["model"]] = (r["key"], r["point"])
        for m in active:
            if m in best:
                chosen[m] = np.vstack([chosen[m], np.array(best[m][1])[None, :]])
            else:  # every point already coincides with a centre: repeat the last one
                chosen[m] = np.vstack([chosen[m], chosen[m][-1:]])
    return chosen


def fit_many(points: DataFrame, specs: list[tuple[int, int]], max_iter: int = 300, tol: float = 1e-4,
             z_cols: tuple[str, ...] = Z_FEATURES, groups: Groups = None) -> list[tuple[int, int, float, np.ndarray]]:
    """Fit every ``(k, seed)`` model; returns (k, seed, inertia, centres) per model.

    Inertia is the sum of squared distances to the nearest final centre.
    """
    zc = list(z_cols)
    spread = points.groupBy((F.lit(0) if groups is None else F.col(GROUP)).alias("g")).agg(*[F.var_pop(c) for c in zc]).collect()  # one row per group
    thresholds = {r["g"]: tol * float(np.mean([v or 0.0 for v in r[1:]])) for r in spread}
    centres = kmeans_plus_plus(points, specs, z_cols, groups)
    running = set(centres)
    for _ in range(max_iter):
        if not running:
            break
        sums = _sums(points, {m: centres[m] for m in running}, zc, groups)
        for m, acc in sums.items():
            counts = acc[:, 0]
            new = centres[m].copy()
            filled = counts > 0
            new[filled] = acc[filled, 1:-1] / counts[filled, None]
            shift = float(((new - centres[m]) ** 2).sum())
            centres[m] = new
            if shift <= thresholds.get(groups[m] if groups else 0, 0.0):
                running.discard(m)
    final = _sums(points, centres, zc, groups)
    return [(k, seed, float(final[m][:, -1].sum()), centres[m]) for m, (k, seed) in enumerate(specs)]


def _farthest(centres: np.ndarray, zc: list[str]):
    """Per task: the point farthest from its nearest centre (one row per task)."""

    def find(batches):
        best_d, best_p = -1.0, None
        for pdf in batches:
            if pdf.empty:
                continue
            z = pdf[zc].to_numpy(float)
            d2 = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1).min(axis=1)
            i = int(np.argmax(d2))
            if d2[i] > best_d:
                best_d, best_p = float(d2[i]), z[i]
        rows = [] if best_p is None else [(0, best_d, best_p)]
        yield pd.DataFrame(rows, columns=["model", "key", "point"]).astype({"model": "int32"})

    return find


def farthest_point(points: DataFrame, centres: np.ndarray, z_cols: tuple[str, ...] = Z_FEATURES) -> np.ndarray | None:
    zc = list(z_cols)
    rows = points.select(*zc).mapInPandas(_farthest(centres, zc), _SEED_SCHEMA).collect()  # one row per task
    if not rows:
        return None
    best = max(rows, key=lambda r: r["key"])
    return np.array(best["point"])


def refine_until_stable(points: DataFrame, centres: np.ndarray, max_iter: int = 300, z_cols: tuple[str, ...] = Z_FEATURES) -> np.ndarray:
    """Lloyd steps on one model until every centre equals its members' mean (see ``refine_many``)."""
    return refine_many(points, {0: centres}, max_iter, z_cols)[0]


def refine_many(points: DataFrame, models: dict[int, np.ndarray], max_iter: int = 300, z_cols: tuple[str, ...] = Z_FEATURES,
                groups: Groups = None) -> dict[int, np.ndarray]:
    """Lloyd steps on all models together until every centre equals its members' mean (to 1e-9 relative).

    A centre left without members moves to the point farthest from its
    nearest centre, so no cluster stays empty.
    """
    zc = list(z_cols)
    current = {m: np.array(c, dtype=float) for m, c in models.items()}
    running = set(current)
    for _ in range(max_iter):
        if not running:
            break
        for m, acc in _sums(points, {m: current[m] for m in running}, zc, groups).items():
            counts, old = acc[:, 0], current[m]
            empty = np.flatnonzero(counts == 0)
            if len(empty):
                far = farthest_point(points if groups is None else points.where(F.col(GROUP) == groups[m]), old, z_cols)
                if far is not None and ((old - far) ** 2).sum(axis=1).min() > 0:
                    current[m] = old.copy()
                    current[m][empty[0]] = far
                    continue
            new = old.copy()
            filled = counts > 0
            new[filled] = acc[filled, 1:-1] / counts[filled, None]
            current[m] = new
            if np.abs(new - old).max() / max(1.0, np.abs(old).max()) <= 1e-9:
                running.discard(m)
    return current
