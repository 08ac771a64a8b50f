"""Clustering laws: planted blobs, k-means optimality conditions, mixture EM, PCA and fixed-start Lloyd."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentkit.operators import agreement, features, kmeans, mixture, projection, silhouette
from segmentkit.settings import CENTRE_COLUMNS, Z_FEATURES, ClusteringSettings

CENTRES = np.array([[0.0, 0.0, 0.0], [6.0, 0.0, 0.0], [0.0, 6.0, 0.0], [0.0, 0.0, 6.0]])


@pytest.fixture(scope="module")
def blobs(spark):
    rng = np.random.default_rng(5)
    rows, truth = [], []
    for c, centre in enumerate(CENTRES):
        pts = centre + rng.normal(scale=0.5, size=(200, 3))
        for i, p in enumerate(pts):
            rows.append((f"{c}-{i}", *map(float, p)))
            truth.append(c)
    df = spark.createDataFrame(rows, "CustomerID string, z_recency double, z_frequency double, z_monetary double")
    return df, dict(zip([r[0] for r in rows], truth))


def test_kmeans_recovers_planted_blobs(spark, blobs):
    points, truth = blobs
    labelled, centres = kmeans.fit_kmeans(points)
    got = labelled.select("CustomerID", "cluster", *Z_FEATURES, *CENTRE_COLUMNS).toPandas()
    pairs = spark.createDataFrame(
        [(r.CustomerID, truth[r.CustomerID], int(r.cluster)) for r in got.itertuples()], "CustomerID string, baseline_cluster int, current_cluster int"
    )
    assert agreement.adjusted_rand_index(pairs).first()["ari"] == 1.0
    z = got[list(Z_FEATURES)].to_numpy()
    c = np.array([centres[i] for i in sorted(centres)])
    nearest = ((z[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(axis=1)
    assert (nearest == got["cluster"].to_numpy()).all()
    for i in sorted(centres):
        members = z[got["cluster"].to_numpy() == i]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c[i], rtol=1e-4, atol=1e-9)
    order = sorted(centres, key=lambda i: (centres[i][2], centres[i][1], centres[i][0]))
    assert order == sorted(centres)
    assert (got.groupby("cluster")[list(CENTRE_COLUMNS)].nunique() == 1).all().all()


def test_elbow_is_true_inertia_and_bounded(spark, blobs):
    points, _ = blobs
    settings = ClusteringSettings(elbow_k=(2, 4, 6))
    curve = {r["k"]: r["inertia"] for r in kmeans.elbow(points, settings).collect()}
    z = points.toPandas()[list(Z_FEATURES)].to_numpy()
    total = ((z - z.mean(axis=0)) ** 2).sum()
    assert set(curve) == {2, 4, 6}
    assert all(0 <= v <= total for v in curve.values())
    assert curve[4] < curve[2] and curve[4] < 0.6 * 800 * 3


def test_mixture_laws(spark, blobs):
    points, _ = blobs
    _, centres = kmeans.fit_kmeans(points)
    mix, _, ll = mixture.fit_mixture(points, centres)
    assert abs(sum(mix.weights) - 1.0) < 1e-12 and min(mix.weights) > 0
    for cov in mix.covariances:
        a = np.array(cov)
        assert np.allclose(a, a.T) and np.linalg.eigvalsh(a).min() > 0
    after = mixture.mean_log_likelihood(points, mix)
    assert abs(after - ll) < 1e-3
    labels = mixture.assign_components(points, mix).toPandas()
    assert labels["cluster"].nunique() == 4
    means = [m[2] for m in mix.means]
    assert means == sorted(means)


def test_pca_matches_numpy(spark, blobs):
    points, _ = blobs
    z = points.toPandas()[list(Z_FEATURES)].to_numpy()
    cov = np.cov(z.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    top = vectors[:, np.argsort(values)[::-1][:2]].T
    ratios = np.sort(values)[::-1][:2] / values.sum()
    rows = projection.explained_variance(points).orderBy("component").collect()
    for r, ratio, axis in zip(rows, ratios, top):
        axis = axis if axis[np.argmax(np.abs(axis))] > 0 else -axis
        assert abs(r["ratio"] - ratio) < 1e-12
        assert np.allclose(r["loading"], axis, atol=1e-9)
    coords = projection.project(points).toPandas().set_index("CustomerID")
    assert len(coords) == len(z)


def test_fixed_start_matches_numpy_lloyd(spark, blobs):
    points, _ = blobs
    start = {0: (1.0, 1.0, 1.0), 1: (5.0, 1.0, 0.0), 2: (0.0, 5.0, 1.0), 3: (9.0, 9.0, 9.0)}
    labelled, final = kmeans.fixed_start_kmeans(points, start, iterations=3)
    pdf = points.toPandas()
    z = pdf[list(Z_FEATURES)].to_numpy()
    c = np.array([start[i] for i in range(4)])
    for _ in range(3):
        lab = ((z[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(axis=1)
        c = np.array([z[lab == i].mean(axis=0) if (lab == i).any() else c[i] for i in range(4)])
    lab = ((z[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(axis=1)
    got = labelled.toPandas().set_index("CustomerID").loc[pdf["CustomerID"]]
    assert (got["cluster"].to_numpy() == lab).all()
    assert np.allclose(np.array([final[i] for i in range(4)]), c)


def test_seeded_fit_does_not_depend_on_partitions(spark, blobs):
    points, truth = blobs
    found = [
        sorted((r.CustomerID, r.cluster) for r in kmeans.fit_kmeans(points.repartition(parts))[0].select("CustomerID", "cluster").collect()) for parts in (1, 7, 64)
    ]
    assert found[0] == found[1] == found[2]
    pairs = spark.createDataFrame([(cid, truth[cid], c) for cid, c in found[0]], "CustomerID string, baseline_cluster int, current_cluster int")
    assert agreement.adjusted_rand_index(pairs).first()["ari"] == 1.0


@pytest.mark.parametrize("width", [2, 5])
def test_seeded_fit_on_other_features(spark, width):
    names = tuple(f"f{i}" for i in range(width))
    rows = [(str(i), *[float(10 * (i % 3) + (i * (d + 3)) % 7 / 10) for d in range(width)]) for i in range(90)]
    points = spark.createDataFrame(rows, "CustomerID string, " + ", ".join(f"{n} double" for n in names))
    labelled, centres = kmeans.fit_kmeans(points, k=3, z_cols=names, names=tuple(f"c_{n}" for n in names))
    assert {len(c) for c in centres.values()} == {width}
    assert all(r.cluster == int(r.CustomerID) % 3 for r in labelled.collect())


def test_anchored_silhouette_is_close_to_exact_and_stable(spark, blobs):
    from segmentkit.operators import silhouette

    points, truth = blobs
    labelled = points.join(spark.createDataFrame(list(truth.items()), "CustomerID string, cluster int"), "CustomerID")
    exact = silhouette.exact_silhouette(labelled).first()["silhouette"]
    sampled = silhouette.sampled_silhouette(labelled, max_anchors=150).first()
    again = silhouette.sampled_silhouette(labelled.repartition(5), max_anchors=150).first()
    assert sampled["anchors"] == 150 and not sampled["is_exact"]
    assert abs(sampled["silhouette"] - exact) <= 0.03
    assert again["silhouette"] == sampled["silhouette"]


def test_empty_cluster_is_relocated(spark):
    from segmentkit.operators import kmeans_batch

    rows = [(str(i), float(x), 0.0, 0.0) for i, x in enumerate([0.0, 0.1, 0.2, 10.0, 10.1, 30.0])]
    points = spark.createDataFrame(rows, "CustomerID string, z_recency double, z_frequency double, z_monetary double")
    start = np.array([[0.1, 0.0, 0.0], [10.0, 0.0, 0.0], [100.0, 0.0, 0.0]])
    final = kmeans_batch.refine_until_stable(points, start)
    z = np.array([[r[1], 0.0, 0.0] for r in rows])
    labels = ((z[:, None, :] - final[None, :, :]) ** 2).sum(-1).argmin(axis=1)
    assert sorted(np.bincount(labels, minlength=3).tolist()) == [1, 2, 3]


@pytest.fixture(scope="module")
def real_points(spark, data_root):
    from segmentkit import jobs

    return jobs.z_points(spark, str(data_root / "sf0.01"))


def test_kmeans_fit_laws_on_real_data(spark, real_points):
    labelled, centres = kmeans.fit_kmeans(real_points)
    got = labelled.select("cluster", *Z_FEATURES, *CENTRE_COLUMNS).toPandas()
    z = got[list(Z_FEATURES)].to_numpy()
    c = np.array([centres[i] for i in sorted(centres)])
    d2 = ((z[:, None, :] - c[None, :, :]) ** 2).sum(-1)
    assert (d2.argmin(axis=1) == got["cluster"].to_numpy()).all()
    for i in range(len(c)):
        members = z[got["cluster"].to_numpy() == i]
        assert len(members) > 0
        assert np.allclose(members.mean(axis=0), c[i], rtol=1e-4, atol=1e-12)
    keys = [(c[i][2], c[i][1], c[i][0]) for i in range(len(c))]
    assert keys == sorted(keys)


def test_gmm_fit_laws_on_real_data(spark, real_points):
    _, centres = kmeans.fit_kmeans(real_points)
    mix, _, ll = mixture.fit_mixture(real_points, centres)
    assert abs(sum(mix.weights) - 1.0) < 1e-9 and min(mix.weights) > 0
    for cov in mix.covariances:
        a = np.array(cov)
        assert np.allclose(a, a.T) and np.linalg.eigvalsh(a).min() > 0
    assert abs(mixture.mean_log_likelihood(real_points, mix) - ll) < 1e-3
    keys = [(m[2], m[1], m[0]) for m in mix.means]
    assert keys == sorted(keys)


def test_periods_fitted_together_get_the_centres_of_single_fits(spark):
    # Made-up customers; one month has too few different ones, another has equal values in one feature.
    rng = np.random.default_rng(5)
    rows = [(m, f"{i}", int(rng.integers(1, 400)), 7 if m == "2024-02-01" else int(rng.integers(1, 30)), float(rng.gamma(2, 200)))
            for m in ("2024-01-01", "2024-02-01", "2024-03-01") for i in range(150)]
    rows += [("2024-04-01", f"{i}", i % 3, 1, 5.0) for i in range(20)]
    table = spark.createDataFrame(rows, "run_period string, CustomerID string, Recency long, Frequency long, Monetary double")
    points, scalers = features.standardize_periods(table)
    together = kmeans.fit_periods(points)
    assert sorted(together) == ["2024-01-01", "2024-02-01", "2024-03-01"] and len(scalers) == 4
    labels = {(r.run_period, r.CustomerID): r.cluster for r in kmeans.assign_by_period(points, together).collect()}
    assert len(labels) == 450
    for month, centres in together.items():
        labelled, single = kmeans.fit_kmeans(features.standardize(table.where(F.col("run_period") == month)))
        assert np.allclose([centres[c] for c in range(4)], [single[c] for c in range(4)], atol=1e-8)
        assert all(labels[month, r.CustomerID] == r.cluster for r in labelled.collect())


def test_exact_silhouette_takes_far_less_than_quadratic_work(spark, monkeypatch):
    import numpy as np
    import pandas as pd

    from segmentkit.operators import distance_sums as ds
    from segmentkit.operators import silhouette

    rng = np.random.default_rng(5)
    n = 12_000
    z = np.column_stack([rng.uniform(-1, 2.5, n), rng.geometric(0.4, n) / 4, rng.lognormal(0, 1.2, n)])
    labels = np.where(z[:, 2] > 4, 2, (z[:, 0] > 0.8).astype(int))
    onehot = np.eye(3)[labels]
    exact = np.concatenate([np.sqrt(((part[:, None, :] - z[None, :, :]) ** 2).sum(-1)) @ onehot for part in np.array_split(z, 24)])

    visited = []
    for name in ("_near_sums", "_far_sums"):
        plain = getattr(ds, name)
        monkeypatch.setattr(ds, name, lambda p, o, w, plain=plain: visited.append(len(p) * len(o)) or plain(p, o, w))
    found = ds.distance_sums(np.ones(n, dtype=bool), z, onehot, order=6)
    assert np.abs(found / exact - 1).max() < 1e-5
    visited.clear()
    wider = np.tile(z, (4, 1)) + rng.normal(0, 0.01, (4 * n, 3)) * [1, 0, 1]
    ds.distance_sums(np.ones(4 * n, dtype=bool), wider, np.tile(onehot, (4, 1)), order=6)
    assert sum(visited) < (4 * n) ** 2 / 2
    monkeypatch.undo()

    size, each = onehot.sum(axis=0), np.arange(n)
    a, means = exact[each, labels] / (size[labels] - 1), exact / size
    means[each, labels] = np.inf
    b = means.min(axis=1)
    rows = pd.DataFrame(z, columns=["z_recency", "z_frequency", "z_monetary"]).assign(CustomerID=[str(i) for i in range(n)], cluster=labels)
    row = silhouette.exact_silhouette(spark.createDataFrame(rows)).first()
    assert (row["n"], row["silhouette"]) == (n, round(float(np.mean((b - a) / np.maximum(a, b))), 4))


def test_centres_are_fitted_without_storing_the_points(blobs, monkeypatch):
    points, _ = blobs
    found = kmeans.fit_kmeans(points, k=3)[1]
    monkeypatch.setattr(kmeans, "cut_lineage", None)
    assert kmeans.fit_centres(points, k=3) == found
    assert len(kmeans.elbow(points, ClusteringSettings(elbow_k=(2, 3), restarts=2)).collect()) == 2


def test_several_labellings_share_one_search_for_distances(spark, monkeypatch):
    """Points drawn at random; each labelling gets the value that it gets alone, and one that allows no silhouette gets none."""
    rng = np.random.default_rng(5)
    rows = [(f"{i}", *map(float, z), i % 2, int(z[0] > 0) + 2 * int(z[1] > 0), 0) for i, z in enumerate(rng.normal(size=(300, 3)))]
    labelled = spark.createDataFrame(rows, "CustomerID string, z_recency double, z_frequency double, z_monetary double, halves int, corners int, same int").localCheckpoint()
    alone = {label: silhouette.exact_silhouette(labelled, label).first()["silhouette"] for label in ("halves", "corners")}
    searches, search = [], silhouette._total_scores
    monkeypatch.setattr(silhouette, "_total_scores", lambda *args: searches.append(args) or search(*args))
    assert silhouette.exact_silhouettes(labelled, ("halves", "corners", "same")) == {**alone, "same": None}
    assert len(searches) <= len(silhouette.NODE_ORDERS) and len(searches[0][2]) == 2


def test_silhouette_leaves_no_files_behind(spark):
    from pathlib import Path

    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    rows = [(f"{i}", float(i), 0.0, 0.0, i // 5) for i in range(10)]
    labelled = spark.createDataFrame(rows, "CustomerID string, z_recency double, z_frequency double, z_monetary double, cluster int")
    before = sorted(folder.rglob("*"))
    silhouette.exact_silhouette(labelled).collect()
    assert sorted(folder.rglob("*")) == before
