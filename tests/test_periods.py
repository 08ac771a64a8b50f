"""Jobs over many periods: segment moves, monthly retraining, and training and monitoring on one store."""

import numpy as np

from segmentkit import jobs


def test_segment_moves_add_up_and_match_a_months_ranks(spark, data_root):
    data = str(data_root / "sf0.001")
    rfm = jobs.monthly_rfm_backfill_job(spark, data).toPandas()
    moves = jobs.monthly_segment_migration_job(spark, data).toPandas()
    sizes = rfm.groupby("run_period").size()
    assert (moves.groupby("run_period")["customers"].sum() == sizes).all()
    stayed = moves[moves["from_segment"].notna()].groupby("run_period")["customers"].sum()
    assert (stayed.to_numpy() == sizes.to_numpy()[:-1]).all()
    last = rfm[rfm["run_period"] == "2024-07-01"].sort_values(["Frequency", "CustomerID"])

    def bins(ranks):
        return np.maximum(1, np.ceil(5 * (ranks - 1) / (len(last) - 1))).astype(int)

    scores = (6 - bins(last["Recency"].rank(method="min")), bins(np.arange(1, len(last) + 1)), bins(last["Monetary"].rank(method="min")))
    want = {}
    for r, f, m in zip(*scores):
        want[f"{r}{f}{m}"] = want.get(f"{r}{f}{m}", 0) + 1
    assert moves[moves["run_period"] == "2024-07-01"].groupby("to_segment")["customers"].sum().to_dict() == want


def test_monthly_models_label_their_customers(spark, data_root):
    data = str(data_root / "sf0.001")
    models = jobs.monthly_training_backfill_job(spark, data, first_month="2024-06-01").toPandas()
    rfm = jobs.monthly_rfm_backfill_job(spark, data).toPandas()
    assert set(models["run_period"]) == {"2024-06-01", "2024-07-01"}
    for period, model in models.sort_values("cluster").groupby("run_period"):
        values = rfm.loc[rfm["run_period"] == period, ["Recency", "Frequency", "Monetary"]].to_numpy(float)
        z = (values - values.mean(0)) / values.std(0)
        label = ((z[:, None] - np.stack(model["center"])) ** 2).sum(-1).argmin(1)
        assert np.bincount(label).tolist() == model["customers"].tolist()


def test_cycle_reuses_the_baseline_until_training(spark, data_root):
    rows = sorted(jobs.monitoring_cycle_job(spark, str(data_root / "sf0.001")).collect(), key=lambda r: r.run_period)
    assert [r.baseline_period for r in rows] == ["2024-06-17", "2024-06-17", "2024-07-01", "2024-07-01"]
    assert [r.reference_available for r in rows] == [False, True, True, True]
    assert rows[0].ari == 1 and rows[0].centroid_shift_max == 0 and rows[0].silhouette_drop == 0
    assert [r.silhouette_previous for r in rows[1:]] == [r.silhouette_current for r in rows[:-1]]
