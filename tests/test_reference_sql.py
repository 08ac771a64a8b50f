"""Every query that SQL can state matches its reference SQL (DuckDB) on the shared tables."""

import pytest

from segmentkit import jobs
from segmentkit.operators import features, history, rfm, scoring
from tests.conftest import duck

# The small folder with nulls, repeated rows and repeated keys exercises the row rules.
ODD_CASES = ["clean_transactions", "data_summary", "normalize_customer_id", "rfm", "rfm_scores", "history_scan", "monthly_rfm_backfill"]


def test_approximate_medians_are_within_one_percent_of_rank(spark, data_root):
    import numpy as np

    data = str(data_root / "sf0.01")
    row = jobs.approx_rfm_diagnostics_job(spark, data).first()
    exact = jobs.rfm_job(spark, data).toPandas()
    n = len(exact)
    assert row["rfm_customers"] == n
    for f in ("Recency", "Frequency", "Monetary"):
        values = np.sort(exact[f].to_numpy(float))
        assert row[f"{f.lower()}_mean"] == float(np.rint(values.mean() * 100) / 100)
        lo = np.searchsorted(values, row[f"{f.lower()}_median"] - 0.005, "left")
        hi = np.searchsorted(values, row[f"{f.lower()}_median"] + 0.005, "right") - 1
        assert lo <= n / 2 + 0.01 * n and hi >= n / 2 - 0.01 * n - 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quintile_edges_match_sql_up_to_float_rounding(spark, data_root, folder):
    import numpy as np

    data = str(data_root / folder)
    got = {r["feature"]: r for r in jobs.quintile_edge_check_job(spark, data).collect()}
    want = {r[0]: r for r in duck(data).sql(scoring.QUINTILE_EDGE_CHECK_SQL).fetchall()}
    assert set(got) == set(want)
    for feature, (_, n, edges, duplicate) in want.items():
        assert got[feature]["n"] == n and got[feature]["duplicate_edges"] == duplicate
        assert np.allclose(got[feature]["edges"], edges, rtol=1e-12, atol=0)


def test_quintile_edges_equal_numpy_quantiles(spark, data_root):
    import numpy as np

    data = str(data_root / "sf0.01")
    rfm = jobs.rfm_job(spark, data).toPandas()
    got = {r["feature"]: r["edges"] for r in jobs.quintile_edge_check_job(spark, data).collect()}
    qs = np.linspace(0, 1, 6)
    assert got["Recency"] == list(np.quantile(rfm["Recency"].to_numpy(float), qs))
    assert got["Monetary"] == list(np.quantile(rfm["Monetary"].to_numpy(float), qs))
