"""Global ranks over many range partitions equal pandas ranks, ties and hot values included."""

import numpy as np
import pandas as pd
import pytest

from segmentkit.functions.quantiles import quintile_bin
from segmentkit.operators.ranking import GROUP_START, POS, quintile_edges, rank_globally


@pytest.mark.parametrize("partitions", [1, 2, 40])
def test_rank_and_row_number_match_pandas(spark, partitions):
    rng = np.random.default_rng(3)
    n = 1500
    # A third of all rows share one hot value, the rest are spread with ties.
    values = np.where(rng.random(n) < 0.34, 1, rng.integers(0, 60, n))
    ids = [str(i) for i in rng.permutation(n * 3)[:n]]
    pdf = pd.DataFrame({"CustomerID": ids, "v": values.astype("int64")})
    df = spark.createDataFrame(pdf)

    ranked = rank_globally(df, ["v", "CustomerID"], ["v"], partitions=partitions)
    got = ranked.df.toPandas().set_index("CustomerID")
    expected_rank = pdf.set_index("CustomerID")["v"].rank(method="min").astype(int)
    assert ranked.n == n
    assert (got[GROUP_START] + 1).sort_index().equals(expected_rank.sort_index())

    order = pdf.sort_values(["v", "CustomerID"]).reset_index(drop=True)
    expected_pos = pd.Series(range(1, n + 1), index=order["CustomerID"])
    assert (got[POS] + 1).sort_index().equals(expected_pos.sort_index())


def test_quintile_bins_match_pandas_qcut(spark):
    rng = np.random.default_rng(11)
    for n in (2, 3, 7, 50, 333):
        values = rng.permutation(n).astype("int64")
        pdf = pd.DataFrame({"CustomerID": [f"c{i:05d}" for i in range(n)], "v": values})
        ranked = rank_globally(spark.createDataFrame(pdf), ["v", "CustomerID"], ["v"], partitions=3)
        got = ranked.df.select("CustomerID", quintile_bin(ranked.df[GROUP_START] + 1, ranked.n).alias("b")).toPandas()
        expected = pd.qcut(pdf["v"], 5, labels=False) + 1
        merged = got.merge(pdf.assign(expected=expected), on="CustomerID")
        assert (merged["b"] == merged["expected"]).all(), n


def test_quintile_edges_interpolate(spark):
    pdf = pd.DataFrame({"CustomerID": [str(i) for i in range(11)], "v": [float(x) for x in range(0, 110, 10)]})
    ranked = rank_globally(spark.createDataFrame(pdf), ["v", "CustomerID"], ["v"])
    edges, equal, covers = quintile_edges(ranked, "v")
    assert edges == list(np.quantile(pdf["v"], np.linspace(0, 1, 6)))
    assert not equal and not covers


def test_scores_over_many_range_partitions_match_sql(spark, data_root):
    from segmentkit import jobs
    from segmentkit.operators import scoring
    from tests.conftest import duck
    from tests.helpers import rows_of

    data = str(data_root / "sf0.01")
    got = jobs.rfm_scores_job(spark, data).collect()
    assert rows_of(got) == rows_of(duck(data).sql(scoring.RFM_SCORES_SQL).fetchall())
    diagnostics = jobs.rfm_diagnostics_job(spark, data).collect()
    assert rows_of(diagnostics) == rows_of(duck(data).sql(scoring.RFM_DIAGNOSTICS_SQL).fetchall())
