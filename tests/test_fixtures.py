"""Hand-sized golden cases: cleaning and RFM rules, quintiles, metrics, thresholds and history."""

import math

import pytest
from hypothesis import given
from hypothesis import settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from segmentkit.operators import agreement, features, profiles, silhouette
from segmentkit.operators import history as hist
from segmentkit.operators.rfm import compute_rfm
from segmentkit.operators.scoring import DuplicateQuintileEdges, score_rfm
from segmentkit.operators.transactions import clean_transactions
from segmentkit.plans.monitoring import append_history
from segmentkit.tables import RAW_SCHEMA

# Made-up invoice lines for the test: a repeated line, a return, a zero
# quantity, an anonymous line and ids spelled as numbers with ".0".
HAND_LINES = [
    ("A1", "1", None, 2, "12/9/2011 12:00", 5.0, "1.0", "UK"),
    ("A1", "1", None, 2, "12/9/2011 12:00", 5.0, "1.0", "UK"),
    ("A2", "1", None, 1, "9/9/2011 9:00", 80.0, "1.0", "UK"),
    ("B1", "1", None, 3, "12/7/2011 13:00", 10.0, "2.0", "UK"),
    ("C1", "1", None, 1, "11/30/2011 12:00", 20.0, "10.0", "UK"),
    ("D1", "1", None, 5, "11/10/2011 12:00", 10.0, "3.0", "UK"),
    ("E1", "1", None, 1, "12/10/2010 12:00", 0.0, "4.0", "UK"),
    ("R1", "1", None, -1, "12/20/2011 8:00", 10.0, "2.0", "UK"),
    ("Z1", "1", None, 0, "12/1/2011 8:00", 9.0, "5.0", "UK"),
    ("N1", "1", None, 4, "12/21/2011 8:00", 2.5, None, "UK"),
]


def test_hand_sized_rfm(spark):
    lines = spark.createDataFrame(HAND_LINES, RAW_SCHEMA)
    assert clean_transactions(lines).count() == 7
    scored = {r["CustomerID"]: r for r in score_rfm(compute_rfm(clean_transactions(lines))).collect()}
    expected = {
        "1": (1, 2, 100.0, "555", 15),
        "10": (10, 1, 20.0, "312", 6),
        "2": (2, 1, 30.0, "423", 9),
        "3": (30, 1, 50.0, "234", 9),
        "4": (365, 1, 0.0, "141", 6),
    }
    assert set(scored) == set(expected)
    for cid, (r, f, m, seg, total) in expected.items():
        row = scored[cid]
        assert (row["Recency"], row["Frequency"], row["Monetary"], row["RFM_Segment"], row["RFM_Score"]) == (r, f, m, seg, total)


def _single_feature(spark, values):
    rows = [(str(i), v, 1, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "CustomerID string, Recency bigint, Frequency bigint, Monetary double")


def test_two_values_fall_in_first_and_last_bins(spark):
    scored = sorted(score_rfm(_single_feature(spark, [1, 2])).collect(), key=lambda r: r["Monetary"])
    assert [r["M_Score"] for r in scored] == [1, 5]


@pytest.mark.parametrize("values", [[1, 1, 1, 1, 2, 3], [7]])
def test_duplicate_quintile_edges_fail(spark, values):
    with pytest.raises(DuplicateQuintileEdges):
        score_rfm(_single_feature(spark, values))


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([("a", 1, 5, 2.0), ("b", 3, 5, 2.0)], "CustomerID string, Recency bigint, Frequency bigint, Monetary double")
    z = {r["CustomerID"]: r for r in features.standardize(df).collect()}
    assert (z["a"]["z_recency"], z["b"]["z_recency"]) == (-1.0, 1.0)
    assert z["a"]["z_frequency"] == 0.0 and z["b"]["z_monetary"] == 0.0


@pytest.mark.parametrize(
    "old,new,expected",
    [
        ([0, 0, 1, 1], [1, 1, 0, 0], 1.0),
        ([0, 0, 1, 1], [0, 0, 1, 2], 0.5714),
        ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
        ([0, 0, 0, 0], [0, 1, 2, 3], 0.0),
    ],
)
def test_ari_cases(spark, old, new, expected):
    pairs = spark.createDataFrame([(str(i), a, b) for i, (a, b) in enumerate(zip(old, new))], "CustomerID string, baseline_cluster int, current_cluster int")
    row = agreement.adjusted_rand_index(pairs).first()
    assert row["ari"] == expected
    swapped = pairs.select("CustomerID", F.col("current_cluster").alias("baseline_cluster"), F.col("baseline_cluster").alias("current_cluster"))
    assert agreement.adjusted_rand_index(swapped).first()["ari"] == expected


def test_ari_without_shared_customers(spark):
    pairs = spark.createDataFrame([], "CustomerID string, baseline_cluster int, current_cluster int")
    row = agreement.adjusted_rand_index(pairs).first()
    assert (row["n_common"], row["low_overlap"], row["ari"]) == (0, True, 1.0)


def test_ari_large_counts_do_not_overflow():
    n, ari = agreement.ari_from_counts([(0, 0, 10**9), (1, 1, 10**9), (0, 1, 5)])
    assert n == 2 * 10**9 + 5 and 0.99 < ari <= 1.0


def _points(spark, coords, labels):
    rows = [(str(i), lab, float(x), 0.0, 0.0) for i, (x, lab) in enumerate(zip(coords, labels))]
    return spark.createDataFrame(rows, "CustomerID string, cluster int, z_recency double, z_frequency double, z_monetary double")


@pytest.mark.parametrize("coords,labels,expected", [([0, 1, 4, 5], [0, 0, 1, 1], 0.746), ([0, 1, 10], [0, 0, 1], 0.5963)])
def test_silhouette_cases(spark, coords, labels, expected):
    pts = _points(spark, coords, labels)
    assert silhouette.exact_silhouette(pts).first()["silhouette"] == expected
    sampled = silhouette.sampled_silhouette(pts).first()
    assert sampled["is_exact"] and sampled["silhouette"] == expected


def test_silhouette_exact_over_several_blocks_matches_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    xs = rng.normal(size=(150, 3))
    labels = rng.integers(0, 3, size=150)
    rows = [(str(i), int(labels[i]), *map(float, xs[i])) for i in range(150)]
    pts = spark.createDataFrame(rows, "CustomerID string, cluster int, z_recency double, z_frequency double, z_monetary double")
    d = np.sqrt(((xs[:, None, :] - xs[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(150):
        own = labels == labels[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s.append((b - a) / max(a, b))
    expected = float(np.rint(np.mean(s) * 1e4) / 1e4)
    assert silhouette.exact_silhouette(pts, block_size=40).first()["silhouette"] == expected


def test_silhouette_needs_two_clusters(spark):
    with pytest.raises(ValueError):
        silhouette.exact_silhouette(_points(spark, [0, 1, 2], [0, 0, 0]))


def test_profile_drift_cases(spark):
    aligned = spark.createDataFrame(
        [(0, 100.0, 2.0, 50.0, 115.0, 2.0, 35.0), (1, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "cluster int, baseline_recency double, baseline_frequency double, baseline_monetary double, "
        "current_recency double, current_frequency double, current_monetary double",
    )
    drift = {r["cluster"]: r for r in profiles.profile_drift(aligned).collect()}
    assert (drift[0]["Recency_pct_change"], drift[0]["Frequency_pct_change"], drift[0]["Monetary_pct_change"]) == (0.15, 0.0, -0.3)
    assert drift[1]["Recency_pct_change"] == 1e9
    flags = {r["cluster"]: r["status"] for r in profiles.profile_drift_flags(profiles.profile_drift(aligned)).collect()}
    assert flags == {0: "CRITICAL", 1: "CRITICAL"}


def test_short_history_gives_empty_trend(spark):
    one = spark.createDataFrame([("2024-01-01", 0.9, 0.5, 0.1, "STABLE")], "run_period string, ari double, silhouette_current double, centroid_shift_mean double, overall_status string")
    assert hist.stability_trend(one).count() == 0


def test_rerunning_a_period_keeps_one_history_record(spark, scratch):
    schema = "run_period string, ari double, silhouette_current double, centroid_shift_mean double, overall_status string"
    seed = spark.createDataFrame([("2024-01-01", 0.9, 0.5, 0.1, "STABLE"), ("2024-01-08", 0.8, 0.5, 0.2, "STABLE")], schema)
    record = spark.createDataFrame([("2024-01-15", 0.7, 0.4, 0.3, "WARNING")], schema)
    once = sorted(append_history(spark, scratch, record, seed).collect())
    twice = sorted(append_history(spark, scratch, record, seed).collect())
    assert once == twice and len(twice) == 3
    changed = spark.createDataFrame([("2024-01-15", 0.6, 0.4, 0.3, "WARNING")], schema)
    again = {r["run_period"]: r for r in append_history(spark, scratch, changed, seed).collect()}
    assert len(again) == 3 and again["2024-01-15"]["ari"] == 0.6
    assert not math.isnan(again["2024-01-01"]["ari"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_id_text_that_is_not_a_number_fails(spark):
    from segmentkit.operators.transactions import normalize_customer_ids

    # Made-up id spellings for the test; "17850X" is neither missing nor a number.
    lines = _lines(spark, [("A1", "1", None, 1, "1/3/2022 10:27", 1.0, " 17850.00 ", "UK"), ("A2", "1", None, 1, "1/3/2022 10:27", 1.0, "17850X", "UK")])
    with pytest.raises(Exception, match="not a number"):
        normalize_customer_ids(lines).collect()


def test_canonical_ids_and_missing_tokens(spark):
    from segmentkit.operators.transactions import normalize_customer_ids

    raw = [" 17850.00 ", "17850", "17850.0", "-3.7", "NA", "", "\t", "<NA>", None, "None", "12.9"]
    lines = _lines(spark, [("A", "1", None, 1, "1/3/2022 10:27", 1.0, r, "UK") for r in raw])
    got = {r["raw_id"]: r["customer_id"] for r in normalize_customer_ids(lines).collect()}
    assert got == {" 17850.00 ": "17850", "17850": "17850", "17850.0": "17850", "-3.7": "-3", "NA": None, "": None, "\t": None,
                   "<NA>": None, None: None, "None": None, "12.9": "12"}


def test_unknown_date_layout_fails(spark):
    from segmentkit.operators.transactions import parse_invoice_dates

    lines = _lines(spark, [("A1", "1", None, 1, "2022/01/03 10:27", 1.0, "1", "UK")])
    with pytest.raises(Exception, match="unknown layout"):
        parse_invoice_dates(lines).collect()


def test_both_date_layouts_give_the_same_time(spark):
    from segmentkit.operators.transactions import parse_invoice_dates

    lines = _lines(spark, [("A1", "1", None, 1, "3/7/2023 9:05", 1.0, "1", "UK"), ("A2", "1", None, 1, "2023-03-07 09:05:00", 1.0, "1", "UK")])
    assert len({r["invoice_ts"] for r in parse_invoice_dates(lines).collect()}) == 1


def test_no_clean_lines_has_no_snapshot(spark):
    from segmentkit.operators.rfm import snapshot_date

    lines = _lines(spark, [("A1", "1", None, -1, "3/7/2023 9:05", 1.0, "1", "UK"), ("A2", "1", None, 2, "3/7/2023 9:05", 1.0, "NA", "UK")])
    with pytest.raises(Exception, match="no clean invoice lines"):
        snapshot_date(clean_transactions(lines)).collect()


def test_centre_stored_twice_fails(spark):
    from segmentkit.operators.kmeans import stored_centres

    table = spark.createDataFrame(
        [("2024-01-01", 0, [0.0, 0.0, 0.0]), ("2024-01-01", 0, [1.0, 1.0, 1.0]), ("2024-01-01", 1, [2.0, 2.0, 2.0])],
        "run_period string, cluster int, center array<double>",
    )
    with pytest.raises(ValueError, match="twice"):
        stored_centres(table, "2024-01-01")
    short = spark.createDataFrame([("2024-01-01", 0, [0.0, 0.0])], "run_period string, cluster int, center array<double>")
    with pytest.raises(ValueError, match="3 values"):
        stored_centres(short, "2024-01-01")


def _brute_force_ari(a, b):
    """ARI from explicit pair counting over every pair of items."""
    n = len(a)
    same_a = same_b = both = 0
    for i in range(n):
        for j in range(i + 1, n):
            sa, sb = a[i] == a[j], b[i] == b[j]
            same_a += sa
            same_b += sb
            both += sa and sb
    total = n * (n - 1) // 2
    denominator = (same_a + same_b) * total - 2 * same_a * same_b
    if denominator == 0:
        return 1.0
    return 2 * (both * total - same_a * same_b) / denominator



@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=0, max_size=40))
@hsettings(max_examples=200, deadline=None)
def test_ari_matches_pair_counting_and_its_laws(pairs):
    a = [p[0] for p in pairs]
    b = [p[1] for p in pairs]

    def cells(x, y):
        counts = {}
        for u, v in zip(x, y):
            counts[(u, v)] = counts.get((u, v), 0) + 1
        return [(u, v, c) for (u, v), c in counts.items()]

    _, ari = agreement.ari_from_counts(cells(a, b))
    assert ari == pytest.approx(_brute_force_ari(a, b), abs=1e-12)
    assert agreement.ari_from_counts(cells(b, a))[1] == pytest.approx(ari, abs=1e-12)
    renamed = [{0: 7, 1: 5, 2: 9, 3: 1}[x] for x in a]
    assert agreement.ari_from_counts(cells(renamed, b))[1] == pytest.approx(ari, abs=1e-12)
