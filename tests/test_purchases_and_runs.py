"""Purchases kept up to date by batch, complete runs, product bundles, and the jobs that use them."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from segmentkit import jobs
from segmentkit.operators.bundles import frequent_bundles
from segmentkit.operators.rfm import compute_rfm, customer_features
from segmentkit.plans import cycle, monitoring
from segmentkit.settings import ClusteringSettings
from segmentkit.sources import customer_state
from segmentkit.tables import raw_lines, read_table
from tests.helpers import rows_of

LINE = "batch string, CustomerID string, InvoiceNo string, day string, Quantity long, UnitPrice double"


def made_up_lines(spark, count: int = 400):
    """Invented purchases in four batches: invoices that go on in later batches, lines older than their batch, lines without an invoice or price."""
    rng = random.Random(2)
    rows = []
    for _ in range(count):
        invoice = rng.randint(0, 90)
        row = (f"2024-07-{rng.randint(1, 4):02}", str(invoice % 17), rng.choice([f"A{invoice}"] * 9 + [None]), f"2024-0{1 + invoice % 6}-11 10:00:00", rng.randint(1, 9), rng.choice([0.1, 2.35, None]))
        rows += [row] * rng.choice((1, 1, 2))
    return spark.createDataFrame(rows, LINE).selectExpr("batch", "CustomerID", "InvoiceNo", "cast(day as timestamp_ntz) InvoiceDate", "Quantity", "UnitPrice").checkpoint()


def test_purchases_taken_in_by_batch_equal_a_full_run(spark, scratch):
    lines = made_up_lines(spark)
    batch = lambda *days: lines.where(lines.batch.isin([f"2024-07-0{d}" for d in days]))
    kept = lambda: rows_of(customer_features(customer_state.customers(spark, scratch)).collect())
    for days, known in (((3,), (3,)), ((1, 2), (1, 2, 3)), ((1,), (1, 2, 3)), ((4,), (1, 2, 3, 4)), ((3, 4), (1, 2, 3, 4))):
        customer_state.take_in(batch(*days), scratch)
        assert kept() == rows_of(compute_rfm(batch(*known)).collect())
    for days in ((1,), (2, 3), (4,), (2,)):
        customer_state.take_in(batch(*days), f"{scratch}/in-order")
    after = customer_state.customers_after_each_batch(spark, f"{scratch}/in-order")
    for number in range(4):
        found = customer_features(after.where(after.number == number), after.snapshot)
        assert rows_of(found.collect()) == rows_of(compute_rfm(batch(*range(1, number + 2))).collect())


def test_a_batch_that_broke_off_is_taken_in_again(spark, scratch, monkeypatch):
    lines = made_up_lines(spark, 60)
    first, second = lines.where("batch < '2024-07-03'"), lines.where("batch >= '2024-07-03'")
    customer_state.take_in(first, scratch)
    before = rows_of(customer_state.customers(spark, scratch).collect())
    write = customer_state.write_period
    monkeypatch.setattr(customer_state, "write_period", lambda df, path, by: (_ for _ in ()).throw(OSError) if path.endswith("changes") else write(df, path, by))
    with pytest.raises(OSError):
        customer_state.take_in(second, scratch)
    assert rows_of(customer_state.customers(spark, scratch).collect()) == before
    monkeypatch.undo()
    customer_state.take_in(second, scratch)
    assert rows_of(customer_features(customer_state.customers(spark, scratch)).collect()) == rows_of(compute_rfm(lines).collect())


def test_monitoring_from_stored_purchases_reads_no_lines(spark, data_root, scratch):
    data = str(data_root / "sf0.001")
    clean = jobs.clean_transactions_job(spark, data)
    customer_state.take_in(clean.selectExpr("*", "substr(InvoiceNo, -1) as batch"), f"{scratch}/purchases")
    tables = [read_table(spark, data, t) for t in ("segment_baseline", "model_centroids", "model_scalers")]
    rfm = customer_features(customer_state.customers(spark, f"{scratch}/purchases"))
    found = [monitoring.monitor_stability(lines, *tables, None, f"{scratch}/{i}", "2024-07-08", rfm=r) for i, (lines, r) in enumerate([(raw_lines(spark, data), None), (None, rfm)])]
    assert rows_of(found[0].report_frame.collect()) == rows_of(found[1].report_frame.collect())


def test_training_that_breaks_off_leaves_the_last_model_in_use(spark, data_root, scratch):
    lines = raw_lines(spark, str(data_root / "sf0.001"))
    rows = cycle.interrupt_training(lines, scratch, "2024-06-01", "2024-07-01", ("customers", "centroids"), ClusteringSettings(restarts=2)).collect()
    found = {name: sorted(tuple(r)[1:] for r in rows if r.broken_after == name) for name in ("customers", "centroids", "none")}
    assert found["customers"] == found["centroids"] and len(rows) == 12
    assert {r[0] for r in found["customers"]} == {"2024-06-01"} and {r[0] for r in found["none"]} == {"2024-07-01"}
    customers = jobs.monthly_rfm_backfill_job(spark, str(data_root / "sf0.001")).groupBy("run_period").count()
    assert {r[0]: r[1] for r in customers.collect()}["2024-07-01"] == sum(r[5] for r in found["none"])


@pytest.mark.parametrize("first_products", [2, 40])
def test_bundles_equal_counting_every_pair(spark, first_products):
    """Made-up baskets, one of them with every product, some rows repeated, some without a product."""
    rng = random.Random(7)
    baskets = {(c, b): set(rng.choices("ABCDEFGHijklm", weights=range(13, 0, -1), k=rng.randint(1, 6))) for c in range(3) for b in range(50)}
    baskets[0, 50], baskets[3, 0] = set("ABCDEFGHijklm"), set("AB")
    rows = [(c, b, p) for (c, b), products in baskets.items() for p in products] * 2 + [(0, 1, None), (0, None, "A")]
    found = frequent_bundles(spark.createDataFrame(rows, "cluster int, basket int, product string"), top=5, first_products=first_products)
    expected = []
    for cluster in range(4):
        own = [products for (c, _), products in baskets.items() if c == cluster]
        pairs, held = Counter(pair for products in own for pair in combinations(sorted(products), 2)), Counter(p for products in own for p in products)
        best = sorted(pairs.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(cluster, i, a, b, n, n * len(own) / (held[a] * held[b])) for i, ((a, b), n) in enumerate(best, 1)]
    assert rows_of(found.collect()) == rows_of(expected)


def test_daily_changes_lead_to_todays_segments(spark, data_root):
    data = str(data_root / "sf0.001")
    changes = sorted(jobs.daily_segment_changes_job(spark, data).collect(), key=lambda r: r.delivery)
    today = {r.CustomerID: (r.cluster, r.action) for r in jobs.refresh_segments_job(spark, data).collect()}
    known = jobs._label_by_stored_model(spark, data, jobs.rfm_job(spark, data)).collect()
    clusters = {r.CustomerID: r.cluster for r in known}
    for change in changes:
        assert clusters.get(change.CustomerID) == change.from_cluster != change.to_cluster
        clusters[change.CustomerID] = change.to_cluster
    assert clusters == {c: cluster for c, (cluster, _) in today.items()}
    assert {(r.to_cluster, r.action) for r in changes} <= set(today.values())
    assert rows_of(jobs.daily_segment_changes_job(spark, data).collect()) == rows_of(changes)


def test_bundle_job_gives_twenty_pairs_for_each_segment(spark, data_root):
    rows = jobs.segment_bundles_job(spark, str(data_root / "sf0.001")).collect()
    places = {c: sorted(r.position for r in rows if r.cluster == c) for c in {r.cluster for r in rows}}
    assert places and all(found == list(range(1, len(found) + 1)) and len(found) <= 20 for found in places.values())
    assert all(r.product_a < r.product_b and r.baskets > 0 and r.lift > 0 for r in rows)
