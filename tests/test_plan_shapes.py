"""Physical plans stay scalable: pushdown and pruning reach the scan, no per-row Python, no global window."""

from segmentkit import jobs
from segmentkit.operators.ranking import rank_globally
from segmentkit.operators.rfm import customer_aggregates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rfm_scan_is_pruned_and_filtered(spark, data_root):
    plan = _plan(customer_aggregates(jobs.clean_transactions_job(spark, str(data_root / "sf0.001"))))
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(CustomerID), GreaterThan(Quantity,0)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Description" not in scan and "Country" not in scan and "StockCode" not in scan


def test_no_row_at_a_time_python_in_hot_paths(spark, data_root):
    data = str(data_root / "sf0.001")
    for job in (jobs.clean_transactions_job, jobs.rfm_job, jobs.data_summary_job, jobs.kmeans_assign_job, jobs.monthly_rfm_backfill_job):
        plan = _plan(job(spark, data))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_global_rank_has_no_single_partition_window(spark, data_root):
    rfm = jobs.rfm_job(spark, str(data_root / "sf0.001"))
    plan = _plan(rank_globally(rfm, ["Frequency", "CustomerID"], partitions=5).df)
    assert "Window" not in plan and "SinglePartition" not in plan
