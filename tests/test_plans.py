"""End-to-end training and monitoring on the smallest data folder."""

import numpy as np
from pyspark.sql import functions as F

from segmentkit import jobs
from segmentkit.operators import features, kmeans
from segmentkit.plans import monitoring, training
from segmentkit.sources.store_tables import read_period
from segmentkit.tables import raw_lines, read_table


def test_monitoring_records_one_history_row_per_period(spark, data_root, scratch):
    data = str(data_root / "sf0.001")

    def run():
        return monitoring.monitor_stability(
            raw_lines(spark, data), read_table(spark, data, "segment_baseline"), read_table(spark, data, "model_centroids"),
            read_table(spark, data, "model_scalers"), jobs.history(spark, data), scratch, "2024-07-08",
        )

    first = run()
    first_count = first.history.count()
    report = first.report_frame.first()
    assert report["run_period"] == "2024-07-08" and first.baseline.reference_available
    assert report["overall_status"] in ("STABLE", "WARNING", "CRITICAL")
    labels = read_period(spark, f"{scratch}/current_labels", "2024-07-08")
    centres = kmeans.centres_from_rows(read_period(spark, f"{scratch}/current_centroids", "2024-07-08").collect())
    assert labels.count() == jobs.rfm_job(spark, data).count() and len(centres) == 4
    second = run()
    history = second.history.where(F.col("run_period") == "2024-07-08").collect()
    assert len(history) == 1 and second.history.count() == first_count
    assert second.report_frame.collect() == first.report_frame.collect()


def test_command_line_runs_a_job(spark, data_root, scratch, capsys):
    from segmentkit.__main__ import main

    out = f"{scratch}/summary"
    assert main(["job", "rfm_segment_summary", "--data", str(data_root / "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.rfm_segment_summary_job(spark, str(data_root / "sf0.001")).count()
