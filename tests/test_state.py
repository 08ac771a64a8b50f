"""State that outlives a job: replaced inputs, appended records, bootstrapped baselines and tables of many files."""

import shutil

import pyarrow.parquet as pq
import pytest

from segmentkit import jobs, store
from segmentkit.plans import monitoring
from tests.helpers import rows_of

TABLES = ("retail_lines", "segment_baseline", "model_centroids", "model_scalers", "stability_history", "segment_playbook")


@pytest.fixture()
def shop(data_root, tmp_path):
    folder = tmp_path / "shop"
    folder.mkdir()
    for table in TABLES:
        shutil.copyfile(data_root / "sf0.001" / f"{table}.parquet", folder / f"{table}.parquet")
    return folder


def test_replaced_lines_are_read_anew(spark, shop):
    before = {job: job(spark, str(shop)).count() for job in (jobs.rfm_job, jobs.rfm_scores_job, jobs.standardize_job)}
    lines = pq.read_table(shop / "retail_lines.parquet")
    pq.write_table(lines.slice(0, len(lines) // 4), shop / "retail_lines.parquet")
    after = {job: job(spark, str(shop)).count() for job in before}
    assert len(set(after.values())) == 1
    assert all(after[job] < before[job] for job in before)


def test_tables_of_many_files_give_the_same_rows(spark, shop, tmp_path):
    parts = tmp_path / "parts"
    for table in TABLES:
        spark.read.parquet(str(shop / f"{table}.parquet")).repartition(3 if table == "retail_lines" else 1).write.parquet(str(parts / f"{table}.parquet"))
    for job in (jobs.rfm_scores_job, jobs.streaming_clean_lines_job, jobs.streaming_rfm_job):
        assert rows_of(job(spark, str(parts)).collect()) == rows_of(job(spark, str(shop)).collect())


def test_store_is_the_same_in_every_session(spark):
    of_this_session = store.checkpoint_dir(spark).rstrip("/").rpartition("/")[2]
    assert store.store_root(spark).endswith("/segmentkit-store") and of_this_session not in store.store_root(spark)


def test_last_appended_record_wins(spark, tmp_path):
    for turn in range(4):
        record = spark.createDataFrame([("2024-07-01", turn / 10, 0.5, 0.1, "STABLE")], "run_period string, ari double, silhouette_current double, centroid_shift_mean double, overall_status string")
        record.write.mode("append").parquet(str(tmp_path / "stability_history.parquet"))
        assert [r.ari for r in jobs.history_scan_job(spark, str(tmp_path)).collect()] == [turn / 10]


def test_history_takes_in_records_added_after_the_first_run(spark, scratch):
    def records(*periods):
        return spark.createDataFrame([(p, 0.9, 0.5, 0.1, "STABLE") for p in periods], "run_period string, ari double, silhouette_current double, centroid_shift_mean double, overall_status string")

    own = records("2024-07-08")
    assert monitoring.append_history(spark, scratch, own, records("2024-07-01")).count() == 2
    assert {r.run_period for r in monitoring.append_history(spark, scratch, own, records("2024-06-24", "2024-07-01")).collect()} == {"2024-06-24", "2024-07-01", "2024-07-08"}


def test_bootstrapped_baseline_is_used_the_week_after(spark, shop):
    models = spark.read.parquet(str(shop / "model_centroids.parquet")).where("run_period <> '2024-01-01'").toPandas()
    models.to_parquet(shop / "model_centroids.parquet")
    first, second = (jobs.baseline_bootstrap_job(spark, str(shop), week).first() for week in ("2024-07-08", "2024-07-15"))
    assert (first.baseline_period, first.reference_available) == ("2024-07-08", False)
    assert (second.baseline_period, second.reference_available) == ("2024-07-08", True)
