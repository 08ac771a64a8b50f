"""Streaming jobs: stopping and restarting as files arrive loses and duplicates nothing."""

from segmentkit.operators.rfm import compute_rfm
from segmentkit.operators.transactions import clean_transactions, data_summary
from segmentkit.streaming import jobs as streams
from segmentkit.tables import raw_lines
from tests.helpers import rows_of


def test_restart_resumes_without_loss_or_duplication(spark, data_root, scratch):
    lines = raw_lines(spark, str(data_root / "sf0.001")).persist()
    # Split the lines into two arrivals; the second holds later-arriving (late) rows too.
    first = lines.where("InvoiceNo < '500400'")
    second = lines.where("NOT (InvoiceNo < '500400') OR InvoiceNo IS NULL")
    inbox = f"{scratch}/inbox"
    first.write.parquet(f"{inbox}/part1")

    def run_all():
        stream = streams.read_line_stream(spark, f"{inbox}/*")
        streams.stream_clean_lines(stream, f"{scratch}/clean", f"{scratch}/clean_ckpt")
        streams.stream_rfm(streams.read_line_stream(spark, f"{inbox}/*"), f"{scratch}/rfm")
        streams.stream_data_summary(streams.read_line_stream(spark, f"{inbox}/*"), f"{scratch}/summary")

    run_all()
    assert spark.read.parquet(f"{scratch}/clean").count() == clean_transactions(first).count()
    second.write.parquet(f"{inbox}/part2")
    run_all()
    run_all()  # a restart with nothing new changes nothing

    assert rows_of(spark.read.parquet(f"{scratch}/clean").collect()) == rows_of(clean_transactions(lines).collect())
    assert rows_of(streams.rfm_from_stream_state(spark, f"{scratch}/rfm").collect()) == rows_of(compute_rfm(clean_transactions(lines)).collect())
    assert rows_of(streams.summary_from_stream_state(spark, f"{scratch}/summary").collect()) == rows_of(data_summary(lines).collect())
