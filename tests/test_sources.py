"""Readers and writers: CSV export round trip, segment export, report document, snapshots and models."""

import pytest
from segmentkit.sources import csv_export
from segmentkit.tables import RAW_SCHEMA

# Made-up export rows for the test: pound signs, a doubled quote, inner commas,
# a tab, surrounding spaces, accents and the raw id spellings an export holds.
TRICKY = [
    ("536365", "85123A", 'WHITE "HANGING" HEART, T-LIGHT', 6, "12/1/2010 8:26", 2.55, "17850.0", "United Kingdom"),
    ("536366", "22633", "  HAND WARMER £ UNION JACK\t", 6, "12/1/2010 8:28", 1.85, "17850", "United Kingdom"),
    ("C536379", "D", '7" FRAME, RED', -1, "2010-12-01 09:41:00", 27.5, "NA", "Réunion"),
    ("536380", "POST", None, 1, "12/1/2010 9:41", None, None, "France"),
]


def test_invoice_csv_round_trip(spark, scratch):
    lines = spark.createDataFrame(TRICKY, RAW_SCHEMA)
    path = f"{scratch}/export_csv"
    csv_export.write_invoice_csv(lines.coalesce(1), path)
    back = csv_export.read_invoice_csv(spark, path)
    assert back.schema.simpleString() == lines.schema.simpleString()
    assert sorted(back.collect()) == sorted(lines.collect())


@pytest.mark.parametrize("split", [40, 97, 1000, 10_000_000])
def test_one_file_is_cut_into_records_by_many_tasks(spark, scratch, split):
    # Made-up product texts: line breaks of both kinds, quotes at their edges, blank lines, and some longer than a split.
    texts = ["plain", 'a "b"\nc', "\n", '"\n"', "x\r\ny", "\n\n,\n", 'long\n"" ' * 30, "é £\n", None, "no break " * 20]
    rows = [(str(i), "85123A", texts[i * 7 % 10 if i % 3 else i % 10], i, "12/1/2010 8:26", 0.5, "17850.0", "France") for i in range(120)]
    lines = spark.createDataFrame(rows, RAW_SCHEMA)
    csv_export.write_invoice_csv(lines.coalesce(1), f"{scratch}/one_file")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
        back = csv_export.read_invoice_csv(spark, f"{scratch}/one_file")
        assert back.rdd.getNumPartitions() > 1 or split > 1000
        assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_segment_export_keeps_present_columns_and_nulls(spark, scratch):
    segments = spark.createDataFrame(
        [("1", 3, 2, 10.5, 5, 4, 3, 12, "543", 1, None, "2024-01-01"), ("2", 9, 1, 0.0, 1, 1, 1, 3, "111", 0, 2, "2024-01-01")],
        "CustomerID string, Recency bigint, Frequency bigint, Monetary double, R_Score int, F_Score int, M_Score int, "
        "RFM_Score int, RFM_Segment string, Cluster_KMeans int, Cluster_GMM int, run_period string",
    )
    back = csv_export.segment_export_round_trip(segments, scratch, "2024-01-01")
    assert "run_period" not in back.columns
    assert sorted(back.collect()) == sorted(segments.drop("run_period").collect())
    again = csv_export.segment_export_round_trip(segments.drop("Cluster_GMM"), scratch, "2024-01-01")
    assert again.columns[-1] == "Cluster_KMeans" and again.count() == 2
