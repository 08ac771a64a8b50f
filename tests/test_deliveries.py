"""Deliveries become typed lines, damaged records are set aside, and the stored model labels customers."""

import datetime as dt

import numpy as np

from segmentkit import jobs
from segmentkit.sources.deliveries import load_deliveries

# Made-up records: sound ones first, then damaged ones.
SOUND = {
    1: ('5,A1,"TIN, ""RED""\nSET",3,7/3/2024 13:18,0.91,20458.0,France', ("5", "A1", 'TIN, "RED"\nSET', 3, dt.datetime(2024, 7, 3, 13, 18), 0.91, "20458.0", "France")),
    2: (',A1,RIBBON 3" WIDE,,2024-07-03 13:18:05,-2,NA,', (None, "A1", 'RIBBON 3" WIDE', None, dt.datetime(2024, 7, 3, 13, 18, 5), -2.0, "NA", None)),
    3: ('"5","A1"," X ","-1","7/3/2024 9:05","NA","","UK"', ("5", "A1", " X ", -1, dt.datetime(2024, 7, 3, 9, 5), None, None, "UK")),
}
DAMAGED = [
    "5,A1,TIN", "5,A1,TIN,3,7/3/2024 13:18,0.91,1,UK,more", '5,A1,"TIN,3,7/3/2024 13:18,0.91,1,UK', '5,A1,"TIN"S,3,7/3/2024 13:18,0.91,1,UK',
    "5,A1,TIN,3 pcs,7/3/2024 13:18,0.91,1,UK", "5,A1,TIN,3,23/7/2024 13:18,0.91,1,UK", "5,A1,TIN,3,,0.91,1,UK", "5,A1,TIN\n,3,7/3/2024 13:18,0.91,1,UK", "",
    "5,A1,TIN,99999999999999999999,7/3/2024 13:18,0.91,1,UK", "5,A1,TIN,3,7/3/2024 13:18,0.91,1,UK\n",
    '5,A1,TIN,"3\n",7/3/2024 13:18,0.91,1,UK', '5,A1,TIN,3,7/3/2024 13:18,"0.91\n",1,UK', '5,A1,TIN,3,"7/3/2024 13:18\n",0.91,1,UK', '5,A1,TIN,3,"2024-07-03 13:18:05\n",0.91,1,UK',
]


def test_records_are_parsed_or_set_aside(spark, scratch):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    rows = [(0, header)] + [(i, text) for i, (text, _) in SOUND.items()] + [(10 + i, text) for i, text in enumerate(DAMAGED)]
    export = spark.createDataFrame(rows, "record_id long, record string")
    for _ in range(2):
        got = {r.record_id: tuple(r)[1:] for r in load_deliveries(export, scratch).collect()}
        assert got == {i: (True, *line) for i, (_, line) in SOUND.items()} | {10 + i: (False, *[None] * 8) for i in range(len(DAMAGED))}
    assert {r.record for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == set(DAMAGED)


def test_refreshed_segments_cover_every_customer_once(spark, data_root):
    data = str(data_root / "sf0.001")
    got = jobs.refresh_segments_job(spark, data).toPandas()
    assert got["CustomerID"].is_unique and set(jobs.rfm_job(spark, data).toPandas()["CustomerID"]) <= set(got["CustomerID"])
    assert set(got["cluster"]) <= {0, 1, 2, 3}


def test_behaviour_clusters_are_nearest_and_centred(spark, data_root):
    got = jobs.behaviour_clusters_job(spark, str(data_root / "sf0.001")).toPandas()
    values = got[["Recency", "Frequency", "Monetary", "Products", "BasketValue"]].to_numpy(float)
    z = (values - values.mean(0)) / values.std(0)
    centres = np.array([got.loc[got["cluster"] == c, "center"].iloc[0] for c in range(5)])
    assert (((z[:, None] - centres) ** 2).sum(-1).argmin(1) == got["cluster"]).all()
    assert np.allclose(centres, [z[got["cluster"] == c].mean(0) for c in range(5)], rtol=1e-4)
    assert (np.diff(centres[:, 2]) >= 0).all()
