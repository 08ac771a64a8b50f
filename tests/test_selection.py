"""Values at positions, found by counting, against a plain sort."""

import random

import pytest

from segmentkit.operators.rfm import rfm_as_of_period_starts
from segmentkit.operators.selection import ids_at, positions_at
from segmentkit.operators.transactions import data_summary
from segmentkit.tables import RAW_SCHEMA


@pytest.mark.parametrize("most", [3, 10_000])
def test_positions_equal_a_sort(spark, most):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 2, 3, rng.randint(0, 50)]), round(rng.choice([0.0, rng.expovariate(0.01), -rng.random()]), 2), f"{i * 37 % 10_007}") for i in range(3000)]
    df = spark.createDataFrame(rows, "visits long, spent double, id string").repartition(5).checkpoint()
    wanted = [0, 1, 599, 600, 1499, 1500, 2398, 2999]
    found = positions_at(df, {"visits": wanted, "spent": wanted}, most=most, accuracy=50)
    for at, column in enumerate(("visits", "spent")):
        order = sorted(r[at] for r in rows)
        assert [(found[column][p].low, found[column][p].below) for p in wanted] == [(order[p], order.index(order[p])) for p in wanted]
    by_id = sorted((r[0], r[2].encode()) for r in rows)
    assert ids_at(df, "visits", "id", found["visits"], most=most, step=1) == {p: by_id[p][1].decode() for p in wanted}


def test_positions_of_one_row(spark):
    df = spark.createDataFrame([(5, "a")], "visits long, id string")
    found = positions_at(df, {"visits": [0]})
    assert found["visits"][0].low == 5 and ids_at(df, "visits", "id", found["visits"]) == {0: "a"}


def test_an_invoice_over_the_end_of_a_period_counts_once(spark):
    """Made-up invoices: A1 has lines on the last day of January and the first of February, and over the end of a week."""
    lines = [("1", "A1", "2024-01-31 23:50:00"), ("1", "A1", "2024-02-01 00:10:00"), ("1", "A2", "2024-02-04 12:00:00"), ("1", "A2", "2024-02-05 12:00:00"), ("2", "A3", "2024-02-10 12:00:00")]
    clean = spark.createDataFrame(lines, "CustomerID string, InvoiceNo string, day string").selectExpr("CustomerID", "InvoiceNo", "cast(day as timestamp_ntz) InvoiceDate", "1L Quantity", "2.5D UnitPrice")
    for unit, last in (("month", "2024-03-01"), ("week", "2024-02-12")):
        for row in rfm_as_of_period_starts(clean, unit, last_period=last).collect():
            known = [line for line in lines if line[0] == row.CustomerID and line[2] < row.run_period]
            assert (row.Frequency, row.Monetary) == (len({line[1] for line in known}), 2.5 * len(known))


def test_customers_are_counted_once_whatever_their_ids_look_like(spark):
    ids = ["0", "1", "1.0", " 1 ", "32768", "32769", "134217727", "134217728", "134217728.0", "99999999999999999999", "NA", None, ""]
    rows = [("A", "S", "d", -1, "7/3/2024 13:18", 1.0, i, "UK") for i in ids * 3]
    lines = spark.createDataFrame(rows, RAW_SCHEMA).repartition(4)
    found = data_summary(lines).first()
    assert (found.total_rows, found.missing_customer_ids, found.negative_quantities, found.unique_customers) == (39, 9, 39, 7)
    assert tuple(data_summary(lines.limit(0)).first()) == (0, 0, 0, 0, None, None)


def test_the_quality_summary_sorts_no_lines(spark):
    lines = spark.createDataFrame([("A", "S", "d", 1, "7/3/2024 13:18", 1.0, "1", "UK")], RAW_SCHEMA)
    plan = data_summary(lines)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
