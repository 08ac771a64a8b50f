from segmentkit.operators.bundles import label_lines


def test_lines_of_busy_customers_are_labelled_without_moving_them(spark):
    lines = spark.createDataFrame([("1", i) for i in range(50)] + [("2", 1), ("3", 1), (None, 1)], "CustomerID string, line int")
    labels = spark.createDataFrame([("1", 50, 0), ("2", 1, 1)], "CustomerID string, Frequency bigint, cluster int")
    found = label_lines(lines, labels, busy=10)
    assert sorted(found.collect()) == sorted([("1", i, 0) for i in range(50)] + [("2", 1, 1)])
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
