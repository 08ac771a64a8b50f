"""Command line: ``python -m segmentkit {train,monitor,job} ...`` (also works under spark-submit).

train    monthly training of a data folder, stored under --store
monitor  weekly monitoring of a data folder against its stored baseline
job      any ready-made job of ``segmentkit.jobs`` by name, written to --out as Parquet or shown
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="segmentkit", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="monthly training")
    train.add_argument("--data", required=True, help="folder holding retail_lines.parquet")
    train.add_argument("--store", required=True, help="shared folder for snapshots, models, exports and metrics")
    train.add_argument("--period", required=True, help="training period, YYYY-MM-DD")
    train.add_argument("--no-elbow", action="store_true", help="skip the elbow curve")
    monitor = sub.add_parser("monitor", help="weekly stability monitoring")
    monitor.add_argument("--data", required=True, help="folder holding the shop's tables")
    monitor.add_argument("--store", required=True, help="shared folder for monitoring state")
    monitor.add_argument("--period", required=True, help="monitoring period (a Monday), YYYY-MM-DD")
    monitor.add_argument("--silhouette-anchors", type=int, default=None, help="use the anchored silhouette with this many anchors")
    train.add_argument("--silhouette-anchors", type=int, default=None, help="estimate the silhouettes from this many customers")
    monitor.add_argument("--purchases", default=None, help="folder kept up to date by take-in; no lines are read then")
    take_in = sub.add_parser("take-in", help="add new invoice lines to the stored purchases of each customer")
    take_in.add_argument("--data", required=True, help="folder holding the new lines as retail_lines.parquet")
    take_in.add_argument("--purchases", required=True, help="shared folder of the stored purchases")
    take_in.add_argument("--batch", required=True, help="name of the delivery; taken in again, it replaces itself")
    for command in (train, monitor):
        command.add_argument("--k", type=int, default=4, help="number of clusters")
    job = sub.add_parser("job", help="one ready-made job by name")
    job.add_argument("name", help="a function of segmentkit.jobs without the _job suffix, such as rfm_scores")
    job.add_argument("--data", required=True)
    job.add_argument("--out", default=None, help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"segmentkit-{args.command}").getOrCreate()
    from pyspark.sql import functions as F

    from segmentkit import jobs
    from segmentkit.operators.rfm import customer_features
    from segmentkit.operators.transactions import clean_transactions
    from segmentkit.plans import monitoring, training
    from segmentkit.settings import ClusteringSettings
    from segmentkit.sources import customer_state
    from segmentkit.tables import raw_lines, read_table

    settings = ClusteringSettings(k=args.k) if args.command in ("train", "monitor") else None
    if args.command == "train":
        run = training.train_segments(raw_lines(spark, args.data), args.store, args.period, settings, run_elbow=not args.no_elbow, silhouette_anchors=args.silhouette_anchors)
        run.metrics.show(truncate=False)
    elif args.command == "take-in":
        clean = clean_transactions(raw_lines(spark, args.data))
        customer_state.take_in(clean.withColumn(customer_state.BATCH, F.lit(args.batch)), args.purchases)
    elif args.command == "monitor":
        # A training run in the same store is the baseline; without one, the data folder's stored baseline is.
        baseline = monitoring.trained_tables(spark, args.store) or [read_table(spark, args.data, t) for t in ("segment_baseline", "model_centroids", "model_scalers")]
        run = monitoring.monitor_stability(
            raw_lines(spark, args.data),
            *baseline,
            jobs.history(spark, args.data),
            args.store,
            args.period,
            settings,
            silhouette_anchors=args.silhouette_anchors,
            rfm=customer_features(customer_state.customers(spark, args.purchases)) if args.purchases else None,
        )
        run.alerts.show(truncate=False)
    else:
        func = getattr(jobs, f"{args.name}_job", None)
        if func is None:
            parser.error(f"unknown job {args.name}")
        result = func(spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
