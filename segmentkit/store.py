"""Where jobs keep their state: snapshots, models, reports, history and run metrics.

The store lives in shared storage that every executor and the Spark driver can
reach.  It is ``spark.segmentkit.store`` when set, otherwise a folder under
the cluster's checkpoint directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import gc
import re

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.segmentkit.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; fails clearly when none is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs cut lineage and keep state there")
    return found


def store_root(spark: SparkSession) -> str:
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    # Spark gives each session a folder of its own inside the configured one; state has to outlive the session.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return shared.rstrip("/") + "/segmentkit-store"


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """A store folder for the jobs that read one data folder."""
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.strip("/")) or "root"
    return f"{store_root(spark)}/{name}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where two jobs must see identical rows of a plan whose partitioning is
    sampled (range partitioning), and to survive executor loss without
    recomputing long iterative plans.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of results that nothing refers to any more.

    Spark finds them when memory is collected. On a driver with much memory that may not happen during a long job, and the files of all its steps pile up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
