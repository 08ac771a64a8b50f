"""Standardisation of RFM features (population z-scores)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.operators.rfm import RFM_SQL
from segmentkit.settings import FEATURES, Z_FEATURES


@dataclass(frozen=True)
class Scaler:
    """Per-feature population mean and standard deviation, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, float(m), float(s)) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def fit_scaler(table: DataFrame, features: tuple[str, ...] = FEATURES) -> Scaler:
    """Mean and population standard deviation of each feature (one aggregate, one row back)."""
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")), F.stddev_pop(F.col(f).cast("double"))]
    row = table.agg(*aggs).first()
    means = tuple(float(row[2 * i]) if row[2 * i] is not None else 0.0 for i in range(len(features)))
    scales = tuple(float(row[2 * i + 1]) if row[2 * i + 1] is not None else 0.0 for i in range(len(features)))
    return Scaler(tuple(features), means, scales)


def apply_scaler(table: DataFrame, scaler: Scaler, names: tuple[str, ...] = Z_FEATURES, keep: tuple[str, ...] = ("CustomerID",)) -> DataFrame:
    """(x - mean) / sd per feature; a feature with sd 0 gives 0 for everyone."""
    cols = [F.col(k) for k in keep]
    for f, name, m, s in zip(scaler.features, names, scaler.means, scaler.scales):
        if s == 0.0:
            cols.append(F.lit(0.0).alias(name))
        else:
            cols.append(((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(name))
    return table.select(*cols)


def standardize(table: DataFrame, features: tuple[str, ...] = FEATURES, names: tuple[str, ...] = Z_FEATURES, keep: tuple[str, ...] = ("CustomerID",)) -> DataFrame:
    """Z-features of every customer: the ``keep`` columns plus one z column per feature."""
    return apply_scaler(table, fit_scaler(table, features), names, keep)


def standardize_periods(table: DataFrame, features: tuple[str, ...] = FEATURES, names: tuple[str, ...] = Z_FEATURES) -> tuple[DataFrame, dict[str, Scaler]]:
    """The rows of every ``run_period`` with their z-features over that period, and each period's scaler."""
    values = [F.struct(F.avg(F.col(f).cast("double")).alias("mean"), F.stddev_pop(F.col(f).cast("double")).alias("scale")).alias(f) for f in features]
    found = table.groupBy("run_period").agg(*values).collect()  # one row per period
    scalers = {r["run_period"]: Scaler(tuple(features), *(tuple(float(r[f][part] or 0.0) for f in features) for part in ("mean", "scale"))) for r in found}
    rows = [(period, list(s.means), list(s.scales)) for period, s in scalers.items()]
    stored = F.broadcast(table.sparkSession.createDataFrame(rows, "run_period string, _means array<double>, _scales array<double>"))
    scaled = [
        F.when(F.col("_scales")[i] == 0, 0.0).otherwise((F.col(f).cast("double") - F.col("_means")[i]) / F.col("_scales")[i]).alias(name)
        for i, (f, name) in enumerate(zip(features, names, strict=True))
    ]
    return table.join(stored, "run_period").select(*(table[c] for c in table.columns), *scaled), scalers


# Reference SQL (DuckDB): z-features of the RFM table.
Z_FEATURES_SQL = f"""
WITH rfm AS ({RFM_SQL}),
s AS (SELECT avg(Recency) mr, stddev_pop(Recency) sr, avg(Frequency) mf, stddev_pop(Frequency) sf,
             avg(Monetary) mm, stddev_pop(Monetary) sm FROM rfm)
SELECT CustomerID,
       CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS z_monetary
FROM rfm, s
"""
STANDARDIZE_SQL = Z_FEATURES_SQL
