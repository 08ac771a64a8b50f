"""k-means on standardised features: assignment, fixed-start Lloyd updates, seeded fits, elbow.

Points are rows ``(CustomerID, z_recency, z_frequency, z_monetary)``.  Centres
are model-sized (k rows) and travel to executors as literals inside the
assignment expression, which stays in whole-stage code generation.  Each
Lloyd update is one pass: assign, then ``groupBy(cluster).avg`` with partial
aggregation, so only k rows come back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.kmeans_batch import DRAW, GROUP, fit_many, refine_many, refine_until_stable
from segmentkit.settings import CENTRE_COLUMNS, Z_FEATURES, ClusteringSettings
from segmentkit.store import cut_lineage

Centres = dict[int, tuple[float, ...]]


def squared_distance(centre: tuple[float, ...], z_cols: tuple[str, ...] = Z_FEATURES) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(z_cols, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(centres: Centres, z_cols: tuple[str, ...] = Z_FEATURES) -> Column:
    """Struct (d2, cluster) of the nearest centre; equal distances go to the lower id."""
    options = [F.struct(squared_distance(c, z_cols).alias("d2"), F.lit(int(i)).alias("cluster")) for i, c in sorted(centres.items())]
    return options[0] if len(options) == 1 else F.least(*options)


def centre_of(cluster: Column, centres: Centres, dim: int) -> Column:
    """The coordinate ``dim`` of the centre of ``cluster`` (a literal lookup)."""
    expr = None
    for i, c in sorted(centres.items()):
        expr = (F.when(cluster == i, F.lit(float(c[dim])))) if expr is None else expr.when(cluster == i, F.lit(float(c[dim])))
    return expr


def assign(points: DataFrame, centres: Centres, z_cols: tuple[str, ...] = Z_FEATURES) -> DataFrame:
    """Add ``cluster`` (nearest centre) and ``distance`` (Euclidean, not squared)."""
    best = nearest_centre(centres, z_cols)
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.cluster").alias("cluster"), F.sqrt(F.col("_best.d2")).alias("distance")
    )


def with_centres(assigned: DataFrame, centres: Centres, names: tuple[str, ...] = CENTRE_COLUMNS) -> DataFrame:
    return assigned.withColumns({name: centre_of(F.col("cluster"), centres, d) for d, name in enumerate(names)})


def member_means(points: DataFrame, centres: Centres, z_cols: tuple[str, ...] = Z_FEATURES) -> dict[int, tuple[tuple[float, ...], int]]:
    """Mean and size of the members of each centre (one aggregate, k rows back)."""
    rows = (
        assign(points, centres, z_cols)
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in z_cols])
        .collect()
    )
    return {r["cluster"]: (tuple(float(r[c]) for c in z_cols), r["n"]) for r in rows}


def lloyd_updates(points: DataFrame, centres: Centres, iterations: int, z_cols: tuple[str, ...] = Z_FEATURES) -> Centres:
    """Exactly ``iterations`` updates: assign, then move each centre to its members' mean.

    A centre without members stays where it is.
    """
    current = dict(centres)
    for _ in range(iterations):
        means = member_means(points, current, z_cols)
        current = {i: means[i][0] if i in means else c for i, c in current.items()}
    return current


def stored_points(points: DataFrame) -> DataFrame:
    """Points stored for iterative passes, so that a pass repeats none of the work before it and nothing stays cached."""
    return cut_lineage(points)


def fixed_start_kmeans(points: DataFrame, start: Centres, iterations: int = 3) -> tuple[DataFrame, Centres]:
    """Deterministic k-means from given centres: ``iterations`` updates, then a final assignment.

    Returns the points with ``cluster``, ``distance`` and their centre ``c_*`` columns, and the final centres.
    """
    stored = stored_points(points)
    final = lloyd_updates(stored, start, iterations)
    return with_centres(assign(stored, final), final), final


def renumber(centres: list[tuple[float, ...]]) -> Centres:
    """Number centres 0..k-1 by their third feature, then the second, the first and any others (Monetary, Frequency, Recency; z units)."""
    order = sorted(range(len(centres)), key=lambda i: (*reversed(centres[i][:3]), *centres[i][3:]))
    return {new: tuple(centres[old]) for new, old in enumerate(order)}


def fit_points(points: DataFrame, z_cols: tuple[str, ...] = Z_FEATURES) -> DataFrame:
    """Points spread over the whole cluster and kept in memory for the passes of a fit; the caller releases them."""
    parts = points.sparkSession.sparkContext.defaultParallelism
    return points.select("CustomerID", *z_cols).repartition(parts, "CustomerID").withColumn(DRAW, F.xxhash64("CustomerID")).persist()


def _best_by_k(fits) -> dict[int, tuple]:
    best: dict[int, tuple] = {}
    for k, seed, cost, centres in fits:
        if k not in best or (cost, seed) < (best[k][2], best[k][1]):
            best[k] = (k, seed, cost, centres)
    return best


def fit_centres(points: DataFrame, settings: ClusteringSettings = ClusteringSettings(), k: int | None = None, z_cols: tuple[str, ...] = Z_FEATURES) -> Centres:
    """The centres that ``fit_kmeans`` finds, without storing the points: for points that are read from a table."""
    k = k or settings.k
    fixed = fit_points(points, z_cols)
    specs = [(k, settings.seed + i) for i in range(settings.restarts)]
    best = _best_by_k(fit_many(fixed, specs, settings.max_iter, settings.tol, z_cols))[k]
    refined = refine_until_stable(fixed, best[3], z_cols=z_cols)
    fixed.unpersist()
    return renumber([tuple(float(x) for x in c) for c in refined])


def fit_kmeans(points: DataFrame, settings: ClusteringSettings = ClusteringSettings(), k: int | None = None,
               z_cols: tuple[str, ...] = Z_FEATURES, names: tuple[str, ...] = CENTRE_COLUMNS) -> tuple[DataFrame, Centres]:
    """Seeded k-means with restarts: the least-inertia run, refined and renumbered.

    Runs ``settings.restarts`` k-means++ fits (seeds ``seed`` .. ``seed +
    restarts - 1``) together, keeps the lowest inertia, finishes with Lloyd
    updates until centres equal their members' means, and numbers clusters by
    ascending centre Monetary, Frequency, Recency (see ``renumber``).  Returns the points with
    ``cluster``, ``distance``, ``c_*`` and the centres.
    """
    stored = stored_points(points)
    centres = fit_centres(stored, settings, k, z_cols)
    return with_centres(assign(stored, centres, z_cols), centres, names), centres


def fit_every_k(points: DataFrame, settings: ClusteringSettings = ClusteringSettings(), z_cols: tuple[str, ...] = Z_FEATURES) -> dict[int, Centres]:
    """The centres that ``fit_kmeans`` finds for each k of ``settings.elbow_k``, all fitted in the same passes over the points.

    A k above the number of different points, or that leaves no cluster with two points, has none.
    """
    fixed = fit_points(points, z_cols)
    most = min(fixed.select(*z_cols).distinct().count(), fixed.count() - 1)
    specs = [(k, settings.seed + i) for k in settings.elbow_k if k <= most for i in range(settings.restarts)]
    best = _best_by_k(fit_many(fixed, specs, settings.max_iter, settings.tol, z_cols)) if specs else {}
    refined = {k: refine_until_stable(fixed, found[3], z_cols=z_cols) for k, found in sorted(best.items())}
    fixed.unpersist()
    return {k: renumber([tuple(float(x) for x in c) for c in centres]) for k, centres in refined.items()}


def fit_periods(points: DataFrame, settings: ClusteringSettings = ClusteringSettings(), z_cols: tuple[str, ...] = Z_FEATURES) -> dict[str, Centres]:
    """The centres that ``fit_kmeans`` finds for the points of each ``run_period``, all periods fitted in the same passes.

    A period with fewer different points than clusters has none.
    """
    different = points.select("run_period", *z_cols).distinct().groupBy("run_period").count()
    periods = [r["run_period"] for r in different.where(F.col("count") >= settings.k).orderBy("run_period").collect()]  # one row per period
    if not periods:
        return {}
    number = F.array_position(F.array(*map(F.lit, periods)), F.col("run_period")).cast("int") - 1
    numbered = points.select(*z_cols, number.alias(GROUP), F.xxhash64("CustomerID").alias(DRAW)).where(F.col(GROUP) >= 0)
    # Sorted, so that a batch holds points of few periods.
    fixed = numbered.sortWithinPartitions(GROUP).persist()
    specs = [(settings.k, settings.seed + i) for _ in periods for i in range(settings.restarts)]
    groups = {m: m // settings.restarts for m in range(len(specs))}
    fits = fit_many(fixed, specs, settings.max_iter, settings.tol, z_cols, groups)
    best = {g: _best_by_k(fits[g * settings.restarts : (g + 1) * settings.restarts])[settings.k][3] for g in range(len(periods))}
    refined = refine_many(fixed, best, z_cols=z_cols, groups={g: g for g in best})
    fixed.unpersist()
    return {period: renumber([tuple(float(x) for x in c) for c in refined[g]]) for g, period in enumerate(periods)}


def assign_by_period(points: DataFrame, centres: dict[str, Centres], z_cols: tuple[str, ...] = Z_FEATURES) -> DataFrame:
    """Add ``cluster``, the nearest centre of the point's ``run_period``; points of periods without centres are left out."""
    rows = [(period, [(cluster, list(centre)) for cluster, centre in sorted(own.items())]) for period, own in centres.items()]
    table = points.sparkSession.createDataFrame(rows, "run_period string, centres array<struct<cluster: int, center: array<double>>>")

    def distance(centre: Column) -> Column:
        away = [F.col(z) - centre["center"][i] for i, z in enumerate(z_cols)]
        total = away[0] * away[0]
        for a in away[1:]:
            total = total + a * a
        return F.struct(total.alias("d2"), centre["cluster"].alias("cluster"))

    nearest = F.array_min(F.transform("centres", distance))["cluster"].alias("cluster")
    return points.join(F.broadcast(table), "run_period").select(*(points[c] for c in points.columns), nearest)


def elbow(points: DataFrame, settings: ClusteringSettings = ClusteringSettings(), z_cols: tuple[str, ...] = Z_FEATURES) -> DataFrame:
    """Least inertia over the seeded restarts for each k of ``settings.elbow_k`` (all fits run together)."""
    spark = points.sparkSession
    fixed = fit_points(points, z_cols)
    specs = [(k, settings.seed + i) for k in settings.elbow_k for i in range(settings.restarts)]
    best = _best_by_k(fit_many(fixed, specs, settings.max_iter, settings.tol, z_cols))
    fixed.unpersist()
    return spark.createDataFrame([(k, float(best[k][2])) for k in settings.elbow_k], "k int, inertia double")


def centres_from_rows(rows, period: str | None = None, dim: int = 3) -> Centres:
    """Validate stored centre rows ``(cluster, center)``: unique ids, all of length ``dim``."""
    centres: Centres = {}
    for r in rows:
        cid, centre = int(r["cluster"]), r["center"]
        if cid in centres:
            raise ValueError(f"cluster id {cid} is stored twice for period {period}")
        if centre is None or len(centre) != dim:
            raise ValueError(f"centre of cluster {cid} for period {period} does not have {dim} values")
        centres[cid] = tuple(float(x) for x in centre)
    if not centres:
        raise ValueError(f"no stored centres for period {period}")
    return centres


def stored_centres(model_centroids: DataFrame, period: str) -> Centres:
    """Centres stored for one training period (a bounded read: k rows)."""
    rows = model_centroids.where(F.col("run_period") == period).select("cluster", "center").collect()
    return centres_from_rows(rows, period)


# Reference SQL (DuckDB): current clusters from the stored baseline centres,
# three Lloyd updates and a final assignment, written out step by step.
def _assign_step_sql(points: str, centres: str) -> str:
    d2 = "(p.z_recency-c.x)*(p.z_recency-c.x)+(p.z_frequency-c.y)*(p.z_frequency-c.y)+(p.z_monetary-c.w)*(p.z_monetary-c.w)"
    return (
        f"SELECT p.CustomerID, p.z_recency, p.z_frequency, p.z_monetary, first(c.cluster ORDER BY {d2}, c.cluster) AS cluster, "
        f"sqrt(min({d2})) AS distance FROM {points} p, {centres} c GROUP BY p.CustomerID, p.z_recency, p.z_frequency, p.z_monetary"
    )


def _update_step_sql(centres: str, assigned: str) -> str:
    return (
        f"SELECT c.cluster, coalesce(m.x, c.x) AS x, coalesce(m.y, c.y) AS y, coalesce(m.w, c.w) AS w FROM {centres} c "
        f"LEFT JOIN (SELECT cluster, avg(z_recency) AS x, avg(z_frequency) AS y, avg(z_monetary) AS w FROM {assigned} GROUP BY cluster) m "
        "ON c.cluster = m.cluster"
    )


def _fixed_start_ctes() -> str:
    from segmentkit.operators.features import Z_FEATURES_SQL

    parts = [
        f"z AS ({Z_FEATURES_SQL})",
        "c0 AS (SELECT cluster, center[1] AS x, center[2] AS y, center[3] AS w FROM model_centroids "
        "WHERE run_period = (SELECT min(run_period) FROM segment_baseline))",
    ]
    for i in range(1, 4):
        parts.append(f"a{i} AS ({_assign_step_sql('z', f'c{i - 1}')})")
        parts.append(f"c{i} AS ({_update_step_sql(f'c{i - 1}', f'a{i}')})")
    parts.append(f"a4 AS ({_assign_step_sql('z', 'c3')})")
    return "WITH " + ",\n".join(parts)


FIXED_START_CTES_SQL = _fixed_start_ctes()
KMEANS_FIXED_START_SQL = (
    FIXED_START_CTES_SQL
    + "\nSELECT a4.CustomerID, a4.cluster, c3.x AS c_recency, c3.y AS c_frequency, c3.w AS c_monetary FROM a4 JOIN c3 ON a4.cluster = c3.cluster"
)
KMEANS_ASSIGN_SQL = FIXED_START_CTES_SQL + "\nSELECT CustomerID, cluster, distance FROM a1"
