"""Mean silhouette (Euclidean, not squared distances) of a labelled point set.

For each point, a is the mean distance to the rest of its cluster and b the
least mean distance to another cluster; s = (b - a) / max(a, b), 0 for a
singleton cluster or when a = b = 0.

Exact: every pair counts, but not every pair is visited. Customers are placed in cells of near ones, and each cell is summed up
in a few weighted nodes. A group of cells meets in one task with the customers of the cells around it; all others
reach it as nodes (see ``distance_sums``). Sums so found are right to about seven digits. Where
that leaves the fourth decimal of the mean open, finer nodes settle it. Work grows little faster than n; the number of cells is bounded,
and with it what the Spark driver holds.

Sampled: at most ``max_anchors`` anchors, the customers with the smallest
hash of their id (so the same customers are chosen whenever present), are
shipped to every task; each task streams its points once and returns
per-anchor partial sums.  Linear in n.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.numeric import round_half_even
from segmentkit.functions.shipping import ship_with_tasks
from segmentkit.operators.distance_sums import Box, cells_for, distance_sums, far_and_near, join_halves, split_evenly
from segmentkit.operators.distance_sums import summarise as summarise_box
from segmentkit.settings import Z_FEATURES

ship_with_tasks(__name__)

BLOCK_SIZE = 1000
MOST_CELLS, MOST_GROUPS = 1024, 32
MOST_AROUND = 300  # a group with more cells around it is halved, so that no task gets most of the customers
PARTITIONS_PER_GROUP = 8
MOST_CLUSTERS = 20  # of the labellings that are judged together; every node carries a weight for each
PLACED_SAMPLE = 65_536  # points that decide where cells are split, not what is summed
NODE_ORDERS = (6, 10)
OPEN_ROUNDING = 1e-6  # more than the first order's error in the mean
_TILE = 2000


def _cluster_ids(labelled: DataFrame, label_col: str) -> list[int]:
    ids = [r[0] for r in labelled.select(label_col).distinct().collect()]
    return sorted(int(i) for i in ids if i is not None)


def _sum_schema(k_max: int) -> str:
    cols = ", ".join([f"s{c} double" for c in range(k_max)] + [f"c{c} bigint" for c in range(k_max)])
    return f"CustomerID string, own int, {cols}"


def _tile_sums(anchor_z: np.ndarray, ref_z: np.ndarray, ref_labels: np.ndarray, k_max: int) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor and cluster: sum of distances to the references, and reference counts."""
    sums = np.zeros((len(anchor_z), k_max))
    counts = np.bincount(ref_labels, minlength=k_max).astype(np.int64)
    for start in range(0, len(ref_z), _TILE):
        r = ref_z[start : start + _TILE]
        lab = ref_labels[start : start + _TILE]
        d2 = np.zeros((len(anchor_z), len(r)))
        for dim in range(anchor_z.shape[1]):
            diff = anchor_z[:, dim][:, None] - r[:, dim][None, :]
            d2 += diff * diff
        dist = np.sqrt(d2)
        onehot = np.zeros((len(r), k_max))
        onehot[np.arange(len(r)), lab] = 1.0
        sums += dist @ onehot
    return sums, counts


def _frame(ids, own, sums, counts, k_max) -> pd.DataFrame:
    data = {"CustomerID": ids, "own": own.astype(np.int32)}
    for c in range(k_max):
        data[f"s{c}"] = sums[:, c]
    for c in range(k_max):
        data[f"c{c}"] = np.full(len(ids), counts[c], dtype=np.int64) if counts.ndim == 1 else counts[:, c]
    return pd.DataFrame(data)


def _finish(sums: DataFrame, k_max: int, label_count: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per-anchor a, b and s from accumulated sums; then the mean over anchors (per ``keys``)."""
    per_anchor = sums.groupBy(*keys, "CustomerID", "own").agg(
        *[F.sum(f"s{c}").alias(f"s{c}") for c in range(k_max)], *[F.sum(f"c{c}").alias(f"c{c}") for c in range(k_max)]
    )
    own_sum = F.lit(0.0)
    own_cnt = F.lit(0).cast("bigint")
    for c in range(k_max):
        own_sum = F.when(F.col("own") == c, F.col(f"s{c}")).otherwise(own_sum)
        own_cnt = F.when(F.col("own") == c, F.col(f"c{c}")).otherwise(own_cnt)
    others = [F.when((F.col("own") != c) & (F.col(f"c{c}") > 0), F.col(f"s{c}") / F.col(f"c{c}")) for c in range(k_max)]
    b = F.least(*others) if len(others) > 1 else others[0]
    scored = per_anchor.select(
        *keys, "CustomerID", F.when(own_cnt > 1, own_sum / (own_cnt - 1)).alias("a"), b.alias("b"), own_cnt.alias("own_cnt")
    ).select(
        *keys,
        F.when((F.col("own_cnt") <= 1) | (F.greatest("a", "b") == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
        .alias("s"),
    )
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("anchors"), F.avg("s").alias("mean_s"))


def _validate_labels(n: int, ids: list[int]) -> None:
    if len(ids) < 2 or len(ids) > n - 1:
        raise ValueError(f"silhouette needs 2 to n-1 clusters; got {len(ids)} clusters for {n} points")
    if ids[0] < 0:
        raise ValueError("cluster ids must be non-negative")


def exact_silhouette(labelled: DataFrame, label_col: str = "cluster", z_cols: tuple[str, ...] = Z_FEATURES, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row ``n, silhouette`` (rounded half to even at 4 decimals) over every pair of points; ``block_size`` is a cell's least size."""
    n, found = _exact_means(labelled, (label_col,), z_cols, block_size)
    if found[label_col] is None:
        _validate_labels(n, _cluster_ids(labelled, label_col))
    found = labelled.sparkSession.createDataFrame([(n, found[label_col])], "n bigint, mean_s double")
    return found.select("n", round_half_even(F.col("mean_s"), 4).alias("silhouette"))


def exact_silhouettes(labelled: DataFrame, label_cols: tuple[str, ...], z_cols: tuple[str, ...] = Z_FEATURES, block_size: int = BLOCK_SIZE) -> dict[str, float | None]:
    """The silhouette of each labelling of the same points, as ``exact_silhouette`` finds it; None where the labels allow none.

    The distances are found once for several labellings.
    """
    _, found = _exact_means(labelled, label_cols, z_cols, block_size)
    rows = labelled.sparkSession.createDataFrame(list(found.items()), "label string, mean_s double")
    return {r["label"]: r["silhouette"] for r in rows.select("label", round_half_even(F.col("mean_s"), 4).alias("silhouette")).collect()}


@dataclass
class _Labelling:
    """One labelling of the points: its column, cluster ids and the clusters' sizes."""

    column: str
    ids: list[int]
    members: np.ndarray


def _exact_means(labelled: DataFrame, label_cols: tuple[str, ...], z_cols: tuple[str, ...], block_size: int) -> tuple[int, dict[str, float | None]]:
    """The number of points, and the mean of s for each labelling that has 2 to n - 1 clusters."""
    columns = {label: f"own{i}" for i, label in enumerate(label_cols)}
    own = [F.col(label).cast("int").alias(column) for label, column in columns.items()]
    grouped = labelled.groupBy(*own, *z_cols).agg(F.count(F.lit(1)).alias("copies"))
    pts = grouped.coalesce(labelled.sparkSession.sparkContext.defaultParallelism).persist()  # leaves no files behind
    try:
        return _means_of_points(pts, columns, z_cols, block_size)
    finally:
        pts.unpersist()


def _means_of_points(pts: DataFrame, columns: dict[str, str], z_cols: tuple[str, ...], block_size: int) -> tuple[int, dict[str, float | None]]:
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("id")) for c in columns.values()))).alias("label")
    sizes = pts.select(each, "copies").groupBy("label.column", "label.id").agg(F.sum("copies").alias("members"), F.count(F.lit(1)).alias("different"))
    clusters: dict[str, dict] = {c: {} for c in columns.values()}
    for r in sizes.collect():  # one row per cluster
        clusters[r["column"]][r["id"]] = r
    first = clusters["own0"].values()
    n, different = sum(r["members"] for r in first), sum(r["different"] for r in first)
    found: dict[str, float | None] = dict.fromkeys(columns)
    waiting = {}
    for label, column in columns.items():
        ids = sorted(i for i in clusters[column] if i is not None)
        if 2 <= len(ids) <= n - 1 and ids[0] >= 0:
            waiting[label] = _Labelling(column, ids, np.array([clusters[column][i]["members"] for i in ids], dtype=float))
    for order in NODE_ORDERS:
        for labels in _batches(waiting):
            totals = _total_scores(pts, z_cols, [waiting[label] for label in labels], different, block_size, order)
            found |= {label: total / n for label, total in zip(labels, totals)}
        waiting = {label: held for label, held in waiting.items() if abs(found[label] * 1e4 % 1 - 0.5) <= OPEN_ROUNDING * 1e4}
    return n, found


def _batches(labellings: dict[str, _Labelling]) -> list[list[str]]:
    """Labellings that are judged together, with at most ``MOST_CLUSTERS`` clusters in all unless one alone has more."""
    batches: list[list[str]] = []
    held = MOST_CLUSTERS
    for label, labelling in labellings.items():
        if not batches or held + len(labelling.ids) > MOST_CLUSTERS:
            batches.append([])
            held = 0
        batches[-1].append(label)
        held += len(labelling.ids)
    return batches


def _total_scores(pts: DataFrame, z_cols: tuple[str, ...], labellings: list[_Labelling], different: int, block_size: int, order: int) -> list[float]:
    """For each labelling, the sum of s over all points, which are given once each with their number of ``copies``."""
    zc, owns = list(z_cols), [labelling.column for labelling in labellings]
    starts = np.cumsum([0, *(len(labelling.ids) for labelling in labellings)])
    k = int(starts[-1])
    share = -(-different // PLACED_SAMPLE)
    drawn = pts.where(F.pmod(F.xxhash64(*zc), F.lit(share)) == 0).select(*zc).toPandas().to_numpy(float)
    splits = split_evenly(drawn, min(MOST_CELLS, cells_for(different, block_size)))

    def place(batches):
        for pdf in batches:
            yield pdf.assign(cell=splits.cell_of(pdf[zc].to_numpy(float)))

    def weights_of(pdf: pd.DataFrame) -> np.ndarray:
        weights = np.zeros((len(pdf), k))
        for start, labelling in zip(starts, labellings):
            weights[np.arange(len(pdf)), start + np.searchsorted(labelling.ids, pdf[labelling.column])] = pdf["copies"]
        return weights

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        z = pdf[zc].to_numpy(float)
        box = summarise_box(z, weights_of(pdf), z.min(axis=0), z.max(axis=0), order)
        return pd.DataFrame({"cell": pdf["cell"].iloc[:1], **{part: [getattr(box, part).tobytes()] for part in ("low", "high", "nodes", "weights")}})

    placed = pts.select(*owns, *zc, "copies").mapInPandas(place, f"{', '.join(f'{o} int' for o in owns)}, {', '.join(f'{z} double' for z in zc)}, copies bigint, cell bigint")
    rows = placed.groupBy("cell").applyInPandas(summarise, "cell bigint, low binary, high binary, nodes binary, weights binary").collect()
    cells = {r["cell"]: Box(*(np.frombuffer(r[part]).reshape(shape) for part, shape in (("low", -1), ("high", -1), ("nodes", (-1, len(zc))), ("weights", (-1, k))))) for r in rows}
    boxes = join_halves(cells, order)
    step = max(0, len(splits.dim).bit_length() - MOST_GROUPS.bit_length())
    waiting = {g: [c for c in cells if c >> step == g] for g in {c >> step for c in cells}}
    far, meetings = {}, []
    while waiting:
        away, near = far_and_near(boxes, set(cells), waiting)
        wide = [g for g in waiting if len(near[g]) > MOST_AROUND and len(waiting[g]) > 1]
        far |= {g: away[g] for g in waiting if g not in wide}
        meetings += [(c, g, c in waiting[g]) for g in waiting if g not in wide for c in near[g]]
        halves = {h: [c for c in waiting[g] if c >> (c.bit_length() - h.bit_length()) == h] for g in wide for h in (2 * g, 2 * g + 1)}
        waiting = {h: held for h, held in halves.items() if held}
    boxes = {i: boxes[i] for i in set().union(*far.values())}

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        away = [boxes[i] for i in far[int(pdf["task_group"].iloc[0])]]
        others = np.concatenate([pdf[zc].to_numpy(float), *(b.nodes for b in away)])
        weights = np.concatenate([weights_of(pdf), *(b.weights for b in away)])
        asking = np.zeros(len(others), dtype=bool)
        asking[: len(pdf)] = pdf["home"]
        all_sums = distance_sums(asking, others, weights, order)
        home = pdf[pdf["home"]]
        each, totals = np.arange(len(home)), []
        for start, labelling in zip(starts, labellings):
            members, own = labelling.members, np.searchsorted(labelling.ids, home[labelling.column])
            sums = all_sums[:, start : start + len(members)]
            a = sums[each, own] / np.maximum(members[own] - 1, 1)
            means = sums / members
            means[each, own] = np.inf
            b = means.min(axis=1)
            most = np.maximum(a, b)
            s = np.where((members[own] > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0.0)
            totals.append(float(s @ home["copies"]))
        return pd.DataFrame([totals], columns=owns)

    around = F.broadcast(pts.sparkSession.createDataFrame(meetings, "cell bigint, task_group bigint, home boolean"))
    # Many more partitions than groups, so that seldom two groups share a task.
    groups = placed.join(around, "cell").repartition(PARTITIONS_PER_GROUP * len(far), "task_group").groupBy("task_group")
    return list(groups.applyInPandas(score, ", ".join(f"{o} double" for o in owns)).agg(*(F.sum(o) for o in owns)).first())


def anchor_order():
    """Stable anchor choice: a hash of the id that depends on nothing else."""
    return [F.xxhash64("CustomerID"), F.col("CustomerID")]


def sampled_silhouette(labelled: DataFrame, label_col: str = "cluster", z_cols: tuple[str, ...] = Z_FEATURES, max_anchors: int = 2000) -> DataFrame:
    """One row ``n, anchors, is_exact, silhouette``: s averaged over hash-chosen anchors.

    Each anchor's a and b use all points.
    """
    pts = labelled.select("CustomerID", F.col(label_col).cast("int").alias("own"), *z_cols)
    n = pts.count()
    ids = _cluster_ids(pts, "own")
    _validate_labels(n, ids)
    k_max = ids[-1] + 1
    chosen = pts.orderBy(*anchor_order()).limit(max_anchors).collect()  # bounded by max_anchors
    a_ids = np.array([r["CustomerID"] for r in chosen], dtype=object)
    a_own = np.array([r["own"] for r in chosen], dtype=np.int32)
    a_z = np.array([[r[z] for z in z_cols] for r in chosen], dtype=float).reshape(len(chosen), len(z_cols))
    zc = list(z_cols)

    def partial(batches):
        sums = np.zeros((len(a_z), k_max))
        counts = np.zeros(k_max, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            s, c = _tile_sums(a_z, pdf[zc].to_numpy(float), pdf["own"].to_numpy(np.int64), k_max)
            sums += s
            counts += c
        yield _frame(a_ids, a_own, sums, counts, k_max)

    sums = pts.mapInPandas(partial, _sum_schema(k_max))
    result = _finish(sums, k_max, len(ids))
    return result.select(
        F.lit(n).cast("bigint").alias("n"),
        F.col("anchors").cast("bigint"),
        (F.col("anchors") == F.lit(n)).alias("is_exact"),
        round_half_even(F.col("mean_s"), 4).alias("silhouette"),
    )


def _silhouette_sql() -> str:
    from segmentkit.operators.kmeans import FIXED_START_CTES_SQL

    return (
        FIXED_START_CTES_SQL
        + """,
pair_sums AS (
  SELECT a.CustomerID, a.cluster AS own, b.cluster AS other,
         sum(sqrt((a.z_recency-b.z_recency)^2 + (a.z_frequency-b.z_frequency)^2 + (a.z_monetary-b.z_monetary)^2)) AS s,
         count(*) AS c
  FROM a4 a, a4 b WHERE a.CustomerID <> b.CustomerID GROUP BY a.CustomerID, a.cluster, b.cluster),
per_point AS (
  SELECT CustomerID, max(CASE WHEN own = other THEN s / c END) AS a, min(CASE WHEN own <> other THEN s / c END) AS b,
         max(CASE WHEN own = other THEN c END) AS mates
  FROM pair_sums GROUP BY CustomerID)
SELECT count(*) AS n,
       round_even(avg(CASE WHEN mates IS NULL OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) * 10000, 0) / 10000 AS silhouette
FROM per_point"""
    )


# Reference SQL (DuckDB): exact mean silhouette of the current clusters over all pairs.
SILHOUETTE_SQL = _silhouette_sql()
