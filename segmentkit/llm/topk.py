"""Exact search for the most similar vectors by inner product, over every vector.

Vectors are treated as sparse rows of integer weights. Within a tile of candidates
the weights are kept as postings per component; a query adds its weight times each
posting to a dense array of scores, component by component, and the highest scores
are picked by partial selection. The best of each tile are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 5
TILE_CANDIDATES = 8192
TILE_QUERIES = 4096
_QUERY_STEP = 64


def integer_weights(embedding: Column, scale: int = 256) -> Column:
    """Each component x as ``floor(scale * x)``; null for vectors that are null or hold null or non-finite components."""
    doubled = F.transform(embedding, lambda x: x.cast("double"))
    usable = F.forall(doubled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(doubled, lambda x: F.floor(x * scale).cast("long")))


def _postings(rows: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each component, the rows whose weight there is not zero, and those weights."""
    owner, place = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([np.arange(len(r)) for r in rows])
    weight = np.concatenate(rows).astype(np.int64)
    used = np.flatnonzero(weight)
    order = used[np.argsort(place[used], kind="stable")]
    terms, starts = np.unique(place[order], return_index=True)
    ends = [*starts[1:], len(order)]
    return {int(t): (owner[order[a:b]], weight[order[a:b]]) for t, a, b in zip(terms, starts, ends, strict=True)}


def best_in_tile(queries: pd.DataFrame, candidates: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` candidates of one tile for each query; equal scores go to the smaller id, and no row finds its own id."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in columns})
    candidates = candidates.sort_values("id", kind="stable")
    ids, postings, found = candidates["id"].to_numpy(np.int64), _postings(list(candidates["weights"])), []
    for start in range(0, len(queries), _QUERY_STEP):
        part = queries.iloc[start : start + _QUERY_STEP]
        scores = np.zeros((len(part), len(ids)), np.int64)
        for term, (rows, weights) in _postings(list(part["weights"])).items():
            if term in postings:
                held, posted = postings[term]
                for row, weight in zip(rows.tolist(), weights.tolist(), strict=True):
                    if len(held) == len(ids):
                        scores[row] += weight * posted
                    else:
                        scores[row, held] += weight * posted
        for query, row in zip(part["id"].tolist(), scores, strict=True):
            others = np.flatnonzero(ids != query)
            values = row[others]
            if len(values) > top:
                edge = np.partition(values, len(values) - top)[len(values) - top]
                above = np.flatnonzero(values > edge)
                chosen = np.concatenate([above, np.flatnonzero(values == edge)[: top - len(above)]])
            else:
                chosen = np.arange(len(values))
            found.append(np.stack([np.full(len(chosen), query), ids[others[chosen]], values[chosen]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=columns)


def most_similar(queries: DataFrame, candidates: DataFrame, top: int = TOP, tile_candidates: int = TILE_CANDIDATES, tile_queries: int = TILE_QUERIES) -> DataFrame:
    """The ``top`` candidates with the highest inner product for every query: ``query_id, rank, vec_id, score``.

    Both inputs have a unique ``id`` and ``weights``, an array of long that may
    differ in length between rows (missing components count as 0). Rows with null in either take no part. Equal
    scores rank by ascending id; a query never finds its own id. Every query meets
    every candidate, in tiles of bounded size, each of which is one task's group.
    """
    queries, candidates = (side.select("id", "weights").where("id is not null and weights is not null") for side in (queries, candidates))
    wide, deep = max(1, -(-candidates.count() // tile_candidates)), max(1, -(-queries.count() // tile_queries))
    tiles = [
        side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        for side, own, other, count, others in ((queries, "deep", "wide", deep, wide), (candidates, "wide", "deep", wide, deep))
    ]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_in_tile(left, right, top)

    found = tiles[0].groupBy("deep", "wide").cogroup(tiles[1].groupBy("deep", "wide")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
