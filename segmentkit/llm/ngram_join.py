"""Finds groups of documents whose word shingles overlap strongly (Jaccard similarity), exactly.

1. Documents with the same set of shingles are treated as one.
2. Linked sets share many of their smallest shingle hashes. Sets that share too few of them with
   any other set are settled; this leaves hardly more than true near-duplicates.
3. The rest is dealt into candidate groups that no link can leave, in tiles of bounded size.
4. Within a tile the sets, in a global order of shingles, form a prefix tree: a set is compared
   with whole branches at once, and a branch is left as soon as what remains can't make up for
   the shingles already missed.
5. The links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.components import connected_components
from segmentkit.llm.text import shingle_set
from segmentkit.operators.profiles import broadcast_if_small

BUCKET_BYTES = 1_500_000
# Up to this many ids of likely near-duplicates go to every executor (about 100 MB); beyond it the texts are shuffled to the ids.
BROADCAST_IDS = 4_000_000
TILE_SHINGLES = 400_000


def _least_shared(size: int, percent: int) -> int:
    """The fewest shingles that a set of this size shares with a linked set."""
    return -(-percent * size // 100)


def _needed(size: int, percent: int) -> int:
    """How many of its sent shingles a linked set has in common with its partner's.

    Grows no faster than the least shared number, as the filter's proof needs: the first
    ``needed`` common shingles, in order of hash, are then sent by both sets of any linked pair.
    """
    return _least_shared(size, percent) // 6 + 1


def _needed_column(size: Column, percent: int) -> Column:
    return F.floor(F.ceil(size * percent / F.lit(100)) / 6) + 1


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _described(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_id`` per document; a document without words has a set of its own."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingle_set(text, words)
                rows.append((doc, len(found), _set_id(found) if len(found) else xxhash.xxh3_64_intdigest(str(doc)) - 2**63))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id"])

    return documents.select("doc_id", "text").mapInPandas(describe, "doc_id long, n_shingles long, set_id long")


def _shared_counts(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id, shared``: how many of a set's smallest shingle hashes other sets have among theirs."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_BYTES))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            smallest: dict[int, np.ndarray] = {}
            for text in batch["text"]:
                found = shingle_set(text, words)
                if len(found):
                    smallest[_set_id(found)] = found[: len(found) - _least_shared(len(found), percent) + _needed(len(found), percent)]
            if smallest:
                shingle = np.concatenate(list(smallest.values()))
                owner = np.repeat(np.fromiter(smallest, np.int64, len(smallest)), [len(s) for s in smallest.values()])
                bucket = shingle % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[order], return_index=True)
                parts = zip(np.split(shingle[order], starts[1:]), np.split(owner[order], starts[1:]), strict=True)
                yield pd.DataFrame({"bucket": used.astype(np.int64), "data": [s.tobytes() + o.tobytes() for s, o in parts]})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(data, np.int64).reshape(2, -1) for data in rows["data"]]
        shingle, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.lexsort((owner, shingle))
        shingle, owner = shingle[order], owner[order]
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])])
        shingle, owner = shingle[new], owner[new]
        equal = shingle[1:] == shingle[:-1]
        ids, counts = np.unique(owner[np.concatenate([[False], equal]) | np.concatenate([equal, [False]])], return_counts=True)
        return pd.DataFrame({"set_id": ids, "shared": counts})

    sent = documents.select("text").mapInPandas(send, "bucket long, data binary")
    return sent.groupBy("bucket").applyInPandas(count, "set_id long, shared long").groupBy("set_id").agg(F.sum("shared").alias("shared"))


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Adds ``candidate`` to ``id, size, shingles``: linked sets have it in common.

    A linked pair shares one of the rarest shingles of both sets, as many as a set can lack and one more.
    Groups are joined through these, so text that many documents quote joins none.
    """
    single = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    counted = single.join(single.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")), "shingle")
    ordered = counted.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("found"))
    rarest = F.slice("found", F.lit(1), (F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)) + 1).cast("int"))
    shingle = [F.transform(part, lambda x: x["shingle"]) for part in (F.col("found"), F.filter(rarest, lambda x: x["sets"] > 1))]
    ordered = ordered.select("id", "size", shingle[0].alias("shingles"), shingle[1].alias("keys")).checkpoint()
    keys = ordered.select("id", F.explode("keys").alias("shingle"))
    edges = keys.join(keys.groupBy("shingle").agg(F.min("id").alias("first")), "shingle").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(edges).withColumnRenamed("component", "candidate")
    return ordered.select("id", "size", "shingles").join(groups, "id")


def link_in_tree(sets: list[np.ndarray], percent: int, groups: np.ndarray, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all sets connected by a Jaccard similarity of at least ``percent``, as pairs of positions.

    ``sets`` hold distinct shingle numbers in ascending order. Sets with the same number in ``groups`` count as joined already, and with
    ``parts`` only sets of different parts are compared. The sorted sets and the lengths of the prefixes that neighbours share make up the prefix tree.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    tree = [sets[i] for i in order]
    common = [0]
    for left, right in zip(tree, tree[1:]):
        short = min(len(left), len(right))
        differ = np.flatnonzero(left[:short] != right[:short])
        common.append(int(differ[0]) if len(differ) else short)
    root = {int(g): int(g) for g in groups}

    def top(group: int) -> int:
        while root[group] != group:
            root[group] = root[root[group]]
            group = root[group]
        return group

    links = []
    has = np.zeros(max((int(s[-1]) for s in tree if len(s)), default=0) + 1, bool)
    for i, own in enumerate(tree):
        has[own] = True
        # More foreign shingles than this push the union above what the set's own size can match.
        most_foreign = len(own) * (100 - percent) // percent
        path, shared, skip_below = np.empty(0, np.int64), 0, None
        for j in range(i + 1, len(tree)):
            shared = min(shared, common[j])
            if skip_below is not None and common[j] > skip_below:
                continue
            skip_below = None
            if top(int(groups[order[i]])) == top(int(groups[order[j]])) or (parts is not None and parts[order[i]] == parts[order[j]]):
                continue
            other = tree[j]
            before = path[shared - 1] if shared else 0
            path = np.concatenate([path[:shared], before + np.cumsum(~has[other[shared:]])])
            shared = len(other)
            if path[-1] > most_foreign:
                skip_below = int(np.searchsorted(path, most_foreign, "right"))
                continue
            equal = len(other) - int(path[-1])
            if 100 * equal >= percent * (len(own) + len(other) - equal):
                links.append((order[i], order[j]))
                root[top(int(groups[order[j]]))] = top(int(groups[order[i]]))
        has[own] = False
    return links


def _join_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """The links within each tile (``candidate, left, right``) as ``a, b``."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id").reset_index(drop=True)
        values, place, counts = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
        # Frequent shingles come first, so that copies share long branches from the root.
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -counts))] = np.arange(len(values))
        ends = np.cumsum(rows["size"].to_numpy())[:-1]
        numbered = [np.sort(s) for s in np.split(rank[place], ends)]
        cross = rows["part"].to_numpy() if rows["left"][0] != rows["right"][0] else None
        links = link_in_tree(numbered, percent, rows["joined"].to_numpy(), cross)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype=np.int64)

    # The rows come in order of their candidate groups; without this, all tiles of a group would stay in one task.
    spread = tiles.repartition("candidate", "left", "right")
    return spread.groupBy("candidate", "left", "right").applyInPandas(join, "a long, b long")


def _links(sets: DataFrame, percent: int, tile_shingles: int) -> DataFrame:
    """Enough links between the sets ``id, size, shingles`` to connect all that belong together."""
    groups = _candidate_groups(sets, percent).checkpoint()
    sizes = groups.groupBy("candidate").agg(F.ceil(F.sum("size") / tile_shingles).alias("tiles"), F.min("id").alias("pivot"))
    dealt = groups.join(sizes, "candidate").withColumn("part", F.pmod(F.xxhash64("id"), F.col("tiles")))
    # First every tile by itself, together with one set that all tiles of the group have: this settles groups of mutual copies.
    alone = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array("part"))
    single = dealt.withColumn("left", F.explode(alone)).withColumn("right", F.col("left")).withColumn("joined", F.col("id"))
    links = _join_tiles(single, percent).checkpoint()
    wide = dealt.where("tiles > 1")
    if wide.isEmpty():
        return links
    # Then every two tiles of the groups that are not yet of one piece.
    known = wide.join(connected_components(links).withColumnRenamed("component", "joined"), "id", "left").withColumn("joined", F.coalesce("joined", "id"))
    apart = known.groupBy("candidate").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low <> high").select("candidate")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda other: other != F.col("part"))
    pairs = known.join(apart, "candidate").withColumn("other", F.explode(others))
    pairs = pairs.withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
    return links.unionByName(_join_tiles(pairs, percent))


def similar_groups(documents: DataFrame, words: int, percent: int, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest
    ``doc_id`` that links lead to. A document with fewer words has one shingle, one
    without words none, and the latter is linked with nothing.
    """
    described = _described(documents, words).checkpoint()
    sets = described.where("n_shingles > 0 and doc_id is not null").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("id"))
    shared = _shared_counts(documents, words, percent)
    near = sets.join(shared, "set_id").where(F.col("shared") >= _needed_column(F.col("n_shingles"), percent)).select("id").checkpoint()

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, words).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "size": [len(f) for f in found], "shingles": found})

    ids = broadcast_if_small(near.withColumnRenamed("id", "doc_id"), BROADCAST_IDS)
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    likely = texts.mapInPandas(shingles, "id long, size long, shingles array<long>").dropDuplicates(["id"]).checkpoint()
    linked = connected_components(_links(likely, percent, tile_shingles))
    named = sets.join(linked, "id", "left").select("set_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return described.join(named, ["set_id", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
