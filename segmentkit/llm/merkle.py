"""A manifest of a dataset as a hash tree: one digest vouches for every row, and a short proof ties a row to it.

Rows are grouped into trees (say, one per language); the roots of these trees are the leaves of one more tree,
whose root is the digest of the dataset. Every ``FANOUT`` consecutive nodes, or what remains at the end, have one
parent: the SHA-256 of their digests, which are written as lower-case hexadecimal text everywhere.

A tree is built in aligned blocks of ``FANOUT ** LEVELS`` nodes, each by one task, whose roots are the nodes of the next
round. A builder appends each node to its block's log when it completes it, children before parents (postorder). A node's place
in the log follows from the sizes of the subtrees before it, so proofs are read from the log without pointers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS
_ORDER = ["tree", "id", "name", "leaf", "changed"]
_LOG = "tree string, block long, total long, nodes string, root string, rows array<struct<id:long,name:string,changed:string>>"
_PATH = "array<struct<left:string,right:string>>"
_ROW_TYPE = pa.struct([("id", pa.int64()), ("name", pa.string()), ("changed", pa.string())])
_PATH_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: str) -> str:
    """SHA-256 of a text, as lower-case hexadecimal text."""
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """A row's digest over its columns, each written as its number of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def height(nodes: int) -> int:
    """Levels above ``nodes`` leaves until one node remains."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete: children before their parent, the root last."""
    log, waiting = [], [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < levels and (len(waiting[level]) == FANOUT or i == len(leaves)):
            node = digest("".join(waiting[level]))
            waiting[level].clear()
            level += 1
            waiting[level].append(node)
            log.append(node)
    return log


def log_place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with ``leaves`` leaves holds the node ``index`` of a level.

    A node is written right after its last leaf and the nodes between the two; before that leaf lie
    the leaves on its left and all parents that these complete.
    """
    last = min((index + 1) * FANOUT**level, leaves) - 1
    place, complete = last + level, last // FANOUT
    while complete:
        place, complete = place + complete, complete // FANOUT
    return place


def proofs(log: str, leaves: int, levels: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a log its siblings on the way up: for every level those on its left and on its right, joined."""
    size, nodes, count = len(digest("")), [], leaves
    for level in range(levels):
        places = [log_place(level, i, leaves) * size for i in range(count)]
        nodes.append([log[p : p + size] for p in places])
        count = -(-count // FANOUT)
    for leaf in range(leaves):
        path, at = [], leaf
        for row in nodes:
            run = at - at % FANOUT
            path.append(("".join(row[run:at]), "".join(row[at + 1 : run + FANOUT])))
            at //= FANOUT
        yield path


def folded(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    return reduce(lambda node, sides: digest(sides[0] + node + sides[1]), path, leaf)


def _numbered(leaves: DataFrame) -> DataFrame:
    """The leaves with ``at``, their place in their tree, and ``total``, the number of the tree's leaves.

    Rows are sorted over all tasks. Each task numbers its own, and one row per task and tree says how many come before.
    """
    ordered = leaves.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).withColumn("place", F.monotonically_increasing_id())
    stored = ordered.withColumn("part", F.shiftright("place", 33)).checkpoint()  # ranges are drawn from a sample, and both uses below must see the same
    runs = stored.groupBy(F.col("tree").alias("run_tree"), F.col("part").alias("run_part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count"))
    tree = Window.partitionBy("run_tree")
    before = F.coalesce(F.sum("count").over(tree.orderBy("run_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select("run_tree", "run_part", (before - F.col("first")).alias("shift"), F.sum("count").over(tree).alias("total"))
    joined = stored.join(shifts, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
    return joined.select(*_ORDER, (F.col("place") + F.col("shift")).alias("at"), "total")


def _build(numbered: DataFrame) -> DataFrame:
    """One log for each block of leaves."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        tree, at, total = (table.column(c)[0].as_py() for c in ("tree", "at", "total"))
        log = append_log(table.column("leaf").to_pylist(), min(LEVELS, height(total)))
        rows = pa.array([table.select(["id", "name", "changed"]).to_pylist()], pa.list_(_ROW_TYPE))
        columns = [pa.array([tree], pa.string()), pa.array([at // BLOCK]), pa.array([total]), pa.array(["".join(log)]), pa.array([log[-1]]), rows]
        return pa.table(columns, ["tree", "block", "total", "nodes", "root", "rows"])

    return numbered.groupBy("tree", F.expr(f"at div {BLOCK}")).applyInArrow(build, _LOG)


def _rounds(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Stores the logs of all rounds: the roots of one round's blocks are the leaves of the next, until each tree is one block."""
    spark, numbered, rounds = leaves.sparkSession, _numbered(leaves), []
    while True:
        path = f"{folder}/round-{len(rounds)}"
        _build(numbered).write.parquet(path)
        rounds.append(spark.read.schema(_LOG).parquet(path))
        above = rounds[-1].where(f"total > {BLOCK}")
        if above.isEmpty():
            return rounds
        none = F.lit(None)
        numbered = above.select(
            "tree", none.cast("long").alias("id"), none.cast("string").alias("name"), F.col("root").alias("leaf"), none.cast("string").alias("changed"),
            F.col("block").alias("at"), F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total"),
        )


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    return reduce(DataFrame.unionByName, [logs.where(f"total <= {BLOCK}").select("tree", "root") for logs in rounds])


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[str], list[list[tuple[str, str]]]]]:
    """For each log row its leaves and their siblings all the way up to the dataset's root."""
    size = len(digest(""))
    for batch in batches:
        for start in range(batch.num_rows):
            row = batch.slice(start, 1).to_pylist()[0]
            count, above = len(row["rows"]), [(s["left"], s["right"]) for s in row["above"]]
            places = [log_place(0, i, count) * size for i in range(count)]
            paths = [path + above for path in proofs(row["nodes"], count, min(LEVELS, height(row["total"])))]
            yield row, [row["nodes"][p : p + size] for p in places], paths


def _nodes(logs: DataFrame) -> DataFrame:
    """``node_tree, node, name, leaf, path`` for every leaf of the logs."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, leaves, paths in _leaf_paths(batches):
            first = row["block"] * BLOCK
            steps = pa.array([[{"left": a, "right": b} for a, b in path] for path in paths], _PATH_TYPE)
            names = pa.array([r["name"] for r in row["rows"]], pa.string())
            columns = [pa.array([row["tree"]] * len(leaves), pa.string()), pa.array(range(first, first + len(leaves)), pa.int64()), names, pa.array(leaves), steps]
            yield pa.RecordBatch.from_arrays(columns, ["node_tree", "node", "name", "leaf", "path"])

    return logs.mapInArrow(expand, f"node_tree string, node long, name string, leaf string, path {_PATH}")


def _with_way_up(rounds: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The first round's logs with ``subroot`` and ``above``, the siblings from a block's root up to the dataset's root.

    ``trees`` has for each tree ``top_tree, subroot`` and ``top``, the siblings from its root up.
    """
    nodes = None
    for logs in reversed(rounds):
        known = logs.join(trees, F.col("tree").eqNullSafe(F.col("top_tree")))
        if nodes is not None:
            known = known.join(nodes.drop("name", "leaf"), F.col("tree").eqNullSafe(F.col("node_tree")) & (F.col("block") == F.col("node")), "left")
        above = F.col("top") if nodes is None else F.coalesce("path", "top")
        found = known.select(*logs.columns, "subroot", above.alias("above"))
        nodes = _nodes(found) if logs is not rounds[0] else None
    return found


def manifest(leaves: DataFrame, folder: str) -> DataFrame:
    """Builds the tree over the rows ``tree, id, leaf, changed`` and proves each of them.

    ``leaf`` is a row's digest; ``changed`` is the digest of what the row holds now, or null if that is the same. The rows of a
    tree (null is a tree too) ascend by ``id``, null first, then by digest; repeated rows stay. Trees ascend by the bytes of
    their names, null first. Returns ``id, leaf, subroot, root, proof_sha256, folded_root, verified``: the roots of
    the row's tree and of the dataset, the digest of all siblings from the leaf up, the root that follows from the
    row's present digest and these siblings, and whether it is the dataset's. An empty table gives no rows. The
    logs are stored in ``folder``, which must be new and within reach of all machines.
    """
    none = F.lit(None).cast("string")
    rounds = _rounds(leaves.select("tree", "id", none.alias("name"), "leaf", "changed"), f"{folder}/rows")
    trees = _roots(rounds).select(none.alias("tree"), F.lit(None).cast("long").alias("id"), F.col("tree").alias("name"), F.col("root").alias("leaf"), none.alias("changed"))
    upper = _rounds(trees, f"{folder}/trees")
    found = _roots(upper).first()
    root = found.root if found else None
    top = _roots(upper).select(F.col("tree").alias("top_tree"), F.col("root").alias("subroot"), F.array().cast(_PATH).alias("top"))
    ways = _nodes(_with_way_up(upper, top)).select(F.col("name").alias("top_tree"), F.col("leaf").alias("subroot"), F.col("path").alias("top")).checkpoint()

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, own, paths in _leaf_paths(batches):
            now = [r["changed"] or leaf for r, leaf in zip(row["rows"], own, strict=True)]
            roots = [folded(leaf, path) for leaf, path in zip(now, paths, strict=True)]
            columns = {
                "id": pa.array([r["id"] for r in row["rows"]], pa.int64()),
                "leaf": own,
                "subroot": [row["subroot"]] * len(own),
                "root": [root] * len(own),
                "proof_sha256": [digest("".join(a + b for a, b in path)) for path in paths],
                "folded_root": roots,
                "verified": [r == root for r in roots],
            }
            yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _with_way_up(rounds, ways).mapInArrow(prove, schema)
