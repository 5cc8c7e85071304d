"""A dataset manifest: hash trees over all rows, and proofs for single rows.

Each row is a leaf. Leaves of a group (say, a source) are ordered, and every
three consecutive nodes become one until a single one remains. The groups' roots
are the leaves of one more such tree, whose root stands for the whole dataset.

A tree is built in aligned blocks of ``BLOCK`` leaves. The task that builds a
block appends its nodes to a log when they are complete, children before parents
(postorder). Since the sizes of all subtrees before a node follow from the number
of leaves, so does its place in the log: ``log_position`` finds the siblings that
a proof needs without a search. The blocks' tops are the leaves of the next layer.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.common import saved

ARITY = 3
BLOCK_HEIGHT = 5
BLOCK = ARITY ** BLOCK_HEIGHT

PATH = "array<struct<before: string, after: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256, as hex text, of the values one after the other: ``-`` for null,
    else the length in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def log_position(level: int, node: int, leaves: int, height: int) -> int:
    """Where a log of a tree of ``leaves`` leaves has a node, given its level
    (0: leaves) and its number there."""
    end = min((node + 1) * ARITY ** level, leaves)
    below = sum(-(-end // ARITY ** m) for m in range(level + 1))
    return below + sum(node // ARITY ** m for m in range(1, height - level + 1)) - 1


def height_of(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while ARITY ** height < leaves:
        height += 1
    return height


def node_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < height and len(waiting[level]) == ARITY:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        add(level + 1, sha256("".join(children).encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, the place within the ``tree`` by ``order``, and
    ``leaves``, the size of the tree. A large tree is spread over partitions."""
    placed = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("id", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("id", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    parts = parts.select(F.col("tree").alias("of_tree"), "part", "first", F.sum("n").over(whole).alias("leaves"),
                         (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    return (placed.join(parts, placed["tree"].eqNullSafe(parts["of_tree"]) & (part == parts["part"]))
            .withColumn("at", F.col("id") - F.col("first") + F.col("before")).drop("id", "of_tree", "part", "first", "before"))


@dataclass(frozen=True)
class Forest:
    """The layers of several trees, each with its leaves and the logs of its
    blocks, and ``roots``: tree, digest."""

    layers: list[tuple[DataFrame, DataFrame]]
    roots: DataFrame


def build_forest(rows: DataFrame, order: list[str]) -> Forest:
    """The trees over ``rows``, which have a ``tree``, a ``digest`` and other
    columns; leaves stand by ``order``."""
    leaves, layers = _positions(rows, order), []
    tree = leaves.schema["tree"].dataType.simpleString()

    def build(block: pa.Table) -> pa.Table:
        digests = block.select(["at", "digest"]).sort_by("at").column("digest").to_pylist()
        blocks = -(-block.column("leaves")[0].as_py() // BLOCK)
        log = node_log(digests, BLOCK_HEIGHT if blocks > 1 else height_of(len(digests)))
        return pa.table({"tree": block.column("tree")[:1], "at": block.column("block")[:1], "leaves": pa.array([blocks]),
                         "digest": log[-1:], "log": pa.array([log], pa.list_(pa.string()))})

    while True:
        leaves = leaves.withColumn("block", F.floor(F.col("at") / BLOCK))
        logs = saved(leaves.select("tree", "at", "leaves", "digest", "block").groupBy("tree", "block").applyInArrow(
            build, f"tree {tree}, at long, leaves long, digest string, log array<string>"), "node-logs")
        layers.append((leaves, logs))
        leaves = logs.drop("log")
        if not logs.where("leaves > 1").limit(1).count():
            return Forest(layers, leaves.select("tree", "digest"))


def block_paths(log: list[str], places: np.ndarray, height: int, rest: list[dict[str, str]]) -> pa.ListArray:
    """The path of each leaf of a block, whose places are given and whose nodes
    ``log`` holds. ``rest`` is the way on from the block's top."""
    n = len(places)
    before, after, steps = [], [], []
    for level in range(height):
        count = -(-n // ARITY ** level)
        steps.append(len(before) + places // ARITY ** level)
        for node in range(count):
            first = node - node % ARITY
            left, right = (["".join(log[log_position(level, i, n, height)] for i in side)]
                           for side in (range(first, node), range(node + 1, min(first + ARITY, count))))
            before += left
            after += right
    for step in rest:
        steps.append(np.full(n, len(before)))
        before.append(step["before"])
        after.append(step["after"])
    taken = pa.array(np.stack(steps, 1).ravel() if steps else [], pa.int64())
    siblings = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(taken) for side in (before, after)],
                                          names=["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(steps), pa.int32()), siblings)


def with_paths(forest: Forest, above: DataFrame) -> DataFrame:
    """The rows of a forest with ``path``, the siblings of each node from the leaf
    to the root, as those before and after it. ``above`` has a row per tree with
    a path that goes on from its root; its other columns are added to each row."""
    extra = [f for f in above.schema if f.name not in ("tree", "path")]
    names = [f.name for f in extra]

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        height = height_of(len(rows)) if rows.column("leaves")[0].as_py() <= BLOCK else BLOCK_HEIGHT
        path = block_paths(block.column("log")[0].as_py(), rows.column("at").to_numpy() % BLOCK, height,
                           block.column("path")[0].as_py())
        rows = rows.drop_columns("block").append_column("path", path)
        for name in names:
            rows = rows.append_column(name, pa.repeat(block.column(name)[0], len(rows)))
        return rows

    above = above.withColumn("at", F.lit(0).cast("long"))
    for leaves, logs in reversed(forest.layers):
        known = logs.alias("l").join(above.alias("a"), F.expr("l.tree <=> a.tree and l.at = a.at")).select(
            "l.tree", F.col("l.at").alias("block"), "l.log", "a.path", *[f"a.{name}" for name in names])
        kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name != "block"]
        kinds += [f"path {PATH}", *[f"`{f.name}` {f.dataType.simpleString()}" for f in extra]]
        above = leaves.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(prove, ", ".join(kinds))
    return above.drop("at", "leaves")


def dataset_proofs(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows``, which have a ``digest``, with ``subroot`` (of their group), ``root``
    (of all) and ``path``, which leads from the row's digest to the root.

    Groups stand by name, null first. Rows of a group stand by ``order``, then by
    digest, so equal rows may change places without a change of the roots. An
    empty table gives no rows, and a single row is its own root.
    """
    # Written first, since ordering rows reads them twice and digests may be costly.
    groups = build_forest(saved(rows.withColumnRenamed(group, "tree"), "digests"), [*order, "digest"])
    whole = build_forest(groups.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    top = whole.roots.select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    above = with_paths(whole, top).select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return with_paths(groups, above).withColumnRenamed("tree", group)


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def root_from(digest: Column, path: Column) -> Column:
    """The root that a row's digest and the siblings of its path lead to."""
    return F.aggregate(path, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))
