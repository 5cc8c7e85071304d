"""Hash trees and proofs against a plain construction, level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from spillway.llm import jobs, manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        levels.append(nodes)
    return levels


def path(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        first = at - at % 3
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        at //= 3
    return steps


def test_log_positions_follow_from_the_number_of_leaves():
    for leaves in [1, 2, 3, 4, 8, 9, 10, 26, 27, 80, 81]:
        for height in {manifest.height_of(leaves), 4}:
            log = manifest.node_log([str(i) for i in range(leaves)], height)
            nodes, level = [str(i) for i in range(leaves)], 0
            while level <= height:
                assert [log[manifest.log_position(level, i, leaves, height)] for i in range(len(nodes))] == nodes
                nodes, level = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], level + 1
            assert len(log) == manifest.log_position(height, 0, leaves, height) + 1


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """doc_id to leaf, subroot, root, path and whether the trial change shows."""
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([record(r[0], r[2], r[3], r[4], r[1]) for r in groups[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    return {row[0]: (trees[s][0][i], trees[s][-1][0], top[-1][0], path(trees[s], i) + path(top, n),
                     zlib.crc32(str(row[0]).encode()) % 2 == 1 or "\n" not in (row[1] or ""))
            for n, s in enumerate(names) for i, row in enumerate(groups[s])}


def test_every_document_is_proved_and_changed_ones_are_not(spark, scratch):
    # Texts and sources made up for this test; one source fills several blocks.
    rows = [(i, f"line {i}\nnext" if i % 3 else "one line", "hot", "en", i) for i in range(manifest.BLOCK * 3 + 2)]
    rows += [(5000, None, None, None, None), (5001, "", None, "en", 0), (5002, "a\n", "é", None, 2), (5003, "b", "z", "en", 1),
             (5004, "\n\n", "Z", "en", 2), (-7, "ü\nß", "", "de", 3)]
    (spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int")
     .withColumn("digest", F.lit("a column of the user")).repartition(7).write.parquet(f"{scratch}/documents.parquet"))
    want = expected(rows)
    got = jobs.dataset_manifest(spark, scratch).collect()
    assert len(got) == len(rows)
    for r in got:
        leaf, subroot, root, steps, unchanged = want[r.doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert r.proof_sha256 == digest(*[a + b for a, b in steps])
        assert r.verified == unchanged == (r.folded_root == root)


def test_small_and_repeated_tables(spark):
    rows = spark.createDataFrame([(1, "s", "x")], "id int, source string, digest string")
    only = manifest.dataset_proofs(rows, "source", ["id"]).first()
    assert (only.root, only.subroot, only.path) == ("x", "x", [])
    assert manifest.dataset_proofs(rows.limit(0), "source", ["id"]).count() == 0
    twice = manifest.dataset_proofs(rows.union(rows), "source", ["id"]).collect()
    assert [r.root for r in twice] == [digest("x", "x")] * 2
