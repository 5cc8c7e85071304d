"""Removal of byte strings that earlier documents hold, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spillway.llm import byte_repeats


def plain_removal(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(key, (text or "").encode()) for key, text in rows]
    for key, text in texts:
        for at in range(len(text) - length + 1 if key is not None else 0):
            string = text[at:at + length]
            first[string] = min(first.get(string, key), key)
    left = []
    for key, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1 if key is not None else 0):
            if first[text[at:at + length]] < key:
                gone[at:at + length] = b"\1" * length
        kept = bytes(b for b, out in zip(text, gone, strict=True) if not out)
        left.append((str(key), len(text), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), kept))
    return sorted(left)


def made_up_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    passages = ["".join(rng.choice("abé \n") for _ in range(rng.randint(40, 400))) for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = []
    for key in rng.sample(range(1000), 150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage) // 2)
            parts += [passage[at:at + rng.randint(30, 300)], "".join(rng.choice("cdef") for _ in range(rng.randint(0, 60)))]
        rows.append((key, "".join(parts)))
    again = rows[0][0]
    return [*rows, (again, rows[1][1]), (again, rows[0][1]), (2000, None), (2001, ""), (2002, "x" * 500), (2003, "x" * 70),
            (2004, "short"), (None, rows[0][1]), (None, None), (-5, rows[3][1])]


@pytest.mark.parametrize(("length", "block_bytes", "hot"), [(50, 3000, 100_000), (50, 3000, 3), (24, 1 << 20, 100_000), (79, 500, 5)])
def test_strings_of_earlier_documents_go(spark, length, block_bytes, hot):
    rows = made_up_rows(random.Random(length + hot))
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in rows], "doc_id long, text string, n_spans int, block string")
    got = byte_repeats.remove_earlier_strings(docs, length, block_bytes=block_bytes, hot=hot)
    assert got.columns == ["doc_id", "text", "block", "n_bytes", "n_removed", "n_spans"]
    left = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.text)) for r in got.collect())
    assert left == plain_removal(rows, length)
    assert byte_repeats.remove_earlier_strings(docs.limit(0), length).count() == 0


def test_keys_may_be_texts(spark):
    text = "a passage that stands in two documents, and is long enough to go from one"
    got = byte_repeats.remove_earlier_strings(spark.createDataFrame([("b", text), ("a", text)], "doc_id string, text string"))
    assert {r.doc_id: bytes(r.text) for r in got.collect()} == {"a": text.encode(), "b": b""}


def test_equal_strings_have_equal_anchors_across_steps(monkeypatch):
    monkeypatch.setattr(byte_repeats, "STEP", 64)
    rng = random.Random(3)
    data = "".join(rng.choice("ab") for _ in range(700)).encode() * 2
    runs = byte_repeats.anchored_runs(data, np.array([0, 5, 5, 300]), 50)
    anchors: dict[bytes, int] = {}
    starts = [(a + i, h) for a, n, h in zip(*map(np.ndarray.tolist, runs), strict=True) for i in range(n)]
    assert [a for a, _ in starts] == [*range(5, 251), *range(300, len(data) - 49)]
    assert all(anchors.setdefault(data[a:a + 50], h) == h for a, h in starts)


def test_strings_with_one_hash_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "string_hashes", lambda mixed, start, length: np.zeros(len(start), np.uint64))
    rows = made_up_rows(random.Random(8))
    block = byte_repeats.Block(byte_repeats.pa.table({"doc_id": [k for k, t in rows if k is not None], "row": list(range(sum(k is not None for k, _ in rows))),
                                                      "text": [(t or "").encode() for k, t in rows if k is not None]}), "doc_id", "text", "row", 50)
    every = byte_repeats.shared_anchors(byte_repeats.anchors_of(block, 0, 1), 10**6)
    answers = byte_repeats.earlier_elsewhere(byte_repeats.shared_pieces(block, 0, every, 1), 50)
    assert byte_repeats.repeated_bytes(block, answers).sum() == sum(n for key, _, n, _, _ in plain_removal(rows, 50))
