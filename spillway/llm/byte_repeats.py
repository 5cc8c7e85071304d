"""Removing byte strings that an earlier document holds.

A string of ``length`` bytes that also starts in a document with a smaller key is
removed wherever it stands; overlapping strings are merged, so longer repeats go
whole. Comparing every string of a corpus would shuffle a row per byte. Instead:

1. Documents are dealt to blocks of bounded size, which are shuffled once.
2. Each string has an *anchor*, the 16 bytes in it with the smallest hash. On
   average 18 neighbouring strings share one. Blocks send hashes of their anchors
   to be counted and learn which of them stand elsewhere too.
3. Only around those is text sent: a *piece* holds the neighbouring strings of one
   anchor, and a block sends equal pieces once, for the document with the smallest
   key. Equal strings have equal anchors, so they meet in one group, where they are
   compared byte by byte.
4. Blocks receive a bit for each string sent, and cut their texts.

An anchor with more than ``HOT`` pieces would make a large group. Its strings are
sent one by one instead and grouped by what they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.llm.common import free_name

LENGTH = 50
ANCHOR = 16
BLOCK_BYTES = 8 << 20
HOT = 100_000

# Strings whose anchors are looked for at once; a place among them takes 20 bits.
STEP = (1 << 20) - 128
PLACE = np.uint64((1 << 20) - 1)

# Random odd numbers for hashing.
FACTORS = np.random.default_rng(2).integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


class Runs(NamedTuple):
    """Neighbouring strings with one anchor: where the first starts, how many
    there are, and the anchor's hash."""
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def mixed_words(data: bytes | memoryview) -> tuple[np.ndarray, np.ndarray]:
    """The eight bytes from each place on as a number, plain and hashed."""
    words = np.empty(max(len(data) - 7, 0), "<u8")
    for offset in range(min(8, len(words))):
        words[offset::8] = np.frombuffer(data, "<u8", (len(words) - offset + 7) // 8, offset)
    mixed = (words ^ words >> np.uint64(32)) * FACTORS[0]
    return words, mixed ^ mixed >> np.uint64(29)


def word_offsets(length: int) -> list[int]:
    """Where words of eight bytes start that cover a string."""
    return [*range(0, length - 8, 8), length - 8]


def string_hashes(mixed: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(start), np.uint64)
    for factor, offset in zip(FACTORS[1:], word_offsets(length)):
        total += mixed[start + offset] * factor
    return total ^ total >> np.uint64(31)


def anchored_runs(data: bytes, first: np.ndarray, length: int) -> Runs:
    """All strings within the texts of ``data``, which start at ``first``."""
    whole = np.ones(len(data), bool)
    edges = np.append(first[1:], len(data))[:, None] - np.arange(1, length)
    whole[edges[edges >= 0]] = False
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at in range(0, len(data) - length + 1, STEP):
        _, mixed = mixed_words(memoryview(data)[at:at + STEP + length - 1])
        rank = mixed[:-8] * FACTORS[1] + mixed[8:] * FACTORS[2]
        rank ^= rank >> np.uint64(32)
        rank = (rank * FACTORS[3]) & ~PLACE | np.arange(len(rank), dtype=np.uint64)
        width, wanted = 1, length - ANCHOR + 1
        while width < wanted:  # the smallest of ever wider windows
            step = min(width, wanted - width)
            rank = np.minimum(rank[:-step], rank[step:])
            width += step
        inside = whole[at:at + len(rank)]
        start = np.flatnonzero(np.append(True, (rank[1:] != rank[:-1]) | (inside[1:] != inside[:-1])))
        count = np.diff(start, append=len(rank))
        kept = inside[start]
        found.append((start[kept] + at, count[kept], (rank[start[kept]] >> np.uint64(20)) * FACTORS[4]))
    return Runs(*(np.concatenate(x) for x in zip(*found)))


def packed(places: np.ndarray) -> bytes:
    """Ascending numbers as their gaps, lowest bytes first, which compress well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(gaps, dtype=np.int64)


def all_places(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(unpacked(x.as_py()) for x in column)])


def grouped(hashes: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """The groups that hashes fall into, each with the places of its members."""
    group = (hashes >> np.uint64(40)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    firsts = np.flatnonzero(np.diff(group[order].astype(np.int64), prepend=-1))
    for members in np.split(order, firsts[1:]) if len(order) else []:
        yield int(group[members[0]]), members


class Block:
    """The documents of a block in the order of their keys, those without last."""

    def __init__(self, docs: pa.Table, key: str, text: str, row: str, length: int):
        self.docs = docs.take(pc.sort_indices(docs.select([key, row]), [(key, "ascending"), (row, "ascending")]))
        self.keys = self.docs[key].combine_chunks().drop_null()
        self.texts = self.docs[text].to_pylist()
        searched = self.texts[:len(self.keys)]
        self.data = b"".join(searched)
        self.first = np.cumsum([0, *map(len, searched)])[:-1]
        self.length = length
        self.runs = anchored_runs(self.data, self.first, length)

    def owner(self, start: np.ndarray) -> np.ndarray:
        """The documents in which strings start."""
        return np.searchsorted(self.first, start, "right") - 1

    def pieces(self, start: np.ndarray, count: np.ndarray) -> Iterator[bytes]:
        for a, b in zip(start.tolist(), (start + count + self.length - 1).tolist(), strict=True):
            yield self.data[a:b]


def anchors_of(block: Block, number: int, groups: int) -> pa.Table:
    """The anchors of a block by group: the rest of their hashes, and where."""
    rows = [(group, number, (block.runs.anchor[i] >> np.uint64(8)).astype("<u4").tobytes(), packed(block.runs.start[i]))
            for group, i in grouped(block.runs.anchor, groups)]
    return pa.table([pa.array(x, kind) for x, kind in zip(
        list(zip(*rows)) or [()] * 4, [pa.int32(), pa.int32(), pa.binary(), pa.binary()], strict=True)],
        names=["group", "block", "anchor", "at"])


def shared_anchors(found: pa.Table, hot: int) -> pa.Table:
    """Where blocks hold an anchor of this group that stands elsewhere too."""
    parts = [np.frombuffer(x.as_py(), "<u4") for x in found["anchor"]]
    _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    often = np.split(counts[which], np.cumsum([len(x) for x in parts])[:-1])
    places = [unpacked(x.as_py()) for x in found["at"]]
    return pa.table({"block": found["block"],
                     "at": pa.array([packed(p[(n > 1) & (n <= hot)]) for p, n in zip(places, often)], pa.binary()),
                     "hot": pa.array([packed(p[n > hot]) for p, n in zip(places, often)], pa.binary())})


def shared_pieces(block: Block, number: int, shared: pa.Table, groups: int) -> pa.Table:
    """The different pieces around shared anchors, by group."""
    start, count, anchor = (x[np.isin(block.runs.start, all_places(shared["at"]))] for x in block.runs)
    hot = np.isin(block.runs.start, all_places(shared["hot"]))
    if hot.any():
        many = block.runs.count[hot]
        single = np.repeat(block.runs.start[hot] - np.cumsum(many) + many, many) + np.arange(many.sum())
        hashes = string_hashes(mixed_words(block.data)[1], single, block.length)
        start, count = np.append(start, single), np.append(count, np.ones_like(single))
        order = np.argsort(start)
        start, count, anchor = start[order], count[order], np.append(anchor, hashes)[order]
    firsts: dict[bytes, int] = {}
    for i, piece in enumerate(block.pieces(start, count)):
        firsts.setdefault(piece, i)
    texts, kept = list(firsts), np.fromiter(firsts.values(), np.int64, len(firsts))
    start, count, anchor = start[kept], count[kept], anchor[kept]
    owner = block.owner(start)
    rows = [(group, number, b"".join([texts[j] for j in i]), count[i].astype(np.uint8).tobytes(), packed(start[i]))
            for group, i in grouped(anchor, groups)]
    keys = [block.keys.take(pa.array(owner[i])) for _, i in grouped(anchor, groups)]
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()),
                                     pa.concat_arrays([block.keys[:0], *keys]))
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.table([*(pa.array(x, kind) for x, kind in zip(list(zip(*rows)) or [()] * 5, kinds, strict=True)), lists],
                    names=["group", "block", "pieces", "count", "at", "keys"])


def earlier_elsewhere(found: pa.Table, length: int) -> pa.Table:
    """For each piece of a group, a bit for each string in it: whether a document
    with a smaller key than the piece's own has it."""
    data = b"".join(found["pieces"].to_pylist())
    counts = [np.frombuffer(x.as_py(), np.uint8).astype(np.int64) for x in found["count"]]
    count = np.concatenate(counts)
    rank = np.asarray(pc.rank(pc.list_flatten(found["keys"]).combine_chunks(), tiebreaker="dense")).astype(np.int64)
    before = np.cumsum(count) - count
    nth = np.arange(count.sum()) - np.repeat(before, count)
    start = nth + np.repeat(before + np.arange(len(count)) * (length - 1), count)
    words, mixed = mixed_words(data)
    hashes = string_hashes(mixed, start, length)
    order = np.argsort(hashes)

    def differs() -> np.ndarray:
        sorted_start, new = start[order], np.zeros(len(order) - 1, bool)
        for offset in word_offsets(length):
            word = words[sorted_start + offset]
            new |= word[1:] != word[:-1]
        return new

    new, hashes = differs(), hashes[order]
    if (new & (hashes[1:] == hashes[:-1])).any():  # different strings with one hash: order by bytes
        order = np.lexsort([words[start + offset] for offset in word_offsets(length)])
        new = differs()
    firsts = np.flatnonzero(np.append(True, new))
    ranks = np.repeat(rank, count)
    least = np.repeat(np.minimum.reduceat(ranks[order], firsts), np.diff(firsts, append=len(order)))
    earlier = np.zeros(len(order), np.uint64)
    earlier[order] = least < ranks[order]
    bits = np.bitwise_or.reduceat(earlier << nth.astype(np.uint64), before).astype("<u8")
    each = np.split(bits, np.cumsum([len(x) for x in counts])[:-1])
    return pa.table({"block": found["block"], "at": found["at"], "count": found["count"],
                     "earlier": pa.array([x.tobytes() for x in each], pa.binary())})


def repeated_bytes(block: Block, answers: pa.Table) -> np.ndarray:
    """Which bytes of a block's texts are to go."""
    start, count, anchor = block.runs
    at = all_places(answers["at"])
    many = np.frombuffer(b"".join(answers["count"].to_pylist()), np.uint8).astype(np.int64)
    bits = np.frombuffer(b"".join(answers["earlier"].to_pylist()), "<u8")
    rank = np.asarray(pc.rank(block.keys, tiebreaker="dense")).astype(np.int64)
    # Each piece with the document that sent it, the first of this block to hold it.
    known = dict(zip(block.pieces(at, many), zip(rank[block.owner(at)].tolist(), bits.tolist()), strict=True))
    near = np.isin(anchor, anchor[np.searchsorted(start, at, "right") - 1])
    start, count = start[near], count[near]
    gone_at, gone = [], []
    for a, n, own, piece in zip(start.tolist(), count.tolist(), rank[block.owner(start)].tolist(), block.pieces(start, count)):
        if piece in known:
            parts = [(a, n, piece)]
        else:  # strings sent one by one
            parts = [(a + i, 1, piece[i:i + block.length]) for i in range(n)]
        for place, strings, part in parts:
            sender, earlier = known.get(part, (own, 0))
            gone_at.append(place)
            gone.append(earlier if sender == own else (1 << strings) - 1)
    places, masks = np.array(gone_at, np.int64), np.array(gone, np.uint64)
    starts = np.zeros(len(block.data) + 1, np.int64)
    for i in range(block.length - ANCHOR + 1):
        starts[places[(masks >> np.uint64(i) & np.uint64(1)).astype(bool)] + i + 1] = 1
    begun = np.cumsum(starts)
    return begun[1:] > np.append(np.zeros(block.length, np.int64), begun[1:])[:len(block.data)]


def cut_texts(block: Block, answers: pa.Table, text: str, names: list[str]) -> pa.Table:
    """The block's documents without their repeated bytes, and the counts."""
    gone = repeated_bytes(block, answers)
    kept, removed, spans = list(block.texts), np.zeros(len(block.texts), np.int64), np.zeros(len(block.texts), np.int64)
    data = np.frombuffer(block.data, np.uint8)
    for i in np.unique(block.owner(np.flatnonzero(gone))).tolist():
        here = slice(block.first[i], block.first[i] + len(kept[i]))
        kept[i] = data[here][~gone[here]].tobytes()
        removed[i] = gone[here].sum()
        spans[i] = np.count_nonzero(np.diff(gone[here].astype(np.int8), prepend=0) == 1)
    made = {text: pa.array(kept, pa.binary()), "n_bytes": pa.array([len(t) for t in block.texts], pa.int64()),
            "n_removed": pa.array(removed), "n_spans": pa.array(spans)}
    return pa.table([made[c] if c in made else block.docs[c] for c in names], names=names)


def remove_earlier_strings(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text",
                           block_bytes: int = BLOCK_BYTES, hot: int = HOT) -> DataFrame:
    """``docs`` with ``text`` as the remaining bytes (binary: a removal may cut
    a character), n_bytes, n_removed, and n_spans, the removed runs (columns of
    those names are replaced). ``length`` is 24 to 79.

    Strings are judged on the whole input. Repeats within a document stay, and
    rows that share a key count as one document. Shorter texts, null ones (no
    bytes) and rows with a null key stay as they are. An empty table stays empty.

    ``docs`` should come from files: rows are told apart by their place in it.
    """
    if not 24 <= length <= 79:
        raise ValueError("length must be 24 to 79")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    groups = 2 * blocks  # comparing strings takes more room than looking for anchors
    docs = docs.drop("n_bytes", "n_removed", "n_spans").withColumn(text, F.coalesce(F.col(text), F.lit("")).cast("binary"))
    names = [*docs.columns, "n_bytes", "n_removed", "n_spans"]
    row, block = free_name(docs, "row"), free_name(docs, "block")
    kind = docs.schema[key].dataType.simpleString()
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in names[-3:])])
    dealt = docs.withColumn(row, F.monotonically_increasing_id())
    dealt = dealt.withColumn(block, F.pmod(F.xxhash64(row), F.lit(blocks)).cast("int")).groupBy(block)

    def read(table: pa.Table) -> tuple[Block, int]:
        return Block(table, key, text, row, length), table[block][0].as_py()

    anchors = dealt.applyInArrow(lambda t: anchors_of(*read(t), groups), "group int, block int, anchor binary, at binary")
    shared = anchors.groupBy("group").applyInArrow(lambda t: shared_anchors(t, hot), "block int, at binary, hot binary")
    pieces = dealt.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, found: shared_pieces(*read(t), found, groups),
        f"group int, block int, pieces binary, count binary, at binary, keys array<{kind}>")
    answers = pieces.groupBy("group").applyInArrow(
        lambda t: earlier_elsewhere(t, length), "block int, at binary, count binary, earlier binary")
    return dealt.cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, found: cut_texts(read(t)[0], found, text, names), schema)
