"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are dealt to partitions, and each partition is packed best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that
its documents need under any packing. Where the packing meets the bound, it is
proven optimal and stays. The other partitions exchange documents: those of
their half-empty sequences are pooled, dealt anew and packed again, until all
is certified or a round saves nothing.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.common import limit_text_batches, saved

# Documents packed together. A partition wastes at most about one sequence, and
# one task holds a few narrow columns of so many rows.
PACKED_TOGETHER = 4096

END_OF_DOCUMENT = 0

# How byte-level BPE parts a text before merging. The second pattern gives the
# same parts where no two blanks follow each other, in half the time, since it
# needs no look-ahead.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PARTS_OF_SINGLE_BLANKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
BLANK_RUN = re.compile(r"\s\s")

PIECES = "piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Vocabulary:
    """The content of a rank file, and the special tokens that texts may name."""

    ranks: bytes
    special: tuple[tuple[str, int], ...] = ()


def read_vocabulary(ranks_path: str) -> Vocabulary:
    """A rank file with the added tokens of the tokenizer file (``.json``) of the same
    name beside it, if there is one."""
    described = Path(ranks_path).with_suffix(".json")
    added = json.loads(described.read_text())["added_tokens"] if described.exists() else []
    return Vocabulary(Path(ranks_path).read_bytes(), tuple((t["content"], t["id"]) for t in added))


@functools.lru_cache(maxsize=2)
def encoders(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The tokenizer for texts with runs of blanks and without."""
    lines = map(bytes.split, vocabulary.ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in lines if token}
    return tuple(tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=dict(vocabulary.special))
                 for name, pattern in (("runs", PARTS), ("single", PARTS_OF_SINGLE_BLANKS)))


def token_ids(text: str, vocabulary: Vocabulary) -> array:
    """The ids of a text. Where it names a special token, it gets that token's id."""
    runs, single = encoders(vocabulary)
    if any(name in text for name, _ in vocabulary.special):
        return array("I", runs.encode(text, allowed_special="all"))
    return array("I", (runs if BLANK_RUN.search(text) else single).encode_ordinary(text))


def pieces_of(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: the document itself if it fits
    into ``capacity``, else full pieces after a shorter first one."""
    start, size = 0, length % capacity or capacity
    while start < length:
        yield start, size
        start, size = start + size, capacity


def tokenised_pieces(docs: DataFrame, ranks_path: str, capacity: int, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``key``, piece, start, length and ids_crc32 of every document's pieces.

    A document's ids end with ``END_OF_DOCUMENT``; a null text has no others.
    """
    limit_text_batches(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1)):
                ids = token_ids(value.as_py() or "", vocabulary.value)
                ids.append(END_OF_DOCUMENT)
                data = memoryview(ids).cast("B")
                for piece, (start, size) in enumerate(pieces_of(len(ids), capacity)):
                    rows.append(row)
                    found.append((piece, start, size, zlib.crc32(data[4 * start:4 * (start + size)])))
            columns = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[:, 0].astype(np.int32)),
                 *(pa.array(np.ascontiguousarray(columns[:, i])) for i in (1, 2, 3))],
                names=[key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, {PIECES}")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that ``lengths`` need, as the best of
    several dual feasible functions."""
    times = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(times @ sizes) // capacity)
    # Two lengths over half do not fit together: with small ones below ``e``
    # left out, one over ``capacity - e`` fills a sequence alone.
    count, tokens = np.cumsum(times), np.cumsum(times * sizes)
    e = np.arange(1, capacity // 2 + 1)
    filled = (count[-1] - count[capacity - e]) * capacity + tokens[capacity - e] - tokens[e - 1]
    best = max(best, -(-int(filled.max(initial=0)) // capacity))
    # At most k lengths over 1/(k+1) of the capacity fit together.
    for k in range(1, 12):
        whole = (sizes * (k + 1)) % capacity == 0
        share = np.where(whole, sizes * k, (sizes * (k + 1)) // capacity * capacity)
        best = max(best, -(-int(times @ share) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, and each sequence's room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    open_rooms = 0  # bit r is set while a sequence has room for r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := open_rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            at, room = len(rooms), capacity
            rooms.append(capacity)
        sequence[i], offset[i], rooms[at] = at, capacity - room, room - size
        if room > size:
            by_room[room - size].append(at)
            open_rooms |= 1 << (room - size)
    return sequence, offset, np.array(rooms, np.int64)


def _packed(pieces: DataFrame, columns: list[str], rows: int, turn: int, capacity: int) -> DataFrame:
    """``pieces`` packed in partitions; ``released`` marks those to exchange."""
    parts = max(1, -(-rows // PACKED_TOGETHER))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, rooms = best_fit_decreasing(lengths, capacity)
        gap = len(rooms) - fewest_sequences(lengths, capacity)
        loose = rooms > capacity // 32 if gap else np.zeros(len(rooms), bool)
        first = (turn << 56) + (int(group["part"].iloc[0]) << 24)
        return group.assign(sequence_id=first + sequence, offset=offset, released=loose[sequence]).drop(columns="part")

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    part = F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(parts)).alias("part")
    return saved(pieces.select(*columns, part).groupBy("part").applyInPandas(
        pack, f"{kinds}, sequence_id long, offset long, released boolean"), "packed")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any table with a column ``length`` of 1 to ``capacity``) with
    sequence_id and offset, the gapless place in the sequence."""
    columns = pieces.columns
    done, packed = None, _packed(pieces, columns, pieces.count(), 0, capacity)
    for turn in itertools.count(1):  # ends, since each turn must save a sequence
        loose = packed.where("released")
        rows, before = loose.agg(F.count("*"), F.count_distinct("sequence_id")).first()
        if not rows:
            break
        again = _packed(loose, columns, rows, turn, capacity)
        if again.select("sequence_id").distinct().count() >= before:
            break
        firm = packed.where("not released")
        done, packed = firm if done is None else done.unionByName(firm), again
    return (packed if done is None else done.unionByName(packed)).drop("released")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Every document's pieces with the sequence that holds each and its offset.

    ``ranks_path`` is a byte-level BPE rank file that Spark's driver can read.
    Only documents of more than ``capacity`` tokens are cut. Null and empty
    texts are a document of one token, repeated rows are packed again, other
    columns are ignored, and an empty table gives no rows.
    """
    return pack_pieces(saved(tokenised_pieces(docs, ranks_path, capacity, key, text), "pieces"), capacity)
