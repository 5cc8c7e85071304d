"""Removing lines that repeat, by overlapping windows of three lines.

Every run of three consecutive lines with a word is hashed. A window that
occurred before, in a document with a smaller key or earlier in the same one,
is removed; overlapping windows are merged first. A single line that many
documents share stays, as does a document's first copy of anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from spillway.llm.common import text_chunks
from spillway.llm.repeats import Spans, later_spans, without_spans

WINDOW_LINES = 3


def line_spans(data: bytes, lines: int) -> Spans:
    """Hash, start and end (line break included) of each window of ``lines``
    lines. Lines without a word are passed over; blanks around a line don't count."""
    start, at, hashes = [], 0, []
    ends = []
    for line in data.split(b"\n"):
        if core := line.strip():
            start.append(at)
            ends.append(min(at + len(line) + 1, len(data)))
            hashes.append(xxhash.xxh3_128_digest(core))
        at += len(line) + 1
    n = max(0, len(start) - lines + 1)
    spans = np.fromiter((xxhash.xxh3_64_intdigest(b"".join(hashes[i:i + lines])) for i in range(n)), np.uint64, n)
    return spans, np.array(start[:n], np.int64), np.array(ends[lines - 1:], np.int64)[:n]


def remove_repeated_lines(docs: DataFrame, lines: int = WINDOW_LINES, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``docs`` without later copies of any ``lines`` consecutive lines, with
    n_bytes, n_removed and n_spans (columns of those names are replaced).

    Every row stays, if with an empty text. Documents with fewer lines, null
    texts and rows with a null key stay as they are; rows that share a key count
    as one document and don't remove each other's lines.
    """
    def spans(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Spans]]:
        for first, texts in text_chunks(batch):
            found = [line_spans(t, lines) for t in texts]
            rows = np.repeat(np.arange(first, first + len(texts)), [len(f[0]) for f in found])
            yield rows, tuple(np.concatenate(part) for part in zip(*found, strict=True))

    return without_spans(docs, later_spans(docs, spans, key, text), key, text)
