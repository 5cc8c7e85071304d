"""Removing repeated passages, by sliding spans of several sentences.

A text is parted after one word at least in every eight: the one with the
smallest hash, where words that end a sentence or clause come before all others.
This depends on the neighbouring words alone, so a passage is parted the same way
in whatever text it stands, but for up to seven words at its edges. From each
parting, one span reaches forward and one back, each to the nearest parting that
gives it the wanted number of words. So every repeated passage of 38 words or more
holds a span at the default length, and of longer ones at most eight words stay at
either edge. Spans found before, in a document with a smaller key or earlier in the
same one, are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spillway.llm.common import text_chunks
from spillway.llm.repeats import Spans, later_spans, without_spans
from spillway.llm.words import Words, hashed_words, run_hashes

SPAN_WORDS = 16
PARTING_STEPS = (1, 2, 4)  # one parting in each 1 + 1 + 2 + 4 words
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?,;:"))


def partings(words: Words) -> np.ndarray:
    """The words after which the texts are parted, their last ones included."""
    ends_sentence = SENTENCE_ENDS[words.data[words.end - 1]]
    rank = words.hash >> np.uint64(1) | (~ends_sentence).astype(np.uint64) << np.uint64(63)
    # The smallest of each window, the last of equal ones, by doubling windows.
    smallest = np.arange(len(rank))
    for step in PARTING_STEPS:
        left, right = smallest[:-step], smallest[step:]
        smallest = np.where(rank[right] <= rank[left], right, left)
    within = words.text[:len(smallest)] == words.text[len(words.text) - len(smallest):]
    parted = np.diff(words.text, append=-1) != 0
    parted[smallest[within]] = True
    return np.flatnonzero(parted)


def sentence_spans(texts: list[bytes], span_words: int) -> tuple[np.ndarray, Spans]:
    """The spans of several texts, each with the number of its text."""
    words = hashed_words(texts)
    edges = np.concatenate([[0], partings(words) + 1])
    forward = np.searchsorted(edges, edges + span_words)
    back = np.searchsorted(edges, edges - span_words, "right") - 1
    each = np.arange(len(edges))
    pairs = np.concatenate([np.stack([each, forward], 1)[forward < len(edges)], np.stack([back, each], 1)[back >= 0]])
    first, last = np.divmod(np.unique(pairs @ [len(edges), 1]), len(edges))
    starts, ends = edges[first], edges[last]
    whole = words.text[starts] == words.text[ends - 1] if len(starts) else []
    starts, ends = starts[whole], ends[whole]
    text = words.text[starts]
    # A removal takes the blanks after the span along.
    until = np.append(words.start, len(words.data))[ends]
    until = np.minimum(until, words.first[text + 1] - 1)
    return text, (run_hashes(words.hash, starts, ends), words.start[starts] - words.first[text], until - words.first[text])


def remove_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS, key: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``docs`` without later copies of passages, with n_bytes, n_removed and
    n_spans (columns of those names are replaced).

    Every row stays, if with an empty text. Shorter documents, null texts and
    rows with a null key stay as they are; rows that share a key count as one
    document and don't remove each other's passages.
    """
    def spans(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, Spans]]:
        for first, texts in text_chunks(batch):
            row, found = sentence_spans(texts, span_words)
            yield first + row, found

    return without_spans(docs, later_spans(docs, spans, key, text), key, text)
