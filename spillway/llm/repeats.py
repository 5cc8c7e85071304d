"""Finding spans of text that occur again, and cutting them out.

A span is a run of whole units of a document (lines, sentences), known by a
64-bit hash. An occurrence is *later* when the same span also starts in a
document with a smaller key, or earlier in the same document. Later occurrences
are removed, so each unit stays where it occurs first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.llm.common import free_name, limit_text_batches, saved

# The spans of one text: their hashes, and the bytes from which to which a
# removal would go.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def _found_before(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether the same hash stands earlier in the array under the same owner."""
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))
    again = np.zeros(len(hashes), bool)
    again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    return again


def row_print(docs: DataFrame, key: str, text: str) -> Column:
    """What tells apart rows of ``docs`` with the same key: a hash of their text, or
    zero if no key repeats, which takes no room in a shuffle."""
    repeated = docs.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1))
    return F.xxhash64(text) if repeated.limit(1).count() else F.lit(0).cast("long")


def later_spans(docs: DataFrame, spans: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, Spans]]], key: str,
                text: str, within: bool = True) -> DataFrame:
    """``key``, ``print`` (see row_print) and ``cuts``, the ordered later spans of each
    row with any.
    Without ``within``, a span is later only if another document has it.

    ``spans`` yields, for parts of a batch (key, text), the row numbers and the
    spans in text order. Counting the copies of a span combines within tasks,
    and the join back to a frequent one is split by Spark.
    """
    limit_text_batches(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (hashes, start, end) in spans(batch):
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(2).take(at), pa.array(hashes.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(_found_before(hashes, row) if within else np.zeros(len(row), bool))],
                    names=["key", "print", "span", "start", "end", "again"])

    kind = docs.schema[key].dataType.simpleString()
    filled = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    found = filled.select(key, text, row_print(docs, key, text).alias("print")).mapInArrow(
        rows, f"key {kind}, print long, span long, start int, end int, again boolean")
    repeated = saved(found.groupBy("span").agg(F.min("key").alias("first"), F.max("key").alias("last"),
                                               F.max("again").alias("twice"))
                     .where("first < last or twice").select("span", "first"), "repeated-spans")
    return (found.join(repeated, "span").where("again or key > first")
            .groupBy("key", "print").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts"))
            .withColumnRenamed("key", key))


def merged(cuts: list[dict]) -> list[tuple[int, int]]:
    """Ordered spans with overlapping and adjoining ones made one."""
    runs: list[tuple[int, int]] = []
    for cut in cuts:
        if runs and cut["start"] <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], cut["end"])
        else:
            runs.append((cut["start"], cut["end"]))
    return runs


def without_spans(docs: DataFrame, cuts: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with the spans of ``cuts`` cut from the text, and n_bytes of the
    whole text, n_removed bytes, and n_spans, the removed runs."""
    own_kind = docs.schema[text].dataType
    arrow_kind = pa.binary() if isinstance(own_kind, T.BinaryType) else pa.string()
    kind = T.StructType([T.StructField("text", own_kind), T.StructField("n_removed", T.LongType()),
                         T.StructField("n_spans", T.LongType())])

    @F.arrow_udf(kind)
    def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, count = [], [], []
        for value, found in zip(texts.cast(pa.binary()), spans, strict=True):
            data, runs = value.as_py(), merged(found.as_py() or [])
            if runs:
                edges = [0, *(x for run in runs for x in run), len(data)]
                data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            kept.append(data)
            removed.append(sum(b - a for a, b in runs))
            count.append(len(runs))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(arrow_kind), pa.array(removed, pa.int64()),
                                           pa.array(count, pa.int64())], names=["text", "n_removed", "n_spans"])

    spans, result = free_name(docs, "cuts"), free_name(docs, "result")
    cut_key, cut_print = free_name(docs, "cut_key"), free_name(docs, "cut_print")
    own = cuts.select(F.col(key).alias(cut_key), F.col("print").alias(cut_print), F.col("cuts").alias(spans))
    joined = docs.join(own, (docs[key] == own[cut_key]) & (row_print(docs, key, text) == own[cut_print]), "left")
    joined = joined.withColumn(result, cut_out(F.col(text), F.col(spans)))
    return joined.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"), "n_removed": F.col(f"{result}.n_removed"),
        "n_spans": F.col(f"{result}.n_spans"), text: F.col(f"{result}.text")}).drop(spans, result, cut_key, cut_print)
