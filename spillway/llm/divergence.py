"""How the words of each source differ from those of other sources of its language.

Arrow's own functions split and count the words of a batch, and each task passes
on its totals. Spark merges them and deals the words of a language to shards. A
shard holds the counts of its words as one column per source, and from them adds
up its share of each divergence.

A word's share of a text is taken in billionths, with two occurrences added to
every count, so that all results are whole numbers and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.common import limit_text_batches, saved

# Everything but ASCII letters and characters beyond ASCII parts words.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

SLICE_BYTES = 8 << 20   # of text that is split at once; a longer text is split alone
HELD_ROWS = 1 << 18     # totals that a task gathers before it passes them on
SHARD_CELLS = 1 << 16   # counts that a shard holds, for its words and all sources

KEYS = ["lang", "source", "term"]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE_BYTES of text together, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + SLICE_BYTES, "right")), first + 1)
        yield batch.slice(first, last - first)
        first = last


def _grouped(table: pa.Table, keys: list[str], sums: list[tuple[str, str]]) -> pa.Table:
    found = table.group_by(keys, use_threads=False).aggregate(sums)
    return found.select([*keys, *[f"{name}_{how}" for name, how in sums]]).rename_columns([*keys, "n", "docs"][:len(keys) + len(sums)])


def word_counts(batch: pa.RecordBatch) -> pa.Table:
    """lang, source, term, n (occurrences) and docs (texts that hold it) of the
    words in the column ``text``."""
    lists = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), BETWEEN_WORDS)
    terms = pc.list_flatten(lists).dictionary_encode()
    table = pa.table({"row": pc.list_parent_indices(lists), "word": terms.indices})
    each = _grouped(table, ["row", "word"], [("word", "count")])
    named = pa.table({"lang": batch.column("lang").take(each["row"]), "source": batch.column("source").take(each["row"]),
                      "term": pa.chunked_array([terms.dictionary]).take(each["word"]), "n": each["n"]})
    return _grouped(named.filter(pc.not_equal(named["term"], "")), KEYS, [("n", "sum"), ("n", "count")])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        for part in _slices(batch):
            held.append(word_counts(part))
            if sum(map(len, held)) > HELD_ROWS:
                held = [_grouped(pa.concat_tables(held), KEYS, [("n", "sum"), ("docs", "sum")])]
                if len(held[0]) > HELD_ROWS // 2:
                    yield from held.pop().to_batches()
    if held:
        yield from _grouped(pa.concat_tables(held), KEYS, [("n", "sum"), ("docs", "sum")]).to_batches()


def share(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / size), exact for sizes up to 2.8 * 10^14."""
    whole, rest = np.divmod(count + 2, size)
    high, rest = np.divmod(rest * 32_000, size)
    return 1 + whole * 10**9 + high * 31_250 + rest * 31_250 // size


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_docs: int = 10, top: int = 10) -> DataFrame:
    """For each source of each language: ``part`` 'pair' with every other source of
    the language as ``item`` and their distance as ``value``, and ``part`` 'term'
    with the ``top`` words that are most over-represented in the source, compared
    with the whole language. ``rank`` orders both, ties by item.

    Only words in at least ``least_docs`` texts of a language count. Nulls in any of
    the columns are read as empty text; a source without words has even shares.
    Repeated rows count each time, other columns are ignored, and an empty table
    gives no rows.
    """
    limit_text_batches(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = (rows.mapInArrow(_totals, "lang string, source string, term string, n long, docs long")
              .groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_docs = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = saved(counts.withColumn("docs", in_docs).where(F.col("docs") >= least_docs).drop("docs"), "word-counts")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    words = kept.groupBy("lang").agg(F.count_distinct("term").alias("words"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(words, "lang", "left")
    groups = groups.fillna(0, ["size", "words"])
    cells = F.count("*").over(Window.partitionBy("lang")) * F.col("words")
    groups = saved(groups.withColumn("shards", F.ceil(cells / SHARD_CELLS) + 1), "word-groups")
    members = groups.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    dealt = kept.join(groups.select("lang", "shards").distinct(), "lang").select(
        "lang", "source", "term", "n", F.pmod(F.xxhash64("term"), "shards").alias("shard"))

    def compare(words: pa.Table, members: pa.Table) -> pa.Table:
        sources = np.array(members.column("source").to_pylist(), object)
        order = np.argsort(sources)
        sources, size, vocabulary = sources[order], members.column("size").to_numpy()[order], members.column("words")[0].as_py()
        terms, word = np.unique(np.array(words.column("term").to_pylist() if len(words) else [], object), return_inverse=True)
        found: dict[str, list] = {"source": [], "part": [], "item": [], "value": []}

        def add(name: str, part: str, items: np.ndarray, values: np.ndarray) -> None:
            found["source"] += [name] * len(items)
            found["part"] += [part] * len(items)
            found["item"] += items.tolist()
            found["value"] += values.tolist()

        n = np.zeros((len(terms), len(sources)), np.int64)
        if len(terms):
            n[word, np.searchsorted(sources, np.array(words.column("source").to_pylist(), object))] = words.column("n").to_numpy()
        size = np.maximum(size + 2 * vocabulary, 1)
        shares = share(n, size)
        general = share(n.sum(1), members.column("size").to_numpy().sum() + 2 * max(vocabulary, 1))
        for i, name in enumerate(sources):
            others = np.arange(len(sources)) != i
            add(name, "pair", sources[others], distance(shares[:, i:i + 1], shares).sum(0)[others])
            more = np.flatnonzero((n[:, i] > 0) & (shares[:, i] > general))
            value = distance(shares[more, i], general[more])
            first = np.lexsort((more, -value))[:top]
            add(name, "term", terms[more[first]], value[first])
        kinds = {"source": pa.string(), "part": pa.string(), "item": pa.string(), "value": pa.int64()}
        table = pa.table({name: pa.array(found[name], kind) for name, kind in kinds.items()})
        return table.add_column(0, "lang", pa.repeat(members.column("lang")[0], len(table)))

    parts = dealt.groupBy("lang", "shard").cogroup(members.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value long")
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", place).where((F.col("part") == "pair") | (F.col("rank") <= top)))
