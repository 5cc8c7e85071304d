"""Finding benchmark items in documents, re-parameterised ones included.

Words become templates: numbers, units and names turn into typed placeholders,
all others are lower-cased and lose their punctuation. Windows of several
template words are joined by hash, and so are windows in which names, or all
words, stay: names cannot be told in a copy in capitals or small letters. Where enough words of an item stand unchanged
in a document, it is a copy. Where they only line up, the words behind the
placeholders must agree: each word of the item stands for one and the same word
of the document throughout. A question with new numbers or names passes this
check, a chance likeness does not. Inserted and dropped words shift the rest of a
copy, so the words of neighbouring alignments count together.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.common import limit_text_batches, saved, text_chunks
from spillway.llm.words import run_hashes

WINDOW_WORDS = 8

# Words of an item that must line up; of a shorter item, all.
LEAST_WORDS = 13

# Fewest words of a window that are not placeholders.
LEAST_LITERALS = 3

NUMBER = re.compile(r"[+-]?\d[\d.,:/]*")
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degrees mph kph""".split())
OUTER_MARKS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "“”‘’«»¿¡…–—"

# Which windows an item might have, as one flag per value of their first bits.
# Its size is fixed: with more items it lets more windows through to the join.
FILTER_BITS = 22

# Words whose forms a task remembers, about 200 bytes each.
KNOWN_WORDS = 400_000

PLACEHOLDERS = {form: xxhash.xxh3_64_intdigest(form) | 1 for form in ("<number>", "<unit>", "<name>")}


def word_forms(word: str) -> tuple[str, str, str]:
    """A word in lower case without outer punctuation, the same with numbers and
    units as placeholders, and the same with names as placeholders too."""
    core = word.strip(OUTER_MARKS)
    plain = core.casefold()
    if core[:1].isdecimal() and NUMBER.fullmatch(core):
        return plain, "<number>", "<number>"
    if plain in UNITS:
        return plain, "<unit>", "<unit>"
    if len(core) > 1 and core[0].isupper() and core[1:].islower():
        return plain, plain, "<name>"
    return plain, plain, plain


class _Forms(dict):
    """A number for each word met, and under it a hash of each of its forms. A
    hash's lowest bit tells whether the form is a placeholder."""

    def __init__(self) -> None:
        self.hashes = array("Q"), array("Q"), array("Q")

    def __missing__(self, word: bytes) -> int:
        plain, typed, named = word_forms(word.decode("utf-8", "replace"))
        own = xxhash.xxh3_64_intdigest(plain) & ~1
        for hashes, form in zip(self.hashes, (plain, typed, named), strict=True):
            hashes.append(own if form is plain else PLACEHOLDERS[form])
        found = self[word] = len(self)
        return found


def template_windows(docs: DataFrame, key: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    """``key``, at (the first word's number), window (a hash), plain (hashes of
    the words) and n_words (of the text) of all windows, or of those that
    ``wanted`` flags. Windows are taken of each form of the words."""
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flags = _Forms(), shared.value
        for batch in batches:
            for first, texts in text_chunks(batch):
                if len(known) >= KNOWN_WORDS:
                    known = _Forms()
                words = [data.split() for data in texts]
                sizes = np.array([*map(len, words)])
                ends, of_text = np.cumsum(sizes), np.repeat(np.arange(len(texts)), sizes)
                # Where a window begins: all its words are of one text.
                starts = np.flatnonzero(np.arange(len(of_text)) + WINDOW_WORDS <= ends[of_text])
                if not len(starts):
                    continue
                numbers = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, len(of_text))
                forms = [np.frombuffer(hashes, np.uint64)[numbers] for hashes in known.hashes]
                found, before = [], None
                for templates in forms:
                    hashes = run_hashes(templates, starts, starts + WINDOW_WORDS)
                    slots = np.concatenate([[0], np.cumsum((templates & np.uint64(1)).astype(np.int64))])
                    kept = slots[starts + WINDOW_WORDS] - slots[starts] <= WINDOW_WORDS - LEAST_LITERALS
                    if before is not None:  # the same in both forms
                        kept &= hashes != before
                    before = hashes
                    if flags is not None:
                        kept &= flags[hashes >> np.uint64(64 - FILTER_BITS)]
                    found.append((starts[kept], hashes[kept]))
                at, window = map(np.concatenate, zip(*found, strict=True))
                row = of_text[at]
                plain = np.lib.stride_tricks.sliding_window_view(forms[0], WINDOW_WORDS)[at].ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array((at - (ends - sizes)[row]).astype(np.int32)),
                     pa.array(window.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, len(plain) + 1, WINDOW_WORDS, np.int32), plain.view(np.int64)),
                     pa.array(sizes[row].astype(np.int32))], names=["key", "at", "window", "plain", "n_words"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(rows, f"key {kind}, at int, window long, plain array<long>, n_words int")


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per copy of an item in a document: ``key``, ``item_key``,
    at_word (where the item starts or would start), matched_words, item_words
    and changed_words, the words that differ from the item's.

    Items of under eight words are too short to tell from chance and match
    nothing. Null texts and keys match nothing, repeated rows don't count twice,
    other columns are ignored, and empty tables give no rows.
    """
    sought = saved(template_windows(items, item_key, item_text), "benchmark-windows")
    wanted = np.zeros(1 << FILTER_BITS, bool)
    for start in sought.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("w")).distinct().collect():
        wanted[start["w"]] = True
    found = template_windows(docs.where(F.col(key).isNotNull()), key, text, wanted)
    sought = sought.select(F.col("key").alias("item"), F.col("at").alias("item_at"), "window",
                           F.col("plain").alias("item_plain"), F.col("n_words").alias("item_words"))
    pairs = F.explode(F.arrays_zip(F.sequence("item_at", F.col("item_at") + WINDOW_WORDS - 1).alias("place"),
                                   F.col("item_plain").alias("theirs"), F.col("plain").alias("ours")))
    copy = ["key", "item", "at_word", "item_words"]
    words = (found.join(sought, "window").where("item is not null")
             .select("key", "item", (F.col("at") - F.col("item_at")).alias("at_word"), "item_words", pairs.alias("w"))
             .select(*copy, "w.*"))
    # First per word of the item: does it always stand for the same word?
    each = words.groupBy(*copy, "theirs").agg(
        F.collect_set("place").alias("lined"),
        F.collect_set(F.when(F.col("ours") == F.col("theirs"), F.col("place"))).alias("same"),
        (F.min("ours") != F.max("ours")).alias("torn"))
    every = lambda lists: F.array_distinct(F.flatten(F.collect_list(lists)))
    lines = each.groupBy(*copy).agg(every("lined").alias("lined"), every("same").alias("same"), F.max("torn").alias("torn"))
    # Then per copy: alignments that follow each other closely are parts of one.
    order = Window.partitionBy("key", "item").orderBy("at_word")
    parts = (lines.withColumn("apart", (F.col("at_word") - F.lag("at_word").over(order) >= WINDOW_WORDS).cast("int"))
             .withColumn("copy", F.coalesce(F.sum("apart").over(order), F.lit(0)))
             .withColumn("sure", F.when(F.col("torn"), F.col("same")).otherwise(F.col("lined"))))

    def count(places: str) -> Column:
        """Words of the item, but no more than those of the document."""
        spots = F.transform(places, lambda place: place + F.col("at_word"))
        return F.least(F.size(every(places)), F.size(every(spots))).alias(places)

    return (parts.groupBy("key", "item", "item_words", "copy")
            .agg(F.min_by("at_word", F.struct(F.array_min("lined"), "at_word")).alias("first"),
                 *map(count, ["lined", "same", "sure"]))
            .where(F.greatest("same", "sure") >= F.least("item_words", F.lit(LEAST_WORDS)))
            .select(F.col("key").alias(key), F.col("item").alias(item_key), F.col("first").alias("at_word"),
                    F.col("lined").alias("matched_words"), "item_words",
                    (F.col("lined") - F.col("same")).alias("changed_words")))
