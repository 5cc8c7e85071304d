"""Finding licence wordings in documents.

Texts and wordings become shingles of five words. Overlapping windows of a text
are compared with windows of the long wordings by MinHash: the smallest eight
shingle hashes of a window are its bands, of one value each. Two windows that
share a part J of their shingles meet in some band with a probability of more
than 1 - (1 - J)^8, which is 0.999997 at J = 0.8. Short notices have less than
a window; for them a window is a single shingle, whose MinHash is itself.

Only wordings that a band retrieves are looked at further. They are verified
exactly: the text must hold at least ``LEAST_CONTAINED`` of the wording's shingles.

All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm.common import let
from spillway.llm.license_texts import GRANTS, NOTICES

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
BANDS = 8
WINDOW, STEP = 32, 16


def _from(items: Column, skipped: int) -> Column:
    return F.slice(items, skipped + 1, F.size(items))


def _pairs(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, whatever their case and punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def fives(h: Column) -> Column:
        twos = _pairs(h, _from(h, 1))
        fours = let(twos, lambda t: _pairs(t, _from(t, 2)))
        return F.slice(_pairs(fours, _from(h, 4)), 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0)))

    return let(hashes, fives)


def window_minima(found: Column, step: int) -> Column:
    """The MinHash bands of all windows of WINDOW shingles that start ``step``
    apart, one after the other."""
    starts = F.when(F.size(found) >= WINDOW, F.sequence(F.lit(1), F.size(found) - (WINDOW - 1), F.lit(step))).otherwise(
        F.array().cast("array<int>"))
    return F.flatten(F.transform(starts, lambda at: F.slice(F.sort_array(F.slice(found, at, WINDOW)), 1, BANDS)))


class Wording(NamedTuple):
    """A licence wording: its shingles, and the values that retrieve it."""
    license: str
    long: bool
    shingles: list[int]
    bands: list[int]


def wordings(spark: SparkSession) -> list[Wording]:
    """The wordings of this package. Long ones have a window at every shingle."""
    texts = [(name, text, n >= len(NOTICES)) for n, (name, text) in enumerate([*NOTICES, *GRANTS])]
    found = shingles(F.col("text"))
    rows = spark.createDataFrame(texts, "license string, text string, long boolean").select(
        "license", "long", F.array_distinct(found), F.array_distinct(F.when(F.col("long"), window_minima(found, 1)).otherwise(found)))
    return [Wording(*row) for row in rows.collect()]


def verified(ours: Column, wording: Wording) -> Column:
    """license, contained and at_word of a wording in a text's shingles, or null if
    too few of its shingles are there."""
    shared = F.array_intersect(F.lit(wording.shingles), ours)
    return let(shared, lambda both: F.when(F.size(both) >= LEAST_CONTAINED * len(wording.shingles), F.struct(
        F.lit(wording.license).alias("license"), (F.size(both) / len(wording.shingles)).alias("contained"),
        (F.array_min(F.transform(both, lambda x: F.array_position(ours, x))) - 1).cast("int").alias("at_word"))))


def license_matches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and licence found in it: ``key``, license, contained
    (the largest share of a wording's shingles) and at_word, the first place.

    Null and empty texts hold none; repeated rows and rows with a null key give
    one row per key; other columns are ignored; an empty table gives no rows.
    """
    known = wordings(docs.sparkSession)
    values = {long: F.lit(sorted({v for w in known if w.long == long for v in w.bands})) for long in (False, True)}

    def found(ours: Column, bands: Column) -> Column:
        looked_up = {False: ours, True: bands}
        each = F.array(*[F.when(F.arrays_overlap(looked_up[w.long], F.lit(w.bands)), verified(ours, w)) for w in known])
        # Most texts meet no band at all, and are done with after two look-ups.
        return F.when(F.arrays_overlap(ours, values[False]) | F.arrays_overlap(bands, values[True]), each)

    matches = let(shingles(F.col(text)), lambda ours: let(window_minima(ours, STEP), lambda bands: found(ours, bands)))
    return (docs.select(F.col(key).alias("key"), F.explode(matches).alias("match")).where("match is not null")
            .groupBy("key", "match.license").agg(F.max("match.contained").alias("contained"), F.min("match.at_word").alias("at_word"))
            .withColumnRenamed("key", key))
