"""Near-duplicate groups by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; documents link when theirs differ in at most
``max_bits``. For that radius r, 2^(r+1) - 1 masks are built so that any r bit
positions are left out by at least one of them. Two fingerprints within the
radius therefore agree on all bits of some mask, and no pair can be missed.

Fingerprints that share a masked value are only candidates. They are linked
exactly and without listing pairs: two values differ in at most r bits when
one can be reached from both by flipping half of r bits, so each candidate
names the values around it and those who name the same one belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.llm.common import limit_text_batches, saved
from spillway.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text over its lower-cased word shingles, as an
    unsigned number. A shorter text is one shingle; one without words gives 0."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII blanks part words
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
                if len(words) >= shingle_words else iter([b" ".join(words)]))
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 15):
        size = min(n - start, 1 << 15)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s, _ in zip(shingles, range(size))), "<u8", size)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def simhash_column(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(F.col(text))


def signed(value: int) -> int:
    """An unsigned 64-bit number as Spark's bigint of the same bits."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(radius: int) -> list[int]:
    """2^(radius+1) - 1 masks such that any ``radius`` bit positions are all
    unset in one of them."""
    count = (1 << (radius + 1)) - 1
    # Position i carries a code of radius+1 bits. Mask v holds the positions
    # whose code has an odd number of bits in common with v; for any radius
    # codes some v is orthogonal to all of them.
    return [sum(1 << i for i in range(BITS) if ((i % count + 1) & v).bit_count() % 2) for v in range(1, count + 1)]


def flips(most: int) -> Iterator[int]:
    """All 64-bit numbers with at most ``most`` bits set."""
    for n in range(most + 1):
        for at in combinations(range(BITS), n):
            yield sum(1 << i for i in at)


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all values of the column ``print`` (distinct)
    that differ in at most ``max_bits`` bits."""
    masks = F.array(*[F.struct(F.lit(n).alias("mask"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("value"))
                      for n, m in enumerate(covering_masks(max_bits))])
    keys = prints.select("print", F.explode(masks).alias("key")).select("print", "key.*")
    shared = saved(keys.groupBy("mask", "value").agg(F.min("print").alias("lo"), F.max("print").alias("hi"))
                   .where("lo < hi").select("mask", "value"), "simhash-keys")
    near = keys.join(shared, ["mask", "value"]).select("print").distinct()
    # Values at half the radius from a common one. For an odd radius one side
    # of a pair is a bit nearer, so only such near ones may hold others.
    half, inner = max_bits - max_bits // 2, set(flips(max_bits // 2))
    around = F.array(*[F.struct(F.lit(signed(x)).alias("by"), F.lit(x in inner).alias("inner")) for x in flips(half)])
    named = near.select("print", F.explode(around).alias("f")).select(
        "print", "f.inner", F.col("print").bitwiseXOR(F.col("f.by")).alias("centre"))
    # A centre has at most as many members as there are ways to flip its bits.
    return (named.groupBy("centre").agg(F.min(F.when(F.col("inner"), F.col("print"))).alias("a"),
                                        F.collect_set("print").alias("members"))
            .where("a is not null and size(members) > 1")
            .select("a", F.explode("members").alias("b")).where("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """One row per document: ``key``, fingerprint (16 hex digits) and
    component_id, the smallest key reachable over links of at most ``max_bits``
    (0 to 3) differing bits, its own included.

    Texts without words, null ones among them, have fingerprint zero and link
    like any other. Repeated rows stay. A null key never names a group; a group
    of null keys alone has a null id. An empty table gives no rows.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    limit_text_batches(docs.sparkSession)
    rows = saved(docs.select(F.col(key).alias("key"), simhash_column(text, shingle_words).alias("print")), "simhash")
    prints = saved(rows.groupBy("print").agg(F.min("key").alias("first")), "simhash-prints")
    if max_bits:
        groups = connected_components(linked_fingerprints(prints, max_bits))
        prints = prints.join(groups, F.col("print") == F.col("node"), "left")
        prints = saved(prints.select("print", "first", F.coalesce("component", "print").alias("group")), "simhash-groups")
        firsts = prints.groupBy("group").agg(F.min("first").alias("component_id"))
        prints = saved(prints.join(firsts, "group").select("print", "component_id"), "simhash-groups")
    else:
        prints = prints.withColumnRenamed("first", "component_id")
    return rows.join(prints, "print").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
