"""Contiguous shards of nearly equal size that keep equal texts together.

Texts are dealt to 65,536 groups by hash, so equal texts share a group however
many there are. The groups keep their hash order, and only their sizes reach
Spark's driver: a table of bounded size, whatever the input. A binary search
finds the smallest capacity at which a greedy pass needs no more than the
wanted number of shards, and the order is cut there.

All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.common import saved

GROUP_BITS = 16


def text_group(text: Column) -> Column:
    """The ordered group that a text belongs to, 0 to 65,535; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - GROUP_BITS)


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null counts as empty."""
    return (F.octet_length(F.coalesce(text, F.lit(""))) + 1).cast("bigint")


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest largest-shard size of any cut of ``sizes`` into at most
    ``shards`` contiguous runs."""
    ends = list(accumulate(sizes))

    def enough(capacity: int) -> bool:
        done = 0
        for _ in range(shards):
            at = bisect_right(ends, done + capacity)
            if at == len(ends):
                return True
            done = ends[at - 1] if at else 0
        return False

    total = ends[-1] if ends else 0
    low, high = max([-(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` runs: the index after each run
    but the last. No run exceeds the smallest possible capacity; within that,
    each takes as near as it can to an equal share of what is left."""
    capacity, ends = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    least = [len(sizes)]  # from which index the rest fits into 0, 1, ... shards
    for _ in range(shards - 1):
        least.append(bisect_left(ends, ends[least[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, share)
        if near > at and share - ends[near - 1] < ends[near] - share:
            near -= 1
        most = bisect_right(ends, ends[at] + capacity) - 1
        at = min(max(near, least[left], at), most)
        cuts.append(at)
    return cuts


def shard_column(docs: DataFrame, shards: int, text: str = "text") -> Column:
    """The shard of each text of ``docs``, 0 to ``shards`` - 1, as a Column."""
    groups = (docs.groupBy(text_group(F.col(text)).alias("at"))
              .agg(F.sum(text_size(F.col(text))).alias("size")).orderBy("at").collect())
    cuts = contiguous_cuts([g["size"] for g in groups], shards)
    starts = [groups[c]["at"] if c < len(groups) else 1 << GROUP_BITS for c in cuts]
    group = text_group(F.col(text))
    return sum(((group >= start).cast("int") for start in starts), F.lit(0))


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, size, text_crc32, shard, and slot, the
    document's gapless place in its shard.

    Repeated rows keep a slot each. A null text counts as empty, a null key
    stays null, other columns are ignored, and an empty table gives no rows.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), text_size(F.col(text)).alias("size"), F.crc32(value).alias("text_crc32"),
                       shard_column(docs, shards, text).alias("shard"))
    # Rows are numbered where they lie: a task's rows of one shard follow each
    # other, so counts per task and shard are all that has to be summed up.
    rows = saved(rows.sortWithinPartitions("shard").withColumn("at", F.monotonically_increasing_id()), "shard-rows")
    task = F.shiftright("at", 33)
    runs = rows.groupBy(task.alias("task"), "shard").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("task", "shard", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.withColumn("task", task).join(runs, ["task", "shard"])
            .select(key, "size", "text_crc32", "shard", (F.col("at") + F.col("shift")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 8, text: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` per shard."""
    docs.withColumn("shard", shard_column(docs, shards, text)).write.partitionBy("shard").parquet(path)
