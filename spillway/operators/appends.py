"""Appending to a keyed table without reading or rewriting what it holds.

The table is a folder with one sub-folder per append. Its files carry a Bloom filter
of their keys, so looking up a batch's keys skips the row groups that cannot hold
them, also where keys are in no order.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.text import now
from spillway.session import list_subdirs

LOAD = "load_no"

# Keys per condition that Spark hands to the Parquet reader one by one, and keys of a
# batch up to which that is done. Of larger batches, only the key range is handed on.
KEYS_PER_CONDITION = 10
LOOKED_UP_KEYS = 500


def write_load(df: DataFrame, table: str, load: int, key: str) -> None:
    """Write ``df`` as load number ``load`` of the table."""
    (df.write.option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option(f"parquet.bloom.filter.adaptive.enabled#{key}", "true").parquet(f"{table}/{LOAD}={load}"))


def read_loads(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the table, with the number of the load that brought them."""
    return spark.read.parquet(table)


def possible_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``table`` that the Parquet reader can't rule out for ``keys``."""
    some = [r[0] for r in keys.select(key).dropna().distinct().limit(LOOKED_UP_KEYS + 1).collect()]
    if len(some) <= LOOKED_UP_KEYS:
        parts = [F.col(key).isin(some[i:i + KEYS_PER_CONDITION]) for i in range(0, len(some), KEYS_PER_CONDITION)]
        return table.where(functools.reduce(operator.or_, parts, F.lit(False)))
    return table.where(F.col(key).between(*keys.agg(F.min(key), F.max(key)).first()))


def append_new_keys(spark: SparkSession, table: str, batch: DataFrame, key: str, reserved: DataFrame | None = None) -> tuple[int, DataFrame]:
    """Append the rows of ``batch`` whose keys are new; return the load's number and
    the refused rows with ``reasons`` and ``refused_at``.

    A row is refused if its key is NULL, stands in the table or in ``reserved``, or in
    another row of the batch (of equal rows one is taken), or if its column ``faults``
    lists any. Appending a batch again adds nothing.
    """
    batch = batch.dropDuplicates()
    held = possible_rows(read_loads(spark, table), batch, key).select(key)
    if reserved is not None:
        held = held.unionByName(reserved.select(key))
    held = held.join(batch.select(key), key, "left_semi").distinct().withColumn("held", F.lit(True))
    repeated = batch.groupBy(key).count().where("count > 1").select(key, F.lit(True).alias("repeated"))
    reasons = F.concat("faults", F.array(F.when(F.col(key).isNull(), "null_key"), F.when(F.col("held"), "existing_key"),
                                         F.when(F.col("repeated"), "repeated_key")))
    checked = (batch.join(held, key, "left").join(repeated, key, "left")
               .withColumn("reasons", F.array_sort(F.array_compact(reasons))).drop("held", "repeated", "faults"))
    load = 1 + max((int(d.split("=")[1]) for d in list_subdirs(spark, table) if d.startswith(f"{LOAD}=")), default=-1)
    write_load(checked.where(F.size("reasons") == 0).drop("reasons"), table, load, key)
    return load, checked.where(F.size("reasons") > 0).withColumn("refused_at", now())
