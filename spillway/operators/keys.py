"""Keys: exact repeats, conflicting rows and size-checked broadcasts.

A keyed table may receive the same row twice (an exact repeat, harmless) or two
different rows under one key (a conflict that a keyed write must refuse).

The plan keeps the wide payload columns out of every shuffle it can: the keys
that occur more than once are found from the key column alone, and only the
rows of those keys are compared in full. Rows whose key occurs once - almost
all of them - are never shuffled. The repeated-key set is broadcast only after
its size has been counted; beyond the bound the joins fall back to shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.session import written

# Largest number of rows a helper table may have to be broadcast. A table of a
# few keys per row is at most a few tens of MB at this bound.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df``.

    Counting runs a job over ``df``; use it for narrow helper tables (keys,
    flags) whose count is cheap compared with the join they feed.
    """
    return F.broadcast(df) if fits(df, limit) else df


def with_one_row(rows: DataFrame, source: DataFrame, how: str = "inner", copies: int = 16) -> DataFrame:
    """``rows`` with the columns of the one row of ``source`` added to each.

    The row is copied ``copies`` times and each copy joins its share of
    ``rows``. Spark sends a small source to every task; for a large one it
    shuffles, and no task then holds more than its share.
    """
    source = source.withColumn("__copy", F.explode(F.array([F.lit(i) for i in range(copies)])))
    return (rows.withColumn("__copy", F.monotonically_increasing_id() % copies)
            .join(source, "__copy", how).drop("__copy"))


def fits(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows."""
    return df.count() <= limit


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_keys(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Non-NULL key values held by more than one row, with ``n_rows``.

    Reads only the key columns; the count is partially aggregated before the
    shuffle, so a key held by a third of all rows costs one row per task.
    """
    keys = _keys(key)
    return (df.select(*keys).where(_key_present(keys))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


@dataclass
class KeyedSplit:
    """Result of :func:`split_repeats`.

    ``clean``: one row per key held only by identical rows.
    ``conflicts``: keys held by differing rows, with ``n_rows`` and ``n_distinct``.
    ``conflict_rows``: the distinct rows of those keys.
    ``null_key_rows``: rows whose key is NULL (a keyed table cannot hold them).
    ``repeated``: keys held by several rows, equal or not, with ``n_rows``.
    """

    clean: DataFrame
    conflicts: DataFrame
    conflict_rows: DataFrame
    null_key_rows: DataFrame
    repeated: DataFrame


def split_repeats(df: DataFrame, key: str | list[str],
                  broadcast_limit: int = BROADCAST_ROW_LIMIT) -> KeyedSplit:
    """Collapse exact repeated rows and set aside keys held by differing rows.

    Comparison is over all columns, NULL equal to NULL, binary values byte for
    byte. Only rows of repeated keys are shuffled; their full-row distinct is
    hash-partitioned on the whole row, so a hot key with many differing rows
    spreads over all tasks, and its exact copies collapse map-side.

    The repeated keys and their distinct rows are written once, so that each
    use of a result reads ``df`` once.
    """
    keys = _keys(key)
    present = df.where(_key_present(keys))
    null_key_rows = df.where(~_key_present(keys))
    repeated = written(repeated_keys(df, keys), "repeated-keys")
    # Every helper table below has at most one row per repeated key, so one
    # count bounds them all.
    small = fits(repeated, broadcast_limit)
    hint = F.broadcast if small else (lambda d: d)
    repeated = hint(repeated)

    single = present.join(repeated, keys, "left_anti")
    suspects = written(present.join(repeated, keys, "left_semi").dropDuplicates(), "repeated-rows")
    per_key = suspects.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct"))
    per_key = hint(per_key.join(repeated, keys, "inner"))
    repeats_only = suspects.join(per_key.where(F.col("n_distinct") == 1).select(*keys), keys, "left_semi")
    conflicts = per_key.where(F.col("n_distinct") > 1).select(*keys, "n_rows", "n_distinct")
    conflict_rows = suspects.join(conflicts.select(*keys), keys, "left_semi")
    return KeyedSplit(
        clean=single.unionByName(repeats_only),
        conflicts=conflicts,
        conflict_rows=conflict_rows,
        null_key_rows=null_key_rows,
        repeated=repeated,
    )


def clean_rows(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for keys held only by identical rows (see :func:`split_repeats`)."""
    return split_repeats(df, key).clean


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Columns: the key, ``kind`` ('null', 'repeat' when all its rows are equal,
    'conflict' otherwise), ``n_rows`` and ``n_distinct`` (distinct rows over
    all columns, NULL equal to NULL). All NULL keys form one row. An empty
    result means the table may be written with ``key`` as its unique key.
    """
    repeated = sized_broadcast(repeated_keys(df, key))
    suspects = df.join(repeated.select(key), key, "left_semi")
    dup_stats = (suspects.dropDuplicates()
                 .groupBy(key).agg(F.count(F.lit(1)).alias("n_distinct")))
    dups = dup_stats.join(repeated, key, "inner").select(
        key,
        F.when(F.col("n_distinct") == 1, F.lit("repeat")).otherwise(F.lit("conflict")).alias("kind"),
        "n_rows", "n_distinct")
    # Grouping by the key puts all NULL keys in one group; there is none
    # when no key is NULL.
    null_row = (df.where(F.col(key).isNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(F.struct(*df.columns)).alias("n_distinct"))
                .select(key, F.lit("null").alias("kind"), "n_rows", "n_distinct"))
    return dups.unionByName(null_row)
