"""Move values that do not fit their row into a chunked side table, and back.

``offload`` splits a keyed table into a *base* table, which holds NULL where
a value moved (or drops a forced column entirely) and lists the moved columns
of each row in ``moved_columns``, and a *side* table of
``(key..., column_name, placement, seq, total_bytes, data)`` rows, one per
chunk of each moved value. ``rehydrate`` joins them back byte for byte; only
base rows that list a moved column take part in that join, so rows that kept
all their values - nearly all of them - are never shuffled.

Both tables are plain DataFrames; writing them to separate paths keeps large
payloads out of scans that do not ask for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.chunks import as_bytes, explode_chunks
from spillway.operators.keys import sized_broadcast
from spillway.operators.placement import (
    CHUNK_BYTES,
    ROW_LIMIT,
    RowLayout,
    placement_col,
    with_placement,
)

SIDE_COLUMNS = ["column_name", "placement", "seq", "total_bytes", "data"]
MOVED = "moved_columns"


def _moved(name: str):
    return F.col(placement_col(name)).isin("overflow", "lob")


def _as_binary(df: DataFrame, name: str):
    dt = df.schema[name].dataType
    return F.col(name) if isinstance(dt, T.BinaryType) else as_bytes(F.col(name))


def offload(df: DataFrame, layout: RowLayout, limit: int = ROW_LIMIT, chunk_size: int = CHUNK_BYTES,
            movable: list[str] | None = None, force: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` (one row per key) into ``(base, side)``.

    Values move under :func:`with_placement`'s rule. Forced columns are
    dropped from the base table: every non-NULL value of them lives in the
    side table, however small.
    """
    force = list(force or [])
    key = list(layout.key)
    placed = with_placement(df, layout, limit, movable=movable, force=force)
    variable = layout.variable

    base_cols = []
    for name in df.columns:
        if name in force:
            continue
        if name in variable:
            base_cols.append(F.when(_moved(name), F.lit(None).cast(df.schema[name].dataType))
                             .otherwise(F.col(name)).alias(name))
        else:
            base_cols.append(F.col(name))
    moved_list = F.filter(F.array(*[F.when(_moved(n), F.lit(n)) for n in variable]), lambda x: x.isNotNull())
    base = placed.select(*base_cols, moved_list.alias(MOVED))

    entries = [
        F.when(_moved(name), F.struct(F.lit(name).alias("column_name"),
                                      F.col(placement_col(name)).alias("placement"),
                                      _as_binary(df, name).alias("value")))
        for name in variable
    ]
    any_moved = F.lit(False)
    for name in variable:
        any_moved = any_moved | _moved(name)
    moved = (placed.where(any_moved)
             .select(*key, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("m"))
             .select(*key, "m.column_name", "m.placement", "m.value"))
    side = explode_chunks(moved, "value", chunk_size).select(*key, *SIDE_COLUMNS)
    return base, side


def rehydrate(base: DataFrame, side: DataFrame, layout: RowLayout, schema: T.StructType,
              columns: list[str] | None = None, check: bool = True) -> DataFrame:
    """Rebuild rows from ``base`` and ``side``: the key and ``columns``
    (default: every column of ``schema``), each equal to the original value.

    Strings are decoded from their reassembled UTF-8 bytes. When no requested
    column can have moved, the side table is not read at all. With ``check``,
    a value whose length differs from its stated ``total_bytes`` stops the job.
    """
    key = list(layout.key)
    wanted = [c for c in (columns or [f.name for f in schema.fields]) if c not in key]
    may_move = [c for c in wanted if c in layout.variable]
    if not may_move:
        return base.select(*key, *[F.col(c) if c in base.columns else F.lit(None).cast(schema[c].dataType).alias(c)
                                   for c in wanted])
    if MOVED in base.columns:
        touched = F.arrays_overlap(F.col(MOVED), F.array(*[F.lit(c) for c in may_move]))
        whole = base.where(~touched).select(
            *key, *[F.col(c) if c in base.columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in wanted])
        return whole.unionByName(_join_side(base.where(touched), side, key, wanted, may_move, schema, check))
    return _join_side(base, side, key, wanted, may_move, schema, check)


def _join_side(base: DataFrame, side: DataFrame, key: list[str], wanted: list[str], may_move: list[str],
               schema: T.StructType, check: bool) -> DataFrame:
    """Left join ``base`` to the values reassembled from ``side`` per key."""
    chunks = side.where(F.col("column_name").isin(may_move))
    aggs = []
    for name in may_move:
        aggs += [
            F.expr(f"listagg(CASE WHEN column_name = '{name}' THEN data END) "
                   f"WITHIN GROUP (ORDER BY seq)").alias(f"{name}__value"),
            F.max(F.when(F.col("column_name") == name, F.col("total_bytes"))).alias(f"{name}__total"),
            F.count(F.when(F.col("column_name") == name, F.lit(1))).alias(f"{name}__chunks"),
        ]
    restored = chunks.groupBy(*key).agg(*aggs)

    joined = base.join(restored, key, "left")
    out = []
    for name in wanted:
        dt = schema[name].dataType
        base_value = F.col(name) if name in base.columns else F.lit(None).cast(dt)
        if name not in may_move:
            out.append(base_value.alias(name))
            continue
        raw = F.col(f"{name}__value")
        if check:
            bad = F.octet_length(raw).cast("bigint") != F.col(f"{name}__total")
            raw = F.when(bad, F.raise_error(F.lit(f"{name}: reassembled bytes do not match total_bytes"))
                         .cast("binary")).otherwise(raw)
        value = raw if isinstance(dt, T.BinaryType) else F.decode(raw, "UTF-8")
        present = F.col(f"{name}__chunks") > 0
        if check and MOVED in base.columns:
            lost = F.array_contains(MOVED, name) & ~F.coalesce(present, F.lit(False))
            base_value = F.when(lost, F.raise_error(F.lit(f"{name}: the side table has no chunk of a moved value")).cast(dt)) \
                .otherwise(base_value)
        out.append(F.when(present, value).otherwise(base_value).alias(name))
    return joined.select(*key, *out)


def set_payloads(side: DataFrame, updates: DataFrame, key: list[str], column: str, placement: str = "lob",
                 chunk_size: int = CHUNK_BYTES) -> DataFrame:
    """Replace the side-table value of ``column`` for the keys in ``updates``.

    ``updates`` holds the key columns and ``value`` (binary; NULL removes the
    value). The chunks of those keys are dropped and the new values' chunks
    appended; the base table is not touched. The join that drops old chunks
    is a broadcast anti join when the updated keys fit, else a shuffle join.
    """
    keys = sized_broadcast(updates.select(*key).distinct())
    old = side.where(F.col("column_name") == F.lit(column))
    kept = old.join(keys, key, "left_anti")
    new = explode_chunks(updates.select(*key, "value"), "value", chunk_size).select(
        *key, F.lit(column).alias("column_name"), F.lit(placement).alias("placement"), "seq", "total_bytes", "data")
    return side.where(F.col("column_name") != F.lit(column)).unionByName(kept).unionByName(new)


def write_bucketed(df: DataFrame, table: str, path: str, key: list[str], buckets: int,
                   sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as catalog table ``table`` at ``path``, hash-bucketed on
    ``key`` into ``buckets`` sorted files; return the table.

    Base and side tables bucketed alike join and group by key with no
    shuffle when read (a sort-merge join of co-located buckets). Writing
    costs one shuffle, so bucket tables that are restored more than once.
    """
    (df.repartition(buckets, *key)
     .write.bucketBy(buckets, *key).sortBy(*(sort_by or key))
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def write_offload(df: DataFrame, layout: RowLayout, base_path: str, side_path: str, limit: int = ROW_LIMIT,
                  movable: list[str] | None = None, force: list[str] | None = None,
                  repeated_lobs: bool = False) -> tuple[DataFrame, DataFrame]:
    """:func:`offload` ``df``, write the base and the side table to their own
    paths, anywhere, and read both back. No row is sorted or shuffled for it.

    With ``repeated_lobs``, large objects and overflowed strings get files of
    their own, at the price of one more scan. Parquet stores equal chunks of a
    file once, but only until its distinct chunks exceed a small dictionary, which
    the strings of many rows soon do."""
    parts = offload(df, layout, limit, movable=movable, force=force)
    paths = (base_path, side_path)
    is_lob = F.col("placement") == "lob"
    parts[0].write.parquet(base_path)
    (parts[1].where(is_lob) if repeated_lobs else parts[1]).write.parquet(side_path)
    if repeated_lobs:
        parts[1].where(~is_lob).write.mode("append").parquet(side_path)
    base, side = (df.sparkSession.read.schema(part.schema).parquet(path) for part, path in zip(parts, paths, strict=True))
    return base, side
