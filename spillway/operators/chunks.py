"""Fixed-size chunks of large values: split, reassemble and integrity checks.

A value of L bytes becomes max(1, ceil(L / size)) numbered chunks (``seq``
from 1); every chunk but the last holds exactly ``size`` bytes, and an empty
value has one empty chunk. Strings are chunked as UTF-8 bytes, so a character
may be split between chunks; it is whole again after reassembly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.operators.placement import CHUNK_BYTES


def as_bytes(col: Column) -> Column:
    """UTF-8 bytes of a string column; binary columns pass through."""
    return F.encode(col, "UTF-8")


def chunk_count(length: Column, size: int = CHUNK_BYTES) -> Column:
    return F.greatest(F.lit(1), F.ceil(length / F.lit(size))).cast("int")


def explode_chunks(df: DataFrame, value: str, size: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of binary column ``value`` (NULL values give no rows).

    Adds ``seq``, ``chunk_bytes``, ``total_bytes`` and ``data`` and drops
    ``value``. The split is a generator over each row: no shuffle, and no row
    ever holds more than one chunk besides its source value.
    """
    total = F.octet_length(F.col(value)).cast("bigint")
    with_seq = (df.where(F.col(value).isNotNull())
                .withColumn("total_bytes", total)
                .withColumn("seq", F.explode(F.sequence(F.lit(1), chunk_count(total, size)))))
    data = F.substring(F.col(value), (F.col("seq") - 1) * size + 1, size)
    return (with_seq.withColumn("data", data)
            .withColumn("chunk_bytes", F.octet_length("data"))
            .drop(value))


def reassemble(side: DataFrame, group: list[str], check: bool = True) -> DataFrame:
    """Concatenate chunks in ``seq`` order per ``group``: ``value`` and ``total_bytes``.

    With ``check``, a value whose length differs from its stated
    ``total_bytes`` stops the job instead of being returned damaged.
    One value is rebuilt in one task; values are bounded by the 2 GB limit of
    a single binary value.
    """
    agg = side.groupBy(*group).agg(
        F.expr("listagg(data) WITHIN GROUP (ORDER BY seq)").alias("value"),
        F.max("total_bytes").alias("total_bytes"))
    if check:
        ok = F.octet_length("value").cast("bigint") == F.col("total_bytes")
        agg = agg.withColumn("value", F.when(ok, F.col("value")).otherwise(
            F.raise_error(F.lit("reassembled value does not match its total_bytes")).cast("binary")))
    return agg


def chunk_faults(side: DataFrame, group: list[str], size: int = CHUNK_BYTES) -> DataFrame:
    """Groups of a chunked side table that are not safe to reassemble.

    One row per group with a fault: ``chunks``, ``stored_bytes``,
    ``total_bytes`` (largest stated) and ``problems``, a sorted array of
    'seq_gap' (seq values are not exactly 1..n), 'seq_repeat',
    'size_mismatch' (stored bytes differ from the stated total, or totals
    differ), 'chunk_too_big' and 'short_chunk' (a chunk other than the last
    is under ``size`` bytes). Only per-chunk numbers are shuffled, never the
    chunk data.
    """
    # The window and the aggregate share one shuffle on the group columns.
    by_group = Window.partitionBy(*group)
    per_chunk = side.select(*group, "seq", "total_bytes",
                            F.octet_length("data").cast("bigint").alias("n"),
                            F.max("seq").over(by_group).alias("last_seq"))
    stats = per_chunk.groupBy(*group).agg(
        F.count(F.lit(1)).alias("chunks"),
        F.count_distinct("seq").alias("distinct_seq"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("stored_bytes"),
        F.max("total_bytes").cast("bigint").alias("total_bytes"),
        F.min("total_bytes").cast("bigint").alias("min_total"),
        F.max("n").alias("max_n"),
        F.sum(F.when(F.col("seq").isNull(), 1).otherwise(0)).alias("null_seq"),
        # A short chunk is under `size` bytes and not the group's last.
        F.sum(F.when((F.col("n") < size) & (F.col("seq") < F.col("last_seq")), 1).otherwise(0))
        .alias("short_chunks"),
    )
    report = stats
    codes = [
        F.when((F.col("null_seq") > 0) | (F.col("min_seq") != 1) | (F.col("max_seq") != F.col("distinct_seq")),
               F.lit("seq_gap")),
        F.when(F.col("chunks") != F.col("distinct_seq") + F.col("null_seq"), F.lit("seq_repeat")),
        F.when((F.col("stored_bytes") != F.col("total_bytes")) | (F.col("min_total") != F.col("total_bytes")),
               F.lit("size_mismatch")),
        F.when(F.col("max_n") > size, F.lit("chunk_too_big")),
        F.when(F.coalesce(F.col("short_chunks"), F.lit(0)) > 0, F.lit("short_chunk")),
    ]
    problems = F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))
    return (report.withColumn("problems", problems)
            .where(F.size("problems") > 0)
            .select(*group, "chunks", "stored_bytes", "total_bytes", "problems"))
