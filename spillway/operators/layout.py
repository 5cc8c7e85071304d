"""File layout: clustered and covering copies, row locations, per-file reports.

A row's address is the data file that holds it and its position in that file
(``_metadata.file_path`` and ``_metadata.row_index`` of the Parquet scan). The
metadata columns belong to the file scan, so they are selected straight after
the read, before any join or aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_clustered(df: DataFrame, path: str, by: list[str], rows_per_file: int,
                    mode: str = "error") -> None:
    """Write ``df`` as files holding disjoint ascending ranges of ``by``,
    sorted within each file, at most ``rows_per_file`` rows per file.

    Range partitioning samples the sort columns to pick boundaries, so a hot
    leading value is split across files by the following columns; Parquet
    min/max statistics then let range filters skip files that cannot match.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_file))
    (df.repartitionByRange(parts, *by)
     .sortWithinPartitions(*by)
     .write.mode(mode)
     .option("maxRecordsPerFile", rows_per_file)
     .parquet(path))


def with_location(df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``row_index`` and ``address`` ('file:row') to a
    freshly read Parquet DataFrame."""
    return (df.withColumn("file_path", F.col("_metadata.file_path"))
            .withColumn("row_index", F.col("_metadata.row_index"))
            .withColumn("address", F.format_string("%s:%d", F.col("file_path"), F.col("row_index"))))


def rows_per_file(df: DataFrame) -> DataFrame:
    """Row count per data file of a freshly read Parquet DataFrame."""
    return (df.select(F.col("_metadata.file_path").alias("file_path"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")))


def file_fill(df: DataFrame, width: F.Column, target_bytes: int) -> DataFrame:
    """Per data file: rows, data bytes used (sum of ``width``), bytes still
    free against ``target_bytes`` (negative when over) and the fill ratio."""
    per_file = (df.select(F.col("_metadata.file_path").alias("file_path"), width.alias("__w"))
                .groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("__w").cast("bigint").alias("used_bytes")))
    return (per_file
            .withColumn("target_bytes", F.lit(target_bytes).cast("bigint"))
            .withColumn("free_bytes", F.col("target_bytes") - F.col("used_bytes"))
            .withColumn("fill_ratio", F.col("used_bytes") / F.col("target_bytes")))


def file_inventory(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Every Parquet data file under each table path with its size on disk.

    ``tables`` maps a table label to ``(path, storage_class)``. File contents
    are not read: only the listing's path and length columns are selected.
    """
    listings = []
    for label, (path, storage_class) in tables.items():
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                   .option("recursiveFileLookup", "true").load(path)
                   .select(F.lit(label).alias("table_name"), F.lit(storage_class).alias("storage_class"),
                           F.col("path"), F.col("length").alias("size_bytes")))
        listings.append(listing)
    out = listings[0]
    for more in listings[1:]:
        out = out.unionByName(more)
    return out
