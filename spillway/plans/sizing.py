"""Row widths and value placement of the customer and wide demo tables.

All of these are per-row expressions over one row per key; the only shuffles
are the repeated-key check and the final grouping of summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.placement import (
    CUSTOMERS,
    ROW_LIMIT,
    WIDE_ROWS,
    bytes_col,
    placement_col,
    row_width,
    widest_column,
    with_placement,
)
from spillway.plans.common import clean_customers
from spillway.sources import read_table

PLACED_COLUMNS = ("c_name", "c_address", "c_comment", "c_companylogo")


def row_width_audit(spark: SparkSession, data_dir: str, limit: int = ROW_LIMIT) -> DataFrame:
    """Data bytes of every customer row, its widest column and whether it
    exceeds ``limit``."""
    name, size = widest_column(CUSTOMERS)
    width = row_width(CUSTOMERS)
    return clean_customers(spark, data_dir).select(
        "c_custkey", width.alias("width"), name.alias("widest_column"), size.alias("widest_bytes"),
        (width > F.lit(limit)).alias("over_limit"))


def placements(df: DataFrame, force: bool = False, limit: int = ROW_LIMIT) -> DataFrame:
    """One row per key and variable-length column: ``bytes`` and ``placement``."""
    placed = with_placement(df, CUSTOMERS, limit, force=["c_companylogo"] if force else None)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(bytes_col(c)).alias("bytes"),
                        F.col(placement_col(c)).alias("placement")) for c in PLACED_COLUMNS]
    return (placed.select("c_custkey", F.explode(F.array(*entries)).alias("e"))
            .select("c_custkey", "e.column_name", "e.bytes", "e.placement"))


def value_placement(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Label each variable-length customer value 'null', 'inline', 'overflow'
    or 'lob'; with ``force`` every non-NULL logo is held out of row."""
    return placements(clean_customers(spark, data_dir), force=force)


def placement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values and bytes per column and placement (partial aggregation per task)."""
    return (placements(clean_customers(spark, data_dir))
            .groupBy("column_name", "placement")
            .agg(F.count(F.lit(1)).alias("values"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")))


def wide_row_insert_check(spark: SparkSession, data_dir: str, limit: int = ROW_LIMIT) -> DataFrame:
    """Width of each wide demo row and which of its two strings overflows."""
    placed = with_placement(read_table(spark, data_dir, "wide_rows"), WIDE_ROWS, limit)
    return placed.select("id", "width", F.col(placement_col("c1")).alias("c1_placement"),
                         F.col(placement_col("c2")).alias("c2_placement"))


def row_width_histogram(spark: SparkSession, data_dir: str, band_bytes: int = 1000,
                        limit: int = ROW_LIMIT) -> DataFrame:
    """Customer rows per width band of ``band_bytes``, with how many of them
    exceed ``limit``: how close the table sits to the row size limit."""
    width = row_width(CUSTOMERS)
    band = (F.floor(width / F.lit(band_bytes)) * F.lit(band_bytes)).cast("bigint")
    return (clean_customers(spark, data_dir)
            .select(band.alias("band_start"), (width > F.lit(limit)).alias("over"))
            .groupBy("band_start")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("over"), F.lit(1))).alias("over_limit_rows"))
            .select("band_start", (F.col("band_start") + F.lit(band_bytes - 1)).alias("band_end"), "rows",
                    "over_limit_rows"))
