"""Physical layout of the customer data: clustered and covering copies,
row addresses and per-file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators import layout
from spillway.operators.offload import write_offload
from spillway.operators.placement import CUSTOMERS, row_width
from spillway.plans.common import CUSTOMER_KEY, clean_customers, customers
from spillway.session import new_run_dir

TARGET_FILE_BYTES = 128 * 1024 * 1024


def customers_clustered_copy(spark: SparkSession, data_dir: str, rows_per_file: int = 100_000,
                             out_dir: str | None = None) -> DataFrame:
    """Rewrite clean customers as key-ordered files (disjoint ascending key
    ranges, sorted inside, at most ``rows_per_file`` rows each) and read the
    copy back; key range filters on it skip files by their min/max stats."""
    out_dir = out_dir or new_run_dir(spark, "clustered")
    layout.write_clustered(clean_customers(spark, data_dir), out_dir, [CUSTOMER_KEY], rows_per_file)
    return spark.read.parquet(out_dir)


def covering_copy_by_nation(spark: SparkSession, data_dir: str, rows_per_file: int = 100_000,
                            out_dir: str | None = None) -> DataFrame:
    """A second copy (nation, key, logo) ordered by nation then key, carrying
    the logos in full, so nation lookups need not touch the base table.

    Nation keys are skewed; range partitioning on (nation, key) splits a hot
    nation across several files instead of one task.
    """
    out_dir = out_dir or new_run_dir(spark, "by-nation")
    copy = clean_customers(spark, data_dir).select("c_nationkey", CUSTOMER_KEY, "c_companylogo")
    layout.write_clustered(copy, out_dir, ["c_nationkey", CUSTOMER_KEY], rows_per_file)
    return spark.read.parquet(out_dir).orderBy("c_nationkey", CUSTOMER_KEY)


def row_locator(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and position of each stored customer row, and 'file:row'."""
    return (layout.with_location(customers(spark, data_dir))
            .select(CUSTOMER_KEY, "file_path", "row_index", "address"))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored customer rows per data file."""
    return layout.rows_per_file(customers(spark, data_dir))


def file_fill_report(spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Per customer data file: rows, data bytes used and bytes still free
    against ``target_bytes``."""
    return layout.file_fill(customers(spark, data_dir), row_width(CUSTOMERS), target_bytes)


def file_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data file of the offloaded base table and its side table, with
    storage class and size on disk (file contents are not read)."""
    out_dir = out_dir or new_run_dir(spark, "inventory")
    base, side = f"{out_dir}/base", f"{out_dir}/side"
    write_offload(clean_customers(spark, data_dir), CUSTOMERS, base, side)
    return layout.file_inventory(spark, {"base": (base, "in_row"), "side": (side, "out_of_row")})
