"""Jobs over the exported transaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spillway.operators.translog import shared_blocks, transaction_records, transaction_volume
from spillway.sources import read_table


def transaction_log_inspection(spark: SparkSession, data_dir: str, name: str = "UpdateRecord",
                               table_prefix: str | None = None, ignore_case: bool = False) -> DataFrame:
    """Log records in the blocks written by transactions named ``name``,
    optionally for one table prefix, in log order."""
    return transaction_records(read_table(spark, data_dir, "log_records"), name, table_prefix, ignore_case)


def transaction_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and large-object records written per transaction."""
    return transaction_volume(read_table(spark, data_dir, "log_records"))


def shared_log_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log blocks written by more than one transaction."""
    return shared_blocks(read_table(spark, data_dir, "log_records"))
