"""Shared inputs of the jobs: the customer table read and cleaned once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.keys import KeyedSplit, split_repeats
from spillway.operators.tables import new_version_path
from spillway.session import list_subdirs, path_exists
from spillway.sources import read_table

CUSTOMER_KEY = "c_custkey"


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table as stored, read with its declared schema."""
    return read_table(spark, data_dir, "customers")


def customers_split(spark: SparkSession, data_dir: str) -> KeyedSplit:
    """Customers with exact repeats collapsed and conflicting keys set aside."""
    return split_repeats(customers(spark, data_dir), CUSTOMER_KEY)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer key that is held only by identical rows."""
    return customers_split(spark, data_dir).clean


def customer_quarantine(split: KeyedSplit) -> DataFrame:
    """Customer rows a keyed write refuses, each distinct row once, with a
    ``reason``: 'conflicting_key' (the key holds differing rows) or
    'null_key'."""
    return (split.conflict_rows.withColumn("reason", F.lit("conflicting_key"))
            .unionByName(split.null_key_rows.dropDuplicates().withColumn("reason", F.lit("null_key"))))


def written_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The complete version of a table under ``path``, written from ``df`` if an
    earlier run has left none."""
    for version in list_subdirs(spark, path):
        if path_exists(spark, f"{path}/{version}/_SUCCESS"):
            return spark.read.schema(df.schema).parquet(f"{path}/{version}")
    version = new_version_path(path)
    df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)
