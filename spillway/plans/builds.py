"""Keyed tables built from others: an append that refuses keys, and the wide demo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.appends import LOAD, append_new_keys, read_loads, write_load
from spillway.operators.constraints import ColumnRule, rule_codes
from spillway.operators.placement import ROW_LIMIT
from spillway.operators.tables import clone_schema, create_table, insert_select, insert_values, with_defaults, with_identity
from spillway.plans.common import CUSTOMER_KEY, customers_split
from spillway.plans.validation import WIDE_ROWS_RULES
from spillway.session import new_run_dir
from spillway.sources import read_table
from spillway.sources.tables import CUSTOMERS_SCHEMA

# Declared limits of the columns that new customers bring, in UTF-8 bytes.
NEW_CUSTOMER_RULES = [ColumnRule("c_nationkey", not_null=True), ColumnRule("c_name", max_bytes=256),
                      ColumnRule("c_mktsegment", max_bytes=10)]


def customer_keyed_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the ``customer`` table to the clean customers, and return the whole
    target; ``appended`` marks the new rows.

    Refused rows go to a quarantine with every reason: a key that any customer row
    holds, a missing nation, a text over its limit, or a balance that is no number of
    DECIMAL(19,4). Rows already stored are not written again.
    """
    out_dir = out_dir or new_run_dir(spark, "keyed-append")
    split = customers_split(spark, data_dir)
    target = f"{out_dir}/customers"
    write_load(split.clean, target, 0, CUSTOMER_KEY)
    batch = read_table(spark, data_dir, "customer")
    balance = F.col("c_acctbal").try_cast("decimal(19,4)")
    padded = F.concat("c_mktsegment", F.repeat(F.lit(" "), 10 - F.octet_length("c_mktsegment")))
    unfit = F.when(F.col("c_acctbal").isNotNull() & balance.isNull(), "unfit_c_acctbal")
    rows = with_defaults(batch.withColumns({"faults": F.array_append(rule_codes(NEW_CUSTOMER_RULES), unfit),
                                            "c_acctbal": balance, "c_mktsegment": padded}),
                         T.StructType([*CUSTOMERS_SCHEMA]).add("faults", T.ArrayType(T.StringType())))
    load, refused = append_new_keys(spark, target, rows, CUSTOMER_KEY, split.conflicts)
    refused.write.parquet(f"{out_dir}/quarantine")
    return read_loads(spark, target).select(*CUSTOMERS_SCHEMA.names, (F.col(LOAD) == load).alias("appended"))


def demo_table_build(spark: SparkSession, data_dir: str, table: str = "demo.wide_rows", out_dir: str | None = None) -> DataFrame:
    """Build the wide demo table from the names and comments of the clean customers,
    add two test rows, and show which rows exceed the row limit.

    The empty table takes its columns from the query that fills it. Customers whose
    name or comment is missing or too long go to a quarantine.
    """
    out_dir = out_dir or new_run_dir(spark, "demo-table")
    source = customers_split(spark, data_dir).clean.select(CUSTOMER_KEY, F.col("c_name").alias("c1"), F.col("c_comment").alias("c2"))
    checked = source.withColumn("reasons", rule_codes(WIDE_ROWS_RULES))
    checked.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
    rows = with_identity(checked.where(F.size("reasons") == 0), CUSTOMER_KEY, name="id").select("id", "c1", "c2")
    create_table(spark, table, clone_schema(rows), f"{out_dir}/table")
    insert_select(spark, table, rows)
    last = spark.table(table).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    insert_values(spark, table, [(last + 1, "A" * 200, "B" * 5460), (last + 2, "A" * 100, "B" * 8000)], ["id", "c1", "c2"])
    width = (F.octet_length("c1") + F.octet_length("c2") + 8).cast("long")
    return spark.table(table).select("id", "c1", "c2", width.alias("row_width"),
                                     F.when(width > ROW_LIMIT, "overflow").otherwise("inline").alias("c2_placement"))
