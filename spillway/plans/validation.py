"""Validation of raw tables against their declared schema, key and column rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.constraints import ColumnRule, column_violations, rule_codes
from spillway.operators.keys import key_violations, split_repeats
from spillway.operators.tables import with_identity
from spillway.operators.translog import split_log_export
from spillway.plans.common import CUSTOMER_KEY, customers
from spillway.session import new_run_dir
from spillway.sources import read_table

# Declared limits of the customer table, in UTF-8 bytes.
CUSTOMER_RULES = [
    ColumnRule("c_mktsegment", max_bytes=10),
    ColumnRule("c_nationkey", not_null=True),
    ColumnRule("c_name", max_bytes=256),
    ColumnRule("c_address", max_bytes=40),
    ColumnRule("c_phone", max_bytes=15),
    ColumnRule("c_comment", max_bytes=8000),
]

# Declared rules of the wide demo table.
WIDE_ROWS_RULES = [
    ColumnRule("c1", not_null=True, max_bytes=256),
    ColumnRule("c2", not_null=True, max_bytes=8000),
]


def key_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys that are NULL or held by more than one row."""
    return key_violations(customers(spark, data_dir), CUSTOMER_KEY)


def column_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the wide demo table breaking its NOT NULL and byte-length rules."""
    return column_violations(read_table(spark, data_dir, "wide_rows"), "id", WIDE_ROWS_RULES)


def judged_rows(df: DataFrame, key: str, rules: list[ColumnRule]) -> tuple[DataFrame, DataFrame]:
    """``(rows, verdicts)`` of a raw keyed table.

    ``rows`` holds each distinct row once with its ``reasons`` for rejection
    ('null_key', 'duplicate_key' when its key holds differing rows, and the codes of
    the rules it breaks); without any, it is accepted.

    ``verdicts`` has one row per key, all NULL keys together: ``status`` ('accepted'
    or 'rejected'), the sorted ``reasons`` of any of its rows, ``n_rows`` and
    ``n_distinct``. Both come from one search for repeated keys.
    """
    split = split_repeats(df, key)
    codes = rule_codes(rules)
    null_keys = split.null_key_rows.groupBy(*df.columns).agg(F.count("*").alias("n_rows"))

    def tagged(part: DataFrame, *more: str) -> DataFrame:
        return part.withColumn("reasons", F.array_sort(F.concat(codes, F.array(*map(F.lit, more)).cast("array<string>"))))

    plain, conflicting, nameless = tagged(split.clean), tagged(split.conflict_rows, "duplicate_key"), tagged(null_keys, "null_key")
    rows = plain.unionByName(conflicting).unionByName(nameless.drop("n_rows"))

    one = F.lit(1).cast("long")
    single = plain.select(key, "reasons").join(split.repeated, key, "left").select(
        key, "reasons", F.coalesce("n_rows", one).alias("n_rows"), one.alias("n_distinct"))
    all_reasons = F.array_sort(F.array_distinct(F.flatten(F.collect_set("reasons")))).alias("reasons")
    several = conflicting.groupBy(key).agg(all_reasons).join(split.conflicts, key)
    nulls = nameless.groupBy(key).agg(all_reasons, F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_distinct"))
    verdicts = single.unionByName(several).unionByName(nulls)
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("rejected").alias("status")
    return rows, verdicts.select(key, status, "reasons", "n_rows", "n_distinct")


def customer_intake_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw customer table: write accepted rows (one per key) to
    a clean table and rejected rows with reasons to a quarantine table, and
    return one verdict per key."""
    df = customers(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "customer-intake")
    rows, verdicts = judged_rows(df, CUSTOMER_KEY, CUSTOMER_RULES)
    rows.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out_dir}/clean")
    rows.where(F.size("reasons") > 0).write.parquet(f"{out_dir}/quarantine")
    return verdicts


def log_export_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log export keyed by LSN: write the deduplicated table and a
    quarantine of invalid or conflicting records; return the table."""
    log = read_table(spark, data_dir, "log_records")
    out_dir = out_dir or new_run_dir(spark, "log-export")
    table, quarantine = split_log_export(log)
    table.write.parquet(f"{out_dir}/log_records")
    quarantine.write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/log_records")


def identity_renumber(spark: SparkSession, data_dir: str, seed: int = 1, step: int = 1,
                      out_dir: str | None = None) -> DataFrame:
    """Copy the wide demo table with a dense identity ``new_id`` in id order.

    A later batch appended with :func:`append_numbered` continues after the
    largest ``new_id`` already written.
    """
    out_dir = out_dir or new_run_dir(spark, "identity")
    numbered = with_identity(read_table(spark, data_dir, "wide_rows"), "id", seed=seed, step=step)
    numbered.write.parquet(out_dir)
    return spark.read.parquet(out_dir)


def append_numbered(spark: SparkSession, target: str, batch: DataFrame, order_by: str = "id",
                    step: int = 1) -> None:
    """Append ``batch`` to a numbered table, continuing after its largest ``new_id``."""
    last = spark.read.parquet(target).agg(F.max("new_id")).first()[0]
    numbered = with_identity(batch, order_by, step=step, start_after=last) if last is not None \
        else with_identity(batch, order_by, step=step)
    numbered.write.mode("append").parquet(target)
