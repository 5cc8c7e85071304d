"""Offload, chunk and restore customer values; storage footprint reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.chunks import chunk_faults, explode_chunks
from spillway.operators.keys import sized_broadcast
from spillway.operators.offload import (
    offload,
    rehydrate,
    write_bucketed,
    write_offload,
)
from spillway.operators.placement import CHUNK_BYTES, CUSTOMERS, ROW_LIMIT, with_placement
from spillway.operators.reports import footprint_by_class, footprint_in_row
from spillway.plans.common import CUSTOMER_KEY, clean_customers
from spillway.session import new_run_dir
from spillway.sources import read_table
from spillway.sources.tables import CUSTOMERS_SCHEMA

TEXT_COLUMNS = ["c_name", "c_address", "c_comment"]
SIDE_KEY = [CUSTOMER_KEY, "column_name"]


def payload_chunking(spark: SparkSession, data_dir: str, size: int = CHUNK_BYTES) -> DataFrame:
    """Every non-NULL customer logo as numbered ``size``-byte chunks."""
    logos = clean_customers(spark, data_dir).select(CUSTOMER_KEY, "c_companylogo")
    return explode_chunks(logos, "c_companylogo", size).select(
        CUSTOMER_KEY, "seq", "chunk_bytes", "total_bytes", "data")


def wide_column_offload(spark: SparkSession, data_dir: str, limit: int = ROW_LIMIT,
                        out_dir: str | None = None) -> DataFrame:
    """Move name, address and comment values out of over-limit customer rows.

    Writes the base table (NULL where a value moved), the side table, and a
    report of rows still over the limit (the logo never moves here); returns
    the side table.
    """
    out_dir = out_dir or new_run_dir(spark, "wide-column-offload")
    df = clean_customers(spark, data_dir)
    _, side = write_offload(df, CUSTOMERS, f"{out_dir}/base", f"{out_dir}/side", limit, movable=TEXT_COLUMNS)
    still_over = (with_placement(df, CUSTOMERS, limit, movable=TEXT_COLUMNS)
                  .where(F.col("over_limit_after")).select(CUSTOMER_KEY, "width", "width_after"))
    still_over.write.parquet(f"{out_dir}/still_over_limit")
    return side.select(CUSTOMER_KEY, "column_name", "seq", "total_bytes", "data")


def offload_customers(spark: SparkSession, data_dir: str, out_dir: str, limit: int = ROW_LIMIT,
                      force: list[str] | None = None, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Offload clean customers under ``out_dir`` and read both tables back.

    With ``buckets``, both are written as catalog tables bucketed on the key,
    so restoring them later needs no shuffle.
    """
    clean = clean_customers(spark, data_dir)
    if not buckets:
        return write_offload(clean, CUSTOMERS, f"{out_dir}/base", f"{out_dir}/side", limit, force=force)
    base, side = offload(clean, CUSTOMERS, limit, force=force)
    tag = uuid.uuid4().hex[:8]
    return (write_bucketed(base, f"customers_base_{tag}", f"{out_dir}/base", [CUSTOMER_KEY], buckets),
            write_bucketed(side, f"customers_side_{tag}", f"{out_dir}/side", [CUSTOMER_KEY], buckets,
                           [CUSTOMER_KEY, "column_name", "seq"]))


def payload_rehydrate(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                      out_dir: str | None = None, buckets: int | None = None) -> DataFrame:
    """Rebuild full customer rows from offloaded base and side tables.

    The side table is read only when a requested column may have moved.
    With ``buckets`` the tables are bucketed on the key and the restore
    joins them without a shuffle.
    """
    out_dir = out_dir or new_run_dir(spark, "rehydrate")
    base, side = offload_customers(spark, data_dir, out_dir, buckets=buckets)
    return rehydrate(base, side, CUSTOMERS, CUSTOMERS_SCHEMA, columns=columns)


def _value_bytes(name: str) -> F.Column:
    width = dict(CUSTOMERS.columns)[name]
    if width is not None:
        return F.when(F.col(name).isNotNull(), F.lit(width)).cast("bigint")
    return F.octet_length(F.col(name)).cast("bigint")


def offload_rehydrate_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offload, restore and compare, per non-key column: values and bytes in
    and out, values moved, and keys whose restored value differs."""
    out_dir = out_dir or new_run_dir(spark, "roundtrip")
    original = clean_customers(spark, data_dir)
    base, side = write_offload(original, CUSTOMERS, f"{out_dir}/base", f"{out_dir}/side")
    restored = rehydrate(base, side, CUSTOMERS, CUSTOMERS_SCHEMA)
    columns = [c for c in CUSTOMERS.names if c != CUSTOMER_KEY]

    # Values meet as sizes and fingerprints, so the join shuffles no payload, and each
    # version is read once for all figures.
    def prints(df: DataFrame, tag: str) -> DataFrame:
        value = lambda c: F.col(c) if c == "c_companylogo" else F.col(c).cast("string")
        return df.select(CUSTOMER_KEY, *[F.when(F.col(c).isNotNull(), F.struct(
            F.sha2(value(c).cast("binary"), 256).alias("print"), _value_bytes(c).alias("bytes"))).alias(f"{c}_{tag}") for c in columns])

    both = prints(original, "in").join(prints(restored, "out"), CUSTOMER_KEY, "full_outer")
    figures = []
    for c in columns:
        for tag in ("in", "out"):
            side_of = F.col(f"{c}_{tag}")
            figures += [F.count(side_of), F.coalesce(F.sum(side_of["bytes"]), F.lit(0)).cast("bigint")]
        figures.append(F.count_if(~F.col(f"{c}_in").eqNullSafe(F.col(f"{c}_out"))))
    names = ["values_in", "bytes_in", "values_out", "bytes_out", "mismatches"]
    totals = both.agg(*[x.alias(f"f{i}") for i, x in enumerate(figures)])
    each = [x for i, c in enumerate(columns) for x in (F.lit(c), *[F.col(f"f{i * len(names) + k}") for k in range(len(names))])]
    moved = side.where(F.col("seq") == 1).groupBy("column_name").agg(F.count(F.lit(1)).alias("moved"))
    return (totals.select(F.stack(F.lit(len(columns)), *each).alias("column_name", *names)).join(moved, "column_name", "left")
            .select("column_name", *names[:4], F.coalesce("moved", F.lit(0).cast("bigint")).alias("moved"), "mismatches"))


def chunk_integrity(side: DataFrame, size: int = CHUNK_BYTES) -> DataFrame:
    """Faulty (key, column) groups of a customer side table."""
    return chunk_faults(side, SIDE_KEY, size)


def chunk_integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offload customers and check the written side table's chunks."""
    out_dir = out_dir or new_run_dir(spark, "chunk-check")
    _, side = offload_customers(spark, data_dir, out_dir)
    return chunk_integrity(side)


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, values, chunks and bytes per copy and storage class: the base
    copy after offloading, and the covering copy by nation."""
    df = clean_customers(spark, data_dir)
    base = footprint_by_class(df, CUSTOMERS, "base")
    by_nation = footprint_in_row(df.select("c_nationkey", CUSTOMER_KEY, "c_companylogo"),
                                 fixed_bytes=12, variable=["c_companylogo"], copy="by_nation")
    return base.unionByName(by_nation)


FOOTPRINT_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(copy_name STRING)
RETURNS TABLE (copy STRING, storage_class STRING, rows BIGINT, values BIGINT, chunks BIGINT, bytes BIGINT,
               mb DOUBLE)
RETURN SELECT * FROM {view} WHERE copy_name IS NULL OR copy = copy_name
"""


def register_footprint_function(spark: SparkSession, data_dir: str, function: str = "storage_footprint_of") -> str:
    """Register the footprint as a SQL table function ``function(copy)``.

    ``SELECT * FROM storage_footprint_of('base')`` returns that copy's rows;
    a NULL argument returns every copy. The footprint is computed once and
    written, and the function reads the written table.
    """
    path = new_run_dir(spark, "footprint")
    storage_footprint(spark, data_dir).write.parquet(path)
    view = f"footprint_{uuid.uuid4().hex[:12]}"
    spark.read.parquet(path).createOrReplaceTempView(view)
    spark.sql(FOOTPRINT_FUNCTION_SQL.format(function=function, view=view))
    return function


def table_function_footprint(spark: SparkSession, data_dir: str, copy: str | None = None) -> DataFrame:
    """The storage footprint of one copy by name, or of all copies for NULL."""
    function = register_footprint_function(spark, data_dir)
    return spark.sql(f"SELECT * FROM {function}(CAST(:copy AS STRING))", args={"copy": copy})


def shared_payload_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct logo once, with the number of customers that hold it.

    Writes ``customers``, which hold the logo's SHA-256 in its place, and
    ``library``, which is returned. Only one customer's copy of each logo is
    read again for its bytes; logos are counted by fingerprint.
    """
    out_dir = out_dir or new_run_dir(spark, "shared-payloads")
    clean = clean_customers(spark, data_dir)
    print_of = F.sha2("c_companylogo", 256)
    clean.withColumn("logo_sha256", print_of).drop("c_companylogo").write.parquet(f"{out_dir}/customers")
    held = (spark.read.parquet(f"{out_dir}/customers").where("logo_sha256 is not null").groupBy("logo_sha256")
            .agg(F.count(F.lit(1)).alias("customers"), F.min(CUSTOMER_KEY).alias(CUSTOMER_KEY)))
    known = (read_table(spark, data_dir, "blob_library").groupBy(F.sha2("blob_binary", 256).alias("logo_sha256"))
             .agg(F.min("id").alias("library_id")))
    library = (clean.select(CUSTOMER_KEY, "c_companylogo")
               .join(sized_broadcast(held.join(known, "logo_sha256", "left")), CUSTOMER_KEY)
               .select("logo_sha256", F.octet_length("c_companylogo").cast("bigint").alias("logo_bytes"), "customers",
                       "library_id", F.col("c_companylogo").alias("data")))
    library.write.parquet(f"{out_dir}/library")
    return spark.read.parquet(f"{out_dir}/library")
