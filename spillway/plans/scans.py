"""Scans of the customer table and logo reports.

These jobs read the table as stored - repeats and conflicting keys included -
except where a job says it works on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.keys import fits
from spillway.operators.placement import CUSTOMERS
from spillway.operators.reports import projection_bytes
from spillway.plans.common import CUSTOMER_KEY, customers
from spillway.sources import read_table

PAYLOAD_COLUMN = "c_companylogo"
DEFAULT_TABLES = ("customers", "customer_updates", "blob_library", "wide_rows", "run_log", "log_records",
                  "trace_events")


def scan_with_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row with all nine columns, the logo payload included."""
    return customers(spark, data_dir)


def scan_without_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer row without the logo: the Parquet scan's read schema
    leaves the payload column out, so its bytes are never read."""
    df = customers(spark, data_dir)
    return df.select(*[c for c in df.columns if c != PAYLOAD_COLUMN])


def first_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """All distinct rows of the customers with the ``n`` smallest keys (NULL lowest).

    The ``n`` keys come from a top-n over the distinct keys (each task keeps
    its n smallest, then they are merged), so only ``n`` keys reach the join,
    a broadcast of a table whose size is the parameter.
    """
    df = customers(spark, data_dir)
    if n <= 0:
        return df.limit(0)
    keys = (df.select(CUSTOMER_KEY).distinct()
            .orderBy(F.col(CUSTOMER_KEY).asc_nulls_first()).limit(n)
            .withColumnRenamed(CUSTOMER_KEY, "__k"))
    keys = F.broadcast(keys) if fits(keys) else keys
    return (df.join(keys, df[CUSTOMER_KEY].eqNullSafe(keys["__k"]), "left_semi")
            .dropDuplicates())


def customers_without_logo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows whose logo IS NULL (empty and placeholder logos are not
    missing), with the other eight columns as stored."""
    df = customers(spark, data_dir)
    return df.where(F.col(PAYLOAD_COLUMN).isNull()).drop(PAYLOAD_COLUMN)


def logo_state(col: F.Column) -> F.Column:
    """'null', 'empty', 'placeholder' (the single byte 00) or 'picture'."""
    return (F.when(col.isNull(), F.lit("null"))
            .when(F.octet_length(col) == 0, F.lit("empty"))
            .when(col == F.unhex(F.lit("00")), F.lit("placeholder"))
            .otherwise(F.lit("picture")))


def placeholder_logo_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logo counts and bytes by state, all four states always present.

    One global aggregate (partial per task, one row shuffled per task), then
    the four states are unpivoted from that single row.
    """
    logo = F.col(PAYLOAD_COLUMN)
    state = logo_state(logo)
    n = F.coalesce(F.octet_length(logo), F.lit(0)).cast("bigint")
    aggs = []
    for s in ("null", "empty", "placeholder", "picture"):
        aggs += [F.count(F.when(state == s, F.lit(1))).alias(f"{s}_rows"),
                 F.coalesce(F.sum(F.when(state == s, n)), F.lit(0)).cast("bigint").alias(f"{s}_bytes")]
    totals = customers(spark, data_dir).agg(*aggs)
    args = [F.lit(4)]
    for s in ("null", "empty", "placeholder", "picture"):
        args += [F.lit(s), F.col(f"{s}_rows"), F.col(f"{s}_bytes")]
    return totals.select(F.stack(*args).alias("logo_state", "rows", "bytes"))


def scan_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data bytes a customer scan needs with and without the logo payload."""
    names = CUSTOMERS.names
    return projection_bytes(customers(spark, data_dir), CUSTOMERS, {
        "with_payload": names,
        "without_payload": [c for c in names if c != PAYLOAD_COLUMN],
    })


def payload_size_quantiles(spark: SparkSession, data_dir: str,
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 1.0),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate logo-size quantiles over all non-NULL logos.

    ``percentile_approx`` keeps a bounded sketch per task, so the rank error
    is at most N / ``accuracy``; the quantile 1.0 is the exact maximum.
    """
    size = F.octet_length(F.col(PAYLOAD_COLUMN)).cast("bigint")
    inner = [q for q in quantiles if q < 1.0]
    df = customers(spark, data_dir).where(F.col(PAYLOAD_COLUMN).isNotNull()).select(size.alias("n"))
    aggs = [F.count(F.lit(1)).alias("values"), F.max("n").alias("top")]
    if inner:
        aggs.append(F.percentile_approx("n", inner, accuracy).alias("approx"))
    totals = df.agg(*aggs)
    entries = []
    for i, q in enumerate(quantiles):
        value = F.col("top") if q >= 1.0 else F.col("approx")[inner.index(q)]
        entries.append(F.struct(F.lit(float(q)).alias("quantile"), value.cast("bigint").alias("logo_bytes")))
    return (totals.select(F.explode(F.array(*entries)).alias("e"), "values")
            .select("e.quantile", "e.logo_bytes", F.col("values").cast("bigint").alias("values")))


def table_row_counts(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = DEFAULT_TABLES) -> DataFrame:
    """Row count of each named table as a 64-bit number (0 when empty)."""
    counts = [read_table(spark, data_dir, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
