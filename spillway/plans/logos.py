"""Customer logos kept apart from the customer rows, and what functions say of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.functions.text import sha256_hex
from spillway.operators.updates import CUSTOMER_UPDATES, exact_once
from spillway.plans.common import CUSTOMER_KEY, customers_split, written_once
from spillway.session import new_run_dir
from spillway.sources import read_table, read_table_stream
from spillway.streaming.payloads import begin_store, compact_store, current_payloads, current_store, start_store
from spillway.streaming.runner import run_to_end

LOGO = "c_companylogo"


def current_logo_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None, compact_after: int = 1) -> DataFrame:
    """Keep the logos of all customers current from the stream of delivered updates,
    and report each customer's logo and the update that decided it.

    Each micro-batch adds only the logos it assigns. After ``compact_after`` batches
    or more, the store is compacted to one logo per customer. A later run with the
    same ``out_dir`` goes on where this one ended.
    """
    out_dir = out_dir or new_run_dir(spark, "logo-store")
    clean = customers_split(spark, data_dir).clean
    keys = written_once(spark, clean.select(CUSTOMER_KEY), f"{out_dir}/keys")
    begin_store(clean.select(CUSTOMER_KEY, F.col(LOGO).alias("value")), CUSTOMER_UPDATES, out_dir)
    logos = exact_once(read_table(spark, data_dir, "customer_updates").where(F.col("column_name") == LOGO), CUSTOMER_UPDATES)
    logos = written_once(spark, logos.join(keys, CUSTOMER_KEY, "left_semi").select(
        CUSTOMER_KEY, *CUSTOMER_UPDATES.order, F.col("binary_value").alias("value")), f"{out_dir}/logo_updates")
    arrivals = read_table_stream(spark, data_dir, "update_arrivals", max_files_per_trigger)
    run_to_end(start_store(arrivals, logos, CUSTOMER_UPDATES, out_dir))
    compact_store(spark, out_dir, CUSTOMER_UPDATES, compact_after)
    now = current_payloads(current_store(spark, out_dir, CUSTOMER_UPDATES), CUSTOMER_UPDATES)
    return keys.join(now, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, F.octet_length("value").cast("bigint").alias("logo_bytes"), sha256_hex("value").alias("logo_sha256"),
        "update_id")


def register_byte_ranges(spark: SparkSession, name: str = "byte_ranges") -> str:
    """Register the SQL table function ``name(total, size)``: the byte ranges, of at
    most ``size``, that make up a value of ``total`` bytes. NULL and 0 have none.

    Use it per row: ``FROM t, LATERAL byte_ranges(octet_length(t.value), 8000)``.
    """
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(total BIGINT, size INT)
        RETURNS TABLE (part INT, first_byte BIGINT, last_byte BIGINT)
        RETURN SELECT CAST(part AS INT), (part - 1) * size, least(part * size, total) - 1
               FROM (SELECT explode(sequence(1L, (total + size - 1) div size)) AS part) WHERE total > 0""")
    return name


def logo_read_plan(spark: SparkSession, data_dir: str, size: int = 4000) -> DataFrame:
    """The byte ranges in which to read each customer's logo, so that no reader takes
    more than ``size`` bytes at once. Customers without a logo, or with an empty one,
    have none."""
    function = register_byte_ranges(spark)
    sizes = customers_split(spark, data_dir).clean.select(CUSTOMER_KEY, F.octet_length(LOGO).alias("n"))
    return spark.sql(f"SELECT c_custkey, part, first_byte, last_byte FROM {{sizes}}, LATERAL {function}(n, {int(size)})", sizes=sizes)
