"""Loads of customers with payloads, the run log, and bulk copies.

A load picks the customers with keys 1..n, attaches the chosen library
picture to each and writes the target in one set-oriented write; every load
appends one row to the run log.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.functions.text import datediff_ms, format_ms
from spillway.operators.keys import repeated_keys, with_one_row
from spillway.operators.offload import write_offload
from spillway.operators.placement import CUSTOMERS
from spillway.operators.runlog import publish_runs, read_runs, record_run, start_log
from spillway.operators.tables import create_table, empty_table, insert_select, new_version_path
from spillway.plans.common import CUSTOMER_KEY, customer_quarantine, customers, customers_split
from spillway.session import new_run_dir, path_exists, written
from spillway.sources import read_table
from spillway.sources.tables import CUSTOMERS_SCHEMA

SMALL_PICTURE_ID = 1
LARGE_PICTURE_ID = 2
PLACEHOLDER_LOGO = "X'00'"

# Bytes of pictures that one task attaches and writes. Rows are narrow until they
# get their picture, so the size of the customer table says little about the work.
TASK_PICTURE_BYTES = 1 << 30

# Largest picture that is sent whole to every executor.
BROADCAST_PICTURE_BYTES = 64 << 20


def picture_id(small: int) -> int:
    """Library id of the picture a load uses: 0 picks the large one."""
    return LARGE_PICTURE_ID if small == 0 else SMALL_PICTURE_ID


def library_value(library: DataFrame, library_id: int, column: str = "blob_binary") -> DataFrame:
    """One payload of the library by id: a one-row (or empty) DataFrame."""
    return library.where(F.col("id") == F.lit(library_id)).select(column)


def with_picture(rows: DataFrame, library: DataFrame, library_id: int) -> DataFrame:
    """Attach library picture ``library_id`` as ``c_companylogo`` to every row.

    A missing library row or a NULL picture attaches nothing and the result
    is empty. Rows are dealt out by the bytes they will have with the picture.
    """
    picture = library_value(library, library_id).dropna().withColumnRenamed("blob_binary", "c_companylogo")
    sizes = [r[0] for r in picture.select(F.octet_length("c_companylogo")).take(2)]
    if len(sizes) > 1:
        raise ValueError(f"library id {library_id} is not unique")
    rows, size = rows.drop("c_companylogo"), sum(sizes)
    if size > BROADCAST_PICTURE_BYTES:
        return with_one_row(rows, picture)
    tasks = 1 + rows.count() * size // TASK_PICTURE_BYTES
    return with_one_row(rows.repartition(tasks, CUSTOMER_KEY), F.broadcast(picture), copies=1)


def rows_to_load(spark: SparkSession, data_dir: str, n: int,
                 quarantine_path: str | None = None) -> tuple[DataFrame, int]:
    """Clean customers with keys 1..n; n = 0 means the table's row count.

    With ``quarantine_path``, the customer rows refused for a keyed load
    (keys with differing rows, NULL keys) are written there first.
    """
    if n == 0:
        n = customers(spark, data_dir).count()
    split = customers_split(spark, data_dir)
    if quarantine_path:
        customer_quarantine(split).write.parquet(quarantine_path)
    return split.clean.where(F.col(CUSTOMER_KEY).between(1, n)), n


def run_report(log: DataFrame) -> DataFrame:
    """Every run ordered by id with its duration in milliseconds, as a number
    and formatted with '.' between thousands and ' ms'."""
    diff = datediff_ms("start_date", "end_date")
    return (log.select("id", "name", "num_of_rows", "start_date", "end_date", diff.alias("diff_ms"))
            .withColumn("diff_text", format_ms("diff_ms"))
            .orderBy("id"))


def run_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded run history with formatted durations."""
    return run_report(read_table(spark, data_dir, "run_log"))


def _now() -> dt.datetime:
    """The present time in UTC, the session's time zone, without the zone."""
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def payload_lookup(spark: SparkSession, data_dir: str, library_id: int = 1) -> DataFrame:
    """The library entry ``library_id``: id, name, picture and string with
    their sizes and SHA-256 digests."""
    lib = read_table(spark, data_dir, "blob_library").where(F.col("id") == F.lit(library_id))
    return lib.select("id", "name", "blob_binary", "blob_string",
                      F.octet_length("blob_binary").cast("bigint").alias("binary_bytes"),
                      F.sha2("blob_binary", 256).alias("binary_sha256"),
                      F.octet_length("blob_string").cast("bigint").alias("string_bytes"))


def load_customers_with_picture(spark: SparkSession, data_dir: str, name: str, n: int = 0, small: int = 0,
                                recreate: int = 1, out_dir: str | None = None,
                                table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load customers 1..n, each with the chosen library picture, into an
    emptied keyed target and record the run.

    Returns ``(target, history)``: the loaded table and the whole run
    history ordered by id with formatted durations. The recorded row count is
    the requested n (after the 0 rule), not the rows loaded.
    """
    out_dir = out_dir or new_run_dir(spark, "payload-load")
    table = table or f"customers_load_{uuid.uuid4().hex[:8]}"
    log_path = f"{out_dir}/run_log"
    if not path_exists(spark, log_path):
        start_log(read_table(spark, data_dir, "run_log"), log_path)
    rows, n = rows_to_load(spark, data_dir, n, quarantine_path=new_version_path(f"{out_dir}/quarantine"))
    loaded = with_picture(rows, read_table(spark, data_dir, "blob_library"), picture_id(small))
    empty_table(spark, table, CUSTOMERS_SCHEMA, f"{out_dir}/target", recreate=recreate != 0)
    start = _now()
    insert_select(spark, table, loaded.select(*CUSTOMERS_SCHEMA.names))
    end = _now()
    _check_unique(spark.table(table), table)
    record_run(spark, log_path, name, n, start, end)
    return spark.table(table), run_report(read_runs(spark, log_path))


def customer_payload_load(spark: SparkSession, data_dir: str, name: str = "customer_payload_load", n: int = 0,
                          small: int = 0, recreate: int = 1, out_dir: str | None = None,
                          table: str | None = None) -> DataFrame:
    """Load customers 1..n with the chosen picture into an emptied keyed
    target, record the run, and return the target (see
    :func:`load_customers_with_picture` for the run history as well)."""
    return load_customers_with_picture(spark, data_dir, name, n, small, recreate, out_dir, table)[0]


def load_run_history(spark: SparkSession, data_dir: str, name: str = "small picture", n: int = 1000, small: int = 1,
                     recreate: int = 1, table: str = "demo.customers", out_dir: str | None = None) -> DataFrame:
    """Load customers 1..n with the chosen picture into the schema-qualified
    ``table``, record the run, and return the whole run history."""
    return load_customers_with_picture(spark, data_dir, name, n, small, recreate, out_dir, table)[1]


def _check_unique(df: DataFrame, label: str) -> None:
    if not repeated_keys(df, CUSTOMER_KEY).isEmpty() or not df.where(F.col(CUSTOMER_KEY).isNull()).isEmpty():
        raise ValueError(f"{label}: {CUSTOMER_KEY} is not a unique key")


def customer_bulk_copy(spark: SparkSession, data_dir: str, mode: str = "omit", out_dir: str | None = None,
                       table: str | None = None) -> DataFrame:
    """Copy all clean customers into an empty keyed target without pictures.

    The target's logo column defaults to the one-byte placeholder 00. In mode
    'omit' the insert leaves the logo out of its column list, so every row
    takes the default; in mode 'null' it inserts an explicit NULL, which
    stays NULL. The source logo is never copied.
    """
    if mode not in ("omit", "null"):
        raise ValueError("mode is 'omit' or 'null'")
    out_dir = out_dir or new_run_dir(spark, "bulk-copy")
    table = table or f"customers_copy_{uuid.uuid4().hex[:8]}"
    create_table(spark, table, CUSTOMERS_SCHEMA, f"{out_dir}/target", defaults={"c_companylogo": PLACEHOLDER_LOGO})
    split = customers_split(spark, data_dir)
    customer_quarantine(split).write.parquet(f"{out_dir}/quarantine")
    clean = split.clean
    others = [c for c in CUSTOMERS_SCHEMA.names if c != "c_companylogo"]
    if mode == "omit":
        insert_select(spark, table, clean.select(*others), columns=others)
    else:
        insert_select(spark, table, clean.select(*others, F.lit(None).cast("binary").alias("c_companylogo")),
                      columns=CUSTOMERS_SCHEMA.names)
    _check_unique(spark.table(table), table)
    return spark.table(table)


def separate_location_load(spark: SparkSession, data_dir: str, name: str = "separate_location_load", n: int = 0,
                           small: int = 0, out_dir: str | None = None, side_dir: str | None = None) -> DataFrame:
    """Load customers 1..n with a picture, holding every value that does not
    fit its row in a side table, which may lie anywhere. Returns the side
    table; each load writes a new version of both."""
    out_dir = out_dir or new_run_dir(spark, "separate-load")
    log_path = f"{out_dir}/run_log"
    if not path_exists(spark, log_path):
        start_log(read_table(spark, data_dir, "run_log"), log_path)
    rows, n = rows_to_load(spark, data_dir, n, quarantine_path=new_version_path(f"{out_dir}/quarantine"))
    loaded = with_picture(rows, read_table(spark, data_dir, "blob_library"), picture_id(small))
    start = _now()
    _, side = write_offload(loaded, CUSTOMERS, new_version_path(f"{out_dir}/base"),
                            new_version_path(side_dir or f"{out_dir}/side"), repeated_lobs=True)
    end = _now()
    record_run(spark, log_path, name, n, start, end)
    return side


def load_variant_runs(spark: SparkSession, data_dir: str, n: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Run the load with the small and the large picture, each with values kept
    in rows ('default') and with oversized values at a separate path
    ('separate'); tabulate rows, payload bytes and measured milliseconds."""
    out_dir = out_dir or new_run_dir(spark, "load-variants")
    log_path = start_log(read_table(spark, data_dir, "run_log"), f"{out_dir}/run_log")
    library = read_table(spark, data_dir, "blob_library")
    sizes = {r["id"]: r["n"] for r in library.where(F.col("id").isin(SMALL_PICTURE_ID, LARGE_PICTURE_ID))
             .select("id", F.octet_length("blob_binary").alias("n")).collect()}
    results = []
    # The rows to load are the same for every variant; each variant writes a
    # fresh, empty target.
    selected, _ = rows_to_load(spark, data_dir, n)
    selected.write.parquet(f"{out_dir}/rows")
    rows = spark.read.schema(selected.schema).parquet(f"{out_dir}/rows")
    for pid in (SMALL_PICTURE_ID, LARGE_PICTURE_ID):
        for location in ("default", "separate"):
            variant = f"picture {pid}, {location} location"
            target = f"{out_dir}/{location}_{pid}_{uuid.uuid4().hex[:8]}"
            loaded = with_picture(rows, library, pid)
            t0 = time.perf_counter()
            start = _now()
            if location == "default":
                loaded.write.parquet(f"{target}/base")
                rows_written = spark.read.parquet(f"{target}/base")
            else:
                rows_written, _ = write_offload(loaded, CUSTOMERS, f"{target}/base", f"{target}/side", repeated_lobs=True)
            end = _now()
            elapsed_ms = int((time.perf_counter() - t0) * 1000)
            record_run(spark, log_path, variant, n, start, end)
            rows_loaded = rows_written.count()
            results.append((variant, pid, location, n, rows_loaded, rows_loaded * (sizes.get(pid) or 0), elapsed_ms))
    return spark.createDataFrame(results, "variant string, picture_id bigint, location string, num_of_rows bigint, "
                                          "rows_loaded bigint, payload_bytes bigint, diff_ms bigint")


def parallel_load_runs(spark: SparkSession, data_dir: str, loads: int = 4, library_id: int = SMALL_PICTURE_ID,
                       out_dir: str | None = None, run_log: str | None = None) -> DataFrame:
    """Load all clean customers with a picture in ``loads`` loads at the same time.
    Each takes every ``loads``-th key and is recorded as a run of its own.

    Every load writes its own folder of the target, so that none waits for or
    disturbs another. ``run_log`` names the view of the run log that is made.
    """
    out_dir = out_dir or new_run_dir(spark, "parallel-loads")
    target = new_version_path(f"{out_dir}/target")
    log_path = f"{out_dir}/run_log"
    if not path_exists(spark, log_path):
        start_log(read_table(spark, data_dir, "run_log"), log_path)
    rows = written(customers_split(spark, data_dir).clean.drop("c_companylogo"), "load-rows")
    library = read_table(spark, data_dir, "blob_library")

    def load(number: int) -> tuple[int, int]:
        start = _now()
        own = rows.where(F.pmod(CUSTOMER_KEY, F.lit(loads)) == number - 1)
        with_picture(own, library, library_id).select(*CUSTOMERS_SCHEMA.names).write.parquet(f"{target}/load_no={number}")
        return number, record_run(spark, log_path, f"parallel load {number} of {loads}", own.count(), start, _now())

    with ThreadPoolExecutor(loads) as pool:
        runs = spark.createDataFrame(list(pool.map(load, range(1, loads + 1))), "load_no int, run_id long")
    loaded = spark.read.schema(T.StructType([*CUSTOMERS_SCHEMA]).add("load_no", T.IntegerType())).parquet(target)
    _check_unique(loaded, target)
    sizes = loaded.groupBy("load_no").agg(F.count("*").alias("n"), F.sum(F.octet_length("c_companylogo")).alias("bytes"))
    log = publish_runs(spark, log_path, run_log or f"run_log_{uuid.uuid4().hex[:8]}")
    none = F.lit(0).cast("long")
    return (runs.join(sizes, "load_no", "left").join(log.select(F.col("id").alias("run_id"), "diff_ms"), "run_id")
            .select("load_no", "run_id", F.coalesce("n", none).alias("rows_loaded"), F.coalesce("bytes", none).alias("payload_bytes"),
                    "diff_ms"))
