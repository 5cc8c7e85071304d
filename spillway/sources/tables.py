"""Declared schemas of the customer, payload, log and trace tables, and readers.

Every table is read with its declared schema rather than an inferred one, so a
file with a drifted type fails at read time instead of producing wrong sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spillway.session import limit_reader_batch

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_address", T.StringType()),
    T.StructField("c_phone", T.StringType()),
    T.StructField("c_acctbal", T.DecimalType(19, 4)),
    T.StructField("c_comment", T.StringType()),
    T.StructField("c_companylogo", T.BinaryType()),
])

CUSTOMER_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("c_custkey", T.LongType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("text_value", T.StringType()),
    T.StructField("binary_value", T.BinaryType()),
    T.StructField("batch_name", T.StringType()),
])

BLOB_LIBRARY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("blob_binary", T.BinaryType()),
    T.StructField("blob_string", T.StringType()),
])

WIDE_ROWS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("c1", T.StringType()),
    T.StructField("c2", T.StringType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("num_of_rows", T.LongType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
])

LOG_RECORDS_SCHEMA = T.StructType([
    T.StructField("current_lsn", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("log_record_length", T.IntegerType()),
    T.StructField("alloc_unit_name", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("slot_id", T.IntegerType()),
    T.StructField("transaction_name", T.StringType()),
    T.StructField("begin_time", T.TimestampNTZType()),
])

TRACE_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("database_name", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("file_id", T.IntegerType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("lock_mode", T.StringType()),
    T.StructField("is_system", T.BooleanType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("batch_text", T.StringType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("row_count", T.LongType()),
])

UPDATE_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("update_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "blob_library": BLOB_LIBRARY_SCHEMA,
    "wide_rows": WIDE_ROWS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "log_records": LOG_RECORDS_SCHEMA,
    "trace_events": TRACE_EVENTS_SCHEMA,
    "update_arrivals": UPDATE_ARRIVALS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema (inferred for tables not declared here)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
        if any(isinstance(f.dataType, T.BinaryType) for f in SCHEMAS[name].fields):
            limit_reader_batch(spark)
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with a fixed schema.

    Files are taken in modification order, oldest first, so a folder that
    receives new files is read in arrival order.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``data_dir`` as a stream with its declared schema.

    The table may be one file or a folder of part files. A stream's source must
    be a folder or a pattern, so the name is given as a pattern that only it matches.
    """
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", SCHEMAS[name],
                       max_files_per_trigger=max_files_per_trigger)


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register each declared table under ``data_dir`` as a temporary view of
    its name, read with its declared schema, for use from Spark SQL."""
    names = list(names or SCHEMAS)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names
