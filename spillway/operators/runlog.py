"""A log of runs that several sessions may write at once.

The log is a folder: one part per finished run, beside the history it began with.
A run's id is reserved by making a file of that name, which only one session can.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.tables import drop_table, quoted_table
from spillway.session import make_new_file
from spillway.sources.tables import RUN_LOG_SCHEMA

# The milliseconds that a run took, for the definition of a view.
MILLISECONDS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {}) div 1000"
DIFF_MS = f"{MILLISECONDS.format('end_date')} - {MILLISECONDS.format('start_date')}"


def start_log(history: DataFrame, log_path: str) -> str:
    """Start a run log at ``log_path`` from earlier runs."""
    history.write.parquet(f"{log_path}/history")
    return log_path


def read_runs(spark: SparkSession, log_path: str) -> DataFrame:
    """All runs recorded so far."""
    return spark.read.schema(RUN_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path)


def reserve_run(spark: SparkSession, log_path: str) -> int:
    """An id larger than that of any run recorded so far, and never given twice."""
    run_id = (read_runs(spark, log_path).agg(F.max("id")).first()[0] or 0) + 1
    while not make_new_file(spark, f"{log_path}/_ids/{run_id}"):
        run_id += 1
    return run_id


def record_run(spark: SparkSession, log_path: str, name: str, num_of_rows: int, start: dt.datetime,
               end: dt.datetime | None) -> int:
    """Add one run to the log under a new id; return the id."""
    run_id = reserve_run(spark, log_path)
    (spark.createDataFrame([(run_id, name, num_of_rows, start, end)], RUN_LOG_SCHEMA)
     .coalesce(1).write.parquet(f"{log_path}/runs/{run_id}"))
    return run_id


def publish_runs(spark: SparkSession, log_path: str, name: str) -> DataFrame:
    """Make the log readable as the catalog view ``name``, which adds ``diff_ms``:
    the milliseconds from start to end, NULL while a run has no end."""
    table = quoted_table(f"{name}_rows")
    drop_table(spark, f"{name}_rows")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_LOG_SCHEMA)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{log_path}'")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_table(name)} AS SELECT *, {DIFF_MS} AS diff_ms FROM {table}")
    return spark.table(name)
