"""Batches and statements of trace events, the update stream's lag, and the
side table that batches of logo updates rewrite."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spillway.operators.batches import batch_activity, statement_of
from spillway.plans import payloads
from spillway.plans.common import clean_customers
from spillway.sources.tables import TRACE_EVENTS_SCHEMA

# Made-up batch texts.
STATEMENTS = {
    "SELECT * FROM t WHERE id = 12": "select * from t where id = ?",
    "select *\r\n\tfrom  t where name = N'O''Brien' ": "select * from t where name = ?",
    "EXEN'x' t1 1a _2 3.14 É": "exen? t1 1a _2 ?.? É",
    "a = 'open to the end 1 ''": "a = ?",
    "'''' '' n'b'N'c'7": "? ? ???",
    "x = '" + "it''s " * 20_000 + "'": "x = ?",
    "": "",
}


def test_literals_of_a_statement_become_placeholders(spark):
    rows = spark.createDataFrame([(t,) for t in STATEMENTS], "t string").select("t", statement_of("t").alias("s")).collect()
    assert {r.t: r.s for r in rows} == STATEMENTS


@pytest.mark.parametrize("span", ["minute", "day"])
def test_a_batch_stays_open_across_spans_of_time(spark, span):
    # Made-up events: (minute, name); the second batch is never completed.
    made = [(0, "sql_batch_starting"), (1, "page_split"), (200, "physical_page_write"), (300, "sql_batch_completed"),
            (301, "page_split"), (400, "sql_batch_starting"), (900, "physical_page_write"), (901, "sql_batch_starting")]
    start = dt.datetime(2026, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=m), name, "db", 5, *[None] * 9) for i, (m, name) in enumerate(made)]
    table = spark.createDataFrame(rows + rows[:3], TRACE_EVENTS_SCHEMA)
    found = {r.start_seq: tuple(r)[1:] for r in batch_activity(table, span).collect()}
    assert found == {0: (start + dt.timedelta(minutes=300), 1, 1, 0), 5: (None, 1, 0, 0)}


def test_customers_find_their_logo_in_the_shared_library(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    library = payloads.shared_payload_store(spark, data_dir, out_dir=f"{scratch}/shared")
    found = (spark.read.parquet(f"{scratch}/shared/customers").join(library, "logo_sha256", "left")
             .select("c_custkey", "data"))
    clean = clean_customers(spark, data_dir).select("c_custkey", F.col("c_companylogo").alias("data"))
    assert found.count() == clean.count() and found.exceptAll(clean).isEmpty()
    assert library.select("data").distinct().count() == library.count()
