"""Jobs whose exact wording matters: stream folders, names, arguments, restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spillway.operators import translog
from spillway.plans import layout, loads, payloads


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The tables with the streamed ones as folders of part files."""
    source, target = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(source):
        if name.split(".")[0] in ("trace_events", "customer_updates"):
            spark.read.parquet(f"{source}/{name}").repartition(4).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return target


@pytest.mark.parametrize("recreate", [1, 0])
def test_load_into_a_named_schema_returns_the_history(spark, data_root, recreate):
    path = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{path}/run_log.parquet")
    history = loads.load_run_history(spark, path, n=20, recreate=recreate, table="demo_of_test.customers").collect()
    assert len(history) == before.count() + 1
    last = history[-1]
    assert (last.id, last["name"], last.num_of_rows) == (before.agg(F.max("id")).first()[0] + 1, "small picture", 20)
    assert last.diff_ms >= 0 and last.diff_text.endswith(" ms")
    loaded = spark.table("demo_of_test.customers")
    assert 0 < loaded.count() <= 20 and loaded.agg(F.min(F.length("c_companylogo"))).first()[0] == 4582


def test_footprint_argument_is_compared_exactly(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    assert payloads.table_function_footprint(spark, path, "base").count() > 0
    for other in ("bas\\e", "base' OR '1'='1", "BASE", ""):
        assert payloads.table_function_footprint(spark, path, other).count() == 0


def test_copy_by_nation_comes_back_in_order(spark, data_root):
    rows = layout.covering_copy_by_nation(spark, os.path.join(data_root, "sf0.001"), rows_per_file=20)
    keys = [tuple(r) for r in rows.select("c_nationkey", "c_custkey").collect()]
    assert keys == sorted(keys)


def test_log_number_with_a_line_break_is_refused(spark):
    row = spark.range(1).select(F.lit("0000002a:00000010:0001").alias("good"), F.lit("0000002a:00000010:0001\n").alias("bad"))
    assert tuple(row.select(F.col("good").rlike(translog.LSN_PATTERN), F.col("bad").rlike(translog.LSN_PATTERN)).first()) == (True, False)
