"""Keyed appends, tables built from queries, and loads that run side by side."""

from __future__ import annotations

import glob
import os
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spillway.operators.appends import append_new_keys, possible_rows, read_loads, write_load
from spillway.operators.runlog import publish_runs, read_runs, record_run, reserve_run, start_log
from spillway.plans import builds, loads
from spillway.sources import read_table
from spillway.sources.tables import BLOB_LIBRARY_SCHEMA, CUSTOMERS_SCHEMA, RUN_LOG_SCHEMA


def scanned_rows(df) -> int:
    """The rows that the Parquet reader passed on, before Spark's own filter."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.head().metrics().get("numOutputRows").get().value()


def test_looking_up_a_few_keys_skips_row_groups_without_them(spark, scratch):
    # Even keys in no order, so that key ranges don't help.
    rows = spark.range(200_000).select((F.pmod(F.col("id") * 7919, F.lit(200_000)) * 2).alias("k"), F.lit("x").alias("v"))
    write_load(rows.repartition(8), scratch + "/t", 0, "k")
    table = read_loads(spark, scratch + "/t")
    keys = lambda values: spark.createDataFrame([(v,) for v in values], "k long")
    assert scanned_rows(possible_rows(table, keys([1001, 5, None]), "k")) <= 25_000
    assert possible_rows(table, keys(range(0, 60, 3)), "k").count() == 10
    assert possible_rows(table, keys([]), "k").count() == 0
    many = possible_rows(table, keys(range(1000, 3001)), "k")
    assert many.count() == 1001


def test_append_refuses_held_repeated_and_faulty_keys(spark, scratch):
    kind = "k long, v string, faults array<string>"
    write_load(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), scratch + "/t", 0, "k")
    before = set(glob.glob(f"{scratch}/t/*/*"))
    batch = spark.createDataFrame([(2, "new", []), (3, "c", []), (3, "c", []), (4, "d", []), (4, "e", []), (None, "f", []),
                                   (5, "g", ["bad"]), (6, "h", []), (9, "i", [])], kind)
    reserved = spark.createDataFrame([(6,)], "k long")
    load, refused = append_new_keys(spark, scratch + "/t", batch, "k", reserved)
    assert {(r.k, r.v, tuple(r.reasons)) for r in refused.collect()} == {
        (2, "new", ("existing_key",)), (4, "d", ("repeated_key",)), (4, "e", ("repeated_key",)), (None, "f", ("null_key",)),
        (5, "g", ("bad",)), (6, "h", ("existing_key",))}
    held = lambda: sorted((r.k, r.v, r.load_no) for r in read_loads(spark, scratch + "/t").collect())
    assert load == 1 and held() == [(1, "a", 0), (2, "b", 0), (3, "c", 1), (9, "i", 1)]
    assert before <= set(glob.glob(f"{scratch}/t/*/*"))
    append_new_keys(spark, scratch + "/t", batch, "k", reserved)
    assert len(held()) == 4


def test_unfit_customers_are_refused_with_all_reasons(spark, data_root, scratch):
    os.symlink(os.path.join(data_root, "sf0.001", "customers.parquet"), f"{scratch}/customers.parquet")
    rows = [(10**6, "x" * 257, None, float("nan"), "elevenbytes"), (10**6 + 1, None, 3, None, None),
            (10**6 + 2, "é", 4, -1.00005, "é"), (10**6 + 3, "y", 4, 1e15, "z"), (1, "y", 4, float("inf"), "z")]
    kind = "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/customer.parquet")
    added = builds.customer_keyed_append(spark, scratch, out_dir=f"{scratch}/out").where("appended").collect()
    assert {(r.c_custkey, r.c_name, str(r.c_acctbal), r.c_mktsegment) for r in added} == {
        (10**6 + 1, None, "None", None), (10**6 + 2, "é", "-1.0001", "é" + " " * 8)}
    refused = {r.c_custkey: r.reasons for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert refused == {1: ["existing_key", "unfit_c_acctbal"], 10**6 + 3: ["unfit_c_acctbal"], 10**6: [
        "null_c_nationkey", "too_long_c_mktsegment", "too_long_c_name", "unfit_c_acctbal"]}


def test_run_ids_are_unique_when_many_are_recorded_at_once(spark, data_root, scratch):
    history = read_table(spark, os.path.join(data_root, "sf0.001"), "run_log")
    log = start_log(history, f"{scratch}/log")
    last = history.agg(F.max("id")).first()[0]
    start = history.where("end_date is not null").first()
    with ThreadPoolExecutor(8) as pool:
        ids = list(pool.map(lambda i: record_run(spark, log, f"run {i}", i, start.start_date, start.end_date), range(12)))
    assert sorted(ids) == [*range(last + 1, last + 13)]
    assert reserve_run(spark, log) == last + 13
    record_run(spark, log, "open", 1, start.start_date, None)
    view = publish_runs(spark, log, "runs_of_test")
    assert view.count() == read_runs(spark, log).count() == history.count() + 13
    assert [r.diff_ms for r in spark.sql("select diff_ms from runs_of_test where name = 'open'").collect()] == [None]
    report = {r.id: r.diff_ms for r in loads.run_report(read_runs(spark, log)).collect()}
    assert {r.id: r.diff_ms for r in view.collect()} == report


def test_parallel_loads_fill_one_target_and_record_a_run_each(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    got = sorted(loads.parallel_load_runs(spark, data, loads=3, out_dir=scratch).collect())
    clean = loads.customers_split(spark, data).clean
    want = {r[0] + 1: r[1] for r in clean.groupBy(F.pmod("c_custkey", F.lit(3))).count().collect()}
    assert {r.load_no: r.rows_loaded for r in got} == want
    assert all(r.payload_bytes == 4582 * r.rows_loaded and r.diff_ms > 0 for r in got)
    first = read_table(spark, data, "run_log").agg(F.max("id")).first()[0]
    assert {r.run_id for r in got} == {first + 1, first + 2, first + 3}
    target = spark.read.parquet(*glob.glob(f"{scratch}/target/*"))
    assert sorted(r[0] for r in target.select("c_custkey").collect()) == sorted(r[0] for r in clean.select("c_custkey").collect())
    empty = loads.parallel_load_runs(spark, data, loads=2, library_id=4, out_dir=scratch).collect()
    assert {(r.load_no, r.rows_loaded, r.payload_bytes) for r in empty} == {(1, 0, 0), (2, 0, 0)}


def test_demo_table_can_be_built_again(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    sizes = {builds.demo_table_build(spark, data, out_dir=f"{scratch}/{i}").count() for i in range(2)}
    assert len(sizes) == 1
    rows = {r.id: r for r in spark.table("demo.wide_rows").collect()}
    last = max(rows)
    assert sorted(rows) == [*range(1, last + 1)] and (len(rows[last - 1].c2), len(rows[last].c2)) == (5460, 8000)
    assert spark.read.parquet(f"{scratch}/0/quarantine").where("size(reasons) = 0").isEmpty()


def load_tables(spark, folder: str, customers: int, comment_bytes: int, picture_bytes: int) -> str:
    """Tables of a load, made up: all comments differ and do not compress."""
    comment = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(comment_bytes // 64)])
    row = {"c_custkey": F.col("id") + 1, "c_nationkey": F.lit(1), "c_comment": comment}
    (spark.range(0, customers, 1, 1).select(*[row.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CUSTOMERS_SCHEMA])
     .write.parquet(f"{folder}/customers.parquet"))
    library = [(2, "large", bytearray(random.Random(1).randbytes(picture_bytes)), None)]
    spark.createDataFrame(library, BLOB_LIBRARY_SCHEMA).write.parquet(f"{folder}/blob_library.parquet")
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.parquet(f"{folder}/run_log.parquet")
    return folder


def test_pictures_are_attached_in_tasks_of_bounded_size(spark, scratch):
    load_tables(spark, scratch, 4_000, 64, 1 << 20)
    rows, library = read_table(spark, scratch, "customers"), read_table(spark, scratch, "blob_library")
    assert rows.rdd.getNumPartitions() == 1
    assert loads.with_picture(rows, library, 2).rdd.getNumPartitions() >= 4
    assert loads.with_picture(rows, library, 3).count() == 0


def test_loaded_pictures_are_not_compared_for_statistics(spark, scratch):
    load_tables(spark, scratch, 5, 64, 1000)
    loaded = loads.customer_payload_load(spark, scratch, out_dir=f"{scratch}/out")
    assert {len(r.c_companylogo) for r in loaded.collect()} == {1000}
    group = pq.ParquetFile(glob.glob(f"{scratch}/out/target/*/*.parquet")[0]).metadata.row_group(0)
    has_range = {c["path_in_schema"]: bool(c["statistics"] and c["statistics"]["has_min_max"]) for c in group.to_dict()["columns"]}
    assert has_range["c_custkey"] and not has_range["c_companylogo"]


def test_a_picture_is_stored_once_per_file_beside_long_comments(spark, scratch):
    load_tables(spark, scratch, 300, 8064, 400_000)
    side = loads.separate_location_load(spark, scratch, out_dir=f"{scratch}/out")
    found = {r.placement: (r.n, r.size) for r in side.groupBy("placement").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("data")).alias("size")).collect()}
    assert found == {"lob": (300 * 50, 300 * 400_000), "overflow": (300 * 2, 300 * 8064)}
    stored = sum(map(os.path.getsize, glob.glob(f"{scratch}/out/side/*/*.parquet")))
    assert stored < 300 * 8064 + 4 * 400_000
