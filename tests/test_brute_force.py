"""Jobs whose result SQL cannot state exactly, checked against brute force."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spillway.operators.runlog import read_runs
from spillway.plans import loads, scans
from spillway.sources import read_table


def test_logo_quantiles_within_rank_error(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        lengths = sorted(r[0] for r in read_table(spark, data_dir, "customers")
                         .where(F.col("c_companylogo").isNotNull())
                         .select(F.octet_length("c_companylogo")).collect())
        n = len(lengths)
        for row in scans.payload_size_quantiles(spark, data_dir).collect():
            assert row["values"] == n
            q, v = row["quantile"], row["logo_bytes"]
            if q == 1.0:
                assert v == lengths[-1]
                continue
            # Some rank of v among the sorted lengths lies within 0.01 * N of q * N.
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_load_variants_count_rows_and_bytes(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    customers = read_table(spark, data_dir, "customers")
    distinct = customers.dropDuplicates()
    single = distinct.groupBy("c_custkey").count().where("count = 1").select("c_custkey")
    expected_rows = distinct.join(single, "c_custkey").where(F.col("c_custkey").between(1, 100)).count()
    sizes = {r["id"]: r["n"] for r in read_table(spark, data_dir, "blob_library")
             .select("id", F.octet_length("blob_binary").alias("n")).collect()}
    rows = loads.load_variant_runs(spark, data_dir, n=100, out_dir=f"{scratch}/variants").collect()
    assert sorted((r["picture_id"], r["location"]) for r in rows) == [
        (1, "default"), (1, "separate"), (2, "default"), (2, "separate")]
    for r in rows:
        assert r["num_of_rows"] == 100 and r["rows_loaded"] == expected_rows
        assert r["payload_bytes"] == expected_rows * sizes[r["picture_id"]]
        assert r["diff_ms"] >= 0
    history = read_runs(spark, f"{scratch}/variants/run_log")
    assert history.count() == read_table(spark, data_dir, "run_log").count() + 4
