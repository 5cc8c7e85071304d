"""Physical plans: pruning, pushdown, file skipping and no Python in the hot path."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spillway.plans import layout, payloads, scans, sizing


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_without_payload_never_reads_the_logo(spark, data_root):
    df = scans.scan_without_payload(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema" in text and "c_companylogo" not in text


def test_unique_keys_are_not_shuffled_with_their_payload(spark, data_root):
    # Only key-sized data crosses the shuffle that finds repeated keys; rows
    # with a unique key reach the output through a broadcast anti join.
    df = sizing.row_width_audit(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_clustered_copy_skips_files_for_key_ranges(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    copy = layout.customers_clustered_copy(spark, data_dir, rows_per_file=100, out_dir=f"{scratch}/copy")
    files = copy.select(F.col("_metadata.file_name").alias("f"), "c_custkey").groupBy("f").agg(
        F.min("c_custkey").alias("lo"), F.max("c_custkey").alias("hi"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["n"] <= 100 for r in files)
    ranges = sorted((r["lo"], r["hi"]) for r in files)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    filtered = spark.read.parquet(f"{scratch}/copy").where(F.col("c_custkey") <= 50)
    assert "PushedFilters" in plan_text(filtered) and "LessThanOrEqual(c_custkey,50)" in plan_text(filtered)
    clean_small = spark.read.parquet(f"{scratch}/copy").where(F.col("c_custkey").between(10, 20))
    expected = copy.where(F.col("c_custkey").between(10, 20)).count()
    assert clean_small.count() == expected


def test_covering_copy_is_ordered_by_nation_and_key(spark, data_root, scratch):
    copy = layout.covering_copy_by_nation(spark, os.path.join(data_root, "sf0.01"), rows_per_file=200,
                                          out_dir=f"{scratch}/by_nation")
    rows = copy.select(F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"),
                       "c_nationkey", "c_custkey").orderBy("f", "i").collect()
    keys = [(r["c_nationkey"], r["c_custkey"]) for r in rows]
    assert keys == sorted(keys)


def test_layout_reports_agree_with_the_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    total = scans.scan_with_payload(spark, data_dir).count()
    located = layout.row_locator(spark, data_dir)
    assert located.count() == total
    assert located.select("file_path", "row_index").distinct().count() == total
    first = located.orderBy("file_path", "row_index").first()
    assert first["address"] == f"{first['file_path']}:{first['row_index']}"
    assert layout.rows_per_file(spark, data_dir).agg(F.sum("rows")).first()[0] == total
    fill = layout.file_fill_report(spark, data_dir, target_bytes=1_000_000).collect()
    with_payload = [r for r in scans.scan_cost_report(spark, data_dir).collect() if r["column_set"] == "with_payload"]
    assert sum(r["used_bytes"] for r in fill) == with_payload[0]["bytes"]
    assert all(r["free_bytes"] == 1_000_000 - r["used_bytes"] for r in fill)


def test_file_inventory_lists_base_and_side_files(spark, data_root, scratch):
    files = layout.file_inventory(spark, os.path.join(data_root, "sf0.01"), out_dir=f"{scratch}/inv").collect()
    assert {r["table_name"] for r in files} == {"base", "side"}
    for r in files:
        local = r["path"].replace("file:", "", 1)
        assert os.path.getsize(local) == r["size_bytes"] > 0
        assert r["storage_class"] == ("in_row" if r["table_name"] == "base" else "out_of_row")


def test_bucketed_rehydrate_needs_no_shuffle(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        restored = payloads.payload_rehydrate(spark, data_dir, out_dir=f"{scratch}/b", buckets=4)
        assert "Exchange" not in plan_text(restored)
        expected = payloads.payload_rehydrate(spark, data_dir, out_dir=f"{scratch}/p")
        digest = F.sha2(F.to_json(F.struct(*[F.hex(c) if c == "c_companylogo" else F.col(c)
                                             for c in restored.columns])), 256)
        assert sorted(restored.select(digest).collect()) == sorted(expected.select(digest).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
