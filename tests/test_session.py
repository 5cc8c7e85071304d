"""Shared folder, run folders and reader settings."""

from __future__ import annotations

from spillway.session import limit_reader_batch, list_subdirs, new_run_dir, path_exists, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_run_dirs_are_new_and_under_the_shared_dir(spark):
    a, b = new_run_dir(spark, "probe"), new_run_dir(spark, "probe")
    assert a != b and a.startswith(shared_dir(spark)) and not path_exists(spark, a)


def test_reader_batch_is_only_lowered(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(key, "4096")
    limit_reader_batch(spark)
    assert spark.conf.get(key) == "512"
    spark.conf.set(key, "100")
    limit_reader_batch(spark)
    assert spark.conf.get(key) == "100"
    spark.conf.set(key, "512")


def test_list_subdirs(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t/epoch=1")
    spark.range(3).write.parquet(f"{scratch}/t/epoch=2")
    assert list_subdirs(spark, f"{scratch}/t") == ["epoch=1", "epoch=2"]
    assert list_subdirs(spark, f"{scratch}/missing") == []


def test_tables_can_be_queried_with_spark_sql(spark, data_root):
    from spillway.sources import register_tables

    names = register_tables(spark, f"{data_root}/sf0.001", ["customers", "blob_library"])
    assert names == ["customers", "blob_library"]
    row = spark.sql("SELECT count(*) AS n, max(octet_length(blob_binary)) AS top FROM blob_library").first()
    assert row["n"] == 10 and row["top"] > 475_000
    types = dict(spark.table("customers").dtypes)
    assert types["c_acctbal"] == "decimal(19,4)" and types["c_companylogo"] == "binary"
