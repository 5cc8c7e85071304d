"""The corpus pipeline, stage by stage, on a small and an odd table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_table_and_pass_documents_on(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} is not among the test data")
    first = docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, path).cache()
        assert after.dtypes == first.dtypes
        assert 0.5 * docs.count() < after.count() <= docs.count()
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert pieces.select("doc_id").distinct().count() == docs.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    assert corpus_pipeline.run(spark, path).select("doc_id").distinct().count() == docs.count()


def test_stages_handle_odd_rows_and_keep_columns_of_others(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    words = [" ".join(f"{part}{i}" for i in range(40)) for part in ("un", "deux", "trois")]
    copied = "\n".join(f"line {i} of some text" for i in range(4))
    rows = [(1, copied, 10), (2, f"\n\n{copied}\n \n", 20), (3, words[0], 30), (4, words[0], 40), (None, words[1], 50),
            (None, words[2], 60), (5, None, 70), (6, None, 80), (7, " ", 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long")
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, path)
    assert lines.columns == docs.columns
    assert sorted(r.n_removed for r in lines.collect()) == [10, 30, 40, 50, 60, 70, 80, 90]
    near = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("doc_id is null or doc_id > 2"), path)
    assert sorted(r.n_removed for r in near.collect()) == [30, 50, 60, 70]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.withColumn("lang", F.lit("en")).limit(0), path).count() == 0
