"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from spillway.llm import language_id


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    out = F.col("doc_id") % 4 == 0
    model = language_id.train(docs.where(~out))
    assert model.languages == ["de", "en", "es", "fr"]
    tested = docs.where(out & F.col("lang").isNotNull()).withColumn("found", language_id.language_column(docs, model))
    right, n = tested.agg(F.sum((F.col("found.lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * n


def test_rare_languages_are_learned_from_large_tables(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "if(id = 7, 'yöpöytä pyöröovi', 'the cat sits') as text", "if(id = 7, 'fi', 'en') as lang")
    model = language_id.train(docs, max_rows=20)
    assert model.languages == ["en", "fi"] and language_id.predict(model, "yöpöytä")[0] == "fi"


def test_odd_texts_and_empty_training(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "le chat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    odd = [(1, None), (2, ""), (3, "12 + 34 = 46!"), (4, "THE DOG"), (5, "und die " * 200_000), (6, "漢字"), (7, "½ ²"), (8, "Ⅷ ①②")]
    table = spark.createDataFrame(odd, "doc_id long, text string")
    got = {r.doc_id: r.found for r in table.withColumn("found", language_id.language_column(table, model)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5, 7, 8)] == ["und", "und", "und", "en", "de", "und", "und"]
    assert got[6].lang_pred in ("de", "en") and all(0 <= g.score <= 1 for g in got.values())
    nothing = language_id.train(docs.limit(0))
    assert language_id.predict(nothing, "any text") == ("und", 0.0)
