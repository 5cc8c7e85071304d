"""The text operators applied to the ``documents`` table of a data folder.

Each job takes the session and the folder, works on every row and whole text,
and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import (
    byte_repeats,
    decontamination,
    divergence,
    language_id,
    license_scan,
    line_windows,
    manifest,
    packing,
    personal_data,
    quality_rules,
    sentence_spans,
    sharding,
    simhash,
)
from spillway.llm.common import documents


def default_ranks() -> str:
    """The tokenizer's rank file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document, tokenised and packed into sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), ranks_path or default_ranks(), 2048)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    found = sentence_spans.remove_repeated_passages(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a
    document with a smaller id holds, as a digest."""
    found = byte_repeats.remove_earlier_strings(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in a document, re-parameterised ones
    included."""
    return decontamination.benchmark_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of three lines that an earlier one holds."""
    found = line_windows.remove_repeated_lines(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or grants."""
    return license_scan.license_matches(documents(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document. A quarter of the documents,
    chosen by id, is held out from training to measure accuracy."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train(docs.where("not held_out"))
    return (docs.withColumn("found", language_id.language_column(docs, model))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints over three-word
    shingles that differ in at most two bits link their documents."""
    return simhash.near_duplicate_groups(documents(spark, data_dir), shingle_words=3, max_bits=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, whether it fails the length and
    repetition check, and whether the quality rules keep it."""
    judged = quality_rules.quality_cascade(documents(spark, data_dir), quality_rules.default_rules())
    stats = quality_rules.text_stats(judged).withColumn("base_failed", quality_rules.length_and_repetition_failed())
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards of nearly equal size."""
    return (sharding.assign_shards(documents(spark, data_dir), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a hash tree over all of them, and whether
    its proof still leads to the root after a trial change.

    The change removes the line breaks of about half the documents, chosen by
    id. Those that have any then fail, and all others pass."""
    docs = documents(spark, data_dir)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select("doc_id", "source", manifest.record_digest(*fields, F.col("text")).alias("digest"),
                       F.when(chosen & F.contains("text", F.lit("\n")),
                              manifest.record_digest(*fields, F.translate("text", "\n", ""))).alias("changed"))
    proofs = manifest.dataset_proofs(rows, "source", ["doc_id"])
    folded = manifest.root_from(F.coalesce("changed", "digest"), F.col("path"))
    return (proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                          manifest.siblings_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the words of the sources of each language are, and which
    words are typical of each source."""
    return divergence.source_divergence(documents(spark, data_dir))


def personal_data_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: how much of each kind the rules find,
    a digest of where, and all spans with those that the tagger adds, as text."""
    docs = documents(spark, data_dir)
    found = docs.select("doc_id", personal_data.personal_data(docs, personal_data.train(docs)).alias("found"))
    ruled = F.filter("found", lambda s: ~s["learned"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(ruled, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(ruled), 256).alias("base_sha256"), listed("found").alias("spans"))
