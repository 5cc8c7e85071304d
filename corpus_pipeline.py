"""A training corpus from raw documents, in stages that each write a table.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the one before it kept, and the data folder. All but the last return the
columns they were given, extra ones included.

Null and empty texts have too few words for the quality rules, which drop them; the
later stages would keep them. Repeated rows share their id and their fate. An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.llm import decontamination, jobs, line_windows, packing, quality_rules, simhash
from spillway.llm.common import documents, free_name, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and quality rules."""
    rules = [quality_rules.length_and_repetition_rule(), *quality_rules.default_rules()]
    return quality_rules.quality_cascade(docs, rules).where("failed_rule is null").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without runs of three lines that an earlier one holds.
    Documents of which only blanks are left go; n_chars, if there, follows the text."""
    own = {c: free_name(docs, c) for c in ("n_bytes", "n_removed", "n_spans") if c in docs.columns}
    left = line_windows.remove_repeated_lines(docs.withColumnsRenamed(own)).where(r"n_removed = 0 or text rlike '[^\\s]'")
    left = left.drop("n_bytes", "n_removed", "n_spans").withColumnsRenamed({new: c for c, new in own.items()})
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows that
    share its id stay too, and so do all without an id."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    first = groups.where("doc_id is null or doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a ``benchmark`` item. Rows without an id stay."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_matches(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, jobs.default_ranks(), 2048)


STAGES = [
    ("quality rules", keep_good_text),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
