"""Queries over an exported transaction log table.

A log sequence number (LSN) ``vvvvvvvv:bbbbbbbb:ssss`` names a log file, a
block and a slot in hex; as text it sorts in log order, and dropping its last
five characters leaves the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.functions.text import left_chars, len_chars
from spillway.operators.keys import sized_broadcast, split_repeats

LSN_PATTERN = r"^[0-9A-Fa-f]{8}:[0-9A-Fa-f]{8}:[0-9A-Fa-f]{4}\z"
LOB_CONTEXTS = ("LCX_TEXT_MIX", "LCX_TEXT_TREE")


def block_of(lsn: str = "current_lsn") -> F.Column:
    """The LSN without its last five characters (':ssss'), i.e. its log block."""
    return left_chars(lsn, len_chars(lsn) - 5)


def records_once(log: DataFrame) -> DataFrame:
    """Collapse exact repeated records; records equal in LSN are copies."""
    return log.dropDuplicates(["current_lsn"])


def transaction_records(log: DataFrame, name: str, table_prefix: str | None = None,
                        ignore_case: bool = False) -> DataFrame:
    """Records written in the log blocks of the transactions named ``name``.

    Matching is by block, not by transaction id: records of other
    transactions in the same block are included, and the named transaction's
    records in other blocks are not. Bookkeeping records (context 'LCX_NULL',
    operation 'LOP_INSYSXACT') are left out. With ``table_prefix``, only
    records whose allocation unit name starts with it; case matters unless
    ``ignore_case``, which compares under the UTF8_LCASE collation (so
    'demo.Customers' matches the prefix 'demo.customers'). Ordered by LSN.
    """
    blocks = (log.where(F.col("transaction_name") == F.lit(name))
              .select(block_of().alias("__block"))
              .distinct())
    # Repeats are collapsed last, when only records of matching blocks are left.
    kept = (log.withColumn("__block", block_of())
            .join(sized_broadcast(blocks), "__block", "left_semi")
            .where((F.col("context") != "LCX_NULL") & (F.col("operation") != "LOP_INSYSXACT")))
    if table_prefix is not None:
        unit = F.col("alloc_unit_name")
        if ignore_case:
            kept = kept.where(F.startswith(F.collate(unit, "UTF8_LCASE"), F.collate(F.lit(table_prefix), "UTF8_LCASE")))
        else:
            kept = kept.where(unit.startswith(table_prefix))
    return records_once(kept).select("current_lsn", "operation", "context", "log_record_length", "alloc_unit_name",
                       "page_id", "slot_id").orderBy("current_lsn")


def transaction_volume(log: DataFrame) -> DataFrame:
    """Per transaction: name (from its first begin record), records, bytes,
    large-object records, first and last LSN, and whether it committed."""
    once = records_once(log)
    begin = F.when(F.col("operation") == "LOP_BEGIN_XACT",
                   F.struct(F.col("current_lsn"), F.col("transaction_name")))
    return once.groupBy("transaction_id").agg(
        F.min(begin)["transaction_name"].alias("transaction_name"),
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("log_record_length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(F.col("context").isin(*LOB_CONTEXTS), F.lit(1))).alias("lob_records"),
        F.min("current_lsn").alias("first_lsn"),
        F.max("current_lsn").alias("last_lsn"),
        F.max(F.col("operation") == "LOP_COMMIT_XACT").alias("committed"),
    )


def split_log_export(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table, quarantine)`` of a raw log export.

    A record is valid when its LSN has the 8:8:4 hex form, operation, context
    and transaction id are present and its length is not negative. Exact
    repeats count once; an LSN held by two differing valid rows quarantines
    all its rows. The quarantine carries a ``reason``.
    """
    valid = (F.coalesce(F.col("current_lsn").rlike(LSN_PATTERN), F.lit(False))
             & F.col("operation").isNotNull() & F.col("context").isNotNull()
             & F.col("transaction_id").isNotNull()
             & F.coalesce(F.col("log_record_length") >= 0, F.lit(False)))
    good = log.where(valid)
    bad = log.where(~valid).dropDuplicates().withColumn("reason", F.lit("invalid_record"))
    split = split_repeats(good, "current_lsn")
    conflicts = split.conflict_rows.withColumn("reason", F.lit("conflicting_lsn"))
    return split.clean, bad.unionByName(conflicts)


def shared_blocks(log: DataFrame) -> DataFrame:
    """Log blocks holding records of more than one transaction: ``block``,
    ``transactions``, ``records``, ``first_lsn`` and ``last_lsn``. Matching
    records by block picks up every transaction listed here."""
    once = records_once(log)
    return (once.groupBy(block_of().alias("block"))
            .agg(F.count_distinct("transaction_id").alias("transactions"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("current_lsn").alias("first_lsn"),
                 F.max("current_lsn").alias("last_lsn"))
            .where(F.col("transactions") > 1))
