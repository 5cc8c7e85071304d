"""Data pages in the transaction log and the trace events: what was changed on them,
who held them, and what ran meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spillway.functions.text import datediff_ms, epoch_micros
from spillway.operators.timeline import running_sums
from spillway.operators.translog import LOB_CONTEXTS, records_once
from spillway.sources import read_table
from spillway.streaming.events import LOCK_EVENTS, PAGE_SPLIT, PAGE_WRITE, once

PAGE_ADDRESS = "^([0-9A-Fa-f]{4}):([0-9A-Fa-f]{8})\\z"


def _page_events(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Page writes and splits of one database, each event once."""
    events = read_table(spark, data_dir, "trace_events").where(
        F.col("event_name").isin(PAGE_WRITE, PAGE_SPLIT) & (F.col("database_name") == F.lit(database)))
    return once(events.select("event_seq", "event_time", "event_name", "file_id", "page_id"))


def page_change_profile(spark: SparkSession, data_dir: str, database: str = "ErpLab") -> DataFrame:
    """Per data page, the log records that changed it and its physical writes and
    splits. Records without a well-formed page address are left out."""
    part = lambda n, kind: F.conv(F.regexp_extract("page_id", PAGE_ADDRESS, n), 16, 10).cast(kind)
    log = records_once(read_table(spark, data_dir, "log_records").where(F.col("page_id").rlike(PAGE_ADDRESS)).select(
        "current_lsn", "page_id", "log_record_length", "context", "transaction_id"))
    logged = log.groupBy(part(1, "int").alias("file_id"), part(2, "long").alias("page_id")).agg(
        F.count("*").alias("log_records"), F.sum("log_record_length").alias("log_bytes"),
        F.count_if(F.col("context").isin(*LOB_CONTEXTS)).alias("lob_records"),
        F.count_distinct("transaction_id").alias("transactions"))
    events = _page_events(spark, data_dir, database).where("file_id is not null and page_id is not null")
    written = events.groupBy("file_id", "page_id").agg(
        F.count_if(F.col("event_name") == PAGE_WRITE).alias("page_writes"),
        F.count_if(F.col("event_name") == PAGE_SPLIT).alias("page_splits"))
    return logged.join(written, ["file_id", "page_id"], "full_outer").fillna(0)


def lock_holds(locks: DataFrame) -> DataFrame:
    """One row per time that a session held a page: the first acquisition until the
    next release, which is NULL if there was none."""
    in_order = Window.partitionBy("session_id", "page_id").orderBy("event_time", "event_seq")
    # Without repeats of the same kind, acquisitions and releases take turns.
    turns = (locks.withColumn("last_name", F.lag("event_name").over(in_order))
             .where(~F.col("event_name").eqNullSafe(F.col("last_name"))))
    return turns.withColumn("released_at", F.lead("event_time").over(in_order)).where(F.col("event_name") == LOCK_EVENTS[0]).select(
        F.col("event_seq").alias("acquired_seq"), "session_id", "page_id", F.col("event_time").alias("acquired_at"), "released_at")


def hold_overlaps(holds: DataFrame) -> DataFrame:
    """Per released hold, how many of other sessions overlap with it on its page.

    No holds are paired: of those that begin before this one ends, all overlap but
    those that had ended when it began.
    """
    first, last = epoch_micros("acquired_at"), epoch_micros("released_at")
    instant = (first == last).cast("int")
    mark = lambda at, begin: F.struct(at.alias("at"), F.lit(begin).alias("begins"), F.lit(1 - begin).alias("ends"),
                                      (instant * begin).alias("instants"))
    marks = (holds.where("released_at is not null")
             .select("acquired_seq", "session_id", "page_id", F.explode(F.array(mark(first, 1), mark(last, 0))).alias("m"))
             .select("acquired_seq", "session_id", "page_id", "m.*"))
    # Holds that end as they begin have ended by then, but had not before.
    same_instant = F.col("instants") * (F.col("instants_until") - F.col("instants_before"))
    count = F.when(F.col("begins") == 1, same_instant - F.col("ends_until")).otherwise(F.col("begins_before"))
    of_page, of_session = (
        running_sums(marks, keys, ["begins", "ends", "instants"]).groupBy("acquired_seq").agg(F.sum(count).alias(name))
        for keys, name in ((["page_id"], "of_page"), (["page_id", "session_id"], "of_session")))
    return of_page.join(of_session, "acquired_seq").select("acquired_seq", (F.col("of_page") - F.col("of_session")).alias("overlaps"))


def page_lock_holds(spark: SparkSession, data_dir: str, database: str = "ErpLab") -> DataFrame:
    """How long each session held each page of a database (named in any case), and how
    many holds of other sessions overlap with it."""
    locks = once(read_table(spark, data_dir, "trace_events").where(
        F.col("event_name").isin(*LOCK_EVENTS) & (F.col("resource_type") == "PAGE") & F.col("page_id").isNotNull()
        & (F.lower("database_name") == database.lower())).select("event_seq", "event_time", "event_name", "session_id", "page_id"))
    holds = lock_holds(locks)
    held_us = epoch_micros("released_at") - epoch_micros("acquired_at")
    return holds.withColumn("held_us", held_us).join(hold_overlaps(holds), "acquired_seq", "left")


def run_page_activity(spark: SparkSession, data_dir: str, database: str = "ErpLab") -> DataFrame:
    """Per recorded load run, the page writes and splits of a database from its start
    to its end, and the data files written. Runs that overlap share events; a run
    without an end, or with one before its start, has no counts.
    """
    runs = read_table(spark, data_dir, "run_log")
    file = F.coalesce(F.col("file_id").cast("string"), F.lit("")).alias("file")
    events = _page_events(spark, data_dir, database).select(
        file, epoch_micros("event_time").alias("at"), (F.col("event_name") == PAGE_WRITE).cast("long").alias("writes"),
        (F.col("event_name") == PAGE_SPLIT).cast("long").alias("splits"))
    # A database has few data files; each is counted on its own.
    files = [r.file for r in events.select("file").distinct().collect()]
    edges = F.array(*[F.struct(epoch_micros(c).alias("at"), F.lit(end).alias("end"))
                      for c, end in (("start_date", False), ("end_date", True))])
    marks = (runs.where("end_date >= start_date").select("id", F.explode(edges).alias("m"))
             .select("id", "m.*", F.explode(F.array(*map(F.lit, files)).cast("array<string>")).alias("file")))
    counted = running_sums(events.unionByName(marks, allowMissingColumns=True), ["file"], ["writes", "splits"]).where("id is not null")
    within = lambda value: F.sum(F.when(F.col("end"), F.col(f"{value}_until")).otherwise(-F.col(f"{value}_before"))).alias(value)
    by_file = counted.groupBy("id", "file").agg(within("writes"), within("splits"))
    found = by_file.groupBy("id").agg(F.sum("writes").alias("page_writes"), F.sum("splits").alias("page_splits"),
                                      F.count_if((F.col("writes") > 0) & (F.col("file") != "")).alias("files_written"))
    counts = [F.when(F.col("end_date") >= F.col("start_date"), F.coalesce(c, F.lit(0).cast("long"))).alias(c)
              for c in ("page_writes", "page_splits", "files_written")]
    return runs.join(found, "id", "left").select("id", "name", "num_of_rows", datediff_ms("start_date", "end_date").alias("diff_ms"), *counts)
