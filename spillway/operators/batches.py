"""SQL batches in server trace events: what ran while one was open, and the
statement that a batch text is an instance of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.streaming.events import BATCH_EVENTS, PAGE_SPLIT, PAGE_WRITE, once

STARTING, COMPLETED = BATCH_EVENTS

# Possessive, so that a literal of any length needs no backtracking.
STRING_LITERAL = r"(?:(?<![\p{L}0-9_])[Nn])?'[^']*+(?:''[^']*+)*+(?:'|\z)"
NUMBER = r"(?<![\p{L}_0-9])[0-9]++(?![\p{L}_])"


def batch_activity(events: DataFrame, span: str = "hour") -> DataFrame:
    """Per batch, the page writes, splits and locks of its session while it ran.

    A batch opens with its starting event and closes at the session's next
    starting or completed event. Columns: ``start_seq``, ``completed_at`` (NULL
    when no completed event closed it) and three counts. Batches without any
    later event in their session are absent.

    Events are put in order per session and ``span`` of time, so a busy session
    spreads over many tasks. What was open when a span began comes from one row
    per session and span.
    """
    name = F.col("event_name")
    page_lock = (name == "lock_acquired") & (F.col("resource_type") == "PAGE")
    edge = F.when(name.isin(*BATCH_EVENTS), F.struct(
        "event_time", "event_seq", F.when(name == STARTING, F.col("event_seq")).alias("start_seq")))
    kept = once(events.where(name.isin(*BATCH_EVENTS, PAGE_WRITE, PAGE_SPLIT) | page_lock)
                .select("session_id", F.date_trunc(span, "event_time").alias("span"), "event_time", "event_seq",
                        "event_name", edge.alias("edge")))
    earlier = Window.partitionBy("session_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (kept.groupBy("session_id", "span").agg(F.max("edge").alias("edge"))
               .withColumn("edge", F.last("edge", ignorenulls=True).over(earlier)).where("edge is not null"))
    # A carried edge has no time, which puts it before the events of its span.
    before = (Window.partitionBy("session_id", "span").orderBy("event_time", "event_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    during = (kept.unionByName(carried, allowMissingColumns=True)
              .withColumn("start_seq", F.last("edge", ignorenulls=True).over(before)["start_seq"])
              .where("start_seq is not null and event_name is not null"))
    return during.groupBy("start_seq").agg(
        F.min(F.when(name == COMPLETED, F.col("event_time"))).alias("completed_at"),
        F.count_if(name == PAGE_WRITE).alias("page_writes"), F.count_if(name == PAGE_SPLIT).alias("page_splits"),
        F.count_if(name == "lock_acquired").alias("page_locks"))


def statement_of(batch_text: str) -> Column:
    """The text with string literals and numbers as ``?``, single blanks and
    small letters, so that runs which differ only in their literals are equal."""
    text = F.regexp_replace(batch_text, STRING_LITERAL, "?")
    text = F.regexp_replace(text, NUMBER, "?")
    text = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
