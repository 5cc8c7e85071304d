"""Counting along time without pairing rows: what lies in a span is what came until
its end, less what came before its start."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def running_sums(marks: DataFrame, keys: list[str], values: list[str], span: int = HOUR) -> DataFrame:
    """``marks`` with ``<value>_before`` and ``<value>_until`` for each of ``values``:
    its sum over the marks with equal ``keys`` and an earlier ``at``, and over those
    with the same ``at`` too. Keys and ``at`` (microseconds) are not NULL.

    Marks are put in order per key and ``span`` of time, so a busy key spreads over
    many tasks. The sums of earlier spans come from one row per key and span.
    """
    marks = marks.withColumn("span", F.floor(F.col("at") / span))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = marks.groupBy(*keys, "span").agg(*[F.sum(v).alias(v) for v in values])
    carried = spans.select(*keys, "span", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"{v}_carried") for v in values])
    within = Window.partitionBy(*keys, "span").orderBy("at")
    frames = {"before": within.rangeBetween(Window.unboundedPreceding, -1), "until": within.rangeBetween(Window.unboundedPreceding, 0)}
    sums = {f"{v}_{name}": F.coalesce(F.sum(v).over(frame), F.lit(0)) for v in values for name, frame in frames.items()}
    counted = marks.withColumns(sums).join(carried, [*keys, "span"])
    return counted.withColumns({name: F.col(name) + F.col(f"{name.rpartition('_')[0]}_carried") for name in sums}).drop(
        "span", *[f"{v}_carried" for v in values])
