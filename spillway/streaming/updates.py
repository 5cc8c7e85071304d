"""Keep the customer table current from a stream of column updates.

The stream keeps, per key and column, the winning update (latest
``changed_at``, ties to the larger ``update_id``) as streaming aggregation
state. Taking a maximum is idempotent and order-free, so repeated or late
updates change the state only when they beat the current winner, and the
result equals the batch merge whatever the micro-batch sizes. Each epoch's
changed winners are written to a new ``winners/epoch=N/attempt=<id>`` folder;
the current table is the base version with all winners applied. From time to
time the winners so far are folded into one version, so that reading the table
does not slow down with the number of epochs behind it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.keys import sized_broadcast
from spillway.operators.updates import UpdateSpec, apply_winners, update_reasons
from spillway.streaming.runner import fold_epochs, merged_epochs, start_append, start_snapshots


def start_update_stream(updates: DataFrame, quarantined_keys: DataFrame, spec: UpdateSpec, out_dir: str,
                        available_now: bool = True, latency: str | None = None):
    """Start the winner-state stream and the quarantine stream; return both queries.

    ``quarantined_keys`` is a static table of keys whose updates are refused;
    it is joined to each micro-batch (broadcast after a size check).
    """
    checked = update_reasons(updates, spec, sized_broadcast(quarantined_keys.select(spec.key)))
    valid = checked.where(F.size("reasons") == 0)
    candidate = F.struct(*[F.col(o) for o in spec.order], F.col("text_value"), F.col("binary_value"))
    winners = (valid.groupBy(spec.key, "column_name")
               .agg(F.max(candidate).alias("win")))
    q1 = start_snapshots(winners, f"{out_dir}/winners", f"{out_dir}/checkpoints/winners", mode="update",
                         available_now=available_now, latency=latency)
    invalid = (checked.where(F.size("reasons") > 0)
               .dropDuplicates([spec.id_column])
               .select(spec.id_column, spec.key, "column_name", "reasons"))
    q2 = start_append(invalid, f"{out_dir}/quarantine", f"{out_dir}/checkpoints/quarantine",
                      available_now=available_now, latency=latency)
    return q1, q2


def current_winners(spark: SparkSession, out_dir: str, spec: UpdateSpec) -> DataFrame:
    """The winning update per key and column over all epochs written so far."""
    return merged_epochs(spark, f"{out_dir}/winners", f"{out_dir}/folded", _latest(spec))


def _latest(spec: UpdateSpec) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(spec.key, "column_name").agg(F.max("win").alias("win"))


def fold_winners(spark: SparkSession, out_dir: str, spec: UpdateSpec, min_epochs: int = 16) -> bool:
    """Write the winners of all finished epochs as one version, if at least
    ``min_epochs`` have come since the last; True when one was written."""
    return fold_epochs(spark, f"{out_dir}/winners", f"{out_dir}/folded", _latest(spec), min_epochs)


def current_table(spark: SparkSession, base: DataFrame, out_dir: str, spec: UpdateSpec) -> DataFrame:
    """The base table with every streamed winner applied."""
    per_column = current_winners(spark, out_dir, spec)
    aggs = []
    for col, field in spec.columns.items():
        value = F.struct(*[F.col("win")[o].alias(o) for o in spec.order], F.col("win")[field].alias("value"))
        aggs.append(F.max(F.when(F.col("column_name") == col, value)).alias(f"{col}__win"))
    by_key = per_column.groupBy(spec.key).agg(*aggs)
    return apply_winners(base, by_key, spec)
