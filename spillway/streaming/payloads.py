"""A store of payloads by key that a stream of updates only adds to.

Each micro-batch writes the payloads it assigns as chunks to a new folder. A key's
current payload is that of its latest update, whatever the order of arrival, so
readers pick the newest entry per key from all folders. Compaction writes the current
payloads as one folder, which stands for all folders up to then.

An entry's chunks share their ``entry``, a name that no other write of the same key
has. So an epoch that is written twice after a failure does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spillway.operators.chunks import explode_chunks, reassemble
from spillway.operators.placement import CHUNK_BYTES
from spillway.operators.updates import UpdateSpec
from spillway.streaming.runner import fold_epochs, merged_epochs, newest_epoch, start_snapshots

CHUNK_COLUMNS = ["seq", "total_bytes", "data"]


def entries(assigned: DataFrame, spec: UpdateSpec) -> DataFrame:
    """Store rows for ``assigned``: the key, the columns that order its updates and
    ``value``. A NULL value has one row without data, which removes the payload."""
    named = assigned.withColumn("entry", F.lit(uuid.uuid4().hex))
    columns = [spec.key, *spec.order, "entry"]
    removed = named.where("value is null").select(*columns)
    return (explode_chunks(named.where("value is not null").select(*columns, "value"), "value", CHUNK_BYTES)
            .select(*columns, *CHUNK_COLUMNS).unionByName(removed, allowMissingColumns=True))


def newest_entries(store: DataFrame, spec: UpdateSpec) -> DataFrame:
    """The chunks of each key's newest entry. The choice reads no payload."""
    first = store.where("seq is null or seq = 1")
    newest = first.groupBy(spec.key).agg(F.max(F.struct(*spec.order, "entry"))["entry"].alias("entry"))
    return store.join(newest, [spec.key, "entry"], "left_semi").select(store.columns)


def start_store(arrivals: DataFrame, updates: DataFrame, spec: UpdateSpec, out_dir: str) -> StreamingQuery:
    """Add the payloads of a stream of ``arrivals`` to the store under ``out_dir``.

    ``updates`` is a table with the key, the order columns and ``value`` of each
    update id. Arrivals of other ids are ignored. Within a micro-batch only a key's
    latest update is written.
    """
    def assigned(batch: DataFrame) -> DataFrame:
        delivered = updates.join(batch.select(spec.id_column).distinct(), spec.id_column, "left_semi")
        last = delivered.groupBy(spec.key).agg(F.max(F.struct(*spec.order, "value")).alias("last"))
        return entries(last.select(spec.key, "last.*"), spec)

    return start_snapshots(arrivals, f"{out_dir}/entries", f"{out_dir}/checkpoint", mode="append", shape=assigned)


def begin_store(payloads: DataFrame, spec: UpdateSpec, out_dir: str) -> None:
    """Start a store with the ``value`` of each key of ``payloads``, which any update
    replaces. A store that was begun before stays as it is."""
    if newest_epoch(payloads.sparkSession, f"{out_dir}/compacted") is None:
        first = payloads.where("value is not null").select(
            spec.key, *[F.lit(None).cast(kind).alias(name) for name, kind in zip(spec.order, spec.order_types, strict=True)], "value")
        entries(first, spec).write.parquet(f"{out_dir}/compacted/epoch=-1/attempt={uuid.uuid4().hex[:12]}")


def current_store(spark: SparkSession, out_dir: str, spec: UpdateSpec) -> DataFrame:
    """The chunks of every current payload in the store, and the marks of removed ones."""
    return merged_epochs(spark, f"{out_dir}/entries", f"{out_dir}/compacted", lambda rows: newest_entries(rows, spec))


def compact_store(spark: SparkSession, out_dir: str, spec: UpdateSpec, min_epochs: int = 1) -> bool:
    """Write the current payloads as one folder, if ``min_epochs`` have come since
    the last; what readers see stays the same."""
    return fold_epochs(spark, f"{out_dir}/entries", f"{out_dir}/compacted", lambda rows: newest_entries(rows, spec), min_epochs)


def current_payloads(store: DataFrame, spec: UpdateSpec) -> DataFrame:
    """One row per key of a store without older entries: the update that decided it
    and ``value``, NULL where it removed the payload."""
    kept = store.groupBy(spec.key).agg(F.max(spec.id_column).alias(spec.id_column))
    return kept.join(reassemble(store.where("seq is not null"), [spec.key]), spec.key, "left")
