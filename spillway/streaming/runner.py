"""Running streaming queries to sinks with checkpoints, and named sessions.

Append-mode results go to a Parquet file sink, whose commit log makes each
micro-batch's files visible exactly once. Whole-table results (complete or
update mode) go through ``foreachBatch``: each epoch is written to a new
``epoch=N/attempt=<id>`` folder. A replayed epoch computes the same rows from
the same checkpointed state, so readers take any committed attempt of an
epoch, and nothing written earlier is ever deleted.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spillway.session import list_subdirs, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (deduplication keys) in RocksDB on local
    disk rather than on the heap, unless a provider was chosen already."""
    current = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _trigger(writer, latency: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=latency or "5 seconds")


def start_append(df: DataFrame, sink: str, checkpoint: str, name: str | None = None,
                 latency: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ``df`` appending to a Parquet sink at ``sink``."""
    use_rocksdb_state(df.sparkSession)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, latency, available_now).start()


def start_snapshots(df: DataFrame, sink: str, checkpoint: str, mode: str = "complete", name: str | None = None,
                    latency: str | None = None, available_now: bool = True,
                    shape: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Start ``df`` writing each epoch's output, or what ``shape`` makes of it, to
    ``sink/epoch=N``."""
    use_rocksdb_state(df.sparkSession)

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        shape(batch).write.parquet(f"{sink}/epoch={epoch_id}/attempt={uuid.uuid4().hex[:12]}")

    writer = (df.writeStream.outputMode(mode).foreachBatch(write_epoch)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, latency, available_now).start()


def _committed_attempt(spark: SparkSession, epoch_dir: str) -> str | None:
    if path_exists(spark, f"{epoch_dir}/_SUCCESS"):
        # An epoch written as a whole folder, without attempt folders.
        return epoch_dir
    for attempt in list_subdirs(spark, epoch_dir):
        if attempt.startswith("attempt=") and path_exists(spark, f"{epoch_dir}/{attempt}/_SUCCESS"):
            return f"{epoch_dir}/{attempt}"
    return None


def newest_epoch(spark: SparkSession, sink: str) -> tuple[int, str] | None:
    """Number and folder of the newest committed epoch under ``sink``, if any."""
    epochs = sorted((int(d.split("=", 1)[1]) for d in list_subdirs(spark, sink) if d.startswith("epoch=")),
                    reverse=True)
    for epoch in epochs:
        attempt = _committed_attempt(spark, f"{sink}/epoch={epoch}")
        if attempt:
            return epoch, attempt
    return None


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The output of the newest committed epoch under ``sink`` (complete
    mode: the whole current result). Only one attempt folder is read."""
    newest = newest_epoch(spark, sink)
    if newest is None:
        raise ValueError(f"no committed epoch under {sink}")
    return spark.read.parquet(newest[1])


def all_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    """Every committed epoch written to ``sink``, with ``epoch`` and
    ``attempt`` columns (update mode: all changed rows over time; a replayed
    epoch appears once per attempt with the same rows)."""
    return spark.read.parquet(sink)


def merged_epochs(spark: SparkSession, sink: str, folded: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What the epochs under ``sink`` (update mode) come to: ``merge`` makes one
    row of a key's rows. Starts from the newest version under ``folded``, if any,
    and takes the later epochs only."""
    newest, parts = newest_epoch(spark, folded), []
    if newest:
        parts.append(spark.read.parquet(newest[1]))
    if not newest or newest_epoch(spark, sink):
        later = all_snapshots(spark, sink)
        parts.append((later.where(F.col("epoch") > newest[0]) if newest else later).drop("epoch", "attempt"))
    return merge(functools.reduce(DataFrame.unionByName, parts))


def fold_epochs(spark: SparkSession, sink: str, folded: str, merge: Callable[[DataFrame], DataFrame],
                min_epochs: int = 16) -> bool:
    """Write :func:`merged_epochs` as one version under ``folded``, if at least
    ``min_epochs`` have come since the last; True when one was written.

    The epochs stay where they are. One that is replayed later has the same
    rows, so a version that already holds it stays right.
    """
    newest, last = newest_epoch(spark, sink), newest_epoch(spark, folded)
    if newest is None or newest[0] - (last[0] if last else -1) < min_epochs:
        return False
    merged_epochs(spark, sink, folded, merge).write.parquet(f"{folded}/epoch={newest[0]}/attempt={uuid.uuid4().hex[:12]}")
    return True


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_namesake(spark: SparkSession, name: str) -> bool:
    """Stop a running query with this name; True when one was stopped."""
    stopped = False
    for q in spark.streams.active:
        if q.name == name:
            q.stop()
            stopped = True
    return stopped


def session_generation(spark: SparkSession, root: str, name: str, mode: str) -> str:
    """Folder of the session's state: the newest generation on 'resume' (a
    new one when none exists), always a new one on 'reset'. Earlier
    generations are left in place, never deleted."""
    if mode not in ("resume", "reset"):
        raise ValueError("mode is 'resume' or 'reset'")
    generations = [d for d in list_subdirs(spark, f"{root}/{name}") if d.startswith("gen-")]
    if mode == "resume" and generations:
        return f"{root}/{name}/{generations[-1]}"
    index = len(generations)
    return f"{root}/{name}/gen-{index:06d}-{uuid.uuid4().hex[:8]}"


def start_session(df: DataFrame, root: str, name: str, latency: str = "5 seconds", mode: str = "resume",
                  output_mode: str = "complete") -> tuple[StreamingQuery, str]:
    """Start a named capture session that replaces its running namesake.

    Returns the query and the sink folder. 'resume' continues from the
    session's checkpoint; 'reset' starts a new generation from the beginning
    of the stream with no counts.
    """
    spark = df.sparkSession
    stop_namesake(spark, name)
    gen = session_generation(spark, root, name, mode)
    sink = f"{gen}/sink"
    query = start_snapshots(df, sink, f"{gen}/checkpoint", mode=output_mode, name=name, latency=latency,
                            available_now=False)
    return query, sink
