"""Stream jobs survive stops and restarts and end equal to the batch result.

The trace events and updates of the smallest scale are written as several
files that arrive one after another; some events are delivered twice, in a
later file. Each stream is run, stopped, resumed over the new files, and its
final result compared with a batch computation over the same rows.
"""

from __future__ import annotations

import glob
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from spillway.plans import logos
from spillway.plans.common import customers_split
from spillway.sources import read_table
from spillway.streaming.runner import (
    all_snapshots,
)


def write_parts(spark, df, folder, parts, repeat_rows=0):
    """Stage ``df`` as ``parts`` files beside ``folder`` (the last one also
    repeats the first rows); return the paths they will have in ``folder``."""
    table = df.toArrow()
    os.makedirs(folder, exist_ok=True)
    os.makedirs(folder + "-staged", exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        piece = table.slice(i * size, size)
        if i == parts - 1 and repeat_rows:
            piece = pa.concat_tables([piece, table.slice(0, repeat_rows)])
        name = f"part-{i:03d}.parquet"
        pq.write_table(piece, os.path.join(folder + "-staged", name))
        paths.append(os.path.join(folder, name))
    return paths


def publish(paths):
    """Make staged files visible to the stream, in order."""
    for p in paths:
        folder, name = os.path.split(p)
        os.link(os.path.join(folder + "-staged", name), p)
        time.sleep(0.01)


def events_df(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.001"), "trace_events")


def test_logo_store_is_the_same_however_logos_arrive_and_after_compaction(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    for name in ("customers", "customer_updates"):
        os.symlink(os.path.join(source, f"{name}.parquet"), f"{scratch}/{name}.parquet")
    arrivals = read_table(spark, source, "update_arrivals")
    paths = write_parts(spark, arrivals, f"{scratch}/update_arrivals.parquet", 5, repeat_rows=100)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    want = rows(logos.current_logo_store(spark, source))

    run = lambda compact_after: logos.current_logo_store(spark, scratch, f"{scratch}/out", max_files_per_trigger=1,
                                                         compact_after=compact_after)
    publish(paths[:2])
    run(100)
    stored = {f for f in glob.glob(f"{scratch}/out/**/part-*", recursive=True) if "/checkpoint/" not in f}
    publish(paths[2:])
    served = rows(run(100))
    assert served == want and not os.path.exists(f"{scratch}/out/compacted/epoch=4")
    assert stored <= set(glob.glob(f"{scratch}/out/**/part-*", recursive=True))
    assert rows(run(1)) == want and os.path.exists(f"{scratch}/out/compacted/epoch=4")
    compacted = spark.read.parquet(f"{scratch}/out/compacted/epoch=4")
    assert compacted.groupBy("c_custkey").agg(F.count_distinct("entry").alias("n")).where("n > 1").isEmpty()
