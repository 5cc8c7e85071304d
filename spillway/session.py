"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and coalesces small shuffle
# partitions at run time; UTC keeps timestamp arithmetic free of DST jumps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Large payload columns: keep vectorised reader batches small so one batch
    # of 500 KB pictures does not need gigabytes of heap.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Rows per vectorised Parquet reader batch when tables carry large binary
# values: 512 rows of 500 KB pictures are 256 MB, where the default 4,096
# rows would need 2 GB of heap per reading task.
PAYLOAD_READER_BATCH_ROWS = 512


def limit_reader_batch(spark: SparkSession, rows: int = PAYLOAD_READER_BATCH_ROWS) -> None:
    """Lower the session's Parquet reader batch to ``rows`` if it is larger."""
    key = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(key, "4096")) > rows:
        spark.conf.set(key, str(rows))


def build_session(app_name: str = "spillway", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir``. When that is unset and
    Spark runs in local mode, a fresh local folder is made and registered; on a
    cluster an unset folder is an error, because a machine-local path is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="spillway-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; return it."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/rdd-checkpoints")
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the shared folder that no earlier run used.

    Jobs that write take one; their outputs may hold large payloads, so the
    reader batch is limited as well.
    """
    limit_reader_batch(spark)
    return f"{shared_dir(spark)}/spillway/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, for results that a job
    uses several times."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it is missing)."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def make_new_file(spark: SparkSession, path: str) -> bool:
    """Make an empty file; False if it exists. Of several sessions that try at the
    same time, one succeeds, given a store that can create a file only if it is new
    (HDFS can)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath.getParent())
    if fs.getScheme() == "file":  # where Hadoop looks first and creates later
        try:
            os.close(os.open(hpath.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        fs.create(hpath, False).close()
    except Py4JJavaError:
        if not fs.exists(hpath):
            raise
        return False
    return True
