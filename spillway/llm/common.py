"""Shared pieces of the text operators: inputs, written tables, text batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.session import shared_dir

# Rows per Arrow batch sent to Python. The default of 10,000 would put
# gigabytes in one batch when documents are a few hundred KB each.
TEXT_BATCH_ROWS = 1024

# Bytes of text that a vectorised step works on at once. Its temporary arrays
# take about 60 times as much; one longer document is worked on alone.
CHUNK_BYTES = 1 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def limit_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch to ``TEXT_BATCH_ROWS`` if it is larger."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= TEXT_BATCH_ROWS:
        spark.conf.set(key, str(TEXT_BATCH_ROWS))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back, so that
    later steps neither compute it again nor depend on a single executor."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/spillway/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_chunks(batch: pa.RecordBatch, text: int = 1,
                max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of ``batch`` with at most ``max_bytes``
    together (one text at least), each with the row number of its first text.
    A null text counts as empty."""
    first, size, run = 0, 0, []
    for row, value in enumerate(batch.column(text).cast(pa.binary())):
        data = value.as_py() or b""
        if run and size + len(data) > max_bytes:
            yield first, run
            first, size, run = row, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield first, run
