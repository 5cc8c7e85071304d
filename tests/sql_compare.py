"""Helpers to compare a Spark job's rows with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A comparable form of one value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return "0x" + bytes(value).hex()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, bool):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    """Rows of a Spark result; binary values become their length and SHA-256
    inside Spark, so large payloads never reach the test process."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [F.when(F.col(f.name).isNotNull(), F.concat_ws(":", F.octet_length(f.name).cast("string"),
                                                          F.sha2(F.col(f.name), 256))).alias(f.name)
            if isinstance(f.dataType, T.BinaryType) else F.col(f.name) for f in df.schema.fields]
    return df.columns, [tuple(norm(v) for v in r) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Rows of a DuckDB result, binary values as length and SHA-256."""
    body = sql.strip().rstrip(";")
    described = con.execute(f"DESCRIBE {body}").fetchall()
    select = ", ".join(
        f"CASE WHEN \"{name}\" IS NULL THEN NULL ELSE octet_length(\"{name}\")::VARCHAR || ':' || "
        f"sha256(\"{name}\") END AS \"{name}\"" if ctype == "BLOB" else f"\"{name}\""
        for name, ctype, *_ in described)
    cur = con.execute(f"SELECT {select} FROM ({body})")
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(v) for v in r) for r in cur.fetchall()]


def sort_key(row: tuple):
    return tuple((v is None, repr(type(v)), repr(v)) for v in row)


def compare(spark_result, duck_result) -> str | None:
    """None when equal as multisets of rows with the same columns, else a
    short description of the first difference."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    s_sorted, d_sorted = sorted(s_rows, key=sort_key), sorted(d_rows, key=sort_key)
    if s_sorted == d_sorted:
        return None
    only_s = [r for r in s_sorted if r not in set(d_sorted)][:3]
    only_d = [r for r in d_sorted if r not in set(s_sorted)][:3]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only in spark: {str(only_s)[:600]}; only in sql: {str(only_d)[:600]}"
