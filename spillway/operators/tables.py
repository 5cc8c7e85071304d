"""Table writes: create, clone, append, reload, defaults, identity and updates.

Parquet tables are immutable files, so an update writes a new version to a new
path and leaves the previous version readable until the new one is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spillway.operators.keys import fits, with_one_row
from spillway.session import ensure_checkpoint_dir


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_table(name: str) -> str:
    """A table name of one to three parts, each quoted."""
    return ".".join(_quote(part) for part in name.split("."))


def new_version_path(path: str) -> str:
    """A fresh folder under ``path`` for one version of a table's files."""
    return f"{path.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str,
                 defaults: dict[str, str] | None = None, replace: bool = True, partition_by: str | None = None) -> str:
    """Create an empty Parquet catalog table ``name`` in a new version folder
    under ``path``, partitioned by its last column if ``partition_by`` names it.
    A schema named before the table is made if it is absent.

    ``defaults`` maps a column to a SQL literal (for example ``"X'00'"``); an
    insert that leaves the column out of its column list stores that value.
    An existing table of the same name is dropped first when ``replace``
    (dropping a table with a location keeps its files). Returns the name.

    Writes keep no smallest and largest value of binary columns: comparing
    pictures costs much, and no query skips files by them.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted_table(name.rpartition('.')[0])}")
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        col = f"{_quote(f.name)} {f.dataType.simpleString()}"
        if f.name in defaults:
            col += f" DEFAULT {defaults[f.name]}"
        cols.append(col)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {quoted_table(name)}")
    location = new_version_path(path)
    parts = f"PARTITIONED BY ({_quote(partition_by)}) " if partition_by else ""
    plain = [f"'parquet.column.statistics.enabled#{f.name}' 'false'" for f in schema if isinstance(f.dataType, T.BinaryType)]
    options = f"OPTIONS ({', '.join(plain)}) " if plain else ""
    spark.sql(f"CREATE TABLE {quoted_table(name)} ({', '.join(cols)}) USING parquet {options}{parts}LOCATION '{location}'")
    return name


def insert_select(spark: SparkSession, table: str, df: DataFrame, columns: list[str] | None = None) -> None:
    """Append ``df`` to catalog table ``table`` by column list, in one write.

    Columns of the table missing from ``columns`` take their declared default
    (NULL when none is declared). Without ``columns``, ``df`` is matched by
    position.
    """
    view = f"insert_src_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        target = quoted_table(table) + (f" ({', '.join(_quote(c) for c in columns)})" if columns else "")
        select = ", ".join(_quote(c) for c in (columns or df.columns))
        spark.sql(f"INSERT INTO {target} SELECT {select} FROM {_quote(view)}")
    finally:
        spark.catalog.dropTempView(view)


def insert_values(spark: SparkSession, table: str, rows: list[tuple], columns: list[str]) -> None:
    """Append literal rows to ``table`` by column list (a small, fixed batch)."""
    schema = spark.table(table).select(*columns).schema
    insert_select(spark, table, spark.createDataFrame(rows, schema), columns)


def clone_schema(df: DataFrame, casts: dict[str, str] | None = None,
                 extra: dict[str, str] | None = None) -> T.StructType:
    """Schema of ``df`` with some columns retyped and others added (DDL type strings)."""
    casts, extra = casts or {}, extra or {}
    shaped = df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in df.columns],
                       *[F.lit(None).cast(t).alias(n) for n, t in extra.items()])
    return shaped.schema


def with_defaults(df: DataFrame, schema: T.StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape ``df`` to ``schema``: absent columns take their default, else NULL.

    A column present in ``df`` keeps its values, NULL included; the default
    applies only to columns left out, never to explicit NULLs.
    """
    defaults = defaults or {}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def with_identity(df: DataFrame, order_by: str, name: str = "new_id", seed: int = 1, step: int = 1,
                  start_after: int | None = None, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Number rows densely by ascending ``order_by`` (unique, non-NULL values).

    ``new_id = seed + (rank - 1) * step``; with ``start_after`` (the largest
    id already in the target) numbering continues at ``start_after + step``.

    No global window: the rows are range-partitioned on ``order_by`` into
    partitions of about ``rows_per_partition`` rows (boundaries come from a
    sample, so they balance however the values are spread), sorted inside each
    partition, and tagged with ``monotonically_increasing_id`` (partition in
    the upper bits, position in the lower 33). The tagged rows are
    checkpointed to the shared folder so a recomputation cannot renumber
    them; a running sum over the small table of per-partition counts gives
    each partition's offset.
    """
    spark = df.sparkSession
    first = seed if start_after is None else start_after + step
    n = df.count()
    if n == 0:
        return df.select(F.lit(None).cast("bigint").alias(name), *df.columns).limit(0)
    ensure_checkpoint_dir(spark)
    parts = max(1, -(-n // rows_per_partition))
    tagged = (df.repartitionByRange(parts, order_by)
              .sortWithinPartitions(order_by)
              .withColumn("__mid", F.monotonically_increasing_id())
              .withColumn("__part", F.shiftright(F.col("__mid"), 33))
              .checkpoint())
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the running sum runs over this small table.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("__offset", F.sum("__n").over(before) - F.col("__n")).select("__part", "__offset")
    offsets = F.broadcast(offsets) if fits(offsets) else offsets
    position = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (tagged.join(offsets, "__part")
            .withColumn(name, (F.lit(first) + (F.col("__offset") + position) * F.lit(step)).cast("bigint"))
            .select(name, *df.columns))


def update_where(df: DataFrame, where: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows where ``where`` is true take the assigned values; false or NULL
    leaves them unchanged."""
    cond = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(cond, v.cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c, v in assignments.items()})


def update_from(df: DataFrame, source: DataFrame, where: Column,
                assignments: dict[str, str]) -> tuple[DataFrame, bool]:
    """Set target columns to columns of a one-row ``source`` where ``where`` holds.

    ``assignments`` maps a target column to a source column name. Returns
    ``(updated, applied)``. An empty source changes nothing; a source of more
    than one row is an error.
    """
    n = source.count()
    if n == 0:
        return df, False
    if n > 1:
        raise ValueError("update source has more than one row")
    # Only the rows to change meet the new value, which may be large.
    cond = F.coalesce(where, F.lit(False))
    source = source.select(*[F.col(c).alias(f"__src_{c}") for c in set(assignments.values())])
    changed = with_one_row(df.where(cond), source, "left").withColumns({
        target: F.col(f"__src_{source_col}").cast(df.schema[target].dataType) for target, source_col in assignments.items()})
    return df.where(~cond).unionByName(changed.select(*df.columns)), True


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop catalog table ``name`` if it exists (its files at an external
    location stay in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {quoted_table(name)}")


def empty_table(spark: SparkSession, name: str, schema: T.StructType, path: str, recreate: bool = False,
                defaults: dict[str, str] | None = None) -> None:
    """Leave ``name`` without rows.

    With ``recreate`` (or when the table does not exist) the definition is
    rebuilt; otherwise it is kept and the table is pointed at a new, empty
    version folder under ``path``. Either way the previous version's files stay
    where they were, readable until they are cleaned up by whoever owns them.
    """
    if recreate or not spark.catalog.tableExists(name):
        create_table(spark, name, schema, path, defaults=defaults, replace=True)
    else:
        spark.sql(f"ALTER TABLE {quoted_table(name)} SET LOCATION '{new_version_path(path)}'")
        spark.catalog.refreshTable(name)


def reload_table(spark: SparkSession, name: str, df: DataFrame, schema: T.StructType, path: str,
                 recreate: bool = False, defaults: dict[str, str] | None = None) -> None:
    """Replace all rows of ``name`` with ``df``, never appending to old rows
    (see :func:`empty_table`)."""
    empty_table(spark, name, schema, path, recreate, defaults)
    insert_select(spark, name, df.select(*schema.names))
