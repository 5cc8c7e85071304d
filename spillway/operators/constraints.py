"""Declared column rules: NOT NULL and byte-length limits.

Spark accepts but does not enforce NOT NULL on Parquet tables, and counts
string lengths in characters; these checks count UTF-8 bytes, trailing spaces
included, as the declared limits mean.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    """``not_null`` and/or ``max_bytes`` for one column."""

    column: str
    not_null: bool = False
    max_bytes: int | None = None


def rule_codes(rules: list[ColumnRule]) -> Column:
    """Sorted array of rule-break codes of one row: 'null_<col>' and 'too_long_<col>'."""
    codes = []
    for r in rules:
        if r.not_null:
            codes.append(F.when(F.col(r.column).isNull(), F.lit(f"null_{r.column}")))
        if r.max_bytes is not None:
            codes.append(F.when(F.octet_length(F.col(r.column)) > r.max_bytes, F.lit(f"too_long_{r.column}")))
    return F.array_sort(F.filter(F.array(*codes), lambda x: x.isNotNull()))


def column_violations(df: DataFrame, key: str, rules: list[ColumnRule]) -> DataFrame:
    """One row per broken rule: key, ``column_name``, ``rule`` ('not_null' or
    'max_bytes'), ``value_bytes`` and ``limit_bytes`` (both NULL for
    'not_null'). A per-row generator: no shuffle."""
    entries = []
    for r in rules:
        if r.not_null:
            entries.append(F.when(F.col(r.column).isNull(), F.struct(
                F.lit(r.column).alias("column_name"), F.lit("not_null").alias("rule"),
                F.lit(None).cast("bigint").alias("value_bytes"), F.lit(None).cast("int").alias("limit_bytes"))))
        if r.max_bytes is not None:
            n = F.octet_length(F.col(r.column)).cast("bigint")
            entries.append(F.when(n > r.max_bytes, F.struct(
                F.lit(r.column).alias("column_name"), F.lit("max_bytes").alias("rule"),
                n.alias("value_bytes"), F.lit(r.max_bytes).cast("int").alias("limit_bytes"))))
    return (df.select(key, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
            .select(key, "e.column_name", "e.rule", "e.value_bytes", "e.limit_bytes"))
