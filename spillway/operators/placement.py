"""Row widths and the placement of values against a row size limit.

A row-oriented store keeps a row together while its data bytes fit a limit
(8,060 bytes by default). When a row is wider, variable-length values leave
the row, widest first with ties in column order, until the rest fits. A moved
value of a bounded column is an *overflow* value; one of an unbounded column
(a large object) is a *lob* value.

Widths count data bytes only: fixed-width columns their declared size (even
when NULL), strings their UTF-8 bytes, binaries their length, NULL values 0.
Everything here is a per-row expression: no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_LIMIT = 8060
CHUNK_BYTES = 8000


@dataclass(frozen=True)
class RowLayout:
    """Storage description of a table.

    ``columns`` lists every column in table order with its fixed width, or
    ``None`` for a variable-length column measured by its bytes. ``lob_columns``
    are the unbounded variable-length columns.
    """

    key: tuple[str, ...]
    columns: tuple[tuple[str, int | None], ...]
    lob_columns: frozenset[str] = field(default_factory=frozenset)

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def variable(self) -> list[str]:
        return [name for name, width in self.columns if width is None]

    @property
    def fixed_bytes(self) -> int:
        return sum(width for _, width in self.columns if width is not None)

    def placement_of_moved(self, column: str) -> str:
        return "lob" if column in self.lob_columns else "overflow"


# The customer table: CHAR(10) segment and CHAR(15) phone are fixed width,
# MONEY is 8 bytes, the logo is the only unbounded value.
CUSTOMERS = RowLayout(
    key=("c_custkey",),
    columns=(("c_custkey", 8), ("c_mktsegment", 10), ("c_nationkey", 4), ("c_name", None),
             ("c_address", None), ("c_phone", 15), ("c_acctbal", 8), ("c_comment", None),
             ("c_companylogo", None)),
    lob_columns=frozenset({"c_companylogo"}),
)

# The wide demo table: an 8-byte id and two bounded strings.
WIDE_ROWS = RowLayout(key=("id",), columns=(("id", 8), ("c1", None), ("c2", None)))


def bytes_col(name: str) -> str:
    return f"{name}__bytes"


def placement_col(name: str) -> str:
    return f"{name}__placement"


def column_bytes(layout: RowLayout, name: str) -> Column:
    """Bytes column ``name`` takes in a row: its fixed width, or its length (NULL 0)."""
    width = dict(layout.columns)[name]
    if width is not None:
        return F.lit(width).cast("bigint")
    return F.coalesce(F.octet_length(F.col(name)).cast("bigint"), F.lit(0).cast("bigint"))


def row_width(layout: RowLayout) -> Column:
    """Data bytes of the whole row."""
    total = F.lit(layout.fixed_bytes).cast("bigint")
    for name in layout.variable:
        total = total + column_bytes(layout, name)
    return total


def widest_column(layout: RowLayout) -> tuple[Column, Column]:
    """(name, bytes) of the widest column, ties to the earlier column."""
    best_name, best_bytes = F.lit(layout.names[0]), column_bytes(layout, layout.names[0])
    for name in layout.names[1:]:
        b = column_bytes(layout, name)
        wider = b > best_bytes
        best_name = F.when(wider, F.lit(name)).otherwise(best_name)
        best_bytes = F.greatest(b, best_bytes)
    return best_name, best_bytes


def with_placement(df: DataFrame, layout: RowLayout, limit: int = ROW_LIMIT,
                   movable: list[str] | None = None, force: list[str] | None = None) -> DataFrame:
    """Add ``width``, ``width_after``, per-column ``<col>__bytes`` and
    ``<col>__placement`` ('null', 'inline', 'overflow' or 'lob') for each
    variable-length column, and ``over_limit_after`` for rows that still do
    not fit once every movable value has been considered.

    ``movable`` limits which columns may leave the row (default: all
    variable-length columns), in tie order. ``force`` columns leave the row
    whenever they are not NULL, before the size rule is applied.

    A value at rank r (widest first, ties in ``movable`` order) moves when the
    row minus the values ranked before it still exceeds ``limit``; this is the
    greedy rule expressed without arrays or loops.
    """
    movable = list(layout.variable if movable is None else movable)
    force = [c for c in (force or [])]
    order = {name: i for i, name in enumerate(movable)}
    b = {name: column_bytes(layout, name) for name in layout.variable}
    width = row_width(layout)
    forced_bytes = F.lit(0).cast("bigint")
    for name in force:
        forced_bytes = forced_bytes + b[name]
    remaining = width - forced_bytes

    moved: dict[str, Column] = {}
    candidates = [c for c in movable if c not in force]
    for name in candidates:
        ahead = F.lit(0).cast("bigint")
        for other in candidates:
            if other == name:
                continue
            before = (b[other] > b[name]) if order[other] > order[name] else (b[other] >= b[name])
            ahead = ahead + F.when(before, b[other]).otherwise(F.lit(0))
        moved[name] = F.col(name).isNotNull() & ((remaining - ahead) > F.lit(limit))
    for name in force:
        moved[name] = F.col(name).isNotNull()

    out = df.withColumn("width", width)
    after = width
    cols = {}
    for name in layout.variable:
        cols[bytes_col(name)] = F.octet_length(F.col(name)).cast("bigint")
        is_moved = moved.get(name, F.lit(False))
        cols[placement_col(name)] = (
            F.when(F.col(name).isNull(), F.lit("null"))
            .when(is_moved, F.lit(layout.placement_of_moved(name)))
            .otherwise(F.lit("inline")))
        after = after - F.when(is_moved, b[name]).otherwise(F.lit(0))
    cols["width_after"] = after
    cols["over_limit_after"] = after > F.lit(limit)
    return out.withColumns(cols)
