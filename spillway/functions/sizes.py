"""Byte sizes of values, as a row-oriented store accounts for them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Storage bytes of fixed-width numeric types.
FIXED_TYPE_BYTES = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
    T.FloatType: 4,
    T.DoubleType: 8,
    T.DecimalType: 8,
    T.DateType: 3,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.BooleanType: 1,
}


def value_bytes(col: Column | str, data_type: T.DataType) -> Column:
    """Size of one value: UTF-8 bytes of a string, length of a binary, the
    fixed width of a number; NULL for a NULL value."""
    col = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.octet_length(col).cast("bigint")
    for type_class, size in FIXED_TYPE_BYTES.items():
        if isinstance(data_type, type_class):
            return F.when(col.isNotNull(), F.lit(size).cast("bigint"))
    raise TypeError(f"no byte size rule for {data_type.simpleString()}")
