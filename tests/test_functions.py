"""Scalar helpers: repeat, length, left, millisecond differences and formats."""

from __future__ import annotations

import datetime as dt

import pytest

from spillway.functions import  value_bytes


def test_value_bytes(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("é", bytearray(b"abc"), 5)], "s string, b binary, i int")
    row = df.select(value_bytes("s", T.StringType()), value_bytes("b", T.BinaryType()),
                    value_bytes("i", T.IntegerType())).first()
    assert tuple(row) == (2, 3, 4)
