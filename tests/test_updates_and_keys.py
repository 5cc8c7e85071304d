"""Keys, validation, updates and identity numbering on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from spillway.operators.constraints import ColumnRule
from spillway.operators.keys import key_violations, split_repeats
from spillway.operators.tables import (
    create_table,
    insert_select,
    reload_table,
    update_from,
    update_where,
    with_defaults,
    with_identity,
)
from spillway.plans.validation import judged_rows
from spillway.sources.tables import CUSTOMERS_SCHEMA

T0 = dt.datetime(2026, 10, 5)


def cust(key, comment="c", logo=None, nation=1, name="n"):
    return (key, "SEG", nation, name, "a", "P", None, comment, bytearray(logo) if logo is not None else None)


def test_split_repeats_keeps_one_of_identical_rows_and_sets_aside_conflicts(spark):
    df = spark.createDataFrame([cust(1), cust(1), cust(2, "x"), cust(2, "y"), cust(3), cust(None),
                                cust(4, logo=b""), cust(4, logo=None)], CUSTOMERS_SCHEMA)
    split = split_repeats(df, "c_custkey")
    assert sorted(r["c_custkey"] for r in split.clean.collect()) == [1, 3]
    assert sorted((r["c_custkey"], r["n_rows"], r["n_distinct"]) for r in split.conflicts.collect()) == \
        [(2, 2, 2), (4, 2, 2)]
    assert split.null_key_rows.count() == 1


def test_key_violations_kinds(spark):
    df = spark.createDataFrame([cust(1), cust(1), cust(2, "x"), cust(2, "y"), cust(3), cust(None), cust(None),
                                cust(None, "z")], CUSTOMERS_SCHEMA)
    got = {r["c_custkey"]: (r["kind"], r["n_rows"], r["n_distinct"]) for r in key_violations(df, "c_custkey").collect()}
    assert got == {1: ("repeat", 2, 1), 2: ("conflict", 2, 2), None: ("null", 3, 2)}


def test_intake_verdicts_and_split(spark):
    rules = [ColumnRule("c_nationkey", not_null=True), ColumnRule("c_comment", max_bytes=3)]
    df = spark.createDataFrame([cust(1), cust(1), cust(2, "toolong"), cust(3, nation=None), cust(4, "x"),
                                cust(4, "y"), cust(5, "é" * 2)], CUSTOMERS_SCHEMA)
    df = df.union(spark.createDataFrame([cust(None), cust(None), cust(None, "toolong")], CUSTOMERS_SCHEMA))
    rows, verdicts = judged_rows(df, "c_custkey", rules)
    v = {r["c_custkey"]: (r["status"], r["reasons"], r["n_rows"], r["n_distinct"]) for r in verdicts.collect()}
    assert v[1] == ("accepted", [], 2, 1)
    assert v[2] == ("rejected", ["too_long_c_comment"], 1, 1)
    assert v[3] == ("rejected", ["null_c_nationkey"], 1, 1)
    assert v[4] == ("rejected", ["duplicate_key"], 2, 2)
    assert v[5] == ("rejected", ["too_long_c_comment"], 1, 1)   # two 2-byte letters exceed 3 bytes
    assert v[None] == ("rejected", ["null_key", "too_long_c_comment"], 3, 2)
    judged = sorted((r["c_custkey"] or 0, len(r["reasons"])) for r in rows.collect())
    assert judged == [(0, 1), (0, 2), (1, 0), (2, 1), (3, 1), (4, 1), (4, 1), (5, 1)]


def upd(uid, key, column, text=None, binary=None, minutes=0):
    return (uid, key, T0 + dt.timedelta(minutes=minutes), column, text,
            bytearray(binary) if binary is not None else None, "batch")


UPDATES = [
    upd(1, 1, "c_comment", "first", minutes=1),
    upd(2, 1, "c_comment", "second", minutes=5),
    upd(3, 1, "c_comment", "late but older", minutes=3),
    upd(4, 1, "c_comment", "tie, larger id wins", minutes=5),
    upd(5, 2, "c_companylogo", binary=b"\x00", minutes=1),
    upd(6, 2, "c_name", None, minutes=1),              # sets NULL
    upd(7, 9, "c_address", "new key", minutes=1),      # inserts a new row
    upd(8, 1, "C_Comment", "bad spelling", minutes=9),
    upd(9, None, "c_comment", "no key", minutes=9),
    upd(10, 3, "c_comment", "refused key", minutes=9),
    upd(11, 2, "c_address", "", minutes=2),             # empty stays empty
]


def test_update_where_and_from(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, s string")
    out = update_where(df, F.col("s") != "a", {"s": F.lit("z")})
    assert sorted(out.collect()) == [(1, "a"), (2, None), (3, "z")]
    empty = spark.createDataFrame([], "v string")
    same, applied = update_from(df, empty, F.col("k") == 1, {"s": "v"})
    assert not applied and sorted(same.collect()) == sorted(df.collect())
    one = spark.createDataFrame([("new",)], "v string")
    changed, applied = update_from(df, one, F.col("k") == 1, {"s": "v"})
    assert applied and sorted(changed.collect()) == [(1, "new"), (2, None), (3, "c")]
    two = spark.createDataFrame([("x",), ("y",)], "v string")
    try:
        update_from(df, two, F.col("k") == 1, {"s": "v"})
        raise AssertionError("two source rows must be refused")
    except ValueError:
        pass


def test_defaults_apply_only_to_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "k long, explicit binary")
    schema = spark.createDataFrame([], "k long, explicit binary, absent binary").schema
    row = with_defaults(df, schema, {"explicit": F.unhex(F.lit("00")), "absent": F.unhex(F.lit("00"))}).first()
    assert row["explicit"] is None and row["absent"] == bytearray(b"\x00")


def test_identity_is_dense_and_continues(spark):
    ids = [5, 1, 1000, 70, 3, 999_999]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string")
    got = sorted((r["new_id"], r["id"]) for r in with_identity(df, "id", seed=10, step=5, rows_per_partition=2).collect())
    assert got == [(10 + 5 * i, v) for i, v in enumerate(sorted(ids))]
    more = spark.createDataFrame([(2_000_000, "x")], "id long, v string")
    assert with_identity(more, "id", step=5, start_after=35).first()["new_id"] == 40


def test_reload_empties_the_table_and_keeps_old_files(spark, scratch):
    schema = spark.createDataFrame([], "k long, logo binary").schema
    create_table(spark, "reload_probe", schema, f"{scratch}/t", defaults={"logo": "X'00'"})
    insert_select(spark, "reload_probe", spark.createDataFrame([(1,), (2,)], "k long"), columns=["k"])
    assert sorted(r["logo"] for r in spark.table("reload_probe").collect()) == [bytearray(b"\x00")] * 2
    first_files = spark.table("reload_probe").inputFiles()
    reload_table(spark, "reload_probe", spark.createDataFrame([(3, None)], schema), schema, f"{scratch}/t")
    assert [(r["k"], r["logo"]) for r in spark.table("reload_probe").collect()] == [(3, None)]
    assert spark.read.parquet(*first_files).count() == 2
    reload_table(spark, "reload_probe", spark.createDataFrame([(4, None)], schema), schema, f"{scratch}/t",
                 recreate=True)
    assert [r["k"] for r in spark.table("reload_probe").collect()] == [4]


def test_load_records_the_requested_rows_and_returns_history(spark, data_root, scratch):
    from spillway.plans.loads import load_customers_with_picture

    data_dir = f"{data_root}/sf0.001"
    target, history = load_customers_with_picture(spark, data_dir, "probe load", n=20, small=1,
                                                  out_dir=f"{scratch}/load")
    assert target.where(~F.col("c_custkey").between(1, 20)).count() == 0
    assert target.where(F.octet_length("c_companylogo") != 4582).count() == 0
    runs = history.collect()
    assert [r["id"] for r in runs] == sorted(r["id"] for r in runs)
    assert runs[-1]["name"] == "probe load" and runs[-1]["num_of_rows"] == 20
    again, history2 = load_customers_with_picture(spark, data_dir, "probe load", n=20, small=1,
                                                  out_dir=f"{scratch}/load")
    assert sorted(again.collect()) == sorted(target.collect())
    assert len(history2.collect()) == len(runs) + 1


def test_identity_over_many_partitions_matches_a_rank(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-10**12, 10**12), 3000) + list(range(5000, 5200))   # sparse and dense ids
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r["id"]: r["new_id"] for r in with_identity(df, "id", rows_per_partition=250).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(ids))}


def test_transaction_records_by_block_and_prefix(spark):
    from spillway.operators.translog import transaction_records
    from spillway.sources.tables import LOG_RECORDS_SCHEMA

    def rec(lsn, op, ctx, txid, unit=None, name=None):
        return (lsn, op, ctx, txid, 10, unit, "0001:00000010", 1, name, None)

    log = spark.createDataFrame([
        rec("00000021:00000100:0001", "LOP_BEGIN_XACT", "LCX_NULL", "0000:1", name="UpdateRecord"),
        rec("00000021:00000100:0002", "LOP_MODIFY_ROW", "LCX_CLUSTERED", "0000:1", "demo.Customers.pk"),
        rec("00000021:00000100:0003", "LOP_MODIFY_ROW", "LCX_CLUSTERED", "0000:2", "demo.customers.pk"),  # neighbour
        rec("00000021:00000100:0004", "LOP_INSYSXACT", "LCX_CLUSTERED", "0000:1", "demo.customers.pk"),
        rec("00000021:00000200:0001", "LOP_MODIFY_ROW", "LCX_TEXT_MIX", "0000:1", "demo.customers.pk"),  # other block
        rec("00000021:00000100:0002", "LOP_MODIFY_ROW", "LCX_CLUSTERED", "0000:1", "demo.Customers.pk"),  # repeat
    ], LOG_RECORDS_SCHEMA)
    all_units = [r["current_lsn"] for r in transaction_records(log, "UpdateRecord").collect()]
    assert all_units == ["00000021:00000100:0002", "00000021:00000100:0003"]
    exact = [r["current_lsn"] for r in transaction_records(log, "UpdateRecord", "demo.customers").collect()]
    assert exact == ["00000021:00000100:0003"]
    folded = [r["current_lsn"] for r in transaction_records(log, "UpdateRecord", "demo.customers", True).collect()]
    assert folded == ["00000021:00000100:0002", "00000021:00000100:0003"]
    assert transaction_records(log, "updaterecord").count() == 0


def test_one_row_reaches_every_row_whatever_the_copies(spark):
    from spillway.operators.keys import with_one_row

    rows = spark.range(1000).repartition(7)
    source = spark.createDataFrame([(bytearray(b"picture" * 1000),)], "picture binary")
    for copies in (1, 3, 16):
        got = with_one_row(rows, source, copies=copies)
        assert got.columns == ["id", "picture"]
        assert got.agg(F.count_distinct("id"), F.count("*"), F.min(F.length("picture"))).first() == (1000, 1000, 7000)
    assert with_one_row(rows, source.limit(0)).count() == 0
    assert with_one_row(rows, source.limit(0), "left").count() == 1000
