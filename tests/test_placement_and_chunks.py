"""Placement, chunking, offload and rehydrate on small hand-built rows,
including the edges: widths of 8,060 and 8,061, NULL, empty, 8,000- and
8,001-byte values, multi-byte characters across a chunk boundary and ties."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spillway.operators.chunks import chunk_faults, explode_chunks, reassemble
from spillway.operators.offload import offload, rehydrate
from spillway.operators.placement import CUSTOMERS, WIDE_ROWS, placement_col, with_placement
from spillway.sources.tables import CUSTOMERS_SCHEMA, WIDE_ROWS_SCHEMA


def wide(spark, rows):
    return spark.createDataFrame(rows, WIDE_ROWS_SCHEMA)


def placements(df, layout=WIDE_ROWS, **kw):
    placed = with_placement(df, layout, **kw)
    return {r["id"]: (r["width"], r[placement_col("c1")], r[placement_col("c2")])
            for r in placed.select("id", "width", placement_col("c1"), placement_col("c2")).collect()}


def test_width_limit_edges(spark):
    df = wide(spark, [
        (1, "a" * 52, "b" * 8000),      # 8 + 52 + 8000 = 8060: stays whole
        (2, "a" * 53, "b" * 8000),      # 8061: the wider value leaves
        (3, "a" * 200, "b" * 5460),     # 5668: fits
        (4, "a" * 100, "b" * 8000),     # 8108: c2 leaves
        (5, None, "b" * 8100),          # NULL is never moved
        (6, "x" * 4100, "y" * 4100),    # a tie: c1 leaves first, then the rest fits
    ])
    p = placements(df)
    assert p[1] == (8060, "inline", "inline")
    assert p[2] == (8061, "inline", "overflow")
    assert p[3] == (5668, "inline", "inline")
    assert p[4] == (8108, "inline", "overflow")
    assert p[5] == (8108, "null", "overflow")
    assert p[6] == (8208, "overflow", "inline")


def test_bytes_not_characters(spark):
    # 3,000 two-byte characters are 6,000 bytes.
    df = wide(spark, [(1, "é" * 1100, "é" * 3000)])
    assert placements(df)[1] == (8 + 2200 + 6000, "inline", "overflow")


def customer(spark, **values):
    base = dict(c_custkey=1, c_mktsegment="BUILDING  ", c_nationkey=1, c_name="Customer#000000001",
                c_address="addr", c_phone="11-111-111-1111", c_acctbal=None, c_comment=None, c_companylogo=None)
    base.update(values)
    return spark.createDataFrame([tuple(base[f.name] for f in CUSTOMERS_SCHEMA.fields)], CUSTOMERS_SCHEMA)


def test_force_moves_every_logo(spark):
    for logo in (b"", b"\x00", b"abc"):
        df = customer(spark, c_companylogo=bytearray(logo))
        row = with_placement(df, CUSTOMERS, force=["c_companylogo"]).first()
        assert row[placement_col("c_companylogo")] == "lob"
    row = with_placement(customer(spark), CUSTOMERS, force=["c_companylogo"]).first()
    assert row[placement_col("c_companylogo")] == "null"


def test_logo_moves_only_when_still_too_wide(spark):
    # A long comment leaves first; the small logo then fits.
    df = customer(spark, c_comment="c" * 8000, c_companylogo=bytearray(4582))
    row = with_placement(df, CUSTOMERS).first()
    assert row[placement_col("c_comment")] == "overflow"
    assert row[placement_col("c_companylogo")] == "inline"


def test_chunks_edges(spark):
    values = [(1, None), (2, b""), (3, b"a" * 8000), (4, b"b" * 8001), (5, bytes(range(256)) * 100)]
    df = spark.createDataFrame([(k, bytearray(v) if v is not None else None) for k, v in values], "k long, v binary")
    chunks = explode_chunks(df, "v").collect()
    by_key = {}
    for r in chunks:
        by_key.setdefault(r["k"], []).append(r)
    assert 1 not in by_key
    assert [(r["seq"], r["chunk_bytes"]) for r in by_key[2]] == [(1, 0)]
    assert [(r["seq"], r["chunk_bytes"]) for r in by_key[3]] == [(1, 8000)]
    assert sorted((r["seq"], r["chunk_bytes"]) for r in by_key[4]) == [(1, 8000), (2, 1)]
    assert sorted(r["seq"] for r in by_key[5]) == [1, 2, 3, 4]
    whole = reassemble(explode_chunks(df, "v"), ["k"]).collect()
    assert {r["k"]: bytes(r["value"]) for r in whole} == {k: v for k, v in values if v is not None}


def test_large_picture_gives_sixty_chunks(spark):
    df = spark.createDataFrame([(1, bytearray(475_993))], "k long, v binary")
    rows = explode_chunks(df, "v").orderBy("seq").collect()
    assert len(rows) == 60 and rows[-1]["chunk_bytes"] == 3993


def test_multibyte_character_across_chunk_boundary(spark):
    text = "a" * 7999 + "é" + "z" * 9000          # 'é' spans bytes 8,000 and 8,001
    df = customer(spark, c_comment=text)
    base, side = offload(df, CUSTOMERS)
    assert side.count() == 3
    restored = rehydrate(base, side, CUSTOMERS, CUSTOMERS_SCHEMA).first()
    assert restored["c_comment"] == text


def test_rehydrate_skips_side_table_for_unmoved_columns(spark):
    df = customer(spark, c_comment="c" * 9000)
    base, side = offload(df, CUSTOMERS)
    plan = rehydrate(base, side, CUSTOMERS, CUSTOMERS_SCHEMA, columns=["c_mktsegment", "c_phone"])
    assert plan.columns == ["c_custkey", "c_mktsegment", "c_phone"]
    assert "Join" not in plan._jdf.queryExecution().optimizedPlan().toString()


def long_text(pair):
    letters, n = pair
    return "".join(letters[i % len(letters)] for i in range(n))


def pattern_bytes(pair):
    step, n = pair
    return bytes((i * step) % 251 for i in range(n))


texts = st.one_of(st.none(), st.text(max_size=40),
                  st.tuples(st.sampled_from(["ab", "é€x", "z"]), st.integers(0, 9000)).map(long_text))
blobs = st.one_of(st.none(), st.binary(max_size=16),
                  st.tuples(st.integers(1, 250), st.integers(0, 20_000)).map(pattern_bytes))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(texts, texts, texts, blobs), min_size=1, max_size=6))
def test_offload_then_rehydrate_is_identity(spark, rows):
    data = [(i + 1, "SEG", 1, name, addr, "PHONE", None, comment, bytearray(logo) if logo is not None else None)
            for i, (name, addr, comment, logo) in enumerate(rows)]
    df = spark.createDataFrame(data, CUSTOMERS_SCHEMA)
    base, side = offload(df, CUSTOMERS)
    restored = rehydrate(base, side, CUSTOMERS, CUSTOMERS_SCHEMA)
    assert sorted(restored.collect()) == sorted(df.collect())
    # Bytes are conserved: moved bytes plus the bytes left in the base.
    moved = side.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    kept = with_placement(df, CUSTOMERS).agg(F.sum("width_after")).first()[0]
    total = with_placement(df, CUSTOMERS).agg(F.sum("width")).first()[0]
    assert moved + kept == total


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i, "SEG", 1, "n", "a", "P", None, "c" * (7990 + i), None) for i in range(40)],
                               CUSTOMERS_SCHEMA)
    one = offload(df.coalesce(1), CUSTOMERS)[1].select("c_custkey", "seq", F.sha2("data", 256)).collect()
    many = offload(df.repartition(7), CUSTOMERS)[1].select("c_custkey", "seq", F.sha2("data", 256)).collect()
    assert sorted(one) == sorted(many)


def test_chunk_faults_finds_each_problem(spark):
    payload = bytes(range(256)) * 100  # 25,600 bytes: chunks of 8000, 8000, 8000, 1600
    df = spark.createDataFrame([(1, "c_companylogo", bytearray(payload)), (2, "c_companylogo", bytearray(payload)),
                                (3, "c_companylogo", bytearray(payload)), (4, "c_companylogo", bytearray(payload)),
                                (5, "c_companylogo", bytearray(payload))],
                               "c_custkey long, column_name string, v binary")
    side = explode_chunks(df, "v").select("c_custkey", "column_name", "seq", "total_bytes", "data")
    assert chunk_faults(side, ["c_custkey", "column_name"]).count() == 0
    altered = (side.where(~((F.col("c_custkey") == 1) & (F.col("seq") == 2)))            # a gap
               .unionByName(side.where((F.col("c_custkey") == 2) & (F.col("seq") == 4)))  # a repeat
               .where(~((F.col("c_custkey") == 3) & (F.col("seq") == 1)))
               .unionByName(side.where((F.col("c_custkey") == 3) & (F.col("seq") == 1))
                            .withColumn("data", F.substring("data", 1, 10)))             # a short chunk
               .withColumn("data", F.when((F.col("c_custkey") == 4) & (F.col("seq") == 4),
                                          F.concat("data", F.lit(bytearray(7000)))).otherwise(F.col("data")))
               .withColumn("total_bytes", F.when((F.col("c_custkey") == 5) & (F.col("seq") == 1), F.lit(1))
                           .otherwise(F.col("total_bytes"))))
    found = {r["c_custkey"]: r["problems"] for r in chunk_faults(altered, ["c_custkey", "column_name"]).collect()}
    assert found[1] == ["seq_gap", "size_mismatch"]
    assert found[2] == ["seq_repeat", "size_mismatch"]
    assert found[3] == ["short_chunk", "size_mismatch"]
    assert found[4] == ["chunk_too_big", "size_mismatch"]
    assert found[5] == ["size_mismatch"]


def test_sha_of_library_picture_matches_python(spark):
    df = spark.createDataFrame([(bytearray(b"\x01\x02"),)], "v binary")
    assert df.select(F.sha2("v", 256)).first()[0] == hashlib.sha256(b"\x01\x02").hexdigest()
