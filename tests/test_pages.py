"""Spans of time and table functions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from spillway.operators.timeline import running_sums
from spillway.plans.logos import register_byte_ranges
from spillway.plans.pages import hold_overlaps, lock_holds

START = dt.datetime(2026, 10, 5)


def test_running_sums_equal_plain_ones_across_spans(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice("ab"), rng.randint(-30, 60), rng.randint(-2, 5)) for i in range(200)]
    marks = spark.createDataFrame(rows, "id int, k string, at long, n int")
    for r in running_sums(marks, ["k"], ["n"], span=7).collect():
        assert r.n_before == sum(n for _, k, at, n in rows if k == r.k and at < r.at)
        assert r.n_until == sum(n for _, k, at, n in rows if k == r.k and at <= r.at)


def test_holds_and_overlaps_with_ties_and_instant_holds(spark):
    rng = random.Random(2)
    rows = [(i, START + dt.timedelta(minutes=rng.randint(0, 90)), rng.choice(["lock_acquired", "lock_released"]), rng.randint(1, 4),
             rng.randint(1, 2)) for i in range(300)]
    kind = "event_seq long, event_time timestamp_ntz, event_name string, session_id long, page_id long"
    want, open_holds = {}, {}
    for seq, at, name, session, page in sorted(rows, key=lambda r: (r[1], r[0])):
        if name == "lock_acquired":
            open_holds.setdefault((session, page), (seq, at))
        elif (session, page) in open_holds:
            first, begin = open_holds.pop((session, page))
            want[first] = (session, page, begin, at)
    still_held = {seq: (*key, at, None) for key, (seq, at) in open_holds.items()}
    holds = lock_holds(spark.createDataFrame(rows, kind).repartition(4))
    assert {r[0]: tuple(r)[1:] for r in holds.collect()} == want | still_held
    overlaps = {r.acquired_seq: r.overlaps for r in hold_overlaps(holds).collect()}
    assert any(begin == end for *_, begin, end in want.values())
    assert overlaps == {seq: sum(s != session and p == page and b < end and e > begin for s, p, b, e in want.values())
                        for seq, (session, page, begin, end) in want.items()}


def test_table_function_gives_none_one_or_several_rows(spark):
    name = register_byte_ranges(spark)
    values = spark.createDataFrame([(1, None), (2, 0), (3, 5), (4, 8), (5, 17)], "k int, n long")
    got = spark.sql(f"select k, part, first_byte, last_byte from {{v}}, lateral {name}(n, 8)", v=values)
    assert sorted(map(tuple, got.collect())) == [(3, 1, 0, 4), (4, 1, 0, 7), (5, 1, 0, 7), (5, 2, 8, 15), (5, 3, 16, 16)]
    kept = spark.sql(f"select k, part from {{v}} left join lateral {name}(n, 8)", v=values).where(F.col("part").isNull())
    assert sorted(r.k for r in kept.collect()) == [1, 2]
