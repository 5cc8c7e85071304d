"""Quality statistics, the rule cascade and sharding against plain Python."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from spillway.llm import quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 700}" for i in range(30_000))
TEXTS = [None, "", "  \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40,
         "line one\nline one\n\n\nline two\nline one", "cost $5 & <b>#1</b> 100%|*", "é ü ñ \x1f z", LONG,
         "tail repeats " * 3 + " ".join(f"u{i}" for i in range(30)) + " tail repeats" * 3]


def plain_stats(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_text_stats_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("words", _lit("taken"))
    rows = quality_rules.text_stats(docs).collect()
    assert {r.doc_id: tuple(r)[3:] for r in rows} == {i: plain_stats(t) for i, t in enumerate(TEXTS)}
    assert {r.words for r in rows} == {"taken"}


def _lit(value):
    from pyspark.sql import functions as F

    return F.lit(value)


def test_cascade_verdicts_do_not_depend_on_the_order(spark):
    good = "Plain prose with words of usual length, written in sentences. " * 3
    texts = [good, good.upper(), "a|b|c|d <x> $$$ %%% " * 9, "12 34 56 78 90 " * 9, "menu\n" * 30, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = quality_rules.default_rules()
    one = quality_rules.quality_cascade(docs, rules).collect()
    other = quality_rules.quality_cascade(docs, rules[::-1]).collect()
    assert {r.doc_id for r in one if r.failed_rule is None} == {0, 5, 6}
    assert {r.doc_id for r in other if r.failed_rule is None} == {0, 5, 6}
    assert quality_rules.quality_cascade(docs.limit(0), rules).count() == 0


def test_rules_run_in_order_of_rejections_per_second(spark):
    docs = spark.createDataFrame([(i, "A B" if i % 2 else "words of prose") for i in range(100)], "doc_id long, text string")
    order = quality_rules.measured_order(docs, quality_rules.default_rules())
    rates = [share / cost for _, cost, share in order]
    assert rates == sorted(rates, reverse=True)


@pytest.mark.parametrize("sizes", [[5], [1, 1, 1, 1], [9, 1, 1, 1, 9], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3], [1, 1, 50, 1, 1]])
@pytest.mark.parametrize("shards", [1, 2, 3, 4])
def test_cuts_reach_the_smallest_largest_shard(sizes, shards):
    def largest(cuts):
        edges = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:]))

    best = min(largest(c) for n in range(shards) for c in combinations(range(1, len(sizes)), n))
    cuts = sharding.contiguous_cuts(sizes, shards)
    assert len(cuts) == shards - 1 and cuts == sorted(cuts)
    assert largest(cuts) == best == sharding.smallest_capacity(sizes, shards)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [f"text {i} " * (i % 50) for i in range(4000)] + ["copied"] * 1500 + [None, "", "ü"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard long")
    rows = sharding.assign_shards(docs.repartition(7), 8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    places, sizes, shard_of = {}, Counter(), {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        places.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 2 * 1500 * 7
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0


def test_written_shards_hold_all_documents(spark, scratch):
    docs = spark.createDataFrame([(i, str(i)) for i in range(100)], "doc_id long, text string")
    sharding.write_shards(docs, f"{scratch}/out", 4)
    back = spark.read.parquet(f"{scratch}/out")
    assert back.count() == 100 and back.select("shard").distinct().count() == 4
