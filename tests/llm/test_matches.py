"""Repeated byte strings, benchmark leaks and licences against plain Python."""

from __future__ import annotations

import random

from spillway.llm import byte_repeats, decontamination, license_scan
from spillway.llm.license_texts import GRANTS


def test_strings_of_earlier_documents_go(spark):
    rng = random.Random(8)
    parts = ["".join(rng.choice("abé \n") for _ in range(rng.choice([8, 30, 49, 50, 51, 120]))) for _ in range(25)]
    texts = ["".join(rng.choice([*parts, str(rng.random())]) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "x" * 49), (203, "x" * 500), (None, texts[5])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in byte_repeats.remove_earlier_strings(table).collect()}
    seen: set[bytes] = set()
    for key, text in rows[:-1]:
        data = (text or "").encode()
        strings = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        row = got[key]
        assert bytes(row.text) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
    assert bytes(got[None].text) == texts[5].encode()


# Questions made up for this test.
ITEM = ("Anna has 12 apples and gives 5 of them to Peter before the long walk home. "
        "How many apples does Anna still have when Peter has eaten 2 of his?")


def test_copies_and_new_parameters_are_leaks_but_chance_likeness_is_not(spark):
    rng = random.Random(9)
    other = lambda n: " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(6)) for _ in range(n))
    new = ITEM.replace("Anna", "Maria").replace("Peter", "Omar").replace("12", "31").replace("apples", "apples")
    edited = ITEM.replace("Anna", "Maria", 1).replace("5", "8")
    texts = [f"{other(40)} {ITEM} {other(30)}", f"{other(9)}\n{new}", edited, other(300), ITEM.upper().lower()[:30], None, "",
             f"{ITEM} {other(5)} {ITEM}", f"{other(3)} {' '.join(ITEM.split()[:14])} {other(50)}"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, ITEM), (8, other(60)), (9, "too short"), (10, None), (None, other(20))],
                                  "item_id long, text string")
    rows = decontamination.benchmark_matches(docs, items).collect()
    found = sorted((r.doc_id, r.item_id, r.at_word) for r in rows)
    assert found == [(0, 7, 40), (1, 7, 9), (2, 7, 0), (7, 7, 0), (7, 7, len(ITEM.split()) + 5), (8, 7, 3)]
    changed = {r.doc_id: r.changed_words for r in rows}
    assert changed[0] == 0 and changed[1] == 5 and changed[2] == 2
    assert decontamination.benchmark_matches(docs.limit(0), items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def copies(spark, item: str, texts: list[str]) -> list[int]:
    """Which of the texts hold a copy of the item, each once per copy."""
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r.doc_id for r in decontamination.benchmark_matches(docs, items).collect())


def test_new_names_must_agree_where_few_words_are_unchanged(spark):
    # Made up for this test.
    item = "Tom met Ann and Ann met Tom while Tom saw Ann near Bern in 1990"
    assert copies(spark, item, ["Kim met Lea and Lea met Kim while Kim saw Lea near Rome in 2001",
                                "Kim met Lea and Eva met Kim while Kim saw Lea near Rome in 2001"]) == [0]


def test_copies_match_whatever_their_case(spark):
    # Made up for this test. No eight words of it are without a name.
    item = "Near Bern we met Tom and Ann who saw Kim and Lea go past Ulm with Max and Eva"
    texts = [item.upper(), item.lower(), item.title(), f"{item} 12 times".upper()]
    assert copies(spark, item, texts) == [0, 1, 2, 3]
    assert copies(spark, f"{item} for 12 days".lower(), [f"{item} for 31 days".upper()]) == [0]
    assert copies(spark, "Tom has 12 red and 7 blue pens but Ann has 5 green ones",
                  ["TOM HAS 31 RED AND 8 BLUE PENS BUT ANN HAS 6 GREEN ONES"]) == [0]


def test_inserted_and_dropped_words_do_not_hide_a_copy(spark):
    # Made up for this test: words that each stand once.
    item = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "zu")]
    text = lambda *parts: " ".join(" ".join(p) for p in parts)
    texts = [text(item[:10], ["quite"], item[10:]), text(item[:8], item[10:]), text(item[:10], ["one", "two", "three"], item[10:]),
             text(item[:10], ["far"] * 40, item[10:]), text(item, item), text(item[:9])]
    assert copies(spark, " ".join(item), texts) == [0, 1, 2, 4, 4]
    # Eight words of a text are not more because an item repeats them.
    assert copies(spark, "very " * 15 + "good", ["very " * 8 + "bad"]) == []


def test_windows_are_those_of_each_text_by_itself(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["a1", "12", "km", "Tom", "of", "ox,"]) for _ in range(rng.choice([0, 3, 7, 8, 9, 40]))) for _ in range(60)]
    rows = [*enumerate(texts), (60, None)]
    windows = lambda rows: sorted(tuple(map(str, r)) for r in decontamination.template_windows(
        spark.createDataFrame(rows, "k int, t string").coalesce(1), "k", "t").collect())
    together = windows(rows)
    assert together and together == sorted(w for part in (rows[:20], rows[20:21], rows[21:]) for w in windows(part))
    for key, at, _, plain, n_words in together:
        assert int(at) + 8 <= int(n_words) == len(texts[int(key)].split()) and plain.count(",") == 7


def test_licences_are_found_in_any_wording_and_place(spark):
    rng = random.Random(10)
    other = lambda n: " ".join("".join(rng.choice("bcdfgaeiou") for _ in range(6)) for _ in range(n))
    edited = GRANTS[0][1].replace("charge", "cost")
    texts = [f"{other(100)}\nReleased under the MIT License.\n{other(70)}", f"{other(33)} {GRANTS[1][1]} {other(500)}", edited,
             "licensed under CC BY-NC 4.0", "this work: GNU general public license, VERSION 3", other(2000), None, "", "MIT",
             " ".join(GRANTS[0][1].split()[:25])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    rows = license_scan.license_matches(docs).collect()
    assert {(r.doc_id, r.license) for r in rows} == {
        (0, "MIT"), (1, "Apache-2.0"), (2, "MIT"), (3, "CC-BY-NC-4.0"), (4, "GPL-3.0")}
    assert {r.doc_id: r.at_word for r in rows}[0] == 100 and all(0.8 <= r.contained <= 1 for r in rows)
    assert license_scan.license_matches(docs.limit(0)).count() == 0
