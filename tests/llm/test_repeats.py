"""Removal of repeated lines and passages against plain Python."""

from __future__ import annotations

import random

import pytest

from spillway.llm import byte_repeats, line_windows, sentence_spans, words


def made_up_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeéilnorst") for _ in range(rng.randint(2, 9))) + rng.choice(["", "", "", "", ",", "."])
            for _ in range(n)]


def plain_line_removal(docs: list[tuple[int, str]]) -> dict[int, str]:
    seen: dict[tuple, tuple[int, int]] = {}
    windows = []
    for key, text in docs:
        lines = [(i, x.strip()) for i, x in enumerate(text.split("\n")) if x.strip()]
        for at in range(len(lines) - 2):
            window = tuple(x for _, x in lines[at:at + 3])
            windows.append((key, at, window, [i for i, _ in lines[at:at + 3]]))
            seen[window] = min(seen.get(window, (key, at)), (key, at))
    gone: dict[int, set[int]] = {}
    for key, at, window, lines in windows:
        if seen[window] != (key, at):
            gone.setdefault(key, set()).update(range(lines[0], lines[-1] + 1))
    return {key: "".join(x for i, x in enumerate(text.splitlines(keepends=True)) if i not in gone.get(key, ()))
            for key, text in docs}


def test_later_copies_of_three_lines_go(spark):
    rng = random.Random(2)
    pool = [f"line {i} é" for i in range(12)]
    docs = [(i, "\n".join(rng.choice([*pool, "", f"own {rng.random()}"]) for _ in range(rng.randint(1, 25)))) for i in range(150)]
    docs += [(900, "a\na\na\na\na"), (901, "only\ntwo"), (902, "same\nthree\nlines\n"), (903, "same\nthree\nlines\n")]
    rows = [*((i, t, 7) for i, t in docs), (1000, None, 7), (1001, "", 7), (None, docs[0][1], 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_spans long").repartition(6)
    found = line_windows.remove_repeated_lines(table)
    assert sorted(found.columns) == ["doc_id", "n_bytes", "n_removed", "n_spans", "text"]
    got = {r.doc_id: r for r in found.collect()}
    wanted = plain_line_removal(docs)
    assert {i: got[i].text for i in wanted} == wanted
    assert (got[1000].text, got[1001].text, got[None].text) == (None, "", docs[0][1])
    assert all(r.n_bytes - r.n_removed == len((r.text or "").encode()) for r in got.values())
    assert got[900].text == "a\n" and got[903].text == ""
    assert line_windows.remove_repeated_lines(table.limit(0)).count() == 0


@pytest.mark.parametrize("remove", [line_windows.remove_repeated_lines, sentence_spans.remove_repeated_passages,
                                    byte_repeats.remove_earlier_strings])
def test_rows_that_share_a_key_keep_what_is_theirs(spark, remove):
    rng = random.Random(11)
    copied, own = (" ".join(made_up_words(rng, 60)).replace(" ", "\n", 5) for _ in range(2))
    rows = [(1, copied), (2, copied), (2, own), (2, None), (2, own)]
    got = remove(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r.doc_id, bytes(r.text or "", "utf-8") if isinstance(r.text, str | None) else bytes(r.text)) for r in got)
    assert [t for _, t in left].count(own.encode()) == 2 and (1, copied.encode()) in left
    assert sum(r.n_removed > 0 for r in got) == 1
    assert remove(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_passages_go_from_later_documents_only(spark):
    rng = random.Random(4)
    passages = [made_up_words(rng, 60) for _ in range(40)]
    docs, holds = [], {}
    for i in range(400):
        words_ = made_up_words(rng, rng.randint(30, 300))
        if i % 3 == 0:
            holds[i] = rng.randrange(40)
            at = rng.randrange(len(words_))
            words_[at:at] = passages[holds[i]]
        docs.append((i, rng.choice([" ", "\n", "  "]).join(words_)))
    extra = [(1000, None), (1001, ""), (1002, docs[1][1]), (1003, "twice over. " * 30), (None, docs[1][1])]
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(
        spark.createDataFrame([*docs, *extra], "doc_id long, text string").repartition(5)).collect()}
    first = {}
    for i, p in holds.items():
        first.setdefault(p, i)
    later = {i for i, p in holds.items() if first[p] != i}
    caught = {i for i in range(400) if got[i].n_removed}
    assert caught == later
    for i in caught:  # nothing but words of the passage is gone
        kept, whole = got[i].text.split(), dict(docs)[i].split()
        assert 60 - 2 * 8 <= len(whole) - len(kept) <= 60
        assert [w for w in whole if w not in passages[holds[i]]] == [w for w in kept if w not in passages[holds[i]]]
    assert got[1002].text == "" and len(got[1003].text) < 200
    assert (got[1000].text, got[1001].text, got[None].text) == (None, "", docs[1][1])


def test_every_long_passage_shares_spans_wherever_it_stands():
    rng = random.Random(12)
    for n in range(300):
        passage = made_up_words(rng, 51) if n % 3 else made_up_words(rng, n % 4 + 1) * 51
        spans = []
        for _ in range(2):
            before = made_up_words(rng, rng.randint(0, 40))
            text = " ".join([*before, *passage[:51], *made_up_words(rng, rng.randint(0, 40))]).encode()
            _, (hashes, start, end) = sentence_spans.sentence_spans([b"", text, b"one"], 16)
            spans.append({h: (len(text[:a].split()) - len(before), len(text[:b].split()) - len(before))
                          for h, a, b in zip(hashes.tolist(), start.tolist(), end.tolist(), strict=True)})
        shared = {i for h in spans[0].keys() & spans[1].keys() for i in range(*spans[1][h])}
        assert len(shared) >= (51 - 2 * 8 if n % 3 else 16)


def test_a_word_hashes_the_same_anywhere():
    rng = random.Random(6)
    texts = [" ".join(made_up_words(rng, 50)).encode() for _ in range(20)] + [b"", b" \t", b"one"]
    found = words.hashed_words(texts)
    by_word = {}
    for text, start, end, value in zip(found.text, found.start, found.end, found.hash, strict=True):
        word = texts[text][start - found.first[text]:end - found.first[text]]
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word) == len({w for t in texts for w in t.split()})
