"""Personal data: the rules against plain patterns, the tagger on unseen texts.

All addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from spillway.llm import jobs, personal_data, tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def card(rng: random.Random, n: int = 16) -> str:
    start = "".join(rng.choice("0123456789") for _ in range(n - 1))
    return next(start + d for d in "0123456789" if luhn(start + d))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if fits:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_rules_equal_the_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "007", "x.y", "\n", "%", "a@b.c", "1.2.3.4", "+49 30"]
    for _ in range(20_000):
        text = "".join(rng.choice([*parts, card(rng, rng.choice([12, 16, 19]))]) for _ in range(rng.randint(0, 12)))
        assert [tuple(s) for s in personal_data.ruled_spans(text)] == plain_spans(text), text


def test_rules_are_linear_in_long_runs():
    for run in ("a" * 10**6, "1" * 10**6 + "@", "1." * 10**6, "+1" + " " * 10**6, "a@" * 10**5, "٣" * 10**5 + "1"):
        personal_data.ruled_spans(run)


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(2)
    model = tagger.new_tagger(2, 3)
    model.weights = {name: w.astype(np.float64) for name, w in model.weights.items()}
    ids = rng.integers(0, tagger.CHARACTERS, (7, 3))
    tags = np.array([[0, 1, 2, 2, 0, 3, 4], [1, 1, 0, 0, 3, 3, 0], [0] * 7]).T
    found = tagger.gradients(model, ids, tags)[1]
    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        losses = []
        for step in (0.01, -0.02):
            weight[at] += step
            losses.append(tagger.gradients(model, ids, tags)[0])
        weight[at] += 0.01
        assert found[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02), name


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Texts of invented words, each with one e-mail address or number."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    out = []
    for i in range(1200):
        value = [f"{word()}.{number(2)}@{word()}.example.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)), card(rng),
                 f"+1 ({number(3)}) 555-{number(4)}", number(7)][i % 5]
        out.append(" ".join([*[word() for _ in range(rng.randint(3, 40))], value, *[word() for _ in range(rng.randint(3, 40))]]))
    return out


def test_tagger_finds_other_notations_in_unseen_texts(spark, texts):
    model = personal_data.train(spark.createDataFrame([(t,) for t in texts[:900]], "text string"))
    rng, hits, rewritten, added = np.random.default_rng(6), 0, 0, 0
    for text in texts[900:]:
        added += any(new for _, new in personal_data.all_spans(model, [text])[0])
        for start, kind, end in personal_data.ruled_spans(text):
            value = personal_data.other_notation(kind, text[start:end], rng)
            found = personal_data.all_spans(model, [text[:start] + value + text[end:]])[0]
            rewritten += 1
            hits += any(s == (start, kind, start + len(value)) for s, _ in found)
    assert rewritten >= 240 and hits >= 0.9 * rewritten
    assert added <= 3


def test_every_document_gets_its_spans(spark, texts, scratch):
    odd = [None, "", "no data", "x@y.example 1.2.3.4", "é" * 30 + " a@b.cd " + "word " * 100_000 + "+1 (555) 555-0100", "@", "1"]
    rows = [(i, t, "own") for i, t in enumerate(odd + texts[:300])]
    spark.createDataFrame(rows, "doc_id long, text string, found string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in jobs.personal_data_found(spark, scratch).collect()}
    assert len(got) == len(rows)
    for key, text, _ in rows:
        want = plain_spans(text or "")
        names = [f"{list(PLAIN)[k]}:{start}:{end}" for start, k, end in want]
        assert got[key].base_sha256 == sha256(",".join(names).encode()).hexdigest()
        assert (got[key].n_email, got[key].n_phone) == (sum(k == 0 for _, k, _ in want), sum(k == 3 for _, k, _ in want))
        assert set(names) <= set(got[key].spans.split(",")) or not names


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "plain words 12"), (2, None)], "doc_id long, text string")
    assert personal_data.train(docs) is None
    assert personal_data.train(docs.limit(0)) is None
    assert [r[0] for r in docs.select(personal_data.personal_data(docs, None)).collect()] == [[], []]
