"""Source divergences against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from spillway.llm import divergence

WORD = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def expected(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    counts: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
    docs: dict[str, Counter] = defaultdict(Counter)
    for lang, source, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = WORD.findall(lower)
        counts[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        own = {s: shares(c) for s, c in sources.items()}
        general = shares(sum(sources.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            pairs = [(-sum(far(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-far(own[s][t], general[t]), t) for t in kept if sources[s][t] and own[s][t] > general[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_divergences_equal_plain_python(spark):
    rng = random.Random(3)
    words = ["the", "The", "é", "Éa", "naïve", "x", "don't", "漢字", "a1b", "über", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = []
    for i in range(400):
        text = rng.choice([" ", "\n", "--", "\x00"]).join(rng.choices(words, k=rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "é", "", None]), text))
    rows += [("xx", "a", "alone"), ("xx", "b", None), ("yy", "a", ""), ("en", "no words", "123 !"), ("en", "s1", "the " * 50_000)]
    rows += rows[:20]
    table = spark.createDataFrame([(*r, 7) for r in rows], "lang string, source string, text string, n long").repartition(6)
    got = divergence.source_divergence(table, least_docs=10, top=3).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(rows, 10, 3)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    rng = random.Random(4)
    for _ in range(2000):
        size = rng.randint(1, 2 * 10**14)
        count = rng.randint(0, size)
        assert int(divergence.share(np.int64(count), np.int64(size))) == 1 + 10**9 * (count + 2) // size
