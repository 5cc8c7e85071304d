"""Licence wordings in edited texts, against all shingles compared in plain Python."""

from __future__ import annotations

import random
import re

from spillway.llm import license_scan
from spillway.llm.license_texts import GRANTS, NOTICES


def fives(text: str) -> list[tuple[str, ...]]:
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(*(words[i:] for i in range(5)), strict=False))


def test_bands_retrieve_edited_copies(spark):
    rng = random.Random(5)
    texts = []
    for n in range(600):
        words = rng.choice([*GRANTS, *GRANTS, *GRANTS, *NOTICES])[1].split()
        for _ in range(rng.choice([0, 1, 1, 2, 3, 8])):  # words changed, dropped or put in
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([[], ["anything"]])
        around = [[f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(60))] for _ in range(2)]
        texts.append(" ".join([*around[0], *words, *around[1]]))
    wanted = {}
    for i, text in enumerate(texts):
        ours = fives(text)
        for name, wording in [*NOTICES, *GRANTS]:
            theirs = set(fives(wording))
            share = len(theirs & set(ours)) / len(theirs)
            if share >= license_scan.LEAST_CONTAINED:
                wanted[i, name] = max(share, wanted.get((i, name), 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.license): r.contained for r in license_scan.license_matches(docs).collect()}
    assert len(wanted) > 300 and got.keys() <= wanted.keys()
    assert len(got) >= 0.99 * len(wanted)
    assert all(abs(got[k] - wanted[k]) < 1e-9 for k in got)
