"""SimHash fingerprints and groups against plain Python."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from spillway.llm import components, simhash


def plain_fingerprint(text: str | None, k: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], radius: int) -> list[int]:
    group = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= radius:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    return group


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_leaves_out_any_positions_within_the_radius(radius):
    masks = simhash.covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for at in combinations(range(64), radius):
        bits = sum(1 << i for i in at)
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_exactly_the_values_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):  # a chain of small steps, then a few wider ones
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4])))
    values = sorted(values, key=simhash.signed)
    wanted = plain_groups(values, radius)
    if radius == 0:
        assert wanted == list(range(len(values)))
        return
    prints = spark.createDataFrame([(simhash.signed(v),) for v in values], "print long")
    links = simhash.linked_fingerprints(prints, radius)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert [found.get(simhash.signed(v), simhash.signed(v)) for v in values] == [simhash.signed(values[g]) for g in wanted]


def test_groups_of_documents(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd EF gh ij kl mn".split()) + str(rng.randrange(50)) for _ in range(400)) for _ in range(6)]
    texts = [*base, *base[:3], base[0].replace("1 ", "1  \n", 5), base[1] + " one more", base[2].upper(), None, "", " \t",
             "short", "Short", "two words", "İ ß Éa éA"]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    values = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{v:016x}" for i, v in values.items()}
    ids = sorted(values)
    wanted = plain_groups([values[i] for i in ids], 2)
    assert {r.doc_id: r.component_id for r in found} == {i: ids[g] for i, g in zip(ids, wanted)}
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_long_paths_and_wide_stars(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(1399, 999), (5000, 5000)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{i: 0 for i in range(1, 301)}, **{i: 999 for i in range(1000, 1400)}}
