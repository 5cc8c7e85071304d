"""The columns that jobs derive from the operators' results, in plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from spillway.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, data_root) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in jobs.documents(spark, f"{data_root}/sf0.001").collect()}


def test_quality_statistics(spark, data_root, texts):
    for r in jobs.quality_verdicts(spark, f"{data_root}/sf0.001").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_digests_of_what_is_left(spark, data_root, texts):
    seen: dict[bytes, int] = {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        for at in range(len(data) - 49):
            seen.setdefault(data[at:at + 50], key)
    for r in jobs.repeated_strings(spark, f"{data_root}/sf0.001").collect():
        data = (texts[r.doc_id] or "").encode()
        gone = {at + k for at in range(len(data) - 49) if seen[data[at:at + 50]] < r.doc_id for k in range(50)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        assert (r.n_bytes, r.n_removed, r.kept_sha256) == (len(data), len(gone), hashlib.sha256(kept).hexdigest())


def test_held_out_documents_and_sizes(spark, data_root, texts):
    for r in jobs.languages(spark, f"{data_root}/sf0.001").collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1
    slots: dict[int, list[int]] = {}
    for r in jobs.balanced_shards(spark, f"{data_root}/sf0.001").collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "bytes")
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
