"""Tokenising and packing: exact ids, whole coverage and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from spillway.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizers_library(spark):
    texts = ["", " ", "It's the dog's, we'll see I'M", "a  b   c\n\n d \t e ", "end  ", "x y  z", "naïve Ñandú 東京 😀🏳️‍🌈",
             "<|endoftext|> 12½ Ⅷ ²", "a  <|endoftext|><|endoftext|>  b <|endoftext",  "\x1c a\x1d\x1eb", "tab\tone\nline\rback", "don't  'stop 's", "İ́ é"]
    rng = random.Random(3)
    texts += ["".join(rng.choice(" \n\tab'sé1.,東 ") for _ in range(60)) for _ in range(500)]
    vocabulary = packing.read_vocabulary(RANKS)
    for text, wanted in zip(texts, tokenizer().encode_batch(texts, add_special_tokens=False), strict=True):
        assert packing.token_ids(text, vocabulary).tolist() == wanted.ids, text


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The true optimum by trying every subset that fits for the largest length."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for n in range(len(rest) + 1):
        for at in combinations(range(len(rest)), n):
            if first + sum(rest[i] for i in at) <= capacity:
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(rest) if i not in at), capacity))
    return best


@pytest.mark.parametrize("seed", range(25))
def test_bound_never_exceeds_the_optimum(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 12, 17])
    lengths = tuple(sorted((rng.randint(1, capacity) for _ in range(7)), reverse=True))
    used = len(packing.best_fit_decreasing(np.array(lengths), capacity)[2])
    assert packing.fewest_sequences(np.array(lengths), capacity) <= fewest(lengths, capacity) <= used


def test_documents_are_packed_whole_and_tightly(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["alpha", "beta", "é", "x1"]) for _ in range(rng.randrange(120))) for _ in range(9000)]
    texts += [None, "", "long text " * 900, "same", "same"]
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packing.pack_documents(docs.repartition(5), RANKS, 256).collect()
    encoded = [e.ids + [0] for e in tokenizer().encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(range(len(texts)))
    for i, ids in enumerate(encoded):
        at = 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            data = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(data))
            assert n == 0 or r.length == 256
            at += r.length
        assert at == len(ids) and (len(ids) > 256 or len(pieces[i]) == 1)
    for held in sequences.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    bound = packing.fewest_sequences(np.array([r.length for r in rows]), 256)
    assert len(sequences) <= bound + 2
    assert packing.pack_documents(docs.limit(0), RANKS, 256).count() == 0
