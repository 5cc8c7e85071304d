"""The words of many texts at once, found and hashed with numpy."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np

BLANK = np.isin(np.arange(256), [32, *range(9, 14)])

# Odd, so that it has an inverse among 64-bit numbers.
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

# A random 64-bit number for each byte; blanks count nothing.
BYTE_VALUES = np.where(BLANK, 0, np.random.default_rng(1).integers(1, 2**64, 256, np.uint64)).astype(np.uint64)


@dataclass(frozen=True)
class Words:
    """Texts joined by line breaks, and where their words are."""

    data: np.ndarray   # the bytes
    first: np.ndarray  # where each text starts, and where a next one would
    text: np.ndarray   # the number of each word's text
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to n-1 modulo 2^64, and their inverses."""
    def rising(x: int) -> np.ndarray:
        steps = np.full(n, x, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return rising(BASE), rising(pow(BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of BASE and their inverses."""
    return _powers(1 << max(16, (n - 1).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit made dependent on all others."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: list[bytes]) -> Words:
    """The words of ``texts``, as parted by ASCII blanks."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    edges = np.flatnonzero(np.diff(BLANK[data])) + 1
    start, end = edges[::2], edges[1::2]
    power, inverse = powers(len(data))
    sums = np.add.reduceat(BYTE_VALUES[data] * power[:len(data)], start) if len(start) else np.zeros(0, np.uint64)
    return Words(data, first, np.searchsorted(first, start, "right") - 1, start, end, mixed(sums * inverse[start]))


def run_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``hashes[start:end]``."""
    power, inverse = powers(len(hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * power[:len(hashes)])])
    return mixed((sums[end] - sums[start]) * inverse[start])
