"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Rules find the usual notations for certain. A character tagger then adds spans that
the rules miss, such as ``(020) 555-0134`` or ``user@host[.]org``. It learns from the
corpus itself: what the rules find is labelled, and part of it is rewritten in other
notations first, or gets another number right behind it, which misleads the rules.

Windows overlap by half. A span that touches the edge of a window is left to the next
one, and where windows disagree, the one that sees more around the span decides.
Every span holds a digit or an @, so windows without either are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spillway.llm.common import limit_text_batches
from spillway.llm.tagger import Tagger, best_tags, character_ids, fit, new_tagger

KINDS = ("email", "ip", "card", "phone")

# Matches start where a run of such characters starts, which keeps the search linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

WIDTH, STEP = 96, 48    # of windows; learned spans are shorter than a step
WINDOWS_AT_ONCE = 1024

# Most excerpts per kind, and of those without personal data, that training reads.
EXCERPTS = 1000
BATCHES, BATCH = 360, 64

SPANS = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def valid(kind: int, value: str) -> bool:
    """Whether the digits of a value, however they are parted, suit its kind."""
    if KINDS[kind] == "email":
        return "@" in value
    if KINDS[kind] == "ip":
        parts = [p.lstrip("0") for p in NOT_DIGITS.split(value) if p]
        return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    digits = NOT_DIGITS.sub("", value)
    if KINDS[kind] == "phone":
        return 9 <= len(digits) <= 15
    # The Luhn check: every second digit from the right counts twice.
    return 12 <= len(digits) <= 19 and sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def ruled_spans(text: str) -> list[Span]:
    """What the rules find, ordered by start and kind."""
    found = [Span(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    for kind, pattern in enumerate((IP, CARD, PHONE), 1):
        found += [Span(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(found)


def other_notation(kind: int, value: str, rng: np.random.Generator) -> str:
    """``value`` as people write it where the rules don't find it."""
    pick = lambda *ways: ways[rng.integers(len(ways))]
    if KINDS[kind] == "email":
        user, _, host = value.partition("@")
        return pick(f"{user} @ {host}", f"{user}[@]{host}", f"{user}@{host.replace('.', '[.]')}", f"{user}(@){host}")
    if KINDS[kind] == "ip":
        return value.replace(".", pick("[.]", "(.)", "-"))
    digits = NOT_DIGITS.sub("", value)
    if KINDS[kind] == "card":
        return pick(".", "/", "_").join(digits[i:i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return pick(f"({local[:-7]}) {local[-7:-4]}-{local[-4:]}", f"{local[:-7]}-{local[-7:-4]}-{local[-4:]}",
                f"{local[:-7]}.{local[-7:-4]}.{local[-4:]}", f"({local[:-7]}) {local[-7:-4]} {local[-4:]}")


def excerpts(docs: DataFrame, text: str) -> DataFrame:
    """Excerpts of texts around what the rules find, and around other digits.
    ``kind`` is that of the span in the middle, or null; a bounded number of each
    is chosen by hash."""
    limit_text_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int | None, str, int, int]] = []
            for value in batch.column(0).filter(pc.match_substring_regex(batch.column(0), "[0-9@]")):
                whole, last = value.as_py(), 0
                spans = ruled_spans(whole)
                for start, kind, end in spans:
                    if end - start < STEP:
                        first = max(start - WIDTH, 0)
                        found.append((kind, whole[first:end + WIDTH], start - first, end - first))
                for m in re.finditer("[0-9@]", whole):
                    if m.start() >= last:
                        last = m.start() + WIDTH
                        if not any(s.start < last and s.end > m.start() - WIDTH for s in spans):
                            found.append((None, whole[max(m.start() - WIDTH, 0):last], 0, 0))
            if found:
                kind, part, start, end = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), pa.array(part, pa.string()),
                                                  pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                                                 names=["kind", "excerpt", "start", "end"])

    found = docs.select(F.col(text).cast("string")).dropna().mapInArrow(cut, "kind int, excerpt string, start int, end int")
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("excerpt", "start"), "excerpt", "start"))
    return found.withColumn("place", place).where(F.col("place") <= EXCERPTS)


def train(docs: DataFrame, text: str = "text", seed: int = 5) -> Tagger | None:
    """A tagger learned from at most EXCERPTS excerpts for each kind of span and as
    many without one. None if the texts hold no personal data to learn from."""
    rows = [tuple(r)[:4] for r in excerpts(docs, text).orderBy("kind", "place").collect()]
    labelled, plain = [r for r in rows if r[0] is not None], [r for r in rows if r[0] is None]
    if not labelled:
        return None
    rng, model = np.random.default_rng(seed), new_tagger(len(KINDS), seed)
    by_kind = [found for kind in range(len(KINDS)) if (found := [r for r in labelled if r[0] == kind])]

    def example() -> tuple[str, np.ndarray]:
        source = plain if plain and rng.random() < 0.3 else by_kind[rng.integers(len(by_kind))]
        kind, part, start, end = source[rng.integers(len(source))]
        spans = ruled_spans(part)
        if kind is not None and rng.random() < 0.6:
            new, after = part[start:end], ""
            if rng.random() < 0.3:
                after = f" {rng.integers(10**4, 10**9)}"
            else:
                new = other_notation(kind, new, rng)
            moved = len(new) + len(after) - (end - start)
            spans = [Span(start, kind, start + len(new)),
                     *[s if s.end <= start else Span(s.start + moved, s.kind, s.end + moved)
                       for s in spans if s.end <= start or s.start >= end]]
            part = part[:start] + new + after + part[end:]
        tags = np.zeros(len(part) + WIDTH, np.int64)
        for s in sorted(spans):
            tags[s.start:s.end] = 2 + 2 * s.kind
            tags[s.start] -= 1
        first = int(rng.integers(max(len(part) - WIDTH, 0) + 1))
        return part[first:first + WIDTH], tags[first:first + WIDTH]

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(BATCHES):
            parts, tags = zip(*[example() for _ in range(BATCH)], strict=True)
            yield character_ids(list(parts), WIDTH), np.stack(tags, 1)

    fit(model, batches(), BATCHES)
    return model


def whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """A span with the rest of the words or numbers at its edges."""
    while 0 < start and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end


def learned_spans(model: Tagger, texts: list[str]) -> list[list[Span]]:
    """The spans that the tagger finds in each text, without overlaps."""
    windows = [(i, first) for i, text in enumerate(texts)
               for first in sorted({max(m.start() // STEP - back, 0) * STEP
                                    for m in re.finditer(r"[0-9@][^0-9@]{0,16}", text) for back in (0, 1)})]
    found: list[list[tuple[int, Span]]] = [[] for _ in texts]
    for at in range(0, len(windows), WINDOWS_AT_ONCE):
        some = windows[at:at + WINDOWS_AT_ONCE]
        tags = best_tags(model, character_ids([texts[i][first:first + WIDTH] for i, first in some], WIDTH)).T
        for row in np.flatnonzero(tags.any(1)).tolist():
            i, first = some[row]
            size = min(WIDTH, len(texts[i]) - first)
            inside = np.append(tags[row, :size], 0)
            for s in np.flatnonzero(tags[row, :size] % 2).tolist():
                e = s + 1
                while inside[e] == inside[s] + 1:
                    e += 1
                around = min(s if first else WIDTH, size - e if first + size < len(texts[i]) else WIDTH)
                if around and e - s < STEP:
                    start_at, end_at = whole_words(texts[i], first + s, first + e)
                    found[i].append((-around, Span(start_at, int(inside[s]) // 2, end_at)))
    chosen = []
    for spans in found:
        kept: list[Span] = []
        for _, span in sorted(spans):
            if all(span.end <= k.start or span.start >= k.end for k in kept):
                kept.append(span)
        chosen.append(sorted(kept))
    return chosen


def all_spans(model: Tagger | None, texts: list[str]) -> list[list[tuple[Span, bool]]]:
    """For each text the spans of the rules, and those that the tagger adds."""
    out = []
    for text, more in zip(texts, learned_spans(model, texts) if model else [[] for _ in texts], strict=True):
        ruled = ruled_spans(text)
        starts, reach = [s.start for s in ruled], np.maximum.accumulate([0, *(s.end for s in ruled)])
        new = [s for s in more if reach[np.searchsorted(starts, s.end)] <= s.start and valid(s.kind, text[s.start:s.end])]
        out.append(sorted([*((s, False) for s in ruled), *((s, True) for s in new)]))
    return out


def personal_data(docs: DataFrame, model: Tagger | None, text: str = "text") -> Column:
    """The spans of personal data in each whole text, by start and kind: kind, start
    and end (characters, end exclusive), and whether the tagger added it.

    Spans of different kinds may overlap. A null text, one without a digit or @,
    and one without findings have none.
    """
    limit_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        asked = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
        found = iter(all_spans(shared.value, texts.filter(asked).to_pylist()))
        rows = [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "learned": new} for s, new in next(found)] if ask else []
                for ask in asked.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                  ("learned", pa.bool_())])))

    return find(F.col(text))
