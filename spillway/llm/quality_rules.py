"""Text quality rules, run as a short-circuit cascade in measured order.

Every rule is a Column over the text that is true when a document fails it.
A cascade evaluates the rules in turn and stops at the first failure, so the
order decides how much work a bad document costs. Cost and selectivity are
measured on a sample, and the rules run in the order of rejections per second.
The verdict does not depend on that order; only ``failed_rule`` does.

All of it runs as built-in Spark expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spillway.llm.common import free_name, let, saved

# What separates words: space, tab, line feed, vertical tab, form feed, return.
BREAKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Windows of this many words are looked for twice in a text.
REPEAT_WINDOW = 8

# Documents that the cost and selectivity of rules are measured on.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named condition that is true for documents to reject."""

    name: str
    fails: Column


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def word_chars(words: Column) -> Column:
    """Code points in all words together."""
    return F.char_length(F.array_join(words, "")).cast("bigint")


def symbol_count(text: Column) -> Column:
    """How many characters of a text are one of ``# * $ % & | < >``."""
    return F.coalesce(F.char_length(F.regexp_replace(text, SYMBOLS, "")), F.lit(0)).cast("bigint")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")


def _next(items: Column, by: int = 1) -> Column:
    return F.slice(items, by + 1, F.size(items))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``window`` words (a power of two) found
    more than once in the text, its first occurrence included."""
    def doubled(hashes: Column, width: int) -> Column:
        # A window's hash is made of the hashes of its two halves.
        return let(hashes, lambda h: F.zip_with(h, _next(h, width), lambda a, b: F.xxhash64(a, b)))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < window:
        hashes, width = doubled(hashes, width), 2 * width
    # The last positions have no whole window after them.
    hashes = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))))

    def covered(h: Column) -> Column:
        in_order = F.sort_array(F.arrays_zip(h.alias("h"), F.sequence(F.lit(1), F.size(h)).alias("at")))
        pairs = let(in_order, lambda s: F.zip_with(
            s, _next(s), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])).otherwise(F.array())))
        starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: F.size(p) > 0))))
        steps = let(starts, lambda s: F.zip_with(
            s, _next(s), lambda a, b: F.least(F.coalesce(b - a, F.lit(window)), F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))
               .otherwise(F.lit(0))).cast("bigint")


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words of every whole text. Columns of those names are replaced."""
    words = free_name(docs, "words")
    return (docs.withColumn(words, words_of(F.col(text)))
            .withColumns({
                "n_words": F.size(words).cast("bigint"),
                "word_chars": word_chars(F.col(words)),
                "n_symbols": symbol_count(F.col(text)),
                "n_dup_lines": repeated_lines(F.col(text)),
                "n_repeat_words": repeated_words(F.col(words))})
            .drop(words))


def length_and_repetition_failed() -> Column:
    """The base check over ``text_stats``: under 20 words, or over 30 % of the
    words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def length_and_repetition_rule(text: str = "text") -> Rule:
    """The base check as a rule over the text alone."""
    def failed(words: Column) -> Column:
        return F.when(F.size(words) < 20, F.lit(True)).otherwise(100 * repeated_words(words) > 30 * F.size(words))

    return Rule("length_or_repetition", let(words_of(F.col(text)), failed))


def default_rules(text: str = "text") -> list[Rule]:
    """Rules for prose in alphabetic scripts, each over the text alone."""
    value = F.coalesce(F.col(text), F.lit(""))
    size = F.char_length(value)
    lines = F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return [
        # Markup debris, tables and keyboard noise: over one symbol per 20 characters.
        Rule("symbols", 20 * symbol_count(value) > size),
        # Shouting: over half of the characters are capital letters.
        Rule("capitals", 2 * F.char_length(F.regexp_replace(value, r"[^\p{Lu}]+", "")) > size),
        # Codes, numbers and rules of punctuation: under half of the characters are letters.
        Rule("letters", 2 * F.char_length(F.regexp_replace(value, r"[^\p{L}\p{M}]+", "")) < size),
        # Menus and logs: over half of the lines equal an earlier one.
        Rule("lines", let(lines, lambda x: 2 * F.size(F.array_distinct(x)) < F.size(x))),
        # Encoded data: a word of over 1,000 characters makes up over half of the text.
        Rule("long_word", F.when(size > 1000, F.coalesce(F.array_max(F.transform(
            words_of(value), lambda w: F.char_length(w))), F.lit(0)) * 2 > F.greatest(size, F.lit(2000)))
            .otherwise(F.lit(False))),
    ]


def measured_order(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS,
                   seed: int = 7) -> list[tuple[Rule, float, float]]:
    """``rules`` by falling rejections per second, each with its seconds over
    the sample and the share of the sample that it rejects.

    The sample holds about ``sample_rows`` rows and is written once; each rule
    then runs over it alone. The time of a run without a rule is subtracted.
    """
    n = docs.count()
    sample = saved(docs.sample(min(1.0, sample_rows / max(n, 1)), seed), "rule-sample")

    def run(fails: Column) -> tuple[float, float]:
        best = float("inf")
        for _ in range(2):  # the first run also compiles the rule
            start = time.perf_counter()
            share = sample.agg(F.avg(F.coalesce(fails, F.lit(False)).cast("double"))).first()[0]
            best = min(best, time.perf_counter() - start)
        return best, share or 0.0

    idle, _ = run(F.lit(False))
    found = [(rule, *run(rule.fails)) for rule in rules]
    found = [(rule, max(cost - idle, 1e-3), share) for rule, cost, share in found]
    return sorted(found, key=lambda x: (-x[2] / x[1], x[1]))


def quality_cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``failed_rule``, the first rule in measured order that
    rejects the document, or null for documents to keep.

    A rule that gives null counts as passed. An empty table stays empty.
    """
    verdict = F.lit(None).cast("string")
    for rule, _, _ in reversed(measured_order(docs, rules, sample_rows)):
        verdict = F.when(rule.fails, F.lit(rule.name)).otherwise(verdict)
    return docs.withColumn("failed_rule", verdict)
