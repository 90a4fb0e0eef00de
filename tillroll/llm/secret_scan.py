"""Passwords, keys and other secrets in texts, found with Spark SQL functions alone.

Patterns find assignments of credentials, access keys and long hexadecimal strings.
Beyond them, two Markov models of characters, one of random strings and one of
ordinary identifiers, are compared over every long token: a token that the first
explains much better is reported as random.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{8,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Weight, in pairs, of a character's overall frequency in what follows another.
BACKOFF = 10


@dataclass(frozen=True)
class RandomStrings:
    """Log-likelihood ratio, random over ordinary, of each pair of successive characters."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean ratio over the pairs of a token made of ``ALPHABET``."""
        table = F.split(F.lit(",".join(f"{ratio:.3f}" for ratio in self.ratios)), ",").cast("array<float>")
        codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
        pairs = F.zip_with(
            F.slice(codes, F.lit(1), F.char_length(token) - 1),
            F.slice(codes, F.lit(2), F.char_length(token) - 1),
            lambda a, b: F.get(table, a * len(ALPHABET) + b),
        )
        total = F.aggregate(pairs, F.lit(0.0), lambda total, ratio: total + ratio)
        return total / (F.char_length(token) - 1)


def fit_random_strings(samples: DataFrame) -> RandomStrings:
    """Models of ``token`` rows with ``random`` true and false; characters off the alphabet are skipped.

    Counts of character pairs come to the driver, at most twice the square of the alphabet's size.
    """
    pairs = samples.select(
        "random",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length("token") - 1, F.lit(1))),
                lambda i: F.substring("token", i, F.lit(2)),
            )
        ).alias("pair"),
    )
    counts = {(row[0], row[1]): row[2] for row in pairs.groupBy("random", "pair").count().collect()}
    chances = []
    for kind in (True, False):
        table = [[counts.get((kind, first + second), 0) for second in ALPHABET] for first in ALPHABET]
        single = [sum(column) + 0.5 for column in zip(*table, strict=True)]
        # Rare first characters lean on how frequent the second is after any.
        chances += [
            [(count + BACKOFF * share / sum(single)) / (sum(row) + BACKOFF) for count, share in zip(row, single, strict=True)]
            for row in table
        ]
    random, ordinary = (sum(chances[start : start + len(ALPHABET)], []) for start in (0, len(ALPHABET)))
    return RandomStrings(tuple(math.log(r / o) for r, o in zip(random, ordinary, strict=True)))


SPAN = "struct<start:int,kind:int,end:int,match:string>"
# Spans that a fold gathers in one array: appending copies it, so long ones are made of parts.
PART = 200


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _folded(items: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` into structs whose field ``spans`` holds what a part of them adds.

    ``add`` takes such a struct and an item; each part begins with the last one's other fields.
    """

    def in_parts(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(all_items) / PART).cast("int"))
        return F.transform(numbers, lambda i: F.slice(all_items, i * PART + 1, PART))

    parts = _with_value(items, in_parts)

    def add_part(folded: Column, part: Column) -> Column:
        begin = F.element_at(folded, -1).withField("spans", F.array().cast(f"array<{SPAN}>"))
        return F.concat(folded, F.array(F.aggregate(part, begin, add)))

    return F.aggregate(parts, F.array(start.withField("spans", F.array().cast(f"array<{SPAN}>"))), add_part)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Where the matches of a pattern lie: structs of start, kind, end and match.

    The text between matches, which ``split`` gives, and the matches alternate.
    """
    between = F.split(text, pattern, -1).alias("between")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    steps = F.filter(F.arrays_zip(between, found), lambda step: step["match"].isNotNull())

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.char_length(step["between"])
        end = begin + F.char_length(step["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.flatten(_folded(steps, F.struct(F.lit(0).alias("at")), add)["spans"])


def _without_overlaps(spans: Column, random: int) -> Column:
    """Sorted spans without those of kind ``random`` that overlap one of another kind.

    Random spans don't overlap each other. Each is held back until the next span shows that it may stay.
    """
    none = F.lit(None).cast(SPAN)

    def add(state: Column, span: Column) -> Column:
        def added(end: Column, held: Column, *more: Column) -> Column:
            spans = F.concat(state["spans"], *more)
            return F.struct(end.alias("end"), held.alias("held"), spans.alias("spans"))

        free = F.array_compact(F.array(state["held"]))
        clear = F.filter(free, lambda held: held["end"] <= span["start"])
        fixed = added(F.greatest(state["end"], span["end"]), none, clear, F.array(span))
        return (
            F.when(span["kind"] != random, fixed)
            .when(span["start"] >= state["end"], added(state["end"], span, free))
            .otherwise(added(state["end"], state["held"]))
        )

    folded = _folded(spans, F.struct(F.lit(0).alias("end"), none.alias("held")), add)
    return _with_value(
        folded,
        lambda parts: F.concat(F.flatten(parts["spans"]), F.array_compact(F.array(F.element_at(parts, -1)["held"]))),
    )


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda span: F.char_length(F.regexp_extract(span["match"], pattern, group)) >= least


def pattern_spans(text: Column) -> Column:
    """All pattern matches of a text that are long enough, by start and then by kind."""
    kinds = []
    for kind, (_, pattern, group, least) in enumerate(PATTERNS):
        spans = _spans(text, pattern, kind)
        kinds.append(F.filter(spans, _long_enough(pattern, group, least)))
    return F.array_sort(F.concat(*kinds))


def labelled_tokens(docs: DataFrame, sample_docs: int = 5000) -> DataFrame:
    """Samples for ``fit_random_strings`` taken from ``sample_docs`` documents chosen by a hash.

    What the patterns find counts as random, other long words as ordinary.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    texts = docs.join(chosen, "doc_id", "left_semi").select(F.col("text"), pattern_spans(F.col("text")).alias("found"))
    secret = texts.select(F.explode("found.match").alias("match")).select(
        F.regexp_extract("match", r"([A-Za-z0-9+/_=-]+)$", 1).alias("token"), F.lit(True).alias("random")
    )
    ordinary = texts.where(F.size("found") == 0).select(
        F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0))).alias("token"),
        F.lit(False).alias("random"),
    )
    return secret.where("length(token) >= 8").unionByName(ordinary)


def find_secrets(docs: DataFrame, model: RandomStrings, least_score: float = 0.5) -> DataFrame:
    """``docs`` with the array column ``secrets``: structs of ``start``, ``kind``, ``end``, ``match``.

    Starts and ends count characters, the end exclusive; the array is sorted by start and
    kind. Kinds are numbered as in ``PATTERNS``, and 3 is a token whose mean ratio under
    ``model`` is at least ``least_score`` and that overlaps no pattern match. Null and
    empty texts have no secrets. A column already named ``secrets`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    likely = F.exists(tokens, lambda token: model.score(token) >= least_score)
    found = docs.withColumn("secrets", F.struct(pattern_spans(text).alias("fixed"), likely.alias("likely")))
    fixed = F.col("secrets.fixed")
    random = F.filter(_spans(text, TOKEN, len(PATTERNS)), lambda t: model.score(t["match"]) >= least_score)
    both = _without_overlaps(F.array_sort(F.concat(fixed, random)), len(PATTERNS))
    return found.withColumn("secrets", F.when(F.col("secrets.likely"), both).otherwise(fixed))
