"""Document quality by weak supervision.

Each rule votes that a text is good, that it is bad, or abstains. Expectation
maximisation over the counts of vote patterns estimates how the votes of each
rule fall on good and on bad texts, and with that the probability that a text is
good. No labels are needed, and no single rule decides.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.words import SEPARATOR, window_hashes, word_hashes

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_shouts",
    "n_marks",
)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
MARKS = np.frombuffer(string.punctuation.encode(), np.uint8)
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Votes good for a ratio of two counts up to ``good``, bad from ``bad`` on, and abstains between."""

    name: str
    upper: str
    lower: str
    good: float
    bad: float

    def vote(self, counts: str) -> Column:
        """1 good, -1 bad, 0 abstains, also where the ratio has no value."""
        ratio = F.try_divide(F.col(f"{counts}.{self.upper}"), F.col(f"{counts}.{self.lower}"))
        return F.when(ratio <= self.good, 1).when(ratio >= self.bad, -1).otherwise(0)


RULES = (
    Rule("marks", "n_marks", "n_words", 0.3, 0.45),
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.3),
    Rule("capitals", "n_capitals", "word_chars", 0.1, 0.4),
    Rule("exclamations", "n_shouts", "n_words", 0.05, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.2, 0.4),
    Rule("word_length", "word_chars", "n_words", 9.0, 14.0),
)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of words found more than once."""
    windows = window_hashes(hashes, WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    repeated, covered = np.isin(windows, twice), np.zeros(len(hashes), bool)
    for start in range(WINDOW):
        covered[start : start + len(windows)] |= repeated
    return int(covered.sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    text = text or b""
    hashes = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    of_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    # Bytes that continue a character start none.
    word_chars = len(text) - int(of_byte[SEPARATOR].sum()) - int(of_byte[0x80:0xC0].sum())
    return (
        len(hashes),
        word_chars,
        int(of_byte[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        len(lines),
        int(of_byte[ord("A") : ord("Z") + 1].sum()),
        int(of_byte[ord("!")]),
        int(of_byte[MARKS].sum()),
    )


@pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Word, symbol and repetition counts of whole UTF-8 texts."""
    for texts in batches:
        yield pd.DataFrame([count_text(text) for text in texts], columns=COUNTS)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Log odds that a text is good: of any text, and added by each vote of each rule.

    ``votes`` has a row for each pattern with values -1, 0 and 1, ``counts`` the number
    of texts with that pattern. Starts from the guess that texts with any bad vote are bad: each
    kind of bad text may break one rule alone. The second result has a row for each rule
    and columns for the votes -1, 0 and 1.
    """
    if not len(votes):
        return 0.0, np.tile([-1.0, 0.0, 1.0], (votes.shape[1], 1))
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    cast = np.stack([votes == value for value in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        sums = [np.einsum("p,prv->rv", counts * share, cast) + 0.5 for share in (good, 1 - good)]
        chances = [s / s.sum(axis=1, keepdims=True) for s in sums]
        weights = np.log(chances[0]) - np.log(chances[1])
        prior = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        before, good = good, 1 / (1 + np.exp(-(prior + np.einsum("prv,rv->p", cast, weights))))
        if np.abs(good - before).max() < 1e-9:
            break
    return float(prior), weights


def _failed(counts: str) -> Column:
    words, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (words < 50) | (100 * repeated > 50 * words)


def quality_scores(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """``docs`` with the struct column ``quality``: text counts, ``base_failed``, ``good`` and ``kept``.

    ``good`` is the estimated probability that the text is good. ``base_failed`` marks
    texts with under 50 words or with over half of their words in repeated three-word
    runs. A text is kept if it did not fail and ``good`` is at least ``least``. A null
    text counts as empty, so it fails. A column already named ``quality`` is replaced.
    The texts are read twice: once for the vote counts of all texts that did not
    fail, once to score.
    """
    counted = text_counts(F.col("text").cast("binary"))
    undecided = docs.select(counted.alias("c")).where(~_failed("c"))
    votes = undecided.select(*[rule.vote("c").alias(rule.name) for rule in rules])
    names = [rule.name for rule in rules]
    # At most three to the power of the number of rules rows.
    patterns = votes.groupBy(*names).agg(F.count("*").alias("texts")).toPandas().sort_values(names)
    prior, weights = estimate_accuracies(patterns[names].to_numpy(int), patterns["texts"].to_numpy(float))

    scored = docs.withColumn("quality", counted)
    odds = F.lit(prior)
    for rule, (bad, silent, good) in zip(rules, weights.tolist(), strict=True):
        vote = rule.vote("quality")
        odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(silent)
    counts = [F.col(f"quality.{name}") for name in COUNTS]
    failed = _failed("quality")
    chance = 1 / (1 + F.exp(-odds))
    return scored.withColumn(
        "quality",
        F.struct(*counts, failed.alias("base_failed"), chance.alias("good"), (~failed & (chance >= least)).alias("kept")),
    )
