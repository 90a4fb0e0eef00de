"""Toxicity of texts by a support vector machine with a subsequence string kernel.

Words are compared by the short letter sequences they have in common, also with
letters between them, each weighted down by the length it spans. Insults with inserted
or missing characters thus stay close to the plain ones. The kernel is approximated on
landmark words, and as the decision is then a weighted sum over the landmarks'
subsequences, one table of weights scores every word of a corpus. A text is as toxic
as its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

DECAY = 0.6
# Distances between the letters of a subsequence, most of them with one letter skipped.
GAPS = ((1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1))
CODE_BITS = 5
SUBSEQUENCES = 1 << CODE_BITS * (len(GAPS[0]) + 1)
BLOCK_BYTES = 1 << 20
RUNS = (5, 6, 7, 8)
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _letter_codes() -> np.ndarray:
    """A code of five bits for each byte: letters in either case, digits, accented letters, white space; else 0."""
    codes = np.zeros(256, np.int64)
    codes[ord("a") : ord("z") + 1] = codes[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    codes[ord("0") : ord("9") + 1] = 27
    codes[0x80:0xC0] = 28 + np.arange(64) % 3
    codes[SPACES] = 31
    return codes


CODES = _letter_codes()


def _letters(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letters of a text and the number of each one's word.

    The white space before a word counts as its first letter. Marks inside a word are
    passed over, as if they were not there.
    """
    data = np.frombuffer(b" " + text, np.uint8)
    words, codes = np.cumsum(SPACES[data]) - 1, CODES[data]
    return codes[codes > 0], words[codes > 0]


def _drawn(codes: np.ndarray, words: np.ndarray, steps: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Letters taken at fixed distances as one number, wherever they lie in one word, and its word."""
    count = max(0, len(codes) - sum(steps))
    drawn, at = codes[:count], 0
    for step in steps:
        at += step
        drawn = (drawn << CODE_BITS) + codes[at : at + count]
    same = words[:count] == words[at : at + count]
    return drawn[same], words[:count][same]


def subsequences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subsequences of all words of a text: their codes, weights and the number of their word.

    A word's weights are scaled so that their squares add up to one.
    """
    found = [_drawn(*_letters(text), steps) for steps in GAPS]
    numbers, words = (np.concatenate(part) for part in zip(*found, strict=True))
    skipped = [sum(steps) - len(steps) for steps in GAPS]
    weights = np.repeat(DECAY ** np.array(skipped, float), [len(part) for part, _ in found])
    return numbers, weights / np.sqrt(np.bincount(words, weights**2))[words], words


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subsequence, and the line from a text's worst word to its log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def decisions(self, text: bytes) -> np.ndarray:
        """The machine's value for each word of a text."""
        numbers, weights, words = subsequences(text)
        count = int(SPACES[np.frombuffer(text, np.uint8)].sum()) + 1
        return np.bincount(words, self.weights[numbers] * weights, count) + self.bias

    def worst_word(self, text: bytes | None) -> float:
        """The highest value of the text's words; that of an unknown word if there is none."""
        text, worst, start = text or b"", self.bias, 0
        while start < len(text):
            end = start + BLOCK_BYTES
            while end < len(text) and text[end] not in b" \t\n\v\f\r":
                end += 1
            worst = max(worst, float(self.decisions(text[start:end]).max()))
            start = end
        return worst

    def margin(self, text: Column) -> Column:
        @pandas_udf("double")
        def margins(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(self.worst_word, na_action=None).astype(float)

        return margins(text.cast("binary"))

    def score(self, text: Column) -> Column:
        """Probability, 0 to 1, that a text is toxic."""
        return 1 / (1 + F.exp(-(self.margin(text) * self.slope + self.offset)))


def telling_words(words: pd.DataFrame, least_gain: float = 15.0) -> np.ndarray:
    """Which words of toxic texts carry a run of letters that is far more frequent there.

    ``words`` has ``word``, ``toxic`` and ``clean``: its distinct uses in texts of either kind.
    The gain is the log-likelihood ratio of a run's counts against the overall share.
    """
    codes, numbers = _letters(b" ".join(words["word"]))
    toxic, clean = words["toxic"].to_numpy(float), words["clean"].to_numpy(float)
    share = np.clip(toxic.sum() / max(1.0, toxic.sum() + clean.sum()), 1e-6, 1 - 1e-6)
    telling = np.zeros(len(words), bool)
    for size in RUNS:
        runs, owners = _drawn(codes, numbers, (1,) * (size - 1))
        _, run = np.unique(runs, return_inverse=True)
        bad, good = np.bincount(run, toxic[owners]), np.bincount(run, clean[owners])
        part = bad / np.maximum(bad + good, 1)
        gain = bad * np.log(np.maximum(part, 1e-9) / share) + good * np.log(np.maximum(1 - part, 1e-9) / (1 - share))
        telling[owners[((part > 0.9) & (gain > least_gain))[run]]] = True
    return telling & (toxic > 0.9 * (toxic + clean))


def _solved(features: np.ndarray, sides: np.ndarray, costs: np.ndarray, ridge: float) -> np.ndarray:
    """Least squared hinge loss, both sides weighing the same, by Newton steps on the rows within the margin."""
    costs = costs / np.where(sides > 0, costs[sides > 0].sum(), costs[sides < 0].sum())
    penalty = np.diag(np.r_[np.full(features.shape[1] - 1, ridge), 1e-9])
    active, now = np.zeros(len(sides), bool), np.ones(len(sides), bool)
    square, side = penalty.copy(), np.zeros(features.shape[1])
    for _ in range(30):
        # Only rows that entered or left the margin change the sums.
        moved = now != active
        x, cost = features[moved], np.where(now[moved], costs[moved], -costs[moved])
        square += (x.T * cost) @ x
        side += x.T @ (cost * sides[moved])
        line = np.linalg.solve(square, side)
        active, now = now, sides * (features @ line) < 1
        if (now == active).all():
            break
    return line


def fit_words(
    words: pd.DataFrame, landmarks: int = 300, examples: int = 3000, rounds: int = 3, ridge: float = 1e-4
) -> ToxicityModel:
    """Fit the machine on telling words against ordinary ones of ``words`` (see ``telling_words``).

    Landmarks are drawn half from either kind. After each round but the last, the ordinary
    words that look worst join the examples. A word counts by the root of its uses, as
    common words are few but decide most texts. Without both kinds, every word is neutral.
    """
    telling = telling_words(words)
    uses = np.sqrt(np.where(telling, words["toxic"], words["clean"]).astype(float))
    # The most used words of a kind come first, so that examples always hold them.
    order = np.argsort(-uses, kind="stable")
    bad, good = order[telling[order]], order[~telling[order] & (uses[order] > 0)]
    if not len(bad) or not len(good):
        return ToxicityModel(np.zeros(SUBSEQUENCES, np.float32), -1.0)
    random, spelled = np.random.default_rng(11), words["word"].to_numpy()
    half = landmarks // 4
    chosen = [spelled[i] for group in (bad, good) for i in {*group[:half], *random.permutation(group)[:half]}]
    numbers, weights, owners = subsequences(b" ".join(chosen))
    known, places = np.unique(numbers, return_inverse=True)
    tables = np.zeros((len(known) + 1, len(chosen)))
    np.add.at(tables, (places, owners), weights)
    values, vectors = np.linalg.eigh(tables.T @ tables)
    root = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = tables @ root
    place = np.full(SUBSEQUENCES, len(known))
    place[known] = np.arange(len(known))

    def features(group: np.ndarray) -> np.ndarray:
        found = np.ones((len(group), root.shape[1] + 1))
        numbers, weights, owners = subsequences(b" ".join(spelled[group]))
        for column in range(root.shape[1]):
            found[:, column] = np.bincount(owners, mapped[place[numbers], column] * weights, len(group))
        return found

    used = np.concatenate([bad[:examples], good[: examples // 2], random.permutation(good)[: examples // 2]])
    for number in range(rounds):
        line = _solved(features(used), np.where(telling[used], 1.0, -1.0), uses[used], ridge)
        weights = np.zeros(SUBSEQUENCES, np.float32)
        weights[known] = mapped[:-1] @ line[:-1]
        model = ToxicityModel(weights, float(line[-1]))
        if number < rounds - 1:
            parts = [good[i : i + 20_000] for i in range(0, len(good), 20_000)]
            looks = np.concatenate([model.decisions(b" ".join(spelled[part])) for part in parts])
            used = np.union1d(used, good[np.argsort(-looks * uses[good], kind="stable")[: examples // 2]])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 3_000) -> ToxicityModel:
    """Fit a model on the ``text`` of ``docs`` that ``labels`` marks as ``toxic`` (0 or 1).

    Both have ``doc_id``. About ``sample_docs`` labels of each kind are chosen by a hash of
    their doc_id. These are few enough to go to every task, so no text is shuffled to find
    its label. The number of uses of each distinct word of the sample comes to the driver,
    so the bound also limits the driver's memory.
    """
    rows = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for toxic, count in counts.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, sample_docs / count)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    drawn = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("toxic", "text").persist()
    words = drawn.select("toxic", F.split(F.lower("text"), r"[\x20\t-\r]+").alias("words"))
    # The word before tells uses apart, so that copies of a text count once.
    pairs = F.explode(F.arrays_zip(F.col("words").alias("word"), F.concat(F.array(F.lit("")), "words").alias("before")))
    uses = words.select("toxic", pairs.alias("pair")).groupBy("pair.word", "pair.before")
    uses = uses.agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean")).where("word > ''")
    table = uses.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas()
    table["word"] = table["word"].str.encode("utf-8")
    model = fit_words(table.sort_values("word", ignore_index=True))

    margins = drawn.select("toxic", F.round(model.margin(F.col("text")), 2).alias("margin"))
    seen = margins.groupBy("toxic", "margin").count().toPandas().astype(float)
    drawn.unpersist()
    # Each label counts for all its rows, not only for those drawn.
    seen["count"] *= seen["toxic"].map(counts) / seen.groupby("toxic")["count"].transform("sum")
    return _calibrated(model, seen)


def _calibrated(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Logistic line through the share of toxic texts by margin."""
    weights = (seen["count"] / seen["count"].sum()).to_numpy()
    x = np.column_stack([seen["margin"], np.ones(len(seen))])
    y = seen["toxic"].to_numpy()
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weights * (y - chance)) - 1e-3 * line
        line += np.linalg.solve((x.T * (weights * chance * (1 - chance))) @ x + 1e-3 * np.eye(2), slope)
    return ToxicityModel(model.weights, model.bias, float(line[0]), float(line[1]))
