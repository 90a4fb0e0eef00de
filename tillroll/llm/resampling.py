"""Choice of documents that resemble a target set, by importance resampling.

Two generative models, one of the target texts and one of all texts, give each hashed
run of characters a probability. The ratio of a text's probabilities under the two is
its importance, and a draw without replacement in proportion to it takes the texts
with the largest sums of log ratio and Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll import session

BUCKETS = 1 << 15
BLOCK_BYTES = 1 << 20
BINS = 1000


def run_counts(text: bytes | None) -> np.ndarray:
    """How many runs of three bytes of a text fall in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    data = np.frombuffer(text or b"", np.uint8)
    for start in range(0, max(0, len(data) - 2), BLOCK_BYTES):
        part = data[start : start + BLOCK_BYTES + 2].astype(np.uint32)
        runs = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        counts += np.bincount((runs * np.uint32(2654435761)) >> np.uint32(17), minlength=BUCKETS)
    return counts


def _totals(texts: DataFrame) -> np.ndarray:
    """Counts of all texts; each task sends one row for each bucket at most."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += run_counts(text)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "uses": total[used]})

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket long, uses long")
    rows = counted.groupBy("bucket").agg(F.sum("uses").alias("uses")).toPandas()
    totals = np.zeros(BUCKETS)
    totals[rows["bucket"].to_numpy(int)] = rows["uses"]
    return totals


def _log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def _importance(ratios: np.ndarray, text: Column) -> Column:
    """Mean log ratio of a text's runs, null if it has none."""

    @pandas_udf("double")
    def importance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([run_counts(text) @ ratios / max(1, len(text or b"") - 2) for text in texts], dtype=float)

    return F.when(F.octet_length(text) > 2, importance(text.cast("binary")))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest ``value``, found by counting in ever narrower bins.

    Minus infinity if there are fewer than ``k`` values, infinity if ``k`` is 0.
    """
    low, high, total = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k <= 0 or total < k:
        return np.inf if k <= 0 else -np.inf
    above = 0
    while low < high:
        width = (high - low) / BINS
        if low + width <= low or high - width >= high:
            break
        numbered = F.least(F.floor((F.col("value") - low) / width), F.lit(BINS - 1)).alias("bin")
        within = values.where(F.col("value").between(low, high)).groupBy(numbered)
        bins = within.agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"))
        for row in sorted(bins.collect(), key=lambda row: -row["bin"]):
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return float(low)


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """Draw ``share`` of ``docs`` so that they resemble the ``text`` rows of ``target``.

    Returns ``doc_id``, ``importance`` (the log ratio of a text of average length with the same
    mean, so that long and short texts compare), ``draw`` (with noise) and ``kept`` for every
    row. The noise follows from the doc_id and the text, so that a repeated run draws the
    same rows; rows that tie with the last one drawn are kept too. Texts of fewer than three
    bytes, null ones too, have a null importance and are never drawn. Other columns are ignored.
    """
    totals = _totals(docs)
    ratios = _log_ratio(_totals(target), totals)
    ratios *= totals.sum() / max(1, docs.where(F.octet_length("text") > 2).count())
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    area = session.new_work_area(docs.sparkSession, "importance")
    scored = docs.select("doc_id", _importance(ratios, F.col("text")).alias("importance"), uniform.alias("u"))
    scored.select("doc_id", "importance", (F.col("importance") - F.ln(-F.ln("u"))).alias("draw")).write.parquet(area)
    scored = docs.sparkSession.read.parquet(area)
    least = kth_largest(scored.select(F.col("draw").alias("value")), round(share * scored.count()))
    return scored.withColumn("kept", F.coalesce(F.col("draw") >= least, F.lit(False)))
