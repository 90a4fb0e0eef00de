"""Periodic runs of words in texts: menus, refrains and generated loops.

A run is a stretch of words that repeats itself at a distance, its period, at least
twice over. Runs are found with a dictionary of basic factors, which numbers the
stretches of 1, 2, 4, 8 ... words so that equal ones have equal numbers. A run whose
period is at least such a length, and below twice that length, holds a stretch of it
that occurs again one period later. Occurrences that lie close together form
arithmetic progressions; distances from the ends of these to other occurrences are the
proposed periods. The dictionary then also tells how far each proposal extends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
SHORTEST_RUN = 12
# Texts whose results are handed on together hold about this many bytes, besides a single longer one.
CHUNK_BYTES = 8 << 20


def _progression_distances(order: np.ndarray, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of occurrences of one factor from ``length`` to just below twice that apart.

    ``order`` holds the positions sorted by their factor's name, ``names`` these names.
    Returns the earlier position and the distance. One side of each pair is the first or
    last member of its progression, so a long progression gives few pairs.
    """
    width = len(order) + 1
    keys = names * width + order
    apart = (np.diff(names) != 0) | (np.diff(order) > length // 2)
    found = []
    for ends, low, high in (
        (np.append(apart, True), length, 2 * length - 1),
        (np.append(True, apart), 1 - 2 * length, -length),
    ):
        at, base = order[ends], names[ends] * width
        begin = np.searchsorted(keys, base + np.clip(at + low, 0, width - 1))
        count = np.searchsorted(keys, base + np.clip(at + high, -1, width - 1), side="right") - begin
        count = np.maximum(count, 0)
        ranks = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        at, other = np.repeat(at, count), order[ranks]
        found.append((np.minimum(at, other), np.abs(other - at)))
    starts, periods = zip(*found, strict=True)
    return np.concatenate(starts), np.concatenate(periods)


def _extent(factors: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the stretch around ``start`` that repeats at distance ``period``."""
    begin, end = start.copy(), start.copy()
    for level in reversed(range(len(factors))):
        names, length = factors[level], 1 << level
        fits = np.flatnonzero(end + period < len(names))
        end[fits[names[end[fits]] == names[end[fits] + period[fits]]]] += length
        before = begin - length
        fits = np.flatnonzero((before >= 0) & (before + period < len(names)))
        begin[fits[names[before[fits]] == names[before[fits] + period[fits]]]] -= length
    return begin, end + period


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """All runs of a sequence of numbered words: rows of start, length and smallest period.

    A run has at least ``shortest`` words and two periods, and no neighbouring word
    extends it. Rows are sorted by start, then period.
    """
    factors, found, length, pairs = [], [], 1, words.astype(np.int64)
    while len(pairs):
        order = np.argsort(pairs, kind="stable")
        names = np.cumsum(np.append(0, np.diff(pairs[order]) != 0))
        if names[-1] == len(names) - 1:
            break
        factor = np.empty(len(pairs), np.int64)
        factor[order] = names
        factors.append(factor)
        found.append(_progression_distances(order, names, length))
        pairs = factor[:-length] * len(factor) + factor[length:]
        length *= 2
    if not found:
        return np.empty((0, 3), np.int64)
    start, period = (np.concatenate(parts) for parts in zip(*found, strict=True))
    begin, end = _extent(factors, start, period)
    long_enough = end - begin >= np.maximum(shortest, 2 * period)
    runs = np.unique(np.stack([begin, end - begin, period], axis=1)[long_enough], axis=0)
    # Multiples of a run's smallest period propose the same stretch again.
    smallest = np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(count: int, runs: np.ndarray) -> np.ndarray:
    """Whether each of ``count`` words stays when every run is cut to its first period."""
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:count] == 0


def _finder(shortest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def batch(doc_ids: list, counts: list[int], runs: list[np.ndarray], collapsed: list[bytes]) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        start, length, period = np.concatenate(runs).T
        structs = pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(part)) for part in (start, length, period)], ["start", "length", "period"]
        )
        columns = [
            pa.array(doc_ids, pa.int64()),
            pa.array(counts, pa.int64()),
            pa.ListArray.from_arrays(ends, structs),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            rows, size = [], 0
            for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
                words = np.array((text.as_py() or b"").split(), object)
                runs = periodic_runs(pd.factorize(words)[0], shortest)
                collapsed = b" ".join(words[kept_words(len(words), runs)])
                rows.append((doc_id.as_py(), len(words), runs, collapsed))
                size += len(collapsed)
                if size >= CHUNK_BYTES:
                    yield batch(*zip(*rows, strict=True))
                    rows, size = [], 0
            if rows:
                yield batch(*zip(*rows, strict=True))

    return find


def find_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    Words are separated by spaces and the ASCII control characters from tab to carriage
    return, and are equal if all their bytes are. Returns one row for each row of
    ``docs``, repeated ones and those without a ``doc_id`` too: ``doc_id``, ``n_words``,
    ``runs`` (word number of the start, length and smallest period in words, by start
    and period) and ``collapsed`` (the remaining words joined by one space). A null,
    empty or blank text has no words, no runs and an empty ``collapsed``. Other columns
    are ignored. Whole texts are searched, in time that grows little faster than their
    length; a task holds the words of one text at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_finder(shortest), RUNS)
