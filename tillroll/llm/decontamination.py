"""Passages of benchmark items in documents, also with a few characters changed.

An item of n characters found with at most e edits shares n + 1 - q(e + 1) runs of
q characters with the text, all within e places of one diagonal. Shared runs are
therefore counted in overlapping bands of diagonals. Bands with enough of them are
aligned with the item inside the band, which gives the number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

RUN = 10
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 24
LEAK = "array<struct<item_id:long,start:long,end:long,edits:int>>"
# Characters of benchmark items that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000


def _characters(text: str) -> np.ndarray:
    """Code points with ASCII letters lower-cased."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where((codes >= 65) & (codes <= 90), codes + 32, codes)


def _run_hashes(codes: np.ndarray) -> np.ndarray:
    count = len(codes) - RUN + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(count, np.uint64)
    for start in range(RUN):
        mixed = (mixed + codes[start : start + count]) * MULTIPLIER
    return mixed ^ (mixed >> np.uint64(31))


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond either end of a passage."""
    return not any(0 < edge < len(text) and text[edge - 1].isalnum() and text[edge].isalnum() for edge in (start, end))


@dataclass(frozen=True)
class Items:
    """Benchmark items and an index of their character runs.

    Items shorter than a run are kept in ``tiny``, by their text.
    """

    ids: list[int]
    texts: list[np.ndarray]
    tiny: dict[bytes, list[int]]
    exact: np.ndarray
    edits: np.ndarray
    least_runs: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], edit_share: float, exact_below: int) -> Items:
        every_text = [(number, _characters(text.strip())) for number, text in rows]
        tiny: dict[bytes, list[int]] = {}
        for number, text in every_text:
            if 0 < len(text) < RUN:
                tiny.setdefault(text.tobytes(), []).append(number)
        ids, texts = [], []
        for number, text in every_text:
            if len(text) >= RUN:
                ids.append(number)
                texts.append(text)
        exact = np.array([len(text) < exact_below for text in texts], bool)
        edits = np.array([0 if alone else int(len(text) * edit_share) for text, alone in zip(texts, exact)], np.int64)
        least = np.array([len(text) for text in texts], np.int64) + 1 - RUN * (edits + 1)
        hashes = [_run_hashes(text) for text in texts]
        every = np.concatenate([np.empty(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        lengths = np.array([len(h) for h in hashes], np.int64)
        item = np.repeat(np.arange(len(texts)), lengths)[order]
        place = (np.arange(len(every)) - np.repeat(np.cumsum(lengths) - lengths, lengths))[order]
        known, first = np.unique(every[order], return_index=True)
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[known >> np.uint64(64 - FILTER_BITS)] = True
        first = np.append(first, len(every))
        return cls(ids, texts, tiny, exact, edits, np.maximum(least, 1), known, first, item, place, seen)

    def in_text(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of each passage; at each item's places that don't overlap."""
        text = text or ""
        codes = _characters(text)
        if len(self.tiny) and len(stripped := text.strip()) < RUN:
            start = text.find(stripped)
            return [(number, start, start + len(stripped), 0) for number in self.tiny.get(_characters(stripped).tobytes(), [])]
        if not self.texts:
            return []
        hashes = _run_hashes(codes)
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        entry = np.searchsorted(self.hashes, hashes[at])
        entry[entry == len(self.hashes)] = 0
        same = self.hashes[entry] == hashes[at]
        at, entry = at[same], entry[same]
        uses = self.first[entry + 1] - self.first[entry]
        posting = np.repeat(self.first[entry] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        item = self.item[posting]
        diagonal = np.repeat(at, uses) - self.place[posting]
        found: dict[int, list[tuple[int, int, int]]] = {}
        width = 2 * self.edits[item] + 1
        band = diagonal // width
        keys = np.concatenate([np.stack([item, band]), np.stack([item, band - 1])], axis=1)
        bands, counts = np.unique(keys, axis=1, return_counts=True)
        for number, low in bands[:, counts >= self.least_runs[bands[0]]].T.tolist():
            wide = 2 * int(self.edits[number]) + 1
            match = self._aligned(codes, number, low * wide, (low + 2) * wide - 1)
            if match and self.exact[number] and not _whole_words(text, match[0], match[1]):
                continue
            if match and all(match[0] >= end or match[1] <= start for start, end, _ in found.get(number, [])):
                found.setdefault(number, []).append(match)
        return [(self.ids[number], *match) for number, matches in found.items() for match in sorted(matches)]

    def _aligned(self, codes: np.ndarray, number: int, low: int, high: int) -> tuple[int, int, int] | None:
        """Start, end and edits of the best alignment between two diagonals, if the edits are few enough."""
        item, most = self.texts[number], int(self.edits[number])
        for start in range(max(0, low), high + 1):
            if start + len(item) <= len(codes) and codes[start] == item[0] and np.array_equal(codes[start : start + len(item)], item):
                return start, start + len(item), 0
        if not most:
            return None
        places = np.arange(high - low + 2)
        costs, starts = np.zeros(len(places), np.int64), low + places
        costs[starts < 0] = len(item)
        for row, letter in enumerate(item):
            column = low + row + places
            inside = (column >= 0) & (column < len(codes))
            differs = np.ones(len(places), np.int64)
            differs[inside] = codes[column[inside]] != letter
            diagonal = np.where(inside, costs + differs, len(item) * 2)
            skipped = np.append(costs[1:] + 1, len(item) * 2)
            better = skipped < diagonal
            costs = np.where(better, skipped, diagonal)
            starts = np.where(better, np.append(starts[1:], 0), starts)
            # Text characters between two of the item: the cheapest place to the left, plus the distance.
            offset = costs - places
            best = np.minimum.accumulate(offset)
            source = np.maximum.accumulate(np.where(offset == best, places, 0))
            costs, starts = best + places, starts[source]
        end = int(np.argmin(costs))
        if costs[end] > most:
            return None
        return int(starts[end]), min(len(codes), low + len(item) + end), int(costs[end])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    rows, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        if row[1] and row[1].strip():
            rows.append((row[0], row[1]))
            held += len(row[1])
            if held >= BLOCK_CHARS:
                yield rows
                rows, held = [], 0
    if rows:
        yield rows


def _search(spark: SparkSession, items: Items, text: Column) -> Column:
    shared = spark.sparkContext.broadcast(items)

    @pandas_udf(LEAK)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.in_text(text) for text in texts])

    return search(text)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, exact_below: int = 40
) -> DataFrame:
    """``docs`` with the array column ``leaks``: benchmark passages as ``item_id``, ``start``, ``end``, ``edits``.

    An item (``item_id``, ``text``) is found where a passage equals its whole text but for
    ``edit_share`` of its characters; the case of ASCII letters and white space around the item
    are ignored. Starts and ends count characters. Items shorter than ``exact_below``
    characters must occur unchanged and as whole words, those under ten only as a whole text:
    inside other texts they prove nothing. Null and empty texts have no leaks, and an empty
    benchmark finds none. A column already named ``leaks`` is replaced.

    Items are looked for in blocks of bounded size, each in one pass over the texts. Passes
    are stored one by one, so that no more than a block is held in memory.
    """
    docs = docs.withColumn("leaks", F.array().cast(LEAK))
    for number, rows in enumerate(_blocks(benchmark)):
        if number:
            docs = docs.checkpoint()
        found = _search(docs.sparkSession, Items.of(rows, edit_share, exact_below), F.col("text"))
        docs = docs.withColumn("leaks", F.concat("leaks", found))
    return docs
