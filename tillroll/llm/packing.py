"""Packing of tokenized documents into training sequences of a fixed length.

Documents are dealt into random groups. In each group, full sequences are cut off
long documents, and the rests go, longest first, into the first sequence with room.
A tournament tree over the free room of all open sequences finds that one in
logarithmic time. The emptiest sequences are then cut up to fill the gaps of the
others, so that a group has one padded sequence at most.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space as long as this is too much for the pattern's look ahead.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")
PIECES = {
    "doc_id": "long",
    "start": "long",
    "ids": "binary",
    "doc_tokens": "long",
    "sequence_id": "long",
    "offset": "long",
}
# Tokens of a group: what one task holds at a time, besides a single longer document.
GROUP_TOKENS = 4_000_000
# Sequence ids of one task start at a multiple of this.
SEQUENCES_PER_TASK = 1 << 36


@functools.lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE vocabulary file of the tokenizers library.

    Gives the same ids in a fraction of the time. In such a file, printable Latin-1
    characters stand for their own bytes, and the characters from code point 256 on for
    the other bytes in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    ranks = {
        bytes(byte[c] for c in token): rank
        for token, rank in settings["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text; a special token's string in it gives that token's id."""
    ids, start, special = [], 0, tuple(encoding.special_tokens_set)
    for space in LONG_SPACE.finditer(text):
        end = space.end()
        # The last character before a word is split off, as it may belong to the word.
        if end < len(text) and not (special and text.startswith(special, end)):
            end -= 1
        ids += encoding.encode(text[start : space.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[space.start() : end])
        start = end
    return ids + encoding.encode(text[start:], allowed_special="all")


class Rooms:
    """Free room of open sequences: a tournament tree whose winners have the most room."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(0, sequences - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """Take ``length`` tokens of room in the first sequence that has it, and return its number."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        found = node - self.leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack_lengths(lengths: list[int], size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) that hold all tokens of the documents.

    All sequences but one have ``size`` tokens.
    """
    packed, rests = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % size
        packed.extend([(doc, start, size)] for start in range(0, whole, size))
        if length > whole:
            rests.append((doc, whole, length - whole))
    rests.sort(key=lambda rest: -rest[2])
    rooms, opened = Rooms(len(rests), size), []
    for rest in rests:
        found = rooms.take(rest[2])
        if found == len(opened):
            opened.append([])
        opened[found].append(rest)

    opened.sort(key=lambda pieces: -sum(piece[2] for piece in pieces))
    first, last = 0, len(opened) - 1
    while first < last:
        room = size - sum(piece[2] for piece in opened[first])
        while room and first < last:
            doc, start, length = opened[last].pop()
            moved = min(room, length)
            opened[first].append((doc, start + length - moved, moved))
            room -= moved
            if moved < length:
                opened[last].append((doc, start, length - moved))
            if not opened[last]:
                last -= 1
        first += 1
    return packed + [pieces for pieces in opened if pieces]


def _packer(vocabulary: str, size: int, end_id: int, group_tokens: int):
    def packed(docs: list[tuple[object, np.ndarray]], sequence: int) -> tuple[pd.DataFrame, int]:
        rows = []
        for pieces in pack_lengths([len(ids) for _, ids in docs], size):
            offset = 0
            for number, start, length in pieces:
                doc_id, ids = docs[number]
                rows.append((doc_id, start, ids[start : start + length].tobytes(), len(ids), sequence, offset))
                offset += length
            sequence += 1
        return pd.DataFrame(rows, columns=list(PIECES)).astype({"doc_id": "Int64"}), sequence

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(vocabulary)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        group, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*token_ids(encoding, text or ""), end_id], "<u4")
                group.append((None if pd.isna(doc_id) else int(doc_id), ids))
                tokens += len(ids)
                if tokens >= group_tokens:
                    rows, sequence = packed(group, sequence)
                    group, tokens = [], 0
                    yield rows
        if group:
            yield packed(group, sequence)[0]

    return pack


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 0, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``size`` tokens.

    A document is its text's ids under the ``vocabulary`` file, which every executor can
    read, followed by ``end_id``; a null text counts as empty. Returns for each piece its
    ``doc_id``, ``start`` in the document, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` in the sequence.
    Every row of ``docs`` is packed, repeated ones and those without a doc_id too; its
    other columns are ignored. An empty table gives no pieces.

    Rows are dealt out by a hash, sorted by it, and grouped in that order, so that a
    task that runs again gives the same sequences.
    """
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(F.lit(7), "doc_id", "text").alias("deal")
    )
    return (
        dealt.repartition("deal")
        .sortWithinPartitions("deal")
        .select("doc_id", "text")
        .mapInPandas(_packer(vocabulary, size, end_id, group_tokens), ", ".join(map(" ".join, PIECES.items())))
    )
