"""Benchmark passages in documents, against an alignment of every item with every text."""

from __future__ import annotations

import random

import pytest

from tillroll.llm import decontamination

DOCS, ITEMS = "doc_id long, text string, leaks string", "item_id long, text string"


def fewest_edits(item: str, text: str) -> int:
    """Edits between an item and the passage of a text that is closest to it."""
    item, text = item.lower(), text.lower()
    costs = [0] * (len(text) + 1)
    for row, letter in enumerate(item, 1):
        above, costs = costs, [row]
        for column, other in enumerate(text, 1):
            costs.append(min(above[column - 1] + (letter != other), above[column] + 1, costs[-1] + 1))
    return min(costs)


def damaged(draw: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        place = draw.randrange(len(letters))
        letters[place] = draw.choice(["", "x", letters[place] + "y"])
    return "".join(letters)


@pytest.mark.parametrize("block_chars", [4_000_000, 150])
def test_leaks_equal_alignment_of_all_pairs(spark, monkeypatch, block_chars):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    draw = random.Random(3)

    def words(count: int) -> str:
        return " ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 7))) for _ in range(count))

    items = [(number, words(draw.randint(9, 25))) for number in range(8)]
    items = [(number, text) for number, text in items if len(text) >= 40]
    texts = [None, "", words(40)]
    for _, item in items:
        texts += [f"{words(8)} {damaged(draw, item, edits)} {words(8)}" for edits in range(7)]
    docs = spark.createDataFrame([(number, text, "clash") for number, text in enumerate(texts)], DOCS)
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, ITEMS))
    got = {(row.doc_id, leak.item_id): leak.edits for row in found.collect() for leak in row.leaks}
    edits = {(number, item_id): fewest_edits(item, text or "") for number, text in enumerate(texts) for item_id, item in items}
    want = {pair: count for pair, count in edits.items() if count <= int(len(dict(items)[pair[1]]) * 0.05)}
    assert len(want) > len(items) and got == want


def test_short_items_must_stand_alone(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "ten to one"), (3, " 42 "), (4, "  "), (5, None), (3, " 42 ")], ITEMS)
    texts = ["And who wrote it?", "who wrote  it?", "often to one", "one, TEN TO ONE.", "often to one, ten to one", "42", "\n42 ", "it is 42", ""]
    docs = spark.createDataFrame([(number, text, None) for number, text in enumerate(texts)], DOCS)
    got = {row.doc_id: [tuple(leak) for leak in row.leaks] for row in decontamination.find_leaks(docs, items).collect() if row.leaks}
    assert got == {0: [(1, 4, 17, 0)], 3: [(2, 5, 15, 0)], 4: [(2, 14, 24, 0)], 5: [(3, 0, 2, 0)], 6: [(3, 1, 3, 0)]}
