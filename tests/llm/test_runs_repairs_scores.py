"""Run finding, conversation repair and subword scores against brute force, on texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tillroll.llm import conversation_repair, subword_scores, word_runs

DOCS = "doc_id long, text string, runs string, score string"


def runs_by_comparison(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Every period tried on every word; the smallest one of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(0, 70))]
        if words and draw.random() < 0.5:
            period = draw.randint(1, len(words))
            words = (words[:period] * len(words))[: len(words)]
            words[draw.randrange(len(words))] = 0
        shortest = draw.choice([1, 4, 12])
        found = word_runs.periodic_runs(np.array(words, np.int64), shortest)
        assert [tuple(run) for run in found.tolist()] == runs_by_comparison(words, shortest)


def test_runs_of_texts(spark):
    loop = "one two three " * 5
    texts = [None, "", " \n\t", "a b", loop, f"start {loop} end", "x " * 200_000, "ü Ü " * 6 + "ü"]
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)] + [(4, loop, None, None), (None, loop, None, None)]
    found = word_runs.find_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (loop if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = [(0, 200_000, 1)] if len(words) > 1000 else runs_by_comparison(words, 12)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)
    assert word_runs.find_runs(spark.createDataFrame([], DOCS)).count() == 0


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest repair with the first audit string, whole strings compared for each last role."""
    allowed = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    names = {"u": "user", "a": "assistant"}

    def with_insertions(best):
        for _ in range(3):
            for last, (cost, audit, kept) in list(best.items()):
                for role, name in names.items():
                    if (last, role) in allowed:
                        offer = (cost + 5, f"{audit}I", [*kept, (name, "")])
                        best[role] = min(best.get(role, offer), offer, key=lambda x: x[:2])
        return best

    best, seen = with_insertions({"": (0, "", [])}), set()
    for role, text in turns:
        bad = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        seen.add((role, text))
        more = 0 if text.strip(" \t\n\v\f\r")[-1:] in tuple(".!?") else 5
        offers = []
        for last, (cost, audit, kept) in best.items():
            offers.append((last, (cost + 2, f"{audit}D", kept)))
            if not bad:
                if (last, role[:1]) in allowed:
                    offers.append((role[:1], (cost + more, f"{audit}K", [*kept, (role, text)])))
                offers += [
                    (new, (cost + more + 1, f"{audit}R", [*kept, (name, text)]))
                    for new, name in names.items()
                    if (last, new) in allowed
                ]
        best = {}
        for last, offer in offers:
            best[last] = min(best.get(last, offer), offer, key=lambda x: x[:2])
        best = with_insertions(best)
    return min((best[last] for last in ("", "a") if last in best), key=lambda x: x[:2])


@pytest.mark.parametrize("open_turns", [1, 3, 2_000])
def test_repairs_equal_brute_force(monkeypatch, open_turns):
    monkeypatch.setattr(conversation_repair, "OPEN_TURNS", open_turns)
    draw = random.Random(open_turns)
    for _ in range(400):
        roles = draw.choices(["user", "assistant", "system", " ", ""], [5, 5, 2, 1, 1], k=draw.randint(0, 25))
        turns = [(role, draw.choice(["Yes.", "No!", "cut off", "", " \t", f"Number {i}."])) for i, role in enumerate(roles)]
        repair, edits = conversation_repair.Repair(), []
        for number, turn in enumerate(turns):
            repair.add(number, *turn)
            edits += repair.settled()
        edits += repair.finish()
        repaired = [(role, text) for _, edit, _, _, role, text, _, _ in edits if edit != "D"]
        assert (sum(e[2] for e in edits), "".join(e[1] for e in edits), repaired) == every_repair(turns)


def test_repairs_of_a_table(spark):
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, None, None, None),
        (2, 3, "assistant", "No question."), (3, 0, "system", "Be kind."), (3, 1, "user", "cut"), (3, 2, "assistant", "Ok."),
    ]
    frame = spark.createDataFrame([(*turn, "clash") for turn in turns], "conv_id long, turn int, role string, text string, step string")
    found = conversation_repair.repair_conversations(frame).orderBy("conv_id", "step").collect()
    audits = {key: "".join(row.edit for row in found if row.conv_id == key) for key in (1, 2, 3)}
    # Keeping the turn that is cut off would cost 5, replacing it by the system turn costs 3.
    assert audits == {1: "DKKD", 2: "D", 3: "RDK"}
    assert [row.fault for row in found] == ["blank", None, None, "duplicate", None, None, "truncated", None]
    assert [row.out_of_order for row in found] == [False, True, False, True, False, False, False, False]
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0


def all_cuts(word: bytes, weights: dict[bytes, float]) -> float:
    """Probability of a word, each segmentation listed on its own."""
    if not word:
        return 1.0
    return sum(weights[word[:end]] * all_cuts(word[end:], weights) for end in range(1, len(word) + 1) if word[:end] in weights)


@pytest.fixture(scope="module")
def pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_lattice_sums_over_all_segmentations(pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    weights = subword_scores.piece_weights(model, {})
    assert sum(weights.values()) == pytest.approx(1)
    lattice = subword_scores.Lattice(weights)
    for word in (b" the", b" learning", " größe".encode(), b" \x00\xff", b" zqxj"):
        assert lattice.log10(word) == pytest.approx(math.log10(all_cuts(word, weights)))
    assert lattice.log10(b" " + b"x" * 10_000) < -1_000


def test_text_scores(spark, pieces):
    draw = random.Random(5)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, range(300, 0, -1), k=draw.randint(1, 80))) for _ in range(200)]
    texts += [None, "", "THE the The", texts[0], "one", "zzqj " * 50]
    rows = [(i, text, "clash", None) for i, text in enumerate(texts)] + [(0, texts[0], None, None), (None, "the", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = subword_scores.score_texts(docs, pieces, F.col("doc_id") % 5 != 0).collect()
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id is not None and doc_id % 5:
            counts.update([*(text or "").lower().split(), "\n"])
    total = sum(counts.values())
    assert sorted(row.doc_id for row in found if row.doc_id is not None) == sorted(row[0] for row in rows if row[0] is not None)
    for row in found:
        tokens = [*((texts[row.doc_id] if row.doc_id is not None else "the") or "").lower().split(), "\n"]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens))
    # Texts of known words are likelier than strings that no training text has.
    by_id = {row.doc_id: row.score / row.n_tokens for row in found}
    assert by_id[205] < min(by_id[i] for i in range(200))
    assert subword_scores.score_texts(docs.limit(0), pieces, F.lit(True)).count() == 0
