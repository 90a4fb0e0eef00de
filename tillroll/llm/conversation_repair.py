"""Cheapest repair of conversations whose turns are out of order, doubled, empty or cut off.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns are kept, given another role, deleted or inserted, each
letter of an audit string standing for one edit. Among the cheapest repairs, the one
whose audit string comes first wins.

Turns are read in order, with the best edits so far for each role that the repaired
conversation may end in. These edit strings share their beginnings as linked nodes, so
a step adds a few nodes however long the conversation is. Each node knows its ancestors
at distances of powers of two, which leads to the first letter in which two equally
cheap strings differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
# The last role of the repaired conversation, by its first letter, before each role that may follow.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
ORDERED_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
# Turns whose edits are open when settled ones are first handed on.
OPEN_TURNS = 2_000
CHUNK_CHARS = 4 << 20
EDITS = (
    "step long, edit string, cost long, turn long, role string, text string, fault string, out_of_order boolean"
)


class EditStrings:
    """Strings that share their prefixes as nodes; equal strings are one node. Node 0 is empty."""

    def __init__(self):
        self.letters, self.hashes, self.depths = [""], [0], [0]
        self.ancestors: list[tuple[int, ...]] = [()]
        self.by_hash: dict[int, list[int]] = {}

    def add(self, node: int, letter: str) -> int:
        """The node of a string with one more letter."""
        rolled = (self.hashes[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1)
        same_hash = self.by_hash.setdefault(rolled, [])
        for found in same_hash:
            if self.ancestors[found][0] == node and self.letters[found] == letter:
                return found
        above = [node]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        self.letters.append(letter)
        self.hashes.append(rolled)
        self.depths.append(self.depths[node] + 1)
        self.ancestors.append(tuple(above))
        same_hash.append(len(self.letters) - 1)
        return same_hash[-1]

    def _at_depth(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def parting(self, one: int, other: int) -> tuple[int, int]:
        """The ancestors just behind the longest common prefix; equal if one string begins the other."""
        depth = min(self.depths[one], self.depths[other])
        one, other = self._at_depth(one, depth), self._at_depth(other, depth)
        level = len(self.ancestors[one])
        while one != other and level:
            level -= 1
            if level < len(self.ancestors[one]) and self.ancestors[one][level] != self.ancestors[other][level]:
                one, other = self.ancestors[one][level], self.ancestors[other][level]
        return one, other

    def comes_first(self, one: int, other: int) -> bool:
        a, b = self.parting(one, other)
        return self.depths[one] < self.depths[other] if a == b else self.letters[a] < self.letters[b]

    def common_prefix(self, one: int, other: int) -> int:
        a, b = self.parting(one, other)
        return a if a == b else self.ancestors[a][0]

    def suffix(self, node: int, prefix: int) -> str:
        """The letters of a string behind one of its prefixes."""
        letters = []
        while node != prefix:
            letters.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


class Repair:
    """The repair of one conversation, turn by turn, in memory that does not hold settled turns."""

    def __init__(self):
        self.strings = EditStrings()
        self.best = {"": (0, 0)}
        self.seen: set[bytes] = set()
        self.open: list[tuple] = []
        self.initial, self.last, self.step = None, "", 0
        self.most_open = OPEN_TURNS
        self._insert()

    def _offer(self, best: dict, last: str, cost: int, node: int, letter: str) -> bool:
        """Keep an edit string for a last role if it is cheaper, or as cheap and first."""
        known = best.get(last)
        if known and known[0] < cost:
            return False
        node = self.strings.add(node, letter)
        if known and known[0] == cost and not self.strings.comes_first(node, known[1]):
            return False
        best[last] = (cost, node)
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for role in ROLES:
                for last in BEFORE[role]:
                    if last in self.best:
                        cost, node = self.best[last]
                        changed |= self._offer(self.best, role, cost + COSTS[INSERT], node, INSERT)

    def add(self, turn: int | None, role: str, text: str) -> None:
        """Read the next turn."""
        content, fault, cost = text.rstrip(BLANKS), None, 0
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not content:
            fault = "blank"
        elif key in self.seen:
            fault = "duplicate"
        elif content[-1] not in ".!?":
            fault, cost = "truncated", TRUNCATED_COST
        self.seen.add(key)
        initial = role[:1]
        out_of_order = self.initial is not None and self.initial + initial not in ORDERED_PAIRS
        self.initial = initial
        self.open.append((turn, role, text, fault, out_of_order))

        best: dict[str, tuple[int, int]] = {}
        for last, (spent, node) in self.best.items():
            self._offer(best, last, spent + COSTS[DELETE], node, DELETE)
        if fault in (None, "truncated"):
            for after, before in BEFORE.items():
                for last in before:
                    if last in self.best:
                        spent, node = self.best[last]
                        if after == initial:
                            self._offer(best, after, spent + cost + COSTS[KEEP], node, KEEP)
                        elif after in ROLES:
                            self._offer(best, after, spent + cost + COSTS[REROLE], node, REROLE)
        self.best = best
        self._insert()
        # What can follow no turn or a system turn can follow an answer for little more.
        with_answer = best["a"][0]
        for last, more in (("", COSTS[DELETE]), ("s", 0)):
            if last in best and best[last][0] > with_answer + more:
                del best[last]

    def _edits(self, letters: str) -> Iterator[tuple]:
        """Rows of settled edits, which use up the turns that they are about."""
        turns = iter(self.open)
        used = 0
        for letter in letters:
            turn = role = fault = None
            text, out_of_order, cost = "", False, COSTS[letter]
            if letter != INSERT:
                turn, role, text, fault, out_of_order = next(turns)
                used += 1
            if letter != DELETE:
                if letter != KEEP:
                    role = ROLES["a" if self.last == "u" else "u"]
                self.last = role[:1]
                cost += TRUNCATED_COST if fault == "truncated" else 0
            yield self.step, letter, cost, turn, role, text, fault, out_of_order
            self.step += 1
        del self.open[:used]

    def settled(self) -> Iterator[tuple]:
        """Edits that every repair still in question begins with, once many turns are open."""
        if len(self.open) < self.most_open:
            return
        nodes = [node for _, node in self.best.values()]
        prefix = nodes[0]
        for node in nodes[1:]:
            prefix = self.strings.common_prefix(prefix, node)
        yield from self._edits(self.strings.suffix(prefix, 0))
        strings, best = EditStrings(), {}
        for last, (cost, node) in self.best.items():
            moved = 0
            for letter in self.strings.suffix(node, prefix):
                moved = strings.add(moved, letter)
            best[last] = (cost, moved)
        self.strings, self.best = strings, best
        self.most_open = max(OPEN_TURNS, 2 * len(self.open))

    def finish(self) -> Iterator[tuple]:
        """The remaining edits of the cheapest repair."""
        ends = [self.best[last] for last in ("", "a") if last in self.best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or (other_cost == cost and self.strings.comes_first(other, node)):
                cost, node = other_cost, other
        yield from self._edits(self.strings.suffix(node, 0))


def _repairer(schema: pa.Schema):
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars, repair, current = [], 0, None, None

        def taken() -> pa.RecordBatch:
            nonlocal rows, chars
            columns = [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
            rows, chars = [], 0
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        def add(edits: Iterator[tuple]) -> None:
            nonlocal chars
            for edit in edits:
                rows.append((current, *edit))
                chars += 100 + len(edit[5])

        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text")]
            for conv_id, turn, role, text in zip(*columns, strict=True):
                if repair is None or conv_id != current:
                    if repair:
                        add(repair.finish())
                    repair, current = Repair(), conv_id
                repair.add(turn, role, text)
                add(repair.settled())
                if chars >= CHUNK_CHARS:
                    yield taken()
        if repair:
            add(repair.finish())
        if rows:
            yield taken()

    return repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that turn each conversation into a well-formed one at the least cost.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    A conversation's turns are read by ``turn``, nulls first, equal ones by role and text. A
    null role or text counts as one space. Turns without a ``conv_id`` are one conversation.

    Returns one row for each edit: ``conv_id``, ``step`` from 0, ``edit`` (K keeps a turn, R
    gives it the role user or assistant, D deletes it, I inserts an empty one), its ``cost``,
    and of the turn: its number ``turn``, the repaired ``role`` and ``text`` (of deleted turns
    as they were), its first ``fault`` (blank, duplicate, truncated or null) and whether it
    was ``out_of_order``: its role can't follow that of the turn before it. Blank turns and
    repetitions of earlier ones are always deleted. The rows without edit D are the repaired
    conversation. An empty table gives no edits.

    A conversation is read by one task, in order. That task holds the turns whose edits
    are still open, and 16 bytes for each earlier turn to know repetitions by.
    """
    kind = turns.schema["conv_id"].dataType
    read = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    arrow_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind.simpleString()]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [tuple(field.split()) for field in EDITS.split(", ")]
    schema = pa.schema([("conv_id", arrow_type), *[(name, types[kind]) for name, kind in fields]])
    return ordered.mapInArrow(_repairer(schema), f"conv_id {kind.simpleString()}, {EDITS}")
