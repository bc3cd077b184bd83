"""Repair the turn structure of logged conversations by the cheapest edits that make it grammatical."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

#: The grammar: nothing, or an optional system turn and then pairs of user and assistant turns.
#: Each state maps the first letter of the next turn's role to the state behind it.
START = "start"
GRAMMAR = {START: {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "assistant"}, "assistant": {"u": "user"}}
COMPLETE = {START, "assistant"}
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4

REPORT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


def insertions() -> dict[str, list[tuple[str, str]]]:
    """For each state, the states that inserted user and assistant turns lead to, with the letters inserted."""
    reached = {}
    for state in GRAMMAR:
        paths = {state: ""}
        for _ in GRAMMAR:
            for at, letters in list(paths.items()):
                for letter, to in GRAMMAR[at].items():
                    if letter in ROLES:
                        paths.setdefault(to, letters + letter)
        reached[state] = list(paths.items())
    return reached


INSERTIONS = insertions()


class Parse:
    """The live parses of one conversation: a graph-structured stack with one top for each grammar state.

    A top holds its cost, its rank among the tops by audit text, the edits as
    a chain that parses share, and the hash of the text repaired so far. Parses that
    reach the same state merge into the one with the lowest (cost, audit). Every
    top ends in the edit of the last turn read, so no audit begins with another
    one, and the rank settles all later comparisons.
    """

    def __init__(self) -> None:
        self.tops = {START: (0, 0, None, hashlib.sha256())}

    def read(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        routes: dict[str, tuple] = {}
        kept_cost = TRUNCATED_COST if truncated else 0
        for state, (cost, rank, _, _) in self.tops.items():
            edits = [(DELETE, DELETE_COST, state, "", None)]
            if not must_go:
                for to, letters in INSERTIONS[state]:
                    for letter, after in GRAMMAR[to].items():
                        if role[:1] == letter:
                            edits.append((KEEP, kept_cost + INSERT_COST * len(letters), after, letters, role))
                        if letter in ROLES:
                            edits.append((REROLE, REROLE_COST + kept_cost + INSERT_COST * len(letters), after, letters, ROLES[letter]))
            for edit, price, after, letters, new_role in edits:
                route = (cost + price, rank, INSERT * len(letters) + edit, state, letters, new_role)
                if after not in routes or route[:3] < routes[after][:3]:
                    routes[after] = route
        self.advance(routes, text)

    def advance(self, routes: dict[str, tuple], text: str) -> None:
        ranks = {key: i for i, key in enumerate(sorted(route[1:3] for route in routes.values()))}
        tops = {}
        for after, (cost, rank, letters_of_edit, state, letters, new_role) in routes.items():
            _, _, chain, digest = self.tops[state]
            turns = [(ROLES[letter], "") for letter in letters] + ([(new_role, text)] if new_role is not None else [])
            if turns:
                digest = digest.copy()
                lines = "\n".join(f"{role}:{words}" for role, words in turns)
                digest.update((lines if state == START else "\n" + lines).encode("utf-8", "replace"))
            tops[after] = (cost, ranks[rank, letters_of_edit], (chain, letters_of_edit), digest)
        self.tops = tops

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and text hash of the cheapest grammatical repair."""
        routes = {}
        for state, (cost, rank, _, _) in self.tops.items():
            for to, letters in INSERTIONS[state]:
                route = (cost + INSERT_COST * len(letters), rank, INSERT * len(letters), state, letters, None)
                if to in COMPLETE and (not routes or route[:3] < routes["end"][:3]):
                    routes = {"end": route}
        self.advance(routes, "")
        cost, _, chain, digest = self.tops["end"]
        edits = []
        while chain:
            chain, edit = chain
            edits.append(edit)
        return cost, "".join(reversed(edits)), digest.hexdigest()


def faults(turns: DataFrame) -> DataFrame:
    """Add each turn's first fault: ``blank``, ``duplicate`` (of an earlier turn), ``truncated``, or null."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    return turns.withColumn(
        "fault",
        F.when(~F.col("text").rlike(WORD_CHARACTER), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated"),
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Make every conversation an optional system turn and pairs of user and assistant turns, by the cheapest edits.

    A conversation is parsed as it streams by, in turn order. Turns may be
    kept, given another role (3) or deleted (4), and empty turns may be inserted (3); a
    truncated turn that stays costs 3 more, and blank and duplicate turns must go.
    Parses that reach the same state of the grammar are merged into the cheapest, of
    equal ones the one whose audit text (the initials of its edits) comes first.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. A null role or text counts as one
    space, null turn numbers come first, equal ones are ordered by role and
    text, and a null ``conv_id`` is a conversation of its own. ``conversations`` may list
    further ids in ``conv_id``, for conversations that lost all their turns: their
    counts are 0 and their text is empty.

    Returns for each conversation the turn numbers missing (``gaps``), the turns by first fault, ``illegal``
    pairs of adjacent roles, the ``cost``, the ``audit`` and the SHA-256 of the repaired
    text (``role:text`` lines). That hash and the audit need the turns in one
    sequence, so one task reads a conversation; it keeps no text and a few
    bytes for each turn.
    """

    def filled(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(" ")).alias(column)

    given = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), filled("role"), filled("text"), F.lit(True).alias("present"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("bigint")).distinct()
        none = F.lit(None)
        given = given.union(ids.select("conv_id", none.cast("bigint"), none.cast("string"), none.cast("string"), F.lit(False)))
    placed = faults(given.repartition("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, present, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.row())
                    current = Conversation(conv_id)
                if present:
                    current.read(turn, role, text, fault)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(kinds)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(current.row(), kinds)], names)

    return placed.select("conv_id", "turn", "role", "text", "present", "fault").mapInArrow(report, REPORT)


class Conversation:
    """What is known of a conversation while its turns stream by."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = 0
        self.first = self.last = self.role = None
        self.parse = Parse()

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if fault:
            self.counts[fault] += 1
        self.parse.read(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.counts.values(), self.illegal, *self.parse.finish())
