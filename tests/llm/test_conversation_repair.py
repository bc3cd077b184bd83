"""Conversation repair against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from clickreef.llm.conversation_repair import repair_conversations

TURNS = "conv_id bigint, turn bigint, role string, text string, fault string"
EMPTY_HASH = hashlib.sha256(b"").hexdigest()


def cheapest(turns):
    """All edit sequences with up to two insertions at each gap, the cheapest legal one by (cost, audit)."""
    options, seen = [], set()
    for role, text in turns:
        must_go = not text.strip() or (role, text) in seen
        extra = 0 if text.strip()[-1:] in ("", ".", "!", "?") else 3
        seen.add((role, text))
        edits = [("D", 4, [])]
        if not must_go:
            edits += [("K", extra, [(role, text)])] + [("R", 3 + extra, [(to, text)]) for to in ("user", "assistant") if to != role]
        options.append(edits)
    gap = [("I" * n, 3 * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [gap] + [step for edits in options for step in (edits, gap)]
    best = None
    for path in itertools.product(*steps):
        cost, audit, out = sum(p[1] for p in path), "".join(p[0] for p in path), [t for p in path for t in p[2]]
        if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out)):
            best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return best


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(4)
    talks = {i: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Hi.", "Well", "Éa?", " ", "Yes!", "Go."])) for _ in range(rng.randint(1, 3))] for i in range(25)}
    rows = [(i, turn, role, text, "x") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    got = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_conversations(spark.createDataFrame(rows, TURNS).repartition(4)).collect()}
    assert got == {i: cheapest(talk) for i, talk in talks.items()}


def test_counts_nulls_and_lost_conversations(spark):
    rows = [
        (1, 0, "user", "Hi there.", "x"), (1, 3, "assistant", "Well", "x"), (1, 3, "assistant", "Well", "x"), (1, 5, "user", None, "x"),
        (2, None, "user", "A.", "x"), (None, 1, None, "B.", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(1,), (2,), (7,), (None,)], "conv_id bigint")
    got = {r.conv_id: r for r in repair_conversations(turns, ids).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (3, 1, 1, 1, 1, 11, "KKDD")
    assert tuple(got[2])[1:8] == (0, 0, 0, 0, 0, 3, "KI") and got[None].audit == "D"
    assert tuple(got[7])[1:] == (0, 0, 0, 0, 0, 0, "", EMPTY_HASH)
    assert repair_conversations(turns.limit(0)).collect() == []
