"""Conversation repair against an exhaustive search over edit lists."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from larder.llm import conversation_repair as repair

ROLES = {"u": "user", "a": "assistant"}


def cheapest_by_trying(turns):
    """Edits in order of (cost, audit) until one gives a well-formed conversation; turns are (role, text, fault)."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, place, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in out)
        if not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in out)
        for role in ROLES.values():
            heapq.heappush(heap, (cost + 2, audit + "I", place, (*out, (role, ""))))
        if place < len(turns):
            role, text, fault = turns[place]
            heapq.heappush(heap, (cost + 3, audit + "D", place + 1, out))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", place + 1, (*out, (role, text))))
                for new in ROLES.values():
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", place + 1, (*out, (new, text))))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else
                     "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def expected(turns):
    """The result row of one conversation of (turn, role, text)."""
    turns = sorted(((t, *(" " if v is None else v for v in rest)) for t, *rest in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    found = faults(turns)
    cost, audit, text = cheapest_by_trying([(r, x, f) for (_, r, x), f in zip(turns, found)])
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[found.count(f) for f in repair.FAULTS], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def invented(chance):
    """A short conversation with made-up turns, some damaged."""
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?  \n", "and so", "", " \t", None, "Ünd é", "."]
    return [(chance.choice([None, i, i, i, i + 3]), chance.choice(roles), chance.choice(texts))
            for i in range(chance.randint(1, 6))]


def test_repair_equals_exhaustive_search(spark):
    chance = random.Random(7)
    conversations = {i: invented(chance) for i in range(150)} | {None: [(0, "user", "Hi."), (1, "assistant", "Yes.")]}
    rows = [(conv, *turn, "extra", 1) for conv, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, copy int")
    got = {row[0]: tuple(row)[1:] for row in repair.repair_conversations(table.repartition(3)).collect()}
    assert got == {conv: expected(turns) for conv, turns in conversations.items()}


def test_blocks_change_nothing(monkeypatch):
    """A long conversation read in small blocks gets the repair that one block gives."""
    chance = random.Random(3)
    for _ in range(60):
        turns = [(i, chance.choice(["user", "assistant", "system"]), chance.choice(["Yes.", "no", "", f"{i}!", f"{i}."]))
                 for i in range(40)]
        results = []
        for size in (100, 7, 1):
            monkeypatch.setattr(repair, "BLOCK_TURNS", size)
            conversation = repair.Conversation(1)
            for turn, fault in zip(turns, faults(turns)):
                conversation.add(*turn, fault)
            results.append(conversation.result())
        assert results[0] == results[1] == results[2]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(empty).collect() == []
