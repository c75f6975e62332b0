"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by user and assistant turns in
turn.  A depth-first branch-and-bound search with an explicit stack looks for the cheapest list of edits.
A prefix of edits is dropped when its cost plus the least cost of what is left exceeds the best complete list,
or when another prefix reached the same place more cheaply.

Conversations lie sorted in Spark partitions and are read block by block.  Between blocks only the best
edits for each position in the turn order are carried on, so memory does not grow with a conversation's texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Edits by their letter in an audit; letters are tried in alphabetical order, so ties go to the smallest audit.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: Where a repaired conversation stands, and the role that an inserted or re-labelled turn takes there.
START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER = range(4)
ROLE_NEXT = {START: "user", AFTER_SYSTEM: "user", AFTER_ASSISTANT: "user", AFTER_USER: "assistant"}
MOVES = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
         (AFTER_ASSISTANT, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ASSISTANT}
GIVEN = {state: MOVES[state, role[0]] for state, role in ROLE_NEXT.items()}
COMPLETE = (START, AFTER_ASSISTANT)
FAULTS = ("blank", "duplicate", "truncated")
NO_COST = 1 << 60
BLOCK_TURNS = 512
WHITE_SPACE = " \t\n\x0b\x0c\r"


def edits(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """What may happen to a turn: (letter, cost, state after it)."""
    options = [(DELETE, COSTS[DELETE], state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if (state, initial) in MOVES:
            options.append((KEEP, COSTS[KEEP] + extra, MOVES[state, initial]))
        options.append((REROLE, COSTS[REROLE] + extra, GIVEN[state]))
    return options


def least_costs_left(turns: list[tuple[str, str | None]], goals) -> list[list[int]]:
    """For each place in ``turns`` and state, the least cost of reaching one of ``goals`` after the last turn."""
    costs = [0 if state in goals else NO_COST for state in GIVEN]
    left = []
    for turn in [None, *reversed(turns)]:
        if turn is not None:
            costs = [min(cost + costs[after] for _, cost, after in edits(state, *turn)) for state in GIVEN]
        for _ in GIVEN:  # inserts may follow each other
            costs = [min(cost, COSTS[INSERT] + costs[GIVEN[state]]) for state, cost in enumerate(costs)]
        left.append(costs)
    return left[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]], starts: dict[int, tuple[int, str]], goals=COMPLETE):
    """The cheapest edits of ``turns``, each an (initial of the role, fault), that end in one of ``goals``.

    ``starts`` maps possible states before the first turn to the (cost, audit) that led there.  Returns
    (cost, audit, start, length of the start's audit, end); among equal costs the smallest audit wins.
    """
    left = least_costs_left(turns, goals)
    best = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(cost, audit, 0, state, state) for state, (cost, audit) in starts.items()]
    while stack:
        cost, audit, place, state, start = stack.pop()
        bound = cost + left[place][state]
        if bound >= NO_COST or best is not None and (bound, audit) > best[:2]:
            continue
        if reached.get((place, state), (NO_COST, "")) < (cost, audit):
            continue
        reached[place, state] = cost, audit
        if place == len(turns) and state in goals and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, start, len(starts[start][1]), state
        options = [(INSERT, COSTS[INSERT], GIVEN[state], place)]
        if place < len(turns):
            options += [(*option, place + 1) for option in edits(state, *turns[place])]
        for letter, price, after, there in sorted(options, reverse=True):
            stack.append((cost + price, audit + letter, there, after, start))
    return best


def repaired(turns: list[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits of ``audit`` make of ``turns``, from ``state`` on."""
    turns = iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = MOVES[state, role[:1]]
        else:
            role, state = ROLE_NEXT[state], GIVEN[state]
        yield role, text


class Conversation:
    """Counts and cheapest edits of one conversation, fed turn by turn in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = 0
        self.first = self.last = None
        self.distinct = 0
        self.before = None
        self.block: list[tuple[str, str, str | None]] = []
        self.settled: list[str] = []  # what all live edit lists begin with
        self.open = {START: (0, "", hashlib.sha256(), True)}

    def add(self, turn, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.distinct += turn != self.last
            self.last = turn
        if len(self.block) == BLOCK_TURNS:
            self._settle([(state,) for state in GIVEN])
        self.block.append((role, text, fault))

    def _settle(self, goals) -> None:
        """Find the cheapest edits of the block for each of ``goals`` and hash what they leave."""
        turns = [(role[:1], fault) for role, _, fault in self.block]
        starts = {state: (cost, audit) for state, (cost, audit, _, _) in self.open.items()}
        found = {}
        for goal in goals:
            best = cheapest_edits(turns, starts, goal)
            if best is None:
                continue
            cost, audit, start, length, end = best
            _, _, digest, empty = self.open[start]
            digest = digest.copy()
            for role, text in repaired([turn[:2] for turn in self.block], audit[length:], start):
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
                empty = False
            found[end] = cost, audit, digest, empty
        common = os.path.commonprefix([audit for _, audit, _, _ in found.values()])
        self.settled.append(common)
        self.open = {end: (cost, audit[len(common):], digest, empty)
                     for end, (cost, audit, digest, empty) in found.items()}
        self.block = []

    def result(self) -> tuple:
        self._settle([COMPLETE])
        (cost, _, digest, _), = self.open.values()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join(self.settled), digest.hexdigest())


RESULT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")],
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of turns that come sorted by conversation and order."""
    current, done = None, []
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*[batch.column(c).to_pylist() for c in
                                                      ("conv_id", "turn", "role", "text", "fault")]):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.result())
                current = Conversation(conv_id)
            current.add(turn, role, text, fault)
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(RESULT.names, row)) for row in done], RESULT)
            done = []
    if current is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(RESULT.names, current.result()))], RESULT)


def fault_of(text: Column, repeat: Column) -> Column:
    """The first fault of a turn: blank, duplicate (``repeat``), truncated, or NULL."""
    stripped = F.rtrim(text, F.lit(WHITE_SPACE))
    return (F.when(stripped == "", "blank").when(repeat, "duplicate")
            .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are taken by ``turn``, NULL first, then by role and text.  A NULL role or text counts as one space.
    A turn without any text but white space is blank, one whose role and text came earlier in the
    conversation is a duplicate, and one that does not end in ``.``, ``!`` or ``?`` is truncated; the first
    fault counts.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each
    other.  ``audit`` names the edits in order: D deletes a turn (3; needed for blank and duplicate ones), I
    inserts an empty one (2), K keeps one, R re-labels one (2); truncated turns that stay add 1.
    ``repaired_sha256`` is the digest of the repaired turns as ``role:text`` lines.  Rows without a conv_id are
    one conversation; an empty table gives no rows.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # Equal turns meet by their text, so that a long conversation is spread over many tasks here.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    checked = rows.withColumn("fault", fault_of(F.col("text"), F.row_number().over(same) > 1))
    order = ["conv_id", "turn", "role", "text", F.col("fault").eqNullSafe("duplicate")]
    return (checked.repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(repair_sorted, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, audit string, repaired_sha256 string"))
