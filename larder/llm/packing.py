"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most one sequence length.  Only the histogram of
piece lengths (one entry per possible length) reaches Spark's driver, where the
configuration linear program is solved: how often to use each pattern of
lengths that fits a sequence, so that every piece has a place.  Multiplicative
weights price the lengths, a knapsack dynamic program finds the best patterns
for those prices, and the fractional solution is rounded.  What rounding leaves
over is packed best-fit.  The plan's size depends on the sequence length, not on
the number of pieces.  Pieces then find their places in parallel by their rank among pieces of
equal length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.shared import Staging, read_table, texts
from larder.llm.tokens import encoder, tokenizer_dir

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"

Pattern = tuple[int, ...]


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; a shorter piece, if any, comes first."""
    first = n_ids % capacity or capacity
    starts = [0, *range(first, n_ids, capacity)]
    return [(s, e - s) for s, e in zip(starts, [*starts[1:], n_ids])]


def tokenise_pieces(vocabulary: str, end_id: int, capacity: int):
    """Arrow mapper from texts to pieces, each with its rank among its task's pieces of equal length."""
    def run(batches):
        task = TaskContext.get().partitionId()
        seen: Counter = Counter()
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder(vocabulary).encode(batch.column("text").to_pylist())):
                ids += end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "task_rank"])
    return run


# The configuration linear program ---------------------------------------------

def best_values(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best total price that fits each capacity, and the length chosen there.

    ``prices[i]`` is the price of length i; length 0 means leaving one token free.
    """
    value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        candidates = prices[1:room + 1] + value[room - 1::-1]
        length = int(candidates.argmax()) + 1
        if candidates[length - 1] > value[room - 1]:
            value[room], choice[room] = candidates[length - 1], length
        else:
            value[room] = value[room - 1]
    return value, choice


def pattern_at(choice: np.ndarray, room: int) -> Pattern:
    """The lengths that the dynamic program packs into ``room``."""
    found = []
    while room > 0:
        if choice[room]:
            found.append(int(choice[room]))
            room -= found[-1]
        else:
            room -= 1
    return tuple(found)


def solve_configuration_program(counts: dict[int, int], capacity: int, step: float = 0.2, rate: float = 0.1,
                                slack: float = 0.03, large: float = 1.0) -> dict[Pattern, float]:
    """Fractional uses of patterns that cover every length count, by multiplicative weights.

    A length's price starts a little above proportional (by ``large`` for a full sequence), since
    long pieces are harder to combine.  It falls exponentially, at ``rate``, with the share of the
    length's pieces already covered.  In each pass one dynamic program prices all patterns.
    Every pattern within ``slack`` of the best gets a step, as long as it shares no length with one
    stepped before.
    """
    lengths = np.array(sorted(counts))
    need = np.zeros(capacity + 1)
    need[lengths] = [counts[i] for i in lengths]
    covered = np.zeros(capacity + 1)
    worth = lengths * (1 + large * lengths / capacity)
    uses: Counter = Counter()
    while (open_lengths := covered[lengths] < need[lengths]).any():
        share = covered[lengths] / need[lengths]
        prices = np.full(capacity + 1, -np.inf)
        prices[lengths] = np.where(open_lengths, worth * np.exp(-rate * (share - share.min())), -np.inf)
        value, choice = best_values(prices, capacity)
        with_length = prices[lengths] + value[capacity - lengths]
        stepped: set[int] = set()
        for i in np.argsort(-with_length, kind="stable"):
            length = int(lengths[i])
            if with_length[i] < (1 - slack) * value[capacity]:
                break
            pattern = (length, *pattern_at(choice, capacity - length))
            if stepped.intersection(pattern):
                continue
            stepped.update(pattern)
            times = Counter(pattern)
            amount = min(min(step * need[k], need[k] - covered[k]) / n for k, n in times.items())
            uses[tuple(sorted(pattern, reverse=True))] += amount
            for k, n in times.items():
                covered[k] += amount * n
                if need[k] - covered[k] < 1e-6 * need[k]:
                    covered[k] = need[k]
    return dict(uses)


def best_fit(counts: Counter, capacity: int) -> Counter:
    """Best-fit decreasing over a histogram: equal pieces and equal sequences move together."""
    open_sequences: dict[int, Counter] = {}
    rooms: list[int] = []

    def add(room: int, pattern: Pattern, n: int) -> None:
        if room not in open_sequences:
            open_sequences[room] = Counter()
            insort(rooms, room)
        open_sequences[room][pattern] += n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, available = open_sequences[room].popitem()
                if not open_sequences[room]:
                    del open_sequences[room], rooms[at]
            else:
                room, pattern, available = capacity, (), left
            each = min(room // length, left)
            filled = min(available, left // each)
            add(room - each * length, pattern + (length,) * each, filled)
            left -= each * filled
            if pattern and available > filled:
                add(room, pattern, available - filled)
    total: Counter = Counter()
    for patterns in open_sequences.values():
        total.update(patterns)
    return total


def round_program(uses: dict[Pattern, float], counts: dict[int, int], capacity: int, free: int) -> Counter:
    """Whole uses of the patterns that leave at most ``free`` ids unused; best-fit packs the rest."""
    left, plan, carried = Counter(counts), Counter(), 0.0
    for pattern in sorted(uses, key=lambda p: (-sum(p), p)):
        if capacity - sum(pattern) > free:
            break
        times = Counter(pattern)
        carried += uses[pattern]
        n = min(int(carried), *(left[k] // m for k, m in times.items()))
        carried -= int(carried)
        if n:
            plan[pattern] += n
            left.subtract({k: n * m for k, m in times.items()})
    plan.update(best_fit(+left, capacity))
    return plan


def plan_sequences(counts: dict[int, int], capacity: int) -> Counter:
    """How many sequences to fill with each pattern, so that every piece is placed exactly once.

    The last patterns that the program adds are its loosest.  Rounding is tried
    with several bounds on a pattern's free room, and the shortest plan wins.
    """
    if not counts:
        return Counter()
    uses = solve_configuration_program(counts, capacity)
    bounds = [0, *(2 ** k for k in range(capacity.bit_length() + 1))]
    return min((round_program(uses, counts, capacity, free) for free in bounds), key=Counter.total)


# Giving pieces their places ---------------------------------------------------

@dataclass
class Places:
    """Runs of places for pieces of equal length, ordered by length and rank."""
    length: np.ndarray
    first_rank: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: Counter) -> Places:
        ranks: Counter = Counter()
        runs, sequence = [], 0
        for pattern, n in plan.items():
            offset = 0
            for length, times in Counter(pattern).items():
                runs.append((length, ranks[length], times, sequence, offset))
                ranks[length] += n * times
                offset += length * times
            sequence += n
        return cls(*np.array(sorted(runs), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``rank``-th piece of each ``length``."""
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        for one in np.unique(length):
            rows = np.flatnonzero(length == one)
            low, high = np.searchsorted(self.length, [one, one + 1])
            run = low + np.searchsorted(self.first_rank[low:high], rank[rows], side="right") - 1
            within = rank[rows] - self.first_rank[run]
            sequence[rows] = self.first_sequence[run] + within // self.per_sequence[run]
            offset[rows] = self.offset[run] + within % self.per_sequence[run] * one
        return sequence, offset


def place_pieces(places: Places):
    """Arrow mapper from ranked pieces to their sequence and offset."""
    def run(batches):
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(sequence), pa.array(offset)],
                                             names=[*names, "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Place every document's ids, ended by ``end_id``, in sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  A NULL or empty text is a document of one id.  Rows
    repeating a doc_id, or without one, are packed like any other row.
    """
    staging = Staging(docs.sparkSession, "packing")
    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    pieces = staging.write("pieces", rows.mapInArrow(tokenise_pieces(vocabulary, end_id, capacity), PIECE_SCHEMA))
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per possible length: the histogram's size is bounded by the capacity.
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places.of(plan_sequences(histogram, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["task", "length"]).withColumn("rank", F.col("earlier") + F.col("task_rank"))
    return ranked.mapInArrow(place_pieces(places), PLACED_SCHEMA)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids of the 50k byte-level vocabulary."""
    vocabulary = os.path.join(tokenizer_dir(), "byte_bpe_50k.json")
    return pack(read_table(spark, source_dir, "documents"), vocabulary, end_id=2)
