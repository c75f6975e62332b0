"""Remove word passages that an earlier document already holds, with suffix automata.

The neighbourhoods of one repeated anchor (see ``repeats``) form a reference shard.  Its documents are
streamed in order through the automaton of the documents before them.  For each word the
automaton gives the longest run ending there that an earlier document has too.
Runs of a whole passage or more are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.hashing import hash_words
from larder.llm.repeats import Passages, merge_spans, repeated_spans, whole_anchors
from larder.llm.shared import Staging, keyed_texts, read_table

BLOCK_BYTES = 2 << 20


class SuffixAutomaton:
    """Recognises every run of symbols of the sequences added to it."""

    def __init__(self):
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for its runs that are one longer than ``state``'s longest."""
        copy = self._state(self.length[state] + 1, self.steps[target].copy(), self.link[target])
        self.link[target] = copy
        while state != -1 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for symbol in sequence:
            target = self.steps[last].get(symbol)
            if target is not None:
                exact = self.length[target] == self.length[last] + 1
                last = target if exact else self._split(last, symbol, target)
                continue
            new = self._state(self.length[last] + 1, {}, 0)
            state = last
            while state != -1 and symbol not in self.steps[state]:
                self.steps[state][symbol] = new
                state = self.link[state]
            if state != -1:
                target = self.steps[state][symbol]
                exact = self.length[target] == self.length[state] + 1
                self.link[new] = target if exact else self._split(state, symbol, target)
            last = new

    def matched(self, sequence: list[int]) -> list[int]:
        """For each symbol: the length of the longest known run that ends there."""
        state = length = 0
        found = []
        for symbol in sequence:
            while state and symbol not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                length += 1
            found.append(length)
        return found


def text_words(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes as symbols, kept in 32 bits: a passage only counts if all its words agree."""
    words, bounds = hash_words(rows)
    return words, words.astype(np.uint32), bounds


def settle_by_automata(window: int):
    """Arrow mapper from contested neighbourhoods to the spans that earlier documents have too."""
    names = ["doc_id", "text_key", "start", "stop"]

    def run(batches):
        for block in whole_anchors(batches, BLOCK_BYTES):
            anchor, doc, key, start = (block.column(c).to_numpy() for c in ("anchor", "doc_id", "text_key", "start"))
            symbols = block.column("symbols").to_pylist()
            spans, automaton, waiting = [], SuffixAutomaton(), []
            for row in range(block.num_rows):
                if row and anchor[row] != anchor[row - 1]:
                    automaton, waiting = SuffixAutomaton(), []
                elif row and doc[row] != doc[row - 1]:
                    for sequence in waiting:
                        automaton.add(sequence)
                    waiting = []
                sequence = np.frombuffer(symbols[row], np.uint32).tolist()
                lengths = np.array(automaton.matched(sequence) if len(automaton.length) > 1 else [0] * len(sequence))
                ends = np.flatnonzero(lengths >= window)
                if len(ends):
                    spans.extend((doc[row], key[row], int(start[row]) + a, int(start[row]) + b)
                                 for a, b in merge_spans(ends + 1 - lengths[ends], ends + 1))
                if lengths[-1] < len(sequence):
                    waiting.append(sequence)
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*spans)) or [()] * 4, kinds)], names=names)
    return run


def cut_words(batches):
    """The words that stay of each text, joined by one space."""
    for batch in batches:
        kept, counts, removed = [], [], []
        for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops"))):
            words = text.encode("utf-8", "surrogatepass").split()
            cuts = merge_spans(np.array(starts), np.minimum(stops, len(words))) if starts else []
            edges = [0, *[edge for cut in cuts for edge in cut], len(words)]
            left = [word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]]
            kept.append(b" ".join(left))
            counts.append(len(words))
            removed.append(len(words) - len(left))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])


def remove_known_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by one space) of every row of ``docs``.

    A word is removed if ``window`` words in a row that cover it also start in a document with a smaller doc_id.
    NULL, empty and shorter texts lose nothing, nor do rows without a doc_id.  Rows repeating a doc_id are one document.
    """
    passages = Passages(text_words, window=window, run=max(1, window // 5), within=False)
    staging = Staging(docs.sparkSession, "passage-dedup")
    spans = repeated_spans(docs, passages, settle_by_automata(window), staging)
    rows = (keyed_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
            .join(spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left").drop("text_key"))
    return rows.mapInArrow(cut_words, "doc_id long, n_words long, n_removed long, kept binary")


def passage_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from every document, with the SHA-256 of those that stay."""
    kept = remove_known_passages(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
