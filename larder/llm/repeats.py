"""Find where long passages of a corpus may repeat, without comparing documents.

A passage is a window of a fixed number of symbols (bytes or words).  Every window is
represented by its anchor: the short run inside it with the smallest hash.
Equal windows have equal anchors at the same place, so only windows around anchors that
occur more than once can repeat.  An anchor's neighbourhood holds all
windows it can represent.  Neighbourhoods equal to an earlier one repeat as a
whole; distinct neighbourhoods of one anchor are contested and left to an exact method,
which meets all of them in one partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import SpanHashes, blocks, mix
from larder.llm.shared import Staging, keyed_texts

ANCHOR_SCHEMA = "anchor long, context long, doc_id long, at int, text_key long"
SPAN_SCHEMA = "doc_id long, text_key long, start int, stop int"
NEIGHBOURHOOD_SCHEMA = "anchor long, doc_id long, text_key long, start int, symbols binary"

#: Encoded texts to their symbols' 64-bit values in a row, the symbols themselves, and each text's bounds.
Symbols = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Passages:
    """Passages of ``window`` symbols, anchored by runs of ``run`` symbols.

    With ``within`` a passage may also repeat inside its own document.
    """
    symbols: Symbols
    window: int
    run: int
    within: bool

    @property
    def reach(self) -> int:
        """How far before its anchor a window may start."""
        return self.window - self.run


def smallest_runs(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of every ``width`` keys in a row."""
    done = 1
    while 2 * done <= width:
        keys = np.minimum(keys[:-done], keys[done:])
        done *= 2
    rest = width - done
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def find_anchors(values: np.ndarray, bounds: np.ndarray, passages: Passages) -> tuple[np.ndarray, ...]:
    """Anchor hash, neighbourhood hash, text index and place in the text of every anchor in some texts."""
    none = np.zeros(0, np.int64)
    if len(values) < passages.window:
        return none, none, none, none
    spans = SpanHashes(values)
    hashes = spans.windows(passages.run)
    low = np.uint64((1 << len(values).bit_length()) - 1)
    # Of equal runs in a window, the last one is its anchor.
    keys = (hashes & ~low) | (low - np.arange(len(hashes), dtype=np.uint64))
    chosen = (low - (smallest_runs(keys, passages.reach + 1) & low)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = text[:len(chosen)] == text[passages.window - 1:]
    anchors = np.unique(chosen[whole])
    text = text[anchors]
    start = np.maximum(bounds[text], anchors - passages.reach)
    stop = np.minimum(bounds[text + 1], anchors + passages.window)
    context = mix(spans.of(start, stop) + (anchors - start).astype(np.uint64))
    return hashes[anchors].view(np.int64), context.view(np.int64), text, anchors - bounds[text]


def anchor_rows(passages: Passages):
    """Arrow mapper from texts to their anchors."""
    def run(batches):
        for batch in batches:
            rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            for begin, end in blocks(rows):
                values, _, bounds = passages.symbols(rows[begin:end])
                anchor, context, text, at = find_anchors(values, bounds, passages)
                owner = pa.array(text + begin)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(context), batch.column("doc_id").take(owner),
                     pa.array(at.astype(np.int32)), batch.column("text_key").take(owner)],
                    names=["anchor", "context", "doc_id", "at", "text_key"])
    return run


def stream_anchors(within: bool):
    """Judge sorted anchors: drop lone ones, mark those in a known neighbourhood (``repeats``) and contested ones.

    A partition's first and last anchor may go on in a neighbouring partition, so they always count as contested.
    """
    names = ["anchor", "context", "doc_id", "at", "text_key"]

    def judge(table: pa.RecordBatch, cut: bool) -> pa.RecordBatch:
        anchor, context, doc, at = (table.column(c).to_numpy() for c in names[:4])
        new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
        new_context = new_anchor | np.r_[True, context[1:] != context[:-1]]
        group = np.cumsum(new_anchor) - 1
        neighbourhood = np.cumsum(new_context) - 1
        first = np.flatnonzero(new_context)[neighbourhood]
        repeats = doc != doc[first]
        if within:
            repeats |= at != at[first]
        contested = (np.bincount(group, new_context) > 1)[group]
        if cut:
            contested |= (group == 0) | (group == group[-1])
        taken = np.flatnonzero(repeats | contested)
        return pa.RecordBatch.from_arrays(
            [*table.select(["anchor", "doc_id", "at", "text_key"]).take(pa.array(taken)).columns,
             pa.array(repeats[taken])], names=["anchor", "doc_id", "at", "text_key", "repeats"])

    def run(batches):
        held, opening = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = batch if held is None else pa.concat_batches([held, batch])
            anchor = whole.column("anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            # An anchor's rows are judged together; a very frequent one is judged batch by batch as contested.
            if last == 0 and whole.num_rows > 100_000:
                yield judge(whole, cut=True)
                held, opening = None, True
                continue
            if last:
                yield judge(whole.slice(0, last), cut=opening)
                opening = False
            held = whole.slice(last)
        if held is not None and held.num_rows:
            yield judge(held, cut=True)
    return run


def cut_neighbourhoods(passages: Passages):
    """Arrow mapper from texts with their contested places to the symbols around each place."""
    def run(batches):
        for batch in batches:
            rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            places, anchors = batch.column("places").to_pylist(), batch.column("anchors").to_pylist()
            for begin, end in blocks(rows):
                _, symbols, bounds = passages.symbols(rows[begin:end])
                owner, anchor, starts, found = [], [], [], []
                for text in range(begin, end):
                    low, high = bounds[text - begin], bounds[text - begin + 1]
                    for at, name in zip(places[text], anchors[text]):
                        start = max(0, at - passages.reach)
                        owner.append(text)
                        anchor.append(name)
                        starts.append(start)
                        found.append(symbols[low + start:min(high, low + at + passages.window)].tobytes())
                owner = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), batch.column("doc_id").take(owner),
                     batch.column("text_key").take(owner), pa.array(starts, pa.int32()), pa.array(found, pa.binary())],
                    names=["anchor", "doc_id", "text_key", "start", "symbols"])
    return run


def whole_anchors(batches, most_bytes: int):
    """Join sorted batches into blocks of about ``most_bytes`` of symbols that never part an anchor's rows."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        edges = np.r_[0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1]
        ends = np.cumsum(pc.binary_length(batch.column("symbols")).to_numpy())
        begin = 0
        for edge in edges:
            continues = edge == 0 and held and held[-1].column("anchor")[-1].as_py() == anchor[0]
            now = size + (ends[edge - 1] if edge else 0) - (ends[begin - 1] if begin else 0)
            if now >= most_bytes and not continues:
                if edge > begin:
                    held.append(batch.slice(begin, edge - begin))
                yield pa.concat_batches(held)
                held, size, begin = [], 0, int(edge)
        held.append(batch.slice(begin))
        size += ends[-1] - (ends[begin - 1] if begin else 0)
    if held:
        yield pa.concat_batches(held)


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.r_[True, starts[1:] > stops[:-1]]
    return list(zip(starts[first].tolist(), stops[np.r_[np.flatnonzero(first)[1:] - 1, len(stops) - 1]].tolist()))


def repeated_spans(docs: DataFrame, passages: Passages, settle, staging: Staging) -> DataFrame:
    """Spans (doc_id, text_key, starts, stops) of symbols covered by a passage that an earlier document has.

    ``settle`` is an Arrow mapper from contested neighbourhoods, sorted by anchor, to spans.  Spans may overlap.
    """
    rows = keyed_texts(docs.where("doc_id IS NOT NULL")).withColumn("doc_id", F.col("doc_id").cast("long"))
    anchors = staging.write("anchors", rows.mapInArrow(anchor_rows(passages), ANCHOR_SCHEMA))
    order = ["anchor", "context", "doc_id", "at", "text_key"]
    judged = staging.write("judged", anchors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        stream_anchors(passages.within), "anchor long, doc_id long, at int, text_key long, repeats boolean"))
    staging.drop("anchors")
    known = judged.where("repeats").select(
        "doc_id", "text_key", F.greatest(F.lit(0), F.col("at") - passages.reach).alias("start"),
        (F.col("at") + passages.window).alias("stop"))
    places = (judged.where("NOT repeats").groupBy("doc_id", "text_key")
              .agg(F.collect_list("at").alias("places"), F.collect_list("anchor").alias("anchors")))
    contested = (rows.join(places.hint("shuffle_hash"), ["doc_id", "text_key"])
                 .select("doc_id", "text_key", "text", "places", "anchors"))
    around = staging.write("neighbourhoods", contested.mapInArrow(cut_neighbourhoods(passages), NEIGHBOURHOOD_SCHEMA))
    settled = staging.write("settled", around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
                            .mapInArrow(settle, SPAN_SCHEMA))
    staging.drop("neighbourhoods")
    return (known.unionByName(settled).groupBy("doc_id", "text_key")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))
