"""Remove byte passages that the corpus already holds, found with suffix arrays.

The neighbourhoods of repeated anchors (see ``repeats``) are suffix-sorted
block by block.  Only suffixes smaller than their successor are sorted
directly.  All others follow from them in one scan over the buckets of first bytes.
Neighbouring suffixes with a common prefix of a whole passage are the same passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.hashing import BYTE_VALUES
from larder.llm.repeats import Passages, merge_spans, repeated_spans, whole_anchors
from larder.llm.shared import Staging, keyed_texts, read_table

BLOCK_BYTES = 1 << 20


def text_bytes(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as symbols."""
    data = np.frombuffer(b"".join(rows), np.uint8)
    return BYTE_VALUES[data], data, np.cumsum([0, *map(len, rows)])


def sort_suffixes(data: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` places in the order of the suffixes that start there, compared over ``depth`` bytes.

    ``wanted`` is a mask.  Places between a wanted one and the next directly sorted suffix are sorted too.
    """
    n = len(data)
    place = np.arange(n, dtype=np.int32)
    changes = np.flatnonzero(np.r_[data[1:] != data[:-1], True])
    next_change = changes[np.searchsorted(changes, place)].astype(np.int32)
    following = data[np.minimum(next_change + 1, n - 1)]
    direct = (data < following) | (next_change == n - 1)
    directs = np.flatnonzero(direct)
    wanted_places = np.flatnonzero(wanted)
    until = directs[np.searchsorted(directs, wanted_places)]
    steps = np.zeros(n + 1, np.int32)
    np.add.at(steps, wanted_places, 1)
    np.add.at(steps, until + 1, -1)
    needed = np.cumsum(steps[:-1], dtype=np.int32) > 0

    directs = np.flatnonzero(needed & direct)
    windows = np.lib.stride_tricks.sliding_window_view(np.r_[data, np.zeros(depth, np.uint8)], depth)
    # One bucket of first bytes at a time, so that only its suffixes are copied out.
    buckets = [directs[data[directs] == value] for value in np.unique(data[directs])]
    directs = np.concatenate([directs[:0], *[
        bucket[np.argsort(windows[bucket].view(f"S{depth}").ravel(), kind="stable")] for bucket in buckets]])

    induced = np.flatnonzero(needed & ~direct)
    run_left = next_change[induced] - induced
    order = np.lexsort((run_left, data[induced]))
    induced, run_left = induced[order], run_left[order]
    rank = np.zeros(n, np.int32)
    result, total = [], 0

    def place_next(found: np.ndarray) -> None:
        nonlocal total
        rank[found] = np.arange(total, total + len(found))
        total += len(found)
        result.append(found)

    byte = data[induced]
    first_of_bucket = np.flatnonzero(np.r_[True, (byte[1:] != byte[:-1]) | (run_left[1:] != run_left[:-1])]
                                     if len(induced) else [])
    parts = np.split(induced, first_of_bucket[1:]) if len(induced) else []
    direct_bytes = data[directs]
    at = 0
    for value in range(256):
        # Suffixes larger than their successor come first in a bucket, shorter runs of its byte before longer ones.
        while at < len(parts) and data[parts[at][0]] == value:
            place_next(parts[at][np.argsort(rank[parts[at] + 1], kind="stable")])
            at += 1
        low, high = np.searchsorted(direct_bytes, [value, value + 1])
        place_next(directs[low:high])
    ordered = np.concatenate(result)
    return ordered[wanted[ordered]]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``, up to ``depth``."""
    padded = np.r_[data, np.zeros(depth + 8, np.uint8)]
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    shared = np.zeros(len(order), np.int64)
    equal = np.arange(1, len(order))
    for offset in range(0, depth, 8):
        differs = words[order[equal] + offset] ^ words[order[equal - 1] + offset]
        lowest = differs & (~differs + np.uint64(1))
        shared[equal] = offset + np.where(differs == 0, 8, np.log2(np.maximum(lowest, 1)).astype(np.int64) // 8)
        equal = equal[differs == 0]
    return np.minimum(shared, depth)


def later_passages(block: pa.RecordBatch, length: int) -> np.ndarray:
    """(row, start, stop) of every passage in a block of neighbourhoods that an earlier place also has."""
    parts = block.column("symbols").to_pylist()
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)
    begin = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(parts), dtype=np.int32), sizes)
    inside = (np.arange(len(data)) - begin[row]).astype(np.int32)
    order = sort_suffixes(data, inside + length <= sizes[row], length)
    new_class = common_prefixes(data, order, length) < length
    # Places in corpus order; the same place may lie in the neighbourhoods of several anchors.
    _, document = np.unique(block.column("doc_id").to_numpy(), return_inverse=True)
    start = block.column("start").to_numpy()[row[order]] + inside[order]
    corpus_place = document[row[order]].astype(np.int64) << 32 | start
    firsts = np.minimum.reduceat(corpus_place, np.flatnonzero(new_class)) if len(order) else corpus_place
    later = corpus_place > firsts[np.cumsum(new_class) - 1]
    return np.stack([row[order][later], start[later], start[later] + length], axis=1)


def settle_by_suffixes(length: int):
    """Arrow mapper from contested neighbourhoods to the spans of their repeated passages."""
    def run(batches):
        for block in whole_anchors(batches, BLOCK_BYTES):
            found = later_passages(block, length)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            # Passages of one row that start side by side are one span.
            fresh = np.r_[True, (found[1:, 0] != found[:-1, 0]) | (found[1:, 1] > found[:-1, 2])][:len(found)]
            firsts = np.flatnonzero(fresh)
            lasts = np.r_[firsts[1:] - 1, len(found) - 1][:len(firsts)]
            owner = pa.array(found[firsts, 0])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(owner), block.column("text_key").take(owner),
                 pa.array(found[firsts, 1].astype(np.int32)), pa.array(found[lasts, 2].astype(np.int32))],
                names=["doc_id", "text_key", "start", "stop"])
    return run


def cut_spans(batches, whole_characters: bool = False):
    """Texts as bytes without their repeated spans, and without characters cut in part if only whole ones may stay."""
    for batch in batches:
        kept, sizes, removed, spans = [], [], [], []
        for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops"))):
            data = text.encode("utf-8", "surrogatepass")
            cuts = merge_spans(np.array(starts), np.minimum(stops, len(data))) if starts else []
            edges = [0, *[edge for cut in cuts for edge in cut], len(data)]
            pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            if whole_characters and cuts:
                pieces = [piece.decode("utf-8", "ignore").encode() for piece in pieces]
            kept.append(b"".join(pieces))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            spans.append(len(cuts))
        rest = [c for c in batch.schema.names if c not in ("text", "starts", "stops")]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(rest).columns, *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
             pa.array(kept, pa.binary())], names=[*rest, "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 100, *keep: Column | str,
                             whole_characters: bool = False) -> DataFrame:
    """doc_id, ``keep``, n_bytes, n_removed, n_spans and kept (the bytes that stay) of every row of ``docs``.

    A byte is removed if a passage of ``length`` UTF-8 bytes covering it also starts earlier: in a document with a
    smaller doc_id or earlier in the same one.  NULL and empty texts, and texts
    shorter than a passage, lose nothing, nor do rows without a doc_id.  Rows repeating a doc_id are one document.
    With ``whole_characters``, what a removed passage leaves of a character at its edges goes too.
    """
    passages = Passages(text_bytes, window=length, run=length // 3, within=True)
    staging = Staging(docs.sparkSession, "suffix-dedup")
    spans = repeated_spans(docs, passages, settle_by_suffixes(length), staging)
    rows = keyed_texts(docs, *keep).join(spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left").drop("text_key")
    counts = {"n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long"),
              "kept": F.lit(b"")}
    return rows.mapInArrow(lambda batches: cut_spans(batches, whole_characters), rows.drop("text", "starts", "stops").withColumns(counts).schema)


def suffix_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes removed from every document, with the SHA-256 of those that stay."""
    kept = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("doc_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
