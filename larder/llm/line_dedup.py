"""Drop lines that an earlier document already holds.

Lines are hashed, the hashes are range-partitioned and sorted by (hash,
document, position), and each partition is streamed once: the first document of
a hash keeps its lines, every later document loses them.  The range bounds
include the document, so a line found in a third of all documents is spread
over many tasks.  A hash that runs on from one partition into the next is
settled by one marker row per partition.  The result is one compressed bitmap
per document that loses lines; texts are not moved until they are rewritten.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import Staging, keyed_texts, read_table

ASCII_SPACE = " \t\n\r\x0b\x0c"
LINE_SCHEMA = "hash_hi long, hash_lo long, doc_id long, text_key long, line int"
EVENT_SCHEMA = "kind string, " + LINE_SCHEMA
DROP, PENDING, MARKER = "drop", "pending", "marker"


def line_key(line: str) -> bytes:
    """The line without ASCII white space at its ends and with A-Z in lower case."""
    return line.strip(ASCII_SPACE).encode("utf-8", "surrogatepass").lower()


def hash_lines(min_chars: int):
    """Arrow mapper from (doc_id, text, text_key) to one row per line long enough to count."""
    def run(batches):
        for batch in batches:
            hashes, owners, numbers = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate(text.split("\n")):
                    if len(line) >= min_chars and len(line.strip(ASCII_SPACE)) >= min_chars:
                        hashes.append(hashlib.blake2b(line_key(line), digest_size=16).digest())
                        owners.append(row)
                        numbers.append(number)
            halves = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
            owners = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]),
                 batch.column("doc_id").cast(pa.int64()).take(owners),
                 batch.column("text_key").take(owners), pa.array(numbers, pa.int32())],
                names=["hash_hi", "hash_lo", "doc_id", "text_key", "line"])
    return run


def stream_first_documents(batches):
    """Judge the sorted lines of one partition, remembering only the current hash and its first document.

    Emits lines to drop, the lines of the partition's first hash that an earlier
    partition may still claim (pending), and the last hash with its first document (marker).
    """
    current, first_doc, opening = None, None, True
    names = ["hash_hi", "hash_lo", "doc_id", "text_key", "line"]
    for batch in batches:
        if not batch.num_rows:
            continue
        hi, lo, doc = (batch.column(c).to_numpy() for c in names[:3])
        starts = np.r_[True, (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])]
        continues = current == (hi[0], lo[0])
        run = np.cumsum(starts) - 1
        firsts = doc[starts]
        if continues:
            firsts[0] = first_doc
        elif current is not None:
            opening = False
        later = doc != firsts[run]
        pending = (run == 0) & ~later if opening else np.zeros(len(doc), bool)
        kinds = np.where(later, DROP, np.where(pending, PENDING, ""))
        taken = np.flatnonzero(later | pending)
        if len(taken):
            rows = batch.select(names).take(pa.array(taken))
            yield pa.RecordBatch.from_arrays([pa.array(kinds[taken].astype(object), pa.string()), *rows.columns],
                                             names=["kind", *names])
        current, first_doc = (hi[-1], lo[-1]), firsts[-1]
        opening = opening and run[-1] == 0
    if current is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([MARKER]), pa.array([current[0]], pa.int64()), pa.array([current[1]], pa.int64()),
             pa.array([first_doc], pa.int64()), pa.array([0], pa.int64()), pa.array([0], pa.int32())],
            names=["kind", *names])


def pack_bitmaps(batches):
    """Turn each document's dropped line numbers into a compressed keep bitmap."""
    for batch in batches:
        maps, counts = [], []
        for dropped in batch.column("dropped").to_pylist():
            keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes, so that no padding reads as dropped
            keep[dropped] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
            counts.append(len(dropped))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
             pa.array(maps, pa.binary())], names=["doc_id", "text_key", "n_dropped", "keep_bitmap"])


def kept_lines(text: str, bitmap: bytes | None) -> list[str]:
    """The lines whose bit is set; lines past the end of the bitmap are kept."""
    lines = text.split("\n")
    if bitmap is None:
        return lines
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(keep) or keep[i]]


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per document that loses lines: doc_id, text_key, n_dropped, keep_bitmap.

    A line counts by its key (see ``line_key``) if the key has at least
    ``min_chars`` code points.  The smallest doc_id holding a key keeps all its
    lines with it.  NULL and empty texts lose nothing; rows without a doc_id
    are not compared; rows repeating a doc_id count as one document.
    """
    staging = Staging(docs.sparkSession, "line-dedup")
    rows = keyed_texts(docs.where("doc_id IS NOT NULL"))
    lines = staging.write("lines", rows.mapInArrow(hash_lines(min_chars), LINE_SCHEMA))
    order = ["hash_hi", "hash_lo", "doc_id", "text_key", "line"]
    events = staging.write("events", lines.repartitionByRange(*order).sortWithinPartitions(*order)
                           .mapInArrow(stream_first_documents, EVENT_SCHEMA))
    staging.drop("lines")
    claimed = (events.where(F.col("kind") == MARKER).groupBy("hash_hi", "hash_lo")
               .agg(F.min("doc_id").alias("claimed_by")))
    settled = (events.where(F.col("kind") == PENDING).join(claimed, ["hash_hi", "hash_lo"])
               .where("claimed_by < doc_id"))
    drops = (events.where(F.col("kind") == DROP).select("doc_id", "text_key", "line")
             .unionByName(settled.select("doc_id", "text_key", "line")))
    return (drops.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("dropped"))
            .mapInArrow(pack_bitmaps, "doc_id long, text_key long, n_dropped long, keep_bitmap binary"))


def rewrite(batches):
    """Texts without their dropped lines."""
    for batch in batches:
        kept, before = [], []
        for text, bitmap in zip(batch.column("text").to_pylist(), batch.column("keep_bitmap").to_pylist()):
            before.append(text.count("\n") + 1)
            kept.append(text if bitmap is None else "\n".join(kept_lines(text, bitmap)))
        rest = [c for c in batch.schema.names if c not in ("text", "keep_bitmap")]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(rest).columns, pa.array(before, pa.int64()), pa.array(kept, pa.string())],
            names=[*rest, "n_lines", "kept_text"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, *keep: Column | str) -> DataFrame:
    """doc_id, ``keep``, n_dropped, n_lines and kept_text of every row of ``docs``."""
    bitmaps = repeated_line_bitmaps(docs, min_chars).hint("shuffle_hash")
    rows = (keyed_texts(docs, *keep).join(bitmaps, ["doc_id", "text_key"], "left").drop("text_key")
            .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0).cast("long"))))
    results = {"n_lines": F.lit(0).cast("long"), "kept_text": F.lit("")}
    return rows.mapInArrow(rewrite, rows.drop("text", "keep_bitmap").withColumns(results).schema)


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines counted and dropped per document, with the SHA-256 of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("doc_id").cast("long").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
