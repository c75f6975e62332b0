"""Compare the full texts of many pairs of documents.

The pairs of one document are dealt into blocks of bounded size.  Its text is sent once to each block,
the others' texts follow in order, and a task holds one pair of texts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.bitmaps import prefilter
from larder.llm.shared import Staging

BLOCK_PAIRS = 256


def keep_similar(describe: Callable[[list[bytes]], list[np.ndarray]], percent: int):
    """Arrow mapper from blocks, each led by the text of ``b`` without an ``a``, to the pairs with similar sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = None
        for batch in batches:
            pairs = []
            for a, b, text in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "text")]):
                own, = describe([text.encode("utf-8", "surrogatepass")])
                if a is None:
                    lead = own
                    continue
                common = len(np.intersect1d(own, lead, assume_unique=True))
                if 100 * common >= percent * (len(own) + len(lead) - common):
                    pairs.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ([], []))],
                                             names=["a", "b"])
    return run


def similar_pairs(pairs: DataFrame, texts: DataFrame, describe: Callable[[list[bytes]], list[np.ndarray]], percent: int,
                  staging: Staging, name: str) -> DataFrame:
    """Of the pairs (a, b) of ids, those whose sets share at least ``percent`` of their union, staged.

    ``texts`` has doc_id and text; ``describe`` makes sorted sets of hashes of texts.
    """
    pairs = staging.write(f"{name}-pairs", pairs)
    blocks = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PAIRS).alias("blocks"))
    dealt = pairs.join(blocks, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block"))
    leads = blocks.select(F.lit(None).cast("long").alias("a"), "b",
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    wanted = dealt.select(F.col("a").alias("doc_id"), "a", "b", "block").unionByName(
        leads.select(F.col("b").alias("doc_id"), "a", "b", "block"))
    wanted = staging.write(f"{name}-wanted", wanted)
    rows = (prefilter(texts, "doc_id", wanted).join(wanted, "doc_id").select("a", "b", "block", "text")
            .repartition("b", "block").sortWithinPartitions("b", "block", F.asc_nulls_first("a")))
    found = staging.write(name, rows.mapInArrow(keep_similar(describe, percent), "a long, b long"))
    staging.drop(f"{name}-pairs", f"{name}-wanted")
    return found
