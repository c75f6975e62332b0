"""Link documents whose sets of word runs are nearly equal, with R-trees over group counts.

Word runs are hashed into groups; how many of its runs fall into each group makes a document a point.  Two sets
share at most the sum of the smaller counts, and a box of points at most the sum over its largest counts.  An R-tree
over the points leaves only pairs of documents whose bound is high enough, and these are compared in full.

One tree over all documents prunes nothing, since boxes of unrelated texts overlap in every group.  So the
documents are first dealt to many small trees.  Similar sets differ in few runs; if the runs are hashed into
more groups than that, some groups hold exactly the same runs.  A document enters the trees of its rarest
groups, one more than may differ, and each similar document enters at least one of these too.
Documents that vary a common text, each in its own way, so hardly ever meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.hashing import blocks, mix
from larder.llm.near_dedup import shingle_sets, stream_buckets
from larder.llm.pair_texts import similar_pairs
from larder.llm.shared import Staging, read_table, texts

COUNT_GROUPS = 64
FANOUT = 16
#: Sizes are cut into levels, each this many times the one before; every level has its own number of groups.
LEVEL_GROWTH = 1.5
#: Documents of one tree; a larger tree is cut into blocks, and each pair of blocks is searched on its own.
TREE_POINTS = 2048
PAIRS_AT_ONCE = 1 << 15


def level_of(size: float) -> int:
    return int(np.floor(np.log(max(size, 1)) / np.log(LEVEL_GROWTH) + 1e-9))


def may_differ(size: int, percent: int) -> int:
    """The most runs in which a set of ``size`` runs and a similar one differ."""
    return size * (100 - percent) // percent


def group_keys(runs: np.ndarray, level: int, percent: int) -> np.ndarray:
    """A key for each group's content at a level; the lowest bit tells odd levels from even ones.

    Empty groups are alike in many documents.  They are left out unless too few others remain.
    """
    groups = 2 * (may_differ(int(LEVEL_GROWTH ** (level + 1)) + 1, percent) + 1)
    scattered = mix(runs ^ np.uint64(level + 1))
    group = (scattered >> np.uint64(32)) % np.uint64(groups)
    sums = np.zeros(groups, np.uint64)
    np.add.at(sums, group.astype(np.int64), mix(scattered))
    filled = np.bincount(group.astype(np.int64), minlength=groups) > 0
    keys = mix(sums + np.arange(groups, dtype=np.uint64) * np.uint64(2654435761)) & ~np.uint64(1) | np.uint64(level % 2)
    return keys[filled] if filled.sum() > may_differ(len(runs), percent) else keys


def describe_points(words_per_run: int, percent: int):
    """Arrow mapper from texts to set size, set digest, group keys and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            for start, end in blocks(rows):
                sets = shingle_sets(rows[start:end], words_per_run)
                keys, counts = [], []
                for runs in sets:
                    # Sets that must be equal to be similar meet by their digest.
                    levels = {level_of(len(runs)), level_of(len(runs) * 100 / percent)} if may_differ(len(runs), percent) else ()
                    keys.append(np.concatenate([np.zeros(0, np.uint64), *[group_keys(runs, level, percent) for level in levels]]))
                    counts.append(np.bincount((runs % np.uint64(COUNT_GROUPS)).astype(np.int64), minlength=COUNT_GROUPS)
                                  .astype(np.uint32).tobytes())
                digests = [int((mix(runs).sum() + np.uint64(len(runs))).view(np.int64)) if len(runs) else 0 for runs in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.int64()), pa.array([k.view(np.int64) for k in keys], pa.list_(pa.int64())),
                     pa.array(counts, pa.binary())], names=["doc_id", "n_shingles", "digest", "keys", "counts"])
    return run


class CountTree:
    """An R-tree over count vectors, packed in the order of the points: the largest counts and smallest size of each box."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        self.levels = [(counts, sizes, groups, groups)]
        while len(self.levels[-1][0]) > 1:
            highest, least, low, high = self.levels[-1]
            starts = np.arange(0, len(highest), FANOUT)
            self.levels.append((np.maximum.reduceat(highest, starts), np.minimum.reduceat(least, starts),
                                np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))


def may_match(one: tuple, other: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of boxes (or points) may hold similar documents of different groups."""
    keep = np.zeros(len(a), bool)
    for start in range(0, len(a), PAIRS_AT_ONCE):
        x, y = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
        overlap = np.minimum(one[0][x], other[0][y]).sum(axis=1, dtype=np.int64)
        enough = (100 + percent) * overlap >= percent * (one[1][x] + other[1][y])
        keep[start:start + PAIRS_AT_ONCE] = enough & ~((one[2][x] == other[3][y]) & (one[3][x] == other[2][y]))
    return keep


def match(one: CountTree, other: CountTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose bound is high enough, found from the roots down."""
    while len(one.levels) < len(other.levels):
        one.levels.append(one.levels[-1])
    while len(other.levels) < len(one.levels):
        other.levels.append(other.levels[-1])
    a = b = np.zeros(1, np.int64)
    for depth in range(len(one.levels) - 1, -1, -1):
        keep = may_match(one.levels[depth], other.levels[depth], a, b, percent)
        a, b = a[keep], b[keep]
        if depth:
            below = [np.arange(FANOUT)[None, :] + FANOUT * side[:, None] if len(tree.levels[depth - 1][0]) > len(tree.levels[depth][0])
                     else side[:, None] for tree, side in ((one, a), (other, b))]
            a = np.repeat(below[0], below[1].shape[1], axis=1).ravel()
            b = np.tile(below[1], (1, below[0].shape[1])).ravel()
            inside = (a < len(one.levels[depth - 1][0])) & (b < len(other.levels[depth - 1][0]))
            a, b = a[inside], b[inside]
    return a, b


def search_trees(percent: int):
    """Arrow mapper from points sorted by tree and side to candidate pairs (a, b), a > b."""
    def candidates(points: list[tuple]) -> pa.RecordBatch:
        _, sides, nodes, groups, sizes, counts = zip(*points)
        sides, nodes = np.array(sides), np.array(nodes)
        vectors = np.frombuffer(b"".join(counts), np.uint32).reshape(len(nodes), COUNT_GROUPS)
        trees, members = [], []
        for side in np.unique(sides):
            chosen = np.flatnonzero(sides == side)
            members.append(nodes[chosen])
            trees.append(CountTree(vectors[chosen], np.array(sizes)[chosen], np.array(groups)[chosen]))
        a, b = match(trees[0], trees[-1] if len(trees) > 1 else CountTree(*trees[0].levels[0][:3]), percent)
        a, b = members[0][a], members[-1][b]
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points: list[tuple] = []
        for batch in batches:
            for point in zip(*[batch.column(c).to_pylist() for c in ("tree", "side", "node", "group", "n_shingles", "counts")]):
                if points and points[0][0] != point[0]:
                    yield candidates(points)
                    points = []
                points.append(point)
        if points:
            yield candidates(points)
    return run


def rarest_keys(keys: DataFrame, sizes: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """Of the keys that documents share, each document's rarest at each level: as many as may differ, and one."""
    shared = staging.write("shared-keys", keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(
        stream_buckets, "key long, node long, first_node long, edge boolean").select("key", "node").distinct())
    often = shared.groupBy("key").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    odd = F.col("key").bitwiseAND(F.lit(1))
    level = Window.partitionBy("node", odd)
    ranked = (shared.join(often, "key").join(sizes, "node")
              .withColumn("shared", F.count(F.lit(1)).over(level))
              .withColumn("rank", F.row_number().over(level.orderBy("times", "key")))
              # Keys that no other document has are the rarest.
              .withColumn("alone", F.when(odd == 1, F.col("odd_keys")).otherwise(F.col("keys") - F.col("odd_keys")) - F.col("shared")))
    enough = F.expr(f"n_shingles * {100 - percent} div {percent} + 1")
    return staging.write("trees", ranked.where(F.col("rank") + F.col("alone") <= enough).select("key", "node", "times"))


def link_similar_sets(docs: DataFrame, percent: int = 90, words_per_run: int = 3) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    A document's set holds its distinct runs of ``words_per_run`` words, A-Z lower-cased; fewer words are one run, and
    no words (or a NULL text) give an empty set, which is linked with nothing.  Documents are linked if their sets
    share at least ``percent`` of their union; component_id is the smallest doc_id reachable over links.
    Rows without a doc_id are not compared and have a NULL component.  Rows repeating a doc_id are taken
    to be copies.  An empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "similar-sets")
    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    described = staging.write("described", rows.mapInArrow(
        describe_points(words_per_run, percent), "doc_id long, n_shingles long, digest long, keys array<long>, counts binary"))
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    ids = filled.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    first = ids.groupBy("digest").agg(F.min("doc_id").alias("node"))
    copies = staging.write("copies", ids.join(first, "digest").select("doc_id", "node"))
    points = staging.write("points", filled.withColumnRenamed("doc_id", "node").join(
        copies.where("doc_id = node").select("node"), "node", "left_semi"))
    sizes = points.select("node", "n_shingles", F.size("keys").alias("keys"),
                          F.expr("size(filter(keys, key -> key & 1 = 1))").alias("odd_keys")).distinct()
    trees = rarest_keys(points.select(F.explode("keys").alias("key"), "node"), sizes, percent, staging)

    # Every tree's documents are first compared with the one that is in most trees.
    popular = trees.groupBy("node").agg(F.count(F.lit(1)).alias("trees"))
    centres = trees.join(popular, "node").groupBy("key").agg(F.max_by("node", F.struct("trees", "node")).alias("centre"))
    spokes = trees.join(centres, "key").where("node != centre").select(
        F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    describe = partial(shingle_sets, words_per_shingle=words_per_run)
    links = similar_pairs(spokes, rows, describe, percent, staging, "first-links")
    groups = connected_components(links, staging, "first")

    grouped = staging.write("grouped", trees.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("group")))
    still_open = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")).where(
        "low < high").select("key", F.ceil(F.col("n") / TREE_POINTS).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = (grouped.join(still_open, "key").withColumn("part", part).withColumn("other", others)
              .select(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tree"),
                      F.when(F.col("part") <= F.col("other"), 0).otherwise(1).alias("side"), "node", "group")
              .join(points.select("node", "n_shingles", "counts"), "node"))
    found = (placed.repartition("tree").sortWithinPartitions("tree", "side", "group", "n_shingles")
             .mapInArrow(search_trees(percent), "a long, b long").distinct().join(spokes, ["a", "b"], "left_anti"))
    every = links.unionByName(similar_pairs(found, rows, describe, percent, staging, "second-links"))
    final = connected_components(every, staging, "all").select("node", "component")
    components = copies.join(final, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component_id"))
    return described.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word runs."""
    return link_similar_sets(read_table(spark, source_dir, "documents"))
