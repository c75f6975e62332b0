"""Group documents whose word shingles are nearly the same.

Each distinct shingle set gets a MinHash signature of 16-bit symbols, cut into
chunks.  Two signatures that differ in fewer than twice as many symbols as
there are chunks must have a chunk with at most one difference.  So every chunk is
indexed once per symbol left out, and all pairs under that distance meet in
some bucket.  Candidates are confirmed on their full shingle sets.

Large groups of copies are not compared pair by pair.  Each bucket's documents are first compared with its
smallest document, then those still apart with a random one.  Buckets that are then linked as a
whole are done, however large they are.

In the others, documents are told apart by how they differ from one of them, the centre.
If x is similar to y but not to the centre, more than about half of y's differences are also x's.  So x
must share one of the rarest half of y's differences, and only such pairs are compared.  Documents that vary a
common text, each in its own way, thus never meet, although they have most of the text in common.  Two that meet are
compared only if enough of their differences are left to be shared, counted from the one where they meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.hashing import blocks, hash_runs, hash_words, mix
from larder.llm.shared import Staging, read_table, texts

CHUNKS, CHUNK_SYMBOLS = 8, 5
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: Pairs that differ in more symbols are not compared in full; at a similarity of 0.75 one in 25,000 does.
MAX_DISTANCE = 21
LANES = SYMBOLS // 4
FACTORS = np.random.default_rng(3).integers(0, 2 ** 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = ", ".join(f"s{i} long" for i in range(LANES))


def shingle_sets(rows: list[bytes], words_per_shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words, first = hash_words(rows, lower=True)
    runs = hash_runs(words, words_per_shingle)
    sets = []
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= words_per_shingle:
            sets.append(np.unique(runs[start:end - words_per_shingle + 1]))
        else:
            sets.append(hash_runs(words[start:end], end - start) if end > start else words[:0])
    return sets


def sign(sets: list[np.ndarray]) -> np.ndarray:
    """A row of MinHash symbols for each non-empty set, four to a 64-bit lane."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    lanes = np.zeros((LANES, len(sets)), np.uint64)
    for i, factor in enumerate(FACTORS):
        smallest = mix(np.minimum.reduceat(values * factor, starts)) >> np.uint64(48)
        lanes[i // 4] |= smallest << np.uint64(16 * (i % 4))
    return lanes.view(np.int64)


def describe_sets(words_per_shingle: int):
    """Arrow mapper from texts to set size, set digest and signature."""
    names = ["doc_id", "n_shingles", "digest", *[f"s{i}" for i in range(LANES)]]

    def run(batches):
        for batch in batches:
            rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            for start, end in blocks(rows):
                sets = shingle_sets(rows[start:end], words_per_shingle)
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                digest = np.zeros(len(sets), np.int64)
                lanes = np.zeros((LANES, len(sets)), np.int64)
                if len(full):
                    present = [sets[i] for i in full]
                    digest[full] = [int(mix(s).sum().view(np.int64)) for s in present]
                    lanes[:, full] = sign(present)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start), *map(pa.array, (sizes, digest, *lanes))],
                    names=names)
    return run


def chunk_keys(batches):
    """One row per signature chunk and symbol left out."""
    for batch in batches:
        lanes = np.stack([batch.column(f"s{i}").to_numpy() for i in range(LANES)]).view(np.uint64)
        symbols = np.stack([(lanes[i // 4] >> np.uint64(16 * (i % 4))) & np.uint64(0xFFFF) for i in range(SYMBOLS)])
        keys = []
        for i in range(SYMBOLS):
            chunk = range(i - i % CHUNK_SYMBOLS, i - i % CHUNK_SYMBOLS + CHUNK_SYMBOLS)
            packed = np.zeros(batch.num_rows, np.uint64)
            for j in chunk:
                if j != i:
                    packed = packed << np.uint64(16) | symbols[j]
            keys.append(mix(packed + FACTORS[i]).view(np.int64))
        nodes = np.tile(batch.column("node").to_numpy(), SYMBOLS)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(nodes)], names=["key", "node"])


def stream_buckets(batches):
    """Point each row of sorted (key, node) rows to its bucket's first node in this partition.

    Rows alone in their bucket are left out, except the partition's first and last bucket (``edge``), which a
    neighbouring partition may continue.
    """
    held = None  # key and node of the last row so far, its bucket's first node, whether it was emitted, and edge
    edge = True
    def rows(keys, nodes, firsts, edges):
        return pa.RecordBatch.from_arrays([*map(pa.array, (keys, nodes, firsts, edges))],
                                          names=["key", "node", "first_node", "edge"])
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
        if held is not None:
            key, node = np.r_[held[0], key], np.r_[held[1], node]
        starts = np.r_[True, key[1:] != key[:-1]]
        run = np.cumsum(starts) - 1
        first = node[starts]
        if held is not None:
            first[0] = held[2]
        size = np.bincount(run)
        if held is not None and held[2] != held[1]:
            size[0] += 1
        edges = (run == 0) & edge
        emitted = (size[run] > 1) | edges
        emitted[-1] = False  # the last row waits for what follows
        if emitted.any():
            yield rows(key[emitted], node[emitted], first[run[emitted]], edges[emitted])
        edge = edge and run[-1] == 0
        held = (key[-1], node[-1], first[-1])
    if held is not None:
        yield rows(*(np.array([v], np.int64) for v in held), np.array([True]))


def confirm(words_per_shingle: int, percent: int):
    """Arrow mapper that keeps the pairs whose full shingle sets are similar enough."""
    def run(batches):
        for batch in batches:
            pairs = []
            columns = [batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b")]
            for a, b, *both in zip(*columns):
                one, other = shingle_sets([t.encode("utf-8", "surrogatepass") for t in both], words_per_shingle)
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(other) - common):
                    pairs.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*pairs) if pairs else ([], []))],
                                             names=["a", "b"])
    return run


def differences(words_per_shingle: int, percent: int):
    """Arrow mapper from pairs (a, b) to the shingles that only one of them has.

    ``far`` tells that a and the centre b are not similar enough.  A document that is far from b and similar to a
    has at least one of any ``enough`` of a's differences: with sizes |a| and |b|, similar sets differ in
    at most k (|a| + |b|) shingles, k = (100 - percent) / (100 + percent), so the two share
    more than (differences + k (|b| - |a|)) / 2 of them.
    """
    schema = pa.schema([("node", pa.int64()), ("centre", pa.int64()), ("far", pa.bool_()), ("enough", pa.int64()),
                        ("shingles", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for a, b, *both in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b")]):
                one, centre = shingle_sets([t.encode("utf-8", "surrogatepass") for t in both], words_per_shingle)
                apart = np.setxor1d(one, centre, assume_unique=True)
                common = (len(one) + len(centre) - len(apart)) // 2
                far = 100 * common < percent * (common + len(apart))
                shared = (len(apart) * (100 + percent) + (100 - percent) * (len(centre) - len(one))) // (
                    2 * (100 + percent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value], field.type) for value, field in
                     zip((a, b, far, len(apart) - shared, apart.view(np.int64)), schema)], schema=schema)
    return run


def signature_distance(a: str, b: str) -> Column:
    """How many 16-bit symbols differ between the signatures of two aliased rows."""
    total = F.lit(0)
    for i in range(SYMBOLS):
        mask = F.lit(int(np.uint64(0xFFFF << 16 * (i % 4)).astype(np.int64)))
        lane = f"s{i // 4}"
        differs = F.col(f"{a}.{lane}").bitwiseXOR(F.col(f"{b}.{lane}")).bitwiseAND(mask) != 0
        total = total + differs.cast("int")
    return total


def may_share_enough(percent: int) -> Column:
    """Whether the aliased rows x and y can be similar if ``shingle`` is the first difference from the centre that they share.

    Similar sets differ in at most k (|x| + |y|) shingles, k = (100 - percent) / (100 + percent).  These are the differences
    from the centre that only one of them has.  All shared ones have this ``rank`` or a later one, of ``total`` in all.
    """
    return F.expr(f"""{100 + percent} * (x.total + y.total - 2 * (1 + least(x.total - x.rank, y.total - y.rank)))
                      <= {100 - percent} * (x.n_shingles + y.n_shingles)""")


def group_near_duplicates(docs: DataFrame, percent: int = 75, words_per_shingle: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` of the union; component_id is the smallest doc_id reachable over links.
    Texts without words are linked with nothing.  Rows without a doc_id are
    not compared and kept, with a NULL component.  Rows repeating a doc_id are one document.
    """
    staging = Staging(docs.sparkSession, "near-dedup")
    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = f"doc_id long, n_shingles long, digest long, {SIGNATURE}"
    described = staging.write("described", rows.mapInArrow(describe_sets(words_per_shingle), schema))
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same_set = ["n_shingles", "digest"]
    lanes = [f"s{i}" for i in range(LANES)]
    nodes = staging.write("nodes", filled.groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), *[F.first(lane).alias(lane) for lane in lanes]))

    keys = staging.write("keys", nodes.select("node", *lanes).mapInArrow(chunk_keys, "key long, node long"))
    buckets = staging.write("buckets", keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
                            .mapInArrow(stream_buckets, "key long, node long, first_node long, edge boolean"))
    staging.drop("keys")
    signatures = nodes.select("node", "n_shingles", *lanes)
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    # Sets of very different sizes cannot be similar enough, whatever they share.
    near = (signature_distance("x", "y") <= MAX_DISTANCE) & (100 * F.least(x, y) >= percent * F.greatest(x, y))

    def compared(pairs: DataFrame, name: str, mapper, schema: str) -> DataFrame:
        """What ``mapper`` finds in the texts of the pairs (a, b), staged."""
        pairs = staging.write(f"{name}-pairs", pairs)
        ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        wanted = staging.write(f"{name}-texts", rows.where("doc_id IS NOT NULL").join(ends, "doc_id", "left_semi"))
        both = (pairs.join(wanted.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(wanted.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b"))
        found = staging.write(name, both.mapInArrow(mapper(words_per_shingle, percent), schema))
        staging.drop(f"{name}-pairs", f"{name}-texts")
        return found

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The candidate pairs (a, b) confirmed on full sets, staged."""
        return compared(pairs, name, confirm, "a long, b long")

    def close_pairs(pairs: DataFrame) -> DataFrame:
        """Of pairs (node, centre), those with close signatures, as (a, b, distance)."""
        return (pairs.join(signatures.alias("x"), F.col("x.node") == pairs["node"])
                .join(signatures.alias("y"), F.col("y.node") == F.col("centre")).where(near)
                .select(F.col("x.node").alias("a"), F.col("centre").alias("b"),
                        signature_distance("x", "y").alias("distance")))

    def still_open(groups: DataFrame, name: str) -> DataFrame:
        """Bucket rows (key, node, group) of buckets that hold several groups; ``groups`` maps nodes to groups."""
        labelled = staging.write(f"{name}-labelled", members.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")))
        several = (labelled.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                   .where("low < high").select("key"))
        return staging.write(name, labelled.join(several, "key"))

    members = buckets.select("key", "node").distinct()
    # A bucket cut by partition bounds has several first nodes; all its rows go to the smallest one.
    cut = buckets.where("edge").groupBy("key").agg(F.min("first_node").alias("smallest"))
    stars = (buckets.join(cut, "key", "left").select("node", F.coalesce("smallest", "first_node").alias("centre"))
             .where("node != centre").distinct())
    links = linked(close_pairs(stars).select("a", "b"), "first-links")
    # A group is a set of nodes known to be linked; it need not be a whole component yet.
    groups = staging.write("groups", links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("group")))

    apart = still_open(groups, "apart")
    order = F.xxhash64("key", "node")
    centres = apart.groupBy("key").agg(F.min_by(F.struct(F.col("node").alias("centre"), F.col("group").alias("other")),
                                                order).alias("c")).select("key", "c.*")
    tries = close_pairs(apart.join(centres, "key").where(F.col("group") != F.col("other"))
                        .select("node", "centre").distinct())
    nearest = tries.groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b"))
    second = linked(nearest, "second-links")
    groups = staging.write("more-groups", connected_components(links.unionByName(second), staging, "linked")
                           .withColumnRenamed("component", "group"))

    remaining = still_open(groups, "remaining")
    # The centre is the document with most links, so that others differ from it little and each in its own way.
    popular = links.unionByName(second).select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    around = remaining.join(popular, "node", "left").groupBy("key").agg(
        F.min("node").alias("smallest"),
        F.max_by("node", F.struct(F.coalesce("count", F.lit(0)), -F.col("node"))).alias("centre"))
    varied = staging.write("varied", remaining.join(around, "key"))
    # The smallest document was compared with all others at first; the rest needs two groups to be worth comparing.
    several = (varied.where("node != smallest").groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("key"))
    spokes = varied.where("node != centre").join(several, "key").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    unlike = compared(spokes.distinct(), "differences", differences,
                      "node long, centre long, far boolean, enough long, shingles array<long>")
    each = unlike.join(groups, "node", "left").select(
        "node", F.coalesce("group", "node").alias("group"), "centre", "far", "enough", F.size("shingles").alias("total"),
        F.explode("shingles").alias("shingle"))
    # A difference that only one document has cannot be shared; it still counts among the rarest.
    often = each.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    document = Window.partitionBy("centre", "node")
    shared = staging.write("shared-differences", each.join(often, ["centre", "shingle"]).withColumn(
        "rank", F.row_number().over(document.orderBy("times", "shingle")) + F.col("total")
        - F.count(F.lit(1)).over(document)).select("centre", "shingle", "node", "group", "far", "total", "rank",
                                                   F.expr("rank <= enough AS rare")).where("far OR rare"))
    # A passage gives many differences with the same holders, of which one is enough; without two groups it shows nothing new.
    holders = (shared.groupBy("centre", "shingle").agg(
        F.count(F.lit(1)).alias("times"), F.sum(F.xxhash64("node", "far", "rare").cast("decimal(20,0)")).alias("holders"),
        F.min("group").alias("low"), F.max("group").alias("high"), F.bool_or("far").alias("asks"), F.bool_or("rare").alias("answers"))
        .where("low < high AND asks AND answers").groupBy("centre", "times", "holders").agg(F.min("shingle").alias("shingle"))
        .select("centre", "shingle"))
    telling = staging.write("telling-differences", shared.join(holders, ["centre", "shingle"]).join(signatures, "node"))
    crossing = (telling.where("far").alias("x").join(telling.where("rare").alias("y"), ["centre", "shingle"])
                .where(F.expr("x.group != y.group AND (x.node > y.node OR NOT y.far)") & may_share_enough(percent) & near)
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    third = linked(crossing, "third-links")
    around_centres = unlike.where("NOT far").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    every = links.unionByName(second).unionByName(third).unionByName(around_centres)
    final = connected_components(every, staging, "all")

    groups = nodes.select(*same_set, "node").join(final, "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component_id"))
    return (described.select("doc_id", *same_set).join(groups, same_set, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.75 or more."""
    return group_near_duplicates(read_table(spark, source_dir, "documents"))
