"""Fingerprints whose likeness follows the edit distance of whole texts.

Every text is stretched by the same random walk: at output place j a character
is written, and a random bit shared by all texts, depending on j and the
character, says whether the walk moves on to the next character.  After an
edit the walks of two texts soon meet again, so a small edit distance becomes
a small Hamming distance.  The fingerprint samples places of the stretched text,
sparser for longer texts but always from nested sets of places.  Likeness is
the share of equal samples.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.near_dedup import stream_buckets
from larder.llm.shared import Staging, keyed_texts, read_table

SAMPLES = 256
PERIOD = 4096
CLASSES = 64
TEXTS_AT_ONCE = 2000
#: Below this many unfinished texts, plain loops are faster than array steps.
FEW = 16
#: Bands of a fingerprint at one level, and samples in a band.
BANDS = 24
BAND = 8
#: Samples of a fingerprint that bands may draw from; it seldom has more than 300.
BANDED = 512


@functools.cache
def stays() -> np.ndarray:
    """For each character class and place (modulo PERIOD): how many places the walk writes that character."""
    moves = np.random.default_rng(11).random((CLASSES, PERIOD)) < 0.5
    moves[:, -1] = True
    places = np.where(moves, np.arange(PERIOD), PERIOD)
    next_move = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]
    return (next_move - np.arange(PERIOD) + 1).astype(np.int32).ravel()


@functools.cache
def sampled_places(level: int, size: int) -> np.ndarray:
    """Places below ``size`` that are sampled at ``level``: one in 2**level, a subset of each lower level's."""
    place = np.arange(size, dtype=np.uint64)
    with np.errstate(over="ignore"):
        mixed = (place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.flatnonzero((mixed >> np.uint64(64 - level)) == 0 if level else np.ones(size, bool))


def places_below(level: int, end: int) -> np.ndarray:
    """The sampled places of a stretched text that ends at ``end``."""
    places = sampled_places(level, 1 << max(12, int(end).bit_length()))
    return places[:np.searchsorted(places, end)]


def stretch(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character classes of all texts in a row, the place where each character is first written, and text bounds.

    Each text has one more entry for the place after its end.  All texts walk side by side, longest first.
    """
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    classes = (points % CLASSES).astype(np.int32)
    bounds = np.r_[0, np.cumsum([len(text) + 1 for text in texts])]
    lengths = np.diff(bounds) - 1
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = bounds[:-1][order], lengths[order]
    table, rows = stays(), classes * PERIOD
    written = np.zeros(len(points), np.int32)
    place = np.zeros(len(texts), np.int32)
    active = np.searchsorted(-sorted_lengths, -np.arange(1, int(lengths.max(initial=0)) + 1), side="right")
    common = int(np.searchsorted(-active, -FEW, side="right"))
    for k in range(common):
        n = active[k]
        at = starts[:n] + k
        place[:n] += table[rows[at] + (place[:n] & (PERIOD - 1))]
        written[at + 1] = place[:n]
    table = table.tolist() if len(active) > common else []
    for text in range(active[common] if len(active) > common else 0):
        now, begin, end = int(place[text]), starts[text] + common, starts[text] + sorted_lengths[text]
        found = []
        for row in rows[begin:end].tolist():
            now += table[row + (now & (PERIOD - 1))]
            found.append(now)
        written[begin + 1:end + 1] = found
    written[starts] = 0
    return classes, written, bounds


def fingerprints(texts: list[str]) -> list[str]:
    """A level digit pair, then one hexadecimal digit per sampled place; empty texts have no samples."""
    out = []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        classes, written, bounds = stretch(texts[at:at + TEXTS_AT_ONCE])
        for begin, end in zip(bounds[:-1], bounds[1:]):
            length = int(written[end - 1])
            level = max(0, math.ceil(math.log2(length / SAMPLES))) if length else 0
            places = places_below(level, length)
            char = begin + np.searchsorted(written[begin:end], places, side="right") - 1
            digit = (classes[char] * 40503 + places * 2654435761 >> 7) & 15
            out.append(f"{level:02x}" + bytes(np.where(digit < 10, 48, 87) + digit).translate(None, b"\0").decode())
    return out


def at_level(print_: str, level: int) -> np.ndarray:
    """A fingerprint's digits at the places that ``level``, its own or a sparser one, samples too."""
    own, digits = int(print_[:2], 16), np.frombuffer(print_[2:].encode(), np.uint8)
    if own == level or not len(digits):
        return digits
    # A sample's place is the n-th place of its own level; keep those that the sparser level has too.
    places = sampled_places(own, 1 << max(12, (len(digits) + 64 << own + 1).bit_length()))[:len(digits)]
    return digits[np.searchsorted(places, places_below(level, int(places[-1]) + 1))]


def likeness(one: str, other: str) -> float:
    """Share of equal samples (0 to 1) at the places both fingerprints sample; places past an end differ."""
    if one == other:
        return 1.0
    level = max(int(one[:2], 16), int(other[:2], 16))
    parts = [at_level(one, level), at_level(other, level)]
    shorter = min(map(len, parts))
    longer = max(map(len, parts))
    return float((parts[0][:shorter] == parts[1][:shorter]).sum() / longer) if longer else 0.0


@functools.cache
def band_places() -> np.ndarray:
    """For each number of samples up to BANDED, which sample each draw of each band takes.

    A draw takes the sample that comes first in a random order of its own, so texts of nearly equal length draw alike.
    """
    ranks = np.random.default_rng(13).random((BANDED, BANDS * BAND))
    first = np.where(ranks == np.minimum.accumulate(ranks), np.arange(BANDED)[:, None], 0)
    return np.maximum.accumulate(first)


def bands(print_: str) -> np.ndarray:
    """Keys of bands of randomly drawn samples, at the fingerprint's own level and at the next sparser one.

    Texts of nearly equal length are at most one level apart, so they share a level.  As draws are spread over
    the whole text, a passage that many texts share does not bring them together.
    """
    keys = []
    for level in (int(print_[:2], 16), int(print_[:2], 16) + 1):
        digits = at_level(print_, level).astype(np.int64)
        digits = np.where(digits < 97, digits - 48, digits - 87)
        run = np.zeros(BANDS, np.int64)
        if len(digits):
            drawn = digits[band_places()[min(len(digits), BANDED) - 1]]
            run = drawn.reshape(BANDS, BAND) @ (1 << 4 * np.arange(BAND))
        keys.append(level << 56 | np.arange(BANDS) << 40 | run)
    return np.concatenate(keys)


def edit_towards(text: str, following: str) -> str:
    """The text with its second half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
          "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
#: What a partition leaves open: its first text, and its last one, which the next partition's first text follows.
SEAM = {"task": pa.int32(), "first_text": pa.string(), "last_id": pa.int64(), "last_text": pa.string()}
RESULT_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def compare_with_next(doc_ids: list, rows: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprint each text, its edited text and the text that follows it."""
    chained = all(a is b for a, b in zip(rows[1:], following))
    own = fingerprints([*rows, following[-1]] if chained else rows)
    after = own[1:] if chained else fingerprints(following)
    edited = [edit_towards(a, b) for a, b in zip(rows, following)]
    prints = fingerprints(edited)
    columns = [pa.array(doc_ids, pa.int64()), pa.array(list(map(len, rows)), pa.int64()),
               pa.array([hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited]),
               pa.array(own[:len(rows)]), pa.array(prints), pa.array(list(map(likeness, own, prints)), pa.float64()),
               pa.array(list(map(likeness, own, after)), pa.float64())]
    return pa.RecordBatch.from_arrays(columns, names=list(RESULT))


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edit towards the next document, in descending doc_id.

    The last document is followed by the first.  Texts are range-partitioned once and streamed in
    order; a partition's last text meets the next partition's first one in a
    small join.  NULL texts are empty; rows without a doc_id come last; rows repeating a doc_id are ordered by text hash.
    """
    staging = Staging(docs.sparkSession, "fingerprints")
    order = [F.desc_nulls_last("doc_id"), F.asc("text_key")]
    schema = RESULT_SCHEMA + ", task int, first_text string, last_id long, last_text string"

    def stream(batches):
        task = TaskContext.get().partitionId()
        held_id = held = first = None
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids, rows = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
                if held is None:
                    first = rows[0]
                else:
                    ids, rows = [held_id, *ids], [held, *rows]
                held_id, held = ids[-1], rows[-1]
                if len(rows) > 1:
                    done = compare_with_next(ids[:-1], rows[:-1], rows[1:])
                    yield pa.RecordBatch.from_arrays(
                        [*done.columns, *[pa.nulls(done.num_rows, t) for t in SEAM.values()]], names=[*RESULT, *SEAM])
        if held is not None:
            seam = [pa.array([value], kind) for value, kind in zip((task, first, held_id, held), SEAM.values())]
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, t) for t in RESULT.values()], *seam],
                                             names=[*RESULT, *SEAM])

    rows = keyed_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    streamed = staging.write("streamed", rows.repartitionByRange(*order).sortWithinPartitions(*order)
                             .mapInArrow(stream, schema))
    seams = streamed.where("task IS NOT NULL")
    # One narrow row per partition: which partition follows which, the last one being followed by the first.
    every = Window.orderBy("task")
    links = (seams.select("task").withColumn("following", F.lead("task").over(every))
             .withColumn("following", F.coalesce("following", F.min("task").over(Window.partitionBy()))))
    firsts = seams.select(F.col("task").alias("following"), F.col("first_text").alias("following_text"))
    pairs = (seams.select("task", "last_id", "last_text").join(links, "task").join(firsts, "following")
             .select("last_id", "last_text", "following_text"))

    def close(batches):
        for batch in batches:
            if batch.num_rows:
                yield compare_with_next(*(batch.column(c).to_pylist() for c in batch.schema.names))

    return (streamed.where("task IS NULL").select(*RESULT)
            .unionByName(pairs.mapInArrow(close, RESULT_SCHEMA)))


def links_between_groups(level: int, prints: list[str], groups: list[int], min_likeness: float) -> list[tuple[int, int]]:
    """Places (i, j) of near fingerprints that join groups, enough to join all groups of a bucket that hold near ones.

    The members of the largest group are only compared with the others, and groups once joined are one.
    """
    # Two texts are compared at the sparser of their levels, which is the band's or the one below it.
    dense = np.array([int(p[:2], 16) < level for p in prints])
    tables = {}
    for at in {level, level - int(dense.any())}:
        parts = [at_level(p, at) if int(p[:2], 16) <= at else np.zeros(0, np.uint8) for p in prints]
        sizes = np.array(list(map(len, parts)))
        tables[at] = np.zeros((len(prints), sizes.max()), np.uint8), sizes
        for row, part in zip(tables[at][0], parts):
            row[:len(part)] = part
    group = np.unique(groups, return_inverse=True)[1]
    found = []
    for i in np.flatnonzero(group != np.bincount(group).argmax()).tolist():
        for at, those in ((level - 1, dense), (level, ~dense)) if dense[i] else ((level, np.True_),):
            others = np.flatnonzero(those & (group != group[i]))
            digits, sizes = tables[at]
            equal = ((digits[others] == digits[i]) & (digits[i] > 0)).sum(axis=1)
            near = others[equal >= min_likeness * np.maximum(sizes[others], sizes[i])]
            for joined, first in zip(*np.unique(group[near], return_index=True)):
                found.append((i, int(near[first])))
                group[group == joined] = group[i]
    return found


def near_groups(prints: DataFrame, min_likeness: float = 0.8) -> DataFrame:
    """fingerprint and near_group: the smallest doc_id reachable over fingerprints at least ``min_likeness`` alike.

    ``prints`` has doc_id and fingerprint; rows without a doc_id are left out, repeated rows count once.  Only
    fingerprints that share a band are compared.  Each is first compared with the smallest of its bucket; only
    buckets that then still hold several groups are searched for links between these.
    """
    staging = Staging(prints.sparkSession, "near-fingerprints")
    held = staging.write("prints", prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))

    def cut(batches):
        for batch in batches:
            if batch.num_rows:
                keys = [bands(p) for p in batch.column("fingerprint").to_pylist()]
                owners = np.repeat(batch.column("node").to_numpy(), list(map(len, keys)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(owners)], names=["key", "node"])

    def verify(batches):
        for batch in batches:
            one, other = batch.column("one").to_pylist(), batch.column("other").to_pylist()
            near = pa.array([likeness(*pair) >= min_likeness for pair in zip(one, other)], pa.bool_())
            yield batch.select(["a", "b"]).filter(near)

    def search(batches):
        def rows():
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in ("key", "node", "group", "fingerprint")))

        for key, members in itertools.groupby(rows(), key=lambda row: row[0]):
            _, nodes, groups, own = zip(*members)
            links = links_between_groups(key >> 56, own, groups, min_likeness)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in side], pa.int64()) for side in zip(*links)],
                                                 names=["a", "b"])

    buckets = staging.write("buckets", held.mapInArrow(cut, "key long, node long").repartitionByRange("key", "node")
                            .sortWithinPartitions("key", "node")
                            .mapInArrow(stream_buckets, "key long, node long, first_node long, edge boolean"))
    # A bucket cut by partition bounds has several first nodes; all its rows go to the smallest one.
    parted = buckets.where("edge").groupBy("key").agg(F.min("first_node").alias("smallest"))
    stars = (buckets.join(parted, "key", "left").select(F.col("node").alias("a"), F.coalesce("smallest", "first_node").alias("b"))
             .where("a != b").distinct())
    links = staging.write("links", stars.join(held.select(F.col("node").alias("a"), F.col("fingerprint").alias("one")), "a")
                          .join(held.select(F.col("node").alias("b"), F.col("fingerprint").alias("other")), "b")
                          .mapInArrow(verify, "a long, b long"))
    groups = connected_components(links, staging, "first").withColumnRenamed("component", "group")
    members = staging.write("members", buckets.join(groups, "node", "left").select(
        "key", "node", F.coalesce("group", "node").alias("group")))
    # Buckets with the same members are searched once.
    several = (members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("size"),
                                          F.bit_xor(F.xxhash64("node")).alias("content"))
               .where("low < high").groupBy(F.shiftright("key", 56), "size", "content").agg(F.min("key").alias("key")).select("key"))
    more = staging.write("more-links", members.join(several, "key").join(held, "node").repartition("key")
                         .sortWithinPartitions("key").mapInArrow(search, "a long, b long"))
    final = connected_components(links.unionByName(more), staging, "all")
    return held.join(final, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("near_group"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, their likeness to an edited copy and to the next document, and their near group."""
    found = fingerprint_neighbours(read_table(spark, source_dir, "documents"))
    groups = near_groups(found.select("doc_id", "fingerprint"))
    return found.join(groups, "fingerprint", "left").select(*RESULT, "near_group")
