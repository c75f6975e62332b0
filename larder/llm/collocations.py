"""Find phrases whose words belong together, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Single words are counted from the start.  A longer
phrase is counted from the scan after which both phrases that it holds, without its last and without its first
word, have reached the threshold, and for one full cycle.  So phrases of different lengths
are counted in the same scans, and nearly all that are rare are never counted.

Which phrases have reached the threshold is told to the tasks by a bitmap of fixed size.  Two phrases may share
a bit; then some rare phrases are counted too, which changes no result.  Phrases are known by 64-bit hashes,
into which the language is mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.bitmaps import empty_bitmap, in_bitmap, to_bitmap
from larder.llm.hashing import BASE, BYTE_VALUES, LOWER, SpanHashes, blocks, mix
from larder.llm.shared import Staging, read_table

LONGEST = 5
SHARDS = 3
CHUNK_WORDS = 1 << 20
IS_SPACE = np.isin(np.arange(256), [9, 32])
ENDS_PIECE = np.isin(np.arange(256), [10, 11, 12, 13, *b".,;:!?"])
#: Phrases are named from this many growing parts of the texts before all are read.
NAMING_STEPS = 6
#: Candidates of one language are first ranked in this many parts.
RANKING_PARTS = 64


def split_words(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes of all texts in a row, the words' starts and ends, their pieces, and each text's first word."""
    data = LOWER[np.frombuffer(b"\n".join([*rows, b""]), np.uint8)]
    cut = ENDS_PIECE[data]
    edges = np.flatnonzero(np.diff(~(cut | IS_SPACE[data]), prepend=False))
    starts, ends = edges[::2], edges[1::2]
    texts = np.searchsorted(starts, np.cumsum([0, *[len(row) + 1 for row in rows]]))
    return data, starts, ends, np.cumsum(cut)[starts], texts


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The hash of each word in its text's language, never 0."""
    hashes = SpanHashes(BYTE_VALUES[data]).of(starts, ends)
    return np.maximum(mix(hashes ^ np.repeat(keys, np.diff(texts))), np.uint64(1))


def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of each text as bytes, with a zero after each piece."""
    for batch in batches:
        rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
        keys = batch.column("lang_key").to_numpy().view(np.uint64)
        for start, end in blocks(rows):
            data, starts, ends, pieces, texts = split_words(rows[start:end])
            places = np.arange(len(starts)) + np.cumsum(np.diff(pieces, prepend=pieces[:1]) != 0)
            sequence = np.zeros(len(starts) + 1 + int((np.diff(pieces) != 0).sum()), np.uint64)
            sequence[places] = word_hashes(data, starts, ends, texts, keys[start:end])
            packed = [sequence[places[a]:places[b - 1] + 2].tobytes() if b > a else b"" for a, b in zip(texts, texts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(start, end - start), pa.array(np.diff(texts)), pa.array(packed, pa.binary())],
                names=["lang", "n_words", "words"])


def extend(phrases: np.ndarray, words: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the phrases of ``size`` words at ``places``, from those one word shorter."""
    return mix(phrases[places] * np.uint64(BASE) + words[places + size - 1])


def count_phrases(frequent: np.ndarray, settled: np.ndarray, count_words: bool):
    """Arrow mapper from word hashes to counts of the phrases that are due in this scan.

    Due are phrases whose parts are all in ``frequent``, but not all in ``settled``, which is how
    ``frequent`` was one cycle ago: those have been counted in every shard.
    """
    def counts(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        def counted(size, places, hashes):
            phrases, first, times = np.unique(hashes, return_index=True, return_counts=True)
            return size, phrases, places[first], times

        places = np.flatnonzero(words)
        if count_words:
            yield counted(1, places, words[places])
        phrases = words
        now, before = (np.zeros(len(words), bool) for _ in range(2))
        now[places], before[places] = in_bitmap(frequent, words[places]), in_bitmap(settled, words[places])
        for size in range(2, LONGEST + 1):
            active = now[:-1] & now[1:]
            due = active & ~(before[:-1] & before[1:])
            places = np.flatnonzero(active)
            if not len(places):
                return
            longer = np.zeros(len(words), np.uint64)
            longer[places] = extend(phrases, words, places, size)
            chosen = np.flatnonzero(due)
            yield counted(size, chosen, longer[chosen])
            phrases, old = longer, before
            now, before = (np.zeros(len(words), bool) for _ in range(2))
            now[places] = in_bitmap(frequent, phrases[places])
            before[places] = old[places] & old[places + 1] & in_bitmap(settled, phrases[places])

    def run(batches):
        for batch in batches:
            texts = batch.column("words").to_pylist()
            for start, end in blocks(texts, 8 * CHUNK_WORDS):
                words = np.frombuffer(b"".join(texts[start:end]), np.uint64)
                bounds = np.cumsum([len(text) // 8 for text in texts[start:end]])
                for size, phrases, places, times in counts(words):
                    rows = np.searchsorted(bounds, places, side="right") + start
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("lang").take(pa.array(rows)), pa.array(np.full(len(phrases), size, np.int32)),
                         pa.array(phrases.view(np.int64)), pa.array(times)], names=["lang", "size", "phrase", "n"])
    return run


def name_phrases(listed: np.ndarray):
    """Arrow mapper from texts to the phrases of two words or more in ``listed``, once in a task.

    ``head`` and ``tail`` are the phrases without the last and without the first word.
    """
    names = ["phrase", "size", "head", "tail", "text"]

    def run(batches):
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            rows = [text.encode("utf-8", "surrogatepass") for text in batch.column("text").to_pylist()]
            keys = batch.column("lang_key").to_numpy().view(np.uint64)
            for start, end in blocks(rows):
                data, starts, ends, pieces, texts = split_words(rows[start:end])
                words = phrases = word_hashes(data, starts, ends, texts, keys[start:end])
                found = []
                for size in range(2, LONGEST + 1):
                    places = np.flatnonzero(pieces[size - 1:] == pieces[:len(pieces) - size + 1])
                    longer = np.zeros(len(words), np.uint64)
                    longer[places] = extend(phrases, words, places, size)
                    places = places[in_bitmap(listed, longer[places])]
                    hashes, first = np.unique(longer[places], return_index=True)
                    new = ~np.isin(hashes, seen)
                    hashes, places = hashes[new], places[first[new]]
                    found.append(hashes)
                    texts_found = [b" ".join(data[a:b].tobytes() for a, b in zip(starts[p:p + size], ends[p:p + size]))
                                   .decode("utf-8", "surrogatepass") for p in places]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(np.full(len(hashes), size, np.int32)),
                         pa.array(phrases[places].view(np.int64)), pa.array(phrases[places + 1].view(np.int64)),
                         pa.array(texts_found, pa.string())], names=names)
                    phrases = longer
                seen = np.concatenate([seen, *found])
    return run


def count_frequent_phrases(words: DataFrame, staging: Staging, threshold: int, shards: int) -> DataFrame:
    """lang, size, phrase and n of all phrases that occur ``threshold`` times or more."""
    frequent = [empty_bitmap()]  # as it was before each scan
    counters, scan, changed = None, 0, 0
    while scan < changed + shards:
        settled = frequent[max(0, scan - shards)]
        counts = (words.where(F.col("shard") == scan % shards).select("lang", "words")
                  .mapInArrow(count_phrases(frequent[scan], settled, scan < shards), "lang string, size int, phrase long, n long")
                  .withColumn("since", F.lit(scan)))
        if counters is not None:
            counts = counts.unionByName(counters)
        # A phrase that has been counted for a whole cycle and stayed rare is forgotten.
        counters = staging.write(f"counters-{scan}", counts.groupBy("lang", "size", "phrase").agg(
            F.sum("n").alias("n"), F.min("since").alias("since")).where((F.col("n") >= threshold) | (F.col("since") > scan - shards + 1)))
        if scan:
            staging.drop(f"counters-{scan - 1}")
        bitmap = to_bitmap(counters.where((F.col("n") >= threshold) & (F.col("size") < LONGEST)), F.col("phrase"))
        scan += 1
        if (bitmap != frequent[-1]).any():
            changed = scan
        frequent.append(bitmap)
    return counters.where(F.col("n") >= threshold).select("lang", "size", "phrase", "n")


def name_frequent_phrases(rows: DataFrame, found: DataFrame, staging: Staging) -> DataFrame:
    """phrase, size, head, tail and text of every phrase of two words or more in ``found``.

    A frequent phrase is met in a small part of the texts.  So growing random parts are read, each for the phrases still
    without a name, and all texts only for the last few.  That way a phrase is named by a few tasks, not by all.
    """
    left, named = found.where("size > 1").select("phrase"), None
    for step in range(NAMING_STEPS, -1, -1):
        part = rows.where(F.rand(step) < 4.0 ** -step) if step else rows
        names = staging.write(f"names-{step}", part.mapInArrow(
            name_phrases(to_bitmap(left, F.col("phrase"))), "phrase long, size int, head long, tail long, text string").distinct())
        left = staging.write(f"left-{step}", left.join(names, "phrase", "left_anti"))
        named = names if named is None else named.unionByName(names)
    return named.distinct()


def score_phrases(found: DataFrame, names: DataFrame, totals: DataFrame, staging: Staging) -> DataFrame:
    """Candidates of two words or more with their lowest-scoring cut, without those that a longer one replaces."""
    shorter = found.where("size = 1").select("phrase", "n", F.expr("array()").cast("array<long>").alias("firsts"),
                                             F.expr("array()").cast("array<long>").alias("rests"))
    named = found.select("lang", "phrase", "n").join(names, "phrase")
    levels = []
    for size in range(2, LONGEST + 1):
        head = shorter.select(F.col("phrase").alias("head"), F.concat("firsts", F.array("n")).alias("firsts"))
        tail = shorter.select(F.col("phrase").alias("tail"), F.concat(F.array("n"), "rests").alias("rests"))
        shorter = staging.write(f"phrases-{size}", named.where(F.col("size") == size).join(head, "head").join(tail, "tail"))
        levels.append(shorter)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    # If any longer phrase is as frequent, so is one that is longer by one word.
    longer = phrases.select(F.explode(F.array("head", "tail")).alias("phrase"), "n").groupBy("phrase").agg(
        F.max("n").alias("longer"))
    kept = phrases.join(longer, "phrase", "left").where("longer IS NULL OR longer < n").join(
        totals, "lang")
    cut = F.expr("""array_min(transform(sequence(0, size - 2), k -> named_struct(
        'score', (cast(1000 * n as decimal(19)) * cast(total as decimal(19)))
                 div (cast(firsts[k] as decimal(19)) * cast(rests[k] as decimal(19))),
        'k', k, 'l', firsts[k], 'r', rests[k])))""")
    return kept.withColumn("cut", cut).select(
        "lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def mine_collocations(docs: DataFrame, threshold: int = 100, most: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``most`` best phrases of two to five words in each language of ``docs`` (text, lang).

    Texts are cut at line ends and ``. , ; : ! ?`` and then at spaces and tabs, with A-Z lower-cased; phrases do not cross a cut.
    A phrase with at least ``threshold`` occurrences is a candidate unless a longer one that holds it is as frequent.
    Its score is 1000 a n / (l r), rounded down, for the cut into two parts that gives least (of
    equal ones the first): a, l and r are the occurrences of phrase, first and second part, n all words
    of the language.  ``rank`` orders by score, then a, both falling, then phrase.

    A NULL text is empty, a NULL lang is ``und``.  Every row counts, repeated ones too; an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "collocations")
    lang = F.coalesce("lang", F.lit("und"))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = rows.mapInArrow(hash_texts, "lang string, n_words long, words binary")
    words = staging.write("words", hashed.withColumn("shard", (F.monotonically_increasing_id() % shards).cast("int")), "shard")
    found = staging.write("found", count_frequent_phrases(words, staging, threshold, shards))
    named = name_frequent_phrases(rows, found, staging)
    totals = words.groupBy("lang").agg(F.sum("n_words").alias("total"))
    scored = staging.write("scored", score_phrases(found, staging.write("named", named), totals, staging))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    first = (scored.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
             .where(F.col("rank") <= most))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def corpus_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of all documents."""
    return mine_collocations(read_table(spark, source_dir, "documents"))
