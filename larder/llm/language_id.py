"""Identify the language of texts with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds
(multiplies) its letters' vectors, each permuted (rotated) by its place in the
n-gram, and a text's vector bundles (adds) the vectors of all its n-grams.  A language's
prototype bundles the texts known to be in that language.  The predicted
language is the prototype with the highest cosine.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.shared import read_table, texts

UNDETERMINED = "und"
DIMENSIONS = 512
#: Letter classes: 0 is any run of non-letters, 1-26 are a-z, the others share the remaining classes.
CLASSES = 64
TEXTS_AT_ONCE = 256


@functools.cache
def letter_classes() -> np.ndarray:
    """The class of every code point: its lower-case letter, or 0."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(len(table)):
        char = chr(point)
        if char.isalpha():
            lower = ord(char.lower()[0])
            table[point] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (CLASSES - 27)
    return table


@functools.cache
def placed_letters() -> np.ndarray:
    """Letter vectors for each of the three places of an n-gram: rotated by two, one and no steps."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (CLASSES, DIMENSIONS))
    return np.stack([np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters])


def text_vectors(batch: list[str]) -> np.ndarray:
    """One bundled n-gram vector per text; all zero for texts without letters."""
    points = np.frombuffer("\n".join(["", *batch, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    classes = letter_classes()[points]
    ends = np.cumsum([len(text) + 1 for text in batch])
    places = np.flatnonzero((classes > 0) | np.r_[True, classes[:-1] > 0])
    letters = classes[places].astype(np.int64)
    middle = np.flatnonzero(letters[1:-1] > 0) + 1
    grams = (letters[middle - 1] * CLASSES + letters[middle]) * CLASSES + letters[middle + 1]
    owners = np.searchsorted(ends, places[middle], side="left")
    seen = np.zeros(CLASSES ** 3, bool)
    seen[grams] = True
    distinct = np.flatnonzero(seen)
    column = np.cumsum(seen) - 1
    first, second, third = distinct // CLASSES ** 2, distinct // CLASSES % CLASSES, distinct % CLASSES
    place = placed_letters()
    bound = (place[0][first] * place[1][second] * place[2][third]).astype(np.float32)
    counts = np.bincount(owners * len(distinct) + column[grams], minlength=len(batch) * len(distinct))
    return counts.reshape(len(batch), -1).astype(np.float32) @ bound


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero."""
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length == 0, 1, length)


def learn_prototypes(docs: DataFrame, per_language: int = 1000) -> dict[str, np.ndarray]:
    """Language prototypes from at most ``per_language`` labelled texts of each language.

    The texts are those with the smallest hash of their id, so the choice is random but stable.  Spark limits
    up to 1,000 rows of a language before it gathers them.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    order = F.xxhash64(F.lit("prototype"), "doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    chosen = (known.select("doc_id", "lang", order.alias("order")).withColumn("rank", rank)
              .where(F.col("rank") <= per_language).select("doc_id").distinct())
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def bundle(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            languages, rows = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                vectors = unit(text_vectors(rows[at:at + TEXTS_AT_ONCE]))
                for language, vector in zip(languages[at:], vectors):
                    total[language] = total.get(language, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.string()),
             pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], names=["lang", "vector"])

    sums: dict[str, np.ndarray] = {}
    parts = sample.select("lang", "text").mapInArrow(bundle, "lang string, vector array<double>")
    # One vector per language and task, summed over tasks before it is collected: one row per language.
    flat = parts.select("lang", F.posexplode("vector").alias("i", "x")).groupBy("lang", "i").agg(F.sum("x").alias("x"))
    for row in flat.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).collect():
        sums[row["lang"]] = np.array([x["x"] for x in row["v"]])
    return {language: unit(sums[language]) for language in sorted(sums)}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray], *keep: Column | str,
                       keep_text: bool = False) -> DataFrame:
    """doc_id, ``keep``, lang_pred and score (the cosine, at least 0) of every text, and the text if asked for.

    NULL, empty and letterless texts are ``und`` with score 0, as is every text if no prototype is given.
    Ties go to the first language in alphabetical order.
    """
    rows = texts(docs, *keep)
    dropped = () if keep_text else ("text",)
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS)]).astype(np.float32).T

    def predict(batches):
        for batch in batches:
            chosen, scores = [], []
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                vectors = text_vectors(batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist())
                cosines = unit(vectors) @ matrix
                cosines[:, -1] = np.where(vectors.any(axis=1), -2, 2)
                best = cosines.argmax(axis=1)
                known = best < len(prototypes)
                chosen.extend(names[best])
                scores.extend(np.where(known, cosines[np.arange(len(best)), best], 0).clip(0, 1).astype(float))
            rest = [n for n in batch.schema.names if n not in dropped]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(rest).columns, pa.array(chosen, pa.string()), pa.array(scores, pa.float64())],
                names=[*rest, "lang_pred", "score"])

    schema = rows.drop(*dropped).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return rows.mapInArrow(predict, schema)


def held_out(share: int = 4, remainder: int = 2) -> Column:
    """Documents kept out of learning: a quarter, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    return identify_languages(docs, learn_prototypes(docs.where(~held_out())), held_out().alias("held_out"))
