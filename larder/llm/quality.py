"""Keep documents whose statistics look like good text.

A few fixed rules reject texts that are too short or repeat themselves.  The
rest is judged by gradient-boosted trees over the documents' statistics,
learned from labelled documents.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from larder.llm.shared import Staging, read_table, texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines"]
STATISTICS_SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
#: The judged ratios, and whether more of them may only lower the score (-1) or either (0).
FEATURES = {"words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_line": -1,
            "repeated_words": -1, "distinct_words": 0, "words_per_line": 0}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, repeated = set(), set()
    for window in windows:
        (repeated if window in seen else seen).add(window)
    starts = [i for i, window in enumerate(windows) if window in repeated]
    return 3 * len(starts) - sum(max(0, 3 - (b - a)) for a, b in pairwise(starts))


def text_statistics(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; words are separated by ASCII white space."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(set(words)), len(lines))


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row of counts per row of ``docs``; NULL and empty texts have none of anything."""
    def run(batches):
        for batch in batches:
            counts = [text_statistics(text) for text in batch.column("text").to_pylist()]
            columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", *COUNTS])
    return texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, STATISTICS_SCHEMA)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The ratios named in ``FEATURES``, one row per document."""
    words, lines = np.maximum(counts["n_words"], 1), np.maximum(counts["n_lines"], 1)
    return np.stack([counts["n_words"], counts["word_chars"] / words, counts["n_symbols"] / words,
                     counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words,
                     counts["n_distinct_words"] / words, words / lines], axis=1).astype(float)


def fit_quality_model(statistics: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees | None:
    """Trees fitted on at most ``max_rows`` labelled documents, those with the smallest hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows without a quality are
    left out.  Returns None if fewer than two different labels are known.
    """
    known = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    sample = (statistics.join(known, "doc_id").orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "doc_id", *COUNTS)
              .limit(max_rows).toPandas())
    if sample["quality"].nunique() < 2:
        return None
    rows = features({c: sample[c].to_numpy() for c in COUNTS})
    return fit_boosted_trees(rows, sample["quality"].to_numpy(float), list(FEATURES.values()))


def judge(statistics: DataFrame, model: BoostedTrees | None, min_words: int = 50, max_repeated_percent: int = 50,
          threshold: float = 0.5) -> DataFrame:
    """Adds base_failed (the fixed rules), quality_score and kept.

    Without a model every document that passes the fixed rules is kept, with a NULL score.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    if model is None:
        return statistics.withColumns({"base_failed": failed, "quality_score": F.lit(None).cast("double"),
                                       "kept": ~failed})

    def run(batches):
        for batch in batches:
            chance = model.probability(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)],
                                             names=[*batch.schema.names, "quality_score"])
    scored = statistics.mapInArrow(run, STATISTICS_SCHEMA + ", quality_score double")
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document, learned from the ``labels`` table."""
    staging = Staging(spark, "quality")
    statistics = staging.write("statistics", document_statistics(read_table(spark, source_dir, "documents")))
    model = fit_quality_model(statistics, read_table(spark, source_dir, "labels"))
    verdicts = judge(statistics, model)
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "quality_score")
