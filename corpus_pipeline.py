"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns what the next one works
on.  ``run`` applies all stages to the ``documents`` table of a source folder and
writes every stage's result to the cluster's shared folder.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.language_id import DIMENSIONS, UNDETERMINED, identify_languages, learn_prototypes
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.near_dedup import group_near_duplicates
from larder.llm.packing import pack
from larder.llm.shared import Staging, read_table
from larder.llm.suffix_dedup import remove_repeated_passages
from larder.llm.tokens import tokenizer_dir


def but_text(docs: DataFrame) -> Column:
    """All columns of a document but its text in one, to carry them through an operator."""
    return F.struct(*[c for c in docs.columns if c != "text"]).alias("document")


def with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The carried documents with a text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def drop_undetermined(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in a language, known or not; those without text or letters go."""
    labelled = docs.where(F.col("lang") != UNDETERMINED)
    # If no text has a known language, all texts with letters are as like one language without a profile.
    prototypes = learn_prototypes(labelled) or {"unknown": np.zeros(DIMENSIONS)}
    found = identify_languages(docs, prototypes, but_text(docs), keep_text=True)
    return with_text(found.where(F.col("lang_pred") != UNDETERMINED), docs, F.col("text"))


def drop_known_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that an earlier document has; every document stays."""
    kept = drop_repeated_lines(docs, 10, but_text(docs))
    return with_text(kept, docs, F.col("kept_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    copies = group_near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def drop_known_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that the corpus has earlier; every document stays."""
    kept = remove_repeated_passages(docs, 100, but_text(docs), whole_characters=True)
    return with_text(kept, docs, F.col("kept").cast("string"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1,024 ids."""
    return pack(docs, os.path.join(tokenizer_dir(), "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language_id", drop_undetermined),
    ("line_dedup", drop_known_lines),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", drop_known_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``; returns the packed pieces."""
    staging = Staging(spark, "corpus-pipeline")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staging.write(name, stage(spark, docs, source_dir))
    return docs
