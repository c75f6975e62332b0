"""Encode and decode texts with a lower-casing BPE vocabulary that marks word ends.

New words are merged together in numpy: their symbols lie in one flat array, every
adjacent pair is looked up by binary search in the sorted pair keys, and each
round merges the lowest-ranked pair of every word.  Words met before come from
a bounded cache.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.shared import read_table, texts
from larder.llm.tokens import byte_characters, tokenizer_dir

CACHE_ENTRIES = 400_000
UNRANKED = np.iinfo(np.int64).max
#: The Unicode White_Space characters, written out because modules differ on the separators U+001C-U+001F.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: What this family of vocabularies takes as a word; white space between words is dropped.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{SPACE}\p{{L}}\p{{N}}]+")
SEPARATORS = regex.compile(r"[\x1C-\x1F]")
SPACES = regex.compile(rf"[{SPACE}]+")


class WordBpe:
    """A BPE vocabulary file with an end-of-word suffix, read into sorted numpy arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.tokens = {i: token for token, i in [*vocabulary.items(), *self.special.items()]}
        characters = byte_characters()
        self.inner = np.array([vocabulary[characters[b]] for b in range(256)], np.int64)
        self.final = np.array([vocabulary[characters[b] + suffix] for b in range(256)], np.int64)
        self.decimal = {i: str(i) for i in self.tokens}
        self.size = max(self.tokens) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.cache: dict[str | int, tuple[str, str, int]] = {}

    def merge_words(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all words in a row, merged side by side, and where each word's ids end."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(w) for w in encoded])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.inner[data]
        last = np.cumsum(lengths) - 1
        symbols[last] = self.final[data[last]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pairs = symbols[:-1] * self.size + symbols[1:]
            at = np.searchsorted(self.keys, pairs).clip(max=len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            rank = np.r_[np.where(known, self.ranks[at], UNRANKED), UNRANKED]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(rank, starts)
            word = np.cumsum(np.r_[False, owner[1:] != owner[:-1]])
            finished = (lowest == UNRANKED)[word]
            done.append((owner[finished], symbols[finished]))
            # Equal pairs that overlap ("aaa") merge from the left: every second one of a run.
            chosen = (rank == lowest[word]) & ~finished
            position = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], position, 0))
            chosen &= (position - run_start) % 2 == 0
            symbols = np.where(chosen, self.merged[np.where(chosen, rank, 0)], symbols)
            stays = ~finished & ~np.r_[False, chosen[:-1]]
            symbols, owner = symbols[stays], owner[stays]
        owners = np.concatenate([o for o, _ in done]) if done else np.empty(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.empty(0, np.int64)
        order = np.argsort(owners, kind="stable")
        ends = np.cumsum(np.bincount(owners, minlength=len(words)))
        return ids[order].tolist(), ends.tolist()

    def _chunks(self, text: str) -> list[str]:
        """The text in normal form and lower case, cut at white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return SPACES.split(text) if SEPARATORS.search(text) else text.split()

    def _remember(self, chunks: list[str]) -> None:
        """Encode chunks not met before: ids and tokens as text, joined by spaces, and their number."""
        found = [WORD.findall(chunk) for chunk in chunks]
        words = list({word for one in found for word in one})
        shown = {}
        if words:
            flat, ends = self.merge_words(words)
            decimal, tokens = [self.decimal[i] for i in flat], [self.tokens[i] for i in flat]
            start = 0
            for word, end in zip(words, ends):
                shown[word] = (" ".join(decimal[start:end]), " ".join(tokens[start:end]), end - start)
                start = end
        for chunk, one in zip(chunks, found):
            if len(one) == 1:
                self.cache[chunk] = shown[one[0]]
            else:
                parts = [shown[word] for word in one]
                self.cache[chunk] = (" ".join([p[0] for p in parts]), " ".join([p[1] for p in parts]),
                                     sum([p[2] for p in parts]))

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by one space."""
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, batch: list[str]) -> list[tuple[str, str, int]]:
        """For each text: its ids and its decoded text, both joined by spaces, and the number of ids."""
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        split = []
        for text in batch:
            if self.special_pattern.search(text):
                parts = self.special_pattern.split(text)
                split.append([c for p in parts
                              for c in ([self.special[p]] if p in self.special else self._chunks(p))])
            else:
                split.append(self._chunks(text))
        for token, i in self.special.items():
            self.cache[i] = (str(i), token, 1)  # by id: a lower-cased text may spell a special token
        new = set().union(*split).difference(self.cache)
        self._remember(sorted(new))
        out = []
        for chunks in split:
            parts = [p for p in [self.cache[c] for c in chunks] if p[2]]
            out.append((" ".join([p[0] for p in parts]), " ".join([p[1] for p in parts]), sum([p[2] for p in parts])))
        return out


@functools.cache
def word_bpe(path: str) -> WordBpe:
    """One vocabulary per worker process and file."""
    return WordBpe(path)


def encode_texts(docs: DataFrame, vocabulary: str, texts_at_once: int = 1000) -> DataFrame:
    """doc_id, n_tokens, ids (decimal, joined by one space) and decoded text of every row.

    NULL and empty texts have no ids.  Every row is encoded by itself, whatever its doc_id.
    """
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, texts_at_once):
                batch = whole.slice(at, texts_at_once)
                rows = word_bpe(vocabulary).encode(batch.column("text").to_pylist())
                ids, decoded, counts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                     pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    rows = texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids string, decoded string")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with the SHA-256 of its ids and of its decoded text."""
    vocabulary = os.path.join(tokenizer_dir(), "word_bpe_49k.json")
    encoded = encode_texts(read_table(spark, source_dir, "documents"), vocabulary)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
