"""Byte-level BPE ids of whole texts, encoded once per distinct word.

The vocabulary splits text into words before merging, and a single space
between two non-space characters is always such a split.  Texts are therefore cut at those
spaces, and each distinct piece is encoded once per worker and remembered in a
bounded cache.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

CACHE_ENTRIES = 100_000
INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level BPE vocabularies of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_dir() -> str:
    """The folder of vocabulary files named by the environment."""
    return os.environ["TOKENIZER_DIR"]


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCachedEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, equal to encoding each text whole."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        to_byte = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(to_byte[c] for c in token): rank for token, rank in vocabulary.items()
                 if token not in self.special}
        self.words = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, bytes | None] = {}

    def _encode_word(self, word: str) -> bytes | None:
        """Ids of a word and the single space before it; None if more white space adjoins that space."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        return array("I", self.words.encode_ordinary(" " + word)).tobytes()

    def _encode_spaced(self, text: str) -> bytes:
        """Ids of a text with wider white space, cut only where a single space stands alone."""
        first, *rest = INNER_SPACE.split(text)
        pieces = [first, *[" " + word for word in rest]]
        return b"".join([array("I", self.words.encode_ordinary(p)).tobytes() for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        cache, out = self.cache, []
        for text in texts:
            if len(cache) > CACHE_ENTRIES:
                cache.clear()
            if any(token in text for token in self.special):
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(array("I", ids).tobytes())
                continue
            first, *words = text.split(" ")
            for word in set(words).difference(cache):
                cache[word] = self._encode_word(word)
            found = [cache[word] for word in words]
            if None in found or words and first[-1:].isspace() or words and not first:
                out.append(self._encode_spaced(text))
            else:
                head = array("I", self.words.encode_ordinary(first)).tobytes()
                out.append(head + b"".join(found))
        return out


@functools.cache
def encoder(path: str) -> WordCachedEncoder:
    """One encoder per worker process and vocabulary file."""
    return WordCachedEncoder(path)
