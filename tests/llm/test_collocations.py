"""Phrase mining against counting every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from larder.llm.collocations import hash_texts, mine_collocations
from larder.llm.hashing import powers


def expected(rows, threshold, most):
    """The result rows of (text, lang) rows, from counts of all phrases."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        seen = counts.setdefault(lang, Counter())
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            seen.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, seen in counts.items():
        ranked, n = [], totals[lang]
        dropped = {part for phrase, f in seen.items() for part in (phrase[1:], phrase[:-1]) if seen[part] == f}
        for phrase, a in seen.items():
            if len(phrase) < 2 or a < threshold or phrase in dropped:
                continue
            score, _, l, r = min((1000 * a * n // (seen[phrase[:k]] * seen[phrase[k:]]), k, seen[phrase[:k]], seen[phrase[k:]])
                                 for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, n, -score)
                for i, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


def invented():
    """Made-up texts from few words, so that phrases repeat, with cuts, odd spaces and repeated rows."""
    chance = random.Random(11)
    words = ["a", "Be", "be", "cé", "d", "\x00e", "İ", "g"]
    texts = [("".join(chance.choice(words) + chance.choice(["  ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(
        chance.randint(1, 60))), chance.choice(["en", "en", "en", "fr", None])) for _ in range(120)]
    return [*texts, *texts[:20], (None, "en"), ("", None), ("x " * 4000, "en"), ("one two three four five six. " * 30, "de")]


@pytest.mark.parametrize("threshold, most, shards", [(12, 2000, 2), (5, 40, 1)])
def test_phrases_equal_full_counts(spark, threshold, most, shards):
    rows = invented()
    table = spark.createDataFrame([(*row, 1, "k") for row in rows], "text string, lang string, n long, phrase string")
    found = mine_collocations(table.repartition(3), threshold, most, shards)
    assert sorted(map(tuple, found.collect())) == expected(rows, threshold, most)


def test_hashing_texts_takes_little_memory():
    made_up = pa.record_batch({"text": ["made up words " * 150] * 2000, "lang": ["en"] * 2000, "lang_key": [1] * 2000})
    powers.cache_clear()
    tracemalloc.start()
    assert sum(batch.num_rows for batch in hash_texts(iter([made_up]))) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_no_documents(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
