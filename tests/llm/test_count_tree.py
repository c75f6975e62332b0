"""Similar sets against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from larder.llm import count_tree


def word_runs(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(sets, percent):
    """doc_id -> smallest reachable doc_id."""
    smallest = {doc: doc for doc in sets}

    def top(doc):
        while smallest[doc] != doc:
            doc = smallest[doc]
        return doc
    ids, links = sorted(sets), 0
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                links += sets[a] != sets[b]
                one, other = sorted((top(a), top(b)))
                smallest[other] = one
    return {doc: top(doc) for doc in sets}, links


def edited_texts():
    """Made-up texts with copies that change a growing number of words, and short and odd ones."""
    chance = random.Random(5)
    word = lambda: "w" + str(chance.randrange(3000))
    texts = []
    for size in (12, 25, 60, 61, 150, 400):
        base = [word() for _ in range(size)]
        for copy in range(14):
            changed = list(base)
            for _ in range(chance.randint(0, max(1, size // 18))):
                changed[chance.randrange(size)] = word()
            texts.append(" ".join(changed[:size - copy % 3]))
    return [*texts, None, "", " \n", "one", "One", "one two", "one  TWO", "a b c", "a b c a b c", texts[0], texts[20]]


def test_components_equal_all_pairs(spark, monkeypatch):
    rows = [(7 * i % 211, text, 1, "k") for i, text in enumerate(edited_texts())]
    expected, links = components({doc: word_runs(text) for doc, text, *_ in rows}, 90)
    assert links > 50
    table = spark.createDataFrame([*rows, rows[3], (None, "one two", 1, "k")], "doc_id long, text string, node int, key string")
    monkeypatch.setattr(count_tree, "TREE_POINTS", 4)
    got = count_tree.link_similar_sets(table.repartition(3)).collect()
    assert len(got) == len(rows) + 2
    assert {row.doc_id: row.component_id for row in got} == expected | {None: None}
    assert {row.doc_id: row.n_shingles for row in got if row.doc_id is not None} == {doc: len(word_runs(text)) for doc, text, *_ in rows}


@pytest.mark.parametrize("size", [1, 15, 16, 17, 300])
def test_tree_finds_every_pair_under_the_bound(size):
    chance = np.random.default_rng(size)
    counts = chance.integers(0, 4, (size, count_tree.COUNT_GROUPS)).astype(np.uint32)
    counts[size // 2:] = counts[:size - size // 2]
    counts[size // 2:, 0] += 1
    sizes, groups = counts.sum(axis=1).astype(np.int64), np.arange(size)
    a, b = count_tree.match(*(count_tree.CountTree(counts, sizes, groups) for _ in range(2)), 90)
    bound = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    expected = {(i, j) for i, j in zip(*np.nonzero(190 * bound >= 90 * (sizes[:, None] + sizes[None]))) if i != j}
    assert set(zip(a.tolist(), b.tolist())) == expected


def test_no_documents(spark):
    assert count_tree.link_similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
