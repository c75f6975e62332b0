"""Deduplication operators against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from larder.llm.line_dedup import drop_repeated_lines
from larder.llm.near_dedup import group_near_duplicates, may_share_enough
from larder.llm.passage_dedup import remove_known_passages
from larder.llm.suffix_dedup import remove_repeated_passages

SPACE = " \t\n\r\x0b\x0c"


def by_id(frame, *columns) -> dict:
    """Results by doc_id; repeated rows must agree."""
    found: dict = {}
    for row in frame.collect():
        values = tuple(row[c] for c in columns)
        assert found.setdefault(row["doc_id"], values) == values
    return found


def test_line_dedup(docs, texts, no_docs):
    key = lambda line: line.strip(SPACE).encode().lower()
    counts = lambda line: len(line.strip(SPACE)) >= 10
    first: dict = {}
    for doc_id in sorted(texts):
        for line in filter(counts, texts[doc_id].split("\n")):
            first.setdefault(key(line), doc_id)
    expected = {i: "\n".join(line for line in t.split("\n") if not counts(line) or first[key(line)] == i)
                for i, t in texts.items()}
    found = by_id(drop_repeated_lines(docs), "kept_text")
    assert found.pop(None) == ("no id " * 60,)
    assert found == {i: (t,) for i, t in expected.items()}
    assert drop_repeated_lines(no_docs).count() == 0


def test_near_duplicates(docs, texts, no_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(group_near_duplicates(docs), "n_shingles", "component_id", "kept")
    assert found.pop(None)[1:] == (None, True)
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert group_near_duplicates(no_docs).count() == 0


def test_near_duplicates_among_variants_of_common_texts(spark):
    """Made-up families whose members differ by about as much as the limit allows, some sharing a second passage."""
    chance = random.Random(9)
    words = lambda n: [f"w{chance.randrange(10 ** 6)}" for _ in range(n)]
    texts = {}
    for _ in range(6):
        base, passages = words(200), [words(chance.choice((15, 30))) for _ in range(3)]
        for _ in range(25):
            text, at, passage = list(base), chance.randrange(150), chance.choice(passages)
            text[at:at + len(passage)] = passage
            for _ in range(chance.randrange(5)):
                text[chance.randrange(200)] = "changed"
            texts[len(texts)] = " ".join(text)
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(196)} for i, t in texts.items()}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = by_id(group_near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")), "component_id")
    assert len(set(component.values())) > 6
    assert found == {i: (c,) for i, c in component.items()}


def test_few_pairs_that_share_a_difference_are_worth_comparing(spark):
    """Made-up sets of 100 numbers that replace 40 of a common 100; all share one replacement, and each has a twin with 35."""
    chance = random.Random(2)
    sets = []
    for family in range(20):
        gone, own = chance.sample(range(100), 40), [1000 * family + i for i in range(101, 140)]
        sets += [{*range(100)} - {*gone} | {-1, *own}, {*range(100)} - {*gone[5:], 0} | {-1, *own[5:]}]
    apart = [one ^ {*range(100)} for one in sets]
    times = Counter(d for one in apart for d in one)
    rows = [(node, d, rank, len(apart[node]), len(one)) for node, one in enumerate(sets)
            for rank, d in enumerate(sorted(apart[node], key=lambda d: (times[d], d)), 1)]
    table = spark.createDataFrame(rows, "node long, shingle long, rank long, total long, n_shingles long")
    pairs = table.alias("x").join(table.alias("y"), "shingle").where("x.node < y.node")
    found = {tuple(row) for row in pairs.where(may_share_enough(75)).select("x.node", "y.node").collect()}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(similar) == 20 and similar <= found
    assert len(found) < 3 * len(similar) < pairs.select("x.node", "y.node").distinct().count() / 10


def removed(sequences: dict, window: int, within: bool) -> dict[int, list[bool]]:
    """Which symbols lie in a window that also starts earlier (or, not ``within``, in an earlier document)."""
    first: dict = {}
    out = {}
    for i in sorted(sequences):
        symbols, gone = sequences[i], [False] * len(sequences[i])
        for start in range(len(symbols) - window + 1):
            place = (i, start)
            earliest = first.setdefault(tuple(symbols[start:start + window]), place)
            if earliest < place if within else earliest[0] < i:
                gone[start:start + window] = [True] * window
        out[i] = gone
    return out


def test_suffix_arrays_remove_repeated_bytes(docs, texts, no_docs):
    data = {i: t.encode() for i, t in texts.items()}
    gone = removed(data, 100, within=True)
    found = by_id(remove_repeated_passages(docs), "n_removed", "kept")
    assert found.pop(None)[0] == 0
    assert found == {i: (sum(gone[i]), bytes(b for b, g in zip(data[i], gone[i]) if not g)) for i in data}
    assert remove_repeated_passages(no_docs).count() == 0


def test_passages_leave_whole_characters_and_replacement_characters(spark):
    # Made-up texts with replacement characters; the shared bytes begin and end inside characters of two bytes.
    passage = "".join(chr(97 + i * i * 7 % 26) + str(i) for i in range(80))
    rows = [(1, f"one \ufffd é{passage}é"), (2, f"two \ufffd ©{passage}è end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(corpus_pipeline.drop_known_passages(spark, docs, ""), "text")
    assert found == {1: (rows[0][1],), 2: ("two \ufffd  end",)}


def test_suffix_automata_remove_known_passages(docs, texts, no_docs):
    words = {i: t.encode().split() for i, t in texts.items()}
    gone = removed(words, 50, within=False)
    found = by_id(remove_known_passages(docs), "n_words", "kept")
    assert found.pop(None)[0] == 120
    assert found == {i: (len(w), b" ".join(x for x, g in zip(w, gone[i]) if not g)) for i, w in words.items()}
    assert remove_known_passages(no_docs).count() == 0
