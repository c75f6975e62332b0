"""Tokenisers, packing, language, quality, fingerprints and archives."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import edit_fingerprints, packing, quality, tokens, warc
from larder.llm.boosted_trees import fit_boosted_trees
from larder.llm.language_id import document_languages, identify_languages
from larder.llm.shared import BATCH_BYTES, Staging
from larder.llm.tokens import encoder, tokenizer_dir
from larder.llm.word_bpe import encode_texts


def vocabulary(name: str) -> str:
    return os.path.join(tokenizer_dir(), name)


def test_cached_words_encode_like_whole_texts(texts):
    path = vocabulary("byte_bpe_50k.json")
    odd = [" a", "a  b ", "a \n b", "it's 's", "x<|endoftext|> y", "a\x1cb\xa0 c"]
    whole = Tokenizer.from_file(path)
    for text in [*texts.values(), *odd]:
        ids = np.frombuffer(encoder(path).encode([text])[0], "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids


def test_words_of_many_texts_do_not_fill_the_cache(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_ENTRIES", 100)
    cached = tokens.WordCachedEncoder(vocabulary("byte_bpe_50k.json"))
    made_up = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(60)]
    assert cached.encode(made_up) == [encoder(vocabulary("byte_bpe_50k.json")).encode([text])[0] for text in made_up]
    assert len(cached.cache) <= 120


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])
    before = spark.conf.get(BATCH_BYTES)
    long_texts = spark.range(0, 3000, 1, 1).select(F.expr("repeat('made up ', 1000)").alias("text"))
    found = [row["size"] for row in Staging(spark, "batches").write("sizes", long_texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 24_000_000 and max(found) < 9_000_000
    assert spark.conf.get(BATCH_BYTES) == before


def test_word_bpe_equals_the_tokenizers_library(docs, texts):
    path = vocabulary("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    for row in encode_texts(docs, path).where("doc_id IS NOT NULL").collect():
        ids = whole.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_packing_places_every_piece_once(docs, no_docs):
    pieces = packing.pack(docs, vocabulary("byte_bpe_50k.json"), end_id=2, capacity=256).toPandas()
    assert pieces.groupby("doc_id", dropna=False).ngroups == docs.select("doc_id").distinct().count()
    placed = pieces.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id")["length"].cumsum() - placed["length"]
    assert (placed["offset"] == before).all() and (placed["offset"] + placed["length"]).max() <= 256
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 256) + 1
    assert packing.pack(no_docs, vocabulary("byte_bpe_50k.json"), end_id=2).count() == 0


@pytest.mark.parametrize("low, high, n", [(1, 1025, 50_000), (340, 600, 3_000), (1024, 1025, 7), (5, 6, 1)])
def test_sequence_plans_are_no_longer_than_best_fit(low, high, n):
    lengths = Counter(np.random.default_rng(1).integers(low, high, n).tolist())
    plan = packing.plan_sequences(lengths, 1024)
    used: Counter = Counter()
    for pattern, times in plan.items():
        assert sum(pattern) <= 1024
        used.update({length: times * k for length, k in Counter(pattern).items()})
    assert used == lengths and plan.total() <= packing.best_fit(lengths, 1024).total()


def test_languages_of_held_out_documents(spark, sf_mid, docs):
    labelled = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_mid).join(labelled, "doc_id").where("held_out").toPandas()
    assert len(found) > 100 and (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_with_letters_need_no_language_label(spark, docs, texts, label):
    kept = corpus_pipeline.drop_undetermined(spark, docs.withColumn("lang", F.lit(label).cast("string")), "")
    assert {row.doc_id for row in kept.collect()} == {None, *(i for i, t in texts.items() if any(map(str.isalpha, t)))}


def test_statistics_and_monotone_trees():
    assert quality.text_statistics("") == (0,) * 7
    assert quality.text_statistics("a b c a b c\na#\n \na#") == (8, 10, 2, 1, 6, 4, 3)
    assert quality.repeated_words([b"a"] * 4) == 4
    random_ = np.random.default_rng(2)
    rows = random_.random((4000, 2))
    labels = ((rows[:, 0] < 0.4) ^ (random_.random(4000) < 0.1)).astype(float)
    model = fit_boosted_trees(rows, labels, [-1, 0])
    assert ((model.probability(rows) > 0.5) == (rows[:, 0] < 0.4)).mean() > 0.97
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], axis=1)
    assert (np.diff(model.probability(line)) <= 1e-12).all()


def test_fingerprints_follow_edits(docs, texts):
    found = edit_fingerprints.fingerprint_neighbours(docs).where("doc_id IS NOT NULL").toPandas()
    assert found["doc_id"].nunique() == len(texts) and found["near_edited"].between(0, 1).all()
    assert (found["n_chars"] == found["doc_id"].map(lambda i: len(texts[i]))).all()
    chance = random.Random(1)
    text = "".join(chance.choice("abcdefgh ") for _ in range(3000))
    same, near, other = edit_fingerprints.fingerprints([text, text[:1500] + "#" + text[1500:], text[::-1]])
    assert edit_fingerprints.likeness(same, same) == 1
    assert edit_fingerprints.likeness(same, near) > 0.7 > 0.3 > edit_fingerprints.likeness(same, other)


def test_near_groups_equal_a_comparison_of_all_pairs(spark):
    # Made-up texts around a step in sampling density, each with copies that differ in more and more places.
    chance = random.Random(3)
    texts = ["", "", "ab", "ab"]
    for size in (60, 125, 505, 1015, 2700):
        text = [chance.choice("abcdefgh ") for _ in range(size)]
        for _ in range(12):
            texts.append("".join(text))
            text[chance.randrange(size)] = chance.choice(["x", "", "yz"])
            text.extend(chance.choice("abcdefgh ") for _ in range(size // 100))
    prints = edit_fingerprints.fingerprints(texts)
    expected = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints)
                if edit_fingerprints.likeness(a, b) >= 0.8}
    assert any(prints[i][:2] != prints[j][:2] for i, j in expected)
    group = list(range(len(prints)))
    for _ in prints:
        for i, j in expected:
            group[i] = group[j] = min(group[i], group[j])
    near = edit_fingerprints.near_groups(
        spark.createDataFrame([*enumerate(prints), (None, "00")], "doc_id long, fingerprint string")).collect()
    found = {row.fingerprint: row.near_group for row in near}
    assert len(found) == len(near) and [found[p] for p in prints] == group and len(set(group)) > 5


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages; one holds text that looks like a record of its own.
    pages = [(5, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "http://[b", None), (8, "u", ""),
             (9, "http://c.example/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (None, "n", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    captures = {c.metadata[0].fields.get("page-id"): c for c in warc.read_captures(spark, str(tmp_path / "w")).collect()}
    assert {k: c.capture.type for k, c in captures.items()} == {
        "5": "revisit", "2": "response", "7": "response", "8": "revisit", "9": "response", None: "response"}
    assert captures["5"].metadata[0].fields["refers-to-page-id"] == "2"
    assert bytes(captures["9"].capture.payload).decode() == pages[4][2]
    assert captures["2"].capture.digest == warc.payload_digest("<p>é</p>".encode())
    assert all(len(c.requests) == 1 for c in captures.values())


@pytest.mark.parametrize("files", [1, 4])
def test_records_of_a_transaction_meet_whichever_names_which(spark, tmp_path, files):
    # Made-up records: a response names its request and a screenshot's metadata, a metadata record names the response.
    uri, http = "http://a.example/", "application/http;msgtype="
    names = "WARC-Concurrent-To: <q>\r\nWARC-Concurrent-To: <n>\r\n"
    response = warc.record("response", "<r>", uri, http + "response", "HTTP/1.1 200 OK\r\n\r\nhello")
    records = [warc.record("request", "<q>", uri, http + "request", "GET / HTTP/1.1\r\n\r\n"),
               response.replace("Content-Type", names + "Content-Type", 1),
               warc.record("metadata", "<m>", uri, "application/warc-fields", "a: 1\r\n", WARC_Concurrent_To="<r>"),
               warc.record("metadata", "<n>", uri, "application/warc-fields", "b: 2\r\n"),
               warc.record("response", "<other>", uri, http + "response", "HTTP/1.1 200 OK\r\n\r\nalone")]
    for i in range(files):
        (tmp_path / f"{i}.warc").write_bytes("".join(r + "\n" for r in records[i::files]).encode())
    found = {c.capture_id: c for c in warc.read_captures(spark, str(tmp_path)).collect()}
    assert set(found) == {"<r>", "<other>"} and bytes(found["<r>"].capture.payload) == b"hello"
    assert [r.record_id for r in found["<r>"].requests] == ["<q>"] and not found["<other>"].requests
    assert sorted(m.record_id for m in found["<r>"].metadata) == ["<m>", "<n>"]
