"""Language identification, language model, personal data, sharding and the pipeline on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catalens.llm import language, language_model, private_data, sharding

WORDS = {"en": "the of and thing which there that shall".split(), "de": "der die und nicht schon über ist eine".split()}


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(2)
    rows = []
    for i in range(240):
        lang = draw.choice(list(WORDS))
        rows.append((i, " ".join(draw.choice(WORDS[lang]) for _ in range(draw.randrange(5, 60))), lang, "web", 0))
    rows += [(300, None, "en", None, None), (301, "", None, "web", 0), (302, "123 !!", "de", "web", 6), (303, rows[0][1], None, "web", 1), (304, "the of " * 20000, "en", "web", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_language_of_held_out_texts(docs):
    truth = {r.doc_id: r for r in docs.collect()}
    rows = language.identify(docs).collect()
    assert len(rows) == len(truth)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {300, 301, 302}
    known = [r for r in rows if r.held_out and truth[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id].lang for r in known) > 0.95 * len(known)
    assert {r.lang_pred for r in language.identify(docs.withColumn("lang", docs["lang"].substr(9, 1))).collect()} <= {"und", ""}


def test_language_model_beats_unigrams(docs):
    texts = {r.doc_id: [*(r.text or "").lower().split(), " "] for r in docs.collect()}
    counts = collections.Counter(w for i, words in texts.items() if zlib.crc32(str(i).encode()) % 10 for w in words)
    total, size = sum(counts.values()), len(counts)
    held = [0.0, 0.0]
    for r in language_model.score_documents(docs).collect():
        words = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0
        if r.held_out:
            held[0] += r.base_score
            held[1] += r.score
    assert held[1] > held[0]


def test_more_preceding_words_are_restaurants_in_a_larger_corpus(docs):
    words = sum(WORDS.values(), [])
    assert len(language_model.train(docs.select("text"))[1].frequent) == len(set(words))
    # Among so many bytes of text only "the" and "of", which stand 20,000 times, would be frequent.
    assert len(language_model.frequent_words(docs.select("text"), 3_000_000_000)) == 2


def test_tokens_do_not_depend_on_the_parts_that_are_split_and_sorted(docs, monkeypatch):
    texts = pa.array([r.text for r in docs.select("text").collect()])
    order = np.arange(len(texts))[::-1]
    frequent = np.sort(language_model._hashes(pa.array(["the", "of", "die"])))

    def found() -> list:
        vocabulary, codes, restaurants, starts = language_model._tokens(texts, frequent, order)
        return [x.tolist() for x in (vocabulary.to_numpy(zero_copy_only=False), codes, restaurants, starts, language_model._distinct_pairs(codes, restaurants, 99))]

    whole = found()
    words = [w for i in order for w in [*(texts[int(i)].as_py() or "").lower().split(), language_model.END]]
    assert [whole[0][c] for c in whole[1]] == words
    before = [0, *(whole[2][c] for c in whole[1][:-1])]
    assert whole[4] == sorted({c * 99 + b for c, b in zip(whole[1], before)})
    for name, size in (("SPLIT_BYTES", 300), ("SORTED_TOKENS", 7), ("HASHED_WORDS", 3)):
        monkeypatch.setattr(language_model, name, size)
    assert found() == whole


def test_language_model_without_texts_or_training_texts(spark):
    rows = spark.createDataFrame([(4, "one two one"), (4, None)], "doc_id long, text string")
    assert language_model.score_documents(rows.limit(0)).collect() == []
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    found = language_model.score_documents(rows.withColumn("doc_id", F.lit(held).cast("long"))).collect()
    assert sorted((r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(True, 1, 0, 0, 0.0), (True, 4, 0, 0, 0.0)]


def test_probabilities_of_each_context_sum_to_one(docs):
    model, seating = language_model.train(docs.select("text"))
    rows = model.collect()
    parent = (sum(r.parent for r in rows) + seating.unseen()) / (seating.parent_mass + seating.unseen())
    for context, back_off in enumerate(seating.back_off()):
        own = sum(x for r in rows for c, x in zip(r.context, r.own) if c == context)
        assert 0 < back_off <= 1
        assert own + back_off * parent == pytest.approx(1, abs=1e-6)


def test_personal_data(spark):
    # All addresses and numbers here are made up for the test.
    texts = [
        "write to jo.doe@mail.example.org, or 10.0.0.256 and 10.1.2.3", "é😀 +1 (017) 555-0100 and 4539 1488 0343 6467.", None, "", "no data",
        "1" * 30000, "a@b.c_d@e.f", "4539148803436468 ends with a wrong digit", "a." * 20000,
    ]
    expected = ["email:9:32,ip:52:60", "phone:3:20,card:25:44", "", "", "", "", "email:0:5,email:5:11", "", ""]
    rows = private_data.report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.base_sha256 == hashlib.sha256(expected[r.doc_id].encode()).hexdigest(), (r.doc_id, r.spans)
        assert set(filter(None, expected[r.doc_id].split(","))) <= set(r.spans.split(","))
    hidden = private_data.redact(spark.createDataFrame([(0, texts[0]), (1, None)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in hidden.collect()} == {0: "write to <EMAIL>, or 10.0.0.256 and <IP>", 1: None}


def test_overlapping_personal_data_is_hidden_whole(spark):
    # All addresses and numbers here are made up for the test.
    texts = {"jo+15551234567.smith@mail.org": "<EMAIL>", "pay 4539148803436467.jo@mail.org or a@b.cc now": "pay <EMAIL> or <EMAIL> now"}
    rows = private_data.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts.values()))


def test_shards(docs):
    rows = sharding.deal(docs, 16).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 3 * len(rows) / 16


def test_only_wanted_languages_stay(spark, docs):
    other = spark.createDataFrame([(400 + i, "hvad skal jeg nu gøre på øen " * (i + 1), "da", "web", 0) for i in range(20)], docs.schema)
    both = docs.unionByName(other)
    stage = lambda rows: {r.doc_id for r in corpus_pipeline.known_language(spark, rows, "").collect()}
    assert stage(both) == {*range(240), 303, 304}
    assert stage(both.withColumn("lang", F.lit(None).cast("string"))) == {*range(240), 303, 304, *range(400, 420)}


def test_pipeline_keeps_clean_documents_and_places_them(spark, docs):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.columns, stage(spark, kept, "")
        assert kept.columns == before
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {300, 301, 302} and not {0, 303} <= ids and len(ids) > 200
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, kept, "").collect()} == ids
