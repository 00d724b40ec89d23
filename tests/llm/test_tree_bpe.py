"""Encoding by halves against the tokenizer library, and decoding as a round trip, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalens.llm import tree_bpe
from catalens.llm.byte_bpe import read_ranks
from catalens.llm.packing import FastCodec

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["'", " ", "  ", "s", "re", "ll", "d", "!", "\n", "\t", " ", "a", "é", "😀", "1", "23", "the", "ing", "東", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def codec():
    return FastCodec(read_ranks(VOCABULARY))


def _joined(text, leaf, codec):
    return tree_bpe.join_tree([np.frombuffer(codec.encode(part), "<u4").tolist() for part in tree_bpe.halves(text, leaf)], codec)


def test_any_cut_gives_the_same_ids(library, codec):
    draw = random.Random(4)
    for _ in range(4000):
        text = "".join(draw.choices(draw.sample(PARTS, draw.randint(1, 6)), k=draw.randint(1, 100)))
        assert _joined(text, draw.choice([1, 2, 3, 7, 20]), codec) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_million_letters_without_a_break_take_seconds(library, codec):
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    began = time.monotonic()
    ids = _joined(text, tree_bpe.LEAF, codec)
    assert time.monotonic() - began < 30
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_digests(spark, library):
    draw = random.Random(6)
    texts = [None, "", " ", "short one", "short one", "x" * 3000, "".join(draw.choices(PARTS, k=3000)), " ".join(draw.choices(["the", "été", "12"], k=5000))]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, texts[6])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int")
    found = [tuple(r) for r in tree_bpe.round_trip_digests(docs, VOCABULARY, leaf=500).collect()]
    wanted = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        wanted.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert tree_bpe.round_trip_digests(docs.limit(0), VOCABULARY).count() == 0
