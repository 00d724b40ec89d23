"""Encoding against the tokenizer library, decoding as a round trip, and packing without loss."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import time
import zlib

import numpy as np
import pytest
import tiktoken

from catalens.llm import byte_bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANK_FILE = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " ", "   ", "Hello, world", "a  b   c", "line one\n  line two \n", "tab\tand\x0bmore \x0c", "don't they'll",
    "naïve café 12 345", "emoji 😀 and  wide blank", "trailing blank ", "  odd", "<|endoftext|>", "x" * 3000, "word " * 2000, "Hello, world",
]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANK_FILE), special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")


def test_both_vocabulary_files_hold_the_same_ranks():
    assert byte_bpe.read_ranks(RANK_FILE) == byte_bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_round_trip_digests(docs, library):
    for row in byte_bpe.round_trip_digests(docs, RANK_FILE).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_a_million_letters_without_a_break(library):
    text = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    began = time.monotonic()
    ids = byte_bpe.merge_ranked(text.encode(), byte_bpe.read_ranks(RANK_FILE))
    assert time.monotonic() - began < 60
    assert ids == library.encode_ordinary(text)


def test_long_pieces_merge_alike():
    ranks, draw = byte_bpe.read_ranks(RANK_FILE), random.Random(2)
    for _ in range(300):
        piece = "".join(draw.choices(draw.sample(["a", "the", "in", "é", "-", "  ", "x"], 3), k=draw.randint(2, 60))).encode()
        if piece not in ranks:
            assert byte_bpe.merge_long(piece, ranks) == byte_bpe.merge_ranked(piece, ranks)


def test_every_token_is_packed_once(docs, library):
    placed = packing.pack(docs, RANK_FILE, window=64).toPandas()
    for doc_id, own in placed.groupby("doc_id"):
        ids = np.array([*library.encode_ordinary(TEXTS[doc_id] or ""), 0], "<u4")
        own = own.sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        for piece in own.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes())
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() <= 64
    assert set(placed["doc_id"]) == set(range(len(TEXTS)))


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_up_the_histogram(seed):
    histogram = np.random.default_rng(seed).integers(0, 300, 257)
    histogram[0] = histogram[256] = 0
    used = np.zeros_like(histogram)
    sequences = 0
    for lengths, repeats in packing.plan(histogram, 256):
        assert sum(lengths) <= 256
        np.add.at(used, list(lengths), repeats)
        sequences += repeats
    assert (used == histogram).all()
    assert (histogram @ np.arange(257)) / (sequences * 256) > 0.95


def test_empty_table(docs):
    nothing = docs.limit(0)
    assert packing.pack(nothing, RANK_FILE).count() == 0
    assert byte_bpe.round_trip_digests(nothing, RANK_FILE).count() == 0
