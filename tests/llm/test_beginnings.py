"""Shared beginnings of conversations against brute force; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from catalens.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _brute(rows):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    turns = {c: [x for _, x in sorted(t, key=lambda x: x[0])] for c, t in turns.items()}
    rebuilt = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = tuple(turns.get(c - c % 20, [])[:h] + own[h:])
    members = {}
    for c, own in rebuilt.items():
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(c)
    saved = {n: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0 for n, m in members.items()}
    children, leaves, total = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for n in members:
        if n:
            children[n[:-1]] += 1
    for n in members:
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            total[n[:d]] += saved[n]
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], total[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = ["yes", " two  words\t", "", None, "a b c", "É x"]
    found = []
    for conv in draw.sample(range(400), 150):
        length = draw.choice([1, 1, 2, 3, 5, 8, 40])
        found += [(conv, None if t == 0 and conv % 3 else t, ["user", "assistant", None][t % 2 if conv % 7 else 2], draw.choice(texts[: 2 + conv % 4])) for t in range(length)]
    found += [(1000 + k, t, "user", "the same again") for k in range(80) for t in range(4)]
    return found + [(None, 0, "user", "no conversation")]


@pytest.mark.parametrize("segment", [1000, 3])
def test_shared_beginnings(spark, rows, segment, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "LISTED", 7)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = prefix_trie.shared_beginnings(table.withColumn("depth", table.turn)).select(*COLUMNS).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _brute(rows)


def test_repeated_turns_do_not_stop_it(spark):
    rows = [(3, 0, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a"), (3, 1, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = prefix_trie.shared_beginnings(table).collect()
    assert max(r.depth for r in found) == 4 - zlib.crc32(b"3") % 4
    assert prefix_trie.shared_beginnings(table.limit(0)).count() == 0
