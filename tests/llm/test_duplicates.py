"""Copies, near-duplicates, repeated passages and similar vectors against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from catalens.llm import exact_dedup, near_duplicates, repeats, vectors


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies of a few, odd ones, and one group that is a third of all rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    found = [None, "", " \n", "one", "One", "two words", "É a b c d", "é a b c d"]
    for length in (9, 14, 40, 120, 400):
        base = [word() for _ in range(length)]
        for changes in (0, 0, 1, 2, 5):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(length)] = word()
            found.append(" ".join(copy))
        found.append(" ".join(word() for _ in range(length)))
    return found + ["the very same text every time it comes"] * 18


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")


def test_exact_copies(docs, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    normal = [(t or "").translate(lower) for t in texts]
    rows = exact_dedup.exact_copies(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        group = [i for i, t in enumerate(normal) if t == normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))


def test_a_common_passage_joins_no_candidates(spark):
    """Three pairs of near copies, made up, that all hold one passage (slice 0) stay three clusters."""
    slices = [(doc, slice_) for doc in range(6) for slice_ in (0, 10 + doc // 2, 20 + doc // 2)]
    shared = spark.createDataFrame([(doc, 0, 2, slice_) for doc, slice_ in slices], "doc_id long, band int, needed int, slice long")
    links = near_duplicates._candidates(near_duplicates._rarest(shared)).distinct().collect()
    assert {(r.src, r.dst) for r in links} == {(1, 0), (3, 2), (5, 4)}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates(docs, texts, width, percent):
    sets = []
    for t in texts:
        words = (t or "").replace("O", "o").split()
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(range(len(sets)), links)
    rows = near_duplicates.near_duplicate_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}


def test_large_clusters_are_compared_in_tiles(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()}
    monkeypatch.setattr(near_duplicates, "TILE", 700)
    monkeypatch.setattr(near_duplicates, "PART", 200)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 4, 85).collect()} == whole


def test_repeated_passage_is_found_wherever_it_stands(spark):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    passage = prose(60)
    rows = [(i, f"{prose(20 + 7 * i)} {passage} {prose(30)}") for i in range(6)]
    rows += [(10 + i, prose(200)) for i in range(6)] + [(20, None), (21, ""), (22, "a" * 5000)]
    found = repeats.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(6))
    assert all(dict(rows)[r.doc_id][r.start : r.end].strip() in f" {passage} " for r in found)
    assert {r.doc_id for r in found if r.kept} == {0}


def test_each_part_of_a_copied_text_stays_once(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    shared, before, after = prose(40), prose(50), prose(50)
    copied = f"{before} {shared} {after}"
    texts = {1: f"{prose(30)} {shared} {prose(30)}", 2: copied, 4: copied}
    left = {i: bytearray(t.encode()) for i, t in texts.items()}
    for r in repeats.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        assert r.kept == (r.first_doc_id == r.doc_id)
        if not r.kept:
            left[r.doc_id][r.start : r.end] = b"#" * (r.end - r.start)
    assert before in left[2].decode() and after in left[2].decode() and shared in left[1].decode()
    assert set(left[4].decode()) == {"#"}
    assert shared not in left[2].decode()


def test_every_passage_of_fifty_words_is_found(spark):
    draw = random.Random(12)
    prose = lambda n: " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(1, 6))) for _ in range(n))
    planted = [prose(50) for _ in range(400)]
    texts = {i: f"{prose(20)} {planted[i % 400]} {prose(20)}" for i in range(800)}
    found = {i: "" for i in texts}
    for r in repeats.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        found[r.doc_id] += texts[r.doc_id][r.start : r.end]
    assert [i for i in texts if planted[i % 400] not in found[i]] == []


def test_similar_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    values = [(c + draw.normal(scale=0.05, size=16)).tolist() for c in centres for _ in range(5)]
    values += [values[0]] * 60 + [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [1.0] * 3]
    frame = spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>")
    usable = range(len(values) - 6)
    unit = np.array([values[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = _components(range(len(values)), [(a, b) for a, b in zip(*np.nonzero(near)) if a < b])
    rows = {r.vec_id: r for r in vectors.similar_vectors(frame).collect()}
    assert len(rows) == len(values)
    found, true = sum(rows[i].n_links for i in usable), int(near.sum()) - len(usable)
    assert 0.9 * true <= found <= true
    assert np.mean([rows[i].component_id == expected[i] for i in rows]) > 0.9
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(usable), len(values)))
