"""Source divergences against brute force on small made-up documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from catalens.llm import divergence


def _brute(rows, least, top):
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, documents = {}, {}
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(upper) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        own = groups.setdefault((lang, source), {})
        for t in terms:
            own[t] = own.get(t, 0) + 1
        for t in set(terms):
            documents[lang, t] = documents.get((lang, t), 0) + 1
    found = []
    for lang in {g[0] for g in groups}:
        kept = [t for (x, t), n in documents.items() if x == lang and n >= least]
        sources = {s: [c.get(t, 0) for t in kept] for (x, s), c in groups.items() if x == lang}
        share = lambda counts: [1 + 1_000_000_000 * (c + 5) // (sum(counts) + 5 * len(kept)) for c in counts]
        whole = share([sum(x) for x in zip(*sources.values())])
        p = {s: share(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(p[s], p[o])), o.encode()) for o in sources if o != s]
            terms = [(b - a, t.encode()) for t, n, a, b in zip(kept, sources[s], p[s], whole) if n and a > b]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    words = ["the", "The", "été", "ÉTÉ", "a-b", "x1y", "naïve", "_", "99"] + ["".join(draw.choices("abcdef", k=3)) for _ in range(40)]
    found = [(draw.choice(["en", "en", "fr", None]), draw.choice([None, "", "hot", "hot", "hot", "b", "c", "d", "e", "f", "ü", "z"]),
              " ".join(draw.choices(words[: draw.choice([9, 30, 49])], k=draw.randint(0, 60)))) for _ in range(300)]
    return found + [("en", "silent", None), ("en", "numbers", "12 \x00 34"), ("xx", "only", "rare"), ("xx", "other", ""), ("fr", "long", "the a " * 20_000)]


def test_divergences(spark, rows, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES", 3)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("other")).repartition(6)
    found = divergence.source_divergences(docs, least_documents=12, top=5)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == _brute(rows, 12, 5)


def test_small_blocks_give_the_same_sums(spark):
    counts = spark.createDataFrame([("l", s, t, p) for s, p in (("a", 5), ("b", 9), ("c", 2)) for t in "uvwxyz"[: p]], "lang string, source string, term string, p long")
    groups = spark.createDataFrame([("l", s, 1) for s in "abcd"], "lang string, source string, p_none long")
    languages = spark.createDataFrame([("l", 4, 6)], "lang string, n_sources long, n_terms long")
    whole = divergence.pair_divergences(counts, groups, languages)
    small = divergence.pair_divergences(counts, groups, languages, sources=1, terms=2)
    named = lambda df: sorted((*sorted((r.a, r.b)), r.value) for r in df.collect())
    assert named(whole) == named(small)
    assert ("a", "b", 5 * 4 + 8) in named(whole)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergences(docs).count() == 0


def test_the_counts_of_terms_are_not_sent_to_every_executor(spark, capsys):
    """Made-up texts of many words from few sources: only the few sources may be broadcast."""
    texts = [("en", f"s{i % 3}", " ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(i % 3, 30_000, 2))) for i in range(6)]
    docs = spark.createDataFrame(texts, "lang string, source string, text string")
    divergence.source_divergences(docs, least_documents=1).explain()
    lines = capsys.readouterr().out.splitlines()
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next(i for i in range(at, len(lines)) if "FileScan" in lines[i] or "Aggregate" in lines[i])
            assert "term#" not in lines[below] or "Aggregate" in lines[below], lines[below]
