"""States at review time, title search, rating shifts, co-reviewed products, cores and group rules; small rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from catalens.operators import graph, search, shifts, similarity
from catalens.plans import  products, reviews
from catalens.plans import similarity as links


def test_one_index_answers_any_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 2)
    titles = ["The night, the GARDEN", "night night", None, "...", "Garden of the day", "Ünder"] + ["filler words only"] * 5
    table = spark.createDataFrame([(i, f"a{i}", t) for i, t in enumerate(titles)], "product_id long, asin string, title string")
    search.write_title_index(table, f"{tmp_path}/index")
    found = search.search_titles(spark, f"{tmp_path}/index", ["Night GARDEN!", "night garden", "ünder", "absent", "?"], k=2)
    places = {}
    for r in found.orderBy("search", "position").collect():
        places.setdefault(r.search, []).append(r.product_id)
    assert places == {"Night GARDEN!": [0, 1], "night garden": [0, 1], "ünder": [5]}


def _cheapest(ratings, penalty):
    days, best = len(ratings), None
    for count in range(days):
        for cuts in itertools.combinations(range(1, days), count):
            parts = [np.concatenate(ratings[a:b]) for a, b in zip((0, *cuts), (*cuts, days))]
            cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count
            if best is None or cost < best[0] - 1e-6:
                best = (cost, list(cuts))
    return best[1]


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_cut(seed):
    draw = np.random.default_rng(seed)
    levels = np.repeat(draw.integers(1, 6, 3), 3)
    ratings = [np.clip(draw.integers(-1, 2, draw.integers(1, 6)) + level, 1, 5).astype(float) for level in levels]
    days = [np.array([f(r) for r in ratings]) for f in (len, np.sum, lambda r: (r**2).sum())]
    assert shifts.cheapest_cut(*days, penalty=2.0) == _cheapest(ratings, 2.0)


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    day = lambda n: (dt.date(2001, 1, 1) + dt.timedelta(days=n)).isoformat()
    rows = [("steady", day(i % 50), 3) for i in range(500)] + [("falls", day(i), 5 if i < 30 else 1) for i in range(60)] + [("falls", "2001-2-30", 1)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "review_id long, asin string, review_date string, rating int")
    found = shifts.rating_change_points(table.union(table)).collect()
    assert [tuple(r) for r in found] == [("falls", dt.date(2001, 1, 31), 5.0, 1.0, 30, 30)]


def _cores(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    cores, k = {}, 0
    while near:
        node = min(near, key=lambda n: len(near[n]))
        k = max(k, len(near[node]))
        cores[node] = k
        for other in near.pop(node):
            near[other].discard(node)
    return cores


def test_core_numbers_equal_peeling(spark):
    draw = random.Random(8)
    links = [(f"n{draw.randrange(60)}", f"n{draw.randrange(60) // draw.choice([1, 1, 6])}") for _ in range(200)] + [("x", "x")]
    edges = spark.createDataFrame([(a, 1, b) for a, b in links], "asin string, similar_seq int, similar_asin string")
    table = spark.createDataFrame([("alone",), ("n1",)], "asin string")
    found = {r.asin: r.core_number for r in graph.similar_core_numbers(table, edges).collect()}
    cores = _cores(links)
    assert found == {**dict.fromkeys(["alone", "x"], 0), **cores}
    assert max(found.values()) > 2


def test_empty_tables(spark):
    edges = spark.createDataFrame([], "asin string, similar_seq int, similar_asin string")
    table = spark.createDataFrame([], "asin string")
    listed = spark.createDataFrame([], "review_id long, asin string, review_date string, customer_id string, rating int")
    assert graph.similar_core_numbers(table, edges).count() == 0
    assert graph.similar_pagerank(table, edges).count() == 0
    assert similarity.co_reviewed_products(edges, listed).count() == 0
    assert shifts.rating_change_points(listed).count() == 0


def test_common_reviewers_are_looked_up_only_for_pairs_that_can_overlap_enough(spark, monkeypatch):
    # made-up reviews: A and B share 3 of 100 reviewers each, A and C share 20, two of whom review all products
    listed = {"A": range(100), "B": [0, 1, 2, *range(200, 297)], "C": [0, 1, *range(50, 68), *range(300, 380)]}
    for n in range(8):
        listed[f"D{n}"] = [0, 1]
    rows = [(asin, f"R{who:03d}") for asin, people in listed.items() for who in people]
    asked, look_up = [], similarity._with_most_active

    def noted(pairs, *rest):
        asked.extend((r.asin, r.other) for r in pairs.collect())
        return look_up(pairs, *rest)

    monkeypatch.setattr(similarity, "_with_most_active", noted)
    edges = spark.createDataFrame([], "asin string, similar_asin string")
    found = similarity.co_reviewed_products(edges, spark.createDataFrame(rows, "asin string, customer_id string")).collect()
    assert [tuple(r) for r in found] == [("A", "C", 20, 20 / 180)]
    assert asked == [("A", "C")]
