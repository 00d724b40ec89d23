"""Approximate and sampled jobs checked against exact answers and their stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catalens.operators import quality
from catalens.operators.sketches import frequent_reviewers_approx
from catalens.plans import catalog, products, reviews
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_review_validation_matches_sql(spark, folder):
    root = data_dir(folder)
    result = reviews.review_validation(spark, root)
    cursor = duck_views(root).execute(reviews.REVIEW_VALIDATION_SQL)
    assert_same_rows(result.collect(), cursor.fetchall(), folder)


def test_clean_rows_pass_unchanged(spark):
    # made-up rows for the test, one clean and one with several problems
    rows = spark.createDataFrame(
        [(1, "a", "2003-6-27", "A1", 5, 3, 2, None), (2, "zz", "2003-2-30", " ", 7, 1, 4, None)],
        "review_id bigint, asin string, review_date string, customer_id string, rating int, votes int, helpful int, loaded_at timestamp",
    )
    catalogue = spark.createDataFrame([("a",)], "asin string")
    clean, bad = quality.split_reviews(rows, catalogue)
    assert [tuple(r) for r in clean.collect()] == [(1, "a", "2003-6-27", "A1", 5, 3, 2, None)]
    assert sorted(r.problem for r in bad.collect()) == sorted(
        ["bad_date", "rating_range", "helpful_over_votes", "no_customer", "unknown_product"]
    )


def _exact_customer_counts(root):
    con = duck_views(root)
    rows = con.execute(
        "SELECT customer_id, count(*) FROM (SELECT DISTINCT * FROM reviews) WHERE customer_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    return dict(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_frequent_reviewers_bounds(spark, folder):
    root = data_dir(folder)
    exact = _exact_customer_counts(root)
    total = sum(exact.values())
    got = {r.customer_id: r.est_reviews for r in reviews.frequent_reviewers_approx(spark, root).collect()}
    for customer, count in exact.items():
        if count >= 0.005 * total:
            assert customer in got
        if count < 0.004 * total:
            assert customer not in got
    for customer, est in got.items():
        assert abs(est - exact[customer]) <= 0.001 * total


def test_frequent_reviewers_with_tiny_summaries(spark):
    # made-up stream: one heavy customer among many light ones, split over many partitions
    rows = [(i, f"A{i % 997}" if i % 3 else "HEAVY") for i in range(30000)]
    df = spark.createDataFrame(rows, "review_id bigint, customer_id string").repartition(13)
    got = {r.customer_id: r.est_reviews for r in frequent_reviewers_approx(df, support=0.2, error=0.01).collect()}
    assert set(got) == {"HEAVY"}
    assert abs(got["HEAVY"] - 10000) <= 0.01 * 30000


@pytest.mark.parametrize("folder", ["odd", "sf0.01", "sf0.1"])
def test_approx_distinct_reviewers(spark, folder):
    root = data_dir(folder)
    got = {r.product_group: (r.reviews, r.approx_customers) for r in catalog.approx_distinct_reviewers_by_group(spark, root).collect()}
    exact = duck_views(root).execute(
        """SELECT p.product_group, count(*), count(DISTINCT r.customer_id)
           FROM (SELECT DISTINCT * FROM reviews) r JOIN products p ON r.asin = p.asin
           WHERE p.product_group IS NOT NULL AND r.customer_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert set(got) == {g for g, _, _ in exact}
    for group, n, distinct in exact:
        assert got[group][0] == n
        assert abs(got[group][1] - distinct) <= 0.05 * distinct


def test_salesrank_quantiles(spark):
    root = data_dir("sf0.01")
    got = products.salesrank_quantiles_by_group(spark, root).collect()
    ranks = {}
    for g, r in duck_views(root).execute(
        "SELECT product_group, salesrank FROM products WHERE product_group IS NOT NULL AND salesrank IS NOT NULL AND salesrank <> -1"
    ).fetchall():
        ranks.setdefault(g, []).append(r)
    assert {(r.product_group, r.p) for r in got} == {(g, p) for g in ranks for p in (0.5, 0.9, 0.99)}
    for row in got:
        values = ranks[row.product_group]
        n = len(values)
        assert row.salesrank_q in values
        assert sum(v <= row.salesrank_q for v in values) / n >= row.p - 0.01
        assert sum(v < row.salesrank_q for v in values) / n <= row.p + 0.01


def test_review_sample_by_group(spark):
    root = data_dir("sf0.1")
    got = catalog.review_sample_by_group(spark, root)
    rows = got.collect()
    assert len({r.review_id for r in rows}) == len(rows)
    counts = dict(duck_views(root).execute(
        """SELECT p.product_group, count(*) FROM (SELECT DISTINCT * FROM reviews) r JOIN products p ON r.asin = p.asin
           WHERE p.product_group IS NOT NULL GROUP BY 1"""
    ).fetchall())
    kept = {}
    for r in rows:
        kept[r.product_group] = kept.get(r.product_group, 0) + 1
    for group, n in counts.items():
        assert abs(kept.get(group, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 3, group
    again = {r.review_id for r in catalog.review_sample_by_group(spark, root).select("review_id").collect()}
    assert again == {r.review_id for r in rows}
    assert got.where(F.col("rating").isNull()).count() == 0
