"""Per-product and per-group forms agree with the all-at-once forms, and plans keep their shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from catalens.plans import products, reviews, similarity
from catalens.sources import tables
from catalens.operators import reviews as R
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ASINS = ["5108772807", "B00051M9GI", "0000000000"]


@pytest.mark.parametrize("asin", ASINS)
def test_single_product_equals_filtered_all(spark, asin):
    root = data_dir("odd")
    rv = tables.reviews(spark, root)
    for band in ("high", "low"):
        one = R.top_helpful(rv, band, asin=asin)
        every = R.top_helpful(rv, band).where(F.col("asin") == asin)
        assert_same_rows(one.collect(), every.collect(), band)
    one = similarity.better_selling_similar(spark, root, asin)
    every = similarity.better_selling_similar_all(spark, root).where(F.col("asin") == asin).drop("source_salesrank")
    assert_same_rows(one.collect(), every.collect(), "better selling")
    one = reviews.mean_rating_by_year(spark, root, asin)
    every = reviews.mean_rating_by_year_all(spark, root).where(F.col("asin") == asin)
    assert_same_rows(one.collect(), every.collect(), "by year")


@pytest.mark.parametrize("group", ["Book", "Video", "Video Games", "Baby Product"])
def test_group_equals_filtered_per_group(spark, group):
    root = data_dir("odd")
    one = products.best_sellers_in_group(spark, root, group).drop("product_group")
    every = products.best_sellers_per_group(spark, root).where(F.col("product_group") == group).drop("product_group")
    assert_same_rows(one.select(*sorted(one.columns)).collect(), every.select(*sorted(one.columns)).collect(), group)
    one = products.top_rated_in_group(spark, root, group).drop("product_group")
    every = products.top_rated_per_group(spark, root).where(F.col("product_group") == group).drop("product_group")
    assert_same_rows(one.select(*sorted(one.columns)).collect(), every.select(*sorted(one.columns)).collect(), group)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reviews.top_helpful_high_all, reviews.top_helpful_low, reviews.review_highlights, products.best_sellers_per_group,
     products.top_rated_per_group],
)
def test_top_k_limits_before_the_shuffle(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_single_product_filter_reaches_the_scan(spark):
    plan = _plan(reviews.top_helpful_high(spark, data_dir("sf0.01")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "asin" in scan and "5108772807" in scan


@pytest.mark.parametrize(
    "job",
    [reviews.mean_rating_by_year_all, reviews.running_mean_rating, similarity.two_hop_better_selling,
     reviews.review_validation, reviews.customer_activity],
)
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
