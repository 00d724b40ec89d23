"""The SQL statements over registered views return the DataFrame jobs' rows."""

from __future__ import annotations

import pytest

from catalens.plans import products, reviews, similarity
from catalens.plans import sql_report as report
from tests.compare import assert_same_rows
from tests.conftest import data_dir

TWINS = {
    "top_helpful_high": lambda spark, root, asin, group: reviews.top_helpful_high(spark, root, asin),
    "top_helpful_low": lambda spark, root, asin, group: reviews.top_helpful_low(spark, root, asin),
    "review_highlights": lambda spark, root, asin, group: reviews.review_highlights(spark, root, asin),
    "better_selling_similar": lambda spark, root, asin, group: similarity.better_selling_similar(spark, root, asin),
    "mean_rating_by_year": lambda spark, root, asin, group: reviews.mean_rating_by_year(spark, root, asin),
    "best_sellers_in_group": lambda spark, root, asin, group: products.best_sellers_in_group(spark, root, group),
    "top_rated_in_group": lambda spark, root, asin, group: products.top_rated_in_group(spark, root, group),
}

# Keys with leading zeros, letters, no reviews and no better neighbour, plus one absent key.
PARAMS = [("5108772807", "Book"), ("B00051M9GI", "Video Games"), ("0000000000", "Video"), ("does-not-exist", "Toy")]


@pytest.mark.parametrize("asin,group", PARAMS)
@pytest.mark.parametrize("question", sorted(TWINS))
def test_sql_equals_dataframe(spark, question, asin, group):
    root = data_dir("odd")
    report.register_tables(spark, root)
    sql_rows = report.sql_answer(spark, question, asin=asin, group=group)
    df_rows = TWINS[question](spark, root, asin, group)
    assert sql_rows.columns == df_rows.columns
    assert_same_rows(sql_rows.collect(), df_rows.collect(), question)


def test_report_covers_every_question(spark):
    rows = report.sql_report(spark, data_dir("sf0.001")).collect()
    assert {r.question for r in rows} <= set(report.STATEMENTS)
    assert {"mean_rating_by_year", "best_sellers_in_group", "top_rated_in_group"} <= {r.question for r in rows}
