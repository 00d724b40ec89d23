"""Each job against its SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from catalens.plans import catalog, products, reviews, similarity
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_views

CASES = {
    "product_reviews": (reviews.product_reviews, reviews.PRODUCT_REVIEWS_SQL),
    "reviews_in_band_high": (reviews.reviews_in_band_high, reviews.REVIEWS_IN_BAND_HIGH_SQL),
    "reviews_in_band_low": (reviews.reviews_in_band_low, reviews.REVIEWS_IN_BAND_LOW_SQL),
    "top_helpful_high": (reviews.top_helpful_high, reviews.TOP_HELPFUL_HIGH_SQL),
    "top_helpful_low": (reviews.top_helpful_low, reviews.TOP_HELPFUL_LOW_SQL),
    "top_helpful_high_all": (reviews.top_helpful_high_all, reviews.TOP_HELPFUL_HIGH_ALL_SQL),
    "top_helpful_low_all": (reviews.top_helpful_low_all, reviews.TOP_HELPFUL_LOW_ALL_SQL),
    "top_reviews_by_rating": (reviews.top_reviews_by_rating, reviews.TOP_REVIEWS_BY_RATING_SQL),
    "top_reviews_by_helpful": (reviews.top_reviews_by_helpful, reviews.TOP_REVIEWS_BY_HELPFUL_SQL),
    "review_highlights": (reviews.review_highlights, reviews.REVIEW_HIGHLIGHTS_SQL),
    "review_highlights_all": (reviews.review_highlights_all, reviews.REVIEW_HIGHLIGHTS_ALL_SQL),
    "category_best_sellers": (products.category_best_sellers, products.CATEGORY_BEST_SELLERS_SQL),
    "customer_rating_bias": (reviews.customer_rating_bias, reviews.CUSTOMER_RATING_BIAS_SQL),
    "rating_sum_by_year": (reviews.rating_sum_by_year, reviews.RATING_SUM_BY_YEAR_SQL),
    "review_count_by_year": (reviews.review_count_by_year, reviews.REVIEW_COUNT_BY_YEAR_SQL),
    "mean_rating_by_year": (reviews.mean_rating_by_year, reviews.MEAN_RATING_BY_YEAR_SQL),
    "mean_rating_by_year_all": (reviews.mean_rating_by_year_all, reviews.MEAN_RATING_BY_YEAR_ALL_SQL),
    "mean_rating_by_day": (reviews.mean_rating_by_day, reviews.MEAN_RATING_BY_DAY_SQL),
    "top_helpful_products": (reviews.top_helpful_products, reviews.TOP_HELPFUL_PRODUCTS_SQL),
    "helpfulness_ratio_by_product": (reviews.helpfulness_ratio_by_product, reviews.HELPFULNESS_RATIO_BY_PRODUCT_SQL),
    "duplicate_reviews": (reviews.duplicate_reviews, reviews.DUPLICATE_REVIEWS_SQL),
    "customer_activity": (reviews.customer_activity, reviews.CUSTOMER_ACTIVITY_SQL),
    "top_reviewers": (reviews.top_reviewers, reviews.TOP_REVIEWERS_SQL),
    "review_date_range": (reviews.review_date_range, reviews.REVIEW_DATE_RANGE_SQL),
    "review_bursts": (reviews.review_bursts, reviews.REVIEW_BURSTS_SQL),
    "late_reviews": (reviews.late_reviews, reviews.LATE_REVIEWS_SQL),
    "running_mean_rating": (reviews.running_mean_rating, reviews.RUNNING_MEAN_RATING_SQL),
    "title_editions": (catalog.title_editions, catalog.TITLE_EDITIONS_SQL),
    "similar_link_support": (similarity.similar_link_support, similarity.SIMILAR_LINK_SUPPORT_SQL),
    "product_lookup": (products.product_lookup, products.PRODUCT_LOOKUP_SQL),
    "ranked_products": (products.ranked_products, products.RANKED_PRODUCTS_SQL),
    "products_in_group_exact": (products.products_in_group_exact, products.PRODUCTS_IN_GROUP_EXACT_SQL),
    "products_in_group_first_word": (products.products_in_group_first_word, products.PRODUCTS_IN_GROUP_FIRST_WORD_SQL),
    "products_in_group_contains": (products.products_in_group_contains, products.PRODUCTS_IN_GROUP_CONTAINS_SQL),
    "best_sellers_in_group": (products.best_sellers_in_group, products.BEST_SELLERS_IN_GROUP_SQL),
    "top_rated_in_group": (products.top_rated_in_group, products.TOP_RATED_IN_GROUP_SQL),
    "best_sellers_per_group": (products.best_sellers_per_group, products.BEST_SELLERS_PER_GROUP_SQL),
    "top_rated_per_group": (products.top_rated_per_group, products.TOP_RATED_PER_GROUP_SQL),
    "rank_bands_by_group": (products.rank_bands_by_group, products.RANK_BANDS_BY_GROUP_SQL),
    "products_per_category": (products.products_per_category, products.PRODUCTS_PER_CATEGORY_SQL),
    "group_summary": (catalog.group_summary, catalog.GROUP_SUMMARY_SQL),
    "monthly_review_volume": (catalog.monthly_review_volume, catalog.MONTHLY_REVIEW_VOLUME_SQL),
    "rating_histogram_by_group": (catalog.rating_histogram_by_group, catalog.RATING_HISTOGRAM_BY_GROUP_SQL),
    "declared_vs_listed_rating": (catalog.declared_vs_listed_rating, catalog.DECLARED_VS_LISTED_RATING_SQL),
    "review_count_gaps": (catalog.review_count_gaps, catalog.REVIEW_COUNT_GAPS_SQL),
    "edges_with_source_rank": (similarity.edges_with_source_rank, similarity.EDGES_WITH_SOURCE_RANK_SQL),
    "similar_with_ranks": (similarity.similar_with_ranks, similarity.SIMILAR_WITH_RANKS_SQL),
    "better_selling_similar": (similarity.better_selling_similar, similarity.BETTER_SELLING_SIMILAR_SQL),
    "better_selling_similar_all": (similarity.better_selling_similar_all, similarity.BETTER_SELLING_SIMILAR_ALL_SQL),
    "better_selling_similar_ranked": (similarity.better_selling_similar_ranked, similarity.BETTER_SELLING_SIMILAR_RANKED_SQL),
    "dangling_similar_edges": (similarity.dangling_similar_edges, similarity.DANGLING_SIMILAR_EDGES_SQL),
    "reciprocal_similar_pairs": (similarity.reciprocal_similar_pairs, similarity.RECIPROCAL_SIMILAR_PAIRS_SQL),
    "similar_in_degree_top": (similarity.similar_in_degree_top, similarity.SIMILAR_IN_DEGREE_TOP_SQL),
    "two_hop_better_selling": (similarity.two_hop_better_selling, similarity.TWO_HOP_BETTER_SELLING_SQL),
    "cross_group_similar_share": (similarity.cross_group_similar_share, similarity.CROSS_GROUP_SIMILAR_SHARE_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    result = job(spark, root)
    con = duck_views(root)
    cursor = con.execute(sql)
    expected_columns = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected, f"{name}@{folder}")


def test_running_mean_with_small_blocks(spark):
    from catalens.operators.reviews import running_mean_rating
    from catalens.sources import tables

    root = data_dir("odd")
    small = running_mean_rating(tables.reviews(spark, root), block=3)
    cursor = duck_views(root).execute(reviews.RUNNING_MEAN_RATING_SQL)
    assert_same_rows(small.collect(), cursor.fetchall(), "running mean, 3-id blocks")
