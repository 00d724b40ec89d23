"""Jobs that relate reviews to the products and groups they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens.operators import baskets
from catalens.operators import catalog as ops
from catalens.plans.sqlparts import UNIQUE_REVIEWS, listed_date
from catalens.sources import tables


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_summary(tables.products(spark, root), tables.reviews(spark, root))


GROUP_SUMMARY_SQL = f"""
SELECT p.product_group, p.products, p.ranked, p.unranked, p.mean_declared_rating,
       coalesce(r.listed_reviews, 0) AS listed_reviews
FROM (SELECT product_group, count(*) AS products,
             count(*) FILTER (WHERE salesrank IS NOT NULL AND salesrank <> -1) AS ranked,
             count(*) FILTER (WHERE salesrank = -1) AS unranked,
             avg(avg_rating) FILTER (WHERE reviews_total > 0) AS mean_declared_rating
      FROM products WHERE product_group IS NOT NULL GROUP BY product_group) p
LEFT JOIN (SELECT pr.product_group, count(*) AS listed_reviews
           FROM {UNIQUE_REVIEWS} r JOIN products pr ON r.asin = pr.asin
           WHERE pr.product_group IS NOT NULL GROUP BY pr.product_group) r
ON p.product_group = r.product_group
"""


def monthly_review_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.monthly_review_volume(tables.products(spark, root), tables.reviews(spark, root))


MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT p.product_group, CAST(date_trunc('month', d) AS DATE) AS review_month,
       count(*) AS review_count, avg(rating) AS mean_rating
FROM (SELECT asin, rating, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r) r
JOIN products p ON r.asin = p.asin
WHERE d IS NOT NULL AND p.product_group IS NOT NULL GROUP BY ALL
"""


def rating_histogram_by_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_histogram_by_group(tables.products(spark, root), tables.reviews(spark, root))


RATING_HISTOGRAM_BY_GROUP_SQL = f"""
SELECT p.product_group, r.rating, count(*) AS review_count
FROM {UNIQUE_REVIEWS} r JOIN products p ON r.asin = p.asin
WHERE p.product_group IS NOT NULL GROUP BY ALL
"""


def declared_vs_listed_rating(spark: SparkSession, root: str) -> DataFrame:
    return ops.declared_vs_listed_rating(tables.products(spark, root), tables.reviews(spark, root))


DECLARED_VS_LISTED_RATING_SQL = f"""
SELECT p.asin, p.avg_rating, avg(r.rating) AS listed_mean, count(*) AS listed_count,
       avg(r.rating) - p.avg_rating AS gap
FROM products p JOIN {UNIQUE_REVIEWS} r ON r.asin = p.asin
WHERE p.avg_rating IS NOT NULL GROUP BY p.asin, p.avg_rating
"""


def review_count_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.review_count_gaps(tables.products(spark, root), tables.reviews(spark, root))


REVIEW_COUNT_GAPS_SQL = f"""
SELECT asin, reviews_total, reviews_downloaded, listed_count FROM (
  SELECT p.asin, p.reviews_total, p.reviews_downloaded, coalesce(n, 0) AS listed_count
  FROM products p LEFT JOIN (SELECT asin, count(*) AS n FROM {UNIQUE_REVIEWS} r GROUP BY asin) c ON c.asin = p.asin
  WHERE p.reviews_total IS NOT NULL AND p.reviews_downloaded IS NOT NULL
) WHERE NOT (reviews_total = reviews_downloaded AND reviews_downloaded = listed_count)
"""


def approx_distinct_reviewers_by_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_distinct_reviewers_by_group(tables.products(spark, root), tables.reviews(spark, root))


def review_sample_by_group(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    return ops.review_sample_by_group(tables.products(spark, root), tables.reviews(spark, root), fraction)


def title_editions(spark: SparkSession, root: str) -> DataFrame:
    return ops.title_editions(tables.products(spark, root), tables.reviews(spark, root))


TITLE_EDITIONS_SQL = rf"""
SELECT title_key, count(*) AS listings, count(DISTINCT product_group) AS product_groups,
       arg_min(asin, (salesrank, product_id)) FILTER (WHERE salesrank IS NOT NULL AND salesrank <> -1) AS best_asin,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count, sum(stars) / sum(rated) AS mean_rating
FROM (SELECT *, trim(regexp_replace(lower(title), '[\s\x0B\x85\p{{Z}}]+', ' ', 'g')) AS title_key FROM products) p
LEFT JOIN (SELECT asin AS reviewed, count(*) AS n, count(rating) AS rated, sum(rating) AS stars
           FROM {UNIQUE_REVIEWS} r GROUP BY asin) ON asin = reviewed
WHERE title_key <> '' GROUP BY title_key HAVING count(*) > 1
"""


def category_tree_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_tree_totals(tables.products(spark, root), tables.reviews(spark, root))


CATEGORY_TREE_TOTALS_SQL = f"""
WITH paths AS (SELECT DISTINCT asin, unnest(category_paths) AS path FROM products),
split AS (SELECT asin, string_split(path[2:], '|') AS segments FROM paths WHERE path LIKE '|%'),
placed AS (SELECT DISTINCT asin, depth, '|' || array_to_string(segments[1:depth], '|') AS node
           FROM (SELECT asin, segments, unnest(range(1, len(segments) + 1)) AS depth FROM split)),
rated AS (SELECT asin, count(*) AS n, sum(rating) AS stars FROM {UNIQUE_REVIEWS} GROUP BY asin)
SELECT node, CAST(depth AS INT) AS depth, count(*) AS products, CAST(coalesce(sum(n), 0) AS BIGINT) AS review_count, sum(stars) / sum(n) AS mean_rating
FROM placed LEFT JOIN rated USING (asin) GROUP BY node, depth
"""


def group_buying_rules(spark: SparkSession, root: str) -> DataFrame:
    return baskets.group_buying_rules(tables.reviews(spark, root), tables.products(spark, root))


GROUP_BUYING_RULES_SQL = """
WITH RECURSIVE bought AS (SELECT DISTINCT customer_id, product_group FROM reviews JOIN products USING (asin)
                          WHERE customer_id IS NOT NULL AND product_group IS NOT NULL),
sets AS (
  SELECT customer_id, [product_group] AS groups FROM bought
  UNION ALL
  SELECT s.customer_id, list_append(s.groups, b.product_group) FROM sets s JOIN bought b USING (customer_id) WHERE b.product_group > s.groups[-1]
), counted AS (
  SELECT groups, count(*) AS n, count(*) / (SELECT count(DISTINCT customer_id) FROM bought) AS support FROM sets GROUP BY groups
)
SELECT a.groups AS antecedent, c.groups[1] AS consequent, b.n AS customers, b.support, b.support / a.support AS confidence,
       b.support / a.support / c.support AS lift
FROM counted b JOIN counted a ON len(a.groups) = len(b.groups) - 1 AND list_has_all(b.groups, a.groups)
JOIN counted c ON len(c.groups) = 1 AND list_contains(b.groups, c.groups[1]) AND NOT list_contains(a.groups, c.groups[1])
WHERE b.support >= 0.01 AND b.support / a.support >= 0.5
"""
