"""Jobs over the reviews table: question (a), the rating series of question
(c), and review-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens.operators import quality, sessions, shifts, sketches
from catalens.operators import reviews as ops
from catalens.plans.sqlparts import UNIQUE_REVIEWS, listed_date
from catalens.session import work_dir
from catalens.sources import tables

EXAMPLE_ASIN = "5108772807"  # the sample catalogue's most reviewed product


def product_reviews(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN) -> DataFrame:
    return ops.product_reviews(tables.reviews(spark, root), asin)


PRODUCT_REVIEWS_SQL = f"""
SELECT review_id, asin, review_date, customer_id, rating, votes, helpful
FROM {UNIQUE_REVIEWS} r WHERE asin = '{EXAMPLE_ASIN}'
"""


def reviews_in_band_high(spark: SparkSession, root: str) -> DataFrame:
    return ops.reviews_in_band(tables.reviews(spark, root), "high")


def reviews_in_band_low(spark: SparkSession, root: str) -> DataFrame:
    return ops.reviews_in_band(tables.reviews(spark, root), "low")


REVIEWS_IN_BAND_HIGH_SQL = f"""
SELECT review_id, asin, review_date, customer_id, rating, votes, helpful
FROM {UNIQUE_REVIEWS} r WHERE rating = 5
"""

REVIEWS_IN_BAND_LOW_SQL = f"""
SELECT review_id, asin, review_date, customer_id, rating, votes, helpful
FROM {UNIQUE_REVIEWS} r WHERE rating < 5
"""


def top_helpful_high(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, k: int = 5) -> DataFrame:
    return ops.top_helpful(tables.reviews(spark, root), "high", asin=asin, k=k)


def top_helpful_low(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, k: int = 5) -> DataFrame:
    return ops.top_helpful(tables.reviews(spark, root), "low", asin=asin, k=k)


def top_helpful_high_all(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_helpful(tables.reviews(spark, root), "high", k=k)


def top_helpful_low_all(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_helpful(tables.reviews(spark, root), "low", k=k)


def top_reviews_by_rating(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, k: int = 5) -> DataFrame:
    return ops.top_reviews(tables.reviews(spark, root), ops.by_rating(), k=k, asin=asin)


def top_reviews_by_helpful(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, k: int = 5) -> DataFrame:
    return ops.top_reviews(tables.reviews(spark, root), ops.by_helpful(), k=k, asin=asin)


def _top_reviews_sql(where: str, order: str) -> str:
    return f"""
SELECT position, review_id, asin, review_date, customer_id, rating, votes, helpful FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY {order}) AS INT) AS position
  FROM {UNIQUE_REVIEWS} r WHERE {where}
) WHERE position <= 5
"""


TOP_HELPFUL_HIGH_SQL = _top_reviews_sql(f"rating = 5 AND asin = '{EXAMPLE_ASIN}'", "helpful DESC, review_id")
TOP_HELPFUL_LOW_SQL = _top_reviews_sql(f"rating < 5 AND asin = '{EXAMPLE_ASIN}'", "helpful DESC, review_id")
TOP_HELPFUL_HIGH_ALL_SQL = _top_reviews_sql("rating = 5", "helpful DESC, review_id")
TOP_HELPFUL_LOW_ALL_SQL = _top_reviews_sql("rating < 5", "helpful DESC, review_id")
TOP_REVIEWS_BY_RATING_SQL = _top_reviews_sql(f"asin = '{EXAMPLE_ASIN}'", "rating DESC, review_id")
TOP_REVIEWS_BY_HELPFUL_SQL = _top_reviews_sql(f"asin = '{EXAMPLE_ASIN}'", "helpful DESC, review_id")


def review_highlights(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, k: int = 5) -> DataFrame:
    return ops.review_highlights(tables.reviews(spark, root), asin, k)


REVIEW_HIGHLIGHTS_SQL = f"""
SELECT band, position, review_id, review_date, customer_id, rating, helpful FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY helpful DESC, review_id) AS INT) AS position
  FROM (SELECT *, CASE WHEN rating = 5 THEN 'high' ELSE 'low' END AS band
        FROM {UNIQUE_REVIEWS} r WHERE asin = '{EXAMPLE_ASIN}')
) WHERE position <= 5
"""

def review_highlights_all(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.review_highlights(tables.reviews(spark, root), None, k)


REVIEW_HIGHLIGHTS_ALL_SQL = f"""
SELECT asin, band, position, review_id, review_date, customer_id, rating, helpful FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin, band ORDER BY helpful DESC, review_id) AS INT) AS position
  FROM (SELECT *, CASE WHEN rating = 5 THEN 'high' ELSE 'low' END AS band FROM {UNIQUE_REVIEWS} r)
) WHERE position <= 5
"""

_DATED = f"(SELECT asin, rating, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r)"


def rating_sum_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.rating_sum_by_year(tables.reviews(spark, root))


def review_count_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.review_count_by_year(tables.reviews(spark, root))


def mean_rating_by_year(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN) -> DataFrame:
    return ops.mean_rating_by_year(tables.reviews(spark, root), asin)


def mean_rating_by_year_all(spark: SparkSession, root: str) -> DataFrame:
    return ops.mean_rating_by_year(tables.reviews(spark, root))


def mean_rating_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.mean_rating_by_day(tables.reviews(spark, root))


RATING_SUM_BY_YEAR_SQL = f"""
SELECT asin, CAST(year(d) AS INT) AS review_year, CAST(sum(rating) AS BIGINT) AS rating_sum
FROM {_DATED} WHERE d IS NOT NULL GROUP BY ALL
"""

REVIEW_COUNT_BY_YEAR_SQL = f"""
SELECT asin, CAST(year(d) AS INT) AS review_year, count(*) AS review_count
FROM {_DATED} WHERE d IS NOT NULL GROUP BY ALL
"""

MEAN_RATING_BY_YEAR_SQL = f"""
SELECT asin, CAST(year(d) AS INT) AS review_year, avg(rating) AS mean_rating
FROM {_DATED} WHERE d IS NOT NULL AND asin = '{EXAMPLE_ASIN}' GROUP BY ALL
"""

MEAN_RATING_BY_YEAR_ALL_SQL = f"""
SELECT asin, CAST(year(d) AS INT) AS review_year, avg(rating) AS mean_rating
FROM {_DATED} WHERE d IS NOT NULL GROUP BY ALL
"""

MEAN_RATING_BY_DAY_SQL = f"""
SELECT asin, d AS review_date, avg(rating) AS mean_rating, count(*) AS review_count
FROM {_DATED} WHERE d IS NOT NULL GROUP BY ALL
"""


def top_helpful_products(spark: SparkSession, root: str, k: int = 10, min_rating: int = 4) -> DataFrame:
    return ops.top_helpful_products(tables.reviews(spark, root), k, min_rating)


TOP_HELPFUL_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_helpful DESC, asin) AS INT) AS position, asin, mean_helpful, review_count
FROM (SELECT asin, avg(helpful) AS mean_helpful, count(*) AS review_count
      FROM {UNIQUE_REVIEWS} r WHERE rating >= 4 GROUP BY asin)
ORDER BY mean_helpful DESC, asin LIMIT 10
"""


def helpfulness_ratio_by_product(spark: SparkSession, root: str) -> DataFrame:
    return ops.helpfulness_ratio_by_product(tables.reviews(spark, root))


HELPFULNESS_RATIO_BY_PRODUCT_SQL = f"""
SELECT asin, total_votes, total_helpful, total_helpful / total_votes AS ratio FROM (
  SELECT asin, CAST(sum(votes) AS BIGINT) AS total_votes, CAST(sum(helpful) AS BIGINT) AS total_helpful
  FROM {UNIQUE_REVIEWS} r GROUP BY asin
) WHERE total_votes > 0
"""


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ops.duplicate_reviews(tables.reviews(spark, root))


DUPLICATE_REVIEWS_SQL = f"""
SELECT min(review_id) AS first_review_id, asin, review_date, customer_id, rating, votes, helpful,
       count(*) AS copies
FROM {UNIQUE_REVIEWS} r
GROUP BY asin, review_date, customer_id, rating, votes, helpful HAVING count(*) >= 2
"""


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_activity(tables.reviews(spark, root))


CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS review_count, count(DISTINCT asin) AS distinct_products,
       avg(rating) AS mean_rating, min(d) AS first_date, max(d) AS last_date
FROM (SELECT *, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def top_reviewers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return ops.top_reviewers(tables.reviews(spark, root), k)


TOP_REVIEWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, customer_id) AS INT) AS position, customer_id, review_count
FROM (SELECT customer_id, count(*) AS review_count FROM {UNIQUE_REVIEWS} r
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY review_count DESC, customer_id LIMIT 100
"""


def review_date_range(spark: SparkSession, root: str) -> DataFrame:
    return ops.review_date_range(tables.reviews(spark, root))


REVIEW_DATE_RANGE_SQL = f"""
SELECT asin, min(d) AS first_review_date, max(d) AS last_review_date,
       count(d) AS dated_reviews, count(*) - count(d) AS undated_reviews
FROM (SELECT asin, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r) GROUP BY asin
"""


def review_bursts(spark: SparkSession, root: str, threshold: int = 20) -> DataFrame:
    return ops.review_bursts(tables.reviews(spark, root), threshold)


REVIEW_BURSTS_SQL = f"""
SELECT asin, d AS review_date, count(*) AS review_count, count(DISTINCT customer_id) AS distinct_customers,
       avg(rating) AS mean_rating
FROM (SELECT *, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r)
WHERE d IS NOT NULL GROUP BY asin, d HAVING count(*) >= 20
"""


def late_reviews(spark: SparkSession, root: str, min_lag_days: int = 30) -> DataFrame:
    return ops.late_reviews(tables.reviews(spark, root), min_lag_days)


LATE_REVIEWS_SQL = f"""
SELECT review_id, asin, d AS review_date, loaded_at, lag_days FROM (
  SELECT review_id, asin, loaded_at, {listed_date('review_date')} AS d,
         CAST(date_diff('day', {listed_date('review_date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS INT) AS lag_days
  FROM {UNIQUE_REVIEWS} r
) WHERE d IS NOT NULL AND lag_days > 30
"""


def running_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return ops.running_mean_rating(tables.reviews(spark, root))


RUNNING_MEAN_RATING_SQL = f"""
SELECT review_id, asin, d AS review_date,
       count(*) OVER w AS running_count, avg(rating) OVER w AS running_mean
FROM (SELECT *, {listed_date('review_date')} AS d FROM {UNIQUE_REVIEWS} r) WHERE d IS NOT NULL
WINDOW w AS (PARTITION BY asin ORDER BY d, review_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def frequent_reviewers_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_reviewers_approx(tables.reviews(spark, root))


def review_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every review to ``out_dir``, clean ones apart, and return the problems of the others.

    ``out_dir`` must be new; :func:`catalens.operators.quality.clean_reviews`
    reads the clean rows from it, unchanged.
    """
    target = out_dir or work_dir(spark, "checked-reviews")
    quality.write_checked(tables.reviews(spark, root), tables.products(spark, root), target)
    return quality.quarantined(spark, target)


REVIEW_VALIDATION_SQL = f"""
WITH flagged AS (
  SELECT r.review_id, r.asin, [
    CASE WHEN {listed_date('r.review_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
    CASE WHEN r.helpful > r.votes THEN 'helpful_over_votes' END,
    CASE WHEN r.votes < 0 OR r.helpful < 0 THEN 'negative_count' END,
    CASE WHEN r.customer_id IS NULL OR trim(r.customer_id) = '' THEN 'no_customer' END,
    CASE WHEN p.asin IS NULL THEN 'unknown_product' END,
    CASE WHEN c.n > 1 THEN 'delivered_twice' END
  ] AS problems
  FROM reviews r
  LEFT JOIN (SELECT DISTINCT asin FROM products) p ON r.asin = p.asin
  LEFT JOIN (SELECT review_id, count(*) AS n FROM reviews GROUP BY review_id) c ON r.review_id = c.review_id
)
SELECT review_id, asin, problem FROM (SELECT review_id, asin, unnest(problems) AS problem FROM flagged)
WHERE problem IS NOT NULL
"""


def customer_rating_bias(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_rating_bias(tables.reviews(spark, root))


CUSTOMER_RATING_BIAS_SQL = f"""
WITH r AS (SELECT asin, customer_id, rating FROM {UNIQUE_REVIEWS} u),
t AS (SELECT asin, count(*) AS n, sum(rating) AS s FROM r GROUP BY asin)
SELECT customer_id, count(*) AS compared_reviews, avg(rating - (s - rating) / (n - 1)) AS mean_gap
FROM r JOIN t USING (asin) WHERE customer_id IS NOT NULL AND n >= 2 GROUP BY customer_id
"""


def rating_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the mean rating of a product's reviews shifts, with the means before and after."""
    return shifts.rating_change_points(tables.reviews(spark, root))


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each customer's reviews with gaps of at most 30 days."""
    return sessions.customer_sessions(sessions.visits(tables.reviews(spark, root)))


CUSTOMER_SESSIONS_SQL = f"""
WITH visits AS (SELECT * FROM (SELECT DISTINCT review_id, customer_id, asin, rating, {listed_date('review_date')} AS day FROM reviews)
                WHERE day IS NOT NULL AND customer_id IS NOT NULL),
begun AS (SELECT *, CASE WHEN day - lag(day) OVER w <= 30 THEN 0 ELSE 1 END AS begins FROM visits
          WINDOW w AS (PARTITION BY customer_id ORDER BY day, review_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY day, review_id) AS session FROM begun)
SELECT customer_id, min(day) AS session_start, max(day) AS session_end, count(*) AS review_count,
       count(DISTINCT asin) AS products, avg(rating) AS mean_rating
FROM numbered GROUP BY customer_id, session
"""
