"""The five catalogue questions as Spark SQL over registered views.

:func:`register_views` exposes the three tables to SQL; :func:`sql_answer`
runs one question with its product or group bound as a named parameter, so a
key such as ``0123456789`` or ``B000A1B2C3`` is always compared as text and
never spliced into the statement. Every statement has a DataFrame twin in
``catalens.operators`` that returns the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalens.sources import tables

EXAMPLE_ASIN = "5108772807"
EXAMPLE_GROUP = "Book"

# A listed date (yyyy-M-d) as a DATE, null when it is not a calendar date.
_DATE = (
    "CASE WHEN review_date RLIKE '^(\\\\d{4})-(\\\\d{1,2})-(\\\\d{1,2})$' THEN try_to_date(concat_ws('-', "
    "regexp_extract(review_date, '^(\\\\d{4})-(\\\\d{1,2})-(\\\\d{1,2})$', 1), "
    "lpad(regexp_extract(review_date, '^(\\\\d{4})-(\\\\d{1,2})-(\\\\d{1,2})$', 2), 2, '0'), "
    "lpad(regexp_extract(review_date, '^(\\\\d{4})-(\\\\d{1,2})-(\\\\d{1,2})$', 3), 2, '0')), 'yyyy-MM-dd') END"
)

_REVIEW_COLUMNS = "review_id, asin, review_date, customer_id, rating, votes, helpful"

STATEMENTS = {
    # (a) the most helpful five-star reviews of a product
    "top_helpful_high": f"""
        SELECT position, {_REVIEW_COLUMNS} FROM (
          SELECT *, CAST(row_number() OVER (ORDER BY helpful DESC, review_id) AS INT) AS position
          FROM (SELECT DISTINCT {_REVIEW_COLUMNS} FROM reviews WHERE asin = :asin AND rating = 5)
        ) WHERE position <= :k""",
    # (a) the most helpful reviews of a product with fewer stars
    "top_helpful_low": f"""
        SELECT position, {_REVIEW_COLUMNS} FROM (
          SELECT *, CAST(row_number() OVER (ORDER BY helpful DESC, review_id) AS INT) AS position
          FROM (SELECT DISTINCT {_REVIEW_COLUMNS} FROM reviews WHERE asin = :asin AND rating < 5)
        ) WHERE position <= :k""",
    # (a) as one job: the most helpful high and low band reviews side by side
    "review_highlights": f"""
        SELECT band, position, review_id, review_date, customer_id, rating, helpful FROM (
          SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY helpful DESC, review_id) AS INT) AS position
          FROM (SELECT DISTINCT {_REVIEW_COLUMNS}, CASE WHEN rating = 5 THEN 'high' ELSE 'low' END AS band
                FROM reviews WHERE asin = :asin)
        ) WHERE position <= :k""",
    # (b) the listed similar products that sell better than the product
    "better_selling_similar": """
        SELECT e.asin, e.similar_seq, e.similar_asin, n.salesrank
        FROM (SELECT DISTINCT asin, similar_seq, similar_asin FROM similar_edges WHERE asin = :asin) e,
             products s, products n
        WHERE e.asin = s.asin AND e.similar_asin = n.asin
          AND s.salesrank IS NOT NULL AND n.salesrank IS NOT NULL AND n.salesrank < s.salesrank""",
    # (c) the mean rating of a product per calendar year
    "mean_rating_by_year": f"""
        SELECT asin, year(d) AS review_year, avg(rating) AS mean_rating
        FROM (SELECT DISTINCT review_id, asin, rating, {_DATE} AS d FROM reviews WHERE asin = :asin)
        WHERE d IS NOT NULL GROUP BY asin, year(d)""",
    # (d) the best sellers of a group
    "best_sellers_in_group": """
        SELECT CAST(row_number() OVER (ORDER BY salesrank, product_id) AS INT) AS position,
               product_id, asin, product_group, salesrank
        FROM (SELECT * FROM products
              WHERE product_group = :group AND salesrank IS NOT NULL AND salesrank <> -1
              ORDER BY salesrank, product_id LIMIT :k)""",
    # (e) the best rated products of a group, by declared average rating
    "top_rated_in_group": """
        SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, product_id) AS INT) AS position,
               product_id, asin, product_group, avg_rating
        FROM (SELECT * FROM products WHERE product_group = :group AND avg_rating IS NOT NULL
              ORDER BY avg_rating DESC, product_id LIMIT :k)""",
}

DEFAULT_K = {
    "top_helpful_high": 5,
    "top_helpful_low": 5,
    "review_highlights": 5,
    "best_sellers_in_group": 10,
    "top_rated_in_group": 10,
}


def register_views(products: DataFrame, reviews: DataFrame, similar_edges: DataFrame) -> None:
    """Expose the tables to SQL as temporary views named after them."""
    products.createOrReplaceTempView("products")
    reviews.createOrReplaceTempView("reviews")
    similar_edges.createOrReplaceTempView("similar_edges")


def sql_answer(spark: SparkSession, question: str, **params) -> DataFrame:
    """Run one question's statement with its parameters bound by name."""
    statement = STATEMENTS[question]
    args = {name: value for name, value in params.items() if f":{name}" in statement}
    if ":k" in statement and "k" not in args:
        args["k"] = DEFAULT_K[question]
    return spark.sql(statement, args=args)


def register_tables(spark: SparkSession, root: str) -> None:
    register_views(tables.products(spark, root), tables.reviews(spark, root), tables.similar_edges(spark, root))


def sql_report(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN, group: str = EXAMPLE_GROUP) -> DataFrame:
    """All questions at once for one product and one group, as a long report.

    One row per answer row: ``question``, its 1-based ``row_no`` within the
    question (the statement's own order) and the row itself as JSON in
    ``answer``.
    """
    register_tables(spark, root)
    parts = []
    for question in STATEMENTS:
        answer = sql_answer(spark, question, asin=asin, group=group)
        ordered = answer.select(F.to_json(F.struct(*answer.columns)).alias("answer"), *answer.columns)
        keys = [c for c in ("band", "position", "review_year", "similar_seq") if c in answer.columns]
        parts.append(
            ordered.select(
                F.lit(question).alias("question"),
                F.row_number().over(Window.orderBy(*keys)).alias("row_no"),
                "answer",
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
