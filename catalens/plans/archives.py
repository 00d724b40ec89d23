"""Jobs over a series of catalogue dumps: answers straight from text files, and product histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalens.operators import history, products, reviews, similarity
from catalens.operators.common import top_k_per_key
from catalens.plans.dump import PRODUCTS_CTE
from catalens.plans.sqlparts import listed_date
from catalens.session import materialize, staged, work_dir
from catalens.sources import dump, tables


def _answer(rows: DataFrame, question: Column | str, subject: str, item: str, value: str, position: Column | str = "position") -> DataFrame:
    column = lambda c: F.lit(c) if c not in rows.columns else F.col(c)
    return rows.select(
        column(question).alias("question"), F.col(subject).alias("subject"),
        (F.col(position) if isinstance(position, str) else position).cast("int").alias("position"),
        F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias("value"))


def answer_all(catalogue: DataFrame, listed: DataFrame, edges: DataFrame) -> DataFrame:
    """The catalogue questions for every product and every group, one row per answer row.

    | question | subject | position by | item | value |
    | --- | --- | --- | --- | --- |
    | top_helpful_high, top_helpful_low | asin | helpful votes, 5 at most | review_seq | helpful votes |
    | better_selling_similar | asin | place in the listing | similar asin | its sales rank |
    | mean_rating_by_year | asin | year | year | mean rating |
    | best_sellers_in_group | group | sales rank, 10 at most | asin | sales rank |
    | top_rated_in_group | group | declared rating, 10 at most | asin | declared rating |
    """
    band = F.when(reviews.band_predicate("high"), "top_helpful_high").when(reviews.band_predicate("low"), "top_helpful_low")
    banded = listed.select("asin", band.alias("band"), "review_id", "review_seq", "helpful").where("band is not null")
    helpful = top_k_per_key(banded, ["asin", "band"], reviews.by_helpful(), 5, unique_by="review_id")
    along = lambda order: F.row_number().over(Window.partitionBy("asin").orderBy(order))
    parts = [
        _answer(helpful, "band", "asin", "review_seq", "helpful"),
        _answer(similarity.better_selling_similar(edges, catalogue), "better_selling_similar", "asin", "similar_asin", "salesrank", along("similar_seq")),
        _answer(reviews.mean_rating_by_year(listed), "mean_rating_by_year", "asin", "review_year", "mean_rating", along("review_year")),
        _answer(products.best_sellers_per_group(catalogue), "best_sellers_in_group", "product_group", "asin", "salesrank"),
        _answer(products.top_rated_per_group(catalogue), "top_rated_in_group", "product_group", "asin", "avg_rating"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def answers_from_dumps(spark: SparkSession, dumps: str, out_dir: str | None = None) -> DataFrame:
    """From a folder of dump text files to the answers of :func:`answer_all`.

    Writes products, reviews and similar_edges under the new folder
    ``out_dir``, one product per asin (its latest record), and answers from
    these tables.
    """
    target = out_dir or work_dir(spark, "catalogue")
    written = []
    with staged(dump.parsed_lines(dump.read_dump_files(spark, dumps)), "parsed-lines") as parsed:
        for name, table in zip(("products", "reviews", "similar_edges"), dump.catalogue_tables(parsed)):
            table.write.parquet(f"{target}/{name}.parquet")
            written.append(spark.read.schema(table.schema).parquet(f"{target}/{name}.parquet"))
    return answer_all(*written)


def load_listings(lines: DataFrame, log: str) -> None:
    """Add the product records of dump lines to the log folder; loading them again changes no history."""
    history.listings(dump.parsed_lines(lines)).write.mode("append").parquet(log)


def product_history(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Load the dump series into the log and write every product's history: asin, valid_from, valid_to and the state."""
    log = log or work_dir(spark, "listings")
    load_listings(tables.dump_series(spark, root), log)
    return materialize(history.state_periods(spark.read.parquet(log)), "product-history")


PRODUCT_HISTORY_SQL = PRODUCTS_CTE.replace("FROM meta_lines", "FROM dump_series") + r"""
, daily AS (
  SELECT asin, day, arg_max(struct_pack(title := title, product_group := product_group, salesrank := salesrank,
           reviews_total := reviews_total, avg_rating := avg_rating), (file_name, line_no)) AS state
  FROM (SELECT *, TRY_CAST(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE) AS day FROM prod)
  WHERE nullif(asin, '') IS NOT NULL AND day IS NOT NULL GROUP BY asin, day
), begun AS (
  SELECT * FROM (SELECT *, row_number() OVER w AS n, lag(state) OVER w AS before FROM daily
                 WINDOW w AS (PARTITION BY asin ORDER BY day))
  WHERE n = 1 OR state IS DISTINCT FROM before
)
SELECT asin, day AS valid_from, lead(day) OVER (PARTITION BY asin ORDER BY day) AS valid_to,
       state.title, state.product_group, state.salesrank, state.reviews_total, state.avg_rating
FROM begun
"""


def product_state_at_review(spark: SparkSession, root: str) -> DataFrame:
    """For each dated review, the sales rank and declared rating that its product held on the day of the review."""
    return history.state_at_review(tables.reviews(spark, root), product_history(spark, root))


PRODUCT_STATE_AT_REVIEW_SQL = f"""
SELECT r.review_id, r.asin, r.day AS review_date, h.valid_from AS state_from, h.salesrank, h.avg_rating
FROM (SELECT DISTINCT review_id, asin, {listed_date('review_date')} AS day FROM reviews) r
LEFT JOIN ({PRODUCT_HISTORY_SQL}) h
  ON h.asin = r.asin AND h.valid_from <= r.day AND (h.valid_to IS NULL OR r.day < h.valid_to)
WHERE r.day IS NOT NULL
"""
