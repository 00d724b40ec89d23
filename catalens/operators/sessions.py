"""Runs of a customer's reviews that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.operators.reviews import dated_reviews


def visits(reviews: DataFrame) -> DataFrame:
    """The reviews that sessions are made of: one row per review_id with a customer and a calendar date."""
    return dated_reviews(reviews.where("customer_id is not null"), ["customer_id", "asin", "review_date", "rating"])


def customer_sessions(visited: DataFrame, gap_days: int = 30) -> DataFrame:
    """Sessions of every customer in ``visited`` (from :func:`visits`).

    A review at most ``gap_days`` after the customer's previous one belongs to
    the same session. Reviews are shuffled once, by customer; the windows and
    the counts all work on that order. A customer's reviews pass through one
    task, which spills what it cannot hold. Returns customer_id, session_start,
    session_end, review_count, products and mean_rating.
    """
    by_day = Window.partitionBy("customer_id").orderBy("review_date")
    before = F.lag("review_date").over(by_day)
    begins = F.when(before.isNull() | (F.date_diff("review_date", before) > gap_days), F.col("review_date"))
    begun = visited.repartition("customer_id").withColumn("begins", begins)
    return begun.withColumn("session_start", F.max("begins").over(by_day)).groupBy("customer_id", "session_start").agg(
        F.max("review_date").alias("session_end"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("asin").alias("products"),
        F.avg("rating").alias("mean_rating"),
    )
