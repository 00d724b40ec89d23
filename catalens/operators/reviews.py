"""Operators over the reviews table.

Rows that share a review_id are copies of one review (re-deliveries) and
count once; different review_ids with equal content are separate reviews.
Aggregates therefore de-duplicate on review_id before grouping, while the
top-k operators remove copies before they rank.

Dates are listed as text (``yyyy-M-d``); :func:`catalens.functions.listed_date`
reads them, and text that is not a calendar date gives no date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.functions import listed_date
from catalens.operators.common import REVIEW_COLUMNS, top_k_per_key, unique_reviews

BANDS = ("high", "low")


def band_predicate(band: str):
    """'high' is five stars; 'low' is one to four stars (four stars counts as low)."""
    if band == "high":
        return F.col("rating") == 5
    if band == "low":
        return F.col("rating") < 5
    raise ValueError(f"band must be one of {BANDS}, not {band!r}")


def product_reviews(reviews: DataFrame, asin: str) -> DataFrame:
    """All listed reviews of one product, the key compared as exact text."""
    return unique_reviews(reviews.where(F.col("asin") == F.lit(str(asin))))


def reviews_in_band(reviews: DataFrame, band: str, asin: str | None = None) -> DataFrame:
    """Reviews in a rating band: 'high' is five stars, 'low' is one to four stars."""
    selected = reviews.where(band_predicate(band))
    if asin is not None:
        selected = selected.where(F.col("asin") == F.lit(str(asin)))
    return unique_reviews(selected)


def by_helpful() -> list:
    """Most helpful first; review_id (listing order) breaks ties."""
    return [F.col("helpful").desc(), F.col("review_id").asc()]


def by_rating() -> list:
    """Highest rating first; review_id (listing order) breaks ties."""
    return [F.col("rating").desc(), F.col("review_id").asc()]


def top_reviews(
    reviews: DataFrame,
    order: list,
    k: int = 5,
    asin: str | None = None,
    band: str | None = None,
) -> DataFrame:
    """The first ``k`` reviews of every product (or of ``asin``) in ``order``.

    ``band`` restricts the candidates to 'high' or 'low' ratings. Columns:
    position, review_id, asin, review_date, customer_id, rating, votes, helpful.
    """
    candidates = reviews.select(*REVIEW_COLUMNS)
    if band is not None:
        candidates = candidates.where(band_predicate(band))
    if asin is not None:
        candidates = candidates.where(F.col("asin") == F.lit(str(asin)))
    ranked = top_k_per_key(candidates, ["asin"], order, k, unique_by="review_id")
    return ranked.select("position", *REVIEW_COLUMNS)


def top_helpful(reviews: DataFrame, band: str, asin: str | None = None, k: int = 5) -> DataFrame:
    """Most helpful reviews in a rating band, ties by listing order."""
    return top_reviews(reviews, by_helpful(), k=k, asin=asin, band=band)


def review_highlights(reviews: DataFrame, asin: str | None = None, k: int = 5) -> DataFrame:
    """A product's ``k`` most helpful five-star and ``k`` most helpful lower-rated reviews.

    One pass: the band is a key of the ranking window next to the product, so
    ``asin=None`` answers every product at once.
    """
    candidates = reviews if asin is None else reviews.where(F.col("asin") == F.lit(str(asin)))
    banded = candidates.withColumn("band", F.when(F.col("rating") == 5, "high").otherwise("low")).select(
        "band", *REVIEW_COLUMNS
    )
    ranked = top_k_per_key(banded, ["asin", "band"], by_helpful(), k, unique_by="review_id")
    columns = ["band", "position", "review_id", "review_date", "customer_id", "rating", "helpful"]
    return ranked.select(*columns) if asin is not None else ranked.select("asin", *columns)


def dated_reviews(reviews: DataFrame, columns: list[str]) -> DataFrame:
    """Unique reviews with ``review_date`` read as a date; undated reviews dropped."""
    base = unique_reviews(reviews, [c for c in columns if c != "review_date"] + ["review_date"])
    return base.withColumn("review_date", listed_date("review_date")).where(F.col("review_date").isNotNull())


def yearly_ratings(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    """Per (asin, year of review): review_count, rating_sum and mean_rating.

    One aggregation serves the sum, count and mean forms of the question; the
    partial aggregate before the shuffle keeps a product holding a large share
    of all reviews from loading one task.
    """
    source = reviews if asin is None else reviews.where(F.col("asin") == F.lit(str(asin)))
    dated = dated_reviews(source, ["asin", "rating", "review_date"])
    return dated.groupBy("asin", F.year("review_date").alias("review_year")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("rating").cast("bigint").alias("rating_sum"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_sum_by_year(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    return yearly_ratings(reviews, asin).select("asin", "review_year", "rating_sum")


def review_count_by_year(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    return yearly_ratings(reviews, asin).select("asin", "review_year", "review_count")


def mean_rating_by_year(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    """Mean rating per calendar year, per period and not cumulative."""
    return yearly_ratings(reviews, asin).select("asin", "review_year", "mean_rating")


def mean_rating_by_day(reviews: DataFrame, asin: str | None = None) -> DataFrame:
    """Mean rating and count per (asin, day with reviews)."""
    source = reviews if asin is None else reviews.where(F.col("asin") == F.lit(str(asin)))
    dated = dated_reviews(source, ["asin", "rating", "review_date"])
    return dated.groupBy("asin", "review_date").agg(
        F.avg("rating").alias("mean_rating"),
        F.count(F.lit(1)).alias("review_count"),
    )


def top_helpful_products(reviews: DataFrame, k: int = 10, min_rating: int = 4) -> DataFrame:
    """The ``k`` products whose reviews rated ``min_rating`` or more have the highest mean helpful count."""
    positive = unique_reviews(reviews.where(F.col("rating") >= min_rating), ["asin", "helpful"])
    per_product = positive.groupBy("asin").agg(
        F.avg("helpful").alias("mean_helpful"),
        F.count(F.lit(1)).alias("review_count"),
    )
    ranked = per_product.orderBy(F.col("mean_helpful").desc(), F.col("asin").asc()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("mean_helpful").desc(), F.col("asin").asc())).alias("position"),
        "asin",
        "mean_helpful",
        "review_count",
    )


def helpfulness_ratio_by_product(reviews: DataFrame) -> DataFrame:
    """Share of all votes on a product's reviews that found them helpful."""
    base = unique_reviews(reviews, ["asin", "votes", "helpful"])
    totals = base.groupBy("asin").agg(
        F.sum("votes").cast("bigint").alias("total_votes"),
        F.sum("helpful").cast("bigint").alias("total_helpful"),
    )
    return totals.where(F.col("total_votes") > 0).withColumn(
        "ratio", F.col("total_helpful").cast("double") / F.col("total_votes")
    )


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Content listed under two or more review_ids.

    Content is (asin, review_date as listed, customer_id, rating, votes,
    helpful); nulls compare equal because grouping treats them as one value.
    """
    content = ["asin", "review_date", "customer_id", "rating", "votes", "helpful"]
    per_content = unique_reviews(reviews, content).groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("review_id").alias("first_review_id"),
    )
    return per_content.where(F.col("copies") >= 2).select("first_review_id", *content, "copies")


def customer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating and date span."""
    base = unique_reviews(reviews.where(F.col("customer_id").isNotNull()), ["customer_id", "asin", "rating", "review_date"])
    dated = base.withColumn("day", listed_date("review_date"))
    return dated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("asin").alias("distinct_products"),
        F.avg("rating").alias("mean_rating"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def top_reviewers(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` reviewers with the most reviews, ties by customer_id."""
    counts = (
        unique_reviews(reviews.where(F.col("customer_id").isNotNull()), ["customer_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    order = [F.col("review_count").desc(), F.col("customer_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "customer_id", "review_count")


def review_date_range(reviews: DataFrame) -> DataFrame:
    """Per product: first and last review dates and counts of dated and undated reviews."""
    base = unique_reviews(reviews, ["asin", "review_date"]).withColumn("day", listed_date("review_date"))
    return base.groupBy("asin").agg(
        F.min("day").alias("first_review_date"),
        F.max("day").alias("last_review_date"),
        F.count("day").alias("dated_reviews"),
        F.count(F.when(F.col("day").isNull(), 1)).alias("undated_reviews"),
    )


def review_bursts(reviews: DataFrame, threshold: int = 20) -> DataFrame:
    """Product-days with at least ``threshold`` reviews."""
    dated = dated_reviews(reviews, ["asin", "review_date", "customer_id", "rating"])
    per_day = dated.groupBy("asin", "review_date").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.avg("rating").alias("mean_rating"),
    )
    return per_day.where(F.col("review_count") >= threshold)


def late_reviews(reviews: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Reviews that reached the table more than ``min_lag_days`` after their review date.

    The lag is counted to the UTC calendar date of ``loaded_at``, whatever the
    session time zone.
    """
    dated = dated_reviews(reviews, ["asin", "review_date", "loaded_at"])
    loaded_day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("loaded_at").cast("timestamp_ntz")))
    lagged = dated.withColumn("lag_days", F.datediff(loaded_day, F.col("review_date")))
    return lagged.where(F.col("lag_days") > min_lag_days).select("review_id", "asin", "review_date", "loaded_at", "lag_days")


RUNNING_BLOCK = 1 << 16


def running_mean_rating(reviews: DataFrame, block: int = RUNNING_BLOCK) -> DataFrame:
    """For every dated review, the product's cumulative mean rating up to it.

    Reviews are ordered by date, then review_id, within each product. A window
    over a whole product would put a product holding a large share of all
    reviews into one task, so the running figures are built in three levels,
    each window bounded whatever the skew:

    1. per (asin, day): counts and rating sums, with a running total over the
       days of each product (at most one row per calendar day);
    2. per (asin, day, review_id block): a running total over the blocks of
       each product-day (at most one row per block of ``block`` ids);
    3. a running count and sum over review_id inside each block, offset by the
       totals of the earlier days and earlier blocks of the same day.
    """
    dated = dated_reviews(reviews, ["asin", "review_date", "rating"]).withColumn(
        "blk", F.floor(F.col("review_id") / F.lit(block))
    )
    per_block = dated.groupBy("asin", "review_date", "blk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").cast("bigint").alias("s")
    )
    per_day = per_block.groupBy("asin", "review_date").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    days_before = Window.partitionBy("asin").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = per_day.select(
        "asin",
        "review_date",
        F.coalesce(F.sum("n").over(days_before), F.lit(0)).alias("day_n"),
        F.coalesce(F.sum("s").over(days_before), F.lit(0)).alias("day_s"),
    )
    blocks_before = (
        Window.partitionBy("asin", "review_date").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = per_block.select(
        "asin",
        "review_date",
        "blk",
        F.coalesce(F.sum("n").over(blocks_before), F.lit(0)).alias("blk_n"),
        F.coalesce(F.sum("s").over(blocks_before), F.lit(0)).alias("blk_s"),
    )
    offsets = block_offsets.join(day_offsets, ["asin", "review_date"])
    within = (
        Window.partitionBy("asin", "review_date", "blk").orderBy("review_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = dated.join(offsets, ["asin", "review_date", "blk"])
    running_count = F.col("day_n") + F.col("blk_n") + F.count(F.lit(1)).over(within)
    running_sum = F.col("day_s") + F.col("blk_s") + F.sum("rating").over(within)
    return joined.select(
        "review_id",
        "asin",
        "review_date",
        running_count.cast("bigint").alias("running_count"),
        (running_sum / running_count).cast("double").alias("running_mean"),
    )


def customer_rating_bias(reviews: DataFrame) -> DataFrame:
    """How far each reviewer's ratings sit from other reviewers' ratings of the same products.

    For every review of a product with at least two reviews, the gap is its
    rating minus the mean rating of the product's other reviews. Per reviewer:
    the number of such reviews and their mean gap. Product totals are reduced
    per product first and joined back on asin.
    """
    base = unique_reviews(reviews, ["asin", "customer_id", "rating"])
    totals = base.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    rated = base.where(F.col("customer_id").isNotNull()).join(totals.where(F.col("n") >= 2), "asin")
    gap = F.col("rating") - (F.col("s") - F.col("rating")) / (F.col("n") - 1)
    return rated.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("compared_reviews"), F.avg(gap).alias("mean_gap")
    )
