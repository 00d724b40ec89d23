"""Operators joining reviews with the products they belong to.

Reviews are first reduced per product (or per product and period), then joined
with products on asin, then rolled up per group. Joining the pre-aggregated
side keeps the join balanced even when one product holds a large share of all
reviews, and neither side is forced into a broadcast: adaptive execution picks
a broadcast only when the runtime size of a side is under its threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.functions import is_ranked, listed_date
from catalens.operators.common import unique_reviews


def _groups(products: DataFrame) -> DataFrame:
    return products.where(F.col("product_group").isNotNull()).select("asin", "product_group")


def group_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One overview row per product group: product counts by rank status,
    mean declared rating (over products with reviews_total > 0) and listed reviews."""
    grouped = products.where(F.col("product_group").isNotNull())
    product_side = grouped.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(is_ranked("salesrank"), 1)).alias("ranked"),
        F.count(F.when(F.col("salesrank") == -1, 1)).alias("unranked"),
        F.avg(F.when(F.col("reviews_total") > 0, F.col("avg_rating"))).alias("mean_declared_rating"),
    )
    per_product = unique_reviews(reviews, ["asin"]).groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    review_side = (
        per_product.join(_groups(products), "asin")
        .groupBy("product_group")
        .agg(F.sum("n").alias("listed_reviews"))
    )
    return product_side.join(review_side, "product_group", "left").select(
        "product_group",
        "products",
        "ranked",
        "unranked",
        "mean_declared_rating",
        F.coalesce(F.col("listed_reviews"), F.lit(0)).cast("bigint").alias("listed_reviews"),
    )


def monthly_review_volume(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating per product group per calendar month."""
    dated = (
        unique_reviews(reviews, ["asin", "rating", "review_date"])
        .withColumn("day", listed_date("review_date"))
        .where(F.col("day").isNotNull())
    )
    per_product = dated.groupBy("asin", F.trunc("day", "month").alias("review_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    return (
        per_product.join(_groups(products), "asin")
        .groupBy("product_group", "review_month")
        .agg(
            F.sum("n").cast("bigint").alias("review_count"),
            (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating"),
        )
    )


def rating_histogram_by_group(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number of reviews at each star rating within each product group."""
    per_product = unique_reviews(reviews, ["asin", "rating"]).groupBy("asin", "rating").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_product.join(_groups(products), "asin")
        .groupBy("product_group", "rating")
        .agg(F.sum("n").cast("bigint").alias("review_count"))
    )


def declared_vs_listed_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each product's declared average rating against the mean of its listed ratings."""
    listed = unique_reviews(reviews, ["asin", "rating"]).groupBy("asin").agg(
        F.avg("rating").alias("listed_mean"), F.count(F.lit(1)).alias("listed_count")
    )
    declared = products.where(F.col("avg_rating").isNotNull()).select("asin", "avg_rating")
    return declared.join(listed, "asin").select(
        "asin",
        "avg_rating",
        "listed_mean",
        "listed_count",
        (F.col("listed_mean") - F.col("avg_rating")).alias("gap"),
    )


def review_count_gaps(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products whose declared total, declared downloaded count and listed count disagree."""
    listed = unique_reviews(reviews, ["asin"]).groupBy("asin").agg(F.count(F.lit(1)).alias("listed_count"))
    declared = products.where(
        F.col("reviews_total").isNotNull() & F.col("reviews_downloaded").isNotNull()
    ).select("asin", "reviews_total", "reviews_downloaded")
    joined = declared.join(listed, "asin", "left").withColumn(
        "listed_count", F.coalesce(F.col("listed_count"), F.lit(0)).cast("bigint")
    )
    agree = (F.col("reviews_total") == F.col("reviews_downloaded")) & (
        F.col("reviews_downloaded").cast("bigint") == F.col("listed_count")
    )
    return joined.where(~agree).select("asin", "reviews_total", "reviews_downloaded", "listed_count")


def approx_distinct_reviewers_by_group(products: DataFrame, reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact review counts and approximate distinct reviewers per group.

    Reviews are reduced per product first: an exact count and a HyperLogLog
    sketch of its customers (Apache DataSketches, 2^lg_k buckets; relative
    standard error about 1.04 / 2^(lg_k / 2), 0.8% for the default). Those
    product rows are joined with products and the sketches merged per group,
    so no join ever carries one product's reviews row by row.
    """
    base = unique_reviews(reviews.where(F.col("customer_id").isNotNull()), ["asin", "customer_id"])
    per_product = base.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("customer_id", lg_k).alias("sketch")
    )
    per_group = (
        per_product.join(_groups(products), "asin")
        .groupBy("product_group")
        .agg(F.sum("n").alias("reviews"), F.hll_union_agg("sketch").alias("sketch"))
    )
    return per_group.select(
        "product_group",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_customers"),
    )


def review_sample_by_group(
    products: DataFrame, reviews: DataFrame, fraction: float = 0.01, seed: int = 17
) -> DataFrame:
    """A Bernoulli sample of about ``fraction`` of the reviews of every group.

    Each review is kept independently with probability ``fraction``, decided by
    a seeded 64-bit hash of its review_id. The decision is the same for every
    copy of a re-delivered review, so copies are removed after sampling, on the
    small sample, and the result is the same however the input is split or
    re-read after a lost task.
    """
    scale = 1 << 52
    threshold = int(round(fraction * scale))
    draw = F.pmod(F.xxhash64(F.col("review_id"), F.lit(seed)), F.lit(scale))
    kept = reviews.where(draw < threshold).select("review_id", "asin", "rating", "helpful")
    return (
        kept.distinct()
        .join(_groups(products), "asin")
        .select("product_group", "review_id", "asin", "rating", "helpful")
    )



def title_editions(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listings of one title (editions, formats) with their pooled reviews and the one that sells best.

    Titles are the same if they are equal in lower case with every run of white
    space read as one blank. Titles with a single listing are left out.
    """
    per_product = unique_reviews(reviews, ["asin", "rating"]).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars")
    )
    key = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    listed = products.withColumn("title_key", key).where(F.col("title_key") != "")
    best = F.min(F.when(is_ranked("salesrank"), F.struct("salesrank", "product_id", "asin")))
    return (
        listed.join(per_product, "asin", "left")
        .groupBy("title_key")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("product_group").alias("product_groups"),
            best["asin"].alias("best_asin"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
        )
        .where(F.col("listings") > 1)
    )


def category_tree_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Products, reviews and mean rating at every node of the category tree.

    A node is a beginning of a category path that ends with a whole
    ``|name[id]`` segment. A product belongs once to each node of its paths, so
    a parent is not the plain sum of its children. Reviews are summed up per
    product before they meet the nodes. Returns node, depth, products,
    review_count and mean_rating (null without reviews).
    """
    segments = F.split(F.expr("substring(path, 2)"), r"\|")
    nodes = F.transform(F.sequence(F.lit(1), F.size("segments")), lambda n: F.concat(F.lit("|"), F.array_join(F.slice("segments", 1, n), "|")))
    paths = products.select("asin", F.explode("category_paths").alias("path")).where(F.col("path").startswith("|"))
    placed = paths.withColumn("segments", segments).select("asin", F.posexplode(nodes).alias("depth", "node")).distinct()
    rated = unique_reviews(reviews, ["asin", "rating"]).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("stars"))
    return placed.join(rated, "asin", "left").groupBy("node", (F.col("depth") + 1).cast("int").alias("depth")).agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("review_count"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("mean_rating"),
    )
