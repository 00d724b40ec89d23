"""Validation of review rows: a quarantine report and the clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from catalens.functions import listed_date
from catalens.schemas import REVIEWS
from catalens.session import settings, sized_shuffles

PROBLEMS = (
    "bad_date",
    "rating_range",
    "helpful_over_votes",
    "negative_count",
    "no_customer",
    "unknown_product",
    "delivered_twice",
)


def flag_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every review row with ``problems``: the codes of the checks it fails.

    Problem keys are found first and only they are joined back: review_ids
    counted more than once, and asins of reviews that match no products row
    (distinct review asins anti-joined with the catalogue keys). Both sets
    are normally small, so adaptive execution broadcasts them by measured
    size and the review rows are not shuffled by product at all; when they
    are large, the joins are sort-merge joins with skewed partitions split.
    """
    repeated = (
        reviews.groupBy("review_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(
            "review_id", F.lit(True).alias("repeated")
        )
    )
    unknown = (
        reviews.select("asin").distinct()
        .join(products.select("asin").distinct(), "asin", "left_anti")
        .withColumn("unknown", F.lit(True))
    )
    joined = reviews.join(repeated, "review_id", "left").join(unknown, "asin", "left")
    checks = [
        ("bad_date", listed_date("review_date").isNull()),
        ("rating_range", F.col("rating").isNull() | ~F.col("rating").between(1, 5)),
        ("helpful_over_votes", F.col("helpful") > F.col("votes")),
        ("negative_count", (F.col("votes") < 0) | (F.col("helpful") < 0)),
        ("no_customer", F.col("customer_id").isNull() | (F.trim("customer_id") == "")),
        ("unknown_product", F.col("unknown").isNotNull()),
        ("delivered_twice", F.col("repeated").isNotNull()),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]), lambda p: p.isNotNull())
    return joined.withColumn("problems", problems).drop("repeated", "unknown")


def review_quarantine(flagged: DataFrame) -> DataFrame:
    """One row per (review row, problem); repeated rows repeat their problems."""
    return flagged.select("review_id", "asin", F.explode("problems").alias("problem"))


def split_reviews(reviews: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with their original columns, quarantine of (review_id, asin, problem))."""
    flagged = flag_reviews(reviews, products)
    clean = flagged.where(F.size("problems") == 0).select(*reviews.columns)
    return clean, review_quarantine(flagged)


def write_checked(reviews: DataFrame, products: DataFrame, out_dir: str) -> None:
    """Check all reviews in one pass and write them to the new folder ``out_dir``, clean rows in a partition of their own.

    A task keeps a file open for each of the two partitions instead of sorting its rows by them.
    """
    spark = reviews.sparkSession
    flagged = flag_reviews(reviews, products).withColumn("clean", F.size("problems") == 0)
    with sized_shuffles(spark, reviews.count()), settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        flagged.write.partitionBy("clean").parquet(out_dir)


def _checked(spark: SparkSession, out_dir: str, clean: bool) -> DataFrame:
    schema = StructType([*REVIEWS, StructField("problems", ArrayType(StringType())), StructField("clean", BooleanType())])
    return spark.read.schema(schema).parquet(out_dir).where(F.col("clean") == clean)


def clean_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows without problems that :func:`write_checked` passed on."""
    return _checked(spark, out_dir, True).drop("problems", "clean")


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """The problems that :func:`write_checked` found."""
    return review_quarantine(_checked(spark, out_dir, False))
