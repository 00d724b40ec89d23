"""Declared schemas of the catalogue tables.

Every reader passes these to Spark so nothing is inferred from the data.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("asin", StringType()),
        StructField("title", StringType()),
        StructField("product_group", StringType()),
        StructField("salesrank", LongType()),
        StructField("reviews_total", IntegerType()),
        StructField("reviews_downloaded", IntegerType()),
        StructField("avg_rating", DoubleType()),
        StructField("category_paths", ArrayType(StringType())),
    ]
)

REVIEWS = StructType(
    [
        StructField("review_id", LongType()),
        StructField("asin", StringType()),
        StructField("review_date", StringType()),
        StructField("customer_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("votes", IntegerType()),
        StructField("helpful", IntegerType()),
        StructField("loaded_at", TimestampType()),
    ]
)

SIMILAR_EDGES = StructType(
    [
        StructField("asin", StringType()),
        StructField("similar_seq", IntegerType()),
        StructField("similar_asin", StringType()),
    ]
)

META_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

DUMP_REVIEW = StructType(
    [
        StructField("review_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("rating", IntegerType()),
        StructField("votes", IntegerType()),
        StructField("helpful", IntegerType()),
    ]
)

TABLES = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "similar_edges": SIMILAR_EDGES,
    "meta_lines": META_LINES,
    "dump_series": META_LINES,
}
