"""Read the catalogue tables stored as Parquet under one folder.

Each table is ``<root>/<name>.parquet``. The declared schema is passed to the
reader, so Spark skips inference and projections and filters on the result
reach the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products")


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def similar_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "similar_edges")


def meta_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "meta_lines")


def dump_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_series")
