"""Sessions from a stream with late, repeated and replayed reviews; the rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from catalens.operators import sessions as ops


def test_sessions_shuffle_reviews_once(spark):
    visited = spark.createDataFrame([(1, "C", "a", 5)], "review_id long, customer_id string, asin string, rating int").withColumn("review_date", F.current_date())
    plan = ops.customer_sessions(visited)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
