"""One-pass frequency summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.operators.common import unique_reviews


def frequent_reviewers_approx(reviews: DataFrame, support: float = 0.005, error: float = 0.0005) -> DataFrame:
    """Customers who wrote at least ``support`` of all reviews with a customer.

    A frequent-items sketch of bounded size counts them in one pass. With T
    reviews its estimates are never below the true count and at most ``error``
    * T above it, so every such customer is reported and none below
    (``support`` - ``error``) * T is.
    """
    tracked = math.ceil(3.5 / error)
    base = unique_reviews(reviews.where(F.col("customer_id").isNotNull()), ["customer_id"])
    most = min(tracked, int(1 / support) + 50)
    summary = base.agg(F.expr(f"approx_top_k(customer_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return summary.select("total", F.inline("top")).where(F.col("count") >= F.lit(support) * F.col("total")).select(
        F.col("item").alias("customer_id"), F.col("count").cast("bigint").alias("est_reviews")
    )
