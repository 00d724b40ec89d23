"""Building blocks shared by the operators: de-duplication and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REVIEW_COLUMNS = ["review_id", "asin", "review_date", "customer_id", "rating", "votes", "helpful"]


def unique_reviews(reviews: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per review_id.

    A re-delivered review is an exact copy under the same review_id, so the
    distinct rows of (review_id, needed columns) are the reviews. This runs as
    a hash aggregate keyed on those columns, with map-side partial
    aggregation collapsing copies inside each partition before the shuffle;
    only the columns a caller needs are carried.
    """
    cols = list(dict.fromkeys(["review_id", *(columns or REVIEW_COLUMNS)]))
    return reviews.select(*cols).distinct()


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    unique_by: str | None = None,
    position: str = "position",
) -> DataFrame:
    """Keep the first ``k`` rows per key in a total order, numbered from 1.

    The filter sits directly on a ranking window, so Spark inserts a
    WindowGroupLimit on both sides of the shuffle: each map task forwards at
    most ``k`` candidates per key, and a key holding a large share of all rows
    costs no more to shuffle than any other.

    With ``unique_by`` the rows may contain exact copies sharing that column
    (re-delivered rows). They are removed first with a distinct whose
    map-side partial aggregate collapses the copies inside every task, so even
    a row delivered a vast number of times reaches the ranking only once per
    task; ranking copies instead would carry all of them to one task.
    """
    source = df.distinct() if unique_by is not None else df
    w = Window.partitionBy(*keys).orderBy(*order)
    return source.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
