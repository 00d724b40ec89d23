"""Days on which the mean rating of a product shifts.

A product's review days are cut into stretches so that the squared deviations
from each stretch's mean, plus a penalty for every cut, are least. Reviews are
summed up by day first, so a product is one row with at most one entry for each
calendar day, however many reviews it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.operators.reviews import dated_reviews

#: Costs closer than this are equal; the cut with fewer stretches, then the one that changes earlier, is taken.
SAME_COST = 1e-6


def cheapest_cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """First days (positions above 0) of the stretches after the first one.

    ``n``, ``total`` and ``squares`` are the count, sum and sum of squares of
    each day's ratings. The best cut of every tail of the days is found from
    the last day back, from prefix sums.
    """
    n, total, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (n, total, squares))
    days = len(n) - 1
    rest, pieces, following = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    for i in range(days - 1, -1, -1):
        k = np.arange(i + 1, days + 1)
        cost = squares[k] - squares[i] - (total[k] - total[i]) ** 2 / (n[k] - n[i]) + rest[k] + penalty * (k < days)
        equal = k[cost <= cost.min() + SAME_COST]
        best = equal[np.argmin(pieces[equal])]
        rest[i], pieces[i], following[i] = cost[best - i - 1], pieces[best] + 1, best
    found, at = [], int(following[0])
    while at < days:
        found.append(at)
        at = int(following[at])
    return found


SHIFT = "change_date date, mean_before double, mean_after double, reviews_before long, reviews_after long"


def rating_change_points(reviews: DataFrame, penalty: float = 15.0) -> DataFrame:
    """One row per shift of a product's mean rating, with the means and counts on both sides.

    Returns asin, change_date (first day of the new stretch), mean_before,
    mean_after, reviews_before and reviews_after. Reviews without a date or
    rating are left out; a product whose ratings deviate too little for any cut to pay gives no row.
    """
    rating = F.col("rating").cast("double")
    daily = dated_reviews(reviews, ["asin", "review_date", "rating"]).where("rating is not null").groupBy("asin", "review_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"))
    spread = F.sum("squares") - F.sum("total") * F.sum("total") / F.sum("n")
    products = daily.groupBy("asin").agg(
        spread.alias("spread"), F.sort_array(F.collect_list(F.struct("review_date", "n", "total", "squares"))).alias("days"))

    @F.arrow_udf(f"array<struct<{SHIFT.replace(' ', ':')}>>".replace(",:", ","))
    def shifts(products: pa.Array) -> pa.Array:
        found = []
        for days in products:
            date, n, total, squares = (days.values.field(i) for i in range(4))
            n, total, squares = (x.to_numpy(zero_copy_only=False) for x in (n, total, squares))
            starts = [0, *cheapest_cut(n, total, squares, penalty)]
            counts, sums = np.add.reduceat(n, starts), np.add.reduceat(total, starts)
            found.append([
                {"change_date": date[starts[i]].as_py(), "mean_before": sums[i - 1] / counts[i - 1], "mean_after": sums[i] / counts[i],
                 "reviews_before": int(counts[i - 1]), "reviews_after": int(counts[i])} for i in range(1, len(starts))])
        kinds = [("change_date", pa.date32()), ("mean_before", pa.float64()), ("mean_after", pa.float64()), ("reviews_before", pa.int64()), ("reviews_after", pa.int64())]
        return pa.array(found, pa.list_(pa.struct(kinds)))

    return products.where(F.col("spread") > penalty).select("asin", F.inline(shifts("days")))
