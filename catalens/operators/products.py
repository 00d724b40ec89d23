"""Operators over the products table: lookups, group filters and rankings.

Bare records (discontinued products) carry only product_id and asin; every
other column is null for them, so they drop out of anything that needs a rank,
a group or a rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.functions import category_leaf_id, category_leaf_name, is_ranked, rank_band
from catalens.operators.common import top_k_per_key

PRODUCT_COLUMNS = [
    "product_id",
    "asin",
    "title",
    "product_group",
    "salesrank",
    "reviews_total",
    "reviews_downloaded",
    "avg_rating",
    "category_paths",
]


def product_lookup(products: DataFrame, asin: str) -> DataFrame:
    """The catalogue row of one product; the key is bound as text, so leading
    zeros and letters are compared exactly and the predicate reaches the scan."""
    return products.where(F.col("asin") == F.lit(str(asin))).select(*PRODUCT_COLUMNS)


def ranked_products(products: DataFrame) -> DataFrame:
    """Products with a sales rank: unranked (-1) and bare records dropped, rank 0 kept."""
    return products.where(is_ranked("salesrank")).select("product_id", "asin", "product_group", "salesrank")


MATCH_RULES = ("exact", "first_word", "contains")


def group_matches(group: str, match: str = "exact"):
    """Predicate selecting a product group by one of three rules.

    ``exact`` compares the full name; ``first_word`` compares the first
    space-separated word, so 'Video' also selects 'Video Games'; ``contains``
    accepts the name anywhere in the group.
    """
    g = F.col("product_group")
    value = F.lit(str(group))
    if match == "exact":
        return g == value
    if match == "first_word":
        return F.substring_index(g, " ", 1) == value
    if match == "contains":
        return g.contains(value)
    raise ValueError(f"match must be one of {MATCH_RULES}, not {match!r}")


def products_in_group(products: DataFrame, group: str, match: str = "exact") -> DataFrame:
    return products.where(group_matches(group, match)).select(
        "product_id", "asin", "product_group", "salesrank", "avg_rating"
    )


def best_selling() -> list:
    """Smallest sales rank first; product_id breaks ties."""
    return [F.col("salesrank").asc(), F.col("product_id").asc()]


def top_rated() -> list:
    """Highest declared rating first; product_id breaks ties."""
    return [F.col("avg_rating").desc(), F.col("product_id").asc()]


def best_sellers_in_group(products: DataFrame, group: str, k: int = 10, match: str = "exact") -> DataFrame:
    """The ``k`` smallest sales ranks of one group (ranked products only)."""
    candidates = products.where(group_matches(group, match) & is_ranked("salesrank"))
    top = candidates.orderBy(*best_selling()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*best_selling())).alias("position"),
        "product_id",
        "asin",
        "product_group",
        "salesrank",
    )


def top_rated_in_group(products: DataFrame, group: str, k: int = 10, match: str = "exact") -> DataFrame:
    """The ``k`` highest declared average ratings of one group; the declared
    value is used as is, with no rank filter and no minimum review count."""
    candidates = products.where(group_matches(group, match) & F.col("avg_rating").isNotNull())
    top = candidates.orderBy(*top_rated()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*top_rated())).alias("position"),
        "product_id",
        "asin",
        "product_group",
        "avg_rating",
    )


def _in_groups(products: DataFrame, groups) -> DataFrame:
    """Products of the listed groups (every non-null group when ``groups`` is None)."""
    if groups is None:
        return products.where(F.col("product_group").isNotNull())
    return products.where(F.col("product_group").isin([str(g) for g in groups]))


def best_sellers_per_group(products: DataFrame, k: int = 10, groups=None) -> DataFrame:
    """:func:`best_sellers_in_group` for every non-null group (or the listed ones) in one pass."""
    candidates = _in_groups(products, groups).where(is_ranked("salesrank")).select(
        "product_group", "product_id", "asin", "salesrank"
    )
    ranked = top_k_per_key(candidates, ["product_group"], best_selling(), k)
    return ranked.select("product_group", "position", "product_id", "asin", "salesrank")


def top_rated_per_group(products: DataFrame, k: int = 10, groups=None) -> DataFrame:
    """:func:`top_rated_in_group` for every non-null group (or the listed ones) in one pass."""
    candidates = _in_groups(products, groups).where(F.col("avg_rating").isNotNull()).select(
        "product_group", "product_id", "asin", "avg_rating"
    )
    ranked = top_k_per_key(candidates, ["product_group"], top_rated(), k)
    return ranked.select("product_group", "position", "product_id", "asin", "avg_rating")


def rank_bands_by_group(products: DataFrame) -> DataFrame:
    """How the products of each group spread over sales-rank bands."""
    known = products.where(F.col("product_group").isNotNull() & F.col("salesrank").isNotNull())
    return known.groupBy("product_group", rank_band("salesrank").alias("band")).agg(
        F.count(F.lit(1)).alias("products")
    )


def products_per_category(products: DataFrame) -> DataFrame:
    """Distinct products filed under each leaf category of the category paths."""
    paths = products.select("asin", F.explode("category_paths").alias("path"))
    leaves = paths.select(
        "asin",
        category_leaf_id("path").alias("category_id"),
        category_leaf_name("path").alias("category_name"),
    ).where(F.col("category_id").isNotNull())
    return leaves.groupBy("category_id", "category_name").agg(F.countDistinct("asin").alias("products"))


def salesrank_quantiles_by_group(products: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate sales-rank quantiles per group over ranked products.

    ``percentile_approx`` keeps a bounded summary per group and merges the
    summaries across tasks, so its memory does not grow with the group; the
    rank error is about 1/accuracy of the group size.
    """
    ranked = products.where(F.col("product_group").isNotNull() & is_ranked("salesrank"))
    probs = list(probabilities)
    per_group = ranked.groupBy("product_group").agg(
        F.percentile_approx("salesrank", probs, accuracy).alias("qs")
    )
    return per_group.select(
        "product_group",
        F.posexplode("qs").alias("i", "salesrank_q"),
    ).select(
        "product_group",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("salesrank_q").cast("bigint").alias("salesrank_q"),
    )


def category_best_sellers(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling ranked products filed under each leaf category.

    A product that lists the same leaf twice counts once. Ranking sits on a
    window keyed by the category, so the per-category limit applies before the
    shuffle.
    """
    leaves = (
        products.where(is_ranked("salesrank"))
        .select("product_id", "asin", "salesrank", F.explode("category_paths").alias("path"))
        .select(
            category_leaf_id("path").alias("category_id"),
            category_leaf_name("path").alias("category_name"),
            "product_id",
            "asin",
            "salesrank",
        )
        .where(F.col("category_id").isNotNull())
        .distinct()
    )
    ranked = top_k_per_key(leaves, ["category_id", "category_name"], best_selling(), k)
    return ranked.select("category_id", "category_name", "position", "product_id", "asin", "salesrank")
