"""Which product groups customers review together, as association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_buying_rules(reviews: DataFrame, products: DataFrame, least_support: float = 0.01, least_confidence: float = 0.5) -> DataFrame:
    """Rules "customers who review products of these groups also review that group", by frequent-pattern growth.

    A customer's basket is the distinct groups of the products they reviewed;
    reviews without a customer and products without a group take no part.
    Returns antecedent (groups in binary order), consequent, customers (who
    have both), support, confidence and lift of every rule that reaches both
    bounds. Without baskets there are no rules.
    """
    groups = products.where("product_group is not null").select("asin", "product_group")
    reviewed = reviews.where("customer_id is not null").select("asin", "customer_id").distinct()
    baskets = reviewed.join(groups, "asin").groupBy("customer_id").agg(F.collect_set("product_group").alias("items")).select("items").persist()
    total = baskets.count()
    model = FPGrowth(minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("customers"), "support", "confidence", "lift")
    baskets.unpersist()
    return rules
