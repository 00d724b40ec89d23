"""Operators over the directed similar-product graph (one or two hops).

An edge is one (asin, similar_seq) row; the same neighbour at two positions is
two edges, and exact re-deliveries of a row are removed first. A product's rank
is its products.salesrank when not null (-1 and 0 included); bare and absent
products have none, so joins on rank drop edges that touch them.

Products and edges both grow with the catalogue, so joins here are left to
Spark's planner: sort-merge by default, a broadcast only when adaptive
execution measures a side under its threshold, and skewed partitions (the many
edges pointing at one popular product) split by the adaptive skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.functions import is_ranked
from catalens.operators.common import top_k_per_key
from catalens.session import materialize


def unique_edges(edges: DataFrame) -> DataFrame:
    """One row per (asin, similar_seq); repeated rows of an edge are exact copies."""
    return edges.select("asin", "similar_seq", "similar_asin").distinct()


def _ranks(products: DataFrame, alias: str) -> DataFrame:
    return products.where(F.col("salesrank").isNotNull()).select(
        F.col("asin").alias(f"{alias}_asin"), F.col("salesrank").alias(alias)
    )


def edges_with_source_rank(edges: DataFrame, products: DataFrame, asin: str | None = None) -> DataFrame:
    """Every edge whose source has a rank, with that rank as ``source_salesrank``."""
    e = unique_edges(edges)
    if asin is not None:
        e = e.where(F.col("asin") == F.lit(str(asin)))
    src = _ranks(products, "source_salesrank")
    return e.join(src, e["asin"] == src["source_salesrank_asin"]).select(
        "asin", "similar_seq", "similar_asin", "source_salesrank"
    )


def similar_with_ranks(edges: DataFrame, products: DataFrame, asin: str | None = None) -> DataFrame:
    """Edges where both ends have a rank, with both ranks; self edges kept."""
    with_source = edges_with_source_rank(edges, products, asin)
    dst = _ranks(products, "salesrank")
    return with_source.join(dst, with_source["similar_asin"] == dst["salesrank_asin"]).select(
        "asin", "similar_seq", "similar_asin", "source_salesrank", "salesrank"
    )


def better_selling_similar(
    edges: DataFrame, products: DataFrame, asin: str | None = None, ranked_only: bool = False
) -> DataFrame:
    """Listed neighbours with a strictly smaller sales rank than their source.

    By default -1 counts as a number, so an unranked neighbour beats every
    ranked source; ``ranked_only`` drops neighbours ranked -1 (and with them
    every source ranked -1, which nothing beats). Equal ranks give no row.
    """
    pairs = similar_with_ranks(edges, products, asin)
    better = pairs.where(F.col("salesrank") < F.col("source_salesrank"))
    if ranked_only:
        better = better.where(F.col("salesrank") != -1)
    return better


def dangling_similar_edges(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Edges whose neighbour is absent from the catalogue ('absent') or a bare record ('bare')."""
    e = unique_edges(edges)
    targets = products.select(
        F.col("asin").alias("target_asin"),
        (F.col("product_group").isNull() & F.col("salesrank").isNull()).alias("is_bare"),
    )
    joined = e.join(targets, e["similar_asin"] == targets["target_asin"], "left")
    reason = F.when(F.col("target_asin").isNull(), "absent").when(F.col("is_bare"), "bare")
    return joined.select("asin", "similar_seq", "similar_asin", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _distinct_links(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self edges."""
    return (
        edges.select(F.col("asin").alias("src"), F.col("similar_asin").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def reciprocal_similar_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct products that list each other.

    Each distinct link is keyed by its unordered pair; a pair is reciprocal
    when both directions occur, which one grouping finds without a self-join.
    """
    links = _distinct_links(edges)
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    per_pair = links.groupBy(lo.alias("asin_a"), hi.alias("asin_b")).agg(F.count(F.lit(1)).alias("directions"))
    return per_pair.where(F.col("directions") == 2).select("asin_a", "asin_b")


def similar_in_degree_top(edges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products listed as similar by the most distinct other products."""
    degree = _distinct_links(edges).groupBy(F.col("dst").alias("similar_asin")).agg(
        F.count(F.lit(1)).alias("in_degree")
    )
    order = [F.col("in_degree").desc(), F.col("similar_asin").asc()]
    top = degree.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "similar_asin", "in_degree")


def two_hop_better_selling(edges: DataFrame, products: DataFrame) -> DataFrame:
    """For every ranked product, the ranked products within two hops that sell strictly better.

    A record lists at most a handful of neighbours, so the two-hop expansion
    emits a bounded number of rows per source. The middle product may be
    absent or unranked. ``hops`` is 1 when a direct edge exists, else 2.
    """
    links = _distinct_links(edges)
    one = links.select(F.col("src").alias("asin"), F.col("dst").alias("target_asin"), F.lit(1).alias("hops"))
    first = links.select(F.col("src").alias("asin"), F.col("dst").alias("mid"))
    second = links.select(F.col("src").alias("mid"), F.col("dst").alias("target_asin"))
    two = first.join(second, "mid").select("asin", "target_asin", F.lit(2).alias("hops"))
    reach = (
        one.unionByName(two)
        .where(F.col("asin") != F.col("target_asin"))
        .groupBy("asin", "target_asin")
        .agg(F.min("hops").alias("hops"))
    )
    ranked = products.where(is_ranked("salesrank")).select("asin", "salesrank")
    src = ranked.select(F.col("asin"), F.col("salesrank").alias("source_salesrank"))
    dst = ranked.select(F.col("asin").alias("target_asin"), F.col("salesrank").alias("target_salesrank"))
    return (
        reach.join(src, "asin")
        .join(dst, "target_asin")
        .where(F.col("target_salesrank") < F.col("source_salesrank"))
        .select("asin", "target_asin", F.col("hops").cast("int").alias("hops"), "target_salesrank")
    )


def cross_group_similar_share(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Per source group: counted edges and the share whose neighbour is in the same group."""
    e = unique_edges(edges)
    groups = products.where(F.col("product_group").isNotNull())
    src = groups.select(F.col("asin").alias("src_asin"), F.col("product_group"))
    dst = groups.select(F.col("asin").alias("dst_asin"), F.col("product_group").alias("dst_group"))
    joined = e.join(src, e["asin"] == src["src_asin"]).join(dst, e["similar_asin"] == dst["dst_asin"])
    per_group = joined.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(F.col("product_group") == F.col("dst_group"), 1)).alias("same_group_edges"),
    )
    return per_group.withColumn("share", F.col("same_group_edges").cast("double") / F.col("edges"))


def similar_link_support(edges: DataFrame, reviews: DataFrame) -> DataFrame:
    """For every listed neighbour, how many reviewers of the product also reviewed the neighbour.

    Each link meets the reviewers of its own product only, so the joined rows
    follow the number of reviews times the few links a product lists.
    """
    links = edges.where(F.col("asin") != F.col("similar_asin")).select("asin", "similar_asin").distinct()
    reviewed = reviews.where(F.col("customer_id").isNotNull()).select("asin", "customer_id").distinct()
    shared = (
        links.join(reviewed, "asin")
        .join(reviewed.withColumnRenamed("asin", "similar_asin"), ["similar_asin", "customer_id"])
        .groupBy("asin", "similar_asin")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sizes = reviewed.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    supported = links.join(sizes, "asin", "left").join(shared, ["asin", "similar_asin"], "left")
    return supported.select(
        "asin",
        "similar_asin",
        F.coalesce("n", F.lit(0)).alias("reviewers"),
        F.coalesce("shared", F.lit(0)).alias("shared_reviewers"),
        (F.coalesce("shared", F.lit(0)) / F.col("n")).alias("share"),
    )


def co_reviewed_products(edges: DataFrame, reviews: DataFrame, least_shared: int = 3, least_overlap: float = 0.05) -> DataFrame:
    """Pairs of products with many common reviewers that neither lists as similar.

    Returns asin_a, asin_b (the larger key), shared_reviewers and overlap, the
    shared part of all reviewers of either. The result is exact.

    Two products that share reviewers share at most ``least_shared`` - 1 of them
    among the ``least_shared`` - 1 most active reviewers of each, as these are the
    first of their common reviewers in one order. So the other reviewers propose
    and count the pairs, and people who review everything make none; a pair whose
    count is too low even with all of the most active is dropped. For the rest,
    only those few most active reviewers are looked up in the other product.
    """
    reviewed = materialize(reviews.where("customer_id is not null").select("asin", "customer_id").distinct(), "reviewed")
    sizes = materialize(reviewed.groupBy("asin").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_shared), "reviewers")
    activity = reviewed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("active"))
    ranked = reviewed.join(activity, "customer_id").join(sizes, "asin").select("asin", "size", F.struct("active", "customer_id").alias("who"))
    busiest = None
    if least_shared > 1:
        top = top_k_per_key(ranked.select("asin", "who"), ["asin"], [F.col("who").desc()], least_shared - 1)
        busiest = materialize(top.groupBy("asin").agg(F.min("who").alias("_least"), F.collect_list("who.customer_id").alias("_top")), "most-active-reviewers")
        ranked = ranked.join(busiest, "asin").where("who < _least")
    proposing = materialize(ranked.select("asin", F.col("who.customer_id").alias("customer_id"), "size"), "proposing-reviewers")

    other = proposing.select("customer_id", F.col("asin").alias("other"), F.col("size").alias("other_size"))
    ordered = (F.col("size") < F.col("other_size")) | ((F.col("size") == F.col("other_size")) & (F.col("asin") < F.col("other")))
    pairs = proposing.join(other, "customer_id").where(ordered & (F.col("size") >= least_overlap * F.col("other_size")))
    pairs = pairs.groupBy("asin", "other", "size", "other_size").agg(F.count(F.lit(1)).alias("shared"))
    most = F.col("shared") + (least_shared - 1)
    pairs = pairs.where((most >= least_shared) & (most >= least_overlap * (F.col("size") + F.col("other_size") - most)))
    listed = _distinct_links(edges)
    pairs = pairs.join(listed.select(F.col("src").alias("asin"), F.col("dst").alias("other")), ["asin", "other"], "left_anti")
    pairs = pairs.join(listed.select(F.col("dst").alias("asin"), F.col("src").alias("other")), ["asin", "other"], "left_anti")
    if busiest is not None:
        pairs = _with_most_active(materialize(pairs, "pairs"), busiest.drop("_least"), reviewed)

    overlap = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return pairs.where(F.col("shared") >= least_shared).select(
        F.least("asin", "other").alias("asin_a"), F.greatest("asin", "other").alias("asin_b"), F.col("shared").alias("shared_reviewers"), overlap.alias("overlap"),
    ).where(F.col("overlap") >= least_overlap)


def _with_most_active(pairs: DataFrame, busiest: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``pairs`` with those added to ``shared`` who are among the most active reviewers (``_top``) of one product and reviewed both."""
    both = pairs.join(busiest, "asin").join(busiest.select(F.col("asin").alias("other"), F.col("_top").alias("_other_top")), "other")
    asked = F.concat(
        F.transform("_top", lambda x: F.struct(F.col("other").alias("in"), x.alias("customer_id"))),
        F.transform(F.array_except("_other_top", "_top"), lambda x: F.struct(F.col("asin").alias("in"), x.alias("customer_id"))),
    )
    key = ["asin", "other", "size", "other_size"]
    looked_up = both.select(*key, F.explode(asked).alias("_x")).select(*key, "_x.in", "_x.customer_id")
    more = looked_up.join(reviewed.withColumnRenamed("asin", "in"), ["in", "customer_id"]).select(*key, F.lit(1).cast("long").alias("shared"))
    return pairs.unionByName(more).groupBy(*key).agg(F.sum("shared").alias("shared"))
