"""Jobs over the similar-product graph: question (b) and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens.operators import similarity as ops
from catalens.plans.sqlparts import UNIQUE_EDGES
from catalens.sources import tables

EXAMPLE_ASIN = "5108772807"


def edges_with_source_rank(spark: SparkSession, root: str) -> DataFrame:
    return ops.edges_with_source_rank(tables.similar_edges(spark, root), tables.products(spark, root))


EDGES_WITH_SOURCE_RANK_SQL = f"""
SELECT e.asin, e.similar_seq, e.similar_asin, p.salesrank AS source_salesrank
FROM {UNIQUE_EDGES} e JOIN products p ON e.asin = p.asin WHERE p.salesrank IS NOT NULL
"""


def similar_with_ranks(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_with_ranks(tables.similar_edges(spark, root), tables.products(spark, root))


_WITH_RANKS = f"""
SELECT e.asin, e.similar_seq, e.similar_asin, s.salesrank AS source_salesrank, n.salesrank
FROM {UNIQUE_EDGES} e JOIN products s ON e.asin = s.asin JOIN products n ON e.similar_asin = n.asin
WHERE s.salesrank IS NOT NULL AND n.salesrank IS NOT NULL
"""

SIMILAR_WITH_RANKS_SQL = _WITH_RANKS


def better_selling_similar(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN) -> DataFrame:
    full = ops.better_selling_similar(tables.similar_edges(spark, root), tables.products(spark, root), asin)
    return full.select("asin", "similar_seq", "similar_asin", "salesrank")


BETTER_SELLING_SIMILAR_SQL = f"""
SELECT asin, similar_seq, similar_asin, salesrank FROM ({_WITH_RANKS})
WHERE salesrank < source_salesrank AND asin = '{EXAMPLE_ASIN}'
"""


def better_selling_similar_all(spark: SparkSession, root: str) -> DataFrame:
    return ops.better_selling_similar(tables.similar_edges(spark, root), tables.products(spark, root))


BETTER_SELLING_SIMILAR_ALL_SQL = f"SELECT * FROM ({_WITH_RANKS}) WHERE salesrank < source_salesrank"


def better_selling_similar_ranked(spark: SparkSession, root: str) -> DataFrame:
    return ops.better_selling_similar(
        tables.similar_edges(spark, root), tables.products(spark, root), ranked_only=True
    )


BETTER_SELLING_SIMILAR_RANKED_SQL = (
    f"SELECT * FROM ({_WITH_RANKS}) WHERE salesrank < source_salesrank AND salesrank <> -1"
)


def dangling_similar_edges(spark: SparkSession, root: str) -> DataFrame:
    return ops.dangling_similar_edges(tables.similar_edges(spark, root), tables.products(spark, root))


DANGLING_SIMILAR_EDGES_SQL = f"""
SELECT e.asin, e.similar_seq, e.similar_asin,
       CASE WHEN p.asin IS NULL THEN 'absent' ELSE 'bare' END AS reason
FROM {UNIQUE_EDGES} e LEFT JOIN products p ON e.similar_asin = p.asin
WHERE p.asin IS NULL OR (p.product_group IS NULL AND p.salesrank IS NULL)
"""


def reciprocal_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.reciprocal_similar_pairs(tables.similar_edges(spark, root))


RECIPROCAL_SIMILAR_PAIRS_SQL = """
SELECT DISTINCT a.asin AS asin_a, a.similar_asin AS asin_b
FROM similar_edges a JOIN similar_edges b ON a.asin = b.similar_asin AND a.similar_asin = b.asin
WHERE a.asin < a.similar_asin
"""


def similar_in_degree_top(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return ops.similar_in_degree_top(tables.similar_edges(spark, root), k)


SIMILAR_IN_DEGREE_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, similar_asin) AS INT) AS position, similar_asin, in_degree
FROM (SELECT similar_asin, count(DISTINCT asin) AS in_degree FROM similar_edges
      WHERE asin <> similar_asin GROUP BY similar_asin)
ORDER BY in_degree DESC, similar_asin LIMIT 100
"""


def two_hop_better_selling(spark: SparkSession, root: str) -> DataFrame:
    return ops.two_hop_better_selling(tables.similar_edges(spark, root), tables.products(spark, root))


TWO_HOP_BETTER_SELLING_SQL = """
WITH links AS (SELECT DISTINCT asin AS src, similar_asin AS dst FROM similar_edges),
reach AS (
  SELECT src AS asin, dst AS target_asin, 1 AS hops FROM links
  UNION ALL
  SELECT a.src, b.dst, 2 FROM links a JOIN links b ON a.dst = b.src
),
ranked AS (SELECT asin, salesrank FROM products WHERE salesrank IS NOT NULL AND salesrank <> -1)
SELECT r.asin, r.target_asin, CAST(min(r.hops) AS INT) AS hops, t.salesrank AS target_salesrank
FROM reach r JOIN ranked s ON r.asin = s.asin JOIN ranked t ON r.target_asin = t.asin
WHERE r.asin <> r.target_asin AND t.salesrank < s.salesrank
GROUP BY r.asin, r.target_asin, t.salesrank
"""


def cross_group_similar_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.cross_group_similar_share(tables.similar_edges(spark, root), tables.products(spark, root))


CROSS_GROUP_SIMILAR_SHARE_SQL = f"""
SELECT s.product_group, count(*) AS edges,
       count(*) FILTER (WHERE s.product_group = n.product_group) AS same_group_edges,
       count(*) FILTER (WHERE s.product_group = n.product_group) / count(*) AS share
FROM {UNIQUE_EDGES} e JOIN products s ON e.asin = s.asin JOIN products n ON e.similar_asin = n.asin
WHERE s.product_group IS NOT NULL AND n.product_group IS NOT NULL GROUP BY s.product_group
"""


def similar_link_support(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_link_support(tables.similar_edges(spark, root), tables.reviews(spark, root))


SIMILAR_LINK_SUPPORT_SQL = """
WITH reviewed AS (SELECT DISTINCT asin, customer_id FROM reviews WHERE customer_id IS NOT NULL)
SELECT l.asin, l.similar_asin, count(a.customer_id) AS reviewers, count(b.customer_id) AS shared_reviewers,
       count(b.customer_id) / nullif(count(a.customer_id), 0) AS share
FROM (SELECT DISTINCT asin, similar_asin FROM similar_edges WHERE asin <> similar_asin) l
LEFT JOIN reviewed a ON a.asin = l.asin
LEFT JOIN reviewed b ON b.asin = l.similar_asin AND b.customer_id = a.customer_id
GROUP BY l.asin, l.similar_asin
"""


def co_reviewed_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.co_reviewed_products(tables.similar_edges(spark, root), tables.reviews(spark, root))


CO_REVIEWED_PRODUCTS_SQL = """
WITH reviewed AS (SELECT DISTINCT asin, customer_id FROM reviews WHERE customer_id IS NOT NULL),
sizes AS (SELECT asin, count(*) AS n FROM reviewed GROUP BY asin),
shared AS (SELECT a.asin AS asin_a, b.asin AS asin_b, count(*) AS shared_reviewers
           FROM reviewed a JOIN reviewed b ON a.customer_id = b.customer_id AND a.asin < b.asin GROUP BY ALL)
SELECT asin_a, asin_b, shared_reviewers, shared_reviewers / (a.n + b.n - shared_reviewers) AS overlap
FROM shared JOIN sizes a ON a.asin = asin_a JOIN sizes b ON b.asin = asin_b
WHERE shared_reviewers >= 3 AND shared_reviewers / (a.n + b.n - shared_reviewers) >= 0.05
  AND NOT EXISTS (FROM similar_edges e WHERE (e.asin = asin_a AND e.similar_asin = asin_b) OR (e.asin = asin_b AND e.similar_asin = asin_a))
"""
