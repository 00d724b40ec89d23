"""Graph jobs over the similar-product graph: components, PageRank, reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens.operators import graph as ops
from catalens.sources import tables

EXAMPLE_ASIN = "5108772807"


def similar_components(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_components(tables.products(spark, root), tables.similar_edges(spark, root))


def similar_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_pagerank(tables.products(spark, root), tables.similar_edges(spark, root))


def similar_hop_distance(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN) -> DataFrame:
    return ops.similar_hop_distance(tables.similar_edges(spark, root), asin)


def better_selling_closure(spark: SparkSession, root: str) -> DataFrame:
    return ops.better_selling_closure(tables.similar_edges(spark, root), tables.products(spark, root))


SIMILAR_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE links AS (SELECT DISTINCT asin AS src, similar_asin AS dst FROM similar_edges),
bfs(asin, hops) AS (
  SELECT '{EXAMPLE_ASIN}', 0
  UNION
  SELECT l.dst, b.hops + 1 FROM bfs b JOIN links l ON l.src = b.asin WHERE b.hops < 64
)
SELECT asin, CAST(min(hops) AS INT) AS hops FROM bfs GROUP BY asin
"""

BETTER_SELLING_CLOSURE_SQL = """
WITH RECURSIVE ranked AS (SELECT asin, salesrank FROM products WHERE salesrank IS NOT NULL AND salesrank <> -1),
steps AS (
  SELECT DISTINCT e.asin AS a, e.similar_asin AS b, n.salesrank AS rank
  FROM similar_edges e JOIN ranked s ON e.asin = s.asin JOIN ranked n ON e.similar_asin = n.asin
  WHERE n.salesrank < s.salesrank
),
closure(a, b, rank) AS (
  SELECT a, b, rank FROM steps
  UNION
  SELECT c.a, s.b, s.rank FROM closure c JOIN steps s ON c.b = s.a
)
SELECT a AS asin, count(*) AS reachable, arg_min(b, (rank, b)) AS best_asin, min(rank) AS best_salesrank
FROM closure GROUP BY a
"""

SIMILAR_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT asin AS node FROM products UNION SELECT asin FROM similar_edges UNION SELECT similar_asin FROM similar_edges
),
links AS (
  SELECT asin AS u, similar_asin AS v FROM similar_edges UNION SELECT similar_asin, asin FROM similar_edges
),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.v, r.label FROM reach r JOIN links l ON l.u = r.node
),
labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS asin, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""


def similar_components_by_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_components_by_group(tables.products(spark, root), tables.similar_edges(spark, root))


SIMILAR_COMPONENTS_BY_GROUP_SQL = """
WITH RECURSIVE nodes AS (SELECT asin AS node, product_group FROM products WHERE product_group IS NOT NULL),
inside AS (
  SELECT e.asin AS u, e.similar_asin AS v FROM similar_edges e
  JOIN nodes a ON e.asin = a.node JOIN nodes b ON e.similar_asin = b.node
  WHERE a.product_group = b.product_group
),
links AS (SELECT u, v FROM inside UNION SELECT v, u FROM inside),
reach(node, label) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.v, r.label FROM reach r JOIN links l ON l.u = r.node
),
labels AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT l.node AS asin, n.product_group, l.component, count(*) OVER (PARTITION BY l.component) AS component_size
FROM labels l JOIN nodes n ON l.node = n.node
"""


def similar_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    return ops.similar_core_numbers(tables.products(spark, root), tables.similar_edges(spark, root))
