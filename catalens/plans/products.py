"""Jobs over the products table: lookups, group filters and questions (d) and (e)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalens.operators import products as ops
from catalens.operators import search
from catalens.session import work_dir
from catalens.sources import tables

EXAMPLE_ASIN = "5108772807"
EXAMPLE_GROUP = "Book"
EXAMPLE_MATCH_GROUP = "Video"  # a name that is also the first word of another group


def product_lookup(spark: SparkSession, root: str, asin: str = EXAMPLE_ASIN) -> DataFrame:
    return ops.product_lookup(tables.products(spark, root), asin)


PRODUCT_LOOKUP_SQL = f"SELECT * FROM products WHERE asin = '{EXAMPLE_ASIN}'"


def ranked_products(spark: SparkSession, root: str) -> DataFrame:
    return ops.ranked_products(tables.products(spark, root))


RANKED_PRODUCTS_SQL = """
SELECT product_id, asin, product_group, salesrank FROM products
WHERE salesrank IS NOT NULL AND salesrank <> -1
"""


def products_in_group_exact(spark: SparkSession, root: str, group: str = EXAMPLE_MATCH_GROUP) -> DataFrame:
    return ops.products_in_group(tables.products(spark, root), group, "exact")


def products_in_group_first_word(spark: SparkSession, root: str, group: str = EXAMPLE_MATCH_GROUP) -> DataFrame:
    return ops.products_in_group(tables.products(spark, root), group, "first_word")


def products_in_group_contains(spark: SparkSession, root: str, group: str = EXAMPLE_MATCH_GROUP) -> DataFrame:
    return ops.products_in_group(tables.products(spark, root), group, "contains")


_GROUP_COLUMNS = "product_id, asin, product_group, salesrank, avg_rating"
PRODUCTS_IN_GROUP_EXACT_SQL = f"SELECT {_GROUP_COLUMNS} FROM products WHERE product_group = '{EXAMPLE_MATCH_GROUP}'"
PRODUCTS_IN_GROUP_FIRST_WORD_SQL = (
    f"SELECT {_GROUP_COLUMNS} FROM products WHERE split_part(product_group, ' ', 1) = '{EXAMPLE_MATCH_GROUP}'"
)
PRODUCTS_IN_GROUP_CONTAINS_SQL = (
    f"SELECT {_GROUP_COLUMNS} FROM products WHERE contains(product_group, '{EXAMPLE_MATCH_GROUP}')"
)


def best_sellers_in_group(spark: SparkSession, root: str, group: str = EXAMPLE_GROUP, k: int = 10) -> DataFrame:
    return ops.best_sellers_in_group(tables.products(spark, root), group, k)


BEST_SELLERS_IN_GROUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY salesrank, product_id) AS INT) AS position,
       product_id, asin, product_group, salesrank
FROM products WHERE product_group = '{EXAMPLE_GROUP}' AND salesrank IS NOT NULL AND salesrank <> -1
ORDER BY salesrank, product_id LIMIT 10
"""


def top_rated_in_group(spark: SparkSession, root: str, group: str = EXAMPLE_GROUP, k: int = 10) -> DataFrame:
    return ops.top_rated_in_group(tables.products(spark, root), group, k)


TOP_RATED_IN_GROUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, product_id) AS INT) AS position,
       product_id, asin, product_group, avg_rating
FROM products WHERE product_group = '{EXAMPLE_GROUP}' AND avg_rating IS NOT NULL
ORDER BY avg_rating DESC, product_id LIMIT 10
"""


def best_sellers_per_group(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.best_sellers_per_group(tables.products(spark, root), k)


BEST_SELLERS_PER_GROUP_SQL = """
SELECT product_group, position, product_id, asin, salesrank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_group ORDER BY salesrank, product_id) AS INT) AS position
  FROM products WHERE product_group IS NOT NULL AND salesrank IS NOT NULL AND salesrank <> -1
) WHERE position <= 10
"""


def top_rated_per_group(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.top_rated_per_group(tables.products(spark, root), k)


TOP_RATED_PER_GROUP_SQL = """
SELECT product_group, position, product_id, asin, avg_rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_group ORDER BY avg_rating DESC, product_id) AS INT) AS position
  FROM products WHERE product_group IS NOT NULL AND avg_rating IS NOT NULL
) WHERE position <= 10
"""


def rank_bands_by_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.rank_bands_by_group(tables.products(spark, root))


RANK_BANDS_BY_GROUP_SQL = """
SELECT product_group,
       CASE WHEN salesrank < 0 THEN 'unranked' WHEN salesrank = 0 THEN 'zero'
            WHEN salesrank <= 1000 THEN '1-1000' WHEN salesrank <= 10000 THEN '1001-10000'
            WHEN salesrank <= 100000 THEN '10001-100000' ELSE '100001+' END AS band,
       count(*) AS products
FROM products WHERE product_group IS NOT NULL AND salesrank IS NOT NULL GROUP BY ALL
"""


def products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return ops.products_per_category(tables.products(spark, root))


PRODUCTS_PER_CATEGORY_SQL = """
SELECT CAST(regexp_extract(path, '\\|([^|]*)\\[(\\d+)\\]$', 2) AS BIGINT) AS category_id,
       regexp_extract(path, '\\|([^|]*)\\[(\\d+)\\]$', 1) AS category_name,
       count(DISTINCT asin) AS products
FROM (SELECT asin, unnest(category_paths) AS path FROM products)
WHERE regexp_matches(path, '\\|([^|]*)\\[(\\d+)\\]$')
GROUP BY ALL
"""


def salesrank_quantiles_by_group(spark: SparkSession, root: str) -> DataFrame:
    return ops.salesrank_quantiles_by_group(tables.products(spark, root))


def category_best_sellers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.category_best_sellers(tables.products(spark, root), k)


CATEGORY_BEST_SELLERS_SQL = """
SELECT category_id, category_name, position, product_id, asin, salesrank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_id, category_name ORDER BY salesrank, product_id) AS INT)
            AS position
  FROM (SELECT DISTINCT CAST(regexp_extract(path, '\\|([^|]*)\\[(\\d+)\\]$', 2) AS BIGINT) AS category_id,
               regexp_extract(path, '\\|([^|]*)\\[(\\d+)\\]$', 1) AS category_name, product_id, asin, salesrank
        FROM (SELECT product_id, asin, salesrank, unnest(category_paths) AS path FROM products
              WHERE salesrank IS NOT NULL AND salesrank <> -1)
        WHERE regexp_matches(path, '\\|([^|]*)\\[(\\d+)\\]$'))
) WHERE position <= 10
"""


TITLE_SEARCHES = ["night garden", "Complete HISTORY of the world", "café", "classic live set", "東京"]


def title_search(spark: SparkSession, root: str, searches: list[str] | None = None, k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` best-matching products of each search; without the folder of an index, one is written first."""
    if index is None:
        index = work_dir(spark, "title-index")
        search.write_title_index(tables.products(spark, root), index)
    return search.search_titles(spark, index, searches or TITLE_SEARCHES, k)


TITLE_SEARCH_SQL = r"""
WITH titles AS (
  SELECT product_id, asin, words, len(words) AS length
  FROM (SELECT product_id, asin, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS words FROM products) WHERE len(words) > 0
), asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{Nd}]+')) AS word
  FROM (VALUES ('night garden'), ('Complete HISTORY of the world'), ('café'), ('classic live set'), ('東京')) v(search)
), found AS (
  SELECT search, word, product_id, asin, length, len(list_filter(words, lambda w: w = word)) AS times
  FROM asked JOIN titles ON list_contains(words, word)
), scored AS (
  SELECT search, product_id, asin, sum(ln(1 + (titles_n - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean_length)) AS score
  FROM found JOIN (SELECT word, count(DISTINCT product_id) AS n FROM found GROUP BY word) USING (word),
       (SELECT count(*) AS titles_n, avg(length) AS mean_length FROM titles)
  GROUP BY search, product_id, asin
)
SELECT search, CAST(row_number() OVER w AS INT) AS position, product_id, asin, score FROM scored
WINDOW w AS (PARTITION BY search ORDER BY round(score, 6) DESC, product_id) QUALIFY row_number() OVER w <= 10
"""
