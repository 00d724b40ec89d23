"""Jobs over the raw catalogue dump: parsing, loading, merging and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalens.operators.products import PRODUCT_COLUMNS
from catalens.session import staged, work_dir
from catalens.sources import dump, render, tables


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return dump.parsed_lines(tables.meta_lines(spark, root))


def dump_tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_tagged_lines(tables.meta_lines(spark, root))


def dump_records(spark: SparkSession, root: str) -> DataFrame:
    return dump.records(_parsed(spark, root), nested=True)


def dump_products(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_products(_parsed(spark, root))


def dump_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_review_summary(_parsed(spark, root))


def dump_reviews(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_reviews(_parsed(spark, root))


def dump_similar_edges(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_similar_edges(_parsed(spark, root))


def dump_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    return dump.dump_malformed_lines(_parsed(spark, root))


LOADED_TABLES = ("products", "reviews", "similar_edges", "quarantine")


def load_parsed_tables(parsed: DataFrame, out_dir: str) -> DataFrame:
    """Write the four tables derived from parsed dump lines and report their sizes.

    The parsed lines are written once and every table is derived from that
    copy, so the text is parsed a single time. Each table is written whole with
    ``overwrite`` to its own folder: running the job again over the same input,
    also after a stop part-way, leaves the same tables with no row twice.
    """
    spark = parsed.sparkSession
    counts = []
    with staged(parsed, "parsed-lines") as lines:
        derived = {
            "products": dump.dump_products(lines),
            "reviews": dump.dump_reviews(lines),
            "similar_edges": dump.dump_similar_edges(lines),
            "quarantine": dump.dump_malformed_lines(lines),
        }
        for name in LOADED_TABLES:
            df = derived[name]
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            written = spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")
            counts.append(written.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            ))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def load_dump_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump's lines once and write products, reviews, similar_edges and quarantine."""
    target = out_dir or work_dir(spark, "dump-tables")
    return load_parsed_tables(_parsed(spark, root), target)


def latest_dump_records(parsed: DataFrame) -> DataFrame:
    """The latest record of every asin: greatest file_name, then greatest Id line.

    A bare record carries nulls for everything but product_id and asin, its
    category list included (see :func:`catalens.sources.dump.with_bare_paths`).
    """
    recs = dump.with_bare_paths(parsed, dump.records(parsed, nested=False).where(F.col("asin").isNotNull()))
    fields = [c for c in PRODUCT_COLUMNS if c != "asin"]
    latest = recs.groupBy("asin").agg(F.max(F.struct("file_name", "line_no", *fields)).alias("r"))
    return latest.select("asin", *[F.col(f"r.{c}").alias(c) for c in fields])


def merge_products(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: a dump record replaces the catalogue row of its asin in full."""
    fields = [c for c in PRODUCT_COLUMNS if c != "asin"]
    cat = products.select("asin", *[F.col(c).alias(f"old_{c}") for c in fields])
    new = latest.select("asin", F.lit(True).alias("in_dump"), *[F.col(c).alias(f"new_{c}") for c in fields])
    joined = cat.join(new, "asin", "full_outer")
    from_dump = F.col("in_dump").isNotNull()
    return joined.select(
        *[
            (F.when(from_dump, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")) if c != "asin" else F.col("asin")).alias(c)
            for c in PRODUCT_COLUMNS
        ]
    )


def merge_dump_into_products(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue with the dump's latest records merged in, and return it.

    The merged table is a new folder derived from the unchanged inputs, so a
    rerun with the same dump writes the same rows.
    """
    target = out_dir or work_dir(spark, "merged-products")
    merged = merge_products(tables.products(spark, root), latest_dump_records(_parsed(spark, root)))
    merged.write.mode("overwrite").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def dump_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue products whose sales rank or declared rating the dump changes."""
    latest = latest_dump_records(_parsed(spark, root))
    old = tables.products(spark, root).select(
        "asin", F.col("salesrank").alias("old_salesrank"), F.col("avg_rating").alias("old_avg_rating")
    )
    new = latest.select("asin", F.col("salesrank").alias("new_salesrank"), F.col("avg_rating").alias("new_avg_rating"))
    changed = ~(
        F.col("old_salesrank").eqNullSafe(F.col("new_salesrank"))
        & F.col("old_avg_rating").eqNullSafe(F.col("new_avg_rating"))
    )
    return old.join(new, "asin").where(changed).select(
        "asin", "old_salesrank", "new_salesrank", "old_avg_rating", "new_avg_rating"
    )


def render_dump_text(spark: SparkSession, root: str, files: int | None = None) -> DataFrame:
    """The catalogue tables as dump lines (file_name, line_no, value)."""
    return render.render_dump_lines(
        tables.products(spark, root), tables.reviews(spark, root), tables.similar_edges(spark, root), files
    )


# DuckDB forms of the parser, over the meta_lines view.
_LINES = r"""
WITH cleaned AS (
  SELECT file_name, line_no, value, regexp_replace(value, '^\s+|\s+$', '', 'g') AS t FROM meta_lines
), owned AS (
  SELECT *, max(CASE WHEN regexp_matches(t, '^Id:') THEN line_no END)
              OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rec
  FROM cleaned
), k AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '(\S+)\s+cutomer:\s*(\S+)\s+rating:\s*(-?\d+)\s+votes:\s*(-?\d+)\s+helpful:\s*(-?\d+)') THEN 'review'
    WHEN regexp_matches(t, '^Id:') THEN 'id'
    WHEN regexp_matches(t, '^ASIN:') THEN 'asin'
    WHEN regexp_matches(t, '^title:') THEN 'title'
    WHEN regexp_matches(t, '^group:') THEN 'group'
    WHEN regexp_matches(t, '^salesrank:') THEN 'salesrank'
    WHEN regexp_matches(t, '^similar:') THEN 'similar'
    WHEN regexp_matches(t, '^categories:') THEN 'categories'
    WHEN regexp_matches(t, '^\|') THEN 'path'
    WHEN regexp_matches(t, '^reviews:') THEN 'reviews'
    WHEN t = 'discontinued product' THEN 'discontinued'
    WHEN t = '' THEN 'blank' ELSE 'other' END AS kind
  FROM owned WHERE rec IS NOT NULL
)
"""

_PRODUCTS = r"""
, prod AS (
  SELECT file_name, rec AS line_no,
    max(CASE WHEN line_no = rec THEN TRY_CAST(regexp_extract(t, '^Id:\s*(\S*)', 1) AS BIGINT) END) AS product_id,
    arg_min_null(regexp_extract(t, '^ASIN:\s*(\S*)', 1), line_no) FILTER (WHERE kind = 'asin') AS asin,
    arg_min_null(trim(regexp_extract(t, '^title:\s*(.*)$', 1)), line_no) FILTER (WHERE kind = 'title') AS title,
    arg_min_null(trim(regexp_extract(t, '^group:\s*(.*)$', 1)), line_no) FILTER (WHERE kind = 'group') AS product_group,
    arg_min_null(TRY_CAST(regexp_extract(t, '^salesrank:\s*(\S*)', 1) AS BIGINT), line_no) FILTER (WHERE kind = 'salesrank') AS salesrank,
    arg_min_null(TRY_CAST(regexp_extract(t, 'total:\s*(\S*)', 1) AS INT), line_no) FILTER (WHERE kind = 'reviews') AS reviews_total,
    arg_min_null(TRY_CAST(regexp_extract(t, 'downloaded:\s*(\S*)', 1) AS INT), line_no) FILTER (WHERE kind = 'reviews') AS reviews_downloaded,
    arg_min_null(TRY_CAST(regexp_extract(t, 'avg rating:\s*(\S*)', 1) AS DOUBLE), line_no) FILTER (WHERE kind = 'reviews') AS avg_rating
  FROM k GROUP BY file_name, rec
)
"""

#: The parsed records as ``prod``, to be followed by a statement over them.
PRODUCTS_CTE = _LINES + _PRODUCTS

DUMP_PRODUCTS_SQL = PRODUCTS_CTE + "SELECT * FROM prod"

DUMP_REVIEW_SUMMARY_SQL = _LINES + _PRODUCTS + r"""
, hdr AS (
  SELECT file_name, rec, arg_min_null(struct_pack(a := tot, b := dl, c := av), line_no) AS h FROM (
    SELECT *, TRY_CAST(regexp_extract(t, 'total:\s*(\S*)', 1) AS INT) AS tot,
              TRY_CAST(regexp_extract(t, 'downloaded:\s*(\S*)', 1) AS INT) AS dl,
              TRY_CAST(regexp_extract(t, 'avg rating:\s*(\S*)', 1) AS DOUBLE) AS av
    FROM k WHERE kind = 'reviews')
  WHERE tot IS NOT NULL AND dl IS NOT NULL AND av IS NOT NULL GROUP BY file_name, rec
)
SELECT p.file_name, p.line_no, p.asin, p.product_group, h.h.a AS reviews_total, h.h.b AS reviews_downloaded,
       h.h.c AS avg_rating
FROM prod p JOIN hdr h ON p.file_name = h.file_name AND p.line_no = h.rec
"""

_REVIEW_RE = r"'(\S+)\s+cutomer:\s*(\S+)\s+rating:\s*(-?\d+)\s+votes:\s*(-?\d+)\s+helpful:\s*(-?\d+)'"

DUMP_REVIEWS_SQL = _LINES + _PRODUCTS + rf"""
SELECT k.file_name, k.rec AS line_no, p.asin,
       CAST(row_number() OVER (PARTITION BY k.file_name, k.rec ORDER BY k.line_no) AS INT) AS review_seq,
       CASE WHEN regexp_full_match(regexp_extract(t, {_REVIEW_RE}, 1), '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
            THEN CAST(try_strptime(regexp_extract(t, {_REVIEW_RE}, 1), '%Y-%m-%d') AS DATE) END AS review_date,
       regexp_extract(t, {_REVIEW_RE}, 2) AS customer_id,
       CAST(regexp_extract(t, {_REVIEW_RE}, 3) AS INT) AS rating,
       CAST(regexp_extract(t, {_REVIEW_RE}, 4) AS INT) AS votes,
       CAST(regexp_extract(t, {_REVIEW_RE}, 5) AS INT) AS helpful
FROM k JOIN prod p ON k.file_name = p.file_name AND k.rec = p.line_no
WHERE k.kind = 'review'
"""

DUMP_SIMILAR_EDGES_SQL = _LINES + _PRODUCTS + r"""
, sim AS (
  SELECT file_name, rec, arg_min_null(trim(regexp_extract(t, '^similar:\s*(.*)$', 1)), line_no) AS rest
  FROM k WHERE kind = 'similar' GROUP BY file_name, rec
), tok AS (
  SELECT file_name, rec, list_filter(regexp_split_to_array(rest, '\s+'), lambda x: x <> '') AS toks FROM sim
)
SELECT p.file_name, p.line_no, p.asin, CAST(i AS INT) AS similar_seq, toks[i + 1] AS similar_asin
FROM tok JOIN prod p ON tok.file_name = p.file_name AND tok.rec = p.line_no,
     range(1, len(toks)) AS r(i)
"""

DUMP_MALFORMED_LINES_SQL = _LINES + r"""
SELECT file_name, line_no, value FROM k WHERE NOT (
     (kind = 'id' AND regexp_full_match(t, 'Id:\s*-?\d+'))
  OR (kind = 'asin' AND regexp_full_match(t, 'ASIN:\s*\S+'))
  OR kind IN ('title', 'group', 'path', 'review', 'discontinued', 'blank')
  OR (kind = 'salesrank' AND regexp_full_match(t, 'salesrank:\s*-?\d+'))
  OR (kind = 'similar' AND regexp_full_match(t, 'similar:\s*\d+(\s+\S+)*'))
  OR (kind = 'categories' AND regexp_full_match(t, 'categories:\s*\d+'))
  OR (kind = 'reviews' AND regexp_full_match(t, 'reviews:\s*total:\s*\d+\s+downloaded:\s*\d+\s+avg rating:\s*\d+(\.\d+)?'))
)
"""

DUMP_TAGGED_LINES_SQL = """
SELECT file_name, line_no, label, value
FROM meta_lines, (VALUES ('ASIN: '), ('reviews: '), ('rating: '), ('salesrank: '), ('similar: '), (' group: ')) AS l(label)
WHERE contains(value, label)
"""

DUMP_PRODUCT_CHANGES_SQL = _LINES + _PRODUCTS + """
, latest AS (
  SELECT asin, arg_max_null(salesrank, (file_name, line_no)) AS new_salesrank,
         arg_max_null(avg_rating, (file_name, line_no)) AS new_avg_rating
  FROM prod WHERE asin IS NOT NULL GROUP BY asin
)
SELECT p.asin, p.salesrank AS old_salesrank, l.new_salesrank, p.avg_rating AS old_avg_rating, l.new_avg_rating
FROM products p JOIN latest l ON p.asin = l.asin
WHERE p.salesrank IS DISTINCT FROM l.new_salesrank OR p.avg_rating IS DISTINCT FROM l.new_avg_rating
"""

DUMP_RECORDS_SQL = _LINES + _PRODUCTS + rf"""
, lists AS (
  SELECT file_name, rec,
    arg_min_null(list_filter(regexp_split_to_array(trim(regexp_extract(t, '^similar:\s*(.*)$', 1)), '\s+'), lambda x: x <> ''),
                 line_no) FILTER (WHERE kind = 'similar') AS sim,
    list(t ORDER BY line_no) FILTER (WHERE kind = 'path') AS paths,
    list(struct_pack(
      review_date := CASE WHEN regexp_full_match(regexp_extract(t, {_REVIEW_RE}, 1), '\d{{4}}-\d{{1,2}}-\d{{1,2}}')
                          THEN CAST(try_strptime(regexp_extract(t, {_REVIEW_RE}, 1), '%Y-%m-%d') AS DATE) END,
      customer_id := regexp_extract(t, {_REVIEW_RE}, 2),
      rating := TRY_CAST(regexp_extract(t, {_REVIEW_RE}, 3) AS INT),
      votes := TRY_CAST(regexp_extract(t, {_REVIEW_RE}, 4) AS INT),
      helpful := TRY_CAST(regexp_extract(t, {_REVIEW_RE}, 5) AS INT)) ORDER BY line_no) FILTER (WHERE kind = 'review') AS revs
  FROM k GROUP BY file_name, rec
)
SELECT p.*, coalesce(sim[2:], []) AS similar, coalesce(paths, []) AS category_paths, coalesce(revs, []) AS reviews
FROM prod p JOIN lists l ON p.file_name = l.file_name AND p.line_no = l.rec
"""

MERGE_DUMP_INTO_PRODUCTS_SQL = _LINES + _PRODUCTS + """
, paths AS (
  SELECT file_name, rec,
         CASE WHEN bool_or(kind IN ('title', 'group', 'salesrank', 'similar', 'categories', 'path', 'reviews', 'review'))
              THEN coalesce(list(t ORDER BY line_no) FILTER (WHERE kind = 'path'), []) END AS category_paths
  FROM k GROUP BY file_name, rec
), latest AS (
  SELECT p.asin, arg_max_null(struct_pack(product_id := p.product_id, title := p.title,
           product_group := p.product_group, salesrank := p.salesrank, reviews_total := p.reviews_total,
           reviews_downloaded := p.reviews_downloaded, avg_rating := p.avg_rating,
           category_paths := c.category_paths), (p.file_name, p.line_no)) AS r
  FROM prod p JOIN paths c ON p.file_name = c.file_name AND p.line_no = c.rec
  WHERE p.asin IS NOT NULL GROUP BY p.asin
)
SELECT r.product_id, l.asin, r.title, r.product_group, r.salesrank, r.reviews_total, r.reviews_downloaded,
       r.avg_rating, r.category_paths
FROM latest l
UNION ALL
SELECT p.* FROM products p WHERE p.asin NOT IN (SELECT asin FROM latest)
"""
