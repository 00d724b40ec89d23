"""Render catalogue tables back to dump text, one record per product.

The output is a table of lines (file_name, line_no, value) in the layout the
dump parser reads, so it can be written with :func:`write_dump_text` for other
tools or parsed again to check a round trip.

Records are spread over files by a hash of the asin. Line numbers are prefix
sums of record sizes inside each file; the position of a review inside its
product's record is counted in two levels (fixed review_id blocks, then rows
inside a block), so a product with a very large share of all reviews is never
numbered by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.operators.common import unique_reviews
from catalens.operators.similarity import unique_edges

REVIEW_BLOCK = 1 << 16
FILE_PRODUCTS = 50_000
HEADER = "# catalogue export"


def _review_positions(reviews: DataFrame) -> DataFrame:
    """1-based position of every review within its product, in review_id order."""
    r = unique_reviews(reviews).withColumn("blk", F.floor(F.col("review_id") / F.lit(REVIEW_BLOCK)))
    per_block = r.groupBy("asin", "blk").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("asin").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("asin", "blk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("asin", "blk").orderBy("review_id")
    return r.join(offsets, ["asin", "blk"]).withColumn(
        "review_pos", F.col("before") + F.row_number().over(inside)
    )


def render_dump_lines(
    products: DataFrame,
    reviews: DataFrame,
    edges: DataFrame,
    files: int | None = None,
    file_prefix: str = "catalog-dump-",
) -> DataFrame:
    """Lines of a dump holding every product, with neighbours and reviews.

    Each file starts with a two-line preamble and a blank line; records are
    separated by blank lines. Neighbours follow similar_seq order and reviews
    review_id order, with dates as listed. Unless ``files`` is given, there is
    one file for every FILE_PRODUCTS products, so no task places them all.
    A bare record (no group, rank or rating) renders as its Id and ASIN lines only.
    """
    files = files or max(1, -(-products.count() // FILE_PRODUCTS))
    file_name = F.format_string(f"{file_prefix}%03d.txt", F.pmod(F.xxhash64("asin"), F.lit(files)))
    bare = F.col("product_group").isNull() & F.col("salesrank").isNull() & F.col("avg_rating").isNull()

    neighbours = (
        unique_edges(edges)
        .groupBy("asin")
        .agg(F.sort_array(F.collect_list(F.struct("similar_seq", "similar_asin"))).alias("nb"))
    )
    counts = unique_reviews(reviews, ["asin"]).groupBy("asin").agg(F.count(F.lit(1)).alias("n_reviews"))
    p = (
        products.join(neighbours, "asin", "left")
        .join(counts, "asin", "left")
        .withColumn("file_name", file_name)
        .withColumn("bare", bare)
        .withColumn("n_reviews", F.coalesce("n_reviews", F.lit(0)))
        .withColumn("paths", F.coalesce("category_paths", F.array().cast("array<string>")))
    )

    similar = F.concat_ws(
        "  ",
        F.lit("  similar:"),
        F.size(F.coalesce("nb", F.array())).cast("string"),
        F.concat_ws("  ", F.transform(F.coalesce("nb", F.array()), lambda s: s["similar_asin"])),
    )
    review_header = F.format_string(
        "  reviews: total: %d  downloaded: %d  avg rating: %s",
        F.coalesce("reviews_total", F.lit(0)),
        F.coalesce("reviews_downloaded", F.lit(0)),
        F.regexp_replace(F.coalesce("avg_rating", F.lit(0.0)).cast("string"), r"\.0$", ""),
    )
    head_full = F.concat(
        F.array(
            F.format_string("Id:   %d", "product_id"),
            F.concat(F.lit("ASIN: "), F.col("asin")),
            F.concat(F.lit("  title: "), F.coalesce("title", F.lit(""))),
            F.concat(F.lit("  group: "), F.coalesce("product_group", F.lit(""))),
            F.concat(F.lit("  salesrank: "), F.coalesce(F.col("salesrank").cast("string"), F.lit("-1"))),
            similar,
            F.concat(F.lit("  categories: "), F.size("paths").cast("string")),
        ),
        F.transform("paths", lambda x: F.concat(F.lit("   "), x)),
        F.array(review_header),
    )
    head_bare = F.array(
        F.format_string("Id:   %d", "product_id"),
        F.concat(F.lit("ASIN: "), F.col("asin")),
        F.lit("  discontinued product"),
    )
    heads = p.select(
        "file_name",
        "product_id",
        "asin",
        "bare",
        F.when(F.col("bare"), head_bare).otherwise(head_full).alias("head"),
        F.when(F.col("bare"), F.lit(0)).otherwise(F.col("n_reviews")).alias("n_reviews"),
    )
    # Record length: its header lines, its review lines and one blank separator.
    sized = heads.withColumn("length", F.size("head") + F.col("n_reviews") + 1)
    in_file = Window.partitionBy("file_name").orderBy("product_id", "asin").rowsBetween(Window.unboundedPreceding, -1)
    preamble = 3
    placed = sized.withColumn("start", F.coalesce(F.sum("length").over(in_file), F.lit(0)) + preamble + 1)

    head_lines = placed.select(
        "file_name", F.posexplode("head").alias("i", "value"), "start"
    ).select("file_name", (F.col("start") + F.col("i")).alias("line_no"), "value")
    blank_lines = placed.select(
        "file_name", (F.col("start") + F.col("length") - 1).alias("line_no"), F.lit("").alias("value")
    )
    review_text = F.format_string(
        "    %s  cutomer: %s  rating: %d  votes: %d  helpful: %d",
        "review_date",
        F.coalesce("customer_id", F.lit("")),
        "rating",
        "votes",
        "helpful",
    )
    review_rows = _review_positions(reviews).join(
        placed.where(~F.col("bare")).select("asin", "file_name", "start", F.size("head").alias("head_size")), "asin"
    )
    review_lines = review_rows.select(
        "file_name",
        (F.col("start") + F.col("head_size") + F.col("review_pos") - 1).alias("line_no"),
        review_text.alias("value"),
    )
    files_used = placed.groupBy("file_name").agg(F.count(F.lit(1)).alias("items"))
    preamble_lines = files_used.select(
        "file_name",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.lit(HEADER).alias("value")),
                F.struct(F.lit(2).alias("line_no"), F.concat(F.lit("Total items: "), F.col("items").cast("string")).alias("value")),
                F.struct(F.lit(3).alias("line_no"), F.lit("").alias("value")),
            )
        ).alias("l"),
    ).select("file_name", "l.line_no", "l.value")
    return (
        preamble_lines.unionByName(head_lines)
        .unionByName(review_lines)
        .unionByName(blank_lines)
        .select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "value")
    )


def write_dump_text(lines: DataFrame, path: str) -> None:
    """Write rendered lines as text files, one folder per dump file name.

    Lines are clustered by file and sorted by line number inside each task,
    so every dump file is written whole and in order.
    """
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "value")
        .write.mode("errorifexists")
        .partitionBy("file_name")
        .text(path)
    )
