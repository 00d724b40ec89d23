"""Word search over product titles: an index of posting lists, and BM25 ranking from it.

The index holds, for every word, the products whose title has it. A word's list
is cut into blocks by product_id, so a word of a third of all titles is many
rows of bounded size, and the blocks are stored in word order, so a search reads
the row groups of its own words only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalens.operators.common import top_k_per_key

#: Unbroken runs of letters, combining marks and digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"

#: Range of product ids whose postings of one word are stored as one row.
BLOCK = 16_384


def words_of(text: Column | str) -> Column:
    """The words of a text in lower case, in order; null text has none."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def write_title_index(products: DataFrame, folder: str) -> None:
    """Write the posting lists and the title statistics of a catalogue to a new folder."""
    titles = products.select("product_id", "asin", words_of("title").alias("words")).withColumn("length", F.size("words")).where("length > 0")
    titles.agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")
    postings = titles.withColumn("word", F.explode("words")).groupBy("word", "product_id", "asin", "length").agg(F.count(F.lit(1)).cast("int").alias("times"))
    lists = postings.groupBy("word", F.floor(F.col("product_id") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("product_id", "asin", "times", "length"))).alias("postings"))
    lists.repartitionByRange("word", "block").sortWithinPartitions("word", "block").write.parquet(f"{folder}/postings")


def search_titles(spark: SparkSession, folder: str, searches: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best titles of each search, answered from the written index alone.

    A word that n of N titles hold adds ln(1 + (N - n + 0.5) / (n + 0.5)) *
    2.2 * f / (f + 0.3 + 0.9 * L / A) to a title of L words that has it f times,
    A being the mean length. Repeated words of a search count once. Returns
    search, position, product_id, asin and score; ties by product_id.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words_of("search"))).alias("word"))
    wanted = sorted({r.word for r in asked.select("word").collect()})  # the searches' own words
    lists = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    holders = lists.groupBy("word").agg(F.sum(F.size("postings")).alias("n"))
    totals = spark.read.parquet(f"{folder}/totals")
    weights = asked.join(holders, "word").crossJoin(F.broadcast(totals)).select(
        "search", "word", "mean_length", F.log(1 + (F.col("titles") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    found = lists.join(F.broadcast(weights), "word").select("search", "weight", "mean_length", F.inline("postings"))
    part = F.col("weight") * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scored = found.groupBy("search", "product_id", "asin").agg(F.sum(part).alias("score"))
    best = top_k_per_key(scored, ["search"], [F.round("score", 6).desc(), F.col("product_id")], k)
    return best.select("search", "position", "product_id", "asin", "score")
