"""Exact de-duplication in two passes over a Bloom filter.

The first pass counts hashed positions of every text's digest; positions hit at
least twice form a bit table of bounded size. In the second pass only rows
whose positions are all in the table can have a copy: only they are grouped by
digest, and every other row passes straight through as its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.llm.common import ascii_lower, join_groups, text_or_empty
from catalens.session import materialize

#: The bit table never exceeds 2**MAX_BITS bits: a million words of 64 bits, safe to broadcast.
#: With more rows than that serves, more of them are grouped; the result stays the same.
MAX_BITS = 26


def _positions(bits: int) -> list:
    digest = F.xxhash64("text_sha256")
    mask = F.lit((1 << bits) - 1)
    return [digest.bitwiseAND(mask), F.shiftrightunsigned(digest, 33).bitwiseAND(mask)]


def possibly_repeated(digests: DataFrame, rows: int) -> DataFrame:
    """Mark each row with ``maybe``: false only if no other row has its ``text_sha256``."""
    bits = min(MAX_BITS, max(12, (8 * rows).bit_length()))
    first, second = _positions(bits)
    hit_twice = (
        digests.select(F.explode(F.array_distinct(F.array(first, second))).alias("position"))
        .groupBy("position").count().where("count > 1")
        .groupBy(F.shiftright("position", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(position & 63 as int))")).alias("hits"))
    )
    marked = digests.withColumns({"_p0": first, "_p1": second})
    for k in (0, 1):
        table = F.broadcast(hit_twice.select(F.col("word").alias(f"_w{k}"), F.col("hits").alias(f"_h{k}")))
        marked = marked.join(table, F.shiftright(f"_p{k}", 6) == F.col(f"_w{k}"), "left")
    hit = [F.coalesce(F.expr(f"shiftright(_h{k}, cast(_p{k} & 63 as int)) & 1"), F.lit(0)) == 1 for k in (0, 1)]
    return marked.select(*digests.columns, (hit[0] & hit[1]).alias("maybe"))


def exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its group of equal texts and the row that stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty. The largest ``doc_id`` of a group stays (if ids repeat, every row
    with it). Returns doc_id, keep_id, group_size, kept, text_sha256. An empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    normal = ascii_lower(text_or_empty(text))
    digests = materialize(docs.select(F.col(doc_id).alias("doc_id"), F.sha2(normal, 256).alias("text_sha256")), "digests")
    rows = digests.count()
    marked = materialize(possibly_repeated(digests, rows), "maybe-repeated")
    single = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    maybe = marked.where("maybe").drop("maybe")
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    found = single.unionByName(join_groups(maybe, groups, "text_sha256", "group_size", rows))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
