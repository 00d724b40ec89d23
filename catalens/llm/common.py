"""Helpers shared by the corpus operators: rows split into blocks, numbering, and joins with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group with at least this share of all rows is hot; there are at most 1 / HOT_SHARE of them.
HOT_SHARE = 0.001


def text_or_empty(column: str = "text") -> Column:
    """The whole text; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def numbered(rows: DataFrame, keys: Sequence[str], by: str, name: str, total: int, block_rows: int = 20_000) -> DataFrame:
    """Number the rows of each key from 0 without gaps, never a whole key in one task.

    Rows are dealt into blocks by a hash of ``by``; each block is numbered on
    its own and moved up by the rows in the key's earlier blocks. ``rows`` is
    read twice, so its columns should be cheap to compute or written already.
    ``total`` (the number of rows) sets the number of blocks.
    """
    blocks = max(1, -(-total // block_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(F.lit("block"), by), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, "_block").orderBy(by)
    placed = dealt.withColumn("_row", F.row_number().over(within) - 1).join(starts, [*keys, "_block"])
    return placed.withColumn(name, F.col("_start") + F.col("_row")).drop("_block", "_start", "_row")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join each row with its group's row (inner), hot groups apart.

    Groups holding at least HOT_SHARE of ``total`` rows number 1 / HOT_SHARE at
    most, so they are broadcast; all other keys are small enough to shuffle.
    """
    hot = F.col(size) >= max(2.0, total * HOT_SHARE)
    few = F.broadcast(groups.where(hot))
    return rows.join(few, key).unionByName(
        rows.join(F.broadcast(groups.where(hot).select(key)), key, "left_anti").join(groups.where(~hot), key)
    )


def _marked(rows: DataFrame, keys: DataFrame, key: str, total: int, most_bits: int, how: str) -> DataFrame:
    """``rows`` joined with ``_marks``, the bits that ``keys`` set, and the row's own place ``_at`` among them."""
    bits = min(most_bits, max(12, (8 * total).bit_length()))
    place = F.xxhash64(F.lit("among"), key).bitwiseAND(F.lit((1 << bits) - 1))
    marks = keys.select(place.alias("_at")).groupBy(F.shiftright("_at", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_at & 63 as int))")).alias("_marks"))
    return rows.withColumn("_at", place).join(F.broadcast(marks), F.shiftright("_at", 6) == F.col("_word"), how)


_MARK = "shiftright(_marks, cast(_at & 63 as int)) & 1"


def rows_perhaps_among(rows: DataFrame, keys: DataFrame, key: str, total: int, most_bits: int = 26) -> DataFrame:
    """Rows whose ``key`` may be among ``keys``; none that is gets lost, and few others stay.

    ``keys`` set bits in a table of at most 2**most_bits bits, a million 64-bit
    words, which is small enough to broadcast; so wide rows that a join would
    drop need not be shuffled for it.
    """
    return _marked(rows, keys, key, total, most_bits, "inner").where(F.expr(f"{_MARK} = 1")).select(*rows.columns)


def join_some(rows: DataFrame, some: DataFrame, key: str, total: int, how: str = "left", most_bits: int = 26) -> DataFrame:
    """A ``left`` or ``left_anti`` join in which only rows that may have a partner are shuffled; all others pass straight.

    ``some`` is read twice, so it should be written already.
    """
    marked = _marked(rows, some, key, total, most_bits, "left").withColumn("_near", F.coalesce(F.expr(f"{_MARK} = 1"), F.lit(False)))
    near = marked.where("_near").select(*rows.columns).join(some, key, how)
    return near.unionByName(marked.where("not _near").select(*rows.columns), allowMissingColumns=True)
