"""How the sources of a language differ in their words: all pairs, by cubes of counts.

Words are counted once for each (language, source). For the comparison, each
language's table of counts is cut along three axes: a block of sources, another
block of sources and a block of terms make one cell. A cell gets the two slices
of the table that it needs, sums up the differences of its pairs over its terms,
and the sums are added up along the term axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalens.llm.common import text_or_empty
from catalens.session import materialize

#: Sources of a language in one block; a slice is sent to as many cells as its language has blocks.
SOURCES = 16
#: Terms of a language in one block.
TERMS = 8192

#: What stands between terms, after A-Z are lower-cased.
BREAKS = r"[\x00-`{-\x7F]+"

GROUP = ["lang", "source"]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = pc.split_pattern(pc.replace_substring_regex(pc.ascii_lower(batch["text"]), BREAKS, " "), " ")
        terms = lists.flatten()
        real = pc.greater(pc.binary_length(terms), 0).to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))[real]
        coded = terms.filter(pa.array(real)).dictionary_encode()
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], GROUP)
        group_of, found = pd.factorize(pd.MultiIndex.from_arrays([batch["lang"].to_pandas(), batch["source"].to_pandas()]))
        width = max(1, len(coded.dictionary))
        once, times = np.unique(rows * width + coded.indices.to_numpy(), return_counts=True)
        key, place = np.unique(group_of[once // width] * width + once % width, return_inverse=True)
        first = pa.array(np.unique(group_of, return_index=True)[1])
        own = groups.take(first).take(pa.array(key // width))
        yield pa.RecordBatch.from_arrays(
            [own.field("lang"), own.field("source"), coded.dictionary.take(pa.array(key % width)),
             pa.array(np.bincount(place, times, len(key)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(key)))],
            [*GROUP, "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and documents (that have the term), from lang, source and text without nulls."""
    counts = docs.select(*GROUP, "text").mapInArrow(_counted, "lang string, source string, term string, n long, documents long")
    return counts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def smoothed(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(10**9 * (count + 5) / (total + 5 * terms)), in whole numbers; 0 if there are no terms."""
    count, total, terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, terms))
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(20,0)")
    share = F.call_function("div", above, (total + 5 * terms).cast("decimal(20,0)"))
    return F.when(terms > 0, 1 + share).otherwise(0).cast("long")


def _cell(cell: pa.Table) -> pa.Table:
    """Sums of |p - q| over one cell's terms, for each pair of its sources."""
    marks = cell.filter(pc.is_null(cell["term"]))
    counts = cell.filter(pc.is_valid(cell["term"]))
    names = marks["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    rest = marks["p"].to_numpy()
    terms = counts["term"].combine_chunks().dictionary_encode()
    p = np.repeat(rest[:, None], len(terms.dictionary), 1)
    p[[place[s] for s in counts["source"].to_pylist()], terms.indices.to_numpy()] = counts["p"].to_numpy()
    block = marks["block"].to_numpy()
    low, high = marks["low"][0].as_py() if names else 0, marks["high"][0].as_py() if names else 0
    unseen = (marks["terms"][0].as_py() if names else 0) - p.shape[1]
    found = []
    for i in np.flatnonzero(block == low):
        others = np.flatnonzero(block == high)
        others = others[others > i] if low == high else others
        sums = np.abs(p[others] - p[i]).sum(1) + unseen * np.abs(rest[others] - rest[i])
        found += [(names[i], names[k], int(x)) for k, x in zip(others, sums)]
    a, b, sums = zip(*found) if found else ((), (), ())
    langs = pa.array([marks["lang"][0].as_py()] * len(found), pa.string())
    return pa.table({"lang": langs, "a": pa.array(a, pa.string()), "b": pa.array(b, pa.string()), "value": pa.array(sums, pa.int64())})


def pair_divergences(counts: DataFrame, groups: DataFrame, languages: DataFrame, sources: int = SOURCES, terms: int = TERMS) -> DataFrame:
    """lang, a, b and value, the sum over a language's terms of |p of a - p of b|, for every two sources of it.

    ``counts`` has lang, source, term, p; ``groups`` lang, source, p_none (the
    p of a term that the source lacks); ``languages`` lang, n_sources, n_terms.
    """
    cut = languages.select("lang", F.ceil(F.col("n_sources") / sources).alias("blocks"), F.greatest(F.lit(1), F.ceil(F.col("n_terms") / terms)).alias("slices"))
    sliced = F.pmod(F.xxhash64("term"), "slices").alias("slice")
    per_slice = counts.select("lang", "term").distinct().join(cut, "lang").groupBy("lang", sliced).agg(F.count(F.lit(1)).alias("terms"))
    marks = groups.join(cut, "lang").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    marks = marks.join(per_slice, ["lang", "slice"], "left").select(
        *GROUP, "blocks", "slice", F.lit(None).cast("string").alias("term"), F.col("p_none").alias("p"), F.coalesce("terms", F.lit(0)).alias("terms"))
    own = counts.join(cut, "lang").select(*GROUP, "blocks", sliced, "term", "p", F.lit(0).cast("long").alias("terms"))
    block = F.pmod(F.xxhash64("source"), "blocks")
    slices = marks.unionByName(own).withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = slices.select(*GROUP, "block", "slice", "term", "p", "terms", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    partial = cells.groupBy("lang", "low", "high", "slice").applyInArrow(_cell, "lang string, a string, b string, value long")
    return partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergences(docs: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How each source of a language differs from the others and which terms set it apart.

    Terms are runs of letters A-Z, a-z and of any character beyond ASCII, with
    A-Z lower-cased. A language keeps the terms that stand in at least
    ``least_documents`` of its documents. :func:`smoothed` gives each source and
    language the probability of each kept term, in billionths. Null text, lang
    and source count as empty strings; other columns of ``docs`` are not read.

    Returns lang, source, part, item, value and rank. Part ``pair`` has each
    other source of the language with the sum of |p - q| over all kept terms;
    part ``term`` has the ``top`` kept terms that the source uses more than its
    language does, with p - q. Ranks run from 1, largest value first, ties by
    item. A source without kept terms has pairs; an empty table has no rows.
    """
    docs = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"), text_or_empty().alias("text"))
    counts = materialize(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n")).where(F.col("documents") >= least_documents)
    counts = materialize(counts.drop("documents").join(kept.drop("documents"), ["lang", "term"]), "kept-terms")

    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    terms = counts.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n").alias("lang_total"))
    named = materialize(docs.select(*GROUP).distinct().join(totals, GROUP, "left").fillna(0, ["total"]), "sources")
    languages = named.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(terms, "lang", "left").fillna(0, ["n_terms", "lang_total"])
    languages = materialize(languages, "languages")
    # Written first: Spark guesses the size of a join far too high, and would send the counts to every executor instead.
    groups = materialize(named.join(languages, "lang").withColumn("p_none", smoothed(F.lit(0), "total", "n_terms")), "groups")
    shares = counts.join(groups, GROUP).select(
        *GROUP, "term", smoothed("n", "total", "n_terms").alias("p"), smoothed("lang_n", "lang_total", "n_terms").alias("q"))

    pairs = pair_divergences(shares.drop("q"), groups, languages)
    pairs = pairs.select("lang", "value", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("_x"))
    pairs = pairs.select("lang", F.col("_x.a").alias("source"), F.lit("pair").alias("part"), F.col("_x.b").alias("item"), "value")
    above = shares.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(above.withColumn("rank", rank).where(F.col("rank") <= top))
