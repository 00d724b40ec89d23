"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two sets with a Jaccard similarity of at least t differ in at most a known
number d of shingles, which follows from their sizes. Sets are therefore dealt
into size bands, and within a band the range of shingle hashes is cut into more
than d slices: two linked sets agree entirely in all slices but d. A set that
shares fewer slices than that with all others has no near-duplicate and is left
out. Each set is first compared with one other that holds many of its slices,
which joins large groups of near copies at the cost of one copy of each text.
Only slices whose holders are still in different groups count from then on: sets
of a band that share one fall into one tile, and tiles that overlap form a
cluster of candidates.

Within a cluster, hashed bitmap signatures bound each overlap from above by bit
counts, and only pairs within the bound have their sorted arrays intersected.
Large clusters are cut into tiles by size band and compared tile by tile.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.llm.common import join_groups, rows_perhaps_among
from catalens.llm.words import in_slices, mixed, shingle_sets
from catalens.operators.graph import connected_components
from catalens.session import materialize, staged

#: Shingles of one part of a cluster, some 10 MB of text; two parts are compared in one task, so copies of a
#: text are only sent for clusters that hold more.
TILE = 2_000_000

#: In how many parts the slices of all sets are shuffled, one after the other; the disk holds one part at a time.
PASSES = 4

#: Shingles of the sets that meet one first holder in a task.
PART = 250_000


def differing(smaller: int, percent: int) -> int:
    """The most shingles in which a set of this size and a linked one of the same size or larger can differ."""
    larger = 100 * smaller // percent
    return (smaller + larger) * (100 - percent) // (100 + percent)


def size_bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, slices, most differences) of every band in which a set of this size may meet a linked one; a band is named by its least size.

    A band serves the pairs whose smaller set lies in it. It has half as many
    slices again as its sets can differ in, so linked sets share a good part of
    them, and sets that only have a passage in common do not.
    """
    found, low = [], 1
    while low <= size:
        past = max(low + 1, low * 3 // 2)
        d = differing(past - 1, percent)
        if d and size <= 100 * (past - 1) // percent:
            found.append((low, d + 2 + d // 2, d))
        low = past
    return found


def slice_keys(shingles: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """For each band, how many slices the set must share to have a link, and a 64-bit key for each slice.

    Keys are equal only for equal slices of the same band. Slices without
    shingles are left out while those with shingles outnumber the possible
    differences; else they count as well, so no link is lost.
    """
    found = []
    spread = mixed(shingles)
    for band, slices, most in size_bands(len(shingles), percent):
        bounds = (np.arange(slices, dtype=np.float64) * (2.0**64 / slices)).astype(np.uint64)
        first = np.searchsorted(shingles, bounds)
        filled = np.flatnonzero(np.diff(np.append(first, len(shingles))))
        sums = np.zeros(slices, np.uint64)
        sums[filled] = np.add.reduceat(spread, first[filled])
        keys = mixed(sums + mixed(np.arange(slices, dtype=np.uint64) + np.uint64(band << 32))).view(np.int64)
        found.append((len(filled) - most, keys[filled]) if len(filled) > most else (1, keys))
    return found


def _offsets(parts: list) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum([len(x) for x in parts]))), pa.int32())


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch["text"], width):
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                bands.append(slice_keys(shingles, percent))
            every = [band for own in bands for band in own]
            flat = np.concatenate([keys for _, keys in every]) if every else np.zeros(0, np.int64)
            keys = pa.ListArray.from_arrays(_offsets([keys for _, keys in every]), pa.array(flat))
            needed = pa.array([needed for needed, _ in every], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(_offsets(bands), pa.StructArray.from_arrays([needed, keys], ["needed", "keys"]))],
                ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, digest binary, bands array<struct<needed int, keys array<long>>>")


def _shared_slices(profiles: DataFrame, passes: int = PASSES) -> DataFrame:
    """Each slice (doc_id, band, needed, slice) that another set holds as well, with its ``first`` holder.

    All slices together are larger than the texts and most have one holder, so
    they are shuffled in several passes, each for its own share of the keys.
    """
    slices = profiles.select("doc_id", F.posexplode("bands").alias("band", "_x")).select(
        "doc_id", "band", "_x.needed", F.explode("_x.keys").alias("slice"))
    tile = Window.partitionBy("slice").orderBy("doc_id")
    company = F.lag("doc_id").over(tile).isNotNull() | F.lead("doc_id").over(tile).isNotNull()
    shares = [slices.where(F.pmod("slice", F.lit(passes)) == k) for k in range(passes)]
    return reduce(DataFrame.unionByName, [
        materialize(share.withColumns({"_company": company, "first": F.first("doc_id").over(tile)}).where("_company").drop("_company"), "shared-slices")
        for share in shares])


def _beside_first(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Tiles that hold each set together with one first holder, that of most of its slices, if it shares enough for a link.

    A first holder with many sets is sent to several tiles, each of the others to one.
    """
    pairs = shared.where("doc_id != first").groupBy("doc_id", "band", "first").agg(
        F.count(F.lit(1)).alias("_n"), F.first("needed").alias("_needed")).where("_n >= _needed")
    chosen = pairs.groupBy("doc_id").agg(F.max_by("first", F.struct("_n", -F.col("first"))).alias("component"))
    chosen = materialize(chosen.join(sets.select(F.col("rep").alias("doc_id"), "n_shingles"), "doc_id"), "beside-first")
    parts = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART).cast("int").alias("_parts"))
    own = chosen.join(parts, "component").select("doc_id", "component", F.pmod(F.xxhash64("doc_id"), "_parts").cast("int").alias("_part"))
    return own.unionByName(parts.select(F.col("component").alias("doc_id"), "component", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part")))


def _between_groups(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The shared slices whose holders are not all in one group already."""
    grouped = shared.join(groups, F.col("doc_id") == F.col("node"), "left").withColumn("_group", F.coalesce("component", "doc_id"))
    several = grouped.groupBy("slice").agg(F.min("_group").alias("_least"), F.max("_group").alias("_most")).where("_least != _most")
    return shared.join(several.select("slice"), "slice", "left_semi")


def _enough(shared: DataFrame) -> DataFrame:
    """The slices of sets that share enough of them to have a near-duplicate."""
    enough = shared.groupBy("doc_id", "band").agg(F.count(F.lit(1)).alias("_n"), F.first("needed").alias("_needed")).where("_n >= _needed")
    return shared.join(enough.select("doc_id", "band"), ["doc_id", "band"], "left_semi")


def _rarest(shared: DataFrame) -> DataFrame:
    """Of each set's slices, the rarest ones among which every linked set has one as well.

    A link takes ``needed`` common slices. In an order that holds for all sets,
    at most needed - 1 of them come after the first one that both have, so that
    one is not among a set's last needed - 1 slices. With the rarest first, those
    that many sets hold, such as common passages, are the ones to go.
    """
    own = Window.partitionBy("doc_id", "band")
    held = shared.withColumn("_holders", F.count(F.lit(1)).over(Window.partitionBy("slice")))
    placed = held.withColumns({"_n": F.count(F.lit(1)).over(own), "_place": F.row_number().over(own.orderBy("_holders", "slice"))})
    return placed.where("_place <= _n - needed + 1").select(*shared.columns)


def _candidates(shared: DataFrame) -> DataFrame:
    """Links (src, dst) that hold together all sets which share a slice."""
    first = F.first("doc_id").over(Window.partitionBy("slice").orderBy("doc_id"))
    return shared.select(F.col("doc_id").alias("src"), first.alias("dst")).where("src != dst")


def links_among(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join every connected group of the sets, as (found, from) positions.

    A group grows from its first set: each member is held against all sets not
    yet in a group, first by size and bitmap bound, then by intersection.
    """
    sizes = np.array([len(x) for x in sets])
    bits = max(64, 1 << int(8 * np.median(sizes)).bit_length())
    signs = np.zeros((len(sets), bits // 8), np.uint8)
    for row, shingles in zip(signs, sets):
        marks = np.zeros(bits, np.uint8)
        marks[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
        row[:] = np.packbits(marks)
    signs = signs.view(np.uint64)
    free, found = np.arange(len(sets)), []
    while len(free):
        queue, free = [free[0]], free[1:]
        while queue and len(free):
            at = queue.pop()
            own, other = signs[at], signs[free]
            most = np.minimum(
                sizes[at] - np.bitwise_count(own & ~other).sum(1, dtype=np.int64),
                sizes[free] - np.bitwise_count(other & ~own).sum(1, dtype=np.int64))
            linked = np.zeros(len(free), bool)
            for k in np.flatnonzero((100 + percent) * most >= percent * (sizes[at] + sizes[free])):
                common = len(np.intersect1d(sets[at], sets[free[k]], assume_unique=True))
                linked[k] = 100 * common >= percent * (sizes[at] + sizes[free[k]] - common)
            found += [(int(x), int(at)) for x in free[linked]]
            queue += free[linked].tolist()
            free = free[~linked]
    return found


def _cluster_tiles(members: DataFrame, percent: int) -> DataFrame:
    """Tiles in which all sets of each cluster meet that may link; members: doc_id, component, component_shingles, n_shingles."""
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(-math.log(percent / 100))).cast("int")
    parts = F.ceil(F.col("component_shingles") / TILE).cast("int")
    large = F.col("component_shingles") > TILE
    return (
        members.withColumns({"_parts": parts, "_part": F.pmod(F.xxhash64("doc_id"), parts).cast("int")})
        .withColumn("_band", F.explode(F.when(large, F.array(band, band + 1)).otherwise(F.array(F.lit(0)))))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        .select("doc_id", "component", "_band", F.least("_part", "_other").alias("_low"), F.greatest("_part", "_other").alias("_high"))
    )


def _verified(tiles: DataFrame, docs: DataFrame, total: int, width: int, percent: int) -> DataFrame:
    """Links (src, dst) among the sets of each tile; a tile is named by all columns of ``tiles`` but doc_id."""

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("doc_id")
        ids = tile["doc_id"].to_numpy()
        sets = list(shingle_sets(pa.array(tile["text"], pa.string()), width))
        pairs = links_among(sets, percent)
        return pd.DataFrame({"src": [ids[a] for a, _ in pairs], "dst": [ids[b] for _, b in pairs]}, dtype="int64")

    # Written first, so that Spark knows their size and sends them to the texts while they are small.
    tiles = materialize(tiles, "tiles")
    keys = [name for name in tiles.columns if name != "doc_id"]
    texts = rows_perhaps_among(docs, tiles, "doc_id", total)
    return materialize(tiles.join(texts, "doc_id").groupBy(*keys).applyInPandas(compare, "src long, dst long"), "links")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with its group of near-duplicates.

    A text's set holds its distinct shingles of ``width`` words (A-Z
    lower-cased); with fewer words, the whole sequence as one. Two documents
    link when 100 * shared >= ``percent`` * all shingles of both. Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by
    links. Null, empty and blank texts have no shingles and link with nothing.
    ``doc_id`` holds distinct integers; other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with staged(_profiles(docs, width, percent), "shingles") as sliced:
        profiles = materialize(sliced.drop("bands"), "profiles")
        total = profiles.count()
        some = profiles.where("n_shingles > 0")
        sets = materialize(some.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles")), "distinct-sets")
        # Slices are as wide as texts, so most copies are dropped without a shuffle, and the few that are left by their ids.
        reps = sets.select(F.col("rep").alias("doc_id"))
        likely = rows_perhaps_among(sliced, reps, "doc_id", total)
        copies = materialize(likely.select("doc_id").join(reps, "doc_id", "left_anti"), "copies-left")
        shared = materialize(_enough(_shared_slices(likely.join(copies, "doc_id", "left_anti"))), "enough-slices")
    near_first = _verified(_beside_first(shared, sets), docs, total, width, percent)
    open_slices = materialize(_between_groups(shared, connected_components(near_first)), "open-slices")
    clusters = connected_components(_candidates(_rarest(_enough(open_slices))))
    members = sets.join(clusters, F.col("rep") == F.col("node")).select(F.col("rep").alias("doc_id"), "component", "n_shingles")
    sizes = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("n_shingles").alias("component_shingles")).where("_n > 1").drop("_n")
    members = materialize(members.join(sizes, "component"), "candidates")
    linked = connected_components(near_first.unionByName(_verified(_cluster_tiles(members, percent), docs, total, width, percent)))

    groups = sets.drop("n_shingles").join(linked.select(F.col("node").alias("rep"), "component"), "rep", "left").select(
        "digest", "copies", F.coalesce("component", "rep").alias("component_id"))
    alone = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return join_groups(some, materialize(groups, "set-groups"), "digest", "copies", total).select(
        "doc_id", "n_shingles", "component_id").unionByName(alone)
