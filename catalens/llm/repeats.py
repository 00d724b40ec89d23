"""Find passages that repeat across documents, whatever stands around them.

Texts are cut into chunks where a gear rolling hash peaks. The borders depend on
the near text alone, so what is inserted elsewhere does not move them, and two
documents that share a passage share the chunks within it. Every two
neighbouring chunks have a digest. Each digest that stands in several documents
is laid on the first one that holds it and widened to both sides as far as the
two texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.llm.common import join_groups, rows_perhaps_among
from catalens.llm.words import in_slices, mixed
from catalens.session import materialize

#: One random number for each byte value, and the odd base of the polynomial over them.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
#: A border's rolling hash is the greatest within this many bytes to both sides, so no chunk is shorter.
APART = 12
#: How far a shared chunk is widened to either side: further than from a passage's edge to its first chunk.
REACH = 128
#: An unbroken stretch of letters longer than this is no word, so a passage may end within it.
LONGEST_WORD = 32


def borders(data: bytes, apart: int = APART) -> np.ndarray:
    """Where chunks end: after bytes whose gear hash (of the last 16 bytes) is the greatest among their neighbours."""
    gear = GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8):
        gear[reach:] = gear[reach:] + (gear[:-reach] << np.uint64(4 * reach))
    if len(gear) <= 2 * apart:
        return np.zeros(0, np.int64)
    greatest = _greatest(gear, apart)
    inner = gear[apart:-apart]
    # Strictly greater than what comes before: a run of one letter has no borders.
    return np.flatnonzero((inner > greatest[: len(inner)]) & (inner >= greatest[apart + 1 :])) + apart + 1


def _greatest(values: np.ndarray, width: int) -> np.ndarray:
    """The greatest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.maximum(values[:-reach], values[reach:]), 2 * reach
    return np.maximum(values[: len(values) - (width - reach)], values[width - reach :])


_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the next texts."""
    if base not in _powers or len(_powers[base]) < length:
        _powers[base] = np.cumprod(np.append(np.uint64(1), np.full(2 * length, base, np.uint64)))
    return _powers[base][:length]


def chunks(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and digests of every two neighbouring chunks of a text."""
    cut = borders(data)
    if len(cut) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(GEAR[np.frombuffer(data, np.uint8)] * _power(BASE, len(data))))
    start, end = cut[:-2], cut[2:]
    return start, end, mixed((sums[end] - sums[start]) * _power(pow(BASE, -1, 1 << 64), len(data))[start])


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        found = [chunks((text.as_py() or "").encode()) for text in batch["text"]]
        if found:
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(ends) for _, ends, _ in found])
            starts, ends, digests = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ends), pa.array((ends - starts).astype(np.int32)), pa.array(digests.view(np.int64))], ["doc_id", "end", "length", "digest"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each place of a text, the bytes from within its edges outwards: to the left (in reverse) and to the right."""
    for batch in batches:
        found = []
        for key, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"].to_pylist()):
            data = text.as_py().encode()
            for p in places:
                start, end = p["start"], p["end"]
                found.append({"doc_id": key, **p, "left": data[max(0, start - REACH - 1) : start + APART][::-1], "right": data[end - APART : end + REACH + 1]})
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=pa.schema([
                ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                ("source", pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])),
                ("left", pa.binary()), ("right", pa.binary())]))


def _in_word(data: bytes, at: int) -> bool:
    return at < len(data) and (data[at] >= 128 or data[at : at + 1].isalnum())


def agreeing(own: bytes, other: bytes, most: int, reverse: bool) -> int:
    """How many first bytes are equal, up to ``most``, without a word that is cut off."""
    low, high = 0, min(len(own), len(other), most)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if own[:middle] == other[:middle] else (low, middle - 1)
    if low == most or not (_in_word(own, low) or _in_word(other, low)):
        return low
    whole = low
    while whole and low - whole <= LONGEST_WORD and _in_word(own, whole - 1):
        whole -= 1
    if whole and low - whole <= LONGEST_WORD:
        return whole
    while low and low - reverse < len(own) and own[low - reverse] & 0xC0 == 0x80:  # not within a character
        low -= 1
    return low


def _widened(least_bytes: int):
    """Both places of each shared passage, as far as the texts agree."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                before = agreeing(r["left"], r["source_left"], APART + REACH, True) - APART
                after = agreeing(r["right"], r["source_right"], APART + REACH, False) - APART
                start, end, source = r["start"] - before, r["end"] + after, r["source"]
                if end - start >= least_bytes:
                    shift = r["start"] - source["start"]
                    found += [(r["doc_id"], start, end, source["doc_id"]), (source["doc_id"], start - shift, end - shift, source["doc_id"])]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["doc_id", "start", "end", "first_doc_id"])

    return rows


def parts(doc_id: int, places: list[tuple[int, int, int]], least_kept: int) -> list[tuple[int, int, int]]:
    """Cut overlapping places (start, end, first_doc_id) of a text into what earlier documents hold and what it holds first."""
    copied: list[list[int]] = []
    for start, end, first in sorted(p for p in places if p[2] != doc_id):
        if copied and start <= copied[-1][1]:
            copied[-1][1:] = max(end, copied[-1][1]), min(first, copied[-1][2])
        else:
            copied.append([start, end, first])
    found, reached, k = [tuple(c) for c in copied], 0, 0
    own: list[list[int]] = []
    for start, end, _ in sorted(p for p in places if p[2] == doc_id):
        if own and start <= own[-1][1]:
            own[-1][1] = max(end, own[-1][1])
        else:
            own.append([start, end])
    for start, end in own:
        reached = start
        while k and copied[k - 1][1] > start:
            k -= 1
        while k < len(copied) and copied[k][0] < end:
            if copied[k][0] - reached >= least_kept:
                found.append((reached, copied[k][0], doc_id))
            reached = max(reached, copied[k][1])
            k += 1
        if end - reached >= least_kept:
            found.append((reached, end, doc_id))
    return sorted(found)


def _parted(least_kept: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *part, part[2] == key) for key, places in zip(batch["doc_id"].to_pylist(), batch["places"].to_pylist())
                     for part in parts(key, [(p["start"], p["end"], p["first_doc_id"]) for p in places], least_kept)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["doc_id", "start", "end", "first_doc_id", "kept"])

    return rows


def repeated_passages(docs: DataFrame, least_bytes: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per passage that also stands in another document.

    Returns doc_id, start and end (byte offsets in the UTF-8 text, end
    exclusive), first_doc_id (the smallest doc_id found to hold any of it) and
    kept (this is that document, where the text can stay). A stretch that
    stands partly in earlier documents is cut there, so each part stays in the
    document where it first occurs; parts to keep under half of ``least_bytes``
    are not listed. Passages shorter than ``least_bytes`` are left alone, as
    short phrases recur by chance, and so is one whose chunks all lie in a
    short phrase of a still earlier document. Passages end with whole words.
    Null and empty texts hold no passage. ``doc_id`` holds distinct integers;
    other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    every = materialize(rows.mapInArrow(_chunked, "doc_id long, end long, length int, digest long"), "chunks")
    total = every.count()
    groups = materialize(every.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("first < last").drop("last"), "shared-chunks")
    shared = materialize(rows_perhaps_among(every, groups, "digest", total), "perhaps-shared")
    firsts = shared.withColumnRenamed("doc_id", "first").join(groups, ["digest", "first"]).groupBy("digest", "first", "copies").agg(F.min("end").alias("first_end"))
    laid = join_groups(shared, materialize(firsts, "first-chunks"), "digest", "copies", total).where("doc_id != first")

    # Chunks that follow each other and lie alike on the same document are one place.
    in_text = Window.partitionBy("doc_id").orderBy("end")
    laid = laid.withColumn("shift", F.col("end") - F.col("first_end"))
    joined = (F.lag("first").over(in_text) == F.col("first")) & (F.lag("shift").over(in_text) == F.col("shift")) & (F.col("end") - F.col("length") <= F.lag("end").over(in_text))
    places = laid.withColumn("_apart", F.when(joined, 0).otherwise(1)).withColumn("_place", F.sum("_apart").over(in_text)).groupBy("doc_id", "_place", "first", "shift").agg(
        F.min(F.col("end") - F.col("length")).alias("start"), F.max("end").alias("end"))
    source = F.struct(F.col("first").alias("doc_id"), (F.col("start") - F.col("shift")).alias("start"), (F.col("end") - F.col("shift")).alias("end"))
    places = materialize(places.select("doc_id", "start", "end", source.alias("source")), "places")
    sources = places.groupBy("source").agg(F.count(F.lit(1)).alias("copies"))
    wanted = places.unionByName(sources.select("source.*", "source")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "source")).alias("places"))
    wanted = materialize(wanted, "places-by-text")
    around = materialize(rows_perhaps_among(rows, wanted, "doc_id", total).join(wanted, "doc_id").mapInArrow(
        _surroundings, "doc_id long, start long, end long, source struct<doc_id: long, start: long, end: long>, left binary, right binary"), "surroundings")
    of_source = around.where("doc_id = source.doc_id").select("source", F.col("left").alias("source_left"), F.col("right").alias("source_right")).join(sources, "source")
    pairs = join_groups(around.where("doc_id != source.doc_id"), materialize(of_source, "sources"), "source", "copies", places.count())
    whole = pairs.mapInArrow(_widened(least_bytes), "doc_id long, start long, end long, first_doc_id long").distinct()
    listed = whole.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "first_doc_id")).alias("places"))
    return listed.mapInArrow(_parted((least_bytes + 1) // 2), "doc_id long, start long, end long, first_doc_id long, kept boolean")
