"""Pack tokenised documents into training sequences with little padding.

Every document is cut into whole windows and one rest. How the rests are
combined is decided on their length histogram alone, which has one entry per
possible length: combinations of one to three lengths that fill a window are
enumerated, non-negative least squares finds how often to repeat each so that
the histogram is used up, the repeats are rounded, and what is left over is
packed greedily, longest first. Each combination then draws its pieces by their
running number within a length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.llm.byte_bpe import SPLIT_PATTERN, Codec, codec_for, little_endian, packed, read_ranks
from catalens.llm.common import numbered
from catalens.session import materialize

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class FastCodec(Codec):
    """A codec that leaves the merges of new stretches to the tokenizer library, and so needs to keep fewer of them."""

    cached = 200_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        super().__init__(ranks, pattern)
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return little_endian(self.library.encode_ordinary(text))


def combinations(window: int) -> np.ndarray:
    """Rows of three lengths (0: none) that fill a window: two of any length, or three with two alike."""
    pairs = [(a, window - a, 0) for a in range(window // 2, window)]
    triples = [(a, a, window - 2 * a) for a in range(1, (window + 1) // 2) if a != window - 2 * a]
    return np.array([x for x in pairs + triples if min(x[:2]) > 0], dtype=np.int64).reshape(-1, 3)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares by multiplicative updates: repeats whose pieces come closest to the histogram.

    A length weighs as much as it holds, as long pieces are the hardest to place later.
    """
    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(combos[:, k], weights=x, minlength=len(histogram)) for k in range(combos.shape[1]))
        total[0] = 0
        return total

    def gathered(h: np.ndarray) -> np.ndarray:
        return np.where(combos > 0, h[combos], 0.0).sum(1)

    weight = np.arange(len(histogram)) / (len(histogram) - 1)
    wanted = gathered(weight * histogram)
    x = gathered(histogram.astype(float)) / combos.shape[1] / 2 + 1e-9
    for _ in range(steps):
        x *= wanted / np.maximum(gathered(weight * used(x)), 1e-12)
    return x


def plan(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that use up the histogram exactly; ``histogram[n]`` counts pieces of length n."""
    left, found = histogram.astype(np.int64).copy(), []

    def take(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats > 0:
            np.subtract.at(left, list(lengths), repeats)
            found.append((lengths, repeats))

    def possible(lengths: tuple[int, ...]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in set(lengths))

    combos = combinations(window)
    if len(combos) and left.any():
        repeats = repeat_counts(left, combos)
        for k in np.argsort(-combos.max(1), kind="stable"):
            lengths = tuple(int(n) for n in combos[k] if n)
            take(lengths, min(int(repeats[k]), possible(lengths)))
    while len(some := np.flatnonzero(left)):
        lengths, room = [], window
        spare = left.copy()
        while len(fit := some[(some <= room) & (spare[some] > 0)]):
            lengths.append(int(fit[-1]))
            spare[fit[-1]] -= 1
            room -= int(fit[-1])
        take(tuple(lengths), possible(tuple(lengths)))
    return found


def cut(docs: DataFrame, rank_file: str, window: int = 1024, end_id: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per piece: every document's ids and ``end_id``, cut into whole windows and one rest."""
    table = packed(read_ranks(rank_file))
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(table, kind=FastCodec)
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = codec.encode(value.as_py() or "") + end
                n = len(ids) // 4
                rows += [(key, at, min(window, n - at), zlib.crc32(ids[4 * at : 4 * (at + window)]), n) for at in range(0, n, window)]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, rank_file: str, window: int = 1024, end_id: int = 0, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Place every token of every document in a sequence of at most ``window`` tokens.

    A document is its ids and ``end_id``; a null or empty text is ``end_id``
    alone. Returns one row per piece: doc_id, start (its document's ids before
    it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (its place in the sequence,
    gapless from 0). Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    pieces = materialize(cut(docs, rank_file, window, end_id, text, doc_id), "pieces")
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # one row per length: ``window`` at most
        histogram[length] = count
    full = int(histogram[window])
    histogram[window] = 0
    draws, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for lengths, repeats in [((window,), full)] * (full > 0) + plan(histogram, window):
        offset = 0
        for length in lengths:
            draws.append((length, int(used[length]), int(used[length]) + repeats, sequence, offset))
            used[length] += repeats
            offset += length
        sequence += repeats
    table = spark.createDataFrame(draws, "length long, first long, past long, sequence long, offset long")
    per_length = table.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "past", "sequence", "offset"))).alias("draws"))
    rows = numbered(pieces.withColumn("_key", F.struct("doc_id", "start")), ["length"], "_key", "_rank", int(used.sum()))
    drawn = rows.join(F.broadcast(per_length), "length").withColumn(
        "_draw", F.expr("filter(draws, x -> x.first <= _rank and _rank < x.past)[0]"))
    return drawn.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("_draw.sequence") + F.col("_rank") - F.col("_draw.first")).alias("sequence_id"),
        F.col("_draw.offset").alias("offset"),
    )
