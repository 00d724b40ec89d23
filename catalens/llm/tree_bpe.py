"""BPE encoding of long texts as a tree: halves are encoded apart and joined exactly.

A text longer than a leaf is halved until its parts fit; the parts are spread
over all tasks and encoded there, wherever they were cut. Neighbouring parts are
then joined two by two: a window of tokens around the join is encoded again, and
grows until its first and its last token are those that the two sides have at
these places. What lies outside the window is right then, as a row of tokens is
the encoding of its text exactly if every two neighbours are the encoding of
theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalens.llm.byte_bpe import Codec, codec_for, packed, read_ranks
from catalens.llm.common import text_or_empty
from catalens.llm.packing import FastCodec

#: Characters of a text that are encoded in one piece; longer texts are halved.
LEAF = 8192


def halves(text: str, leaf: int) -> list[str]:
    """The text halved until no part is longer than ``leaf`` characters."""
    parts = 1
    while -(-len(text) // parts) > leaf:
        parts *= 2
    bounds = [len(text) * i // parts for i in range(parts + 1)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def join_encoded(left: list[int], right: list[int], codec: Codec, reach: int = 8) -> list[int]:
    """The ids of two neighbouring texts' joined text, from the ids of each."""
    pieces = codec.pieces

    def within_character(token: int) -> bool:
        return pieces[token][0] & 0xC0 == 0x80

    while left and right:
        a, b = max(0, len(left) - reach), min(len(right), reach)
        while a and within_character(left[a]):
            a -= 1
        while b < len(right) and within_character(right[b]):
            b += 1
        window = b"".join(map(pieces.__getitem__, left[a:] + right[:b])).decode()
        middle = np.frombuffer(codec.encode(window), "<u4").tolist()
        if (not a or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
            return left[:a] + middle + right[b:]
        reach *= 2
    return left + right


def join_tree(parts: list[list[int]], codec: Codec) -> list[int]:
    """The ids of a whole text from those of its parts, joined two by two."""
    while len(parts) > 1:
        parts = [join_encoded(*parts[i : i + 2], codec) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return parts[0]


def _parts(leaf: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                parts = halves(batch["text"][row].as_py(), leaf)
                own = batch.slice(row, 1).select(["doc_id", "_text"]).take(pa.array(np.zeros(len(parts), np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.string())],
                    ["doc_id", "_text", "part", "text"])

    return cut


def encode_documents(docs: DataFrame, rank_file: str, leaf: int = LEAF, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit integers) of every whole text.

    The ids are those of byte-level BPE with the vocabulary in ``rank_file``;
    strings of special tokens are ordinary text. A null or empty text has no
    ids. One row per row of ``docs``, repeated ones included; its other columns
    are not read. ``rank_file`` is read here once and sent along.
    """
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        codec = codec_for(table, kind=FastCodec)
        return pa.array([codec.encode(x.as_py()) for x in texts], pa.binary())

    @F.arrow_udf("binary")
    def joined(parts: pa.Array) -> pa.Array:
        codec = codec_for(table, kind=FastCodec)
        rows = ([np.frombuffer(ids.as_py(), "<u4").tolist() for ids in own.values] for own in parts)
        return pa.array([np.array(join_tree(own, codec), "<u4").tobytes() for own in rows], pa.binary())

    docs = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    long = F.char_length("text") > leaf
    key = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.where(long).withColumn("_text", F.xxhash64("text")).mapInArrow(
        _parts(leaf), f"doc_id {key}, _text long, part long, text string")
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    coded = parts.repartition(tasks, "doc_id", "part").select("doc_id", "_text", "part", encoded("text").alias("ids"))
    whole = coded.groupBy("doc_id", "_text").agg(
        F.sort_array(F.collect_set(F.struct("part", "ids"))).alias("parts"),
        F.count(F.when(F.col("part") == 0, 1)).alias("rows"))
    rows = whole.select("doc_id", "parts", F.explode(F.sequence(F.lit(1), "rows")))
    return docs.where(~long).select("doc_id", encoded("text").alias("ids")).unionByName(
        rows.select("doc_id", joined(F.col("parts.ids")).alias("ids")))


def _pieces(table: bytes) -> list[bytes]:
    return codec_for(table, kind=FastCodec).pieces


def _text(ids: bytes, pieces: list[bytes]) -> str:
    return b"".join(map(pieces.__getitem__, memoryview(ids).cast("I"))).decode(errors="replace")


def decode(ids: Column, rank_file: str) -> Column:
    """The text that the ids stand for; bytes that are no UTF-8 become U+FFFD, and null ids give no text."""
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("string")
    def text_of(values: pa.Array) -> pa.Array:
        return pa.array([_text(x.as_py() or b"", _pieces(table)) for x in values], pa.string())

    return text_of(ids)


def round_trip_digests(docs: DataFrame, rank_file: str, leaf: int = LEAF, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode every whole text as a tree, decode it again, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas)
    and decoded_sha256 (of the decoded text in UTF-8), one row per row of
    ``docs``; a null or empty text has no tokens.
    """
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(values: pa.Array) -> pa.Array:
        pieces, rows = _pieces(table), []
        for ids in (x.as_py() for x in values):
            listed = ",".join(map(str, memoryview(ids).cast("I")))
            rows.append((len(ids) // 4, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(_text(ids, pieces).encode()).hexdigest()))
        columns = zip(*rows) if rows else [()] * 3
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    return encode_documents(docs, rank_file, leaf, text, doc_id).select("doc_id", digests("ids").alias("_x")).select("doc_id", "_x.*")
