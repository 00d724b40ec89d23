"""Byte-level BPE encoding and decoding with a given rank table.

A text is split by a pattern; each distinct piece is encoded once per worker by
folding ranked merges over its bytes, and the text's ids are put together from
the pieces' ids. Decoding joins the ids' byte strings.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import struct
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces that a worker keeps; the cache starts afresh beyond that.
CACHED_PIECES = 700_000

#: Bytes of a piece from which on a heap of its pairs is faster than a scan for the lowest.
LONG = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a ``.tiktoken`` file (base64 and rank a line), or from a byte-level ``.json`` vocabulary."""
    if not path.endswith(".json"):
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    of_char = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(Path(path).read_text(encoding="utf-8"))
    special = {x["content"] for x in model["added_tokens"]}
    return {bytes(map(of_char.__getitem__, piece)): rank for piece, rank in model["model"]["vocab"].items() if piece not in special}


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """What :func:`merge_ranked` gives, with the pairs in a heap: for long pieces, in time near their length."""
    size = len(piece)
    end, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part that starts here; 0 once joined
    heap: list[tuple[int, int, int]] = []

    def offer(start: int) -> None:
        middle = end[start]
        if middle < size and (rank := ranks.get(piece[start : end[middle]])) is not None:
            heapq.heappush(heap, (rank, start, end[middle]))

    for start in range(size):
        offer(start)
    while heap:
        _, start, past = heapq.heappop(heap)
        middle = end[start]
        if not middle or middle >= size or end[middle] != past:
            continue
        end[start], end[middle] = past, 0
        if past < size:
            before[past] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    return [ranks[piece[start:past]] for start, past in enumerate(end) if past]


def merge_ranked(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: join the adjacent pair of lowest rank, leftmost first, until none has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG:
        return merge_long(piece, ranks)
    parts = [piece[i : i + 1] for i in range(len(piece))]
    none = len(ranks) + (1 << 40)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) != none:
        i = pairs.index(best)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def little_endian(ids: list[int]) -> bytes:
    """Ids as unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Irregular(Exception):
    """White space before a blank: the split pattern must see the whole text."""


class Codec(dict):
    """Encoder and decoder for one rank table.

    As a dictionary it maps what stands between two blanks to the ids (as
    little-endian 32-bit integers) of a blank and that. No match of the split
    pattern reaches over a blank that follows other than white space, so these
    stretches encode on their own.
    """

    cached = CACHED_PIECES

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.find = regex.compile(pattern).findall

    def _encode(self, text: str) -> bytes:
        return little_endian([i for piece in self.find(text) for i in merge_ranked(piece.encode(), self.ranks)])

    def __missing__(self, stretch: str) -> bytes:
        if not stretch or stretch[-1].isspace():
            raise _Irregular
        if len(self) >= self.cached:
            self.clear()
        ids = self._encode(" " + stretch)
        if len(stretch) < 100:
            self[stretch] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        if not rest:
            return self._encode(first)
        last = rest.pop()
        try:
            if first and first[-1].isspace():
                raise _Irregular
            middle = b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self._encode(text)
        return b"".join((self._encode(first), middle, self._encode(" " + last)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("I")))


_codecs: dict[str, Codec] = {}


def codec_for(table: bytes, pattern: str = SPLIT_PATTERN, kind: type[Codec] = Codec) -> Codec:
    """The codec of a packed rank table, built once in each worker process."""
    key = hashlib.sha256(table + pattern.encode() + kind.__name__.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = kind({base64.b64decode(p): int(r) for p, r in map(bytes.split, table.splitlines())}, pattern)
    return _codecs[key]


def packed(ranks: dict[bytes, int]) -> bytes:
    """A rank table as one value that is sent to the tasks."""
    return b"\n".join(base64.b64encode(piece) + b" %d" % rank for piece, rank in ranks.items())


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The text's ids without special tokens, as binary little-endian unsigned 32-bit integers; null is empty.

    ``rank_file`` is read here once and sent along, so executors need no copy.
    """
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        codec = codec_for(table, pattern)
        return pa.array([codec.encode(x.as_py() or "") for x in texts], pa.binary())

    return ids_of(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that the ids stand for; null ids give no bytes."""
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("binary")
    def bytes_of(values: pa.Array) -> pa.Array:
        codec = codec_for(table)
        return pa.array([codec.decode(x.as_py() or b"") for x in values], pa.binary())

    return bytes_of(ids)


def round_trip_digests(docs: DataFrame, rank_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Encode and decode every whole text, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded bytes), one row per
    document; a null or empty text has no tokens. Other columns of ``docs`` are
    not read.
    """
    table = packed(read_ranks(rank_file))

    @F.arrow_udf("struct<ids binary, decoded binary>")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = codec_for(table)
        ids = [codec.encode(x.as_py() or "") for x in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.binary())], ["ids", "decoded"])

    return docs.select(F.col(doc_id).alias("doc_id"), round_trip(text).alias("_x")).select(
        "doc_id",
        F.expr("octet_length(_x.ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("_x.ids", 256).alias("ids_sha256"),
        F.sha2("_x.decoded", 256).alias("decoded_sha256"),
    )
