"""All shared beginnings of conversations, found with Z-fast tries.

Every beginning of a conversation has a 128-bit key: the XOR of the hashes of
its turns, each hashed with its place. Every task keeps the conversations that
it reads in a compacted trie whose nodes are hashed at their two-fattest depth
(the number divisible by the largest power of two on the node's edge), so a new
conversation finds the node where it leaves the trie in a number of look-ups
near the logarithm of its length. The edges are then expanded to one row per
beginning, already summed up over the task's conversations, and those rows are
added up by key over all tasks.

Conversations are cut into segments of a bounded number of turns, which are
stored like conversations that start at their segment's depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalens.llm.common import join_groups, text_or_empty
from catalens.session import materialize

#: Turns of a conversation that are held together.
SEGMENT = 1000
#: Turns that a task holds in its trie before it writes them out and starts afresh.
HELD = 500_000
#: Range of conversation ids whose list is put together as one value.
LISTED = 65_536

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def two_fattest(above: int, to: int) -> int:
    """The depth in (above, to] whose count from the empty beginning, as 1, the largest power of two divides."""
    above, to = above + 1, to + 1
    return (to & -(1 << ((above ^ to).bit_length() - 1))) - 1


class Node:
    """An edge of the trie, from below depth ``top`` to ``depth``, with what ends at its lower end or below.

    ``keys`` and ``words`` belong to a path through it whose first key lies at depth ``start``.
    """

    __slots__ = ("keys", "words", "start", "top", "depth", "parent", "least", "sums")

    def __init__(self, keys: list[bytes], words: np.ndarray, start: int, top: int, depth: int, parent: Node | None) -> None:
        self.keys, self.words, self.start, self.top, self.depth, self.parent = keys, words, start, top, depth, parent
        self.least: int | None = None
        self.sums = np.zeros(2, np.int64)

    def key(self, depth: int) -> bytes:
        return self.keys[depth - self.start]

    def add(self, least: int, sums: np.ndarray) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.sums = self.sums + sums


class ZFastTrie:
    """Compacted trie over rows of prefix keys; equal keys mean equal beginnings."""

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.by_handle: dict[bytes, Node] = {}
        self.by_first: dict[bytes, Node] = {}
        self.held = 0

    def _index(self, node: Node) -> None:
        self.by_handle[node.key(two_fattest(node.top, node.depth))] = node
        self.by_first[node.key(node.top + 1)] = node

    def _locate(self, keys: list[bytes], start: int) -> tuple[Node | None, int]:
        """The lowest node that lies whole on the path, and its depth, by fat binary search."""
        at, low, high = None, start, start + len(keys) - 1
        while low < high:
            handle = two_fattest(low, high)
            found = self.by_handle.get(keys[handle - start])
            if found is None:
                high = handle - 1
            elif found.depth < start + len(keys) and keys[found.depth - start] == found.key(found.depth):
                at, low = found, found.depth
            else:
                return found.parent, found.top
        return at, low

    def _split(self, node: Node, depth: int) -> Node:
        """Put a new node at ``depth`` into the edge of ``node``."""
        del self.by_handle[node.key(two_fattest(node.top, node.depth))]
        upper = Node(node.keys, node.words, node.start, node.top, depth, node.parent)
        node.top, node.parent = depth, upper
        self._index(upper)
        self._index(node)
        self.nodes.append(upper)
        return upper

    def insert(self, keys: list[bytes], words: np.ndarray, start: int, least: int, sums: np.ndarray) -> None:
        """Add the path below its first key, which lies at depth ``start``; ``words`` counts what stands before each key."""
        at, low = self._locate(keys, start)
        last = start + len(keys) - 1
        if low < last and (exit_node := self.by_first.get(keys[low + 1 - start])):
            same, differs = low + 1, min(exit_node.depth, last) + 1
            while differs - same > 1:
                middle = (same + differs) // 2
                same, differs = (middle, differs) if exit_node.key(middle) == keys[middle - start] else (same, middle)
            at, low = self._split(exit_node, same), same
        if low < last:
            at = Node(keys, words, start, low, last, at)
            self._index(at)
            self.nodes.append(at)
            self.held += last - low
        at.add(least, sums)

    def expanded(self) -> Iterator[tuple]:
        """(depth, key, key above, words above, least, sums) of every beginning."""
        for node in sorted(self.nodes, key=lambda x: -x.depth):
            if node.parent is not None:
                node.parent.add(node.least, node.sums)
            for depth in range(node.top + 1, node.depth + 1):
                yield depth, node.key(depth), node.key(depth - 1), int(node.words[depth - node.start]), node.least, *node.sums.tolist()


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("depth", pa.int64()), ("key", pa.binary()), ("above", pa.binary()), ("words_above", pa.int64()),
                        ("conv_id", pa.int64()), ("first_sum", pa.int64()), ("second_sum", pa.int64())])
    trie = ZFastTrie()

    def written() -> pa.RecordBatch:
        rows = list(zip(*trie.expanded())) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema)], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            words = row["before"] + np.cumsum([0, 0, *row["words"][:-1]])
            trie.insert(row["keys"], words, row["start"], row["conv_id"], np.array([row["first_value"], row["second_value"]]))
        if trie.held > HELD:
            yield written()
            trie = ZFastTrie()
    yield written()


def sums_by_beginning(paths: DataFrame) -> DataFrame:
    """Sums of two values over all conversations that share a beginning, for every beginning.

    ``paths`` (conv_id, start, keys, words, before, first_value, second_value)
    holds the segments of conversations: the keys from the depth ``start`` on,
    which the segment before it ends with, the words of each later one's last
    turn, and the words before the segment. The result has depth, key, above
    (the key one turn shorter), words_above (all words but the last turn's),
    conv_id (the smallest), first_sum and second_sum.
    """
    local = paths.select("conv_id", "start", "keys", "words", "before", "first_value", "second_value").mapInArrow(
        _tries, "depth long, key binary, above binary, words_above long, conv_id long, first_sum long, second_sum long")
    return local.groupBy("depth", "key").agg(
        F.max("above").alias("above"), F.max("words_above").alias("words_above"), F.min("conv_id").alias("conv_id"),
        F.sum("first_sum").alias("first_sum"), F.sum("second_sum").alias("second_sum"))


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 0), two hashes and the words of every turn; long conversations are numbered in blocks."""
    role, text = text_or_empty("role"), text_or_empty("text")
    words = F.size(F.split(F.regexp_replace(text, f"^{WORD_BREAKS}|{WORD_BREAKS}$", ""), WORD_BREAKS))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.when(text.rlike(r"[^\x20\x09-\x0D]"), words).otherwise(0).cast("long").alias("words"),
    ).withColumn("_block", F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(2**62))).cast("long"))
    earlier = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = turns.groupBy("conv_id", "_block").agg(F.count(F.lit(1)).alias("_n")).withColumn("_start", F.sum("_n").over(earlier))
    order = Window.partitionBy("conv_id", "_block").orderBy("turn", "h1", "h2")
    return turns.withColumn("_row", F.row_number().over(order) - 1).join(
        starts.where("_start > 0").drop("_n"), ["conv_id", "_block"], "left").select(
        "conv_id", (F.col("_row") + F.coalesce("_start", F.lit(0))).alias("place"), "h1", "h2", "words")


def with_shared_openings(turns: DataFrame, every: int = 20, most: int = 4) -> DataFrame:
    """Conversations that open with the first turns of the first conversation of their block of ``every`` ids.

    Conversation c takes the first h = crc32(c) mod ``most`` turns from
    conversation c - c % ``every`` (all if it has fewer) and goes on with its own
    turns after its first h. ``turns`` is numbered by ``place``; so is the
    result, which has a row with null hashes at place -1 for every conversation.
    """
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % most
    ids = turns.select("conv_id").distinct().withColumn("taken", taken)
    first = turns.where(F.col("place") < most - 1).withColumnRenamed("conv_id", "base")
    opened = ids.where("taken > 0").withColumn("base", F.col("conv_id") - F.col("conv_id") % every).join(first, "base", "left")
    opening = opened.where("place < taken").select("conv_id", "place", "h1", "h2", "words")
    missing = opened.groupBy("conv_id", "taken").agg(F.count(F.when(F.col("place") < F.col("taken"), 1)).alias("_n")).where("_n < taken")
    own = turns.where(F.col("place") >= taken).join(missing.select("conv_id", (F.col("taken") - F.col("_n")).alias("_missing")), "conv_id", "left")
    rest = own.select("conv_id", (F.col("place") - F.coalesce("_missing", F.lit(0))).alias("place"), "h1", "h2", "words")
    roots = ids.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("long").alias("h1"), F.lit(None).cast("long").alias("h2"), F.lit(0).cast("long").alias("words"))
    return opening.unionByName(rest).unionByName(roots)


def _paths(turns: DataFrame) -> DataFrame:
    """Segments of conversations with the key of every beginning, depth 0 being the empty one."""
    depth = F.col("place") + 1
    hashed = turns.select(
        "conv_id", depth.alias("depth"), "words",
        *[F.coalesce(F.when(F.col(h).isNotNull(), F.xxhash64(depth, h)), F.lit(0)).alias(h) for h in ("h1", "h2")])
    segment = F.floor(F.col("depth") / SEGMENT).cast("long").alias("segment")
    segments = hashed.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(F.struct("depth", "h1", "h2", "words"))).alias("turns"),
        F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2"), F.sum("words").alias("sum_words"))
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.drop("turns").withColumns({
        "x1": F.bit_xor("x1").over(earlier), "x2": F.bit_xor("x2").over(earlier), "before": F.sum("sum_words").over(earlier),
        "total": F.sum("sum_words").over(Window.partitionBy("conv_id")), "last": F.max("segment").over(Window.partitionBy("conv_id"))}).drop("sum_words")
    joined = segments.select("conv_id", "segment", "turns").join(totals, ["conv_id", "segment"])

    @F.arrow_udf("array<binary>")
    def keys(turns: pa.Array, x1: pa.Array, x2: pa.Array) -> pa.Array:
        bounds = turns.offsets.to_numpy() - turns.offsets[0].as_py()
        flat = turns.flatten()
        hashes = np.stack([flat.field("h1").to_numpy(), flat.field("h2").to_numpy()], 1)
        carried = np.stack([x.fill_null(0).to_numpy() for x in (x1, x2)], 1)
        found = [np.bitwise_xor.accumulate(np.concatenate(([c], hashes[a:b]))) for a, b, c in zip(bounds, bounds[1:], carried)]
        every = pa.array([x.tobytes() for own in found for x in own], pa.binary())
        return pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), every)

    return joined.select(
        "conv_id", (F.col("turns")[0]["depth"] - 1).alias("start"), keys("turns", "x1", "x2").alias("keys"),
        F.col("turns.words").alias("words"), F.coalesce("before", F.lit(0)).alias("before"), "total", (F.col("segment") == F.col("last")).alias("ends"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending decimal conv_ids that end at each (depth, key), hashed as a stream."""
    blocks = ends.groupBy("depth", "key", F.floor(F.col("conv_id") / LISTED).alias("block")).agg(
        F.concat_ws(",", F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))).alias("listed"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"depth": pa.array([x[0] for x in done], pa.int64()), "key": pa.array([x[1] for x in done], pa.binary()), "ends_sha256": [x[2] for x in done]})

        for batch in batches:
            done = []
            for depth, key, listed in zip(*(batch[c].to_pylist() for c in ("depth", "key", "listed"))):
                if (depth, key) == at:
                    running.update(b",")
                else:
                    if at:
                        done.append((*at, running.hexdigest()))
                    at, running = (depth, key), hashlib.sha256()
                running.update(listed.encode())
            if done:
                yield row()
        if at:
            done = [(*at, running.hexdigest())]
            yield row()

    return blocks.repartition("depth", "key").sortWithinPartitions("depth", "key", "block").select("depth", "key", "listed").mapInArrow(
        hashed, "depth long, key binary, ends_sha256 string")


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, each of which opens like the first of its block of ids.

    ``conversations`` has conv_id (integer), turn, role and text; a null role
    or text is empty, a null turn comes first, turns with equal numbers are put
    in an order that depends on their content alone, and rows without a conv_id
    take no part. :func:`with_shared_openings` states how conversations are
    rebuilt. A beginning of depth d is a sequence of the first d turns (role
    and text); conversations that start with it are its members.

    Returns conv_id (smallest member), depth, parent_conv_id (null at depth 0),
    n_convs, n_children (beginnings one turn longer), n_leaves (beginnings at
    or below it that no other continues), saved_tokens (words of the last turns
    at or below it, times the members besides the first) and ends_sha256 (of
    the members that have no further turn). An empty table has no rows.
    """
    paths = materialize(_paths(with_shared_openings(materialize(_numbered_turns(conversations), "turns"))), "conversation-paths")
    one = F.lit(1).cast("long")
    found = materialize(sums_by_beginning(paths.withColumns({"first_value": one, "second_value": F.col("total")})), "beginnings")
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(found.join(children, ["depth", "key"], "left").fillna(0, ["n_children"]), "beginnings-with-children")

    # Each beginning counts its turn's words once for the conversation that is its smallest member.
    owners = nodes.groupBy("conv_id").agg(F.min("words_above").alias("from_words"), F.max((F.col("n_children") == 0).cast("long")).alias("first_value"))
    owned = paths.join(owners, "conv_id").withColumn("second_value", F.col("total") - F.col("from_words"))
    distinct = sums_by_beginning(owned).select("depth", "key", F.col("first_sum").alias("n_leaves"), F.col("second_sum").alias("distinct_words"))

    last = paths.where("ends").select("conv_id", (F.col("start") + F.size("keys") - 1).alias("depth"), F.element_at("keys", -1).alias("key"))
    parents = nodes.where("n_children > 0").select(F.struct((F.col("depth") + 1).alias("depth"), F.col("key").alias("above")).alias("_up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = nodes.select(F.struct("depth", "above").alias("_up"), "depth", "key")
    ups = join_groups(below.where("depth > 0"), parents, "_up", "n_children", nodes.count()).select("depth", "key", "parent_conv_id")
    first_words = owners.select("conv_id", "from_words")
    nothing = hashlib.sha256(b"").hexdigest()
    saved = F.col("second_sum") - F.col("first_sum") * F.col("words_above") - F.col("distinct_words") + F.col("words_above") - F.col("from_words")
    return (
        nodes.join(distinct, ["depth", "key"]).join(first_words, "conv_id").join(ups, ["depth", "key"], "left").join(_digests(last), ["depth", "key"], "left")
        .select("conv_id", "depth", "parent_conv_id", F.col("first_sum").alias("n_convs"), "n_children", "n_leaves",
                saved.alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
    )
