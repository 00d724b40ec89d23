"""Deal documents into shards by a hierarchical weighted hash tree.

Shards sit in racks, racks in regions; a node weighs as much as the shards
below it. At each level every child draws an exponential random number from a
hash of the document's key and the child's name, divided by the child's weight;
the least draw wins, and the document descends there. A child's draw changes
only with its own weight, so when weights grow, rows move only into the
subtrees that grew. A new shard opens a rack of its own in a region of its own
once the regions are full, and then takes rows only into itself.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalens.llm.common import numbered, text_or_empty

Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> Tree:
    """region -> rack -> shard -> weight, for equal shards filled in order."""
    tree: dict = {}
    for shard in range(shards):
        region, place = divmod(shard, per_rack * racks)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{place // per_rack}", {})[shard] = 1.0
    return tree


def _weight(node) -> float:
    return float(node) if not isinstance(node, Mapping) else sum(map(_weight, node.values()))


def shard_of(key: Column, tree: Tree, path: str = "") -> Column:
    """The shard a key falls to, by descending the tree; no weight, no rows."""
    children = [(name, child, _weight(child)) for name, child in tree.items() if _weight(child) > 0]
    if not children:
        raise ValueError("the tree has no shard with a weight")

    def draw(name, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 12)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(weight)

    def below(name, child) -> Column:
        return shard_of(key, child, f"{path}/{name}") if isinstance(child, Mapping) else F.lit(int(name))

    draws = [draw(name, weight) for name, _, weight in children]
    if len(children) == 1:
        return below(*children[0][:2])
    least = F.least(*draws)
    found = None
    for (name, child, _), own in itertools.islice(zip(children, draws), len(children) - 1):
        found = (F if found is None else found).when(own == least, below(name, child))
    return found.otherwise(below(*children[-1][:2]))


def deal(docs: DataFrame, shards: int = 16, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with its shard and its slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, law (`key`: only doc_id and the number of shards
    decide), shard, slot (gapless from 0) and grown_shard, the shard if there
    were one more. Rows with a null or repeated doc_id share a shard and get
    slots of their own. Other columns of ``docs`` are not read.
    """
    key = F.col("doc_id").cast("string")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("_text")).select(
        "doc_id",
        (F.octet_length("_text") + 1).cast("long").alias("size"),
        F.crc32(F.col("_text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, even_tree(shards)).cast("int").alias("shard"),
        shard_of(key, even_tree(shards + 1)).cast("int").alias("grown_shard"),
    )
    placed = numbered(rows, ["shard"], "doc_id", "slot", docs.count())
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
