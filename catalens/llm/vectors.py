"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns vectors into balanced binary codes
whose Hamming distance follows the angle. Codes are cut into substrings, one
hash table each; a vector looks up its own substring and all that differ in one
bit, and what it meets there is held against the original vectors in double
precision. Crowded table entries are cut into blocks, and pairs are counted
where they meet, never written out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.llm.common import join_groups
from catalens.operators.graph import connected_components
from catalens.session import materialize

#: Vectors on which the rotation is learned.
SAMPLE = 20_000
BITS, TABLES = 64, 4
#: Lookups that one block of a table entry serves at most, on average.
BLOCK = 8_000


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """A projection of unit vectors to ``bits`` balanced bits: principal directions, then alternating signs and rotation."""
    _, directions = np.linalg.eigh(sample.T @ sample + 1e-9 * np.eye(sample.shape[1]))
    projected = sample @ (basis := directions[:, ::-1][:, :bits])
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(basis.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return basis @ rotation


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links a-b, and the least node it reaches."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while True:
        low = np.minimum(least[left], least[right])
        new = least.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new


def _unit(values: pa.Array, size: int) -> np.ndarray:
    matrix = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per vector with its links to others of at least this cosine, as found through the tables.

    Returns vec_id, n_links, component_id (the smallest vec_id reachable by
    links) and kept (it is that one). Vectors that are null, empty or zero,
    hold null or non-finite numbers, or have another length than most, link
    with nothing. ``vec_id`` holds distinct integers; other columns are not read.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    lengths = rows.where("usable").groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 0
    good = F.col("usable") & (F.size("embedding") == size)
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = lambda found: found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    if not size:
        return result(alone)

    key = F.concat(*[F.hex(F.xxhash64(F.lit(k), "embedding")) for k in (1, 2)])
    valid = rows.where(good).select("vec_id", "embedding", key.alias("same"))
    distinct = materialize(valid.groupBy("same").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "distinct-vectors")
    number = distinct.count()
    sample = distinct.where(F.pmod(F.xxhash64("rep"), F.lit(number)) < SAMPLE).select("embedding").limit(2 * SAMPLE).toArrow()
    bits = min(BITS, size)
    tables = min(TABLES, bits)
    width = bits // tables
    projection = learn_rotation(_unit(sample["embedding"].combine_chunks(), size), bits)

    @F.arrow_udf("array<int>")
    def code(values: pa.Array) -> pa.Array:
        signs = (_unit(values, size) @ projection >= 0)[:, : tables * width].reshape(-1, tables, width)
        parts = (signs @ (1 << np.arange(width))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * tables, pa.int32()), pa.array(parts.ravel()))

    coded = materialize(distinct.withColumn("code", code("embedding")), "vector-codes")
    own = coded.select("rep", "copies", "embedding", "code", F.posexplode("code").alias("table", "entry"), F.lit(False).alias("asks"))
    flips = F.array(F.lit(0), *[F.lit(1 << k) for k in range(width)])
    asks = own.withColumn("_flip", F.explode(flips)).withColumn("entry", F.col("entry").bitwiseXOR(F.col("_flip"))).withColumn("asks", F.lit(True)).drop("_flip")
    # One row for each table entry in use: at most tables * 2**width, whatever the number of vectors.
    used = own.select("table", "entry").distinct()
    load = asks.groupBy("table", "entry").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).join(used, ["table", "entry"], "left_semi")
    met = own.unionByName(asks).join(F.broadcast(load), ["table", "entry"]).withColumn("_own", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    met = met.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    block = F.when(F.col("asks"), F.struct(F.col("_own").alias("a"), F.col("_other").alias("b"))).otherwise(F.struct(F.col("_other").alias("a"), F.col("_own").alias("b")))
    met = met.withColumn("cell", F.xxhash64("table", "entry", block)).select("rep", "copies", "embedding", "code", "table", "asks", "cell")
    groups = max(1, number * tables // 4_000)

    def compare(group: pa.Table) -> pa.Table:
        asking = group["asks"].combine_chunks().to_numpy(zero_copy_only=False)
        column = lambda name: group[name].combine_chunks().to_numpy()
        cell, rep, copies, table = column("cell"), column("rep"), column("copies"), column("table")
        unit = _unit(group["embedding"].combine_chunks(), size)
        codes = group["code"].combine_chunks().flatten().to_numpy().reshape(-1, tables)
        index = np.flatnonzero(~asking)
        index = index[np.argsort(cell[index], kind="stable")]
        query = np.flatnonzero(asking)
        first, past = (np.searchsorted(cell[index], cell[query], side) for side in ("left", "right"))
        links, ends = np.zeros(len(group), np.int64), [np.zeros((2, 0), np.int64)]
        total = np.concatenate(([0], np.cumsum(past - first)))
        for low in range(0, int(total[-1]), 50_000):
            pair = np.arange(low, min(low + 50_000, total[-1]))
            which = np.searchsorted(total, pair, "right") - 1
            a, b = query[which], index[first[which] + pair - total[which]]
            near = np.bitwise_count(codes[a] ^ codes[b]) <= 1  # the tables in which the two meet; the first one counts
            keep = (rep[a] != rep[b]) & (near.argmax(1) == table[a])
            a, b = a[keep], b[keep]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            ends.append(np.stack(spanning(rep[a], rep[b])))
        nodes, least = spanning(*np.concatenate(ends, 1))
        some = np.flatnonzero(links)
        return pa.table({
            "node": pa.array(np.concatenate((nodes, rep[some]))), "least": pa.array(np.concatenate((least, rep[some]))),
            "links": pa.array(np.concatenate((np.zeros(len(nodes), np.int64), links[some])))})

    found = materialize(met.groupBy(F.pmod("cell", F.lit(groups))).applyInArrow(compare, "node long, least long, links long"), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("src"), F.col("least").alias("dst"))).select("node", "component")
    per_vector = distinct.select("same", "copies", F.col("rep").alias("node")).join(linked, "node", "left").join(joined, "node", "left").select(
        "same", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return result(join_groups(valid.drop("embedding"), materialize(per_vector, "vector-groups"), "same", "copies", number).unionByName(alone, allowMissingColumns=True))
