"""Iterative graph jobs over the similar-product graph.

Each algorithm is a loop of DataFrame joins and aggregations; the driver only
decides when to stop, from an emptiness check or a scalar aggregate. A
round's new rows are written once as a ``round=N`` partition of a table in the
session's checkpoint folder (``spark.checkpoint.dir``) and read back, which
cuts the lineage: a lost executor recomputes at most one round and plans stay
small however many rounds run. Tables whose every round is a full state
(labels, ranks) drop the rounds they superseded.

Nodes are every asin of products and of either end of an edge, compared as
exact text. Joins on a node key meet one very popular neighbour (thousands of
edges point at it); adaptive execution splits that skewed partition.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalens.functions import is_ranked
from catalens.session import materialize, work_dir


class Rounds:
    """A table written one round at a time under a fresh folder of the checkpoint root."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = work_dir(spark, name)

    def path(self, round_no: int) -> str:
        return f"{self.base}/round={round_no}"

    def write(self, df: DataFrame, round_no: int) -> DataFrame:
        """Write one round's rows and return them read back from storage."""
        df.write.mode("overwrite").parquet(self.path(round_no))
        return self.spark.read.schema(df.schema).parquet(self.path(round_no))

    def all(self) -> DataFrame:
        """Every round's rows, with the round number as column ``round``."""
        return self.spark.read.parquet(self.base)

    def drop(self, round_no: int) -> None:
        """Remove a superseded round this job wrote."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(round_no))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def graph_nodes(products: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        products.select(F.col("asin").alias("node"))
        .unionByName(edges.select(F.col("asin").alias("node")))
        .unionByName(edges.select(F.col("similar_asin").alias("node")))
        .distinct()
    )


def directed_links(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs, self edges dropped."""
    return (
        edges.select(F.col("asin").alias("src"), F.col("similar_asin").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def numbered_graph(nodes: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, id) for every node, and the links (src, dst) between these numbers.

    Both are written once. Rounds that shuffle all links carry numbers instead
    of names, in the order of ``src``, which takes a fraction of the space.
    """
    named = materialize(nodes.select("node", F.monotonically_increasing_id().alias("id")), "numbered-nodes")
    src, dst = (named.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in ("src", "dst"))
    by_number = links.join(dst, "dst").join(src, "src").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    return named, materialize(by_number.sortWithinPartitions("src", "dst"), "numbered-links")


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (src, dst), taken as undirected.

    Every round moves each node to the least of itself and its neighbours, in
    an order drawn anew from a hash, and links the nodes they moved to. At
    least about half of the nodes that still have links fall away in a round,
    so even a long chain settles in a number of rounds near the logarithm of
    its length, and the loop ends by itself when no link is left. Both sides
    of every join on a node are read from storage, so adaptive execution can
    split the links of a very popular node.

    Returns node, component (the smallest node of it) and component_size for
    every node that has a link to another one.
    """
    spark = links.sparkSession
    edges, moves = Rounds(spark, "components-links"), Rounds(spark, "components-moves")

    def undirected(src: str, dst: str) -> list:
        return [F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")]

    current = edges.write(links.where("src != dst").select(*undirected("src", "dst")).distinct(), 0)
    moved, round_no = [], 0
    while not current.isEmpty():
        def drawn(node: str):
            return F.struct(F.xxhash64(F.lit(round_no), node).alias("draw"), F.col(node).alias("node"))

        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.min(drawn("dst")).alias("near"))
        step = moves.write(nearest.select(F.col("src").alias("node"), F.least(drawn("src"), "near")["node"].alias("to")), round_no)
        moved.append(step)
        round_no += 1
        current = edges.write(
            current.join(step.select(F.col("node").alias("src"), F.col("to").alias("a")), "src")
            .join(step.select(F.col("node").alias("dst"), F.col("to").alias("b")), "dst")
            .where("a != b").select(*undirected("a", "b")).distinct(),
            round_no,
        )
        edges.drop(round_no - 1)
    if not moved:
        return current.select(F.col("src").alias("node"), F.col("dst").alias("component"), F.lit(0).cast("long").alias("component_size"))
    found = moved[0].withColumnRenamed("to", "label")
    for step in moved[1:]:
        found = found.join(step.withColumnRenamed("node", "label"), "label", "left").select(
            "node", F.coalesce("to", "label").alias("label"))
    found = materialize(found, "components-labels")
    named = found.groupBy("label").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return found.join(materialize(named, "components-names"), "label").select("node", "component", "component_size")


def similar_components(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges taken as undirected; a node without links is its own."""
    found = connected_components(directed_links(edges))
    nodes = graph_nodes(products, edges)
    return nodes.join(found, "node", "left").select(
        F.col("node").alias("asin"),
        F.coalesce("component", "node").alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def similar_pagerank(
    products: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
) -> DataFrame:
    """PageRank of every node of the directed graph (distinct links, no self edges).

    Power iteration: PR(v) = (1 - d)/N + d * (sum of PR(u)/out(u) over links
    u -> v + dangling mass / N), where the dangling mass is the rank held by
    nodes without out-links. It stops when the largest relative change of a
    node's score in a round is under ``tolerance``; the remaining error is
    then about ``tolerance * d / (1 - d)`` relative (about 1e-4 for the
    defaults), well inside a 0.1% budget.
    """
    nodes, links = numbered_graph(graph_nodes(products, edges), directed_links(edges))
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    state = nodes.select("id").join(out, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out"))
    n = nodes.count()
    if not n:
        return nodes.select(F.col("node").alias("asin"), F.lit(0.0).alias("pagerank"))
    history = Rounds(edges.sparkSession, "pagerank-ranks")
    ranks = history.write(state.withColumn("pr", F.lit(1.0 / n)), 0)
    dangling = ranks.where(F.col("out") == 0).agg(F.sum("pr")).first()[0] or 0.0
    for round_no in itertools.count(1):
        shares = ranks.where(F.col("out") > 0).select(F.col("id").alias("src"), (F.col("pr") / F.col("out")).alias("share"))
        incoming = links.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        new = history.write(
            ranks.join(incoming, "id", "left").select("id", "out", score.alias("pr"), (F.abs(score - F.col("pr")) / score).cast("float").alias("change")),
            round_no,
        )
        history.drop(round_no - 1)
        stats = new.agg(F.max("change").alias("change"), F.sum(F.when(F.col("out") == 0, F.col("pr"))).alias("dangling")).first()
        ranks = new.drop("change")
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tolerance:
            break
    return nodes.join(ranks, "id").select(F.col("node").alias("asin"), F.col("pr").alias("pagerank"))


def similar_hop_distance(edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed hops from ``source`` to every node it reaches (itself at 0).

    Breadth-first search, one hop a round: each round reads the links and the
    nodes found in the round before, and the search ends when a round finds
    no new node.
    """
    spark = edges.sparkSession
    links = Rounds(spark, "hops-links").write(directed_links(edges), 0)
    reached = Rounds(spark, "hops-reached")
    frontier = reached.write(spark.createDataFrame([(source, 0)], "asin string, hops int"), 0)
    while not frontier.isEmpty():
        hops = frontier.first()["hops"] + 1
        sources = frontier.select(F.col("asin").alias("src"))
        near = links.join(sources, "src").select(F.col("dst").alias("asin")).distinct()
        new = near.join(reached.all().select("asin"), "asin", "left_anti").withColumn("hops", F.lit(hops))
        frontier = reached.write(new, hops)
    return reached.all().select("asin", F.col("hops").cast("int").alias("hops"))


def better_selling_closure(edges: DataFrame, products: DataFrame) -> DataFrame:
    """For every ranked product, all products reachable by steps to strictly better ranks.

    A step follows a link from a ranked product to a ranked product with a
    smaller sales rank, so chains cannot loop. The closure is built by path
    doubling: each round joins the pairs first found in the previous round
    with every known pair on either side, so after round ``i`` all chains of
    up to 2^i steps are known and the rounds grow with the logarithm of the
    longest chain. The result counts the distinct reached products and names
    the best of them (smallest rank, ties by asin).
    """
    spark = edges.sparkSession
    ranked = products.where(is_ranked("salesrank")).select("asin", "salesrank")
    links = directed_links(edges)
    src = ranked.select(F.col("asin").alias("src"), F.col("salesrank").alias("src_rank"))
    dst = ranked.select(F.col("asin").alias("dst"), F.col("salesrank").alias("dst_rank"))
    steps = links.join(src, "src").join(dst, "dst").where(F.col("dst_rank") < F.col("src_rank"))
    found = Rounds(spark, "closure-pairs")
    delta = found.write(
        steps.select(F.col("src").alias("asin"), F.col("dst").alias("reached"), F.col("dst_rank").alias("rank")), 0
    )
    for round_no in itertools.count(1):
        known = found.all().select("asin", "reached", "rank")
        left = delta.select("asin", F.col("reached").alias("mid"))
        right = known.select(F.col("asin").alias("mid"), "reached", "rank")
        ahead = left.join(right, "mid").select("asin", "reached", "rank")
        before = known.select("asin", F.col("reached").alias("mid")).join(
            delta.select(F.col("asin").alias("mid"), "reached", "rank"), "mid"
        ).select("asin", "reached", "rank")
        extended = (
            ahead.unionByName(before).distinct().join(known.select("asin", "reached"), ["asin", "reached"], "left_anti")
        )
        delta = found.write(extended, round_no)
        if delta.isEmpty():
            break
    pairs = found.all()
    return pairs.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reachable"),
        F.min(F.struct("rank", "reached")).alias("best"),
    ).select("asin", "reachable", F.col("best.reached").alias("best_asin"), F.col("best.rank").alias("best_salesrank"))


def similar_components_by_group(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components using only links between two products of the same group.

    Nodes are the products with a group; a component never crosses groups, so
    its smallest asin names a cluster of substitutes inside one group.
    """
    grouped = products.where(F.col("product_group").isNotNull()).select("asin", "product_group")
    src = grouped.select(F.col("asin"), F.col("product_group").alias("g1"))
    dst = grouped.select(F.col("asin").alias("similar_asin"), F.col("product_group").alias("g2"))
    inside = materialize(
        edges.select("asin", "similar_asin")
        .join(src, "asin")
        .join(dst, "similar_asin")
        .where(F.col("g1") == F.col("g2"))
        .select("asin", "similar_asin"),
        "links-in-groups",
    )
    components = similar_components(grouped.select("asin"), inside)
    return components.join(grouped, "asin").select("asin", "product_group", "component", "component_size")


def similar_core_numbers(products: DataFrame, edges: DataFrame) -> DataFrame:
    """The core number of every product: the greatest k for which it lies in a part of the graph where all have k neighbours.

    Links count in either direction, once. Every node starts with its number of
    neighbours and is lowered, round by round, to the greatest h for which h of
    its neighbours stand at h or more; where nothing changes, these are the core
    numbers. A node's neighbours are counted by their value, cut off at its own,
    before they meet, so a product that thousands list is a few rows.
    """
    links = directed_links(edges)
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    nodes, both = numbered_graph(graph_nodes(products, edges), both)
    values = Rounds(edges.sparkSession, "core-values")
    current = values.write(both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("core"), F.lit(True).alias("changed")), 0)
    downward = Window.partitionBy("node").orderBy(F.desc("value"))
    for round_no in itertools.count(1):
        if current.where("changed").isEmpty():
            break
        near = both.join(current.select(F.col("node").alias("dst"), F.col("core").alias("near")), "dst")
        own = near.join(current.select(F.col("node").alias("src"), "core"), "src")
        counted = own.groupBy(F.col("src").alias("node"), "core", F.least("near", "core").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        reached = counted.withColumn("h", F.least("value", F.sum("n").over(downward))).groupBy("node", "core").agg(F.max("h").alias("h"))
        current = values.write(reached.select("node", F.col("h").alias("core"), (F.col("h") < F.col("core")).alias("changed")), round_no)
        values.drop(round_no - 1)
    return nodes.join(current.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("node").alias("asin"), F.coalesce("core", F.lit(0)).cast("int").alias("core_number"))
