"""Connected components by contraction, and profiles clustered by shared advertising ids.

Each round every node joins the neighbour (or itself) that a hash, drawn anew per
round, puts first.  Nodes that joined the same one become a single node, repeated
edges are dropped, and the next round works on the smaller graph.  Whatever the
order of the ids along a chain, about half the nodes or more go in each round, so
the number of rounds grows with the logarithm of the longest chain and needs no
limit.  Once few links are left, whose number is bounded whatever the input, one
task joins them at once: a round costs some ten jobs, however small its graph.
The rounds' choices are then followed backwards, smallest graph first.

Every step is a join or a ``min`` that combines on the map side.  Tables are
checkpointed before they are joined: a lost executor costs a round at most, and
both sides of each join are dealt anew, so adaptive execution can split a hot node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idledger.session import shared_dir

# Up to this many links are joined by one task; about as many bytes as a small broadcast.
FEW_LINKS = 100_000


def _joined_at_once() -> Callable[[Iterator], Iterator]:
    """Maps all links ``(a, b)`` of a small graph to ``(node, up)``, ``up`` being the same for linked nodes."""
    def run(batches):
        import pyarrow as pa

        up, kind = {}, None

        def top(x):
            while up.setdefault(x, x) != x:
                up[x] = up[up[x]]
                x = up[x]
            return x

        for batch in batches:
            kind = batch.schema.field(0).type
            for x, y in zip(*(column.to_pylist() for column in batch.columns)):
                x, y = top(x), top(y)
                up[max(x, y)] = min(x, y)
        if up:
            nodes = list(up)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], ["node", "up"])
    return run


def connected_components(links: DataFrame, a: str = "a", b: str = "b", few_links: int = FEW_LINKS) -> DataFrame:
    """``(node, label)`` for every node that has a link: ``label`` is the least node that links lead to.

    Links with a NULL end are left out; a node linked only to itself is its own component.
    Rounds go on until at most ``few_links`` are left.
    """
    shared_dir(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    first = ends.distinct().checkpoint()
    edges, steps = first.where("a != b"), []
    while (left := edges.count()) > few_links:
        def rank(node, turn=len(steps)):
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("at"), F.col(node).alias("id"))

        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        best = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        joined = best.select(F.col("a").alias("node"), F.least("best", rank("a"))["id"].alias("up")).checkpoint()
        steps.append(joined)
        ua, ub = (joined.select(F.col("node").alias(x), F.col("up").alias(f"u{x}")) for x in "ab")
        edges = (edges.join(ua, "a").join(ub, "b").where("ua != ub")
                 .select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b")).distinct().checkpoint())
    if left:
        node = first.schema["a"].dataType.simpleString()
        steps.append(edges.coalesce(1).mapInArrow(_joined_at_once(), f"node {node}, up {node}").checkpoint())
    alone = first.where("a = b").select(F.col("a").alias("node"))
    if not steps:
        return alone.select("node", F.col("node").alias("label"))
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("up"), F.col("up").alias("top"))
        labels = steps.pop().join(later, "up", "left").select("node", F.coalesce("top", "up").alias("up")).checkpoint()
    least = labels.groupBy("up").agg(F.min("node").alias("label")).checkpoint()
    linked = labels.join(least, "up").select("node", "label")
    return linked.union(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("label")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, label)``: ``label`` is the least node that shares a group with the node, directly or over others.

    ``edges`` has ``node`` (bigint) and ``group`` (any type).  Each group links its nodes to its least one,
    so a placeholder id held by a million profiles costs a million links, not a trillion pairs.
    """
    shared_dir(edges.sparkSession)
    e = edges.select("node", "group").where(F.col("node").isNotNull() & F.col("group").isNotNull()).distinct().checkpoint()
    least = e.groupBy("group").agg(F.min("node").alias("least")).checkpoint()
    return connected_components(e.join(least, "group"), "node", "least")


def clusters(edges: DataFrame) -> DataFrame:
    """``(node, cluster_id, cluster_size)`` for every node of ``edges``."""
    labels = components(edges).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).checkpoint()
    return labels.join(sizes, "label").select("node", F.col("label").alias("cluster_id"), "cluster_size")
