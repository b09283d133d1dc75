"""Iterative graph algorithms on edge DataFrames.

Both loops keep the graph as DataFrames, join labels or ranks along edges and
aggregate per node, so work is spread by node and edge.  Lineage is cut with
``checkpoint()`` (reliable, in the session's checkpoint folder) so long loops
neither grow their plans nor recompute earlier rounds after a lost executor.
Convergence checks collect one number per round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depwatch.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph ``edges`` (columns ``a``, ``b``; one orderable type).

    Returns one row per node that has an edge to another node: ``node`` and
    ``component``, the smallest node reachable.  Self-loops, repeated and
    null-ended edges add nothing.

    Each round hooks every node to the neighbour (or itself) of the lowest
    random rank and contracts the graph along these hooks, so the expected
    number of nodes shrinks by a constant factor and a chain of n nodes needs
    O(log n) rounds.  Rounds go on until no edge is left.  All joins are merged:
    broadcasts of many rounds would add up in the driver's memory.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    hops: list[DataFrame] = []
    while not links.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.lit(len(hops)), c).alias("rank"), F.col(c).alias("node"))
        ends = links.select(ranked("a").alias("x"), ranked("b").alias("y"))
        both = ends.unionByName(ends.select(F.col("y").alias("x"), F.col("x").alias("y")))
        hop = (both.groupBy("x").agg(F.min("y").alias("low"))
               .select(F.col("x.node").alias("node"), F.least("x", "low")["node"].alias("parent")).checkpoint())
        hops.append(hop)
        links = (links.join(hop.select(F.col("node").alias("a"), F.col("parent").alias("pa")).hint("merge"), "a")
                 .join(hop.select(F.col("node").alias("b"), F.col("parent").alias("pb")).hint("merge"), "b")
                 .where(F.col("pa") != F.col("pb"))
                 .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint())
    if not hops:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hops[-1].select("node", F.col("parent").alias("root"))
    for hop in reversed(hops[:-1]):
        later = roots.select(F.col("node").alias("parent"), "root")
        roots = hop.join(later.hint("merge"), "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    roots = roots.checkpoint()
    names = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return roots.join(names.hint("merge"), "root").select("node", F.col("smallest").alias("component"))


def bipartite_components(edges: DataFrame, left_nodes: DataFrame,
                         right_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Connected components of a bipartite graph, labelled by the smallest left node in each.

    ``edges`` has ``left`` and ``right``; ``left_nodes`` has ``left``,
    ``right_nodes`` has ``right``.  Returns (left labels, right labels), each
    with ``label`` (null for a right node that touches no left node).
    """
    # Left nodes sort before right ones, so the smallest node of a component is its smallest left node.
    side = lambda kind, name: F.struct(F.lit(kind).alias("side"), F.col(name).alias("name"))
    found = connected_components(edges.select(side(0, "left").alias("a"), side(1, "right").alias("b"))).checkpoint()
    labels = lambda kind, name: (found.where(F.col("node.side") == kind)
                                 .select(F.col("node.name").alias(name), F.col("component.name").alias("label")))
    left = (left_nodes.select("left").distinct().join(labels(0, "left").hint("merge"), "left", "left")
            .select("left", F.coalesce("label", "left").alias("label")))
    right = right_nodes.select("right").distinct().join(labels(1, "right").hint("merge"), "right", "left")
    return left, right


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-13,
             checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank with uniform teleport; a dangling node's rank is spread over all nodes.

    ``edges`` has ``src``, ``dst`` and positive ``weight``; ``nodes`` has
    ``node``.  With dangling rank spread uniformly, the fixed point is
    r = s (I - d M^T)^-1 (1/N) 1 for a scalar s, so it is the solution p of
    p = 1/N + d M^T p scaled to sum 1.  The rounds p <- 1/N + d M^T p stop
    when the largest change is below ``tolerance`` (relative to the sum); on a
    graph without cycles they are exact after the longest path.  An empty graph has no ranks.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    base = 1.0 / n
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = (edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
             .checkpoint())
    scores = nodes.withColumn("p", F.lit(base)).checkpoint()
    for round_no in count(1):
        flow = (links.join(scores.select(F.col("node").alias("src"), "p"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("share")).alias("inflow")))
        updated = scores.join(flow, "node", "left").select(
            "node", F.col("p").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("p"))
        updated = updated.checkpoint() if round_no % checkpoint_every == 0 else updated.cache()
        change, total = updated.agg(F.max(F.abs(F.col("p") - F.col("old"))), F.sum("p")).first()
        scores.unpersist()
        scores = updated
        if change <= tolerance * total:
            break
    total = scores.agg(F.sum("p")).first()[0]
    return scores.select("node", (F.col("p") / F.lit(total)).alias("rank"))
