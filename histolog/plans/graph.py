"""Graph views of the process: reachability between steps and teams of users.

Both are iterative DataFrame jobs: each round is a join and an aggregation, and
the loop ends when a round changes nothing.  Lineage is cut every few rounds
with ``checkpoint()`` (into the session's checkpoint folder) so plans stay small.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog.session import materialize

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return materialize(df, "graph_round")
    return df


def reachability(edges: DataFrame, src: list[str], dst: list[str]) -> DataFrame:
    """All pairs (a, b) with b reachable from a over one or more edges, with the fewest hops.

    Breadth-first from every node at once: round k adds the pairs first reached
    with k hops.  ``src`` and ``dst`` name the node columns of an edge.
    """
    e = edges.select(*[F.col(s).alias(f"a{i}") for i, s in enumerate(src)], *[F.col(d).alias(f"b{i}") for i, d in enumerate(dst)]).distinct()
    e = materialize(e, "graph_edges")
    n = len(src)
    a = [f"a{i}" for i in range(n)]
    b = [f"b{i}" for i in range(n)]
    known = e.withColumn("hops", F.lit(1))
    frontier = e
    for k in itertools.count(2):
        step = frontier.alias("f").join(
            e.alias("e"), [F.col(f"f.b{i}").eqNullSafe(F.col(f"e.a{i}")) for i in range(n)], "inner"
        ).select(*[F.col(f"f.a{i}").alias(f"a{i}") for i in range(n)], *[F.col(f"e.b{i}").alias(f"b{i}") for i in range(n)]).distinct()
        new = step.join(known, [step[c].eqNullSafe(known[c]) for c in a + b], "left_anti")
        new = _cut(new, k).persist()
        if new.isEmpty():
            new.unpersist()
            break
        known = _cut(known.unionByName(new.withColumn("hops", F.lit(k))), k)
        frontier = new
    return known.select(*[F.col(f"a{i}").alias(s) for i, s in enumerate(src)], *[F.col(f"b{i}").alias(d) for i, d in enumerate(dst)], F.col("hops").cast("int"))


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, root)`` for every node of an undirected graph; the root is the component's smallest node.

    Alternates two steps until the edges stop changing: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  A chain of n
    nodes folds in about log n rounds, the number of edges never grows, and no
    node's neighbours are gathered in one place.  Edges with a null end are ignored.
    """
    given = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    given = materialize(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "graph_edges")
    e, before = given.where("u > v"), None
    while True:
        state = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = materialize(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "graph_round")
    nodes = given.select(F.col("u").alias("node")).unionByName(given.select(F.col("v").alias("node"))).distinct()
    return nodes.join(e.withColumnRenamed("u", "node"), "node", "left").select("node", F.coalesce("v", "node").alias("root"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per node: the smallest node id of its connected component and the component size."""
    labels = component_roots(edges, left, right)
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "root").select("node", F.col("root").alias("component"), "component_size")
