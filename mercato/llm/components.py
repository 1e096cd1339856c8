"""Connected components of an edge table by randomised contraction.

In every round each node points at the neighbour (or itself) with the smallest hash, both
ends of every edge are replaced by what they point at, and edges that became loops or
repeats go. The number of nodes with edges falls by a constant factor a round, however
long the paths are, so the rounds grow with the logarithm of the input. A node with very
many edges costs no more than others: its minimum is taken before the shuffle, and joins
on it can be split by adaptive execution. Only a yes or no (are edges left?) reaches
Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.sources.storage import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node that can be reached) for
    every node with an edge to another node.

    Edges have no direction; repeats, loops and edges with a null end are ignored, so a
    node without another end does not appear. An empty table gives an empty result.
    """
    work_root(edges.sparkSession)
    left = _clean(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    steps = []
    while not left.isEmpty():
        step = _point_at_smallest(left, seed=len(steps)).checkpoint()
        steps.append(step)
        left = _clean(
            left.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .select(F.col("a2").alias("a"), F.col("b2").alias("b"))
        ).checkpoint()
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[0]
    for step in steps[1:]:
        roots = roots.join(step.select(F.col("node").alias("to"), F.col("to").alias("next")), "to", "left").select(
            "node", F.coalesce("next", "to").alias("to"))
    return with_least(roots.checkpoint(), "to", "node", "component").select("node", "component")


def with_least(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the smallest ``value`` of the row's ``group``, which is never null.

    A group may hold most of the rows. Its minimum is taken before the shuffle, and the
    join looks it up by an expression, so that both sides are dealt anew for the join: only
    then can adaptive execution split a large group over several tasks.
    """
    least = rows.groupBy(group).agg(F.min(value).alias(name)).select(F.array(group).alias("_group"), name)
    return rows.join(least, F.array(group) == F.col("_group")).drop("_group")


def _clean(edges: DataFrame) -> DataFrame:
    """Each pair of different ends once, the smaller end first."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _point_at_smallest(edges: DataFrame, seed: int) -> DataFrame:
    """For each node the one with the smallest hash among itself and its neighbours."""

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), F.col(node)).alias("hash"), F.col(node).alias("node"))

    ends = edges.select(F.col("a").alias("node"), ranked("b").alias("other")).unionAll(
        edges.select(F.col("b").alias("node"), ranked("a").alias("other")))
    return ends.groupBy("node").agg(F.min("other").alias("other")).select(
        "node", F.least(F.col("other"), ranked("node"))["node"].alias("to"))
