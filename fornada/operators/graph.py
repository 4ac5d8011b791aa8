"""Connected components of "shares a value" relations, as DataFrame iterations.

Accounts are linked when they share a value (a phone number), and links
chain. Instead of emitting every pair of accounts that share a value, each
value links its accounts to the smallest one of them (a star), so the edge
count is linear in the input. Components are then found by min-label
propagation with pointer jumping:

* each node takes the smallest label among itself and its neighbours;
* each node then takes the label of its label (pointer jumping), which
  halves chain lengths and makes the iteration count logarithmic in
  practice.

Every iteration is an aggregation with a partial phase plus joins on the
node key (adaptive execution splits a skewed hub). Labels are checkpointed
under the session's checkpoint folder each round to cut the lineage, and
the loop stops when no label changes; it fails rather than return partial
components if ``max_iterations`` is reached.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.session import ensure_rdd_checkpoint_dir


class NotConverged(RuntimeError):
    """Label propagation did not settle within the allowed rounds."""


def star_edges(df: DataFrame, node: str, value: str) -> DataFrame:
    """Edges (src, dst) linking each node to the smallest node sharing a value."""
    pairs = df.filter(F.col(node).isNotNull() & F.col(value).isNotNull()).select(
        F.col(node).alias("n"), F.col(value).alias("v")
    ).distinct()
    centre = pairs.groupBy("v").agg(F.min("n").alias("c"))
    return pairs.join(centre, "v").filter(F.col("n") != F.col("c")).select(
        F.col("n").alias("src"), F.col("c").alias("dst")
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 60) -> DataFrame:
    """(node, label): label is the smallest node of the node's component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected). Node values must be comparable (strings compare as text).
    """
    spark = nodes.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    # read every round, so written once instead of recomputed from the input
    both_ways = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_iterations):
        neighbour = both_ways.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("label").alias("nbr"))
        # used twice by the pointer-jumping self-join, so kept for the round
        step = labels.join(neighbour, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nbr"), F.col("label"))).alias("label")
        ).persist(StorageLevel.MEMORY_AND_DISK)
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.coalesce(F.col("b.label"), F.col("a.label")).alias("label")
        ).checkpoint()
        step.unpersist()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
    raise NotConverged(f"components not settled after {max_iterations} rounds")


def link_by_shared_value(df: DataFrame, node: str, value: str, max_iterations: int = 60) -> DataFrame:
    """Per distinct non-null ``node``: ``group_id`` (smallest linked node) and ``group_size``."""
    nodes = df.filter(F.col(node).isNotNull()).select(F.col(node).alias("node"))
    labels = connected_components(nodes, star_edges(df, node, value), max_iterations)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(node), F.col("label").alias("group_id"), "group_size"
    )
