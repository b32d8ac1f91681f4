"""Wallet clusters: wallets linked by acting on the same names.

Two wallets are linked when both sent an event on one name; clusters are the
connected groups of that relation. Instead of emitting the pairs of wallets
of each name (quadratic in a popular name's senders), each wallet of a name is
linked with the smallest one. The connected components of these links are found
with the large-star / small-star algorithm (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014). Edges point from a larger node to
a smaller one. A large-star step attaches each node's larger neighbours to
its smallest neighbour, a small-star step attaches a node and its smaller
neighbours to its smallest neighbour. Both steps keep the components and
end, after O(log^2 n) rounds, in one star per component whose centre is the
component's smallest node.

Every step is a grouped minimum (partially aggregated on the map side) and
a join of edges to one row per node, so a name with very many senders or a
wallet with very many names never lands whole in one task; adaptive
execution splits the skewed join partitions of a large star's centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow import config
from leaseflow.session import checkpoint_root, write_scratch


def wallet_name_edges(events: DataFrame, max_names: int = config.BULK_SENDER_NAMES) -> DataFrame:
    """Distinct (wallet, name_id) pairs, leaving out bulk senders.

    A bulk sender is a wallet with events on more than ``max_names``
    distinct names.
    """
    pairs = events.where(F.col("wallet").isNotNull()).select("wallet", "name_id").distinct()
    counts = pairs.groupBy("wallet").agg(F.count(F.lit(1)).alias("_names"))
    keep = counts.where(F.col("_names") <= max_names).select("wallet")
    return pairs.join(keep, "wallet")


def wallet_links(pairs: DataFrame) -> DataFrame:
    """Links each wallet of a name with the smallest one, as (child, parent) rows.

    They connect the same wallets as all pairs would, and a name that only one
    wallet acted on, as most are, adds none.
    """
    first = pairs.groupBy("name_id").agg(F.min("wallet").alias("parent"))
    links = pairs.join(first, "name_id").where(F.col("wallet") > F.col("parent"))
    return links.select(F.col("wallet").alias("child"), "parent").distinct()


def _smallest_parent(edges: DataFrame) -> DataFrame:
    """Per node with a smaller neighbour: the smallest such neighbour."""
    return edges.groupBy("child").agg(F.min("parent").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attaches every larger neighbour of a node to the node's smallest
    neighbour (or to the node itself when it has no smaller one)."""
    low = _smallest_parent(edges).withColumnRenamed("child", "parent")
    return (
        edges.join(low, "parent", "left")
        .select("child", F.coalesce(F.col("low"), F.col("parent")).alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attaches a node and all its smaller neighbours to its smallest
    neighbour."""
    low = _smallest_parent(edges)
    moved = (
        edges.join(low, "child")
        .where(F.col("parent") != F.col("low"))
        .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    )
    return moved.unionByName(low.select("child", F.col("low").alias("parent"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child has exactly one parent and no parent is itself
    a child: each component is then a star around its smallest node."""
    parents = edges.groupBy("child").agg(F.count(F.lit(1)).alias("k"))
    if parents.where(F.col("k") > 1).limit(1).count():
        return False
    inner = edges.join(parents.select(F.col("child").alias("parent")), "parent", "left_semi")
    return inner.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """One row (child, parent) per node but the smallest of its component,
    which is the parent.

    ``edges`` holds (child, parent) rows with child > parent, in any order
    and with repeats. They are checkpointed to the shared folder every round,
    so the plan never grows with the number of rounds and a lost executor
    only recomputes the current round. ``max_rounds`` only guards against a
    fault: the algorithm needs O(log^2 n) rounds, and reaching the guard
    raises rather than returning partial components.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("child", "parent").distinct().checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).checkpoint()
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def wallet_clusters(events: DataFrame, max_names: int = config.BULK_SENDER_NAMES) -> DataFrame:
    """One row per non-bulk wallet: its cluster (smallest wallet bytes in it)
    and the cluster's size."""
    pairs = write_scratch(wallet_name_edges(events, max_names), "wallet-names")
    edges = connected_components(wallet_links(pairs))
    wallets = pairs.select("wallet").distinct()
    labels = wallets.join(edges.withColumnRenamed("child", "wallet"), "wallet", "left").select(
        "wallet", F.coalesce("parent", "wallet").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("wallet", "cluster_id", "cluster_size")
