"""Ranks the senders that register names for others.

Names that a sender registers for an owner make the owner pass on its rank to the sender.
A node without such senders passes its rank to all nodes alike. That share is the same
for all, so that it only scales the ranks: they are solved without it and then made to
add up to 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaseflow.session import write_scratch


def relayed_registrations(events: DataFrame, owners: DataFrame) -> DataFrame:
    """How many names each wallet registered for each other owner.

    ``owners`` has the receiver of each registration, as ``holders.hand_overs`` does."""
    sent = events.where("kind = 'register' and wallet is not null").select("evt_tx_hash", "evt_index", "wallet")
    given = owners.where("acquired = 'register'").select("evt_tx_hash", "evt_index", F.col("holder").alias("owner"))
    pairs = sent.join(given, ["evt_tx_hash", "evt_index"]).where("wallet <> owner")
    return pairs.groupBy("wallet", "owner").agg(F.count("*").alias("registrations"))


def relayer_rank(relayed: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """The rank of every wallet and owner; all ranks add up to 1.

    A node's rank is the sum over all chains of registrations that lead to it, shorter
    ones first. Each round follows them one step further and writes what is passed on,
    until that is less than ``precision`` of what each node starts with.
    """
    relayed = write_scratch(relayed, "relayed")
    sent = relayed.groupBy("wallet").agg(F.sum("registrations").alias("registrations"))
    owners = relayed.groupBy("owner").agg(F.sum("registrations").alias("all"))
    edges = write_scratch(relayed.join(owners, "owner").select("owner", "wallet", (damping * F.col("registrations") / F.col("all")).alias("share")), "relay-edges")
    nodes = relayed.select("wallet").union(relayed.select("owner")).distinct()
    terms = [write_scratch(nodes.withColumn("passed", F.lit(1.0)), "rank-terms")]
    while True:
        passed = terms[-1].withColumnRenamed("wallet", "owner").join(edges, "owner")
        step = write_scratch(passed.groupBy("wallet").agg(F.sum(F.col("passed") * F.col("share")).alias("passed")), "rank-terms")
        # No node of a chain passes on more than it gets.
        if step.where(F.col("passed") > precision).isEmpty():
            break
        terms.append(step)
    ranks = write_scratch(reduce(DataFrame.unionByName, terms).groupBy("wallet").agg(F.sum("passed").alias("rank")), "ranks")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.join(sent, "wallet", "left").select(
        "wallet", F.coalesce("registrations", F.lit(0)).alias("registrations"), (F.col("rank") / F.lit(total)).alias("rank")
    )
