"""Peers and cases weighed against each other.

A case's support is the share of its peers' weight that approves.  A peer's
weight is how well its votes agree with that support over all its cases.  The two
are computed in turn.  Votes stay where they are; only one number per case and
per peer moves between the rounds, and each round's weights are written, so a
lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.storage import Scratch, materialize


def case_support(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Per case: its votes and the share of their weight that approves."""
    total = F.sum("weight")
    approving = F.sum(F.when(F.col("approved"), F.col("weight")).otherwise(0.0))
    return votes.join(weights, "peer_id").groupBy("verification_id").agg(F.count("*").alias("votes"), (approving / total).alias("support"))


def weigh_votes(votes: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """Support per case (``verification_id``, ``votes``, ``support``) and final weight per peer (``peer_id``, ``weight``).

    ``votes`` has one row per case and peer with ``approved``.  Every peer starts
    with weight 1; a weight is (1 + its credits) / (2 + its votes), where a vote
    is credited with the part of the support that agrees with it.
    """
    votes = materialize(votes.select("verification_id", "peer_id", "approved"))
    weights = votes.select("peer_id").distinct().withColumn("weight", F.lit(1.0))
    credit = F.when(F.col("approved"), F.col("support")).otherwise(1 - F.col("support"))
    used = None
    for _ in range(rounds):
        scratch = Scratch(votes.sparkSession)
        credited = votes.join(case_support(votes, weights), "verification_id")
        weights = scratch.keep(credited.groupBy("peer_id").agg(((1 + F.sum(credit)) / (2 + F.count("*"))).alias("weight")))
        if used:
            used.close()
        used = scratch
    return case_support(votes, weights), weights
