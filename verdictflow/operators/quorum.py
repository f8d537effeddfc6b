"""Peer quorum with veto over ordered verdicts.

Within a case, verdicts are walked in ``(ts, seq)`` order: the first rejection
vetoes, and the k-th approval approves, whichever comes first.  The walk is a
running count of approvals over ranges of ``(case, ts, seq)``, so a flooded case
spreads over many tasks.  The deciding verdict is then the earliest row that is
a rejection or the k-th approval: a minimum, which combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.ranges import running_sum


def quorum_state(first_verdicts: DataFrame, parts: int | None = None) -> DataFrame:
    """Per case with counted verdicts: the deciding verdict and approvals up to it.

    ``first_verdicts``: verification_id, peer_id, approved, ts, seq, k — one
    row per (case, peer), ``k`` the case's required approvals.  They are written
    once, in ``parts`` ranges (by default the number of shuffle partitions).

    Returns verification_id, decision ('approved', 'rejected' or null),
    decided_at, deciding_peer_id, deciding_seq, approval_count (approvals up
    to and including the decision, or all approvals when undecided).
    """
    fv = first_verdicts.select(
        "verification_id", "peer_id", "approved", "ts", "seq", F.col("k").cast("long").alias("k"),
        F.col("approved").cast("long").alias("approval"),
    )
    walked = running_sum(fv, ["verification_id"], ["ts", "seq", "peer_id"], "approval", "approvals", parts)
    decides = ~F.col("approved") | (F.col("approvals") == F.col("k"))
    per_case = walked.groupBy("verification_id").agg(
        F.min(F.when(decides, F.struct("ts", "seq", "peer_id", "approved", "approvals"))).alias("first"),
        F.max("approvals").alias("all_approvals"),
    )
    return per_case.select(
        "verification_id",
        F.when(F.col("first.approved"), F.lit("approved")).when(~F.col("first.approved"), F.lit("rejected")).alias("decision"),
        F.col("first.ts").alias("decided_at"),
        F.col("first.peer_id").alias("deciding_peer_id"),
        F.col("first.seq").alias("deciding_seq"),
        F.coalesce("first.approvals", "all_approvals").cast("long").alias("approval_count"),
    )
