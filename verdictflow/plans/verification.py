"""Verification queries: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import seconds_between, utc_day
from verdictflow.functions.storage import materialize
from verdictflow.operators import verification as V
from verdictflow.operators.weighing import weigh_votes
from verdictflow.plans.flows import Flows
from verdictflow.sources.outputs import Outputs, default_folder


def normalize_verifications(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct request with defaults applied; invalid ones carry an error."""
    return Flows(spark, folder).normalized_requests


def normalize_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed peer verdicts with peer ids, coerced approvals and reasons."""
    return Flows(spark, folder).verdicts


def check_registration(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid request's user was registered at request time."""
    return Flows(spark, folder).cases.select("verification_id", "user_id", "ts", "registered_at", "registered")


def correlate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each verdict attached to its case, labelled by where it fell."""
    return Flows(spark, folder).correlated_verdicts.select(
        "seq", "verification_id", "peer_id", "approved", "ts", "disposition"
    )


def first_verdict_per_peer(spark: SparkSession, folder: str) -> DataFrame:
    """Each peer's first in-window verdict per case."""
    return Flows(spark, folder).first_verdicts.select("verification_id", "peer_id", "approved", "ts", "seq")


def tally_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted approvals and rejections per case, with peers in answer order."""
    return V.tally_verdicts(Flows(spark, folder).first_verdicts)


def quorum_decision(spark: SparkSession, folder: str) -> DataFrame:
    """The deciding verdict of each decided case."""
    return Flows(spark, folder).quorum


def verification_outcomes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One outcome row per valid verification request.

    The outcomes, the issued signatures as registry writes and the invalid
    requests with their error are written together, as the `Outputs` tables
    ``outcomes``, ``signature_writes`` and ``rejected``.
    """
    f = Flows(spark, folder)
    decided = materialize(f.verification_outcomes)
    rejected = f.normalized_requests.where(F.col("error").isNotNull())
    outputs = Outputs(spark, output or default_folder(spark, "verifications", folder))
    tables = {"outcomes": decided.select(*V.OUTCOME_COLUMNS), "signature_writes": V.signature_writes(decided), "rejected": rejected}
    outputs.commit(f.as_of.isoformat(), tables)
    return outputs.read("outcomes", f.as_of.isoformat())


def verification_sla_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per day and requested peer count, and how many of them nearly or quite ran out of time."""
    f = Flows(spark, folder)
    return V.sla_breaches(f.verification_outcomes.join(f.cases.select("verification_id", "requested_peer_count"), "verification_id"), utc_day("ts"))


def reweigh_decisions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """A second opinion on each case from peers weighed by their agreement with others.

    The peers' final weights are written as the `Outputs` table ``peer_weights``.
    """
    f = Flows(spark, folder)
    support, weights = weigh_votes(f.first_verdicts.where(~F.col("anonymous")))
    outputs = Outputs(spark, output or default_folder(spark, "peer-weights", folder))
    outputs.commit(f.as_of.isoformat(), {"peer_weights": weights})
    return support.join(f.quorum.select("verification_id", "decision"), "verification_id", "left")


def retry_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Each send of each request with its start, deadline and result."""
    return V.retry_attempts(Flows(spark, folder).verification_outcomes)


def assign_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Peers peer-1 .. peer-N of every eligible request."""
    return V.assign_peers(Flows(spark, folder).cases)


def internal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Internal check of every peer-approved case."""
    f = Flows(spark, folder)
    return V.internal_check(f.quorum, f.cases)


def sign_content(spark: SparkSession, folder: str) -> DataFrame:
    """Signature id and hash of every verified case."""
    return V.sign_content(Flows(spark, folder).verification_outcomes)


def verification_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Requester notifications of finished cases."""
    return V.verification_notifications(Flows(spark, folder).verification_outcomes)


def verification_status_as_of(spark: SparkSession, folder: str, as_of=params.HISTORICAL_AS_OF) -> DataFrame:
    """Every case's status as it stood at ``as_of``, from events known then."""
    f = Flows(spark, folder, as_of=as_of, known_until=as_of)
    out = V.verification_outcomes(f.cases, f.first_verdicts, as_of, count_open_sends=True)
    return out.select("verification_id", "status", "decided_at", "attempts", "approved_count")


def verification_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per request day and final status; invalid requests as 'invalid'."""
    f = Flows(spark, folder)
    valid = f.verification_outcomes.select("ts", "status")
    invalid = f.normalized_requests.where(F.col("error").isNotNull()).select("ts", F.lit("invalid").alias("status"))
    rows = valid.unionByName(invalid)
    return rows.groupBy(utc_day("ts").alias("day"), "status").agg(F.count(F.lit(1)).alias("cases"))


def decision_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 request-to-decision latency per day and status."""
    o = Flows(spark, folder).verification_outcomes
    rows = o.where(F.col("decided_at").isNotNull() & (F.col("status") != "rejected-unregistered")).select(
        utc_day("ts").alias("day"), "status", seconds_between(F.col("ts"), F.col("decided_at")).alias("latency_s")
    )
    q = F.percentile_approx("latency_s", [0.5, 0.95, 0.99], 10000)
    agg = rows.groupBy("day", "status").agg(F.count(F.lit(1)).alias("cases"), q.alias("q"))
    return agg.select(
        "day", "status", "cases",
        F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"),
    )


def peer_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How often each named peer's counted verdicts agreed with the case decision."""
    f = Flows(spark, folder)
    rows = f.first_verdicts.where(~F.col("anonymous")).join(
        f.quorum.select("verification_id", "decision"), "verification_id"
    )
    agree = F.col("approved") == (F.col("decision") == "approved")
    agg = rows.groupBy("peer_id").agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("approved")).alias("approvals"),
        F.count_if(agree).alias("agreements"),
    )
    return agg.withColumn("agreement_rate", F.col("agreements") / F.col("verdicts"))
