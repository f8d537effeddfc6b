"""Cross-flow audit queries: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import exact_distinct
from verdictflow.functions.storage import materialize
from verdictflow.operators import attestation as A
from verdictflow.operators import audit as AU
from verdictflow.operators import moderation as M
from verdictflow.operators import registration as R
from verdictflow.operators import verification as V
from verdictflow.plans.flows import Flows


def process_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration, verification and report case's states with time spent in each."""
    f = Flows(spark, folder)
    return AU.process_history(f.users, f.verification_outcomes, f.decided_reports)


def open_review_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Human review tasks still open, of all three kinds, with their age."""
    f = Flows(spark, folder)
    return AU.open_review_tasks(f.users, f.decided_reports, f.task_completions, f.as_of)


def user_trust_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user combining registration, verification and moderation history."""
    f = Flows(spark, folder)
    return AU.user_trust_profile(
        f.users, V.valid_requests(f.normalized_requests), f.verification_outcomes, f.valid_reports,
        f.report_outcomes, f.attestation_registry,
    )


def callback_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """Every verdict and objection labelled accepted, duplicate, early, late, no-wait, orphan or invalid."""
    f = Flows(spark, folder)
    verdicts = V.verdict_dispositions(f.correlated_verdicts, f.verification_outcomes, f.first_verdicts)
    objections = M.objection_dispositions(f.objections, f.objection_window)
    broken = exact_distinct(V.unreadable_verdicts(f.known(f.tables.peer_verdicts)))
    invalid = broken.select(F.lit("verdict").alias("source"), "seq", F.col("verification_id").alias("case_id"), "ts", F.lit("invalid").alias("disposition"))
    return verdicts.unionByName(invalid).unionByName(objections)


def content_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Everything that happened to each content URL, one row per event."""
    f = Flows(spark, folder)
    drift = A.detect_content_drift(f.attestation_registry, f.known(f.tables.content_snapshots, "fetched_at"))
    requests = V.valid_requests(f.normalized_requests)
    return AU.content_provenance(
        requests, materialize(f.verification_outcomes), f.valid_attestation_writes, f.invalidation_matches, f.valid_reports, f.decided_reports, drift
    )


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """User ids named by requests and reports, resolved against the users table."""
    f = Flows(spark, folder)
    ids = (
        V.valid_requests(f.normalized_requests).select("user_id")
        .unionByName(f.valid_reports.select(F.col("reporter_id").alias("user_id")))
        .unionByName(f.valid_reports.select(F.col("post_owner_id").alias("user_id")))
    )
    return R.lookup_users(ids, f.users)


def latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current record of every user, verification and report."""
    f = Flows(spark, folder)
    signed_up = f.registrations.where(F.col("error").isNull()).select("user_id", "username", "ts")
    checks = R.first_decisions(f.task_completions, params.FORM_VERIFY_USER)
    return AU.latest_state(signed_up, checks, f.verification_outcomes, f.decided_reports, f.objections)


def moderator_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Human task completions per moderator, form and day, with response times."""
    f = Flows(spark, folder)
    opened = (
        f.users.select(F.lit("verify-user").alias("form"), F.col("user_id").alias("case_id"), F.col("requested_at").alias("opened_at"))
        .unionByName(f.valid_reports.select(F.lit("check-report-valid").alias("form"), F.col("report_id").alias("case_id"),
                                            F.col("ts").alias("opened_at")))
        .unionByName(
            f.objection_window.where(F.col("effective_at").isNotNull()).select(
                F.lit("review-objection").alias("form"), F.col("report_id").alias("case_id"), F.col("effective_at").alias("opened_at")
            )
        )
    )
    return AU.moderator_workload(f.task_completions, opened)
