"""Continuous registration decisions.

Sign-ups and ``verify-user`` completions arrive as two streams keyed by user
id.  A user's decision is its first check by (ts, seq), in whatever order the
rows arrive; it is written once the user has a valid sign-up too.  An earlier
check that arrives later replaces the decision.  Waiting users stay in state
without expiry.  The state is a streaming aggregation, so no user costs a call
to Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.streaming import state as S
from verdictflow.streaming.common import append_changes, run_folder, table_stream
from verdictflow.streaming.timed import state_on_disk

RESULT_SCHEMA = "user_id string, status string, decided_us long"


def registration_events(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """Valid sign-ups and background checks as one keyed event stream."""
    us = F.unix_micros("ts").alias("us")
    valid = requests.where(F.col("username") != "")
    checks = completions.where(F.col("form") == params.FORM_VERIFY_USER)
    return valid.select(F.col("user_id").alias("key"), F.lit("request").alias("kind"), us, "seq", F.lit(None).cast("boolean").alias("decision")).unionByName(
        checks.select(F.col("case_id").alias("key"), F.lit("check").alias("kind"), us, "seq", "decision")
    )


def decide(events: DataFrame) -> DataFrame:
    """The decision of every user with a valid sign-up and a check: that of the first check."""
    check = F.when(F.col("kind") == "check", F.struct("us", "seq", "decision"))
    users = events.groupBy("key").agg(F.max(F.col("kind") == "request").alias("asked"), F.min(check).alias("check"))
    decision = F.col("check.decision")
    status = F.when(decision, "registered").when(~decision, "rejected").otherwise("pending")
    return users.where("asked and check is not null").select(
        F.col("key").alias("user_id"), status.alias("status"), F.when(decision.isNotNull(), F.col("check.us")).alias("decided_us")
    )


def run(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None) -> str:
    """Process the rows available in ``folder``; return the run folder.

    Running again with the same ``run_dir`` resumes from its checkpoint.
    """
    run_dir = run_dir or run_folder(spark, "registrations")
    events = registration_events(
        table_stream(spark, folder, "registration_requests", max_files),
        table_stream(spark, folder, "task_completions", max_files),
    )
    with state_on_disk(spark):
        append_changes(f"{run_dir}/sink", f"{run_dir}/checkpoint", decide(events))
    return run_dir


def decision_stream(spark: SparkSession, run_dir: str) -> DataFrame:
    """Decisions as they are written, for streams that build on them; later versions replace earlier ones."""
    return spark.readStream.schema(f"{RESULT_SCHEMA}, version long").parquet(f"{run_dir}/sink")


def read_decisions(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current decision of every decided user."""
    results = spark.read.schema(f"{RESULT_SCHEMA}, version long").parquet(f"{run_dir}/sink")
    return S.latest(results, "user_id").where(F.col("status") != "pending").select(
        "user_id", "status", F.timestamp_micros("decided_us").alias("decided_at")
    )


def stream_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registration decisions produced by the stream, read back from its sink."""
    return read_decisions(spark, run(spark, folder))
