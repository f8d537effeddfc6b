"""User registration: sign-up requests decided by a human background check.

    pending ─ check passed → registered
            └ check failed → rejected

A user id is registered from the time of its first ``verify-user`` task
completion when that first decision is true.  Later completions never change
a decision; a null first decision leaves the user pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import exact_distinct, first_by, global_position

REJECTION_REASON = "Background check failed"


def validate_registrations(requests: DataFrame) -> DataFrame:
    """Accept sign-ups that carry a username; set the others apart with an error.

    A null or empty username is an error; a blank or padded one is kept as
    given.  Valid rows start ``pending`` and unregistered.
    """
    rows = exact_distinct(requests)
    error = F.when(F.col("username").isNull() | (F.col("username") == ""), F.lit("username required"))
    valid = error.isNull()
    return rows.select(
        "user_id",
        "username",
        F.when(valid, F.lit("pending")).alias("status"),
        F.when(valid, F.lit(False)).alias("registered"),
        "ts",
        "seq",
        error.alias("error"),
    )


def first_decisions(completions: DataFrame, form: str) -> DataFrame:
    """The first completion of one task form per case, by (ts, seq).

    Returns ``case_id, decision, decided_at, decision_seq``.  Exact
    repeats cannot change a first row, so they need no removal here.
    """
    done = completions.where(F.col("form") == form)
    first = first_by(done, ["case_id"], ["decision", "ts", "seq"])
    return first.select(
        "case_id", "decision", F.col("ts").alias("decided_at"), F.col("seq").alias("decision_seq")
    )


def registration_outcomes(requests: DataFrame, completions: DataFrame) -> DataFrame:
    """Decide each valid registration from its first background check."""
    users = validate_registrations(requests).where(F.col("error").isNull())
    checks = first_decisions(completions, params.FORM_VERIFY_USER)
    joined = users.join(checks, users.user_id == checks.case_id, "left")
    d = F.col("decision")
    status = F.when(d, F.lit("registered")).when(~d, F.lit("rejected")).otherwise(F.lit("pending"))
    return joined.select(
        "user_id",
        "username",
        status.alias("status"),
        F.coalesce(d, F.lit(False)).alias("registered"),
        F.when(d.isNotNull(), F.col("decided_at")).alias("decided_at"),
        F.when(~d, F.lit(REJECTION_REASON)).alias("rejection_reason"),
        F.col("ts").alias("requested_at"),
        F.col("seq").alias("request_seq"),
    )


def registration_events(outcomes: DataFrame) -> DataFrame:
    """One ``user-registered`` or ``user-rejected`` message per decided user."""
    decided = outcomes.where(F.col("status").isin("registered", "rejected"))
    return decided.select(
        F.when(F.col("status") == "registered", F.lit("user-registered")).otherwise(F.lit("user-rejected")).alias("topic"),
        F.col("user_id").alias("key"),
        F.to_json(F.struct(F.col("user_id").alias("userId")), {"ignoreNullFields": "false"}).alias("value"),
        F.col("decided_at").alias("ts"),
    )


def list_users(outcomes: DataFrame) -> DataFrame:
    """All valid users in sign-up order, with their position and the total."""
    ranked = global_position(outcomes, ["requested_at", "request_seq", "user_id"], "position", total="total")
    return ranked.select("user_id", "username", "status", "position", "total")


def lookup_users(user_ids: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Resolve user ids against the users table; unknown ids are marked."""
    ids = user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    found = outcomes.select("user_id", "status", "registered", F.lit(True).alias("found"))
    j = ids.join(found, "user_id", "left")
    return j.select(
        "user_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("status", F.lit("unknown")).alias("status"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )
