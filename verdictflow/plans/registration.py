"""Registration queries: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.operators import registration as R
from verdictflow.plans.flows import Flows
from verdictflow.sources.outputs import Outputs, default_folder


def validate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct sign-up; rows without a username carry an error."""
    return Flows(spark, folder).registrations


def registration_outcomes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each valid user's registration decision.

    The users, the events of decided users and the invalid sign-ups with their
    error are written together, as the `Outputs` tables ``users``, ``events`` and
    ``rejected``.
    """
    f = Flows(spark, folder)
    users = materialize(f.users)
    outputs = Outputs(spark, output or default_folder(spark, "registrations", folder))
    outputs.commit(f.as_of.isoformat(), {
        "users": users.select("user_id", "username", "status", "registered", "decided_at", "rejection_reason"),
        "events": R.registration_events(users),
        "rejected": f.registrations.where(F.col("error").isNotNull()),
    })
    return outputs.read("users", f.as_of.isoformat())


def registration_events(spark: SparkSession, folder: str) -> DataFrame:
    """user-registered / user-rejected messages of decided users."""
    return R.registration_events(Flows(spark, folder).users)


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    """All valid users in sign-up order with position and total."""
    return R.list_users(Flows(spark, folder).users)
