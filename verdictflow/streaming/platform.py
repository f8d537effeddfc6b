"""The whole platform live: from raw requests to events on the notification topics.

The registration stream feeds the verification stream; the report stream runs
beside them.  After each advance, `publish` compares the events that the current
decisions call for with those already sent, and commits the difference: new
events, and withdrawals of events whose decision a late row has changed.  An
event is therefore never lost or doubled, also if the job stops between the
streams and the commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.ids import derived_uuid
from verdictflow.operators import attestation as A
from verdictflow.operators import moderation as M
from verdictflow.operators import notifications as N
from verdictflow.operators import registration as R
from verdictflow.operators import verification as V
from verdictflow.sources.outputs import Outputs
from verdictflow.sources.tables import SCHEMAS
from verdictflow.streaming import registrations as SR
from verdictflow.streaming import reports as SRp
from verdictflow.streaming import verifications as SV
from verdictflow.streaming.common import append_to, run_folder, table_stream

EVENT_COLUMNS = ["topic", "key", "type", "recipient_id", "value", "ts"]


def wanted_events(spark: SparkSession, run_dir: str) -> DataFrame:
    """The events that the decisions of all streams call for at this moment."""
    cases = SV.read_outcomes(spark, f"{run_dir}/verifications")
    signature = F.when(F.col("status") == "verified", derived_uuid("sig", F.col("verification_id")))
    reports = SRp.read_decided(spark, f"{run_dir}/reports")
    writes = A.validate_attestations(spark.read.schema(SCHEMAS["attestation_writes"]).parquet(f"{run_dir}/writes"))
    versions = A.write_versions(writes.where(F.col("error").isNull()).drop("error"))
    events = N.event_outbox(
        R.registration_events(SR.read_decisions(spark, f"{run_dir}/verifications/registrations")),
        V.verification_notifications(cases.withColumn("signature_id", signature)),
        M.report_notifications(reports),
        M.moderation_events(M.deletion_targets(reports, M.post_registry(reports), versions)),
    )
    return N.with_recipients(events).select(*EVENT_COLUMNS)


def publish(spark: SparkSession, run_dir: str) -> None:
    """Commit what is new or withdrawn since the last commit, in folders by topic."""
    sink = Outputs(spark, f"{run_dir}/published")
    changes = wanted_events(spark, run_dir).withColumn("change", F.lit(1).cast("long"))
    sent = sink.read_all("events")
    if sent is not None:
        changes = changes.unionByName(sent.withColumn("change", -F.col("change")))
    changes = changes.groupBy(*EVENT_COLUMNS).agg(F.sum("change").alias("change")).where("change != 0")
    sink.commit(f"{len(sink.runs()):09d}", {"events": changes}, {"events": "topic"})


def run(spark: SparkSession, folder: str, run_dir: str | None = None, max_files: int | None = None, as_of=params.AS_OF) -> str:
    """Process the rows available in ``folder`` up to the time ``as_of`` and publish their events; return the run folder.

    Running again with the same ``run_dir`` resumes all streams.
    """
    run_dir = run_dir or run_folder(spark, "platform")
    SV.run(spark, folder, f"{run_dir}/verifications", max_files, as_of)
    SRp.run(spark, folder, f"{run_dir}/reports", max_files, as_of)
    append_to(f"{run_dir}/writes", f"{run_dir}/writes-checkpoint", table_stream(spark, folder, "attestation_writes", max_files))
    publish(spark, run_dir)
    return run_dir


def read_events(spark: SparkSession, run_dir: str) -> DataFrame:
    """The published events, without those withdrawn."""
    changes = Outputs(spark, f"{run_dir}/published").read_all("events")
    current = changes.groupBy(*EVENT_COLUMNS).agg(F.sum("change").alias("n")).where("n > 0")
    return current.select(*EVENT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("long"), F.col("n")))).select(*EVENT_COLUMNS)


def stream_platform(spark: SparkSession, folder: str) -> DataFrame:
    """All events that the live chain publishes."""
    return read_events(spark, run(spark, folder))


def stream_callback_dispositions(spark: SparkSession, folder: str) -> DataFrame:
    """The label of every verdict and objection, given while their cases are decided."""
    run_dir = run_folder(spark, "dispositions")
    verdicts = SV.read_dispositions(spark, SV.run(spark, folder, f"{run_dir}/verifications"))
    return verdicts.unionByName(SRp.read_dispositions(spark, SRp.run(spark, folder, f"{run_dir}/reports")))
