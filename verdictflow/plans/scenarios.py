"""What would have been decided under other conditions: each query takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import MICROS
from verdictflow.operators import moderation as M
from verdictflow.operators import verification as V
from verdictflow.plans.flows import Flows


def deadline_what_if(spark: SparkSession, folder: str, waits_s: Sequence[int] = params.TRIAL_WAITS_S) -> DataFrame:
    """How many verifications and reports end in each status if peers and owners get ``waits_s`` seconds to answer.

    ``changed`` counts those that end differently under the usual waiting time.
    """
    f = Flows(spark, folder)
    longest = max(*waits_s, params.PEER_TIMEOUT_S, params.OBJECTION_WINDOW_S)
    answers = V.first_verdict_per_peer(V.correlate_verdicts(V.normalize_verdicts(f.tables.peer_verdicts, distinct=False), f.cases, longest))
    triaged = M.triage_reports(f.valid_reports, f.task_completions, longest)
    reviewed = M.resolve_objections(M.objection_window(triaged, f.objections, f.as_of), f.task_completions)
    cases = V.outcomes_by_wait(f.cases, answers, waits_s, f.as_of).withColumn("flow", F.lit("verification"))
    reports = M.decisions_by_wait(reviewed, waits_s, f.as_of).withColumn("flow", F.lit("report"))
    micros = (F.unix_micros("decided_at") - F.unix_micros("ts")).cast("decimal(20,0)")  # adds up exactly in any order
    return cases.unionByName(reports).groupBy("flow", "wait_s", "status").agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("status") != F.col("usual")).alias("changed"),
        (F.sum(micros).cast("double") / F.count(micros) / MICROS).alias("mean_s"),
    )


def simulated_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes of the cases in automatic mode, as if simulated peers and owners had answered them."""
    f = Flows(spark, folder)
    requests = V.valid_requests(V.normalize_verifications(f.tables.verification_requests, delays=True))
    cases = V.check_registration(requests.where(F.col("peer_mode") != "manual"), f.users)
    simulated = V.simulated_verdicts(cases)
    answers = V.normalize_verdicts(f.tables.peer_verdicts, distinct=False).select(*simulated.columns).unionByName(simulated)
    outcomes = V.verification_outcomes(cases, V.first_verdict_per_peer(V.correlate_verdicts(answers, cases)), f.as_of)
    verified = outcomes.join(cases.select("verification_id", "peer_mode"), "verification_id").select(
        F.lit("verification").alias("kind"), F.col("verification_id").alias("id"), F.col("peer_mode").alias("mode"), "status", "decided_at"
    )
    reports = M.validate_reports(f.tables.reports, delays=True).where(F.col("error").isNull() & (F.col("objection_mode") == "auto-object"))
    triaged = M.triage_reports(reports, f.task_completions)
    objections = f.objections.select("report_id", "ts", "seq").unionByName(M.simulated_objections(triaged, reports))
    decided = M.decide_reports(M.resolve_objections(M.objection_window(triaged, objections, f.as_of), f.task_completions))
    moderated = decided.select(F.lit("report").alias("kind"), F.col("report_id").alias("id"), F.lit("auto-object").alias("mode"), "status", "decided_at")
    return verified.unionByName(moderated)
