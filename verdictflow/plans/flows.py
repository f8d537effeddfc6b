"""Whole flows wired over one folder of event tables.

A flow object reads its tables once and exposes every intermediate result
as a lazily built DataFrame, so the query functions in this package share
one logical plan per flow instead of re-deriving the same stages by hand.
Operators that need fixed row ranges write an intermediate table when their
result is first asked for.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import ts_literal
from verdictflow.operators import attestation as A
from verdictflow.operators import moderation as M
from verdictflow.operators import registration as R
from verdictflow.operators import verification as V
from verdictflow.sources.tables import Tables


class Flows:
    """All flows over the tables of ``folder``.

    A deadline has passed if it is at or before ``as_of``.  Events of any date
    count, unless ``known_until`` names the last moment that is known.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of=params.AS_OF, known_until=None):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.known_until = known_until
        self.tables = Tables(spark, folder)

    def known(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        """The rows known at ``known_until``, or all."""
        return df.where(F.col(ts) <= ts_literal(self.known_until)) if self.known_until else df

    # registration ---------------------------------------------------------
    @cached_property
    def registration_requests(self) -> DataFrame:
        return self.known(self.tables.registration_requests)

    @cached_property
    def task_completions(self) -> DataFrame:
        return self.known(self.tables.task_completions)

    @cached_property
    def registrations(self) -> DataFrame:
        return R.validate_registrations(self.registration_requests)

    @cached_property
    def users(self) -> DataFrame:
        return R.registration_outcomes(self.registration_requests, self.task_completions)

    # verification ---------------------------------------------------------
    @cached_property
    def normalized_requests(self) -> DataFrame:
        return V.normalize_verifications(self.known(self.tables.verification_requests))

    @cached_property
    def cases(self) -> DataFrame:
        """Valid requests with the requester's registration at request time."""
        return V.check_registration(V.valid_requests(self.normalized_requests), self.users)

    @cached_property
    def verdicts(self) -> DataFrame:
        return V.normalize_verdicts(self.known(self.tables.peer_verdicts))

    @cached_property
    def correlated_verdicts(self) -> DataFrame:
        """One row per distinct verdict, labelled by where it fell."""
        return V.correlate_verdicts(self.verdicts, self.cases)

    @cached_property
    def first_verdicts(self) -> DataFrame:
        """Each peer's first in-window verdict.

        Picking a first row is a minimum, which exact repeats cannot change,
        so this path skips the repeat removal and its shuffle of every verdict.
        """
        raw = V.normalize_verdicts(self.known(self.tables.peer_verdicts), distinct=False)
        return V.first_verdict_per_peer(V.correlate_verdicts(raw, self.cases))

    @cached_property
    def quorum(self) -> DataFrame:
        return V.quorum_decision(self.first_verdicts)

    @cached_property
    def verification_outcomes(self) -> DataFrame:
        return V.verification_outcomes(self.cases, self.first_verdicts, self.as_of)

    # attestation ----------------------------------------------------------
    @cached_property
    def attestation_writes(self) -> DataFrame:
        return A.validate_attestations(self.known(self.tables.attestation_writes))

    @cached_property
    def valid_attestation_writes(self) -> DataFrame:
        return self.attestation_writes.where(F.col("error").isNull()).drop("error")

    @cached_property
    def invalidations(self) -> DataFrame:
        return A.validate_invalidations(self.known(self.tables.invalidations))

    @cached_property
    def valid_invalidations(self) -> DataFrame:
        return self.invalidations.where(F.col("error").isNull()).drop("error")

    @cached_property
    def signature_versions(self) -> DataFrame:
        return A.write_versions(self.valid_attestation_writes)

    @cached_property
    def invalidation_matches(self) -> DataFrame:
        return A.invalidate_attestations(self.signature_versions, self.valid_invalidations)

    @cached_property
    def attestation_registry(self) -> DataFrame:
        return A.attestation_registry(self.valid_attestation_writes, self.valid_invalidations)

    # moderation -----------------------------------------------------------
    @cached_property
    def validated_reports(self) -> DataFrame:
        return M.validate_reports(self.known(self.tables.reports))

    @cached_property
    def valid_reports(self) -> DataFrame:
        return self.validated_reports.where(F.col("error").isNull()).drop("error")

    @cached_property
    def objections(self) -> DataFrame:
        return self.known(self.tables.objections)

    @cached_property
    def triaged_reports(self) -> DataFrame:
        return M.triage_reports(self.valid_reports, self.task_completions)

    @cached_property
    def objection_window(self) -> DataFrame:
        return M.objection_window(self.triaged_reports, self.objections, self.as_of)

    @cached_property
    def resolved_objections(self) -> DataFrame:
        return M.resolve_objections(self.objection_window, self.task_completions)

    @cached_property
    def decided_reports(self) -> DataFrame:
        return M.decide_reports(self.resolved_objections)

    @cached_property
    def post_registry(self) -> DataFrame:
        return M.post_registry(self.decided_reports)

    @cached_property
    def report_targets(self) -> DataFrame:
        """Decided reports with their revocation selector and match count."""
        return M.deletion_targets(self.decided_reports, self.post_registry, self.signature_versions)

    @cached_property
    def report_outcomes(self) -> DataFrame:
        return M.report_outcomes(self.report_targets)
