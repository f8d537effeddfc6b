"""Content moderation: report → review → objection race → deletion or reprieve.

    pending-review ─ invalid → dismissed
                   └ awaiting-objection ─ deadline passes → deleted
                                        └ objection-received ─ rejected → deleted
                                                             └ upheld → objection-approved

The first ``check-report-valid`` completion reviews a report (a null decision
dismisses it).  A valid review opens a window of ``window_s`` seconds for the
post owner's objection; an objection that arrives up to ``early_ttl_s``
before the review is kept for it.  The first ``review-objection`` completion
at or after the objection takes effect settles it.  Deleting a post revokes
its signature: the one fixed by the post's first report, else the deleting
report's own, else every signature whose URL is the post id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions import json as J
from verdictflow.functions.order import MICROS, add_seconds, exact_distinct, ts_literal
from verdictflow.functions.storage import materialize
from verdictflow.functions.ranges import running_sum
from verdictflow.operators.attestation import keyed_versions
from verdictflow.operators.registration import first_decisions
from verdictflow.operators.verification import SIMULATED_SEQ, delay_seconds

REQUIRED_ERROR = "reporterId, postId, and postOwnerId required"


def validate_reports(reports: DataFrame, distinct: bool = True, delays: bool = False) -> DataFrame:
    """Validate raw report bodies, apply defaults, flag invalid reports.

    With ``delays`` the seconds that a simulated owner takes to object are added as ``delay_s``.
    """
    fields = ["reporterId", "postId", "postOwnerId", "signatureId", "reason", "objectionMode", *(["objectionDelaySeconds"] if delays else [])]
    rows = J.with_fields(exact_distinct(reports) if distinct else reports, "body", fields)
    obj = F.col(J.OBJ)
    mode_ok = F.coalesce(J.string_only("objectionMode").isin(*params.OBJECTION_MODES), F.lit(False))
    error = (
        F.when(~obj, F.lit("bad body"))
        .when(J.is_missing("reporterId") | J.is_missing("postId") | J.is_missing("postOwnerId"), F.lit(REQUIRED_ERROR))
        .when(J.has_key("objectionMode") & ~mode_ok, F.lit("bad objectionMode"))
    )
    return rows.select(
        "report_id",
        F.when(obj, J.text("reporterId")).alias("reporter_id"),
        F.when(obj, J.text("postId")).alias("post_id"),
        F.when(obj, J.text("postOwnerId")).alias("post_owner_id"),
        F.when(obj, J.text("signatureId")).alias("signature_id"),
        F.when(obj, J.text_or_default("reason", "")).alias("reason"),
        F.when(obj, J.text_or_default("objectionMode", "manual")).alias("objection_mode"),
        "ts",
        "seq",
        error.alias("error"),
        *([delay_seconds("objectionDelaySeconds", params.OBJECTION_DELAY_S)] if delays else []),
    )


def triage_reports(reports: DataFrame, completions: DataFrame, window_s: int = params.OBJECTION_WINDOW_S) -> DataFrame:
    """Apply each valid report's first review."""
    reviews = first_decisions(completions, params.FORM_CHECK_REPORT)
    j = reports.join(reviews, reports.report_id == reviews.case_id, "left")
    reviewed = F.col("decided_at").isNotNull()
    valid = F.coalesce(F.col("decision"), F.lit(False))
    return j.select(
        "report_id",
        "post_id",
        "post_owner_id",
        "reporter_id",
        "signature_id",
        "ts",
        "seq",
        F.col("decided_at").alias("reviewed_at"),
        F.col("decision").alias("report_valid"),
        F.when(~reviewed, F.lit("pending-review"))
        .when(valid, F.lit("awaiting-objection"))
        .otherwise(F.lit("dismissed"))
        .alias("triage_status"),
        F.when(reviewed & valid, add_seconds(F.col("decided_at"), window_s)).alias("deadline_at"),
    )


def _carry(df: DataFrame, key: str):
    """Aggregates that keep a table's columns through a group-by on its key."""
    return [F.any_value(c).alias(c) for c in df.columns if c != key]


def objection_window(
    triaged: DataFrame,
    objections: DataFrame,
    as_of=params.AS_OF,
    early_ttl_s: int = params.EARLY_OBJECTION_TTL_S,
) -> DataFrame:
    """Add each awaiting report's first counting objection, or silence.

    An objection counts when it arrives in
    ``[max(report ts, reviewed_at - early_ttl_s), deadline_at)``.  The report
    table is joined once with its objections (the interval test is part of
    the join condition) and folded back to one row per report; the join
    already partitions by report id, so the fold adds no shuffle.
    """
    obj = objections.select(
        F.col("report_id").alias("o_report_id"), F.col("ts").alias("o_ts"), F.col("seq").alias("o_seq")
    )
    opens = F.greatest(F.col("ts"), add_seconds(F.col("reviewed_at"), -early_ttl_s))
    cond = (
        (F.col("report_id") == F.col("o_report_id"))
        & (F.col("triage_status") == "awaiting-objection")
        & (F.col("o_ts") >= opens)
        & (F.col("o_ts") < F.col("deadline_at"))
    )
    folded = triaged.join(obj, cond, "left").groupBy("report_id").agg(
        *_carry(triaged, "report_id"), F.min(F.when(F.col("o_ts").isNotNull(), F.struct("o_ts", "o_seq"))).alias("first_objection")
    )
    awaiting = F.col("triage_status") == "awaiting-objection"
    objected = F.col("first_objection").isNotNull()
    return folded.select(
        *[c for c in triaged.columns],
        F.col("first_objection.o_seq").alias("objection_seq"),
        F.col("first_objection.o_ts").alias("objected_at"),
        F.when(objected, F.greatest(F.col("first_objection.o_ts"), F.col("reviewed_at"))).alias("effective_at"),
        F.when(objected, F.lit("objected"))
        .when(awaiting & (F.col("deadline_at") <= ts_literal(as_of)), F.lit("silent"))
        .when(awaiting, F.lit("waiting"))
        .alias("window_result"),
    )


def resolve_objections(window: DataFrame, completions: DataFrame) -> DataFrame:
    """Add the second review of each counted objection.

    The review is the first ``review-objection`` completion at or after the
    objection takes effect: true deletes, false upholds the objection, a null
    decision or none leaves it received.
    """
    done = completions.where(F.col("form") == params.FORM_REVIEW_OBJECTION).select(F.col("case_id"), F.col("decision").alias("c_decision"), F.col("ts").alias("c_ts"), F.col("seq").alias("c_seq"))
    cond = (
        (F.col("report_id") == F.col("case_id"))
        & (F.col("window_result") == "objected")
        & (F.col("c_ts") >= F.col("effective_at"))
    )
    folded = window.join(done, cond, "left").groupBy("report_id").agg(
        *_carry(window, "report_id"), F.min(F.when(F.col("c_ts").isNotNull(), F.struct("c_ts", "c_seq", "c_decision"))).alias("review")
    )
    d = F.col("review.c_decision")
    objected = F.col("window_result") == "objected"
    return folded.select(
        *[c for c in window.columns],
        F.when(d.isNotNull(), F.col("review.c_ts")).alias("resolved_at"),
        d.alias("objection_rejected"),
        F.when(objected, F.when(d, F.lit("deleted")).when(~d, F.lit("objection-approved")).otherwise(F.lit("objection-received")))
        .alias("result"),
    )


def decide_reports(resolved: DataFrame) -> DataFrame:
    """Add status, cause and decision time to every valid report."""
    t, w, r = F.col("triage_status"), F.col("window_result"), F.col("result")
    status = (
        F.when(t == "pending-review", F.lit("pending-review"))
        .when(t == "dismissed", F.lit("dismissed"))
        .when(w == "silent", F.lit("deleted"))
        .when(w == "waiting", F.lit("awaiting-objection"))
        .otherwise(r)
    )
    cause = (
        F.when(t == "dismissed", F.lit("invalid"))
        .when(w == "silent", F.lit("no-objection"))
        .when(r == "deleted", F.lit("objection-rejected"))
        .when(r == "objection-approved", F.lit("objection-upheld"))
    )
    decided_at = (
        F.when(t == "dismissed", F.col("reviewed_at"))
        .when(w == "silent", F.col("deadline_at"))
        .when(r.isin("deleted", "objection-approved"), F.col("resolved_at"))
    )
    return resolved.select("*", status.alias("status"), cause.alias("cause"), decided_at.alias("decided_at"))


def decisions_by_wait(resolved: DataFrame, waits_s: Sequence[int], as_of=params.AS_OF, usual_s: int = params.OBJECTION_WINDOW_S) -> DataFrame:
    """Each report decided anew for every objection window, beside its ``usual`` status.

    ``resolved`` holds the first objections in the longest window.  Where such an
    objection comes too late for a shorter one, the owner stayed silent there.
    """

    def decide(rows: DataFrame, wait: Column) -> DataFrame:
        awaiting = F.col("triage_status") == "awaiting-objection"
        deadline = add_seconds(F.col("reviewed_at"), wait)
        objected = awaiting & F.coalesce(F.col("objected_at") < deadline, F.lit(False))
        window = F.when(objected, "objected").when(awaiting & (deadline <= ts_literal(as_of)), "silent").when(awaiting, "waiting")
        return decide_reports(rows.withColumns({"deadline_at": deadline, "window_result": window, "result": F.when(objected, F.col("result"))}))

    # The second review of an objection doesn't depend on the window, so it is kept aside while the usual status is found.
    usual = decide(resolved.withColumn("review", F.col("result")), F.lit(usual_s)).withColumn("usual", F.col("status"))
    rows = usual.withColumn("result", F.col("review")).drop("status", "cause", "decided_at").withColumn("wait_s", F.explode(F.lit(list(waits_s))))
    return decide(rows, F.col("wait_s")).select("wait_s", "status", "usual", "ts", "decided_at")


def simulated_objections(triaged: DataFrame, reports: DataFrame) -> DataFrame:
    """One objection for each valid review in ``auto-object`` mode, ``delay_s`` after it; given ones of that moment come first."""
    asked = reports.where(F.col("objection_mode") == "auto-object").select("report_id", "delay_s")
    at = F.timestamp_micros(F.unix_micros("reviewed_at") + F.round(F.least("delay_s", F.lit(1e9)) * MICROS).cast("long"))
    return triaged.where(F.col("triage_status") == "awaiting-objection").join(asked, "report_id").select("report_id", at.alias("ts"), F.lit(SIMULATED_SEQ).alias("seq"))


def post_registry(decided: DataFrame) -> DataFrame:
    """One record per reported post: first report's owner and signature, deletion state."""
    deleted = F.col("status") == "deleted"
    agg = decided.groupBy("post_id").agg(
        F.min(F.struct("ts", "seq", "post_owner_id", "signature_id", "report_id")).alias("first"),
        F.min(F.when(deleted, F.col("decided_at"))).alias("deleted_at"),
        F.max(F.when(deleted, F.struct("decided_at", "seq", "report_id"))).alias("last_deleting"),
    )
    return agg.select(
        "post_id",
        F.col("first.post_owner_id").alias("post_owner_id"),
        F.col("first.signature_id").alias("signature_id"),
        F.col("first.ts").alias("first_reported_at"),
        F.col("deleted_at").isNotNull().alias("deleted"),
        "deleted_at",
        F.coalesce(F.col("last_deleting.report_id"), F.col("first.report_id")).alias("last_report_id"),
    )


def current_version_counts(queries: DataFrame, keyed: DataFrame) -> DataFrame:
    """How many versions under each query's (kind, key) are current at its time.

    ``queries``: id, kind, key, at.  ``keyed``: kind, key, v_ts, next_ts (one
    row per version).  A version is current at t when it was written at or
    before t and not replaced by t, so the count is (versions started by t)
    minus (versions ended by t): a running sum of +1/-1 steps per key, read
    at each query.  No query meets the versions one by one, so a URL with many
    versions and many deletions costs their sum, not their product.
    """
    starts = keyed.select("kind", "key", F.col("v_ts").alias("at"), F.lit(0).alias("rank"), F.lit(1).alias("step"),
                          F.lit(None).cast("string").alias("id"))
    ends = keyed.where(F.col("next_ts").isNotNull()).select(
        "kind", "key", F.col("next_ts").alias("at"), F.lit(0).alias("rank"), F.lit(-1).alias("step"),
        F.lit(None).cast("string").alias("id"),
    )
    asks = queries.select("kind", "key", "at", F.lit(1).alias("rank"), F.lit(0).alias("step"), F.col("id").cast("string"))
    steps = starts.unionByName(ends).unionByName(asks)
    counted = running_sum(steps, ["kind", "key"], ["at", "rank"], "step", "current")
    return counted.where(F.col("rank") == 1).select("id", F.col("current").cast("long").alias("current"))


def deletion_targets(decided: DataFrame, registry: DataFrame, versions: DataFrame) -> DataFrame:
    """Add, for deleted reports, what the deletion revokes and how many signatures match.

    The selector is the signature fixed by the post's first report, else the
    report's own, else the post id as a URL.  Matches are the signatures
    whose version current at the deletion (written at or before it and not
    yet replaced) has that id or URL; a signature id that matches nothing
    does not fall back to the URL.  The decided reports are written once as a
    table, which both the match count and the result read.
    """
    reg = registry.select(F.col("post_id").alias("r_post_id"), F.col("signature_id").alias("post_sig"))
    d = decided.join(reg, F.col("post_id") == F.col("r_post_id"), "left").drop("r_post_id")
    post_sig_ok = F.col("post_sig").isNotNull() & (F.col("post_sig") != "")
    own_sig_ok = F.col("signature_id").isNotNull() & (F.col("signature_id") != "")
    deleted = F.col("status") == "deleted"
    sel = materialize(d.select(
        *decided.columns,
        F.when(deleted, F.when(post_sig_ok | own_sig_ok, F.lit("signature")).otherwise(F.lit("url"))).alias("selector"),
        F.when(deleted, F.when(post_sig_ok, F.col("post_sig")).when(own_sig_ok, F.col("signature_id")).otherwise(F.col("post_id")))
        .alias("selector_value"),
    ))
    asks = sel.where(deleted).select(
        F.col("report_id").alias("id"), F.col("selector").alias("kind"), F.col("selector_value").alias("key"),
        F.col("decided_at").alias("at"),
    )
    counts = current_version_counts(asks, keyed_versions(versions)).withColumnRenamed("id", "report_id")
    return sel.join(counts, "report_id", "left").select(
        *sel.columns,
        F.when(deleted, F.coalesce(F.col("current"), F.lit(0))).cast("long").alias("invalidated_count"),
    )


def report_outcomes(targets: DataFrame) -> DataFrame:
    """One outcome row per valid report."""
    return targets.select("report_id", "post_id", "post_owner_id", "status", "cause", "decided_at", "invalidated_count")


def invalidation_requests(targets: DataFrame) -> DataFrame:
    """A revocation request per deletion, naming the post and the report, in the revocation table's shape."""
    t = targets.where(F.col("status") == "deleted")
    return t.select(
        F.when(F.col("selector") == "signature", F.col("selector_value")).alias("signature_id"),
        F.when(F.col("selector") == "url", F.col("selector_value")).alias("content_url"),
        F.lit(params.DEFAULT_INVALIDATED_BY).alias("invalidated_by"),
        F.concat(F.lit("Post "), F.col("post_id"), F.lit(" deleted by report "), F.col("report_id")).alias("reason"),
        F.col("decided_at").alias("ts"),
        F.col("report_id"),
    )


def report_notifications(triaged: DataFrame) -> DataFrame:
    """After the first review: valid → owner and reporter; invalid → reporter."""
    reviewed = triaged.where(F.col("reviewed_at").isNotNull())
    valid = F.coalesce(F.col("report_valid"), F.lit(False))
    owner = F.struct(
        F.lit("report-valid").alias("type"),
        F.col("post_owner_id").alias("recipient_id"),
        F.lit("A report against your post was found valid; you may object").alias("message"),
    )
    reporter_ok = F.struct(
        F.lit("report-accepted").alias("type"),
        F.col("reporter_id").alias("recipient_id"),
        F.lit("Your report was accepted and is being acted on").alias("message"),
    )
    reporter_no = F.struct(
        F.lit("report-dismissed").alias("type"),
        F.col("reporter_id").alias("recipient_id"),
        F.lit("Your report was reviewed and dismissed").alias("message"),
    )
    rows = reviewed.select(
        "report_id", "post_id", "reviewed_at",
        F.explode(F.when(valid, F.array(owner, reporter_ok)).otherwise(F.array(reporter_no))).alias("n"),
    )
    return rows.select(
        "report_id",
        F.col("n.type").alias("type"),
        F.col("n.recipient_id").alias("recipient_id"),
        "post_id",
        F.col("n.message").alias("message"),
        F.col("reviewed_at").alias("ts"),
    )


def moderation_events(targets: DataFrame) -> DataFrame:
    """post-deleted (with revocation count) or objection-approved, once per report."""
    rows = targets.where(F.col("status").isin("deleted", "objection-approved"))
    deleted = F.col("status") == "deleted"
    return rows.select(
        "report_id",
        F.when(deleted, F.lit("post-deleted")).otherwise(F.lit("objection-approved")).alias("topic"),
        F.when(deleted, F.col("post_id")).otherwise(F.col("report_id")).alias("key"),
        "post_id",
        "post_owner_id",
        F.when(deleted & (F.col("selector") == "signature"), F.col("selector_value")).alias("signature_id"),
        F.when(deleted, F.col("invalidated_count") > 0).alias("signature_invalidated"),
        F.when(deleted, F.col("invalidated_count")).cast("long").alias("signature_invalidated_count"),
        F.col("decided_at").alias("ts"),
    )


def objection_dispositions(objections: DataFrame, window: DataFrame,
                           early_ttl_s: int = params.EARLY_OBJECTION_TTL_S) -> DataFrame:
    """Label each objection accepted, duplicate, early, late, no-wait or orphan."""
    rows = exact_distinct(objections).select("report_id", "ts", "seq")
    w = window.select(
        "report_id", F.col("ts").alias("r_ts"), "reviewed_at", "report_valid", "deadline_at", "objection_seq",
        F.lit(True).alias("known"),
    )
    j = rows.join(w, "report_id", "left")
    opens = F.greatest(F.col("r_ts"), add_seconds(F.col("reviewed_at"), -early_ttl_s))
    label = (
        F.when(F.col("known").isNull(), F.lit("orphan"))
        .when(~F.coalesce(F.col("report_valid"), F.lit(False)), F.lit("no-wait"))
        .when(F.col("ts") < opens, F.lit("early"))
        .when(F.col("ts") >= F.col("deadline_at"), F.lit("late"))
        .when(~F.col("seq").eqNullSafe(F.col("objection_seq")), F.lit("duplicate"))
        .otherwise(F.lit("accepted"))
    )
    return j.select(F.lit("objection").alias("source"), "seq", F.col("report_id").alias("case_id"), "ts", label.alias("disposition"))
