"""Audit views across flows: case histories, open human tasks, user profiles,
callback dispositions and folded service records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions.order import exact_distinct, seconds_between, ts_literal


def _step(state: str | Column, at: Column, when: Column | None = None) -> Column:
    s = F.struct((F.lit(state) if isinstance(state, str) else state).alias("state"), at.alias("entered_at"))
    return s if when is None else F.when(when, s)


def _history(cases: DataFrame, kind: str, steps: list[Column]) -> DataFrame:
    """Rows of (case_kind, case_id, step, state, entered_at, left_at, duration_s).

    Each case's steps are built as one array on its own row, so numbering and
    the next step's time need no shuffle and no window.
    """
    arr = F.filter(F.array(*steps), lambda x: x.isNotNull())
    with_next = F.transform(
        arr, lambda x, i: F.struct(x["state"].alias("state"), x["entered_at"].alias("entered_at"),
                                   F.try_element_at(arr, i + 2)["entered_at"].alias("left_at"), (i + 1).alias("step"))
    )
    rows = cases.select(F.lit(kind).alias("case_kind"), "case_id", F.inline(with_next))
    return rows.select(
        "case_kind", "case_id", F.col("step").cast("int").alias("step"), "state", "entered_at", "left_at",
        seconds_between(F.col("entered_at"), F.col("left_at")).alias("duration_s"),
    )


def process_history(users: DataFrame, verifications: DataFrame, reports: DataFrame) -> DataFrame:
    """Audit trail of every registration, verification and report.

    ``users``: registration outcomes; ``verifications``: verification outcomes;
    ``reports``: decided reports (with review and objection times).
    """
    u = users.select(F.col("user_id").alias("case_id"), "requested_at", "status", "decided_at")
    user_rows = _history(u, "registration", [
        _step("pending", F.col("requested_at")),
        _step(F.col("status"), F.col("decided_at"), F.col("status").isin("registered", "rejected")),
    ])
    v = verifications.select(F.col("verification_id").alias("case_id"), "ts", "status", "decided_at", "peer_decision")
    unreg = F.col("status") == "rejected-unregistered"
    ver_rows = _history(v, "verification", [
        _step("pending", F.col("ts")),
        _step("rejected-unregistered", F.col("ts"), unreg),
        _step("waiting-for-peers", F.col("ts"), ~unreg),
        _step("peer-approved", F.col("decided_at"), F.col("peer_decision") == "approved"),
        _step(F.col("status"), F.col("decided_at"), F.col("status").isin("verified", "rejected-internal", "rejected-peer", "timed-out")),
    ])
    r = reports.select(
        F.col("report_id").alias("case_id"), "ts", "reviewed_at", "triage_status", "effective_at", "status", "decided_at"
    )
    rep_rows = _history(r, "report", [
        _step("pending-review", F.col("ts")),
        _step(F.col("triage_status"), F.col("reviewed_at"), F.col("triage_status").isin("dismissed", "awaiting-objection")),
        _step("objection-received", F.col("effective_at"), F.col("effective_at").isNotNull()),
        _step(F.col("status"), F.col("decided_at"), F.col("status").isin("deleted", "objection-approved")),
    ])
    return user_rows.unionByName(ver_rows).unionByName(rep_rows)


def open_review_tasks(users: DataFrame, reports: DataFrame, completions: DataFrame, as_of=params.AS_OF) -> DataFrame:
    """Human review tasks still waiting at ``as_of``, with their age.

    A completion with a null decision still closes its task.
    """
    done = exact_distinct(completions)
    verify_done = done.where(F.col("form") == params.FORM_VERIFY_USER).select(F.col("case_id"))
    check_done = done.where(F.col("form") == params.FORM_CHECK_REPORT).select(F.col("case_id"))
    review_done = done.where(F.col("form") == params.FORM_REVIEW_OBJECTION).select(F.col("case_id"), F.col("ts").alias("c_ts"))
    verify = users.join(verify_done, users.user_id == verify_done.case_id, "left_anti").select(
        F.lit(params.FORM_VERIFY_USER).alias("kind"), F.col("user_id").alias("case_id"), F.col("requested_at").alias("opened_at")
    )
    check = reports.join(check_done, reports.report_id == check_done.case_id, "left_anti").select(
        F.lit(params.FORM_CHECK_REPORT).alias("kind"), F.col("report_id").alias("case_id"), F.col("ts").alias("opened_at")
    )
    received = reports.where(F.col("status") == "objection-received")
    review = received.join(
        review_done, (received.report_id == review_done.case_id) & (F.col("c_ts") >= F.col("effective_at")), "left_anti"
    ).select(F.lit(params.FORM_REVIEW_OBJECTION).alias("kind"), F.col("report_id").alias("case_id"), F.col("effective_at").alias("opened_at"))
    tasks = verify.unionByName(check).unionByName(review)
    return tasks.withColumn("age_s", seconds_between(F.col("opened_at"), ts_literal(as_of)))


def user_trust_profile(users: DataFrame, requests: DataFrame, outcomes: DataFrame, reports: DataFrame,
                       report_outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """One profile row per user: verifications, reports filed and moderation history."""
    events = (
        requests.select("user_id", F.lit("request").alias("kind"))
        .unionByName(outcomes.where(F.col("status") == "verified").select("user_id", F.lit("verified").alias("kind")))
        .unionByName(reports.select(F.col("reporter_id").alias("user_id"), F.lit("report").alias("kind")))
        .unionByName(
            report_outcomes.where(F.col("status") == "deleted").select(F.col("post_owner_id").alias("user_id"), F.lit("deleted").alias("kind"))
        )
        .unionByName(registry.where(~F.col("is_valid")).select("user_id", F.lit("revoked").alias("kind")))
    )
    k = F.col("kind")
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(k == "request").alias("verifications"),
        F.count_if(k == "verified").alias("verified"),
        F.count_if(k == "report").alias("reports_filed"),
        F.count_if(k == "deleted").alias("posts_deleted"),
        F.count_if(k == "revoked").alias("signatures_revoked"),
    )
    j = users.select("user_id", "status").join(counts, "user_id", "left")
    cols = ["verifications", "verified", "reports_filed", "posts_deleted", "signatures_revoked"]
    return j.select("user_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def latest_state(users: DataFrame, checks: DataFrame, outcomes: DataFrame, reports: DataFrame, objections: DataFrame) -> DataFrame:
    """The current record of every user, verification and report, folded from partial updates.

    ``users`` are valid sign-ups, ``checks`` the first background check per user,
    ``outcomes`` decided verifications and ``reports`` decided reports.  A check
    creates its user if there is no sign-up; objections to unknown reports are
    dropped.  A report's last update counts, at one moment the review first,
    then a deletion, then an objection, which overwrites even a deletion.
    """
    decision = F.when(F.col("decision"), "registered").when(~F.col("decision"), "rejected")
    checked = checks.select("case_id", decision.alias("decided"), "decided_at").where(F.col("decided").isNotNull())
    u = users.join(checked, F.col("user_id") == F.col("case_id"), "full").select(
        F.lit("user").alias("kind"), F.coalesce("user_id", "case_id").alias("id"), F.coalesce("decided", F.lit("pending")).alias("status"),
        "username", F.coalesce("decided_at", "ts").alias("updated_at"),
    )
    none = F.lit(None).cast("string").alias("username")
    v = outcomes.select(
        F.lit("verification").alias("kind"), F.col("verification_id").alias("id"), "status", none, F.coalesce("decided_at", "ts").alias("updated_at")
    )

    def update(rows: DataFrame, at: str, turn: int, status) -> DataFrame:
        return rows.select(F.col("report_id").alias("id"), F.struct(F.col(at).alias("at"), F.lit(turn).alias("turn"), status.alias("status")).alias("update"))

    updates = (
        update(reports.where("reviewed_at is not null"), "reviewed_at", 0, F.when(F.col("report_valid"), "awaiting-objection").otherwise("dismissed"))
        .unionByName(update(reports.where("status = 'deleted'"), "decided_at", 1, F.lit("deleted")))
        .unionByName(update(objections, "ts", 2, F.lit("objection-received")))
    )
    last = updates.groupBy("id").agg(F.max("update").alias("last"))
    r = reports.select(F.col("report_id").alias("id"), "ts").join(last, "id", "left").select(
        F.lit("report").alias("kind"), "id", F.coalesce("last.status", F.lit("pending-review")).alias("status"), none, F.coalesce("last.at", "ts").alias("updated_at")
    )
    return u.unionByName(v).unionByName(r)


def moderator_workload(completions: DataFrame, opened: DataFrame) -> DataFrame:
    """Completions per moderator, form and UTC day, with response time.

    ``opened`` holds ``(form, case_id, opened_at)``: when each human task
    became available.  Response time is completion minus opening, for
    completions whose task is known; its median is approximate (rank error
    below 0.1%).
    """
    done = exact_distinct(completions)
    j = done.join(opened, ["form", "case_id"], "left")
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    response = F.when(F.col("opened_at").isNotNull(), seconds_between(F.col("opened_at"), F.col("ts")))
    rows = j.select("completed_by", "form", "case_id", "decision", day.alias("day"), response.alias("response_s"),
                    F.col("opened_at").isNotNull().alias("known"))
    return rows.groupBy("completed_by", "form", "day").agg(
        F.count(F.lit(1)).alias("completions"),
        F.count_distinct("case_id").alias("cases"),
        F.count_if(F.col("decision").isNull()).alias("null_decisions"),
        F.count_if(F.col("known")).alias("known_cases"),
        F.percentile_approx("response_s", 0.5, 1000).alias("median_response_s"),
    )


def content_provenance(
    requests: DataFrame, outcomes: DataFrame, writes: DataFrame, revoked: DataFrame, reports: DataFrame, decided: DataFrame, drift: DataFrame
) -> DataFrame:
    """The history of each content URL that was submitted or signed, one row per event.

    Reports belong to a URL if they name it as their post.
    """

    def events(rows: DataFrame, event: str, at: str, ref_id: str, detail: str | None, url: str = "content_url") -> DataFrame:
        what = F.col(detail) if detail else F.lit(None).cast("string")
        return rows.select(F.col(url).alias("content_url"), F.col(at).alias("at"), F.lit(event).alias("event"), F.col(ref_id).alias("ref_id"), what.alias("detail"))

    urls = requests.select("content_url").unionByName(writes.select("content_url")).distinct()
    reported = events(reports, "reported", "ts", "report_id", "reason", "post_id").unionByName(
        events(decided.where(F.col("status") == "deleted"), "deleted", "decided_at", "report_id", "cause", "post_id")
    )
    parts = [
        events(requests, "requested", "ts", "verification_id", "user_id"),
        events(outcomes.where(F.col("decided_at").isNotNull()), "decided", "decided_at", "verification_id", "status"),
        events(writes, "signed", "ts", "signature_id", "signature_hash"),
        events(revoked, "revoked", "ts", "signature_id", "reason"),
        reported.join(urls, "content_url", "left_semi"),
        events(drift.where("tampered"), "changed", "first_mismatch_at", "signature_id", None),
    ]
    return reduce(DataFrame.unionByName, parts)
