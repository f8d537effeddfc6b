"""Content verification: eligibility, peer quorum with veto, retries, signature.

    pending ─ not registered → rejected-unregistered
            └ waiting-for-peers ─ any rejection → rejected-peer
                                ├ 4 waits of 15 s expire → timed-out
                                └ quorum → peer-approved ─ check passed → verified
                                                         └ check failed → rejected-internal

A request is sent to its peers and waited on ``max_retries + 1`` times for
``timeout_s`` each; verdicts carry over between sends, so a verdict counts
when it arrives in ``[ts, ts + (max_retries + 1) * timeout_s)``.  Each peer's
first in-window verdict counts; anonymous verdicts each get their own peer id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow import params
from verdictflow.functions import json as J
from verdictflow.functions.ids import derived_uuid, short_id, signature_hash
from verdictflow.functions.order import (
    MICROS,
    add_seconds,
    before,
    exact_distinct,
    first_by,
    seconds_between,
    ts_literal,
)
from verdictflow.operators.quorum import quorum_state


def window_seconds(timeout_s: int = params.PEER_TIMEOUT_S, max_retries: int = params.MAX_RETRIES) -> int:
    """Total waiting period of a request: one wait per send."""
    return timeout_s * (max_retries + 1)


def normalize_verifications(requests: DataFrame, distinct: bool = True, delays: bool = False) -> DataFrame:
    """Validate raw request bodies, apply defaults and clamps, flag invalid rows.

    ``requested_peer_count`` defaults to 3 with a minimum of 1;
    ``required_approval_count`` defaults to the peer count and is clamped to
    ``[1, requested_peer_count]``; ``peer_mode`` defaults to manual and must be
    one of the known modes when given (an explicit null is an error).  With
    ``delays`` the seconds that simulated peers take are added as ``delay_s``.
    """
    fields = [
        "userId", "contentUrl", "contentTitle", "requestedPeerCount",
        "requiredApprovalCount", "peerMode", "forceInternalFailure",
        *(["peerResponseDelaySeconds"] if delays else []),
    ]
    rows = J.with_fields(exact_distinct(requests) if distinct else requests, "body", fields)
    mode_ok = F.coalesce(J.string_only("peerMode").isin(*params.PEER_MODES), F.lit(False))
    obj = F.col(J.OBJ)
    error = (
        F.when(~obj, F.lit("bad body"))
        .when(J.is_missing("userId") | J.is_missing("contentUrl"), F.lit("userId and contentUrl required"))
        .when(J.has_key("peerMode") & ~mode_ok, F.lit("bad peerMode"))
    )
    peers = F.greatest(F.lit(1), J.coerce_int("requestedPeerCount", params.DEFAULT_PEER_COUNT))
    rows = rows.select("*", error.alias("error"), peers.alias("__rpc"))
    required = F.least(F.col("__rpc"), F.greatest(F.lit(1), J.coerce_int("requiredApprovalCount", "`__rpc`")))
    return rows.select(
        "verification_id",
        F.when(obj, J.text("userId")).alias("user_id"),
        F.when(obj, J.text("contentUrl")).alias("content_url"),
        F.when(obj, J.text_or_default("contentTitle", "")).alias("content_title"),
        F.when(obj, F.col("__rpc")).cast("int").alias("requested_peer_count"),
        F.when(obj, required).cast("int").alias("required_approval_count"),
        F.when(obj, J.text_or_default("peerMode", "manual")).alias("peer_mode"),
        F.when(obj, J.coerce_bool("forceInternalFailure")).alias("force_internal_failure"),
        "ts",
        "seq",
        "error",
        *([delay_seconds("peerResponseDelaySeconds", params.PEER_RESPONSE_DELAY_S)] if delays else []),
    )


def delay_seconds(field: str, default: float) -> Column:
    """A requested delay as ``delay_s``; negative ones and NaN are none."""
    delay = J.coerce_float(field, default)
    return F.when(F.isnan(delay) | (delay < 0), 0.0).otherwise(delay).alias("delay_s")


def normalize_verdicts(verdicts: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed verdicts: peer id (generated when absent), coerced approval, reason.

    Rows whose body is not a JSON object are dropped.  An absent or falsy
    ``peerId`` becomes ``manual-peer-<8 hex>`` derived from the row's seq, so
    every anonymous verdict is its own peer.
    """
    rows = exact_distinct(verdicts) if distinct else verdicts
    rows = J.with_fields(rows, "body", ["peerId", "approved", "reason"]).where(F.col(J.OBJ))
    anonymous = J.is_falsy("peerId")
    generated = F.concat(F.lit("manual-peer-"), short_id("peer", F.col("seq")))
    return rows.select(
        "verification_id",
        F.when(anonymous, generated).otherwise(J.text("peerId")).alias("peer_id"),
        anonymous.alias("anonymous"),
        J.coerce_bool("approved").alias("approved"),
        J.text_or_default("reason", "").alias("reason"),
        "ts",
        "seq",
    )


def unreadable_verdicts(verdicts: DataFrame) -> DataFrame:
    """Verdict rows whose body is not a JSON object, which `normalize_verdicts` leaves out."""
    return verdicts.where(~J.is_object(J.parse("body"))).select("verification_id", "ts", "seq")


def valid_requests(normalized: DataFrame) -> DataFrame:
    return normalized.where(F.col("error").isNull()).drop("error")


def check_registration(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Was each requester registered at the moment of the request?

    ``requests``: valid normalized requests.  ``users``: registration outcomes.
    A user counts from the time of its approving first check (inclusive).
    """
    registered = users.where(F.col("status") == "registered").select(
        "user_id", F.col("decided_at").alias("registered_at")
    )
    j = requests.join(registered, "user_id", "left")
    return j.withColumn("registered", F.coalesce(F.col("registered_at") <= F.col("ts"), F.lit(False)))


def correlate_verdicts(
    verdicts: DataFrame,
    cases: DataFrame,
    timeout_s: int = params.PEER_TIMEOUT_S,
    max_retries: int = params.MAX_RETRIES,
) -> DataFrame:
    """Attach each verdict to its case and say where it fell.

    disposition: orphan (no valid case), no-wait (requester not registered),
    early (before the request), after-window (at or after the end of the
    waiting period) or in-window.
    """
    c = cases.select(
        "verification_id",
        F.col("ts").alias("case_ts"),
        F.col("registered").alias("case_registered"),
        F.col("required_approval_count").alias("k"),
    )
    j = verdicts.join(c, "verification_id", "left")
    end = add_seconds(F.col("case_ts"), window_seconds(timeout_s, max_retries))
    disposition = (
        F.when(F.col("case_ts").isNull(), F.lit("orphan"))
        .when(~F.col("case_registered"), F.lit("no-wait"))
        .when(F.col("ts") < F.col("case_ts"), F.lit("early"))
        .when(F.col("ts") >= end, F.lit("after-window"))
        .otherwise(F.lit("in-window"))
    )
    return j.withColumn("disposition", disposition).drop("case_ts", "case_registered")


def first_verdict_per_peer(correlated: DataFrame) -> DataFrame:
    """Each peer's first in-window verdict per case, by (ts, seq).

    The rows are dealt out by case and peer first.  Otherwise the aggregate would
    keep the partitions of the join by case, with a flooded case in one task.
    """
    inside = correlated.where(F.col("disposition") == "in-window").repartition("verification_id", "peer_id")
    return first_by(inside, ["verification_id", "peer_id"], ["approved", "anonymous", "ts", "seq", "k"])


def tally_verdicts(first_verdicts: DataFrame) -> DataFrame:
    """Counted approvals and rejections per case, and the peers in answer order.

    ``peer_ids`` holds every counted peer of the case, so its length grows with
    the case.
    """
    agg = first_verdicts.groupBy("verification_id").agg(
        F.count_if(F.col("approved")).alias("approval_count"),
        F.count_if(~F.col("approved")).alias("rejection_count"),
        F.array_sort(F.collect_list(F.struct("ts", "seq", "peer_id"))).alias("ordered"),
    )
    return agg.select(
        "verification_id",
        "approval_count",
        "rejection_count",
        (F.col("rejection_count") > 0).alias("has_rejection"),
        F.transform("ordered", lambda x: x["peer_id"]).alias("peer_ids"),
    )


def quorum_decision(first_verdicts: DataFrame) -> DataFrame:
    """The verdict that decides each case: first rejection or k-th approval."""
    st = quorum_state(first_verdicts)
    return st.where(F.col("decision").isNotNull()).select(
        "verification_id", "decision", "decided_at", "deciding_peer_id", "approval_count"
    )


def case_outcome(end: Column, as_of, passed: Column) -> tuple[Column, Column]:
    """Status and decision time of a case whose waiting period ends at ``end``.

    Reads ``registered``, ``ts`` and the quorum's ``decision`` and ``decided_at``;
    what peers decide at or after ``end`` doesn't count.
    """
    unreg, asof = ~F.col("registered"), ts_literal(as_of)
    dec = F.when(F.col("decided_at") < end, F.col("decision"))
    status = (
        F.when(unreg, F.lit("rejected-unregistered"))
        .when(dec == "approved", F.when(passed, F.lit("verified")).otherwise(F.lit("rejected-internal")))
        .when(dec == "rejected", F.lit("rejected-peer"))
        .when(end <= asof, F.lit("timed-out"))
        .otherwise(F.lit("waiting-for-peers"))
    )
    return status, F.when(unreg, F.col("ts")).when(dec.isNotNull(), F.col("decided_at")).when(end <= asof, end)


def outcomes_by_wait(
    cases: DataFrame, first_verdicts: DataFrame, waits_s: Sequence[int], as_of=params.AS_OF, usual_s: int = params.PEER_TIMEOUT_S,
    max_retries: int = params.MAX_RETRIES,
) -> DataFrame:
    """Each case decided anew for every waiting time, beside its ``usual`` status.

    ``first_verdicts`` are those of the longest wait.  All waits begin with the
    request, so the verdicts of a shorter one are the first of a longer one, and
    one walk over the verdicts decides the cases for every wait.
    """
    j = cases.join(quorum_state(first_verdicts), "verification_id", "left").withColumn("wait_s", F.explode(F.lit(list(waits_s))))

    def outcome(wait: Column) -> tuple[Column, Column]:
        return case_outcome(add_seconds(F.col("ts"), wait.cast("long") * (max_retries + 1)), as_of, ~F.col("force_internal_failure"))

    status, decided_at = outcome(F.col("wait_s"))
    return j.select("wait_s", status.alias("status"), outcome(F.lit(usual_s))[0].alias("usual"), "ts", decided_at.alias("decided_at"))


def simulated_verdicts(cases: DataFrame, timeout_s: int = params.PEER_TIMEOUT_S, max_retries: int = params.MAX_RETRIES) -> DataFrame:
    """The answers that simulated peers give to cases in automatic mode.

    The required number of peers approve; one rejects at once in
    ``auto-reject``, the last one in ``auto-mixed``.  The n-th peer answers n
    delays after the one before.  Answers after the waiting period are left out,
    and they follow given verdicts of the same moment.
    """
    mode, k, n, delay = F.col("peer_mode"), F.col("required_approval_count").cast("long"), F.col("n"), F.col("delay_s")
    # The n-th answer comes after n (n + 1) / 2 delays, which bounds n.
    in_time = (F.sqrt(1 + 8 * window_seconds(timeout_s, max_retries) / delay) - 1) / 2 + 1
    count = F.when(mode == "auto-reject", F.lit(1)).when(delay > 0, F.least(k.cast("double"), in_time)).otherwise(k)
    asked = cases.where(mode.isin("auto-approve", "auto-reject", "auto-mixed"))
    answers = numbered(asked.select("verification_id", "ts", "peer_mode", "required_approval_count", "delay_s", count.cast("long").alias("count")), "count", "n")
    after = F.round(F.least(delay * n * (n + 1) / 2, F.lit(1e9)) * MICROS).cast("long")
    return answers.select(
        "verification_id",
        F.concat(F.lit("peer-"), n.cast("string")).alias("peer_id"),
        F.lit(False).alias("anonymous"),
        ((mode == "auto-approve") | ((mode == "auto-mixed") & ((n < k) | (k == 1)))).alias("approved"),
        F.timestamp_micros(F.unix_micros("ts") + after).alias("ts"),
        (F.lit(SIMULATED_SEQ) + n).alias("seq"),
    )


def verification_outcomes(
    cases: DataFrame,
    first_verdicts: DataFrame,
    as_of=params.AS_OF,
    timeout_s: int = params.PEER_TIMEOUT_S,
    max_retries: int = params.MAX_RETRIES,
    check=None,
    count_open_sends: bool = False,
) -> DataFrame:
    """One outcome row per valid request.

    ``cases``: valid normalized requests with the ``registered`` flag of
    :func:`check_registration`.  ``check`` is the internal check applied after
    peer approval, a boolean Column over the case columns that is true when
    the case passes; by default a case passes unless it forces an internal
    failure.  With ``count_open_sends`` a case still waiting at ``as_of``
    reports the sends started so far as its attempts.
    """
    st = quorum_state(first_verdicts)
    j = cases.join(st, "verification_id", "left")
    passed = ~F.col("force_internal_failure") if check is None else check
    wait_s = window_seconds(timeout_s, max_retries)
    end = add_seconds(F.col("ts"), wait_s)
    asof = ts_literal(as_of)
    unreg = ~F.col("registered")
    dec = F.col("decision")
    status, decided_at = case_outcome(end, as_of, passed)
    out = j.select(
        "verification_id",
        "user_id",
        "content_url",
        status.alias("status"),
        decided_at.alias("decided_at"),
        "ts",
        "seq",
        F.col("decision").alias("peer_decision"),
        "deciding_peer_id",
        "deciding_seq",
        F.when(unreg, F.lit(0)).otherwise(F.coalesce(F.col("approval_count"), F.lit(0))).cast("long").alias("approved_count"),
        F.when(dec == "rejected", F.col("deciding_peer_id")).alias("rejecting_peer_id"),
        F.least(
            F.lit(max_retries + 1),
            F.floor((F.unix_micros(asof) - F.unix_micros(F.col("ts"))) / F.lit(timeout_s * MICROS)) + 1,
        ).alias("open_sends"),
        "force_internal_failure",
    )
    attempts = (
        F.when(F.col("status") == "rejected-unregistered", F.lit(0))
        .when(F.col("status") == "timed-out", F.lit(max_retries + 1))
        .when(
            F.col("status") == "waiting-for-peers",
            F.col("open_sends") if count_open_sends else F.lit(None),
        )
        .otherwise(
            F.least(
                F.lit(max_retries + 1),
                F.floor((F.unix_micros("decided_at") - F.unix_micros("ts")) / F.lit(timeout_s * MICROS)) + 1,
            )
        )
        .cast("int")
    )
    verified = F.col("status") == "verified"
    return out.select(
        "verification_id",
        "user_id",
        "content_url",
        "status",
        "decided_at",
        attempts.alias("attempts"),
        "approved_count",
        "rejecting_peer_id",
        F.when(verified, derived_uuid("sig", F.col("verification_id"))).alias("signature_id"),
        F.when(verified, signature_hash(F.col("verification_id"), F.col("content_url"))).alias("signature_hash"),
        "ts",
        "seq",
        "peer_decision",
        "deciding_seq",
        "open_sends",
    )


OUTCOME_COLUMNS = [
    "verification_id",
    "user_id",
    "content_url",
    "status",
    "decided_at",
    "attempts",
    "approved_count",
    "rejecting_peer_id",
    "signature_id",
    "signature_hash",
]


def retry_attempts(outcomes: DataFrame, timeout_s: int = params.PEER_TIMEOUT_S) -> DataFrame:
    """One row per send of each request, with its start, deadline and result.

    Cases still waiting report the sends started by ``as_of``.
    """
    n = F.when(F.col("status") == "waiting-for-peers", F.col("open_sends")).otherwise(F.col("attempts"))
    base = outcomes.select("verification_id", "ts", "status", n.cast("int").alias("n")).where(F.col("n") > 0)
    rows = base.select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("attempt"))
    started = add_seconds(F.col("ts"), (F.col("attempt") - 1) * timeout_s)
    last_result = (
        F.when(F.col("status") == "timed-out", F.lit("timed-out"))
        .when(F.col("status") == "waiting-for-peers", F.lit("open"))
        .otherwise(F.lit("decided"))
    )
    return rows.select(
        "verification_id",
        F.col("attempt").cast("int").alias("attempt"),
        started.alias("started_at"),
        add_seconds(started, timeout_s).alias("deadline_at"),
        F.when(F.col("attempt") < F.col("n"), F.lit("expired")).otherwise(last_result).alias("result"),
    )


#: Peers expanded from one row.
PEER_BLOCK = 10_000
#: Simulated answers are numbered from here, after all given ones.
SIMULATED_SEQ = 1 << 62


def numbered(cases: DataFrame, count: str, name: str) -> DataFrame:
    """One row per case and number from 1 to ``count``.

    Clients choose how many, up to 2^31 - 1, so they are expanded in blocks that
    are dealt out over the tasks and no row holds more than one block.
    """
    last = F.col(count).cast("long")
    blocks = cases.select("*", F.explode(F.sequence(F.lit(1).cast("long"), last, F.lit(PEER_BLOCK).cast("long"))).alias("__start"))
    within = F.sequence(F.col("__start"), F.least(last, F.col("__start") + PEER_BLOCK - 1))
    return blocks.repartition("verification_id", "__start").select("*", F.explode(within).alias(name)).drop("__start")


def assign_peers(cases: DataFrame) -> DataFrame:
    """Expand each eligible request into peer-1 .. peer-N."""
    eligible = cases.where(F.col("registered")).select("verification_id", "requested_peer_count")
    rows = numbered(eligible, "requested_peer_count", "peer_index")
    return rows.select(
        "verification_id",
        F.concat(F.lit("peer-"), F.col("peer_index").cast("string")).alias("peer_id"),
        F.col("peer_index").cast("int").alias("peer_index"),
        F.col("requested_peer_count").cast("int").alias("requested_peer_count"),
    )


def internal_check(decisions: DataFrame, cases: DataFrame, check=None) -> DataFrame:
    """Internal check after peer approval: passes unless a failure is forced."""
    approved = decisions.where(F.col("decision") == "approved").select("verification_id", "decided_at")
    j = approved.join(cases, "verification_id")
    passed = ~F.col("force_internal_failure") if check is None else check
    return j.select(
        "verification_id",
        passed.alias("passed"),
        F.when(passed, F.lit("verified")).otherwise(F.lit("rejected-internal")).alias("status"),
        F.col("decided_at").alias("checked_at"),
    )


def sign_content(outcomes: DataFrame) -> DataFrame:
    """Deterministic signature id and SHA-256 hash for each verified case."""
    return outcomes.where(F.col("status") == "verified").select(
        "verification_id",
        "user_id",
        "content_url",
        "signature_id",
        "signature_hash",
        F.col("decided_at").alias("signed_at"),
    )


def signature_writes(outcomes: DataFrame) -> DataFrame:
    """Issued signatures as attestation writes (the registry's input shape)."""
    return outcomes.where(F.col("status") == "verified").select(
        "signature_id",
        "verification_id",
        "user_id",
        "content_url",
        "signature_hash",
        F.col("decided_at").alias("ts"),
        F.col("deciding_seq").alias("seq"),
    )


_NOTIFY_TYPE = {
    "verified": "verification-verified",
    "rejected-peer": "verification-rejected",
    "rejected-internal": "verification-rejected",
    "timed-out": "verification-timeout",
}


def verification_notifications(outcomes: DataFrame) -> DataFrame:
    """The requester's notification for each finished case.

    Unregistered requesters and open cases get none.
    """
    done = outcomes.where(F.col("status").isin(*_NOTIFY_TYPE))
    t = F.lit(None).cast("string")
    for status, kind in _NOTIFY_TYPE.items():
        t = F.when(F.col("status") == status, F.lit(kind)).otherwise(t)
    short = F.substring("verification_id", 1, 8)
    message = F.concat(F.lit("Verification "), short, F.lit(": "), F.regexp_replace("status", "-", " "))
    return done.select(
        "verification_id",
        "user_id",
        t.alias("type"),
        "status",
        "signature_id",
        message.alias("message"),
        F.col("decided_at").alias("ts"),
    )


def verdict_dispositions(correlated: DataFrame, outcomes: DataFrame, first_verdicts: DataFrame) -> DataFrame:
    """Label each verdict accepted, duplicate, early, late, no-wait or orphan."""
    dec = outcomes.select(
        "verification_id",
        F.col("decided_at").alias("case_decided_at"),
        F.col("deciding_seq").alias("case_deciding_seq"),
        F.col("peer_decision").isNotNull().alias("by_verdict"),
    )
    firsts = first_verdicts.select("seq", F.lit(True).alias("is_first"))
    j = correlated.join(dec, "verification_id", "left").join(firsts, "seq", "left")
    after_decision = F.col("by_verdict") & before(
        F.col("case_decided_at"), F.col("case_deciding_seq"), F.col("ts"), F.col("seq")
    )
    d = F.col("disposition")
    label = (
        F.when(d.isin("orphan", "no-wait", "early"), d)
        .when((d == "after-window") | F.coalesce(after_decision, F.lit(False)), F.lit("late"))
        .when(F.col("is_first").isNull(), F.lit("duplicate"))
        .otherwise(F.lit("accepted"))
    )
    return j.select(
        F.lit("verdict").alias("source"), "seq", F.col("verification_id").alias("case_id"), "ts", label.alias("disposition")
    )


def latency_seconds(outcomes: DataFrame) -> DataFrame:
    return outcomes.withColumn("latency_s", seconds_between(F.col("ts"), F.col("decided_at")))


def sla_breaches(outcomes: DataFrame, day) -> DataFrame:
    """Closed cases per ``day`` and requested peer count, with those decided in the last wait or timed out."""
    closed = outcomes.where(F.col("status").isin(*_NOTIFY_TYPE))
    timed_out = F.col("status") == "timed-out"
    counts = closed.groupBy(day.alias("day"), "requested_peer_count").agg(
        F.count("*").alias("cases"), F.count_if((F.col("attempts") == params.MAX_RETRIES + 1) & ~timed_out).alias("last_wait"), F.count_if(timed_out).alias("timed_out")
    )
    return counts.withColumn("breach_rate", (F.col("last_wait") + F.col("timed_out")) / F.col("cases"))
