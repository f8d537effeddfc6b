"""Streams equal their batch twins, across micro-batch splits, orders and restarts.

Each table of the smallest folder is re-written as three files in seq order;
the streams read one file per source per micro-batch.  Restart tests stop
after the first third to arrive and resume from the checkpoint with the rest.
"""

from __future__ import annotations

import pytest

import oracle
from helpers import at, write_tables
from verdictflow.plans import verification as PV
from verdictflow.plans.flows import Flows
from verdictflow.sources.tables import SCHEMAS, read_table
from verdictflow.streaming import reports as SRp
from verdictflow.streaming import verifications as SV

ORDER = {"topic_messages": "offset", "delivery_log": "offset", "content_snapshots": "fetched_at"}


def write_part(spark, source: str, target: str, part: int, parts: int = 3, tables=tuple(SCHEMAS)) -> None:
    """Append the ``part``-th third (by seq) of the ``tables`` of ``source`` to ``target``."""
    for name in tables:
        df = read_table(spark, source, name)
        col = ORDER.get(name, "seq")
        bounds = df.approxQuantile(col, [i / parts for i in range(1, parts)], 0.0) if name not in ("content_snapshots",) else []
        if name == "content_snapshots":
            chunk = df if part == 0 else df.limit(0)
        else:
            lo = bounds[part - 1] if part > 0 else None
            hi = bounds[part] if part < parts - 1 else None
            cond = None
            if lo is not None:
                cond = df[col] > lo
            if hi is not None:
                cond = (df[col] <= hi) if cond is None else cond & (df[col] <= hi)
            chunk = df if cond is None else df.where(cond)
        chunk.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


@pytest.fixture(scope="module")
def source():
    return oracle.data_dir("sf0.001")


@pytest.fixture(scope="module")
def split(spark, source, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split"))
    for part in range(3):
        write_part(spark, source, target, part)
    return target


def same(got_df, want_df, cols):
    got = oracle.spark_rows(got_df, cols)
    want = oracle.spark_rows(want_df, cols)
    assert len(got) == len(want) > 0
    assert oracle.diff(got, want) == ""


CASE_TABLES = [
    "registration_requests", "task_completions", "verification_requests", "peer_verdicts", "reports", "objections", "attestation_writes",
]


# In the second order the newest rows arrive first and all others are late.
ORDERS = [[0, 1, 2], [2, 1, 0]]


OUTCOME = ["verification_id", "status", "decided_at", "attempts", "approved_count"]
LABEL = ["source", "seq", "case_id", "ts", "disposition"]


def test_verifications_with_uneven_files(spark, source, tmp_path):
    """All verdicts arrive with the first third of the requests."""
    for name in CASE_TABLES:
        parts = 3 if name == "verification_requests" else 1
        for part in range(parts):
            rows = read_table(spark, source, name)
            chunk = rows.where(f"seq % 3 = {part}") if parts == 3 else rows
            chunk.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    run_dir = SV.run(spark, str(tmp_path), max_files=1)
    same(SV.read_outcomes(spark, run_dir), PV.verification_outcomes(spark, source), OUTCOME)


def test_what_falls_on_the_last_moment_is_decided(spark, tmp_path):
    """A deadline at ``as_of`` has passed, one a second later is open, in stream and batch."""
    body = '{"reporterId":"a","postId":"p","postOwnerId":"b"}'
    ask = '{"userId":"u","contentUrl":"https://a.example/1"}'
    folder = write_tables(
        spark, str(tmp_path),
        registration_requests=[{"user_id": "u", "username": "u", "ts": at(0), "seq": 1}],
        reports=[{"report_id": r, "body": body, "ts": at(1), "seq": 1 + i} for i, r in enumerate(("r1", "r2", "r3", "r4"))],
        task_completions=[
            {"case_id": case, "form": form, "decision": decision, "ts": at(second), "seq": seq}
            for seq, (case, form, decision, second) in enumerate([
                ("u", "verify-user", True, 10),
                ("r1", "check-report-valid", True, 85),
                ("r2", "check-report-valid", True, 86),
                ("r3", "check-report-valid", False, 100),
                ("r4", "check-report-valid", True, 80),
                ("r4", "review-objection", False, 100),
            ])
        ],
        objections=[{"report_id": "r4", "ts": at(81), "seq": 1}],
        verification_requests=[
            {"verification_id": "v1", "body": ask, "ts": at(40), "seq": 1},
            {"verification_id": "v2", "body": ask, "ts": at(41), "seq": 2},
        ],
    )
    flows = Flows(spark, folder, as_of=at(100))
    reports = SRp.read_outcomes(spark, SRp.run(spark, folder, as_of=at(100)))
    assert {r.report_id: (r.status, r.cause) for r in reports.collect()} == {
        "r1": ("deleted", "no-objection"),
        "r2": ("awaiting-objection", None),
        "r3": ("dismissed", "invalid"),
        "r4": ("objection-approved", "objection-upheld"),
    }
    same(reports, flows.report_outcomes, ["report_id", "status", "cause", "decided_at"])
    cases = SV.read_outcomes(spark, SV.run(spark, folder, as_of=at(100)))
    assert {r.verification_id: r.status for r in cases.collect()} == {"v1": "timed-out", "v2": "waiting-for-peers"}
    same(cases, flows.verification_outcomes, OUTCOME)
