"""Replays under other conditions, against deciding every case on its own."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from helpers import at, write_tables
from verdictflow import params
from verdictflow.functions import json as J
from verdictflow.operators import moderation as M
from verdictflow.operators import verification as V
from verdictflow.plans import scenarios
from verdictflow.plans.flows import Flows


def test_delays_are_read_from_numbers_and_text(spark):
    values = ["1.0", "-3", "2", "true", "false", "null", "[1]", '"0.5"', '" 7 "', '"NaN"', '"fast"', '""', '"1e2"', '"infinity"', '"5d"']
    df = spark.createDataFrame([(i, f'{{"d": {v}}}') for i, v in enumerate(values)] + [(len(values), "{}")], "i int, body string")
    found = [r.d for r in J.with_fields(df, "body", ["d"]).select("i", J.coerce_float("d", 9).alias("d")).orderBy("i").collect()]
    assert math.isnan(found.pop(9))
    assert found == [1, -3, 2, 1, 0, 9, 9, 0.5, 7, 9, 9, 100, 9, 9, 9]


@pytest.mark.parametrize("wait", [5, 15, 86_400])
def test_other_deadlines_decide_like_a_whole_run_with_them(spark, data_root, wait):
    folder = f"{data_root}/sf0.001"
    f = Flows(spark, folder)

    def run(seconds):
        firsts = V.first_verdict_per_peer(V.correlate_verdicts(f.verdicts, f.cases, seconds))
        triaged = M.triage_reports(f.valid_reports, f.task_completions, seconds)
        reports = M.decide_reports(M.resolve_objections(M.objection_window(triaged, f.objections), f.task_completions))
        cases = V.verification_outcomes(f.cases, firsts, timeout_s=seconds)
        rows = [("verification", *r) for r in cases.select("verification_id", "status", "ts", "decided_at").collect()]
        return {r[:2]: r[2:] for r in rows + [("report", *r) for r in reports.select("report_id", "status", "ts", "decided_at").collect()]}

    usual, other = run(15), run(wait)
    cases, changed, times = Counter(), Counter(), defaultdict(list)
    for key, (status, ts, decided_at) in other.items():
        group = key[0], status
        cases[group] += 1
        changed[group] += status != usual[key][0]
        if decided_at:
            times[group].append((decided_at - ts).total_seconds())
    found = {(r.flow, r.status): r for r in scenarios.deadline_what_if(spark, folder, [wait, 60]).where(f"wait_s = {wait}").collect()}
    assert {k: (r.cases, r.changed) for k, r in found.items()} == {k: (n, changed[k]) for k, n in cases.items()}
    for k, r in found.items():
        assert r.mean_s == (pytest.approx(sum(times[k]) / len(times[k])) if times[k] else None)


def simulate(case, given):
    """Status and decision time of one verification in automatic mode."""
    if not case.registered:
        return "rejected-unregistered", case.ts
    end, k = case.ts + dt.timedelta(seconds=60), case.required_approval_count
    answers = [(v.ts, v.seq, v.peer_id, v.approved) for v in given]
    for n in range(1, 2 if case.peer_mode == "auto-reject" else k + 1):
        approves = case.peer_mode == "auto-approve" or case.peer_mode == "auto-mixed" and (n < k or k == 1)
        moment = case.ts + dt.timedelta(seconds=case.delay_s * n * (n + 1) / 2)
        if moment >= end:
            break
        answers.append((moment, math.inf, f"peer-{n}", approves))
    heard, approvals = set(), 0
    for moment, _, peer, approves in sorted(answers, key=lambda a: a[:2]):
        if peer in heard or not case.ts <= moment < end:
            continue
        heard.add(peer)
        approvals += approves
        if not approves:
            return "rejected-peer", moment
        if approvals == k:
            return "rejected-internal" if case.force_internal_failure else "verified", moment
    return "timed-out", end


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_simulated_peers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    f = Flows(spark, folder)
    requests = V.valid_requests(V.normalize_verifications(f.tables.verification_requests, delays=True))
    cases = V.check_registration(requests, f.users).where("peer_mode != 'manual'").collect()
    given = defaultdict(list)
    for v in f.verdicts.collect():
        given[v.verification_id].append(v)
    found = {r.id: r for r in scenarios.simulated_outcomes(spark, folder).where("kind = 'verification'").collect()}
    assert cases and {k: (r.mode, r.status, r.decided_at) for k, r in found.items()} == {
        c.verification_id: (c.peer_mode, *simulate(c, given[c.verification_id])) for c in cases}


def test_simulated_owners(spark, tmp_path):
    # Made-up reports: one objection in time, one too late, one given objection before the simulated one, one invalid report.
    def report(name, **more):
        return {"report_id": name, "body": json.dumps({"reporterId": "r", "postId": name, "postOwnerId": "o", "objectionMode": "auto-object", **more}), "ts": at(0), "seq": ord(name)}

    reports = [report("a"), report("b", objectionDelaySeconds=15), report("c", objectionDelaySeconds="10"), report("d"), report("e", objectionMode="manual")]
    done = [{"case_id": r["report_id"], "form": params.FORM_CHECK_REPORT, "decision": r["report_id"] != "d", "ts": at(10), "seq": i} for i, r in enumerate(reports)]
    # The second review comes between the given and the simulated objection of c.
    done += [{"case_id": c, "form": params.FORM_REVIEW_OBJECTION, "decision": False, "ts": at(16), "seq": 10 + i} for i, c in enumerate("abc")]
    objections = [{"report_id": "c", "ts": at(12), "seq": 1}]
    folder = write_tables(spark, str(tmp_path), reports=reports, task_completions=done, objections=objections)
    found = {r.id: (r.mode, r.status, r.decided_at and r.decided_at.second) for r in scenarios.simulated_outcomes(spark, folder).collect()}
    assert found == {"a": ("auto-object", "objection-approved", 16), "b": ("auto-object", "deleted", 25),
                     "c": ("auto-object", "objection-approved", 16), "d": ("auto-object", "dismissed", 10)}
