"""Service records, feeds and second opinions against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

import oracle
from helpers import at
from verdictflow.operators import registration as R
from verdictflow.plans import audit as PAu
from verdictflow.plans.flows import Flows


@pytest.fixture(scope="module")
def folder():
    return oracle.data_dir("sf0.001")


@pytest.fixture(scope="module")
def flows(spark, folder):
    return Flows(spark, folder)


def test_latest_state(spark, folder, flows):
    state = {}
    for u in flows.registrations.where("error is null").collect():
        state["user", u.user_id] = ("pending", u.username, u.ts)
    for c in R.first_decisions(flows.task_completions, "verify-user").where("decision is not null").collect():
        username = state.get(("user", c.case_id), (None, None))[1]
        state["user", c.case_id] = ("registered" if c.decision else "rejected", username, c.decided_at)
    for v in flows.verification_outcomes.collect():
        state["verification", v.verification_id] = (v.status, None, v.decided_at or v.ts)
    updates = defaultdict(list)
    for r in flows.decided_reports.collect():
        state["report", r.report_id] = ("pending-review", None, r.ts)
        if r.reviewed_at:
            updates[r.report_id].append((r.reviewed_at, 0, "awaiting-objection" if r.report_valid else "dismissed"))
        if r.status == "deleted":
            updates[r.report_id].append((r.decided_at, 1, "deleted"))
    for o in flows.objections.collect():
        updates[o.report_id].append((o.ts, 2, "objection-received"))
    for report, changes in updates.items():
        if ("report", report) in state:
            last = max(changes)
            state["report", report] = (last[2], None, last[0])
    found = PAu.latest_state(spark, folder).collect()
    assert {(r.kind, r.id): (r.status, r.username, r.updated_at) for r in found} == state
    assert len(found) == len(state)
