"""Hand-built verification cases: each request exercises one rule of the flow.

All ids, usernames and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import UTC, at, write_tables
from verdictflow.plans import verification as PV

HOUR = 3600


def req(vid, user, t, **body):
    b = {"userId": user, "contentUrl": f"https://example.com/{vid}"}
    b.update(body)
    return (vid, json.dumps(b), at(t), sum(map(ord, vid)) * 7 + int(t))


def verdict(vid, t, seq, approved, peer="peer-1", **extra):
    b = {"approved": approved}
    if peer is not None:
        b["peerId"] = peer
    b.update(extra)
    return (vid, json.dumps(b), at(t), seq)


CASES = {
    "v-default": (0, {}, [(1, True, "peer-1"), (3, True, "peer-2"), (6, True, "peer-3")]),
    "v-veto": (1, {}, [(1, False, "peer-1")]),
    "v-mixed": (2, {}, [(1, True, "peer-1"), (3, True, "peer-2"), (6, False, "peer-3")]),
    "v-after-quorum": (3, {"requiredApprovalCount": 2}, [(1, True, "peer-1"), (3, True, "peer-2"), (6, False, "peer-3")]),
    "v-change-of-mind": (4, {"requiredApprovalCount": 2}, [(1, True, "peer-1"), (2, False, "peer-1"), (3, True, "peer-2")]),
    "v-retries": (5, {"requiredApprovalCount": 2}, [(5, True, "peer-1"), (50, True, "peer-2")]),
    "v-boundary": (6, {"requiredApprovalCount": 1}, [(60, True, "peer-1")]),
    "v-anonymous": (7, {"requiredApprovalCount": 2}, [(1, True, None), (2, True, "peer-9")]),
    "v-internal": (8, {"requiredApprovalCount": 1, "forceInternalFailure": True}, [(1, True, "peer-1")]),
    "v-early": (9, {"requiredApprovalCount": 1}, [(-5, False, "peer-1"), (4, True, "peer-1")]),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("verification"))
    requests, verdicts = [], []
    seq = 100
    for vid, (slot, body, vs) in CASES.items():
        t0 = slot * HOUR
        requests.append(req(vid, "u-alice", t0, **body))
        for off, approved, peer in vs:
            seq += 1
            verdicts.append(verdict(vid, t0 + off, seq, approved, peer))
    # Registered one second after the request: not eligible.
    requests.append(req("v-unregistered", "u-bob", 20 * HOUR))
    verdicts.append(verdict("v-unregistered", 20 * HOUR + 2, 999, True))
    # Still open at the end of June: waiting for peers.
    open_at = dt.datetime(2025, 6, 30, 23, 59, 1, tzinfo=UTC)
    requests.append(("v-open", json.dumps({"userId": "u-alice", "contentUrl": "https://example.com/open"}), open_at, 5000))
    write_tables(
        spark, folder,
        registration_requests=[("u-alice", "alice", at(-86400), 1), ("u-bob", "bob", at(-86400), 2)],
        task_completions=[
            (1, "verify-user", "u-alice", True, "mod", at(-3600), 3),
            (2, "verify-user", "u-bob", True, "mod", at(20 * HOUR + 1), 4),
        ],
        verification_requests=requests,
        peer_verdicts=verdicts,
    )
    rows = PV.verification_outcomes(spark, folder).collect()
    return {r["verification_id"]: r for r in rows}


def _seconds(row, slot):
    return (row["decided_at"].replace(tzinfo=UTC) - at(slot * HOUR)).total_seconds()


@pytest.mark.parametrize(
    "vid,status,after,attempts,approved",
    [
        ("v-default", "verified", 6, 1, 3),
        ("v-veto", "rejected-peer", 1, 1, 0),
        ("v-mixed", "rejected-peer", 6, 1, 2),
        ("v-after-quorum", "verified", 3, 1, 2),
        ("v-change-of-mind", "verified", 3, 1, 2),
        ("v-retries", "verified", 50, 4, 2),
        ("v-boundary", "timed-out", 60, 4, 0),
        ("v-anonymous", "verified", 2, 1, 2),
        ("v-internal", "rejected-internal", 1, 1, 1),
        ("v-early", "verified", 4, 1, 1),
    ],
)
def test_case(outcomes, vid, status, after, attempts, approved):
    row = outcomes[vid]
    assert row["status"] == status
    assert _seconds(row, CASES[vid][0]) == after
    assert row["attempts"] == attempts
    assert row["approved_count"] == approved
    if status == "verified":
        assert row["signature_id"] is not None and len(row["signature_hash"]) == 64
    else:
        assert row["signature_id"] is None and row["signature_hash"] is None


def test_veto_names_peer(outcomes):
    assert outcomes["v-veto"]["rejecting_peer_id"] == "peer-1"
    assert outcomes["v-default"]["rejecting_peer_id"] is None


def test_unregistered_at_request_time(outcomes):
    row = outcomes["v-unregistered"]
    assert row["status"] == "rejected-unregistered"
    assert row["attempts"] == 0
    assert row["decided_at"].replace(tzinfo=UTC) == at(20 * HOUR)


def test_still_open(outcomes):
    row = outcomes["v-open"]
    assert row["status"] == "waiting-for-peers"
    assert row["decided_at"] is None and row["attempts"] is None


def test_clamping_and_booleans(spark, tmp_path):
    bodies = [
        ("c1", {"requestedPeerCount": 0}),
        ("c2", {"requestedPeerCount": 3, "requiredApprovalCount": 9}),
        ("c3", {"requestedPeerCount": "2.9", "requiredApprovalCount": 0}),
        ("c4", {"requestedPeerCount": 2.9}),
        ("c5", {"requestedPeerCount": " 4 ", "forceInternalFailure": " ON "}),
        ("c6", {"peerMode": None}),
        ("c7", {"peerMode": "AUTO-APPROVE"}),
        ("c8", {"userId": ""}),
    ]
    rows = []
    for i, (vid, extra) in enumerate(bodies):
        b = {"userId": "u", "contentUrl": "https://example.com"}
        b.update(extra)
        rows.append((vid, json.dumps(b), at(i), i))
    rows.append(("c9", "[1, 2]", at(20), 20))
    folder = write_tables(spark, str(tmp_path), verification_requests=rows)
    got = {r["verification_id"]: r for r in PV.normalize_verifications(spark, folder).collect()}
    assert (got["c1"]["requested_peer_count"], got["c1"]["required_approval_count"]) == (1, 1)
    assert (got["c2"]["requested_peer_count"], got["c2"]["required_approval_count"]) == (3, 3)
    assert (got["c3"]["requested_peer_count"], got["c3"]["required_approval_count"]) == (3, 1)
    assert (got["c4"]["requested_peer_count"], got["c4"]["required_approval_count"]) == (2, 2)
    assert got["c5"]["requested_peer_count"] == 4 and got["c5"]["force_internal_failure"] is True
    assert got["c1"]["peer_mode"] == "manual" and got["c1"]["content_title"] == ""
    assert got["c6"]["error"] == "bad peerMode"
    assert got["c7"]["error"] == "bad peerMode"
    assert got["c8"]["error"] == "userId and contentUrl required"
    assert got["c9"]["error"] == "bad body"
    assert all(got[c]["error"] is None for c in ("c1", "c2", "c3", "c4", "c5"))


def test_verdict_booleans(spark, tmp_path):
    values = [(" ON ", True), (2, True), ("y", False), ("absent", False), ([0], True), ({}, False), (0.0, False)]
    rows = []
    for i, (v, _) in enumerate(values):
        b = {"peerId": f"p{i}"}
        if v != "absent":
            b["approved"] = v
        rows.append(("v", json.dumps(b), at(i), i))
    rows.append(("v", json.dumps({"approved": True}), at(9), 9))
    folder = write_tables(spark, str(tmp_path), peer_verdicts=rows)
    got = {r["seq"]: r for r in PV.normalize_verdicts(spark, folder).collect()}
    for i, (_, want) in enumerate(values):
        assert got[i]["approved"] is want, values[i]
    anon = got[9]
    assert anon["anonymous"] and anon["peer_id"].startswith("manual-peer-") and len(anon["peer_id"]) == 20
    assert got[0]["reason"] == ""


def test_signature_hash_example(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        registration_requests=[("u", "alice", at(-10), 1)],
        task_completions=[(1, "verify-user", "u", True, "m", at(-5), 2)],
        verification_requests=[("v1", json.dumps({"userId": "u", "contentUrl": "https://example.com", "requiredApprovalCount": 1}), at(0), 3)],
        peer_verdicts=[verdict("v1", 1, 4, True)],
    )
    row = PV.sign_content(spark, folder).collect()[0]
    assert row["signature_hash"] == "8f8f3b80b24308f7cdfb0e854a685e6d99a34fc434e40021f88ba264bac1f470"
    assert row["signature_id"] == "2ac3d6d7-6606-cdd8-a056-d05bde856984"
