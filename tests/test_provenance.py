"""The history of content URLs across flows."""

from __future__ import annotations

import json

from helpers import at, write_tables
from verdictflow import params
from verdictflow.plans import audit


def test_history_of_each_url(spark, tmp_path):
    # Made-up cases: a request by a stranger, a signature that is revoked, changed content, and reports on known and unknown URLs.
    request = {"verification_id": "v1", "body": json.dumps({"userId": "u", "contentUrl": "http://a"}), "ts": at(0), "seq": 1}
    write = {"signature_id": "s1", "verification_id": "v1", "user_id": "u", "content_url": "http://b", "signature_hash": "h", "ts": at(10), "seq": 1}
    revocation = {"signature_id": "s1", "reason": "wrong", "ts": at(20), "seq": 2}
    reports = [{"report_id": r, "body": json.dumps({"reporterId": "x", "postId": url, "postOwnerId": "o", "reason": "spam"}), "ts": at(30), "seq": i}
               for i, (r, url) in enumerate([("r1", "http://b"), ("r2", "http://c"), ("r3", "http://a")])]
    reviews = [{"case_id": r, "form": params.FORM_CHECK_REPORT, "decision": r != "r3", "ts": at(40), "seq": i} for i, r in enumerate(["r1", "r2", "r3"])]
    snapshots = [{"content_url": "http://b", "fetched_at": at(50 + i), "http_status": 200, "content": text} for i, text in enumerate(["x", "x", "y"])]
    folder = write_tables(spark, str(tmp_path), verification_requests=[request, request], attestation_writes=[write], invalidations=[revocation],
                          reports=reports, task_completions=reviews, content_snapshots=snapshots)
    found = sorted((r.content_url, int((r["at"] - at(0).replace(tzinfo=None)).total_seconds()), *r[2:]) for r in audit.content_provenance(spark, folder).collect())
    assert found == [
        ("http://a", 0, "decided", "v1", "rejected-unregistered"),
        ("http://a", 0, "requested", "v1", "u"),
        ("http://a", 30, "reported", "r3", "spam"),
        ("http://b", 10, "signed", "s1", "h"),
        ("http://b", 20, "revoked", "s1", "wrong"),
        ("http://b", 30, "reported", "r1", "spam"),
        ("http://b", 52, "changed", "s1", None),
        ("http://b", 55, "deleted", "r1", "no-objection"),
    ]
