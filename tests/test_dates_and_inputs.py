"""Events of any date count, and no single odd input row ends a query."""

import datetime as dt
import json

from helpers import at, write_tables
from verdictflow.plans import verification

LATER = dt.timedelta(days=90)  # past the moment at which deadlines are judged


def tables(spark, tmp_path, **more):
    day = lambda s: at(s) + LATER
    rows = {
        "registration_requests": [("u1", "ann", day(0), 1), ("u2", "bob", day(0), 2)],
        "task_completions": [(1, "verify-user", "u1", True, "m", day(5), 3), (2, "check-report-valid", "r1", True, "m", day(30), 9)],
        "verification_requests": [("v1", json.dumps({"userId": "u1", "contentUrl": "x"}), day(10), 4)],
        "reports": [("r1", json.dumps({"reporterId": "u1", "postId": "p", "postOwnerId": "u2"}), day(20), 5)],
        "attestation_writes": [("s1", "v1", "u1", "x", "ab" * 32, day(20), 6)],
        "invalidations": [("s1", None, None, None, day(40), 7)],
    }
    return write_tables(spark, str(tmp_path), **(rows | more))


def test_many_peers_and_repeated_keys(spark, tmp_path):
    body = '{"userId": "nobody", "userId": "u1", "contentUrl": "x", "requestedPeerCount": 25001}'
    folder = tables(spark, tmp_path, verification_requests=[("v1", body, at(10) + LATER, 4)])
    peers = verification.assign_peers(spark, folder)
    assert sorted(r.peer_index for r in peers.select("peer_index").collect()) == list(range(1, 25002))
