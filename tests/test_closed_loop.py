"""Registry queries against replaying every write and revocation one by one."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import UTC
from verdictflow.operators import attestation as A


def replay(events):
    """Apply (turn, kind, row) in order; a row is a dict."""
    registry, counts = {}, []
    for _, kind, row in sorted(events, key=lambda e: e[0]):
        if kind == "write":
            registry[row["signature_id"]] = {**row, "is_valid": True, "invalidated_by": None, "reason": None, "at": None}
            continue
        wanted = {c: row[c] for c in ("signature_id", "content_url") if row[c] is not None}
        hit = [r for r in registry.values() if all(r[c] == v for c, v in wanted.items())]
        for r in hit:
            r |= {"is_valid": False, "invalidated_by": row["invalidated_by"], "reason": row["reason"], "at": row["ts"]}
        counts.append((row.get("seq"), len(hit)))
    return registry, counts


def compare(found, registry):
    fields = ["verification_id", "user_id", "content_url", "signature_hash"]
    got = {r.signature_id: (*[r[c] for c in fields], r.written_at, r.is_valid, r.invalidated_by, r.invalidated_reason) for r in found}
    assert got == {k: (*[r[c] for c in fields], r["ts"], r["is_valid"], r["invalidated_by"], r["reason"]) for k, r in registry.items()}


def test_random_selectors_and_equal_times(spark):
    draw = random.Random(8)

    def ts():
        return dt.datetime(2025, 6, 2, 0, 0, draw.randrange(12), tzinfo=UTC).replace(tzinfo=None)

    writes = [{"signature_id": draw.choice("abcd"), "verification_id": "v", "user_id": str(i), "content_url": draw.choice("xyz"), "signature_hash": "h", "ts": ts(), "seq": 2 * i} for i in range(40)]
    revocations = []
    for i in range(60):
        chosen = draw.choice([(1, 0), (0, 1), (1, 1)])
        revocations.append({"signature_id": draw.choice("abcde") if chosen[0] else None, "content_url": draw.choice("xyzw") if chosen[1] else None,
                            "invalidated_by": f"by{i}", "reason": f"why{i}", "ts": ts(), "seq": 2 * i + 1})
    w = spark.createDataFrame([tuple(r.values()) for r in writes], "signature_id string, verification_id string, user_id string, content_url string, signature_hash string, ts timestamp, seq long")
    r = spark.createDataFrame([tuple(r.values()) for r in revocations], "signature_id string, content_url string, invalidated_by string, reason string, ts timestamp, seq long")
    registry, counts = replay([((x["ts"], x["seq"]), "write" if "user_id" in x else "revoke", x) for x in writes + revocations])
    compare(A.attestation_registry(w, r).collect(), registry)
    found = A.invalidation_counts(r, A.write_versions(w)).collect()
    assert sorted((x.invalidation_seq, x.invalidated) for x in found) == sorted(counts)
    assert all(x.found == (x.invalidated > 0) for x in found)


FIELDS = ["verification_id", "user_id", "content_url", "signature_hash", "ts", "is_valid", "invalidated_by", "reason"]


def changes_by_day(events):
    """Compare the registries at the ends of successive days."""
    before, found = {}, {}
    for day in sorted({row["ts"].date() for _, _, row in events}):
        registry, _ = replay([e for e in events if e[2]["ts"].date() <= day])
        now = {k: tuple(r[c] for c in FIELDS) for k, r in registry.items()}
        for k in now.keys() - {k for k in before if before[k] == now[k]}:
            old, new = before[k][5] if k in before else None, now[k][5]
            found[day, k] = ("added" if old is None else "revoked" if old > new else "restored" if old < new else "updated", *now[k])
        before = now
    return found


def test_daily_changes_with_few_keys(spark):
    draw = random.Random(3)
    events = []
    for i in range(240):
        ts = dt.datetime(2025, 6, 1 + draw.randrange(6), draw.randrange(24))
        if draw.random() < 0.4:
            row = {"signature_id": draw.choice("abcdef"), "verification_id": "v", "user_id": draw.choice("12"), "content_url": draw.choice("xyz"), "signature_hash": "h", "ts": ts, "seq": i}
        else:
            url = draw.choice(["x", "y", None])
            row = {"signature_id": draw.choice(["a", "b", None]) if url else draw.choice("abc"), "content_url": url, "invalidated_by": draw.choice("pq"), "reason": None, "ts": ts, "seq": i}
        events.append(((ts, i), "write" if "user_id" in row else "revoke", row))
    w = spark.createDataFrame([tuple(r.values()) for _, k, r in events if k == "write"], "signature_id string, verification_id string, user_id string, content_url string, signature_hash string, ts timestamp, seq long")
    r = spark.createDataFrame([tuple(r.values()) for _, k, r in events if k == "revoke"], "signature_id string, content_url string, invalidated_by string, reason string, ts timestamp, seq long")
    assert {(x[0], x[1]): tuple(x)[2:] for x in A.registry_changes(w, r).collect()} == changes_by_day(events)
