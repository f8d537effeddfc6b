"""What the state of a stream costs for each key: with millions of keys it decides how long a stream takes."""

import json
from types import SimpleNamespace

from pyspark.sql import Row

from helpers import at, write_tables
from verdictflow.sources.tables import SCHEMAS
from verdictflow.streaming import registrations as SR
from verdictflow.streaming import reports as SRp
from verdictflow.streaming import verifications as SV
from verdictflow.streaming.reports import Report
from verdictflow.streaming.verifications import Case


class MemoryState:
    """Stands in for one key's state variable."""

    def __init__(self):
        self.value, self.entries = None, {}

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def containsKey(self, key):
        return key in self.entries

    def getValue(self, key):
        return self.entries[key]

    def updateValue(self, key, value):
        self.entries[key] = value

    def iterator(self):
        return iter(self.entries.items())


def changes(decider, events):
    """What a new key's first events send out."""
    handle = SimpleNamespace(getValueState=lambda *_: MemoryState(), getMapState=lambda *_: MemoryState(), registerTimer=lambda _: None)
    decider.init(handle)
    return list(decider.handleInputRows(("k",), iter(events), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)))


def test_all_changes_of_a_report_leave_in_one_value():
    about = {"post_id": "p", "post_owner_id": "o", "reporter_id": "r", "signature_id": None}
    out = changes(Report(15, 60), [Row(kind="report", us=5, seq=1, **about), Row(kind="objection", us=6, seq=2), Row(kind="objection", us=7, seq=3)])
    assert [len(row) for row in out] == [1]
    assert [x["output"] for x in json.loads(out[0].changed)] == ["result", "label", "label"]


def test_all_changes_of_a_case_leave_in_one_value():
    request = Row(kind="request", us=5, seq=1, user_id="u", k=1, force=False)
    out = changes(Case(15, 2), [request, Row(kind="eligible", registered=True, version=1), Row(kind="verdict", us=6, seq=2, peer_id="a", approved=True)])
    assert [len(row) for row in out] == [1]
    assert [x.get("status", x.get("disposition")) for x in json.loads(out[0].changed)] == ["verified", "accepted"]


def test_users_need_no_python(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    users = SR.decide(SR.registration_events(*(spark.read.schema(SCHEMAS[n]).parquet(f"{folder}/{n}.parquet") for n in ("registration_requests", "task_completions"))))
    assert "Python" not in users._jdf.queryExecution().toString()


def test_reports_need_no_python(spark):
    """Only a report that still waits for its deadline goes on to the state with timers."""
    second = 1_000_000
    events = [
        ("a", "report", 1 * second, 1, None), ("a", "review", 2 * second, 2, True), ("a", "objection", 3 * second, 3, None), ("a", "objection", 4 * second, 4, None),
        ("b", "report", 1 * second, 5, None), ("b", "review", 2 * second, 6, True),
        ("c", "report", 1 * second, 7, None), ("c", "review", 20 * second, 8, True),
        ("", "tick", 20 * second, None, None),
    ]
    rows = [(key, kind, us, seq, "p", "o", "r", None, decision) for key, kind, us, seq, decision in events]
    facts = SRp.gather(spark.createDataFrame(rows, SRp.EVENT_SCHEMA))
    decided = SRp.decide_gathered(facts.where("not tick"), 20 * second, 15, 60)
    got = {r.key: (r.waits, [x.status or x.disposition for x in r.changed]) for r in decided.collect()}
    assert {k: (w, x[:1], sorted(x[1:])) for k, (w, x) in got.items()} == {
        "a": (False, ["objection-received"], ["accepted", "duplicate"]),
        "b": (False, ["deleted"], []),
        "c": (True, ["awaiting-objection"], []),
    }
    assert {r.key for r in SRp.waiting_events(decided).collect()} == {"c"}
    assert "Python" not in decided._jdf.queryExecution().toString()


def test_cases_need_no_python(spark):
    """Only a case that still waits for its deadline goes on to the state with timers."""
    second = 1_000_000
    names = [f.split()[0] for f in SV.EVENT_SCHEMA.split(", ")]
    events = [{"key": "", "kind": "tick", "us": 100 * second}]
    for case, us in (("a", 10 * second), ("b", 10 * second), ("c", 90 * second)):
        events.append({"key": case, "kind": "request", "us": us, "seq": 1, "user_id": "u", "k": 1, "force": False})
        events.append({"key": case, "kind": "eligible", "registered": True, "version": 1})
    for seq, (peer, us) in enumerate([("x", 11), ("y", 12), ("x", 9)]):
        events.append({"key": "a", "kind": "verdict", "us": us * second, "seq": seq, "peer_id": peer, "approved": True})
    facts = SV.gather(spark.createDataFrame([tuple(e.get(n) for n in names) for e in events], SV.EVENT_SCHEMA))
    decided = SV.decide_gathered(facts.where("not tick"), 100 * second, 15, 2)
    assert sorted((r.key, r.waits, x.seq, x.status or x.disposition) for r in decided.collect() for x in r.changed if x.output == "label") == [
        ("a", False, 0, "accepted"), ("a", False, 1, "late"), ("a", False, 2, "early"),
    ]
    assert {r.key: (r.waits, x.status) for r in decided.collect() for x in r.changed if x.output == "result"} == {
        "a": (False, "verified"), "b": (False, "timed-out"), "c": (True, "waiting-for-peers"),
    }
    assert {r.key for r in SV.waiting_events(decided).collect()} == {"c"}
    assert "Python" not in decided._jdf.queryExecution().toString()
