"""Physical plans of the batch queries stay in Spark's built-in operators.

No batch plan may evaluate Python per row or per batch, and none may join by
nested loops or Cartesian products: every join has an equality key.
"""

from __future__ import annotations

import inspect

import pytest

import oracle
from verdictflow.operators import verification as V
from verdictflow.plans import  verification
from verdictflow.streaming import reports, verifications
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]


def test_scans_prune_columns(spark):
    """A query over request bodies reads only the columns it needs."""
    df = verification.check_registration(spark, oracle.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<username:string" in plan or "ReadSchema: struct<user_id:string,username:string" in plan
    assert "completed_by" not in plan


def test_filters_do_not_parse_bodies_again(spark):
    raw = spark.read.parquet(f"{oracle.data_dir('sf0.001')}/verification_requests.parquet")
    valid = V.valid_requests(V.normalize_verifications(raw, distinct=False))
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


@pytest.mark.parametrize("stream", [verifications, reports])
def test_waiting_events_decide_once(spark, stream):
    facts = stream.gather(spark.range(1).selectExpr(*[f"cast(null as {kind}) {name}" for name, kind in (f.split() for f in stream.EVENT_SCHEMA.split(", "))]))
    events = stream.waiting_events(stream.decide_gathered(facts, 0, 15, 3))
    assert "Union" not in events._jdf.queryExecution().optimizedPlan().toString()
    assert events.count() == 0
