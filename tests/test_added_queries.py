"""Moderator workload and signature churn against brute-force pandas answers."""

from __future__ import annotations

import hashlib

import pandas as pd

import oracle
from verdictflow.plans import audit as PAU
from verdictflow.sources.tables import table_path


def test_moderator_workload_counts(spark):
    folder = oracle.data_dir("sf0.01")
    tc = pd.read_parquet(table_path(folder, "task_completions")).drop_duplicates()
    tc["day"] = tc["ts"].dt.tz_convert("UTC").dt.date
    want = tc.groupby(["completed_by", "form", "day"], dropna=False).agg(
        completions=("task_key", "size"), cases=("case_id", "nunique"),
        null_decisions=("decision", lambda s: int(s.isna().sum())),
    ).reset_index()
    got = PAU.moderator_workload(spark, folder).toPandas()
    m = got.merge(want, on=["completed_by", "form", "day"], how="outer", suffixes=("", "_w"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in ["completions", "cases", "null_decisions"]:
        assert (m[c] == m[c + "_w"]).all(), c
    assert (m["known_cases"] <= m["completions"]).all()
