"""Distributed ordered helpers against brute-force pandas answers.

The inputs are small random rows with one hot key holding a third of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from verdictflow.functions.order import global_position
from verdictflow.functions.ranges import largest_gap, nearest_rank_quantile, running_sum
from verdictflow.operators.quorum import quorum_state


def _frame(spark, n=3000, seed=7):
    rng = np.random.default_rng(seed)
    keys = np.where(rng.random(n) < 1 / 3, "hot", rng.choice([f"k{i}" for i in range(40)], n))
    t = rng.integers(0, 500, n)
    v = rng.integers(-3, 4, n)
    pdf = pd.DataFrame({"key": keys, "t": t.astype("int64"), "seq": np.arange(n, dtype="int64"), "v": v.astype("int64")})
    return pdf, spark.createDataFrame(pdf)


def test_running_sum(spark):
    pdf, df = _frame(spark)
    got = running_sum(df, ["key"], ["t", "seq"], "v", "run", parts=7).toPandas()
    want = pdf.sort_values(["key", "t", "seq"]).assign(run=lambda d: d.groupby("key")["v"].cumsum())
    m = got.merge(want, on=["key", "seq"], suffixes=("", "_w"))
    assert len(m) == len(pdf)
    assert (m["run"] == m["run_w"]).all()


def test_largest_gap(spark):
    pdf, df = _frame(spark)
    got = largest_gap(df, ["key"], "t", parts=5).toPandas().set_index("key")["largest_gap"]
    for key, grp in pdf.groupby("key"):
        s = np.sort(grp["t"].to_numpy())
        want = float(np.max(np.diff(s))) if len(s) > 1 else 0.0
        assert got[key] == want, key


def test_nearest_rank_quantile(spark):
    pdf, df = _frame(spark)
    got = nearest_rank_quantile(df, ["key"], "t", 0.95, "p", accuracy=100).toPandas().set_index("key")["p"]
    for key, grp in pdf.groupby("key"):
        s = np.sort(grp["t"].to_numpy())
        want = s[math.ceil(0.95 * len(s)) - 1]
        assert got[key] == want, key


def test_global_position(spark):
    pdf, df = _frame(spark)
    got = global_position(df, ["t", "seq"], "pos", parts=6).toPandas()
    want = pdf.sort_values(["t", "seq"]).reset_index(drop=True)
    want["pos"] = np.arange(1, len(want) + 1)
    m = got.merge(want, on="seq", suffixes=("", "_w"))
    assert (m["pos"] == m["pos_w"]).all()


def test_quorum_state_over_many_ranges(spark):
    """A case that spans several ranges still finds its exact k-th approval, also if k is never reached."""
    rng = np.random.default_rng(3)
    rows = []
    for case in range(30):
        n = 400 if case < 3 else int(rng.integers(1, 12))
        k = {1: 150, 2: 1000}.get(case) or int(rng.integers(1, 6))
        for i in range(n):
            rows.append((f"c{case}", f"p{i}", case in (1, 2) or bool(rng.random() < 0.9), int(rng.integers(0, 1000)), case * 10_000 + i, k))
    pdf = pd.DataFrame(rows, columns=["verification_id", "peer_id", "approved", "ts", "seq", "k"])
    df = spark.createDataFrame(pdf)
    got = quorum_state(df, parts=12).toPandas().set_index("verification_id")
    for case, grp in pdf.groupby("verification_id"):
        g = grp.sort_values(["ts", "seq"])
        k = g["k"].iloc[0]
        approvals, decision, at = 0, None, None
        for r in g.itertuples():
            if not r.approved:
                decision, at = "rejected", r.seq
                break
            approvals += 1
            if approvals == k:
                decision, at = "approved", r.seq
                break
        row = got.loc[case]
        assert (row["decision"] if isinstance(row["decision"], str) else None) == decision, case
        if decision:
            assert row["deciding_seq"] == at
        assert row["approval_count"] == approvals


def test_flooded_case_spreads_over_tasks(spark):
    """With joins by case that shuffle, one case's verdicts are still reduced and walked in several tasks."""
    from pyspark.sql import functions as F

    from verdictflow.functions.ranges import range_partition
    from verdictflow.operators.verification import first_verdict_per_peer

    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in held}
    for name, value in held.items():
        spark.conf.set(name, value)
    try:
        verdicts = spark.range(2000).selectExpr(
            "'flooded' verification_id", "concat('p', id) peer_id", "true approved", "false anonymous", "id ts", "id seq", "'in-window' disposition"
        )
        cases = spark.createDataFrame([("flooded", 5000)], "verification_id string, k int")
        firsts = first_verdict_per_peer(verdicts.join(cases, "verification_id"))
        assert firsts.select(F.spark_partition_id().alias("task")).distinct().count() > 1
        walked = range_partition(firsts, ["verification_id"], ["ts", "seq", "peer_id"], parts=8)
        assert walked.select("__part").distinct().count() > 1
        (row,) = quorum_state(firsts, parts=8).collect()
        assert row.decision is None and row.approval_count == 2000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_next_in_order(spark):
    from verdictflow.functions.ranges import next_in_order

    pdf, df = _frame(spark)
    got = next_in_order(df, ["key"], ["t", "seq"], ["t", "seq"], parts=7).toPandas().set_index("seq")
    want = pdf.sort_values(["key", "t", "seq"]).copy()
    want["nt"] = want.groupby("key")["t"].shift(-1)
    want["ns"] = want.groupby("key")["seq"].shift(-1)
    for r in want.itertuples():
        row = got.loc[r.seq]
        if pd.isna(r.ns):
            assert pd.isna(row["next_seq"])
        else:
            assert row["next_seq"] == r.ns and row["next_t"] == r.nt


def test_first_after(spark):
    from pyspark.sql import functions as F

    from verdictflow.functions.ranges import first_after

    pdf, df = _frame(spark)
    df = df.withColumn("val", F.when(F.col("v") > 1, F.col("seq")))
    got = first_after(df, ["key"], ["t", "seq"], "val", "fa", parts=7).toPandas().set_index("seq")
    want = pdf.sort_values(["key", "t", "seq"]).copy()
    want["val"] = want["seq"].where(want["v"] > 1)
    for key, grp in want.groupby("key"):
        vals = grp["val"].tolist()
        for i, s in enumerate(grp["seq"]):
            later = [x for x in vals[i + 1:] if not pd.isna(x)]
            expect = later[0] if later else None
            g = got.loc[s, "fa"]
            assert (pd.isna(g) and expect is None) or g == expect, (key, s)
