"""Load-test statistics against brute-force pandas over the delivery log."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

import oracle
from verdictflow.plans import delivery as PD
from verdictflow.sources.tables import table_path

MSG = ["run_id", "topic", "partition", "offset"]


def _messages(folder):
    log = pd.read_parquet(table_path(folder, "delivery_log"))
    g = log.groupby(MSG, dropna=False)
    return log, g.agg(sent_at=("ts", "min"), received_at=("received_at", "min"), receipts=("received_at", "count")).reset_index()


def test_consumer_lag(spark):
    folder = oracle.data_dir("sf0.01")
    _, msgs = _messages(folder)
    got = PD.consumer_lag(spark, folder).toPandas().set_index(["run_id", "topic", "partition"])
    for key, grp in msgs.groupby(["run_id", "topic", "partition"]):
        events = pd.concat([
            pd.DataFrame({"at": grp["sent_at"], "d": 1}),
            pd.DataFrame({"at": grp["received_at"].dropna(), "d": -1}),
        ]).groupby("at")["d"].sum().sort_index().cumsum()
        row = got.loc[key]
        assert row["sent"] == len(grp)
        assert row["received"] == grp["received_at"].notna().sum()
        assert row["max_lag"] == max(0, int(events.max()))


def test_delivery_stats(spark):
    folder = oracle.data_dir("sf0.01")
    _, msgs = _messages(folder)
    got = PD.delivery_stats(spark, folder).toPandas().set_index("run_id")
    for run, grp in msgs.groupby("run_id"):
        row = got.loc[run]
        rec = grp[grp["received_at"].notna()]
        lat = np.sort(((rec["received_at"] - rec["sent_at"]).dt.total_seconds() * 1000).to_numpy())
        assert row["sent"] == len(grp) and row["received"] == len(rec)
        assert row["duplicates"] == int((grp["receipts"] - 1).clip(lower=0).sum())
        assert math.isclose(row["p95_latency_ms"], lat[math.ceil(0.95 * len(lat)) - 1], rel_tol=1e-9)
        firsts = np.sort(rec["received_at"].to_numpy())
        gap = float(np.max(np.diff(firsts)) / np.timedelta64(1, "s")) if len(firsts) > 1 else 0.0
        assert math.isclose(row["longest_gap_s"], gap, rel_tol=1e-9, abs_tol=1e-9)
        span = (grp["sent_at"].max() - grp["sent_at"].min()).total_seconds()
        assert math.isclose(row["throughput_msg_s"], len(grp) / span, rel_tol=1e-9)
