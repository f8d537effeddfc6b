"""Load-test delivery logs: consumer lag and per-run delivery statistics.

Each log row is one receipt of a message ``(run_id, topic, partition,
offset)`` sent at ``ts``; ``received_at`` is null for a lost message and a
message received twice has two rows.  A message's receive time is its
earliest receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.order import MICROS, seconds_between
from verdictflow.functions.ranges import largest_gap, nearest_rank_quantile, running_sum

MESSAGE = ["run_id", "topic", "partition", "offset"]


def messages(log: DataFrame) -> DataFrame:
    """One row per message: send time, first receipt and number of receipts."""
    return log.groupBy(*MESSAGE).agg(
        F.min("ts").alias("sent_at"),
        F.min("received_at").alias("received_at"),
        F.count("received_at").alias("receipts"),
    )


def consumer_lag(log: DataFrame) -> DataFrame:
    """Per run and topic partition: sent, received, lost and the maximum lag.

    Lag at an instant is messages sent up to and including it minus messages
    received up to and including it; the maximum is taken over every send or
    receive instant, as a running sum of +1/-1 steps.
    """
    msgs = messages(log)
    group = ["run_id", "topic", "partition"]
    steps = msgs.select(*group, F.col("sent_at").alias("at"), F.lit(1).alias("step")).unionByName(
        msgs.where(F.col("received_at").isNotNull()).select(*group, F.col("received_at").alias("at"), F.lit(-1).alias("step"))
    )
    per_instant = steps.groupBy(*group, "at").agg(F.sum("step").alias("step"))
    lag = running_sum(per_instant, group, ["at"], "step", "lag")
    max_lag = lag.groupBy(*group).agg(F.max("lag").alias("max_lag"))
    counts = msgs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sent"), F.count("received_at").alias("received")
    )
    return counts.join(max_lag, group, "left").select(
        *group,
        "sent",
        "received",
        (F.col("sent") - F.col("received")).alias("lost"),
        F.greatest(F.coalesce(F.col("max_lag"), F.lit(0)), F.lit(0)).cast("long").alias("max_lag"),
    )


def delivery_stats(log: DataFrame) -> DataFrame:
    """Per run: throughput, exact p95 latency, longest receive gap, missed and duplicates."""
    msgs = messages(log).withColumn(
        "latency_ms", (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(MICROS / 1000.0)
    )
    base = msgs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("sent"),
        F.count("received_at").alias("received"),
        F.sum(F.greatest(F.col("receipts") - 1, F.lit(0))).alias("duplicates"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
    p95 = nearest_rank_quantile(msgs.where(F.col("received_at").isNotNull()), ["run_id"], "latency_ms", 0.95, "p95_latency_ms")
    gaps = largest_gap(
        msgs.where(F.col("received_at").isNotNull()).select("run_id", F.unix_micros("received_at").alias("received_us")),
        ["run_id"],
        "received_us",
    )
    span = seconds_between(F.col("first_sent"), F.col("last_sent"))
    j = base.join(p95, "run_id", "left").join(gaps, "run_id", "left")
    return j.select(
        "run_id",
        "sent",
        "received",
        (F.col("sent") - F.col("received")).alias("missed"),
        F.col("duplicates").cast("long").alias("duplicates"),
        F.when(span > 0, F.col("sent") / span).alias("throughput_msg_s"),
        F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
        (F.coalesce(F.col("largest_gap"), F.lit(0.0)) / F.lit(float(MICROS))).alias("longest_gap_s"),
    )
