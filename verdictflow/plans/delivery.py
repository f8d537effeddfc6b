"""Load-test log queries: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdictflow.operators import delivery as D
from verdictflow.sources.tables import Tables


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Unreceived messages over time per run and partition, and the maximum."""
    return D.consumer_lag(Tables(spark, folder).delivery_log)


def delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run throughput, p95 latency, longest gap, missed and duplicates."""
    return D.delivery_stats(Tables(spark, folder).delivery_log)
