"""Readers for the platform's event tables.

Each table is Parquet at ``<folder>/<name>.parquet``.  Readers select only the
declared columns so Parquet column pruning applies, and Catalyst pushes any
later filter on plain columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_BIN = T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "registration_requests": _schema(("user_id", _S), ("username", _S), ("ts", _TS), ("seq", _L)),
    "task_completions": _schema(
        ("task_key", _L), ("form", _S), ("case_id", _S), ("decision", _B), ("completed_by", _S), ("ts", _TS), ("seq", _L)
    ),
    "verification_requests": _schema(("verification_id", _S), ("body", _S), ("ts", _TS), ("seq", _L)),
    "peer_verdicts": _schema(("verification_id", _S), ("body", _S), ("ts", _TS), ("seq", _L)),
    "reports": _schema(("report_id", _S), ("body", _S), ("ts", _TS), ("seq", _L)),
    "objections": _schema(("report_id", _S), ("explanation", _S), ("ts", _TS), ("seq", _L)),
    "attestation_writes": _schema(
        ("signature_id", _S), ("verification_id", _S), ("user_id", _S), ("content_url", _S),
        ("signature_hash", _S), ("ts", _TS), ("seq", _L),
    ),
    "invalidations": _schema(
        ("signature_id", _S), ("content_url", _S), ("invalidated_by", _S), ("reason", _S), ("ts", _TS), ("seq", _L)
    ),
    "topic_messages": _schema(
        ("topic", _S), ("key", _BIN), ("value", _BIN), ("partition", _I), ("offset", _L), ("timestamp", _TS)
    ),
    "delivery_log": _schema(
        ("run_id", _S), ("topic", _S), ("partition", _I), ("offset", _L), ("ts", _TS), ("received_at", _TS)
    ),
    "social_events": _schema(("event_id", _S), ("type", _S), ("ts", _TS), ("payload", _S), ("seq", _L)),
    "posts": _schema(("post_id", _S), ("author_id", _S), ("content", _S), ("created_at", _TS), ("seq", _L)),
    "read_receipts": _schema(("source_event_id", _S), ("read_at", _TS), ("seq", _L)),
    "content_snapshots": _schema(("content_url", _S), ("fetched_at", _TS), ("http_status", _I), ("content", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one event table with its declared schema (no footer inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, d).reports``."""

    def __init__(self, spark: SparkSession, folder: str):
        # Like the platform's own parser, take the last value of a repeated JSON key.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
