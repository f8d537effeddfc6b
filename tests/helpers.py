"""Times and small hand-built table folders for the tests."""

from __future__ import annotations

import datetime as dt

from verdictflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 6, 2, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    """BASE plus a number of seconds."""
    return BASE + dt.timedelta(seconds=seconds)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each named table (a list of tuples or dicts) as Parquet under ``folder``.

    Tables that are not given are written empty, so every reader finds its input.
    """
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        rows = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else r for r in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
