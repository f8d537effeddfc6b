"""Helpers for results that late rows may replace.

Event time decides, not arrival: a row that arrives late still counts.  Every
change of a result is written with a higher version number, and `latest` picks
the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def earliest(known: list | None, new: list) -> list:
    """The first of two events, each a list that starts with its time and seq."""
    return new if known is None or new[:2] < known[:2] else known


def flag(value) -> bool | None:
    return None if value is None else bool(value)


def latest(results: DataFrame, key: str) -> DataFrame:
    """The last version of every key's result."""
    values = [c for c in results.columns if c not in (key, "version")]
    last = results.groupBy(key).agg(F.max_by(F.struct(*values), "version").alias("last"))
    return last.select(key, "last.*")


def typed_row(schema: str, **values: Column) -> Column:
    """A struct with the fields of ``schema``; those that aren't given are null."""
    fields = [field.split() for field in schema.split(", ")]
    return F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])
