"""Ordering, deduplication and time helpers shared by all flows.

"First" and "last" always mean by ``(ts, seq)``: ``ts`` is event time and
``seq`` the ingestion number that breaks ties.  Picking the first or last row
of a key is written as an aggregate of a struct minimum or maximum rather
than as a ranking window: aggregates combine partially on the map side, so a
key that holds a large share of all rows is reduced before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize

MICROS = 1_000_000


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows that repeat exactly (redeliveries) count once."""
    return df.dropDuplicates()


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], agg) -> DataFrame:
    order_fields = [F.col(c).alias(f"__o{i}") for i, c in enumerate(order)]
    value_fields = [F.col(c).alias(c) for c in cols if c not in keys]
    picked = df.groupBy(*keys).agg(agg(F.struct(*order_fields, *value_fields)).alias("__pick"))
    return picked.select(*keys, *[F.col("__pick")[c].alias(c) for c in cols if c not in keys])


def first_by(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """One row per key: the columns of its first row by ``order``."""
    return _pick(df, list(keys), list(order), list(cols), F.min)


def last_by(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """One row per key: the columns of its last row by ``order``."""
    return _pick(df, list(keys), list(order), list(cols), F.max)


def add_seconds(ts: Column, seconds: Column | int | float) -> Column:
    """Timestamp plus a number of seconds (microsecond precision)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + (s * F.lit(MICROS).cast("long")).cast("long"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS))


def ts_literal(value) -> Column:
    """A timestamp literal from a timezone-aware datetime."""
    return F.lit(value).cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400 * MICROS)).cast("int"))


def before(a_ts: Column, a_seq: Column, b_ts: Column, b_seq: Column) -> Column:
    """``(a_ts, a_seq) < (b_ts, b_seq)`` in lexicographic order."""
    return (a_ts < b_ts) | ((a_ts == b_ts) & (a_seq < b_seq))


def global_position(
    df: DataFrame, order: Sequence[str], name: str = "position", parts: int | None = None, total: str | None = None
) -> DataFrame:
    """Add a 1-based dense position by ``order`` without a single-task window.

    The rows are range-partitioned on the full order key, numbered inside each
    range, and offset by the sizes of the ranges before them.  Each range holds
    about ``1/parts`` of the rows, even when many rows share one ``ts``, and the
    offset table has one row per range, a size fixed by ``parts``, so it is
    safe to broadcast.  ``order`` must identify rows uniquely.  With ``total``
    the row count is added too, taken from the same per-range table.
    """
    spark = df.sparkSession
    if parts is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()))
    w = Window.partitionBy("__part").orderBy(*order)
    numbered = ranged.withColumn("__local", F.row_number().over(w))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn("__total", F.sum("__n").over(Window.partitionBy(F.lit(1)))).select("__part", "__offset", "__total")
    out = numbered.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__offset") + F.col("__local")).cast("long")
    )
    if total:
        out = out.withColumn(total, F.col("__total").cast("long"))
    return out.drop("__part", "__local", "__offset", "__total")

