"""Order-dependent measures that stay distributed when one key is huge.

A window partitioned by a key sends all of that key's rows to one task.  The
helpers here range-partition on the full ``(keys, order)`` sort key instead,
so one key's rows spread over many tasks in order; each task computes its
local part, and a small table with one row per (range, key) stitches the
parts together.  That table has at most ``#keys + #ranges`` rows, and each
key's stitching window holds at most one row per range.  The
range-partitioned rows are materialized once, so the local parts and the
stitching table see the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize


def range_partition(df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """Range-partition on ``(keys, order)``, label each row with its range and materialize.

    The helpers below accept such a frame (one with ``__part``) and then reuse
    its ranges instead of making their own, so several ordered measures over the
    same rows share one materialization; ``order`` must then be the same.
    """
    return _ranged(df, keys, order, parts)


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[str], parts: int | None) -> DataFrame:
    if parts is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(parts, *keys, *order).withColumn("__part", F.spark_partition_id()))


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, parts: int | None = None, null_keys: bool = False
) -> DataFrame:
    """Add the running sum of ``value`` per key in ``order`` (rows up to and including each).

    Rows with a null in their key are left out unless ``null_keys`` is set.
    """
    keys, order = list(keys), list(order)
    r = df if "__part" in df.columns else _ranged(df, keys, order, parts)
    local_w = Window.partitionBy("__part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.withColumn("__local", F.sum(value).over(local_w))
    totals = r.groupBy("__part", *keys).agg(F.sum(value).alias("__t"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", *keys, F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    if null_keys:
        same = offsets.select("__off", *[F.col(c).alias(f"__k{i}") for i, c in enumerate(["__part", *keys])])
        match = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__k{i}")) for i, c in enumerate(["__part", *keys])])
        joined = local.join(same, match).drop(*[f"__k{i}" for i in range(len(keys) + 1)])
    else:
        joined = local.join(offsets, ["__part", *keys])
    out = joined.withColumn(name, F.col("__off") + F.col("__local"))
    return out.drop("__local", "__off") if "__part" in df.columns else out.drop("__part", "__local", "__off")


def largest_gap(df: DataFrame, keys: Sequence[str], at: str, parts: int | None = None) -> DataFrame:
    """Per key, the largest difference between consecutive values of ``at`` (a number).

    Keys with fewer than two values get 0.
    """
    keys = list(keys)
    r = _ranged(df.select(*keys, at), keys, [at], parts)
    w = Window.partitionBy("__part", *keys).orderBy(at)
    gaps = r.withColumn("__gap", F.col(at) - F.lag(at).over(w))
    per_range = gaps.groupBy("__part", *keys).agg(
        F.min(at).alias("__first"), F.max(at).alias("__last"), F.max("__gap").alias("__inner")
    )
    prev = Window.partitionBy(*keys).orderBy("__part")
    stitched = per_range.withColumn("__cross", F.col("__first") - F.lag("__last").over(prev))
    return stitched.groupBy(*keys).agg(
        F.coalesce(F.greatest(F.max("__inner"), F.max("__cross")), F.max("__inner"), F.max("__cross"), F.lit(0.0))
        .cast("double")
        .alias("largest_gap")
    )


def nearest_rank_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, name: str, accuracy: int = 10_000
) -> DataFrame:
    """Per key, the smallest value with at least ``q`` of the key's values at or below it.

    Exact, without sorting a whole key in one task: an approximate quantile
    sketch (rank error at most n/accuracy) brackets the answer between two
    values, the values below the bracket are only counted, and only the few
    values inside it (about 4n/accuracy) are ranked.
    """
    keys = list(keys)
    eps = 2.0 / accuracy
    lo_q, hi_q = max(0.0, q - eps), min(1.0, q + eps)
    bounds = df.groupBy(*keys).agg(
        F.count(value).alias("__n"),
        F.percentile_approx(value, [lo_q, hi_q], accuracy).alias("__b"),
    ).select(*keys, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    j = df.select(*keys, value).where(F.col(value).isNotNull()).join(bounds, keys)
    below = j.where(F.col(value) < F.col("__lo")).groupBy(*keys).agg(F.count(F.lit(1)).alias("__below"))
    inside = j.where((F.col(value) >= F.col("__lo")) & (F.col(value) <= F.col("__hi")))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (
        inside.join(below, keys, "left")
        .withColumn("__rank", F.coalesce(F.col("__below"), F.lit(0)) + F.row_number().over(w))
        .where(F.col("__rank") == F.ceil(F.col("__n") * F.lit(q)))
    )
    return ranked.groupBy(*keys).agg(F.min(value).alias(name))


def next_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str = "next_",
    parts: int | None = None,
) -> DataFrame:
    """Add, per key, the ``cols`` of the next row in ``order`` (null for the last row).

    Inside a range the next row comes from ``lead``; the last row of a key in
    a range takes the first row of the same key in the next range holding it.
    ``order`` must identify rows within a key.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    r = _ranged(df, keys, order, parts)
    w = Window.partitionBy("__part", *keys).orderBy(*order)
    local = r.select("*", *[F.lead(c).over(w).alias(f"__lead_{c}") for c in cols], F.lead(F.lit(True)).over(w).alias("__has_lead"))
    first = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"__c_{c}") for c in cols])
    firsts = r.groupBy("__part", *keys).agg(F.min(first).alias("__first"))
    nxt = Window.partitionBy(*keys).orderBy("__part")
    following = firsts.select("__part", *keys, F.lead("__first").over(nxt).alias("__following"))
    out = local.join(following, ["__part", *keys])
    pick = [
        F.when(F.col("__has_lead"), F.col(f"__lead_{c}")).otherwise(F.col("__following")[f"__c_{c}"]).alias(prefix + c)
        for c in cols
    ]
    drop = ["__part", "__has_lead", "__following", *[f"__lead_{c}" for c in cols]]
    return out.select("*", *pick).drop(*drop)


def first_after(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str, parts: int | None = None
) -> DataFrame:
    """Add, per key, the first non-null ``value`` among rows strictly after each row.

    Computed in descending order with a growing frame (linear per range), and
    stitched across ranges by each (range, key)'s first non-null value.
    """
    keys, order = list(keys), list(order)
    r = df if "__part" in df.columns else _ranged(df, keys, order, parts)
    desc = [F.col(c).desc() for c in order]
    inside = Window.partitionBy("__part", *keys).orderBy(*desc).rowsBetween(Window.unboundedPreceding, -1)
    local = r.withColumn("__in", F.last(value, ignorenulls=True).over(inside))
    firsts = r.groupBy("__part", *keys).agg(F.min(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("__v")))).alias("__f"))
    later = Window.partitionBy(*keys).orderBy(F.col("__part").desc()).rowsBetween(Window.unboundedPreceding, -1)
    following = firsts.select("__part", *keys, F.last(F.col("__f")["__v"], ignorenulls=True).over(later).alias("__out"))
    out = local.join(following, ["__part", *keys], "left").withColumn(name, F.coalesce("__in", "__out"))
    return out.drop("__in", "__out") if "__part" in df.columns else out.drop("__part", "__in", "__out")
