"""Split large buckets so that every two members still meet.

Near-duplicate search compares the members of a bucket with each other.  A
bucket that holds many members is cut into parts, and each pair of parts forms
a cell of bounded size.  Any two members share a cell, and no task sees more
than two parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_buckets(members: DataFrame, bucket: list[str]) -> DataFrame:
    """The buckets with two members or more, and their size ``__n``."""
    return members.groupBy(*bucket).agg(F.count("*").alias("__n")).where("__n > 1")


def gather_cells(members: DataFrame, sizes: DataFrame, bucket: list[str], spread: Column, value: Column, part: int) -> DataFrame:
    """One row per cell with its members' values in the array ``members``.

    ``sizes`` comes from `shared_buckets`; ``part`` is the size of a part, and
    ``spread`` deals the members of a bucket out over its parts.
    """
    found = members.join(sizes, bucket).withColumn("__parts", F.ceil(F.col("__n") / part).cast("int"))
    own = F.pmod(F.xxhash64(spread), F.col("__parts")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("__parts") - 1), lambda q: F.least(own, q) * F.col("__parts") + F.greatest(own, q))
    cells = found.select(*bucket, F.explode(pair).alias("__cell"), value.alias("__value"))
    return cells.groupBy(*bucket, "__cell").agg(F.collect_list("__value").alias("members")).where(F.size("members") > 1).select("members")
