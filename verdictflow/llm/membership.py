"""Find the few rows that a set of hashes may concern, without shuffling the others.

A set of 64-bit hashes of any size is folded into a bitmap over their first 27
bits: at most 4096 rows of 4 KB, 16 MB in all, which is why it may be
broadcast.  A row whose bit is unset is certainly not in the set.  The others
go through an exact join, so a crowded bitmap costs time and never changes a
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize


def _slot(h: Column) -> Column:
    return F.shiftrightunsigned(h, 52).cast("int")


def _position(h: Column) -> Column:
    return F.shiftrightunsigned(h, 37).bitwiseAND(32767)


def mark_candidates(df: DataFrame, hashed: str, members: DataFrame, flag: str) -> DataFrame:
    """Add the boolean ``flag``: false if ``hashed`` is certainly not in the one column of ``members``."""
    h = F.col(members.columns[0])
    bitmap = members.groupBy(_slot(h).alias("__slot")).agg(F.bitmap_construct_agg(_position(h)).alias("__bits"))
    joined = df.withColumn("__slot", _slot(F.col(hashed))).join(F.broadcast(bitmap), "__slot", "left")
    at = _position(F.col(hashed))
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(at, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    bit = F.expr("1L << cast(`__at` & 7 as int)")
    return (
        joined.withColumn("__at", at)
        .withColumn(flag, F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False)))
        .drop("__slot", "__bits", "__at")
    )


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't in the one column of ``dropped``; only candidates are shuffled.

    Rows with a null key stay.
    """
    gone = dropped.select(F.col(dropped.columns[0]).alias("__gone"))
    marked = mark_candidates(docs.withColumn("__hash", F.xxhash64(key)), "__hash", gone.select(F.xxhash64("__gone")), "__maybe")
    marked = marked.drop("__hash")
    kept = marked.where("__maybe").join(gone, F.col(key) == F.col("__gone"), "left_anti")
    return marked.where("not __maybe").unionByName(kept).drop("__maybe")


def only(docs: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the one column of ``kept``.

    Candidates that aren't in ``kept`` are found by their keys alone and taken
    out again, so hardly any other column is shuffled.  Null keys don't match.
    """
    wanted = kept.select(F.col(kept.columns[0]).alias("__wanted"))
    hashed = docs.where(F.col(key).isNotNull()).withColumn("__hash", F.xxhash64(key))
    found = mark_candidates(hashed, "__hash", wanted.select(F.xxhash64("__wanted")), "__maybe").where("__maybe").drop("__hash", "__maybe")
    strays = found.select(key).join(wanted, F.col(key) == F.col("__wanted"), "left_anti")
    return without(found, key, materialize(strays))


def member_bits(members: DataFrame) -> np.ndarray:
    """The bitmap for the one long column of ``members`` as an array of 16 MB, for use in Python tasks."""
    h = F.col(members.columns[0])
    bitmap = members.groupBy(_slot(h).alias("slot")).agg(F.bitmap_construct_agg(_position(h)).alias("bits"))
    bits = np.zeros((4096, 4096), np.uint8)
    for row in bitmap.collect():
        bits[row.slot] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def contained(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for each unsigned hash that is certainly not in the set that `member_bits` folded."""
    at = (hashes >> np.uint64(37)).astype(np.int64)
    return bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1
