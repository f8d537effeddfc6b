"""Exact deduplication with counting quotient filters.

Every partition puts the 64-bit fingerprints of its texts into counting
quotient filters: the first bits of a fingerprint name the filter and the slot
(the quotient), the rest is a remainder kept in sorted runs with its count.
Filters of one name merge losslessly, run by run.  Only texts whose
fingerprint then counts more than one are read again and compared byte for
byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.membership import mark_candidates, without

#: Bits of a fingerprint that name its slot inside a filter.
QUOTIENT_BITS = 16
#: Fingerprints that a merged filter holds on average.
FILTER_SIZE = 1 << 18
FILTER_SCHEMA = "filter int, quotients binary, run_ends binary, remainders binary, counts binary"


def normalized(text: Column) -> Column:
    """Each run of ASCII white space becomes one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def build_filter(fingerprints: np.ndarray, counts: np.ndarray, name_bits: int) -> dict[str, bytes]:
    """Pack sorted, distinct fingerprints of one filter: its used quotients, where their runs end, remainders, counts."""
    rest = np.uint64(64 - name_bits - QUOTIENT_BITS)
    quotients = ((fingerprints >> rest) & np.uint64((1 << QUOTIENT_BITS) - 1)).astype(np.uint16)
    ends = np.flatnonzero(np.append(quotients[1:] != quotients[:-1], True)).astype(np.uint32)
    remainders = fingerprints & ((np.uint64(1) << rest) - np.uint64(1))
    return {
        "quotients": quotients[ends].tobytes(), "run_ends": (ends + 1).astype(np.uint32).tobytes(),
        "remainders": remainders.tobytes(), "counts": counts.astype(np.uint64).tobytes(),
    }


def read_filter(name: int, name_bits: int, row) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and the counts that `build_filter` packed."""
    lengths = np.diff(np.frombuffer(row.run_ends, np.uint32), prepend=np.uint32(0))
    quotients = np.repeat(np.frombuffer(row.quotients, np.uint16), lengths).astype(np.uint64)
    rest = np.uint64(64 - name_bits - QUOTIENT_BITS)
    high = (np.uint64(name) << np.uint64(QUOTIENT_BITS)) | quotients
    return high << rest | np.frombuffer(row.remainders, np.uint64), np.frombuffer(row.counts, np.uint64)


def merge_sorted(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal fingerprints; a stable sort merges runs that are already in order."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of the one long column that occur more than once (``fingerprint``, ``count``).

    ``rows`` is the number of rows; it sets how many filters there are, so that
    each merge stays small.  A value that fills a third of all rows is one
    entry per partition.
    """
    name_bits = max(1, (rows // FILTER_SIZE).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            values, counts = np.unique(values, return_counts=True)
            names = (values >> np.uint64(64 - name_bits)).astype(np.int64)
            starts = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            packed = [
                {"filter": int(names[a]), **build_filter(values[a:b], counts[a:b], name_bits)}
                for a, b in zip(starts, [*starts[1:], len(values)], strict=True)
            ]
            yield pa.RecordBatch.from_pylist(packed, schema=FILTER_ARROW)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        name = int(group["filter"].iloc[0])
        parts = [read_filter(name, name_bits, row) for row in group.itertuples()]
        values, counts = merge_sorted(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
        more = counts > 1
        return pd.DataFrame({"fingerprint": values[more].view(np.int64), "count": counts[more].astype(np.int64)})

    filters = fingerprints.mapInArrow(build, FILTER_SCHEMA)
    return filters.groupBy("filter").applyInPandas(merge, "fingerprint long, count long")


FILTER_ARROW = pa.schema([("filter", pa.int32()), *((c, pa.binary()) for c in ("quotients", "run_ends", "remainders", "counts"))])


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows whose whole normalised texts are equal.

    Returns one row per row of ``docs``: the key, ``keep_id`` (the smallest key
    of the group), ``group_size``, ``kept`` and ``text_sha256``.  Null counts
    as an empty text, and empty texts equal each other.  If rows of one group
    share the smallest key, all of those are kept; a null key is kept only if
    the group has no other.  No other column of ``docs`` is read.
    """
    rows = docs.select(F.col(key).alias("key"), normalized(F.col(text)).alias("body"))
    rows = rows.withColumn("fingerprint", F.xxhash64("body"))
    digests = materialize(rows.select("key", "fingerprint", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")))
    repeated = materialize(repeated_fingerprints(digests.select("fingerprint"), digests.count()))
    marked = mark_candidates(rows, "fingerprint", repeated.select("fingerprint"), "maybe").where("maybe")
    # Rows are grouped by their bytes; each task first reduces its own rows to one per text.
    verified = marked.groupBy("body").agg(F.min("key").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    groups = verified.select(F.sha2(F.col("body").cast("binary"), 256).alias("sha"), "keep_id", "group_size")
    joined = digests.join(groups, F.col("text_sha256") == F.col("sha"), "left")
    keep = F.when(F.col("sha").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("key").alias(key), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that `exact_duplicates` doesn't keep."""
    return without(docs, key, materialize(exact_duplicates(docs, key, text).where("not kept").select(key)))


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with equal texts."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
