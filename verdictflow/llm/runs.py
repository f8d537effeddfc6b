"""Find runs of words that repeat, wherever they stand in a text.

Lines don't matter here, so a passage in the middle of a line is found, and one
that runs over several lines.  The search is exact.  In every run of ``words``
words, the shorter runs inside are hashed and the smallest hash is selected;
equal runs select equal hashes.  Only runs whose selected hash occurs at
another place too are compared as wholes, so most of a corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.batches import with_text_batches
from verdictflow.llm.membership import mark_candidates

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in a row, and how many each text has; case doesn't matter."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    encoded = words.flatten().dictionary_encode()
    of_word = hash_words(encoded.dictionary)
    return of_word[encoded.indices.to_numpy(zero_copy_only=False)], words.value_lengths().to_numpy(zero_copy_only=False)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    # Sums of word * BASE^i; a difference of two, times BASE^-i, doesn't depend on the place.
    powers = np.full(len(words) + 1, BASE, np.uint64)
    inverse = np.full(len(words) + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(powers)[:-1])])
    h = (sums[size:] - sums[:-size]) * np.cumprod(inverse)[: len(sums) - size]
    h ^= h >> np.uint64(31)
    h *= MIX
    return h ^ h >> np.uint64(29)


def select_runs(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """All runs of ``size`` words, in stretches of neighbours that select the same hash.

    Returns for each stretch the text's number, the place of its first run, the
    selected hash and the number of runs, and then the hashes of all runs.
    """
    words, lengths = word_hashes(texts)
    if len(words) < size:
        return (*(np.empty(0, t) for t in (np.int64, np.int32, np.int64, np.int64)), np.empty(0, np.int64))
    part = size // 2
    least, width, wanted = run_hashes(words, part), 1, size - part + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    owner = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(owner[: len(least)] == owner[size - 1 :])  # runs that don't reach into the next text
    place = at - (np.cumsum(lengths) - lengths)[owner[at]]
    least, owner = least[at], owner[at]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))[: len(at)])
    return owner[first], place[first].astype(np.int32), least[first].view(np.int64), np.diff(np.append(first, len(at))), run_hashes(words, size)[at].view(np.int64)


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 20) -> DataFrame:
    """The parts of texts in which every run of ``words`` words stands at an earlier place too.

    Earlier is by key, then by place in the text.  Returns the key, ``start``
    (the number of the part's first word, from 0), ``words`` (its length), and
    in ``keep_<key>`` and ``keep_start`` where its first run occurs first.  A
    part ends where the first occurrences pass to another text.  A run that
    overlaps its own first occurrence isn't a repeat.  Keys must be unique.
    """
    if words < 2:
        raise ValueError("a run has at least 2 words")
    rows = with_text_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    reach = words - words // 2 + 1

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, _, probe, n, _ = select_runs(batch.column(0), words)
            # One place is selected by `reach` neighbours at most; a longer stretch has several.
            yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(-(-n // reach))], ["probe", "n"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, probe, n, runs = select_runs(batch.column(1), words)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(runs))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(start), pa.array(probe), lists], ["key", "start", "probe", "runs"])

    selected = rows.select("text").mapInArrow(probes, "probe long, n long")
    shared = materialize(selected.groupBy("probe").agg(F.sum("n").alias("n")).where("n > 1").select("probe"))
    # A stretch that passes by chance costs time only: its runs are compared as wholes.
    maybe = mark_candidates(rows.mapInArrow(stretches, f"key {kind}, start int, probe long, runs array<long>"), "probe", shared, "maybe").where("maybe")
    runs = maybe.select("key", "start", F.posexplode("runs").alias("i", "run")).select("key", (F.col("start") + F.col("i")).alias("at"), "run")

    same = Window.partitionBy("run").orderBy("key", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = runs.select("key", "at", F.first("key").over(same).alias("keep"), F.first("at").over(same).alias("keep_at"))
    found = found.where((F.col("key") != F.col("keep")) | (F.col("at") - F.col("keep_at") >= words))
    in_text = Window.partitionBy("key").orderBy("at")
    goes_on = (F.lag("at").over(in_text) == F.col("at") - 1) & (F.lag("keep").over(in_text) == F.col("keep"))
    parts = found.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("part", F.sum("new").over(in_text))
    merged = parts.groupBy("key", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"), F.min("keep").alias("keep"), F.min(F.struct("at", "keep_at")).alias("first"))
    return merged.select(
        F.col("key").alias(key), "start", (F.col("n") + words - 1).cast("int").alias("words"), F.col("keep").alias(f"keep_{key}"), F.col("first.keep_at").alias("keep_start")
    )
