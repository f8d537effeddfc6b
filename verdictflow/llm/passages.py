"""Find passages that repeat across documents.

A passage is a paragraph: a line of a document with at least ``min_words``
words.  Equal passages are one node throughout.  MinHash signatures of word
shingles are cut into bands; passages that agree in a band share a bucket,
where their exact Jaccard similarity is verified.  Of each connected component
the first occurrence stays.  Passages that aren't whole lines are found by
`runs`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.cells import gather_cells, shared_buckets
from verdictflow.llm.components import connected_components
from verdictflow.llm.membership import mark_candidates
from verdictflow.llm.runs import hash_words, repeated_runs

SHINGLE = 5
#: A pair with similarity 0.8 shares at least one of 20 bands of 4 hashes with probability 0.99997.
BANDS, ROWS = 20, 4
#: Distinct passages in one part of a bucket.
PART = 2048
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_codes(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all word shingles in a row, and where each passage's begin and end.

    Passages have single spaces between words and at least `SHINGLE` words.
    """
    words = pc.split_pattern(passages, " ")
    encoded = words.flatten().dictionary_encode()
    w = hash_words(encoded.dictionary)[encoded.indices.to_numpy(zero_copy_only=False)]
    n = max(0, len(w) - SHINGLE + 1)
    codes = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        codes = codes * MIX + w[i : i + n]
    codes ^= codes >> np.uint64(31)
    ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
    inside = np.ones(len(w), bool)
    for i in range(1, SHINGLE):  # shingles that would run into the next passage
        inside[ends - i] = False
    return codes[inside[:n]], np.concatenate([[0], ends - (SHINGLE - 1) * np.arange(1, len(ends) + 1)])


def band_hashes(passages: pa.Array) -> pa.Array:
    """For each passage one hash for each band of its MinHash signature."""
    if not len(passages):
        return pa.array([], pa.list_(pa.int64()))
    codes, edges = shingle_codes(passages)
    bands = np.zeros((BANDS, len(passages)), np.uint64)
    for i, factor in enumerate(MULTIPLIERS):
        mixed = codes * factor
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed * MIX, edges[:-1])
        bands[i // ROWS] = (bands[i // ROWS] ^ least) * MIX + np.uint64(i)
    flat = np.ascontiguousarray(bands.T).view(np.int64).ravel()
    return pa.ListArray.from_arrays(pa.array(np.arange(len(passages) + 1) * BANDS, pa.int32()), pa.array(flat))


def shingle_sets(passages: pa.Array) -> pa.Array:
    """For each passage its distinct shingles."""
    codes, edges = shingle_codes(passages)
    return pa.array([np.unique(codes[a:b]).view(np.int64) for a, b in zip(edges, edges[1:], strict=False)], pa.list_(pa.int64()))


def first_relatives(codes: np.ndarray, edges: np.ndarray, similarity: float) -> np.ndarray:
    """The position of the first relative of each set, where sets of that Jaccard similarity are related.

    A search from each set looks only at sets that aren't reached yet.
    """
    sizes = np.diff(edges)
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, names = np.unique(codes, return_inverse=True)
    order = np.argsort(names, kind="stable")
    holders, starts = owner[order], np.concatenate([[0], np.cumsum(np.bincount(names))])
    first, left = np.full(n, -1), n
    for start in range(n):
        if first[start] >= 0:
            continue
        first[start], front, left = start, [start], left - 1
        while front and left:
            i = front.pop()
            own = names[edges[i] : edges[i + 1]]
            common = np.bincount(np.concatenate([holders[starts[x] : starts[x + 1]] for x in own]), minlength=n)
            near = (first < 0) & (common >= similarity * (sizes + sizes[i] - common) - 1e-9)
            found = np.flatnonzero(near)
            first[found] = start
            left -= len(found)
            front += found.tolist()
    return first


def passages_of(docs: DataFrame, key: str, text: str, min_words: int) -> DataFrame:
    """The passages of all documents: ``key``, ``paragraph`` (the line's number from 0), ``body``, ``words``, ``hash``.

    Case and white space don't tell passages apart.
    """
    # White space is evened out before the texts are split: a filter on the lines can't repeat that work.
    lower = docs.select(F.col(key).alias("key"), F.lower(text).alias("text"))
    uneven = F.lit(False)
    for space in ("  ", "\t", "\x0B", "\f", "\r"):
        uneven |= F.contains("text", F.lit(space))
    even = F.when(uneven, F.regexp_replace("text", r"[\t\x0B-\r][ \t\x0B-\r]*| [ \t\x0B-\r]+", " ")).otherwise(F.col("text"))
    lines = lower.select("key", F.posexplode(F.split(even, "\n")).alias("paragraph", "line"))
    found = lines.select("key", "paragraph", F.trim("line").alias("body"))
    found = found.withColumn("words", F.length("body") - F.length(F.replace("body", F.lit(" "), F.lit(""))) + 1)
    return found.where((F.length("body") >= 2 * min_words - 1) & (F.col("words") >= min_words)).withColumn("hash", F.xxhash64("body"))


def passage_links(bodies: DataFrame, similar: DataFrame, similarity: float) -> DataFrame:
    """Links between distinct passages, enough to join all that are related through shared buckets.

    ``bodies`` has ``hash`` and ``body`` of every passage, repeats included,
    and ``similar`` has ``hash`` and ``bands`` of the distinct ones.
    """
    members = similar.select("hash", F.explode(F.array_distinct("bands")).alias("bucket"))
    sizes = materialize(shared_buckets(members, ["bucket"]))
    meeting = mark_candidates(members, "bucket", sizes.select("bucket"), "maybe").where("maybe").drop("maybe")
    meeting = materialize(meeting.join(sizes, "bucket").select("bucket", "hash"))
    wanted = meeting.select("hash").distinct()
    texts = mark_candidates(bodies, "hash", wanted, "maybe").where("maybe").groupBy("hash").agg(F.min("body").alias("body"))
    sets = F.arrow_udf(shingle_sets, "array<long>")
    sets_of = materialize(texts.join(wanted, "hash", "left_semi").select("hash", sets("body").alias("shingles")))
    cells = gather_cells(meeting.join(sets_of, "hash"), sizes, ["bucket"], F.col("hash"), F.struct("hash", "shingles"), PART)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for cell in batch.column(0):
                hashes = cell.values.field("hash").to_numpy(zero_copy_only=False)
                lists = cell.values.field("shingles")
                edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
                first = first_relatives(lists.flatten().to_numpy(zero_copy_only=False), edges, similarity)
                linked = first != np.arange(len(first))
                nodes.append(hashes[linked])
                roots.append(hashes[first[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))], ["a", "b"])

    return cells.mapInArrow(verify, "a long, b long").distinct()


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20, similarity: float = 0.8
) -> DataFrame:
    """The passages to remove so that each is left once.

    Returns a row per passage that repeats an earlier one (by key, then by
    line): the key, ``paragraph``, ``words``, and in ``keep_<key>`` and
    ``keep_paragraph`` the occurrence that stays.  Repeats within a document
    count too.  Null and empty texts have no passage.  ``min_words`` is at
    least 5, the length of a shingle.
    """
    if min_words < SHINGLE:
        raise ValueError(f"a passage has at least {SHINGLE} words")
    rows = passages_of(docs, key, text, min_words)
    places = materialize(rows.select("key", "paragraph", "words", "hash", F.arrow_udf(band_hashes, "array<long>")("body").alias("bands")))
    first = F.min(F.struct("key", "paragraph")).alias("first")
    distinct = materialize(places.groupBy("hash").agg(F.min("bands").alias("bands"), first, F.count("*").alias("n")))
    links = passage_links(rows.select("hash", "body"), distinct.select("hash", "bands"), similarity)
    roots = connected_components(links)
    classes = materialize(
        distinct.drop("bands").join(roots, F.col("hash") == F.col("node"), "left").select("hash", F.coalesce("root", "hash").alias("root"), "first", "n")
    )
    kept = classes.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("size")).where("size > 1")
    repeats = classes.join(kept, "root").select(F.col("hash").alias("h"), "keep")
    found = places.drop("bands").join(repeats, F.col("hash") == F.col("h"))
    return found.where(F.struct("key", "paragraph") != F.col("keep")).select(
        F.col("key").alias(key), "paragraph", "words", F.col("keep.key").alias(f"keep_{key}"), F.col("keep.paragraph").alias("keep_paragraph")
    )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` with the lines removed that `repeated_passages` names; keys must be unique."""
    gone = repeated_passages(docs, key, text, min_words).groupBy(F.col(key).alias("__key")).agg(F.collect_set("paragraph").alias("__gone"))
    lines = F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("__gone", i))
    joined = docs.join(gone, F.col(key) == F.col("__key"), "left")
    return joined.withColumn(text, F.when(F.col("__gone").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))).select(*docs.columns)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages that repeat in all documents.

    A row with a ``paragraph`` names a whole line, as `repeated_passages` does;
    one with a ``start`` names a part of the text, as `repeated_runs` does.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return repeated_passages(docs).unionByName(repeated_runs(docs), allowMissingColumns=True)
