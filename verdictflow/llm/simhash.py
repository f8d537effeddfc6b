"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 votes over the hashes of a text's word
shingles.  Fingerprints with at most ``distance`` differing bits are linked.
By the pigeonhole principle, a fingerprint cut into ``blocks`` blocks agrees
with each such partner in at least ``blocks - distance`` of them; for every
choice of that many blocks, fingerprints equal there share a bucket, where the
Hamming distance is verified.  Equal fingerprints are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.batches import release_memory, with_text_batches
from verdictflow.llm.cells import gather_cells, shared_buckets
from verdictflow.llm.components import connected_components
from verdictflow.llm.membership import without

#: Shingles whose votes are counted at once, which bounds the memory for a long text.
CHUNK = 1 << 16
#: Fingerprints in one part of a bucket.
PART = 8192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without a word.

    Letters A to Z are lower-cased and words are separated by ASCII white
    space.  A shingle's hash is XXH64 with seed 42.  Repeated shingles vote
    repeatedly; fewer words than a shingle form one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + CHUNK], stops[i : i + CHUNK], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def block_masks(blocks: int, agree: int) -> list[int]:
    """A mask for every choice of ``agree`` of the blocks, as signed 64-bit numbers."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    single = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(single, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_within(values: np.ndarray, distance: int) -> np.ndarray:
    """The position of each value's first relative, where values within ``distance`` bits are related.

    A search from each value compares only with values that aren't reached yet.
    """
    first = np.arange(len(values))
    left = np.arange(len(values))
    while len(left):
        start, left = left[0], left[1:]
        front = [start]
        while front and len(left):
            near = np.zeros(len(left), bool)
            for i in front[:64]:
                near |= np.bitwise_count(values[left] ^ values[i]) <= distance
            first[left[near]] = start
            front = front[64:] + left[near].tolist()
            left = left[~near]
    return first


def fingerprint_links(fingerprints: DataFrame, distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links between the distinct fingerprints of the one long column, enough to join all that are related.

    Two fingerprints are in one component of these links exactly if a chain of
    steps of at most ``distance`` bits leads from one to the other.
    """
    masks = block_masks(blocks, blocks - distance)
    values = F.col(fingerprints.columns[0])
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), values.bitwiseAND(m).alias("bits")) for i, m in enumerate(masks)])
    members = fingerprints.select(values.alias("value"), F.explode(keys).alias("key")).select("value", "key.*")
    sizes = materialize(shared_buckets(members, ["choice", "bits"]))
    cells = gather_cells(members, sizes, ["choice", "bits"], F.col("value"), F.col("value"), PART)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            column = batch.column(0)
            flat, offsets = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths())])
            for a, b in zip(offsets, offsets[1:], strict=False):
                own = flat[a:b]
                first = link_within(own.view(np.uint64), distance)
                linked = first != np.arange(len(own))
                nodes.append(own[linked])
                roots.append(own[first[linked]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))], ["a", "b"])

    return cells.mapInArrow(verify, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3, blocks: int = 6
) -> DataFrame:
    """Put documents with linked fingerprints into one component.

    Returns one row per row of ``docs``: the key, ``fingerprint`` (a signed
    long) and ``component_id``, the smallest key in the component.  Null and
    empty texts have fingerprint 0, which links like any other.  Null keys
    never name a component unless it has no other.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x.as_py(), shingle) for x in texts], np.uint64)
        release_memory()
        return pa.array(found.view(np.int64))

    hashed = F.arrow_udf(simhash, "long")
    rows = materialize(with_text_batches(docs).select(F.col(key).alias("key"), hashed(F.col(text)).alias("fingerprint")))
    nodes = rows.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    links = connected_components(fingerprint_links(nodes.select("fingerprint"), distance, blocks))
    placed = materialize(
        nodes.join(links, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    )
    components = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = placed.join(components, "root").select(F.col("fingerprint").alias("__f"), "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("__f")).select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest key."""
    found = near_duplicates(docs, key, text, shingle, distance)
    return without(docs, key, materialize(found.where(F.col(key) != F.col("component_id")).select(key)))


def group_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the component it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
