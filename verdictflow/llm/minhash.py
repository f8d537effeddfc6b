"""Near-duplicate documents by MinHash, odd sketches and exact comparison.

A text is the set of its word shingles.  MinHash samples of the sets are cut
into bands; sets that agree in a band are candidates.  Each set also folds its
samples into a small bitmap that keeps only how often, odd or even, each bit was
hit.  Two such odd sketches differ in few bits exactly if the sets are very
similar, so they sort out most candidates.  What they link are groups that
contain every true link.  Inside these groups the full sets are compared.

Equal sets are one node throughout, and no pair of documents is ever written:
a set that is linked need not meet the others that its group links already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.batches import release_memory, with_text_batches
from verdictflow.llm.cells import gather_cells, shared_buckets
from verdictflow.llm.components import connected_components
from verdictflow.llm.membership import mark_candidates, only

#: Sets with a similarity of 0.85 miss all bands with a probability of 7e-9.
BANDS, ROWS = 32, 5
SAMPLES = BANDS * ROWS
#: Bits of an odd sketch.
SKETCH_BITS = 512
#: Sketches in one part of a bucket.
PART = 4096
#: Shingles of full sets in one part of a group.
PART_SHINGLES = 1 << 20

_draw = np.random.default_rng(20_03)
FACTORS = (_draw.integers(0, 1 << 31, SAMPLES, np.uint32) * 2 + 1)[:, None]
SHIFTS = _draw.integers(0, 1 << 32, SAMPLES, np.uint32)[:, None]
MIXERS = _draw.integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct word shingles; empty without a word.

    Letters A to Z are lower-cased and words are separated by ASCII white
    space.  Fewer words than a shingle form one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, (ends[-n:] - 1).tolist(), strict=True)), np.uint64, n))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of many hash functions."""
    smallest = np.full(SAMPLES, (1 << 32) - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(smallest, (values[i : i + 1024] * FACTORS + SHIFTS).min(1), out=smallest)
    return smallest


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key for each band of each row of MinHash samples."""
    mixed = (samples.astype(np.uint64) * MIXERS).reshape(-1, BANDS, ROWS).sum(2, dtype=np.uint64)
    return scramble(mixed + np.arange(BANDS, dtype=np.uint64))


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each row of samples, the bitmap of positions that an odd number of them hit."""
    positions = scramble(samples.astype(np.uint64) ^ MIXERS) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    flat = positions.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    hits = np.bincount(flat.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(hits.astype(np.uint8)).view(np.uint64).reshape(-1, SKETCH_BITS // 64)


def sketch_distance(similarity: float, risk: float = 1e-9) -> int:
    """The number of differing bits that sketches of sets with this similarity exceed with less than ``risk``.

    Each sample that differs changes two random positions of the difference of
    the sketches, so its number of set bits is a random walk.
    """
    state = np.zeros(SKETCH_BITS + 1)
    state[0] = 1.0
    up = 1 - np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    total = np.zeros_like(state)
    for differing in range(SAMPLES + 1):
        total += comb(SAMPLES, differing) * (1 - similarity) ** differing * similarity ** (SAMPLES - differing) * state
        for _ in range(2):
            rising, falling = state * up, state * (1 - up)
            state = np.append(0, rising[:-1]) + np.append(falling[1:], 0)
    return int(np.flatnonzero(np.cumsum(total[::-1])[::-1] >= risk).max())


def link_sketches(sketches: np.ndarray, distance: int) -> np.ndarray:
    """The position of each sketch's first relative, where those within ``distance`` bits are related."""
    first, left = np.arange(len(sketches)), np.arange(len(sketches))
    while len(left):
        start, left = left[0], left[1:]
        front = [start]
        while front and len(left):
            near = np.bitwise_count(sketches[left] ^ sketches[front.pop()]).sum(1, dtype=np.int64) <= distance
            first[left[near]] = start
            front += left[near].tolist()
            left = left[~near]
    return first


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The position of each set's first relative, where sets of at least this similarity are related."""
    first = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, ids = np.unique(np.concatenate(sets), return_inverse=True)
    own, left = np.zeros(len(shingles), np.int32), np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not left[start]:
            continue
        left[start], front = False, [start]
        while front and left.any():
            i = front.pop()
            members = ids[starts[i] : starts[i] + sizes[i]]
            own[members] = 1
            common = np.add.reduceat(own[ids], starts, dtype=np.int64)
            own[members] = 0
            near = left & (100 * common >= percent * (sizes + sizes[i] - common))
            first[near] = start
            left &= ~near
            front += np.flatnonzero(near).tolist()
    return first


def candidate_links(sets: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that join every two sets which share a band and whose sketches are close.

    ``sets`` has the columns ``node``, ``bands`` and ``sketch``.
    """
    members = sets.select("node", "sketch", F.explode("bands").alias("band"))
    sizes = materialize(shared_buckets(members.select("band"), ["band"]))
    shared = mark_candidates(members, "band", sizes.select("band"), "maybe").where("maybe").drop("maybe")
    cells = gather_cells(shared, sizes, ["band"], F.col("node"), F.struct("node", "sketch"), PART)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            column = batch.column(0)
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            starts = np.append(0, ends[:-1])
            nodes, sketches = (x.to_numpy(zero_copy_only=False) if i == 0 else x.flatten().to_numpy(zero_copy_only=False)
                               for i, x in enumerate(column.flatten().flatten()))
            sketches = sketches.view(np.uint64).reshape(len(nodes), -1)
            head = np.repeat(starts, ends - starts)
            related = head.copy()
            near = np.bitwise_count(sketches ^ sketches[head]).sum(1, dtype=np.int64) <= distance
            for i in np.flatnonzero(np.add.reduceat(~near, starts, dtype=np.int64)):  # some aren't close to the first of their cell
                a, b = starts[i], ends[i]
                related[a:b] = a + link_sketches(sketches[a:b], distance)
            linked = np.flatnonzero(related != np.arange(len(nodes)))
            pairs = np.unique(np.stack([nodes[linked], nodes[related[linked]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return cells.mapInArrow(compare, "a long, b long").distinct()


def compare_cells(rows: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the similar sets of each cell.

    ``rows`` has the columns ``cell``, ``node`` and ``shingles``; it is sorted by
    cell, so a task holds one cell and one batch at a time.
    """

    def links(cell: list[tuple]) -> tuple[list[int], list[int]]:
        related = link_sets([np.frombuffer(s, np.uint64) for _, _, s in cell], percent)
        moved = np.flatnonzero(related != np.arange(len(cell)))
        return [cell[i][1] for i in moved], [cell[related[i]][1] for i in moved]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, cell in groupby(rows, key=lambda r: r[0]):
            a, b = links(list(cell))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    ordered = rows.select("cell", "node", "shingles").repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(compare, "a long, b long")


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join every two similar sets of a group.

    ``sets`` has the columns ``root`` (the group), ``node`` and ``shingles``.  A large
    group is cut into parts, each compared within itself and with the group's
    first set.  Where that links nearly everything, as among copies of one
    text, only the few sets left over still meet the other parts.
    """
    weight = F.octet_length("shingles") / 8
    groups = materialize(sets.groupBy("root").agg(F.ceil(F.sum(weight) / PART_SHINGLES).cast("int").alias("parts"), F.min("node").alias("pivot")))
    dealt = sets.join(groups, "root").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    everywhere = F.when(F.col("node") == F.col("pivot"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    near = materialize(compare_cells(dealt.select("node", "shingles", F.explode(everywhere).alias("at"), "root").withColumn("cell", F.struct("root", "at")), percent))
    large = dealt.where("parts > 1")
    if groups.where("parts > 1").isEmpty():
        return near
    named = connected_components(near).select("node", F.col("root").alias("own"))
    placed = large.join(named, "node", "left").withColumn("own", F.coalesce("own", "node"))
    pivots = placed.where("node = pivot").select("root", F.col("own").alias("main"))
    placed = materialize(placed.join(pivots, "root"))
    rest = placed.where("own != main")
    shares = materialize(rest.groupBy("root").agg(F.ceil(F.sum(weight) / PART_SHINGLES).cast("int").alias("shares")))
    others = placed.join(shares, "root").select("root", "node", "shingles", "part", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    share = F.pmod(F.xxhash64("node", F.lit(1)), F.col("shares")).cast("int")
    left = rest.join(shares, "root").select("root", "node", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), share.alias("share"))
    cells = others.unionByName(left).withColumn("cell", F.struct("root", "part", "share"))
    return near.unionByName(materialize(compare_cells(cells, percent)))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, percent: int = 85) -> DataFrame:
    """Put documents whose shingle sets have a Jaccard similarity of ``percent`` or more into one component.

    Returns one row per row of ``docs``: the key, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest key that links lead to) and ``kept``,
    whether that is its own.  A null or empty text has no shingle and no link.
    Rows with equal texts are linked, also if they repeat a key; a null key
    names a component only if it has no other.  No other column is read.
    """

    def describe(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t.as_py(), shingle) for t in texts]
        samples = np.array([minhashes(s) for s in sets], np.uint32).reshape(-1, SAMPLES)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                 for x in (band_keys(samples), odd_sketches(samples))]
        digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
        release_memory()
        return pa.StructArray.from_arrays([digests, pa.array([len(s) for s in sets], pa.int64()), *lists], ["digest", "n", "bands", "sketch"])

    described = F.arrow_udf(describe, "digest binary, n long, bands array<long>, sketch array<long>")
    texts = with_text_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row")))
    rows = materialize(texts.select("key", "row", described("text").alias("d")).select("key", "row", "d.*"))
    one = [F.first(c).alias(c) for c in ("bands", "sketch")]
    nodes = rows.where("n > 0").groupBy("digest").agg(F.min("key").alias("smallest"), F.min("row").alias("row"), *one)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    groups = connected_components(candidate_links(nodes, sketch_distance(percent / 100)))
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    wanted = materialize(nodes.select("node", "row").join(groups, "node"))

    full = F.arrow_udf(lambda texts: pa.array([shingle_set(t.as_py(), shingle).tobytes() for t in texts], pa.binary()), "binary")
    found = only(texts.select("row", "text"), "row", wanted.select("row")).select(F.col("row").alias("found"), full("text").alias("shingles"))
    sets = wanted.join(found, F.col("row") == F.col("found")).select("root", "node", "shingles").dropDuplicates(["node"])
    links = connected_components(similar_links(materialize(sets), percent))

    placed = nodes.select("digest", "node", "smallest").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = materialize(placed)
    components = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = placed.join(components, "root").select(F.col("digest").alias("named"), "component_id")
    joined = rows.select("key", "digest", "n").join(named, (F.col("digest") == F.col("named")) & (F.col("n") > 0), "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return joined.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
