"""Document fingerprints by winnowing.

A text's k-grams are hashed, and from every window of consecutive hashes the
smallest is selected, the rightmost if several are equal.  Any passage of
``window + k - 1`` characters that two texts share therefore selects a common
k-gram in both; its position is kept, so the passage can be located.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.batches import with_text_batches

K = 16
#: Any 19 characters that two texts share select a common k-gram, so short texts are comparable too.
WINDOW = 4
BASE = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(codes: np.ndarray, k: int = K) -> np.ndarray:
    """A 32-bit hash of every k-gram; ``k`` is a power of two.

    The polynomial hash of a gram comes from those of its two halves, so all
    positions advance together.
    """
    h, factor, size = codes.astype(np.uint64) + np.uint64(1), BASE, 1
    while size < k:
        h = h[:-size] * factor + h[size:]
        factor, size = factor * factor, size * 2
    h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


def winnow(text: str, k: int = K, window: int = WINDOW) -> np.ndarray:
    """The selected k-grams in order of position, each as its hash times 2^32 plus its position.

    A text shorter than ``k`` has one entry for the whole of it, an empty text none.
    """
    if len(text) < k:
        return np.array([zlib.crc32(text.encode("utf-8", "surrogatepass")) << 32] if text else [], np.uint64)
    with np.errstate(over="ignore"):
        hashes = gram_hashes(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), k)
    last = np.uint64(0xFFFFFFFF)
    # Positions count down here, so that the minimum takes the rightmost of equal hashes.
    least = hashes << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, min(window, len(hashes))
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = least[np.append(True, least[1:] != least[:-1])]
    return chosen ^ last


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of common hashes among all hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def as_text(fingerprint: np.ndarray) -> str:
    """A fingerprint in base64: 4 bytes for each hash, then 2 bits for each step from one position to the next.

    No step is longer than `WINDOW`, so nothing is lost; `from_text` reads it.
    """
    hashes, places = fingerprint >> np.uint64(32), fingerprint & np.uint64(0xFFFFFFFF)
    steps = np.zeros(-(-len(places) // 4) * 4, np.uint8)
    steps[: len(places)] = np.diff(places.astype(np.int64), prepend=-1) - 1
    packed = steps[::4] << 6 | steps[1::4] << 4 | steps[2::4] << 2 | steps[3::4]
    return base64.b64encode(hashes.astype(">u4").tobytes() + packed.tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    """The fingerprint that `as_text` wrote."""
    data = base64.b64decode(text)
    n = len(data) * 4 // 17
    packed = np.frombuffer(data, np.uint8, offset=4 * n)
    steps = (packed[:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel()[:n]
    places = np.cumsum(steps.astype(np.int64) + 1) - 1
    return np.frombuffer(data, ">u4", n).astype(np.uint64) << np.uint64(32) | places.astype(np.uint64)


def fingerprint_documents(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text in the form of `as_text`; null counts as empty."""
    hashed = F.arrow_udf(lambda texts: pa.array([as_text(winnow(x.as_py() or "")) for x in texts], pa.string()), "string")
    return docs.withColumn(name, hashed(F.col(text)))


def neighbourhoods(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal rows out so that each task sees a descending run of keys and the row that follows it.

    Quantiles of the key bound the runs.  The row on a boundary goes to two
    tasks: in the second it is marked ``follows`` and stands at the end.  The
    last run is followed by the row with the largest key.  Keys must be unique
    and not null.  Texts travel compressed, as `size` bytes of UTF-8 in ``text``.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts), F.max(key)).first()
    edges = sorted(set(found[0] or []) - {found[1]})
    bounds = np.array([*edges, found[1]] if found[1] is not None else [0])

    def runs(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, values)
        after = np.where(bounds[own] == values, (own + 1) % len(bounds), -1)
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(after, pa.int32())], ["own", "after"])

    def pack(texts: pa.Array) -> pa.Array:
        bodies = [(x.as_py() or "").encode("utf-8", "surrogatepass") for x in texts]
        packed = [pa.compress(x, "zstd", asbytes=True) for x in bodies]
        return pa.StructArray.from_arrays([pa.array(map(len, bodies), pa.int32()), pa.array(packed, pa.binary())], ["size", "text"])

    rows = with_text_batches(docs).select(
        F.col(key).alias("key"), F.arrow_udf(pack, "size int, text binary")(F.col(text)).alias("packed"),
        F.arrow_udf(runs, "own int, after int")(F.col(key)).alias("runs"),
    )
    places = F.filter(F.array("runs.own", "runs.after"), lambda run: run >= 0)
    dealt = rows.select("key", "packed.text", "packed.size", F.posexplode(places).alias("follows", "run"))
    return dealt.repartitionById(len(bounds), "run").sortWithinPartitions("run", "follows", F.desc("key"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, and compare them.

    In the edited version the start of the next text, by descending key, takes
    the place of the last half.  The text after the last one is the first.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for k, packed, size, follows in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                body = pa.decompress(packed, size, "zstd", asbytes=True).decode("utf-8", "surrogatepass")
                own = winnow(body)
                if before is not None:
                    last_key, last_text, last = before
                    half = len(last_text) // 2
                    edited = last_text[: len(last_text) - half] + body[:half]
                    changed = winnow(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    out.append((last_key, len(last_text), digest, as_text(last), as_text(changed), likeness(last, changed), likeness(last, own)))
                before = None if follows else (k, body, own)
            columns = zip(*out, strict=True) if out else [[]] * 7
            types = (batch.schema.field("key").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], NAMES)

    dealt = neighbourhoods(docs, key, text)
    kind = dealt.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(compare, schema).withColumnRenamed("key", key)


NAMES = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and measure what half a text's replacement does to its fingerprint."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
