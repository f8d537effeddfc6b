"""Phrases whose words keep together, mined with Rabin-Karp fingerprints.

Prefix polynomials over the bytes of many texts give every word a fingerprint,
and prefix polynomials over the words give every phrase one, without a loop
over phrases.  Fingerprints are counted by Spark, shorter phrases first: a
phrase can only be frequent if the phrases inside it are.  A task then points
at one occurrence of each frequent fingerprint, compares the others with it
word by word, and materialises the text of these phrases only.  What is counted
in the end is text, so a collision of fingerprints costs time and changes no
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.functions.storage import materialize
from verdictflow.llm.batches import release_memory, with_text_batches
from verdictflow.llm.membership import contained, member_bits

#: The point at which fingerprint polynomials are taken, modulo 2^64; odd, so that it has an inverse.
BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are fingerprinted at once, unless one text is longer.
CHUNK = 1 << 20
#: Bytes of text whose phrases a task holds at once, unless one text is longer.
SLICE = 1 << 21
#: What a byte of text is: part of a word, a space, or the end of a piece.
WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """The words of many texts in order."""

    text: np.ndarray  #: the lower-cased bytes of all texts
    start: np.ndarray  #: where each word starts in ``text``
    end: np.ndarray
    row: np.ndarray  #: the number of the text it stands in
    joined: np.ndarray  #: whether the next word stands in the same piece
    fingerprint: np.ndarray


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """The powers 0 to ``size`` - 1 of ``base`` modulo 2^64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def range_fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The polynomial of each range of ``values``, from differences of one prefix sum."""
    size = max(CHUNK, 1 << len(values).bit_length())
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, size)[: len(values)], out=prefix[1:])
    return scramble((prefix[ends] - prefix[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the differences between fingerprints over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def find_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased words and fingerprint them; a null text has none."""
    texts = texts.cast(pa.binary()).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    text, kinds = LOWER[raw], KINDS[raw]
    inside = np.zeros(len(text) + 1, bool)
    inside[1:] = kinds == WORD
    first, last = inside[1:] & ~inside[:-1], np.append(inside[1:-1] & ~inside[2:], inside[-1]) if len(text) else inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(text))]
    both = edges[inside[edges] & inside[edges + 1]]  # a word ends with its text even if the next text starts with one
    first[both], last[both - 1] = True, True
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), start)
    joined = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)[: len(start)]
    found, at = np.empty(len(start), np.uint64), 0
    while at < len(start):
        stop = max(at + 1, int(np.searchsorted(start, start[at] + CHUNK)))
        a, b = start[at], end[stop - 1]
        found[at:stop] = range_fingerprints(text[a:b].astype(np.uint64) + np.uint64(1), start[at:stop] - a, end[at:stop] - a)
        at = stop
    return Words(text, start, end, row, joined, found)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `SLICE` bytes of text; a longer text stays whole."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            yield batch.slice(a, b - a)
            release_memory()


def all_of(flags: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` flags in a row are set, by the position of the first."""
    out = flags[: len(flags) - n + 1].copy()
    for i in range(1, n):
        out &= flags[i : len(flags) - n + 1 + i]
    return out


def phrase_fingerprints(words: Words, languages: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every start of ``n`` words: their fingerprint within their language, and whether one piece holds them."""
    at = np.arange(max(0, len(words.start) - n + 1))
    whole = all_of(words.joined, n - 1)[: len(at)] if n > 1 else np.ones(len(at), bool)
    return scramble(range_fingerprints(words.fingerprint, at, at + n) + languages[words.row[at]]), whole


def language_codes(langs: pa.Array) -> np.ndarray:
    """A hash for the language of each text."""
    coded = langs.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(x.as_py()) for x in coded.dictionary], np.uint64)
    return hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(langs) else hashes


def count_fingerprints(docs: DataFrame, lengths: range, known: np.ndarray | None, least: int) -> DataFrame:
    """Fingerprints (one long column) that phrases of these ``lengths`` have ``least`` times or more.

    ``docs`` has the columns ``lang`` and ``text``.  ``known`` is a bitmap of the
    frequent phrases that are one word shorter than the shortest of ``lengths``;
    phrases that contain others aren't counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)
    inner = lengths[0] - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            languages, words = language_codes(batch.column("lang")), find_words(batch.column("text"))
            if inner:
                inside, whole = phrase_fingerprints(words, languages, inner)
                hopeful = whole & contained(shared.value, inside)
            for n in lengths:
                values, whole = phrase_fingerprints(words, languages, n)
                if inner and len(values):
                    whole &= all_of(hopeful, n - inner + 1)
                values, counts = np.unique(values[whole], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["fingerprint", "n"])

    found = docs.mapInArrow(count, "fingerprint long, n long")
    return materialize(found.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("fingerprint"))


def exact_words(words: Words) -> np.ndarray:
    """A number for each word that equal words share and different words don't, whatever their fingerprints."""
    _, first, group = np.unique(words.fingerprint, return_index=True, return_inverse=True)
    pointer, size = first[group], words.end - words.start
    same = size == size[pointer]
    for a in range(0, len(size), CHUNK // 8):
        check = np.flatnonzero(same[a : a + CHUNK // 8]) + a
        length = size[check]
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        differ = words.text[np.repeat(words.start[check], length) + step] != words.text[np.repeat(words.start[pointer[check]], length) + step]
        same[np.repeat(check, length)[differ]] = False
    pointer[~same] = np.flatnonzero(~same) + len(size)  # an own number each; such words are compared as text later
    return pointer


def count_phrases(docs: DataFrame, known: np.ndarray, longest: int) -> DataFrame:
    """Count phrases whose fingerprint is ``known`` by their text (``lang``, ``phrase``, ``words``, ``n``).

    The empty phrase of 0 words counts all words of a language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, words = batch.column("lang"), find_words(batch.column("text"))
            languages, numbers, text = language_codes(langs), exact_words(words), words.text.tobytes()
            rows, totals = np.unique(words.row, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(rows)), pa.array([""] * len(rows), pa.string()), pa.array(np.zeros(len(rows), np.int32)), pa.array(totals)],
                ["lang", "phrase", "words", "n"],
            )
            for n in range(1, longest + 1):
                values, whole = phrase_fingerprints(words, languages, n)
                at = np.flatnonzero(whole & contained(shared.value, values))
                _, first, group, counts = np.unique(values[at], return_index=True, return_inverse=True, return_counts=True)
                pointer = at[first]
                same = words.row[at] == words.row[at]
                for i in range(n):
                    same &= numbers[at + i] == numbers[pointer[group] + i]
                if not same.all():  # these occurrences have the fingerprint of another phrase, so each counts by itself
                    counts = np.append(np.bincount(group[same], minlength=len(counts)), np.ones((~same).sum(), np.int64))
                    pointer = np.append(pointer, at[~same])
                spans = [zip(words.start[pointer + i].tolist(), words.end[pointer + i].tolist(), strict=True) for i in range(n)]
                phrases = [b" ".join([text[a:b] for a, b in parts]) for parts in zip(*spans, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(words.row[pointer])), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(np.full(len(phrases), n, np.int32)), pa.array(counts.astype(np.int64))],
                    ["lang", "phrase", "words", "n"],
                )

    found = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def weakest_cut(phrases: DataFrame) -> DataFrame:
    """Score each phrase of two words or more by the cut whose parts need each other least."""
    counts = phrases.select(F.col("lang").alias("part_lang"), F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    split = F.split("phrase", " ")
    cuts = phrases.where("words > 1").select(
        "lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), split.alias("w")
    )
    cuts = cuts.withColumn("left", F.array_join(F.slice("w", F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ")).drop("w")
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.withColumnRenamed("part_n", name)
        cuts = cuts.join(part, (F.col("lang") == F.col("part_lang")) & (F.col(side) == F.col("part"))).drop("part_lang", "part")
    score = F.expr("cast(2000000 * cast(a as decimal(27,0)) div (cast(l as decimal(20,0)) + r) as long)")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return best.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def absorbed(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase (``lang``, ``phrase``)."""
    longer = phrases.where("words > 2").select("lang", F.split("phrase", " ").alias("w"), "words", F.col("n").alias("longer_n"))
    sizes = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inside = sizes.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    parts = inside.select("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"), "longer_n")
    most = parts.groupBy("lang", "phrase").agg(F.max("longer_n").alias("longer_n"))
    whole = F.expr(f"100 * cast(longer_n as decimal(20,0)) >= {percent} * cast(n as decimal(20,0))")
    return phrases.join(most, ["lang", "phrase"]).where(whole).select("lang", "phrase")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, absorb: int = 80, top: int = 2000
) -> DataFrame:
    """The phrases of 2 to ``longest`` words in each language whose words depend on each other most.

    A phrase with ``a`` occurrences, ``least`` or more, is cut in two where its
    parts, which occur ``l`` and ``r`` times, keep together least; its score is a
    million times their harmonic overlap, 2a / (l + r), rounded down.  Phrases
    that have ``absorb`` percent of their occurrences inside one longer frequent
    phrase are left out.  Words are split at spaces and tabs, and don't form
    phrases over line ends or the marks ``. , ; : ! ?``; the letters A to Z are
    lower-cased.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score`` for the ``top`` phrases of a language, of
    equal scores the more frequent first, then in byte order.  A null text is
    empty and a null language is ``und``.  Repeated rows count again, no other
    column is read, and an empty table gives no phrase.
    """
    rows = with_text_batches(docs.select(F.coalesce(lang, F.lit("und")).cast("string").alias("lang"), F.col(text).alias("text")))
    known = None
    for lengths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if lengths:
            bits = member_bits(count_fingerprints(rows, lengths, known, least))
            known = bits if known is None else known | bits
    counted = materialize(count_phrases(rows, known, longest).where((F.col("n") >= least) | (F.col("words") == 0)))
    phrases, totals = counted.where("words > 0"), counted.where("words = 0").select("lang", F.col("n").alias("total"))
    scored = weakest_cut(phrases).join(absorbed(phrases.where("words > 1"), absorb), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
