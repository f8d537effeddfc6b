"""Language identification with string kernels.

A text is represented by the set of character 1-, 2- and 3-grams that occur in
it (a blended spectrum of presence features).  The kernel of two texts is the
number of n-grams they share, divided by the root of the product of their set
sizes.  A sample of labelled texts supplies Nyström landmarks, and one kernel
ridge regression per language separates it from the rest.  Since that kernel
is a dot product of presence vectors, the landmarks and the coefficients fold
into one weight per n-gram and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.batches import release_memory, with_text_batches

BITS = 7
#: Letters that get a class of their own; class 0 is any other character, the last class any other letter.
LETTERS = (1 << BITS) - 2
CODE_POINTS = 0x110000
UNDETERMINED = "und"


def classes_of(letters: str) -> np.ndarray:
    """A table from code point to character class; upper and lower case share one."""
    table = np.zeros(CODE_POINTS, np.uint8)
    known = {c: i + 1 for i, c in enumerate(letters)}
    for code in range(CODE_POINTS):
        if (c := chr(code)).isalpha():
            table[code] = known.get(c.lower(), LETTERS + 1)
    return table


def spectrum(text: str, table: np.ndarray) -> np.ndarray:
    """The distinct 1-, 2- and 3-grams of character classes in ``text``, as numbers."""
    c = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
    two = (c[:-1] << BITS | c[1:]) + (1 << BITS)
    three = (two[:-1] - (1 << BITS) << BITS | c[2:]) + (1 << BITS) + (1 << 2 * BITS)
    return np.concatenate([c, two, three])


N_GRAMS = (1 << BITS) + (1 << 2 * BITS) + (1 << 3 * BITS)


@dataclass
class LanguageModel:
    """What `fit_languages` learns; its size is bounded by the alphabet, not by the data."""

    letters: str
    languages: list[str]
    feature: np.ndarray  # n-gram number -> feature, 0 for n-grams outside the sample
    weights: np.ndarray  # feature x language

    def scores(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        """Regression values, about 1 for the text's language and -1 for the others, or for all if no n-gram is known."""
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        for row, text in zip(present, texts, strict=True):
            row[self.feature[spectrum(text, table)]] = 1
        present[:, 0] = 0
        size = present.sum(1, keepdims=True)
        return np.where(size > 0, present @ self.weights / np.sqrt(np.maximum(size, 1)), -1)


def labelled_sample(
    docs: DataFrame, text: str, lang: str, key: str, per_language: int, characters: int, languages: int = 1000
) -> list[tuple[str, str]]:
    """About ``per_language`` labelled texts of each language, the same ones in every run.

    Rows are drawn by a hash of ``key``; each gives its first ``characters``.
    The ``languages`` with most rows can be learned, so the sample is bounded.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("draw"))
    rows = rows.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = rows.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(languages)
    share = counts.select("lang", (F.lit(float(per_language)) / F.col("n")).alias("share"))
    drawn = rows.join(F.broadcast(share), "lang").where(F.pmod("draw", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    found = drawn.select("lang", "draw", F.substring("text", 1, characters).alias("text")).collect()
    return [(r.text, r.lang) for r in sorted(found, key=lambda r: (r.lang, r.draw))]


def fit_languages(
    sample: list[tuple[str, str]], landmarks_per_language: int = 60, ridge: float = 1e-2
) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on labelled texts."""
    counts = Counter(c for text, _ in sample for c in text.lower() if c.isalpha())
    letters = "".join(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])
    languages = sorted({lang for _, lang in sample})
    table = classes_of(letters)
    sets = [np.unique(spectrum(text, table)) for text, _ in sample]
    # n-grams without any letter say nothing about the language
    seen = [x for x in np.unique(np.concatenate([*sets, np.empty(0, np.int32)])) if x not in SILENT]
    feature = np.zeros(N_GRAMS, np.int32)
    feature[seen] = np.arange(1, len(seen) + 1)

    picked: list[int] = []
    for language in languages:
        picked += [i for i, (_, lang) in enumerate(sample) if lang == language][:landmarks_per_language]
    landmarks = np.zeros((len(picked), len(seen) + 1), np.float32)
    for row, i in zip(landmarks, picked, strict=True):
        row[feature[sets[i]]] = 1
    landmarks[:, 0] = 0
    landmarks /= np.sqrt(np.maximum(landmarks.sum(1, keepdims=True), 1))
    if not picked:
        return LanguageModel(letters, languages, feature, np.zeros((1, 0), np.float32))

    kernel = np.empty((len(sample), len(picked)))
    for row, grams in zip(kernel, sets, strict=True):
        known = feature[grams]
        row[:] = landmarks[:, known[known > 0]].sum(1) / np.sqrt(max(1, (known > 0).sum()))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    mapped = kernel @ root  # the Nyström features of the sample
    target = np.where(np.array([lang for _, lang in sample])[:, None] == np.array(languages), 1.0, -1.0)
    balance = np.array([1 / sum(lang == x for _, x in sample) for _, lang in sample])[:, None] * len(sample) / len(languages)
    solved = np.linalg.solve(mapped.T @ (balance * mapped) + ridge * np.eye(good.sum()) * len(sample) / 100, mapped.T @ (balance * target))
    return LanguageModel(letters, languages, feature, (landmarks.T @ (root @ solved)).astype(np.float32))


#: The n-grams made of class 0 alone.
SILENT = frozenset({0, 1 << BITS, (1 << BITS) + (1 << 2 * BITS)})


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", batch: int = 64) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    The whole text counts.  A text that is null or has no letter is ``und``
    with score 0; so is every text if the sample had no labelled row.  Equal
    scores go to the language that sorts first.  Columns of ``docs`` with these
    two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        table = classes_of(m.letters)
        for texts in batches:
            langs: list[str] = []
            scores: list[float] = []
            for start in range(0, len(texts), batch):
                part = [x or "" for x in texts[start : start + batch].to_pylist()]
                if m.languages:
                    values = m.scores(part, table)
                    best = values.argmax(1)
                    langs += [m.languages[i] for i in best]
                    scores += np.clip((values[np.arange(len(part)), best] + 1) / 2, 0, 1).tolist()
                else:
                    langs += [UNDETERMINED] * len(part)
                    scores += [0.0] * len(part)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
            release_memory()

    predicted = F.arrow_udf(score, "lang string, score double")
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        with_text_batches(docs).drop("lang_pred", "score")
        .withColumn("__predicted", predicted(F.col(text)))
        .withColumn("lang_pred", F.when(has_letter, F.col("__predicted.lang")).otherwise(F.lit(UNDETERMINED)))
        .withColumn("score", F.when(has_letter, F.col("__predicted.score")).otherwise(F.lit(0.0)))
        .drop("__predicted")
    )


def fold(doc_id: str = "doc_id"):
    """The document's fold, 0 to 4, by the CRC-32 of its id as text; fold 0 is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def learn_from(docs: DataFrame, per_language: int = 400, characters: int = 4000) -> LanguageModel:
    """Fit on the documents outside the held-out fold, at most about ``per_language`` of each language."""
    return fit_languages(labelled_sample(docs.where(fold() != 0), "text", "lang", "doc_id", per_language, characters))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; learn from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_from(docs.select("doc_id", "text", "lang"))
    return predict_languages(docs.select("doc_id", (fold() == 0).alias("held_out"), "text"), model).drop("text")
