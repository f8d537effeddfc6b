"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again for the next stage, so a failed run loses one stage
at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.storage import Scratch
from verdictflow.llm.exact import drop_exact_duplicates
from verdictflow.llm.language import UNDETERMINED, learn_from, predict_languages
from verdictflow.llm.mixing import apply_mix
from verdictflow.llm.packing import pack_documents
from verdictflow.llm.simhash import drop_near_duplicates


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a determinable language; fill in languages that the table lacks."""
    found = predict_languages(docs, learn_from(docs.select("doc_id", "text", "lang")))
    # A score of 0 means that no character of the text occurs in any known language.
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > 0))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal documents."""
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample the documents so that the sources come near their target weights."""
    return apply_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact duplicates", deduplicate),
    ("near duplicates", deduplicate_near),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.keep(stage(spark, docs, folder))
        if before:
            before.close()
        before = scratch
    return docs
