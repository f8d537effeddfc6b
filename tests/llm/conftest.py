"""Helpers for small document tables."""

import pytest

from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids count up from 0, sources and languages may be given."""

    def make(texts, langs=None, sources=None):
        rows = [(i, t, langs[i] if langs else "en", sources[i] if sources else "web", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make
