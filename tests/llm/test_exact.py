"""Exact deduplication against grouping in plain Python."""

import hashlib
import re
from collections import Counter

import numpy as np

from verdictflow.llm.exact import deduplicate_exactly, drop_exact_duplicates, exact_duplicates, repeated_fingerprints


def expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    groups = {}
    for i in sorted(norm):
        groups.setdefault(norm[i], []).append(i)
    return {i: (groups[t][0], len(groups[t]), i == groups[t][0], hashlib.sha256(t.encode()).hexdigest()) for i, t in norm.items()}


def got(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_whole_tables(spark, data_root):
    for name in ("sf0.01",):
        folder = f"{data_root}/{name}"
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert got(deduplicate_exactly(spark, folder)) == expected(rows)


def test_white_space_nulls_and_long_texts(documents):
    long = "word " * 200_000
    texts = ["a  b", "a\n\tb", "a b", " a b", None, "", " ", long, long, "a b", "A b", "a b "]
    assert got(exact_duplicates(documents(texts))) == expected(list(enumerate(texts)))
    kept = drop_exact_duplicates(documents(texts))
    assert {r.doc_id for r in kept.collect()} == {0, 3, 4, 6, 7, 9, 10, 11}
    assert kept.columns == documents([]).columns


def test_empty_table_and_clashing_columns(documents):
    assert exact_duplicates(documents([])).count() == 0
    docs = documents(["x", "x"]).withColumnRenamed("lang", "body").withColumnRenamed("source", "fingerprint")
    assert exact_duplicates(docs).where("kept").count() == 1
    assert drop_exact_duplicates(docs).columns == docs.columns


def test_filters_merge_without_loss(spark):
    values = np.random.default_rng(3).integers(-(1 << 63), (1 << 63) - 1, 3000)
    column = [int(v) for v in np.concatenate([values, values[:500], np.repeat(values[0], 2000)])]
    df = spark.createDataFrame([(v,) for v in column], "f long").repartition(7)
    for rows in (len(column), 40_000_000):
        found = {r["fingerprint"]: r["count"] for r in repeated_fingerprints(df, rows).collect()}
        assert found == {v: n for v, n in Counter(column).items() if n > 1}
