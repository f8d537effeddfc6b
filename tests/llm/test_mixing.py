"""Mixing: targets against step-by-step resharing, and what the mix takes."""

import random
from collections import defaultdict

import pytest

from verdictflow.llm.mixing import apply_mix, mix_documents, mix_sources


def plain_targets(sizes):
    """Share by weight, stop at three times the size, share the excess again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(order)
    rest = sum(sizes.values())
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 3.0 * sizes[s] for s in full}
        rest -= sum(3 * sizes[s] for s in full)
        open_ -= full
    return target


def check(rows, texts, sources, tolerance):
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, t in texts.items():
        sizes[sources[i]] += len((t or "").encode().split())
    target = plain_targets(dict(sizes))
    assert len(rows) == len(texts)
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split())
        assert r.source_size == sizes[sources[r.doc_id]]
        assert r.target == pytest.approx(target[sources[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= tolerance * max(1, target[s])


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    rows = mix_documents(spark, folder).collect()
    check(rows, {r.doc_id: r.text for r in docs}, {r.doc_id: r.source for r in docs}, 0.03)  # 50 documents a source
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mix_documents(spark, folder).collect()}


def test_small_large_empty_and_null_sources(documents):
    draw = random.Random(4)
    sources = [draw.choice(["a", "b", "b", "b", "b", "Z", "é", None]) for _ in range(400)] + ["tiny", "void", "void"]
    texts = ["w " * draw.randint(0, 30) for _ in range(400)] + ["one two", None, ""]
    mixed = mix_sources(documents(texts, sources=sources)).selectExpr("*", "size * times taken").collect()
    check(mixed, dict(enumerate(texts)), dict(enumerate(sources)), 0.02)
    assert mix_sources(documents([])).count() == 0


def test_heavier_documents_enter_more_often(documents):
    texts = ["good words here"] * 300 + ["#1 $2 %3"] * 300 + ["filler text for others"] * 600
    rows = mix_sources(documents(texts, sources=["a"] * 600 + ["b"] * 600)).collect()
    good = sum(r.times for r in rows if r.doc_id < 300)
    junk = sum(r.times for r in rows if 300 <= r.doc_id < 600)
    assert good > 1.5 * junk  # all of the good ones, and junk in what room is left


def test_applied_mix_repeats_documents(documents):
    docs = documents(["one two three"] * 4 + ["w " * 9] * 20, sources=["b"] * 4 + ["a"] * 20)
    times = {r.doc_id: r.times for r in mix_sources(docs).collect()}
    applied = apply_mix(docs)
    counted = {r.doc_id: r["count"] for r in applied.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in times.items() if n}
    assert max(times.values()) == 3 and applied.columns == docs.columns


def test_applied_mix_equals_the_decision_for_every_document(documents):
    draw = random.Random(7)
    sources = [draw.choice(["a", "b", "b", "b", "c", None]) for _ in range(500)]
    docs = documents([draw.choice([None, "", "w " * draw.randint(1, 40)]) for _ in range(500)], sources=sources)
    times = {r.doc_id: r.times for r in mix_sources(docs).collect() if r.times}
    assert times == {r.doc_id: r["count"] for r in apply_mix(docs).groupBy("doc_id").count().collect()}
    assert apply_mix(documents([])).count() == 0
