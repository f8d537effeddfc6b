"""Winnowing against its definition, and the comparison with edited texts."""

import hashlib
import random

import numpy as np

from verdictflow.llm.winnowing import K, WINDOW, as_text, compare_with_edits, fingerprint_corpus, fingerprint_documents, from_text, gram_hashes, likeness, winnow


def plain_winnow(text, window=WINDOW):
    codes = np.array([ord(c) for c in text], np.uint32)
    hashes = [int(gram_hashes(codes[i : i + K])[0]) for i in range(len(text) - K + 1)]
    chosen = set()
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i : i + window]
        chosen.add(i + max(j for j, h in enumerate(part) if h == min(part)))
    return [hashes[i] << 32 | i for i in sorted(chosen)]


def test_selects_the_rightmost_minimum_of_each_window():
    draw = random.Random(1)
    for n in (16, 17, 80, 81, 400):
        text = "".join(draw.choice("ab é🙂") for _ in range(n))
        assert winnow(text).tolist() == plain_winnow(text)
    assert winnow("a" * 300).tolist() == plain_winnow("a" * 300)


def test_a_shared_passage_is_found_and_located():
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    for _ in range(50):
        passage = letters(K + WINDOW - 1)
        a, b = letters(200) + passage + letters(90), letters(33) + passage
        found = [{int(x) >> 32: int(x) & 0xFFFFFFFF for x in winnow(t)} for t in (a, b)]
        assert any(a[found[0][h] :][:K] == b[found[1][h] :][:K] for h in found[0].keys() & found[1].keys())


def test_short_texts_with_an_equal_half_are_alike():
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    for n in range(19, 80):
        half = letters(n)
        assert likeness(winnow(half + letters(n)), winnow(half + letters(n))) > 0


def test_written_fingerprints_are_whole_and_small():
    draw = random.Random(5)
    for n in (0, 3, *range(16, 40), 5000):
        chosen = winnow("".join(draw.choice("abcdefgh ") for _ in range(n)))
        written = as_text(chosen)
        assert from_text(written).tolist() == chosen.tolist()
        assert len(written) <= 17 / 3 * len(chosen) + 8


def check(rows, texts):
    order = sorted(texts, reverse=True)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        own, after = texts[r.doc_id] or "", texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert r.n_chars == len(own) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == as_text(winnow(own)) and r.edited_fingerprint == as_text(winnow(edited))
        assert r.near_next == likeness(winnow(own), winnow(after)) and r.near_edited == likeness(winnow(own), winnow(edited))


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    check(fingerprint_corpus(spark, folder).collect(), texts)


def test_odd_texts(documents):
    texts = [None, "", "short", "short", "x" * 200_000, "é🙂" * 40, None]
    check(compare_with_edits(documents(texts)).collect(), dict(enumerate(texts)))
    check(compare_with_edits(documents(["only one text of this table"])).collect(), {0: "only one text of this table"})
    assert compare_with_edits(documents([])).count() == 0
    prints = [r.fingerprint for r in fingerprint_documents(documents(texts)).orderBy("doc_id").collect()]
    assert prints[0] == prints[1] == "" and prints[2] == prints[3] and len(prints[2]) == 8
