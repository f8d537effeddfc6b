"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from verdictflow.llm import collocations as module
from verdictflow.llm.collocations import collocations, find_words, mine_phrases


def plain_collocations(rows, longest=4, least=30, top=2000):
    f, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        counts = f.setdefault(lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                inside |= {p[i : i + n] for i in range(len(p) - n + 1) if 100 * a >= 80 * frequent[p[i : i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang").collect()]
    found = mine_phrases(spark, folder).collect()
    assert len(found) > 100
    assert sorted(map(tuple, found)) == plain_collocations(rows)


@pytest.mark.parametrize("weak", [False, True])
def test_random_texts(spark, documents, monkeypatch, weak):
    if weak:  # fingerprints of 6 bits collide all the time
        plain = module.scramble
        monkeypatch.setattr(module, "scramble", lambda values: plain(values) & module.np.uint64(63))
    draw = random.Random(3)
    texts = ["".join(draw.choice(["a", "B", "é", "cc", " ", "  ", "\t", " ", ",", "\n", "\xa0"]) for _ in range(draw.randrange(400))) for _ in range(60)]
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    found = collocations(documents([*texts, None, ""], [*langs, "en", "xx"]).repartition(3), least=5, top=40)
    expected = plain_collocations([*zip(texts, langs, strict=True), (None, "en"), ("", "xx")], least=5, top=40)
    assert sorted(map(tuple, found.collect())) == expected


def test_words_stop_where_texts_do():
    words = find_words(pa.array(["ab", "cd e", None, "", "f.g", " h"])[1:])
    spelled = [words.text[a:b].tobytes() for a, b in zip(words.start, words.end, strict=True)]
    assert spelled == [b"cd", b"e", b"f", b"g", b"h"]
    assert words.row.tolist() == [0, 0, 3, 3, 4]
    assert words.joined.tolist() == [True, False, False, False, False]


def test_odd_tables(spark, documents):
    assert collocations(documents([])).count() == 0
    assert collocations(documents([None, "", " , "])).count() == 0
    texts = ["New York " * 50_000, "new york"]
    named_alike = documents(texts).selectExpr("*", "1 as n", "2 as phrase", "3 as words", "4 as fingerprint")
    assert sorted(map(tuple, collocations(named_alike).collect())) == plain_collocations([(t, "en") for t in texts])
