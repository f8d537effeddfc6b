"""MinHash near-duplicates against comparing all pairs of full sets."""

import random

import numpy as np
import pytest

from verdictflow.llm import minhash
from verdictflow.llm.minhash import group_near_copies, link_sets, minhashes, odd_sketches, similar_documents, sketch_distance


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return frozenset(b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_components(rows, percent=85):
    """The size of each text's set and the smallest key that links lead to."""
    sets = {}
    for key, text in rows:
        sets.setdefault(plain_set(text), []).append(key)
    distinct = [s for s in sets if s]
    holders, root = {}, {s: s for s in distinct}

    def find(s):
        while root[s] is not s:
            s = root[s]
        return s

    for s in distinct:
        common = {}
        for x in s:
            for other in holders.setdefault(x, []):
                common[other] = common.get(other, 0) + 1
            holders[x].append(s)
        for other, n in common.items():
            if 100 * n >= percent * (len(s) + len(other) - n):
                root[find(s)] = find(other)
    smallest = {}
    for s in distinct:
        smallest[find(s)] = min(smallest.get(find(s), sets[s][0]), *sets[s])
    return {key: (len(s), smallest[find(s)] if s else key) for s, keys in sets.items() for key in keys}


def found_components(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    expected = plain_components(rows)
    assert len({c for _, c in expected.values()}) < len(rows)
    assert found_components(group_near_copies(spark, folder)) == expected


@pytest.mark.parametrize("part", [1 << 20, 400])
def test_chains_of_edits(spark, documents, monkeypatch, part):
    monkeypatch.setattr(minhash, "PART_SHINGLES", part)
    draw, texts = random.Random(6), []
    for i in range(240):
        words = list(draw.choice(texts[-30:])) if texts and draw.random() < 0.9 else [f"w{draw.randrange(10**6)}" for _ in range(60)]
        for at in draw.sample(range(60), draw.randrange(4)):
            words[at] = f"x{i}"
        texts.append(words)
    texts = [" ".join(w) for w in texts]
    expected = plain_components(list(enumerate(texts)))
    assert 10 < len({c for _, c in expected.values()}) < 200
    assert found_components(similar_documents(documents(texts).repartition(5))) == expected


def test_odd_texts(spark, documents):
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one two", " ".join(words), " ".join([*words[:200], "changed", *words[201:]]), "x " * 100_000, "X x x"]
    named_alike = documents(texts).selectExpr("*", "1 as node", "2 as root", "3 as key", "4 as digest", "5 as n")
    assert found_components(similar_documents(named_alike)) == plain_components(list(enumerate(texts)))
    assert similar_documents(documents([])).count() == 0
    assert similar_documents(documents([None, ""])).count() == 2
    repeated = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "q"), (None, "z")], "doc_id long, text string")
    found = sorted(map(tuple, similar_documents(repeated).collect()), key=str)
    assert found == sorted([(None, 1, 7, False), (7, 1, 7, True), (7, 1, 7, True), (7, 1, 7, True), (None, 1, None, True)], key=str)


def test_sketches_of_similar_sets_are_close():
    draw = np.random.default_rng(7)
    bound = sketch_distance(0.85)
    close = far = 0
    for _ in range(300):
        shared = draw.integers(0, 1 << 63, 850, np.uint64)
        sets = [np.concatenate([shared, draw.integers(0, 1 << 63, n, np.uint64)]) for n in (75, 75, 2000)]
        a, b, c = odd_sketches(np.array([minhashes(s) for s in sets]))
        close += np.bitwise_count(a ^ b).sum() <= bound
        far += np.bitwise_count(a ^ c).sum() <= bound
    assert close == 300 and far < 30


def test_links_follow_chains():
    base = np.arange(100, dtype=np.uint64)
    assert link_sets([base, base + np.uint64(16), base + np.uint64(8), base + np.uint64(300)], 85).tolist() == [0, 0, 0, 3]
