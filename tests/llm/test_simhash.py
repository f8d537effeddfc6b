"""SimHash near-duplicates against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from verdictflow.llm import simhash
from verdictflow.llm.components import connected_components
from verdictflow.llm.simhash import drop_near_duplicates, fingerprint, group_similar_documents, link_within, near_duplicates


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, distance=3):
    """Map each value to the set of values that steps of at most ``distance`` bits reach."""
    left, out = set(values), {}
    while left:
        group, front = set(), [left.pop()]
        while front:
            x = front.pop()
            group.add(x)
            near = {y for y in left if (x ^ y).bit_count() <= distance}
            left -= near
            front += near
        out |= dict.fromkeys(group, frozenset(group))
    return out


def check(docs, found):
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_components(prints.values())
    smallest = {}
    for i, f in prints.items():
        smallest[groups[f]] = min(i, smallest.get(groups[f], i))
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (f, smallest[groups[f]]) for i, f in prints.items()}


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    check(spark.read.parquet(f"{folder}/documents.parquet"), group_similar_documents(spark, folder).collect())


@pytest.mark.parametrize("part", [8192, 7])
def test_chains_of_close_fingerprints(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    draw, values = random.Random(5), [0]
    for _ in range(300):
        base = draw.choice(values[-40:]) if draw.random() < 0.9 else draw.getrandbits(64)
        for b in draw.sample(range(64), draw.randint(1, 6)):
            base ^= 1 << b
        values.append(base)
    values = sorted(set(values))
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    groups = plain_components(values)
    expected = {s: min(np.array(sorted(groups[v]), np.uint64).view(np.int64).tolist()) for s, v in zip(signed, values, strict=True)}
    assert {s: roots.get(s, s) for s in signed} == expected


def test_odd_texts(documents):
    words = [f"w{i}" for i in range(400)]
    near = words[:200] + ["changed"] + words[201:]
    texts = [None, "", " \n", "One", "one", "one two", " ".join(words), " ".join(near), " ".join(words).upper(), "x " * 100_000]
    docs = documents(texts)
    found = near_duplicates(docs).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert [group[i] for i in range(9)] == [0, 0, 0, 3, 3, 5, 6, 6, 6]
    assert fingerprint("x " * 100_000) == plain_fingerprint("x x x")
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 3, 5, 6, 9]
    assert near_duplicates(documents([])).count() == 0


def test_link_within_reaches_everything_related():
    values = np.array([0, 7, 63, 1 << 40, 511], np.uint64)
    assert link_within(values, 3).tolist() == [0, 0, 0, 0, 0]
    assert link_within(values, 1).tolist() == [0, 1, 2, 0, 4]
