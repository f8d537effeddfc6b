"""Repeated passages against comparing all pairs."""

import random

import pytest

from verdictflow.llm import passages
from verdictflow.llm.passages import find_repeated_passages, remove_repeated_passages, repeated_passages
from verdictflow.llm.runs import repeated_runs


def expected(texts, min_words=20, similarity=0.8):
    """For each passage that repeats an earlier one, the occurrence that stays."""
    found = {}
    for i, text in texts.items():
        for j, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if len(words) >= min_words:
                found[i, j] = frozenset(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    places, left, out = {}, None, {}
    for place in sorted(found):
        places.setdefault(found[place], []).append(place)
    holders = {}
    for s in places:
        for x in s:
            holders.setdefault(x, []).append(s)
    left = set(places)
    while left:
        group, front = [], [left.pop()]
        while front:
            s = front.pop()
            group.append(s)
            near = {t for x in s for t in holders[x] if t in left and len(s & t) >= similarity * len(s | t)}
            left -= near
            front += near
        own = sorted(p for s in group for p in places[s])
        out |= dict.fromkeys(own[1:], own[0])
    return out


def got(df):
    return {(r.doc_id, r.paragraph): (r.keep_doc_id, r.keep_paragraph) for r in df.collect()}


def expected_parts(texts, size=20):
    """The parts whose runs of ``size`` words all stand at an earlier place, by comparing all runs."""
    first, out = {}, []
    for i in sorted(texts):
        words, before = (texts[i] or "").lower().split(), None
        for at in range(len(words) - size + 1):
            keep, place = first.setdefault(tuple(words[at : at + size]), (i, at))
            repeats = keep != i or at - place >= size
            if repeats and before == keep:
                out[-1][2] += 1
            elif repeats:
                out.append([i, at, size, keep, place])
            before = keep if repeats else None
    return sorted(map(tuple, out))


def parts(df):
    return sorted((r.doc_id, r.start, r.words, r.keep_doc_id, r.keep_start) for r in df.collect())


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = find_repeated_passages(spark, folder)
    assert got(found.where("paragraph is not null")) == expected(texts)
    assert parts(found.where("start is not null")) == expected_parts(texts)


@pytest.mark.parametrize("part", [2048, 5])
def test_chains_of_near_copies(documents, monkeypatch, part):
    monkeypatch.setattr(passages, "PART", part)
    draw, lines = random.Random(7), [[f"w{i}" for i in range(60)]]
    for n in range(80):
        line = list(draw.choice(lines))
        line[draw.randrange(60)] = f"new{n}"
        lines.append(line)
    texts = [f"title {i}\n{' '.join(line)}" for i, line in enumerate(lines)]
    found, wanted = got(repeated_passages(documents(texts))), expected(dict(enumerate(texts)))
    assert found == wanted


def test_odd_texts(documents):
    long = " ".join(f"word{i}" for i in range(30))
    texts = [None, "", f"intro\n{long}", f"{long.upper()}  \n{long}", "few words\nfew words", " ".join(["again"] * 50_000)]
    docs = documents(texts)
    assert got(repeated_passages(docs)) == {(3, 0): (2, 1), (3, 1): (2, 1)}
    assert [r.text for r in remove_repeated_passages(docs).orderBy("doc_id").collect()] == [*texts[:3], "", *texts[4:]]
    assert repeated_passages(documents([])).count() == 0


def test_passages_inside_lines_and_over_several(documents):
    words = [f"word{i}" for i in range(50)]
    other = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{other('a', 40)} {' '.join(words)} {other('b', 9)}", None, "", "\n".join([other("c", 7), *(" ".join(words[i : i + 10]) for i in range(0, 50, 10))]),
             f"{other('d', 30)} {' '.join(words[:20]).upper()}", " ".join(words[1:20]), " ".join(["again"] * 100)]
    found = parts(repeated_runs(documents(texts)))
    assert found == expected_parts(dict(enumerate(texts))) == [(3, 7, 50, 0, 40), (4, 30, 20, 0, 40), (6, 20, 80, 6, 0)]
    assert repeated_runs(documents([])).count() == 0


def test_white_space_and_case_do_not_matter(documents):
    words = [f"word{i}" for i in range(30)]
    texts = ["\n".join(["intro", " ".join(words)]), " \t " + "  ".join(words).upper() + "\r\nend", "\x0b".join(words), "\f ".join(words)]
    assert got(repeated_passages(documents(texts))) == {(1, 0): (0, 1), (2, 0): (0, 1), (3, 0): (0, 1)}


def test_filter_does_not_repeat_the_search_for_white_space(documents):
    plan = passages.passages_of(documents(["a b"]), "doc_id", "text", 20)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
