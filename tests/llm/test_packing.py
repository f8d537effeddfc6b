"""Packing: an exact round trip of all ids, and the rule that places documents."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from verdictflow.llm.packing import Packer, pack_corpus, pack_documents


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(docs, pieces):
    plain, by_doc, sequences = tokenizer(), {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == docs.keys()
    for i, text in docs.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [x for p in own for x in np.frombuffer(p.token_ids, "<u4").tolist()] == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    padding = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own])
        assert [p.offset for p in own] == [0, *ends[:-1].tolist()] and ends[-1] <= 4096
        padding += 0 if int(ends[-1]).bit_count() == 1 else 4096 - ends[-1]
    assert padding == 0


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").repartition(5)
    check({r.doc_id: r.text for r in docs.collect()}, pack_documents(docs).collect())
    assert pack_corpus(spark, f"{data_root}/sf0.01").selectExpr("min(ids_crc32) >= 0").first()[0]


def test_odd_texts(documents):
    texts = [None, "", " \n\t ", "It's <|endoftext|> here<|startoftext|>now <|x|>", "é ́a İstanbul ΣΑΣ", "long " * 30_000,
             "a b c\x1cd\x85e", "日本語 テキスト 🙂🙂", "don't we'll 12345 a.b,c"]
    check(dict(enumerate(texts)), pack_documents(documents(texts)).collect())
    assert pack_documents(documents([])).count() == 0


def test_level_has_the_smallest_sum_of_squares():
    draw, packer = random.Random(1), Packer(32, 0)
    for i in range(400):
        size = draw.randint(1, 31)
        level, levels = packer.level_for(size), packer.levels

        def squares(at):
            new = levels.copy()
            if at:
                new[at] -= 1
            if at + size < 32:
                new[at + size] += 1
            return (new**2).sum()

        allowed = [0] + [h for h in range(1, 33 - size) if levels[h]]
        assert level in allowed and squares(level) == min(map(squares, allowed))
        packer.add(i, np.zeros(size, "<i4"))


def test_open_windows_are_bounded():
    packer = Packer(64, 0, most_open=10)
    for i in range(1000):
        packer.add(i, np.full(40, i, "<i4"))
        assert packer.levels.sum() <= 10
    packer.settle()
    assert sum(p[2] for p in packer.done) == 40_000
