"""Language identification: held-out accuracy and odd texts."""

import random

from verdictflow.llm.language import fold, identify_languages, learn_from, predict_languages

# Made-up words with the letters and endings of three languages.
WORDS = {
    "en": "the thing with other wherever shore bathing only".split(),
    "de": "der schön über straße keit ung während auch".split(),
    "fr": "le très être déjà garçon beauté que eaux".split(),
}


def sentences(n, seed=1):
    draw = random.Random(seed)
    langs = [draw.choice(sorted(WORDS)) for _ in range(n)]
    return [" ".join(draw.choices(WORDS[x], k=12)) for x in langs], langs


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = identify_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert len(found) > 100
    assert (found.lang == found.lang_pred).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_odd_texts(documents):
    texts, langs = sentences(200)
    odd = [None, "", "12 34 !!", "the thing " * 50_000, "Привет мир"]
    docs = documents(texts + odd, langs + [None] * len(odd))
    found = {r.doc_id: r for r in predict_languages(docs, learn_from(docs)).collect()}
    assert sum(found[i].lang_pred == langs[i] for i in range(200)) == 200
    assert [found[200 + i].lang_pred for i in range(4)] == ["und", "und", "und", "en"]
    assert [found[200 + i].score for i in range(3)] == [0, 0, 0]
    assert found[204].lang_pred in WORDS and found[204].score == 0


def test_without_labels_and_rows(documents):
    unlabelled = documents(["some text"], [None])
    assert predict_languages(unlabelled, learn_from(unlabelled)).first().lang_pred == "und"
    assert predict_languages(documents([]), learn_from(unlabelled)).count() == 0


def test_labels_of_the_held_out_fold_are_not_learned(documents):
    texts, langs = sentences(200)
    docs = documents(texts, langs)
    held = {r.doc_id for r in docs.where(fold() == 0).collect()}
    wrong = documents(texts, ["xx" if i in held else lang for i, lang in enumerate(langs)])
    assert learn_from(wrong).languages == sorted(WORDS)
