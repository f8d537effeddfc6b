"""Pseudonyms: formats, links between documents and the permutation itself. All personal data here is made up."""

import datetime as dt
import re

from pyspark.sql import functions as F

from verdictflow.llm.pseudonyms import permuted, pseudonymize


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(documents, texts, key="k"):
    return [r.text for r in pseudonymize(documents(texts), key).orderBy("doc_id").collect()]


def test_formats_are_kept(documents):
    values = ["jane.doe7@mail.example.com", "+1 (017) 555-7713", "84.93.123.184", "4111 1111 1111 1111", "4111111111111111",
              "2024-02-29", "29.02.2024", "31/12/1999", "078-05-1120", "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"]
    shapes = [r"[a-z]{4}\.[a-z]{3}\d@mail\.example\.com", r"\+1 \(\d{3}\) \d{3}-\d{4}", r"(\d{1,3}\.){3}\d{1,3}", r"\d{4} \d{4} \d{4} \d{4}", r"\d{16}",
              r"\d{4}-\d\d-\d\d", r"\d\d\.\d\d\.\d{4}", r"\d\d/\d\d/\d{4}", r"\d{3}-\d\d-\d{4}", r"[0-9a-f]{40}"]
    found = replaced(documents, [f"see {v}, please" for v in values])
    for value, shape, text in zip(values, shapes, found, strict=True):
        new = re.fullmatch(f"see ({shape}), please", text)
        assert new and new[1] != value
    assert luhn(found[3]) and luhn(found[4])
    assert found[5][4:14] == "-".join(reversed(found[6][4:14].split(".")))  # one day in two notations


def test_equal_values_stay_linked_and_the_key_matters(documents):
    texts = ["a 84.93.123.184 b", "84.93.123.184", "84.93.123.185"]
    one, two, three = replaced(documents, texts)
    assert one == f"a {two} b" and two != three
    assert replaced(documents, texts, "other")[1] != two


def test_what_is_not_valid_stays(documents):
    texts = [None, "", "4111111111111112", "300.1.1.1", "2024-02-31", "version 1.2.3", "no data", "x" * 300_000, "12345678", "a@b"]
    assert replaced(documents, texts) == texts
    docs = documents(["10.1.1.1"]).withColumnRenamed("lang", "replaced")
    assert pseudonymize(docs, "k").first().replaced == 1
    assert pseudonymize(documents([]), "k").count() == 0


def test_many_values_in_one_text(documents):
    text = "10.0.0.1 and 10.0.0.2\n10.0.0.1"
    a, b, c = re.fullmatch(r"([\d.]+) and ([\d.]+)\n([\d.]+)", replaced(documents, [text])[0]).groups()
    assert a == c != b


def test_permutation_is_one_to_one(spark):
    df = spark.range(189 * 7).select(F.array(F.floor(F.col("id") / 7), F.col("id") % 7).alias("d"))
    found = df.select(permuted(F.col("d"), F.array(F.lit(189), F.lit(7)), F.lit("k"), "test").alias("p")).collect()
    assert {tuple(r.p) for r in found} == {(a, b) for a in range(189) for b in range(7)}


def test_one_number_in_any_notation_has_one_pseudonym(documents):
    groups = [["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
              ["(212) 555-0187", "212-555-0187", "212 555 0187", "212.555.0187", "+1 212-555-0187", "+12125550187", "+1 (212) 555-0187"]]
    for group in groups:
        found = [re.sub(r"\D", "", t)[-len(re.sub(r"\D", "", group[1])) :] for t in replaced(documents, group)]
        assert len(set(found)) == 1 and found[0] != re.sub(r"\D", "", group[1])


def test_different_dates_stay_different(documents):
    dates = [(dt.date(2010, 1, 1) + dt.timedelta(days=i)).strftime(form) for i in range(1500) for form in ("%d/%m/%Y", "%m/%d/%Y")]
    dates = sorted(set(dates))
    found = replaced(documents, dates)
    assert len(set(found)) == len(dates) and all(a != b for a, b in zip(found, dates, strict=True))


def test_the_key_is_not_in_the_plan(documents):
    plan = pseudonymize(documents(["10.1.1.1"]), "hidden-secret")._jdf.queryExecution()
    assert "hidden-secret" not in plan.toString() + plan.executedPlan().toString()
