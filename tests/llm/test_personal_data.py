"""Personal data in forms that the strict patterns leave out. All of it is made up for the tests."""

from __future__ import annotations

from cabgap.llm.personal_data import find_personal_data, training_examples


def test_loose_forms_are_found_and_lookalikes_are_not(spark):
    personal = ["(212) 555-0199", "212.555.0142", "1 212 555 0187", "jane [at] example.org", "jo[at]example.org",
                "sam (at) example [dot] org"]
    other = ["2024-05-17", "1939-1945", "12.345.678", "bolts@3", "3.14159265", "someone@home"]
    strict = [f"Write to user{k}@mail{k % 7}.example.com or ring +1 ({200 + k}) 555-{1000 + 37 * k} after noon."
              for k in range(150)]
    texts = [*strict, *[f"Then came {value} and more followed." for value in personal + other]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.personal] for r in find_personal_data(docs).collect()}
    assert all(len(found[k]) == 2 for k in range(len(strict)))
    assert [found[len(strict) + k] for k in range(len(personal))] == [[value] for value in personal]
    assert not any(found[len(strict) + len(personal) + k] for k in range(len(other)))


def test_loose_forms_are_found_without_examples_in_the_texts(spark):
    texts = ["Call (212) 555-0199 today", "or jane [at] example.org then", "on 2024-05-17 at noon", "for 12.345.678 in all"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.personal] for r in find_personal_data(docs).collect()}
    assert found == {0: ["(212) 555-0199"], 1: ["jane [at] example.org"], 2: [], 3: []}


def test_the_model_learns_from_all_texts(spark):
    count = 30_000
    proposals = spark.range(count).selectExpr("'address_like' as kind", "concat('bolts@', id) as value",
                                              "'buy ' as before", "' today' as after")
    made_up = training_examples(proposals.limit(0)).agg({"times": "sum"}).first()[0]
    assert training_examples(proposals).agg({"times": "sum"}).first()[0] == count + made_up
