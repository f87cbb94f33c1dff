"""Personal data in texts that hold very many matches. All addresses are made up for the test."""

import time

from lofspark.llm import personal_data


def test_redaction_of_many_addresses(spark):
    counts = (0, 1, 255, 256, 257, 50_000)
    texts = [("é " + "".join(f"to u{i}@example.org, " for i in range(n)) + "end",) for n in counts]
    documents = spark.createDataFrame([(*t, 7, "kept") for t in [*texts, (None,)]], "text string, personal_data int, _email string").coalesce(1)
    began = time.monotonic()
    found = personal_data.redact(documents).collect()
    assert time.monotonic() - began < 60
    assert [r["text"] for r in found] == ["é " + "to <email>, " * n + "end" for n in counts] + [None]
    assert {tuple(r[1:]) for r in found} == {(7, "kept")}


def test_overlapping_spans_become_one(spark):
    kinds = (personal_data.Kind("word", "[a-z]+", 1.0), personal_data.Kind("mixed", "[a-z][0-9]+", 1.0))
    documents = spark.createDataFrame([("ab12 c3 - 4 d",)], "text string")
    assert personal_data.redact(documents, kinds=kinds).first()["text"] == "<word> <word> - 4 <word>"
