"""Filters: URL rules, quality, toxicity, personal data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lofspark.llm import personal_data, quality, toxicity, urls
from lofspark.llm.tables import fold, read
from tests.llm import brute

ODD_TEXTS = [None, "", " \n\t ", "one", "a b a b a b a b a b a b", "line\nline\n\nline", "é # x | \x0b y z", "w " * 30_000]


def _rules(spark, *rows):
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def test_longest_url_rule_wins(spark):
    rules = _rules(spark, ("Net", "/", "block"), ("example.net", "/en/", "allow"), ("b.org", "/", "allow"), ("b.org", "/", "block"))
    cases = {
        "http://a.example.net/en/1?x": ("example.net/en/", "allow"),
        "HTTP://A.EXAMPLE.NET/de/1": ("net/", "block"),
        "http://example.net": (None, "allow"),
        "http://notexample.net/en/": ("net/", "block"),
        "http://b.org/x#y": ("b.org/", "block"),
        "http://c.com/": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    # A column that bears the name of a result, and a repeated row.
    pages = spark.createDataFrame([(u, "old") for u in [*cases, None]], "url string, verdict string")
    rows = urls.judge_urls(pages, rules).collect()
    assert len(rows) == len(cases) + 1
    assert {r["url"]: (r["rule"], r["verdict"]) for r in rows} == cases
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


@pytest.mark.parametrize("rule", [("a.com", "/en", "block"), ("", "/", "block"), ("a.com", "/", "maybe"), (None, "/", "block")])
def test_malformed_url_rule_is_refused(spark, rule):
    with pytest.raises(ValueError):
        urls.judge_urls(spark.createDataFrame([("http://a.com/",)], "url string"), _rules(spark, rule))


def test_text_statistics(spark):
    documents = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, score double")
    judged = quality.judge(documents, quality.boost(np.zeros((0, 10)), np.zeros(0), np.zeros(10))).orderBy("doc_id").collect()
    for row, text in zip(judged, ODD_TEXTS, strict=True):
        assert tuple(row["statistics"])[:5] == brute.statistics(text)
        assert row["kept"] is not row["base_failed"]  # without labels, the fixed rules decide alone


def test_trees_keep_their_direction():
    random = np.random.default_rng(5)
    rows = random.random((3000, 2))
    good = (rows[:, 0] + 0.3 * np.sin(12 * rows[:, 0]) + 0.2 * random.random(3000) > 0.6).astype(float)
    trees = quality.boost(rows, good, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(trees.score(line)) >= -1e-12).all()
    assert ((trees.score(rows) > 0.5) == (good > 0.5)).mean() > 0.85


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    documents, labels = read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels")
    trees = quality.fit(documents, labels.where(fold(F.col("doc_id"), 3) != 1))
    judged = quality.judge(documents.join(labels.where(fold(F.col("doc_id"), 3) == 1), "doc_id"), trees).where("NOT base_failed")
    assert judged.where("kept = (quality = 1)").count() > 0.97 * judged.count()


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id").collect()
    toxic = [r["predicted"] for r in scored if r["toxic"] == 1]
    clean = [r["predicted"] for r in scored if r["toxic"] == 0]
    assert sum(toxic) > 0.9 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_toxic_spans(spark):
    random = np.random.default_rng(3)
    plain = [" ".join(f"word{n}" for n in random.integers(0, 400, 60)) for _ in range(400)]
    texts = [t.replace(" ", " foulish ", 1 + i % 3) if i % 4 == 0 else t for i, t in enumerate(plain)]
    field = toxicity.learn(texts, np.array([i % 4 == 0 for i in range(400)]).astype(int))
    rows = [(None,), ("",), ("word1 word2\nFoulishly, word3 word4",), ("word5 " * 20_000,)]
    tagged = [r["t"] for r in spark.createDataFrame(rows, "text string").coalesce(1).select(toxicity.tag(F.col("text"), field).alias("t")).collect()]
    assert [t["score"] for t in tagged[:2]] == [0.0, 0.0]
    assert [(s["start"], s["end"]) for s in tagged[2]["spans"]] == [(12, 22)]
    assert tagged[3]["score"] < 0.5 and not tagged[3]["spans"]
    # One kind of label teaches nothing, so nothing is toxic.
    assert toxicity.learn(texts, np.zeros(400)).document_score(np.array([0.01])) < 0.5


# Invented addresses and numbers; the card and account numbers only pass their checksums.
PERSONAL = [
    None,
    "",
    "a@b.com_x@y.com @a@b.c.d@e.f a..b@c.d.. x@y",
    "1.2.3.4.5.6.7.8 300.1.2.3.4 001.002.003.004 12.3.4.5é 9.9.9.9",
    "4111 1111 1111 1111, 4111-1111-1111-1112; +1 (784) 555-8120 +1 2 ++1 234 567 890- 1",
    "é" * 50 + "a@b.co " * 300 + "1" * 5000 + " " + "a." * 5000,
]


def test_personal_data_by_brute_force(spark):
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(PERSONAL)], "doc_id int, text string, personal_data string")
    found = personal_data.find(documents).orderBy("doc_id").collect()
    for row, text in zip(found, PERSONAL, strict=True):
        basic = [(s["start"], s["end"], s["kind"]) for s in row["personal_data"] if s["kind"] in ("email", "ip", "card", "phone")]
        assert sorted(basic) == sorted(brute.personal_data(text))


def test_checksums_and_context_decide(spark):
    text = "DE89 3704 0044 0532 0130 00, DE88 3704 0044 0532 0130 00. SSN 123-45-6789." + " x" * 30 + " 123-45-6789 token = 0123456789abcdef"
    rows = spark.createDataFrame([(text,), ("none",), (None,)], "text string").coalesce(1)
    kinds = [[s["kind"] for s in r["personal_data"]] for r in personal_data.find(rows).collect()]
    assert kinds == [["iban", "national_id", "secret"], [], []]
    clean = [r["text"] for r in personal_data.redact(rows).collect()]
    assert clean[0].startswith("<iban>, DE88") and "SSN <national_id>. x" in clean[0] and clean[0].endswith("token = <secret>")
    assert clean[1:] == ["none", None]
