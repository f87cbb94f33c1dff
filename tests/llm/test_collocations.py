"""Collocations against plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np

from lofspark.llm.collocations import collocations
from tests.llm.brute import LOWER


def plain(rows, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= 30}
        longer = Counter()
        for p, a in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i : i + k]] = max(longer[p[i : i + k]], a)
        ranked = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_phrases_by_plain_counting(spark):
    random = np.random.default_rng(4)
    vocabulary = np.array(["a", "B", "the", "New", "york", "é", "x\x1cy", "q\x00", "\U0001f600", "z-1"])
    rows = []
    for i in range(600):
        text = "".join(w + random.choice([" ", "\t", "  ", ", ", ".", "\n", "\r\n", "\x0b"], p=[0.7, 0.1, 0.1, 0.02, 0.02, 0.02, 0.02, 0.02]) for w in random.choice(vocabulary, 30))
        rows.append((["en", "de", None, ""][i % 4], text + " only in New York city and back " * (i % 3)))
    rows += [("en", None), ("en", ""), ("fr", "..."), ("es", "once only"), ("en", "la la " * 50_000)]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "lang string, text string, phrase int")
    found = sorted(map(tuple, collocations(documents.repartition(5)).collect()))
    assert found == plain(rows) and {r[0] for r in found} == {"en", "de", "und", ""}
    assert sorted(map(tuple, collocations(documents, most=7).collect())) == plain(rows, 7)


def test_no_documents_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
