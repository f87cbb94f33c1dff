"""Which documents are worth keeping: fixed rules over text statistics, then boosted trees.

The trees learn from labelled documents. They are complete binary trees whose
nodes lie in plain arrays, so a batch of documents descends all of them at once.
Some statistics may only lower a document's score, whatever the sample says.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from lofspark.llm.tables import read
from lofspark.llm.words import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
# Labelled documents that the trees learn from, at most.
TRAINING_DOCUMENTS = 20_000
KEEP_SCORE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks", "n_distinct_words")
STATISTICS = StructType()
for _name in COUNTS:
    STATISTICS = STATISTICS.add(_name, LongType())


def _counts(text: str) -> tuple[int, ...]:
    raw = text.encode()
    words = raw.split()
    hashes = word_hashes([words])
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    _, window, times = np.unique(window_hashes(hashes, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[window] > 1)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEAT_WINDOW, -1)
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\r\x0b\x0c")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        int((covered.cumsum() > 0).sum()),
        len(lines),
        len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(raw) - len(raw.translate(None, b"0123456789")),
        len(raw) - len(raw.translate(None, b".,;:!?")),
        len(np.unique(hashes)),
    )


@F.arrow_udf(STATISTICS)
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts over each whole text; null is an empty text.

    Words are separated by ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` counts words in five-word windows that occur at
    least twice, first occurrences included.
    """
    rows = np.array([_counts(x.as_py() or "") for x in texts], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)


# What the trees see, and how it may move the score: -1 only down, 0 either way.
FEATURES = {
    "words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeated": -1,
    "line_length": 0, "capitals": 0, "digits": 0, "marks": 0, "distinct": 0,
}


def _shares(counts: np.ndarray) -> np.ndarray:
    words, chars, symbols, dups, repeated, lines, capitals, digits, marks, distinct = counts.T.astype(float)
    one, w, n = np.ones(len(counts)), np.maximum(words, 1), np.maximum(chars, 1)
    return np.stack(
        [words, chars / w, symbols / n, dups / np.maximum(lines, one), repeated / w, words / np.maximum(lines, one), capitals / n, digits / n, marks / w, distinct / w], 1
    )


@dataclass
class Trees:
    """``feature`` and ``threshold`` of inner nodes (children of i: 2i+1 up to the threshold, 2i+2 above) and ``value`` of leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance that each row is worth keeping."""
        tree, at = np.arange(len(self.value))[:, None], np.zeros((len(self.value), len(rows)), np.int64)
        for _ in range(int(np.log2(self.value.shape[1]))):
            at = 2 * at + 1 + (rows[np.arange(len(rows)), self.feature[tree, at]] > self.threshold[tree, at])
        total = self.start + self.value[tree, at - self.feature.shape[1]].sum(axis=0)
        return 1 / (1 + np.exp(-total))


def boost(rows: np.ndarray, good: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64) -> Trees:
    """Trees fitted to the logistic loss by histogram splits; splits against a feature's direction aren't made.

    Without rows there is nothing to learn, and every document scores 0.5.
    """
    if not len(rows):
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), 0.0)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], 1)
    inner, share = 2**depth - 1, np.clip(good.mean(), 1e-3, 1 - 1e-3)
    result = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    total = np.full(len(rows), result.start)

    def leaf(slope, weight):
        return rate * slope / (weight + 1.0)

    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = good - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        limits = {0: (-np.inf, np.inf)}
        for node in range(inner):
            here, (low, high) = np.flatnonzero(at == node), limits[node]
            best, children = (1e-3, None), ((low, high), (low, high))
            for feature, direction in enumerate(directions) if len(here) > 20 else ():
                size = len(edges[feature]) + 1
                g = np.bincount(binned[here, feature], slope[here], size).cumsum()
                h = np.bincount(binned[here, feature], weight[here], size).cumsum()
                left, right = np.clip(leaf(g[:-1], h[:-1]), low, high), np.clip(leaf(g[-1] - g[:-1], h[-1] - h[:-1]), low, high)
                gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                gain[(direction * (right - left) < 0) | (h[:-1] < 1) | (h[-1] - h[:-1] < 1)] = 0
                if len(gain) and gain.max() > best[0]:
                    cut = int(gain.argmax())
                    best = float(gain[cut]), (feature, cut)
                    middle = (left[cut] + right[cut]) / 2
                    children = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[int(direction)]
            if best[1]:
                feature, cut = best[1]
                result.feature[tree, node], result.threshold[tree, node] = feature, edges[feature][cut]
                at[here] = 2 * node + 1 + (binned[here, feature] > cut)
            else:
                at[here] = 2 * node + 1
            limits[2 * node + 1], limits[2 * node + 2] = children
        for place in range(inner + 1):
            here = at == inner + place
            result.value[tree, place] = np.clip(leaf(slope[here].sum(), weight[here].sum()), *limits[inner + place])
        total += result.value[tree, at - inner]
    return result


def fit(documents: DataFrame, labels: DataFrame) -> Trees:
    """Trees learned from up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by the hash of their id."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    table = documents.join(chosen, "doc_id").select("quality", text_statistics(F.col("text")).alias("counts")).select("quality", "counts.*").toPandas()
    table = table.sort_values(table.columns.tolist())
    return boost(_shares(table[list(COUNTS)].to_numpy()), table["quality"].to_numpy(float), np.array(list(FEATURES.values())))


def quality_score(statistics: Column, trees: Trees) -> Column:
    """Chance from 0 to 1 that a document with these ``text_statistics`` is worth keeping."""

    @F.arrow_udf(DoubleType())
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(trees.score(_shares(np.stack([counts.field(c).to_numpy() for c in COUNTS], 1))))

    return score(statistics)


def judge(documents: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``documents`` with ``statistics``, ``score``, ``base_failed`` and ``kept``.

    A document fails the fixed rules with fewer than 10 words, so also if null or empty,
    or with more than a fifth of its words in repeated windows. The trees decide on the rest.
    Columns named like the new ones are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("statistics", "score", "base_failed", "kept")]
    counted = documents.select(*kept, text_statistics(F.col(f"`{text}`")).alias("statistics"))
    scored = counted.withColumn("score", quality_score(F.col("statistics"), trees))
    words, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    failed = (words < LEAST_WORDS) | (repeated * 100 > words * MOST_REPEATED_PERCENT)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= KEEP_SCORE))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document: doc_id, the counts, base_failed, kept, score."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    judged = judge(documents, fit(documents, read(spark, folder, "labels")))
    return judged.select("doc_id", *(f"statistics.{c}" for c in COUNTS[:5]), "base_failed", "kept", "score")
