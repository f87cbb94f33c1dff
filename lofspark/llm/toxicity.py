"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents bear labels, so tokens are labelled first: in a toxic document, a
token is toxic if its word or a prefix of it occurs in toxic documents far more
often than chance allows. A chain over the two labels learns from these tokens.
Its forward-backward marginals say how likely each token of a text is toxic; the
likeliest one scores the document, and runs of likely ones are its spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.llm.chunks import slices
from lofspark.llm.tables import fold, read

# Labelled documents that the field learns from, at most.
TRAINING_DOCUMENTS = 6_000
TOXIC_SCORE = 0.7

FEATURES = 1 << 20
PREFIXES = (4, 5, 6)
_EDGES = ".,;:!?\"'()[]{}|<>#$%&*-_/\\"
_TOKEN = re.compile(r"\S+")
_WINDOW, _STEPS, _DECAY = 24, 120, 1e-7
# Chance of marking any feature that has nothing to do with toxicity.
_MARKING_ERROR = 0.05
# Words whose weights a worker remembers.
_REMEMBERED = 150_000


def _features(word: str) -> list[int]:
    """Numbers of the word itself and of its prefixes."""
    word = word.strip(_EDGES)
    return [crc32(f"{word} ".encode()) % FEATURES, *(crc32(word[:n].encode()) % FEATURES for n in PREFIXES)]


def _token_features(text: str) -> np.ndarray:
    """A row of feature numbers for each token."""
    words = text.lower().split()
    place = {word: i for i, word in enumerate(dict.fromkeys(words))}
    distinct = np.array([_features(word) for word in place], np.int32).reshape(-1, 1 + len(PREFIXES))
    return distinct[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]


@dataclass
class Field:
    """Weight of each feature for the toxic label, and the scores of label pairs (clean or toxic, then clean or toxic).

    ``slope`` and ``shift`` turn the odds of a document's likeliest token into those of the document.
    """

    weights: np.ndarray
    bias: float
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def document_score(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * _odds(top) + self.shift, -30, 30)))


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-7, 1 - 1e-7)
    return np.log(share / (1 - share))


def chain(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward shares of the toxic label for every token.

    ``scores`` holds the toxic label's odds (logarithms) of all sequences in a row.
    All sequences advance together, longest first, so a step is one array operation.
    """
    move, odds = np.exp(steps), np.exp(np.clip(scores, -30, 30))
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    forward, backward = np.empty(len(scores)), np.full(len(scores), 0.5)
    share = np.full(len(sizes), 0.5)
    for t, n in enumerate(active):
        at, share = starts[:n] + t, share[:n]
        if t:
            toxic = ((1 - share) * move[0, 1] + share * move[1, 1]) * odds[at]
            clean = (1 - share) * move[0, 0] + share * move[1, 0]
        else:
            toxic, clean = odds[at], 1.0
        share = toxic / (toxic + clean)
        forward[at] = share
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        toxic, clean = backward[at] * odds[at], 1 - backward[at]
        to_toxic, to_clean = toxic * move[1, 1] + clean * move[1, 0], toxic * move[0, 1] + clean * move[0, 0]
        backward[at - 1] = to_toxic / (to_toxic + to_clean)
    return forward, backward


def marginals(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    toxic = forward * backward
    return toxic / (toxic + (1 - forward) * (1 - backward))


def _marked(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that toxic documents hold too often for chance, by the binomial tail's bound."""
    counts = np.zeros((2, FEATURES))
    for features, label in zip(documents, toxic, strict=True):
        counts[int(label), np.unique(features)] += 1
    total = counts.sum(axis=0)
    share, usual = counts[1] / np.maximum(total, 1), toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(share * np.log(share / usual)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - usual)))
    return (share > usual) & (share > 0.5) & (total * surprise > np.log(max((total > 1).sum(), 1) / _MARKING_ERROR))


def learn(texts: Iterable[str], toxic: np.ndarray) -> Field:
    """A field fitted to labelled texts. Without texts of both labels, no token is likely to be toxic."""
    steps = np.array([[2.0, -2.0], [0.0, 0.0]])
    untrained = Field(np.zeros(FEATURES), -6.0, steps)
    if not 0 < toxic.sum() < len(toxic):
        return untrained
    documents = [_token_features(text) for text in texts]
    marked = _marked(documents, toxic)

    # Windows around toxic tokens, and as many anywhere.
    random, windows, labels = np.random.default_rng(11), [], []
    for features, label in zip(documents, toxic, strict=True):
        if len(features) < _WINDOW:
            continue
        tags = marked[features].any(axis=1) & bool(label)
        centres = np.concatenate([random.permutation(np.flatnonzero(tags))[:4], random.integers(0, len(features), 2)])
        for start in np.clip(centres - random.integers(0, _WINDOW, len(centres)), 0, len(features) - _WINDOW):
            windows.append(features[start : start + _WINDOW])
            labels.append(tags[start : start + _WINDOW])
    if not windows:
        return untrained
    used, places = np.unique(np.concatenate(windows), return_inverse=True)
    places, truth = places.reshape(-1, 1 + len(PREFIXES)), np.concatenate(labels).astype(float)
    lengths, pairs = np.full(len(windows), _WINDOW), truth.reshape(-1, _WINDOW)
    ends = np.stack([1 - pairs, pairs])
    seen = np.einsum("iwt,jwt->ij", ends[:, :, :-1], ends[:, :, 1:])
    # Steps follow the size of past gradients, so that rare features learn as fast as common ones.
    value = np.concatenate([np.zeros(len(used)), [-4.0], steps.ravel()])
    past = np.full(len(value), 1e-8)
    for _ in range(_STEPS):
        weights, bias, steps = value[: len(used)], value[len(used)], value[len(used) + 1 :].reshape(2, 2)
        scores = weights[places].sum(axis=1) + bias
        forward, backward = chain(scores, lengths, steps)
        missing = truth - marginals(forward, backward)
        f, b, e = (x.reshape(-1, _WINDOW) for x in (forward, backward, np.exp(np.clip(scores, -30, 30))))
        before, after = np.stack([1 - f, f])[:, None, :, :-1], np.stack([1 - b, b * e])[None, :, :, 1:]
        both = before * np.exp(steps)[:, :, None, None] * after
        expected = (both / both.sum(axis=(0, 1))).sum(axis=(2, 3))
        by_feature = np.bincount(places.ravel(), np.repeat(missing, places.shape[1]), len(used))
        slope = np.concatenate([by_feature, [missing.sum()], (seen - expected).ravel()]) / len(truth) - _DECAY * value
        past += slope**2
        value = value + 0.5 * slope / np.sqrt(past)
    learned = np.zeros(FEATURES)
    learned[used] = value[: len(used)]
    field = Field(learned.astype(np.float32), float(value[len(used)]), value[len(used) + 1 :].reshape(2, 2))
    field.slope, field.shift = _calibrated(field, documents, toxic)
    return field


def _calibrated(field: Field, documents: list[np.ndarray], toxic: np.ndarray) -> tuple[float, float]:
    """Logistic fit of the labels to the odds of each document's likeliest token; a slight pull to 0 keeps it finite."""
    filled = np.flatnonzero([len(d) for d in documents])
    top = np.zeros(len(filled))
    for at in range(0, len(filled), 1000):
        part = [documents[i] for i in filled[at : at + 1000]]
        lengths = np.array([len(d) for d in part])
        scores = np.concatenate([field.weights[d].sum(axis=1) for d in part]) + field.bias
        likely = marginals(*chain(scores, lengths, field.steps))
        top[at : at + 1000] = np.maximum.reduceat(likely, np.cumsum(lengths) - lengths)
    known, truth, line = np.stack([_odds(top), np.ones(len(top))], 1), toxic[filled], np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(known @ line, -30, 30)))
        bend = (known * (chance * (1 - chance))[:, None]).T @ known + 0.1 * np.eye(2)
        line += np.linalg.solve(bend, known.T @ (truth - chance) - 0.1 * line)
    return float(line[0]), float(line[1])


class WordScores(dict):
    """The toxic label's odds for each word alone, worked out once per distinct word; a full table starts anew."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def of(self, words: list[str]) -> np.ndarray:
        if len(self) > _REMEMBERED:
            self.clear()
        new = list(dict.fromkeys(w for w in words if w not in self))
        if new:
            numbers = np.array([_features(w) for w in new])
            self.update(zip(new, (self.field.weights[numbers].sum(axis=1) + self.field.bias).tolist(), strict=True))
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))


def _spans(text: str, likely: np.ndarray) -> list[dict]:
    """Runs of tokens that are likelier toxic than not: start, end (exclusive) and the highest marginal."""
    found: list[dict] = []
    last = -2
    for i, token in enumerate(_TOKEN.finditer(text)):
        if likely[i] < 0.5:
            continue
        if i == last + 1:
            found[-1] |= {"end": token.end(), "score": max(found[-1]["score"], float(likely[i]))}
        else:
            found.append({"start": token.start(), "end": token.end(), "score": float(likely[i])})
        last = i
    return found


def tag(text: Column, field: Field) -> Column:
    """``score`` (0 to 1) of a text and its toxic ``spans`` (start, end, score; in code points, end exclusive).

    Null texts and those without words score 0 and have no spans.
    """

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int,score:double>>>")
    def tagged(texts: pa.Array) -> pa.Array:
        result, scores = [], WordScores(field)
        for run in slices((x.as_py() for x in texts)):
            split = [t.lower().split() for t in run]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            likely = marginals(*chain(scores.of([w for words in split for w in words]), lengths, field.steps))
            for t, part in zip(run, np.split(likely, np.cumsum(lengths)[:-1]), strict=True):
                top = float(field.document_score(part.max())) if len(part) else 0.0
                result.append({"score": top, "spans": _spans(t, part) if top >= 0.5 else []})
        return pa.array(result, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))

    return tagged(text)


def fit(documents: DataFrame, labels: DataFrame) -> Field:
    """A field learned from up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by the hash of their id."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # Copies would count as evidence of their own.
    rows = documents.where("text IS NOT NULL").join(chosen, "doc_id").groupBy(F.xxhash64("text")).agg(F.min(F.struct("text", "toxic")).alias("row"))
    table = rows.select("row.*").toArrow().sort_by([("text", "ascending")])
    return learn((text.as_py() for text in table["text"]), table["toxic"].to_numpy())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, spans. Labels of the held-out third aren't used."""
    documents, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    field = fit(documents.select("doc_id", "text"), read(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), tag(F.col("text"), field).alias("tagged"))
    return scored.select("doc_id", "held_out", "tagged.score", (F.col("tagged.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "tagged.spans")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` that aren't toxic by a field learned from ``labels``; those without words stay."""
    field = fit(documents.select("doc_id", "text"), labels)
    return documents.where(tag(F.col("text"), field)["score"] < TOXIC_SCORE)
