"""Stretches of text that repeat with a fixed period, such as loops left by broken generators and crawlers.

A run of period q matches itself q words further on, over at least ``SEED`` words.
So equal word k-grams in one document seed its diagonals (all places that lie one
lag apart), and each seed is extended both ways as far as the words match. A table of how far
each lag has been covered keeps one run from being extended again from its other seeds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from lofspark.llm.words import mixed

# A run has at least this many words and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# What a run shares with itself one period on: 24 - q words for periods to 8, 2 * q from there.
SEED = 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
FOUND = StructType().add("runs", ArrayType(RUN)).add("collapsed", StringType())


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading items two arrays of equal length share, read in pieces that grow."""
    at, size = 0, 64
    while at < len(left):
        differs = left[at : at + size] != right[at : at + size]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, size * 2
    return len(left)


def _doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``2 * size`` items, from those of ``size`` items."""
    return mixed(hashes[:-size] * _MULTIPLIER + hashes[size:]) if len(hashes) > size else hashes[:0]


def periodic_runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in a sequence of numbers, by start, then period.

    Periods from 1 to 15 are seeded by 16-grams, those from 16 to 31 by 32-grams, and
    so on. A gram is then at least as long as the period, so inside a run its next occurrence
    lies exactly one period on, and only neighbouring occurrences need a look.
    """
    size, hashes = 1, mixed(ids.astype(np.uint64) + np.uint64(1))
    while size < SEED:
        size, hashes = size * 2, _doubled(hashes, size)
    least_lag, covered, found = 1, {}, {}
    while least_lag * LEAST_PERIODS <= len(ids):
        ascending = np.sort(hashes)
        if not (ascending[1:] == ascending[:-1]).any():
            break  # longer grams don't repeat either
        order = np.argsort(hashes, kind="stable")
        same = hashes[order[1:]] == hashes[order[:-1]]
        at, lag = order[:-1][same], np.diff(order)[same]
        near = (lag >= least_lag) & (lag < size)
        at, lag = at[near], lag[near]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != 1) | (np.diff(lag) != 0)
        for seed, period in zip(at[first].tolist(), lag[first].tolist(), strict=True):
            if seed < covered.get(period, 0):
                continue
            here, there = ids[: len(ids) - period], ids[period:]
            end = seed + _matching(here[seed:], there[seed:])
            start = seed - _matching(here[:seed][::-1], there[:seed][::-1])
            covered[period] = end
            if end - start + period >= max(LEAST_WORDS, LEAST_PERIODS * period):
                stretch = (start, end + period)
                found[stretch] = min(period, found.get(stretch, period))
        least_lag, size, hashes = size, size * 2, _doubled(hashes, size)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by single spaces, without those that any run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(word for word, kept in zip(words, keep, strict=True) if kept) if runs else b" ".join(words)


@F.arrow_udf(FOUND)
def _found(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = (text.as_py() or "").encode().split()
        runs = periodic_runs(pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()) if len(words) >= LEAST_WORDS else []
        rows.append({"runs": [dict(zip(RUN.names, run, strict=True)) for run in runs], "collapsed": collapsed(words, runs).decode()})
    return pa.array(rows, pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in RUN.names]))), ("collapsed", pa.string())]))


def with_periodic_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``periodic``: the ``runs`` of each text, and the text ``collapsed`` to one period of each.

    A run is a stretch of at least 24 words and three periods that no neighbouring
    word extends; words are separated by ASCII white space and compared as they are. ``runs`` holds start
    (word number from 0), length and period, by start, then period. Null, empty and
    short texts have no runs; null collapses to an empty text.
    """
    return documents.withColumn("periodic", _found(F.col(f"`{text}`")))


def strongest(runs: Column) -> Column:
    """The run that repeats most often (length / period, compared exactly), ties to the smallest start, then period."""

    def order(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(more != less, F.when(more > less, -1).otherwise(1)).when(a["start"] < b["start"], -1).when(
            a["start"] > b["start"], 1
        ).otherwise(F.when(a["period"] < b["period"], -1).otherwise(F.when(a["period"] > b["period"], 1).otherwise(0)))

    return F.get(F.array_sort(runs, order), 0)
