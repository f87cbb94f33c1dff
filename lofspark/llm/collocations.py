"""Phrases of two to four words that occur together more often than their parts suggest.

Top-order marginalisation: each word starts one window, made of itself and the words that lead it by
one to three places. Only these longest windows are counted. Windows that begin alike add up to the count
of what they share, so a rollup over the window's columns gives the counts of all shorter phrases.

Windows are padded where a piece of text ends, and also where no frequent phrase can go on: a first pass
counts words and pairs of neighbours in a fixed number of buckets, a second one the longer phrases whose words and pairs
all lie in full buckets. A phrase whose bucket stays below the least count is not asked for. The buckets never hide a frequent
phrase. Where a corpus outgrows them, fewer windows are cut short, with the same results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lofspark.llm.chunks import slices
from lofspark.llm.tables import read, saved
from lofspark.llm.words import mixed, word_hashes

LONGEST = 4
LEAST_COUNT = 30
# A phrase goes if a longer one accounts for this share of it.
ABSORBED_PERCENT = 80
KEPT_PER_LANGUAGE = 2000
# Each pass counts in 2^28 buckets, summed in 2^8 parts: 32 MB as one bit each.
BUCKET_BITS, PART_BITS = 28, 20

_BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _BREAK * 9)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
# Characters handled at once, which bounds a worker's memory.
_SLICE_CHARS = 1_500_000


def _tokens(texts: Iterable[str]) -> tuple[pa.Array, np.ndarray]:
    """Distinct words of ``texts`` in lower case (A-Z) and the number of each word in a row; 0 marks a break."""
    text = f" {_BREAK.decode()} ".join(texts).encode().lower().translate(_BREAKS).replace(_BREAK, b" " + _BREAK + b" ")
    coded = pa.array([_BREAK, *text.split(), *[_BREAK] * LONGEST], pa.binary()).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def _buckets(words: pa.Array, codes: np.ndarray) -> list[np.ndarray]:
    """Buckets of the one to four words that start at each place (but for the marks at the end)."""
    single = grams = word_hashes([words.to_pylist()])[codes]
    found = []
    for ahead in range(LONGEST):
        grams = mixed(grams[:-1] * _MULTIPLIER + single[ahead:]) if ahead else grams
        found.append((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)[: len(codes) - LONGEST])
    return found


def _full(bits: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    return (bits[buckets >> 3] >> (7 - (buckets & 7)).astype(np.uint8)) & 1 == 1


def _unbroken(codes: np.ndarray, buckets: list[np.ndarray], short: np.ndarray | None, longer: np.ndarray | None) -> list[np.ndarray]:
    """Where one to four words in a row may be frequent, as far as the full buckets of short and longer phrases tell."""
    found = [codes[: len(codes) - LONGEST] != 0]
    for size, (places, full) in enumerate(zip(buckets, [short, short, longer, longer], strict=True), 1):
        if size > 1:  # all but the last word, and all but the first, are frequent too
            found.append(found[-1] & np.append(found[-1][1:], False))
        if full is not None:
            found[-1] &= _full(full, places)
    return found


def _counted_buckets(texts: list[str], short: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets in use and their counts: of words and pairs, or, once their full buckets are known, of longer phrases."""
    words, codes = _tokens(texts)
    buckets = _buckets(words, codes)
    unbroken = _unbroken(codes, buckets, short, None)
    lengths = slice(0, 2) if short is None else slice(2, None)
    return np.unique(np.concatenate([b[u] for b, u in zip(buckets[lengths], unbroken[lengths], strict=True)]), return_counts=True)


def _frequent_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each bucket of a part: whether it reaches ``LEAST_COUNT``."""
    total = np.zeros(1 << PART_BITS, np.int64)
    for batch in batches:
        for gaps, counts in zip(batch["gaps"], batch["counts"], strict=True):
            total[np.cumsum(np.frombuffer(gaps.as_py(), np.uint32))] += np.frombuffer(counts.as_py(), np.uint8)
    yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(total >= LEAST_COUNT).tobytes()]})


def full_buckets(documents: DataFrame, short: Broadcast | None = None) -> Broadcast:
    """One bit per bucket of phrases, set where they occur often enough; 32 MB for any corpus.

    Counts words and pairs of neighbours, or, given their full buckets, phrases of three and four words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per part of the buckets: gaps between the buckets in use, and their counts up to LEAST_COUNT.
        for batch in batches:
            for texts in slices((t.as_py() for t in batch["text"]), _SLICE_CHARS):
                used, counts = _counted_buckets(texts, short.value if short else None)
                parts, first = np.unique(used >> PART_BITS, return_index=True)
                places = np.split(used & np.uint32((1 << PART_BITS) - 1), first[1:])
                counts = np.split(np.minimum(counts, LEAST_COUNT).astype(np.uint8), first[1:])
                if len(parts):
                    gaps = [np.diff(p, prepend=np.uint32(0)).tobytes() for p in places]
                    columns = [pa.array(parts.astype(np.int32)), pa.array(gaps), pa.array([c.tobytes() for c in counts])]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "gaps", "counts"])

    summed = documents.select("text").mapInArrow(counted, "part int, gaps binary, counts binary").groupBy("part")
    bits = np.zeros((1 << (BUCKET_BITS - PART_BITS), 1 << (PART_BITS - 3)), np.uint8)
    for row in summed.applyInArrow(_frequent_part, "part int, bits binary").toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return documents.sparkSession.sparkContext.broadcast(bits.ravel())


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each distinct pair of numbers, which are at least -1."""
    return np.unique((first + 1) * (int(second.max(initial=0)) + 2) + second + 1, return_inverse=True)[1]


def _counted_windows(texts: list[str], short: np.ndarray, longer: np.ndarray) -> pa.Table:
    """The distinct windows of ``texts`` and how often each occurs."""
    words, codes = _tokens(texts)
    starts, columns = np.flatnonzero(codes), []
    for ahead, reached in enumerate(_unbroken(codes, _buckets(words, codes), short, longer)):
        columns.append(np.where(reached[starts], codes[starts + ahead], -1).astype(np.int64))
    windows = _numbered(_numbered(columns[0], columns[1]), _numbered(columns[2], columns[3]))
    _, first, counts = np.unique(windows, return_index=True, return_counts=True)
    names = [words.take(pa.array(c[first], mask=c[first] < 0)).cast(pa.string()) for c in columns]
    return pa.table([*names, pa.array(counts, pa.int64())], [*_WORDS, "n"])


def windows(documents: DataFrame) -> DataFrame:
    """Windows of ``documents`` (``lang``, ``text``) with the times ``n`` that a slice of them holds each."""
    short = full_buckets(documents)
    longer = full_buckets(documents, short)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str | None]] = {}
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                by_language.setdefault(lang.as_py(), []).append(text.as_py())
            for lang, texts in by_language.items():
                for part in slices(texts, _SLICE_CHARS):
                    found = _counted_windows(part, short.value, longer.value)
                    yield from found.add_column(0, "lang", pa.array([lang] * len(found), pa.string())).to_batches()

    columns = ", ".join(f"{w} string" for w in _WORDS)
    return documents.select("lang", "text").mapInArrow(counted, f"lang string, {columns}, n long")


def phrase_counts(counted: DataFrame) -> DataFrame:
    """Every phrase of one to four words that occurs often enough, as ``words`` with its count ``n``; a language's total has no words."""
    summed = counted.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # The lowest bits of ``rolled`` mark the columns that a row sums over.
    size = LONGEST - F.bit_count("rolled")
    words = F.slice(F.array(*_WORDS), 1, size)
    named = summed.where(F.bit_count("rolled") <= LONGEST).select("lang", words.alias("words"), "n")
    return named.where((F.size("words") == 0) | ((F.col("n") >= LEAST_COUNT) & F.element_at(F.concat(F.array(F.lit("")), "words"), -1).isNotNull()))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def _scored(phrases: DataFrame) -> DataFrame:
    """Candidates with the counts ``l`` and ``r`` of the cut that scores lowest, ties to the earliest."""
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1),
        lambda k: F.struct(k.alias("k"), _joined(F.slice("words", 1, k)).alias("left"), _joined(F.slice("words", k + 1, LONGEST)).alias("right")),
    )
    cut = phrases.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"), F.inline(cuts))
    counts = phrases.select("lang", _joined(F.col("words")).alias("part"), "n")
    both = cut.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = both.withColumns({"_a": _exact("a") * F.lit(2_000_000).cast("decimal(7,0)"), "_parts": _exact("l") + _exact("r")})
    scored = exact.withColumn("score", F.expr("_a div _parts"))
    lowest = scored.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(candidates: DataFrame) -> DataFrame:
    """The highest count among candidates that hold each shorter phrase inside them."""
    size = F.size("words")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _joined(F.slice("words", at, n))),
        )
    )
    return candidates.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", most: int = KEPT_PER_LANGUAGE) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language, ranked from 1.

    A-Z count as a-z. Pieces end at ``.,;:!?`` and line breaks, words at spaces and tabs. A phrase of two to
    four words counts if it occurs 30 times or more. Cut in two, with ``l`` and ``r`` occurrences of
    the parts, it scores floor(2000000 * a / (l + r)) at its weakest cut. Phrases of which a longer one accounts
    for 80 % go. ``n`` is the number of words in the language. Null texts are empty; rows without a
    language count as ``und``. An empty table has no phrases.
    """
    rows = documents.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = saved(phrase_counts(windows(rows)), "phrase-counts")
    candidates = saved(_scored(counts.where(F.size("words") > 0)).withColumn("phrase", _joined(F.col("words"))), "phrases")
    held = candidates.join(_absorbed(candidates), ["lang", "phrase"], "left")
    alone = held.where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * ABSORBED_PERCENT))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # A language's phrases are first thinned in parts, so that its last ranking sees a bounded number.
    parts = alone.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    top = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))).where(F.col("rank") <= most)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= most)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations(read(spark, folder, "documents"))
