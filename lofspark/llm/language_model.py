"""Log-probabilities of texts under a bigram model, stored as a compressed trie.

Spark counts words and word pairs over the whole corpus and deals them over
shards by the first bits of a word's hash, so that a word and its successors lie
together. A task turns its shard into Elias-Fano levels: word hashes, a monotone
pointer from each word to its successors, and the successors, numbered relative to
their context. Probabilities take one byte each; what a context leaves to words that
never followed it comes from its number of successors, which is the distance between two pointers.
Executors receive the shards as one file and search it where it is mapped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lofspark.llm.chunks import slices
from lofspark.llm.monotone import Monotone, encode
from lofspark.llm.tables import fold, read
from lofspark.llm.words import word_hashes, words
from lofspark.session import checkpoint_root, hadoop_fs

# No word contains a space, so this stands for the end of a text.
END = np.uint64(xxh3_64_intdigest(b" "))
# Taken from the count of each pair; its share goes to single words.
DISCOUNT = 0.75
# Words and pairs that a shard should hold, where a text gives about one new one every 16 bytes.
SHARD_ROWS = 500_000
_BYTES_PER_ROW = 16
# Probabilities are kept in steps of 1/24 of a decimal logarithm, down to 10 ** -10: a pair seen once after a very common word.
_LEVELS_PER_LOG = 24

# A pair's key holds this many leading bits of its context's hash, and of the next word's hash what is left of 64.
_CONTEXT_BITS = np.uint64(36)
_SUCCESSOR_BITS = np.uint64(28)


def _pair_keys(contexts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Keys whose order puts the successors of a context side by side."""
    return (contexts >> _SUCCESSOR_BITS << _SUCCESSOR_BITS) | (successors >> _CONTEXT_BITS)


def _tokens(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, an end after each text; and each text's number of tokens."""
    hashes, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for run in slices(texts):
        split = [words(t) for t in run]
        lengths.append(np.fromiter(map(len, split), np.int64, len(split)))
        hashes.append(np.insert(word_hashes(split), np.cumsum(lengths[-1]), END))
    return np.concatenate(hashes), np.concatenate(lengths) + 1


def _contexts(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each one; before a text's first word stands an end."""
    before = np.roll(tokens, 1)
    before[np.cumsum(lengths) - lengths] = END
    return before


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, lengths = _tokens(x.as_py() for x in batch.column(0))
        for pair, keys in ((False, tokens), (True, _pair_keys(_contexts(tokens, lengths), tokens))):
            found, times = np.unique(keys, return_counts=True)
            for at in range(0, len(found), 500_000):
                part = slice(at, at + 500_000)
                columns = [pa.array(found[part].view(np.int64)), pa.array(times[part].astype(np.int64)), pa.array(np.full(len(found[part]), pair))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "times", "pair"])


def _coded(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-logs * _LEVELS_PER_LOG), 0, 255).astype(np.uint8)


def _decoded(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (-codes.astype(np.float64) / _LEVELS_PER_LOG)


def build_shard(keys: np.ndarray, times: np.ndarray, pair: np.ndarray, universe_bits: int) -> list[np.ndarray]:
    """Arrays of one shard, whose keys all share the bits above ``universe_bits``."""
    order = np.argsort(keys)
    keys, times, pair = keys[order], times[order], pair[order]
    single, single_times, pairs, pair_times = keys[~pair], times[~pair], keys[pair], times[pair]
    # Words that share their leading bits, a few in a million, are one context.
    contexts, context = np.unique(single >> _SUCCESSOR_BITS, return_inverse=True)
    merged = np.flatnonzero(np.diff(context, prepend=-1) == 0)
    context_times = np.bincount(context, single_times, len(contexts))
    owner = np.searchsorted(contexts, pairs >> _SUCCESSOR_BITS)
    share = _coded(np.log10((pair_times - DISCOUNT) / context_times[owner]))
    # Every word has a successor, the end of the text at least, so pointers only grow.
    pointers = np.searchsorted(owner, np.arange(len(contexts) + 1)).astype(np.uint64)
    relative = (owner.astype(np.uint64) << _SUCCESSOR_BITS) | (pairs & np.uint64((1 << int(_SUCCESSOR_BITS)) - 1))
    large = np.flatnonzero(single_times > 254)
    small = np.where(single_times > 254, 255, single_times).astype(np.uint8)
    return [
        *encode(single & np.uint64((1 << universe_bits) - 1), universe_bits),
        *encode(pointers, len(pairs).bit_length()),
        *encode(relative, int(_SUCCESSOR_BITS) + len(contexts).bit_length()),
        *(small, large.astype(np.int64), single_times[large], merged.astype(np.int64), share),
    ]


class Shard:
    """One shard's levels, searched where they lie."""

    def __init__(self, arrays: list[np.ndarray]):
        self.words, self.pointers, self.successors = (Monotone(arrays[i : i + 4]) for i in (0, 4, 8))
        self.small, self.large, self.large_times, self.merged, self.share = arrays[12:]

    def word(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's count, its number as a context (-1: unknown), and the share that its successors leave to single words."""
        at = self.words.find(keys)
        found = np.flatnonzero(at >= 0)
        times, context, left = np.zeros(len(keys), np.int64), np.full(len(keys), -1), np.ones(len(keys))
        times[found] = self.small[at[found]]
        many = found[times[found] == 255]
        times[many] = self.large_times[np.searchsorted(self.large, at[many])]
        context[found] = at[found] - np.searchsorted(self.merged, at[found], side="right")
        successors = self.pointers.at(context[found] + 1) - self.pointers.at(context[found])
        left[found] = np.minimum(DISCOUNT * successors / times[found], 1)
        return times, context, left

    def successor(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Discounted share of each token among the successors of its context, 0 if it never followed."""
        at = self.successors.find((contexts.astype(np.uint64) << _SUCCESSOR_BITS) | (tokens >> _CONTEXT_BITS))
        share = np.zeros(len(tokens))
        share[at >= 0] = _decoded(self.share[at[at >= 0]])
        return share


@dataclass(frozen=True)
class Model:
    """Where tasks find the trie, and the corpus totals."""

    file: str
    shard_bits: int
    # Of each shard: where its arrays start in the file, with their types and lengths.
    arrays: tuple[tuple[tuple[int, str, int], ...], ...]
    tokens: int
    vocabulary: int

    def _shards(self, hashes: np.ndarray) -> Iterator[tuple[Shard, np.ndarray]]:
        """Each shard with the places in ``hashes`` of the words that belong to it."""
        number = (hashes >> np.uint64(64 - self.shard_bits)).astype(np.int64) if self.shard_bits else np.zeros(len(hashes), np.int64)
        order = np.argsort(number, kind="stable")
        ends = np.searchsorted(number[order], np.arange(1 << self.shard_bits), side="right")
        for shard, places in zip(_mapped(self), np.split(order, ends[:-1]), strict=True):
            if shard and len(places):
                yield shard, places

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and the log10 probabilities by word counts alone and by the model."""
        tokens, lengths = _tokens(texts)
        distinct, place = np.unique(tokens, return_inverse=True)
        times, number, left = np.zeros(len(distinct), np.int64), np.full(len(distinct), -1), np.ones(len(distinct))
        inside = np.uint64((1 << (64 - self.shard_bits)) - 1)
        for shard, places in self._shards(distinct):
            times[places], number[places], left[places] = shard.word(distinct[places] & inside)
        contexts = _contexts(tokens, lengths)
        context = np.searchsorted(distinct, contexts)
        share = np.zeros(len(tokens))
        for shard, places in self._shards(contexts):
            known = places[number[context[places]] >= 0]
            share[known] = shard.successor(number[context[known]], tokens[known])
        single = (times[place] + 1) / (self.tokens + self.vocabulary + 1)
        starts = np.cumsum(lengths) - lengths
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((times[place] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(single), starts),
            "score": np.add.reduceat(np.log10(share + left[context] * single), starts),
        }


@lru_cache(maxsize=1)
def _mapped(model: Model) -> list[Shard | None]:
    """The shards in this process, as views of the mapped file; None for those without words."""
    data = np.memmap(SparkFiles.get(model.file), np.uint8, "r") if any(model.arrays) else None
    return [Shard([np.ndarray((n,), kind, data, at) for at, kind, n in arrays]) if arrays else None for arrays in model.arrays]


def learn(texts: DataFrame) -> Model:
    """A model of the one column of ``texts``; null texts are empty ones. Every text counts, whatever their number."""
    spark = texts.sparkSession
    size = texts.agg(F.coalesce(F.sum(F.octet_length(texts.columns[0])), F.lit(0))).first()[0]
    shard_bits = (size // _BYTES_PER_ROW // SHARD_ROWS).bit_length()
    counts = texts.mapInArrow(_counted, "key long, times long, pair boolean").groupBy("key", "pair").agg(F.sum("times").alias("times"))

    def coded(shard: pd.DataFrame) -> pd.DataFrame:
        times, pair = shard["times"].to_numpy(), shard["pair"].to_numpy(bool)
        arrays = build_shard(shard["key"].to_numpy().view(np.uint64), times, pair, 64 - shard_bits)
        padded = [a.tobytes() + bytes(-a.nbytes % 8) for a in arrays]
        starts = np.cumsum([0, *map(len, padded[:-1])]).tolist()
        row = [shard["shard"].iloc[0], int(times[~pair].sum()), int((~pair).sum()), starts, [a.dtype.str for a in arrays], list(map(len, arrays)), b"".join(padded)]
        return pd.DataFrame([row], columns=["shard", "tokens", "words", "starts", "kinds", "sizes", "data"])

    number = F.shiftrightunsigned("key", 64 - shard_bits) if shard_bits else F.lit(0).cast("long")
    schema = "shard long, tokens long, words long, starts array<long>, kinds array<string>, sizes array<long>, data binary"
    name = f"language-model-{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/{name}"
    shards = counts.withColumn("shard", number).groupBy("shard").applyInPandas(coded, schema)
    shards.write.option("compression", "none").parquet(f"{path}-shards")

    # The driver passes shards on one at a time, from the tasks' files to one that executors can map.
    file_system, target = hadoop_fs(spark, path)
    out, at, arrays, tokens, vocabulary = file_system.create(target, False), 0, {}, 0, 0
    try:
        for row in spark.read.schema(schema).parquet(f"{path}-shards").toLocalIterator():
            arrays[row["shard"]] = tuple((at + a, kind, n) for a, kind, n in zip(row["starts"], row["kinds"], row["sizes"], strict=True))
            out.write(row["data"])
            at, tokens, vocabulary = at + len(row["data"]), tokens + row["tokens"], vocabulary + row["words"]
    finally:
        out.close()
    file_system.delete(hadoop_fs(spark, f"{path}-shards")[1], True)
    spark.sparkContext.addFile(path)
    return Model(name, shard_bits, tuple(arrays.get(s, ()) for s in range(1 << shard_bits)), tokens, vocabulary)


def log_probability(text: Column, model: Model) -> Column:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` of a text; null is an empty text, whose end alone is scored."""

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        parts = [model.score(run) for run in slices((x.as_py() for x in texts), 2_000_000)]
        names = ("n_tokens", "n_known", "base_score", "score")
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[n] for p in parts])) for n in names], names)

    return scored(text)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model of the six sevenths that aren't held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    documents, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 7) == 2
    model = learn(documents.where(~F.coalesce(held_out, F.lit(False))).select("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), log_probability(F.col("text"), model).alias("scored"))
    return scored.select(
        "doc_id", "held_out", "scored.n_tokens", "scored.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "scored.base_score", "scored.score"
    )
