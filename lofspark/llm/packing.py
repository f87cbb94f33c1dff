"""Packing token pieces into training sequences by minimum bin slack.

Documents become ids with an end id; only those over a sequence's capacity are
cut. What decides a packing is how many pieces there are of each length, a table
of at most ``capacity`` rows however large the corpus. Over it, each bin takes the
longest piece left and the fullest combination of other lengths that fits,
found by bitset subset sums; a combination repeats as long as its lengths last.
Spark counts the lengths, ranks the pieces of each length, and every piece takes
the place of its rank.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType
from pyspark.sql.window import Window

from lofspark.llm.chunks import id_lists, slices
from lofspark.llm.tables import read, saved

CAPACITY = 1024
END_ID = 2
# Pieces of one length are ranked in this many groups, so that a very common length is spread over tasks.
RANK_GROUPS = 1024

# How byte-level vocabularies split a text; merges stay inside these parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
# The search for parts remembers every character of a white space run, and gives up on runs of a million.
LONG_RUN = 100_000
_LONG_RUNS = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{%d,}" % LONG_RUN)


def _vocabulary(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary: str, split: str = SPLIT) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=split, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def _runs(text: str) -> Iterator[tuple[str, str]]:
    """``text`` in stretches, each with the pattern that splits it: long white space is one part and needs no search.

    As everywhere, the last space before a word belongs to that word.
    """
    at = 0
    for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
        word_follows = run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end())
        yield text[at : run.start()], SPLIT
        at = run.end() - word_follows
        yield text[run.start() : at], r"\s+"
    yield text[at:], SPLIT


def token_ids(text: str, vocabulary: str) -> bytes:
    """Ids of ``text`` as little-endian 32-bit numbers."""
    return b"".join(_encoding(vocabulary, split).encode_to_numpy(part, allowed_special="all").astype("<i4").tobytes() for part, split in _runs(text))


PIECE = (
    StructType()
    .add("piece", IntegerType())
    .add("start", LongType())
    .add("length", LongType())
    .add("ids_crc32", LongType())
    .add("ids", ArrayType(IntegerType()))
)


def _cut(texts: list[str], vocabulary: str, end: bytes, capacity: int) -> tuple[np.ndarray, list[int], list[bytes]]:
    """The pieces of ``texts`` in order: the number of each in its text, its first id's place there, and its ids."""
    counts, starts, parts = [], [], []
    for text in texts:
        ids = token_ids(text, vocabulary) + end
        head = (len(ids) // 4 - 1) % capacity + 1
        at = [0, *range(head, len(ids) // 4, capacity)]
        starts += at
        parts += [ids[4 * a : 4 * b] for a, b in zip(at, [*at[1:], len(ids) // 4], strict=True)]
        counts.append(len(at))
    return np.array(counts), starts, parts


def piece_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: str, end_id: int = END_ID, capacity: int = CAPACITY, with_ids: bool = True
) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts in each batch's first column, with its other columns.

    Texts are handled in slices, so a worker never holds the ids of a whole batch.
    """
    end = np.array([end_id], "<i4").tobytes()
    for batch in batches:
        done = 0
        for texts in slices(value.as_py() for value in batch.column(0)):
            counts, starts, parts = _cut(texts, vocabulary, end, capacity)
            rows = np.repeat(np.arange(len(texts)), counts)
            number = np.arange(len(parts)) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [column.slice(done, len(texts)).take(pa.array(rows)) for column in batch.columns[1:]]
            columns += [pa.array(number, pa.int32()), pa.array(starts, pa.int64())]
            columns += [pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(map(zlib.crc32, parts), pa.int64())]
            if with_ids:
                columns.append(id_lists(parts))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], *PIECE.names][: len(columns)])
            done += len(texts)


def token_pieces(
    documents: DataFrame, text: str = "text", with_ids: bool = True, vocabulary_path: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece of each document: its columns but ``text``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.

    A text (null: empty) becomes its ids by a byte-level BPE vocabulary, then
    ``end_id``; ``<|endoftext|>`` in a text is that special token. Documents of up to
    ``capacity`` ids stay whole. Longer ones give pieces of ``capacity`` ids, of which the
    first may be shorter. ``ids_crc32`` is taken over little-endian unsigned 32-bit ids.
    Without ``with_ids``, the ids themselves stay out of the result.

    ``vocabulary_path`` names a rank file of the driver's machine, by default
    ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``; tasks receive its content.
    """
    vocabulary = _vocabulary(vocabulary_path)
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in (*PIECE.names, text.lower())]
    texts = documents.select(F.col(f"`{text}`"), *kept)
    schema = StructType([*texts.schema.fields[1:], *(PIECE.fields if with_ids else PIECE.fields[:-1])])
    return texts.mapInArrow(lambda batches: piece_batches(batches, vocabulary, end_id, capacity, with_ids), schema)


def fullest_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Bins that hold ``counts`` (pieces of each length, at most ``capacity`` long): (repeats, pieces of each length in one bin)."""
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n > 0}
    bins = []
    while left:
        longest = next(iter(left))
        room = capacity - longest
        mask = (1 << (room + 1)) - 1
        reach, steps = 1, []
        for length, n in left.items():
            if length > room:
                continue
            n, take = min(n - (length == longest), room // length), 1
            while n > 0 and not reach >> room & 1:  # 1, 2, 4, ... pieces at once cover every number up to n
                take = min(take, n)
                steps.append((length, take, reach))
                reach |= reach << (length * take) & mask
                n -= take
                take *= 2
            if reach >> room & 1:
                break
        filled, used = reach.bit_length() - 1, {longest: 1}
        for length, take, before in reversed(steps):
            if not before >> filled & 1:
                filled -= length * take
                used[length] = used.get(length, 0) + take
        repeats = min(left[length] // n for length, n in used.items())
        bins.append((repeats, used))
        for length, n in used.items():
            left[length] -= repeats * n
            if not left[length]:
                del left[length]
    return bins


def _places(bins: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """Runs of ranks of each length, in order: (key of the first rank, pieces per bin, first bin, offset in the bin)."""
    rows, rank, first = [], {}, 0
    for repeats, used in bins:
        offset = 0
        for length, n in used.items():
            rows.append(((length << 48) + rank.get(length, 0), n, first, offset))
            rank[length] = rank.get(length, 0) + repeats * n
            offset += n * length
        first += repeats
    return tuple(np.array(column, np.int64) for column in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 4


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of at most ``capacity`` ids as minimum bin slack finds.

    Reads ``pieces`` more than once, so pass a saved table where they are costly to
    compute. Every row gets a place, equal rows too; within a sequence, pieces lie
    without gaps from offset 0. A null length, or one outside 1 to ``capacity``,
    raises a ``ValueError``. Columns named like the new ones are replaced.
    """
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(*(F.col(f"`{c}`") for c in kept))
    # The group comes from the row alone, so a task that runs again deals its rows alike.
    flat = [c for c, kind in rows.dtypes if not kind.startswith(("array", "map", "struct", "variant"))]
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in flat)), F.lit(RANK_GROUPS)))
    grouped = rows.groupBy(F.col(f"`{length}`").alias("_length"), "_group").agg(F.count("*").alias("_n"))
    counts = {r["_length"]: r["n"] for r in grouped.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    keys, per_bin, first, offsets = _places(fullest_bins(counts, capacity))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        run = np.searchsorted(keys, (size << 48) + rank, side="right") - 1
        bin_, slot = np.divmod((size << 48) + rank - keys[run], per_bin[run])
        return pa.StructArray.from_arrays([pa.array(first[run] + bin_), pa.array(offsets[run] + slot * size)], ["sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = grouped.select("_length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy(F.col(f"`{length}`"), "_group").orderBy(*(F.col(f"`{c}`") for c in flat))
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1)
    ranked = ranked.join(bases, (F.col(f"`{length}`") == F.col("_length")) & (ranked["_group"] == bases["_group"]))
    placed = ranked.withColumn("_place", place(F.col("_length").cast("long"), F.col("_base") + F.col("_rank")))
    return placed.select(*(F.col(f"`{c}`") for c in kept), "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = token_pieces(read(spark, folder, "documents").select("doc_id", "text"), with_ids=False)
    return pack(saved(pieces, "token-pieces"))
