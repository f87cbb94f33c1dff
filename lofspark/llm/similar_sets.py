"""Join of documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more, by signature trees.

Each set has a signature: a bitmap of its hashed n-grams. A tree over sets sorted by size holds in each node the OR of the
bitmaps below it and the range of their sizes. Two trees are walked together from their roots;
a pair of nodes is left as soon as the largest overlap that any sets below them can have is too small, or if all
of them are known to be in one group. What remains at the leaves is confirmed on the full sets.

MinHash bands place sets into buckets, so that trees are only walked against each other where sets may be similar: of pairs at
0.8, four in a billion share no bucket. Large groups of copies are first joined through the sets they meet
most often, which takes linear work; trees then join what is still apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from lofspark.llm.components import connected
from lofspark.llm.near_duplicates import row_key, shingle_set, shingles, signature
from lofspark.llm.tables import read, saved
from lofspark.llm.words import mixed

SIMILARITY_PERCENT = 80
BITMAP_BITS = 2048
BANDS = 64
FAN_OUT = 16
# Sets of a bucket that one walk takes from each side; larger buckets are walked in parts.
OUTSIDERS_AT_ONCE, MEMBERS_AT_ONCE = 1024, 16_384
# Rows of many small buckets that one task takes at once, and pairs of nodes compared at once.
ROWS_AT_ONCE, PAIRS_AT_ONCE = 50_000, 50_000

DESCRIBED = (
    StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("bands", ArrayType(LongType())).add("bitmap", BinaryType())
)


@F.arrow_udf(DESCRIBED)
def _described(texts: pa.Array) -> pa.Array:
    """Size, digest, bucket keys and bitmap of each text's set."""
    rows = []
    for text in texts:
        found = shingles(text.as_py())
        bits = np.zeros(BITMAP_BITS, bool)
        bits[mixed(found) % np.uint64(BITMAP_BITS)] = True
        columns = signature(found).astype(np.uint64).reshape(BANDS, -1).T
        bands = reduce(lambda keys, column: mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column), columns, np.arange(BANDS, dtype=np.uint64))
        digest = blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
        rows.append((len(found), digest, bands.view(np.int64), np.packbits(bits).tobytes()))
    types = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], DESCRIBED.names)


@dataclass
class Level:
    """Nodes of one level: OR of bitmaps, smallest and largest size, most n-grams beyond one per bit, and group (-1: several)."""

    bits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    excess: np.ndarray
    group: np.ndarray

    def above(self) -> Level:
        at = np.arange(0, len(self.low), FAN_OUT)
        group = np.minimum.reduceat(self.group, at)
        return Level(
            np.bitwise_or.reduceat(self.bits, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.excess, at),
            np.where(group == np.maximum.reduceat(self.group, at), group, -1),
        )


def signature_tree(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[Level]:
    """Levels of a tree from its leaves, which are single sets sorted by size, to at most ``FAN_OUT`` roots."""
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), groups)]
    while len(levels[-1].low) > FAN_OUT:
        levels.append(levels[-1].above())
    return levels


def _largest_overlap(x: Level, y: Level, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The most n-grams that a set below node ``i`` of ``x`` can share with one below ``j`` of ``y``; -1 if no pair can matter."""
    shared = np.bitwise_count(x.bits[i] & y.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(x.excess[i], y.excess[j])
    most = np.minimum(shared, np.minimum(x.high[i], y.high[j]))
    sizes = x.low[i] + y.low[j]
    possible = most * (100 + SIMILARITY_PERCENT) >= sizes * SIMILARITY_PERCENT
    possible &= (x.high[i] * 100 >= y.low[j] * SIMILARITY_PERCENT) & (y.high[j] * 100 >= x.low[i] * SIMILARITY_PERCENT)
    return np.where(possible & ((x.group[i] != y.group[j]) | (x.group[i] == -1)), most, -1)


def _below(nodes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Children of ``nodes`` on a level of ``count``, and which node each belongs to."""
    children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
    exists = children < count
    return children[exists], np.nonzero(exists)[0]


def dual_traversal(left: list[Level], right: list[Level]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaves of two trees that may be similar and aren't in one group, with the most n-grams they can share."""
    i, j = (a.ravel() for a in np.meshgrid(np.arange(len(left[-1].low)), np.arange(len(right[-1].low)), indexing="ij"))
    waiting, found = [(len(left) - 1, len(right) - 1, i, j)], [(i[:0], i[:0], i[:0])]
    while waiting:
        p, q, i, j = waiting.pop()
        if len(i) > PAIRS_AT_ONCE:
            waiting += [(p, q, i[at : at + PAIRS_AT_ONCE], j[at : at + PAIRS_AT_ONCE]) for at in range(0, len(i), PAIRS_AT_ONCE)]
            continue
        most = _largest_overlap(left[p], right[q], i, j)
        i, j, most = i[most >= 0], j[most >= 0], most[most >= 0]
        if p == q == 0:
            found.append((i, j, most))
        elif len(i) and p >= q:  # the higher tree opens first
            opened, of = _below(i, len(left[p - 1].low))
            waiting.append((p - 1, q, opened, j[of]))
        elif len(i):
            opened, of = _below(j, len(right[q - 1].low))
            waiting.append((p, q - 1, i[of], opened))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _walked(table: pa.Table) -> pa.Table:
    """Candidate pairs of all buckets in ``table``, whose rows are outsiders or members of one part of a bucket."""
    table = table.sort_by([(name, "ascending") for name in ("band", "a", "b", "outsider", "n_shingles")])
    column = {name: table[name].to_numpy() for name in ("band", "a", "b", "outsider", "node", "group", "n_shingles")}
    bits = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(len(table), -1)
    new = np.any([np.diff(column[name]) != 0 for name in ("band", "a", "b")], axis=0)
    ends = [0, *(np.flatnonzero(new) + 1).tolist(), len(table)]
    pairs = []
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        middle = start + int(np.searchsorted(column["outsider"][start:end], 1))
        if start < middle < end:
            sides = [slice(middle, end), slice(start, middle)]
            i, j, most = dual_traversal(*(signature_tree(bits[s], column["n_shingles"][s], column["group"][s]) for s in sides))
            pairs.append((column["node"][i + middle], column["node"][j + start], column["group"][j + start], most))
    columns = [np.concatenate(c) for c in zip(*pairs, strict=True)] if pairs else [np.zeros(0, np.int64)] * 4
    return pa.table(columns, ["a", "b", "group", "most"])


def _candidates(buckets: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that share a bucket, may be similar, and are apart in ``groups``, with ``b``'s group and the most they can share.

    Every pair has a member outside its bucket's largest group, so only such outsiders are held against all members.
    """
    named = buckets.join(groups, buckets["node"] == groups["id"], "left").select("band", "node", F.coalesce("component", "node").alias("group"))
    counted = named.groupBy("band", "group").agg(F.count("*").alias("n"))
    apart = counted.groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.max("n").alias("n"), F.sum("n").alias("members"))
    apart = apart.where("members > n").select(
        "band",
        "largest",
        F.ceil((F.col("members") - F.col("n")) / OUTSIDERS_AT_ONCE).alias("n_a"),
        F.ceil(F.col("members") / MEMBERS_AT_ONCE).alias("n_b"),
    )
    rows = saved(named.join(apart, "band"), "contested-buckets")
    own, all_of = (lambda n: F.pmod(F.xxhash64("node"), n)), (lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)))
    columns = ["band", "node", "group"]
    outsiders = rows.where(F.col("group") != F.col("largest")).select(*columns, own(F.col("n_a")).alias("a"), all_of("n_b").alias("b"), F.lit(1).alias("outsider"))
    members = rows.select(*columns, all_of("n_a").alias("a"), own(F.col("n_b")).alias("b"), F.lit(0).alias("outsider"))
    places = rows.count() // ROWS_AT_ONCE + 64
    sides = outsiders.unionByName(members).withColumn("place", F.pmod(F.xxhash64("band", "a", "b"), F.lit(places)))
    return sides.join(nodes.select("node", "n_shingles", "bitmap"), "node").groupBy("place").applyInArrow(_walked, "a long, b long, group long, most long")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    both = pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
    both = both.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b")


def similar_sets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: its id, ``n_shingles``, and ``component_id``, the smallest id that links reach.

    Documents are linked where their sets of five-word shingles are at least 80 % alike; A-Z count as a-z. Texts of
    fewer than five words are one shingle. Null texts and those without words have none and are linked with
    nothing, and so are rows without an id unless their set occurs elsewhere. Equal sets count once.
    """
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    described = rows.select("doc_id", row_key("doc_id", "text").alias("row_key"), _described(F.col("text")).alias("set"))
    described = saved(described.select("doc_id", "row_key", "set.*"), "described-sets")

    first = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(F.min(F.struct("doc_id", "row_key")).alias("row"))
    first = first.select(F.col("row.doc_id").alias("node"), "row.row_key")
    nodes = saved(first.join(described.drop("doc_id"), "row_key").dropDuplicates(["digest"]), "distinct-sets")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    buckets = saved(banded.join(shared.select("band", "leader"), "band"), "set-buckets")

    members = buckets.select("node").distinct().join(nodes.select("node", "row_key"), "node")
    texts = rows.withColumn("row_key", row_key("doc_id", "text")).join(members.select("row_key"), "row_key", "left_semi")
    sets = saved(texts.dropDuplicates(["row_key"]).select("doc_id", shingle_set(F.col("text")).alias("shingles")), "member-sets")

    met = buckets.where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("times"))
    links = _linked(met.groupBy(F.col("node").alias("b")).agg(F.max_by("leader", F.struct("times", -F.col("leader"))).alias("a")), sets)
    links = saved(links, "set-links")
    # The likeliest link between a set and each group comes first; few sets are then left to hold against all.
    likeliest = _candidates(buckets, nodes, connected(links)).groupBy("a", "group").agg(F.max_by("b", F.struct("most", -F.col("b"))).alias("b"))
    links = saved(links.union(_linked(likeliest.select("a", "b"), sets)), "set-links")
    rest = _candidates(buckets, nodes, connected(links)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    groups = connected(links.union(_linked(rest, sets)))

    named = nodes.join(groups, nodes["node"] == groups["id"], "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    found = described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
    return found.select(F.col("doc_id").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents that share their n-grams: doc_id, n_shingles, component_id."""
    return similar_sets(read(spark, folder, "documents"))
