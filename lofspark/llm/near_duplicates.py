"""Groups of documents that share most of their word shingles.

Circulant MinHash: one permutation scatters a document's shingles over a circle,
a second one is read from every shift of that circle, and the smallest value at
each shift is one coordinate of the signature. Bands of coordinates propose
pairs; the full shingle sets confirm them.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from lofspark.llm.components import connected
from lofspark.llm.tables import read, saved
from lofspark.llm.words import mixed, window_hashes, word_hashes, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Of pairs at 75 % similarity, 3 in a million share none of 64 bands of 6 coordinates.
BANDS, BAND_ROWS = 64, 6
# Four bits of each of the 384 coordinates make a sketch. Pairs at 75 % similarity differ in 90 of
# them on average (standard deviation 8.3); those that differ in more than this aren't compared in full.
SKETCH_BITS, SKETCH_WORDS, SKETCH_DIFFERENCES = 4, BANDS * BAND_ROWS // 64, 123
CIRCLE = 1 << 20

DESCRIBED = (
    StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("bands", ArrayType(LongType())).add("sketch", ArrayType(LongType()))
)


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """Row p holds the second permutation's values at position p for every shift."""
    values = np.random.default_rng(7).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: BANDS * BAND_ROWS]]), BANDS * BAND_ROWS)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; a shorter text is one shingle, one without words has none."""
    found = word_hashes([words(text)])
    return np.unique(window_hashes(found, min(SHINGLE_WORDS, len(found)) or 1) + np.uint64(min(SHINGLE_WORDS, len(found))))


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    """Coordinates of the circulant MinHash signature."""
    places = (mixed(shingle_hashes + np.uint64(1)) % np.uint64(CIRCLE)).astype(np.int64)
    lowest = np.full(BANDS * BAND_ROWS, CIRCLE, np.uint32)
    for at in range(0, len(places), 2048):
        np.minimum(lowest, _shifts()[places[at : at + 2048]].min(axis=0), out=lowest)
    return lowest


def _bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signatures), 1))
    for column in np.moveaxis(signatures.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS), 2, 0):
        keys = mixed(keys * np.uint64(CIRCLE + 1) + column)
    return keys.view(np.int64)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """The lowest bits of all coordinates in six 64-bit numbers, then their second bits in six more, and so on."""
    bits = np.concatenate([signatures >> n & 1 for n in range(SKETCH_BITS)], axis=1).astype(np.uint8)
    return np.packbits(bits, axis=1).view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


@F.arrow_udf(DESCRIBED)
def _described(texts: pa.Array) -> pa.Array:
    """Size, digest, band keys and sketch of each text's shingle set."""
    sizes, digests, signatures = [], [], np.zeros((len(texts), BANDS * BAND_ROWS), np.uint32)
    for i, text in enumerate(texts):
        found = shingles(text.as_py())
        sizes.append(len(found))
        digests.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
        signatures[i] = signature(found)
    columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(_bands(signatures)), _lists(_sketches(signatures))]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands", "sketch"])


@F.arrow_udf(ArrayType(LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """Distinct shingle hashes of each text."""
    return pa.array([shingles(text.as_py()).view(np.int64) for text in texts], pa.list_(pa.int64()))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    left, right = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = pairs.join(right, "b").join(left, "a").select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes"))
    return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * SIMILARITY_PERCENT).select("a", "b")


def _alike(x: str, y: str) -> Column:
    """Whether sizes and sketches allow rows ``x`` and ``y`` to be similar enough."""
    sizes = [F.col(f"{row}.n_shingles") for row in (x, y)]
    words = [F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]) for i in range(SKETCH_BITS * SKETCH_WORDS)]
    differing = [F.bit_count(reduce(Column.bitwiseOR, words[i::SKETCH_WORDS])) for i in range(SKETCH_WORDS)]
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILARITY_PERCENT) & (sum(differing[1:], differing[0]) <= SKETCH_DIFFERENCES)


def _candidates(buckets: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a bucket that ``groups`` leave apart and whose sketches are close; each pair comes from its first common band."""
    named = buckets.join(groups, buckets["node"] == groups["id"], "left").select("band", "node", F.coalesce("component", "node").alias("group"))
    apart = named.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    rows = named.join(apart, "band").join(nodes.select("node", "n_shingles", "bands", "sketch"), "node")
    x, y = rows.alias("x"), rows.alias("y")
    first = F.element_at(F.filter(F.zip_with("x.bands", "y.bands", lambda p, q: F.when(p == q, p)), F.isnotnull), 1)
    return x.join(
        y,
        (F.col("x.band") == F.col("y.band"))
        & (F.col("x.node") < F.col("y.node"))
        & (F.col("x.group") != F.col("y.group"))
        & _alike("x", "y")
        & (first == F.col("x.band")),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``documents``: its id, ``row_key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked where their sets of five-word shingles are at least 75 %
    alike; ``component_id`` is the smallest id that links reach, and ``kept`` marks
    the document that bears it. Texts of fewer than five words are one shingle;
    null texts and those without words have none and are linked with nothing.
    ``row_key`` hashes id and text, which tells rows with one id apart. Rows
    without an id are linked through their copies only and are never kept if they have any.

    Equal sets count once. In each band's bucket, a set is first compared with the
    smallest id it meets most often, which joins large groups in linear work; then
    sets that share a bucket but no group yet are compared by sketch and in full.
    """
    rows = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    described = rows.select("doc_id", row_key("doc_id", "text").alias("row_key"), _described(F.col("text")).alias("set"))
    described = saved(described.select("doc_id", "row_key", "set.*"), "shingle-sets")

    distinct = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
    nodes = distinct.agg(F.min(F.struct("doc_id", "row_key", "n_shingles", "bands", "sketch")).alias("row"))
    nodes = saved(nodes.select("digest", F.col("row.doc_id").alias("node"), "row.row_key", "row.n_shingles", "row.bands", "row.sketch"), "distinct-sets")

    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    buckets = saved(banded.join(shared.select("band", "leader"), "band"), "buckets")

    members = buckets.select("node").distinct().join(nodes.select("node", "row_key"), "node")
    texts = rows.withColumn("row_key", row_key("doc_id", "text")).join(members, "row_key", "left_semi")
    sets = saved(texts.dropDuplicates(["row_key"]).select("doc_id", shingle_set(F.col("text")).alias("shingles")), "full-sets")

    met = buckets.where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("times"))
    closest = met.groupBy(F.col("node").alias("b")).agg(F.max_by("leader", F.struct("times", -F.col("leader"))).alias("a"))
    links = saved(_linked(closest, sets), "leader-links")
    links = links.union(_linked(_candidates(buckets, nodes, connected(links)), sets))
    groups = connected(links)

    named = nodes.join(groups, nodes["node"] == groups["id"], "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return (
        described.select("doc_id", "row_key", "n_shingles", "digest")
        .join(named, "digest", "left")
        .select(F.col("doc_id").alias(doc_id), "row_key", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any others) with one row of each near-duplicate group."""
    dropped = near_duplicate_groups(documents).where("NOT kept").select(F.col("row_key").alias("_key"))
    keyed = documents.withColumn("_key", row_key("doc_id", "text"))
    return keyed.join(dropped, "_key", "left_anti").dropDuplicates(["_key"]).drop("_key")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id", "kept")
