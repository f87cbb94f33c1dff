"""Relatives in a cohort, found from their genotypes, and a cohort without them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.functions.arrays import bound, filled
from lofspark.operators.alleles import AUTOSOMES, autosomal_sites
from lofspark.operators.ordering import with_positions
from lofspark.session import checkpoint_root
from lofspark.sources import tables as T
from lofspark.sources.catalog import ShardCatalog, roster_by_digest
from lofspark.sources.headers import sample_roster

# Kinship that second-degree relatives have on average is 1/8; the limit lies halfway to the third degree.
MIN_PHI = 0.0884
DUPLICATE_PHI, FIRST_DEGREE_PHI = 0.354, 0.177
# Samples of one block; a task holds a few tables of this number squared.
BLOCK_SAMPLES = 2048
# Share of alternate alleles, in percent, at the sites compared.
LEAST_COMMON_PERCENT = 1


def _call_code(call: Column) -> Column:
    """Number of alternate alleles of a call with two alleles as one letter; ``.`` for any other call."""
    text = G.raw_gt(call)
    gt = G.gt_alleles(text)
    count = F.when(F.size(gt) == 2, F.size(F.filter(gt, lambda a: a > 0)).cast("string")).otherwise(".")
    return F.when(text.isin("0/0", "0|0"), "0").otherwise(F.coalesce(count, F.lit(".")))


def _block_layout(headers: DataFrame, catalog: ShardCatalog, numbers: DataFrame, n_samples: int) -> DataFrame:
    """Per distinct roster: for each sample number in order, its place on that roster (-1: not on it)."""
    placed = roster_by_digest(headers, catalog).join(numbers, "sample_id")
    first = placed.groupBy("digest", "number").agg(F.min("sample_idx").alias("value"))
    entries = first.groupBy("digest").agg(F.collect_list(F.struct(F.col("number").alias("at"), "value")).alias("entries"))
    return entries.select("digest", filled(F.col("entries"), F.lit(n_samples), F.lit(-1)).alias("places"))


def genotype_blocks(records: DataFrame, headers: DataFrame, catalog: ShardCatalog, numbers: DataFrame, n_samples: int) -> DataFrame:
    """Common sites as ``blocks``: strings of call codes, each for ``BLOCK_SAMPLES`` samples in the order of their numbers."""
    spark = records.sparkSession
    # One row per distinct roster, with four bytes a sample.
    layout = F.broadcast(_block_layout(headers, catalog, numbers, n_samples))
    lines = autosomal_sites(records, catalog).join(catalog.file_digests(spark), "shard_file").join(layout, "digest")
    codes = bound(
        F.transform(F.split("calls", "\t", -1), _call_code),
        lambda found: F.transform("places", lambda at: F.when(at >= 0, F.coalesce(F.get(found, at), F.lit("."))).otherwise(".")),
    )
    sites = lines.select(F.inline(F.array(F.struct(F.array_join(codes, "").alias("codes")))))
    count = lambda code: F.length("codes") - F.length(F.replace("codes", F.lit(code), F.lit("")))
    counted = sites.select("codes", (count("1") + 2 * count("2")).alias("alternate"), (2 * (count("0") + count("1") + count("2"))).alias("called"))
    percent = F.col("alternate") * 100
    common = counted.where(
        (F.col("called") > 0) & (percent >= F.col("called") * LEAST_COMMON_PERCENT) & (percent <= F.col("called") * (100 - LEAST_COMMON_PERCENT))
    )
    starts = F.sequence(F.lit(0), F.lit(max(n_samples - 1, 0)), F.lit(BLOCK_SAMPLES))
    return common.select(F.transform(starts, lambda at: F.substring("codes", at + 1, F.lit(BLOCK_SAMPLES)).cast("binary")).alias("blocks"))


def _tables(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per site and sample: whether it is called, its number of alternate alleles, and whether that is one."""
    codes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    called = codes != ord(".")
    return called.astype(np.float32), np.where(called, codes - ord("0"), 0).astype(np.float32), (codes == ord("1")).astype(np.float32)


def kinship(blocks: DataFrame, min_phi: float) -> DataFrame:
    """Pairs of sample numbers ``a`` <= ``b`` with the sites both are called at and their kinship ``phi``.

    A blocked product: each task sums one block of samples against another, site by site, and writes only pairs of at
    least ``min_phi``. Each sample also comes once with itself, where ``n_sites`` are all its called sites.
    """
    n_blocks = F.size("blocks")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n_blocks - 1),
            lambda i: F.transform(
                F.sequence(i, n_blocks - 1),
                lambda j: F.struct(i.alias("i"), j.alias("j"), F.get("blocks", i).alias("x"), F.get("blocks", j).alias("y")),
            ),
        )
    )

    def summed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i, j = (k.as_py() for k in key)
        sites = one_x = one_y = apart = 0
        for batch in batches:
            (cx, gx, hx), (cy, gy, hy) = _tables(batch["x"]), _tables(batch["y"])
            # Sums over one batch stay far below 2^24, so single precision is exact.
            sites = sites + (cx.T @ cy).astype(np.int64)
            one_x = one_x + (hx.T @ cy).astype(np.int64)
            one_y = one_y + (cx.T @ hy).astype(np.int64)
            apart = apart + ((gx * gx).T @ cy + cx.T @ (gy * gy) - 2 * (gx.T @ gy)).astype(np.int64)
        least = np.minimum(one_x, one_y)
        phi = np.where(least > 0, 0.5 - apart / (4.0 * np.maximum(least, 1)), np.nan)
        related = phi >= min_phi
        if i == j:
            related = np.triu(related, 1) | np.eye(len(related), dtype=bool)
        a, b = np.nonzero(related)
        columns = [a + i * BLOCK_SAMPLES, b + j * BLOCK_SAMPLES, sites[a, b], phi[a, b]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "n_sites", "phi"])

    return blocks.select(F.inline(pairs)).groupBy("i", "j").applyInArrow(summed, "a long, b long, n_sites long, phi double")


def compared_samples(records: DataFrame, headers: DataFrame, min_phi: float = MIN_PHI) -> DataFrame:
    """``kinship`` of all people on an autosomal roster, by ``sample_a`` <= ``sample_b``; computed once and saved."""
    catalog = ShardCatalog.build(records, headers)
    checkpoint_root(records.sparkSession)
    people = sample_roster(headers).where(F.col("chrom").isin(AUTOSOMES)).select("sample_id").distinct()
    numbers = with_positions(people, "sample_id", "number").checkpoint()
    found = kinship(genotype_blocks(records, headers, catalog, numbers, numbers.count()), min_phi)
    named = found.join(numbers.toDF("sample_a", "a"), "a").join(numbers.toDF("sample_b", "b"), "b")
    return named.select("sample_a", "sample_b", "n_sites", "phi").checkpoint()


def related_pairs(compared: DataFrame) -> DataFrame:
    """Pairs of different people, with the kind of relation that their kinship suggests."""
    relation = F.when(F.col("phi") > DUPLICATE_PHI, "duplicate").when(F.col("phi") > FIRST_DEGREE_PHI, "first").otherwise("second")
    return compared.where("sample_a < sample_b").withColumn("relation", relation)


def without_relatives(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """``samples`` (``sample_id``, ``n_called``) with ``kept`` and, for those dropped, the kept person they are ``related_to``.

    Gives what going through the samples from the highest ``n_called`` (ties: smallest id) would give, if each related to a kept one
    is dropped. Each round keeps everybody without an undecided relative before them and drops these
    people's relatives, so the rounds grow with the longest chain of relatives, not with the cohort.
    """
    place = samples.select("sample_id", F.struct(-F.col("n_called"), "sample_id").alias("place"))
    both = pairs.select("sample_a", "sample_b").join(place.toDF("sample_a", "x"), "sample_a").join(place.toDF("sample_b", "y"), "sample_b")
    links = both.select(F.least("x", "y").alias("first"), F.greatest("x", "y").alias("then")).checkpoint()
    open_links, dropped = links, links.select("then").limit(0)
    while not open_links.isEmpty():
        kept = open_links.select("first").join(open_links.select("then"), F.col("first") == F.col("then"), "left_anti").distinct()
        gone = open_links.join(kept, "first", "left_semi").select("then").distinct().checkpoint()
        dropped = dropped.union(gone)
        for end in ("first", "then"):
            open_links = open_links.join(gone.toDF("gone"), F.col(end) == F.col("gone"), "left_anti")
        open_links = open_links.checkpoint()
    dropped = dropped.toDF("out").checkpoint()
    reasons = links.join(dropped, F.col("then") == F.col("out"), "left_semi").join(dropped, F.col("first") == F.col("out"), "left_anti")
    reasons = reasons.groupBy(F.col("then.sample_id").alias("sample_id")).agg(F.min("first").alias("kept_one"))
    decided = samples.join(reasons, "sample_id", "left")
    return decided.select("sample_id", "n_called", F.col("kept_one").isNull().alias("kept"), F.col("kept_one.sample_id").alias("related_to"))


def related_sample_pairs(spark: SparkSession, folder: str, min_phi: float = MIN_PHI) -> DataFrame:
    """Duplicate and closely related people."""
    return related_pairs(compared_samples(T.vcf_records(spark, folder), T.vcf_headers(spark, folder), min_phi))
