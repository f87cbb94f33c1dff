"""Bring a finished genome-wide run up to date after some shards were delivered again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.plans import runs as R
from lofspark.plans.exports import read_summary_tsv
from lofspark.session import run_dir
from lofspark.sources import tables as T
from lofspark.sources.shards import shard_files

COUNTS = ("no_lofs", "obs_het_lof", "obs_hom_lof", "defined")


def delivered_batches(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Per chromosome and batch: its ``first`` and ``last`` file by version."""
    files = shard_files(records.select("shard_file").union(headers.select("shard_file"))).where("chrom IS NOT NULL")
    by_version = F.struct("version", "shard_file")
    return files.groupBy("chrom", "batch").agg(F.min(by_version)["shard_file"].alias("first"), F.max(by_version)["shard_file"].alias("last"))


def files_only(records: DataFrame, headers: DataFrame, files: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Lines and headers of ``files``; the headers are saved in the new ``folder``.

    A run reads headers in most of its jobs. Reading them back keeps the list of files, which grows with the
    delivery, out of all those plans.
    """
    wanted = headers.sparkSession.createDataFrame([(f,) for f in files], "shard_file string")
    headers.join(F.broadcast(wanted), "shard_file", "left_semi").select(*headers.columns).write.parquet(folder)
    return records.where(F.col("shard_file").isin(files)), headers.sparkSession.read.schema(headers.schema).parquet(folder)


def refresh_genome(spark: SparkSession, records: DataFrame, headers: DataFrame, root: str, redelivered: list[str], folder: str) -> R.GenomeResult:
    """Rebuild the ``redelivered`` chromosomes of the run at ``root`` and write all genome-wide outputs to a new ``folder``.

    Saved stages of the other chromosomes are reused. The outputs of earlier merges stay where they are, for comparison.
    """
    R.chromosome_run(spark, records, headers, root, chroms=redelivered, rebuild="variants")
    return R.genome_merge(spark, headers, root, R.chromosomes_with_files(headers), folder=folder)


def changed_genes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each gene of two summaries with its values in both, and whether it was ``added``, ``removed``, ``changed`` or is the ``same``."""
    key = ["chrom", "gene_symbol"]
    old = before.select(*key, *(F.col(c).alias(f"old_{c}") for c in (*COUNTS, "oe")), F.lit(True).alias("was"))
    both = old.join(after.withColumn("is", F.lit(True)), key, "full")

    def differs(name: str) -> Column:
        return ~F.col(name).eqNullSafe(F.col(f"old_{name}"))

    any_differs = differs(COUNTS[0])
    for name in COUNTS[1:]:
        any_differs = any_differs | differs(name)
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(any_differs, "changed").otherwise("same")
    shown = (*COUNTS[1:], "oe")
    return both.select(*key, change.alias("change"), *(f"old_{c}" for c in shown), *shown)


def genome_redelivery_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Genes whose genome-wide LoF summary changes when redelivered shards replace the versions delivered first.

    A run over the first versions is finished and kept in ``first_delivery``; then chromosomes with a newer version are
    rebuilt and every genome-wide output is written to ``allchr``.
    """
    records, headers, root = T.vcf_records(spark, folder), T.vcf_headers(spark, folder), run_dir(spark, "redelivery_refresh")
    batches = delivered_batches(records, headers).collect()  # a row per file, not per line

    def only(version: str) -> tuple[DataFrame, DataFrame]:
        return files_only(records, headers, sorted(b[version] for b in batches), f"{root}/delivered_headers/{version}")

    first = only("first")
    chroms = R.chromosome_run(spark, *first, root).chroms
    R.genome_merge(spark, first[1], root, chroms, folder="first_delivery")
    refresh_genome(spark, *only("last"), root, sorted({b["chrom"] for b in batches if b["first"] != b["last"]}), "allchr")
    return changed_genes(*(read_summary_tsv(spark, f"{root}/{merge}/summary_tsv") for merge in ("first_delivery", "allchr")))
