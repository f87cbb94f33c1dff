"""Conversion of raw shard lines into typed, chromosome-partitioned tables.

Keeps only the current version of each chromosome and batch, sets aside
truncated lines and lines whose call count differs from the file's roster,
and writes: variants (partitioned by chromosome), samples, long genotypes
(partitioned by chromosome), header fields and the quarantined lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.session import broadcast_if_small, run_dir, unsorted_partitions
from lofspark.sources import tables as T
from lofspark.sources.headers import file_rosters, header_metadata, sample_roster
from lofspark.sources.scan import scan_genotypes, scan_variants
from lofspark.sources.shards import current_lines, strip_chr


def split_quarantine(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined (shard_file, line_no, reason)) of raw lines."""
    sizes = broadcast_if_small(file_rosters(headers).select("shard_file", F.col("n_samples").alias("file_n")))
    tagged = lines.join(sizes, "shard_file", "left").withColumn(
        "reason",
        F.when(F.col("format").isNull() | F.col("calls").isNull(), "truncated").when(
            F.size(F.split("calls", "\t", -1)) != F.coalesce(F.col("file_n"), F.lit(0)), "wrong_width"
        ),
    )
    kept = tagged.where(F.col("reason").isNull()).drop("reason", "file_n")
    quarantine = tagged.where(F.col("reason").isNotNull()).select(
        "shard_file", "line_no", strip_chr(F.col("chrom")).alias("chrom"), "reason"
    ).dropDuplicates(["shard_file", "line_no"])
    return kept, quarantine


def ingest_tables(spark: SparkSession, records: DataFrame, headers: DataFrame, out: str) -> DataFrame:
    """Write the typed tables under ``out`` and return the variants read back."""
    kept, quarantine = split_quarantine(current_lines(records), headers)
    variants = scan_variants(kept)
    variants.write.mode("errorifexists").partitionBy("chrom").parquet(f"{out}/variants")
    sample_roster(headers).write.mode("errorifexists").parquet(f"{out}/samples")
    geno = scan_genotypes(kept.withColumn("chrom", strip_chr(F.col("chrom"))), headers, ["chrom"])
    with unsorted_partitions(spark):
        geno.write.mode("errorifexists").partitionBy("chrom").parquet(f"{out}/genotypes")
    header_metadata(headers).write.mode("errorifexists").parquet(f"{out}/header_fields")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    back = spark.read.schema(variants.schema).option("basePath", f"{out}/variants").parquet(f"{out}/variants")
    return back.select(*variants.columns)


def vcf_ingest_tables_job(spark: SparkSession, d: str) -> DataFrame:
    """Typed variant, sample, genotype, header and quarantine tables of a delivery."""
    return ingest_tables(spark, T.vcf_records(spark, d), T.vcf_headers(spark, d), run_dir(spark, "vcf_ingest_tables"))
