"""Saved stages: chromosome-partitioned Parquet tables with options and success markers.

A stage folder holds one ``chrom=<c>`` partition per chromosome. Writing
first empties the partitions of the chromosomes written, so that neither rows
nor markers of an earlier attempt outlive it, then fills those that have rows.
``chrom=<c>/_OPTIONS.json`` records the options that made the data,
``chrom=<c>/_BUILD`` names this build for what is derived from it, and
``chrom=<c>/_SUCCESS`` comes last. Reading
checks both, so a stage made with other options (for example deferred
instead of eager filtering) or left unfinished is never reused.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lofspark.session import path_exists, read_text_file, write_text_file

SUCCESS = "_SUCCESS"
OPTIONS = "_OPTIONS.json"
BUILD = "_BUILD"

GENE_RECORD = StructType(
    [
        StructField("gene_symbol", StringType()),
        StructField("gene_symbol_source", StringType()),
        StructField("record_idx", IntegerType()),
        StructField("transcript_id", StringType()),
        StructField("most_severe_consequence", StringType()),
        StructField("hgvsc", StringType()),
        StructField("lof", StringType()),
        StructField("lof_flags", StringType()),
        StructField("polyphen_prediction", StringType()),
        StructField("variant_site", StringType()),
    ]
)

# LoF line stage: one row per used LoF line with its kept gene records and packed calls.
LOF_LINES_SCHEMA = StructType(
    [
        StructField("shard_file", StringType()),
        StructField("line_no", LongType()),
        StructField("variant_id", StringType()),
        StructField("pos", IntegerType()),
        StructField("alleles", ArrayType(StringType())),
        StructField("filter", StringType()),
        StructField("genes", ArrayType(GENE_RECORD)),
        StructField("format", StringType()),
        StructField("calls", StringType()),
        StructField("chrom", StringType()),
    ]
)

# Sparse count stage: people with an alternate or missing call in a gene. Everybody else is called and carries nothing.
GENE_CARRIERS_SCHEMA = StructType(
    [
        StructField("gene_symbol", StringType()),
        StructField("sample_id", StringType()),
        StructField("hom", LongType()),
        StructField("het", LongType()),
        StructField("nocall", LongType()),
        StructField("chrom", StringType()),
    ]
)

GENE_SAMPLE_COUNTS_SCHEMA = StructType(
    [
        StructField("gene_symbol", StringType()),
        StructField("sample_id", StringType()),
        StructField("num_hom_alt", LongType()),
        StructField("num_het", LongType()),
        StructField("defined_sites", LongType()),
        StructField("chrom", StringType()),
    ]
)


class StageError(RuntimeError):
    """A stage is missing, unfinished, or was made with other options."""


def _canonical(options: dict) -> str:
    return json.dumps(options, sort_keys=True)


def write_stage(
    spark: SparkSession, df: DataFrame, stage_dir: str, chroms: list[str], options: dict
) -> None:
    """Write ``df`` partitioned by chrom, replacing only the given chromosomes' partitions.

    Each written chromosome gets its options and then its success marker,
    including chromosomes that produced no rows, which lose the rows they had.
    """
    _empty_partitions(spark, df, stage_dir, chroms)
    cols = [c for c in df.columns if c != "chrom"] + ["chrom"]
    (
        df.select(*cols)
        .where(F.col("chrom").isin(list(chroms)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chrom")
        .parquet(stage_dir)
    )
    build = uuid.uuid4().hex
    for c in chroms:
        write_text_file(spark, f"{stage_dir}/chrom={c}/{BUILD}", build)
        mark_complete(spark, stage_dir, c, options)


def _empty_partitions(spark: SparkSession, df: DataFrame, stage_dir: str, chroms: list[str]) -> None:
    """Overwrite existing partitions of ``chroms`` with no rows and no markers."""
    nothing = spark.createDataFrame([], df.drop("chrom").schema)
    for c in chroms:
        if path_exists(spark, f"{stage_dir}/chrom={c}"):
            (
                nothing.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                .parquet(f"{stage_dir}/chrom={c}")
            )


def mark_complete(spark: SparkSession, stage_dir: str, chrom: str, options: dict) -> None:
    """Record a chromosome's options, then its success marker."""
    write_text_file(spark, f"{stage_dir}/chrom={chrom}/{OPTIONS}", _canonical(options))
    write_text_file(spark, f"{stage_dir}/chrom={chrom}/{SUCCESS}", "")


def stage_build(spark: SparkSession, stage_dir: str, chrom: str) -> str | None:
    """Name of the build that a chromosome's partition holds."""
    return read_text_file(spark, f"{stage_dir}/chrom={chrom}/{BUILD}")


def stage_complete(spark: SparkSession, stage_dir: str, chrom: str, options: dict | None = None) -> bool:
    """True when the chromosome's marker exists and, if given, its options match."""
    if not path_exists(spark, f"{stage_dir}/chrom={chrom}/{SUCCESS}"):
        return False
    if options is None:
        return True
    saved = read_text_file(spark, f"{stage_dir}/chrom={chrom}/{OPTIONS}")
    return saved is not None and json.loads(saved) == json.loads(_canonical(options))


def read_stage(
    spark: SparkSession, stage_dir: str, schema: StructType, chroms: list[str], options: dict | None
) -> DataFrame:
    """Read the given chromosomes of a stage with its declared schema.

    Refuses chromosomes whose marker is missing or whose recorded options
    differ from ``options``.
    """
    for c in chroms:
        if not path_exists(spark, f"{stage_dir}/chrom={c}/{SUCCESS}"):
            raise StageError(f"stage {stage_dir} has no success marker for chromosome {c}")
        if options is not None and not stage_complete(spark, stage_dir, c, options):
            raise StageError(f"stage {stage_dir} chromosome {c} was written with other options")
    return (
        spark.read.schema(schema)
        .option("basePath", stage_dir)
        .parquet(stage_dir)
        .where(F.col("chrom").isin(list(chroms)))
    )
