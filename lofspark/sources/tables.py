"""Readers for the raw delivery tables, with declared schemas.

A delivery folder holds one Parquet table per name:

* ``vcf_records``: one row per data line of a shard, as a loader found it
  (the ``calls`` column keeps all sample values tab-joined and packed).
* ``vcf_headers``: one row per header line of a shard.
* ``shard_manifest``: one row per sighting of a shard in the delivery folder.
* ``output_listing``: files left in an output folder by an earlier run.

Declared schemas keep reads stable and let Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VCF_RECORDS_SCHEMA = StructType(
    [
        StructField("shard_file", StringType()),
        StructField("line_no", LongType()),
        StructField("chrom", StringType()),
        StructField("pos", IntegerType()),
        StructField("id", StringType()),
        StructField("ref", StringType()),
        StructField("alt", StringType()),
        StructField("qual", StringType()),
        StructField("filter", StringType()),
        StructField("info", StringType()),
        StructField("format", StringType()),
        StructField("calls", StringType()),
    ]
)

VCF_HEADERS_SCHEMA = StructType(
    [
        StructField("shard_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

SHARD_MANIFEST_SCHEMA = StructType(
    [
        StructField("shard_file", StringType()),
        StructField("chrom", StringType()),
        StructField("batch", IntegerType()),
        StructField("version", IntegerType()),
        StructField("bytes", LongType()),
        StructField("declared_lines", LongType()),
        StructField("md5", StringType()),
        StructField("created_at", TimestampType()),
        StructField("listed_at", TimestampType()),
    ]
)

OUTPUT_LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("bytes", LongType()),
        StructField("modified_at", TimestampType()),
    ]
)

SCHEMAS = {
    "vcf_records": VCF_RECORDS_SCHEMA,
    "vcf_headers": VCF_HEADERS_SCHEMA,
    "shard_manifest": SHARD_MANIFEST_SCHEMA,
    "output_listing": OUTPUT_LISTING_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def vcf_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vcf_records")


def vcf_headers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vcf_headers")


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shard_manifest")


def output_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "output_listing")


def phased_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Lines and headers of the separate delivery of phased calls."""
    records = spark.read.schema(VCF_RECORDS_SCHEMA).parquet(table_path(folder, "phased_records"))
    return records, spark.read.schema(VCF_HEADERS_SCHEMA).parquet(table_path(folder, "phased_headers"))
