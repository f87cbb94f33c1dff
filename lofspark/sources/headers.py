"""Shard headers: declared fields, the annotation field list and sample rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lofspark.sources.shards import chrom_order, shard_chrom

_META = r"^##(INFO|FORMAT|FILTER)=<(.*)>\s*$"


def _attr(body, key: str):
    # Unquoted attribute values end at the next comma; ID, Number and Type never hold commas.
    return F.nullif(F.regexp_extract(body, r"(?:^|,)" + key + r"=([^,>]*)", 1), F.lit(""))


def header_metadata(headers: DataFrame) -> DataFrame:
    """One row per declared INFO, FORMAT or FILTER field of each shard.

    ``description`` is the quoted text after ``Description=``, kept exactly;
    it may hold commas, ``=``, ``|`` and ``:``.
    """
    meta = headers.where(F.col("line").rlike(_META)).select(
        "shard_file",
        F.regexp_extract("line", _META, 1).alias("section"),
        F.regexp_extract("line", _META, 2).alias("body"),
    )
    has_desc = F.col("body").rlike(r'(?:^|,)Description="')
    return meta.select(
        "shard_file",
        "section",
        _attr(F.col("body"), "ID").alias("id"),
        _attr(F.col("body"), "Number").alias("number"),
        _attr(F.col("body"), "Type").alias("type"),
        F.when(has_desc, F.regexp_extract("body", r'(?:^|,)Description="((?:[^"\\]|\\.)*)"', 1)).alias(
            "description"
        ),
    ).dropDuplicates(["shard_file", "section", "id"])


def vep_format_fields(headers: DataFrame) -> DataFrame:
    """Annotation field names of each shard, lower-cased and in order.

    Taken from the ``vep`` INFO description after the last ``Format: ``.
    """
    vep = header_metadata(headers).where((F.col("section") == "INFO") & (F.col("id") == "vep"))
    fmt = F.lower(F.regexp_extract("description", r"^.*Format: (.*)$", 1))
    return (
        vep.where(F.col("description").contains("Format: "))
        .select("shard_file", F.posexplode(F.split(fmt, r"\|", -1)).alias("idx", "name"))
        .select("shard_file", F.col("idx").cast("int").alias("idx"), "name")
    )


def vep_field_lists(headers: DataFrame) -> DataFrame:
    """One row per shard with its annotation field names as an ordered array."""
    return (
        vep_format_fields(headers)
        .groupBy("shard_file")
        .agg(F.array_sort(F.collect_list(F.struct("idx", "name"))).alias("fs"))
        .select("shard_file", F.transform("fs", lambda f: f["name"]).alias("names"))
    )


def resolve_field_list(headers: DataFrame, shard_files: DataFrame | None = None) -> list[str]:
    """The single annotation field list shared by the selected shards.

    Records are named by position, so every selected shard must declare the
    same list. The distinct lists are few and tiny; they come to the driver
    to build the record struct before any line is read.
    """
    lists = vep_field_lists(headers)
    if shard_files is not None:
        lists = lists.join(shard_files.select("shard_file").distinct(), "shard_file", "left_semi")
    distinct = [r["names"] for r in lists.select("names").distinct().limit(3).collect()]
    if not distinct:
        raise ValueError("no shard declares an annotation field list (INFO vep Format)")
    if len(distinct) > 1:
        raise ValueError(f"shards disagree on the annotation field list ({len(distinct)} variants seen)")
    return list(distinct[0])


def header_field_agreement(headers: DataFrame) -> DataFrame:
    """Per chromosome: files, files without a vep line, distinct field lists and agreement.

    The reference list is chromosome 1's; it is a handful of names, so it is
    fetched once and compared as a literal.
    """
    files = headers.select("shard_file").distinct().withColumn("chrom", shard_chrom(F.col("shard_file")))
    lists = vep_field_lists(headers).withColumn("key", F.array_join("names", "|"))
    per_file = files.join(lists, "shard_file", "left")
    ref_keys = [
        r["key"]
        for r in per_file.where((F.col("chrom") == "1") & F.col("key").isNotNull())
        .select("key")
        .distinct()
        .limit(2)
        .collect()
    ]
    ref = F.lit(ref_keys[0]) if len(ref_keys) == 1 else F.lit(None).cast("string")
    per_chrom = per_file.groupBy("chrom").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("key").isNull()).alias("n_without_vep"),
        F.collect_set("key").alias("keys"),
        F.max(F.size("names")).alias("_n"),
    )
    one = F.size("keys") == 1
    return per_chrom.select(
        "chrom",
        "n_files",
        "n_without_vep",
        F.size("keys").cast("long").alias("n_lists"),
        F.when(one, F.col("_n")).cast("int").alias("n_fields"),
        F.coalesce(one & (F.get("keys", 0) == ref), F.lit(False)).alias("agree"),
    )


def chrom_header_lines(headers: DataFrame) -> DataFrame:
    """The ``#CHROM`` line of every shard with the chromosome from its name."""
    return headers.where(F.col("line").startswith("#CHROM")).select(
        "shard_file", shard_chrom(F.col("shard_file")).alias("chrom"), "line"
    ).dropDuplicates(["shard_file"])


def file_rosters(headers: DataFrame) -> DataFrame:
    """Per shard: chrom, the sample names after FORMAT (array, in order) and their count."""
    fields = F.split("line", "\t", -1)
    names = F.slice(fields, F.lit(10), F.greatest(F.size(fields) - 9, F.lit(0)))
    return chrom_header_lines(headers).select(
        "shard_file", "chrom", names.alias("samples"), F.size(names).alias("n_samples")
    )


def file_roster_long(headers: DataFrame) -> DataFrame:
    """One row per shard and roster position: (shard_file, sample_idx, sample_id)."""
    return file_rosters(headers).select(
        "shard_file", "chrom", F.posexplode("samples").alias("sample_idx", "sample_id")
    ).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def roster_files(headers: DataFrame) -> DataFrame:
    """Per chromosome, the file whose roster is the chromosome's: the smallest shard name."""
    return (
        chrom_header_lines(headers)
        .groupBy("chrom")
        .agg(F.min("shard_file").alias("shard_file"))
    )


def chrom_rosters(headers: DataFrame) -> DataFrame:
    """Per chromosome the roster array, from its smallest-named shard."""
    return file_rosters(headers).join(roster_files(headers), ["chrom", "shard_file"], "left_semi").select(
        "chrom", "samples", "n_samples"
    )


def sample_roster(headers: DataFrame) -> DataFrame:
    """Ordered sample ids of each chromosome: (chrom, sample_idx, sample_id)."""
    return chrom_rosters(headers).select(
        "chrom", F.posexplode("samples").alias("sample_idx", "sample_id")
    ).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def ordered_chroms(headers: DataFrame) -> DataFrame:
    """Chromosomes with files, with their rank in the order 1..22, X, Y."""
    return roster_files(headers).select("chrom", chrom_order(F.col("chrom")).alias("chrom_rank"))



# Reference SQL (DuckDB): ordered sample ids of each chromosome from the #CHROM
# line of its smallest-named shard.
SAMPLE_ROSTER_SQL = r"""
WITH h AS (SELECT DISTINCT shard_file, line FROM vcf_headers WHERE starts_with(line, '#CHROM')),
c AS (SELECT regexp_extract(shard_file, '_c([^_]+)_b([0-9]+)_v([0-9]+)\.[^_]*$', 1) AS chrom, shard_file, line FROM h),
r AS (SELECT chrom, min(shard_file) AS shard_file FROM c GROUP BY chrom),
names AS (SELECT c.chrom, string_split(c.line, chr(9))[10:] AS names FROM c JOIN r USING (chrom, shard_file))
SELECT chrom, CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS sample_idx, unnest(names) AS sample_id FROM names
"""
