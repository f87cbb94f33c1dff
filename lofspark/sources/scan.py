"""Typed scans of raw shard lines: variant rows and long genotype rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.sources.catalog import ShardCatalog, attach_sample_ids, with_rosters
from lofspark.sources.shards import distinct_lines, strip_chr, variant_id


def alleles(ref: Column, alt: Column) -> Column:
    """Reference allele followed by the comma-split alternates."""
    return F.concat(F.array(ref), F.split(alt, ",", -1))


def filters_array(flt: Column) -> Column:
    """``PASS`` is an empty array, ``.`` is null, else the ``;``-split failed filters."""
    return (
        F.when(flt == "PASS", F.array().cast("array<string>"))
        .when(flt == ".", F.lit(None).cast("array<string>"))
        .otherwise(F.split(flt, ";", -1))
    )


def info_map(info: Column) -> Column:
    """INFO text to ``map<string,string>``: bare flags map to null, a repeated key keeps its first value."""
    entries = F.transform(
        F.split(info, ";", -1),
        lambda e: F.struct(
            F.get(F.split(e, "=", 2), 0).alias("key"),
            F.get(F.split(e, "=", 2), 1).alias("value"),
        ),
    )
    keys = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return F.map_from_entries(first)


def dot_null(text: Column) -> Column:
    return F.when(text != ".", text)


def scan_variants(records: DataFrame) -> DataFrame:
    """One typed row per distinct (shard_file, line_no), every version and truncated lines included."""
    lines = distinct_lines(
        records, ["shard_file", "line_no", "chrom", "pos", "id", "ref", "alt", "qual", "filter", "info"]
    )
    return lines.select(
        "shard_file",
        "line_no",
        strip_chr(F.col("chrom")).alias("chrom"),
        "pos",
        variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt")).alias("variant_id"),
        alleles(F.col("ref"), F.col("alt")).alias("alleles"),
        dot_null(F.col("id")).alias("rsid"),
        dot_null(F.col("qual")).try_cast("double").alias("qual"),
        filters_array(F.col("filter")).alias("filters"),
        info_map(F.col("info")).alias("info"),
    )


def explode_calls(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per line and call position: ``sample_idx`` and the call text.

    Lines must carry ``calls``; ``keep`` names the line columns to carry along.
    """
    cols = keep or ["shard_file", "line_no"]
    return lines.select(
        *cols, F.posexplode(F.split("calls", "\t", -1)).alias("sample_idx", "call")
    ).withColumn("sample_idx", F.col("sample_idx").cast("int"))


def scan_genotypes(records: DataFrame, headers: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per distinct line and sample position with a roster name.

    Repeated copies of a line are removed first (only they are shuffled),
    then each line meets its file's roster (each distinct roster once, broadcast
    when small) and its calls are exploded and named by position.
    """
    extra = list(carry or [])
    complete_rows = records.where(F.col("format").isNotNull() & F.col("calls").isNotNull())
    lines = distinct_lines(complete_rows, ["shard_file", "line_no", *extra, "format", "calls"]).select(
        "shard_file",
        "line_no",
        *extra,
        "calls",
        G.format_index(F.col("format"), "DP").alias("dp_idx"),
        G.format_index(F.col("format"), "GQ").alias("gq_idx"),
    )
    catalog = ShardCatalog.build(None, headers)
    carried = ["shard_file", "line_no", *extra, "dp_idx", "gq_idx"]
    with_names = with_rosters(lines, headers, catalog)
    if with_names is None:
        joined = attach_sample_ids(explode_calls(lines, carried), headers, catalog)
    else:
        calls = explode_calls(with_names, [*carried, "samples"]).where(F.col("sample_idx") < F.size("samples"))
        joined = calls.withColumn("sample_id", F.get("samples", F.col("sample_idx")))
    gt_text = G.raw_gt(F.col("call"))
    return joined.select(
        "shard_file",
        "line_no",
        *extra,
        "sample_idx",
        "sample_id",
        gt_text.alias("raw_gt"),
        G.gt_alleles(gt_text).alias("gt"),
        gt_text.contains("|").alias("phased"),
        G.subfield_int(F.col("call"), F.col("dp_idx")).alias("dp"),
        G.subfield_int(F.col("call"), F.col("gq_idx")).alias("gq"),
    )


# Reference SQL (DuckDB): lines whose FILTER is exactly PASS, with their variant id.
PASSING_LINES_SQL = r"""
SELECT DISTINCT shard_file, line_no,
    regexp_replace(chrom, '^chr', '') || ':' || CAST(pos AS VARCHAR) || ':' || ref || ':' || alt AS variant_id
FROM vcf_records WHERE filter = 'PASS'
"""
