"""Which loss-of-function sites of a person and gene lie on the same copy of the chromosome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.operators.burden import sparse_line_calls
from lofspark.operators.lof import materialized_lof_lines
from lofspark.sources import tables as T
from lofspark.sources.catalog import ShardCatalog, attach_sample_ids
from lofspark.sources.scan import explode_calls


def _with_sites(lines: DataFrame) -> DataFrame:
    """LoF lines with ``sites``: each gene they hit and its coding site, which is the variant itself where none is given."""
    site = F.transform(
        "genes", lambda g: F.struct(g["gene_symbol"].alias("gene_symbol"), F.coalesce(g["variant_site"], F.col("variant_id")).alias("site"))
    )
    return lines.withColumn("sites", site)


def het_sites(lines: DataFrame, headers: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """Per gene and person with a heterozygous LoF call: the coding sites of such calls, and whether one has no reference allele."""
    calls = sparse_line_calls(_with_sites(lines), ["chrom", "shard_file", "sites"]).where(F.col("cls") == G.HET)
    named = attach_sample_ids(calls, headers, catalog).select("chrom", "sample_id", "raw_gt", F.inline("sites"))
    return named.groupBy("chrom", "gene_symbol", "sample_id").agg(
        F.countDistinct("site").alias("het_sites"), F.bool_or(F.array_min(G.gt_alleles(F.col("raw_gt"))) > 0).alias("no_reference")
    )


def phased_het_calls(lines: DataFrame, headers: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """Phased heterozygous calls of LoF lines by gene and coding site.

    ``phase_set`` is the call's PS value, blank where it has none; ``left`` and
    ``right`` say on which side of ``|`` an alternate allele stands.
    """
    keep = ["chrom", "shard_file", "line_no", "sites", "ps_index"]
    calls = explode_calls(_with_sites(lines).withColumn("ps_index", G.format_index(F.col("format"), "PS")), keep)
    calls = calls.where(F.col("call").contains("|") & ~G.is_plain_ref(G.raw_gt(F.col("call"))))
    called = calls.withColumn("gt_text", G.raw_gt(F.col("call"))).withColumn("gt", G.gt_alleles(F.col("gt_text")))
    het = called.where(F.col("gt_text").contains("|") & (G.call_class(F.col("gt")) == G.HET))
    phase_set = F.coalesce(F.get(F.split("call", ":", -1), F.col("ps_index")), F.lit("."))
    sides = het.select(
        "chrom",
        "shard_file",
        "sample_idx",
        F.explode("sites").alias("at"),
        F.when(phase_set != ".", phase_set).otherwise("").alias("phase_set"),
        (F.get("gt", F.lit(0)) > 0).alias("left"),
        (F.get("gt", F.lit(1)) > 0).alias("right"),
    )
    named = attach_sample_ids(sides, headers, catalog)
    return named.select("chrom", "at.gene_symbol", "sample_id", "at.site", "phase_set", "left", "right")


def carrier_pairs(calls: DataFrame) -> DataFrame:
    """Per gene and person, site pairs of known phase: on different copies (trans) or on one (cis).

    Only calls of one phase set can be compared. A pair of sites is in trans if
    any of its call pairs is.
    """
    key = ["chrom", "gene_symbol", "sample_id"]
    # One row per site and phase set, so a pair is as small as a person's sites in one gene.
    sites = calls.groupBy(*key, "phase_set", "site").agg(F.collect_set(F.struct("left", "right")).alias("sides"))
    other = sites.select(*key, "phase_set", F.col("site").alias("other"), F.col("sides").alias("other_sides"))
    opposite = F.exists(
        "sides", lambda a: F.exists("other_sides", lambda b: (a["left"] & b["right"]) | (a["right"] & b["left"]))
    )
    pairs = sites.join(other, [*key, "phase_set"]).where("site < other").withColumn("trans", opposite)
    known = pairs.groupBy(*key, "site", "other").agg(F.bool_or("trans").alias("trans"))
    counted = known.groupBy(*key).agg(F.count_if("trans").alias("trans_pairs"), F.count_if(~F.col("trans")).alias("cis_pairs"))
    return counted.withColumn("compound_het", F.col("trans_pairs") > 0)


def lof_carrier_pairs_by_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Compound heterozygotes and same-copy pairs among people with several phased LoF calls in a gene."""
    records, headers = T.phased_tables(spark, folder)
    catalog = ShardCatalog.build(records, headers)
    lines = materialized_lof_lines(records, headers, catalog=catalog)
    return carrier_pairs(phased_het_calls(lines, headers, catalog))
