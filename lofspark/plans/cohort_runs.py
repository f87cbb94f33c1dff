"""Whole jobs over a cohort's people: without relatives, and with both copies of a gene hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.operators import burden as B
from lofspark.operators.cohort import restrict_to, shared_samples
from lofspark.operators.lof import LofOptions, lof_lines, materialized_lof_lines
from lofspark.operators.phasing import carrier_pairs, het_sites, phased_het_calls
from lofspark.operators.relatedness import MIN_PHI, compared_samples, related_pairs, without_relatives
from lofspark.plans import runs as R
from lofspark.plans.exports import export_summary_tsv
from lofspark.plans.stages import write_stage
from lofspark.session import run_dir
from lofspark.sources import tables as T
from lofspark.sources.catalog import ShardCatalog
from lofspark.sources.headers import sample_roster


def unrelated_cohort(spark: SparkSession, records: DataFrame, headers: DataFrame, root: str, min_phi: float = MIN_PHI) -> DataFrame:
    """Choose shared samples without close relatives and summarise the genes on them.

    Below ``root``: ``cohort`` (the returned rows), ``summary`` (per gene, on the people kept) and its export
    ``summary_tsv``. People called at more sites are preferred.
    """
    compared = compared_samples(records, headers, min_phi)
    shared = shared_samples(headers).select("sample_id")
    called = compared.where("sample_a = sample_b").select(F.col("sample_a").alias("sample_id"), F.col("n_sites").alias("n_called"))
    pairs = related_pairs(compared)
    for end in ("sample_a", "sample_b"):
        pairs = pairs.join(shared.toDF(end), end, "left_semi")
    without_relatives(shared.join(called, "sample_id", "left").fillna(0, subset=["n_called"]), pairs).write.parquet(f"{root}/cohort")
    cohort = spark.read.schema("sample_id string, n_called long, kept boolean, related_to string").parquet(f"{root}/cohort")

    kept = cohort.where("kept").select("sample_id")
    lines = materialized_lof_lines(records, headers)
    roster = restrict_to(sample_roster(headers), kept)
    summary = B.with_expectation(B.carrier_counts_sparse(restrict_to(B.sparse_gene_counts(lines, headers), kept), B.gene_sites(lines), roster))
    summary.write.parquet(f"{root}/summary")
    export_summary_tsv(spark, spark.read.schema(summary.schema).parquet(f"{root}/summary"), f"{root}/summary_tsv")
    return cohort


def _carrier_classes(sparse: DataFrame, lines: DataFrame, headers: DataFrame, catalog: ShardCatalog) -> DataFrame:
    """``sparse`` counts with ``copies``: ``hom``, ``compound``, ``unknown`` or ``one``, the first that fits; null for non-carriers."""
    key = ["chrom", "gene_symbol", "sample_id"]
    pairs = carrier_pairs(phased_het_calls(lines, headers, catalog)).select(*key, "compound_het", (F.col("trans_pairs") + F.col("cis_pairs")).alias("known"))
    joined = sparse.join(het_sites(lines, headers, catalog), key, "left").join(pairs, key, "left")
    all_pairs = F.col("het_sites") * (F.col("het_sites") - 1) / 2
    copies = (
        F.when(F.col("hom") > 0, "hom")
        .when(F.col("compound_het") | F.col("no_reference"), "compound")
        .when(F.coalesce("known", F.lit(0)) < all_pairs, "unknown")
        .when(F.col("het") > 0, "one")
    )
    return joined.select(*key, "hom", "het", "nocall", copies.alias("copies"))


def biallelic_lof(spark: SparkSession, records: DataFrame, headers: DataFrame, root: str) -> DataFrame:
    """Per gene, people with both copies hit against the number expected, from phased calls.

    Both copies are hit by a homozygous call, or by heterozygous ones that phase places on different copies. Saved below
    ``root``, by chromosome: ``rejected_lines``, ``lof_variants``, ``gene_carriers`` and ``gene_genotypes`` (2: both copies, 1: other
    carriers, 0: the rest); and the export ``biallelic_tsv``.
    """
    catalog, options = ShardCatalog.build(records, headers), LofOptions()
    chroms, recorded, paths = catalog.chroms(), options.as_dict(), R.run_paths(root)
    roster = sample_roster(headers)
    R.reject_stage(spark, records, root, chroms, options, catalog, strict=False)
    write_stage(spark, lof_lines(records, headers, options, chroms=chroms, catalog=catalog), paths["lof_variants"], chroms, recorded)
    lines = R.lof_stage(spark, root, chroms, options)
    write_stage(spark, B.sparse_gene_counts(lines, headers, roster, catalog), paths["gene_carriers"], chroms, recorded)
    sparse, sites = R.sparse_stage(spark, root, chroms, options)
    classes = _carrier_classes(sparse, lines, headers, catalog).checkpoint()

    hit = F.col("copies").isin("hom", "compound")
    cells = classes.select("chrom", "gene_symbol", "sample_id", *[t.cast("int").cast("long").alias(n) for n, t in {"hom": hit, "het": ~hit}.items()], "nocall")
    genotypes = B.gene_lof_genotype(B.dense_gene_sample_counts(cells.where("hom + het > 0"), sites, roster))
    write_stage(spark, genotypes, f"{root}/gene_genotypes", chroms, recorded)

    observed = classes.groupBy("chrom", "gene_symbol").agg(
        F.count_if(F.col("copies") == "compound").alias("obs_compound_lof"), F.count_if(F.col("copies") == "unknown").alias("phase_unknown")
    )
    carriers = B.with_expectation(B.carrier_counts_sparse(sparse, sites, roster)).withColumnRenamed("exp_hom_lof", "exp_biallelic_lof")
    joined = carriers.join(observed, ["chrom", "gene_symbol"], "left").fillna(0, subset=["obs_compound_lof", "phase_unknown"])
    both = (F.col("obs_hom_lof") + F.col("obs_compound_lof")).cast("double")
    summary = joined.select(
        "chrom", "gene_symbol", "defined", "obs_hom_lof", "obs_compound_lof", "phase_unknown", "p", "exp_biallelic_lof",
        F.try_divide(both, F.col("exp_biallelic_lof")).alias("oe"),
    ).checkpoint()
    export_summary_tsv(spark, summary, f"{root}/biallelic_tsv", columns=summary.columns)
    return summary


def unrelated_cohort_run(spark: SparkSession, folder: str, min_phi: float = MIN_PHI) -> DataFrame:
    """Shared samples, and which of them make up a cohort without close relatives."""
    return unrelated_cohort(spark, T.vcf_records(spark, folder), T.vcf_headers(spark, folder), run_dir(spark, "unrelated_cohort"), min_phi)


def biallelic_lof_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per gene, people with both copies hit by LoF variants against the number expected."""
    return biallelic_lof(spark, *T.phased_tables(spark, folder), run_dir(spark, "biallelic_lof"))
