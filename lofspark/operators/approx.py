"""Approximate cohort overviews: sketches instead of exact distinct counts and quantiles.

* distinct variant ids per chromosome: HyperLogLog++ (``approx_count_distinct``)
  at 0.4% relative standard deviation, which keeps every row within 2%, one pass, no per-id shuffle;
* carriers per gene: an HLL sketch (``hll_sketch_agg``), whose exact
  coupon-list mode keeps small counts exact while large genes cost a
  fixed-size sketch;
* per-person burden quantiles: ``percentile_approx`` with accuracy 10,000
  (rank error at most n / 10,000).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.sources import tables as T
from lofspark.sources.shards import strip_chr, variant_id


def approx_distinct_variants(records: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct variant ids per chromosome over all delivered lines."""
    vid = variant_id(F.col("chrom"), F.col("pos"), F.col("ref"), F.col("alt"))
    return records.groupBy(strip_chr(F.col("chrom")).alias("chrom")).agg(
        F.approx_count_distinct(vid, rsd).cast("double").alias("n_est")
    )


def approx_gene_carriers(rows: DataFrame, sites: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct carriers (het or hom-alt call) per (chrom, gene_symbol).

    ``rows`` are sparse call rows (chrom, symbols, sample_id, cls) already
    restricted to the roster; ``sites`` lists every gene, so genes without a
    carrier get 0.
    """
    carriers = rows.where(F.col("cls").isin(G.HET, G.HOM_ALT)).select(
        "chrom", "sample_id", F.explode("symbols").alias("gene_symbol")
    )
    est = carriers.groupBy("chrom", "gene_symbol").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sample_id", lg_k)).cast("double").alias("carriers_est")
    )
    return sites.select("chrom", "gene_symbol").join(est, ["chrom", "gene_symbol"], "left").select(
        "chrom", "gene_symbol", F.coalesce("carriers_est", F.lit(0.0)).alias("carriers_est")
    )


def approx_burden_quantiles(burden: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``carrier_sites`` across people."""
    row = burden.agg(
        F.percentile_approx(F.col("carrier_sites").cast("double"), list(qs), accuracy).alias("v")
    )
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.value").cast("double").alias("value"))


def approx_distinct_variants_job(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct variant ids per chromosome, within 2%."""
    return approx_distinct_variants(T.vcf_records(spark, d))


def approx_gene_carriers_job(spark: SparkSession, d: str) -> DataFrame:
    """Estimated LoF carriers per gene."""
    from lofspark.operators import burden as B
    from lofspark.operators.lof import materialized_lof_lines
    from lofspark.sources.headers import sample_roster

    records, headers = T.vcf_records(spark, d), T.vcf_headers(spark, d)
    lines = materialized_lof_lines(records, headers)
    rows = B.line_class_rows(lines, headers).join(
        sample_roster(headers).select("chrom", "sample_id").distinct(), ["chrom", "sample_id"], "left_semi"
    )
    return approx_gene_carriers(rows, B.gene_sites(lines))


def approx_sample_burden_quantiles_job(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quantiles of per-person LoF carrier sites."""
    from lofspark import jobs

    return approx_burden_quantiles(jobs.per_sample_lof_burden(spark, d))
