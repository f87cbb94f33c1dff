"""Association of each gene's loss-of-function burden with a measured trait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.operators.burden import gene_sites, gt_lof, sparse_gene_counts
from lofspark.operators.lof import materialized_lof_lines
from lofspark.sources import tables as T

# Residuals below this share of the trait's own variation are rounding, not variation.
_ROUNDING = 1e-13


def burden_association(sparse: DataFrame, sites: DataFrame, trait: DataFrame) -> DataFrame:
    """Least-squares slope of the trait on the 0/1/2 LoF genotype, per (chrom, gene_symbol) of ``sites``.

    ``trait`` is (``sample_id``, ``y``), one row per person who takes part. Only carriers and people
    without any call are looked at; the sums over everybody else are the cohort's sums minus theirs, so
    no dense gene-by-sample table is needed. The trait is centred first, which keeps those sums exact enough.
    Slope, error and ``t`` are null with fewer than three people or a constant genotype.
    """
    middle = trait.agg(F.avg("y")).first()[0] or 0.0
    centred = trait.select("sample_id", (F.col("y") - middle).alias("y"))
    cohort = centred.agg(F.count("*").alias("n"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("y"), F.coalesce(F.sum(F.col("y") * F.col("y")), F.lit(0.0)).alias("yy")).first()

    cells = sparse.join(centred, "sample_id").join(sites, ["chrom", "gene_symbol"])
    x, y = gt_lof(F.col("hom"), F.col("het")), F.col("y")
    missing = F.when(F.col("nocall") >= F.col("n_sites"), 1)
    sums = {
        "out_n": missing, "out_y": missing * y, "out_yy": missing * y * y,
        "carriers": F.when(x > 0, 1), "carriers_y": F.when(x > 0, y),
        "x": x, "xx": x * x, "xy": x * y,
    }
    per_gene = cells.groupBy("chrom", "gene_symbol").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    genes = sites.select("chrom", "gene_symbol").join(per_gene, ["chrom", "gene_symbol"], "left").fillna(0, subset=list(sums))

    genes = genes.withColumns({
        "n": F.lit(cohort["n"]) - F.col("out_n"),
        "sum_y": F.lit(cohort["y"]) - F.col("out_y"),
        "sum_yy": F.lit(cohort["yy"]) - F.col("out_yy"),
    })
    n = F.col("n").cast("double")
    genes = genes.withColumns({
        "var_x": F.when((F.col("n") >= 3) & (F.col("n") * F.col("xx") != F.col("x") * F.col("x")), F.col("xx") - F.try_divide(F.col("x") * F.col("x"), n)),
        "cov": F.col("xy") - F.try_divide(F.col("x") * F.col("sum_y"), n),
        "var_y": F.col("sum_yy") - F.try_divide(F.col("sum_y") * F.col("sum_y"), n),
    })
    genes = genes.withColumn("beta", F.col("cov") / F.col("var_x"))
    left = F.col("var_y") - F.col("beta") * F.col("cov")
    left = F.when(left.isNull(), None).when(left > F.col("var_y") * _ROUNDING, left).otherwise(0.0)
    genes = genes.withColumn("se", F.sqrt(F.try_divide(left, n - 2) / F.col("var_x")))
    others = F.col("n") - F.col("carriers")
    return genes.select(
        "chrom",
        "gene_symbol",
        F.col("n").cast("long").alias("n"),
        F.col("carriers").cast("long").alias("carriers"),
        (F.try_divide(F.col("carriers_y"), F.col("carriers").cast("double")) + middle).alias("mean_carriers"),
        (F.try_divide(F.col("sum_y") - F.col("carriers_y"), others.cast("double")) + middle).alias("mean_others"),
        "beta",
        "se",
        F.try_divide(F.col("beta"), F.col("se")).alias("t"),
    )


def lof_burden_association(spark: SparkSession, folder: str, trait: DataFrame) -> DataFrame:
    """``burden_association`` of every gene with LoF variants in a delivery, for people with a ``trait``."""
    records, headers = T.vcf_records(spark, folder), T.vcf_headers(spark, folder)
    lines = materialized_lof_lines(records, headers)
    return burden_association(sparse_gene_counts(lines, headers), gene_sites(lines), trait)
