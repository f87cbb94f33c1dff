"""What the outputs of a genome-wide merge hold, measured on the files that others will read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lofspark.functions import genotype as G
from lofspark.plans.exports import read_matrix_tsv, read_summary_tsv


def merge_report(spark: SparkSession, merged: str) -> DataFrame:
    """Rows, genes and carriers (pairs of a gene and a person with a LoF call) of each output in the folder ``merged``.

    Genes and carriers are the same in all four outputs of a whole merge.
    """
    gene = ["chrom", "gene_symbol"]
    calls = F.transform("calls", lambda c: c.isin(G.HET, G.HOM_ALT).cast("int"))
    carriers = spark.read.parquet(f"{merged}/lof_variants").select(*gene, F.posexplode(calls).alias("person", "carries")).where("carries = 1")
    people = carriers.groupBy(*gene, "person").agg(F.lit(1).alias("carriers")).groupBy(*gene).agg(F.sum("carriers").alias("carriers"))
    variants = spark.read.parquet(f"{merged}/lof_variants").groupBy(*gene).agg(F.count("*").alias("n_rows")).join(people, gene, "left")
    counts = spark.read.parquet(f"{merged}/gene_sample_counts").groupBy(*gene).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("num_hom_alt") + F.col("num_het") > 0).alias("carriers")
    )
    summary = read_summary_tsv(spark, f"{merged}/summary_tsv").select(*gene, (F.col("obs_het_lof") + F.col("obs_hom_lof")).alias("carriers"))
    matrix = read_matrix_tsv(spark, f"{merged}/genotypes_tsv").select(*gene, F.size(F.filter("values", lambda v: v > 0)).alias("carriers"))
    outputs = {
        "lof_variants": variants,
        "gene_sample_counts": counts,
        "summary_tsv": summary.groupBy(*gene).agg(F.count("*").alias("n_rows"), F.sum("carriers").alias("carriers")),
        "genotypes_tsv": matrix.groupBy(*gene).agg(F.count("*").alias("n_rows"), F.sum("carriers").alias("carriers")),
    }
    rows = [
        per_gene.agg(
            F.lit(name).alias("output"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.count("*").alias("n_genes"),
            F.coalesce(F.sum("carriers"), F.lit(0)).alias("carriers"),
        )
        for name, per_gene in outputs.items()
    ]
    return reduce(DataFrame.unionByName, rows)
