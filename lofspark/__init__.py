"""lofspark: loss-of-function burden analysis of exome cohorts on Spark.

Raw VCF shard lines are parsed with Spark SQL expressions, high-confidence
loss-of-function variants are selected per gene, and per-gene, per-sample
counts and observed-versus-expected homozygote summaries are produced.
"""
