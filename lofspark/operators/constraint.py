"""How few different LoF variants genes have, measured against their synonymous ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Each side of the interval leaves out this share, which makes it a 90 % interval.
TAIL = 0.05


def poisson_mean(count: int, at_most: float) -> float:
    """The mean at which a Poisson count is at most ``count`` with probability ``at_most``."""
    numbers = np.arange(count + 1)
    log_factorials = np.cumsum(np.log(np.maximum(numbers, 1)))
    low, high = 0.0, count + 20.0 + 10.0 * np.sqrt(count + 1.0)
    while low < (middle := (low + high) / 2) < high:  # until no number lies between them
        reached = np.exp(numbers * np.log(middle) - middle - log_factorials).sum()
        low, high = (middle, high) if reached > at_most else (low, middle)
    return high


@F.pandas_udf(DoubleType())
def _upper(counts: pd.Series) -> pd.Series:
    return counts.map({n: poisson_mean(n, TAIL) for n in counts.unique()}).astype(float)


@F.pandas_udf(DoubleType())
def _lower(counts: pd.Series) -> pd.Series:
    return counts.map({n: poisson_mean(n - 1, 1 - TAIL) if n else 0.0 for n in counts.unique()}).astype(float)


def constraint(genes: DataFrame) -> DataFrame:
    """``genes`` (chrom, gene_symbol, n_syn, obs_lof) with the LoF variants expected, ``oe``, its interval and the gene's rank.

    Expected are as many LoF variants per synonymous one as in all genes together. Where that is none, ``oe``,
    its bounds and ``rank`` are null. The first rank has the lowest upper bound, which small genes reach less easily.
    """
    # One row per gene, some tens of thousands in any genome, so totals and ranks need no partitions.
    everywhere = Window.partitionBy()
    expected = F.try_divide((F.col("n_syn") * F.sum("obs_lof").over(everywhere)).cast("double"), F.sum("n_syn").over(everywhere).cast("double"))
    rated = genes.withColumn("exp_lof", expected)

    def ratio(count: Column) -> Column:
        return F.try_divide(count, F.col("exp_lof"))

    bounded = rated.select(
        "chrom", "gene_symbol", "n_syn", "obs_lof", "exp_lof", ratio(F.col("obs_lof").cast("double")).alias("oe"),
        ratio(_lower("obs_lof")).alias("oe_lower"), ratio(_upper("obs_lof")).alias("oe_upper"),
    )
    rank = F.rank().over(Window.orderBy(F.col("oe_upper").asc_nulls_last()))
    return bounded.withColumn("rank", F.when(F.col("oe_upper").isNotNull(), rank.cast("long")))
