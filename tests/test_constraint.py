"""Gene constraint against plain-Python counts and the laws of its interval."""

import math
import os
from collections import Counter

import pytest

from lofspark import jobs
from lofspark.operators.constraint import constraint, poisson_mean
from tests import brute


def _at_most(count, mean):
    return sum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(count + 1))


@pytest.mark.parametrize("count", [0, 1, 7, 300, 20_000])
def test_bounds_leave_out_a_twentieth(count):
    assert _at_most(count, poisson_mean(count, 0.05)) == pytest.approx(0.05, rel=1e-6)
    assert 1 - _at_most(count, poisson_mean(count, 0.95)) == pytest.approx(0.05, rel=1e-6)


def test_ranks_ties_and_genes_without_expectation(spark):
    genes = [("1", "A", 10, 0), ("1", "B", 10, 0), ("2", "A", 5, 3), ("X", "C", 0, 2)]
    table = spark.createDataFrame(genes, "chrom string, gene_symbol string, n_syn long, obs_lof long")
    rows = {(r.chrom, r.gene_symbol): r for r in constraint(table).collect()}
    assert [rows[g[:2]].rank for g in genes] == [1, 1, 3, None]
    assert rows["1", "A"].exp_lof == 2.0 and rows["1", "A"].oe_lower == 0.0 and rows["1", "A"].oe_upper == pytest.approx(-math.log(0.05) / 2)
    assert rows["X", "C"].exp_lof == 0.0 and rows["X", "C"].oe is None and rows["X", "C"].oe_upper is None
    assert constraint(table.limit(0)).collect() == []
    assert {r.oe for r in constraint(table.withColumn("n_syn", table.n_syn * 0)).collect()} == {None}


def test_lof_counts_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = jobs.gene_lof_constraint_run(spark, folder).collect()
    want = Counter((r["chrom"], r["gene_symbol"]) for r in brute.lof_rows(folder))
    assert {(r.chrom, r.gene_symbol): r.obs_lof for r in rows if r.obs_lof} == want
    per_syn = sum(want.values()) / sum(r.n_syn for r in rows)
    assert all(r.exp_lof == pytest.approx(r.n_syn * per_syn) for r in rows)
