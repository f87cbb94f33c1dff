"""Whole cohort jobs against plain-Python versions."""

import os

import pytest

from lofspark.plans import cohort_runs as C
from lofspark.session import run_dir
from lofspark.sources import tables as T
from tests import brute


def _numbers(values):
    return [float("nan") if v is None else v for v in values]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_biallelic_lof_matches_brute_force(spark, data_root, scale):
    folder, root = os.path.join(data_root, scale), run_dir(spark, "biallelic")
    got = {(r.chrom, r.gene_symbol): tuple(r)[2:] for r in C.biallelic_lof(spark, *T.phased_tables(spark, folder), root).collect()}
    want, both = brute.biallelic(folder)
    assert set(got) == set(want) and want
    for gene, row in want.items():
        assert _numbers(got[gene]) == pytest.approx(_numbers(row), nan_ok=True), gene
    saved = spark.read.parquet(f"{root}/gene_genotypes").where("GT_LOF = 2").select("chrom", "gene_symbol", "sample_id")
    assert {(str(r.chrom), r.gene_symbol, r.sample_id) for r in saved.collect()} == both
